"""carlake: incremental sales analytics for a car-dealership network on Apache Spark."""
