"""Running totals over a global order without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here
the rows are range-partitioned on the order instead; each range computes its
own running sum and row number, the per-range totals (one row per range) give
each range its offset, and the offsets are joined back by broadcast. The dealt
rows are stored first: both steps must see the same ranges, also when a lost
executor makes Spark repeat a step. Every task holds one range, so the work spreads over the cluster however many rows
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlake.session import shared_folder


def running_total(df: DataFrame, order: list[Column], value: str, total_col: str, position_col: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``total_col`` (sum of ``value`` up to and including the row) and
    ``position_col`` (1-based place) in the order ``order``, which must be total
    (break ties explicitly). NULL values add nothing to the sum.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shared_folder(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_range").orderBy(*order)
    local = (
        ranged.withColumn("_local_sum", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_local_pos", F.row_number().over(w))
    )
    per_range = ranged.groupBy("_range").agg(
        F.coalesce(F.sum(value), F.lit(0)).alias("_range_sum"), F.count(F.lit(1)).alias("_range_rows")
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_range_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_rows_before"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(total_col, F.col("_sum_before") + F.coalesce(F.col("_local_sum"), F.lit(0)))
        .withColumn(position_col, (F.col("_rows_before") + F.col("_local_pos")).cast("int"))
        .drop("_range", "_local_sum", "_local_pos", "_sum_before", "_rows_before")
    )
