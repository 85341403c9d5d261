"""Connected components of records, linked pair by pair or by shared keys.

Records are never paired up inside a group: a key links each of its records to
the smallest one. Components then form by turning every neighbourhood into a
star around its smallest record, first over all neighbours and then over the
smaller ones, until only stars are left. Each pass roughly squares the
distance that a label travels, so long chains settle in a number of passes
that grows with the logarithm of their length, and there is no limit on it.

Neighbourhood minima combine map-side, so a key or a record with a third of
all links costs one partial aggregate per task. Every pass ends in a
checkpoint in the shared folder: the lineage stays short, and a lost executor
costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.session import shared_folder


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """(node, component) for every node with a link to another; component is the smallest node in reach.

    Links with a null end and links of a node to itself are left out.
    """
    shared_folder(links.sparkSession)
    stars = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("hub"))
        .distinct().checkpoint()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "hub"))).first()
        if state == before:
            return stars.withColumnRenamed("hub", "component").unionByName(
                stars.select(F.col("hub").alias("node"), F.col("hub").alias("component")).distinct())
        before = state
        stars = _small_stars(_large_stars(stars)).checkpoint()


def _large_stars(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest record among the node and its neighbours."""
    both = links.unionByName(links.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
    lowest = both.groupBy("node").agg(F.min("hub").alias("lowest"))
    return both.join(lowest, "node").where(F.col("hub") > F.col("node")).select(
        F.col("hub").alias("node"), F.least("node", "lowest").alias("hub")).distinct()


def _small_stars(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("hub").alias("lowest"))
    smaller = links.join(lowest, "node").where(F.col("hub") != F.col("lowest")).select(
        F.col("hub").alias("node"), F.col("lowest").alias("hub"))
    return smaller.unionByName(lowest.withColumnRenamed("lowest", "hub")).distinct()


def components_by_shared_keys(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) for every node in ``memberships``; component is the smallest node id.

    Nodes that share any key belong together. A null key links nothing.
    """
    pairs = memberships.select(F.col(node).alias("_node"), F.col(key).alias("_key"))
    lowest = pairs.where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.min("_node").alias("_lowest"), F.max("_node").alias("_highest")).where(F.col("_lowest") < F.col("_highest"))
    found = connected_components(pairs.join(lowest, "_key"), "_node", "_lowest")
    nodes = pairs.select(F.col("_node").alias("node")).distinct()
    return nodes.join(found, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
