"""Merkle manifest of a table: one digest that vouches for every row, and a proof for each row.

Every row becomes a leaf, the SHA-256 of its values. In each tree (one for
every value of a column) the leaves stand in order, and every eight
neighbours are hashed into a parent, level by level, until one node is left.
Those subroots are joined into the root in the same way.

A level is a pivot: conditional aggregates spread the children of a parent
into one column for each slot. All columns together are hashed into the parent.
All but a child's own are its siblings, and the siblings on the way up are the
proof: whoever holds a row, its proof and the root can tell whether the row is
unchanged without reading any other.

Trees of any size spread over all tasks, as rows are numbered by ranges of
their order and a parent needs only its own children. Trees that are complete
are carried up unchanged, so all reach the top at the same level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlake.sources.store import Warehouse

FANOUT = 8
_LINE_BITS = 33  # of monotonically_increasing_id: the row's line within its task


def digest(*parts: Column | str) -> Column:
    """SHA-256, in lower-case hex, of the texts one after another; nulls add nothing."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values, each as its number of bytes, a colon and the value, or a dash for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def numbered(nodes: DataFrame, store: Warehouse, name: str) -> DataFrame:
    """The nodes with ``place``, from 0 in the order of ``key`` and ``digest`` within their ``tree``, and the tree's ``size``.

    Ranges of the order are dealt to tasks and stored with each row's line. How
    many rows of a tree lie in earlier ranges is added from one row per range and tree.
    """
    order = ["tree", "key", "digest"]
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = store.write(nodes.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("line", F.monotonically_increasing_id()), name)
    dealt = dealt.withColumn("part", F.shiftright("line", _LINE_BITS)).withColumn("line", F.col("line").bitwiseAND(F.lit((1 << _LINE_BITS) - 1)))
    in_tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = dealt.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        F.col("tree").alias("part_tree"), F.col("part").alias("part_number"), (earlier - F.col("first")).alias("shift"), F.sum("rows").over(in_tree).alias("size"))
    return dealt.join(parts, F.col("tree").eqNullSafe(F.col("part_tree")) & (F.col("part") == F.col("part_number"))).withColumn(
        "place", F.col("line") + F.col("shift")).drop("line", "part", "part_tree", "part_number", "shift")


def _slots(fanout: int) -> list[str]:
    return [f"slot_{k}" for k in range(fanout)]


def parents_of(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The next level up: each run of ``fanout`` neighbours in one row, a column for each, with their common digest."""
    slot = F.pmod("place", F.lit(fanout))
    spread = nodes.groupBy("tree", "size", F.floor(F.col("place") / fanout).alias("place")).agg(
        *[F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(_slots(fanout))])
    return spread.withColumn("digest", F.when(F.col("size") == 1, F.col("slot_0")).otherwise(digest(*_slots(fanout)))).withColumn(
        "size", F.ceil(F.col("size") / fanout))


def with_proof(nodes: DataFrame, parents: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The nodes with the ``proof`` and ``top`` of their parents, and their own siblings first in the proof."""
    above = parents.select(F.col("tree").alias("above_tree"), F.col("place").alias("above_place"), "proof", "top",
                           *[F.col(name).alias(f"above_{name}") for name in _slots(fanout)])
    own = F.pmod("place", F.lit(fanout))
    siblings = F.struct(*[F.concat_ws("", *[F.when(side(own, k), F.col(f"above_{name}")) for k, name in enumerate(_slots(fanout))]).alias(place)
                          for place, side in (("before", lambda own, k: own > k), ("after", lambda own, k: own < k))])
    joined = nodes.join(above, F.col("tree").eqNullSafe(F.col("above_tree")) & (F.floor(F.col("place") / fanout) == F.col("above_place")))
    proof = F.when(F.col("size") == 1, F.col("proof")).otherwise(F.concat(F.array(siblings), F.col("proof")))
    return joined.withColumn("proof", proof).drop("above_tree", "above_place", *[f"above_{name}" for name in _slots(fanout)])


def _levels(leaves: DataFrame, store: Warehouse, name: str, fanout: int) -> list[DataFrame]:
    """The levels of all trees from the leaves up to where each has one node; every level is stored, in ever fewer files."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    files = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while size > 1:
        size, files = -(-size // fanout), -(-files // fanout)
        levels.append(store.write(parents_of(levels[-1], fanout).coalesce(files), f"{name}_{len(levels)}"))
    return levels


def merkle_manifest(rows: DataFrame, store: Warehouse, tree: str, key: str, leaf: str, fanout: int = FANOUT) -> DataFrame:
    """The rows with ``subroot``, ``root`` and ``proof``, replacing columns of those names.

    ``leaf`` holds each row's digest. Rows stand in the order of ``key``, equal
    keys in the order of their digests, nulls first. ``proof`` lists, from the
    leaf to the root, the siblings ``before`` and ``after`` the node that the
    row belongs to. A tree of one row has no level of its own: its leaf is the
    subroot. Rows whose ``tree`` is null form a tree, the first one.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(tree).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"))
    levels = _levels(numbered(packed, store, "leaves"), store, "level", fanout)
    subroots = levels[-1].select(F.lit(0).alias("tree"), F.struct("tree").alias("key"), "digest")
    tops = _levels(numbered(subroots, store, "subroots"), store, "top", fanout)

    no_proof = F.array().cast("array<struct<before: string, after: string>>")
    found = tops[-1].withColumn("proof", no_proof).withColumn("top", F.col("digest"))
    for nodes in tops[-2::-1]:
        found = with_proof(nodes, found, fanout)
    found = found.select(F.col("key.tree").alias("subroot_tree"), "proof", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    found = levels[-1].join(found, F.col("tree").eqNullSafe(F.col("subroot_tree"))).drop("subroot_tree")
    for nodes in levels[-2::-1]:
        found = with_proof(nodes, found, fanout)
    return found.select(*[F.col(f"row.`{c}`") for c in kept], "top.subroot", "top.root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to: the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, siblings: digest(siblings["before"], node, siblings["after"]))


def proof_text(proof: Column) -> Column:
    """All siblings of a proof, one after another."""
    return F.array_join(F.transform(proof, lambda siblings: F.concat(siblings["before"], siblings["after"])), "")
