"""Join helpers that decide broadcasts from measured sizes, never from hope.

A side is broadcast only after an action has counted its rows and the count
is under ``broadcast_row_limit``; otherwise the join is left to Spark's
shuffle strategies (sort-merge, with AQE splitting skewed partitions).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a key-only side that may be shipped to every executor (8 bytes per
# key plus hash-table overhead: a few hundred MB at the limit).
BROADCAST_ROW_LIMIT = 5_000_000


def join_on_counted_side(
    big: DataFrame, small: DataFrame, on, how: str, small_rows: int, limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when its counted size allows.

    Beyond the limit the join is sorted and merged, also where Spark estimates ``small`` to be tiny.
    """
    side = F.broadcast(small) if small_rows <= limit else small.hint("merge")
    return big.join(side, on, how)


@dataclass(frozen=True)
class KeyLookup:
    """A left join of ``column`` (in the big table) to ``key`` of ``table``."""

    column: str
    table: DataFrame
    key: str


def repeat_for_duplicate_keys(
    df: DataFrame, lookups: list[KeyLookup], limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Rows of ``df`` as a chain of left joins to the lookups would give them,
    when the joins take no columns.

    Such a left join keeps every row once, except that a row whose key occurs
    n > 1 times in the looked-up table comes out n times. So only the
    duplicated keys matter: they are found with one aggregation over the
    (small) lookup tables, and the big table is joined only if there are any.
    With unique dimension keys, which is the normal case, the big table is not
    shuffled or joined at all.
    """
    if not lookups:
        return df
    tagged = None
    for i, lk in enumerate(lookups):
        part = lk.table.select(F.lit(i).alias("_lookup"), F.col(lk.key).cast("long").alias("_key"))
        tagged = part if tagged is None else tagged.unionByName(part)
    repeated = (
        tagged.where(F.col("_key").isNotNull())
        .groupBy("_lookup", "_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    sizes = {r["_lookup"]: r["rows"] for r in repeated.groupBy("_lookup").agg(F.count(F.lit(1)).alias("rows")).collect()}
    out = df
    for i, lk in enumerate(lookups):
        if not sizes.get(i):
            continue
        copies = repeated.where(F.col("_lookup") == i).select(F.col("_key").alias("_dup_key"), F.col("_n").cast("int").alias("_n"))
        joined = join_on_counted_side(
            out, copies, F.col(lk.column) == F.col("_dup_key"), "left", sizes[i], limit
        )
        repeats = F.sequence(F.lit(1), F.coalesce("_n", F.lit(1)))
        out = joined.withColumn("_copy", F.explode(repeats)).drop("_dup_key", "_n", "_copy")
    return out
