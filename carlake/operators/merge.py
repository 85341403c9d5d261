"""Incremental merge of a model into its stored table by a unique key.

``fact_delta`` picks the model rows stamped at or after the stored table's
latest stamp (1900-01-01 when it has none); ``sync_columns`` lays the stored
rows onto the model's schema; ``merge_upsert`` replaces matched keys and
inserts new ones. A new row whose stamp is older than the stored maximum is
not picked up; that is the rule of a stamp-only delta, not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlake.operators.incremental import align_columns
from carlake.operators.joins import BROADCAST_ROW_LIMIT, join_on_counted_side

STAMP_FLOOR = "1900-01-01 00:00:00"


class DeltaKeyError(ValueError):
    """The delta has a NULL key, or one key with two different rows."""


def stored_stamp(stored: DataFrame | None, stamp: str = "data_atualizacao"):
    """The stored table's latest stamp as a scalar subquery (the floor when none)."""
    floor = F.lit(STAMP_FLOOR).cast("timestamp_ntz")
    if stored is None or stamp not in stored.columns:
        return floor
    return stored.select(F.coalesce(F.max(F.col(stamp)).cast("timestamp_ntz"), floor)).scalar()


def fact_delta(model: DataFrame, stored: DataFrame | None, stamp: str = "data_atualizacao") -> DataFrame:
    """Model rows with ``stamp >=`` the stored maximum; NULL stamps never qualify.

    The maximum is an uncorrelated scalar subquery, evaluated once inside the
    same plan, so nothing is collected to the driver.
    """
    return model.where(F.col(stamp) >= stored_stamp(stored, stamp))


def sync_columns(stored: DataFrame, schema: T.StructType) -> DataFrame:
    """Stored rows with the model's columns: new ones NULL, removed ones dropped, types cast."""
    return align_columns(stored, schema)


def check_delta_keys(delta: DataFrame, key: str) -> None:
    """Raise ``DeltaKeyError`` on a NULL key or a key with two different rows."""
    bad = (
        delta.distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col(key).isNull() | (F.col("versions") > 1))
        .limit(5)
        .collect()
    )
    if bad:
        shown = ", ".join(f"{r[key]} ({r['versions']} rows)" for r in bad)
        raise DeltaKeyError(f"delta keys must be non-NULL and name one row each; offending: {shown}")


def merge_upsert(stored: DataFrame, delta: DataFrame, key: str, delta_rows: int,
                 limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Stored rows whose key is not in the delta, plus the distinct delta rows.

    ``delta_rows`` (counted by the caller) decides whether the delta keys are
    broadcast, which leaves the stored table unshuffled.
    """
    rows = delta.distinct()
    keys = rows.select(F.col(key).alias("_delta_key"))
    kept = join_on_counted_side(stored, keys, F.col(key) == F.col("_delta_key"), "left_anti", delta_rows, limit)
    return kept.unionByName(rows)
