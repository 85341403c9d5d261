"""Incremental loads of operational tables into raw copies, by key and change stamp.

The watermark of a target is its greatest key (0 when empty) and its latest
change stamp, ``coalesce(data_atualizacao, data_inclusao)`` (NULL when there
is none). The next batch is every source row with a greater key or a change
stamp at or after the watermark; the key bound is strict and the time bound
inclusive, so a rerun re-extracts the boundary rows and changes nothing. A
NULL stamp watermark takes the whole source, even if the target has rows.

The new table is the target without any row whose key is in the batch, plus
the whole batch (repeats within the batch stay). It is written to a new
version folder, so the previous table stays readable and intact until the new
one commits. Source deletes never reach the copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlake.functions import changed_at
from carlake.operators.joins import BROADCAST_ROW_LIMIT, join_on_counted_side
from carlake.sources.store import Warehouse

UPDATED = "data_atualizacao"
CREATED = "data_inclusao"


@dataclass(frozen=True)
class Watermark:
    max_id: int
    max_updated_at: dt.datetime | None


def watermark_frame(target: DataFrame, key: str) -> DataFrame:
    """One row: ``max_id`` (0 if empty) and ``max_updated_at`` (NULL if none). NULLs are skipped."""
    return target.agg(
        F.coalesce(F.max(F.col(key).cast("bigint")), F.lit(0).cast("bigint")).alias("max_id"),
        F.max(changed_at(UPDATED, CREATED)).cast("timestamp_ntz").alias("max_updated_at"),
    )


def table_watermark(target: DataFrame | None, key: str) -> Watermark:
    """The watermark of a target; an absent target is an empty one."""
    if target is None:
        return Watermark(0, None)
    row = watermark_frame(target, key).first()
    return Watermark(int(row["max_id"]), row["max_updated_at"])


def _ts_literal(value: dt.datetime) -> Column:
    # Through an ISO string, so the zone-less value is not shifted by the session time zone.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def extract_predicate(key: str, wm: Watermark) -> Column:
    """``key > max_id OR changed_at >= max_ts`` in a form Parquet and JDBC can push down.

    ``coalesce`` inside an ``OR`` stops pushdown, so the stamp test is spelt
    out as ``upd >= t OR (upd IS NULL AND ins >= t)``: the same rows.
    """
    by_key = F.col(key) > F.lit(wm.max_id)
    if wm.max_updated_at is None:
        return F.lit(True)
    t = _ts_literal(wm.max_updated_at)
    by_time = (F.col(UPDATED) >= t) | (F.col(UPDATED).isNull() & (F.col(CREATED) >= t))
    return by_key | by_time


def extract_full(source: DataFrame) -> DataFrame:
    """Every source row; no sort, the scan stays parallel."""
    return source


def extract_incremental(source: DataFrame, key: str, wm: Watermark) -> DataFrame:
    """The source rows the next load takes; all of them when the stamp watermark is NULL."""
    if wm.max_updated_at is None:
        return extract_full(source)
    return source.where(extract_predicate(key, wm))


def align_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, by name and in its order.

    Missing columns become typed NULLs, extra ones are dropped and types are
    cast to the schema's.
    """
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def delete_by_key(target: DataFrame, batch: DataFrame, key: str, batch_rows: int,
                  limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Target rows whose key is not among the batch keys.

    The batch has been counted, so its keys are broadcast when few (the
    target is then filtered in place, with no shuffle) and shuffled otherwise,
    de-duplicated first.
    """
    keys = batch.select(F.col(key).alias("_batch_key")).where(F.col("_batch_key").isNotNull())
    if batch_rows > limit:
        # Shuffled: collapse repeated keys map-side first, so copies of one key
        # do not pile up in one task.
        keys = keys.distinct()
    return join_on_counted_side(target, keys, F.col(key) == F.col("_batch_key"), "left_anti", batch_rows, limit)


def append_rows(kept: DataFrame, batch: DataFrame) -> DataFrame:
    """The kept target rows followed by the batch, matched by column name."""
    return kept.unionByName(batch)


@dataclass
class LoadResult:
    table: str
    extracted: int
    rows: int
    data: DataFrame = field(repr=False)


def load_incremental(source: DataFrame, target: DataFrame | None, key: str, store: Warehouse, table: str,
                     limit: int = BROADCAST_ROW_LIMIT) -> LoadResult:
    """Load ``source`` into the raw copy ``target`` and store the new copy as ``table``.

    The batch is written once (a snapshot of the source at extract time) and
    then counted, anti-joined and appended from the stored files, so a source
    that changes during the load, or a lost executor, cannot make the three
    steps disagree. An empty batch writes nothing and reports 0. With no
    target at all (a first load) the source is written once as the new table.
    """
    if target is None:
        # An absent target: the batch is the whole source and is the new table,
        # so it is written once instead of as a batch and then again as the table.
        new = store.write(extract_full(source), table)
        rows = new.count()
        return LoadResult(table, rows, rows, new)
    wm = table_watermark(target, key)
    batch = store.write(extract_incremental(source, key, wm), f"_batch_{table}")
    extracted = batch.count()
    schema = source.schema
    if extracted == 0:
        current = align_columns(target, schema)
        return LoadResult(table, 0, current.count(), current)
    kept = delete_by_key(align_columns(target, schema), batch, key, extracted, limit)
    new = store.write(append_rows(kept, batch), table)
    return LoadResult(table, extracted, new.count(), new)


class LoadErrors(RuntimeError):
    def __init__(self, errors: dict[str, BaseException], results: list[LoadResult]):
        names = ", ".join(f"{t}: {e}" for t, e in errors.items())
        super().__init__(f"{len(errors)} table load(s) failed: {names}")
        self.errors = errors
        self.results = results


LOAD_REPORT_SCHEMA = "tabela string, linhas_extraidas bigint, linhas_destino bigint"


def load_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame([(r.table, r.extracted, r.rows) for r in results], LOAD_REPORT_SCHEMA)


def load_all_tables(spark: SparkSession, source, tables: dict[str, str], targets: dict[str, DataFrame | Callable[[], DataFrame] | None],
                    store: Warehouse, parallelism: int = 4, raise_on_error: bool = True):
    """Load each table independently, a few at a time; one failing does not stop the others.

    ``tables`` maps each source table to its key; ``targets`` gives each raw
    copy, or a function that reads it when its turn comes (absent or None: empty). Returns the per-table results in the order
    of ``tables``; when any failed, raises ``LoadErrors`` after the others
    finished (or returns them alongside when ``raise_on_error`` is False).
    """

    def one(name: str) -> LoadResult:
        target = targets.get(name)
        return load_incremental(source.read(name), target() if callable(target) else target, tables[name], store, name)

    results: dict[str, LoadResult] = {}
    errors: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(one, name) for name in tables}
        for name, fut in futures.items():
            try:
                results[name] = fut.result()
            except Exception as exc:  # reported per table
                errors[name] = exc
    ordered = [results[n] for n in tables if n in results]
    if errors and raise_on_error:
        raise LoadErrors(errors, ordered)
    return (ordered, errors) if not raise_on_error else ordered
