"""Whole-warehouse runs: the full refresh and the incremental fact build.

The refresh builds, in dependency order, the seven staging views, the six
dimensions (stored), the fact (stored), runs the 56 checks (report stored)
and only then the five marts (stored). By default a failing check stops the
run before any mart is written; ``report_only`` records failures and goes on.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.operators import quality
from carlake.operators.incremental import load_all_tables
from carlake.operators.merge import check_delta_keys, fact_delta, merge_upsert, sync_columns
from carlake.plans import dimensions, staging
from carlake.plans.warehouse import MART_NAMES, Models
from carlake.sources.store import Warehouse
from carlake.sources.tables import SOURCE_TABLES

@dataclass
class RefreshResult:
    counts: list[tuple[str, int]]
    report: DataFrame
    models: Models


def checked_models(m: Models) -> dict[str, DataFrame]:
    return {name: m.model(name) for name in quality.CHECKED_MODELS}


def merge_fact(model: DataFrame, stored: DataFrame | None, store: Warehouse, name: str = "fct_vendas",
               key: str = "venda_id") -> DataFrame:
    """Incremental fact build: the full model on a first run, else delta + schema sync + merge.

    The delta is written once, then checked (NULL or conflicting keys raise),
    counted and merged from the stored files. The merged table goes to a new
    version folder; the stored one is not touched.
    """
    if stored is None:
        return store.write(model, name)
    delta = store.write(fact_delta(model, stored), f"_delta_{name}")
    check_delta_keys(delta, key)
    delta_rows = delta.count()
    synced = sync_columns(stored, model.schema)
    merged = merge_upsert(synced, delta, key, delta_rows)
    return store.write(merged.select(*model.columns), name)


def refresh_warehouse(spark: SparkSession, m: Models, report_only: bool = False,
                      stored_fact: DataFrame | None = None, parallelism: int = 4) -> RefreshResult:
    """Build every model into ``m.store``; with ``stored_fact`` the fact is merged, not rebuilt."""
    counts: list[tuple[str, int]] = []
    counts += _concurrently([(name, lambda n=name: m.stg(n).count()) for name in staging.STAGING], parallelism)
    counts += _concurrently([(name, lambda n=name: m.dim(n).count()) for name in dimensions.DIMENSIONS], parallelism)
    if stored_fact is not None:
        m.use_fact(merge_fact(m.full_fact(), stored_fact, m.store))
    counts.append(("fct_vendas", m.fact().count()))
    report = m.store.write(quality.quality_report(spark, checked_models(m)), "quality_report")
    if not report_only:
        quality.raise_on_failures(report)
    counts += _concurrently([(name, lambda n=name: m.mart(n).count()) for name in MART_NAMES], parallelism)
    return RefreshResult(counts, report, m)


def _concurrently(steps: list[tuple[str, object]], parallelism: int) -> list[tuple[str, int]]:
    """Run independent model builds as concurrent Spark jobs; results keep the listed order.

    Models of one layer do not read each other, and each is a small job that
    leaves most of the cluster idle, so submitting them together shortens
    the refresh without changing any result.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [(name, pool.submit(step)) for name, step in steps]
        return [(name, fut.result()) for name, fut in futures]


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(counts, f"{name_col} string, linhas bigint")


def distinct_differences(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys present on one side only, or on both with different rows (NULLs equal).

    Rows are compared by two 64-bit hashes, so one aggregation of short rows by key
    finds all three cases. A key on both sides differs as soon as its rows are not all
    equal. NULL keys equal nothing.
    """
    both = left.withColumn("_left", F.lit(True)).unionByName(right.withColumn("_left", F.lit(False)))
    # A hash passes over NULLs, so which columns are NULL is hashed too.
    values = [part for c in left.columns if c != key for part in (F.col(c), F.col(c).isNull())]
    keys = both.select(key, "_left", *[F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (0, 1)]).groupBy(key).agg(
        F.bool_or("_left").alias("in_left"), F.bool_or(~F.col("_left")).alias("in_right"),
        *[(F.min(f"_hash{seed}") != F.max(f"_hash{seed}")).alias(f"differ{seed}") for seed in (0, 1)])
    matched = F.col(key).isNotNull() & F.col("in_left") & F.col("in_right")
    sides = F.when(matched, F.array(F.when(F.col("differ0") | F.col("differ1"), "diferente"))).otherwise(
        F.array(F.when(F.col("in_left"), "so_incremental"), F.when(F.col("in_right"), "so_completo")))
    return keys.select(key, F.explode(F.array_compact(sides)).alias("lado"))


def daily_run(spark: SparkSession, source, store: Warehouse, targets: dict[str, DataFrame | None] | None = None,
              previous_fact: DataFrame | None = None, report_only: bool = True) -> list[tuple[str, int]]:
    """The whole daily run: load the seven tables, then refresh with the fact merged.

    By default the load targets are the raw copies the warehouse holds and the
    stored fact is its current ``fct_vendas``, so calling this once a day on
    the same warehouse is the daily cycle (the first day loads and builds in
    full). Returns one (step, rows) pair per step: ``carga_<table>`` with the
    rows extracted, then each model with its row count.
    """
    if targets is None:
        targets = {name: store.read(name) if store.exists(name) else None for name in SOURCE_TABLES}
    if previous_fact is None and store.exists("fct_vendas"):
        previous_fact = store.read("fct_vendas")
    results = load_all_tables(spark, source, SOURCE_TABLES, targets, store)
    m = Models(source, store, stored=True, raw_overrides={r.table: r.data for r in results})
    refreshed = refresh_warehouse(spark, m, report_only=report_only, stored_fact=previous_fact)
    return [(f"carga_{r.table}", r.extracted) for r in results] + refreshed.counts
