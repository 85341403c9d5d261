"""Load jobs: watermarks, extracts and incremental loads of the raw copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.jobs.common import run_warehouse, source, store
from carlake.operators import incremental
from carlake.operators.partitioned import PartitionedTable
from carlake.plans import diagnostics, history, versions
from carlake.plans.dimensions import DIMENSIONS
from carlake.plans.warehouse import Models
from carlake.sources.tables import LOADED_COPIES, LOADED_SALES, SOURCE_TABLES

# When the load before today's took the raw copies, and when today's read the source.
PREVIOUS_LOAD, SOURCE_READ = "2024-12-01 00:00:00", "2025-01-01 00:00:00"


def table_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watermark of each of the eight tables taken as a load target (key = first column)."""
    src = source(spark, source_dir)
    frames = []
    for name in list(SOURCE_TABLES) + [LOADED_SALES]:
        df = src.read(name)
        frames.append(incremental.watermark_frame(df, df.columns[0]).select(F.lit(name).alias("tabela"), "*"))
    return reduce(DataFrame.unionByName, frames)


def extract_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales rows the next load takes, given the warehouse copy's watermark."""
    src = source(spark, source_dir)
    wm = incremental.table_watermark(src.read(LOADED_SALES), "id_vendas")
    return incremental.extract_incremental(src.read("vendas"), "id_vendas", wm)


def load_vendas(spark: SparkSession, source_dir: str, label: str = "load_vendas") -> incremental.LoadResult:
    src = source(spark, source_dir)
    return incremental.load_incremental(
        src.read("vendas"), src.read(LOADED_SALES), "id_vendas", run_warehouse(spark, label), LOADED_SALES
    )


def load_vendas_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales copy after one daily incremental load (stored in a new version)."""
    return load_vendas(spark, source_dir).data


KEYS_PER_RANGE = 100_000


def key_range(key: str = "id_vendas", width: int = KEYS_PER_RANGE) -> Column:
    """The greatest multiple of ``width`` that is not above the key."""
    return F.col(key) - F.pmod(F.col(key), F.lit(width))


def load_vendas_by_key_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily load into a sales copy stored by key range: only ranges that hold batch keys are written.

    ``regravada`` marks the rows of rewritten ranges. The plain copy is first laid out in ranges.
    """
    src, store = source(spark, source_dir), run_warehouse(spark, "load_vendas_by_key_range")
    sales = src.read("vendas")
    table = PartitionedTable(store, "vendas_por_faixa", key_range(), sales.schema)
    table.replace(incremental.align_columns(src.read(LOADED_SALES), sales.schema), set())
    batch = store.write(incremental.extract_incremental(sales, "id_vendas", incremental.table_watermark(table.read(), "id_vendas")), "_batch_vendas")
    rewritten = table.replace_keys(batch, "id_vendas", batch.count(), key_stays=True)
    new, old = table.read(only=rewritten), table.read(without=rewritten)
    return new.withColumn("regravada", F.lit(True)).unionByName(old.withColumn("regravada", F.lit(False))).select(
        *sales.columns, key_range().alias("faixa"), "regravada")


def reconcile_vendas_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales copy brought in line with the source, deleted sales marked; stored beside the old copy.

    How many sales were added, changed or marked is stored as ``resumo``.
    """
    src, store = source(spark, source_dir), run_warehouse(spark, "reconcile_vendas_copy")
    sales, copy = src.read("vendas"), src.read(LOADED_SALES)
    store.write(diagnostics.load_reconciliation(sales, copy, 0, None).select("categoria", "chaves"), "resumo")
    return store.write(history.reconcile_copy(sales, copy), LOADED_SALES)


def dimension_histories(spark: SparkSession, source_dir: str, since: str = PREVIOUS_LOAD, until: str = SOURCE_READ) -> dict[str, DataFrame]:
    """Every version of each dimension's rows, one stored table for each dimension.

    The history begins with the dimensions of the raw copies, as the load at
    ``since`` left them, and is then carried on to the source as read at ``until``.
    """
    src, store = source(spark, source_dir), run_warehouse(spark, "dimension_history")
    today = Models(src)
    earlier = Models(src, raw_overrides={table: src.read(copy) for table, copy in LOADED_COPIES.items() if table != "vendas"})
    histories = {}
    for name in DIMENSIONS:
        key = DIMENSIONS[name][2]
        begun = versions.first_versions(earlier.dim(name), key)
        histories[name] = store.write(versions.next_versions(begun, today.dim(name), key, since, until), f"historico_{name}")
    return histories


def dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each dimension row with its period of validity and what changed."""
    return versions.history_report(dimension_histories(spark, source_dir))


def sales_as_of_sale_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with names, places and list price as they were on the day of sale; stored as a table."""
    fact = Models(source(spark, source_dir)).full_fact()
    return store(spark, versions.sales_as_of_sale_date(fact, dimension_histories(spark, source_dir)), "vendas_na_data")


def initial_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the seven tables into empty raw copies: every row is taken."""
    results = incremental.load_all_tables(
        spark, source(spark, source_dir), SOURCE_TABLES, {}, run_warehouse(spark, "initial_full_load")
    )
    return incremental.load_report(spark, results)


# Reference SQL (DuckDB) for the load queries.
_CHANGED = "coalesce(data_atualizacao, data_inclusao)"

TABLE_WATERMARK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS tabela, coalesce(max({key}), 0) AS max_id, max({_CHANGED}) AS max_updated_at FROM {name}"
    for name, key in list(SOURCE_TABLES.items()) + [(LOADED_SALES, "id_vendas")]
)

_SALES_WATERMARK_SQL = f"(SELECT coalesce(max(id_vendas), 0) AS max_id, max({_CHANGED}) AS max_ts FROM {LOADED_SALES})"

DIMENSION_HISTORY_SQL = versions.dimension_history_sql(PREVIOUS_LOAD, SOURCE_READ)
SALES_AS_OF_SALE_DATE_SQL = versions.sales_as_of_sale_date_sql(PREVIOUS_LOAD, SOURCE_READ)

EXTRACT_INCREMENTAL_SQL = f"""
SELECT v.* FROM vendas v, {_SALES_WATERMARK_SQL} w
WHERE w.max_ts IS NULL OR v.id_vendas > w.max_id OR coalesce(v.data_atualizacao, v.data_inclusao) >= w.max_ts
"""

LOAD_VENDAS_INCREMENTAL_SQL = f"""
WITH b AS ({EXTRACT_INCREMENTAL_SQL})
SELECT id_vendas, id_veiculos, id_concessionarias, id_vendedores, id_clientes, valor_pago, data_venda,
       data_inclusao, data_atualizacao, observacao
FROM {LOADED_SALES} t WHERE t.id_vendas NOT IN (SELECT id_vendas FROM b)
UNION ALL
SELECT * FROM b
"""

LOAD_VENDAS_BY_KEY_RANGE_SQL = f"""
WITH b AS ({EXTRACT_INCREMENTAL_SQL}), n AS ({LOAD_VENDAS_INCREMENTAL_SQL})
SELECT *, id_vendas // {KEYS_PER_RANGE} * {KEYS_PER_RANGE} AS faixa,
       id_vendas // {KEYS_PER_RANGE} IN (SELECT id_vendas // {KEYS_PER_RANGE} FROM b) AS regravada FROM n
"""

INITIAL_FULL_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS tabela, count(*) AS linhas_extraidas, count(*) AS linhas_destino FROM {name}"
    for name in SOURCE_TABLES
)
