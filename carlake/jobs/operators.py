"""Jobs exposing single load and merge operators over the sales tables.

Each runs one operator of the incremental load or the fact merge on its own,
with the sales source (``vendas``) and the warehouse copy
(``vendas_carregadas``) as inputs, so it can be inspected or reused alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlake.jobs.common import materialize_view as expose_view
from carlake.jobs.common import models, run_warehouse, source
from carlake.jobs.refresh import FCT_VENDAS_INCREMENTAL_SQL, previous_fact
from carlake.operators import incremental, merge
from carlake.plans import facts, staging
from carlake.sources.tables import LOADED_SALES

KEY = "id_vendas"


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales source with its columns as found at run time."""
    return source(spark, source_dir).read("vendas")


def extract_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source row, as a load into an empty target takes them."""
    return incremental.extract_full(source(spark, source_dir).read("vendas"))


def _batch(spark: SparkSession, source_dir: str, label: str):
    src = source(spark, source_dir)
    target = src.read(LOADED_SALES)
    wm = incremental.table_watermark(target, KEY)
    store = run_warehouse(spark, label)
    batch = store.write(incremental.extract_incremental(src.read("vendas"), KEY, wm), "_batch")
    return src, target, batch, batch.count()


def delete_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the warehouse copy whose key is not in the next load's batch."""
    src, target, batch, n = _batch(spark, source_dir, "delete_by_key")
    return incremental.delete_by_key(incremental.align_columns(target, src.read("vendas").schema), batch, KEY, n)


def append_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The kept rows of the copy followed by the batch, matched by column name."""
    src, target, batch, n = _batch(spark, source_dir, "append_rows")
    kept = incremental.delete_by_key(incremental.align_columns(target, src.read("vendas").schema), batch, KEY, n)
    return incremental.append_rows(kept, batch)


def load_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """One incremental load of the sales copy, stored as a new version."""
    src = source(spark, source_dir)
    return incremental.load_incremental(
        src.read("vendas"), src.read(LOADED_SALES), KEY, run_warehouse(spark, "load_incremental"), LOADED_SALES
    ).data


def merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored fact with today's delta upserted on venda_id (not written)."""
    m = models(spark, source_dir, "merge_upsert")
    stored = previous_fact(spark, source_dir, m)
    delta = m.store.write(merge.fact_delta(m.full_fact(), stored), "_delta")
    merge.check_delta_keys(delta, "venda_id")
    return merge.merge_upsert(stored, delta, "venda_id", delta.count())


def materialize_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales staging model exposed as a session view, not stored."""
    m = models(spark, source_dir, "materialize_view")
    return expose_view(m.stg("stg_vendas"), "stg_vendas")


def materialize_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact stored as a table and read back."""
    m = models(spark, source_dir, "materialize_table")
    return m.store.write(m.full_fact(), "fct_vendas")


# Reference SQL (DuckDB).
SOURCE_SCAN_SQL = "SELECT * FROM vendas"
EXTRACT_FULL_SQL = "SELECT * FROM vendas"
DELETE_BY_KEY_SQL = f"""
WITH w AS (SELECT coalesce(max(id_vendas), 0) AS max_id,
                  max(coalesce(data_atualizacao, data_inclusao)) AS max_ts FROM {LOADED_SALES}),
b AS (SELECT v.id_vendas FROM vendas v, w WHERE w.max_ts IS NULL OR v.id_vendas > w.max_id
      OR coalesce(v.data_atualizacao, v.data_inclusao) >= w.max_ts)
SELECT id_vendas, id_veiculos, id_concessionarias, id_vendedores, id_clientes, valor_pago, data_venda,
       data_inclusao, data_atualizacao, observacao
FROM {LOADED_SALES} WHERE id_vendas NOT IN (SELECT id_vendas FROM b)
"""
MERGE_UPSERT_SQL = FCT_VENDAS_INCREMENTAL_SQL
MATERIALIZE_VIEW_SQL = staging.STG_VENDAS_SQL
MATERIALIZE_TABLE_SQL = facts.FCT_VENDAS_SQL
