"""Warehouse-wide jobs: full refresh and the incremental fact builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlake.jobs.common import models, source
from carlake.operators import merge, partitioned
from carlake.plans import dimensions, facts, mart_updates, marts, refresh, staging
from carlake.plans.warehouse import Models
from carlake.sources.tables import LOADED_SALES


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild from the raw tables, checks in report-only mode; row count per model."""
    m = models(spark, source_dir, "refresh_warehouse", stored=True)
    result = refresh.refresh_warehouse(spark, m, report_only=True)
    return refresh.counts_frame(spark, result.counts, "modelo")


def previous_fact(spark: SparkSession, source_dir: str, m: Models) -> DataFrame:
    """The fact as the previous run stored it: built over the warehouse copy of the sales."""
    earlier = Models(source(spark, source_dir), raw_overrides={"vendas": m.source.read(LOADED_SALES)})
    earlier.use_dimensions(m, ["dim_veiculos", "dim_concessionarias", "dim_vendedores", "dim_clientes"])
    return m.store.write(earlier.full_fact(), "fct_vendas_anterior")


def _incremental(spark: SparkSession, source_dir: str, label: str):
    m = models(spark, source_dir, label)
    stored = previous_fact(spark, source_dir, m)
    return m, stored


def fct_vendas_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's fact merged into the stored one on venda_id (stored in a new version)."""
    m, stored = _incremental(spark, source_dir, "fct_vendas_incremental")
    return refresh.merge_fact(m.full_fact(), stored, m.store)


def fact_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """The changed fact rows the incremental merge would apply."""
    m, stored = _incremental(spark, source_dir, "fact_delta")
    return merge.fact_delta(m.full_fact(), stored)


def incremental_vs_full_fact_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales on which the incrementally merged fact and a full rebuild disagree."""
    m, stored = _incremental(spark, source_dir, "fact_drift")
    merged = refresh.merge_fact(m.full_fact(), stored, m.store)
    full = m.store.write(m.full_fact(), "fct_vendas_completo")
    return refresh.distinct_differences(merged, full, "venda_id")


def refresh_marts_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five marts after a load, updated from the changed sales and the measures stored with the marts."""
    m, stored_fact = _incremental(spark, source_dir, "refresh_marts_incremental")
    measures = m.store.write(mart_updates.key_measures(stored_fact), "medidas")
    stored = mart_updates.all_rows({name: m.store.write(mart, name) for name, mart in mart_updates.marts_from_measures(measures, m).items()})

    delta = m.store.write(merge.fact_delta(m.full_fact(), stored_fact).distinct(), "_delta_fct_vendas")
    merge.check_delta_keys(delta, "venda_id")
    replaced = mart_updates.earlier_rows(stored_fact, delta, delta.count())
    measures = m.store.write(mart_updates.updated_measures(measures, replaced, delta), "medidas")
    updated = mart_updates.all_rows({name: m.store.write(mart, name) for name, mart in mart_updates.marts_from_measures(measures, m).items()})
    return mart_updates.with_changes(updated, stored)


# Reference SQL (DuckDB) for the incremental fact queries. P is the fact over
# the warehouse copy of the sales, M the fact over today's sales.
FCT_VENDAS_SQL_OVER_COPY = facts.FCT_VENDAS_SQL.replace("FROM vendas\n", f"FROM {LOADED_SALES}\n")

FACT_DELTA_SQL = f"""
SELECT m.* FROM ({facts.FCT_VENDAS_SQL}) m
WHERE m.data_atualizacao >= (SELECT coalesce(max(data_atualizacao), TIMESTAMP '1900-01-01') FROM ({FCT_VENDAS_SQL_OVER_COPY}))
"""

FCT_VENDAS_INCREMENTAL_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({FACT_DELTA_SQL})), p AS ({FCT_VENDAS_SQL_OVER_COPY})
SELECT * FROM p WHERE venda_id NOT IN (SELECT venda_id FROM d)
UNION ALL
SELECT * FROM d
"""

INCREMENTAL_VS_FULL_FACT_DRIFT_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM ({FCT_VENDAS_INCREMENTAL_SQL})), c AS (SELECT DISTINCT * FROM ({facts.FCT_VENDAS_SQL}))
SELECT DISTINCT venda_id, 'so_incremental' AS lado FROM i WHERE venda_id NOT IN (SELECT venda_id FROM c)
UNION ALL
SELECT DISTINCT venda_id, 'so_completo' FROM c WHERE venda_id NOT IN (SELECT venda_id FROM i)
UNION ALL
SELECT DISTINCT i.venda_id, 'diferente' FROM i JOIN c ON i.venda_id = c.venda_id
WHERE (i.veiculo_id, i.concessionaria_id, i.vendedor_id, i.cliente_id, i.valor_venda, i.data_venda,
       i.data_inclusao, i.data_atualizacao) IS DISTINCT FROM
      (c.veiculo_id, c.concessionaria_id, c.vendedor_id, c.cliente_id, c.valor_venda, c.data_venda,
       c.data_inclusao, c.data_atualizacao)
"""

REFRESH_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS modelo, count(*) AS linhas FROM ({getattr(staging, name.upper() + '_SQL')})"
     for name in staging.STAGING]
    + [f"SELECT '{name}' AS modelo, count(*) AS linhas FROM ({getattr(dimensions, name.upper() + '_SQL')})"
       for name in dimensions.DIMENSIONS]
    + [f"SELECT 'fct_vendas' AS modelo, count(*) AS linhas FROM ({facts.FCT_VENDAS_SQL})"]
    + [f"SELECT '{name}' AS modelo, count(*) AS linhas FROM ({sql})" for name, sql in (
        ("analise_vendas_concessionaria", marts.DEALERSHIP_SALES_SQL),
        ("analise_vendas_vendedor", marts.SELLER_SALES_SQL),
        ("analise_vendas_veiculo", marts.VEHICLE_SALES_SQL),
        ("analise_vendas_temporal", marts.MONTHLY_SALES_SQL),
        ("analise_vendas_regional", marts.REGIONAL_SALES_SQL),
    )]
)


def fct_vendas_incremental_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental fact merge on a table partitioned by month of sale.

    The stored fact (over the warehouse copy of the sales) is written
    partitioned by month; the merge rewrites only the months the delta touches.
    """
    m, stored = _incremental(spark, source_dir, "fct_vendas_incremental_partitioned")
    table = partitioned.PartitionedTable(m.store, "fct_vendas_por_mes", partitioned.month_partition(), stored.schema)
    table.replace(stored, set())
    return partitioned.merge_by_month(m.full_fact(), table)


FCT_VENDAS_INCREMENTAL_PARTITIONED_SQL = FCT_VENDAS_INCREMENTAL_SQL


def _marts_over(fact: str) -> str:
    """The measures of the five marts over another fact."""
    parts = []
    for name, sql, key in (
        ("analise_vendas_concessionaria", marts.DEALERSHIP_SALES_SQL, "id"), ("analise_vendas_vendedor", marts.SELLER_SALES_SQL, "id"),
        ("analise_vendas_veiculo", marts.VEHICLE_SALES_SQL, "id"), ("analise_vendas_temporal", marts.MONTHLY_SALES_SQL, None),
        ("analise_vendas_regional", marts.REGIONAL_SALES_SQL, "cidade_id")):
        ids = f"{key} AS id, CAST(NULL AS TIMESTAMP) AS mes_venda" if key else "CAST(NULL AS BIGINT) AS id, mes_venda"
        parts.append(f"SELECT '{name}' AS mart, {ids}, quantidade_vendas, faturamento, faturamento_medio FROM ({sql.replace(facts.FCT_VENDAS_SQL, fact)})")
    return "\nUNION ALL\n".join(parts)


REFRESH_MARTS_INCREMENTAL_SQL = f"""
WITH stored_fact AS MATERIALIZED ({FCT_VENDAS_SQL_OVER_COPY}), merged_fact AS MATERIALIZED ({FCT_VENDAS_INCREMENTAL_SQL}),
a AS ({_marts_over("SELECT * FROM stored_fact")}), b AS ({_marts_over("SELECT * FROM merged_fact")})
SELECT b.*, a.mart IS NULL OR a.quantidade_vendas <> b.quantidade_vendas OR a.faturamento IS DISTINCT FROM b.faturamento AS alterada
FROM b LEFT JOIN a ON a.mart = b.mart AND a.id IS NOT DISTINCT FROM b.id AND a.mes_venda IS NOT DISTINCT FROM b.mes_venda
"""
