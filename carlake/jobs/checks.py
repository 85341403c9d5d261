"""Data-quality jobs over the warehouse models built from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlake.jobs.common import models
from carlake.operators import quality
from carlake.plans import dimensions, facts, staging
from carlake.plans.refresh import checked_models


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 56 declared checks with their failure counts; the report is stored."""
    m = models(spark, source_dir, "quality_report")
    return m.store.write(quality.quality_report(spark, checked_models(m)), "quality_report")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(checked_models(models(spark, source_dir, "check_not_null")))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(checked_models(models(spark, source_dir, "check_unique")))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_relationships(checked_models(models(spark, source_dir, "check_relationships")))


# Reference SQL (DuckDB) for the checks, generated from the declared check list.
_MODEL_SQL = {
    **{name: getattr(staging, name.upper() + "_SQL") for name in staging.STAGING},
    **{name: getattr(dimensions, name.upper() + "_SQL") for name in dimensions.DIMENSIONS},
    "fct_vendas": facts.FCT_VENDAS_SQL,
}
_FIRST_COLUMN = {
    "stg_estados": "id_estados", "stg_cidades": "id_cidades", "stg_concessionarias": "id_concessionarias",
    "stg_vendedores": "id_vendedores", "stg_clientes": "id_clientes", "stg_veiculos": "id_veiculos",
    "stg_vendas": "id_vendas", "dim_estados": "estado_id", "dim_cidades": "cidade_id",
    "dim_concessionarias": "concessionaria_id", "dim_vendedores": "vendedor_id", "dim_clientes": "cliente_id",
    "dim_veiculos": "veiculo_id", "fct_vendas": "venda_id",
}
_WITH_MODELS = "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in _MODEL_SQL.items())

CHECK_NOT_NULL_SQL = _WITH_MODELS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c.model}' AS modelo, '{c.column}' AS coluna, CAST({_FIRST_COLUMN[c.model]} AS BIGINT) AS chave "
    f"FROM {c.model} WHERE {c.column} IS NULL"
    for c in quality.WAREHOUSE_CHECKS if c.test == "not_null"
)

CHECK_UNIQUE_SQL = _WITH_MODELS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c.model}' AS modelo, '{c.column}' AS coluna, CAST({c.column} AS BIGINT) AS valor, count(*) AS ocorrencias "
    f"FROM {c.model} WHERE {c.column} IS NOT NULL GROUP BY {c.column} HAVING count(*) > 1"
    for c in quality.WAREHOUSE_CHECKS if c.test == "unique"
)

CHECK_RELATIONSHIPS_SQL = _WITH_MODELS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c.model}' AS modelo, '{c.column}' AS coluna, CAST({c.column} AS BIGINT) AS valor, count(*) AS linhas "
    f"FROM {c.model} WHERE {c.column} IS NOT NULL "
    f"AND {c.column} NOT IN (SELECT {c.parent_column} FROM {c.parent_model} WHERE {c.parent_column} IS NOT NULL) "
    f"GROUP BY {c.column}"
    for c in quality.WAREHOUSE_CHECKS if c.test == "relationships"
)


def _failures_sql(c: quality.Check) -> str:
    if c.test == "not_null":
        return f"SELECT count(*) FROM {c.model} WHERE {c.column} IS NULL"
    if c.test == "unique":
        return (f"SELECT count(*) FROM (SELECT {c.column} FROM {c.model} WHERE {c.column} IS NOT NULL "
                f"GROUP BY {c.column} HAVING count(*) > 1)")
    return (f"SELECT count(*) FROM {c.model} WHERE {c.column} IS NOT NULL AND {c.column} NOT IN "
            f"(SELECT {c.parent_column} FROM {c.parent_model} WHERE {c.parent_column} IS NOT NULL)")


QUALITY_REPORT_SQL = _WITH_MODELS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c.model}' AS modelo, '{c.column}' AS coluna, '{c.test}' AS teste, ({_failures_sql(c)}) AS falhas"
    for c in quality.WAREHOUSE_CHECKS
)
