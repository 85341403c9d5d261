"""Jobs that build one warehouse model from the raw tables.

Staging models are exposed as views. Dimensions, the fact and the marts are
stored as tables; a mart job builds its upstream models lazily inside one plan
and stores only the mart. Marts are returned in their report order (stored
files promise no order, so the order is applied when reading).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.jobs.common import materialize_view, models
from carlake.operators import measures


def _view(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return materialize_view(models(spark, source_dir, name).stg(name), name)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    m = models(spark, source_dir, name)
    return m.store.write(m.model(name), name)


def report_order(name: str, df: DataFrame) -> DataFrame:
    if name == "analise_vendas_temporal":
        return df.orderBy(F.col("mes_venda").asc_nulls_last())
    if name == "analise_vendas_regional":
        return df.orderBy("estado_id", "cidade_id")
    return measures.by_revenue(df)


def _mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return report_order(name, _table(spark, source_dir, name))


def stg_estados(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "stg_estados")


def stg_cidades(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "stg_cidades")


def stg_concessionarias(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "stg_concessionarias")


def stg_vendedores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "stg_vendedores")


def stg_clientes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "stg_clientes")


def stg_veiculos(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "stg_veiculos")


def stg_vendas(spark: SparkSession, source_dir: str) -> DataFrame:
    return _view(spark, source_dir, "stg_vendas")


def dim_estados(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "dim_estados")


def dim_cidades(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "dim_cidades")


def dim_concessionarias(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "dim_concessionarias")


def dim_vendedores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "dim_vendedores")


def dim_clientes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "dim_clientes")


def dim_veiculos(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "dim_veiculos")


def fct_vendas(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "fct_vendas")


def analise_vendas_concessionaria(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "analise_vendas_concessionaria")


def analise_vendas_vendedor(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "analise_vendas_vendedor")


def analise_vendas_veiculo(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "analise_vendas_veiculo")


def analise_vendas_temporal(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "analise_vendas_temporal")


def analise_vendas_regional(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "analise_vendas_regional")
