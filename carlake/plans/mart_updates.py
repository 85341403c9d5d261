"""Marts brought up to date from the changed sales alone.

What the marts need of the sales is stored beside them: count, sum and number
of amounts for each dealership, seller, vehicle and month. After a load, the
earlier rows of the changed sales are taken off these measures and their new rows
added. The marts are then built from the measures, which have as many rows as
there are keys, so sales that did not change are not read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlake.functions import month_start
from carlake.operators.joins import join_on_counted_side
from carlake.plans import marts
from carlake.plans.warehouse import MART_NAMES, Models

KEYS = ("concessionaria_id", "vendedor_id", "veiculo_id", "data_venda")
_KEY_OF_MART = dict(zip(MART_NAMES, ("concessionaria_id", "vendedor_id", "veiculo_id", "data_venda", "concessionaria_id"), strict=True))
MART_SCHEMA = ("mart", "id", "mes_venda", "quantidade_vendas", "faturamento", "faturamento_medio")


def key_measures(fact: DataFrame) -> DataFrame:
    """(por, the keys, measures): the measures of the sales by each key in turn; ``por`` names the key, the others are null.

    All four groupings are made in one pass; months stand at their first day.
    """
    month = fact.withColumn("data_venda", month_start("data_venda"))

    def only(key: str) -> Column:
        return F.struct(F.lit(key).alias("por"), *[(F.col(k) if k == key else F.lit(None).cast(month.schema[k].dataType)).alias(k) for k in KEYS])

    each = month.select("venda_id", "valor_venda", F.explode(F.array(*map(only, KEYS))).alias("by")).select("venda_id", "valor_venda", "by.*")
    return each.groupBy("por", *KEYS).agg(F.count("venda_id").alias("_n"), F.sum("valor_venda").alias("_s"), F.count("valor_venda").alias("_c"))


def updated_measures(measures: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """The measures after the fact rows ``removed`` were replaced by those ``added``. Keys left without sales go."""
    less = key_measures(removed).select("por", *KEYS, *[(-F.col(c)).alias(c) for c in ("_n", "_s", "_c")])
    changed = measures.unionByName(less).unionByName(key_measures(added)).groupBy("por", *KEYS).agg(*[F.sum(c).alias(c) for c in ("_n", "_s", "_c")])
    return changed.where("_n > 0").withColumn("_s", F.when(F.col("_c") > 0, F.col("_s")))


def earlier_rows(stored_fact: DataFrame, delta: DataFrame, delta_rows: int) -> DataFrame:
    """The stored rows of the sales in ``delta``, repeats included."""
    keys = delta.select(F.col("venda_id").alias("_key")).distinct()
    return join_on_counted_side(stored_fact, keys, F.col("venda_id") == F.col("_key"), "left_semi", delta_rows)


def marts_from_measures(measures: DataFrame, models: Models) -> dict[str, DataFrame]:
    """The five marts, with the dimensions of ``models``."""
    def of(name: str) -> DataFrame:
        return measures.where(F.col("por") == _KEY_OF_MART[name])

    places = [models.dim(name) for name in ("dim_concessionarias", "dim_cidades", "dim_estados")]
    sellers, vehicles = models.dim("dim_vendedores"), models.dim("dim_veiculos")
    by_dealership, by_seller, by_vehicle, by_month, by_region = MART_NAMES
    return {
        by_dealership: marts.analise_vendas_concessionaria(of(by_dealership), *places),
        by_seller: marts.analise_vendas_vendedor(of(by_seller), sellers, places[0]),
        by_vehicle: marts.analise_vendas_veiculo(of(by_vehicle), vehicles),
        by_month: marts.analise_vendas_temporal(of(by_month)),
        by_region: marts.analise_vendas_regional(of(by_region), *places),
    }


def all_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The measures of all marts in one table, as ``MART_SCHEMA`` lists them."""
    parts = []
    for name, mart in tables.items():
        key = next((c for c in ("id", "cidade_id") if c in mart.columns), None)
        parts.append(mart.select(
            F.lit(name).alias("mart"), (F.col(key) if key else F.lit(None)).cast("bigint").alias("id"),
            (F.lit(None) if key else F.col("mes_venda")).cast("timestamp_ntz").alias("mes_venda"), *MART_SCHEMA[3:]))
    return reduce(DataFrame.unionByName, parts)


def with_changes(updated: DataFrame, stored: DataFrame) -> DataFrame:
    """The updated rows with ``alterada``: whether count or revenue differ from the stored row, or there was none."""
    before = stored.select(F.col("mart").alias("_mart"), F.col("id").alias("_id"), F.col("mes_venda").alias("_month"),
                           F.struct("quantidade_vendas", "faturamento").alias("_before"))
    joined = updated.join(
        before, (F.col("mart") == F.col("_mart")) & F.col("id").eqNullSafe(F.col("_id")) & F.col("mes_venda").eqNullSafe(F.col("_month")), "left")
    return joined.select(*MART_SCHEMA, (~F.col("_before").eqNullSafe(F.struct("quantidade_vendas", "faturamento"))).alias("alterada"))
