"""Sales measures computed in two phases so joins see pre-aggregated rows.

``partial`` groups the fact by the key it will be joined on; ``final`` merges
the partial rows by the report's columns. Counts and sums merge exactly, and
the mean is the merged sum over the merged count of non-NULL amounts, so the
result equals aggregating after the join, including when a dimension key
repeats. Joining a few thousand partial rows instead of every sale keeps the
sales out of the join shuffles entirely, and the partial aggregate itself is
combined map-side, so a hot key (one dealership with a tenth of all sales)
costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(20,2)"


def partial(fact: DataFrame, keys: list[str | Column], amount: str = "valor_venda", counted: str = "venda_id") -> DataFrame:
    """Partial measures by the keys; ``fact`` may also hold partial measures, which are then added up."""
    if "_n" in fact.columns:
        return fact.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("_n", "_s", "_c")])
    return fact.groupBy(*keys).agg(
        F.count(counted).alias("_n"),
        F.sum(amount).alias("_s"),
        F.count(amount).alias("_c"),
    )


def mean_of(total: Column, count: Column) -> Column:
    """Mean of the non-NULL amounts; NULL when there are none."""
    return F.when(count > 0, total.cast("double") / count)


def final(parts: DataFrame, keys: list[str | Column], with_mean: bool = True) -> DataFrame:
    aggs = [
        F.sum("_n").cast("bigint").alias("quantidade_vendas"),
        F.sum("_s").cast(REVENUE_TYPE).alias("faturamento"),
    ]
    if with_mean:
        aggs.append(mean_of(F.sum("_s"), F.sum("_c")).alias("faturamento_medio"))
    return parts.groupBy(*keys).agg(*aggs)


def direct(fact: DataFrame, keys: list[str | Column], amount: str = "valor_venda", counted: str = "venda_id",
           with_mean: bool = True) -> DataFrame:
    """Measures grouped straight from the fact, or from partial measures (no join in between)."""
    if "_n" in fact.columns:
        return final(fact, keys, with_mean)
    aggs = [
        F.count(counted).alias("quantidade_vendas"),
        F.sum(amount).cast(REVENUE_TYPE).alias("faturamento"),
    ]
    if with_mean:
        aggs.append(mean_of(F.sum(amount), F.count(amount)).alias("faturamento_medio"))
    return fact.groupBy(*keys).agg(*aggs)


def by_revenue(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Highest revenue first, NULL revenue before all, ties by id."""
    return df.orderBy(F.col("faturamento").desc_nulls_first(), F.col(id_col).asc_nulls_last())
