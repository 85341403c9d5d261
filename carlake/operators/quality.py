"""Declared data-quality checks: not-null, unique and relationships.

A check passes when it finds nothing. Each kind is evaluated for all its
checks in one plan: every model is scanned once per kind, its checked
columns are tagged with their check and unioned, so a report over 14 models
costs three aggregations, not 56 separate ones. Failing rows are returned as
DataFrames and never collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    test: str  # "not_null", "unique" or "relationships"
    parent_model: str | None = None
    parent_column: str | None = None


def _keys_and_refs() -> list[Check]:
    checks: list[Check] = []

    def key(model: str, column: str) -> None:
        checks.append(Check(model, column, "not_null"))
        checks.append(Check(model, column, "unique"))

    def not_null(model: str, column: str) -> None:
        checks.append(Check(model, column, "not_null"))

    def ref(model: str, column: str, parent: str, parent_column: str) -> None:
        checks.append(Check(model, column, "not_null"))
        checks.append(Check(model, column, "relationships", parent, parent_column))

    key("stg_cidades", "id_cidades")
    not_null("stg_cidades", "id_estados")
    key("stg_clientes", "id_clientes")
    not_null("stg_clientes", "id_concessionarias")
    key("stg_concessionarias", "id_concessionarias")
    not_null("stg_concessionarias", "id_cidades")
    key("stg_estados", "id_estados")
    not_null("stg_estados", "sigla")
    key("stg_veiculos", "id_veiculos")
    not_null("stg_veiculos", "valor")
    key("stg_vendas", "id_vendas")
    for column in ("id_veiculos", "id_concessionarias", "id_vendedores", "id_clientes"):
        not_null("stg_vendas", column)
    key("stg_vendedores", "id_vendedores")
    not_null("stg_vendedores", "id_concessionarias")
    key("dim_cidades", "cidade_id")
    ref("dim_cidades", "estado_id", "dim_estados", "estado_id")
    key("dim_clientes", "cliente_id")
    ref("dim_clientes", "concessionaria_id", "dim_concessionarias", "concessionaria_id")
    key("dim_concessionarias", "concessionaria_id")
    ref("dim_concessionarias", "cidade_id", "dim_cidades", "cidade_id")
    key("dim_estados", "estado_id")
    not_null("dim_estados", "sigla")
    key("dim_veiculos", "veiculo_id")
    not_null("dim_veiculos", "valor_sugerido")
    key("dim_vendedores", "vendedor_id")
    ref("dim_vendedores", "concessionaria_id", "dim_concessionarias", "concessionaria_id")
    key("fct_vendas", "venda_id")
    ref("fct_vendas", "veiculo_id", "dim_veiculos", "veiculo_id")
    ref("fct_vendas", "concessionaria_id", "dim_concessionarias", "concessionaria_id")
    ref("fct_vendas", "vendedor_id", "dim_vendedores", "vendedor_id")
    ref("fct_vendas", "cliente_id", "dim_clientes", "cliente_id")
    return checks


# The 56 checks the warehouse declares over its staging, dimension and fact models.
WAREHOUSE_CHECKS: list[Check] = _keys_and_refs()

CHECKED_MODELS = sorted({c.model for c in WAREHOUSE_CHECKS} | {c.parent_model for c in WAREHOUSE_CHECKS if c.parent_model})


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _of(checks: list[Check], test: str) -> list[Check]:
    return [c for c in checks if c.test == test]


def _by_model(checks: list[Check]) -> dict[str, list[Check]]:
    grouped: dict[str, list[Check]] = {}
    for c in checks:
        grouped.setdefault(c.model, []).append(c)
    return grouped


def check_not_null(models: dict[str, DataFrame], checks: list[Check] = WAREHOUSE_CHECKS) -> DataFrame:
    """One row per model row whose checked column is NULL: (modelo, coluna, chave).

    Each model is scanned once for all its checked columns.
    """
    frames = []
    for model, cs in _by_model(_of(checks, "not_null")).items():
        df = models[model]
        key = F.col(df.columns[0]).cast("bigint")
        any_null = reduce(lambda a, b: a | b, [F.col(c.column).isNull() for c in cs])
        hits = F.array_compact(F.array(*[
            F.when(F.col(c.column).isNull(), F.struct(F.lit(model).alias("modelo"), F.lit(c.column).alias("coluna"),
                                                     key.alias("chave")))
            for c in cs
        ]))
        frames.append(df.where(any_null).select(F.explode(hits).alias("h")).select("h.*"))
    return _union(frames)


def _tagged_values(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """(modelo, coluna, valor) for every non-NULL checked value; one scan per model."""
    frames = []
    for model, cs in _by_model(checks).items():
        pairs = F.explode(F.array(*[
            F.struct(F.lit(model).alias("modelo"), F.lit(c.column).alias("coluna"), F.col(c.column).cast("bigint").alias("valor"))
            for c in cs
        ])).alias("t")
        frames.append(models[model].select(pairs).select("t.*"))
    return _union(frames).where(F.col("valor").isNotNull())


def check_unique(models: dict[str, DataFrame], checks: list[Check] = WAREHOUSE_CHECKS) -> DataFrame:
    """One row per non-NULL checked value occurring more than once: (modelo, coluna, valor, ocorrencias)."""
    return (
        _tagged_values(models, _of(checks, "unique"))
        .groupBy("modelo", "coluna", "valor")
        .agg(F.count(F.lit(1)).alias("ocorrencias"))
        .where(F.col("ocorrencias") > 1)
    )


def check_relationships(models: dict[str, DataFrame], checks: list[Check] = WAREHOUSE_CHECKS) -> DataFrame:
    """One row per non-NULL child value with no parent: (modelo, coluna, valor, linhas).

    Child values are counted per value first (combined map-side), so the
    anti-join sees distinct values, not every fact row.
    """
    refs = _of(checks, "relationships")
    children = (
        _tagged_values(models, refs)
        .groupBy("modelo", "coluna", "valor")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    parents = _union([
        models[c.parent_model].select(F.lit(c.model).alias("modelo"), F.lit(c.column).alias("coluna"),
                                      F.col(c.parent_column).cast("bigint").alias("valor"))
        for c in refs
    ]).where(F.col("valor").isNotNull())
    return children.join(parents, ["modelo", "coluna", "valor"], "left_anti")


def quality_report(spark: SparkSession, models: dict[str, DataFrame],
                   checks: list[Check] = WAREHOUSE_CHECKS) -> DataFrame:
    """One row per declared check with its failure count (0 when it passes).

    Not-null failures come from one aggregate per model (a single scan each);
    unique and relationships failures from the unioned checks above.
    """
    nulls = []
    for model in sorted({c.model for c in _of(checks, "not_null")}):
        cols = [c.column for c in _of(checks, "not_null") if c.model == model]
        counts = models[model].agg(*[F.count_if(F.col(col).isNull()).alias(col) for col in cols])
        nulls.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(model).alias("modelo"), F.lit(col).alias("coluna"), F.lit("not_null").alias("teste"),
                     F.col(col).cast("bigint").alias("falhas"))
            for col in cols
        ])).alias("r")).select("r.*"))
    unique = (
        check_unique(models, checks)
        .groupBy("modelo", "coluna")
        .agg(F.count(F.lit(1)).alias("falhas"))
        .withColumn("teste", F.lit("unique"))
    )
    related = (
        check_relationships(models, checks)
        .groupBy("modelo", "coluna")
        .agg(F.sum("linhas").alias("falhas"))
        .withColumn("teste", F.lit("relationships"))
    )
    declared = spark.createDataFrame([(c.model, c.column, c.test) for c in checks], "modelo string, coluna string, teste string")
    found = _union(nulls + [unique.select("modelo", "coluna", "teste", "falhas"),
                            related.select("modelo", "coluna", "teste", "falhas")])
    return (
        declared.join(found, ["modelo", "coluna", "teste"], "left")
        .select("modelo", "coluna", "teste", F.coalesce(F.col("falhas"), F.lit(0)).cast("bigint").alias("falhas"))
    )


class QualityCheckFailed(AssertionError):
    pass


def raise_on_failures(report: DataFrame) -> None:
    failed = report.where(F.col("falhas") > 0).orderBy("modelo", "coluna", "teste").collect()
    if failed:
        listed = "; ".join(f"{r['modelo']}.{r['coluna']} {r['teste']}: {r['falhas']}" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} data-quality check(s) failed: {listed}")
