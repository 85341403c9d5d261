"""What changed between loads and reports: quality checks by day, restated revenue, reconciled copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlake.functions import day_of, money, month_start
from carlake.functions.columns import MONEY_TYPE
from carlake.operators import measures

CHECK = ["modelo", "coluna", "teste"]


def quality_report_history(reports: DataFrame) -> DataFrame:
    """Failures of each check by day, their change, and since when the check has failed without a break.

    The last finished run of a day counts. Days without one neither appear nor end a series of failures.
    """
    days = reports.where(F.col("falhas").isNotNull()).groupBy(*CHECK, day_of("data_execucao").alias("dia")).agg(
        F.max_by("falhas", F.struct("data_execucao", "id_resultado")).alias("falhas"))
    by_day, failing = Window.partitionBy(*CHECK).orderBy("dia"), F.col("falhas") > 0
    passes = F.count(F.when(~failing, 1)).over(by_day)
    series = Window.partitionBy(*CHECK, "_passes")
    return (
        days.withColumn("_passes", passes).withColumn("variacao", F.col("falhas") - F.lag("falhas").over(by_day))
        .withColumn("falhando_desde", F.when(failing, F.min(F.when(failing, F.col("dia"))).over(series))).drop("_passes")
    )


def revenue_restatement_by_month(vendas: DataFrame, copy: DataFrame, key: str = "id_vendas") -> DataFrame:
    """Revenue per month of sale in the previous copy and today, and what new, deleted and changed sales add to it.

    Rows that share a key within a table are copies and count once. Both tables meet in one grouping by key.
    """
    amount, month = F.coalesce(money("valor_pago"), F.lit(0).cast(MONEY_TYPE)), month_start("data_venda")
    sales = copy.select(key, month.alias("mes_anterior"), amount.alias("anterior")).unionByName(
        vendas.select(key, month.alias("mes_atual"), amount.alias("atual")), allowMissingColumns=True)
    sales = sales.groupBy(key).agg(*[F.max(c).alias(c) for c in ("mes_anterior", "anterior", "mes_atual", "atual")])
    zero, before, now = F.lit(0).cast(MONEY_TYPE), F.col("anterior"), F.col("atual")

    def part(month: str, **sums) -> Column:
        names = ("faturamento_anterior", "novas", "excluidas", "alteradas", "faturamento_atual")
        return F.struct(F.col(month).alias("mes_venda"), *[sums.get(name, zero).cast(MONEY_TYPE).alias(name) for name in names])

    parts = (
        F.when(now.isNull(), F.array(part("mes_anterior", faturamento_anterior=before, excluidas=-before)))
        .when(before.isNull(), F.array(part("mes_atual", faturamento_atual=now, novas=now)))
        .otherwise(F.array(part("mes_anterior", faturamento_anterior=before, alteradas=-before),
                           part("mes_atual", faturamento_atual=now, alteradas=now)))
    )
    changes = sales.select(F.inline(parts))
    return changes.groupBy("mes_venda").agg(*[F.sum(c).cast(measures.REVENUE_TYPE).alias(c) for c in changes.columns[1:]])


def reconcile_copy(source: DataFrame, copy: DataFrame, key: str = "id_vendas") -> DataFrame:
    """One row per key of either table: the source's where it has one, else the copy's, marked ``excluida``."""
    current = source.dropDuplicates([key])
    deleted = copy.select(*source.columns).join(current.select(F.col(key).alias("_key")), F.col(key) == F.col("_key"), "left_anti")
    return current.withColumn("excluida", F.lit(False)).unionByName(deleted.dropDuplicates([key]).withColumn("excluida", F.lit(True)))


# Reference SQL (DuckDB).
QUALITY_REPORT_HISTORY_SQL = """
WITH d AS (
  SELECT modelo, coluna, teste, CAST(data_execucao AS DATE) AS dia, falhas FROM relatorios_qualidade WHERE falhas IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY modelo, coluna, teste, CAST(data_execucao AS DATE)
                             ORDER BY data_execucao DESC, id_resultado DESC) = 1),
p AS (SELECT *, falhas - lag(falhas) OVER w AS variacao, max(CASE WHEN falhas <= 0 THEN dia END) OVER w AS passou
      FROM d WINDOW w AS (PARTITION BY modelo, coluna, teste ORDER BY dia)),
s AS (SELECT modelo, coluna, teste, passou, min(dia) AS desde FROM p WHERE falhas > 0 GROUP BY ALL)
SELECT p.modelo, p.coluna, p.teste, p.dia, p.falhas, p.variacao, CASE WHEN falhas > 0 THEN s.desde END AS falhando_desde
FROM p LEFT JOIN s ON p.modelo = s.modelo AND p.coluna = s.coluna AND p.teste = s.teste AND p.passou IS NOT DISTINCT FROM s.passou
"""

REVENUE_RESTATEMENT_BY_MONTH_SQL = """
WITH a AS (SELECT DISTINCT * FROM vendas_carregadas), b AS (SELECT DISTINCT * FROM vendas),
p AS (
  SELECT data_venda, -coalesce(CAST(valor_pago AS DECIMAL(10,2)), 0) AS v, 'antes' AS lado, id_vendas IN (SELECT id_vendas FROM b) AS nas_duas FROM a
  UNION ALL
  SELECT data_venda, coalesce(CAST(valor_pago AS DECIMAL(10,2)), 0), 'agora', id_vendas IN (SELECT id_vendas FROM a) FROM b)
SELECT CAST(date_trunc('month', data_venda) AS TIMESTAMP) AS mes_venda,
  coalesce(-sum(v) FILTER (lado = 'antes'), 0) AS faturamento_anterior, coalesce(sum(v) FILTER (lado = 'agora' AND NOT nas_duas), 0) AS novas,
  coalesce(sum(v) FILTER (lado = 'antes' AND NOT nas_duas), 0) AS excluidas, coalesce(sum(v) FILTER (nas_duas), 0) AS alteradas,
  coalesce(sum(v) FILTER (lado = 'agora'), 0) AS faturamento_atual
FROM p GROUP BY 1
"""

RECONCILE_VENDAS_COPY_SQL = """
SELECT DISTINCT *, false AS excluida FROM vendas
UNION ALL
SELECT DISTINCT id_vendas, id_veiculos, id_concessionarias, id_vendedores, id_clientes, valor_pago, data_venda, data_inclusao,
       data_atualizacao, observacao, true
FROM vendas_carregadas WHERE id_vendas NOT IN (SELECT id_vendas FROM vendas)
"""
