"""Small summaries stored with each load or month, which answer later questions without reading sales again.

A quantile sketch holds how a load's values are spread and a set sketch which
customers bought in a month. Sketches merge, so any period is answered from those
of its parts. Both are exact for few values and have a bounded error and size beyond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlake.functions import day_of, month_start

QUANTILE_SIZE = 1000  # shares are right to within about 0.3 %
SET_SIZE = 15  # as a power of two: sizes are right to within about 0.6 % of the larger set
EARLIER_DAYS = 30
STEPS = 200


def load_summaries(sales: DataFrame) -> DataFrame:
    """(carga, medida, linhas, nulos, resumo): a quantile sketch of each measure for each day of entry."""
    delay = F.timestamp_diff("MICROSECOND", F.col("data_venda"), F.col("data_inclusao")) / F.lit(86_400_000_000)
    measures = F.array(*[F.struct(F.lit(name).alias("medida"), value.cast("double").alias("valor"))
                         for name, value in (("valor_pago", F.col("valor_pago")), ("atraso_dias", delay))])
    return sales.select(day_of("data_inclusao").alias("carga"), F.inline(measures)).groupBy("carga", "medida").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_if(F.col("valor").isNull()).alias("nulos"),
        F.kll_sketch_agg_double("valor", QUANTILE_SIZE).alias("resumo"))


def _largest_gaps(pairs: DataFrame) -> DataFrame:
    """(carga, medida, deslocamento): the greatest difference between the shares of values up to any x in ``resumo`` and ``antes``.

    Each sketch stands for ``STEPS`` values, evenly spread by rank, and the shares are counted along them.
    """
    ranks = F.array(*[F.lit((k + 0.5) / STEPS) for k in range(STEPS)])
    signs = F.concat(F.array_repeat(F.lit(1), STEPS), F.array_repeat(F.lit(-1), STEPS))
    values = F.concat(*[F.kll_sketch_get_quantile_double(sketch, ranks) for sketch in ("resumo", "antes")])
    steps = F.zip_with(values, signs, lambda value, sign: F.struct(value.alias("valor"), sign.alias("passo")))
    along = Window.partitionBy("carga", "medida").orderBy("valor")
    differences = pairs.select("carga", "medida", F.inline(steps)).groupBy("carga", "medida", "valor").agg(F.sum("passo").alias("passo")).select(
        "carga", "medida", F.abs(F.sum("passo").over(along)).alias("diferenca"))
    return differences.groupBy("carga", "medida").agg((F.max("diferenca") / STEPS).alias("deslocamento"))


def load_value_shift(summaries: DataFrame, days: int = EARLIER_DAYS) -> DataFrame:
    """Median of each load's values, and how far they lie from those of the loads in the ``days`` days before it."""
    filled = summaries.where("linhas > nulos")
    earlier = filled.select(F.explode(F.sequence(F.date_add("carga", 1), F.date_add("carga", days))).alias("carga"), "medida", "resumo") \
        .groupBy("carga", "medida").agg(F.kll_merge_agg_double("resumo").alias("antes"))
    gaps = _largest_gaps(filled.join(earlier, ["carga", "medida"]))
    return summaries.join(gaps, ["carga", "medida"], "left").select(
        "carga", "medida", "linhas", "nulos",
        F.when(F.col("linhas") > F.col("nulos"), F.kll_sketch_get_quantile_double("resumo", F.lit(0.5))).alias("mediana"), "deslocamento")


def month_buyers(sales: DataFrame) -> DataFrame:
    """(mes, compradores): a set sketch of the customers of each month of sale."""
    return sales.where("id_clientes IS NOT NULL AND data_venda IS NOT NULL").groupBy(month_start("data_venda").alias("mes")).agg(
        F.theta_sketch_agg("id_clientes", SET_SIZE).alias("compradores"))


def returning_customers(buyers: DataFrame) -> DataFrame:
    """About how many customers of each month also bought in each later one; a row for every two months."""
    later = buyers.select(F.col("mes").alias("mes_posterior"), F.col("compradores").alias("depois"))
    pairs = buyers.join(later, F.col("mes") < F.col("mes_posterior"))  # calendar months: a few hundred rows
    return pairs.select(F.col("mes").alias("mes_anterior"), "mes_posterior",
                        F.theta_sketch_estimate(F.theta_intersection("compradores", "depois")).alias("clientes"))


def returning_between(buyers: DataFrame, earlier: tuple[str, str], later: tuple[str, str]) -> DataFrame:
    """About how many customers bought in both periods, each from its first to its last month."""
    def customers(period: tuple[str, str]) -> DataFrame:
        first, last = (F.lit(month).cast("timestamp_ntz") for month in period)
        return buyers.where(F.col("mes").between(first, last)).agg(F.theta_union_agg("compradores", SET_SIZE).alias("compradores"))

    both = customers(earlier).unionByName(customers(later))
    return both.agg(F.theta_sketch_estimate(F.theta_intersection_agg("compradores")).alias("clientes"))


# Reference SQL (DuckDB): the exact values.
LOAD_VALUE_SHIFT_SQL = """
WITH v AS (
  SELECT CAST(data_inclusao AS DATE) AS carga, 'valor_pago' AS medida, CAST(valor_pago AS DOUBLE) AS valor FROM vendas
  UNION ALL
  SELECT CAST(data_inclusao AS DATE), 'atraso_dias', epoch(data_inclusao - data_venda) / 86400 FROM vendas),
l AS (SELECT carga, medida, count(*) AS linhas, count(*) - count(valor) AS nulos, median(valor) AS mediana FROM v GROUP BY 1, 2),
a AS (SELECT l.carga, l.medida, v.valor, v.carga = l.carga AS desta FROM l JOIN v ON v.medida = l.medida AND v.valor IS NOT NULL
      AND v.carga BETWEEN l.carga - 30 AND l.carga),
n AS (SELECT *, sum(desta::INT) OVER w AS x, sum((NOT desta)::INT) OVER w AS y FROM a WINDOW w AS (PARTITION BY carga, medida ORDER BY valor)),
t AS (SELECT carga, medida, max(x) AS nx, max(y) AS ny FROM n GROUP BY 1, 2)
SELECT l.*, (SELECT max(abs(x / nx - y / ny)) FROM n JOIN t USING (carga, medida) WHERE n.carga = l.carga AND n.medida = l.medida AND nx > 0 AND ny > 0)
         AS deslocamento
FROM l
"""

RETURNING_CUSTOMERS_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', data_venda) AS TIMESTAMP) AS mes, id_clientes FROM vendas
           WHERE data_venda IS NOT NULL AND id_clientes IS NOT NULL),
s AS (SELECT DISTINCT mes FROM m), c AS (SELECT a.mes AS x, b.mes AS y, count(*) AS n FROM m a JOIN m b USING (id_clientes) WHERE a.mes < b.mes GROUP BY 1, 2)
SELECT a.mes AS mes_anterior, b.mes AS mes_posterior, coalesce(c.n, 0) AS clientes
FROM s a JOIN s b ON a.mes < b.mes LEFT JOIN c ON c.x = a.mes AND c.y = b.mes
"""
