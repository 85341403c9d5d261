"""Sales analyses over the fact and the dimensions.

Wherever a report joins sales to dimensions, the sales are first aggregated
on the join key (combined map-side), so the joins and the report's own
grouping work on thousands of partial rows rather than on every sale. Joins to
a dimension keep its key multiplicity, as joining the raw rows would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlake.functions import month_start, normalize_spaces, trim_upper, year_of
from carlake.operators import measures
from carlake.operators.joins import join_on_counted_side
from carlake.operators.ordered import running_total
from carlake.plans import dimensions, facts, marts, staging
from carlake.plans.marts import geography

DAY_MICROS = 86_400_000_000
REFERENCE_DATE = "2025-01-01"


def _micros_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end)


def revenue_by_dealership_month(fact: DataFrame, dim_concessionarias: DataFrame) -> DataFrame:
    parts = measures.partial(fact, ["concessionaria_id", month_start("data_venda").alias("mes_venda")])
    joined = parts.join(dim_concessionarias.select("concessionaria_id"), "concessionaria_id")
    return measures.final(joined, ["concessionaria_id", "mes_venda"])


def revenue_by_state_month(fact, dim_concessionarias, dim_cidades, dim_estados) -> DataFrame:
    parts = measures.partial(fact, ["concessionaria_id", month_start("data_venda").alias("mes_venda")])
    joined = parts.join(geography(dim_concessionarias, dim_cidades, dim_estados), "concessionaria_id")
    out = measures.final(joined, ["estado_id", "nome_estado", "mes_venda"])
    return out.select("estado_id", F.col("nome_estado").alias("estado"), "mes_venda", "quantidade_vendas",
                      "faturamento", "faturamento_medio")


def seller_rank_in_dealership(fact, dim_vendedores, dim_concessionarias) -> DataFrame:
    """Rank of each seller's revenue within their current dealership; NULL revenue ranks last."""
    parts = measures.partial(fact, ["vendedor_id"])
    joined = parts.join(dim_vendedores.select("vendedor_id", "nome_vendedor", "concessionaria_id"), "vendedor_id").join(
        dim_concessionarias.select("concessionaria_id", "concessionaria"), "concessionaria_id"
    )
    sellers = measures.final(joined, ["concessionaria_id", "vendedor_id", "nome_vendedor", "concessionaria"],
                             with_mean=False)
    w = Window.partitionBy("concessionaria_id").orderBy(F.col("faturamento").desc_nulls_last())
    return sellers.select("concessionaria_id", "vendedor_id", "faturamento",
                          F.rank().over(w).cast("int").alias("posicao"))


def top_vehicles_by_state(fact, dim_concessionarias, dim_cidades, dim_estados, dim_veiculos, top: int = 5) -> DataFrame:
    """The ``top`` highest-revenue vehicles per state; ties at the cut all stay.

    The rank filter lets Spark limit each state's rows inside every task
    before the shuffle (a partial window group limit), so a state's window
    sees a few rows per task, however many vehicles it sells.
    """
    parts = fact.groupBy("concessionaria_id", "veiculo_id").agg(F.sum("valor_venda").alias("_s"))
    joined = (
        parts.join(geography(dim_concessionarias, dim_cidades, dim_estados).select("concessionaria_id", "estado_id"),
                   "concessionaria_id")
        .join(dim_veiculos.select("veiculo_id"), "veiculo_id")
    )
    per_state = (
        joined.groupBy("estado_id", "veiculo_id")
        .agg(F.sum("_s").cast(measures.REVENUE_TYPE).alias("faturamento"))
        .where(F.col("faturamento").isNotNull())
    )
    w = Window.partitionBy("estado_id").orderBy(F.col("faturamento").desc())
    ranked = per_state.withColumn("posicao", F.rank().over(w).cast("int"))
    return ranked.where(F.col("posicao") <= top)


def dealership_month_over_month(by_month: DataFrame) -> DataFrame:
    """Each dealership-month against the same dealership's previous calendar month."""
    rows = by_month.where(F.col("mes_venda").isNotNull()).select("concessionaria_id", "mes_venda", "faturamento")
    w = Window.partitionBy("concessionaria_id").orderBy("mes_venda")
    prev_month = F.lag("mes_venda").over(w)
    prev_value = F.lag("faturamento").over(w)
    is_previous = prev_month == F.add_months(F.col("mes_venda").cast("date"), -1).cast("timestamp_ntz")
    out = rows.withColumn("faturamento_anterior", F.when(is_previous, prev_value).cast(measures.REVENUE_TYPE))
    growth = F.when(
        F.col("faturamento_anterior").isNotNull() & (F.col("faturamento_anterior") != 0) & F.col("faturamento").isNotNull(),
        (F.col("faturamento") - F.col("faturamento_anterior")).cast("double") / F.col("faturamento_anterior").cast("double"),
    )
    return out.withColumn("crescimento", growth)


def cumulative_revenue_by_year(monthly: DataFrame) -> DataFrame:
    """Year-to-date revenue at each month of sale."""
    rows = monthly.where(F.col("mes_venda").isNotNull()).select("mes_venda", "faturamento")
    w = Window.partitionBy(F.year("mes_venda")).orderBy("mes_venda").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("faturamento_acumulado", F.sum("faturamento").over(w).cast("decimal(30,2)"))


def discount_by_vehicle_type(fact, dim_veiculos) -> DataFrame:
    """Mean of (suggested - paid) / suggested per normalised vehicle type.

    Per vehicle the suggested price is one value, so the per-sale ratios of a
    vehicle sum to ``n - sum(paid) / suggested``: the sales are aggregated per
    vehicle before the join, and no sale row crosses a shuffle.
    """
    parts = fact.where(F.col("valor_venda").isNotNull()).groupBy("veiculo_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("valor_venda").alias("_s")
    )
    joined = parts.join(
        dim_veiculos.where(F.col("valor_sugerido") > 0).select("veiculo_id", "tipo", "valor_sugerido"), "veiculo_id"
    )
    ratio_sum = F.col("_n").cast("double") - F.col("_s").cast("double") / F.col("valor_sugerido").cast("double")
    return (
        joined.groupBy(trim_upper("tipo").alias("tipo"))
        .agg(F.sum("_n").cast("bigint").alias("vendas"), F.sum(ratio_sum).alias("_r"))
        .select("tipo", "vendas", (F.col("_r") / F.col("vendas")).alias("desconto_medio"))
    )


def customer_rfm(fact: DataFrame, as_of: str = REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and value per customer, over distinct sale rows."""
    # De-duplication shuffles on the whole row (evenly spread) and the
    # per-customer aggregate combines map-side, so a customer holding a large
    # share of all sales never lands whole in one task.
    rows = (
        fact.where(F.col("cliente_id").isNotNull())
        .select("cliente_id", "venda_id", "valor_venda", "data_venda")
        .distinct()
    )
    out = rows.groupBy("cliente_id").agg(
        F.count_distinct("venda_id").alias("compras"),
        F.sum("valor_venda").cast(measures.REVENUE_TYPE).alias("valor_total"),
        F.max("data_venda").alias("ultima_compra"),
    )
    return out.withColumn(
        "dias_desde_ultima", F.datediff(F.lit(as_of).cast("date"), F.col("ultima_compra").cast("date")).cast("int")
    )


def repeat_customers(fact: DataFrame) -> DataFrame:
    rows = (
        fact.where(F.col("cliente_id").isNotNull() & F.col("data_venda").isNotNull())
        .select("cliente_id", "venda_id", "data_venda")
        .distinct()
    )
    out = rows.groupBy("cliente_id").agg(
        F.count_distinct("venda_id").alias("compras"),
        F.min("data_venda").alias("primeira_compra"),
        F.max("data_venda").alias("ultima_compra"),
    ).where(F.col("compras") >= 2)
    span_days = _micros_between(F.col("primeira_compra"), F.col("ultima_compra")).cast("double") / DAY_MICROS
    return out.withColumn("intervalo_medio_dias", span_days / (F.col("compras") - 1))


def cross_dealership_sales(fact, dim_vendedores) -> DataFrame:
    """Sales whose dealership differs from the seller's current one, per pair."""
    parts = fact.groupBy("concessionaria_id", "vendedor_id").agg(
        F.count("venda_id").alias("_n"), F.sum("valor_venda").alias("_s")
    )
    sellers = dim_vendedores.select("vendedor_id", F.col("concessionaria_id").alias("concessionaria_vendedor"))
    joined = parts.join(sellers, "vendedor_id").where(
        F.col("concessionaria_id").isNotNull()
        & F.col("concessionaria_vendedor").isNotNull()
        & (F.col("concessionaria_id") != F.col("concessionaria_vendedor"))
    )
    return joined.groupBy(F.col("concessionaria_id").alias("concessionaria_venda"), "concessionaria_vendedor").agg(
        F.sum("_n").cast("bigint").alias("quantidade_vendas"),
        F.sum("_s").cast(measures.REVENUE_TYPE).alias("faturamento"),
    )


def late_arriving_sales(stg_vendas: DataFrame) -> DataFrame:
    """How long after the sale each sale was entered, per month of sale."""
    lag = _micros_between(F.col("data_venda"), F.col("data_inclusao"))
    rows = stg_vendas.where(F.col("data_venda").isNotNull()).select(
        month_start("data_venda").alias("mes_venda"), lag.alias("_lag")
    )
    return rows.groupBy("mes_venda").agg(
        F.count(F.lit(1)).alias("vendas"),
        F.count_if(F.col("_lag") > DAY_MICROS).alias("atrasadas_1d"),
        F.count_if(F.col("_lag") > 30 * DAY_MICROS).alias("atrasadas_30d"),
        F.count_if(F.col("_lag") < 0).alias("antecipadas"),
        (F.max("_lag").cast("double") / DAY_MICROS).alias("atraso_max_dias"),
    )


def state_revenue_share(fact, dim_concessionarias, dim_cidades, dim_estados) -> DataFrame:
    parts = fact.groupBy("concessionaria_id").agg(F.sum("valor_venda").alias("_s"))
    joined = parts.join(geography(dim_concessionarias, dim_cidades, dim_estados), "concessionaria_id")
    states = joined.groupBy("estado_id", F.col("nome_estado").alias("estado")).agg(
        F.sum("_s").cast(measures.REVENUE_TYPE).alias("faturamento")
    )
    # One row per state: the set is fixed by the country, so a window over all
    # of it is bounded and avoids recomputing the aggregate for the total.
    total = F.sum(F.col("faturamento").cast("double")).over(Window.partitionBy())
    return states.withColumn("participacao", F.col("faturamento").cast("double") / total)


def dealership_pareto(dealership_sales: DataFrame, share: float = 0.8) -> DataFrame:
    """Dealerships, by revenue, until their cumulative share first reaches ``share``."""
    rows = dealership_sales.where(F.col("faturamento").isNotNull()).select("id", "faturamento")
    total = rows.select(F.sum("faturamento").cast("double")).scalar()
    ordered = running_total(rows, [F.col("faturamento").desc(), F.col("id").asc()], "faturamento", "_acc", "posicao")
    acc = F.col("_acc").cast("double")
    prev = (F.col("_acc") - F.col("faturamento")).cast("double")
    return ordered.where(prev / total < share).select(
        "id", "faturamento", "posicao", (acc / total).alias("participacao_acumulada")
    )


def atypical_sale_amounts(fact, dim_veiculos, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Sales paid at or below zero, or far from the vehicle's suggested price.

    Every sale needs its vehicle's price, so the vehicle table is broadcast
    when its counted size allows (hot vehicles then cost nothing extra).
    """
    prices = dim_veiculos.select("veiculo_id", "valor_sugerido")
    rows = join_on_counted_side(fact, prices, "veiculo_id", "inner", prices.count()).where(
        F.col("valor_venda").isNotNull() & F.col("valor_sugerido").isNotNull()
    )
    ratio = F.when(F.col("valor_sugerido") != 0, F.col("valor_venda").cast("double") / F.col("valor_sugerido").cast("double"))
    flagged = rows.where(
        (F.col("valor_venda") <= 0) | ((F.col("valor_sugerido") > 0) & ((ratio < low) | (ratio > high)))
    )
    return flagged.select("venda_id", "veiculo_id", "valor_venda", "valor_sugerido", ratio.alias("razao")).distinct()


def _geo_year_parts(fact, dim_concessionarias, dim_cidades, dim_estados, extra: list[str] | None = None) -> DataFrame:
    keys = ["concessionaria_id", year_of("data_venda").alias("ano")] + (extra or [])
    parts = fact.groupBy(*keys).agg(F.count("venda_id").alias("_n"), F.sum("valor_venda").alias("_s"))
    return parts.join(geography(dim_concessionarias, dim_cidades, dim_estados), "concessionaria_id")


def _totals() -> list:
    return [F.sum("_n").cast("bigint").alias("quantidade_vendas"),
            F.sum("_s").cast(measures.REVENUE_TYPE).alias("faturamento")]


def regional_rollup(fact, dim_concessionarias, dim_cidades, dim_estados) -> DataFrame:
    """Totals by year at city, state, country and overall level, in one result."""
    parts = _geo_year_parts(fact, dim_concessionarias, dim_cidades, dim_estados)
    sets = [
        [F.col("estado_id"), F.col("cidade_id"), F.col("ano")],
        [F.col("estado_id"), F.col("ano")],
        [F.col("ano")],
        [],
    ]
    out = parts.groupingSets(sets, "estado_id", "cidade_id", "ano").agg(
        *_totals(), F.grouping_id("estado_id", "cidade_id", "ano").alias("_g")
    )
    nivel = (
        F.when(F.col("_g") == 0, "cidade").when(F.col("_g") == 2, "estado").when(F.col("_g") == 6, "pais").otherwise("total")
    )
    return out.select(nivel.alias("nivel"), "estado_id", "cidade_id", F.col("ano").cast("int").alias("ano"),
                      "quantidade_vendas", "faturamento")


def type_state_year_cube(fact, dim_concessionarias, dim_cidades, dim_estados, dim_veiculos) -> DataFrame:
    """Totals over every subset of (vehicle type, state, year); ``agrupamento`` marks rolled-up columns."""
    parts = _geo_year_parts(fact, dim_concessionarias, dim_cidades, dim_estados, ["veiculo_id"])
    typed = parts.join(dim_veiculos.select("veiculo_id", trim_upper("tipo").alias("tipo")), "veiculo_id")
    out = typed.cube("tipo", "estado_id", "ano").agg(*_totals(), F.grouping_id("tipo", "estado_id", "ano").alias("_g"))
    return out.select(F.col("_g").cast("int").alias("agrupamento"), "tipo", "estado_id",
                      F.col("ano").cast("int").alias("ano"), "quantidade_vendas", "faturamento")


def daily_revenue_moving_average(fact: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per dealership over every calendar day of its active span, with a trailing mean.

    The span of days is bounded by the calendar, not by the data, so each
    dealership's window holds at most a few thousand rows.
    """
    rows = fact.where(F.col("concessionaria_id").isNotNull() & F.col("data_venda").isNotNull())
    daily = rows.groupBy("concessionaria_id", F.col("data_venda").cast("date").alias("dia")).agg(
        F.sum("valor_venda").alias("_s")
    )
    spans = daily.groupBy("concessionaria_id").agg(F.min("dia").alias("_first"), F.max("dia").alias("_last"))
    calendar = spans.select("concessionaria_id", F.explode(F.sequence("_first", "_last")).alias("dia"))
    filled = calendar.join(daily, ["concessionaria_id", "dia"], "left").select(
        "concessionaria_id", "dia",
        F.coalesce(F.col("_s"), F.lit(0)).cast(measures.REVENUE_TYPE).alias("faturamento_dia"),
    )
    w = Window.partitionBy("concessionaria_id").orderBy("dia").rowsBetween(-(days - 1), 0)
    return filled.withColumn("media_7d", F.sum(F.col("faturamento_dia").cast("double")).over(w) / days)


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Active customers per first-purchase month and months since it.

    A customer's months are collected per customer; their number is bounded
    by the calendar (a few dozen), never by the data.
    """
    rows = fact.where(F.col("cliente_id").isNotNull() & F.col("data_venda").isNotNull())
    months = rows.groupBy("cliente_id").agg(
        F.collect_set(F.trunc(F.col("data_venda").cast("date"), "month")).alias("_months")
    )
    per_customer = months.select(F.array_min("_months").alias("coorte"), F.explode("_months").alias("_mes"))
    offset = (F.year("_mes") - F.year("coorte")) * 12 + F.month("_mes") - F.month("coorte")
    return per_customer.groupBy("coorte", offset.cast("int").alias("mes_offset")).agg(
        F.count(F.lit(1)).alias("clientes_ativos")
    )


def vehicle_model_sales_normalized(fact, dim_veiculos) -> DataFrame:
    parts = measures.partial(fact, ["veiculo_id"])
    joined = parts.join(dim_veiculos.select("veiculo_id", normalize_spaces("nome_veiculo").alias("modelo")), "veiculo_id")
    return joined.groupBy("modelo").agg(
        F.count_distinct("veiculo_id").alias("veiculos"),
        F.sum("_n").cast("bigint").alias("quantidade_vendas"),
        F.sum("_s").cast(measures.REVENUE_TYPE).alias("faturamento"),
    )


def seller_revenue_concentration(fact: DataFrame) -> DataFrame:
    """Herfindahl index of each dealership's revenue over its sellers.

    ``sum((s_i / S)^2) = sum(s_i^2) / S^2``, so one aggregation over the
    per-seller sums gives it, with no second pass for the shares.
    """
    per_seller = (
        fact.where(F.col("concessionaria_id").isNotNull() & F.col("vendedor_id").isNotNull() & F.col("valor_venda").isNotNull())
        .groupBy("concessionaria_id", "vendedor_id")
        .agg(F.sum("valor_venda").alias("_s"))
    )
    s = F.col("_s").cast("double")
    per_dealer = per_seller.groupBy("concessionaria_id").agg(
        F.count(F.lit(1)).alias("vendedores"),
        F.sum("_s").alias("_total"),
        F.sum(s * s).alias("_sq"),
        F.min("_s").alias("_min"),
    ).where(F.col("_total") > 0)
    total = F.col("_total").cast("double")
    return per_dealer.select(
        "concessionaria_id", "vendedores", F.when(F.col("_min") >= 0, F.col("_sq") / (total * total)).alias("hhi")
    )


def seller_month_revenue(fact, dim_vendedores, dim_concessionarias) -> DataFrame:
    """Sales measures per seller and month of sale, with the seller's current dealership."""
    parts = measures.partial(fact, ["vendedor_id", month_start("data_venda").alias("mes_venda")])
    joined = parts.join(dim_vendedores.select("vendedor_id", "nome_vendedor", "concessionaria_id"), "vendedor_id").join(
        dim_concessionarias.select("concessionaria_id", "concessionaria"), "concessionaria_id"
    )
    out = measures.final(joined, ["vendedor_id", "nome_vendedor", "concessionaria_id", "concessionaria", "mes_venda"])
    return out.select("vendedor_id", F.col("nome_vendedor").alias("vendedor"), "concessionaria_id", "concessionaria",
                      "mes_venda", "quantidade_vendas", "faturamento", "faturamento_medio")


# Reference SQL (DuckDB) for the analyses, written row by row over the fact
# and dimension SQL, without the pre-aggregation the Spark plans use.
_WITH = f"""WITH f AS ({facts.FCT_VENDAS_SQL}),
con AS ({dimensions.DIM_CONCESSIONARIAS_SQL}),
cid AS ({dimensions.DIM_CIDADES_SQL}),
est AS ({dimensions.DIM_ESTADOS_SQL}),
ven AS ({dimensions.DIM_VENDEDORES_SQL}),
vei AS ({dimensions.DIM_VEICULOS_SQL}),
geo AS (SELECT con.concessionaria_id, con.concessionaria, ci.cidade_id, ci.nome_cidade, e.estado_id, e.nome_estado
        FROM con JOIN cid ci ON con.cidade_id = ci.cidade_id JOIN est e ON ci.estado_id = e.estado_id)
"""
_MEASURES = """count(f.venda_id) AS quantidade_vendas, CAST(sum(f.valor_venda) AS DECIMAL(20,2)) AS faturamento,
  CAST(sum(f.valor_venda) AS DOUBLE) / nullif(count(f.valor_venda), 0) AS faturamento_medio"""
_MONTH = "CAST(date_trunc('month', f.data_venda) AS TIMESTAMP)"

REVENUE_BY_DEALERSHIP_MONTH_SQL = _WITH + f"""
SELECT f.concessionaria_id, {_MONTH} AS mes_venda, {_MEASURES}
FROM f JOIN con ON f.concessionaria_id = con.concessionaria_id GROUP BY 1, 2
"""

REVENUE_BY_STATE_MONTH_SQL = _WITH + f"""
SELECT g.estado_id, g.nome_estado AS estado, {_MONTH} AS mes_venda, {_MEASURES}
FROM f JOIN geo g ON f.concessionaria_id = g.concessionaria_id GROUP BY 1, 2, 3
"""

SELLER_RANK_IN_DEALERSHIP_SQL = _WITH + """, s AS (
  SELECT v.concessionaria_id, v.vendedor_id, CAST(sum(f.valor_venda) AS DECIMAL(20,2)) AS faturamento
  FROM f JOIN ven v ON f.vendedor_id = v.vendedor_id JOIN con c ON c.concessionaria_id = v.concessionaria_id
  GROUP BY v.concessionaria_id, v.vendedor_id, v.nome_vendedor, c.concessionaria)
SELECT concessionaria_id, vendedor_id, faturamento,
  CAST(rank() OVER (PARTITION BY concessionaria_id ORDER BY faturamento DESC NULLS LAST) AS INTEGER) AS posicao
FROM s
"""

TOP_VEHICLES_BY_STATE_SQL = _WITH + """, s AS (
  SELECT g.estado_id, f.veiculo_id, CAST(sum(f.valor_venda) AS DECIMAL(20,2)) AS faturamento
  FROM f JOIN geo g ON f.concessionaria_id = g.concessionaria_id JOIN vei ON f.veiculo_id = vei.veiculo_id
  GROUP BY 1, 2 HAVING sum(f.valor_venda) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY estado_id ORDER BY faturamento DESC) AS INTEGER) AS posicao FROM s)
SELECT * FROM r WHERE posicao <= 5
"""

DEALERSHIP_MONTH_OVER_MONTH_SQL = f"""WITH m AS ({REVENUE_BY_DEALERSHIP_MONTH_SQL})
SELECT a.concessionaria_id, a.mes_venda, a.faturamento, b.faturamento AS faturamento_anterior,
  CASE WHEN b.faturamento IS NULL OR b.faturamento = 0 OR a.faturamento IS NULL THEN NULL
       ELSE CAST(a.faturamento - b.faturamento AS DOUBLE) / CAST(b.faturamento AS DOUBLE) END AS crescimento
FROM m a LEFT JOIN m b ON a.concessionaria_id = b.concessionaria_id AND b.mes_venda = a.mes_venda - INTERVAL 1 MONTH
WHERE a.mes_venda IS NOT NULL
"""

CUMULATIVE_REVENUE_BY_YEAR_SQL = _WITH + f""", t AS (
  SELECT {_MONTH} AS mes_venda, CAST(sum(f.valor_venda) AS DECIMAL(20,2)) AS faturamento FROM f GROUP BY 1)
SELECT mes_venda, faturamento,
  CAST(sum(faturamento) OVER (PARTITION BY year(mes_venda) ORDER BY mes_venda) AS DECIMAL(30,2)) AS faturamento_acumulado
FROM t WHERE mes_venda IS NOT NULL
"""

DISCOUNT_BY_VEHICLE_TYPE_SQL = _WITH + """
SELECT upper(trim(vei.tipo)) AS tipo, count(*) AS vendas,
  avg(CAST(vei.valor_sugerido - f.valor_venda AS DOUBLE) / CAST(vei.valor_sugerido AS DOUBLE)) AS desconto_medio
FROM f JOIN vei ON f.veiculo_id = vei.veiculo_id
WHERE f.valor_venda IS NOT NULL AND vei.valor_sugerido > 0
GROUP BY 1
"""

CUSTOMER_RFM_SQL = _WITH + """, d AS (SELECT DISTINCT cliente_id, venda_id, valor_venda, data_venda FROM f WHERE cliente_id IS NOT NULL)
SELECT cliente_id, count(DISTINCT venda_id) AS compras, CAST(sum(valor_venda) AS DECIMAL(20,2)) AS valor_total,
  max(data_venda) AS ultima_compra,
  CAST(date_diff('day', CAST(max(data_venda) AS DATE), DATE '2025-01-01') AS INTEGER) AS dias_desde_ultima
FROM d GROUP BY 1
"""

REPEAT_CUSTOMERS_SQL = _WITH + """, d AS (SELECT DISTINCT cliente_id, venda_id, data_venda FROM f
  WHERE cliente_id IS NOT NULL AND data_venda IS NOT NULL)
SELECT cliente_id, count(DISTINCT venda_id) AS compras, min(data_venda) AS primeira_compra, max(data_venda) AS ultima_compra,
  CAST(epoch_us(max(data_venda)) - epoch_us(min(data_venda)) AS DOUBLE) / 86400000000 / (count(DISTINCT venda_id) - 1)
    AS intervalo_medio_dias
FROM d GROUP BY 1 HAVING count(DISTINCT venda_id) >= 2
"""

CROSS_DEALERSHIP_SALES_SQL = _WITH + """
SELECT f.concessionaria_id AS concessionaria_venda, v.concessionaria_id AS concessionaria_vendedor,
  count(*) AS quantidade_vendas, CAST(sum(f.valor_venda) AS DECIMAL(20,2)) AS faturamento
FROM f JOIN ven v ON f.vendedor_id = v.vendedor_id
WHERE f.concessionaria_id IS NOT NULL AND v.concessionaria_id IS NOT NULL AND f.concessionaria_id <> v.concessionaria_id
GROUP BY 1, 2
"""

LATE_ARRIVING_SALES_SQL = f"""WITH s AS ({staging.STG_VENDAS_SQL}),
l AS (SELECT CAST(date_trunc('month', data_venda) AS TIMESTAMP) AS mes_venda,
             epoch_us(data_inclusao) - epoch_us(data_venda) AS lag FROM s WHERE data_venda IS NOT NULL)
SELECT mes_venda, count(*) AS vendas, count(*) FILTER (WHERE lag > 86400000000) AS atrasadas_1d,
  count(*) FILTER (WHERE lag > 30 * 86400000000) AS atrasadas_30d, count(*) FILTER (WHERE lag < 0) AS antecipadas,
  CAST(max(lag) AS DOUBLE) / 86400000000 AS atraso_max_dias
FROM l GROUP BY 1
"""

STATE_REVENUE_SHARE_SQL = _WITH + """, s AS (
  SELECT g.estado_id, g.nome_estado AS estado, CAST(sum(f.valor_venda) AS DECIMAL(20,2)) AS faturamento
  FROM f JOIN geo g ON f.concessionaria_id = g.concessionaria_id GROUP BY 1, 2)
SELECT estado_id, estado, faturamento, CAST(faturamento AS DOUBLE) / (SELECT CAST(sum(faturamento) AS DOUBLE) FROM s)
  AS participacao FROM s
"""

DEALERSHIP_PARETO_SQL = f"""WITH d AS ({marts.DEALERSHIP_SALES_SQL}),
r AS (SELECT id, faturamento,
        CAST(row_number() OVER (ORDER BY faturamento DESC, id) AS INTEGER) AS posicao,
        sum(faturamento) OVER (ORDER BY faturamento DESC, id ROWS UNBOUNDED PRECEDING) AS acc
      FROM d WHERE faturamento IS NOT NULL),
t AS (SELECT CAST(sum(faturamento) AS DOUBLE) AS total FROM d WHERE faturamento IS NOT NULL)
SELECT id, faturamento, posicao, CAST(acc AS DOUBLE) / t.total AS participacao_acumulada
FROM r, t WHERE CAST(acc - faturamento AS DOUBLE) / t.total < 0.8
"""

ATYPICAL_SALE_AMOUNTS_SQL = _WITH + """
SELECT DISTINCT f.venda_id, f.veiculo_id, f.valor_venda, vei.valor_sugerido,
  CASE WHEN vei.valor_sugerido <> 0 THEN CAST(f.valor_venda AS DOUBLE) / CAST(vei.valor_sugerido AS DOUBLE) END AS razao
FROM f JOIN vei ON f.veiculo_id = vei.veiculo_id
WHERE f.valor_venda IS NOT NULL AND vei.valor_sugerido IS NOT NULL AND (f.valor_venda <= 0 OR (vei.valor_sugerido > 0 AND
  (CAST(f.valor_venda AS DOUBLE) / CAST(vei.valor_sugerido AS DOUBLE) < 0.5
   OR CAST(f.valor_venda AS DOUBLE) / CAST(vei.valor_sugerido AS DOUBLE) > 1.5)))
"""

REGIONAL_ROLLUP_SQL = _WITH + """, b AS (SELECT g.estado_id, g.cidade_id, CAST(year(f.data_venda) AS INTEGER) AS ano, f.venda_id,
  f.valor_venda FROM f JOIN geo g ON f.concessionaria_id = g.concessionaria_id)
SELECT CASE grouping(estado_id, cidade_id, ano) WHEN 0 THEN 'cidade' WHEN 2 THEN 'estado' WHEN 6 THEN 'pais' ELSE 'total' END
  AS nivel, estado_id, cidade_id, ano, count(venda_id) AS quantidade_vendas,
  CAST(sum(valor_venda) AS DECIMAL(20,2)) AS faturamento
FROM b GROUP BY GROUPING SETS ((estado_id, cidade_id, ano), (estado_id, ano), (ano), ())
"""

TYPE_STATE_YEAR_CUBE_SQL = _WITH + """, b AS (SELECT upper(trim(vei.tipo)) AS tipo, g.estado_id,
  CAST(year(f.data_venda) AS INTEGER) AS ano, f.venda_id, f.valor_venda
  FROM f JOIN geo g ON f.concessionaria_id = g.concessionaria_id JOIN vei ON f.veiculo_id = vei.veiculo_id)
SELECT CAST(grouping(tipo, estado_id, ano) AS INTEGER) AS agrupamento, tipo, estado_id, ano,
  count(venda_id) AS quantidade_vendas, CAST(sum(valor_venda) AS DECIMAL(20,2)) AS faturamento
FROM b GROUP BY CUBE (tipo, estado_id, ano)
"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = _WITH + """, d AS (
  SELECT concessionaria_id, CAST(data_venda AS DATE) AS dia, sum(valor_venda) AS s FROM f
  WHERE concessionaria_id IS NOT NULL AND data_venda IS NOT NULL GROUP BY 1, 2),
span AS (SELECT concessionaria_id, min(dia) AS a, max(dia) AS b FROM d GROUP BY 1),
cal AS (SELECT concessionaria_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS dia FROM span),
x AS (SELECT cal.concessionaria_id, cal.dia, CAST(coalesce(d.s, 0) AS DECIMAL(20,2)) AS faturamento_dia
      FROM cal LEFT JOIN d ON cal.concessionaria_id = d.concessionaria_id AND cal.dia = d.dia)
SELECT concessionaria_id, dia, faturamento_dia,
  sum(CAST(faturamento_dia AS DOUBLE)) OVER (PARTITION BY concessionaria_id ORDER BY dia ROWS 6 PRECEDING) / 7 AS media_7d
FROM x
"""

CUSTOMER_COHORTS_SQL = _WITH + """, p AS (SELECT DISTINCT cliente_id, CAST(date_trunc('month', data_venda) AS DATE) AS mes
  FROM f WHERE cliente_id IS NOT NULL AND data_venda IS NOT NULL),
c AS (SELECT cliente_id, min(mes) AS coorte FROM p GROUP BY 1)
SELECT c.coorte, CAST(date_diff('month', c.coorte, p.mes) AS INTEGER) AS mes_offset, count(DISTINCT p.cliente_id) AS clientes_ativos
FROM p JOIN c ON p.cliente_id = c.cliente_id GROUP BY 1, 2
"""

VEHICLE_MODEL_SALES_NORMALIZED_SQL = _WITH + """
SELECT regexp_replace(regexp_replace(lower(vei.nome_veiculo), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS modelo,
  count(DISTINCT vei.veiculo_id) AS veiculos, count(f.venda_id) AS quantidade_vendas,
  CAST(sum(f.valor_venda) AS DECIMAL(20,2)) AS faturamento
FROM f JOIN vei ON f.veiculo_id = vei.veiculo_id GROUP BY 1
"""

SELLER_REVENUE_CONCENTRATION_SQL = _WITH + """, s AS (SELECT concessionaria_id, vendedor_id, sum(valor_venda) AS s FROM f
  WHERE concessionaria_id IS NOT NULL AND vendedor_id IS NOT NULL AND valor_venda IS NOT NULL GROUP BY 1, 2),
t AS (SELECT concessionaria_id, sum(s) AS total FROM s GROUP BY 1)
SELECT s.concessionaria_id, count(*) AS vendedores,
  CASE WHEN min(s.s) < 0 THEN NULL ELSE sum(power(CAST(s.s AS DOUBLE) / CAST(t.total AS DOUBLE), 2)) END AS hhi
FROM s JOIN t ON s.concessionaria_id = t.concessionaria_id WHERE t.total > 0 GROUP BY 1
"""

SELLER_MONTH_REVENUE_SQL = _WITH + f"""
SELECT v.vendedor_id, v.nome_vendedor AS vendedor, c.concessionaria_id, c.concessionaria, {_MONTH} AS mes_venda, {_MEASURES}
FROM f JOIN ven v ON f.vendedor_id = v.vendedor_id JOIN con c ON c.concessionaria_id = v.concessionaria_id
GROUP BY 1, 2, 3, 4, 5
"""
