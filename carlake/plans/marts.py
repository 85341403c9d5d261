"""Sales marts: count, revenue and mean revenue per dealership, seller,
vehicle, month and region.

The marts carry no order: stored tables promise none, and a global sort is a
shuffle that later steps reading a mart do not need. Reports apply the order
when they are returned (``carlake.jobs.models.report_order``).

Every mart pre-aggregates the fact on its join key and joins the small
partial result to the dimensions (see ``carlake.operators.measures``). Inner
joins drop sales whose keys find no dimension row and leave out entities with
no sales; the monthly mart has no join, so totals may differ between marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.functions import month_start
from carlake.operators import measures
from carlake.plans import dimensions, facts


def geography(dim_concessionarias: DataFrame, dim_cidades: DataFrame, dim_estados: DataFrame) -> DataFrame:
    """Dealership -> city -> state, inner-joined; one row per matching chain."""
    return (
        dim_concessionarias.select("concessionaria_id", "concessionaria", "cidade_id")
        .join(dim_cidades.select("cidade_id", "nome_cidade", "estado_id"), "cidade_id")
        .join(dim_estados.select("estado_id", "nome_estado"), "estado_id")
    )


def analise_vendas_concessionaria(fact, dim_concessionarias, dim_cidades, dim_estados) -> DataFrame:
    """Sales per dealership (the one on the sale) with its city and state."""
    parts = measures.partial(fact, ["concessionaria_id"])
    joined = parts.join(geography(dim_concessionarias, dim_cidades, dim_estados), "concessionaria_id")
    out = measures.final(joined, ["concessionaria_id", "concessionaria", "nome_cidade", "nome_estado"])
    return out.select(
        F.col("concessionaria_id").alias("id"),
        "concessionaria",
        F.col("nome_cidade").alias("cidade"),
        F.col("nome_estado").alias("estado"),
        "quantidade_vendas",
        "faturamento",
        "faturamento_medio",
    )


def analise_vendas_vendedor(fact, dim_vendedores, dim_concessionarias) -> DataFrame:
    """Sales per seller, shown with the seller's current dealership (not the sale's)."""
    parts = measures.partial(fact, ["vendedor_id"])
    joined = parts.join(dim_vendedores.select("vendedor_id", "nome_vendedor", "concessionaria_id"), "vendedor_id").join(
        dim_concessionarias.select("concessionaria_id", "concessionaria"), "concessionaria_id"
    )
    out = measures.final(joined, ["vendedor_id", "nome_vendedor", "concessionaria"])
    return out.select(
        F.col("vendedor_id").alias("id"),
        F.col("nome_vendedor").alias("vendedor"),
        "concessionaria",
        "quantidade_vendas",
        "faturamento",
        "faturamento_medio",
    )


def analise_vendas_veiculo(fact, dim_veiculos) -> DataFrame:
    """Sales per vehicle with its type and suggested price."""
    parts = measures.partial(fact, ["veiculo_id"])
    joined = parts.join(dim_veiculos.select("veiculo_id", "nome_veiculo", "tipo", "valor_sugerido"), "veiculo_id")
    out = measures.final(joined, ["veiculo_id", "nome_veiculo", "tipo", "valor_sugerido"])
    return out.select(
        F.col("veiculo_id").alias("id"),
        F.col("nome_veiculo").alias("veiculo"),
        "tipo",
        "valor_sugerido",
        "quantidade_vendas",
        "faturamento",
        "faturamento_medio",
    )


def analise_vendas_temporal(fact) -> DataFrame:
    """Sales per calendar month of the sale; NULL sale dates form a row of their own."""
    return measures.direct(fact, [month_start("data_venda").alias("mes_venda")])


def analise_vendas_regional(fact, dim_concessionarias, dim_cidades, dim_estados) -> DataFrame:
    """Sales per state and city of the selling dealership, from the sales themselves."""
    parts = measures.partial(fact, ["concessionaria_id"])
    joined = parts.join(geography(dim_concessionarias, dim_cidades, dim_estados), "concessionaria_id")
    out = measures.final(joined, ["estado_id", "nome_estado", "cidade_id", "nome_cidade"])
    return out.select(
        "estado_id",
        F.col("nome_estado").alias("estado"),
        "cidade_id",
        F.col("nome_cidade").alias("cidade"),
        "quantidade_vendas",
        "faturamento",
        "faturamento_medio",
    )


# Reference SQL (DuckDB) for the marts, over the fact and dimension SQL. The
# mean is the double sum over the count, as the Spark plan computes it.
_MEASURES_SQL = """COUNT(f.venda_id) AS quantidade_vendas, CAST(SUM(f.valor_venda) AS DECIMAL(20,2)) AS faturamento,
       CAST(SUM(f.valor_venda) AS DOUBLE) / NULLIF(COUNT(f.valor_venda), 0) AS faturamento_medio"""

DEALERSHIP_SALES_SQL = f"""
SELECT c.concessionaria_id AS id, c.concessionaria, ci.nome_cidade AS cidade, e.nome_estado AS estado,
       {_MEASURES_SQL}
FROM ({facts.FCT_VENDAS_SQL}) f
JOIN ({dimensions.DIM_CONCESSIONARIAS_SQL}) c ON f.concessionaria_id = c.concessionaria_id
JOIN ({dimensions.DIM_CIDADES_SQL}) ci ON c.cidade_id = ci.cidade_id
JOIN ({dimensions.DIM_ESTADOS_SQL}) e ON ci.estado_id = e.estado_id
GROUP BY 1, 2, 3, 4
ORDER BY faturamento DESC NULLS FIRST, id
"""

SELLER_SALES_SQL = f"""
SELECT v.vendedor_id AS id, v.nome_vendedor AS vendedor, c.concessionaria, {_MEASURES_SQL}
FROM ({facts.FCT_VENDAS_SQL}) f
JOIN ({dimensions.DIM_VENDEDORES_SQL}) v ON f.vendedor_id = v.vendedor_id
JOIN ({dimensions.DIM_CONCESSIONARIAS_SQL}) c ON c.concessionaria_id = v.concessionaria_id
GROUP BY 1, 2, 3
ORDER BY faturamento DESC NULLS FIRST, id
"""

VEHICLE_SALES_SQL = f"""
SELECT d.veiculo_id AS id, d.nome_veiculo AS veiculo, d.tipo, d.valor_sugerido, {_MEASURES_SQL}
FROM ({facts.FCT_VENDAS_SQL}) f
JOIN ({dimensions.DIM_VEICULOS_SQL}) d ON f.veiculo_id = d.veiculo_id
GROUP BY 1, 2, 3, 4
ORDER BY faturamento DESC NULLS FIRST, id
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', f.data_venda) AS TIMESTAMP) AS mes_venda, {_MEASURES_SQL}
FROM ({facts.FCT_VENDAS_SQL}) f
GROUP BY 1
ORDER BY mes_venda NULLS LAST
"""

REGIONAL_SALES_SQL = f"""
SELECT e.estado_id, e.nome_estado AS estado, ci.cidade_id, ci.nome_cidade AS cidade, {_MEASURES_SQL}
FROM ({facts.FCT_VENDAS_SQL}) f
JOIN ({dimensions.DIM_CONCESSIONARIAS_SQL}) c ON f.concessionaria_id = c.concessionaria_id
JOIN ({dimensions.DIM_CIDADES_SQL}) ci ON c.cidade_id = ci.cidade_id
JOIN ({dimensions.DIM_ESTADOS_SQL}) e ON ci.estado_id = e.estado_id
GROUP BY 1, 2, 3, 4
ORDER BY estado_id, cidade_id
"""
