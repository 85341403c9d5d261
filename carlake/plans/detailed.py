"""Sales with names instead of keys, and sales under merged customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.operators import measures
from carlake.operators.joins import join_on_counted_side
from carlake.plans import dimensions, facts

# Rows with names that may be shipped to every executor: about 100 bytes each.
NAMED_ROW_LIMIT = 1_000_000


def detailed_sales(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with the names its keys stand for; unknown keys leave them NULL."""
    places = (
        dims["dim_concessionarias"].select("concessionaria_id", "concessionaria", "cidade_id")
        .join(dims["dim_cidades"].select("cidade_id", "nome_cidade", "estado_id"), "cidade_id", "left")
        .join(dims["dim_estados"].select("estado_id", "nome_estado", "sigla"), "estado_id", "left").drop("estado_id", "cidade_id")
    )
    named = {
        "veiculo_id": dims["dim_veiculos"].select("veiculo_id", "nome_veiculo", "tipo", "valor_sugerido"),
        "concessionaria_id": places,
        "vendedor_id": dims["dim_vendedores"].select("vendedor_id", "nome_vendedor"),
        "cliente_id": dims["dim_clientes"].select("cliente_id", "nome_cliente"),
    }
    out = fact
    for key, table in named.items():
        out = join_on_counted_side(out, table, key, "left", table.count(), NAMED_ROW_LIMIT)
    return out.select("venda_id", "data_venda", "valor_venda", "nome_veiculo", "tipo", "valor_sugerido", "concessionaria", "nome_cidade",
                      "nome_estado", "sigla", "nome_vendedor", "nome_cliente")


def surviving_customers(clientes: DataFrame, groups: DataFrame) -> DataFrame:
    """(cliente_id, sobrevivente): the record that stands for each customer record, itself where it has no duplicate."""
    found = groups.select("id_clientes", "grupo")
    return clientes.select("id_clientes").join(found, "id_clientes", "left").select(
        F.col("id_clientes").alias("cliente_id"), F.coalesce("grupo", "id_clientes").alias("sobrevivente"))


def fact_of_survivors(fact: DataFrame, survivors: DataFrame, rows: int) -> DataFrame:
    """The fact with each customer replaced by the surviving record; unknown customers stay."""
    joined = join_on_counted_side(fact, survivors, "cliente_id", "left", rows)
    return joined.withColumn("cliente_id", F.coalesce("sobrevivente", "cliente_id")).select(*fact.columns)


def merged_customers(fact: DataFrame, survivors: DataFrame) -> DataFrame:
    """Records and purchases of every surviving customer. Sales are summed per record before they meet the records."""
    bought = fact.distinct().groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_venda").alias("v"), F.min("data_venda").alias("first"), F.max("data_venda").alias("last"))
    return survivors.join(bought, "cliente_id", "left").groupBy(F.col("sobrevivente").alias("cliente_id")).agg(
        F.count(F.lit(1)).alias("registros"), F.coalesce(F.sum("n"), F.lit(0)).alias("compras"),
        F.sum("v").cast(measures.REVENUE_TYPE).alias("valor_total"), F.min("first").alias("primeira_compra"), F.max("last").alias("ultima_compra"))


# Reference SQL (DuckDB).
VENDAS_DETALHADAS_SQL = f"""
SELECT f.venda_id, f.data_venda, f.valor_venda, v.nome_veiculo, v.tipo, v.valor_sugerido, c.concessionaria, m.nome_cidade, e.nome_estado,
       e.sigla, s.nome_vendedor, k.nome_cliente
FROM ({facts.FCT_VENDAS_SQL}) f LEFT JOIN ({dimensions.DIM_VEICULOS_SQL}) v USING (veiculo_id)
LEFT JOIN ({dimensions.DIM_CONCESSIONARIAS_SQL}) c ON f.concessionaria_id = c.concessionaria_id
LEFT JOIN ({dimensions.DIM_CIDADES_SQL}) m ON c.cidade_id = m.cidade_id LEFT JOIN ({dimensions.DIM_ESTADOS_SQL}) e ON m.estado_id = e.estado_id
LEFT JOIN ({dimensions.DIM_VENDEDORES_SQL}) s ON f.vendedor_id = s.vendedor_id
LEFT JOIN ({dimensions.DIM_CLIENTES_SQL}) k ON f.cliente_id = k.cliente_id
"""
