"""The sales fact: one row per staged sale, keys renamed.

It is left-joined to four dimensions but takes no column from them, so sales
with NULL or unknown keys stay and a dimension key present n times repeats the
sale n times. ``repeat_for_duplicate_keys`` gives exactly those rows without
shuffling the sales when the dimension keys are unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.plans import dimensions, staging
from carlake.operators.joins import KeyLookup, repeat_for_duplicate_keys

FACT_COLUMNS = [
    "venda_id",
    "veiculo_id",
    "concessionaria_id",
    "vendedor_id",
    "cliente_id",
    "valor_venda",
    "data_venda",
    "data_inclusao",
    "data_atualizacao",
]


def fact_rows(stg_vendas: DataFrame) -> DataFrame:
    """The staged sales under the fact's column names."""
    return stg_vendas.select(
        F.col("id_vendas").alias("venda_id"),
        F.col("id_veiculos").alias("veiculo_id"),
        F.col("id_concessionarias").alias("concessionaria_id"),
        F.col("id_vendedores").alias("vendedor_id"),
        F.col("id_clientes").alias("cliente_id"),
        "valor_venda",
        "data_venda",
        "data_inclusao",
        "data_atualizacao",
    )


def fct_vendas(
    stg_vendas: DataFrame,
    dim_veiculos: DataFrame,
    dim_concessionarias: DataFrame,
    dim_vendedores: DataFrame,
    dim_clientes: DataFrame,
) -> DataFrame:
    """Full build of the fact from staged sales and the four dimensions."""
    rows = repeat_for_duplicate_keys(
        fact_rows(stg_vendas),
        [
            KeyLookup("veiculo_id", dim_veiculos, "veiculo_id"),
            KeyLookup("concessionaria_id", dim_concessionarias, "concessionaria_id"),
            KeyLookup("vendedor_id", dim_vendedores, "vendedor_id"),
            KeyLookup("cliente_id", dim_clientes, "cliente_id"),
        ],
    )
    return rows.select(*FACT_COLUMNS)


# Reference SQL (DuckDB) for the full fact: the four left joins written out.
FCT_VENDAS_SQL = f"""
SELECT v.id_vendas AS venda_id, v.id_veiculos AS veiculo_id, v.id_concessionarias AS concessionaria_id,
       v.id_vendedores AS vendedor_id, v.id_clientes AS cliente_id, v.valor_venda, v.data_venda,
       v.data_inclusao, v.data_atualizacao
FROM ({staging.STG_VENDAS_SQL}) v
LEFT JOIN ({dimensions.DIM_VEICULOS_SQL}) vei ON vei.veiculo_id = v.id_veiculos
LEFT JOIN ({dimensions.DIM_CONCESSIONARIAS_SQL}) con ON con.concessionaria_id = v.id_concessionarias
LEFT JOIN ({dimensions.DIM_VENDEDORES_SQL}) ven ON ven.vendedor_id = v.id_vendedores
LEFT JOIN ({dimensions.DIM_CLIENTES_SQL}) cli ON cli.cliente_id = v.id_clientes
"""
