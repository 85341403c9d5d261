"""Dimensions: the staging rows under warehouse names, rebuilt in full.

No history is kept: renaming an entity or moving a seller restates every
past sale that points at it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.plans import staging


def dim_estados(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("id_estados").alias("estado_id"),
        F.col("estado").alias("nome_estado"),
        "sigla",
        "data_inclusao",
        "data_atualizacao",
    )


def dim_cidades(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("id_cidades").alias("cidade_id"),
        "nome_cidade",
        F.col("id_estados").alias("estado_id"),
        "data_inclusao",
        "data_atualizacao",
    )


def dim_concessionarias(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("id_concessionarias").alias("concessionaria_id"),
        "concessionaria",
        F.col("id_cidades").alias("cidade_id"),
        "data_inclusao",
        "data_atualizacao",
    )


def dim_vendedores(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("id_vendedores").alias("vendedor_id"),
        "nome_vendedor",
        F.col("id_concessionarias").alias("concessionaria_id"),
        "data_inclusao",
        "data_atualizacao",
    )


def dim_clientes(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("id_clientes").alias("cliente_id"),
        F.col("cliente").alias("nome_cliente"),
        "endereco",
        F.col("id_concessionarias").alias("concessionaria_id"),
        "data_inclusao",
        "data_atualizacao",
    )


def dim_veiculos(stg: DataFrame) -> DataFrame:
    return stg.select(
        F.col("id_veiculos").alias("veiculo_id"),
        F.col("nome").alias("nome_veiculo"),
        "tipo",
        F.col("valor").alias("valor_sugerido"),
        "data_atualizacao",
        "data_inclusao",
    )


# Dimension name -> (staging model it reads, builder, key column).
DIMENSIONS: dict[str, tuple[str, Callable[[DataFrame], DataFrame], str]] = {
    "dim_estados": ("stg_estados", dim_estados, "estado_id"),
    "dim_cidades": ("stg_cidades", dim_cidades, "cidade_id"),
    "dim_concessionarias": ("stg_concessionarias", dim_concessionarias, "concessionaria_id"),
    "dim_vendedores": ("stg_vendedores", dim_vendedores, "vendedor_id"),
    "dim_clientes": ("stg_clientes", dim_clientes, "cliente_id"),
    "dim_veiculos": ("stg_veiculos", dim_veiculos, "veiculo_id"),
}


# Reference SQL (DuckDB) for the dimensions, over the staging SQL.
DIM_ESTADOS_SQL = f"""
SELECT id_estados AS estado_id, estado AS nome_estado, sigla, data_inclusao, data_atualizacao
FROM ({staging.STG_ESTADOS_SQL})
"""

DIM_CIDADES_SQL = f"""
SELECT id_cidades AS cidade_id, nome_cidade, id_estados AS estado_id, data_inclusao, data_atualizacao
FROM ({staging.STG_CIDADES_SQL})
"""

DIM_CONCESSIONARIAS_SQL = f"""
SELECT id_concessionarias AS concessionaria_id, concessionaria, id_cidades AS cidade_id, data_inclusao, data_atualizacao
FROM ({staging.STG_CONCESSIONARIAS_SQL})
"""

DIM_VENDEDORES_SQL = f"""
SELECT id_vendedores AS vendedor_id, nome_vendedor, id_concessionarias AS concessionaria_id, data_inclusao,
       data_atualizacao
FROM ({staging.STG_VENDEDORES_SQL})
"""

DIM_CLIENTES_SQL = f"""
SELECT id_clientes AS cliente_id, cliente AS nome_cliente, endereco, id_concessionarias AS concessionaria_id,
       data_inclusao, data_atualizacao
FROM ({staging.STG_CLIENTES_SQL})
"""

DIM_VEICULOS_SQL = f"""
SELECT id_veiculos AS veiculo_id, nome AS nome_veiculo, tipo, valor AS valor_sugerido, data_atualizacao,
       data_inclusao
FROM ({staging.STG_VEICULOS_SQL})
"""
