"""Staging models: one cleaned row per raw row.

None of them filters or deduplicates. Each passes ``data_inclusao`` through
and replaces ``data_atualizacao`` with the change stamp (the update time, or
the creation time when the row was never updated). They are cheap
projections, so they stay lazy: Catalyst inlines them into whatever reads
them and prunes the columns nobody uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.functions import changed_at, money, strip_spaces, title_case


def _audit() -> list:
    return [F.col("data_inclusao"), changed_at().alias("data_atualizacao")]


def stg_estados(estados: DataFrame) -> DataFrame:
    """States with name and abbreviation upper-cased (white space kept)."""
    return estados.select(
        "id_estados", F.upper("estado").alias("estado"), F.upper("sigla").alias("sigla"), *_audit()
    )


def stg_cidades(cidades: DataFrame) -> DataFrame:
    """Cities with a title-cased name."""
    return cidades.select("id_cidades", title_case("cidade").alias("nome_cidade"), "id_estados", *_audit())


def stg_concessionarias(concessionarias: DataFrame) -> DataFrame:
    """Dealerships with a title-cased name."""
    return concessionarias.select(
        "id_concessionarias", title_case("concessionaria").alias("concessionaria"), "id_cidades", *_audit()
    )


def stg_vendedores(vendedores: DataFrame) -> DataFrame:
    """Sellers with a title-cased name and their current dealership."""
    return vendedores.select(
        "id_vendedores", title_case("nome").alias("nome_vendedor"), "id_concessionarias", *_audit()
    )


def stg_clientes(clientes: DataFrame) -> DataFrame:
    """Customers with a title-cased name and the address stripped of surrounding spaces."""
    return clientes.select(
        "id_clientes",
        title_case("cliente").alias("cliente"),
        strip_spaces("endereco").alias("endereco"),
        "id_concessionarias",
        *_audit(),
    )


def stg_veiculos(veiculos: DataFrame) -> DataFrame:
    """Vehicles with the list price as money; text untouched, audit columns reversed."""
    return veiculos.select(
        "id_veiculos",
        "nome",
        "tipo",
        money("valor").alias("valor"),
        changed_at().alias("data_atualizacao"),
        "data_inclusao",
    )


def stg_vendas(vendas: DataFrame) -> DataFrame:
    """Sales with the amount paid as money; the free-text note is dropped."""
    return vendas.select(
        "id_vendas",
        "id_veiculos",
        "id_concessionarias",
        "id_vendedores",
        "id_clientes",
        money("valor_pago").alias("valor_venda"),
        "data_venda",
        *_audit(),
    )


# Staging model name -> (raw table it reads, builder).
STAGING: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "stg_estados": ("estados", stg_estados),
    "stg_cidades": ("cidades", stg_cidades),
    "stg_concessionarias": ("concessionarias", stg_concessionarias),
    "stg_vendedores": ("vendedores", stg_vendedores),
    "stg_clientes": ("clientes", stg_clientes),
    "stg_veiculos": ("veiculos", stg_veiculos),
    "stg_vendas": ("vendas", stg_vendas),
}


# Reference SQL (DuckDB) for the staging models, used by the tests to check
# the Spark plans. DuckDB has no title-case function: the word runs and the
# single delimiters are extracted, re-cased and joined back.
TITLE_CASE_SQL = (
    "array_to_string(list_transform(regexp_extract_all({x}, "
    "'[^\\s!?@\"^#$&~_,.:;+\\-*%/|\\\\\\[\\](){{}}<>]+|[\\s!?@\"^#$&~_,.:;+\\-*%/|\\\\\\[\\](){{}}<>]'), "
    "lambda w: upper(w[1]) || lower(w[2:])), '')"
)

STG_ESTADOS_SQL = """
SELECT id_estados, upper(estado) AS estado, upper(sigla) AS sigla, data_inclusao,
       coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM estados
"""

STG_CIDADES_SQL = f"""
SELECT id_cidades, {TITLE_CASE_SQL.format(x='cidade')} AS nome_cidade, id_estados, data_inclusao,
       coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM cidades
"""

STG_CONCESSIONARIAS_SQL = f"""
SELECT id_concessionarias, {TITLE_CASE_SQL.format(x='concessionaria')} AS concessionaria, id_cidades, data_inclusao,
       coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM concessionarias
"""

STG_VENDEDORES_SQL = f"""
SELECT id_vendedores, {TITLE_CASE_SQL.format(x='nome')} AS nome_vendedor, id_concessionarias, data_inclusao,
       coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM vendedores
"""

STG_CLIENTES_SQL = f"""
SELECT id_clientes, {TITLE_CASE_SQL.format(x='cliente')} AS cliente,
       regexp_replace(endereco, '^ +| +$', '', 'g') AS endereco, id_concessionarias, data_inclusao,
       coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM clientes
"""

STG_VEICULOS_SQL = """
SELECT id_veiculos, nome, tipo, CAST(valor AS DECIMAL(10,2)) AS valor,
       coalesce(data_atualizacao, data_inclusao) AS data_atualizacao, data_inclusao
FROM veiculos
"""

STG_VENDAS_SQL = """
SELECT id_vendas, id_veiculos, id_concessionarias, id_vendedores, id_clientes,
       CAST(valor_pago AS DECIMAL(10,2)) AS valor_venda, data_venda, data_inclusao,
       coalesce(data_atualizacao, data_inclusao) AS data_atualizacao
FROM vendas
"""
