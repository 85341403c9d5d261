import pytest

from carlake.jobs import models as jobs
from carlake.plans import dimensions, facts, marts, staging
from tests.oracle import assert_matches

MODEL_SQL = {
    "stg_estados": staging.STG_ESTADOS_SQL,
    "stg_cidades": staging.STG_CIDADES_SQL,
    "stg_concessionarias": staging.STG_CONCESSIONARIAS_SQL,
    "stg_vendedores": staging.STG_VENDEDORES_SQL,
    "stg_clientes": staging.STG_CLIENTES_SQL,
    "stg_veiculos": staging.STG_VEICULOS_SQL,
    "stg_vendas": staging.STG_VENDAS_SQL,
    "dim_estados": dimensions.DIM_ESTADOS_SQL,
    "dim_cidades": dimensions.DIM_CIDADES_SQL,
    "dim_concessionarias": dimensions.DIM_CONCESSIONARIAS_SQL,
    "dim_vendedores": dimensions.DIM_VENDEDORES_SQL,
    "dim_clientes": dimensions.DIM_CLIENTES_SQL,
    "dim_veiculos": dimensions.DIM_VEICULOS_SQL,
    "fct_vendas": facts.FCT_VENDAS_SQL,
    "analise_vendas_concessionaria": marts.DEALERSHIP_SALES_SQL,
    "analise_vendas_vendedor": marts.SELLER_SALES_SQL,
    "analise_vendas_veiculo": marts.VEHICLE_SALES_SQL,
    "analise_vendas_temporal": marts.MONTHLY_SALES_SQL,
    "analise_vendas_regional": marts.REGIONAL_SALES_SQL,
}

ORDERED = {"analise_vendas_concessionaria", "analise_vendas_vendedor", "analise_vendas_veiculo",
           "analise_vendas_temporal", "analise_vendas_regional"}


@pytest.mark.parametrize("name", sorted(MODEL_SQL))
def test_model_matches_reference_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert assert_matches(df, MODEL_SQL[name], sf01, ordered=name in ORDERED) > 0


@pytest.mark.parametrize("name", ["stg_clientes", "fct_vendas", "analise_vendas_concessionaria",
                                  "analise_vendas_veiculo", "analise_vendas_temporal"])
def test_model_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_matches(df, MODEL_SQL[name], odd, ordered=name in ORDERED)
