import contextlib
import datetime as dt
import io
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carlake.jobs import analytics, checks, loads, models
from carlake.jobs.common import run_warehouse
from carlake.operators import incremental
from carlake.plans import refresh as refresh_plan
from carlake.plans.warehouse import Models
from carlake.sources.tables import ParquetSource
from tests import golden


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PLAN_JOBS = [
    (models, "analise_vendas_concessionaria"), (models, "fct_vendas"), (analytics, "customer_rfm"),
    (analytics, "top_vehicles_by_state"), (analytics, "orphan_sales"), (analytics, "dealership_pareto"),
    (analytics, "type_state_year_cube"), (analytics, "daily_revenue_moving_average"), (checks, "check_relationships"),
    (loads, "extract_incremental"),
]


@pytest.mark.parametrize("module, name", PLAN_JOBS)
def test_plans_have_no_python_or_cartesian_steps(spark, sf001, module, name):
    ops = re.findall(r"^\(\d+\) (\w+)", _plan(getattr(module, name)(spark, sf001)), re.M)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"} & set(ops)


def test_fact_does_not_shuffle_sales_when_dimension_keys_are_unique(spark, sf001):
    assert "Exchange" not in _plan(models.fct_vendas(spark, sf001).where(F.lit(True)))


def test_mart_shuffles_only_partial_aggregates(spark, sf001):
    from carlake.jobs.common import models as build

    plan = _plan(build(spark, sf001, "plan").mart("analise_vendas_concessionaria"))
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    exchanged = [b for b in blocks if re.match(r"\(\d+\) (Broadcast)?Exchange", b)]
    assert exchanged and "partial_count(venda_id" in plan
    # No shuffle or broadcast carries raw sale rows: the amounts travel only as partial sums.
    assert not [b for b in exchanged if "valor_venda#" in b or "valor_pago#" in b]


def _random_day(seed: int):
    """Made-up sales for a property test: day 1, then day 2 where stamps only move forward."""
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    day1, day2 = [], []
    for i in range(1, 41):
        created = base + dt.timedelta(days=rng.randint(0, 30), hours=rng.randint(0, 23))
        row = golden.sale(i, rng.randint(1, 2), rng.randint(1, 2), rng.randint(1, 2), rng.randint(1, 2),
                          f"{rng.randint(1, 9999)}.{rng.randint(0, 999):03d}", created, created)
        day1.append(row)
        if rng.random() < 0.4:
            updated = dt.datetime(2024, 3, 1) + dt.timedelta(hours=rng.randint(0, 500))
            row = row[:5] + (Decimal(f"{rng.randint(1, 9999)}.500"),) + row[6:8] + (updated, None)
        day2.append(row)
    for i in range(41, 41 + rng.randint(0, 10)):
        created = dt.datetime(2024, 3, 1) + dt.timedelta(hours=rng.randint(0, 500))
        day2.append(golden.sale(i, 1, 2, 1, 2, "123.456", created, created))
    return day1, day2


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_incremental_equals_full_when_stamps_move_forward(spark, seed):
    day1, day2 = _random_day(seed)
    folder = golden.write_tables(spark, day2, loaded=day1)
    src = ParquetSource(spark, folder)
    store = run_warehouse(spark, f"property-{seed}")
    raw = incremental.load_incremental(src.read("vendas"), src.read("vendas_carregadas"), "id_vendas", store, "raw").data
    assert sorted(map(tuple, raw.collect())) == sorted(map(tuple, src.read("vendas").collect()))
    stored = store.write(Models(src, raw_overrides={"vendas": src.read("vendas_carregadas")}).full_fact(), "fct")
    merged = refresh_plan.merge_fact(Models(src, raw_overrides={"vendas": raw}).full_fact(), stored, store, "fct")
    full = Models(src).full_fact()
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))
    again = incremental.load_incremental(src.read("vendas"), raw, "id_vendas", store, "raw")
    assert sorted(map(tuple, again.data.collect())) == sorted(map(tuple, raw.collect()))


def test_mart_totals_match_the_fact_when_checks_pass(spark):
    folder = golden.write_tables(spark, golden.DAY1_SALES)
    failing = {(r["modelo"], r["coluna"]) for r in checks.quality_report(spark, folder).where("falhas > 0").collect()}
    assert failing == {("fct_vendas", "veiculo_id")}
    fact_total = models.fct_vendas(spark, folder).agg(F.sum("valor_venda")).first()[0]
    for mart in ("analise_vendas_concessionaria", "analise_vendas_temporal", "analise_vendas_regional"):
        assert getattr(models, mart)(spark, folder).agg(F.sum("faturamento")).first()[0] == fact_total
    # The vehicle check fails (one sale names no vehicle), so the vehicle mart misses that sale.
    vehicle_total = models.analise_vendas_veiculo(spark, folder).agg(F.sum("faturamento")).first()[0]
    assert fact_total - vehicle_total == Decimal("50.00")
