"""Results stay exact when one key holds a third of all rows and one row is copied many times."""

import datetime as dt
import random

import pytest

from carlake.jobs import analytics, checks, loads, models, refresh
from carlake.plans import analytics as analysis_sql
from carlake.plans import diagnostics, facts, marts
from tests import golden
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up sales: dealership 1, vehicle 2 and customer 1 each on a third of the rows,
    and sale 1 repeated 400 times in both the source and the copy."""
    rng = random.Random(11)
    sales = []
    for i in range(2, 1502):
        hot = i % 3 == 0
        sold = dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 700), hours=rng.randint(0, 23))
        updated = sold + dt.timedelta(days=rng.randint(1, 40)) if rng.random() < 0.2 else None
        amount = None if rng.random() < 0.02 else f"{rng.randint(-10, 90000)}.{rng.randint(0, 999):03d}"
        sales.append(golden.sale(i, 2 if hot else rng.choice([1, 2, 99]), 1 if hot else rng.choice([1, 2, 3, None]),
                                 rng.choice([1, 2]), 1 if hot else rng.choice([1, 2, None]), amount, sold,
                                 sold + dt.timedelta(hours=rng.randint(0, 2000)), updated))
    copies = [golden.sale(1, 1, 1, 1, 1, "500.000", dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2))] * 400
    source = sales + copies
    loaded = [s for s in source if s[0] < 1200]
    return golden.write_tables(spark, source, loaded=loaded)


CASES = [
    (models.fct_vendas, facts.FCT_VENDAS_SQL),
    (models.analise_vendas_concessionaria, marts.DEALERSHIP_SALES_SQL),
    (models.analise_vendas_veiculo, marts.VEHICLE_SALES_SQL),
    (models.analise_vendas_temporal, marts.MONTHLY_SALES_SQL),
    (analytics.customer_rfm, analysis_sql.CUSTOMER_RFM_SQL),
    (analytics.top_vehicles_by_state, analysis_sql.TOP_VEHICLES_BY_STATE_SQL),
    (analytics.daily_revenue_moving_average, analysis_sql.DAILY_REVENUE_MOVING_AVERAGE_SQL),
    (analytics.orphan_sales, diagnostics.ORPHAN_SALES_SQL),
    (analytics.duplicate_sale_keys, diagnostics.DUPLICATE_SALE_KEYS_SQL),
    (analytics.source_deletes_not_propagated, diagnostics.SOURCE_DELETES_NOT_PROPAGATED_SQL),
    (analytics.load_reconciliation, diagnostics.LOAD_RECONCILIATION_SQL),
    (checks.quality_report, checks.QUALITY_REPORT_SQL),
    (loads.load_vendas_incremental, loads.LOAD_VENDAS_INCREMENTAL_SQL),
    (refresh.fct_vendas_incremental, refresh.FCT_VENDAS_INCREMENTAL_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_skewed_data_gives_exact_results(spark, skewed, job, sql):
    assert_matches(job(spark, skewed), sql, skewed)
