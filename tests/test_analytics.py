import pytest

from carlake.jobs import analytics as jobs
from carlake.plans import analytics, diagnostics
from tests.oracle import assert_matches

CASES = {
    "revenue_by_dealership_month": analytics.REVENUE_BY_DEALERSHIP_MONTH_SQL,
    "revenue_by_state_month": analytics.REVENUE_BY_STATE_MONTH_SQL,
    "seller_rank_in_dealership": analytics.SELLER_RANK_IN_DEALERSHIP_SQL,
    "top_vehicles_by_state": analytics.TOP_VEHICLES_BY_STATE_SQL,
    "dealership_month_over_month": analytics.DEALERSHIP_MONTH_OVER_MONTH_SQL,
    "cumulative_revenue_by_year": analytics.CUMULATIVE_REVENUE_BY_YEAR_SQL,
    "discount_by_vehicle_type": analytics.DISCOUNT_BY_VEHICLE_TYPE_SQL,
    "customer_rfm": analytics.CUSTOMER_RFM_SQL,
    "repeat_customers": analytics.REPEAT_CUSTOMERS_SQL,
    "cross_dealership_sales": analytics.CROSS_DEALERSHIP_SALES_SQL,
    "late_arriving_sales": analytics.LATE_ARRIVING_SALES_SQL,
    "state_revenue_share": analytics.STATE_REVENUE_SHARE_SQL,
    "dealership_pareto": analytics.DEALERSHIP_PARETO_SQL,
    "atypical_sale_amounts": analytics.ATYPICAL_SALE_AMOUNTS_SQL,
    "regional_rollup": analytics.REGIONAL_ROLLUP_SQL,
    "type_state_year_cube": analytics.TYPE_STATE_YEAR_CUBE_SQL,
    "daily_revenue_moving_average": analytics.DAILY_REVENUE_MOVING_AVERAGE_SQL,
    "customer_cohorts": analytics.CUSTOMER_COHORTS_SQL,
    "vehicle_model_sales_normalized": analytics.VEHICLE_MODEL_SALES_NORMALIZED_SQL,
    "seller_revenue_concentration": analytics.SELLER_REVENUE_CONCENTRATION_SQL,
    "orphan_sales": diagnostics.ORPHAN_SALES_SQL,
    "duplicate_sale_keys": diagnostics.DUPLICATE_SALE_KEYS_SQL,
    "raw_table_profile": diagnostics.RAW_TABLE_PROFILE_SQL,
    "unsold_entities": diagnostics.UNSOLD_ENTITIES_SQL,
    "source_deletes_not_propagated": diagnostics.SOURCE_DELETES_NOT_PROPAGATED_SQL,
    "missed_updates": diagnostics.MISSED_UPDATES_SQL,
    "suspicious_change_stamps": diagnostics.SUSPICIOUS_CHANGE_STAMPS_SQL,
    "load_reconciliation": diagnostics.LOAD_RECONCILIATION_SQL,
    "seller_month_revenue": analytics.SELLER_MONTH_REVENUE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    assert_matches(getattr(jobs, name)(spark, sf01), CASES[name], sf01)


@pytest.mark.parametrize("name", sorted(CASES))
def test_on_odd_rows(spark, odd, name):
    assert_matches(getattr(jobs, name)(spark, odd), CASES[name], odd)


def test_pareto_shares_are_increasing_and_cross_once(spark, sf01):
    rows = jobs.dealership_pareto(spark, sf01).orderBy("posicao").collect()
    shares = [r["participacao_acumulada"] for r in rows]
    assert shares == sorted(shares)
    assert [r["posicao"] for r in rows] == list(range(1, len(rows) + 1))
    assert shares[-1] >= 0.8 and (len(shares) == 1 or shares[-2] < 0.8)


def test_state_shares_sum_to_one(spark, sf01):
    total = sum(r["participacao"] for r in jobs.state_revenue_share(spark, sf01).collect())
    assert abs(total - 1.0) < 1e-9


def test_comparing_source_and_copy_shuffles_each_side_once(spark, sf01):
    plan = jobs.missed_updates(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2, plan
