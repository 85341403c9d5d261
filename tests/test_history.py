import pytest
from pyspark.sql import functions as F

from carlake.jobs import analytics, loads
from carlake.plans import detailed, history
from tests.oracle import assert_matches, duck

CASES = {
    "quality_report_history": (analytics.quality_report_history, history.QUALITY_REPORT_HISTORY_SQL),
    "revenue_restatement_by_month": (analytics.revenue_restatement_by_month, history.REVENUE_RESTATEMENT_BY_MONTH_SQL),
    "vendas_detalhadas": (analytics.vendas_detalhadas, detailed.VENDAS_DETALHADAS_SQL),
    "reconcile_vendas_copy": (loads.reconcile_vendas_copy, history.RECONCILE_VENDAS_COPY_SQL),
    "load_vendas_by_key_range": (loads.load_vendas_by_key_range, loads.LOAD_VENDAS_BY_KEY_RANGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, odd, name):
    job, sql = CASES[name]
    for folder in (sf001, odd):
        assert assert_matches(job(spark, folder), sql, folder) != 0


def test_merged_customers_keep_every_record_and_known_purchase(spark, odd):
    merged = analytics.customer_merge(spark, odd).agg(F.sum("registros"), F.sum("compras"), F.count("*")).first()
    groups = analytics.duplicate_customer_groups(spark, odd).agg(F.count("*") - F.count_distinct("grupo")).first()[0]
    _, known = duck("SELECT count(*) FROM (SELECT DISTINCT * FROM vendas WHERE id_clientes IN (SELECT id_clientes FROM clientes))", odd)
    _, records = duck("SELECT count(*) FROM clientes", odd)
    assert tuple(merged) == (records[0][0], known[0][0], records[0][0] - groups)
