import contextlib
import io

import pytest

from carlake.jobs import checks, loads, refresh
from tests.oracle import assert_matches

CASES = {
    "table_watermark": (loads.table_watermark, loads.TABLE_WATERMARK_SQL),
    "extract_incremental": (loads.extract_incremental, loads.EXTRACT_INCREMENTAL_SQL),
    "load_vendas_incremental": (loads.load_vendas_incremental, loads.LOAD_VENDAS_INCREMENTAL_SQL),
    "initial_full_load": (loads.initial_full_load, loads.INITIAL_FULL_LOAD_SQL),
    "check_not_null": (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_unique": (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    "check_relationships": (checks.check_relationships, checks.CHECK_RELATIONSHIPS_SQL),
    "quality_report": (checks.quality_report, checks.QUALITY_REPORT_SQL),
    "fact_delta": (refresh.fact_delta, refresh.FACT_DELTA_SQL),
    "fct_vendas_incremental": (refresh.fct_vendas_incremental, refresh.FCT_VENDAS_INCREMENTAL_SQL),
    "incremental_vs_full_fact_drift": (refresh.incremental_vs_full_fact_drift,
                                       refresh.INCREMENTAL_VS_FULL_FACT_DRIFT_SQL),
    "refresh_warehouse": (refresh.refresh_warehouse, refresh.REFRESH_WAREHOUSE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    job, sql = CASES[name]
    assert_matches(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name", ["load_vendas_incremental", "quality_report", "fct_vendas_incremental",
                                  "check_relationships"])
def test_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_matches(job(spark, odd), sql, odd)


def test_quality_report_has_56_checks(spark, sf001):
    report = checks.quality_report(spark, sf001)
    assert report.count() == 56
    assert {r["teste"] for r in report.select("teste").distinct().collect()} == {"not_null", "unique", "relationships"}


def test_extract_filter_reaches_the_scan(spark, sf001):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        loads.extract_incremental(spark, sf001).explain("formatted")
    pushed = [line for line in buf.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThan(id_vendas" in pushed[0] and "IsNull(data_atualizacao)" in pushed[0]
