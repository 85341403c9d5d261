"""Stored summaries against exact values, and marts updated from changed sales."""

from datetime import datetime as dt
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from carlake.jobs import learned, refresh
from carlake.jobs.common import source
from carlake.plans import sequences, summaries
from carlake.session import new_run_folder
from carlake.sources.store import Warehouse
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_value_shift_is_close_to_the_exact_one(spark, folder, request):
    folder = request.getfixturevalue(folder)
    _, exact = duck(summaries.LOAD_VALUE_SHIFT_SQL, folder)
    exact = {row[:2]: row[2:] for row in exact}
    got = {tuple(row[:2]): tuple(row[2:]) for row in learned.load_value_shift(spark, folder).collect()}
    assert got.keys() == exact.keys() and len(got) > 100
    for key, (rows, nulls, median, shift) in got.items():
        assert (rows, nulls) == exact[key][:2] and (median is None) == (exact[key][2] is None)
        assert (shift is None) == (exact[key][3] is None) and (shift is None or abs(shift - exact[key][3]) <= 0.03), (key, shift, exact[key])
    _, values = duck("SELECT CAST(data_inclusao AS DATE), CAST(valor_pago AS DOUBLE) FROM vendas WHERE valor_pago IS NOT NULL", folder)
    by_load = {}
    for day, value in values:
        by_load.setdefault(day, []).append(value)
    for day, paid in by_load.items():
        median = got[day, "valor_pago"][2]
        assert min(sum(v <= median for v in paid), sum(v >= median for v in paid)) >= 0.48 * len(paid)


def test_returning_customers_are_close_to_the_exact_number(spark, sf01):
    _, exact = duck(summaries.RETURNING_CUSTOMERS_SQL, sf01)
    exact = {row[:2]: row[2] for row in exact}
    got = {(a, b): n for a, b, n in learned.returning_customers_between_months(spark, sf01).collect()}
    assert got.keys() == exact.keys() and got == exact  # so few customers are counted exactly
    buyers = summaries.month_buyers(source(spark, sf01).read("vendas"))
    between = summaries.returning_between(buyers, ("2019-01-01", "2020-12-01"), ("2023-01-01", "2024-12-01")).first()[0]
    _, both = duck("SELECT count(*) FROM (SELECT DISTINCT id_clientes FROM vendas WHERE year(data_venda) IN (2019, 2020) AND id_clientes IS NOT NULL "
                   "INTERSECT SELECT id_clientes FROM vendas WHERE year(data_venda) IN (2023, 2024))", sf01)
    assert between == both[0][0]


def test_large_sets_stay_within_the_allowed_error(spark):
    sales = spark.range(400_000).select(F.col("id").alias("id_clientes"), F.lit("2024-01-05").cast("timestamp_ntz").alias("data_venda")).union(
        spark.range(300_000, 500_000).select("id", F.lit("2024-02-05").cast("timestamp_ntz")))
    found = summaries.returning_customers(summaries.month_buyers(sales)).first().clientes
    assert abs(found - 100_000) < 0.02 * 500_000


def test_purchase_sequences_of_any_length(spark, sf01):
    assert_matches(learned.vehicle_purchase_sequences(spark, sf01), sequences.VEHICLE_PURCHASE_SEQUENCES_SQL, sf01)
    # Made-up purchases: 30 customers buy 1, 2, 1, 2, 3 in a row, 25 others 2, 3; customer 99 buys 7 a thousand times.
    runs = [(c, v, k) for c in range(30) for k, v in enumerate([1, 2, 1, 2, 3])] + [(c, v, k) for c in range(40, 65) for k, v in enumerate([2, 3])]
    runs += [(99, 7, k) for k in range(1000)]
    rows = [(c * 10_000 + k, c, v, dt(2024, 1, 1) + timedelta(hours=k)) for c, v, k in runs]
    fact = spark.createDataFrame(rows + rows[:5] + [(1, None, 1, None)], "venda_id long, cliente_id long, veiculo_id long, data_venda timestamp_ntz")
    found = sequences.purchase_sequences(fact, Warehouse(spark, new_run_folder(spark, "sequences_test")))
    bought = [1, 2, 1, 2, 3]
    expected = {tuple(bought[a:b]): 30 for a in range(5) for b in range(a + 2, 6)} | {(2, 3): 55}
    assert {tuple(r.sequencia): r.clientes for r in found.collect()} == expected


def test_marts_updated_from_changed_sales_equal_those_built_anew(spark, sf001):
    assert assert_matches(refresh.refresh_marts_incremental(spark, sf001), refresh.REFRESH_MARTS_INCREMENTAL_SQL, sf001) > 0
