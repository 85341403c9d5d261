"""Results that must not depend on limits, file splits or a single failing table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carlake.functions import normalize_spaces, title_case
from carlake.functions.columns import strip_spaces
from carlake.operators import incremental
from carlake.operators.graph import components_by_shared_keys, connected_components
from carlake.operators.joins import KeyLookup, repeat_for_duplicate_keys
from carlake.plans import approximate, learning, refresh
from carlake.sources.store import Warehouse


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1000).select((F.col("id") * 7919 % 100_003).alias("node"), ((F.col("id") + 1) * 7919 % 100_003).alias("other"))
    found = connected_components(chain, "node", "other")
    assert found.count() == 1001 and found.select("component").distinct().collect() == [(0,)]


def test_components_by_shared_keys_keep_single_nodes(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, None), (5, None), (6, "c"), (6, "c")]
    found = components_by_shared_keys(spark.createDataFrame(rows, "node int, key string")).collect()
    assert {tuple(r) for r in found} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6)}


def test_white_space(spark):
    row = spark.createDataFrame([(" Rua A \n", "Rua A ")], "a string, b string").select(
        strip_spaces("a"), normalize_spaces("b"), title_case(F.lower("b"))).first()
    assert tuple(row) == ("Rua A \n", "rua a", "Rua A ")


def test_sample_does_not_depend_on_file_splits(spark, tmp_path):
    path = f"{tmp_path}/sales"
    spark.range(200_000).repartition(3).write.option("parquet.block.size", 65_536).parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("64k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append({r.id for r in approximate.sample_sales_by_dealership(spark.read.parquet(path)).collect()})
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and 1700 < len(samples[0]) < 2300


def test_a_missing_table_does_not_stop_the_others(spark, tmp_path):
    stamp = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(1, stamp, None)], "id long, data_inclusao timestamp_ntz, data_atualizacao timestamp_ntz")

    class Source:
        def read(self, name):
            return rows

    def missing():
        raise FileNotFoundError("no copy of b")

    loaded, errors = incremental.load_all_tables(
        spark, Source(), {"a": "id", "b": "id", "c": "id"}, {"a": lambda: rows.limit(0), "b": missing, "c": None},
        Warehouse(spark, str(tmp_path)), raise_on_error=False)
    assert [r.table for r in loaded] == ["a", "c"] and set(errors) == {"b"}


def test_repeated_lookup_keys_repeat_the_row(spark):
    table = spark.createDataFrame([(1,), (1,), (1,), (2,)], "id long")
    out = repeat_for_duplicate_keys(spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k long, v string"), [KeyLookup("k", table, "id")])
    assert out.columns == ["k", "v"] and sorted(r.v for r in out.collect()) == ["x", "x", "x", "y", "z"]


def test_forecast_covers_new_and_idle_dealerships(spark):
    months = [dt.datetime(y, m, 1) for y in (2022, 2023, 2024) for m in range(1, 13)]
    rows = [(1, m, 100.0) for m in months] + [(2, m, 60.0) for m in months[-3:]] + [(3, m, 50.0) for m in months[:12]]
    monthly = spark.createDataFrame(rows, "concessionaria_id int, mes_venda timestamp_ntz, faturamento double")
    found = {r.concessionaria_id: r.faturamento_previsto for r in learning.revenue_forecast(monthly).where("passo = 1").collect()}
    assert found[3] == 0.0 and found[2] / found[1] == pytest.approx(0.6)


def test_differences_of_two_tables_take_one_shuffle(spark):
    columns = "id long, a int, b int"
    left = spark.createDataFrame([(1, 1, None), (2, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1), (4, 1, 2), (None, 1, 1), (6, None, None)], columns)
    right = spark.createDataFrame([(1, None, 1), (2, 1, 1), (5, 1, 1), (4, 1, 1), (4, 1, 2), (None, 1, 1), (6, None, None)], columns)
    found = refresh.distinct_differences(left, right, "id")
    assert {tuple(r) for r in found.collect()} == {(1, "diferente"), (3, "so_incremental"), (4, "diferente"), (5, "so_completo"),
                                                   (None, "so_incremental"), (None, "so_completo")}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Sort" not in plan
