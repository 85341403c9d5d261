"""Histories, sales as of their day, single-table loads, retention and late sales."""

import os
from datetime import date
from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from carlake.__main__ import main
from carlake.jobs import loads, streams
from carlake.plans import loading, versions
from carlake.session import new_run_folder
from carlake.sources.store import Warehouse
from carlake.sources.tables import SOURCE_TABLES, ParquetSource, key_intervals
from carlake.streaming import late
from carlake.streaming.sales import StreamPaths
from tests import golden
from tests.oracle import assert_matches

CASES = {
    "dimension_history": (loads.dimension_history, loads.DIMENSION_HISTORY_SQL),
    "sales_as_of_sale_date": (loads.sales_as_of_sale_date, loads.SALES_AS_OF_SALE_DATE_SQL),
    "stream_late_sales_report": (streams.stream_late_sales_report, late.LATE_SALES_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, odd, name):
    job, sql = CASES[name]
    for folder in (sf001, odd):
        assert assert_matches(job(spark, folder), sql, folder) > 0


DIMENSION = "vendedor_id long, nome_vendedor string, concessionaria_id long, data_inclusao timestamp_ntz, data_atualizacao timestamp_ntz"
DAYS = ["2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00", "2024-04-01 00:00:00"]


def test_a_history_goes_on_from_load_to_load(spark):
    born, moved = dt(2020, 5, 5), dt(2024, 1, 15, 8)

    def sellers(*rows):
        return spark.createDataFrame([(*row, born, stamp) for *row, stamp in rows], DIMENSION)

    snapshots = [
        sellers((1, "Ana", 1, born), (2, "Bia", 1, born)),
        sellers((1, "Ana", 2, moved), (2, "Bia", 1, moved), (3, "Caio", None, born)),  # 1 moves, 2 has only a new stamp, 3 is new
        sellers((1, "Ana", 2, moved), (3, "Caio", None, born)),  # 2 is gone
        sellers((1, "Ana", 2, moved), (2, "Bia", 1, moved), (3, "Caio", 5, born)),  # 2 is back as it was, 3 moves
    ]
    history = versions.first_versions(snapshots[0], "vendedor_id")
    for snapshot, since, until in zip(snapshots[1:], DAYS, DAYS[1:]):
        history = versions.next_versions(history, snapshot, "vendedor_id", since, until)
    found = {(r.vendedor_id, r.versao): (r.valido_de, r.valido_ate, r.colunas_alteradas, r.concessionaria_id) for r in history.collect()}
    assert found == {
        (1, 1): (born, moved, [], 1), (1, 2): (moved, None, ["concessionaria_id"], 2),
        (2, 1): (born, dt(2024, 3, 1), [], 1), (2, 2): (dt(2024, 4, 1), None, [], 1),
        (3, 1): (born, dt(2024, 4, 1), [], None), (3, 2): (dt(2024, 4, 1), None, ["concessionaria_id"], 5),
    }
    sales = spark.createDataFrame([(1, dt(2024, 1, 15, 7)), (1, dt(2024, 1, 15, 8)), (1, None), (1, dt(1999, 1, 1)), (9, dt(2024, 1, 1)), (None, None)],
                                  "vendedor_id long, data_venda timestamp_ntz")
    at = versions.with_version(sales, history, "vendedor_id", "seller").select("vendedor_id", "seller.concessionaria_id").collect()
    assert sorted(map(str, at)) == sorted(map(str, spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, 1), (9, None), (None, None)],
                                                                        "vendedor_id long, concessionaria_id long").collect()))


def test_only_failed_tables_are_loaded_again(spark, tmp_path, capsys):
    folder = golden.write_tables(spark, golden.DAY1_SALES)
    partial = tmp_path / "source"
    partial.mkdir()
    for name in SOURCE_TABLES:
        if name != "cidades":
            os.symlink(f"{folder}/{name}.parquet", partial / f"{name}.parquet")
    store = Warehouse(spark, new_run_folder(spark, "loading_test"))
    source = ParquetSource(spark, str(partial))
    first = {r.tabela: r for r in loading.load_tables(spark, source, store).collect()}
    assert list(first) == list(SOURCE_TABLES) and first["cidades"].linhas_destino is None
    assert "cidades" in loading.failed_tables(store)["cidades"] and len(loading.failed_tables(store)) == 1
    versions_before = {name: store.committed_versions(name) for name in SOURCE_TABLES}

    os.symlink(f"{folder}/cidades.parquet", partial / "cidades.parquet")
    second = {r.tabela: r for r in loading.retry_failed_tables(spark, source, store).collect()}
    assert {name: r.tentativas for name, r in second.items()} == {name: 1 + (name == "cidades") for name in SOURCE_TABLES}
    assert not loading.failed_tables(store) and store.exists("cidades")
    assert all(store.committed_versions(name) == old for name, old in versions_before.items() if name != "cidades")

    assert main(["load_tables", str(partial), "--warehouse", store.root, "--tables", "estados"]) == 0
    assert capsys.readouterr().out.startswith("estados\t1\t")
    with pytest.raises(KeyError, match="vendass"):
        loading.load_tables(spark, source, store, ["vendass"])


def test_retention_keeps_the_current_version_and_those_of_other_runs(spark):
    store = Warehouse(spark, new_run_folder(spark, "retention_test"))
    other = Warehouse(spark, store.root)
    other.write(spark.range(1), "t")
    for n in (2, 3, 4):
        store.write(spark.range(n), "t")
    before = store.committed_versions("t")
    assert len(before) == 4
    removed = store.remove_old_versions("t", keep=2)
    assert store.committed_versions("t") == [before[0], *before[2:]] and removed == [f"{store.root}/t/{before[1]}"]
    assert store.remove_old_versions("t", keep=2) == [] and store.read("t").count() == 4
    with pytest.raises(ValueError):
        store.remove_old_versions("t", keep=0)


@pytest.mark.parametrize(("bounds", "greatest"), [([0, 10, 30], 95), ([10, 20], 5), ([0, 1], 10_000), ([5, 9], None), ([0, 10], 10)])
def test_key_intervals_hold_every_key_once(spark, bounds, greatest):
    conditions = key_intervals("id", bounds, greatest, 8)
    keys = spark.range(-5, 10_050, 7).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    times = sum(F.coalesce(F.expr(condition), F.lit(False)).cast("int") for condition in conditions)
    assert keys.where(times != 1).count() == 0
    assert len(conditions) <= len(bounds) + 1 + 8


def test_late_sales_do_not_depend_on_batches_or_restarts(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/vendas.parquet").orderBy(F.hash("id_vendas")).repartition(5).write.parquet(f"{tmp_path}/parts")
    files = sorted(f for f in os.listdir(tmp_path / "parts") if f.endswith(".parquet"))
    os.makedirs(tmp_path / "source" / "vendas")
    paths = StreamPaths(str(tmp_path / "job"))
    for arriving in (files[:1], files[1:4], files[4:], []):
        for f in arriving:
            os.link(tmp_path / "parts" / f, tmp_path / "source" / "vendas" / f)
        report = streams.stream_late_sales_report(spark, str(tmp_path / "source"), paths)
    assert_matches(report, late.LATE_SALES_REPORT_SQL, odd)
    dropped = Warehouse(spark, paths.root).read("vendas_atrasadas")
    assert dropped.count() == report.agg(F.sum("quantidade_descartada")).first()[0]
    assert dropped.agg(F.min("chegada")).first()[0] > date(2019, 1, 1)
