import os
import tempfile
from datetime import datetime as dt

import pytest

from carlake.jobs import streams
from carlake.plans import marts
from carlake.sources.tables import LOADED_SALES, SOURCE_TABLES, ParquetSource
from carlake.streaming.sales import StreamPaths
from tests.oracle import assert_matches

JOBS = {
    "stream_upsert_vendas": streams.STREAM_UPSERT_VENDAS_SQL,
    "stream_monthly_revenue": streams.STREAM_MONTHLY_REVENUE_SQL,
    "stream_dealership_revenue": streams.STREAM_DEALERSHIP_REVENUE_SQL,
    "stream_validate_quarantine": streams.STREAM_VALIDATE_QUARANTINE_SQL,
    "stream_dedup_vendas": streams.STREAM_DEDUP_VENDAS_SQL,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_matches_reference_sql(spark, sf01, name):
    assert_matches(getattr(streams, name)(spark, sf01), JOBS[name], sf01)


def test_monthly_stream_equals_the_monthly_mart(spark, sf01):
    assert_matches(streams.stream_monthly_revenue(spark, sf01), marts.MONTHLY_SALES_SQL, sf01, ordered=True)


@pytest.fixture(scope="module")
def split_source(spark, odd):
    """The odd tables with the sales split into files that arrive in two waves."""
    folder = tempfile.mkdtemp(prefix="carlake-stream-")
    for name in list(SOURCE_TABLES) + [LOADED_SALES]:
        if name != "vendas":
            spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    staging = f"{folder}/_parts"
    # Rows in random order and spread over many files, so batches cut through repeated keys.
    spark.read.parquet(f"{odd}/vendas.parquet").orderBy("observacao").repartition(6).write.parquet(staging)
    return folder, staging, odd


def _arrive(folder, staging, files):
    os.makedirs(f"{folder}/vendas", exist_ok=True)
    for f in files:
        os.link(f"{staging}/{f}", f"{folder}/vendas/{f}")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_restarts_without_loss_or_double_counting(spark, split_source, name):
    folder, staging, odd = split_source
    parts = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    run_folder = tempfile.mkdtemp(prefix=f"carlake-{name}-", dir=folder)
    source_dir = f"{run_folder}/src"
    os.makedirs(source_dir)
    for entry in os.listdir(folder):
        if entry.endswith(".parquet"):
            os.symlink(f"{folder}/{entry}", f"{source_dir}/{entry}")
    paths = StreamPaths(f"{run_folder}/job")
    job = getattr(streams, name)
    _arrive(source_dir, staging, parts[:2])
    job(spark, source_dir, paths)
    _arrive(source_dir, staging, parts[2:])
    job(spark, source_dir, paths)
    result = job(spark, source_dir, paths)
    sql = JOBS[name]
    assert_matches(result, sql, odd)


def test_validation_stopped_before_its_commit_keeps_every_sale_on_one_side(spark, tmp_path):
    """The batch is written but not yet noted in the checkpoint; then a missing customer arrives and the job restarts."""
    from carlake.streaming import sales
    from carlake.streaming.batchlog import BatchLog
    from tests import golden

    unknown = golden.sale(90, 1, 1, 1, 777, "5.000", dt(2024, 2, 3), dt(2024, 2, 3))
    paths = StreamPaths(str(tmp_path / "job"))
    folder = golden.write_tables(spark, golden.DAY1_SALES + [unknown])
    stream = ParquetSource(spark, folder).stream("vendas")
    parents = {column: ParquetSource(spark, folder).read(column[len("id_"):]) for column in sales.REFERENCES}
    log = BatchLog(spark, paths.output("validadas"))
    sales.start_validation(stream, parents, log, paths.checkpoint)
    for name in os.listdir(f"{paths.checkpoint}/commits"):
        os.remove(f"{paths.checkpoint}/commits/{name}")
    parents["id_clientes"] = parents["id_clientes"].select("id_clientes").union(spark.sql("SELECT 777L"))
    sales.start_validation(stream, parents, log, paths.checkpoint)
    good = [r.id_vendas for r in sales.accepted_sales(log, stream.schema).collect()]
    bad = [r.id_vendas for r in sales.quarantined_sales(log, stream.schema).collect()]
    assert sorted(good + bad) == sorted(r[0] for r in golden.DAY1_SALES + [unknown]) and 90 in bad


def test_late_sales_beyond_seven_days_are_dropped(spark, tmp_path):
    # Made-up arrivals: a first file up to 2024-03-20, then a file with one sale 3 days
    # behind that (kept) and one 12 days behind (dropped: older than the watermark).
    from carlake.sources.tables import LOADED_SALES
    from tests import golden

    folder = golden.write_tables(spark, golden.DAY1_SALES)
    stream_dir = f"{folder}/vendas_stream"
    first = [golden.sale(10, 1, 1, 1, 1, "100.000", dt(2024, 3, 20, 12), dt(2024, 3, 20, 13))]
    second = [golden.sale(11, 1, 1, 1, 1, "7.000", dt(2024, 3, 17, 10), dt(2024, 3, 21)),
              golden.sale(12, 1, 1, 1, 1, "9.000", dt(2024, 3, 8, 10), dt(2024, 3, 21))]
    spark.createDataFrame(first, golden.SCHEMAS["vendas"]).coalesce(1).write.parquet(f"{stream_dir}/a")
    paths = StreamPaths(str(tmp_path / "job"))
    src_dir = tmp_path / "src"
    src_dir.mkdir()
    for name in os.listdir(folder):
        if name.endswith(".parquet") and name not in ("vendas.parquet", f"{LOADED_SALES}.parquet"):
            os.symlink(f"{folder}/{name}", src_dir / name)
    os.makedirs(src_dir / "vendas")
    for f in os.listdir(f"{stream_dir}/a"):
        if f.endswith(".parquet"):
            os.link(f"{stream_dir}/a/{f}", src_dir / "vendas" / f"a-{f}")
    streams.stream_daily_revenue_late_cutoff(spark, str(src_dir), paths)
    spark.createDataFrame(second, golden.SCHEMAS["vendas"]).coalesce(1).write.parquet(f"{stream_dir}/b")
    for f in os.listdir(f"{stream_dir}/b"):
        if f.endswith(".parquet"):
            os.link(f"{stream_dir}/b/{f}", src_dir / "vendas" / f"b-{f}")
    out = {str(r["dia"]): r["faturamento"] for r in streams.stream_daily_revenue_late_cutoff(spark, str(src_dir), paths).collect()}
    assert str(out.get("2024-03-17")) == "7.00"
    assert "2024-03-08" not in out
    assert str(out["2024-03-20"]) == "100.00"


def test_compaction_keeps_the_result_and_later_batches(spark, split_source):
    from carlake.streaming import sales
    from carlake.streaming.batchlog import BatchLog

    folder, staging, odd = split_source
    parts = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    run_folder = tempfile.mkdtemp(prefix="carlake-compact-", dir=folder)
    source_dir = f"{run_folder}/src"
    os.makedirs(source_dir)
    for entry in os.listdir(folder):
        if entry.endswith(".parquet"):
            os.symlink(f"{folder}/{entry}", f"{source_dir}/{entry}")
    paths = StreamPaths(f"{run_folder}/job")
    _arrive(source_dir, staging, parts[:3])
    streams.stream_upsert_vendas(spark, source_dir, paths)
    log = BatchLog(spark, paths.output("chegadas"))
    initial = spark.read.parquet(f"{source_dir}/{LOADED_SALES}.parquet")
    assert sales.compact_arrivals(initial, log, "id_vendas")
    assert not sales.compact_arrivals(initial, log, "id_vendas")
    _arrive(source_dir, staging, parts[3:])
    result = streams.stream_upsert_vendas(spark, source_dir, paths)
    assert_matches(result, JOBS["stream_upsert_vendas"], odd)
    assert log.pending_epochs() < len(log.committed())


def test_daily_revenue_does_not_depend_on_the_session_zone(spark, sf001):
    utc = {(r[0], str(r[1])): (r[2], r[3]) for r in streams.stream_daily_revenue_late_cutoff(spark, sf001).collect()}
    local = spark.newSession()
    local.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    other = {(r[0], str(r[1])): (r[2], r[3]) for r in streams.stream_daily_revenue_late_cutoff(local, sf001).collect()}
    assert utc == other and len(utc) > 0
    from tests.oracle import duck

    _, days = duck("SELECT count(DISTINCT (id_concessionarias, CAST(data_venda AS DATE))) FROM vendas "
                   "WHERE data_venda IS NOT NULL", sf001)
    assert len(utc) <= days[0][0]


def test_runs_fold_many_epochs_into_a_snapshot(spark, split_source, monkeypatch):
    folder, staging, odd = split_source
    parts = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    run_folder = tempfile.mkdtemp(prefix="carlake-autocompact-", dir=folder)
    source_dir = f"{run_folder}/src"
    os.makedirs(source_dir)
    for entry in os.listdir(folder):
        if entry.endswith(".parquet"):
            os.symlink(f"{folder}/{entry}", f"{source_dir}/{entry}")
    paths = StreamPaths(f"{run_folder}/job")
    monkeypatch.setattr(streams, "COMPACT_AFTER_EPOCHS", 1)
    for i in range(len(parts)):
        _arrive(source_dir, staging, parts[i:i + 1])
        result = streams.stream_monthly_revenue(spark, source_dir, paths)
    assert_matches(result, JOBS["stream_monthly_revenue"], odd)
    assert any(d.startswith("snapshot=") for d in os.listdir(paths.output("grupos")))
