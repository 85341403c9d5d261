import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carlake.jobs import checks, models, refresh
from carlake.jobs.common import run_warehouse, source
from carlake.operators import incremental, merge, partitioned
from carlake.plans import refresh as refresh_plan
from carlake.plans.warehouse import Models
from carlake.sources.tables import MissingSourceTable, ParquetSource
from tests import golden


@pytest.fixture(scope="module")
def day1(spark):
    return golden.write_tables(spark, golden.DAY1_SALES, loaded=golden.DAY1_SALES)


@pytest.fixture(scope="module")
def day2(spark):
    return golden.write_tables(spark, golden.DAY2_SALES, loaded=golden.DAY1_SALES)


def by_month(store, fact):
    table = partitioned.PartitionedTable(store, "fct_mes", partitioned.month_partition(), fact.schema)
    table.replace(fact, set())
    return table


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_dealership_mart_day1(spark, day1):
    got = rows(models.analise_vendas_concessionaria(spark, day1), "id", "concessionaria", "cidade", "estado",
               "quantidade_vendas", "faturamento")
    assert got == [(1, "Auto Sul", "Embu-Guaçu", "SÃO PAULO", 3, Decimal("310.01")),
                   (2, "J.P. Motors", "Curitiba", "PARANÁ", 2, Decimal("50.00"))]
    means = [r["faturamento_medio"] for r in models.analise_vendas_concessionaria(spark, day1).collect()]
    assert means == pytest.approx([103.336667, 50.0], abs=1e-6)


def test_seller_mart_uses_sellers_dealership(spark, day1):
    got = rows(models.analise_vendas_vendedor(spark, day1), "id", "vendedor", "concessionaria", "quantidade_vendas",
               "faturamento")
    assert got == [(2, "Rui D'ávila", "J.P. Motors", 3, Decimal("250.00")),
                   (1, "Ana Souza", "Auto Sul", 2, Decimal("110.01"))]


def test_vehicle_and_month_marts_day1(spark, day1):
    assert rows(models.analise_vendas_veiculo(spark, day1), "id", "veiculo", "tipo", "valor_sugerido",
                "quantidade_vendas", "faturamento") == [
        (2, "Brisa", "Sedan", Decimal("80000.00"), 2, Decimal("210.00")),
        (1, "aero GT", "suv", Decimal("100000.01"), 2, Decimal("100.01")),
    ]
    assert rows(models.analise_vendas_temporal(spark, day1), "mes_venda", "quantidade_vendas", "faturamento") == [
        (dt.datetime(2024, 1, 1), 1, Decimal("100.01")),
        (dt.datetime(2024, 2, 1), 4, Decimal("260.00")),
    ]


def test_addresses_keep_tabs(spark, day1):
    got = dict(rows(models.stg_clientes(spark, day1), "id_clientes", "endereco"))
    assert got == {1: "Rua A, 10", 2: "\tRua B"}


def test_exactly_one_check_fails(spark, day1):
    failing = rows(checks.quality_report(spark, day1).where("falhas > 0"), "modelo", "coluna", "teste", "falhas")
    assert failing == [("fct_vendas", "veiculo_id", "relationships", 1)]


def test_refresh_raises_before_marts_unless_report_only(spark, day1):
    m = Models(source(spark, day1), run_warehouse(spark, "golden_refresh"), stored=True)
    with pytest.raises(AssertionError, match="fct_vendas.veiculo_id relationships"):
        refresh_plan.refresh_warehouse(spark, m)
    assert not m.store.exists("analise_vendas_concessionaria")
    counts = dict(refresh.refresh_warehouse(spark, day1).collect())
    assert counts["fct_vendas"] == 5 and counts["analise_vendas_concessionaria"] == 2 and len(counts) == 19


def test_day2_load_then_rerun(spark, day2):
    src = ParquetSource(spark, day2)
    store = run_warehouse(spark, "golden_load")
    first = incremental.load_incremental(src.read("vendas"), src.read("vendas_carregadas"), "id_vendas", store, "raw")
    assert first.extracted == 4
    loaded = {r["id_vendas"]: r["valor_pago"] for r in first.data.collect()}
    assert sorted(loaded) == [1, 2, 3, 4, 5, 6, 7]
    assert loaded[2] == Decimal("200.000") and loaded[1] == Decimal("150.000")
    second = incremental.load_incremental(src.read("vendas"), first.data, "id_vendas", store, "raw")
    assert second.extracted == 1
    assert sorted(map(tuple, second.data.collect())) == sorted(map(tuple, first.data.collect()))


def test_watermark_of_empty_target_takes_everything(spark, day2):
    src = ParquetSource(spark, day2)
    empty = src.read("vendas").where(F.lit(False))
    assert incremental.table_watermark(empty, "id_vendas") == incremental.Watermark(0, None)
    store = run_warehouse(spark, "golden_empty")
    res = incremental.load_incremental(src.read("vendas"), empty, "id_vendas", store, "raw")
    assert res.extracted == len(golden.DAY2_SALES) == res.rows


def test_null_stamps_force_full_extract_and_keep_target_only_keys(spark, day2):
    src = ParquetSource(spark, day2)
    target = src.read("vendas_carregadas").withColumn("data_inclusao", F.lit(None).cast("timestamp_ntz")).withColumn(
        "data_atualizacao", F.lit(None).cast("timestamp_ntz"))
    res = incremental.load_incremental(src.read("vendas"), target, "id_vendas", run_warehouse(spark, "g"), "raw")
    assert res.extracted == len(golden.DAY2_SALES)
    assert 5 in {r["id_vendas"] for r in res.data.collect()}


def test_empty_batch_writes_nothing(spark, day2):
    src = ParquetSource(spark, day2)
    store = run_warehouse(spark, "golden_noop")
    target = src.read("vendas").withColumn("data_atualizacao", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))
    res = incremental.load_incremental(src.read("vendas").where("id_vendas < 3"), target, "id_vendas", store, "raw")
    assert res.extracted == 0 and not store.exists("raw")


def test_missing_source_table_is_named(spark, day2, tmp_path):
    with pytest.raises(MissingSourceTable, match="'nao_existe'"):
        ParquetSource(spark, day2).read("nao_existe")


def test_incremental_fact_misses_back_dated_sale(spark, day2):
    src = ParquetSource(spark, day2)
    store = run_warehouse(spark, "golden_fact")
    raw = incremental.load_incremental(src.read("vendas"), src.read("vendas_carregadas"), "id_vendas", store, "raw").data
    earlier = Models(src, raw_overrides={"vendas": src.read("vendas_carregadas")})
    today = Models(src, raw_overrides={"vendas": raw})
    stored = store.write(earlier.full_fact(), "fct")
    merged = refresh_plan.merge_fact(today.full_fact(), stored, store, "fct")
    ids = sorted(r["venda_id"] for r in merged.collect())
    assert ids == [1, 2, 3, 4, 5, 7]
    assert merged.agg(F.sum("valor_venda")).first()[0] == Decimal("440.00")
    assert today.full_fact().agg(F.sum("valor_venda")).first()[0] == Decimal("510.00")


def test_conflicting_delta_keys_raise(spark, day2):
    src = ParquetSource(spark, day2)
    m = Models(src)
    fact = m.full_fact()
    twice = fact.unionByName(fact.withColumn("valor_venda", F.col("valor_venda") + 1))
    with pytest.raises(merge.DeltaKeyError):
        refresh_plan.merge_fact(twice, fact.where("venda_id = 1"), run_warehouse(spark, "g"), "fct")


def test_schema_sync_adds_and_drops_columns(spark):
    stored = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, a string")
    model = spark.createDataFrame([(2, "novo", dt.datetime(2024, 1, 2))], "id bigint, b string, data_atualizacao timestamp_ntz")
    merged = refresh_plan.merge_fact(model, stored, run_warehouse(spark, "g"), "t", key="id")
    assert merged.columns == ["id", "b", "data_atualizacao"]
    assert sorted(rows(merged, "id", "b")) == [(1, None), (2, "novo")]


def test_duplicate_dimension_key_repeats_sales(spark):
    doubled = golden.DIMENSION_ROWS["veiculos"] + [golden.DIMENSION_ROWS["veiculos"][0]]
    folder = golden.write_tables(spark, golden.DAY1_SALES, overrides={"veiculos": doubled})
    assert models.fct_vendas(spark, folder).count() == 7


def test_moved_sale_leaves_no_stale_month(spark, day1):
    src = ParquetSource(spark, day1)
    store = run_warehouse(spark, "golden_months")
    table = by_month(store, Models(src).full_fact())
    moved = golden.DAY1_SALES[1:] + [golden.sale(1, 1, 1, 1, 1, "100.005", dt.datetime(2024, 3, 5), dt.datetime(2024, 2, 1),
                                                 dt.datetime(2024, 3, 6))]
    today = Models(src, raw_overrides={"vendas": spark.createDataFrame(moved, golden.SCHEMAS["vendas"])})
    out = partitioned.merge_by_month(today.full_fact(), table)
    assert sorted(table.partitions()) == ["_partition=2024-02", "_partition=2024-03"]
    got = {r["venda_id"]: r["data_venda"] for r in out.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5] and got[1] == dt.datetime(2024, 3, 5)


def test_one_missing_table_does_not_stop_the_others(spark, day2):
    src = ParquetSource(spark, day2)
    tables = {"estados": "id_estados", "nao_existe": "id", "vendas": "id_vendas"}
    targets = {"vendas": src.read("vendas_carregadas")}
    with pytest.raises(incremental.LoadErrors, match="nao_existe") as failure:
        incremental.load_all_tables(spark, src, tables, targets, run_warehouse(spark, "golden_all"))
    loaded = {r.table: r.extracted for r in failure.value.results}
    assert loaded == {"estados": 2, "vendas": 4}


def test_sale_leaving_the_null_month_empties_it(spark):
    undated = [golden.sale(1, 1, 1, 1, 1, "10.000", None, dt.datetime(2024, 2, 1))] + golden.DAY1_SALES[1:]
    folder = golden.write_tables(spark, undated)
    src = ParquetSource(spark, folder)
    store = run_warehouse(spark, "golden_null_month")
    table = by_month(store, Models(src).full_fact())
    assert "_partition=none" in table.partitions()
    dated = golden.DAY1_SALES[1:] + [golden.sale(1, 1, 1, 1, 1, "10.000", dt.datetime(2024, 2, 3), dt.datetime(2024, 2, 1),
                                                 dt.datetime(2024, 3, 6))]
    today = Models(src, raw_overrides={"vendas": spark.createDataFrame(dated, golden.SCHEMAS["vendas"])})
    out = partitioned.merge_by_month(today.full_fact(), table)
    assert "_partition=none" not in table.partitions()
    assert sorted(r["venda_id"] for r in out.collect()) == [1, 2, 3, 4, 5]


def test_two_daily_runs_on_one_warehouse(spark):
    from carlake.plans.refresh import daily_run

    store = run_warehouse(spark, "golden_daily")
    day1 = golden.write_tables(spark, golden.DAY1_SALES)
    first = dict(daily_run(spark, ParquetSource(spark, day1), store))
    assert first["carga_vendas"] == 5 and first["fct_vendas"] == 5 and len(first) == 26
    day2 = golden.write_tables(spark, golden.DAY2_SALES)
    second = dict(daily_run(spark, ParquetSource(spark, day2), store))
    assert second["carga_vendas"] == 4 and second["stg_vendas"] == 7
    fact = store.read("fct_vendas")
    assert sorted(r["venda_id"] for r in fact.collect()) == [1, 2, 3, 4, 5, 7]
    third = dict(daily_run(spark, ParquetSource(spark, day2), store))
    assert third["carga_vendas"] == 1 and third["fct_vendas"] == 6


def test_partitioned_merge_twice_changes_nothing(spark, day2):
    src = ParquetSource(spark, day2)
    store = run_warehouse(spark, "golden_months_twice")
    earlier = Models(src, raw_overrides={"vendas": src.read("vendas_carregadas")})
    table = by_month(store, earlier.full_fact())
    today = Models(src).full_fact()
    first = sorted(map(tuple, partitioned.merge_by_month(today, table).collect()))
    second = sorted(map(tuple, partitioned.merge_by_month(today, table).collect()))
    assert first == second and len(first) == 6


@pytest.mark.parametrize("stop_at", ["_delta_fct_mes", "fct_mes/partitions"])
def test_merge_stopped_at_any_write_changes_nothing(spark, day2, monkeypatch, stop_at):
    src = ParquetSource(spark, day2)
    store = run_warehouse(spark, "golden_months_stopped")
    earlier = Models(src, raw_overrides={"vendas": src.read("vendas_carregadas")})
    table = by_month(store, earlier.full_fact())
    before, today, write = sorted(map(tuple, table.read().collect())), Models(src).full_fact(), store.write

    def stopping(df, name, *args):
        if name == stop_at:
            raise KeyboardInterrupt
        return write(df, name, *args)

    monkeypatch.setattr(store, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        partitioned.merge_by_month(today, table)
    monkeypatch.undo()
    assert sorted(map(tuple, table.read().collect())) == before
    clean = by_month(run_warehouse(spark, "golden_months_clean"), earlier.full_fact())
    assert sorted(map(tuple, partitioned.merge_by_month(today, table).collect())) == \
        sorted(map(tuple, partitioned.merge_by_month(today, clean).collect()))
