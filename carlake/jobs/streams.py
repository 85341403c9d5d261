"""Streaming jobs run over the sales table as a file stream.

Each job processes everything that has arrived (``availableNow``), keeping
its checkpoint and output in a fresh run folder, then returns its result
table. Run again with the same folder, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.functions import month_start
from carlake.jobs.common import source
from carlake.session import new_run_folder
from carlake.sources.store import Warehouse
from carlake.sources.tables import LOADED_SALES
from carlake.streaming import late, sales
from carlake.streaming.batchlog import BatchLog


# Epoch folders a stream's output may accumulate before a run folds them into a snapshot.
COMPACT_AFTER_EPOCHS = 32


def _paths(spark: SparkSession, label: str) -> sales.StreamPaths:
    return sales.StreamPaths(new_run_folder(spark, label))


def stream_upsert_vendas(spark: SparkSession, source_dir: str, paths: sales.StreamPaths | None = None) -> DataFrame:
    """Arriving sales upserted by key into the warehouse copy of the sales."""
    src = source(spark, source_dir)
    paths = paths or _paths(spark, "stream_upsert_vendas")
    log = BatchLog(spark, paths.output("chegadas"))
    stream = src.stream("vendas")
    initial = src.read(LOADED_SALES)
    sales.start_upsert(stream, log, "id_vendas", paths.checkpoint)
    if log.pending_epochs() > COMPACT_AFTER_EPOCHS:
        sales.compact_arrivals(initial, log, "id_vendas")
    return sales.upserted_table(initial, log, "id_vendas", stream.columns)


def _running(spark, source_dir, label, keys, finish_keys, paths=None, with_mean=True):
    src = source(spark, source_dir)
    paths = paths or _paths(spark, label)
    log = BatchLog(spark, paths.output("grupos"))
    aggregated = sales.sales_measures(src.stream("vendas"), keys)
    sales.start_running_aggregate(aggregated, log, paths.checkpoint)
    if log.pending_epochs() > COMPACT_AFTER_EPOCHS:
        log.compact(aggregated.schema, finish_keys)
    return sales.finish_measures(sales.running_result(log, aggregated.schema, finish_keys), with_mean=with_mean)


def stream_monthly_revenue(spark: SparkSession, source_dir: str, paths: sales.StreamPaths | None = None) -> DataFrame:
    """Running count, revenue and mean per month of sale."""
    out = _running(spark, source_dir, "stream_monthly_revenue", [month_start("data_venda").alias("mes_venda")],
                   ["mes_venda"], paths)
    return out.orderBy(F.col("mes_venda").asc_nulls_last())


def stream_dealership_revenue(spark: SparkSession, source_dir: str, paths: sales.StreamPaths | None = None) -> DataFrame:
    """Running count and revenue per dealership key (NULL a key of its own)."""
    return _running(spark, source_dir, "stream_dealership_revenue", ["id_concessionarias"], ["id_concessionarias"],
                    paths, with_mean=False)


def stream_validate_quarantine(spark: SparkSession, source_dir: str,
                               paths: sales.StreamPaths | None = None) -> DataFrame:
    """The quarantine after validating every arriving sale (``sales.accepted_sales`` gives the good rows)."""
    src = source(spark, source_dir)
    paths = paths or _paths(spark, "stream_validate_quarantine")
    parents = {column: src.read(column[len("id_"):]) for column in sales.REFERENCES}
    log = BatchLog(spark, paths.output("validadas"))
    stream = src.stream("vendas")
    sales.start_validation(stream, parents, log, paths.checkpoint)
    return sales.quarantined_sales(log, stream.schema)


def stream_dedup_vendas(spark: SparkSession, source_dir: str, paths: sales.StreamPaths | None = None) -> DataFrame:
    """The raw table fed with the first occurrence of every arriving (key, change stamp)."""
    src = source(spark, source_dir)
    paths = paths or _paths(spark, "stream_dedup_vendas")
    stream = src.stream("vendas")
    sales.start_dedup(stream, "id_vendas", paths.output("raw"), paths.checkpoint)
    return spark.read.schema(stream.schema).parquet(paths.output("raw"))


def stream_daily_revenue_late_cutoff(spark: SparkSession, source_dir: str,
                                     paths: sales.StreamPaths | None = None) -> DataFrame:
    """Daily revenue per dealership by sale time, dropping sales more than seven days late."""
    src = source(spark, source_dir)
    paths = paths or _paths(spark, "stream_daily_revenue_late_cutoff")
    log = BatchLog(spark, paths.output("dias"))
    aggregated = sales.daily_revenue_with_cutoff(src.stream("vendas"))
    sales.start_running_aggregate(aggregated, log, paths.checkpoint)
    if log.pending_epochs() > COMPACT_AFTER_EPOCHS:
        log.compact(aggregated.schema, ["id_concessionarias", "dia"])
    latest = sales.running_result(log, aggregated.schema, ["id_concessionarias", "dia"])
    return sales.finish_measures(latest, with_mean=False)


def stream_late_sales_report(spark: SparkSession, source_dir: str, paths: sales.StreamPaths | None = None) -> DataFrame:
    """Number and revenue of the sales that arrived too late to count, per day of sale; the sales are stored."""
    src = source(spark, source_dir)
    paths = paths or _paths(spark, "stream_late_sales_report")
    days, old_sales = BatchLog(spark, paths.output("dias_de_chegada")), BatchLog(spark, paths.output("vendas_antigas"))
    stream = src.stream("vendas")
    late.start_late_watch(stream, days, old_sales, paths.checkpoint)
    dropped = Warehouse(spark, paths.root).write(late.late_sales(days, old_sales, stream.schema), "vendas_atrasadas")
    return late.late_sales_by_day(dropped)


# Reference SQL (DuckDB): what each stream's result must equal once every row has arrived.
STREAM_UPSERT_VENDAS_SQL = f"""
SELECT id_vendas, id_veiculos, id_concessionarias, id_vendedores, id_clientes, valor_pago, data_venda, data_inclusao,
       data_atualizacao, observacao
FROM {LOADED_SALES} WHERE id_vendas NOT IN (SELECT id_vendas FROM vendas)
UNION ALL
SELECT DISTINCT * FROM vendas
"""

_STREAM_MEASURES = """count(*) AS quantidade_vendas, CAST(sum(CAST(valor_pago AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS faturamento"""

STREAM_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', data_venda) AS TIMESTAMP) AS mes_venda, {_STREAM_MEASURES},
  CAST(sum(CAST(valor_pago AS DECIMAL(10,2))) AS DOUBLE) / nullif(count(valor_pago), 0) AS faturamento_medio
FROM vendas GROUP BY 1 ORDER BY 1 NULLS LAST
"""

STREAM_DEALERSHIP_REVENUE_SQL = f"""
SELECT id_concessionarias, {_STREAM_MEASURES} FROM vendas GROUP BY 1
"""

STREAM_VALIDATE_QUARANTINE_SQL = """
WITH r AS (
  SELECT v.id_vendas, list_sort(list_filter([
    CASE WHEN v.id_clientes IS NULL OR v.id_clientes NOT IN (SELECT id_clientes FROM clientes WHERE id_clientes IS NOT NULL) THEN 'id_clientes' END,
    CASE WHEN v.id_concessionarias IS NULL OR v.id_concessionarias NOT IN
      (SELECT id_concessionarias FROM concessionarias WHERE id_concessionarias IS NOT NULL) THEN 'id_concessionarias' END,
    CASE WHEN v.id_vendedores IS NULL OR v.id_vendedores NOT IN (SELECT id_vendedores FROM vendedores WHERE id_vendedores IS NOT NULL) THEN 'id_vendedores' END,
    CASE WHEN v.id_veiculos IS NULL OR v.id_veiculos NOT IN (SELECT id_veiculos FROM veiculos WHERE id_veiculos IS NOT NULL) THEN 'id_veiculos' END,
    CASE WHEN v.data_venda IS NULL THEN 'data_venda' END,
    CASE WHEN v.valor_pago IS NULL OR v.valor_pago < 0 THEN 'valor_pago' END], lambda x: x IS NOT NULL)) AS motivos
  FROM vendas v)
SELECT id_vendas, motivos FROM r WHERE len(motivos) > 0
"""

STREAM_DEDUP_VENDAS_SQL = "SELECT DISTINCT * FROM vendas"
