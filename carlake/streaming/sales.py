"""Streaming jobs over arriving sales rows.

Every job reads the sales as a file stream, keeps its progress in a
checkpoint folder and can be stopped and restarted at any point: aggregates
live in Spark's state store, and outputs are written exactly once per
micro-batch (``BatchLog``) or by the file sink, whose commit log does the
same. Results do not depend on how the rows are batched or ordered.

For long-running streams with many keys, run the session with the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``), which keeps
state on local disk rather than in executor memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlake.functions import changed_at, money
from carlake.operators import measures
from carlake.operators.joins import join_on_counted_side
from carlake.streaming.batchlog import EPOCH_COLUMN, BatchLog

STAMP = "_changed_at"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint_of(self, name: str) -> str:
        return f"{self.root}/_checkpoint_{name}"


def _run(writer, available_now: bool = True, timeout: float | None = None):
    """Start a query; with ``available_now`` process what has arrived and stop."""
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination(timeout)
    return query


# Upsert by key --------------------------------------------------------------

def upsert_batch_rows(batch: DataFrame, key: str) -> DataFrame:
    """Per key, the arriving row with the greatest change stamp (identical arrivals give one row)."""
    rows = batch.distinct().withColumn(STAMP, changed_at())
    w = Window.partitionBy(key).orderBy(F.col(STAMP).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in batch.columns])
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def start_upsert(stream: DataFrame, log: BatchLog, key: str, checkpoint: str, available_now: bool = True):
    """Append each micro-batch's winning row per key to the batch log."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        log.append(upsert_batch_rows(batch, key), epoch_id)

    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def arrival_schema(initial: DataFrame) -> T.StructType:
    return T.StructType(initial.schema.fields + [T.StructField(STAMP, T.TimestampNTZType())])


def arrival_order() -> list:
    """Newest arrival first: greatest change stamp, then the later batch."""
    return [F.col(STAMP).desc_nulls_last(), F.col(EPOCH_COLUMN).desc()]


def compact_arrivals(initial: DataFrame, log: BatchLog, key: str) -> bool:
    """Fold the arrivals so far into one snapshot (see ``BatchLog.compact``)."""
    return log.compact(arrival_schema(initial), [key], arrival_order())


def upserted_table(initial: DataFrame, log: BatchLog, key: str, columns: list[str] | None = None) -> DataFrame:
    """The table after the upserts: arrived keys take their newest arrival, the rest stay as they were.

    Across batches the row with the greatest change stamp wins, then the later
    batch, so the result does not depend on how rows were batched.
    """
    winners = log.latest(arrival_schema(initial), [key], arrival_order()).select(*initial.columns)
    untouched = initial.join(winners.select(F.col(key).alias("_arrived")), F.col(key) == F.col("_arrived"), "left_anti")
    return untouched.unionByName(winners).select(*(columns or initial.columns))


# Running aggregates ------------------------------------------------------------

def sales_measures(stream: DataFrame, keys: list, amount: str = "valor_pago") -> DataFrame:
    """Count, revenue and non-NULL amount count per key over the stream (amounts as money)."""
    return stream.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("quantidade_vendas"),
        F.sum(money(amount)).alias("_s"),
        F.count(money(amount)).alias("_c"),
    )


def start_running_aggregate(aggregated: DataFrame, log: BatchLog, checkpoint: str, available_now: bool = True):
    """Update mode: each micro-batch appends only the groups it changed."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        log.append(batch, epoch_id)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def running_result(log: BatchLog, schema, keys: list[str]) -> DataFrame:
    """The current value of every group: its row from the latest batch that changed it."""
    return log.latest(schema, keys)


def finish_measures(df: DataFrame, with_mean: bool = True) -> DataFrame:
    cols = [c for c in df.columns if c not in ("_s", "_c")]
    out = df.select(*cols, F.col("_s").cast(measures.REVENUE_TYPE).alias("faturamento"),
                    measures.mean_of(F.col("_s"), F.col("_c")).alias("faturamento_medio"))
    return out if with_mean else out.drop("faturamento_medio")


# Validation with quarantine ------------------------------------------------------

# Sale column -> parent key column, in the order reasons are reported.
REFERENCES = {
    "id_clientes": "id_clientes",
    "id_concessionarias": "id_concessionarias",
    "id_vendedores": "id_vendedores",
    "id_veiculos": "id_veiculos",
}


def with_reasons(stream: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``motivos``: the sorted reasons a sale is bad (empty when it is good).

    Each reference is checked by a left join to the distinct keys of its
    table (a stream-static join: the keys are read once per micro-batch).
    The key sets are counted once when the query is built and broadcast
    only when the count is under the limit; larger ones are joined by
    shuffle in each micro-batch.
    """
    out = stream
    for column, key in REFERENCES.items():
        flag = f"_known_{column}"
        known = parents[column].select(F.col(key).alias(flag)).where(F.col(flag).isNotNull()).distinct()
        out = join_on_counted_side(out, known, F.col(column) == F.col(flag), "left", known.count())
    reasons = [
        F.when(F.col(f"_known_{column}").isNull(), F.lit(column)) for column in REFERENCES
    ] + [
        F.when(F.col("data_venda").isNull(), F.lit("data_venda")),
        F.when(F.col("valor_pago").isNull() | (F.col("valor_pago") < 0), F.lit("valor_pago")),
    ]
    return out.withColumn("motivos", F.array_sort(F.array_compact(F.array(*reasons)))).drop(
        *[f"_known_{c}" for c in REFERENCES]
    )


def start_validation(stream: DataFrame, parents: dict[str, DataFrame], log: BatchLog, checkpoint: str,
                     available_now: bool = True):
    """Append each micro-batch, judged once, to the log: good and bad rows become visible in one commit.

    A batch that is repeated after a stop is either committed already, and then
    skipped, or judged anew as a whole. So every arriving row ends up on exactly
    one side, also when the parent tables changed in between.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        log.append(batch, epoch_id)

    writer = with_reasons(stream, parents).writeStream.foreachBatch(write)
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def accepted_sales(log: BatchLog, schema: T.StructType) -> DataFrame:
    """The raw table: good rows, unchanged."""
    return _judged(log, schema).where(F.size("motivos") == 0).select(*schema.names)


def quarantined_sales(log: BatchLog, schema: T.StructType) -> DataFrame:
    """Bad rows with their reasons."""
    return _judged(log, schema).where(F.size("motivos") > 0).select("id_vendas", "motivos")


def _judged(log: BatchLog, schema: T.StructType) -> DataFrame:
    return log.read(T.StructType([*schema.fields, T.StructField("motivos", T.ArrayType(T.StringType()))]))


# De-duplication ------------------------------------------------------------------

def start_dedup(stream: DataFrame, key: str, path: str, checkpoint: str, available_now: bool = True):
    """First occurrence of each (key, change stamp) to the raw table; seen pairs are kept in state."""
    firsts = stream.withColumn(STAMP, changed_at()).dropDuplicates([key, STAMP]).drop(STAMP)
    writer = firsts.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", path)
    return _run(writer, available_now)


# Daily revenue with a lateness cut-off ---------------------------------------------

_EPOCH = "1970-01-01 00:00:00"
_DAY_MICROS = 86_400_000_000


def zone_free_event_time(col: str) -> Column:
    """An event-time instant for a zone-less timestamp, independent of the session zone.

    Watermarks need an instant; casting a zone-less value would shift it by
    the session's zone, so the instant is built from the value's own
    microseconds since 1970-01-01 (read as UTC). Day windows then fall on the
    value's calendar days whatever the session zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(col))
    return F.timestamp_micros(micros)


def day_of_window(start: Column) -> Column:
    """The calendar day a one-day window built on ``zone_free_event_time`` covers."""
    return F.date_from_unix_date(F.floor(F.unix_micros(start) / _DAY_MICROS).cast("int"))


def daily_revenue_with_cutoff(stream: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Daily revenue per dealership by sale time; a sale more than ``lateness`` behind
    the latest sale time seen so far is dropped, and its day's state is released."""
    timed = stream.where(F.col("data_venda").isNotNull()).withColumn("_event", zone_free_event_time("data_venda"))
    return (
        timed.withWatermark("_event", lateness)
        .groupBy("id_concessionarias", F.window("_event", "1 day").alias("_dia"))
        .agg(F.count(F.lit(1)).alias("quantidade_vendas"), F.sum(money("valor_pago")).alias("_s"),
             F.count(money("valor_pago")).alias("_c"))
        .select("id_concessionarias", day_of_window(F.col("_dia.start")).alias("dia"), "quantidade_vendas", "_s", "_c")
    )

