"""Sales that reach the stream too late to count, whatever the order and the batches they arrive in.

A sale arrives on the day it was entered. The progress of a day is the latest
sale time entered on any earlier day, leaving out sales dated after their own
entry. A sale is late if it was made more than ``hours`` before the progress of
its arrival day.

Batches may bring days in any order, so no batch can tell alone. Each leaves two
things instead: the latest sale time of each arrival day, a few rows, and the
sales old enough to be late at all. As no progress reaches past the start of the
arrival day, a sale less than ``hours`` before it never is. Both are written once
for each batch, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlake.functions import day_of, money
from carlake.operators import measures
from carlake.streaming.batchlog import BatchLog
from carlake.streaming.sales import _run

LATENESS_HOURS = 168
ARRIVAL, PROGRESS = "chegada", "progresso"


def _hours(n: int):
    return F.make_dt_interval(hours=F.lit(n))


def start_late_watch(stream: DataFrame, days: BatchLog, old_sales: BatchLog, checkpoint: str, hours: int = LATENESS_HOURS,
                     available_now: bool = True):
    """Keep each arrival day's latest sale time in ``days`` and the sales that may be late in ``old_sales``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        timed = batch.where(F.col("data_venda").isNotNull()).withColumn(ARRIVAL, day_of("data_inclusao"))
        plausible = F.when(F.col("data_venda") <= F.col("data_inclusao"), F.col("data_venda"))
        days.append(timed.groupBy(ARRIVAL).agg(F.max(plausible).alias(PROGRESS)), epoch_id)
        old_sales.append(timed.where(F.col("data_venda") < F.col(ARRIVAL).cast("timestamp_ntz") - _hours(hours)), epoch_id)

    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def late_sales(days: BatchLog, old_sales: BatchLog, schema: T.StructType, hours: int = LATENESS_HOURS) -> DataFrame:
    """The sales among those so far that are late, with their arrival day and its progress."""
    arrived = days.read(f"{ARRIVAL} date, {PROGRESS} timestamp_ntz").groupBy(ARRIVAL).agg(F.max(PROGRESS).alias(PROGRESS))
    earlier = Window.orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)  # a row for each calendar day
    progress = arrived.select(ARRIVAL, F.max(PROGRESS).over(earlier).alias(PROGRESS))
    old = old_sales.read(T.StructType([*schema.fields, T.StructField(ARRIVAL, T.DateType())]))
    return old.join(progress, ARRIVAL).where(F.col("data_venda") < F.col(PROGRESS) - _hours(hours)).select(*schema.names, ARRIVAL, PROGRESS)


def late_sales_by_day(late: DataFrame) -> DataFrame:
    """Number and revenue of the late sales for each day of sale."""
    return late.groupBy(day_of("data_venda").alias("dia")).agg(
        F.count(F.lit(1)).alias("quantidade_descartada"), F.sum(money("valor_pago")).cast(measures.REVENUE_TYPE).alias("faturamento_descartado"))


# Reference SQL (DuckDB).
LATE_SALES_REPORT_SQL = """
WITH v AS (SELECT *, CAST(data_inclusao AS DATE) AS chegada FROM vendas WHERE data_venda IS NOT NULL),
p AS (
  SELECT a.chegada, (SELECT max(b.data_venda) FROM v b WHERE b.chegada < a.chegada AND b.data_venda <= b.data_inclusao) AS progresso
  FROM (SELECT DISTINCT chegada FROM v) a)
SELECT CAST(data_venda AS DATE) AS dia, count(*) AS quantidade_descartada,
       CAST(sum(CAST(valor_pago AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS faturamento_descartado
FROM v JOIN p USING (chegada) WHERE data_venda < progresso - INTERVAL 168 HOUR GROUP BY 1
"""
