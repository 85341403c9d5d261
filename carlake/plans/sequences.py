"""Vehicles that many customers buy one after another.

Frequent sequences grow level by level: a run of n + 1 purchases can only be
frequent if its first n and its last n are. So each level joins the frequent runs
that overlap in all but one purchase, which leaves ever fewer rows. Purchases
are numbered in one global order, spread over all tasks, and a run is joined
with the one a place later. No customer's purchases are gathered in one row or
task, however many there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.operators.ordered import running_total
from carlake.plans import facts
from carlake.sources.store import Warehouse

LEAST_CUSTOMERS = 20


def purchase_sequences(fact: DataFrame, store: Warehouse, least: int = LEAST_CUSTOMERS) -> DataFrame:
    """(sequencia, clientes): runs of two or more vehicles that ``least`` customers or more bought directly one after another.

    A customer counts once for a run, however often it occurs. Repeated fact
    rows count once; sales without customer, vehicle or date are left out.
    """
    bought = fact.where("cliente_id IS NOT NULL AND veiculo_id IS NOT NULL AND data_venda IS NOT NULL").distinct() \
        .select("cliente_id", "data_venda", "venda_id", "veiculo_id", F.lit(1).alias("one"))
    order = [F.col(c) for c in ("cliente_id", "data_venda", "venda_id", "veiculo_id")]
    runs = running_total(bought, order, "one", "at", "place").select("cliente_id", "at", F.array("veiculo_id").alias("sequencia"))
    levels = []
    while True:
        runs = store.write(runs, f"compras_{len(levels) + 1}")
        frequent = store.write(runs.groupBy("sequencia").agg(F.count_distinct("cliente_id").alias("clientes")).where(F.col("clientes") >= least),
                               f"sequencias_{len(levels) + 1}")
        levels.append(frequent)
        if frequent.isEmpty():
            break
        kept = runs.join(frequent.select("sequencia"), "sequencia")
        later = kept.select("cliente_id", (F.col("at") - 1).alias("at"), F.element_at("sequencia", -1).alias("next"))
        runs = kept.join(later, ["cliente_id", "at"]).select("cliente_id", "at", F.concat("sequencia", F.array("next")).alias("sequencia"))
    return reduce(DataFrame.unionByName, levels[1:] or levels)


# Reference SQL (DuckDB): runs of up to six purchases, counted one by one.
VEHICLE_PURCHASE_SEQUENCES_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM ({facts.FCT_VENDAS_SQL}) WHERE cliente_id IS NOT NULL AND veiculo_id IS NOT NULL AND data_venda IS NOT NULL),
c AS (SELECT cliente_id, list(veiculo_id ORDER BY data_venda, venda_id) AS v FROM f GROUP BY 1),
s AS (SELECT DISTINCT cliente_id, v[a:a + n] AS sequencia
      FROM (SELECT cliente_id, v, unnest(range(1, len(v))) AS a FROM c), range(1, 6) x(n) WHERE a + n <= len(v))
SELECT sequencia, count(*) AS clientes FROM s GROUP BY 1 HAVING count(*) >= {LEAST_CUSTOMERS}
"""
