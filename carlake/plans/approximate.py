"""Approximate aggregates and sampling over the sales.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
percentiles) are partial aggregates: each task builds a small sketch and only
the sketches are shuffled, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.functions import month_start, trim_upper
from carlake.operators.joins import join_on_counted_side


def approx_distinct_customers_by_dealership_month(vendas: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct customers per dealership and month of sale (NULLs form their own groups).

    A sketch holds the customers themselves until there are many, so the
    usual group of a few sales stays small and exact; 2 ** ``log_size``
    registers keep the error of large groups under 1 %.
    """
    return vendas.groupBy("id_concessionarias", month_start("data_venda").alias("mes_venda")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_clientes", log_size)).alias("clientes")
    )


def approx_amount_percentiles_by_type(stg_vendas: DataFrame, stg_veiculos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the amount paid per normalised vehicle type.

    With ``accuracy`` a, the rank of each answer is within n / a of the exact
    rank (0.01% of the group for the default).
    """
    types = stg_veiculos.select("id_veiculos", trim_upper("tipo").alias("tipo"))
    rows = join_on_counted_side(stg_vendas.where(F.col("valor_venda").isNotNull()), types, "id_veiculos", "inner", types.count())
    q = F.percentile_approx("valor_venda", [0.5, 0.9], accuracy)
    return rows.groupBy("tipo").agg(q.alias("_q")).select(
        "tipo", F.col("_q")[0].cast("decimal(10,2)").alias("mediana"), F.col("_q")[1].cast("decimal(10,2)").alias("p90")
    )


def approx_frequent_vehicles(vendas: DataFrame, share: float = 0.01) -> DataFrame:
    """Vehicles on at least ``share`` of all sale rows, with their counts.

    Counting per vehicle is itself a tiny aggregate (one row per vehicle per
    task before the shuffle), so the counts are exact, well inside the
    allowed error.
    """
    total = vendas.select(F.count(F.lit(1))).scalar()
    counts = vendas.where(F.col("id_veiculos").isNotNull()).groupBy("id_veiculos").agg(F.count(F.lit(1)).alias("vendas"))
    return counts.where(F.col("vendas") >= F.lit(share) * total)


def sample_sales_by_dealership(vendas: DataFrame, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """Each sale row kept independently with probability ``fraction``.

    Independent draws give every dealership (NULL included) about ``fraction``
    of its rows without listing the dealerships first. Each draw is a hash of
    the seed and the row's place in its Parquet file, so a fixed seed over the
    same files gives the same sample again, however Spark splits them.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return vendas.where(F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40))))
