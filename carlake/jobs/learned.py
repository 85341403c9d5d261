"""Jobs for approximate aggregates, sampling and learned models over the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlake.jobs.common import models, source, store
from carlake.plans import analytics, approximate, learning, sequences, summaries


def approx_distinct_customers_by_dealership_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_dealership_month(source(spark, source_dir).read("vendas"))


def approx_amount_percentiles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir, "approx_amount_percentiles_by_type")
    return approximate.approx_amount_percentiles_by_type(m.stg("stg_vendas"), m.stg("stg_veiculos"))


def approx_frequent_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_frequent_vehicles(source(spark, source_dir).read("vendas"))


def sample_sales_by_dealership(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.sample_sales_by_dealership(source(spark, source_dir).read("vendas"))


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five customer segments from recency, frequency and value."""
    m = models(spark, source_dir, "customer_segments_kmeans")
    features = m.store.write(learning.rfm_features(analytics.customer_rfm(m.fact())), "rfm_features")
    return learning.kmeans_segments(features)


def sale_amount_model(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir, "sale_amount_model")
    return learning.sale_amount_model(m.fact(), m.dim("dim_veiculos"))


def revenue_forecast_by_dealership(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir, "revenue_forecast_by_dealership")
    monthly = m.store.write(analytics.revenue_by_dealership_month(m.fact(), m.dim("dim_concessionarias")), "faturamento_mensal")
    return learning.revenue_forecast(monthly)


def repurchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir, "repurchase_propensity")
    fact = m.store.write(m.fact(), "fct_vendas")
    return learning.repurchase_propensity(fact, m.raw("clientes"))


def sale_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir, "sale_anomaly_scores")
    return learning.sale_anomaly_scores(m.fact(), m.dim("dim_veiculos"), m.dim("dim_vendedores"))


def load_value_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the values of each day's load differ from those of the month before, from the stored summaries of the loads."""
    return summaries.load_value_shift(store(spark, summaries.load_summaries(source(spark, source_dir).read("vendas")), "resumo_cargas"))


def returning_customers_between_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """About how many customers bought in both of any two months, from one stored summary for each month."""
    return summaries.returning_customers(store(spark, summaries.month_buyers(source(spark, source_dir).read("vendas")), "compradores_do_mes"))


def vehicle_purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles that at least twenty customers bought directly one after another, in runs of any length."""
    m = models(spark, source_dir, "vehicle_purchase_sequences")
    return sequences.purchase_sequences(m.fact(), m.store)
