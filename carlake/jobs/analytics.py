"""Analysis and diagnostic jobs over the raw tables.

Models upstream of an analysis (staging, dimensions, fact) are built lazily in
the same plan; the analysis result is returned, not stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlake.jobs.common import models, source
from carlake.operators import incremental
from carlake.plans import analytics, customers, detailed, diagnostics, dimensions, history
from carlake.sources.tables import LOADED_SALES, SOURCE_TABLES


def _m(spark: SparkSession, source_dir: str, label: str):
    return models(spark, source_dir, label)


def _geo(m):
    return m.dim("dim_concessionarias"), m.dim("dim_cidades"), m.dim("dim_estados")


def revenue_by_dealership_month(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "revenue_by_dealership_month")
    return analytics.revenue_by_dealership_month(m.fact(), m.dim("dim_concessionarias"))


def revenue_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "revenue_by_state_month")
    return analytics.revenue_by_state_month(m.fact(), *_geo(m))


def seller_rank_in_dealership(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "seller_rank_in_dealership")
    return analytics.seller_rank_in_dealership(m.fact(), m.dim("dim_vendedores"), m.dim("dim_concessionarias"))


def top_vehicles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "top_vehicles_by_state")
    return analytics.top_vehicles_by_state(m.fact(), *_geo(m), m.dim("dim_veiculos"))


def dealership_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "dealership_month_over_month")
    return analytics.dealership_month_over_month(
        analytics.revenue_by_dealership_month(m.fact(), m.dim("dim_concessionarias"))
    )


def cumulative_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "cumulative_revenue_by_year")
    return analytics.cumulative_revenue_by_year(m.mart("analise_vendas_temporal"))


def discount_by_vehicle_type(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "discount_by_vehicle_type")
    return analytics.discount_by_vehicle_type(m.fact(), m.dim("dim_veiculos"))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_rfm(_m(spark, source_dir, "customer_rfm").fact())


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_customers(_m(spark, source_dir, "repeat_customers").fact())


def cross_dealership_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "cross_dealership_sales")
    return analytics.cross_dealership_sales(m.fact(), m.dim("dim_vendedores"))


def late_arriving_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_arriving_sales(_m(spark, source_dir, "late_arriving_sales").stg("stg_vendas"))


def state_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "state_revenue_share")
    return analytics.state_revenue_share(m.fact(), *_geo(m))


def dealership_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "dealership_pareto")
    stored = m.store.write(m.mart("analise_vendas_concessionaria"), "analise_vendas_concessionaria")
    return analytics.dealership_pareto(stored)


def atypical_sale_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "atypical_sale_amounts")
    return analytics.atypical_sale_amounts(m.fact(), m.dim("dim_veiculos"))


def regional_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "regional_rollup")
    return analytics.regional_rollup(m.fact(), *_geo(m))


def type_state_year_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "type_state_year_cube")
    return analytics.type_state_year_cube(m.fact(), *_geo(m), m.dim("dim_veiculos"))


def daily_revenue_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_revenue_moving_average(_m(spark, source_dir, "daily_revenue_moving_average").fact())


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_cohorts(_m(spark, source_dir, "customer_cohorts").fact())


def vehicle_model_sales_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir, "vehicle_model_sales_normalized")
    return analytics.vehicle_model_sales_normalized(m.fact(), m.dim("dim_veiculos"))


def seller_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seller_revenue_concentration(_m(spark, source_dir, "seller_revenue_concentration").fact())


def _parents(src) -> dict[str, DataFrame]:
    return {table: src.read(table) for table, _ in diagnostics.SALE_REFERENCES.values()}


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source(spark, source_dir)
    return diagnostics.orphan_sales(src.read("vendas"), _parents(src))


def duplicate_sale_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source(spark, source_dir)
    return diagnostics.duplicate_sale_keys({"vendas": src.read("vendas"), LOADED_SALES: src.read(LOADED_SALES)})


def raw_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source(spark, source_dir)
    return diagnostics.raw_table_profile({name: src.read(name) for name in list(SOURCE_TABLES) + [LOADED_SALES]})


def unsold_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source(spark, source_dir)
    return diagnostics.unsold_entities(src.read("vendas"), _parents(src))


def source_deletes_not_propagated(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source(spark, source_dir)
    return diagnostics.source_deletes_not_propagated(src.read("vendas"), src.read(LOADED_SALES))


def missed_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    src = source(spark, source_dir)
    copy = src.read(LOADED_SALES)
    wm = incremental.table_watermark(copy, "id_vendas")
    return diagnostics.missed_updates(src.read("vendas"), copy, wm.max_id, wm.max_updated_at)


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of customer records linked, transitively, by address or by name at one dealership."""
    return customers.duplicate_customer_groups(source(spark, source_dir).read("clientes"))


def match_typed_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that hand-typed registrations repeat despite typing errors."""
    raw = source(spark, source_dir)
    return customers.match_typed_registrations(raw.read("cadastros"), raw.read("clientes"))


def customer_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate customer records merged into one each, with the purchases of all their records.

    The survivor of every record and the fact under surviving customers are stored too.
    """
    m = _m(spark, source_dir, "customer_merge")
    clientes = m.source.read("clientes")
    survivors = m.store.write(detailed.surviving_customers(clientes, customers.duplicate_customer_groups(clientes)), "clientes_sobreviventes")
    m.store.write(detailed.fact_of_survivors(m.full_fact(), survivors, survivors.count()), "fct_vendas_clientes_unidos")
    return detailed.merged_customers(m.full_fact(), survivors)


def vendas_detalhadas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat table of every sale with the names of its vehicle, place, seller and customer, stored for dashboards."""
    m = _m(spark, source_dir, "vendas_detalhadas")
    return m.store.write(detailed.detailed_sales(m.full_fact(), {name: m.dim(name) for name in dimensions.DIMENSIONS}), "vendas_detalhadas")


def quality_report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures of each quality check by day, and since when it has been failing."""
    return history.quality_report_history(source(spark, source_dir).read("relatorios_qualidade"))


def revenue_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How revenue reported from the previous copy differs from today's, per month of sale."""
    src = source(spark, source_dir)
    return history.revenue_restatement_by_month(src.read("vendas"), src.read(LOADED_SALES))


def suspicious_change_stamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the eight tables with an update before creation or a stamp after the source was read."""
    src = source(spark, source_dir)
    tables = {name: src.read(name) for name in list(SOURCE_TABLES) + [LOADED_SALES]}
    return diagnostics.suspicious_change_stamps(tables, analytics.REFERENCE_DATE)


def seller_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales measures per seller, shown with the seller's current dealership."""
    m = _m(spark, source_dir, "seller_month_revenue")
    return analytics.seller_month_revenue(m.fact(), m.dim("dim_vendedores"), m.dim("dim_concessionarias"))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sales source and its warehouse copy differ by key, and what the next load takes of each."""
    src = source(spark, source_dir)
    copy = src.read(LOADED_SALES)
    wm = incremental.table_watermark(copy, "id_vendas")
    return diagnostics.load_reconciliation(src.read("vendas"), copy, wm.max_id, wm.max_updated_at)
