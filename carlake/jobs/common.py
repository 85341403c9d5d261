"""What every job needs: the raw tables, a run folder and a model graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlake.plans.warehouse import Models
from carlake.session import new_run_folder
from carlake.sources.store import Warehouse
from carlake.sources.tables import ParquetSource


def source(spark: SparkSession, source_dir: str) -> ParquetSource:
    return ParquetSource(spark, source_dir.rstrip("/"))


def run_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, label))


def models(spark: SparkSession, source_dir: str, label: str, stored: bool = False, **kwargs) -> Models:
    return Models(source(spark, source_dir), run_warehouse(spark, label), stored=stored, **kwargs)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model as a session view without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def store(spark: SparkSession, df: DataFrame, name: str, label: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` in a fresh run folder and return it read back."""
    return run_warehouse(spark, label or name).write(df, name)
