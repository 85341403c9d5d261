"""Loads of chosen tables into a warehouse, with a stored record of how each one went.

A daily load takes all tables, and one that fails does not stop the others. The
record says which failed and why, so that a later run can load those again and
leave alone what is already loaded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from carlake.operators.incremental import load_all_tables
from carlake.sources.store import Warehouse
from carlake.sources.tables import SOURCE_TABLES

RECORD = "registro_cargas"
RECORD_SCHEMA = "tabela string, tentativas int, linhas_extraidas bigint, linhas_destino bigint, erro string"


def load_record(store: Warehouse) -> dict[str, tuple]:
    """The latest load of each table, as ``RECORD_SCHEMA`` lists it; a row for each source table at most."""
    return {row["tabela"]: tuple(row) for row in store.read(RECORD).collect()} if store.exists(RECORD) else {}


def failed_tables(store: Warehouse) -> dict[str, str]:
    """The tables whose latest load failed, with the reason."""
    return {table: row[4] for table, row in load_record(store).items() if row[4] is not None}


def load_tables(spark: SparkSession, source, store: Warehouse, tables: Iterable[str] | None = None, targets: dict | None = None,
                again: bool = False) -> DataFrame:
    """Load the named tables, by default all, and return the record of every table's latest load.

    ``targets`` are the raw copies to load into, by default those that the
    warehouse holds. A table that fails keeps its copy, and its ``erro`` says
    why. ``again`` adds to the number of attempts instead of starting anew.
    """
    chosen = {name: SOURCE_TABLES[name] for name in SOURCE_TABLES if tables is None or name in set(tables)}
    if tables is not None and set(tables) - set(chosen):
        raise KeyError(f"unknown tables: {', '.join(sorted(set(tables) - set(chosen)))}; known are {', '.join(SOURCE_TABLES)}")
    if targets is None:
        targets = {name: store.read(name) for name in chosen if store.exists(name)}
    results, errors = load_all_tables(spark, source, chosen, targets, store, raise_on_error=False)
    record = load_record(store)
    attempts = {name: record[name][1] + 1 if again and name in record else 1 for name in chosen}
    record |= {r.table: (r.table, attempts[r.table], r.extracted, r.rows, None) for r in results}
    record |= {name: (name, attempts[name], None, None, str(error).splitlines()[0]) for name, error in errors.items()}
    return store.write(spark.createDataFrame([record[name] for name in SOURCE_TABLES if name in record], RECORD_SCHEMA).coalesce(1), RECORD)


def retry_failed_tables(spark: SparkSession, source, store: Warehouse, targets: dict | None = None) -> DataFrame:
    """Load only the tables whose latest load failed, and return the record of every table's latest load."""
    return load_tables(spark, source, store, failed_tables(store), targets, again=True)
