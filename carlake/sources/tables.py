"""Scans of the operational tables.

A source is anything with ``read(table) -> DataFrame``. Columns are whatever
the table has when it is read (``df.columns`` in ordinal order): nothing is
declared up front, so a column added in the source reaches the raw copy on
the next load. A table that does not exist, or has no columns, raises
``MissingSourceTable`` naming it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from carlake.sources import fs

# The seven operational tables and their keys, in load order.
SOURCE_TABLES: dict[str, str] = {
    "estados": "id_estados",
    "cidades": "id_cidades",
    "concessionarias": "id_concessionarias",
    "vendedores": "id_vendedores",
    "clientes": "id_clientes",
    "veiculos": "id_veiculos",
    "vendas": "id_vendas",
}

# The warehouse's raw copy of the sales table, as the previous load left it.
LOADED_SALES = "vendas_carregadas"

# Every source table's raw copy, as the previous load left it.
LOADED_COPIES: dict[str, str] = {
    "estados": "estados_carregados",
    "cidades": "cidades_carregadas",
    "concessionarias": "concessionarias_carregadas",
    "vendedores": "vendedores_carregados",
    "clientes": "clientes_carregados",
    "veiculos": "veiculos_carregados",
    "vendas": LOADED_SALES,
}


class MissingSourceTable(LookupError):
    def __init__(self, table: str, detail: str = ""):
        super().__init__(f"source table {table!r} not found{': ' + detail if detail else ''}")
        self.table = table


def _require_columns(df: DataFrame, table: str) -> DataFrame:
    if not df.columns:
        raise MissingSourceTable(table, "it has no columns")
    return df


@dataclass
class ParquetSource:
    """Tables stored as ``<root>/<table>.parquet`` (a file or a folder) or ``<root>/<table>/``."""

    spark: SparkSession
    root: str

    def location(self, table: str) -> str:
        for candidate in (f"{self.root}/{table}.parquet", f"{self.root}/{table}"):
            if fs.exists(self.spark, candidate):
                return candidate
        raise MissingSourceTable(table, f"no {table}.parquet or {table}/ under {self.root}")

    def read(self, table: str) -> DataFrame:
        return _require_columns(self.spark.read.parquet(self.location(table)), table)

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a stream of arriving files, with the schema of its current files.

        A folder is watched for new files. A single file is matched through a
        one-file glob, because a stream source must be a folder or a pattern.
        """
        location = self.location(table)
        schema = self.read(table).schema
        pattern = location if fs.is_dir(self.spark, location) else location[:-1] + f"[{location[-1]}]"
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(pattern)


def key_intervals(key: str, bounds: list[int], greatest: int | None, most: int) -> list[str]:
    """Conditions that together hold for every key exactly once, one for each partition of a read.

    Past the last boundary, intervals as wide as the last one reach up to the
    ``greatest`` key, at most ``most`` of them, wider if need be. The last stays
    open for keys added meanwhile.
    """
    edges = sorted(set(bounds))
    if greatest is not None and greatest >= edges[-1]:
        width = max(edges[-1] - edges[-2], -(-(greatest + 1 - edges[-1]) // most))
        edges += range(edges[-1] + width, greatest + 1, width)
    return [f"{key} < {edges[0]} OR {key} IS NULL", *(f"{key} >= {lo} AND {key} < {hi}" for lo, hi in zip(edges, edges[1:])), f"{key} >= {edges[-1]}"]


@dataclass
class JdbcSource:
    """Tables of an operational database read over JDBC.

    Reads are split into ``num_partitions`` key ranges so the scan runs in
    parallel; filters applied to the returned DataFrame (such as the
    incremental extract predicate) are pushed into the query the database
    runs. Zone-less timestamps stay zone-less.
    """

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    keys: dict[str, str] = field(default_factory=lambda: dict(SOURCE_TABLES))
    num_partitions: int = 64
    # Optional key boundaries per table. Equal-width ranges between the
    # smallest and largest key leave partitions empty or overloaded when keys
    # come in far-apart blocks; with boundaries b0 < b1 < ... each partition
    # reads one interval [b_i, b_i+1), plus one for keys below b0 and NULLs.
    # Keys past the last boundary, where a growing table adds its rows, are cut
    # into intervals as wide as the last one.
    boundaries: dict[str, list[int]] = field(default_factory=dict)
    # The database schema that holds the tables, where it is not the connection's own.
    schema: str | None = None

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url).option("preferTimestampNTZ", "true")
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def _key_range(self, table: str, key: str):
        """The smallest and largest key, both NULL for an empty table."""
        return self._reader().option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {self.qualified(table)}").load().first()

    def _read_by_boundaries(self, table: str, key: str, bounds: list[int]) -> DataFrame:
        predicates = key_intervals(key, bounds, self._key_range(table, key)[1], self.num_partitions)
        props = {k: str(v) for k, v in self.properties.items()}
        props["preferTimestampNTZ"] = "true"
        return self.spark.read.jdbc(self.url, self.qualified(table), predicates=predicates, properties=props)

    def read(self, table: str) -> DataFrame:
        key = self.keys.get(table)
        if key is not None and len(self.boundaries.get(table, [])) >= 2:
            try:
                return _require_columns(self._read_by_boundaries(table, key, self.boundaries[table]), table)
            except MissingSourceTable:
                raise
            except Exception as exc:  # JDBC drivers report a missing table as a generic SQL error
                raise MissingSourceTable(table, str(exc).splitlines()[0]) from exc
        try:
            if key is None:
                return _require_columns(self._reader().option("dbtable", self.qualified(table)).load(), table)
            bounds = self._key_range(table, key)
        except Exception as exc:  # JDBC drivers report a missing table as a generic SQL error
            raise MissingSourceTable(table, str(exc).splitlines()[0]) from exc
        reader = self._reader().option("dbtable", self.qualified(table))
        if bounds is not None and bounds["lo"] is not None:
            reader = (
                reader.option("partitionColumn", key)
                .option("lowerBound", str(bounds["lo"]))
                .option("upperBound", str(bounds["hi"]))
                .option("numPartitions", str(self.num_partitions))
            )
        return _require_columns(reader.load(), table)

