"""Stored tables: every write goes to a new folder and becomes current on commit.

A table ``name`` lives at ``<root>/<name>/`` and each write creates
``<root>/<name>/v=<version>/``. Spark's file committer writes ``_SUCCESS`` only
after all tasks have committed, so a version without it is a write that
stopped midway and is never read. The current table is the newest committed
version; the previous one stays readable until the new one commits, and a
failed write never replaces it. Old versions are kept until somebody asks for
their removal, and a ``Warehouse`` removes only versions that it wrote itself.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from carlake.sources import fs

VERSION_PREFIX = "v="
COMMIT_MARKER = "_SUCCESS"


class TableNotFound(LookupError):
    """Raised when a stored table has no committed version."""


def new_version() -> str:
    """Version names sort by creation time; the random tail keeps writers apart."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[str]:
        return fs.dirs_with(self.spark, self.table_path(name), f"{VERSION_PREFIX}*", COMMIT_MARKER)

    def current_path(self, name: str) -> str | None:
        versions = self.committed_versions(name)
        return f"{self.table_path(name)}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise TableNotFound(f"stored table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back.

        Reading back cuts the lineage: later steps scan the stored files
        instead of recomputing the plan, and survive the loss of executors.
        """
        path = f"{self.table_path(name)}/{VERSION_PREFIX}{new_version()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.add(path)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def remove_old_versions(self, name: str, keep: int) -> list[str]:
        """Delete the data of all versions of ``name`` that this object wrote, except the newest ``keep``.

        Never called by a load: data frames that still read a removed version
        fail. The newest version of the table always stays, and so do those
        that other runs wrote. Returns the removed folders, oldest first.
        """
        if keep < 1:
            raise ValueError("the current version cannot be removed: keep must be 1 or more")
        old = [f"{self.table_path(name)}/{version}" for version in self.committed_versions(name)[:-keep]]
        removed = [path for path in old if path in self._written]
        for path in removed:
            fs.delete_folder(self.spark, path)
        return removed
