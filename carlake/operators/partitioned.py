"""Replacing rows by key in a partitioned table, rewriting only the partitions that hold them.

New content goes to new folders, and one small table that says which folder
holds each partition is committed last. Readers follow that table, so they see
either every partition as before the change or every one as after it. A run
that stops midway changes nothing, and a rerun gives the table of a clean run.
Folders that are no longer listed stay on disk, like old versions of other tables.

The list has one row per partition and is read by the driver: partition by
values of which there are some thousands, such as months or wide key ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlake.operators.joins import join_on_counted_side
from carlake.operators.merge import check_delta_keys, fact_delta
from carlake.sources import fs
from carlake.sources.store import Warehouse, new_version

PARTITION = "_partition"


def month_partition(col: str = "data_venda") -> Column:
    """Partition value: the sale's year and month, NULL for a sale without a date."""
    return F.date_format(F.col(col), "yyyy-MM")


class PartitionedTable:
    """Table ``name`` of a warehouse, partitioned by the text that ``by`` gives for a row (NULL is a partition too)."""

    def __init__(self, store: Warehouse, name: str, by: Column, schema: T.StructType):
        self.store, self.name, self.schema = store, name, schema
        self.partition = F.concat(F.lit(f"{PARTITION}="), F.coalesce(by.cast("string"), F.lit("none")))
        self.by = F.coalesce(by.cast("string"), F.lit("none"))

    def partitions(self) -> dict[str, str]:
        """The version that holds each partition; empty before the first commit."""
        listed = f"{self.name}/partitions"
        return dict(map(tuple, self.store.read(listed).collect())) if self.store.exists(listed) else {}

    def read(self, only: set[str] | None = None, without: set[str] = frozenset()) -> DataFrame:
        """All rows, or those of some partitions; other partitions' files are not listed."""
        paths = [f"{self.store.table_path(self.name)}/{version}/{partition}" for partition, version in self.partitions().items()
                 if (only is None or partition in only) and partition not in without]
        if not paths:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, partitions: set[str]) -> None:
        """Make ``rows`` the whole content of ``partitions``, all at once; those without rows disappear."""
        version = new_version()
        path = f"{self.store.table_path(self.name)}/{version}"
        # Rebalancing gathers a partition's rows into few files and splits a large partition over several tasks.
        rows.select(*self.schema.names, self.by.alias(PARTITION)).hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(path)
        now = {p: v for p, v in self.partitions().items() if p not in partitions}
        now |= dict.fromkeys(fs.folders(self.store.spark, path, f"{PARTITION}=*"), version)
        listed = self.store.spark.createDataFrame(sorted(now.items()), "partition string, version string")
        self.store.write(listed.coalesce(1), f"{self.name}/partitions")

    def replace_keys(self, batch: DataFrame, key: str, rows: int, key_stays: bool = False) -> set[str]:
        """Put the stored ``batch`` of ``rows`` rows in place of every row that shares a key with it.

        Returns the rewritten partitions: those of the batch and those that hold
        an older version of its keys. With ``key_stays`` a key never changes its
        partition, and the search for older versions is left out.
        """
        if not rows:
            return set()
        keys = batch.select(F.col(key).alias("_batch_key")).distinct()
        same = F.col(key) == F.col("_batch_key")
        touched = batch.select(self.partition)
        if not key_stays:
            touched = touched.union(join_on_counted_side(self.read(), keys, same, "left_semi", rows).select(self.partition))
        partitions = {row[0] for row in touched.distinct().collect()}
        kept = join_on_counted_side(self.read(partitions), keys, same, "left_anti", rows)
        self.replace(kept.unionByName(batch.select(*self.schema.names)), partitions)
        return partitions


def merge_by_month(model: DataFrame, table: PartitionedTable, key: str = "venda_id") -> DataFrame:
    """Merge the changed rows of ``model`` into ``table``; a sale whose month changed leaves its old month."""
    delta = table.store.write(fact_delta(model, table.read()).distinct(), f"_delta_{table.name}")
    check_delta_keys(delta, key)
    table.replace_keys(delta, key, delta.count())
    return table.read()
