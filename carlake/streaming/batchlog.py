"""Exactly-once output of ``foreachBatch`` streams as one committed folder per epoch.

Structured Streaming replays the last micro-batch after a restart, with the
same epoch id. Each batch's output goes to ``<root>/epoch=<id>-<random>/``; a
batch whose epoch already has a committed folder (Spark's ``_SUCCESS``
marker) is skipped, so a replay neither loses nor doubles rows, and a folder
left by a write that stopped midway is never read. Writing per batch costs
the batch's size, not the table's; readers resolve the latest row per key.

``compact`` writes that resolution as a snapshot covering every epoch so
far (``<root>/snapshot=<id>-<random>/``); readers then take the newest
snapshot plus only the epochs after it, so reads stay proportional to the
table, not to the stream's history. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlake.sources import fs

EPOCH_COLUMN = "_epoch"
PREFIX = "epoch="
SNAPSHOT = "snapshot="


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self, prefix: str) -> list[tuple[int, str]]:
        """(epoch, folder) of committed folders with ``prefix``, oldest first."""
        found = fs.dirs_with(self.spark, self.root, f"{prefix}*", "_SUCCESS")
        return sorted((int(d[len(prefix):].split("-")[0]), d) for d in found)

    def committed(self) -> list[str]:
        return [d for _, d in self._committed(PREFIX)]

    def _live_paths(self) -> list[str]:
        """The newest snapshot (if any) and the epochs committed after it."""
        snapshots = self._committed(SNAPSHOT)
        covered = snapshots[-1][0] if snapshots else -1
        paths = [f"{self.root}/{snapshots[-1][1]}"] if snapshots else []
        return paths + [f"{self.root}/{d}" for e, d in self._committed(PREFIX) if e > covered]

    def pending_epochs(self) -> int:
        """Committed epochs not yet folded into a snapshot."""
        return len(self._live_paths()) - (1 if self._committed(SNAPSHOT) else 0)

    def has_epoch(self, epoch_id: int) -> bool:
        tag = f"{PREFIX}{epoch_id:012d}-"
        return any(d.startswith(tag) for d in self.committed())

    def append(self, batch: DataFrame, epoch_id: int) -> bool:
        """Write one batch (tagged with its epoch); False if that epoch was already committed."""
        if self.has_epoch(epoch_id):
            return False
        path = f"{self.root}/{PREFIX}{epoch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.withColumn(EPOCH_COLUMN, F.lit(epoch_id).cast("bigint")).write.mode("errorifexists").parquet(path)
        return True

    def read(self, schema) -> DataFrame:
        """The live rows (newest snapshot and later batches) with their epoch; empty (with ``schema``) if none."""
        paths = self._live_paths()
        if not paths:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn(EPOCH_COLUMN, F.lit(None).cast("bigint"))
        return self.spark.read.parquet(*paths)

    def latest(self, schema, keys: list[str], order: list | None = None, keep_epoch: bool = False) -> DataFrame:
        """The newest row of every key: by ``order`` if given, else the highest epoch."""
        rows = self.read(schema)
        w = Window.partitionBy(*keys).orderBy(*(order or [F.col(EPOCH_COLUMN).desc()]))
        out = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
        return out if keep_epoch else out.drop(EPOCH_COLUMN)

    def compact(self, schema, keys: list[str], order: list | None = None) -> bool:
        """Write the newest row per key as a snapshot covering every committed epoch.

        ``order`` must be the one readers use to pick the newest row. Returns
        False when there is nothing newer than the last snapshot.
        """
        epochs = self._committed(PREFIX)
        snapshots = self._committed(SNAPSHOT)
        if not epochs or (snapshots and snapshots[-1][0] >= epochs[-1][0]):
            return False
        upto = epochs[-1][0]
        rows = self.latest(schema, keys, order, keep_epoch=True)
        rows.write.mode("errorifexists").parquet(f"{self.root}/{SNAPSHOT}{upto:012d}-{uuid.uuid4().hex[:8]}")
        return True
