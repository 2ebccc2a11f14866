"""A versioned object lake kept as a Parquet table.

The lake is a set of object versions (``object_key``, ``version_id``,
``modified_at``, ``body``); the current object of a key is its newest
version. Writing upserts: each write appends one new version per key it
touches and leaves every other key alone, which is exactly the effect of
putting objects into a versioned bucket, but done as one parallel Parquet
write instead of one request per object.

Each write goes to its own folder named by a batch label, written with
``overwrite``: a retried or repeated write of the same batch replaces its
own earlier attempt instead of adding versions, so task retries and
restarted jobs leave no duplicates. Earlier history (for example a listing of
an existing bucket) can be supplied as a read-only ``base``.

``compact`` writes the current objects as a snapshot and then records which
batch folders the snapshot covers; reads use the latest recorded snapshot
plus the batches it does not cover, so read cost stays bounded as writes
accumulate. No stored version is deleted.

An object is deleted by a version without a body, as a versioned bucket does it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.operators.joins import broadcast_if_small
from starloom.sources.lake import current_objects

VERSION_COLUMNS = ("object_key", "version_id", "modified_at", "body")


@dataclass
class LakeTable:
    path: str
    base: DataFrame | None = None

    def _root(self) -> str:
        return self.path.rstrip("/")

    def _written(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self._root()).select(*VERSION_COLUMNS, "batch")
        except AnalysisException:
            return None

    def _snapshot(self, spark: SparkSession) -> tuple[DataFrame | None, DataFrame | None]:
        """(latest snapshot's objects, the batch labels it covers), or (None, None)."""
        try:
            index = spark.read.parquet(f"{self._root()}/_snapshot_index")
        except AnalysisException:
            return None, None
        seq = index.agg(F.max("seq")).first()[0]
        objects = spark.read.parquet(f"{self._root()}/_snapshots/seq={seq}").select(*VERSION_COLUMNS)
        return objects, index.where(F.col("seq") == seq).select("batch")

    def versions(self, spark: SparkSession) -> DataFrame:
        snap, covered = self._snapshot(spark)
        written = self._written(spark)
        if written is not None and covered is not None:
            written = written.join(broadcast_if_small(covered), "batch", "left_anti")
        if written is not None:
            written = written.drop("batch")
        base = self.base.select(*VERSION_COLUMNS) if self.base is not None and snap is None else None
        parts = [p for p in (base, snap, written) if p is not None]
        if not parts:
            return spark.createDataFrame(
                [], "object_key string, version_id bigint, modified_at timestamp, body binary")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def batch(self, spark: SparkSession, batch: str) -> DataFrame:
        """The versions one write added."""
        return spark.read.parquet(f"{self.path.rstrip('/')}/batch={batch}")

    def current(self, spark: SparkSession) -> DataFrame:
        return current_objects(self.versions(spark)).where("body IS NOT NULL")

    def compact(self, spark: SparkSession) -> None:
        """Snapshot the current objects and record the batch folders the snapshot covers."""
        written = self._written(spark)
        labels = (written.select("batch").distinct() if written is not None
                  else spark.createDataFrame([], "batch string"))
        try:
            seq = spark.read.parquet(f"{self._root()}/_snapshot_index").agg(F.max("seq")).first()[0] + 1
        except AnalysisException:
            seq = 1
        self.current(spark).write.mode("overwrite").parquet(f"{self._root()}/_snapshots/seq={seq}")
        labels.write.mode("overwrite").parquet(f"{self._root()}/_snapshot_index/seq={seq}")

    def upsert(self, objects: DataFrame, batch: str) -> None:
        """Write ``objects`` (``object_key``, ``body``; one row per key) as new versions; a null body deletes.

        Version ids continue after the largest existing id, so they stay
        unique. ``modified_at`` is the write time, or just after the newest
        existing version where that lies ahead of the clock, so the new
        versions always win.
        """
        spark = objects.sparkSession
        top = self.versions(spark).agg(F.max("version_id").alias("id"),
                                       F.max(F.unix_micros("modified_at")).alias("micros")).first()
        start = (top.id or 0) + 1
        now = F.greatest(F.unix_micros(F.current_timestamp()), F.lit((top.micros or 0) + 1))
        new = objects.select(
            "object_key",
            (F.lit(start) + F.monotonically_increasing_id()).alias("version_id"),
            F.timestamp_micros(now).alias("modified_at"),
            F.col("body").cast("binary").alias("body"))
        new.write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/batch={batch}")
