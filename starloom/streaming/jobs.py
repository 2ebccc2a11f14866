"""Continuous ingest with Structured Streaming.

Every job reads a stream of delivered lines (or lake versions) and writes
each micro-batch with ``foreachBatch`` into a folder named by the batch id,
in overwrite mode. Spark's checkpoint records which input files each batch
covered, and a batch replayed after a restart rewrites its own folder, so
every input takes effect exactly once. The kept state is append-only
(per-batch winners or partial aggregates) and is combined when read, with
aggregates that combine partially, so no micro-batch rewrites the whole
state.

Arrival order comes from the delivery listing (first listing time, then
file name), not from micro-batch boundaries, so the results do not depend
on how files are grouped into micro-batches as long as files arrive in
listing order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from starloom.functions.lake_keys import format_lake_key
from starloom.functions.payload import encode_payload
from starloom.operators.clean import clean_csv_observations
from starloom.operators.joins import broadcast_if_small
from starloom.schemas import MEASURES
from starloom.sources import lake

ARRIVAL = ("delivered_at", "source_file", "line_no")


def first_listings(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("source_file").agg(F.min("delivered_at").alias("delivered_at"))


def _read_batches(spark: SparkSession, path: str, after: int = -1,
                  keep_id: bool = False) -> DataFrame | None:
    """Rows of the batch folders ``<path>/batch_id=<n>`` with n > ``after``."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    if after >= 0:
        df = df.where(F.col("batch_id") > after)
    return df if keep_id else df.drop("batch_id")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


# Reads the delivery listing as it is now; called once per micro-batch.
Listing = Callable[[], DataFrame]


def listed_observations(batch: DataFrame, batch_id: int, deliveries: Listing, root: str) -> DataFrame:
    """Clean observations of listed files, with the file's first listing time.

    Lines whose file is not listed yet wait in ``<root>/_waiting`` and are
    taken up by the first later micro-batch that finds it listed.
    """
    spark = batch.sparkSession
    listing = first_listings(deliveries())
    try:
        batch = batch.unionByName(spark.read.parquet(f"{root}/_waiting/batch_id={batch_id - 1}"))
    except AnalysisException:
        pass  # the first batch: nothing waits yet
    _write_batch(batch.join(listing, "source_file", "left_anti"), f"{root}/_waiting", batch_id)
    return clean_csv_observations(batch.join(listing, "source_file"), keep=["source_file", "line_no", "delivered_at"])


# ---------------------------------------------------------------------------
# CSV lines -> lake objects


@dataclass
class StreamLake:
    """Per-batch winners of a streamed ingest; the lake is the latest winner per key.

    ``compact`` writes the winners up to the newest batch as a snapshot (in
    ``_snapshots``, a folder Spark's listing of the batches ignores); reads
    then combine the latest snapshot with the batches after it, so read cost
    stays bounded however long the stream runs. Nothing is deleted.
    """
    path: str

    def _snapshot(self, spark: SparkSession) -> tuple[int, DataFrame | None]:
        try:
            snaps = spark.read.parquet(f"{self.path}/_snapshots")
        except AnalysisException:
            return -1, None
        upto = snaps.agg(F.max("upto")).first()[0]
        return upto, snaps.where(F.col("upto") == upto).drop("upto")

    def winners(self, spark: SparkSession) -> DataFrame | None:
        """Latest row per key with its arrival order columns."""
        cols = ["object_key", "city", "date", *MEASURES, *ARRIVAL]
        upto, snap = self._snapshot(spark)
        written = _read_batches(spark, self.path, after=upto)
        parts = [p.select(*cols) for p in (snap, written) if p is not None]
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        latest = F.max_by(F.struct("city", "date", *MEASURES, *ARRIVAL), F.struct(*ARRIVAL))
        out = rows.groupBy("object_key").agg(latest.alias("w"))
        return out.select("object_key", *[F.col(f"w.{c}").alias(c) for c in ("city", "date", *MEASURES, *ARRIVAL)])

    def current(self, spark: SparkSession) -> DataFrame:
        won = self.winners(spark)
        if won is None:
            return spark.createDataFrame([], "object_key string, city string, date date, "
                                             + ", ".join(f"{m} double" for m in MEASURES))
        return won.select("object_key", "city", "date", *MEASURES)

    def compact(self, spark: SparkSession) -> None:
        """Snapshot the winners of every batch written so far."""
        batches = _read_batches(spark, self.path, keep_id=True)
        if batches is None:
            return
        newest = batches.agg(F.max("batch_id")).first()[0]
        self.winners(spark).write.mode("overwrite").parquet(f"{self.path}/_snapshots/upto={newest}")


def csv_to_lake_batch(lake_path: str, deliveries: Listing):
    def handle(batch: DataFrame, batch_id: int) -> None:
        obs = listed_observations(batch, batch_id, deliveries, lake_path)
        latest = F.max_by(F.struct(*MEASURES, *ARRIVAL), F.struct(*ARRIVAL))
        winners = obs.groupBy("city", "date").agg(latest.alias("w")).select(
            format_lake_key(F.col("city"), F.col("date")).alias("object_key"), "city", "date",
            *[F.col(f"w.{c}").alias(c) for c in (*MEASURES, *ARRIVAL)])
        _write_batch(winners.withColumn("body", encode_payload()), lake_path, batch_id)
    return handle


def start_csv_to_lake(rows: DataFrame, deliveries: Listing, lake_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Stream delivered lines into the lake, one object per (city, date), latest arrival winning."""
    return _run(rows, csv_to_lake_batch(lake_path, deliveries), checkpoint, available_now)


# ---------------------------------------------------------------------------
# Daily city windows with an arrival watermark


def daily_windows_batch(root: str, deliveries: Listing, delay_days: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        obs = listed_observations(batch, batch_id, deliveries, root).persist(StorageLevel.MEMORY_AND_DISK)
        marks = _read_batches(spark, f"{root}/watermark")
        seen = None if marks is None else marks.where(F.col("batch") < batch_id).agg(
            F.max("max_date")).first()[0]
        # One row per file of this batch; a window over files (not rows) gives
        # each file the greatest date of the files that arrived before it.
        files = obs.groupBy("source_file", "delivered_at").agg(F.max("date").alias("file_max"))
        before = Window.orderBy("delivered_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
        prior = F.max("file_max").over(before)
        if seen is not None:
            prior = F.greatest(prior, F.lit(seen))
        limits = files.select("source_file", F.date_sub(prior, delay_days).alias("limit"))
        tagged = obs.join(broadcast_if_small(limits), "source_file").withColumn(
            "late", F.col("limit").isNotNull() & (F.col("date") < F.col("limit")))
        partials = tagged.where(~F.col("late")).groupBy("city", "date").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("avg_temp").alias("avg_sum"),
            F.count("avg_temp").alias("avg_n"), F.max("max_temp").alias("max_temp"),
            F.min("min_temp").alias("min_temp"), F.sum("precipitation").alias("precip_sum"),
            F.count("precipitation").alias("precip_n"))
        _write_batch(partials, f"{root}/partials", batch_id)
        _write_batch(tagged.agg(F.count_if("late").alias("dropped")), f"{root}/dropped", batch_id)
        top = obs.agg(F.max("date").alias("max_date"))
        if seen is not None:
            top = top.select(F.greatest("max_date", F.lit(seen)).alias("max_date"))
        _write_batch(top.withColumn("batch", F.lit(batch_id)), f"{root}/watermark", batch_id)
        obs.unpersist()
    return handle


def start_daily_city_windows(rows: DataFrame, deliveries: Listing, root: str, checkpoint: str,
                             delay_days: int = 7, available_now: bool = True) -> StreamingQuery:
    """Stream daily city aggregates, dropping rows older than the arrival watermark.

    Each micro-batch orders its files in one small window (one row per file),
    so bound micro-batches on the source (``maxFilesPerTrigger``) when a large
    backlog may arrive at once.
    """
    return _run(rows, daily_windows_batch(root, deliveries, delay_days), checkpoint, available_now)


def _merge_partials(parts: DataFrame) -> DataFrame:
    """Combine partial aggregates of the same (city, date); the result has the same shape."""
    return parts.groupBy("city", "date").agg(
        F.sum("rows").alias("rows"), F.sum("avg_sum").alias("avg_sum"), F.sum("avg_n").alias("avg_n"),
        F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"),
        F.sum("precip_sum").alias("precip_sum"), F.sum("precip_n").alias("precip_n"))


def _window_partials(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot of merged partials plus the batches after it."""
    try:
        snaps = spark.read.parquet(f"{root}/_snapshots")
        upto = snaps.agg(F.max("upto")).first()[0]
        snap = snaps.where(F.col("upto") == upto).drop("upto")
    except AnalysisException:
        upto, snap = -1, None
    later = _read_batches(spark, f"{root}/partials", after=upto)
    parts = [p for p in (snap, later) if p is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def compact_windows(spark: SparkSession, root: str) -> None:
    """Snapshot the merged partial aggregates of every batch written so far."""
    batches = _read_batches(spark, f"{root}/partials", keep_id=True)
    if batches is None:
        return
    newest = batches.agg(F.max("batch_id")).first()[0]
    merged = _merge_partials(_window_partials(spark, root))
    merged.write.mode("overwrite").parquet(f"{root}/_snapshots/upto={newest}")


def daily_windows(spark: SparkSession, root: str, closed_only: bool = False,
                  delay_days: int = 7) -> DataFrame:
    """Combine the partial aggregates into the daily city summary.

    ``closed_only`` keeps only days the watermark has passed (no later row
    can still change them).
    """
    merged = _merge_partials(_window_partials(spark, root))
    out = merged.select(
        "city", "date", F.col("rows").alias("stations"),
        (F.col("avg_sum") / F.col("avg_n")).alias("avg_temp"), "max_temp", "min_temp",
        F.when(F.col("precip_n") > 0, F.col("precip_sum")).alias("precipitation"))
    if closed_only:
        mark = _read_batches(spark, f"{root}/watermark").agg(F.max("max_date")).first()[0]
        out = out.where(F.col("date") < F.date_sub(F.lit(mark), delay_days))
    return out


def dropped_rows(spark: SparkSession, root: str) -> int:
    d = _read_batches(spark, f"{root}/dropped")
    return 0 if d is None else int(d.agg(F.sum("dropped")).first()[0] or 0)


# ---------------------------------------------------------------------------
# Lake change stream -> current-state table


def lake_changes_batch(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(lake.current_objects(batch), path, batch_id)
    return handle


def start_lake_changes(versions: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the newest version per key from a stream of lake versions.

    Each batch keeps its newest version per key; reading combines batches by
    (modified_at, version_id), so an older version arriving late never
    replaces a newer one.
    """
    return _run(versions, lake_changes_batch(path), checkpoint, available_now)


def _kept_versions(spark: SparkSession, path: str) -> DataFrame:
    """Latest snapshot of kept versions plus the batches after it."""
    cols = ["object_key", "version_id", "modified_at", "body"]
    try:
        snaps = spark.read.parquet(f"{path}/_snapshots")
        upto = snaps.agg(F.max("upto")).first()[0]
        snap = snaps.where(F.col("upto") == upto).select(*cols)
    except AnalysisException:
        upto, snap = -1, None
    later = _read_batches(spark, path, after=upto)
    parts = [p.select(*cols) for p in (snap, later) if p is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def compact_lake_changes(spark: SparkSession, path: str) -> None:
    """Snapshot the newest version per key over every batch written so far."""
    batches = _read_batches(spark, path, keep_id=True)
    if batches is None:
        return
    newest = batches.agg(F.max("batch_id")).first()[0]
    lake.current_objects(_kept_versions(spark, path)).write.mode("overwrite").parquet(
        f"{path}/_snapshots/upto={newest}")


def lake_state(spark: SparkSession, path: str) -> DataFrame:
    """Current records of the change-stream table, parsed as the tolerant scan."""
    records = lake.scan_tolerant(lake.current_objects(_kept_versions(spark, path)))
    return records.select("object_key", "city", "date_text",
                          *[m for m in ("avg_temp", "max_temp", "min_temp", "precipitation", "wind_speed")])


# ---------------------------------------------------------------------------
# Fact append


def fact_append_batch(path: str, deliveries: Listing, registry: DataFrame | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        obs = listed_observations(batch, batch_id, deliveries, path)
        if registry is not None:
            obs = obs.join(registry, "station_code", "left")
        _write_batch(obs, path, batch_id)
    return handle


def start_fact_append(rows: DataFrame, deliveries: Listing, path: str, checkpoint: str,
                      registry: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every clean observation of each listed file once, with registry lookups."""
    return _run(rows, fact_append_batch(path, deliveries, registry), checkpoint, available_now)


def appended_facts(spark: SparkSession, path: str) -> DataFrame:
    return _read_batches(spark, path)

