"""Incremental, restartable processing of delivered files.

Files are taken in delivery order (first listing time, then path) in
batches of whole files. Each batch writes its output to a folder named by
its batch number in overwrite mode, and only then records its files in a
progress table (also one folder per batch). A run that stops anywhere is
simply started again: finished batches are skipped through the progress
table, and an unfinished batch gets the same number and the same files, so
its rewrite replaces any partial output. Every file therefore takes effect
exactly once.

Neither the names of the files nor their rows are collected; a batch's list of
files is broadcast while it is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.functions.lake_keys import format_lake_key
from starloom.functions.payload import encode_payload
from starloom.operators import star
from starloom.operators.clean import clean_csv_observations
from starloom.operators.joins import broadcast_if_small
from starloom.operators.keys import dense_index, freeze
from starloom.plans.audits import RECONCILE_DELIVERIES_SQL, reconcile_deliveries
from starloom.plans.cleaning import CLEAN_ROWS_CTE, lake_key_sql
from starloom.plans.pipelines import decoded_lake_objects, lake_objects_from_rows
from starloom.schemas import BODY_MEASURES, STATION_KEY
from starloom.session import scratch_path
from starloom.sinks.lake_table import LakeTable
from starloom.sources import tables

DELIVERY_ORDER = ("delivered_at", "source_file", "line_no")
BATCH_GROWTH = 9

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

LISTED_ROWS_CTE = CLEAN_ROWS_CTE + """,
listing AS (SELECT source_file, min(delivered_at) AS delivered_at FROM csv_deliveries GROUP BY source_file),
listed_rows AS (SELECT c.*, l.delivered_at FROM clean_rows c JOIN listing l ON c.source_file = l.source_file)"""

INGEST_NEW_DELIVERIES_SQL = f"""WITH {LISTED_ROWS_CTE},
w AS (SELECT *, row_number() OVER (PARTITION BY city, date
                                   ORDER BY delivered_at DESC, source_file DESC, line_no DESC) AS rn
      FROM listed_rows)
SELECT {lake_key_sql('city', 'date')} AS object_key, city, date,
       avg_temp, max_temp, min_temp, wind_speed, precipitation
FROM w WHERE rn = 1"""

WITHDRAW_FAULTY_DELIVERIES_SQL = f"""WITH {LISTED_ROWS_CTE},
faulty AS (SELECT source_file FROM ({RECONCILE_DELIVERIES_SQL}) WHERE status = 'mismatch'),
newest AS (SELECT * FROM listed_rows QUALIFY row_number() OVER (
             PARTITION BY city, date ORDER BY delivered_at DESC, source_file DESC, line_no DESC) = 1),
remaining AS (SELECT * FROM listed_rows WHERE source_file NOT IN (SELECT source_file FROM faulty)
              QUALIFY row_number() OVER (
                PARTITION BY city, date ORDER BY delivered_at DESC, source_file DESC, line_no DESC) = 1)
SELECT {lake_key_sql('n.city', 'n.date')} AS object_key, CASE WHEN r.city IS NULL THEN 'deleted' ELSE 'restored' END AS action,
       r.source_file, r.line_no, r.avg_temp, r.max_temp, r.min_temp, r.wind_speed, r.precipitation
FROM newest n LEFT JOIN remaining r ON n.city = r.city AND n.date = r.date
WHERE n.source_file IN (SELECT source_file FROM faulty)"""

MERGE_STAR_INCREMENTAL_SQL = f"""WITH {LISTED_ROWS_CTE},
t AS (SELECT city, state, station_code, station_location,
             min({{'d': delivered_at, 's': source_file}}) AS first_seen
      FROM listed_rows GROUP BY city, state, station_code, station_location)
SELECT city, state, station_code, station_location,
       CAST(row_number() OVER (ORDER BY first_seen, city NULLS FIRST, state NULLS FIRST,
            station_code NULLS FIRST, station_location NULLS FIRST) - 1 AS BIGINT) AS location_id
FROM t"""


def first_listings(deliveries: DataFrame) -> DataFrame:
    """One row per listed file with its first listing time; later listings are ignored."""
    return deliveries.groupBy("source_file").agg(F.min("delivered_at").alias("delivered_at"))


@dataclass
class BatchLog:
    """Durable record of processed files: ``<path>/batch=<n>/`` holds batch n's files."""
    path: str

    def done(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path).select("source_file", "batch")
        except AnalysisException:
            return None

    def next_batch(self, spark: SparkSession) -> int:
        done = self.done(spark)
        if done is None:
            return 1
        return (done.agg(F.max("batch").alias("m")).first().m or 0) + 1

    def record(self, files: DataFrame, batch: int) -> None:
        files.select("source_file").write.mode("overwrite").parquet(f"{self.path}/batch={batch}")


def pending_batches(spark: SparkSession, deliveries: DataFrame, log: BatchLog,
                    files_per_batch: int) -> Iterator[tuple[int, DataFrame]]:
    """Yield (batch number, files) for the next unprocessed files in delivery order.

    Every batch reads the delivered lines and the state so far. So a batch
    takes ``files_per_batch`` files, or ``BATCH_GROWTH`` times as many as are
    done already if that is more: a long backlog then needs few batches, and a
    restart cuts the same ones.
    """
    listing, done = first_listings(deliveries), log.done(spark)
    pending = listing if done is None else listing.join(done.select("source_file"), "source_file", "left_anti")
    finished = 0 if done is None else done.count()
    queue = dense_index(pending, ["delivered_at", "source_file"], "place")
    start, waiting = 0, queue.count()
    while start < waiting:
        end = start + max(files_per_batch, BATCH_GROWTH * finished)
        yield log.next_batch(spark), queue.where((F.col("place") >= start) & (F.col("place") < end)).drop("place")
        start, finished = end, finished + end - start


def ingest_deliveries(spark: SparkSession, rows: DataFrame, deliveries: DataFrame, root: str,
                      files_per_batch: int = 1024, max_batches: int | None = None) -> LakeTable:
    """Upsert the lake from not-yet-ingested delivered files; returns the lake.

    Within a batch the row latest in delivery order (then line number) wins
    per (city, date); later batches write newer versions, so across batches
    the latest delivery wins too. ``max_batches`` stops early (a planned
    stop; a restart continues where it ended).
    """
    lake = LakeTable(f"{root}/lake")
    log = BatchLog(f"{root}/progress")
    for done, (batch, files) in enumerate(pending_batches(spark, deliveries, log, files_per_batch)):
        if max_batches is not None and done >= max_batches:
            break
        batch_rows = rows.join(broadcast_if_small(files), "source_file")
        objects = lake_objects_from_rows(batch_rows, order=DELIVERY_ORDER)
        lake.upsert(objects.select("object_key", "body"), f"b{batch:08d}")
        log.record(files, batch)
    return lake


def ingest_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental ingest of every listed delivery into a fresh lake; its final state."""
    root = scratch_path(spark, "incremental-ingest")
    lake = ingest_deliveries(spark, tables.weather_rows(spark, data_dir),
                             tables.csv_deliveries(spark, data_dir), root)
    return decoded_lake_objects(lake.current(spark))


def withdraw_deliveries(spark: SparkSession, rows: DataFrame, deliveries: DataFrame, faulty: DataFrame,
                        root: str) -> DataFrame:
    """Undo ingested files (``source_file``) in the lake under ``root``; returns what changed.

    A key whose current row came from such a file gets the best row of the
    remaining files back, or is deleted if there is none. One aggregation finds
    both rows of every key that such a file reports; other keys can't change. Withdrawn files are recorded after the lake is
    written: a repeated withdrawal finds nothing to do, and one that stopped
    midway replaces its own partial write.
    """
    log = BatchLog(f"{root}/withdrawn")
    listing, faulty = first_listings(deliveries), faulty.select("source_file").distinct()
    if (done := log.done(spark)) is not None:
        done = broadcast_if_small(done.select("source_file"))
        listing, faulty = (files.join(done, "source_file", "left_anti") for files in (listing, faulty))
    batch, faulty = log.next_batch(spark), freeze(faulty, "faulty-files")
    files = listing.join(broadcast_if_small(faulty.withColumn("faulty", F.lit(True))), "source_file", "left")
    obs = clean_csv_observations(rows.join(broadcast_if_small(files), "source_file"), keep=[*DELIVERY_ORDER, "faulty"])
    touched = freeze(obs.where("faulty").select("city", "date").distinct(), "touched-keys")
    order = F.struct(*DELIVERY_ORDER)
    winners = obs.join(broadcast_if_small(touched), ["city", "date"], "left_semi").groupBy("city", "date").agg(
        F.max_by("faulty", order).alias("faulty"),
        F.max_by(F.struct("source_file", "line_no", *BODY_MEASURES), F.when(F.col("faulty").isNull(), order)).alias("next"))
    changes = freeze(winners.where("faulty").select(
        format_lake_key(F.col("city"), F.col("date")).alias("object_key"),
        F.when(F.col("next").isNull(), "deleted").otherwise("restored").alias("action"),
        *[F.col(f"next.{c}").alias(c) for c in ("source_file", "line_no", *BODY_MEASURES)]), "withdrawal")
    body = F.when(F.col("action") == "restored", encode_payload())
    LakeTable(f"{root}/lake").upsert(changes.select("object_key", body.alias("body")), f"w{batch:08d}")
    log.record(faulty, batch)
    return changes


def withdraw_faulty_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries, then withdraw the files whose declared line count is wrong."""
    root = scratch_path(spark, "incremental-ingest")
    rows, deliveries = tables.weather_rows(spark, data_dir), tables.csv_deliveries(spark, data_dir)
    ingest_deliveries(spark, rows, deliveries, root)
    faulty = reconcile_deliveries(spark, data_dir).where("status = 'mismatch'")
    return withdraw_deliveries(spark, rows, deliveries, faulty, root)


# ---------------------------------------------------------------------------
# Incremental star: stable surrogate keys


@dataclass
class VersionedTable:
    """A table appended one batch folder at a time: ``<path>/batch=<n>/``."""
    path: str

    def before(self, spark: SparkSession, batch: int) -> DataFrame | None:
        try:
            df = spark.read.parquet(self.path)
        except AnalysisException:
            return None
        return df.where(F.col("batch") < batch).drop("batch")

    def write(self, df: DataFrame, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")


def new_members(obs: DataFrame, existing: DataFrame | None, key: list[str], id_col: str) -> DataFrame:
    """Members of ``obs`` (by ``key``, nulls equal) not yet in ``existing``, with the next ids.

    New members are numbered after the largest existing id, by the delivery
    position of the file where each first appears and then by ``key``: the
    same ids as adding the batch's files one at a time.
    """
    first = F.min(F.struct("delivered_at", "source_file")).alias("__first")
    found = obs.groupBy(*key).agg(first)
    if existing is not None:
        cond = None
        for c in key:
            term = found[c].eqNullSafe(existing[c])
            cond = term if cond is None else cond & term
        found = found.join(existing, cond, "left_anti")
        top = existing.agg(F.max(id_col).alias("m")).first().m
    else:
        top = None
    start = 0 if top is None else top + 1
    numbered = dense_index(found, ["__first", *key], id_col).drop("__first")
    return numbered.withColumn(id_col, F.col(id_col) + F.lit(start))


def _merge_batch(spark: SparkSession, obs: DataFrame, batch: int, dim_date_t: VersionedTable,
                 dim_loc_t: VersionedTable, fact_t: VersionedTable, country: str) -> None:
    old_dates = dim_date_t.before(spark, batch)
    old_locs = dim_loc_t.before(spark, batch)
    new_dates = new_members(obs, old_dates.select("date", "date_id") if old_dates is not None else None,
                             ["date"], "date_id")
    old_keys = (old_locs.select("city", F.col("region").alias("state"), "station_code",
                                "station_location", "location_id")
                if old_locs is not None else None)
    new_locs = new_members(obs, old_keys, list(STATION_KEY), "location_id")
    y, m, d = F.year("date"), F.month("date"), F.dayofmonth("date")
    dim_date_t.write(new_dates.select("date", "date_id", y.alias("year"), m.alias("month"),
                                      d.alias("day"), F.dayname("date").alias("weekday")), batch)
    dim_loc_t.write(new_locs.select("city", "location_id", F.lit(country).alias("country"),
                                    F.col("state").alias("region"), "station_code",
                                    "station_location"), batch)
    all_dates = dim_date_t.before(spark, batch + 1)
    all_locs = dim_loc_t.before(spark, batch + 1)
    fact = star.lookup_date(star.lookup_location(obs, all_locs), all_dates)
    fact_t.write(fact.select("source_file", "line_no", "location_id", "date_id",
                             "avg_temp", "max_temp", "min_temp", "precipitation", "wind_speed"), batch)


def merge_deliveries_into_star(spark: SparkSession, rows: DataFrame, deliveries: DataFrame, root: str,
                               files_per_batch: int = 1024, max_batches: int | None = None,
                               country: str = "USA") -> tuple[VersionedTable, VersionedTable, VersionedTable]:
    """Upsert each batch of delivered files into (dim_date, dim_location, fact).

    Existing dimension members keep their ids; new dates and station tuples
    get the next ids (largest + 1 onward) in the dimension order within the
    batch. Fact rows are appended with keys looked up on the whole key.
    """
    dim_date_t = VersionedTable(f"{root}/dim_date")
    dim_loc_t = VersionedTable(f"{root}/dim_location")
    fact_t = VersionedTable(f"{root}/fact_weather")
    log = BatchLog(f"{root}/progress")
    for done, (batch, files) in enumerate(pending_batches(spark, deliveries, log, files_per_batch)):
        if max_batches is not None and done >= max_batches:
            break
        obs = clean_csv_observations(rows.join(broadcast_if_small(files), "source_file"),
                                     keep=["source_file", "line_no", "delivered_at"])
        obs = obs.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _merge_batch(spark, obs, batch, dim_date_t, dim_loc_t, fact_t, country)
        finally:
            obs.unpersist()
        log.record(files, batch)
    return dim_date_t, dim_loc_t, fact_t


def merge_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental star over every listed delivery; the final location dimension."""
    root = scratch_path(spark, "incremental-star")
    _, dim_loc_t, _ = merge_deliveries_into_star(spark, tables.weather_rows(spark, data_dir),
                                                 tables.csv_deliveries(spark, data_dir), root)
    final = dim_loc_t.before(spark, 1 << 30)
    return final.select("city", F.col("region").alias("state"), "station_code", "station_location",
                        "location_id")
