"""End-to-end loads: ingest to the lake, the daily refresh and the validated load.

Library form: functions that take input DataFrames and a sink (``sink(df,
table)`` replaces one warehouse table) and return a report. Job form:
functions of ``(spark, data_dir)`` that run a load over the landed tables
into a fresh warehouse folder under the shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import cast_date, parse_iso_date
from starloom.functions.lake_keys import format_lake_key, parse_lake_key
from starloom.functions.payload import decode_payload, encode_payload
from starloom.operators import star
from starloom.operators.clean import clean_csv_observations, typed_csv_observations
from starloom.operators.dedup import last_per_key
from starloom.operators.quality import GATE_SCHEMA, GateReport, Sink, guard_empty, publish_or_quarantine
from starloom.plans.cleaning import CLEAN_ROWS_CTE, lake_key_sql
from starloom.plans.lake import lake_observations
from starloom.plans.star import BUILD_DIM_DATE_SQL, BUILD_FACT_SQL
from starloom.schemas import BODY_MEASURES, MEASURES, REFRESH_GEOGRAPHY, VALIDATED_COUNTRY
from starloom.session import scratch_path
from starloom.sinks.lake_table import LakeTable
from starloom.sinks.warehouse import ParquetWarehouse
from starloom.sources import lake, tables
from starloom.sources.csv import csv_text

LINE = ("source_file", "line_no")

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

LOAD_STAR_FROM_CSV_SQL = BUILD_FACT_SQL

WRITE_WAREHOUSE_TABLE_SQL = BUILD_DIM_DATE_SQL

SELECT_SOURCE_SQL = """SELECT 'csv' AS source, CAST(count(*) AS BIGINT) AS row_count FROM weather_rows"""

INGEST_CSV_TO_LAKE_SQL = f"""WITH {CLEAN_ROWS_CTE},
w AS (SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY source_file DESC, line_no DESC) AS rn
      FROM clean_rows)
SELECT {lake_key_sql('city', 'date')} AS object_key, city, date,
       avg_temp, max_temp, min_temp, wind_speed, precipitation
FROM w WHERE rn = 1"""


@dataclass
class LoadReport:
    status: str
    records: int


# ---------------------------------------------------------------------------
# Validated load (CSV or lake) with the foreign-key gate


def validated_load(obs: DataFrame, sink: Sink, country: str = VALIDATED_COUNTRY,
                   on=None, tiebreak=()) -> tuple[GateReport, tuple[DataFrame, DataFrame, DataFrame]]:
    """Build the star from observations with dense keys, gate it and publish or quarantine.

    Raises ``EmptyInputError`` (writing nothing) when there are no
    observations. The observations are persisted for the run because the
    dimensions and the fact each read them.
    """
    obs = obs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        guard_empty(obs, on_empty="raise", what="observations")
        dim_date, dim_location, fact = star.star_from_observations(obs, country, on=on, tiebreak=tiebreak)
    finally:
        obs.unpersist()
    report = publish_or_quarantine(star.sort_dimension(dim_date), dim_location, fact, sink)
    return report, (dim_date, dim_location, fact)


def line_columns(rows: DataFrame) -> list[str]:
    """Columns that place a delivered line: file and line number, or the scan's file order."""
    if all(c in rows.columns for c in LINE):
        return list(LINE)
    return ["file_order"] if "file_order" in rows.columns else []


def load_csv_rows(rows: DataFrame, sink: Sink, country: str = VALIDATED_COUNTRY, on=None) -> GateReport:
    """Validated load of delivered CSV lines (landed table or scanned files)."""
    place = line_columns(rows)
    report, _ = validated_load(clean_csv_observations(rows, keep=place), sink, country, on=on,
                               tiebreak=place)
    return report


def load_lake_versions(versions: DataFrame, sink: Sink, country: str = VALIDATED_COUNTRY) -> GateReport:
    """Validated load of the lake: quarantines the whole fact when any foreign key is null.

    Malformed objects are skipped and counted in the report.
    """
    current = lake.current_objects(versions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        skipped = lake.count_malformed(current).first().malformed
        records = lake.scan_tolerant(current)
        report, _ = validated_load(lake_observations(records, keep=["object_key"]), sink, country,
                                   tiebreak=("object_key",))
    finally:
        current.unpersist()
    return replace(report, skipped_objects=skipped)


def _warehouse(spark: SparkSession) -> ParquetWarehouse:
    return ParquetWarehouse(scratch_path(spark, "warehouse"))


def load_star_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated CSV load into a fresh warehouse; returns fact_weather read back."""
    sink = _warehouse(spark)
    load_csv_rows(tables.weather_rows(spark, data_dir), sink)
    return sink.read(spark, "fact_weather")


def load_star_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated lake load into a fresh warehouse; returns the fact it wrote, read back."""
    sink = _warehouse(spark)
    report = load_lake_versions(tables.lake_objects(spark, data_dir), sink)
    table = "fact_weather" if report.status == "published" else "fact_weather_temp"
    return sink.read(spark, table)


def lake_star(spark: SparkSession, data_dir: str):
    """(dim_date, dim_location, fact) of the validated lake load, before its gate."""
    records = lake.scan_tolerant(lake.current_objects(tables.lake_objects(spark, data_dir)))
    obs = lake_observations(records, keep=["object_key"])
    return star.star_from_observations(obs, tiebreak=("object_key",))


def publish_or_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate outcome of the validated lake load, with its writes done to a fresh warehouse."""
    dim_date, dim_location, fact = lake_star(spark, data_dir)
    report = publish_or_quarantine(dim_date, dim_location, fact, _warehouse(spark))
    return spark.createDataFrame([report.as_row()], GATE_SCHEMA)


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null location and date keys of the validated lake fact, before its gate."""
    _, _, fact = lake_star(spark, data_dir)
    return fact.agg(F.count_if(F.col("location_id").isNull()).alias("null_location_ids"),
                    F.count_if(F.col("date_id").isNull()).alias("null_date_ids"))


def guard_empty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records each source yields after cleaning, and whether a load would stop as empty."""
    csv_n = (typed_csv_observations(tables.weather_rows(spark, data_dir))
             .where(F.col("city").isNotNull() & F.col("date").isNotNull())
             .agg(F.count(F.lit(1)).alias("records")).select(F.lit("csv").alias("source"), "records"))
    lake_n = (lake.scan_tolerant(lake.current_objects(tables.lake_objects(spark, data_dir)))
              .agg(F.count(F.lit(1)).alias("records")).select(F.lit("lake").alias("source"), "records"))
    return csv_n.unionByName(lake_n).withColumn("empty", F.col("records") == 0)


# ---------------------------------------------------------------------------
# Source selection


def choose_source(spark: SparkSession, csv_location: str, lake_location: str,
                  read_csv=None, read_lake=None) -> tuple[str, DataFrame]:
    """The CSV delivery if its location exists (even header-only), else the lake; never both.

    ``read_csv`` / ``read_lake`` turn a location into the scanned DataFrame
    (defaults: headed CSV files, and a lake version table in Parquet). A
    missing location raises before any data is read.
    """
    from pyspark.errors import AnalysisException

    from starloom.sources.csv import scan_csv_files
    read_csv = read_csv or (lambda path: scan_csv_files(spark, path))
    read_lake = read_lake or (lambda path: lake.scan_tolerant(lake.current_objects(spark.read.parquet(path))))
    try:
        return "csv", read_csv(csv_location)
    except FileNotFoundError:
        pass
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
    return "lake", read_lake(lake_location)


def select_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which input the validated load would use, and how many rows that scan yields."""
    root = data_dir.rstrip("/")
    name, df = choose_source(
        spark, f"{root}/weather_rows.parquet", f"{root}/lake_objects.parquet",
        read_csv=lambda p: csv_text(spark.read.parquet(p)),
        read_lake=lambda p: lake.scan_tolerant(lake.current_objects(spark.read.parquet(p))))
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("source"), "row_count")


# ---------------------------------------------------------------------------
# Daily refresh from the lake (unique keys, strict read)


def refresh_lake_versions(versions: DataFrame, sink: Sink,
                          country: str = REFRESH_GEOGRAPHY["country"],
                          region: str = REFRESH_GEOGRAPHY["region"]) -> LoadReport:
    """Full refresh: strict read of every current object, unique keys, overwrite three tables.

    Fails (writing nothing) on any malformed current object or short key;
    with no objects it writes nothing and succeeds. Keys are frozen before
    the first write, so the dimension and fact writes agree.
    """
    current = lake.current_objects(versions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake.assert_well_formed(current)
        records = lake.scan_tolerant(current)
        if not guard_empty(records, on_empty="return"):
            return LoadReport("empty", 0)
        obs = records.withColumn("date", cast_date(F.col("date_text")))
        dim_date = star.build_dim_date(obs, keys="unique")
        dim_city = star.build_dim_city(obs, country, region, keys="unique")
        fact = star.build_fact(obs, dim_city, dim_date, on=["city"], keys="unique")
        n = fact.count()
        sink(dim_date, "dim_date")
        sink(dim_city, "dim_location")
        sink(fact, "fact_weather")
        return LoadReport("published", n)
    finally:
        current.unpersist()


def refresh_star_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily full refresh from the clean lake into a fresh warehouse; returns fact_weather read back."""
    sink = _warehouse(spark)
    report = refresh_lake_versions(tables.clean_lake_objects(spark, data_dir), sink)
    if report.status == "empty":
        return spark.createDataFrame([], "location_id bigint, date_id bigint, avg_temp double, "
                                         "max_temp double, min_temp double, precipitation double, "
                                         "wind_speed double, weather_id bigint")
    return sink.read(spark, "fact_weather")


# ---------------------------------------------------------------------------
# Ingest: CSV lines to lake objects


@dataclass
class IngestReport:
    rows_read: int
    rows_dropped: int
    rows_superseded: int
    objects_written: int

    def as_dict(self) -> dict:
        return asdict(self)


def lake_objects_from_observations(obs: DataFrame, order=LINE) -> DataFrame:
    """One lake object per (city, date) of clean observations: the row latest in ``order`` wins.

    Returns object_key, city, date, the measures, ``superseded`` and the JSON
    body, computed with one partial aggregation.
    """
    winners = last_per_key(obs, ["city", "date"], list(order), cols=list(MEASURES))
    return winners.select(
        format_lake_key(F.col("city"), F.col("date")).alias("object_key"), "city", "date",
        *MEASURES, "superseded", encode_payload().alias("body"))


def lake_objects_from_rows(rows: DataFrame, order=LINE) -> DataFrame:
    """One lake object per (city, date) of delivered lines: the row latest in ``order`` wins."""
    keep = [c for c in dict.fromkeys([*LINE, *order]) if c in rows.columns]
    return lake_objects_from_observations(clean_csv_observations(rows, keep=keep), order)


def ingest_rows(rows: DataFrame, lake_table: LakeTable, batch: str = "ingest") -> IngestReport:
    """Write the latest row per (city, date) of delivered lines to the lake as upserts.

    The lines are parsed once: the typed lines are cached, counted, and the
    complete ones feed the objects.
    """
    typed = typed_csv_observations(rows, keep=[c for c in LINE if c in rows.columns])
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        complete = F.col("city").isNotNull() & F.col("date").isNotNull()
        stats = typed.agg(F.count(F.lit(1)).alias("read"), F.count_if(~complete).alias("dropped")).first()
        objects = lake_objects_from_observations(typed.where(complete))
        lake_table.upsert(objects.select("object_key", "body"), batch)
    finally:
        typed.unpersist()
    written = lake_table.batch(rows.sparkSession, batch).count()
    return IngestReport(stats.read, stats.dropped, stats.read - stats.dropped - written, written)


def decoded_lake_objects(current: DataFrame) -> DataFrame:
    """Current lake objects as (object_key, city, date, measures), city and date from the key."""
    city, date_text = parse_lake_key(F.col("object_key"))
    d = decode_payload(F.col("body"))
    return current.select("object_key", city.alias("city"), parse_iso_date(date_text).alias("date"),
                          *[d[m].alias(m) for m in BODY_MEASURES])


def ingest_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivered line into a lake holding the existing objects; return the written ones."""
    rows = tables.weather_rows(spark, data_dir)
    lake_table = LakeTable(scratch_path(spark, "lake"), base=tables.lake_objects(spark, data_dir))
    ingest_rows(rows, lake_table, batch="ingest")
    written = lake_table.batch(spark, "ingest").select("object_key")
    return decoded_lake_objects(lake_table.current(spark).join(written, "object_key", "left_semi"))


def write_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ingested objects into the existing lake; every key after the write, flagged if written."""
    rows = tables.weather_rows(spark, data_dir)
    lake_table = LakeTable(scratch_path(spark, "lake"), base=tables.lake_objects(spark, data_dir))
    lake_table.upsert(lake_objects_from_rows(rows).select("object_key", "body"), "write")
    after = lake_table.current(spark)
    new = lake_table.batch(spark, "write").select("object_key", F.col("body").alias("new_body"))
    return (after.join(new, "object_key", "left")
            .select("object_key", (F.col("new_body").isNotNull()
                                   & (F.col("body") == F.col("new_body"))).alias("written")))


def write_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """dim_date of the clean observations, written in overwrite mode and read back."""
    sink = _warehouse(spark)
    dim = star.sort_dimension(star.build_dim_date(clean_csv_observations(tables.weather_rows(spark, data_dir))))
    sink(dim, "dim_date")
    return sink.read(spark, "dim_date")
