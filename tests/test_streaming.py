"""Streaming jobs over several arriving files, stopped and restarted from their checkpoints."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from landed_tables import data_root
from starloom.operators.clean import clean_csv_observations
from starloom.plans.incremental import first_listings, ingest_deliveries
from starloom.plans.pipelines import decoded_lake_objects
from starloom.schemas import RAW_MEASURES
from starloom.sources import lake, tables
from starloom.streaming import jobs, landed


def _land(rows, deliveries, landing, parts, which):
    """Write the delivered lines as ``parts`` files in listing order; land only ``which``."""
    listing = first_listings(deliveries)
    pos = F.percent_rank().over(Window.orderBy("delivered_at", "source_file")).alias("pos")
    ordered = rows.join(listing.select("source_file", pos), "source_file")
    for i in which:
        lo, hi = i / parts, (i + 1) / parts
        part = ordered.where((F.col("pos") >= lo) & ((F.col("pos") < hi) | F.lit(i == parts - 1)))
        part.drop("pos").coalesce(1).write.parquet(str(landing / f"arrival={i:03d}"))
        # Files arrive one after another: give each part a later modification time.
        for f in (landing / f"arrival={i:03d}").iterdir():
            os.utime(f, (1_000_000 + i, 1_000_000 + i))


def test_stream_to_lake_restarts_to_batch_result(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    rows, deliveries = tables.weather_rows(spark, data_dir), tables.csv_deliveries(spark, data_dir)
    landing = tmp_path / "landing"
    lake_path, ckpt = str(tmp_path / "lake"), str(tmp_path / "ckpt")

    def run():
        stream = (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1)
                  .option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
                  .parquet(str(landing)))
        jobs.start_csv_to_lake(stream, lambda: deliveries, lake_path, ckpt).awaitTermination()

    _land(rows, deliveries, landing, parts=4, which=[0, 1])
    run()
    first = jobs.StreamLake(lake_path).current(spark).count()
    jobs.StreamLake(lake_path).compact(spark)
    _land(rows, deliveries, landing, parts=4, which=[2, 3])
    run()
    got = {tuple(r) for r in jobs.StreamLake(lake_path).current(spark).collect()}
    assert 0 < first < len(got)
    batch = ingest_deliveries(spark, rows, deliveries, str(tmp_path / "batch"), files_per_batch=10_000)
    want = {(r.object_key, r.city, r.date, r.avg_temp, r.max_temp, r.min_temp, r.precipitation, r.wind_speed)
            for r in decoded_lake_objects(batch.current(spark)).collect()}
    assert got == want


def test_lake_change_stream_equals_tolerant_scan(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    versions = tables.lake_objects(spark, data_dir)
    landing = tmp_path / "versions"
    # Newest versions land first, so older versions arrive late and must not win.
    ranked = versions.withColumn("part", F.when(F.col("version_id") % 2 == 0, 0).otherwise(1))
    for p in (0, 1):
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(str(landing / f"p{p}"))
    stream = (spark.readStream.schema(versions.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(str(landing)))
    q = jobs.start_lake_changes(stream, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = {tuple(r) for r in jobs.lake_state(spark, str(tmp_path / "state")).collect()}
    jobs.compact_lake_changes(spark, str(tmp_path / "state"))
    assert {tuple(r) for r in jobs.lake_state(spark, str(tmp_path / "state")).collect()} == got
    want = {tuple(r) for r in lake.scan_tolerant(lake.current_objects(versions)).select(
        "object_key", "city", "date_text", "avg_temp", "max_temp", "min_temp", "precipitation",
        "wind_speed").collect()}
    assert got == want


def test_daily_windows_do_not_depend_on_micro_batches(spark, tmp_path):
    from compare import assert_same_rows
    from landed_tables import duck
    from starloom.streaming.landed import STREAM_DAILY_CITY_WINDOWS_SQL
    data_dir = os.path.join(data_root(), "sf0.001")
    rows, deliveries = tables.weather_rows(spark, data_dir), tables.csv_deliveries(spark, data_dir)
    landing = tmp_path / "landing"
    _land(rows, deliveries, landing, parts=4, which=[0, 1, 2, 3])
    stream = (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1)
              .option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).parquet(str(landing)))
    root = str(tmp_path / "state")
    jobs.start_daily_city_windows(stream, lambda: deliveries, root, str(tmp_path / "ckpt")).awaitTermination()
    assert_same_rows(jobs.daily_windows(spark, root), duck(data_dir), STREAM_DAILY_CITY_WINDOWS_SQL)
    jobs.compact_windows(spark, root)
    assert_same_rows(jobs.daily_windows(spark, root), duck(data_dir), STREAM_DAILY_CITY_WINDOWS_SQL)
    closed = jobs.daily_windows(spark, root, closed_only=True)
    latest = max(r.date for r in jobs.daily_windows(spark, root).select("date").collect())
    assert closed.count() > 0
    assert closed.exceptAll(jobs.daily_windows(spark, root)).count() == 0
    assert all((latest - r.date).days > 7 for r in closed.select("date").collect())
    assert jobs.dropped_rows(spark, root) > 0


def test_fact_append_is_exactly_once_across_restarts(spark, tmp_path):
    from starloom.operators.clean import clean_csv_observations
    data_dir = os.path.join(data_root(), "sf0.001")
    rows, deliveries = tables.weather_rows(spark, data_dir), tables.csv_deliveries(spark, data_dir)
    landing, facts, ckpt = tmp_path / "landing", str(tmp_path / "facts"), str(tmp_path / "ckpt")

    def run():
        stream = (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1)
                  .option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
                  .parquet(str(landing)))
        jobs.start_fact_append(stream, lambda: deliveries, facts, ckpt).awaitTermination()

    _land(rows, deliveries, landing, parts=3, which=[0])
    run()
    run()
    _land(rows, deliveries, landing, parts=3, which=[1, 2])
    run()
    cols = ["source_file", "line_no", "station_code", "date", "avg_temp"]
    got = jobs.appended_facts(spark, facts).select(*cols)
    listed = first_listings(deliveries).select("source_file")
    want = clean_csv_observations(rows.join(listed, "source_file")).select(*cols)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lines_wait_until_their_file_is_listed(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    rows, deliveries = tables.weather_rows(spark, data_dir), tables.csv_deliveries(spark, data_dir)
    landing, facts = tmp_path / "landing", str(tmp_path / "facts")
    _land(rows, deliveries, landing, parts=3, which=[0, 1, 2])
    calls = []

    def listing():
        # The listing made up for the test lacks every second file until the last micro-batch.
        calls.append(1)
        return deliveries if len(calls) == 3 else deliveries.where(F.xxhash64("source_file") % 2 == 0)

    stream = (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1)
              .option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).parquet(str(landing)))
    jobs.start_fact_append(stream, listing, facts, str(tmp_path / "ckpt")).awaitTermination()
    got = jobs.appended_facts(spark, facts).select("source_file", "line_no")
    want = clean_csv_observations(rows.join(first_listings(deliveries), "source_file")).select("source_file", "line_no")
    assert len(calls) == 3
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def _folder_tables(spark, root):
    """Tables made up for the test, each a folder of two files, as large tables are stored."""
    lines = spark.range(2, 22).selectExpr(
        "'landing/feed.csv' AS source_file", "id AS line_no", "'Testford' AS station_city", "'T1' AS station_code",
        "'Testford, TS' AS station_location", "'Teststate' AS station_state", "concat('2020-01-', lpad(id, 2, '0')) AS date_full",
        *[f"'{n}.5' AS {raw}" for n, raw in enumerate(RAW_MEASURES.values())])
    tables_ = {
        "weather_rows": lines,
        "csv_deliveries": lines.select("source_file").distinct().withColumn("delivered_at", F.lit("2020-02-01").cast("timestamp")),
        "stations": spark.sql("SELECT 'T1' AS station_code, 'Testford' AS city, 'Teststate' AS state"),
        "lake_objects": spark.range(20).selectExpr(
            "concat('raw-weather/Testford/2020-01-', lpad(id + 1, 2, '0'), '.json') AS object_key", "id AS version_id",
            "timestamp'2020-02-01' AS modified_at", "CAST('{\"avg_temp\": 1.5}' AS BINARY) AS body")}
    for name, df in tables_.items():
        df.repartition(2).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_city_windows_read_tables_of_several_files(spark, tmp_path):
    days = landed.stream_daily_city_windows(spark, _folder_tables(spark, tmp_path)).collect()
    assert len(days) == 20 and {(r.city, r.stations, r.avg_temp) for r in days} == {("Testford", 1, 0.5)}


def test_fact_append_reads_tables_of_several_files(spark, tmp_path):
    facts = landed.stream_fact_append(spark, _folder_tables(spark, tmp_path)).collect()
    assert sorted(r.line_no for r in facts) == list(range(2, 22))


def test_lake_changes_read_tables_of_several_files(spark, tmp_path):
    state = landed.stream_lake_changes(spark, _folder_tables(spark, tmp_path)).collect()
    assert len({r.object_key for r in state}) == len(state) == 20
