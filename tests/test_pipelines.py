"""Loads end to end on small hand-written inputs, with expected values worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from landed_tables import data_root
from starloom.operators.quality import EmptyInputError
from starloom.plans.incremental import ingest_deliveries
from starloom.plans.pipelines import decoded_lake_objects, load_csv_rows, load_lake_versions
from starloom.schemas import RAW_MEASURES
from starloom.sinks.warehouse import ParquetWarehouse
from starloom.sources import tables
from starloom.sources.csv import scan_csv_files

# Observations made up for the test: raw headers as a delivery writes them,
# mixed date layouts, a trace of rain, an impossible day and a missing city.
GOLDEN_CSV = """Data.Precipitation,Date.Full,Date.Week of,Station.City,Station.Code,Station.Location,Station.State,Data.Temperature.Avg Temp,Data.Temperature.Max Temp,Data.Temperature.Min Temp,Data.Wind.Speed
0.0,2016-01-03,3,Austin,AUS,"Austin, TX",Texas,48,57,39,4.5
0.25,1/10/2016,10,Austin,AUS,"Austin, TX",Texas,51,63,40,6.0
T, 02/29/2016 ,29,New York,NYC,"New York, NY",New York,45,54,36,
1.5,2016-01-03,3,Portland,PDX,"Portland, OR",Oregon,35,40,30,11.25
0.75,2016-01-03,3,Portland,PWM,"Portland, ME",Maine,28,36,20,7.5
0.0,2/30/2016,30,Austin,AUS,"Austin, TX",Texas,60,70,50,3.0
0.0,2016-01-10,10,,XXX,Unknown,Texas,50,60,40,2.0
"""


def _write_csv(tmp_path, text, name="weather.csv"):
    folder = tmp_path / "landing"
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text)
    return str(folder)


def test_golden_csv_publishes_expected_star(spark, tmp_path):
    rows = scan_csv_files(spark, _write_csv(tmp_path, GOLDEN_CSV))
    sink = ParquetWarehouse(str(tmp_path / "wh"))
    report = load_csv_rows(rows, sink)
    assert report.status == "published" and report.fact_rows == 5
    dim_date = [tuple(r) for r in sink.read(spark, "dim_date").orderBy("date_id").collect()]
    assert dim_date == [
        (dt.date(2016, 1, 3), 0, 2016, 1, 3, "Sun"),
        (dt.date(2016, 1, 10), 1, 2016, 1, 10, "Sun"),
        (dt.date(2016, 2, 29), 2, 2016, 2, 29, "Mon")]
    dim_loc = [tuple(r) for r in sink.read(spark, "dim_location").orderBy("location_id").collect()]
    assert dim_loc == [
        ("Austin", 0, "USA", "Texas", "AUS", "Austin, TX"),
        ("New York", 1, "USA", "New York", "NYC", "New York, NY"),
        ("Portland", 2, "USA", "Maine", "PWM", "Portland, ME"),
        ("Portland", 3, "USA", "Oregon", "PDX", "Portland, OR")]
    fact = [tuple(r) for r in sink.read(spark, "fact_weather").orderBy("weather_id").collect()]
    assert fact == [
        (0, 0, 48.0, 57.0, 39.0, 0.0, 4.5, 0),
        (0, 1, 51.0, 63.0, 40.0, 0.25, 6.0, 1),
        (1, 2, 45.0, 54.0, 36.0, None, None, 2),
        (2, 0, 28.0, 36.0, 20.0, 0.75, 7.5, 3),
        (3, 0, 35.0, 40.0, 30.0, 1.5, 11.25, 4)]


def test_city_only_join_fans_out(spark, tmp_path):
    rows = scan_csv_files(spark, _write_csv(tmp_path, GOLDEN_CSV))
    sink = ParquetWarehouse(str(tmp_path / "wh"))
    report = load_csv_rows(rows, sink, on=["city"])
    assert report.fact_rows == 7


def test_no_clean_rows_raises_and_writes_nothing(spark, tmp_path):
    header, *lines = GOLDEN_CSV.strip().splitlines()
    rows = scan_csv_files(spark, _write_csv(tmp_path, "\n".join([header, *lines[-2:]]) + "\n"))
    sink = ParquetWarehouse(str(tmp_path / "wh"))
    with pytest.raises(EmptyInputError):
        load_csv_rows(rows, sink)
    assert not os.path.exists(tmp_path / "wh")


def test_lake_with_orphans_is_quarantined(spark, tmp_path):
    # Objects made up for the test: a short key and an unreadable date give null keys.
    valid = b'{"avg_temp": 48, "max_temp": 57, "min_temp": 39, "wind_speed": 4.5, "precipitation": 0.0}'
    versions = spark.createDataFrame(
        [("raw-weather/Austin/2016-01-03.json", 1, valid),
         ("raw-weather/Austin/1/3/2016.json", 2, valid),
         ("stray.json", 3, valid),
         ("raw-weather/Austin/2016-01-17.json", 4, b'{"avg_temp":')],
        "object_key string, version_id long, body binary").withColumn("modified_at", F.current_timestamp())
    sink = ParquetWarehouse(str(tmp_path / "wh"))
    report = load_lake_versions(versions, sink)
    assert (report.status, report.fact_rows, report.orphan_locations, report.orphan_dates) == (
        "quarantined", 3, 1, 2)
    assert sorted(os.listdir(tmp_path / "wh")) == ["fact_weather_temp"]


def test_incremental_ingest_resumes_to_the_same_lake(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    rows, deliveries = tables.weather_rows(spark, data_dir), tables.csv_deliveries(spark, data_dir)
    stopped = str(tmp_path / "stopped")
    ingest_deliveries(spark, rows, deliveries, stopped, files_per_batch=200, max_batches=2)
    resumed = ingest_deliveries(spark, rows, deliveries, stopped, files_per_batch=200)
    straight = ingest_deliveries(spark, rows, deliveries, str(tmp_path / "straight"), files_per_batch=5000)
    a = {tuple(r) for r in decoded_lake_objects(resumed.current(spark)).collect()}
    b = {tuple(r) for r in decoded_lake_objects(straight.current(spark)).collect()}
    assert a == b and len(a) > 0


def _backlog(spark, files):
    """Lines and listing of daily files made up for the test, one line each."""
    rows = spark.range(files).selectExpr(
        "concat('landing/', lpad(id, 3, '0'), '.csv') AS source_file", "2L AS line_no", "'Testford' AS station_city",
        "concat('T', id) AS station_code", "'Testford, TS' AS station_location", "'Teststate' AS station_state",
        "CAST(date_add(DATE'2020-01-01', CAST(id AS INT)) AS STRING) AS date_full",
        *[f"'1.5' AS {raw}" for raw in RAW_MEASURES.values()])
    return rows, rows.selectExpr("source_file", "CAST(date_full AS TIMESTAMP) AS delivered_at")


def test_a_long_backlog_joins_the_star_in_few_batches(spark, tmp_path):
    from starloom.plans.incremental import merge_deliveries_into_star
    rows, deliveries = _backlog(spark, 30)
    _, places, facts = merge_deliveries_into_star(spark, rows, deliveries, str(tmp_path), files_per_batch=1)
    assert sorted(os.listdir(tmp_path / "progress")) == ["batch=1", "batch=2", "batch=3"]
    assert sorted((r.location_id, r.station_code) for r in places.before(spark, 9).collect()) == [(i, f"T{i}") for i in range(30)]
    assert facts.before(spark, 9).count() == 30


def test_a_long_backlog_is_ingested_in_few_batches(spark, tmp_path):
    rows, deliveries = _backlog(spark, 30)
    ingest_deliveries(spark, rows, deliveries, str(tmp_path), files_per_batch=1, max_batches=2)
    lake = ingest_deliveries(spark, rows, deliveries, str(tmp_path), files_per_batch=1)
    assert [lake.batch(spark, f"b{n:08d}").count() for n in (1, 2, 3)] == [1, 9, 20]
    assert lake.current(spark).count() == 30


def test_command_line_loads_and_reports_quarantine(spark, tmp_path):
    from starloom.cli import main
    data_dir = os.path.join(data_root(), "sf0.001")
    wh = str(tmp_path / "wh")
    assert main(["load-csv", "--rows", os.path.join(data_dir, "weather_rows.parquet"),
                 "--rows-format", "parquet", "--warehouse", wh]) == 0
    assert sorted(os.listdir(wh)) == ["dim_date", "dim_location", "fact_weather"]
    assert main(["load-lake", "--lake", os.path.join(data_dir, "lake_objects.parquet"),
                 "--warehouse", str(tmp_path / "wh2")]) == 2
    assert sorted(os.listdir(tmp_path / "wh2")) == ["fact_weather_temp"]
    assert main(["load", "--rows", str(tmp_path / "no-such-folder"), "--lake",
                 os.path.join(data_dir, "lake_objects.parquet"), "--warehouse", str(tmp_path / "wh3")]) == 2


def test_scanned_csv_lines_are_numbered_in_file_order(spark, tmp_path):
    from starloom.sources.csv import number_lines
    landing = _write_csv(tmp_path, GOLDEN_CSV, "a.csv")
    _write_csv(tmp_path, GOLDEN_CSV.splitlines()[0] + "\n" + GOLDEN_CSV.splitlines()[3] + "\n", "b.csv")
    rows = number_lines(scan_csv_files(spark, landing))
    got = sorted((r.source_file.rsplit("/", 1)[1], r.line_no, r["Station.City"]) for r in rows.collect())
    assert got[:3] == [("a.csv", 2, "Austin"), ("a.csv", 3, "Austin"), ("a.csv", 4, "New York")]
    assert ("b.csv", 2, "New York") in got and len(got) == 8


def test_refresh_publishes_consistent_unique_keys(spark, tmp_path):
    from starloom.plans.pipelines import refresh_lake_versions
    # Objects made up for the test: two cities, a lenient date layout and a NaN measure.
    body = b'{"avg_temp": 48, "max_temp": 57, "min_temp": 39, "wind_speed": 4.5, "precipitation": 0.0}'
    versions = spark.createDataFrame(
        [("raw-weather/Austin/2016-01-03.json", 1, body),
         ("raw-weather/Austin/2016-1-4.json", 2, body),
         ("raw-weather/Cairo/2016-01-03.json", 3, b'{"avg_temp": 60, "wind_speed": NaN}')],
        "object_key string, version_id long, body binary").withColumn("modified_at", F.current_timestamp())
    sink = ParquetWarehouse(str(tmp_path / "wh"))
    report = refresh_lake_versions(versions, sink)
    assert (report.status, report.records) == ("published", 3)
    fact, dim_date, dim_loc = (sink.read(spark, t) for t in ("fact_weather", "dim_date", "dim_location"))
    back = {(r.city, r.date, r.avg_temp) for r in fact.join(dim_loc, "location_id").join(dim_date, "date_id")
            .select("city", "date", "avg_temp").collect()}
    assert back == {("Austin", dt.date(2016, 1, 3), 48.0), ("Austin", dt.date(2016, 1, 4), 48.0),
                    ("Cairo", dt.date(2016, 1, 3), 60.0)}
    assert {(r.country, r.region) for r in dim_loc.collect()} == {("Egypt", "Middle East")}
    assert fact.select("weather_id").distinct().count() == 3


def test_refresh_with_no_objects_writes_nothing(spark, tmp_path):
    from starloom.plans.pipelines import refresh_lake_versions
    empty = spark.createDataFrame([], "object_key string, version_id long, body binary, modified_at timestamp")
    sink = ParquetWarehouse(str(tmp_path / "wh"))
    assert refresh_lake_versions(empty, sink).status == "empty"
    assert not os.path.exists(tmp_path / "wh")


def test_incremental_star_ids_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    from starloom.plans.incremental import merge_deliveries_into_star
    data_dir = os.path.join(data_root(), "sf0.001")
    rows, deliveries = tables.weather_rows(spark, data_dir), tables.csv_deliveries(spark, data_dir)
    stopped = str(tmp_path / "stopped")
    merge_deliveries_into_star(spark, rows, deliveries, stopped, files_per_batch=400, max_batches=1)
    _, locs_a, facts_a = merge_deliveries_into_star(spark, rows, deliveries, stopped, files_per_batch=400)
    _, locs_b, facts_b = merge_deliveries_into_star(spark, rows, deliveries, str(tmp_path / "one"),
                                                    files_per_batch=100_000)
    a = {tuple(r) for r in locs_a.before(spark, 1 << 30).collect()}
    b = {tuple(r) for r in locs_b.before(spark, 1 << 30).collect()}
    assert a == b and len({r[1] for r in a}) == len(a)
    fa = facts_a.before(spark, 1 << 30)
    fb = facts_b.before(spark, 1 << 30)
    assert fa.count() == fb.count() and fa.exceptAll(fb).count() == 0


def test_quarantine_leaves_published_tables_alone(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    sink = ParquetWarehouse(str(tmp_path / "wh"))
    assert load_csv_rows(tables.weather_rows(spark, data_dir), sink).status == "published"
    before = {t: {tuple(r) for r in sink.read(spark, t).collect()}
              for t in ("dim_date", "dim_location", "fact_weather")}
    assert load_lake_versions(tables.lake_objects(spark, data_dir), sink).status == "quarantined"
    after = {t: {tuple(r) for r in sink.read(spark, t).collect()} for t in before}
    assert after == before
    assert sink.read(spark, "fact_weather_temp").count() > 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_golden_csv_same_with_ansi_on_and_off(spark, tmp_path, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = scan_csv_files(spark, _write_csv(tmp_path, GOLDEN_CSV))
        sink = ParquetWarehouse(str(tmp_path / "wh"))
        report = load_csv_rows(rows, sink)
        fact = [tuple(r)[:7] for r in sink.read(spark, "fact_weather").orderBy("weather_id").collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert report.fact_rows == 5
    assert fact[2] == (1, 2, 45.0, 54.0, 36.0, None, None)


def test_lake_table_compaction_keeps_the_current_state(spark, tmp_path):
    from starloom.sinks.lake_table import LakeTable
    # Objects made up for the test: three keys over three writes, one key rewritten each time.
    base = spark.createDataFrame([("k/a/2016-01-01.json", 1, b'{"avg_temp": 1}')],
                                 "object_key string, version_id long, body binary").withColumn(
        "modified_at", F.to_timestamp(F.lit("2016-01-02 00:00:00")))
    lake_table = LakeTable(str(tmp_path / "lake"), base=base)

    def write(rows, label):
        lake_table.upsert(spark.createDataFrame(rows, "object_key string, body binary"), label)

    write([("k/a/2016-01-01.json", b'{"avg_temp": 2}'), ("k/b/2016-01-01.json", b'{"avg_temp": 3}')], "one")
    lake_table.compact(spark)
    write([("k/b/2016-01-01.json", b'{"avg_temp": 4}'), ("k/c/2016-01-01.json", b'{"avg_temp": 5}')], "two")
    lake_table.compact(spark)
    write([("k/c/2016-01-01.json", b'{"avg_temp": 6}')], "three")
    got = {r.object_key: bytes(r.body) for r in lake_table.current(spark).collect()}
    assert got == {"k/a/2016-01-01.json": b'{"avg_temp": 2}', "k/b/2016-01-01.json": b'{"avg_temp": 4}',
                   "k/c/2016-01-01.json": b'{"avg_temp": 6}'}
    ids = [r.version_id for r in lake_table.versions(spark).collect()]
    assert len(ids) == len(set(ids))


def test_golden_ingest_reports_and_keeps_the_later_row(spark, tmp_path):
    from starloom.plans.pipelines import decoded_lake_objects, ingest_rows
    from starloom.sinks.lake_table import LakeTable
    from starloom.sources.csv import number_lines
    rows = number_lines(scan_csv_files(spark, _write_csv(tmp_path, GOLDEN_CSV)))
    lake_table = LakeTable(str(tmp_path / "lake"))
    report = ingest_rows(rows, lake_table)
    assert (report.rows_read, report.rows_dropped, report.rows_superseded, report.objects_written) == (7, 2, 1, 4)
    objs = {r.object_key: r for r in decoded_lake_objects(lake_table.current(spark)).collect()}
    assert objs["raw-weather/Portland/2016-01-03.json"].avg_temp == 28.0
    assert set(objs) == {"raw-weather/Austin/2016-01-03.json", "raw-weather/Austin/2016-01-10.json",
                         "raw-weather/New York/2016-02-29.json", "raw-weather/Portland/2016-01-03.json"}
    # Writing the same input again changes no object.
    ingest_rows(rows, lake_table, batch="again")
    again = {r.object_key: tuple(r) for r in decoded_lake_objects(lake_table.current(spark)).collect()}
    assert again == {k: tuple(v) for k, v in objs.items()}


def test_header_only_csv_is_still_chosen(spark, tmp_path):
    from starloom.plans.pipelines import choose_source
    landing = _write_csv(tmp_path, GOLDEN_CSV.splitlines()[0] + "\n")
    name, df = choose_source(spark, landing, str(tmp_path / "no-lake"))
    assert name == "csv" and df.count() == 0
    name, _ = choose_source(spark, str(tmp_path / "no-csv"), str(tmp_path / "lake"),
                            read_lake=lambda p: spark.range(1))
    assert name == "lake"


def test_last_row_per_key_with_a_hot_key(spark):
    from starloom.operators.dedup import last_per_key
    # Rows made up for the test: a third of them share one key.
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", i, float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, pos long, v double").repartition(7)
    got = {r.key: (r.v, r.superseded) for r in last_per_key(df, ["key"], ["pos"], cols=["v"]).collect()}
    want = {}
    for key, pos, v in rows:
        n = want.get(key, (None, -1, -1))
        want[key] = (v, n[1] + 1, pos) if pos > n[2] else (n[0], n[1] + 1, n[2])
    assert got == {k: (v, n) for k, (v, n, _) in want.items()}


def test_csv_inference_keeps_dates_and_station_text(spark, tmp_path):
    from starloom.sources.csv import csv_text, infer_numeric
    # A delivery made up for the test whose station code happens to be numeric.
    text = "Station.Code,Date.Full,Data.Wind.Speed,Data.Precipitation\n101, 2016-01-03 ,4.5,T\n102,2016-01-04,NaN,0.1\n"
    rows = infer_numeric(csv_text(scan_csv_files(spark, _write_csv(tmp_path, text))))
    types = dict(rows.dtypes)
    assert types["Station.Code"] == "string" and types["Date.Full"] == "string"
    assert types["Data.Wind.Speed"] == "double" and types["Data.Precipitation"] == "string"
    winds = sorted((r["Data.Wind.Speed"] for r in rows.collect()), key=str)
    assert winds[0] == 4.5 and winds[1] != winds[1]


def test_write_lake_objects_flags_exactly_the_written_keys(spark):
    from landed_tables import duck
    from starloom.plans.pipelines import INGEST_CSV_TO_LAKE_SQL, write_lake_objects
    data_dir = os.path.join(data_root(), "sf0.001")
    con = duck(data_dir)
    written = {r[0] for r in con.execute(INGEST_CSV_TO_LAKE_SQL).fetchall()}
    existing = {r[0] for r in con.execute("SELECT DISTINCT object_key FROM lake_objects").fetchall()}
    got = {r.object_key: r.written for r in write_lake_objects(spark, data_dir).collect()}
    assert set(got) == written | existing
    assert {k for k, w in got.items() if w} == written


def test_command_line_retries_a_transient_failure(spark, tmp_path, monkeypatch):
    import starloom.cli as cli
    calls = []
    real = cli.load_csv_rows

    def flaky(rows, sink, *a, **k):
        calls.append(1)
        if len(calls) == 1:
            raise OSError("connection reset")  # a made-up transient failure for the test
        return real(rows, sink, *a, **k)

    monkeypatch.setattr(cli, "load_csv_rows", flaky)
    data_dir = os.path.join(data_root(), "sf0.001")
    wh = str(tmp_path / "wh")
    assert cli.main(["--retries", "1", "--retry-wait", "0", "load-csv", "--rows",
                     os.path.join(data_dir, "weather_rows.parquet"), "--rows-format", "parquet",
                     "--warehouse", wh]) == 0
    assert len(calls) == 2 and sorted(os.listdir(wh)) == ["dim_date", "dim_location", "fact_weather"]
