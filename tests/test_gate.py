"""Holding back unusual deliveries and joining heat waves, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starloom.plans import gate, heat
from starloom.session import scratch_path


def test_only_unlike_files_are_held_until_released(spark):
    # Forty made-up daily files; the 20th and the 36th are far too long, the 38th is too warm.
    day = lambda i: (dt.date(2020, 1, 1) + dt.timedelta(i)).isoformat()
    figures = [(f"landing/{day(i)}/feed-001.csv", {20: 900, 36: 900}.get(i, 100 + i % 3), 0.1, 200.0 if i == 38 else 50.0 + i % 2)
               for i in range(40)] + [("landing/2020-01-05/feed-002.csv", 5, None, None)]
    listed = [(f[0], dt.datetime.fromisoformat(f[0].split("/")[1])) for f in figures]
    checked = gate.check_files(
        spark.createDataFrame(figures, "source_file string, lines long, missing_share double, mean_temp double"),
        spark.createDataFrame(listed + listed[:3], "source_file string, delivered_at timestamp")).cache()
    held = {r.source_file: r.reason for r in checked.where("reason IS NOT NULL").collect()}
    assert checked.count() == 41
    assert held == {figures[36][0]: "lines", figures[38][0]: "mean_temp"}

    root = scratch_path(spark, "gate-test")
    rows = spark.createDataFrame([(f[0], n) for f in figures for n in (2, 3)], "source_file string, line_no long")
    gate.hold_back(rows, checked, root)
    passed = lambda: {r.source_file for r in gate.passed_lines(spark, root).collect()}
    assert passed() == {f[0] for f in figures} - set(held)
    for _ in range(2):
        gate.release(checked.where(F.col("reason") == "lines"), root)
        assert gate.passed_lines(spark, root).count() == 2 * 40 and figures[36][0] in passed()


def test_lines_are_held_back_without_sorting_them(spark, monkeypatch):
    # A write into folders by a column's value sorts the rows in memory.
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *_: pytest.fail("sorts the lines"))
    rows = spark.createDataFrame([("a.csv", 2), ("a.csv", 3), ("b.csv", 2)], "source_file string, line_no long")
    checked = spark.createDataFrame([("a.csv", None), ("b.csv", "lines")], "source_file string, reason string")
    root = scratch_path(spark, "gate-test")
    gate.hold_back(rows, checked, root)
    assert sorted(tuple(r) for r in gate.passed_lines(spark, root).collect()) == [("a.csv", 2), ("a.csv", 3)]


def test_heat_waves_join_across_the_date_line_and_over_chains(spark):
    places = [("a", 0.0, 179.0), ("b", 0.0, -178.0), ("c", 0.0, -174.0), ("far", 0.0, 20.0), ("nowhere", None, None)]
    days = lambda first, last: (dt.date(2020, 7, first), dt.date(2020, 7, last), last - first + 1)
    runs = [("a", *days(1, 4), 95.0), ("b", *days(4, 8), 99.0), ("c", *days(8, 10), 91.0), ("a", *days(20, 22), 90.0),
            ("far", *days(1, 4), 97.0), ("nowhere", *days(1, 4), 97.0), ("unknown", *days(1, 4), 97.0)]
    events = heat.join_heat_waves(
        spark.createDataFrame(runs, "station_code string, start_date date, end_date date, days long, peak_max_temp double"),
        spark.createDataFrame(places, "station_code string, latitude double, longitude double"))
    got = {(r.start_date.day, r.first_station, r.end_date.day, r.stations, r.station_days, r.peak_max_temp) for r in events.collect()}
    assert got == {(1, "a", 10, 3, 12, 99.0), (20, "a", 22, 1, 3, 90.0), (1, "far", 4, 1, 4, 97.0)}


def test_links_of_heat_waves_do_not_grow_with_the_pairs_of_stations(spark, monkeypatch):
    links = []
    find = heat.connected_components
    monkeypatch.setattr(heat, "connected_components", lambda nodes, edges, **kw: links.append(edges.count()) or find(nodes, edges, **kw))
    stations = spark.range(200).selectExpr("CAST(id AS STRING) AS station_code", "40 + id / 100 AS latitude", "10 + id % 7 / 10 AS longitude")
    runs = stations.selectExpr("station_code", "DATE'2020-07-01' AS start_date", "DATE'2020-07-04' AS end_date", "4L AS days", "95D AS peak_max_temp")
    event, = heat.join_heat_waves(runs, stations).collect()
    assert (event.stations, event.station_days) == (200, 800)
    assert sum(links) < 200
