"""Withdrawing deliveries, importing archived files and moving the lake."""

import csv
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import parse_date_multi
from starloom.plans import incremental
from starloom.plans.archive import import_files
from starloom.plans.audits import reconcile_deliveries
from starloom.session import scratch_path
from starloom.sinks.warehouse import ParquetWarehouse
from starloom.sources import tables


def _bodies(lake, spark):
    return {r.object_key: bytes(r.body) for r in lake.current(spark).collect()}


def test_withdrawal_equals_an_ingest_that_never_saw_the_files(spark, sf001):
    rows, deliveries = tables.weather_rows(spark, sf001), tables.csv_deliveries(spark, sf001)
    faulty = reconcile_deliveries(spark, sf001).where("status = 'mismatch'").select("source_file").cache()
    root = scratch_path(spark, "withdrawal-test")
    lake = incremental.ingest_deliveries(spark, rows, deliveries, root)
    before = _bodies(lake, spark)
    changes = {r.object_key: r.action for r in incremental.withdraw_deliveries(spark, rows, deliveries, faulty, root).collect()}
    assert set(changes.values()) == {"restored", "deleted"}
    after = _bodies(lake, spark)
    clean = incremental.ingest_deliveries(spark, rows, deliveries.join(faulty, "source_file", "left_anti"),
                                          scratch_path(spark, "withdrawal-test"))
    assert after == _bodies(clean, spark)
    assert {k: b for k, b in before.items() if k not in changes} == {k: b for k, b in after.items() if k not in changes}
    assert incremental.withdraw_deliveries(spark, rows, deliveries, faulty, root).count() == 0
    assert _bodies(lake, spark) == after


def test_withdrawal_looks_only_at_keys_of_the_withdrawn_files(spark, sf001, monkeypatch):
    frozen = {}
    write = incremental.freeze
    monkeypatch.setattr(incremental, "freeze", lambda df, label: frozen.setdefault(label, write(df, label)))
    rows, deliveries = tables.weather_rows(spark, sf001), tables.csv_deliveries(spark, sf001)
    faulty = reconcile_deliveries(spark, sf001).where("status = 'mismatch'").select("source_file").limit(1)
    changes = incremental.withdraw_deliveries(spark, rows, deliveries, faulty, scratch_path(spark, "withdrawal-test"))
    lines = rows.join(frozen["faulty-files"], "source_file").count()
    assert changes.count() <= frozen["touched-keys"].count() <= lines


def _number(text):
    text = (text or "").strip(" ")
    return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII) else None


def test_imported_files_equal_the_csv_module(spark, sf001):
    files = tables.csv_files(spark, sf001)
    want, dates, read = {}, set(), 0
    for file in files.collect():
        records = [r for r in csv.reader(io.StringIO(bytes(file.content).decode(), newline="")) if r]
        header = [re.sub("[ .]", "_", name.strip()).lower() for name in (records or [[]])[0]]
        read += max(len(records) - 1, 0)
        for number, record in enumerate(records[1:], 1):
            value = {name: text or None for name, text in zip(header, record)}
            dates.add(value["date_full"])
            want[file.file_path, number] = (
                value["station_city"], value.get("station_code"), value.get("station_location"), value.get("station_state"),
                value["date_full"], *[_number(value[f"data_{m}"]) for m in (
                    "temperature_avg_temp", "temperature_max_temp", "temperature_min_temp", "precipitation", "wind_speed")])
    parsed = spark.createDataFrame([(d,) for d in dates], "text string").select("text", parse_date_multi(F.col("text")).alias("date"))
    day = {r.text: r.date for r in parsed.collect()}
    want = {k: (*v[:4], day[v[4]], *v[5:]) for k, v in want.items() if v[0] is not None and day[v[4]] is not None}
    warehouse = ParquetWarehouse(scratch_path(spark, "import-test"))
    report = import_files(files, warehouse)
    got = {(r.file_path, r.record_no): tuple(r)[2:] for r in warehouse.read(spark, "archive_observations").collect()}
    assert got == want
    assert (report.files_read, report.records_read, report.records_dropped) == (files.count(), read, read - len(want))


# Keys made up to be hard for a store.
KEYS = ["a", "A", "a ", "_x/.y", "a:b%2Fc", "~a~B", "É/é", "x" * 450, "x" * 200, "..", "a//b/", "Aa*-_.+ %7e", "/", "%", "~", "~~A"]
