"""Delivered CSV files with differing headers, from the reader to both kinds of lake."""

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from starloom.cli import main
from starloom.operators.clean import project_payload
from starloom.plans.pipelines import decoded_lake_objects
from starloom.sinks.lake_table import LakeTable
from starloom.sources import lake
from starloom.sources.csv import scan_csv_files
from starloom.sources.csv_records import contents_records

# Deliveries made up for the test: columns in another order, one missing, one more.
FILES = {
    "a.csv": """Data.Precipitation,Date.Full,Station.City,Data.Temperature.Avg Temp,Data.Temperature.Max Temp,Data.Temperature.Min Temp,Data.Wind.Speed
0.5,2016-01-03,Austin,48,57,39,4.5
""",
    "b [1].csv": """Date.Full,Station.City,Data.Temperature.Min Temp,Data.Temperature.Max Temp,Data.Temperature.Avg Temp,Data.Wind.Speed,Note
1/4/2016,Boston,20,40,30,1.5,calm
""",
}


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing zone"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_text(text)
    return str(folder)


def test_columns_are_matched_by_header(spark, landing):
    rows = project_payload(scan_csv_files(spark, landing), keep=()).collect()
    assert {tuple(r[c] for c in ("city", "date_text", "avg_temp", "max_temp", "min_temp", "precipitation", "wind_speed"))
            for r in rows} == {("Austin", "2016-01-03", 48.0, 57.0, 39.0, 0.5, 4.5),
                               ("Boston", "1/4/2016", 30.0, 40.0, 20.0, None, 1.5)}


def test_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n1,"two\nlines"\n2,x\n')
    assert [(r.a, r.b) for r in scan_csv_files(spark, str(tmp_path)).orderBy("a").collect()] == [
        ("1", "two\nlines"), ("2", "x")]


def test_quotes_backslashes_and_hidden_files(spark, tmp_path):
    (tmp_path / "_b.csv").write_text('a,b\r\n"say ""hi"", \\",x\r\n\r\n"",\\"\r\n')
    (tmp_path / "empty.csv").write_text("")
    rows = scan_csv_files(spark, str(tmp_path)).orderBy("file_order").collect()
    assert [(r.a, r.b) for r in rows] == [('say "hi", \\', "x"), (None, '\\"')]


def test_records_equal_the_csv_module_wherever_blocks_end(spark):
    rng = random.Random(4)
    parts = ["a", ",", '"x, y"', '"line\nbreak"', '"say ""so"""', "\\", "\n", "\r\n", ',""', "é", " "]
    texts = ["", "only,header\n"]
    for _ in range(60):
        lines = [",".join(rng.choices([p for p in parts if p not in (",", "\n", "\r\n", ',""')], k=rng.randint(1, 4)))
                 for _ in range(rng.randint(1, 30))]
        # A quote counts only at a field's start, so join whole fields.
        texts.append(rng.choice(["\n", "\r\n", "\n\n"]).join(lines) + rng.choice(["", "\n"]))
    files = spark.createDataFrame([(f"f{i}", t.encode()) for i, t in enumerate(texts)], "file_path string, content binary")
    for size in (7, 64, 1 << 20):
        found = {}
        for row in contents_records(files, size=size).orderBy("source_file", "record_no").collect():
            found.setdefault(row.source_file, []).append((row.record_no, row.fields))
        for i, text in enumerate(texts):
            records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
            assert found.get(f"f{i}", []) == list(enumerate(records))[1:]


@pytest.mark.parametrize("kind", ["table", "objects"])
def test_command_line_ingests_csv_files(spark, tmp_path, landing, kind):
    root = str(tmp_path / "lake")
    assert main(["ingest", "--rows", landing, "--lake", root, "--lake-format", kind]) == 0
    current = LakeTable(root).current(spark) if kind == "table" else lake.read_object_store(spark, root)
    got = {(r.city, r.date): (r.min_temp, r.max_temp, r.precipitation) for r in decoded_lake_objects(current).collect()}
    assert got == {("Austin", dt.date(2016, 1, 3)): (39.0, 57.0, 0.5), ("Boston", dt.date(2016, 1, 4)): (20.0, 40.0, None)}


def test_a_write_wins_over_a_version_from_a_clock_ahead(spark, tmp_path):
    old = spark.createDataFrame([("k", 7, b"old")], "object_key string, version_id bigint, body binary").withColumn(
        "modified_at", F.to_timestamp(F.lit("2999-01-01")))
    table = LakeTable(str(tmp_path / "lake"), base=old)
    table.upsert(spark.createDataFrame([("k", b"new")], "object_key string, body binary"), "write")
    assert [bytes(r.body) for r in table.current(spark).collect()] == [b"new"]
