"""Lake decoding checked against a brute-force reading with Python's json module."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landed_tables import data_root
from starloom.functions.payload import decode_payload
from starloom.plans import lake as lake_jobs
from starloom.plans.pipelines import refresh_lake_versions, refresh_star_from_lake
from starloom.schemas import BODY_MEASURES
from starloom.sources import lake, tables

SCALES = ["sf0.01", "odd"]


def brute_decode(body: bytes):
    """(well_formed, measures) by the plain rules, one body at a time."""
    try:
        text = body.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return False, None
    if not isinstance(obj, dict):
        return False, None
    out = {}
    for f in BODY_MEASURES:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif isinstance(v, bool) or not isinstance(v, (int, float)):
            return False, None
        else:
            v = float(v)
            out[f] = None if math.isnan(v) else v
    return True, out


def brute_current(rows):
    best = {}
    for r in rows:
        k = r["object_key"]
        if k not in best or (r["modified_at"], r["version_id"]) > (best[k]["modified_at"], best[k]["version_id"]):
            best[k] = r
    return best


def brute_key(key: str):
    parts = key.split("/")
    if len(parts) < 3:
        return None, None
    city = parts[1]
    for esc, raw in (("%2F", "/"), ("%3A", ":"), ("%5F", "_"), ("%2E", "."), ("%25", "%")):
        city = city.replace(esc, raw)
    return city, parts[2].replace(".json", "")


def _rows(scale):
    return pq.read_table(os.path.join(data_root(), scale, "lake_objects.parquet")).to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_decode_payload_matches_brute_force(spark, scale):
    got = {r.version_id: r for r in lake_jobs.decode_payload(spark, os.path.join(data_root(), scale)).collect()}
    rows = _rows(scale)
    assert len(got) == len(rows)
    for r in rows:
        ok, vals = brute_decode(r["body"])
        g = got[r["version_id"]]
        assert g.well_formed == ok, (r["body"][:80], g.well_formed)
        for f in BODY_MEASURES:
            assert g[f] == (vals[f] if ok else None)


@pytest.mark.parametrize("scale", SCALES)
def test_tolerant_scan_matches_brute_force(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    got = {r.object_key: r for r in lake_jobs.scan_lake_tolerant(spark, data_dir).collect()}
    want = {}
    for key, r in brute_current(_rows(scale)).items():
        ok, vals = brute_decode(r["body"])
        if ok:
            want[key] = (brute_key(key), vals)
    assert set(got) == set(want)
    for key, ((city, date_text), vals) in want.items():
        g = got[key]
        assert (g.city, g.date_text) == (city, date_text)
        assert all(g[f] == vals[f] for f in BODY_MEASURES)


@pytest.mark.parametrize("scale", SCALES)
def test_health_report_matches_brute_force(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    rows = _rows(scale)
    current = brute_current(rows)
    counts = {}
    for r in rows:
        counts[r["object_key"]] = counts.get(r["object_key"], 0) + 1
    malformed = sum(1 for r in current.values() if not brute_decode(r["body"])[0])
    short = sum(1 for k in current if len(k.split("/")) < 3)
    got = lake_jobs.lake_health_report(spark, data_dir).first()
    assert got.versions == len(rows)
    assert got.keys == len(current)
    assert got.multi_version_keys == sum(1 for n in counts.values() if n > 1)
    assert got.malformed == malformed
    assert got.short_keys == short


def test_strict_scan_fails_on_malformed(spark):
    versions = tables.lake_objects(spark, os.path.join(data_root(), "sf0.001"))
    with pytest.raises(Exception, match="malformed lake object"):
        lake.scan_strict(lake.current_objects(versions)).collect()
    with pytest.raises(Exception, match="malformed lake object"):
        refresh_lake_versions(versions, lambda df, name: pytest.fail(f"{name} was written"))


@pytest.mark.parametrize("scale", SCALES)
def test_strict_jobs_read_every_clean_object(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    current = brute_current(pq.read_table(os.path.join(data_dir, "clean_lake_objects.parquet")).to_pylist())
    measures = {k: tuple(brute_decode(r["body"])[1][m] for m in BODY_MEASURES) for k, r in current.items()}
    rows = lake_jobs.scan_lake_strict(spark, data_dir).collect()
    assert len(rows) == len(current) > 0
    assert {r.object_key: tuple(r[m] for m in BODY_MEASURES) for r in rows} == measures
    assert refresh_star_from_lake(spark, data_dir).count() == len(current)


def test_strict_scan_reads_clean_lake(spark):
    # Bodies and keys made up for the test.
    rows = [("raw-weather/Austin/2016-01-03.json", 1, b'{"avg_temp": 48, "max_temp": 57, "min_temp": 39, '
             b'"wind_speed": 4.5, "precipitation": 0.0}'),
            ("raw-weather/A+B/2016-01-03.json", 2, b'{"avg_temp": 1, "wind_speed": NaN}')]
    df = spark.createDataFrame(rows, "object_key string, version_id long, body binary").withColumn(
        "modified_at", F.current_timestamp())
    out = {r.object_key: r for r in lake.scan_strict(lake.current_objects(df)).collect()}
    assert out["raw-weather/A+B/2016-01-03.json"].city == "A+B"
    assert out["raw-weather/A+B/2016-01-03.json"].wind_speed is None
    assert out["raw-weather/Austin/2016-01-03.json"].avg_temp == 48.0


def test_decode_rejects_trailing_text_and_quoted_numbers(spark):
    # Bodies made up for the test, each a kind of damage seen in object stores.
    bodies = [b'{"avg_temp": 1} trailing', b'{"avg_temp": 1}{"x": 2}', b'{"avg_temp": "NaN"}',
              b'{"avg_temp": "48"}', b'[{"avg_temp": 1}]', b'null', b'', b'{"avg_temp":',
              b'{"avg_temp": \xff1}', b'{"avg_temp": 1}] x', b'{"avg_temp": 1}} x',
              b'{"avg_temp": 2, "extra": "text"}', b'{\n "avg_temp": 3\n}\n']
    df = spark.createDataFrame([(b,) for b in bodies], "body binary")
    got = [r.d.well_formed for r in df.select(decode_payload(F.col("body")).alias("d")).collect()]
    assert got == [brute_decode(b)[0] for b in bodies]


def test_lake_vs_csv_drift_matches_brute_force(spark):
    scale = "sf0.01"
    data_dir = os.path.join(data_root(), scale)
    from starloom.plans.audits import lake_vs_csv_drift
    got = {r.object_key: r.status for r in lake_vs_csv_drift(spark, data_dir).collect()}
    # Latest delivered CSV row per key, computed by the ingest's own rules in SQL.
    from landed_tables import duck
    from starloom.plans.pipelines import INGEST_CSV_TO_LAKE_SQL
    csv = {r[0]: r[3:] for r in duck(data_dir).execute(INGEST_CSV_TO_LAKE_SQL).fetchall()}
    current = brute_current(_rows(scale))
    for key, status in got.items():
        if key not in current:
            assert status == "missing_in_lake" and key in csv
            continue
        ok, vals = brute_decode(current[key]["body"])
        if key not in csv:
            assert status == "only_in_lake"
        elif not ok:
            assert status == "malformed"
        else:
            lake_vals = (vals["avg_temp"], vals["max_temp"], vals["min_temp"], vals["wind_speed"],
                         vals["precipitation"])
            assert status == ("match" if tuple(csv[key]) == lake_vals else "differs"), key
    assert set(got) == set(csv) | set(current)


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


@pytest.mark.parametrize("scale", SCALES)
def test_inferred_scan_matches_brute_force(spark, scale):
    objs = {}
    for key, r in brute_current(_rows(scale)).items():
        try:
            o = json.loads(r["body"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(o, dict):
            objs[key] = o
    names = sorted({f for o in objs.values() for f in o}, key=lambda n: (n.lower(), n))
    numeric = {n: all(o.get(n) is None or type(o[n]) in (int, float) for o in objs.values()) for n in names}
    df = lake_jobs.scan_lake_inferred(spark, os.path.join(data_root(), scale))
    assert df.columns == ["object_key", *names]
    got = {r.object_key: r for r in df.collect()}
    assert set(got) == set(objs)
    for key, o in objs.items():
        for n in names:
            text = _as_text(o.get(n))
            want = (float(text) if text is not None else None) if numeric[n] else text
            assert got[key][n] == want or want != want and got[key][n] != got[key][n], (key, n)
