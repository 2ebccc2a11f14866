"""Every job without reference SQL runs on the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from landed_tables import data_root
from starloom.plans import audits, cleaning, climate, lake, pipelines, star
from starloom.streaming import landed

JOBS = [
    (cleaning, "sanitize_columns"), (cleaning, "encode_payload"), (cleaning, "scan_csv_inferred"),
    (star, "distinct_values"), (star, "unique_key"), (star, "build_dim_city"), (star, "lookup_date"),
    (lake, "decode_payload"), (lake, "cast_date"), (lake, "scan_lake_tolerant"), (lake, "scan_lake_inferred"),
    (lake, "resolve_aliases"), (lake, "conform_observations"), (lake, "lake_health_report"),
    (audits, "lake_vs_csv_drift"),
    (pipelines, "load_star_from_lake"), (pipelines, "publish_or_quarantine_report"),
    (pipelines, "orphan_counts"), (pipelines, "guard_empty_report"), (pipelines, "write_lake_objects"),
    (climate, "station_climate_clusters"), (climate, "impute_missing_measures"),
    (climate, "anomalous_reading_scores"), (climate, "next_day_temperature_forecast"),
    (landed, "stream_lake_changes"),
]


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_job_runs_on_odd_tables(spark, mod, name):
    df = getattr(mod, name)(spark, os.path.join(data_root(), "odd"))
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))


def test_gate_on_odd_lake_reports_orphans(spark):
    row = pipelines.publish_or_quarantine_report(spark, os.path.join(data_root(), "odd")).first()
    assert row.status == "quarantined" and row.fact_rows > 0
    assert row.orphan_locations > 0 and row.orphan_dates > 0
