"""Plan checks (pruning, no Python evaluation) and key invariants."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from landed_tables import data_root
from starloom.operators.keys import dense_index, unique_key
from starloom.plans import analytics, audits, cleaning, lake

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

PURE_JOBS = [(mod, name) for mod, names in (
    (cleaning, ["clean_csv_observations", "cast_measures", "last_per_key", "row_count"]),
    (analytics, ["daily_city_summary", "rolling_7day_temperature", "hottest_days_per_province",
                 "dry_spells", "precipitation_rollup", "station_coverage"]),
    (audits, ["reconcile_deliveries", "quarantine_bad_rows", "conflicting_resends"]),
    (lake, ["current_lake_objects", "scan_lake_tolerant", "lake_health_report"]),
) for name in names]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("mod,name", PURE_JOBS, ids=[n for _, n in PURE_JOBS])
def test_no_python_evaluation(spark, mod, name):
    text = plan_text(getattr(mod, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert not any(p in text for p in PYTHON_EVAL)


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(cleaning.cast_measures(spark, os.path.join(data_root(), "sf0.001")))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("station_city" not in r and "date_full" not in r for r in read)


def test_station_day_filter_reaches_scan(spark):
    text = plan_text(audits.unknown_station_codes(spark, os.path.join(data_root(), "sf0.001")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(station_code)" in line for line in pushed)
    # The row filter runs before rows are spread across task slots.
    assert "(2) Filter" in text and "(3) Exchange" in text


def test_dense_index_ignores_input_partitioning(spark):
    base = spark.range(0, 5000).select(
        (F.col("id") % 37).alias("a"), F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 101).alias("b"),
        F.col("id").alias("tie"))
    results = []
    for parts in (1, 3, 17):
        out = dense_index(base.repartition(parts), ["a", "b"], "k", tiebreak=["tie"], drop_tiebreak=False,
                          partitions=7)
        results.append({(r.tie, r.k) for r in out.collect()})
    assert results[0] == results[1] == results[2]
    keys = sorted(k for _, k in results[0])
    assert keys == list(range(5000))
    # Numbering follows the order: nulls first, then ascending.
    rows = sorted(dense_index(base, ["a", "b"], "k", tiebreak=["tie"], drop_tiebreak=False).collect(),
                  key=lambda r: r.k)
    as_tuples = [((r.a, -1 if r.b is None else r.b, r.tie)) for r in rows]
    assert as_tuples == sorted(as_tuples)


def test_dense_keys_split_a_hot_key(spark):
    # One value holds most rows; the tiebreak lets range partitioning split it.
    base = spark.range(0, 20000).select(F.when(F.col("id") < 15000, 0).otherwise(F.col("id")).alias("a"),
                                        F.col("id").alias("tie"))
    out = dense_index(base, ["a"], "k", tiebreak=["tie"], partitions=8, drop_tiebreak=False)
    per_part = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_part) < 15000


def test_unique_key_is_stable_once_given(spark):
    dim = unique_key(spark.range(0, 1000).select((F.col("id") % 100).alias("c")).distinct(), "kid")
    first = {tuple(r) for r in dim.collect()}
    second = {tuple(r) for r in dim.collect()}
    assert first == second and len({k for _, k in first}) == 100


def test_fact_round_trips_to_observations(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    from starloom.plans.inputs import clean_rows
    obs = clean_rows(spark, data_dir)
    from starloom.operators import star as ops
    dim_date = ops.build_dim_date(obs)
    dim_loc = ops.build_dim_station(obs)
    fact = ops.build_fact(obs, dim_loc, dim_date, tiebreak=("source_file", "line_no"))
    back = (fact.join(dim_date, "date_id").join(dim_loc, "location_id")
            .select("city", F.col("region").alias("state"), "station_code", "station_location", "date",
                    "avg_temp", "max_temp", "min_temp", "precipitation", "wind_speed"))
    want = obs.select("city", "state", "station_code", "station_location", "date",
                      "avg_temp", "max_temp", "min_temp", "precipitation", "wind_speed")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    ids = fact.agg(F.min("weather_id"), F.max("weather_id"), F.count_distinct("weather_id"), F.count(F.lit(1))).first()
    assert (ids[0], ids[1], ids[2]) == (0, ids[3] - 1, ids[3])


def test_dense_index_with_merged_ranges(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        base = spark.range(0, 3000).select(((F.col("id") * 7919) % 3001).alias("a"), F.col("id").alias("tie"))
        rows = sorted(dense_index(base, ["a"], "k", tiebreak=["tie"], drop_tiebreak=False).collect(),
                      key=lambda r: r.k)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert [r.k for r in rows] == list(range(3000))
    assert [(r.a, r.tie) for r in rows] == sorted((r.a, r.tie) for r in rows)
