"""Climate models checked by held-out accuracy and injected anomalies."""

import datetime as dt
import os

from pyspark.sql import functions as F

from landed_tables import data_root
from starloom.plans import climate
from starloom.plans.inputs import station_days
from starloom.sources import tables


def _days(spark, scale="sf0.01"):
    return station_days(spark, os.path.join(data_root(), scale))


def test_gap_filling_beats_station_mean_on_held_out_values(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    days = _days(spark).persist()
    hide = (F.xxhash64("station_code", "date") % 20 == 0) & F.col("avg_temp").isNotNull()
    masked = days.withColumn("hidden", hide).withColumn(
        "avg_temp", F.when(F.col("hidden"), F.lit(None).cast("double")).otherwise(F.col("avg_temp")))
    filled = climate.fill_gaps(masked, climate.neighbour_pairs(tables.stations(spark, data_dir)))
    truth = days.where(hide).select("station_code", "date", F.col("avg_temp").alias("truth"))
    means = masked.groupBy("station_code").agg(F.avg("avg_temp").alias("mean"))
    scored = truth.join(filled, ["station_code", "date"]).join(means, "station_code")
    r = scored.agg(F.avg(F.abs(F.col("avg_temp") - F.col("truth"))).alias("model"),
                   F.avg(F.abs(F.col("mean") - F.col("truth"))).alias("mean"),
                   F.count_if(F.col("avg_temp").isNull()).alias("unfilled"),
                   F.count(F.lit(1)).alias("n")).first()
    assert r.n > 100
    assert r.unfilled <= 0.05 * r.n
    assert r.model < 0.5 * r.mean
    # Observed values are never touched.
    kept = days.where(F.col("avg_temp").isNotNull() & ~hide).join(
        filled.select("station_code", "date", F.col("avg_temp").alias("out"), "avg_temp_source"),
        ["station_code", "date"])
    assert kept.where((F.col("out") != F.col("avg_temp")) | (F.col("avg_temp_source") != "observed")).count() == 0
    days.unpersist()


def test_forecast_beats_persistence_on_held_out_days(spark):
    feats = climate.forecast_features(_days(spark)).persist()
    cutoff = dt.date(2021, 7, 1)
    model = climate.fit_forecaster(feats.where(F.col("date") < cutoff))
    test = model.transform(feats.where((F.col("date") >= cutoff) & F.col("target").isNotNull()))
    r = test.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("target"), 2))).alias("model"),
                 F.sqrt(F.avg(F.pow(F.col("avg_temp") - F.col("target"), 2))).alias("persist"),
                 F.count(F.lit(1)).alias("n")).first()
    assert r.n > 100
    assert r.model <= r.persist
    feats.unpersist()


def test_injected_outlier_is_flagged(spark):
    days = _days(spark).where(F.col("avg_temp").isNotNull())
    target = days.orderBy("station_code", "date").first()
    # A reading made up for the test: 80 degrees above what the station reported.
    bumped = days.withColumn("avg_temp", F.when(
        (F.col("station_code") == target.station_code) & (F.col("date") == target.date),
        F.col("avg_temp") + 80).otherwise(F.col("avg_temp")))
    scored = climate.score_readings(bumped)
    hit = scored.where((F.col("station_code") == target.station_code) & (F.col("date") == target.date)).first()
    assert hit.suspect
    share = scored.agg(F.avg(F.col("suspect").cast("double"))).first()[0]
    assert share < 0.02


def test_clusters_cover_every_reporting_station(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = climate.station_climate_clusters(spark, data_dir)
    rows = out.collect()
    reporting = _days(spark).select("station_code").distinct().count()
    assert len(rows) == reporting == len({r.station_code for r in rows})
    assert {r.cluster for r in rows} <= set(range(climate.CLUSTERS))
    assert len({r.cluster for r in rows}) > 1


def test_every_reading_gets_a_score(spark):
    # Readings made up for the test: a constant station, one wild wind speed, no measures, no station, a repeated row.
    day = [dt.date(2020, 5, d) for d in range(1, 29)]
    rows = [("A", "North", d, 50.0, 60.0, 40.0, 0.0, 5.0) for d in day]
    rows += [("B", "North", d, 50.0 + d.day % 3, 60.0, 40.0, 0.0, 90.0 if d.day == 28 else 5.0 + d.day % 2) for d in day]
    rows += [("C", None, day[0], None, None, None, None, None), (None, None, day[0], 50.0, 60.0, 40.0, 0.0, 5.0)]
    rows += rows[:1]
    df = spark.createDataFrame(rows, "station_code string, state string, date date, avg_temp double, max_temp double, "
                                     "min_temp double, precipitation double, wind_speed double")
    scored = climate.score_readings(df).collect()
    assert len(scored) == len(rows)
    assert [(r.station_code, r.date) for r in scored if r.suspect] == [("B", day[-1])]
    assert all(r.score == 0 for r in scored if r.station_code != "B")


def test_few_stations_are_compared_with_their_province(spark):
    # Readings made up for the test: four stations, of which one reports a single day, far too warm.
    rows = [(f"S{s}", "North", dt.date(2020, 5, d), 50.0 + (3 * s + d) % 5) for s in range(3) for d in range(1, 29)]
    rows.append(("S3", "North", dt.date(2020, 5, 9), 95.0))
    df = spark.createDataFrame(rows, "station_code string, state string, date date, avg_temp double").withColumns(
        {m: F.lit(None).cast("double") for m in ("max_temp", "min_temp")})
    scored = climate.score_readings(df, measures=["avg_temp"]).collect()
    assert [r.station_code for r in scored if r.suspect] == ["S3"]
    assert sum(r.z_region is not None for r in scored) == 4


def test_station_without_temperatures_has_no_cluster(spark):
    # Stations made up for the test; the last one measures rain only.
    rows = [(s, dt.date(2020, m, 1), None if s == "S9" else 10.0 * (i % 4) + m, 1.0) for i, s in
            enumerate(f"S{n}" for n in range(10)) for m in range(1, 13)]
    days = spark.createDataFrame(rows, "station_code string, date date, avg_temp double, precipitation double")
    found = {r.station_code: r.cluster for r in climate.cluster_stations(climate.climate_profiles(days)).collect()}
    assert len(found) == 10
    assert [s for s, cluster in found.items() if cluster is None] == ["S9"]


def test_gap_filling_reads_long_series_in_one_pass(spark):
    # A series made up for the test: a reading every third day, the wind never measured, and a neighbour with all readings.
    days = spark.range(3000).selectExpr(
        "'a' AS station_code", "date_add(DATE'2000-01-01', CAST(id AS INT)) AS date", "IF(id % 3 = 0, CAST(id AS DOUBLE), NULL) AS avg_temp",
        "1D AS max_temp", "1D AS min_temp", "CAST(NULL AS DOUBLE) AS wind_speed")
    near = days.selectExpr("'b' AS station_code", "date", "-1D AS avg_temp", "1D AS max_temp", "1D AS min_temp", "7D AS wind_speed")
    pairs = spark.sql("SELECT 'a' AS station_code, 'b' AS neighbour, 10D AS km")
    filled = climate.fill_gaps(days.unionByName(near), pairs).where("station_code = 'a'")
    got = filled.orderBy("date").collect()
    assert [r.avg_temp for r in got[:2998]] == [float(n) for n in range(2998)]
    assert {(r.wind_speed, r.wind_speed_source) for r in got} == {(7.0, "space")} and got[1].avg_temp_source == "time"
    # A frame up to the end of the series is read anew for every row.
    assert "unboundedfollowing" not in filled._jdf.queryExecution().toString().lower()


def test_clusters_sum_up_the_readings_once(spark):
    clusters = climate.station_climate_clusters(spark, os.path.join(data_root(), "sf0.001"))
    assert not [f for f in clusters.inputFiles() if "weather_rows" in f]


def test_forecast_brings_the_delivered_lines_together_once(spark):
    forecast = climate.next_day_temperature_forecast(spark, os.path.join(data_root(), "sf0.001"))
    assert not [f for f in forecast.inputFiles() if "weather_rows" in f]


def test_scoring_does_not_parse_the_delivered_lines_again(spark, sf001):
    files = climate.anomalous_reading_scores(spark, sf001).inputFiles()
    assert files and not [f for f in files if "weather_rows" in f]


def test_station_figures_stay_out_of_the_province_join(spark):
    readings = spark.range(3).selectExpr("'S' AS station_code", "'North' AS state", "date_add(DATE'2020-05-01', CAST(id AS int)) AS date",
                                         "double(id) AS avg_temp", "0D AS min_temp", "9D AS max_temp")
    plan = climate.score_readings(readings, measures=["avg_temp"])._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    moved = plan.children().head().output().mkString(",")
    assert "z_station" in moved and "avg_temp_station_code_month" not in moved
