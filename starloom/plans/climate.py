"""Station climate models: profiles and clusters, gap filling, anomaly scores, forecasts.

All of them start from ``station_days`` (one observation per station and
day). Per-station windows are bounded by the days in the span; neighbour
stations come from the spatial grid join, so no job compares every station
with every other. Models are Spark MLlib estimators, trained on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.geo import pairs_within
from starloom.operators.keys import freeze
from starloom.plans.inputs import clean_rows, station_days
from starloom.schemas import MEASURES
from starloom.sources import tables

MONTHS = list(range(1, 13))
NEIGHBOUR_KM = 75.0
GAP_DAYS = 3
CLUSTERS = 4
SUSPECT_SCORE = 4.0
NEIGHBOURS_TO_COMPARE = 3
# A few readings show their spread poorly, so the province's usual spread on a day counts as much as this many more.
USUAL_SPREAD_WEIGHT = 8


# ---------------------------------------------------------------------------
# Climate profiles and clusters


def climate_profiles(days: DataFrame) -> DataFrame:
    """Per station: mean avg_temp and mean monthly precipitation for each calendar month.

    Months a station never reported take the station's overall value. Only a
    station without any temperature has none in its profile.
    """
    monthly = (days.groupBy("station_code", F.year("date").alias("y"), F.month("date").alias("m"))
               .agg(F.avg("avg_temp").alias("t"), F.sum("precipitation").alias("p")))
    per_month = monthly.groupBy("station_code", "m").agg(F.avg("t").alias("t"), F.avg("p").alias("p"))
    wide = (per_month.groupBy("station_code").pivot("m", MONTHS)
            .agg(F.first("t").alias("t"), F.first("p").alias("p")))
    overall = per_month.groupBy("station_code").agg(F.avg("t").alias("t_all"), F.avg("p").alias("p_all"))
    prof = wide.join(overall, "station_code")
    cols = [F.coalesce(F.col(f"{m}_t"), F.col("t_all")).alias(f"temp_{m:02d}") for m in MONTHS]
    cols += [F.coalesce(F.col(f"{m}_p"), F.col("p_all"), F.lit(0.0)).alias(f"precip_{m:02d}") for m in MONTHS]
    return prof.select("station_code", *cols)


def cluster_stations(profiles: DataFrame, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """K-means over standardised monthly profiles; adds ``cluster``, null for profiles without temperatures."""
    complete = F.col("temp_01").isNotNull()
    features = [c for c in profiles.columns if c.startswith(("temp_", "precip_"))]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(profiles.where(complete))
    clustered = model.transform(profiles.where(complete)).drop("raw", "features")
    return clustered.unionByName(profiles.where(~complete).withColumn("cluster", F.lit(None).cast("int")))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped into climate clusters by monthly temperature and rain profile."""
    # Scaling and clustering read the profiles many times, so the readings are summed up once.
    profiles = freeze(climate_profiles(station_days(spark, data_dir)), "climate-profiles")
    clustered = cluster_stations(profiles)
    temps = [F.col(f"temp_{m:02d}") for m in MONTHS]
    rain = [F.col(f"precip_{m:02d}") for m in MONTHS]
    registry = tables.stations(spark, data_dir).select("station_code", "state", "latitude", "longitude")
    return clustered.join(registry, "station_code", "left").select(
        "station_code", "state", "latitude", "longitude", F.col("cluster").cast("int").alias("cluster"),
        (sum(temps, F.lit(0.0)) / 12).alias("annual_mean_temp"),
        sum(rain, F.lit(0.0)).alias("annual_precipitation"),
        F.greatest(*temps).alias("warmest_month_temp"), F.least(*temps).alias("coldest_month_temp"))


# ---------------------------------------------------------------------------
# Gap filling


FILLED = ("avg_temp", "max_temp", "min_temp", "wind_speed")


def neighbour_pairs(registry: DataFrame, max_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Both directions of station pairs within ``max_km`` (station, neighbour, km)."""
    pts = registry.select("station_code", "latitude", "longitude")
    pairs = pairs_within(pts, "station_code", "latitude", "longitude", max_km)
    return pairs.select(F.col("left").alias("station_code"), F.col("right").alias("neighbour"), "km").unionByName(
        pairs.select(F.col("right").alias("station_code"), F.col("left").alias("neighbour"), "km"))


def _nearest_reported(value: str) -> dict[str, Column]:
    """The station's nearest readings with this measure before and after each day."""
    day = F.unix_date("date")
    point = F.when(F.col(value).isNotNull(), F.struct(day.alias("d"), F.col(value).alias("v")))
    # Both frames run from the start of their order; one that looks ahead reads the rest of the series for every row.
    past, future = (Window.partitionBy("station_code").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
                    for order in (day, day.desc()))
    return {f"{value}__prev": F.last(point, ignorenulls=True).over(past),
            f"{value}__next": F.last(point, ignorenulls=True).over(future)}


def _time_fill(value: str, max_gap: int) -> Column:
    """Linear interpolation between the nearest reported values within ``max_gap`` days."""
    day, prev, nxt = F.unix_date("date"), F.col(f"{value}__prev"), F.col(f"{value}__next")
    prev_ok = prev.isNotNull() & (day - prev["d"] <= max_gap)
    next_ok = nxt.isNotNull() & (nxt["d"] - day <= max_gap)
    both = prev["v"] + (nxt["v"] - prev["v"]) * (day - prev["d"]) / (nxt["d"] - prev["d"])
    return (F.when(prev_ok & next_ok, both).when(prev_ok, prev["v"]).when(next_ok, nxt["v"]))


def fill_gaps(days: DataFrame, pairs: DataFrame, max_gap: int = GAP_DAYS) -> DataFrame:
    """Each station-day with missing measures filled, and where each value came from.

    Order of preference: the observed value; interpolation between the same
    station's readings at most ``max_gap`` days away; the distance-weighted
    mean of neighbour stations reporting that day.
    """
    base = days.select("station_code", "date", *FILLED)
    nearest = base.withColumns({name: c for m in FILLED for name, c in _nearest_reported(m).items()})
    timed = nearest.select("station_code", "date", *FILLED, *[_time_fill(m, max_gap).alias(f"{m}__time") for m in FILLED])
    # Only station-days with a gap that their own station can't fill look at their neighbours' readings of that day.
    gaps = timed.where(" OR ".join(f"coalesce({m}, {m}__time) IS NULL" for m in FILLED)).select("station_code", "date")
    nb = gaps.join(pairs, "station_code").join(
        base.withColumnRenamed("station_code", "neighbour"), ["neighbour", "date"])
    weight = 1.0 / (F.col("km") + 1.0)
    spatial = nb.groupBy("station_code", "date").agg(*[
        (F.sum(F.col(m) * weight) / F.sum(F.when(F.col(m).isNotNull(), weight))).alias(f"{m}__space")
        for m in FILLED])
    joined = timed.join(spatial, ["station_code", "date"], "left")
    out = [F.col("station_code"), F.col("date")]
    for m in FILLED:
        out.append(F.coalesce(F.col(m), F.col(f"{m}__time"), F.col(f"{m}__space")).alias(m))
        out.append(F.when(F.col(m).isNotNull(), "observed").when(F.col(f"{m}__time").isNotNull(), "time")
                   .when(F.col(f"{m}__space").isNotNull(), "space").alias(f"{m}_source"))
    return joined.select(*out)


def impute_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with temperature and wind gaps filled from time and space neighbours."""
    pairs = neighbour_pairs(tables.stations(spark, data_dir))
    # Gap filling reads the days three times: for their own series, for what is left open, and as neighbours.
    days = freeze(station_days(spark, data_dir).select("station_code", "date", *FILLED), "station-days")
    return fill_gaps(days, pairs)


# ---------------------------------------------------------------------------
# Anomaly scores


def _spread(readings: DataFrame, keys: dict[str, Column], measures: Sequence[str]) -> DataFrame:
    """Per group, ``n``, ``mean`` and ``var`` of every measure as one struct named after it."""
    return readings.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(*[
        F.struct(F.count(m).alias("n"), F.avg(m).alias("mean"), F.var_pop(m).alias("var")).alias(f"{m}_{'_'.join(keys)}")
        for m in measures])


def score_readings(readings: DataFrame, suspect_score: float = SUSPECT_SCORE,
                   measures: Sequence[str] = MEASURES) -> DataFrame:
    """Every reading with z-scores of its measures against its station and its province.

    ``z_station`` compares with all readings of the station in that calendar
    month, ``z_region`` with the other readings of the province on that day
    (at least ``NEIGHBOURS_TO_COMPARE``). Their spread is combined with that of
    the province's other days in the same calendar month, and Student's t turned
    into the z-score of equal probability, so that scores from few readings mean
    the same as those from many. Both are the largest over the measures, and null where
    nothing can be compared: no measure, no station or province, or a station
    that always reports the same value. ``score`` is the larger of the two (0
    if both are null). A reading is suspect when its score exceeds
    ``suspect_score`` or its minimum is above its maximum.
    """
    month = F.month("date")
    by_station = _spread(readings.where("station_code IS NOT NULL"), {"station_code": F.col("station_code"), "month": month}, measures)
    by_region = _spread(readings.where("state IS NOT NULL"), {"state": F.col("state"), "date": F.col("date")}, measures)
    # Squared deviations from each day's mean, added up over the province's days of a calendar month.
    days = Window.partitionBy("state", month)
    by_region = by_region.withColumns({f"{m}_usual": F.struct(
        F.sum(F.col(f"{m}_state_date")["n"] * F.col(f"{m}_state_date")["var"]).over(days).alias("squares"),
        F.sum(F.greatest(F.col(f"{m}_state_date")["n"] - 1, F.lit(0))).over(days).alias("free")) for m in measures})

    def z_station(m: str) -> Column:
        group = F.col(f"{m}_station_code_month")
        return F.abs(F.try_divide(F.col(m) - group["mean"], F.sqrt(group["var"])))

    def z_region(m: str) -> Column:
        # Mean and squares of the others follow from those of all and the reading itself.
        group, others = F.col(f"{m}_state_date"), F.col(f"{m}_state_date")["n"] - 1
        away = F.col(m) - group["mean"]
        gap = away * group["n"] / others
        squares, usual = group["var"] * group["n"] - away * gap, F.col(f"{m}_usual")
        spread = F.try_divide(usual["squares"] - away * gap, usual["free"] - 1)
        free = others - 1 + USUAL_SPREAD_WEIGHT
        var = F.greatest((squares + USUAL_SPREAD_WEIGHT * spread) / free, F.lit(1.0))
        t_squared = gap * gap / (var * (1 + F.try_divide(F.lit(1.0), others)))
        z = F.sqrt(free * F.log1p(t_squared / free)) * (8 * free + 1) / (8 * free + 3)
        return F.when(others >= NEIGHBOURS_TO_COMPARE, z)

    # The score against the station is taken before the second join, which then moves one number instead of all the figures.
    within = (readings.withColumn("month", month).join(by_station, ["station_code", "month"], "left")
              .select(*readings.columns, F.array_max(F.array(*map(z_station, measures))).alias("z_station")))
    scored = within.join(by_region, ["state", "date"], "left").select(
        *readings.columns, "z_station", F.array_max(F.array(*map(z_region, measures))).alias("z_region"))
    score = F.coalesce(F.greatest("z_station", "z_region"), F.lit(0.0))
    suspect = (score > suspect_score) | F.coalesce(F.col("min_temp") > F.col("max_temp"), F.lit(False))
    return scored.withColumn("score", score).withColumn("suspect", suspect)


def anomalous_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered observation scored for how unusual it is, with suspect readings flagged.

    A missing province is taken from the station registry.
    """
    registry = tables.stations(spark, data_dir).groupBy("station_code").agg(F.min("state").alias("registry_state"))
    readings = (clean_rows(spark, data_dir).join(registry, "station_code", "left")
                .withColumn("state", F.coalesce("state", "registry_state")))
    # Scoring reads them three times: per station, per province and one by one.
    return score_readings(freeze(readings.select("source_file", "line_no", "station_code", "state", "date", *MEASURES), "readings"))


# ---------------------------------------------------------------------------
# Next-day forecast


FORECAST_FEATURES = ("avg_temp", "mean_3d", "mean_7d", "region_mean", "season_sin", "season_cos")


def forecast_features(days: DataFrame) -> DataFrame:
    """Per station-day: recent history, the province's same-day mean and the season.

    ``target`` is the station's avg_temp on the next calendar day (null when
    that day was not reported).
    """
    day = F.unix_date("date")
    w = Window.partitionBy("station_code").orderBy(day)

    def recent(n: int) -> Column:
        return F.avg("avg_temp").over(w.rangeBetween(-(n - 1), 0))

    doy = F.dayofyear("date") * (2 * 3.141592653589793 / 365.25)
    nxt = F.lead(F.struct(day.alias("d"), F.col("avg_temp").alias("v"))).over(w)
    feats = days.where(F.col("avg_temp").isNotNull()).select(
        "station_code", "state", "date", "avg_temp",
        recent(3).alias("mean_3d"), recent(7).alias("mean_7d"),
        F.avg("avg_temp").over(Window.partitionBy("state", "date")).alias("region_mean"),
        F.sin(doy).alias("season_sin"), F.cos(doy).alias("season_cos"),
        F.when(nxt["d"] == day + 1, nxt["v"]).alias("target"))
    return feats.withColumn("region_mean", F.coalesce("region_mean", "avg_temp"))


def fit_forecaster(train: DataFrame):
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="target", predictionCol="prediction",
                           regParam=0.01)
    return Pipeline(stages=[assembler, reg]).fit(train.where(F.col("target").isNotNull()))


def next_day_forecast(days: DataFrame) -> DataFrame:
    """Fit on all history, then predict the day after each station's last report."""
    feats = forecast_features(days)
    model = fit_forecaster(feats)
    last = F.max_by(F.struct(*[F.col(c) for c in ("date", *FORECAST_FEATURES)]), F.col("date"))
    latest = feats.groupBy("station_code").agg(last.alias("l")).select(
        "station_code", *[F.col(f"l.{c}").alias(c) for c in ("date", *FORECAST_FEATURES)])
    pred = model.transform(latest)
    return pred.select("station_code", F.date_add("date", 1).alias("forecast_date"),
                       F.col("avg_temp").alias("last_avg_temp"),
                       F.col("prediction").alias("predicted_avg_temp"))


def next_day_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's predicted avg_temp for the day after its last report."""
    days = station_days(spark, data_dir)
    registry = tables.stations(spark, data_dir).select("station_code", F.col("state").alias("reg_state"))
    days = days.join(registry, "station_code", "left").select(
        "station_code", F.coalesce("state", "reg_state").alias("state"), "date", "avg_temp")
    # Fitting and predicting each read the days, so the delivered lines are brought together once.
    return next_day_forecast(freeze(days.where("avg_temp IS NOT NULL"), "station-days"))
