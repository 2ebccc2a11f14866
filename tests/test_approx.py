"""Approximate queries stay within their stated error of the exact answers."""

import os

import pytest

from landed_tables import data_root, duck
from starloom.plans import analytics
from starloom.plans.cleaning import CLEAN_ROWS_CTE


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stations_per_day(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    exact = dict(duck(data_dir).execute(
        f"WITH {CLEAN_ROWS_CTE} SELECT date, count(DISTINCT station_code) FROM clean_rows "
        "WHERE station_code IS NOT NULL GROUP BY date").fetchall())
    got = {r.date: r.stations for r in analytics.approx_stations_per_day(spark, data_dir).collect()}
    assert set(got) == set(exact)
    errors = sorted(abs(got[d] - exact[d]) / exact[d] for d in exact)
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05 and errors[-1] <= 0.10


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_temperature_quantiles(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    values = {}
    for city, t in duck(data_dir).execute(
            f"WITH {CLEAN_ROWS_CTE} SELECT city, avg_temp FROM clean_rows WHERE avg_temp IS NOT NULL").fetchall():
        values.setdefault(city, []).append(t)
    got = {r.city: r for r in analytics.approx_temperature_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in ((0.5, got[city].p50), (0.95, got[city].p95)):
            assert v in vs
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            # Some rank held by the value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_city_dates(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    exact = duck(data_dir).execute(
        f"WITH {CLEAN_ROWS_CTE} SELECT count(*) FROM (SELECT DISTINCT city, date FROM clean_rows)").fetchall()[0][0]
    got = analytics.approx_distinct_city_dates(spark, data_dir).first().keys
    assert abs(got - exact) / exact <= 0.02
