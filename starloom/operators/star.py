"""Star schema: date and location dimensions and the weather fact.

Dimensions are distinct natural keys plus a surrogate key and attributes.
The fact swaps natural keys for surrogate keys and keeps every observation,
duplicates included. Lookups are left joins that broadcast the dimension
after checking its row count (dimensions are bounded by calendar days and
stations, and their keys are frozen before the lookup, so the count is
cheap); beyond the limit the join is shuffled, with adaptive execution
splitting skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_parts, weekday_name
from starloom.operators.clean import add_attributes
from starloom.operators.joins import broadcast_if_small
from starloom.operators.keys import dense_index, unique_key
from starloom.schemas import (
    DIM_CITY_COLUMNS, DIM_STATION_COLUMNS, MEASURES, REFRESH_GEOGRAPHY,
    STATION_KEY, VALIDATED_COUNTRY)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column; null counts as a value."""
    return df.select(col).distinct()


def distinct_tuples(df: DataFrame, cols: Sequence[str] = STATION_KEY) -> DataFrame:
    """Distinct tuples; nulls compare equal."""
    return df.select(*cols).distinct()


def _add_key(df: DataFrame, order: Sequence[str], name: str, keys: str) -> DataFrame:
    if keys == "dense":
        return dense_index(df, order, name)
    if keys == "unique":
        return unique_key(df, name)
    raise ValueError(f"keys must be 'dense' or 'unique', not {keys!r}")


def build_dim_date(obs: DataFrame, keys: str = "dense") -> DataFrame:
    """One row per observed date (no gap filling), keyed and with calendar parts."""
    dim = _add_key(distinct_values(obs, "date"), ["date"], "date_id", keys)
    year, month, day = calendar_parts(F.col("date"))
    return dim.select("date", "date_id", year.alias("year"), month.alias("month"),
                      day.alias("day"), weekday_name(F.col("date")).alias("weekday"))


def sort_dimension(dim: DataFrame, cols: Sequence[str] = ("date",)) -> DataFrame:
    """Ascending order (nulls first) before writing."""
    return dim.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def build_dim_station(obs: DataFrame, country: str = VALIDATED_COUNTRY,
                      keys: str = "dense") -> DataFrame:
    """One row per station tuple, keyed by city, state, code, location; state as region."""
    dim = _add_key(distinct_tuples(obs, STATION_KEY), STATION_KEY, "location_id", keys)
    dim = add_attributes(dim, country=F.lit(country), region=F.col("state"))
    return dim.select(*DIM_STATION_COLUMNS)


def build_dim_city(obs: DataFrame, country: str = REFRESH_GEOGRAPHY["country"],
                   region: str = REFRESH_GEOGRAPHY["region"], keys: str = "unique") -> DataFrame:
    """One row per distinct city (null included) with constant geography."""
    dim = _add_key(distinct_values(obs, "city"), ["city"], "location_id", keys)
    return add_attributes(dim, country=F.lit(country), region=F.lit(region)).select(*DIM_CITY_COLUMNS)


def _station_match(obs: DataFrame, dim: DataFrame, on: Sequence[str] | None) -> Column:
    if on is not None:
        if not on:
            raise ValueError("on must name at least one column")
        return _all(obs[c] == dim[c] for c in on)
    conds = [obs["city"] == dim["city"]]
    if "region" in dim.columns:
        conds.append(obs["state"].eqNullSafe(dim["region"]))
    for c in ("station_code", "station_location"):
        if c in dim.columns:
            conds.append(obs[c].eqNullSafe(dim[c]))
    return _all(conds)


def _all(conds) -> Column:
    conds = list(conds)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def lookup_location(obs: DataFrame, dim: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Left join that adds ``location_id``.

    By default the whole station key matches: city equal, and state (the
    dimension's region), code and location equal or both null. ``on`` names
    plain equality columns instead; ``on=["city"]`` matches every station of
    the city, so an observation appears once per station there.
    """
    keys = dim.select(*[c for c in dim.columns if c in (*STATION_KEY, "region", "location_id")])
    joined = obs.join(broadcast_if_small(keys), _station_match(obs, keys, on), "left")
    return joined.select(*[obs[c] for c in obs.columns], keys["location_id"])


def lookup_date(obs: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join on equal date that adds ``date_id``; a null date gets a null key."""
    keys = dim.select("date", "date_id")
    joined = obs.join(broadcast_if_small(keys), obs["date"] == keys["date"], "left")
    return joined.select(*[obs[c] for c in obs.columns], keys["date_id"])


def build_fact(obs: DataFrame, dim_location: DataFrame, dim_date: DataFrame,
               on: Sequence[str] | None = None, keys: str = "dense",
               tiebreak: Sequence[str] = ()) -> DataFrame:
    """Observations with surrogate keys in place of natural keys, every duplicate kept.

    ``weather_id`` is dense from 0 ordered by location_id, date_id and the
    measures (ascending, nulls first) when ``keys`` is 'dense', or unique and
    unordered when 'unique'. ``tiebreak`` names observation columns (such as
    the line's file and number) that make the order total and reproducible.
    """
    fact = lookup_date(lookup_location(obs, dim_location, on), dim_date)
    fact = fact.select("location_id", "date_id", *MEASURES, *tiebreak)
    if keys == "dense":
        return dense_index(fact, ["location_id", "date_id", *MEASURES], "weather_id", tiebreak=tiebreak)
    return unique_key(fact.drop(*tiebreak), "weather_id")


def star_from_observations(obs: DataFrame, country: str = VALIDATED_COUNTRY,
                           on: Sequence[str] | None = None,
                           tiebreak: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dim_date, dim_location, fact) of the validated load, all with dense keys.

    The observations are cached while the three are built (each reads them)
    and released afterwards: the results read their frozen key tables, not
    the observations.
    """
    obs = obs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dim_date = build_dim_date(obs)
        dim_location = build_dim_station(obs, country)
        fact = build_fact(obs, dim_location, dim_date, on=on, tiebreak=tiebreak)
        return dim_date, dim_location, fact
    finally:
        obs.unpersist()
