"""Quality gates: counts, the empty-input guard and the foreign-key gate."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyInputError(RuntimeError):
    """A validated load found no records after cleaning."""


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows (duplicates counted every time)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def orphan_counts(fact: DataFrame, keys: Sequence[str] = ("location_id", "date_id"),
                  names: Sequence[str] | None = None) -> DataFrame:
    """One row: how many fact rows have each key null (a row may count for several keys).

    All counts come from a single aggregate, so the fact is scanned once.
    """
    names = names or [f"null_{k}s" for k in keys]
    return fact.agg(*[F.count_if(F.col(k).isNull()).alias(n) for k, n in zip(keys, names)])


def guard_empty(df: DataFrame, on_empty: str = "raise", what: str = "records") -> bool:
    """True when the frame has rows. With none: raise (``on_empty='raise'``) or return False."""
    if not df.isEmpty():
        return True
    if on_empty == "raise":
        raise EmptyInputError(f"no {what} to load")
    return False


# A sink replaces one warehouse table in full: ``sink(df, table_name)``.
Sink = Callable[[DataFrame, str], None]


@dataclass
class GateReport:
    status: str
    fact_rows: int
    orphan_locations: int
    orphan_dates: int
    skipped_objects: int = 0

    def as_row(self) -> tuple:
        return (self.status, self.fact_rows, self.orphan_locations, self.orphan_dates)


GATE_SCHEMA = "status string, fact_rows bigint, orphan_locations bigint, orphan_dates bigint"


def publish_or_quarantine(dim_date: DataFrame, dim_location: DataFrame, fact: DataFrame,
                          sink: Sink, quarantine_table: str = "fact_weather_temp") -> GateReport:
    """Gate a built star on null foreign keys, then publish it or quarantine the fact.

    No orphans: overwrite dim_date, dim_location and fact_weather, in that
    order. Any orphan: overwrite only the quarantine table with every fact
    row; the live tables (and any older quarantine) stay as they were. The
    star must be computed before this call (keys frozen), so all three
    tables are final before the first write.
    """
    counts = fact.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("location_id").isNull()).alias("loc"),
                      F.count_if(F.col("date_id").isNull()).alias("dt")).first()
    if counts.loc or counts.dt:
        sink(fact, quarantine_table)
        return GateReport("quarantined", counts.n, counts.loc, counts.dt)
    sink(dim_date, "dim_date")
    sink(dim_location, "dim_location")
    sink(fact, "fact_weather")
    return GateReport("published", counts.n, counts.loc, counts.dt)
