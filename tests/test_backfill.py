"""Filling gaps of the star from archived files."""

from starloom.plans import archive, backfill
from starloom.plans.incremental import VersionedTable
from starloom.plans.inputs import station_days
from starloom.plans.pipelines import load_csv_rows
from starloom.schemas import MEASURES
from starloom.session import scratch_path
from starloom.sources import tables

TABLES = {"dim_date": "date_id", "dim_location": "location_id", "fact_weather": "weather_id"}


def test_only_missing_days_are_added_and_only_once(spark, sf001):
    root = scratch_path(spark, "backfill-test")
    load_csv_rows(tables.weather_rows(spark, sf001), lambda df, table: VersionedTable(f"{root}/{table}").write(df, 1))
    state = lambda: {t: {r[key]: r for r in VersionedTable(f"{root}/{t}").before(spark, 9).collect()} for t, key in TABLES.items()}
    old, delivered = state(), station_days(spark, sf001).cache()
    files = tables.csv_files(spark, sf001)
    got = {(r.station_code, r.date): r for r in backfill.backfill(files, delivered, root).collect()}

    latest = {}
    for r in sorted(archive.import_csv_files(spark, sf001).collect(), key=lambda r: (r.file_path, r.record_no)):
        if r.station_code is not None:
            latest[r.station_code, r.date] = r
    known = {(r.station_code, r.date): r for r in delivered.collect()}
    measures = lambda r: tuple(r[m] for m in MEASURES)
    want = {k: (measures(r), "added" if k not in known else "same" if measures(known[k]) == measures(r) else "differs")
            for k, r in latest.items()}
    assert {k: (measures(r), r.outcome) for k, r in got.items()} == want

    new = state()
    assert all(new[t][i] == row for t in TABLES for i, row in old[t].items())
    added = [new["fact_weather"][i] for i in new["fact_weather"].keys() - old["fact_weather"].keys()]
    places, days = new["dim_location"], new["dim_date"]
    assert sorted((places[f.location_id].station_code, days[f.date_id].date) for f in added) == sorted(
        k for k, (_, outcome) in want.items() if outcome == "added")
    assert len({p[1:] for p in (tuple(r[c] for c in ("location_id", "city", "region", "station_code", "station_location"))
                                for r in places.values())}) == len(places)
    backfill.backfill(files, delivered, root)
    assert state() == new


def test_delivered_lines_are_parsed_once(spark, sf001, monkeypatch):
    reads = []
    read = tables.weather_rows
    monkeypatch.setattr(tables, "weather_rows", lambda *args: reads.append(args) or read(*args))
    assert not backfill.backfill_from_archive(spark, sf001).isEmpty()
    assert len(reads) == 1
