"""Command-line entry for ``spark-submit``: the ingest and the three loads.

    spark-submit --py-files starloom.zip starloom/cli.py load-csv --rows s3a://landing/weather \\
        --warehouse jdbc:postgresql://db/dw --jdbc user=etl --jdbc password=...

Exit status: 0 when published (or nothing to do), 2 when the foreign-key
gate quarantined the fact, 1 on any error (nothing is written after an error
raised before the first table write).

``--retries N`` reruns a failed command up to N more times, ``--retry-wait``
seconds apart. Every command is safe to rerun: keys are reproducible, tables
are overwritten in full and lake writes replace their own batch. Errors in
the data itself (no records, a malformed object in a strict read) are not
retried.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.pipelines import (
    choose_source, ingest_rows, lake_objects_from_rows, load_csv_rows, load_lake_versions,
    refresh_lake_versions)
from starloom.operators.quality import EmptyInputError
from starloom.session import build_session
from starloom.sinks.lake_table import LakeTable
from starloom.sinks.object_store import write_objects
from starloom.sinks.warehouse import JdbcWarehouse, ParquetWarehouse
from starloom.sources.csv import number_lines, scan_csv_files
from starloom.sources.lake import MalformedLakeError, read_object_store


def _rows(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.parquet(path) if fmt == "parquet" else number_lines(scan_csv_files(spark, path))


def _versions(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return read_object_store(spark, path) if fmt == "objects" else spark.read.parquet(path)


def _warehouse(target: str, props: list[str], partitions: int | None, batch: int):
    if target.startswith("jdbc:"):
        options = dict(p.split("=", 1) for p in props)
        return JdbcWarehouse(target, options, num_partitions=partitions, batch_size=batch)
    return ParquetWarehouse(target)


DATA_ERRORS = (EmptyInputError, MalformedLakeError)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom")
    parser.add_argument("--retries", type=int, default=0, help="reruns after a failure")
    parser.add_argument("--retry-wait", type=float, default=300.0, help="seconds between attempts")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="delivered CSV lines -> lake objects (upsert)")
    ing.add_argument("--rows", required=True)
    ing.add_argument("--rows-format", choices=["csv", "parquet"], default="csv")
    ing.add_argument("--lake", required=True, help="lake root: a version table or an object store")
    ing.add_argument("--lake-format", choices=["table", "objects"], default="table")
    ing.add_argument("--batch", default="ingest", help="label of this write (rerun = same label)")
    for name, helptext in (("refresh", "daily full refresh from the lake (unique keys, strict)"),
                           ("load-csv", "validated load from CSV lines"),
                           ("load-lake", "validated load from the lake"),
                           ("load", "validated load: the CSV if it exists, else the lake")):
        p = sub.add_parser(name, help=helptext)
        if name in ("load-csv", "load"):
            p.add_argument("--rows", required=True)
            p.add_argument("--rows-format", choices=["csv", "parquet"], default="csv")
        if name in ("refresh", "load-lake", "load"):
            p.add_argument("--lake", required=True, help="lake root: a version table or an object store")
            p.add_argument("--lake-format", choices=["table", "objects"], default="table")
        p.add_argument("--warehouse", required=True, help="jdbc:... URL or a Parquet folder")
        p.add_argument("--jdbc", action="append", default=[], help="JDBC option key=value")
        p.add_argument("--jdbc-partitions", type=int, default=None)
        p.add_argument("--jdbc-batch", type=int, default=10_000)
    args = parser.parse_args(argv)
    spark = build_session(f"starloom-{args.command}")
    for attempt in range(args.retries + 1):
        try:
            return run(spark, args)
        except DATA_ERRORS:
            raise
        except Exception as err:
            if attempt == args.retries:
                raise
            print(f"attempt {attempt + 1} failed ({err}); retrying in {args.retry_wait:g} s")
            time.sleep(args.retry_wait)
    return 1


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one command once; returns the exit status."""
    if args.command == "ingest":
        rows = _rows(spark, args.rows, args.rows_format)
        if args.lake_format == "objects":
            write_objects(lake_objects_from_rows(rows), args.lake)
        else:
            print(ingest_rows(rows, LakeTable(args.lake), args.batch).as_dict())
        return 0
    sink = _warehouse(args.warehouse, args.jdbc, args.jdbc_partitions, args.jdbc_batch)
    if args.command == "refresh":
        print(refresh_lake_versions(_versions(spark, args.lake, args.lake_format), sink))
        return 0
    if args.command == "load-csv":
        report = load_csv_rows(_rows(spark, args.rows, args.rows_format), sink)
    elif args.command == "load-lake":
        report = load_lake_versions(_versions(spark, args.lake, args.lake_format), sink)
    else:
        source, _ = choose_source(spark, args.rows, args.lake,
                                  read_csv=lambda p: _rows(spark, p, args.rows_format),
                                  read_lake=lambda p: _versions(spark, p, args.lake_format))
        if source == "csv":
            report = load_csv_rows(_rows(spark, args.rows, args.rows_format), sink)
        else:
            report = load_lake_versions(_versions(spark, args.lake, args.lake_format), sink)
    print(report)
    return 2 if report.status == "quarantined" else 0


if __name__ == "__main__":
    sys.exit(main())
