"""The folder of test data and DuckDB views over its tables."""

import os

import duckdb

TABLES = ("weather_rows", "csv_deliveries", "lake_objects", "stations", "provinces", "clean_lake_objects")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
