"""The lake as real objects: write with the object writer, list and read with binaryFile."""

import datetime as dt

from starloom.functions.lake_keys import format_lake_key
from starloom.sources import lake

VALID = b'{"avg_temp": 48, "max_temp": 57, "min_temp": 39, "wind_speed": 4.5, "precipitation": 0.0}'


def test_command_line_ingests_objects_then_loads_them(spark, tmp_path):
    import os

    from landed_tables import data_root
    from starloom.cli import main
    data_dir = os.path.join(data_root(), "sf0.001")
    bucket = str(tmp_path / "bucket")
    assert main(["ingest", "--rows", os.path.join(data_dir, "weather_rows.parquet"), "--rows-format",
                 "parquet", "--lake", bucket, "--lake-format", "objects"]) == 0
    # Every CSV key is a full key with an ISO date and a city, so the lake load publishes.
    assert main(["load-lake", "--lake", bucket, "--lake-format", "objects",
                 "--warehouse", str(tmp_path / "wh")]) == 0
    assert sorted(os.listdir(tmp_path / "wh")) == ["dim_date", "dim_location", "fact_weather"]


def test_no_object_name_is_skipped(spark, tmp_path):
    # Names made up for the test that file readers often take for hidden or temporary files.
    names = ["_SUCCESS", ".hidden.json", "raw-weather/_city/2016-01-03.json", "raw-weather/.city/2016-01-03.json",
             "raw-weather/x/_2016-01-03.json", "raw-weather/x/1/3/.2016.json", "raw-weather/x/a b+c%20.gz"]
    for name in names:
        path = tmp_path / "bucket" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(name.encode())
    found = lake.read_object_store(spark, str(tmp_path / "bucket")).collect()
    assert {r.object_key: bytes(r.body).decode() for r in found} == {n: n for n in names}
    assert all(r.modified_at is not None for r in found)


def test_command_line_refresh_from_an_ingested_object_store(spark, tmp_path):
    import os

    from landed_tables import data_root
    from starloom.cli import main
    data_dir = os.path.join(data_root(), "sf0.001")
    bucket, wh = str(tmp_path / "bucket"), str(tmp_path / "wh")
    assert main(["ingest", "--rows", os.path.join(data_dir, "weather_rows.parquet"), "--rows-format",
                 "parquet", "--lake", bucket, "--lake-format", "objects"]) == 0
    assert main(["refresh", "--lake", bucket, "--lake-format", "objects", "--warehouse", wh]) == 0
    fact = spark.read.parquet(os.path.join(wh, "fact_weather"))
    dims = spark.read.parquet(os.path.join(wh, "dim_location"))
    objects = lake.read_object_store(spark, bucket).count()
    assert fact.count() == objects
    assert fact.join(dims, "location_id", "left_anti").count() == 0
