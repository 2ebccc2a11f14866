"""Jobs over the JSON object lake (``lake_objects``; strict reads take ``clean_lake_objects``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates as fdates
from starloom.functions.lake_keys import parse_lake_key as split_key
from starloom.operators import clean
from starloom.plans.inputs import current_lake, tolerant_lake
from starloom.schemas import BODY_MEASURES
from starloom.sources import lake, tables

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

CURRENT_LAKE_OBJECTS_SQL = """SELECT object_key, version_id, modified_at, body
FROM (SELECT *, row_number() OVER (PARTITION BY object_key
                                   ORDER BY modified_at DESC, version_id DESC) AS rn
      FROM lake_objects)
WHERE rn = 1"""

LIST_LAKE_SQL = """SELECT DISTINCT object_key AS key FROM lake_objects"""

PARSE_LAKE_KEY_SQL = """WITH k AS (SELECT DISTINCT object_key, string_split(object_key, '/') AS p FROM lake_objects)
SELECT object_key,
       CASE WHEN len(p) >= 3 THEN replace(replace(replace(replace(replace(p[2],
            '%2F', '/'), '%3A', ':'), '%5F', '_'), '%2E', '.'), '%25', '%') END AS city,
       CASE WHEN len(p) >= 3 THEN replace(p[3], '.json', '') END AS date_text
FROM k"""


# ---------------------------------------------------------------------------
# Jobs


def list_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object key in the lake, listed once, whatever its shape."""
    return lake.list_keys(tables.lake_objects(spark, data_dir))


def current_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each key (latest modified_at, then larger version_id)."""
    return current_lake(spark, data_dir)


def parse_lake_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and date text of every distinct key."""
    keys = tables.lake_objects(spark, data_dir).select("object_key").distinct()
    city, date_text = split_key(F.col("object_key"))
    return keys.select("object_key", city.alias("city"), date_text.alias("date_text"))


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version's body decoded, with a well-formed flag."""
    from starloom.functions.payload import decode_payload as decode
    versions = tables.lake_objects(spark, data_dir)
    d = decode(F.col("body"))
    return versions.select("version_id", d["well_formed"].alias("well_formed"),
                           *[d[m].alias(m) for m in BODY_MEASURES])


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient date of every distinct key's date text, as the daily refresh reads it."""
    keys = tables.lake_objects(spark, data_dir).select("object_key").distinct()
    _, date_text = split_key(F.col("object_key"))
    return keys.select("object_key", fdates.cast_date(date_text).alias("date"))


def scan_lake_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current object of the clean lake as a record; the read fails on any malformed body or short key."""
    return lake.scan_strict(lake.current_objects(tables.clean_lake_objects(spark, data_dir)))


def scan_lake_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current objects with well-formed bodies; malformed ones skipped."""
    return tolerant_lake(spark, data_dir)


def scan_lake_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current single-object bodies under the union of their fields."""
    return lake.scan_inferred(current_lake(spark, data_dir))


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """avg_temp after adopting the alternative field name only if avg_temp is absent everywhere."""
    inferred = clean.resolve_aliases(lake.scan_inferred(current_lake(spark, data_dir)))
    return clean.cast_measures(inferred, ["avg_temp"]).select("object_key", "avg_temp")


def lake_observations(records: DataFrame, keep=()) -> DataFrame:
    """Tolerant lake records as observations: ISO date from the key, station fields null."""
    with_date = records.withColumn("date", fdates.parse_iso_date(F.col("date_text")))
    return clean.conform_observations(clean.cast_measures(with_date), keep=keep)


def conform_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tolerant lake scan projected onto the observation schema."""
    return lake_observations(tolerant_lake(spark, data_dir))


def lake_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions, keys, multi-version keys, and malformed / short-key / bad-date current objects.

    One grouping by key yields both the version count and the current body,
    so the lake is shuffled once.
    """
    versions = tables.lake_objects(spark, data_dir)
    newest = F.max_by(F.struct("version_id", "modified_at", "body"),
                      F.struct("modified_at", "version_id"))
    per_key = versions.groupBy("object_key").agg(F.count(F.lit(1)).alias("n"), newest.alias("v"))
    decoded = lake.decode_objects(per_key.select("object_key", "n", "v.body"), keep=["n"])
    ok = F.col("d.well_formed")
    full = F.col("full_key")
    return decoded.agg(
        F.sum("n").cast("long").alias("versions"), F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("n") > 1).alias("multi_version_keys"),
        F.count_if(~ok).alias("malformed"),
        F.count_if(~full).alias("short_keys"),
        F.count_if(ok & full & fdates.parse_iso_date(F.col("date_text")).isNull()).alias("bad_dates"))
