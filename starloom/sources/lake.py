"""The JSON object lake.

The lake is a versioned object store: one row per stored object version with
``object_key``, ``version_id``, ``modified_at`` and the binary ``body``. The
current object of a key is its newest version. City and date live only in
the key (see ``starloom.functions.lake_keys``).

All readers run as Spark jobs over the listing: bodies are decoded with
JVM-side JSON functions, never fetched or parsed on the driver.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.lake_keys import key_segments, parse_lake_key
from starloom.functions.payload import decode_payload, is_single_json_object
from starloom.operators.keys import freeze
from starloom.schemas import BODY_MEASURES
from starloom.session import shuffle_partitions


class MalformedLakeError(RuntimeError):
    """A strict lake read met a malformed body or a key of fewer than three segments."""


def store_uri(root: str) -> str:
    """``root`` as pyarrow's filesystems name it: a URI, or an absolute local path.

    Spark also writes local paths as ``file:/folder``.
    """
    scheme, sep, rest = root.partition(":/")
    if not sep:
        return os.path.abspath(root)
    if scheme == "file":
        return "/" + unquote(rest).lstrip("/")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:/{rest}"


_ENTRY = "path string, folder boolean, modified bigint"
_CHUNK = 512  # objects read or handed on at a time


def _list_folders(uri: str, recursive: bool):
    # Self-contained, like the reader below, so that executors need only pyarrow, not this package.
    def entries(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        fs, _ = pafs.FileSystem.from_uri(uri)
        schema = pa.schema([("path", pa.string()), ("folder", pa.bool_()), ("modified", pa.int64())])
        for batch in batches:
            for row in batch.to_pylist():
                found = [row]
                if row["folder"]:
                    found = [{"path": i.path, "folder": i.type == pafs.FileType.Directory, "modified": (i.mtime_ns or 0) // 1000}
                             for i in fs.get_file_info(pafs.FileSelector(row["path"], recursive=recursive))]
                for at in range(0, len(found), _CHUNK):
                    yield pa.RecordBatch.from_pylist(found[at:at + _CHUNK], schema)
    return entries


def _read_bodies(uri: str, threads: int = 16):
    def read(batches):
        from concurrent.futures import ThreadPoolExecutor

        import pyarrow as pa
        import pyarrow.fs as pafs

        fs, _ = pafs.FileSystem.from_uri(uri)

        def body(path: str) -> bytes:
            with fs.open_input_stream(path, compression=None) as stream:
                return stream.read()

        with ThreadPoolExecutor(threads) as pool:
            # Threads hide the delay of a remote store; local files are read several times faster without them.
            each = map if fs.type_name == "local" else pool.map
            for batch in batches:
                for at in range(0, len(batch), _CHUNK):
                    part = batch.slice(at, _CHUNK)
                    bodies = pa.array(each(body, part.column("path").to_pylist()), pa.binary())
                    yield pa.RecordBatch.from_arrays([*part.columns, bodies], [*part.schema.names, "body"])
    return read


def list_objects(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """(path and write time of every object under ``root``, the path that ``root`` has there).

    Tasks list the store: its first two levels folder by folder, and all that
    lies below each of the folders found. No name is skipped.
    """
    uri = store_uri(root)
    fs, base = pafs.FileSystem.from_uri(uri)
    found = fs.get_file_info(base).type
    if found == pafs.FileType.NotFound:
        raise FileNotFoundError(f"nothing is stored at {root}")
    entries = spark.range(1).select(F.lit(base).alias("path"), F.lit(found == pafs.FileType.Directory).alias("folder"), F.lit(0).cast("long").alias("modified"))
    for recursive in (False, False, True):
        # A given number of partitions, as Spark would merge such short rows into one task.
        entries = entries.repartition(shuffle_partitions(spark), "path").mapInArrow(_list_folders(uri, recursive), _ENTRY)
    return entries.where("NOT folder"), base.rstrip("/") + "/"


def read_object_store(spark: SparkSession, root: str) -> DataFrame:
    """List and read every object under ``root`` as lake versions, all pages, no filter.

    The key is the object's path relative to ``root``. A plain store keeps one
    version per key, identified by a hash of its path and write time.
    """
    objects, base = list_objects(spark, root)
    read = objects.repartition(shuffle_partitions(spark), "path").mapInArrow(
        _read_bodies(store_uri(root)), f"{_ENTRY}, body binary")
    return read.select(F.substr("path", F.lit(len(base) + 1)).alias("object_key"),
                       F.xxhash64("path", "modified").alias("version_id"),
                       F.timestamp_micros("modified").alias("modified_at"), "body")


def list_object_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every object key under ``root``; only paths are read, never bodies."""
    objects, base = list_objects(spark, root)
    return objects.select(F.substr("path", F.lit(len(base) + 1)).alias("key"))


def current_objects(versions: DataFrame) -> DataFrame:
    """Newest version per key: latest ``modified_at``, ties to the larger ``version_id``.

    ``max_by`` aggregates partially on the map side, so a key with many
    versions never gathers them in one place, and only the winning body is
    shuffled.
    """
    newest = F.max_by(F.struct("version_id", "modified_at", "body"),
                      F.struct("modified_at", "version_id"))
    return (versions.groupBy("object_key").agg(newest.alias("v"))
            .select("object_key", "v.version_id", "v.modified_at", "v.body"))


def list_keys(objects: DataFrame) -> DataFrame:
    """Every distinct object key, whatever its shape."""
    return objects.select(F.col("object_key").alias("key")).distinct()


def decode_objects(objects: DataFrame, keep=()) -> DataFrame:
    """Key parts plus the decoded body (``well_formed`` and the five measures).

    The body comes out of a generator, so that filters and projections on its
    fields use the decoded value instead of decoding it again.
    """
    city, date_text = parse_lake_key(F.col("object_key"))
    decoded = decode_payload(F.col("body"))
    return objects.select(
        "object_key", *keep, city.alias("city"), date_text.alias("date_text"),
        (key_segments(F.col("object_key")) >= 3).alias("full_key"),
        F.explode(F.array(decoded)).alias("d"))


def _records(decoded: DataFrame) -> DataFrame:
    return decoded.select("object_key", "city", "date_text",
                          *[F.col(f"d.{m}").alias(m) for m in BODY_MEASURES])


def scan_tolerant(objects: DataFrame) -> DataFrame:
    """Records of well-formed bodies; short keys kept with null city and date."""
    return _records(decode_objects(objects).where(F.col("d.well_formed")))


def count_malformed(objects: DataFrame) -> DataFrame:
    """One row: ``objects`` read and ``malformed`` skipped by the tolerant scan."""
    d = decode_objects(objects)
    return d.agg(F.count(F.lit(1)).alias("objects"),
                 F.count_if(~F.col("d.well_formed")).alias("malformed"))


def scan_strict(objects: DataFrame) -> DataFrame:
    """One record per object; the read fails on any malformed body or short key.

    The check sits in a filter so that column pruning cannot skip it.
    """
    d = decode_objects(objects)
    bad = ~F.col("d.well_formed") | ~F.col("full_key")
    guard = F.when(bad, F.raise_error(F.concat(
        F.lit("malformed lake object or short key: "), F.col("object_key")))).otherwise(F.lit(True))
    return _records(d.where(guard))


def assert_well_formed(objects: DataFrame) -> None:
    """Eager form of the strict check, for jobs that must not start writing."""
    d = decode_objects(objects)
    bad = d.where(~F.col("d.well_formed") | ~F.col("full_key")).select("object_key").limit(1).collect()
    if bad:
        raise MalformedLakeError(f"malformed lake object or short key: {bad[0].object_key}")


def scan_inferred(objects: DataFrame) -> DataFrame:
    """Bodies read with the union of their fields as schema, sorted by name (ignoring case).

    Only bodies holding one JSON object are read. A field is double when all of
    its values are numbers, a bare NaN included. Any other value, such as a
    quoted number, makes it text; its numbers are then written as their JSON
    text. The bodies are written once, so that finding the fields, finding their
    types and reading the values don't resolve the lake again; only the field
    names and types reach the driver.
    """
    text = F.col("body").cast("string")
    bodies = freeze(objects.select("object_key", text.alias("text")).where(is_single_json_object(text)), "lake-bodies")
    names = [r.k for r in bodies.select(F.explode(F.json_object_keys("text")).alias("k"))
             .distinct().collect()]
    names.sort(key=lambda n: (n.lower(), n))
    if not names:
        return bodies.select("object_key")

    def read(kind: T.DataType):
        return F.from_json("text", T.StructType([T.StructField(n, kind) for n in names]), {"allowNonNumericNumbers": "true"})

    values = bodies.select("object_key", F.explode(F.array(F.struct(read(T.StringType()).alias("t"), read(T.DoubleType()).alias("d")))).alias("v"))
    texts, numbers = ([F.col("v")[kind][n] for n in names] for kind in "td")
    # Read as text, a bare NaN comes with quotes and a quoted one without.
    numeric = values.agg(*[
        F.coalesce(F.bool_and(t.isNull() | d.isNotNull() & ~(F.isnan(d) & (t == "NaN"))), F.lit(True)).alias(f"n{i}")
        for i, (t, d) in enumerate(zip(texts, numbers))]).first()
    return values.select("object_key", *[
        (d if numeric[f"n{i}"] else F.regexp_replace(t, r'^"(NaN|[+-]?Infinity)"$', "$1")).alias(n)
        for i, (n, t, d) in enumerate(zip(names, texts, numbers))])
