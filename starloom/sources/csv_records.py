"""Records of whole CSV files, quoted line breaks included.

A file is cut into blocks of a few megabytes that end with a record. Finding the
cuts only counts quotes and so runs at the speed of memory; the blocks are then
parsed in parallel, so a file that holds most of a delivery doesn't keep one task
busy with it. Parsed records are written once as a Parquet table, which numbers
them and finds the headers without reading any file again.

Fields may be quoted and then hold commas, line breaks and doubled quotes. A
backslash is plain text, and records end in LF or CRLF. Blank lines outside quotes
don't count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small
from starloom.operators.keys import freeze
from starloom.session import shuffle_partitions
from starloom.sources.lake import list_objects, store_uri

BLOCK_BYTES = 4 << 20

_BLOCKS = "source_file string, block int, content binary"
_PARSED = "source_file string, block int, pos int, fields array<string>"


def cut_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The same bytes in pieces that each end with a record (the last one with the file)."""
    held, quoted = [], False
    for chunk in chunks:
        # Go back from the chunk's end to the last line break outside quotes.
        end = cut = len(chunk)
        quoted ^= chunk.count(b'"') % 2 == 1
        inside = quoted
        while (cut := chunk.rfind(b"\n", 0, end)) >= 0:
            inside ^= chunk.count(b'"', cut, end) % 2 == 1
            if not inside:
                yield b"".join([*held, chunk[:cut + 1]])
                held = []
                break
            end = cut
        held.append(chunk[cut + 1:])
    if any(held):
        yield b"".join(held)


def _cut_contents(size: int):
    def cut(batches):
        import pyarrow as pa
        for batch in batches:
            for name, content in zip(batch.column("source_file").to_pylist(), batch.column("content")):
                content = content.as_py() or b""
                for number, block in enumerate(cut_records(content[at:at + size] for at in range(0, len(content), size))):
                    yield pa.record_batch({"source_file": [name], "block": pa.array([number], pa.int32()), "content": [block]})
    return cut


def _cut_stored(uri: str, size: int):
    def cut(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs
        fs, _ = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            for name in batch.column("path").to_pylist():
                with fs.open_input_stream(name, compression="detect") as stream:
                    for number, block in enumerate(cut_records(iter(lambda: stream.read(size), b""))):
                        yield pa.record_batch({"source_file": [name], "block": pa.array([number], pa.int32()), "content": [block]})
    return cut


def _parse(batches):
    import csv
    import io
    import sys
    from itertools import islice

    import pyarrow as pa
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for name, block, content in zip(*(batch.column(c).to_pylist() for c in ("source_file", "block", "content"))):
            text = content.decode("utf-8-sig" if block == 0 else "utf-8", errors="replace")
            records = filter(None, csv.reader(io.StringIO(text, newline="")))
            pos = 0
            while part := list(islice(records, 4096)):
                yield pa.record_batch({
                    "source_file": pa.array([name] * len(part)), "block": pa.array([block] * len(part), pa.int32()),
                    "pos": pa.array(range(pos, pos + len(part)), pa.int32()), "fields": pa.array(part, pa.list_(pa.string()))})
                pos += len(part)


def _number_records(blocks: DataFrame) -> DataFrame:
    """``source_file, record_no, header, fields``; a file's header has no row, its first data record is 1."""
    spread = blocks.repartition(shuffle_partitions(blocks.sparkSession), "source_file", "block")
    parsed = freeze(spread.mapInArrow(_parse, _PARSED), "csv-records")
    # One row per block of a few megabytes.
    sizes = parsed.groupBy("source_file", "block").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_file").orderBy("block")) - F.col("n")
    sizes = sizes.select("source_file", "block", before.alias("before"))
    headers = parsed.where("block = 0 AND pos = 0").select(
        "source_file", F.transform("fields", lambda name: F.regexp_replace(name, r"^\s+|\s+$", "")).alias("header"))
    places = broadcast_if_small(sizes.join(headers, "source_file"))
    record_no = (F.col("before") + F.col("pos")).alias("record_no")
    return parsed.join(places, ["source_file", "block"]).select("source_file", record_no, "header", "fields").where("record_no > 0")


def contents_records(files: DataFrame, path: str = "file_path", content: str = "content", size: int = BLOCK_BYTES) -> DataFrame:
    """Records of files given as rows with their path and whole content."""
    whole = files.select(F.col(path).alias("source_file"), F.col(content).alias("content"))
    return _number_records(whole.mapInArrow(_cut_contents(size), _BLOCKS))


def stored_records(spark: SparkSession, path: str, size: int = BLOCK_BYTES) -> DataFrame:
    """Records of every file at or below ``path``, whatever its name.

    Tasks list the files and stream them; neither names nor contents reach the driver.
    """
    files, _ = list_objects(spark, path)
    return _number_records(files.repartition(shuffle_partitions(spark), "path").mapInArrow(
        _cut_stored(store_uri(path), size), _BLOCKS))


def field(name: str, key=lambda header: header) -> Column:
    """The text under the first header column whose ``key`` is ``name``; null if it is missing or empty."""
    place = F.array_position(F.transform("header", key), name).cast("int")
    value = F.when(place > 0, F.get("fields", place - 1))
    return F.when(value != "", value)
