"""Drop lines that earlier documents already hold.

Line hashes are range-partitioned and sorted by hash, document and position,
so each task streams through runs of equal lines: the first document of a run
keeps its lines, all others lose them. What comes back is one compressed bitmap
of kept lines per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import line_hashes, text_slices
from starloom.session import checkpoint_dir
from starloom.sources.tables import read_table

MIN_LENGTH = 10


def _lines(min_length: int) -> Callable:
    """Hashes, document and position of every line with a key of at least ``min_length`` characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                text, line, characters, h1, h2 = line_hashes(data, offsets)
                keep = characters >= min_length
                rows = pa.array(text[keep] + first)
                yield pa.record_batch({
                    "h1": h1[keep], "h2": h2[keep], "doc_id": batch.column("doc_id").take(rows),
                    "text_hash": batch.column("text_hash").take(rows), "line": line[keep].astype(np.int32),
                    "n_lines": batch.column("n_lines").take(rows)})
    return run


def _later_holders(batches: Iterator[pa.RecordBatch], first_docs: dict) -> Iterator[pa.RecordBatch]:
    """Rows of sorted (h1, h2, doc_id, ...) whose run of equal hashes began with another document.

    ``first_docs`` has the first document of each run that began in an earlier partition.
    """
    run = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc = (batch.column(i).to_numpy() for i in range(3))
        new = np.ones(len(doc), bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        start = np.flatnonzero(new)
        first = doc[start]
        key = (int(h1[0]), int(h2[0]))
        if run is None or run[0] != key:
            run = (key, first_docs.get(key, int(doc[0])))
        first[0] = run[1]
        later = doc != np.repeat(first, np.diff(np.append(start, len(doc))))
        run = ((int(h1[-1]), int(h2[-1])), int(first[-1]))
        if later.any():
            yield batch.filter(pa.array(later)).select(["doc_id", "text_hash", "line", "n_lines"])


def _pack(drops: pa.Array, lines: pa.Array) -> pa.Array:
    """Compressed keep bitmaps: bit i is set when line i stays."""
    out = []
    for drop, n in zip(drops, lines.to_numpy()):
        keep = np.ones(n, bool)
        keep[np.asarray(drop.values)] = False
        out.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return pa.array(out, pa.binary())


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document that loses lines: ``doc_id, text_hash, n_dropped, keep``.

    Texts are split at newlines. A line's key is the line without white space
    at its ends, A-Z lower-cased. A line whose key has at least ``min_length``
    characters stays only in the document with the smallest id that holds the
    key; that document keeps all its copies. ``keep`` is a zlib-compressed
    bitmap with one bit per line. Documents without a row here keep all lines,
    as do null and empty texts and rows with a null id, which claim no line
    either. Rows that repeat an id with another text are told apart by
    ``text_hash``; exact repeats share one row. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    lines = (docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
             .select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                     (F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"))) + 1).alias("n_lines"), F.col(text).alias("text"))
             .mapInArrow(_lines(min_length), "h1 long, h2 long, doc_id long, text_hash long, line int, n_lines int"))
    # The whole sort key makes the ranges, so a very common line spreads over many tasks.
    order = ["h1", "h2", "doc_id", "line"]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    # Runs that cross into a partition: one key per partition, with its first document anywhere.
    crossing = ranged.groupBy(F.spark_partition_id()).agg(F.min(F.struct("h1", "h2")).alias("k")).select("k.h1", "k.h2").distinct()
    first = ranged.join(F.broadcast(crossing), ["h1", "h2"]).groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id"))
    first_docs = {(row["h1"], row["h2"]): row["doc_id"] for row in first.collect()}

    dropped = ranged.mapInArrow(lambda batches: _later_holders(batches, first_docs),
                                "doc_id long, text_hash long, line int, n_lines int")
    pack = F.arrow_udf(_pack, "binary")
    return (dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("drops"), F.first("n_lines").alias("n_lines"))
            .select("doc_id", "text_hash", F.size("drops").alias("n_dropped"), pack("drops", "n_lines").alias("keep")))


def _apply(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    out = []
    for text, bitmap in zip(texts, bitmaps):
        text, bitmap = text.as_py(), bitmap.as_py()
        if text is not None and bitmap is not None:
            lines = text.split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
            text = "\n".join(line for line, stays in zip(lines, keep) if stays)
        out.append(text)
    return pa.array(out, pa.string())


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the dropped lines taken out of ``text``; every row and column stays.

    Adds ``n_lines`` (before dropping; one for null and empty texts) and
    ``n_dropped``, in place of any columns of these names.
    """
    kept = bitmaps.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"),
                          F.col("n_dropped").alias("__dropped"), F.col("keep").alias("__keep"))
    joined = docs.join(kept, (docs[doc_id] == kept["__id"]) & (F.xxhash64(docs[text]) == kept["__hash"]), "left")
    columns = {c: docs[c] for c in docs.columns} | {
        text: F.arrow_udf(_apply, "string")(docs[text], "__keep"),
        "n_lines": F.size(F.split(F.coalesce(docs[text], F.lit("")), "\n")).cast("long"),
        "n_dropped": F.coalesce("__dropped", F.lit(0)).cast("long")}
    return joined.select(*[column.alias(name) for name, column in columns.items()])


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, how many are repeats of earlier documents, and a digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = apply_bitmaps(docs, keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
