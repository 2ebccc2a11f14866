"""Token ids of documents in compact binary files.

Ids are ranked by how often the whole corpus uses them. A rank below 256 takes
one byte, any other as many bytes as the highest rank needs, and separate control
bytes hold one bit per id that tells which. So a control byte looked up in a table
places eight ids at once, and numpy decodes a block without a loop.

A folder of token files holds:

* ``data/``   the files: blocks of control bytes followed by the coded ranks
* ``blocks``  a Parquet table that places each block and names its documents, in order
* ``ranks``   a Parquet table with the id of every rank

Tasks write the files themselves. Only files that ``blocks`` names count, so a task
that is repeated after a lost executor leaves at worst a file that nothing reads.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.stretches import json_tokenizer
from starloom.llm.words import text_slices
from starloom.session import scratch_path, shuffle_partitions
from starloom.sources.lake import store_uri
from starloom.sources.tables import read_table

END_ID = 1
SLICE_BYTES = 4 << 20
# Distinct words whose ids a worker keeps; twice as many take about 160 MB.
REMEMBERED = 1 << 19
# A block holds about this many ids, or one document if that is longer.
BLOCK_IDS = 1 << 20

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
# How many of the eight ids before each place in a control byte are long, and how many in all.
_LONG_BEFORE, _LONG = np.cumsum(_BITS, axis=1) - _BITS, _BITS.sum(axis=1)

_BLOCK = "part int, block int, file string, at long, n_bytes long, n_ids long, doc_ids array<long>, sizes array<long>"


def pack(ranks: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(control bytes, coded ranks); ranks of 256 and more take ``width`` bytes."""
    long = ranks > 255
    raw = np.ascontiguousarray(ranks, "<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    used = np.repeat(long[:, None], width, axis=1)
    used[:, 0] = True
    return np.packbits(long, bitorder="little"), raw[used]


def unpack(control: np.ndarray, coded: np.ndarray, n: int, width: int) -> np.ndarray:
    """The ``n`` ranks that ``pack`` coded."""
    before = np.cumsum(_LONG[control]) - _LONG[control]
    start = np.arange(n) + (width - 1) * (before[:, None] + _LONG_BEFORE[control]).ravel()[:n]
    ranks = coded[start].astype(np.uint32)
    long = np.flatnonzero(_BITS[control].ravel()[:n])
    for byte in range(1, width):
        ranks[long] |= coded[start[long] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int | None = END_ID) -> DataFrame:
    """``doc_id, ids`` of every row of ``docs``: the text's ids, then ``end_id``, as little-endian 16-bit numbers.

    A null text counts as empty. Special tokens are not added. Tokenizers of more
    than 65,536 ids are refused.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    if Tokenizer.from_str(definition).get_vocab_size() > 1 << 16:
        raise ValueError(f"{tokenizer_file} has ids of more than 16 bits")
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = json_tokenizer(definition, remembered=REMEMBERED)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                ids, bounds = tokenizer.encode(data, offsets)
                ids = np.insert(ids, np.repeat(bounds[1:], len(end)), np.tile(end, len(bounds) - 1))
                ids, bounds = ids.astype("<u2"), 2 * (bounds + len(end) * np.arange(len(bounds)))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, len(bounds) - 1),
                    "ids": pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                    .cast(pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def id_ranks(tokens: DataFrame) -> np.ndarray:
    """All ids in use, the most frequent first, ties by id; at most as many as the vocabulary has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _id_slices(batch.column("ids")):
                found = np.bincount(ids)
                if len(found) > len(total):
                    found, total = total, found
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": used, "n": total[used]})

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "id").select("id").toArrow()["id"].to_numpy()


def _id_slices(column: pa.Array) -> Iterator[np.ndarray]:
    for value in column:
        yield np.frombuffer(value.as_buffer(), "<u2")


def _write_blocks(folder: str, ranks: np.ndarray, width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        import pyarrow.fs as pafs
        rank_of = np.zeros(int(ranks.max(initial=0)) + 1, np.uint32)
        rank_of[ranks] = np.arange(len(ranks))
        fs, base = pafs.FileSystem.from_uri(folder)
        out, name, at, block = None, "", 0, 0
        docs, ids = [], []

        def finish() -> pa.RecordBatch:
            nonlocal at, block, docs, ids
            control, coded = pack(rank_of[np.concatenate(ids)], width)
            out.write(control.tobytes())
            out.write(coded.tobytes())
            row = {"part": part, "block": block, "file": name, "at": at, "n_bytes": len(control) + len(coded),
                   "n_ids": sum(map(len, ids)), "doc_ids": docs, "sizes": [len(x) for x in ids]}
            at, block, docs, ids = at + row["n_bytes"], block + 1, [], []
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("file", pa.string()), ("at", pa.int64()), ("n_bytes", pa.int64()),
                ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]))

        held = 0
        for batch in batches:
            for doc_id, number, found in zip(batch.column("doc_id").to_pylist(), batch.column("part").to_pylist(),
                                             _id_slices(batch.column("ids"))):
                if out is None:
                    part, name = number, f"{number:06d}-{uuid.uuid4().hex}.ids"
                    fs.create_dir(base, recursive=True)
                    out = fs.open_output_stream(f"{base}/{name}")
                docs.append(doc_id)
                ids.append(found)
                held += len(found)
                if held >= BLOCK_IDS:
                    held = 0
                    yield finish()
        if docs:
            yield finish()
        if out is not None:
            out.close()
    return write


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Write ``doc_id, ids`` (from ``tokenize``) to token files in the new folder ``path``, in ascending order of ``doc_id``.

    Null ids of documents come first, and copies of one id lie together. Each
    row's ids are kept, those of repeated rows too.
    """
    spark = tokens.sparkSession
    ranks = id_ranks(tokens)
    width = max(1, (max(len(ranks) - 1, 0).bit_length() + 7) // 8)
    ordered = (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
               .withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(_write_blocks(store_uri(path) + "/data", ranks, width), _BLOCK).write.parquet(f"{path}/blocks")
    rows = pa.table({"rank": np.arange(len(ranks)), "id": ranks, "width": np.full(len(ranks), width)})
    spark.createDataFrame(rows).coalesce(1).write.parquet(f"{path}/ranks")


def _read_blocks(folder: str, ranks: np.ndarray, width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs
        fs, base = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(f"{base}/{row['file']}") as file:
                    raw = np.frombuffer(file.read_at(row["n_bytes"], row["at"]), np.uint8)
                n = row["n_ids"]
                ids = ranks[unpack(raw[:(n + 7) // 8], raw[(n + 7) // 8:], n, width)]
                bounds = np.append(0, np.cumsum(row["sizes"]))
                packed = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)])
                yield pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["first"] + bounds[:-1],
                                       "n_tokens": np.diff(bounds), "ids": packed.cast(pa.binary())})
    return read


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` are
    little-endian 32-bit numbers. Blocks are read independently of each other.
    """
    table = spark.read.parquet(f"{path}/ranks").orderBy("rank").toArrow()
    ranks = table["id"].to_numpy().astype("<u4")
    width = int(table["width"][0].as_py()) if len(ranks) else 1
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per file, then one per block of a file: neither window holds more than that.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    placed = (blocks.withColumn("within", within).join(parts, "part")
              .withColumn("first", F.col("before") + F.col("within")).drop("before", "within"))
    return placed.repartition(shuffle_partitions(spark), "part", "block").mapInArrow(
        _read_blocks(store_uri(path) + "/data", ranks, width), "doc_id long, start long, n_tokens long, ids binary")


def default_tokenizer() -> str:
    """The word-piece tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def store_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's ids to token files and report what the files hold.

    Per document: where its ids start in the whole sequence, how many they are,
    and their checksum.
    """
    docs = read_table(spark, data_dir, "documents")
    tokens, path = scratch_path(spark, "tokens"), scratch_path(spark, "token-files")
    tokenize(docs, tokenizer_file or default_tokenizer()).write.option("compression", "zstd").parquet(tokens)
    write_tokens(spark.read.parquet(tokens), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
