"""Align the tokens that two tokenizers make of the same texts.

Tokens of both tokenizers cover the same bytes. Wherever a token of each ends at
the same byte, a group of aligned tokens ends, and every token of one side is
linked with every token of the other side in its group. How many documents hold
an id pair linked tells how well the two ids stand for each other.

Within a task all texts of a slice are handled as Arrow tables: lists of ids are
flattened, running sums of token lengths give every token's end, and a hash join
on (document, end) finds the common ends.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.stretches import json_tokenizer, piece_tokenizer
from starloom.llm.words import text_slices
from starloom.operators.joins import broadcast_if_small
from starloom.operators.keys import freeze
from starloom.sources.tables import read_table

# Larger slices repeat fewer words, but Arrow's joins take several hundred bytes per token.
SLICE_BYTES = 1 << 21
ALIGNED_BYTES = 1 << 19
REMEMBERED = 1 << 17

_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "links array<struct<a: int, b: int, n: int>>")


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of every id of a byte-level ``tokenizers`` JSON file.

    Such files write a byte as the character of the same number if that is
    printable, and the others, in turn, as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    content = json.loads(definition)
    ids = dict(content["model"]["vocab"])
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    out = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        out[i] = token.encode() if token in special else bytes(byte[c] for c in token)
    return out


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of every id of a SentencePiece model; none for control and unknown ids."""
    import sentencepiece
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    out = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            out.append(bytes([int(piece[3:-1], 16)]))
        else:
            out.append(b"" if processor.is_control(i) or processor.is_unknown(i) else piece.replace("▁", " ").encode())
    return out


@lru_cache(maxsize=2)
def _token_tables(definition: str, model: bytes) -> tuple[pa.Array, pa.Array]:
    return pa.array(byte_level_tokens(definition), pa.binary()), pa.array(piece_tokens(model), pa.binary())


def _lists(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)


def _flat(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Table:
    """One row per token: document, id, its place among all tokens and the byte where it ends in its document."""
    flat, doc = pc.list_flatten(ids), pc.list_parent_indices(ids)
    end = pc.cumulative_sum(pc.binary_length(token_bytes.take(flat)).cast(pa.int64())).to_numpy()
    size = pc.list_value_length(ids).to_numpy()
    before = np.append(0, end)[np.cumsum(size) - size]
    return pa.table({"doc": doc, "id": flat, "row": np.arange(len(flat)), "end": end - np.repeat(before, size)})


def _covering(texts: pa.Array, ids: list[pa.ListArray], tables: tuple[pa.Array, pa.Array]) -> list[pa.ListArray]:
    """``ids`` without those of texts that the tokens of either tokenizer don't give back."""
    texts, same = texts.cast(pa.large_binary()), pa.scalar(True)
    for table, i in zip(tables, ids):
        joined = pc.binary_join(_lists(table.take(i.flatten()), i.offsets.to_numpy() - i.offsets[0].as_py()), b"")
        same = pc.and_(same, pc.equal(joined.cast(pa.large_binary()), texts))
    return [pc.if_else(same, i, pa.scalar([], i.type)) for i in ids]


def align_slice(a_ids: pa.ListArray, b_ids: pa.ListArray, a_bytes: pa.Array, b_bytes: pa.Array) -> dict[str, pa.Array]:
    """Groups and links of texts whose tokens of both kinds cover the same bytes."""
    n = len(a_ids)
    a, b = _flat(a_ids, a_bytes), _flat(b_ids, b_bytes)
    ends = a.select(["doc", "end", "row"]).join(b.select(["doc", "end", "row"]), ["doc", "end"], join_type="inner",
                                                right_suffix="_b", use_threads=False)
    groups, joined = [], []
    for table, rows in ((a, ends["row"]), (b, ends["row_b"])):
        last = np.zeros(len(table), np.int64)
        last[rows.to_numpy()] = 1
        groups.append(np.cumsum(last) - last)
        text = pc.binary_join(_lists(table["id"].combine_chunks().cast(pa.string()), np.append(0, np.flatnonzero(last) + 1)), ",")
        joined.append(text)
    n_groups = np.bincount(ends["doc"].to_numpy(), minlength=n)
    pairs = pc.binary_join_element_wise(*joined, "|")

    # Most groups hold one token of each side, which are linked as they are. In the others, equal ids
    # count as one row, so that a long group of few ids stays small.
    single = np.logical_and(*(np.bincount(group, minlength=len(pairs)) == 1 for group in groups))
    one = [table["id"].filter(pa.array(single[group])) for table, group in ((a, groups[0]), (b, groups[1]))]
    sides = [pa.table({"group": group, name: table["id"]}).filter(pa.array(~single[group]))
             .group_by(["group", name], use_threads=False).aggregate([([], "count_all")])
             for name, table, group in (("a", a, groups[0]), ("b", b, groups[1]))]
    links = sides[0].join(sides[1], "group", join_type="inner", right_suffix="_b", use_threads=False)
    doc = np.repeat(np.arange(n), n_groups)
    links = pa.concat_tables([
        pa.table({"doc": doc[single], "a": one[0], "b": one[1], "n": np.ones(len(one[0]), np.int64)}),
        pa.table({"doc": doc[links["group"].to_numpy()], "a": links["a"], "b": links["b"],
                  "n": pc.multiply(links["count_all"], links["count_all_b"])})])
    links = links.group_by(["doc", "a", "b"], use_threads=False).aggregate([("n", "sum")]).sort_by("doc").combine_chunks()
    per_doc = np.append(0, np.cumsum(np.bincount(links["doc"].to_numpy(), minlength=n)))
    total = np.append(0, np.cumsum(links["n_sum"].to_numpy()))
    fields = [links[name].combine_chunks().cast(pa.int32()) for name in ("a", "b", "n_sum")]
    return {
        "n_a": pc.list_value_length(a_ids).cast(pa.int64()), "n_b": pc.list_value_length(b_ids).cast(pa.int64()),
        "n_groups": pa.array(n_groups), "n_links": pa.array(total[per_doc[1:]] - total[per_doc[:-1]]),
        "groups": pc.binary_join(_lists(pairs, np.append(0, np.cumsum(n_groups))), ";"),
        "links": _lists(pa.StructArray.from_arrays(fields, ["a", "b", "n"]), per_doc)}


def align_texts(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The alignment of every text (``doc_id, text``) by a byte-level JSON tokenizer and a SentencePiece model.

    ``groups`` lists the aligned ids of both in turn, as ``a1,a2|b1;a3|b2,b3``;
    ``links`` holds every linked id pair once, with how often it occurs. Both
    tokenizers read the text with a leading space. A text that is null or empty,
    or that the tokens of either don't give back byte by byte, has no tokens:
    its counts are 0 and its lists empty.
    """
    with open(a_file, encoding="utf-8") as file:
        definition = file.read()
    with open(b_file, "rb") as file:
        model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = json_tokenizer(definition, True, REMEMBERED), piece_tokenizer(model, REMEMBERED)
        tables = _token_tables(definition, model)
        for batch in batches:
            for first, _, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                text = batch.column("text").slice(first, len(offsets) - 1).cast(pa.large_string()).fill_null("")
                prefix = pc.if_else(pc.equal(pc.binary_length(text), 0), "", " ").cast(pa.large_string())
                text = pc.binary_join_element_wise(prefix, text, pa.scalar("", pa.large_string()))
                # The longest text may exceed a slice; one slice holds whatever there is.
                _, data, offsets = next(text_slices(text, 2 * SLICE_BYTES + text.nbytes))
                ids = [_lists(*tokenizer.encode(data, offsets)) for tokenizer in tokenizers]
                for at, _, offsets in text_slices(text, ALIGNED_BYTES):
                    n = len(offsets) - 1
                    yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first + at, n), **align_slice(
                        *_covering(text.slice(at, n), [i.slice(at, n) for i in ids], tables), *tables)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n_docs, best``: how many rows hold an id pair linked, and whether no other pair of ``a`` has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links").flatten()
            pairs = pa.table({"a": links.field("a"), "b": links.field("b")})
            yield from pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).to_batches()

    partial = aligned.select("links").mapInArrow(count, "a int, b int, count_all long")
    counts = partial.groupBy("a", "b").agg(F.sum("count_all").alias("n_docs"))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def align_documents(spark: SparkSession, data_dir: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """Every document's aligned tokens, and how usual its links are in the whole corpus.

    ``n_best`` counts the links whose id pair no other pair of the same first id
    exceeds; ``count_sum`` adds up the number of documents that hold each link.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligned = align_texts(read_table(spark, data_dir, "documents"), a_file or os.path.join(folder, "byte_bpe_50k.json"),
                          b_file or os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    report = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    aligned = freeze(aligned.select(F.monotonically_increasing_id().alias("row"), *report[1:-1], digest, "links"), "aligned")
    counts = broadcast_if_small(freeze(pair_counts(aligned), "pair-counts"))
    links = aligned.select(*report, F.inline_outer("links"))
    return links.join(counts, ["a", "b"], "left").groupBy(*report).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("n"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("n") * F.col("n_docs")), F.lit(0)).alias("count_sum")).select(
            *report[1:-1], "n_best", "count_sum", "groups_sha256")
