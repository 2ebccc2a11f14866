"""SentencePiece (BPE) encoding and decoding.

A segmentation is the model's own exactly when every two neighbouring pieces
stay apart if merged on their own. So a Viterbi pass over the text needs one
backpointer per position: the piece that ends there and does not merge with the
piece before it. Pieces have a maximum length, hence only a window of that
length is alive, and whenever the backpointers of the whole window lead through
one boundary, everything before it is final and its ids are committed.

No piece continues past the start of a run of spaces, so all paths meet there.
``encode_slice`` uses this to run the pass on all distinct words of many texts
at once with numpy; ``encode_stream`` is the plain pass, for long stretches
without spaces.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.words import scramble, text_slices, word_spans_hash
from starloom.sources.tables import read_table

SPACE = "▁"
UNKNOWN = -2  # a character that no piece holds
START = -1
# Words up to this many bytes are segmented together; longer ones are streamed.
WORD_BYTES = 64
CACHE_BITS = 22
# Texts are taken in slices of about this size; larger ones repeat fewer words but take more memory.
SLICE = 1 << 19


@dataclass
class PieceModel:
    """A BPE piece vocabulary as plain tables; spaces are written as such."""

    pieces: list[str]
    scores: dict[str, tuple[float, int]]
    byte_ids: list[int]
    unknown_id: int
    step: np.ndarray = field(repr=False)    # trie: node x byte -> node
    ends: np.ndarray = field(repr=False)    # trie: node -> piece id or -1
    longest: int = 0

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a ``.model`` file; only BPE models without text normalisation are supported."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        plain = [i for i in range(size) if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(" " in pieces[i].lstrip(" ") for i in plain):
            raise ValueError("a piece holds a space after another character")
        bytes_by_name = {pieces[i]: i for i in range(size) if model.is_byte(i)}
        byte_ids = [bytes_by_name.get(f"<0x{b:02X}>", model.unk_id()) for b in range(256)]
        steps, ends = [[0] * 256], [-1]
        for i in plain:
            node = 0
            for b in pieces[i].encode():
                if not steps[node][b]:
                    steps[node][b] = len(steps)
                    steps.append([0] * 256)
                    ends.append(-1)
                node = steps[node][b]
            ends[node] = i
        return cls(pieces, {pieces[i]: (model.get_score(i), i) for i in plain}, byte_ids, model.unk_id(),
                   np.array(steps, np.uint16 if len(steps) < 1 << 16 else np.int32), np.array(ends, np.int32),
                   max(len(pieces[i]) for i in plain))

    def raw_pieces(self) -> list[bytes]:
        """The bytes that each id stands for."""
        raw = [p.encode() for p in self.pieces]
        for b, i in enumerate(self.byte_ids):
            if i != self.unknown_id:
                raw[i] = bytes([b])
        return raw

    def merge(self, text: str) -> list[str]:
        """Merge neighbours by best score, leftmost first, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.scores[p][0], -i) for i in range(len(parts) - 1)
                        if (p := parts[i] + parts[i + 1]) in self.scores), default=None)
            if best is None:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def apart(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are next to each other; an empty ``left`` is the text's start."""
        return self.merge(left + right) == [p for p in (left, right) if p]


def encode_stream(model: PieceModel, text: Iterable[str]) -> Iterator[int]:
    """Ids of a stream of characters, committed as soon as they are final.

    Keeps the characters and backpointers since the last committed boundary.
    """
    known: dict[tuple[str, str], bool] = {}
    chars: deque[str] = deque()
    back: deque[tuple[str, int]] = deque([("", 0)])  # (piece, its length) ending at each position

    def ids(piece: str) -> list[int]:
        found = model.scores.get(piece)
        return [found[1]] if found else [model.byte_ids[b] for b in piece.encode()]

    def trace(end: int, stop: int) -> list[int]:
        path = [end]
        while path[-1] > stop:
            path.append(path[-1] - back[path[-1]][1])
        return path

    def commit(boundary: int) -> Iterator[int]:
        path = trace(boundary, 0)
        for at in reversed(path[:-1]):
            yield from ids(back[at][0])
        for _ in range(boundary):
            chars.popleft()
            back.popleft()

    for char in text:
        chars.append(char)
        n = len(chars)
        window = "".join(chars[i] for i in range(max(0, n - model.longest), n))
        for size in range(1, len(window) + 1):
            piece, left = window[-size:], back[n - size][0]
            if size > 1 and piece not in model.scores:
                continue
            if (pair := (left, piece)) not in known:
                if len(known) > 1 << CACHE_BITS:
                    known.clear()
                known[pair] = model.apart(left, piece)
            if known[pair]:
                back.append((piece, size))
                break
        if n >= 4 * model.longest:
            # Follow the backpointers of every live position to their last common boundary.
            alive = set(range(n - model.longest + 1, n + 1))
            while len(alive) > 1:
                last = max(alive)
                alive.remove(last)
                alive.add(last - back[last][1])
            boundary = alive.pop()
            if boundary > 0:
                yield from commit(boundary)
    yield from commit(len(chars))


class WordEncoder:
    """Segments many words at once; remembers which pairs of pieces stay apart."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.keys = np.full(1 << CACHE_BITS, -1, np.int64)
        self.values = np.zeros(1 << CACHE_BITS, bool)
        self.byte_ids = np.array(model.byte_ids)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left.astype(np.int64) + 2 << 32) + right + 2
        slot = (scramble(pair.astype(np.uint64)) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        out = self.values[slot]
        missing = np.flatnonzero(self.keys[slot] != pair)
        if len(missing):
            new, where = np.unique(pair[missing], return_inverse=True)
            pieces = self.model.pieces
            fresh = np.array([b == UNKNOWN or a == UNKNOWN and self.model.apart("", pieces[b]) or
                              a != UNKNOWN and self.model.apart("" if a == START else pieces[a], pieces[b])
                              for a, b in zip((new >> 32) - 2, (new & 0xFFFFFFFF) - 2)])
            out[missing] = fresh[where]
            self.keys[slot[missing]], self.values[slot[missing]] = pair[missing], fresh[where]
        return out

    def encode(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in turn, number of ids per word) for the words ``data[begin:end]``."""
        model, size = self.model, end - begin
        # Node k + p stands for the boundary before byte p of a word whose first node is k.
        first = np.append(0, np.cumsum(size + 1))
        word = np.repeat(np.arange(len(size)), size)
        offset = np.arange(len(word)) - np.repeat(first[:-1] - np.arange(len(size)), size)
        byte = data[begin[word] + offset]
        lead = np.flatnonzero((byte & 0xC0) != 0x80)
        word, start = word[lead], offset[lead]
        width = np.diff(np.append(lead, len(byte)))  # bytes of each character (a word starts and ends whole)

        # All pieces that start at each character, found by walking the trie in step.
        matches = []
        row, state, single = np.arange(len(lead)), np.zeros(len(lead), np.int64), np.zeros(len(lead), bool)
        for depth in range(1, model.longest * 4 + 1):
            fits = start[row] + depth <= size[word[row]]
            row, state = row[fits], state[fits]
            state = model.step[state, byte[lead[row] + depth - 1]].astype(np.int64)
            row, state = row[state > 0], state[state > 0]
            if not len(row):
                break
            hit = model.ends[state] >= 0
            matches.append((row[hit], np.full(hit.sum(), depth), model.ends[state[hit]]))
            single[row[hit][width[row[hit]] == depth]] = True
        alone = np.flatnonzero(~single)
        matches.append((alone, width[alone], np.full(len(alone), UNKNOWN)))
        row, length, piece = (np.concatenate(x) for x in zip(*matches))

        # One backpointer per node, filled in order of distance from the word's start.
        stop = start[row] + length
        order = np.argsort(stop.astype(np.uint16), kind="stable")
        row, length, piece, stop = row[order], length[order], piece[order], stop[order]
        to = first[word[row]] + stop
        last, back = np.full(first[-1], UNKNOWN - 1, np.int64), np.zeros(first[-1], np.int64)
        last[first[:-1]] = START
        cuts = np.searchsorted(stop, np.arange(1, int(size.max(initial=0)) + 2))
        for low, high in zip(cuts[:-1], cuts[1:]):
            left = last[to[low:high] - length[low:high]]
            good = np.flatnonzero(left > UNKNOWN - 1)
            good = good[self.apart(left[good], piece[low:high][good])]
            last[to[low:high][good]] = piece[low:high][good]
            back[to[low:high][good]] = length[low:high][good]

        # Follow the backpointers from every word's end; unknown characters become bytes.
        at, live, found = first[1:] - 1, np.arange(len(size)), []
        while len(live := live[at[live] > first[live]]):
            ids, step = last[at[live]], back[at[live]]
            known = ids >= 0
            found.append((live[known], at[live[known]], ids[known]))
            for k, node, n in zip(live[~known], at[live[~known]], step[~known]):
                tail = begin[k] + node - first[k]
                raw = data[tail - n:tail]
                found.append((np.full(n, k), node - np.arange(n)[::-1], self.byte_ids[raw]))
            at = at.copy()
            at[live] -= step
        if not found:
            return np.zeros(0, np.int32), np.zeros(len(size), np.int64)
        owner, node, ids = (np.concatenate(x) for x in zip(*found))
        return ids[np.argsort(node)].astype(np.int32), np.bincount(owner, minlength=len(size))


def encode_slice(encoder: WordEncoder, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, id offsets per text) for texts laid end to end, each with its leading space."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begin = np.flatnonzero(begins)
    end = np.append(begin[1:], len(data))
    hashes = word_spans_hash(data, begin, end)
    _, pick, which = np.unique(hashes, return_index=True, return_inverse=True)
    short = end[pick] - begin[pick] <= WORD_BYTES
    ids, counts = encoder.encode(data, begin[pick[short]], end[pick[short]])
    lengths = np.zeros(len(pick), np.int64)
    lengths[short] = counts
    starts = np.zeros(len(pick), np.int64)
    starts[short] = np.cumsum(counts) - counts
    long_ids, at = [ids], len(ids)
    for k in np.flatnonzero(~short):
        more = np.fromiter(encode_stream(encoder.model, data[begin[pick[k]]:end[pick[k]]].tobytes().decode()), np.int32)
        long_ids.append(more)
        starts[k], lengths[k] = at, len(more)
        at += len(more)
    ids = np.concatenate(long_ids)
    each = lengths[which]
    total = np.append(0, np.cumsum(each))
    out = ids[np.repeat(starts[which] - total[:-1], each) + np.arange(total[-1])]
    return out, total[np.searchsorted(begin, offsets)]


def _encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    if not hasattr(model, "encoder"):
        model.encoder = WordEncoder(model)
    spaced = pc.replace_substring(texts.cast(pa.large_string()), SPACE, " ")
    prefix = pc.if_else(pc.equal(pc.binary_length(spaced), 0), "", " ").cast(pa.large_string())
    spaced = pc.binary_join_element_wise(prefix, spaced, pa.scalar("", pa.large_string()))
    values, bounds, at = [], [np.zeros(1, np.int64)], 0
    for _, data, offsets in text_slices(spaced, SLICE):
        ids, ends = encode_slice(model.encoder, data, offsets)
        values.append(ids)
        bounds.append(ends[1:] + at)
        at += len(ids)
    offsets = pa.array(np.concatenate(bounds).astype(np.int32))
    flat = pa.array(np.concatenate([np.zeros(0, np.int32), *values]))
    return pa.ListArray.from_arrays(offsets, flat, mask=texts.is_null()) if texts.null_count else pa.ListArray.from_arrays(offsets, flat)


def _decode_lists(raw: list[bytes], lists: pa.ListArray) -> pa.Array:
    return pa.array([None if x is None else b"".join(map(raw.__getitem__, x)).removeprefix(b" ").decode(errors="replace")
                     for x in (row.values.to_numpy().tolist() if row.is_valid else None for row in lists)], pa.string())


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of ``text`` as column ``ids``: null for null, empty for an empty text.

    ``decoded`` names a column for the text that the ids give back. Columns of these
    names are replaced. Half a megabyte of text is encoded and handed on at a time.
    """
    added = [T.StructField(ids, T.ArrayType(T.IntegerType()))] + ([T.StructField(decoded, T.StringType())] if decoded else [])
    kept = [f for f in docs.schema.fields if f.name not in (ids, decoded)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = model.raw_pieces()
        for batch in batches:
            for first, _, offsets in text_slices(batch.column(text), SLICE):
                part = batch.slice(first, len(offsets) - 1)
                found = _encode_texts(model, part.column(text))
                columns = [part.column(f.name) for f in kept] + [found] + ([_decode_lists(raw, found)] if decoded else [])
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in [*kept, *added]])

    return docs.mapInArrow(encode, T.StructType(kept + added))


def piece_text(model: PieceModel, ids: str | Column) -> Column:
    """The text of a list of piece ids, without the leading space that encoding adds; null for null."""
    raw = model.raw_pieces()
    return F.arrow_udf(lambda lists: _decode_lists(raw, lists), "string")(ids)


def default_model() -> str:
    """The BPE piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives the text back."""
    model = PieceModel.load(model_file or default_model())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, model, decoded="decoded")
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))
