"""Find and collapse stretches of text that repeat themselves.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that no neighbouring word extends, at least ``LEAST_REPEATS`` periods and
``LEAST_WORDS`` words long.

Seeds are indexed per class of periods from 2^j to 2^(j+1) - 1. A run with such a
period overlaps its own copy q words on by at least 3 * 2^j words, so it holds a
sequence of that many words that occurs again q words later. As such a sequence is
longer than the period, that is also its next occurrence: it is enough to link each
occurrence with the next one in the document. Each link is a seed on the diagonal
of its lag and is extended both ways, unless an earlier extension of the same lag
already covers it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import text_slices

LEAST_REPEATS = 4
LEAST_WORDS = 6


def _name(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs."""
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]


def _seeds(words: np.ndarray, doc: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, lags) where a long enough sequence of words next occurs, per class of periods.

    ``names[i]`` tells apart the sequences of ``length`` words from word i on.
    """
    names, length = words, 1
    least = 1
    while True:
        overlap = max(LEAST_WORDS - least, (LEAST_REPEATS - 1) * least)
        while 2 * length <= overlap:
            if len(names) <= length:
                return
            names, length = _name(names[:-length], names[length:]), 2 * length
        rest = overlap - length
        sequence = _name(names[:len(names) - rest], names[rest:]) if rest else names
        order = np.argsort(sequence, kind="stable")
        here, there = order[:-1], order[1:]
        again = (sequence[here] == sequence[there]) & (doc[here] == doc[there])
        if not again.any():
            return  # longer sequences don't occur again either
        lag = (there - here)[again]
        fits = (lag >= least) & (lag < 2 * least)
        yield here[again][fits], lag[fits]
        least *= 2


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How far from ``at``, going by ``step``, words stay equal to those ``lag`` further on."""
    size, done = 64, 0
    while True:
        here = np.arange(at + step * done, at + step * (done + size), step)
        here = here[(here >= 0) & (here + lag < len(words))]
        differ = np.flatnonzero(words[here] != words[here + lag])
        if len(differ):
            return done + int(differ[0])
        done += len(here)
        if len(here) < size:
            return done
        size *= 4


def find_runs(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs, by start, then period.

    ``words`` numbers the words of texts laid end to end, with a number of its own
    between any two texts; ``doc`` is the text of each.
    """
    runs = []
    for at, lag in _seeds(words, doc):
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0))[:len(at)])
        covered: dict[int, int] = {}  # per lag, where its furthest extension ends
        for start, period in zip(at[first].tolist(), lag[first].tolist()):
            if start < covered.get(period, 0):
                continue
            end = start + _reach(words, start, period, 1)
            covered[period] = end
            start -= _reach(words, start - 1, period, -1)
            length = end + period - start
            if length >= max(LEAST_WORDS, LEAST_REPEATS * period):
                runs.append((start, length, period))
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _runs_of_texts(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """(runs of each text, each text's words without repeated periods)."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split])
    flat = [word for words in split for word in words]
    numbers = pa.array(flat, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    words = np.insert(numbers, ends, len(flat) + np.arange(len(sizes)))
    doc = np.repeat(np.arange(len(sizes)), sizes + 1)
    found = find_runs(words, doc)
    runs = [[] for _ in texts]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    begin = ends - sizes + np.arange(len(sizes))
    for (start, length, period), d in zip(found.tolist(), doc[found[:, 0]].tolist()):
        runs[d].append({"start": start - int(begin[d]), "length": length, "period": period})
    dropped = np.cumsum(change)
    collapsed = []
    for of_text, at, found_here in zip(split, begin.tolist(), runs):
        if found_here:
            of_text = [of_text[k] for k in np.flatnonzero(dropped[at:at + len(of_text)] == 0)]
        collapsed.append(b" ".join(of_text))
    return runs, collapsed


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists
    start, length and period of every run; ``collapsed`` keeps each run's first
    period only and puts one space between words. A null or empty text has no runs and
    collapses to an empty text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            for first, _, offsets in text_slices(text):
                part = text.slice(first, len(offsets) - 1)
                runs, collapsed = _runs_of_texts(pc.fill_null(part.cast(pa.binary()), b"").to_pylist())
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, len(part)), "runs": pa.array(runs, _RUNS),
                                       "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _strongest(runs: str) -> Column:
    """The run that repeats most often, compared exactly; the first one of equals."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


def report_runs(docs: DataFrame) -> DataFrame:
    """Per document: its runs and collapsed text as checksums, and the run that repeats most often."""
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return periodic_runs(docs).withColumn("best", _strongest("runs")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
