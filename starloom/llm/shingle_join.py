"""Group documents whose word shingles overlap, by PartEnum signatures.

Two shingle sets of Jaccard similarity t or more differ in few elements for
their size. Sets are put into bands of similar size. Within a band, the domain
of shingles is split into more parts than similar sets can have differences, so
two similar sets agree completely on at least one part. The hash of a set's
shingles in a part is a signature; documents that share one are candidates, and
an exact comparison of their sets follows. No similar pair is missed.

Documents with the same set form one class and are compared once. Candidates
are gathered by the smallest class among those with the same signature, so that
two near copies meet in one group or a few, however many signatures they share,
and large groups are compared in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tiles import cut_tiles, star_links
from starloom.llm.words import WHITE_SPACE, byte_values, scramble, text_slices, word_hashes
from starloom.operators.components import component_labels
from starloom.operators.keys import freeze
from starloom.sources.tables import read_table

WORDS = 5
PERCENT = 80
# Candidates are compared in tiles of two chunks of about this many sets.
TILE = 512
BLOCK = 4096
_MIX = scramble(np.arange(101, 101 + 64, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text; fewer words than a shingle make one of all."""
    values = byte_values(WHITE_SPACE)
    for first, data, offsets in text_slices(texts):
        tokens, bounds = word_hashes(data, offsets, values)
        n = max(len(tokens) - words + 1, 0)
        shingles = np.zeros(n, np.uint64)
        for k in range(words):
            shingles += tokens[k:k + n] * _MIX[k]
        shingles = scramble(shingles)
        for i, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
            if stop - start >= words:
                yield first + i, np.unique(shingles[start:stop - words + 1])
            elif stop > start:
                short = tokens[start:stop] * _MIX[:stop - start]
                yield first + i, scramble(np.array([short.sum() + np.uint64(stop - start)], np.uint64))
            else:
                yield first + i, np.zeros(0, np.uint64)


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high`` - 1 elements, with all larger sets that can be similar to one of them."""

    number: int
    low: int
    reach: int       # largest such set
    differences: int  # most elements in which two similar sets of the band differ
    parts: int


def size_bands(percent: int = PERCENT, growth: float = 1.5, largest: int = 1 << 40) -> list[Band]:
    """Bands of growing size. Smaller sets than the first band's are similar only to equal ones."""
    bands, low = [], -(-percent // (100 - percent))
    while low < largest:
        high = max(low + 1, int(low * growth))
        reach = (high - 1) * 100 // percent
        differences = (high - 1 + reach) * (100 - percent) // (100 + percent)
        # Parts without elements say nothing, so there are more than one per difference: enough
        # that the parts which hold elements exceed the differences by three standard deviations.
        parts = differences + 1
        while parts < 4 * differences + 8:
            empty = parts * np.exp(-low / parts)
            if parts - empty - 3 * np.sqrt(empty * (1 - (1 + low / parts) * np.exp(-low / parts))) > differences:
                break
            parts += max(1, parts // 50)
        bands.append(Band(len(bands), low, reach, differences, int(parts)))
        low = high
    return bands


def signatures(shingles: np.ndarray, bands: list[Band], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, quotas): one hash per band of the set and part of that band that holds elements.

    A similar set has the same hash for all parts but those that hold a
    difference. So a set shares at least ``quota // 64`` hashes with each of its
    similar ones; the quota's last six bits name the band. A set that happens to
    fill no more parts than it may differ in also signs its empty parts.
    """
    signs, quotas, n = [], [], len(shingles)
    total = np.append(np.uint64(0), np.cumsum(scramble(shingles ^ _MIX[9]), dtype=np.uint64))
    for band in bands:
        if band.low <= n <= band.reach:
            # Parts are ranges of hash values, hence runs of the sorted set.
            edges = (np.arange(1, band.parts, dtype=np.float64) * (2.0 ** 64 / band.parts)).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
            filled = cuts[1:] > cuts[:-1]
            part = np.arange(band.parts, dtype=np.uint64) + np.uint64(band.number << 48)
            sign = scramble((total[cuts[1:]] - total[cuts[:-1]]) ^ scramble(part))
            differences = (n + min(band.reach, n * 100 // percent)) * (100 - percent) // (100 + percent)
            quota = int(filled.sum()) - differences
            signs.append(sign[filled] if quota > 0 else sign)
            quotas.append(np.full(len(signs[-1]), max(quota, 1) * 64 + band.number % 64, np.int32))
    return (np.concatenate(signs), np.concatenate(quotas)) if signs else (np.zeros(0, np.uint64), np.zeros(0, np.int32))


def _class_id(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(scramble(np.array([shingles.sum(dtype=np.uint64) ^ np.uint64(len(shingles))], np.uint64)).astype(np.int64)[0])


def _classes(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes = [], []
            for _, shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                classes.append(_class_id(shingles) if len(shingles) else None)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                                   "class": pa.array(classes, pa.int64())})
    return run


def _signed(words: int, percent: int) -> Callable:
    bands = size_bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task sign once
        names, rows, held = ["sign", "class", "quota"], [], 0
        for batch in batches:
            for _, shingles in shingle_sets(batch.column("text"), words):
                if not len(shingles) or (name := _class_id(shingles)) in seen:
                    continue
                seen.add(name)
                signs, quotas = signatures(shingles, bands, percent)
                rows.append((signs.astype(np.int64), np.full(len(signs), name), quotas))
                held += len(signs)
                if held > 1 << 18:
                    yield pa.record_batch([np.concatenate(x) for x in zip(*rows)], names)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch([np.concatenate(x) for x in zip(*rows)], names)
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (sign, class): ``leader, class, quota`` for every class of each shared signature.

    ``leader`` is the signature's smallest class. Signatures of one class are left out.
    """
    names = ["leader", "class", "quota"]
    run = (None, None, None, None)  # last signature, its leader, the leader's quota if not yet out, last class
    for batch in batches:
        if not batch.num_rows:
            continue
        signs, classes, quotas = (batch.column(i).to_numpy() for i in range(3))
        new = np.ones(len(signs), bool)
        new[1:] = signs[1:] != signs[:-1]
        start = np.flatnonzero(new)
        goes_on = run[0] == signs[0]
        first = classes[start]
        if goes_on:
            first[0] = run[1]
        each = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(signs))))
        repeated = np.zeros(len(signs), bool)
        repeated[1:] = ~new[1:] & (classes[1:] == classes[:-1])
        repeated[0] = goes_on and classes[0] == run[3]
        follows = (first[each] != classes) & ~repeated
        # A leader's own row goes out as soon as another class follows it.
        led = np.bincount(each[follows], minlength=len(start)) > 0
        quota = quotas[start]
        waiting = np.ones(len(start), bool)
        if goes_on:
            waiting[0], quota[0] = run[2] is not None, run[2] or 0
        out = led & waiting
        if follows.any():
            yield pa.record_batch([np.concatenate([first[each][follows], first[out]]), np.concatenate([classes[follows], first[out]]),
                                   np.concatenate([quotas[follows], quota[out]])], names)
        run = (signs[-1], first[-1], int(quota[-1]) if waiting[-1] and not led[-1] else None, classes[-1])


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Symmetric matrix: which of the sets have a Jaccard similarity of at least ``percent``."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Elements of a single set add nothing; the others are numbered anew and counted in blocks.
    number = np.cumsum(times > 1) - 1
    keep = times[element] > 1
    owner, element = owner[keep], number[element[keep]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(number[-1]) + 1, BLOCK):
        span = slice(*np.searchsorted(element, [low, low + BLOCK]))
        held = np.zeros((len(sets), BLOCK), np.float32)
        held[owner[span], element[span] - low] = 1
        common += held @ held.T
    near = common * 100 >= (size[:, None] + size[None, :] - common) * percent
    np.fill_diagonal(near, False)
    return near


def _compare(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(tile: pa.Table) -> pa.Table:
        classes = tile.column("class").to_numpy()
        column = tile.column("shingles").combine_chunks()
        flat, offsets = column.values.to_numpy(), column.offsets.to_numpy()
        member, root = star_links(similar([flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])], percent))
        return pa.table({"left": classes[member], "right": classes[root]})
    return run


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    Two documents are linked when the Jaccard similarity of their sets of
    distinct ``words``-word shingles is at least ``percent``; links are followed
    transitively and ``component_id`` is the smallest id reached. A document
    with fewer words has its whole word sequence as its one shingle. Null,
    empty and blank texts have no shingles and link with nothing. Repeated rows
    are repeated; other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    members = freeze(texts.mapInArrow(_classes(words), "doc_id long, n_shingles long, class long"), "shingle-classes")
    signed = texts.select("text").mapInArrow(_signed(words, percent), "sign long, class long, quota int")
    shared = freeze(signed.repartition("sign").sortWithinPartitions("sign", "class")
                    .mapInArrow(_shared, "leader long, class long, quota int")
                    .groupBy("leader", "class", "quota").agg(F.count("*").alias("n")), "shared-signatures")
    # A class that shares fewer signatures than with any similar one has no similar one.
    enough = shared.groupBy("class", "quota").agg(F.sum("n").alias("n")).where("n >= shiftright(quota, 6)").select("class", "quota")
    groups = freeze(shared.join(enough, ["class", "quota"]).select("leader", "class").distinct(), "candidate-groups")
    several = groups.groupBy("leader").count().where("count > 1").select("leader")
    groups = groups.join(several, "leader")

    # Sets are needed for candidates only; one document stands for its class.
    wanted = groups.select("class").distinct()
    chosen = members.join(wanted, "class").groupBy("class").agg(F.min("doc_id").alias("doc_id"))

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.astype(np.int64) for _, s in shingle_sets(batch.column("text"), words)]
            offsets = np.append(0, np.cumsum([len(s) for s in found])).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int64), *found])
            yield pa.record_batch({"class": batch.column("class"), "shingles": pa.ListArray.from_arrays(offsets, flat)})

    sets = freeze(texts.join(chosen, "doc_id").select("class", "text")
                  .mapInArrow(as_sets, "class long, shingles array<long>"), "candidate-sets")

    links = (cut_tiles(groups, "leader", "class", TILE).join(sets, "class").select("leader", "row", "col", "class", "shingles")
             .groupBy("leader", "row", "col").applyInArrow(_compare(percent), "left long, right long"))
    labels = component_labels(links)

    grouped = freeze(members.join(labels.withColumnRenamed("node", "class"), "class", "left")
                     .withColumn("label", F.coalesce("label", "class")), "labelled-documents")
    smallest = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count and the smallest id among its near copies."""
    return link_documents(read_table(spark, data_dir, "documents"))
