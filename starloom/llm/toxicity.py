"""Score texts for toxicity with class-conditional Kneser-Ney models.

Two language models, one of toxic and one of ordinary texts, count in how many
different contexts (preceding words) a word occurs. As in Kneser-Ney
smoothing, a discount is taken off every count and shared out by the counts of
both classes together, so rare expressions look alike to both models and only
words with real evidence tell them apart. Continuation counts also keep a text
copied a thousand times from counting a thousand times. The difference of the
length-normalised log-likelihoods becomes a probability by a logistic curve
fitted on texts that the models in question had not seen.

Words are counted by a hash of ``WORD_BITS`` bits, so the models have the same
size whatever the corpus; counts cover labelled texts in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import byte_values, scramble, text_slices, word_hashes
from starloom.sources.tables import read_table

WORD_BITS = 20
CONTEXT_BITS = 24
FOLDS = 3
LEAST_DISCOUNT = 4.0
SAME_FACTOR = 7.5
THRESHOLD = 0.3
# The models learn from at most about this many labelled texts.
TRAINING_TEXTS = 500_000
# The logistic curve has two parameters; it is fitted on at most this many texts.
CALIBRATION_ROWS = 50_000
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (fold and class, word, preceding word) of each slice, packed into one long."""
    values = byte_values(SEPARATORS)
    for batch in batches:
        group = batch.column("group").to_numpy().astype(np.uint64)
        for first, data, offsets in text_slices(batch.column("text")):
            words, bounds = word_hashes(data, offsets, values)
            before = np.roll(words, 1)
            before[bounds[:-1][bounds[:-1] < len(words)]] = 0  # the start of a text is a context of its own
            groups = np.repeat(group[first:first + len(bounds) - 1], np.diff(bounds))
            packed = (groups << np.uint64(WORD_BITS) | words >> np.uint64(64 - WORD_BITS)) << np.uint64(CONTEXT_BITS)
            packed |= scramble(before) >> np.uint64(64 - CONTEXT_BITS)
            yield pa.record_batch({"packed": np.unique(packed).astype(np.int64)})


def continuation_counts(labelled: DataFrame) -> np.ndarray:
    """Distinct contexts by (fold, class, word hash) of the rows of ``text, fold, label``."""
    packed = labelled.select("text", (F.col("fold") * 2 + F.col("label")).cast("int").alias("group"))
    pairs = packed.mapInArrow(_contexts, "packed long").distinct()
    key = F.shiftright("packed", CONTEXT_BITS)
    group, word = F.shiftright(key, WORD_BITS), key.bitwiseAND((1 << WORD_BITS) - 1).cast("int")
    counts = pairs.groupBy(word.alias("word")).agg(
        *[F.count_if(group == g).cast("int").alias(f"g{g}") for g in range(2 * FOLDS)]).toArrow()
    out = np.zeros((2 * FOLDS, 1 << WORD_BITS))
    for g in range(2 * FOLDS):
        out[g, counts["word"].to_numpy()] = counts[f"g{g}"].to_numpy()
    return out.reshape(FOLDS, 2, -1)


def log_ratio(counts: np.ndarray, toxic_texts: int) -> np.ndarray:
    """Per word hash, log P(word | toxic) - log P(word | ordinary), from (class, word) counts.

    The toxic discount grows with the square root of the number of toxic texts,
    as the counts that words reach by chance do; the ordinary one is in
    proportion. Words whose two probabilities are within ``SAME_FACTOR`` of each
    other count as common to both classes: such differences come from topic and
    language, and over a long text they would drown a few toxic words.
    """
    shared = counts.sum(axis=0) + 0.5
    shared /= shared.sum()
    totals = np.maximum(counts.sum(axis=1), 1.0)
    logs = []
    for count, total in zip(counts, totals):
        taken = np.minimum(count, max(LEAST_DISCOUNT, 0.25 * toxic_texts ** 0.5) * total / totals[1])
        logs.append(np.log((count - taken + max(taken.sum(), 0.75) * shared) / total))
    ratio = logs[1] - logs[0]
    return np.where(np.abs(ratio) < np.log(SAME_FACTOR), 0.0, ratio).astype(np.float32)


def _evidence(ratios: np.ndarray) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Log ratio per hundred words of a text, by the model its row names; 0 for a text without words."""
    values = byte_values(SEPARATORS)

    def score(texts: pa.Array, models: pa.Array) -> pa.Array:
        out, model = np.zeros(len(texts)), models.to_numpy()
        for first, data, offsets in text_slices(texts):
            words, bounds = word_hashes(data, offsets, values)
            rows = np.repeat(model[first:first + len(bounds) - 1], np.diff(bounds))
            total = np.append(0.0, np.cumsum(ratios[rows, words >> np.uint64(64 - WORD_BITS)], dtype=np.float64))
            out[first:first + len(bounds) - 1] = 100 * (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
        return pa.array(out)

    return score


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """(slope, offset) of the most likely logistic curve, the slope lightly shrunk and never negative."""
    rows, beta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag([1e-3, 1e-3])
        step = np.linalg.solve(hessian, rows.T @ (y - p) - 1e-3 * beta)
        beta += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(beta[0]), 0.0), float(beta[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame, calibration_rows: int = CALIBRATION_ROWS,
                   text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: the probability that ``text`` is toxic.

    ``labelled`` has ``doc_id, text, label`` (1 toxic, 0 ordinary) and is all
    that the models learn from; rows with a null label or text are left out.
    Null and empty texts, and all texts when there are no labelled ones, get the
    score of a text without evidence. Every row and column of ``docs`` is kept;
    a column already named ``score`` is replaced.
    """
    known = (labelled.where("text is not null and label in (0, 1)")
             .select("doc_id", "text", F.col("label").cast("int").alias("label"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")))
    counts = continuation_counts(known)
    toxic, texts = np.zeros(FOLDS, int), 0
    for row in known.groupBy("fold").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect():
        toxic[row["fold"]] = row["toxic"]
        texts += row["n"]
    # Model f has not seen fold f; the last model has seen all folds.
    everything = counts.sum(axis=0)
    ratios = np.stack([log_ratio(everything - counts[f], toxic.sum() - toxic[f]) for f in range(FOLDS)]
                      + [log_ratio(everything, toxic.sum())])
    evidence = F.arrow_udf(_evidence(ratios), "double")
    share = calibration_rows / max(texts, 1)
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20))
    seen = sample.select(evidence("text", "fold").alias("x"), "label").toArrow()
    # One ordinary text without evidence keeps the curve low where labels are missing.
    slope, offset = fit_logistic(np.append(seen["x"].to_numpy(), 0.0), np.append(seen["label"].to_numpy(), 0))
    x = evidence(F.col(text), F.lit(FOLDS))
    return docs.withColumn(score, 1 / (1 + F.exp(-(F.lit(slope) * x + F.lit(offset)))))


def with_labels(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """``doc_id, text, label`` of the documents that ``labels`` marks as toxic or not.

    Takes about ``most`` labels, chosen by a hash of the id, or all if there are
    fewer. That bounds what is broadcast, so that no text is shuffled.
    """
    marks = labels.where("toxic is not null").select("doc_id", F.col("toxic").alias("label"))
    share = most / max(marks.count(), 1)
    sample = marks.where(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1 << 20)) < share * (1 << 20))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is never learnt from, to measure the score on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, with_labels(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
