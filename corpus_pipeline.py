"""Prepare a document corpus for language-model training.

Five stages run in turn over the ``documents`` table: toxic documents go, lines
that earlier documents hold go, one document of each group of near copies stays,
the sources are mixed to their target weights, and the result is encoded as
piece ids. Each stage takes and returns the columns of ``documents``; only the
last returns ids. Every stage's result is written as Parquet before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import line_dedup, mixing, pieces, shingle_join, toxicity
from starloom.operators.joins import broadcast_if_small
from starloom.operators.keys import freeze, unique_key
from starloom.sources.tables import read_table

# Tells rows apart whose ids are null or repeated.
ROW = "__row"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the models, trained on the labelled ones among them, do not find toxic."""
    labels = read_table(spark, sf_dir, "labels")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.with_labels(docs, labels), score="__toxicity")
    # A score depends on the text alone. Only digests leave this step, so that no task holds texts for
    # scoring and for writing at once.
    digest = F.coalesce(F.sha2("text", 256), F.lit(""))
    toxic = freeze(scored.where(F.col("__toxicity") >= toxicity.THRESHOLD).select(digest.alias("__digest")).distinct(), "toxic-texts")
    return docs.join(broadcast_if_small(toxic), digest == toxic["__digest"], "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id holds."""
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Rows are told apart by a key of their own, because ids may be null or repeated.
    """
    keyed = unique_key(docs, ROW)
    linked = (shingle_join.link_documents(keyed, doc_id=ROW).select(F.col("doc_id").alias(ROW), "component_id")
              .join(keyed.select(ROW, "doc_id"), ROW))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    groups = linked.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = linked.join(groups, "component_id").where(F.col(ROW) != F.col("first")).select(ROW)
    return keyed.join(copies, ROW, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix draws, once per copy, grouped by output shard and shuffled within it."""
    keyed = unique_key(docs, ROW)
    drawn = mixing.mix_sources(keyed, row_key=ROW).select(F.col("row").alias(ROW), F.explode("shards").alias("shard"), "place")
    return (keyed.join(drawn, ROW).repartitionByRange("shard", "place")
            .sortWithinPartitions("shard", "place").select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as piece ids: ``doc_id, source, ids``."""
    model = pieces.PieceModel.load(pieces.default_model())
    return pieces.encode_pieces(docs.select("doc_id", "source", "text"), model).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus, after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, sf_dir), name)
    return docs
