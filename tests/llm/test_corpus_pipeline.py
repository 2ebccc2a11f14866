"""Stages of the corpus pipeline. All documents are made up for the tests."""

from collections import Counter

import corpus_pipeline
from starloom.llm import mixing, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_every_document_marked_as_toxic_goes(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, str(i / 10), "en", "a", 3) for i in range(10)], SCHEMA)
    spark.createDataFrame([], "doc_id long, quality double, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(toxicity, "score_toxicity",
                        lambda docs, labelled, score: docs.withColumn(score, docs["text"].cast("double")))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in kept.collect()) == [i for i in range(10) if i / 10 < toxicity.THRESHOLD]


def test_one_of_each_group_of_near_copies_stays(spark):
    rows = [(5, "the same few words"), (5, "the same few words"), (3, "The same few words"), (None, "the same few words"),
            (None, "only here"), (None, "only there"), (7, None), (7, None), (5, "something else")]
    docs = spark.createDataFrame([(i, text, "en", "a", 3) for i, text in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in kept.collect()) == Counter([rows[2], *rows[4:]])


def test_the_mix_meets_its_targets_with_null_and_repeated_ids(spark):
    rows = [(None if i % 3 == 0 else i % 50, f"word{i} " * 20, "en", "ab"[i % 2], 3) for i in range(1200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = Counter()
    for row in corpus_pipeline.mix(spark, docs, "").collect():
        taken[row.source] += len(row.text.split())
    targets = {row.source: row.target for row in mixing.mix_sources(docs).collect()}
    assert all(abs(taken[source] - target) <= 20 for source, target in targets.items())
