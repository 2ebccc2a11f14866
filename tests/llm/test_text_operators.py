"""Text operators against brute force. All texts are made up for the tests."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm import licences, line_dedup, shingle_join, toxicity

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_dropped string, sign long"


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "ÉTÉ", "x" * 300]
    base = [rng.choice(vocabulary) for _ in range(120)]
    texts = [None, "", " \t\n", "one", "One", "a b c d", "a b c d e", "A b c d e", "a b c d f"]
    for k in range(60):  # near copies at many distances, around the threshold too
        words = list(base)
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words) if k % 2 else "\n".join([" ".join(words[:60]), " ".join(words[60:])]))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([5, 30, 900]))) for _ in range(40)]
    texts += texts[10:14] + [" ".join(base[:50] + [rng.choice(vocabulary) for _ in range(50)]) for _ in range(20)]
    return [(i * 3 + 1, text, "clash", 7) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(5)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(docs):
    sets = {row[0]: shingles(row[1]) for row in made_up_texts()}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, two = sorted((root(a), root(b)))
                label[two] = one
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in shingle_join.link_documents(docs).collect()}
    assert found == {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_copies_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shingle_join.link_documents(empty).collect() == []


def expected_lines(rows, least):
    first, out = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        keep = []
        lines = (text or "").split("\n")
        for line in lines:
            key = line.strip(" \t\n\x0b\x0c\r").translate(FOLD)
            if len(key) < least or first.setdefault(key, doc_id) == doc_id:
                keep.append(line)
        out[doc_id] = (len(lines), len(lines) - len(keep), "\n".join(keep))
    return out


def test_repeated_lines_equal_brute_force(spark):
    lines = ["short", "0123456789", " 0123456789\t", "ÀBCDEFGHIJ", "àbcdefghij", "ABCDEFGHIJK", "abcdefghijk", "", "日本語日本語日本語日", "only here"]
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 12))), "clash", 1) for i in range(200)]
    rows += [(500, None, None, None), (501, "", None, None), (502, "\n\n", None, None), (503, "0123456789\n" * 5000, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    bitmaps = line_dedup.keep_bitmaps(docs)
    kept = line_dedup.apply_bitmaps(docs, bitmaps)
    assert kept.columns == ["doc_id", "text", "n_dropped", "sign", "n_lines"]
    found = {row.doc_id: (row.n_lines, row.n_dropped, row.text or "") for row in kept.collect()}
    assert found == expected_lines(rows, 10)


def test_lines_with_null_ids_stay(spark):
    docs = spark.createDataFrame([(None, "a common line"), (1, "a common line"), (2, "a common line")], "doc_id long, text string")
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    assert sorted((row.doc_id or 0, row.text) for row in kept.collect()) == [(0, "a common line"), (1, "a common line"), (2, "")]


def test_toxic_words_are_learnt(spark):
    # Harmless stand-ins for toxic words; the rest is random.
    rng, rows = random.Random(1), []
    for i in range(4200):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(rng.randint(20, 120))]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["Grumblefoot", "snarkwort,", "BLISTERGOB"])
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(9000, None, 0), (9001, "", 0), (9002, "word " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = toxicity.score_toxicity(docs.where("doc_id >= 3000"), docs.where("doc_id < 3000")).collect()
    assert len(scored) == 1203 and all(0 <= row.score <= 1 for row in scored)
    right = sum((row.score >= 0.3) == bool(row.label) for row in scored)
    assert right >= 0.97 * len(scored)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "anything"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    assert all(row.score < 0.3 for row in toxicity.score_toxicity(docs, none).collect())


def test_licence_notices(spark):
    rows = [(1, "Some words.\nLicensed under the Apache License, Version 2.0.\nMore words."),
            (2, "licensed UNDER the apache license version 2.0"), (3, "The licence was revoked in the end."),
            (4, None), (5, ""), (6, "Released under\nthe MIT License"), (7, "under the tree " * 10_000),
            (8, "This work is licensed under the GNU General Public License, version 3.")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.line, row.licence) for row in found} == {
        (1, 1, "Apache-2.0"), (2, 0, "Apache-2.0"), (6, None, "MIT"), (8, 0, "GPL-3.0")}


def test_licence_score_is_the_dice_coefficient(spark):
    def pairs(text):
        words = re.findall(r"[a-z0-9]+", text.lower())
        return set(zip(words, words[1:]))

    text = "This great work is licensed under the GNU General Public License, version 3."
    row = licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    notice = pairs(licences.NOTICES["GPL-3.0"][0])
    assert row.dice == pytest.approx(2 * len(pairs(text) & notice) / (len(pairs(text)) + len(notice)))
