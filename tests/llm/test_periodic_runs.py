"""Runs against a plain search of all periods. Texts are made up."""

import random

import pytest

from starloom.llm.periodic_runs import periodic_runs, report_runs


def runs_of(words):
    n, runs = len(words), set()
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            smaller = any(all(words[t] == words[t + r] for t in range(i, i + length - r)) for r in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                runs.add((i, length, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "x " * 5000, "x x x x x", "x x x x x x"]
    for _ in range(600):
        words = rng.choices("abcde"[:rng.choice([1, 2, 2, 3, 5])], k=rng.randint(0, 60))
        unit = rng.choices("ab", k=rng.randint(1, 14))
        texts.append("\n".join(words[:20] + (unit * 7)[:rng.randint(0, 90)] + words[20:]))
    return texts + texts[-3:]


def test_runs_and_collapsed_text(spark, texts):
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)] + [(None, "a " * 9, "")],
                                 "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(rows) == len(texts) + 1 and rows[None].collapsed == "a"
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = runs_of(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {k for start, length, q in want for k in range(start + q, start + length)}
        assert [tuple(r) for r in rows[i].runs] == want
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_report_names_the_run_that_repeats_most(spark):
    text = "a b a b a b a b a z c c c c c c c q d d d d d d d"
    row = report_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 10, 7, 1, 7000)
    none = report_runs(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None) and none.runs_sha256 and none.collapsed_sha256
    assert report_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
