"""Sharding, mixing and URL rules on made-up rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm import mixing, sharding, url_filter

SCHEMA = "doc_id long, text string, source string, shard string, size string"


def rows(n=3000):
    out = [(i, None if i % 97 == 0 else "same text" if i % 3 == 0 else f"text {i} " * (i % 40), ["b", "a", None, "é", "c"][i % 5 if i % 2 else 0],
            "clash", None) for i in range(n)]
    return out + [(7, "same text", "a", None, None)] * 3 + [(None, "no id", "a", None, None)]


def test_shards_are_even_and_slots_gapless(spark):
    placed = sharding.assign_shards(spark.createDataFrame(rows(), SCHEMA)).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert len(placed) == 3004 and set(slots) == set(range(8))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_new_shard_moves_few_rows(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    before = {row.doc_id: row.shard for row in sharding.assign_shards(docs, 8).collect()}
    after = {row.doc_id: row.shard for row in sharding.assign_shards(docs, 9).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)


def test_shards_of_nothing(spark):
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def targets(sizes, weights=(5, 2, 1), share=1.5):
    """Targets by handing out the excess again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, out, free = share * sum(sizes.values()), dict.fromkeys(names, 0.0), set(names)
    while left > 1e-9 and free:
        unit, left = left / sum(weight[n] for n in free), 0.0
        for n in list(free):
            out[n] += unit * weight[n]
            if out[n] >= 2 * sizes[n]:
                left += out[n] - 2 * sizes[n]
                out[n] = 2.0 * sizes[n]
                free.remove(n)
    return out


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    mixed = mixing.mix_sources(docs).collect()
    sizes, taken = Counter(), Counter()
    for row in mixed:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert row.taken == row["size"] * len(row.shards) <= 2 * row["size"]
    expected = targets(sizes)
    for row in mixed:
        assert abs(row.target - expected[row.source]) < 1e-6 * max(1, row.target)
    assert all(abs(taken[s] - expected[s]) <= 20 for s in sizes)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert Counter(map(str, again)) == Counter(map(str, mixed))
    assert mixing.mix_sources(docs.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_a_very_long_document_leaves_no_gap(spark, seed):
    docs = spark.createDataFrame([(i, f"word{i} " * (50_000 if i == 0 else 20), "a") for i in range(3000)],
                                 "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, share=1.2, seed=seed).collect()
    assert abs(sum(row.taken for row in mixed) - mixed[0].target) <= 20


def test_url_rules_and_learned_verdicts(spark):
    urls = {1: ("https://A.Example.org/es/1?x=1", "a.example.org", "/es/1", "example.org/es/", "block"),
            2: ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
            3: ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
            4: ("http://x.com/fr/#a", "x.com", "/fr/", "com/fr/", "allow"), 5: ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"),
            6: ("x.com/de/", "", "", None, None), 7: (None, "", "", None, None), 8: ("", "", "", None, None),
            9: ("http://a.org", "a.org", "", None, None), 10: ("http://a.net?p=/x/", "a.net", "", None, None),
            11: ("http://y.net/" + "a/" * 5000, "y.net", "/" + "a/" * 5000, None, None)}
    frame = spark.createDataFrame([(k, v[0], "clash") for k, v in urls.items()], "page_id long, url string, host string")
    found = {row.page_id: row for row in url_filter.judge_urls(frame).collect()}
    for k, (_, host, path, rule, verdict) in urls.items():
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict == verdict if verdict else found[k].verdict in ("allow", "block")
    assert url_filter.judge_urls(frame.where("page_id < 0")).count() == 0
