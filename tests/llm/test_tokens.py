"""Token files and alignments against the tokenizer libraries. Texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm import token_alignment, token_files
from starloom.llm.stretches import words_at_once
from starloom.session import scratch_path

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS, PIECES = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", " ", " the", "\x0b", "'s", "1", "日", "😀", ".", ",", "́", " ", "Σ",
             "\x85", "\r\n", "<|endoftext|>", "▁", " Word", "ing"]
    return ([None, "", " ", "    ", "word " * 30_000, "x" * 5000, " a  "]
            + ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)])


def test_pack_and_unpack():
    rng = np.random.default_rng(2)
    for width, high in ((1, 256), (2, 1 << 16), (3, 1 << 24), (4, 1 << 32)):
        for n in (0, 1, 8, 1003):
            ranks = np.where(rng.random(n) < 0.5, rng.integers(0, 256, n), rng.integers(0, high, n)).astype(np.uint32)
            control, coded = token_files.pack(ranks, width)
            assert (token_files.unpack(control, coded, n, width) == ranks).all()


def test_new_words_are_tokenized_together():
    calls, ends_word = [], np.arange(300) < 100

    def tokenize(batch):
        """Ids of characters, lower for the last of a word; the made-up letter ß ends a word inside one."""
        calls.append(len(batch))
        return [[ord(c) % 100 + (0 if c == "ß" or i == len(w) - 1 else 100) for w in t.split() for i, c in enumerate(w)]
                for t in batch]

    stretches = [" " + "abc"[:i % 3 + 1] + "xyz"[i % 2:] for i in range(400)] + ["ab", " a1", "\nab", " aßb", "  ", " b"]
    want = [np.array(ids, np.uint32).tobytes() for ids in tokenize(stretches)]
    calls.clear()
    assert words_at_once(tokenize, ends_word)(stretches) == want
    assert sum(calls) < 50


def test_token_files_give_back_the_ids_in_order(spark, texts):
    ids = [*range(len(texts))]
    random.Random(3).shuffle(ids)
    rows = [(i, texts[i], 0) for i in ids] + [(None, "no id", 0), (3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    path = scratch_path(spark, "token-test")
    token_files.write_tokens(token_files.tokenize(docs, WORDS), path)
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *sorted([*ids, 3])]
    library, at = Tokenizer.from_file(WORDS), 0
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        want = library.encode(text, add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (at, len(want), want)
        at += len(want)


def test_token_files_of_no_documents(spark):
    path = scratch_path(spark, "token-test")
    token_files.write_tokens(token_files.tokenize(spark.createDataFrame([], "doc_id long, text string"), WORDS), path)
    assert token_files.read_tokens(spark, path).count() == 0


def groups_of(text, byte_tokenizer, pieces, tables):
    """Aligned groups by walking both lists of tokens side by side; None if either loses bytes."""
    sides = byte_tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    if any(b"".join(table[i] for i in ids) != (" " + text).encode() for table, ids in zip(tables, sides)):
        return None
    groups, at, covered, open_ = [], [0, 0], [0, 0], ([], [])
    while at[0] < len(sides[0]) or at[1] < len(sides[1]):
        side = 0 if covered[0] <= covered[1] else 1
        token = sides[side][at[side]]
        open_[side].append(token)
        covered[side] += len(tables[side][token])
        at[side] += 1
        if covered[0] == covered[1]:
            groups.append(open_)
            open_ = ([], [])
    return groups


def test_alignment(spark, texts):
    byte_tokenizer, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_tokenizer.encode_special_tokens = True
    with open(BYTES, encoding="utf-8") as a, open(PIECES, "rb") as b:
        tables = token_alignment.byte_level_tokens(a.read()), token_alignment.piece_tokens(b.read())
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    aligned = token_alignment.align_texts(docs, BYTES, PIECES).cache()
    counts = Counter()
    for row in aligned.collect():
        groups = groups_of(texts[row.doc_id], byte_tokenizer, pieces, tables) if texts[row.doc_id] else None
        links = Counter((a, b) for left, right in groups or [] for a in left for b in right)
        counts.update(links.keys())
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups or [])
        assert {(a, b): n for a, b, n in row.links} == links
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups or []), sum(len(b) for _, b in groups or []))
        assert (row.n_groups, row.n_links) == (len(groups or []), links.total())
    found = token_alignment.pair_counts(aligned).collect()
    assert {(r.a, r.b): r.n_docs for r in found} == counts
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a in {a for a, _ in counts}}
    assert all(r.best == (r.n_docs == most[r.a]) for r in found)
