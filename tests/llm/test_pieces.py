"""Piece ids against the sentencepiece library, and exact round trips. Texts are made up."""

import random

import pytest
import sentencepiece

from starloom.llm import pieces


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    alphabet = "abethinr  ABé\n日😀.,1 \x00"
    return (["", " ", "  a  b   ", "Hello world", "x" * 300, "日本語のテキスト" * 40, "the" * 100, "word " * 20_000]
            + ["".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(500)])


def test_ids_equal_the_library_and_decode_back(spark, texts):
    path = pieces.default_model()
    model, library = pieces.PieceModel.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(texts)) + [(-1, None)], "doc_id long, text string")
    rows = (pieces.encode_pieces(docs, model, decoded="decoded").withColumn("back", pieces.piece_text(model, "ids"))).collect()
    for row in rows:
        assert row.back == row.decoded == row.text
        assert row.ids == (None if row.text is None else library.encode(row.text))


def test_stream_commits_the_same_ids(texts):
    path = pieces.default_model()
    model, library = pieces.PieceModel.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in texts[:60]:
        if text and len(text) < 1000:
            assert list(pieces.encode_stream(model, " " + text)) == library.encode(text)


def test_stream_holds_a_bounded_window():
    model = pieces.PieceModel.load(pieces.default_model())
    read = 0

    def endless():
        nonlocal read
        while True:
            read += 1
            yield "theban"[read % 6]

    ids = pieces.encode_stream(model, endless())
    for _ in range(300):
        next(ids)
    assert read < 300 * model.longest
