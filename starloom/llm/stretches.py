"""Tokenize many texts at once, each distinct stretch of text only once.

A stretch reaches from the start of a run of spaces to the start of the next
one. Tokenizers that keep a space with the word after it, or drop it, never join
characters across such a start, so a text's ids are those of its stretches in
turn. Most stretches are words that occur again and again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

# Longer stretches are not remembered. A remembered one takes about 150 bytes.
REMEMBERED_BYTES = 48
REMEMBERED = 1 << 18
# So many new words are tokenized as one text, if the tokenizer marks where words end.
WORDS_AT_ONCE = 16


def stretch_starts(data: np.ndarray, offsets: np.ndarray, split_marks: bool = False) -> np.ndarray:
    """Where stretches begin in texts laid end to end: at texts and at runs of spaces.

    A space between two characters beyond ASCII starts none, as either may be
    white space too. With ``split_marks``, line breaks start stretches as well, and
    so does a sentence mark after a letter or digit.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    solid = (data > 32) & (data < 127)
    starts = np.zeros(len(data), bool)
    starts[1:] = (data[1:] == 32) & (solid[:-1] | (data[:-1] > 127) & np.append(solid[2:], False))
    if split_marks:
        starts[1:] |= (data[1:] == 10) & solid[:-1] | _MARK[data[1:]] & _ALPHANUMERIC[data[:-1]]
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(starts)


_MARK = np.isin(np.arange(256), list(b".,;:!?"))
_ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])


def _cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of ``ids`` in pieces that end before each of ``ends``."""
    data, ends = ids.astype(np.uint32, copy=False).tobytes(), (4 * ends).tolist()
    return [data[begin:end] for begin, end in zip([0, *ends], ends)]


def _joined(encoded: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(all ids in turn, where each text's ids end)"""
    return np.fromiter(chain.from_iterable(encoded), np.uint32), np.cumsum([len(ids) for ids in encoded], dtype=np.int64)


def words_at_once(tokenize: Callable[[list[str]], Sequence[Sequence[int]]], ends_word: np.ndarray) -> Callable[[list[str]], list[bytes]]:
    """Ids of stretches, with words tokenized several to a text and told apart by the ids that end a word.

    ``ends_word`` tells this of every id. Texts with more or fewer such ids than
    words are tokenized again, word by word.
    """
    def encode(stretches: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(stretches)
        words = [k for k, s in enumerate(stretches) if s[0] == " " and s[1:].isalpha()]
        groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        ids, ends = _joined(tokenize(["".join([stretches[k] for k in group]) for group in groups]))
        last = np.flatnonzero(ends_word[ids]) + 1
        begin, end = np.searchsorted(last, np.append(0, ends[:-1]), "right"), np.searchsorted(last, ends, "right")
        pieces = _cut(ids, last)
        for group, first, after in zip(groups, begin.tolist(), end.tolist()):
            if after - first == len(group):
                for k, piece in zip(group, pieces[first:after]):
                    out[k] = piece
        rest = [k for k, piece in enumerate(out) if not piece]
        for k, piece in zip(rest, _cut(*_joined(tokenize([stretches[k] for k in rest])))):
            out[k] = piece
        return out

    return encode


class StretchTokenizer:
    """Ids of texts by ``tokenize``, which takes a list of texts and returns each one's ids as bytes of 32-bit numbers.

    ``split_marks`` suits tokenizers that keep words and sentence marks apart.
    Between one and two times ``remembered`` stretches are kept with their ids.
    """

    def __init__(self, tokenize: Callable[[list[str]], list[bytes]], split_marks: bool = False,
                 remembered: int = REMEMBERED):
        self.tokenize, self.split_marks, self.remembered = tokenize, split_marks, remembered
        # Stretches met since the last change of memory, and those met before it.
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encoded(self, stretches: list[bytes]) -> list[bytes]:
        found = list(map(self.recent.get, stretches))
        missed = [k for k, ids in enumerate(found) if ids is None]
        for k in missed:
            found[k] = self.older.get(stretches[k])
        new = [k for k in missed if found[k] is None]
        for k, ids in zip(new, self.tokenize([stretches[k].decode(errors="replace") for k in new])):
            found[k] = ids
        if len(self.recent) > self.remembered:
            self.older, self.recent = self.recent, {}
        self.recent.update((stretches[k], found[k]) for k in missed if len(stretches[k]) <= REMEMBERED_BYTES)
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in turn, where each text's ids begin and end) for texts laid end to end."""
        begin = stretch_starts(data, offsets, self.split_marks)
        if not len(begin):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        bounds = pa.py_buffer(np.append(begin, len(data)).astype(np.int64))
        parts = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        encoded = self._encoded(parts.dictionary.to_pylist())
        size = np.fromiter(map(len, encoded), np.int64) // 4
        ids, which = np.frombuffer(b"".join(encoded), np.uint32), parts.indices.to_numpy()
        each = size[which]
        total = np.append(0, np.cumsum(each))
        out = ids[np.repeat((np.cumsum(size) - size)[which] - total[:-1], each) + np.arange(total[-1])]
        return out, total[np.searchsorted(begin, offsets)]


@lru_cache(maxsize=4)
def json_tokenizer(definition: str, special_as_text: bool = False, remembered: int = REMEMBERED) -> StretchTokenizer:
    """The tokenizer that a ``tokenizers`` JSON file defines, one per Python worker; adds no special tokens.

    With ``special_as_text``, the strings of special tokens inside a text are ordinary text.
    """
    import os

    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = special_as_text

    def tokenize(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return StretchTokenizer(lambda texts: _cut(*_joined(tokenize(texts))), split_marks=True, remembered=remembered)
    vocab = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocab.values()) + 1, bool)
    ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
    return StretchTokenizer(words_at_once(tokenize, ends_word), split_marks=True, remembered=remembered)


@lru_cache(maxsize=4)
def piece_tokenizer(model: bytes, remembered: int = REMEMBERED) -> StretchTokenizer:
    """The tokenizer of a SentencePiece model file's bytes, for texts that begin with the space it would add."""
    import sentencepiece
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    space = [processor.piece_to_id("\u2581")]  # the library adds no space to an empty text

    def tokenize(texts: list[str]) -> list[bytes]:
        encoded = processor.encode([t[1:] for t in texts], num_threads=1) if texts else []
        return _cut(*_joined([ids or space for ids in encoded]))

    return StretchTokenizer(tokenize, remembered=remembered)
