"""Token ids of whole texts by a tokenizer file, with repeated words encoded once.

Byte-pair tokenizers first split a text at white space, so the ids of a text are
those of its words in order. A batch is cut before white space, each distinct
word is given to the tokenizer once, and the ids are put together by position.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickwise.llm.arrays import text_bytes

KNOWN_WORDS = 800_000  # distinct words an encoder remembers before it starts afresh
JOINED_WORDS = 100_000  # distinct words encoded at a time

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_STOP = np.isin(_BYTES, list(b",.;:!?)"))

_encoders: dict[str, "TextEncoder"] = {}


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoder(tokenizer_json: bytes, key: str) -> "TextEncoder":
    """The encoder of this Python worker for a tokenizer, made on first use."""
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


class TextEncoder:
    """Encodes Arrow arrays of texts, as a plain call of the tokenizer does."""

    def __init__(self, tokenizer_json: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._starts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of each text in it."""
        data, offsets = text_bytes(texts)
        cuts = _word_cuts(data, offsets)
        words = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        codes = self._codes(words.dictionary.to_pylist())[words.indices.to_numpy()]
        sizes = self._sizes[codes]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.repeat(self._starts[codes] - (ends - sizes), sizes) + np.arange(total)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(cuts, offsets)]

    def _codes(self, words: list[str]) -> np.ndarray:
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        known = self._known
        fresh = [w for w in words if w not in known]
        joinable = [w for w in fresh if w[0] in " \n" and "!" <= w[-1] <= "~"]
        for at in range(0, len(joinable), JOINED_WORDS):
            self._learn(joinable[at : at + JOINED_WORDS], *self._encode_joined(joinable[at : at + JOINED_WORDS]))
        rest = [w for w in fresh if w not in known]
        own = self._tokenizer.encode_batch(rest, add_special_tokens=False)
        self._learn(rest, [i for e in own for i in e.ids], [len(e.ids) for e in own])
        return np.array([known[w] for w in words], np.int64)

    def _encode_joined(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode words as texts of many words, and find by their offsets which tokens belong to which."""
        ids: list[int] = []
        sizes = []
        groups = [words[i : i + 50] for i in range(0, len(words), 50)]
        for group, encoded in zip(groups, self._tokenizer.encode_batch(["".join(g) for g in groups], add_special_tokens=False)):
            ids += encoded.ids
            ends = np.cumsum([len(w) for w in group])
            owner = np.searchsorted(ends, [end for _, end in encoded.offsets])
            sizes.append(np.bincount(owner, minlength=len(group)))
        return ids, np.concatenate(sizes)

    def _learn(self, words: list[str], new_ids: list[int], new_sizes: list[int] | np.ndarray) -> None:
        ids, sizes = np.array(new_ids, np.uint32), np.array(new_sizes, np.int64)
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._ids = np.concatenate([self._ids, ids])
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))


def _word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut: at texts, before a space or line break that follows a plain character,
    and before a comma, full stop or the like that follows a letter A to Z.

    Behind a character that may itself be white space (beyond ASCII, such as a
    no-break space) there is no cut, as tokenizers treat a run of white space
    as a whole.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        before = data[:-1]
        plain = (before > 32) & (before < 127)
        second = (before[1:] >= 128) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        plain[1:] |= second
        cut[1:-1] = plain & ((data[1:] == 32) | (data[1:] == 10)) | _LETTER[before] & _STOP[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut).astype(np.int64)
