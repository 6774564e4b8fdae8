"""Tokenizing whole corpora with the ``tokenizers`` library.

A byte-level BPE tokenizer first splits a text into pieces and encodes each by
itself, so a text can be cut wherever such a piece must end and each distinct
cut-out encoded once.  A piece always ends

* before an ASCII space that follows a character other than white space, and
* between an ASCII letter and ASCII punctuation.

The tokenizer's added tokens, such as the end of a text, keep their own id
where a text contains them, so each is a cut-out of its own.

Most cut-outs of a batch have been seen before and cost a dictionary lookup.
Most new ones are a single word of ASCII letters.  No piece ends inside them, so
they go straight to the tokenizer's BPE model, which takes less than half the time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# Distinct cut-outs that a worker keeps encoded; beyond it starts anew.
CACHED = 1_000_000

_CLASS = np.zeros(256, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = 1  # white space
_CLASS[[*range(65, 91), *range(97, 123)]] = 2  # letters
_CLASS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3  # punctuation
_WORD = re.compile(rb" ?[A-Za-z]+")
SPACE = "\u0120"  # how a byte-level model writes a space
# First bytes of UTF-8 characters among which there is other white space.
_WIDE_2, _WIDE_3 = 0xC2, (0xE1, 0xE3)


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def cut_points(text: np.ndarray, starts: np.ndarray, added: re.Pattern | None = None) -> np.ndarray:
    """Ascending positions at which ``text`` can be cut, ``starts`` included.

    ``text`` holds the bytes of all texts in a row and ``starts`` where each
    begins, with the total length last.  What ``added`` matches within one text
    is cut out whole.
    """
    cut = np.zeros(len(text) + 1, bool)
    kind = _CLASS[text]
    cut[1:-1] = (kind[:-1] == 2) & (kind[1:] == 3)
    space = np.flatnonzero(text[3:] == 32) + 3
    lead = text[space - 3]
    cut[space[(kind[space - 1] != 1) & (text[space - 2] != _WIDE_2)
              & ((lead < _WIDE_3[0]) | (lead > _WIDE_3[1]))]] = True
    data = text.tobytes() if added else b""
    if added and added.search(data):
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            for match in added.finditer(data, begin, end):
                cut[match.start():match.end()] = False
                cut[[match.start(), match.end()]] = True
    cut[starts] = True
    return np.flatnonzero(cut)


class CachedEncoder:
    """Encodes batches of texts; equal to encoding each text on its own."""

    def __init__(self, path: str, cached: int = CACHED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        names = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()),
                       key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, names)).encode()) if names else None
        self.direct = self.tokenizer.normalizer is None and not any(_WORD.fullmatch(n.encode()) for n in names)
        self.cached = cached
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.start = np.zeros(1, np.int64)  # of each slot's ids; the last is where they end
        self.ids = np.zeros(0, np.uint32)

    def _encode_new(self, pieces: list[bytes]) -> list[list[int]]:
        """Each piece's ids."""
        words = [self.direct and _WORD.fullmatch(p) is not None for p in pieces]
        others = iter(self.tokenizer.encode_batch_fast(
            [p.decode() for p, word in zip(pieces, words) if not word], add_special_tokens=False))
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(p.decode().replace(" ", SPACE))] if word else next(others).ids
                for p, word in zip(pieces, words)]

    def _slots_of(self, pieces: list[bytes]) -> np.ndarray:
        if len(self.slots) + len(pieces) > self.cached:
            self._forget()
        new = [p for p in pieces if p not in self.slots]
        if new:
            found = self._encode_new(new)
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, np.fromiter(
                (i for ids in found for i in ids), np.uint32, int(lengths.sum()))])
        return np.fromiter(map(self.slots.get, pieces, repeat(-1)), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (total last).

        Null counts as an empty text.
        """
        texts = texts.fill_null("").cast(pa.large_binary())
        texts = pa.concat_arrays([texts])
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        text = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data and at[-1] else np.zeros(0, np.uint8)
        at = at - at[0]
        if not len(text):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        cuts = cut_points(text, at, self.added)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
            None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(text))]).dictionary_encode()
        distinct = pieces.dictionary.buffers()[2].to_pybytes()
        edges = np.frombuffer(pieces.dictionary.buffers()[1], np.int64)[:len(pieces.dictionary) + 1].tolist()
        slots = self._slots_of([distinct[a:b] for a, b in zip(edges, edges[1:])])[pieces.indices.to_numpy()]
        length = (self.start[1:] - self.start[:-1])[slots]
        ends = np.cumsum(length)
        source = np.repeat(self.start[slots] - (ends - length), length) + np.arange(ends[-1])
        return self.ids[source], np.concatenate([[0], ends])[np.searchsorted(cuts, at)]


@lru_cache(maxsize=1)
def encoder(path: str, cached: int = CACHED) -> CachedEncoder:
    """This process's encoder for a tokenizer file."""
    return CachedEncoder(path, cached)


def in_slices(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of consecutive slices with about ``max_bytes`` each."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    number = np.cumsum(lengths, dtype=np.int64) // max_bytes
    starts = np.concatenate([[0], np.flatnonzero(np.diff(number)) + 1, [len(texts)]])
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b > a:
            yield a, texts.slice(a, b - a)
