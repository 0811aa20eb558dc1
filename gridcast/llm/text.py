"""Words, word shingles and token ids of whole Arrow batches of texts, computed with numpy.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased. Nothing here
loops over characters or words in Python; only documents are looped over, where unavoidable.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20
NEW_WORDS = 10_000            # that are encoded in one call

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES = np.random.default_rng(20240607).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = _BYTE_VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C17
_POSITION = np.random.default_rng(7).integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(20, (n - 1).bit_length())
        _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, dtype=np.uint64)], dtype=np.uint64)
                      for b in (_BASE, pow(_BASE, -1, 2**64))]
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(data, offsets) of a string column: text i is data[offsets[i]:offsets[i + 1]]; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] if len(column) \
        else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a column into runs of whole texts of about `limit` bytes: (first, end, data, offsets)."""
    data, offsets = text_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each text, with the total at the end)."""
    solid = ~_IS_SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever it stands."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * inverse[starts])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A shingle is k words in a row; a text of fewer words is one shingle, and one without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    padded = np.r_[words, np.zeros(k, dtype=np.uint64)]
    rolled = padded[:len(words)] * _POSITION[0]
    for j in range(1, k):
        rolled += padded[j:len(words) + j] * _POSITION[j]
    rolled = mix64(rolled)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= k:
            h = np.sort(rolled[a:b - k + 1])
            out.append(h if len(h) == 1 or (h[1:] != h[:-1]).all() else h[np.r_[True, h[1:] != h[:-1]]])
        elif b > a:
            short = (words[a:b] * _POSITION[:b - a]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix64(short + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


_WORD_STARTS = re.compile(r"(?<=\S)(?: (?=\S)|(?=\s))")
_ODD_SPACES = re.compile(r"\s\s")


class TokenEncoder:
    """Token ids of texts by a byte-level BPE file of the tokenizers library.

    Byte-level BPE never merges across the start of a word, so each distinct word is encoded once,
    together with the white space before it, and its ids are looked up afterwards. A word that follows
    a single space is known by its letters alone. The memory of known words is bounded: once half of it
    is full, the other half is given up, so words that come back in time stay known. Strings that look
    like special tokens count as plain text.
    """

    def __init__(self, path: str, known_words: int = 500_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known_words = known_words
        self.forget()
        self.line_break = self._plain(["\n"])[0][0]

    def forget(self) -> None:
        """Empties the memory of known words."""
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encodes new words, many to a call: a line break between two words is always one id of its own."""
        spaced, lines, odd = [], [], []
        for w in words:
            if not w or w[-1].isspace() or "\n" in w[1:]:
                odd.append(w)
            elif w[0].isspace():
                (lines if w[0] == "\n" and not w[1].isspace() else odd).append(w)
            else:
                spaced.append(w)
        for word, ids in zip(odd, self._plain([w if w[:1].isspace() else " " + w for w in odd]), strict=True):
            self.ids[word] = np.array(ids, dtype="<u4").tobytes()
        for same, between, skip in ((spaced, "\n ", 4), (lines, "", 0)):
            groups = [same[i:i + 40] for i in range(0, len(same), 40)]
            for group, ids in zip(groups, self._plain([between[1:] + between.join(g) for g in groups]), strict=True):
                ids = np.array(ids, dtype="<u4")
                cuts = (np.flatnonzero(ids[1:] == self.line_break) * 4 + 4).tolist()
                coded = ids.tobytes()
                for word, a, b in zip(group, [0, *(c + skip for c in cuts)], [*cuts, len(coded)], strict=True):
                    self.ids[word] = coded[a:b]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null reads as empty."""
        parts = [_WORD_STARTS.split(t) if _ODD_SPACES.search(t) else t.replace("\n", " \n").split(" ")
                 for t in (t or "" for t in texts)]
        # The first word of a text has no space before it, so it is not one of the known words.
        firsts = [np.array(ids, dtype="<u4").tobytes() for ids in self._plain([p[0] for p in parts])]
        for p in parts:
            del p[0]
        words = set().union(*parts)
        new = words.difference(self.ids)
        if len(self.ids) + len(new) > self.known_words // 2:
            self.ids, self.older, new = {}, self.ids, words
        again = self.older.keys() & new
        self.ids.update(zip(again, map(self.older.__getitem__, again), strict=True))
        new = list(new - again)
        for i in range(0, len(new), NEW_WORDS):
            self._learn(new[i:i + NEW_WORDS])
        known = self.ids.__getitem__
        return [first + b"".join(map(known, p)) for first, p in zip(firsts, parts, strict=True)]


def text_groups(texts: list[str | None], limit: int = 4 * SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts a list of texts into runs of about `limit` characters: (first, end)."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= limit:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)
