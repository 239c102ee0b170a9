"""Word boundaries and word hashes of whole texts, computed on Arrow's string buffers.

Every function works on a run of texts at once, so that the cost of a word is a
few vectorised array steps and no Python object. Two words have the same 64-bit
hash exactly when they are equal after A-Z is lower-cased, up to hash
collisions (one in 2^64 for a pair).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words written as runs of non-blank characters.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that separate words written as letters and digits; all non-ASCII characters count as letters.
NON_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())
#: Texts are handled in runs of about this many bytes, so that the working arrays stay small.
RUN_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of the splitmix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
_VALUES = _EXACT_VALUES.copy()
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_BASE = 0xD6E8FEB86659FD93
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, RUN_BYTES * 2)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            made.append(np.multiply.accumulate(factors))
        _powers = made[0], made[1]
    return _powers[0][:n], _powers[1][:n]


@dataclass(frozen=True)
class Words:
    """The words of a run of texts: hashes, byte positions, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry more than texts: text i has words first[i] to first[i + 1]
    data: np.ndarray
    sums: np.ndarray

    def hash_bytes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hash the ``size`` bytes from each start on."""
        return (self.sums[starts + size] - self.sums[starts]) * _powers_to(len(self.sums))[1][starts]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Split texts into runs of whole texts with about ``run_bytes`` bytes each."""
    bounds = _buffers(texts)[1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + run_bytes, side="right")) - 1)
        yield at, to
        at = to


def hash_words(texts: pa.Array, separators: bytes = BLANKS, cuts: Callable[[np.ndarray], np.ndarray] | None = None,
               exact: bool = False) -> Words:
    """Find and hash the words of all texts; a null text has none. With ``exact``, upper and lower case differ.

    ``cuts`` may mark, for each byte but the first, whether a new word begins there though no separator lies before it.
    """
    data, bounds = _buffers(texts)
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(bounds), np.int64), data, np.zeros(1, np.uint64))
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    inside = in_word[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[bounds] = True
    if cuts:
        edges[1:-1] |= cuts(data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edges[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edges[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    powers, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_EXACT_VALUES if exact else _VALUES)[data] * powers[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), data, sums)


def hash_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``size`` consecutive words within a text.

    Returns the hashes and, as in ``Words.first``, where each text's windows
    begin. A text of fewer words, but not none, has one window: all its words.
    """
    n, counts = len(words.hashes), words.counts
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    if not n:
        return np.zeros(0, np.uint64), first
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled[: n - k] = rolled[: n - k] * np.uint64(_BASE) + words.hashes[k:]
    at = np.arange(first[-1]) - np.repeat(first[:-1], made) + np.repeat(words.first[:-1], made)
    hashes = mix(rolled[at])
    for i in np.flatnonzero((counts < size) & (counts > 0)):
        value = np.uint64(counts[i])
        for h in words.hashes[words.first[i] : words.first[i + 1]]:
            value = np.uint64((int(value) * _BASE + int(h)) & 0xFFFFFFFFFFFFFFFF)
        hashes[first[i]] = mix(np.array([value]))[0]
    return hashes, first


def join_words(words: Words, chosen: np.ndarray) -> pa.Array:
    """For each text its chosen words (one flag for each word), joined by single blanks."""
    at = np.flatnonzero(chosen)
    sizes = words.ends[at] - words.starts[at] + 1  # each word and a blank after it
    data = words.data[np.minimum(spread(words.starts[at], sizes), len(words.data) - 1)] if len(at) else np.zeros(0, np.uint8)
    ends = np.cumsum(sizes)
    data[ends - 1] = 0x20
    edges = np.concatenate([[0], ends])[np.searchsorted(at, words.first)]
    last = edges[1:][edges[1:] > edges[:-1]] - 1  # the blank after a text's last word goes
    offsets = edges - np.searchsorted(last, edges)
    return pa.LargeStringArray.from_buffers(len(words.first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.delete(data, last)))


class HashTable:
    """Finds which of many hashes belong to a smaller, sorted set of keys."""

    BITS = 22

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - self.BITS)
        slots = np.bincount((keys >> self.shift).astype(np.int64), minlength=1 << self.BITS)
        self.first = np.concatenate([[0], np.cumsum(slots)]).astype(np.int32)  # where the keys with the same leading bits begin

    def __reduce__(self):
        return HashTable, (self.keys,)  # only the keys are sent to tasks

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the known hashes, and the number of the key that each one equals."""
        slot = (hashes >> self.shift).astype(np.int64)
        key, end = self.first[slot], self.first[slot + 1]
        at = np.flatnonzero(key < end)
        key, last, wanted = key[at], end[at] - 1, hashes[at]
        ahead = np.flatnonzero((key < last) & (self.keys[key] < wanted))
        while len(ahead):
            key[ahead] += 1
            ahead = ahead[(key[ahead] < last[ahead]) & (self.keys[key[ahead]] < wanted[ahead])]
        same = self.keys[key] == wanted
        return at[same], key[same].astype(np.int64)


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges first[i], ..., first[i] + counts[i] - 1, one after another."""
    total = int(counts.sum())
    begin = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(first - begin, counts)
