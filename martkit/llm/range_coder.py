"""An adaptive range coder for token ids that mixes predictions of order 0, 1 and 2.

Ids are cut into blocks of equal length. Every block starts from the same fresh
state and has its own checksum, so that damage stays in one block. Because blocks
don't depend on each other, all blocks of a run are coded side by side: each step
handles the next id of every block with a few array operations.

The prediction of an id mixes three models. Order 2 and order 1 each name the id
that last followed the two ids or the id before; how much weight they get adapts
to how often they were right in this block. The rest of the weight goes to order
0, the frequencies of the ids in the run, which are stored with it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Bits of the mixing weights and of the order-0 frequencies.
WEIGHT, FREQUENCY = 12, 18
TOTAL = np.uint64(WEIGHT + FREQUENCY)
#: Slots for each block in the tables of ids that followed a context; few, so that all blocks' tables stay in the processor's cache.
SLOTS = 1 << 8
BLOCK = 1024
#: Runs with fewer ids than this times BLOCK get shorter blocks.
LANES = 256
_WORD = np.uint64(32)
_LIMIT = np.uint64(1 << 32)


class BlockDamaged(ValueError):
    """A block's ids don't match its checksum."""


@dataclass(frozen=True)
class Coded:
    """A coded run: its size, its ids with their frequencies, and each block's words and checksum."""

    n_ids: int
    block: int
    symbols: np.ndarray
    frequencies: np.ndarray
    n_words: np.ndarray
    checksums: np.ndarray
    words: bytes


class _Mixer:
    """The state of all blocks' models; ids are numbered from 1, and 0 means none yet."""

    def __init__(self, lanes: int):
        self.followed = np.zeros((2, lanes * SLOTS), np.int32)
        self.base = np.arange(lanes) * SLOTS
        self.last, self.before = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.trust = np.full((2, lanes), 256, np.int32)

    def predict(self) -> None:
        """Set both predicted ids and the weights of order 2, 1 and 0."""
        self.at1 = self.base + (self.last & (SLOTS - 1))
        self.at2 = self.base + ((self.last * 29 + self.before * 7919 >> 3) & (SLOTS - 1))
        self.id1, self.id2 = self.followed[0].take(self.at1), self.followed[1].take(self.at2)
        self.said2 = self.id2 > 0
        self.said1 = (self.id1 > 0) & (self.id1 != self.id2)
        self.w2 = self.trust[1] * self.said2
        rest = (1 << WEIGHT) - self.w2
        self.w1 = (self.trust[0] * rest >> WEIGHT) * self.said1
        self.w0 = rest - self.w1

    def interval(self, ids: np.ndarray, right2: np.ndarray, right1: np.ndarray, low: np.ndarray, width: np.ndarray):
        """Begin and width of the ids' share of the range, out of 2 ** TOTAL; literal ids lie after both predictions."""
        begin = (self.w2 + self.w1 << FREQUENCY) + low.take(ids) * self.w0
        size = width.take(ids) * self.w0
        np.copyto(begin, self.w2 << FREQUENCY, where=right1)
        np.copyto(size, self.w1 << FREQUENCY, where=right1)
        np.copyto(begin, 0, where=right2)
        np.copyto(size, self.w2 << FREQUENCY, where=right2)
        return begin.astype(np.uint64), size.astype(np.uint64)

    def learn(self, ids: np.ndarray, right2: np.ndarray, right1: np.ndarray) -> None:
        # Trust stays between 32 and 3840 of 4096, so that every id keeps a share.
        self.trust[1] += (32 + 3808 * right2 - self.trust[1] >> 4) * self.said2
        self.trust[0] += (32 + 3808 * right1 - self.trust[0] >> 4) * (self.said1 & ~right2)
        self.followed[0][self.at1] = ids
        self.followed[1][self.at2] = ids
        self.before, self.last = self.last, ids


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to a sum of 2 ** FREQUENCY, at least 1 each."""
    whole = 1 << FREQUENCY
    scaled = np.maximum(1, counts * whole // counts.sum())
    while (spare := whole - int(scaled.sum())) < 0:
        scaled = np.maximum(1, scaled - np.maximum(1, -spare * scaled // scaled.sum()) * (scaled > 1))
    scaled[scaled.argmax()] += spare
    return scaled


def _ranges(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = np.concatenate([[0], frequencies]).astype(np.int32)
    return np.cumsum(width, dtype=np.int32) - width, width


def encode(ids: np.ndarray) -> Coded:
    """Code a run of at least one id."""
    block = int(min(BLOCK, max(64, len(ids) // LANES)))
    lanes = -(-len(ids) // block)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    numbers = np.cumsum(counts > 0)[ids]  # from 1
    frequencies = _frequencies(counts[symbols])
    low_of, width_of = _ranges(frequencies)
    steps = np.full(lanes * block, numbers[-1], np.int32)  # the last block is filled up with the last id
    steps[: len(ids)] = numbers
    steps = np.ascontiguousarray(steps.reshape(lanes, block).T)
    mixer = _Mixer(lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    words, n = np.zeros((block + 3, lanes), np.uint64), np.zeros(lanes, np.int64)
    for now in steps:
        mixer.predict()
        right2 = now == mixer.id2
        right1 = (now == mixer.id1) & mixer.said1
        begin, share = mixer.interval(now, right2, right1, low_of, width_of)
        unit = size >> TOTAL
        moved = low + begin * unit
        over = np.flatnonzero(moved < low)
        words[n[over] - 1, over] += np.uint64(1)  # carried on to earlier words at the end
        low, size = moved, unit * share
        full = np.flatnonzero(size < _LIMIT)
        words[n[full], full] = low[full] >> _WORD
        low[full] <<= _WORD
        size[full] <<= _WORD
        n[full] += 1
        mixer.learn(now, right2, right1)
    every = np.arange(lanes)
    words[n, every], words[n + 1, every] = low >> _WORD, low & np.uint64(0xFFFFFFFF)
    n += 2
    for k in range(int(n.max()) - 1, 0, -1):
        words[k - 1] += words[k] >> _WORD
    kept = np.arange(len(words))[:, None] < n
    padded = np.append(ids, np.full(lanes * block - len(ids), ids[-1], ids.dtype)).astype("<u4").reshape(lanes, block)
    return Coded(len(ids), block, symbols, frequencies, n, np.array([zlib.crc32(x) for x in padded], np.int64),
                 words.T[kept.T].astype("<u4").tobytes())


def decode(coded: Coded) -> np.ndarray:
    """The ids of a run; raises BlockDamaged if a block's checksum doesn't fit."""
    lanes = len(coded.n_words)
    low_of, width_of = _ranges(coded.frequencies)
    literal = np.repeat(np.arange(1, len(coded.symbols) + 1, dtype=np.int32), coded.frequencies)
    words = np.append(np.frombuffer(coded.words, "<u4").astype(np.uint64), np.zeros(1, np.uint64))
    at = np.cumsum(coded.n_words) - coded.n_words
    value = words[at] << _WORD | words[at + 1]
    at = at + 2
    size = np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    mixer, steps = _Mixer(lanes), np.zeros((coded.block, lanes), np.int32)
    for step in range(coded.block):
        mixer.predict()
        unit = size >> TOTAL
        place = (value // unit).astype(np.int32)
        weight = place >> FREQUENCY
        right2 = weight < mixer.w2
        named = mixer.w2 + mixer.w1
        right1 = (weight < named) & ~right2
        slot = (place - (named << FREQUENCY)) // mixer.w0
        now = literal.take(slot, mode="clip")
        np.copyto(now, mixer.id1, where=right1)
        np.copyto(now, mixer.id2, where=right2)
        begin, share = mixer.interval(now, right2, right1, low_of, width_of)
        value -= begin * unit
        size = unit * share
        full = np.flatnonzero(size < _LIMIT)
        value[full] = value[full] << _WORD | words[np.minimum(at[full], len(words) - 1)]
        size[full] <<= _WORD
        at[full] += 1
        mixer.learn(now, right2, right1)
        steps[step] = now
    ids = coded.symbols[np.clip(np.ascontiguousarray(steps.T) - 1, 0, len(coded.symbols) - 1)].astype("<u4")
    damaged = [i for i, (row, said) in enumerate(zip(ids, coded.checksums)) if zlib.crc32(row) != said]
    if damaged:
        raise BlockDamaged(f"{len(damaged)} of {lanes} blocks are damaged, the first is {damaged[0]}")
    return ids.ravel()[: coded.n_ids]
