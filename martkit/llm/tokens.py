"""Turn whole texts into token ids with a given tokenizer, one call per new word instead of one per text."""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from martkit.llm.words import Words, hash_words, spread

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def default_tokenizer() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


_LETTER = np.array([chr(b).isalnum() for b in range(0x80)] + [False] * 0x80)
_PUNCTUATION = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(0x80)] + [False] * 0x80)
_QUOTE = _PUNCTUATION.copy()
_QUOTE[ord("'")] = False


def _at_punctuation(data: np.ndarray) -> np.ndarray:
    """Where a word can be cut because no token crosses: between letters or digits and ASCII punctuation.

    Of the non-ASCII characters only those from U+00C0 to U+00FF are taken for
    letters. An apostrophe may belong to the letters after it.
    """
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    begins = _LETTER[data]
    begins[:-1] |= accented[1:]
    ends = _LETTER[data] | accented
    return ends[:-1] & _PUNCTUATION[data[1:]] | _QUOTE[data[:-1]] & begins[1:]


class WordTokenizer:
    """Encodes texts exactly as the ``tokenizers`` library does, remembering the ids of words seen before.

    For tokenizers that lower-case their input and never join text across white
    space. A text is then the sequence of its words' ids. Words are remembered
    in a table of fixed size, in which a new word replaces an old one in its place.
    """

    SLOTS_BITS = 21
    POOL = 12 << 20
    #: A special token, used here to keep the words of one call apart.
    BREAK = "<|endoftext|>"

    def __init__(self, path: str, end_id: int = END_ID):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.break_id, self.end_id = self.model.token_to_id(self.BREAK), end_id
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << self.SLOTS_BITS, np.uint64)
        self.start = np.zeros(1 << self.SLOTS_BITS, np.int32)
        self.length = np.zeros(1 << self.SLOTS_BITS, np.int32)
        self.pool = np.zeros(self.POOL + (1 << 20), np.uint32)
        self.pool[0] = self.end_id
        self.used = 1

    def _new_words(self, words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words and put them at the end of the pool; returns where."""
        text = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[at], words.ends[at])]
        made = np.array(self.model.encode_batch_fast([self.BREAK.join(text)], add_special_tokens=False)[0].ids, np.uint32)
        breaks = np.flatnonzero(made == self.break_id)
        ends = np.append(breaks, len(made))
        starts = np.concatenate([[0], breaks + 1])
        if self.used + len(made) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(len(made) + (1 << 20), np.uint32)])
        self.pool[self.used : self.used + len(made)] = made
        starts, lengths = starts + self.used, ends - starts
        self.used += len(made)
        return starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, the end id after each, and where each text's ids begin (one entry more than texts)."""
        words = hash_words(texts, cuts=_at_punctuation)
        if b"<|" in words.data.tobytes():  # special tokens may be written out
            each = [np.array(self.model.encode(t or "", add_special_tokens=False).ids + [self.end_id], np.uint32) for t in texts.to_pylist()]
            return np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])
        if self.used > self.POOL:
            self._forget()
        slot = (words.hashes >> np.uint64(64 - self.SLOTS_BITS)).astype(np.int64)
        start, length = self.start[slot], self.length[slot]
        missing = np.flatnonzero(self.keys[slot] != words.hashes)
        if len(missing):
            hashes, first, same = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
            starts, lengths = self._new_words(words, missing[first])
            start[missing], length[missing] = starts[same], lengths[same]
            place = (hashes >> np.uint64(64 - self.SLOTS_BITS)).astype(np.int64)
            place, last = np.unique(place, return_index=True)
            self.keys[place], self.start[place], self.length[place] = hashes[last], starts[last], lengths[last]
        # The end id is in the pool's first place and follows each text's last word.
        start, length = np.insert(start, words.first[1:], 0), np.insert(length, words.first[1:], 1)
        bounds = words.first + np.arange(len(words.first))
        return self.pool[spread(start, length)], np.concatenate([[0], np.cumsum(length)])[bounds]


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which remembers words from one task to the next."""
    return WordTokenizer(path)


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids written as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
