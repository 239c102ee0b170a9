"""Find passages of benchmark items in documents with a prefix-filtered containment join.

Each item is cut into windows of consecutive words. A document contains a window
only if it contains the window's rarest word, so that one word (the necessary
prefix for full containment) is enough to join on. How rare a word is comes from
counts over all documents. A candidate must leave room for the whole window
before and after the shared word, inside the document; what remains is compared
word by word.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from martkit.llm.columns import add_columns
from martkit.llm.words import NON_ALPHANUMERIC, HashTable, hash_words, runs, spread

#: Items are searched for in blocks of at most so many words (one longer item makes a block), which bounds
#: what is sent to every task. Each block is one more pass over the documents, in the same stage.
BLOCK_WORDS = 2_000_000
#: Candidate windows that are compared at once.
CANDIDATES = 1 << 20

LEAK_COLUMNS = StructType([
    StructField("n_words", LongType()),
    StructField("leak_spans", ArrayType(LongType())),
    StructField("leak_items", ArrayType(StringType())),
])


@dataclass(frozen=True)
class WindowIndex:
    """Windows of a block of items, grouped by their rarest word."""

    table: HashTable
    first: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    words: np.ndarray
    item: np.ndarray
    names: list[str]


def _blocks(items: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    names, words, total = [], [], 0
    rows = items.select(F.col(id_col).cast("string"), text_col).where(F.col(id_col).isNotNull()).toLocalIterator()
    for name, text in rows:
        hashes = hash_words(pa.array([text], pa.string()), NON_ALPHANUMERIC).hashes
        if not len(hashes):
            continue
        if total and total + len(hashes) > block_words:
            yield names, words
            names, words, total = [], [], 0
        names.append(name)
        words.append(hashes)
        total += len(hashes)
    if names:
        yield names, words


def word_counts(documents: DataFrame, text_col: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of a sorted, bounded vocabulary of word hashes occurs in all documents."""
    table = HashTable(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for at, to in runs(batch.column(0)):
                known = table.find(hash_words(batch.column(0).slice(at, to - at), NON_ALPHANUMERIC).hashes)[1]
                counts += np.bincount(known, minlength=len(vocabulary))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["word", "n"])

    found = documents.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in found.collect():  # one row for each word of the vocabulary at most
        counts[word] = n
    return counts


def index_windows(names: list[str], items: list[np.ndarray], vocabulary: np.ndarray, counts: np.ndarray,
                  window: int) -> WindowIndex:
    """Cut items into windows and group those by the word that is rarest in the documents."""
    rows, lengths, owners = [], [], []
    for i, hashes in enumerate(items):
        size = min(window, len(hashes))
        cut = np.lib.stride_tricks.sliding_window_view(hashes, size)
        rows.append(np.pad(cut, ((0, 0), (0, window - size))))
        lengths.append(np.full(len(cut), size))
        owners.append(np.full(len(cut), i))
    words, length, item = np.concatenate(rows), np.concatenate(lengths), np.concatenate(owners)
    rarity = counts[np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)]
    rarity[np.arange(window) >= length[:, None]] = np.iinfo(np.int64).max
    offset = rarity.argmin(1)
    prefix = words[np.arange(len(words)), offset]
    order = np.argsort(prefix, kind="stable")
    keys, first = np.unique(prefix[order], return_index=True)
    return WindowIndex(HashTable(keys), np.append(first, len(order)), offset[order], length[order], words[order],
                       item[order], names)


def _search(index: WindowIndex):
    def make(texts: pa.Array, spans: pa.Array, items: pa.Array) -> list[pa.Array]:
        words = hash_words(texts, NON_ALPHANUMERIC)
        at, key = index.table.find(words.hashes)
        per_word = np.diff(index.first)[key]
        text = np.searchsorted(words.first, at, side="right") - 1
        depth = np.zeros(len(words.hashes) + 1, np.int64)
        found = [set(x) for x in items.to_pylist()]
        for i, known in enumerate(spans.to_pylist()):
            for begin, end in zip(known[::2], known[1::2]):
                depth[words.first[i] + begin] += 1
                depth[words.first[i] + end] -= 1
        cuts = np.searchsorted(np.cumsum(per_word), np.arange(CANDIDATES, per_word.sum() + CANDIDATES, CANDIDATES))
        for low, high in itertools.pairwise([0, *np.minimum(cuts + 1, len(at))]):
            n = per_word[low:high]
            window = spread(index.first[key[low:high]], n)
            owner = np.repeat(text[low:high], n)
            start = np.repeat(at[low:high], n) - index.offset[window]
            fits = (start >= words.first[owner]) & (start + index.length[window] <= words.first[owner + 1])
            start, window, owner = start[fits], window[fits], owner[fits]
            for k in range(index.words.shape[1]):
                short = k >= index.length[window]
                same = short | (words.hashes[np.where(short, 0, start + k)] == index.words[window, k])
                start, window, owner = start[same], window[same], owner[same]
            np.add.at(depth, start, 1)
            np.add.at(depth, start + index.length[window], -1)
            for i, item in np.unique(np.stack([owner, index.item[window]]), axis=1).T:
                found[i].add(index.names[item])
        covered = np.cumsum(depth[:-1]) > 0
        merged: list[list[int]] = [[] for _ in found]
        for i in [i for i, x in enumerate(found) if x]:
            edges = np.diff(covered[words.first[i] : words.first[i + 1]].astype(np.int8), prepend=0, append=0)
            merged[i] = np.flatnonzero(edges).tolist()
        return [pa.array(words.counts, pa.int64()), pa.array(merged, pa.list_(pa.int64())),
                pa.array([sorted(x) for x in found], pa.list_(pa.string()))]

    return make


def find_leaks(documents: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", window: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add what each document shares with benchmark items.

    Words are runs of ASCII letters and digits and of any non-ASCII characters,
    compared in lower case. A window is ``window`` consecutive words of an item,
    or all its words if it has fewer. New columns: ``n_words``; ``leak_spans``,
    the word ranges covered by windows as start, end, start, end, ... (ends
    exclusive, ranges disjoint and ascending); ``leak_items``, the sorted ids of
    the items found.

    Null and empty texts have no words and no leaks; an item with a null id or
    without words is skipped; items that repeat an id count as one. Each input
    row gives one row, repeated rows included, and columns of the same names are
    replaced. An empty item table finds nothing.
    """
    none = F.array().cast("array<bigint>"), F.array().cast("array<string>")
    out = documents.withColumns({"n_words": F.lit(0).cast("long"), "leak_spans": none[0], "leak_items": none[1]})
    blocks = _blocks(items, item_id_col, item_text_col, block_words)
    for names, hashes in itertools.chain([next(blocks, ([], []))], blocks):
        if names:
            vocabulary = np.unique(np.concatenate(hashes))
            counts = word_counts(documents, text_col, vocabulary)
            index = index_windows(names, hashes, vocabulary, counts, window)
        else:  # words are counted all the same
            index = WindowIndex(HashTable(np.zeros(1, np.uint64)), np.zeros(2, np.int64), *[np.zeros(0, np.int64)] * 2,
                                np.zeros((0, window), np.uint64), np.zeros(0, np.int64), [])
        out = add_columns(out, [text_col, "leak_spans", "leak_items"], LEAK_COLUMNS, lambda i=index: _search(i))
    return out


def leak_report(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its words, how many of them benchmark items cover, and which items those are."""
    found = find_leaks(documents.select("doc_id", "text"), items, window=window)
    hit = F.aggregate(
        F.transform("leak_spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, b: a + b
    )
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leak_items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
