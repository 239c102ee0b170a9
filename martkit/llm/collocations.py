"""Find phrases whose words occur together far more often than apart.

Phrases are counted one word longer at a time; a phrase can only be frequent if
both the phrase without its last word and the one without its first word are.
The counts of each length are streams of rows that Spark keeps sorted twice: by
that shorter beginning (prefix order) and by that shorter ending (suffix
order). Merging them in step with the stream of the length before gives a
phrase the counts of all its beginnings and endings, and tells each shorter
phrase how often its commonest extension occurs. Only counts of frequent
phrases take part, never texts.

Texts name a word or phrase by a 64-bit hash; equal hashes count as equal phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.columns import persist
from martkit.llm.words import HashTable, Words, hash_words, mix, runs, spread

#: Characters that end a piece of text; no phrase reaches across them.
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
#: Characters that separate the words of a piece.
BLANKS = b"\x20\x09"
#: Phrases of a length may be sent to all tasks up to this number (40 MB). If there are more, tasks count
#: every longer phrase instead of only those that can be frequent: more work, but the same result.
SENT_PHRASES = 5_000_000
#: A task passes its counts on when it holds so many.
HELD = 2_000_000

_BASE = np.uint64(0xC6A4A7935BD1E995)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class _Tally:
    """Sums counts by key and keeps one row of other columns for each key."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray, pa.RecordBatch]] = []
        self.size = self.summed = 0

    def add(self, keys: np.ndarray, describe: Callable[[np.ndarray], pa.RecordBatch]) -> pa.RecordBatch | None:
        found, first, n = np.unique(keys, return_index=True, return_counts=True)
        self.parts.append((found, n, describe(first)))
        self.size += len(found)
        if self.size > self.summed + HELD:
            self._sum()
        return self.take() if self.summed > HELD else None

    def _sum(self) -> None:
        keys, n = (np.concatenate([p[i] for p in self.parts]) for i in (0, 1))
        rows = pa.Table.from_batches([p[2] for p in self.parts])
        found, first, same = np.unique(keys, return_index=True, return_inverse=True)
        totals = np.bincount(same, n, len(found)).astype(np.int64)
        taken = rows.take(pa.array(first)).combine_chunks().to_batches()
        self.parts = [(found, totals, taken[0])] if taken else []
        self.size = self.summed = len(found)

    def take(self) -> pa.RecordBatch | None:
        if not self.parts:
            return None
        self._sum()
        if not self.parts:
            return None
        _, n, rows = self.parts[0]
        self.parts, self.size, self.summed = [], 0, 0
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(n)], names=[*rows.schema.names, "n"])


def _split(texts: pa.Array, langs: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, their hashes within their language, and whether the next word belongs to the same piece."""
    words = hash_words(texts, BREAKS + BLANKS)
    names = langs.dictionary_encode()
    salts = np.array([xxhash.xxh64_intdigest(x) for x in names.dictionary.to_pylist()], np.uint64)
    text = words.text_of_word
    hashes = mix(words.hashes + salts[names.indices.to_numpy()][text]) if len(text) else words.hashes
    ends_piece = np.zeros(256, bool)
    ends_piece[list(BREAKS)] = True
    breaks = np.concatenate([[0], np.cumsum(ends_piece[words.data])])
    linked = np.zeros(len(text), bool)
    linked[:-1] = (text[1:] == text[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
    return words, hashes, linked


def _join(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _BASE + second)


def _word_texts(words: Words, at: np.ndarray) -> pa.Array:
    sizes = words.ends[at] - words.starts[at]
    data = _LOWER[words.data[spread(words.starts[at], sizes)]] if len(at) else np.zeros(0, np.uint8)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data))


def _count(texts: DataFrame, work: Callable[[pa.Array, pa.Array, _Tally], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Count in each task first; ``work`` adds a run of texts to the task's tally."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for batch in batches:
            for at, to in runs(batch.column(0)):
                full = work(batch.column(0).slice(at, to - at), batch.column(1).slice(at, to - at), tally)
                if full is not None:
                    yield full
        rest = tally.take()
        if rest is not None:
            yield rest

    return texts.mapInArrow(run, schema)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang``, ``word``, ``n``."""

    def work(text: pa.Array, lang: pa.Array, tally: _Tally) -> pa.RecordBatch | None:
        words, hashes, _ = _split(text, lang)
        owner = words.text_of_word
        return tally.add(hashes, lambda at: pa.RecordBatch.from_arrays([lang.take(pa.array(owner[at])), _word_texts(words, at)], names=["lang", "word"]))

    return _count(texts, work, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def count_longer(texts: DataFrame, length: int, known: np.ndarray | None) -> DataFrame:
    """Count phrases of ``length`` words by the hashes of their beginning ``p`` and ending ``s``, each one word shorter.

    ``known`` has the sorted hashes of the frequent phrases that are one word shorter, or is None if they are too many to send.
    """
    table = HashTable(known) if known is not None else None

    def work(text: pa.Array, lang: pa.Array, tally: _Tally) -> pa.RecordBatch | None:
        _, hashes, linked = _split(text, lang)
        whole = np.ones(len(hashes), bool)
        for k in range(1, length):
            if k > 1:
                hashes = _join(hashes[:-1], hashes[1:])
            whole = whole[:-1] & whole[1:] if k > 1 else linked[:-1]
            if len(hashes) < 2:
                return None
        if table is not None:
            frequent = np.zeros(len(hashes), bool)
            frequent[table.find(hashes)[0]] = True
            whole = whole & frequent[:-1] & frequent[1:]
        at = np.flatnonzero(whole)
        p, s = hashes[at], hashes[at + 1]
        return tally.add(_join(p, s), lambda i: pa.RecordBatch.from_arrays([pa.array(p[i].view(np.int64)), pa.array(s[i].view(np.int64))], names=["p", "s"]))

    return _count(texts, work, "p long, s long, n long").groupBy("p", "s").agg(F.sum("n").alias("n"))


def _word_keys(rows: DataFrame) -> DataFrame:
    """Give each word the hash that texts know it by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _split(batch.column("word"), batch.column("lang"))[1]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *batch.columns], names=["key", *batch.schema.names])

    return rows.mapInArrow(run, "key long, lang string, word string, n long")


def _phrase_keys(rows: DataFrame) -> DataFrame:
    """Give each phrase its own hash, made from those of its beginning and ending."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p, s = (batch.column(c).to_numpy().view(np.uint64) for c in ("p", "s"))
            yield pa.RecordBatch.from_arrays([pa.array(_join(p, s).view(np.int64)), *batch.columns], names=["key", *batch.schema.names])

    return rows.mapInArrow(run, "key long, p long, s long, n long")


def _lengthen(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Merge the counts of longer phrases with those of their beginnings, then of their endings.

    ``lefts`` has the counts of the first 1, 2, ... words, ``rights`` those of what follows them.
    """
    begins = shorter.select(F.col("key").alias("p"), "lang", "words", F.array_append("lefts", F.col("a")).alias("lefts"))
    ends = shorter.select(F.col("key").alias("s"), F.element_at("words", -1).alias("last"), F.array_prepend("rights", F.col("a")).alias("rights"))
    joined = counts.join(begins.hint("merge"), "p").join(ends.hint("merge"), "s")
    return joined.select("key", "p", "s", "lang", F.array_append("words", F.col("last")).alias("words"), F.col("n").alias("a"), "lefts", "rights")


def _extensions(longer: DataFrame) -> DataFrame:
    """How often the commonest extension of each shorter phrase by one word, before or after it, occurs."""
    both = longer.select("p", "a").union(longer.select("s", "a"))
    return both.groupBy(F.col("p").alias("key")).agg(F.max("a").alias("extended"))


def frequent_phrases(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100,
                     longest: int = 5) -> DataFrame:
    """All phrases of 2 to ``longest`` words that occur ``min_count`` times or more in a language.

    Columns: ``lang``, ``words``, ``a`` (occurrences, overlapping ones
    included), ``n`` (all words of the language), ``lefts`` and ``rights`` (for
    each cut, how often the part before and after it occurs) and ``extended``
    (occurrences of the commonest phrase that is one word longer, null if none
    is frequent). A-Z is lower-cased; a null text has no words; a null language
    counts as ``und``. Repeated rows count each time.
    """
    texts = documents.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    words = persist(count_words(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    none = F.array().cast("array<bigint>")
    grams = persist(_word_keys(words.where(F.col("n") >= min_count)).select(
        "key", F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("s"), "lang", F.array("word").alias("words"),
        F.col("n").alias("a"), none.alias("lefts"), none.alias("rights")), "phrases")
    levels = []
    for length in range(2, longest + 1):
        size = grams.count()
        if not size:
            break
        known = np.sort(grams.select("key").toArrow()["key"].to_numpy().view(np.uint64)) if size <= SENT_PHRASES else None
        counts = _phrase_keys(count_longer(texts, length, known).where(F.col("n") >= min_count))
        grams = persist(_lengthen(counts, grams), "phrases")
        levels.append(grams)
    if not levels:
        levels = [grams.where("false")]
    found = None
    for level, longer in zip(levels, [*levels[1:], levels[-1].where("false")]):
        rows = level.join(_extensions(longer).hint("merge"), "key", "left").select("lang", "words", "a", "lefts", "rights", "extended")
        found = rows if found is None else found.unionAll(rows)
    return found.join(F.broadcast(totals), "lang")  # one row for each language


def mine_collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100,
                      longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    A phrase is scored at its weakest cut: 1000 times its count, times all
    words, divided by the counts of both parts, rounded down. Phrases that
    always occur inside one longer frequent phrase are left out. Columns:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l`` and ``r`` (the parts' counts),
    ``n`` and ``score``. Products have up to 38 digits, which is exact for 10^15 words.
    """
    phrases = frequent_phrases(documents, text_col, lang_col, min_count, longest)
    free = phrases.where("extended is null or extended < a")
    cut = F.expr("""array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
        'score', (1000BD * cast(a as decimal(15, 0)) * cast(n as decimal(16, 0)))
                 div (cast(lefts[k - 1] as decimal(15, 0)) * cast(rights[k - 1] as decimal(15, 0))),
        'k', k, 'l', lefts[k - 1], 'r', rights[k - 1])))""")
    scored = free.select("lang", F.array_join("words", " ").alias("phrase"), "a", "n", cut.alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
