"""Remove passages that documents share, by comparing windows of words at doubling lengths.

A window of words can only repeat if every shorter window inside it repeats.
So short windows are compared first, and only those that repeat are extended to
twice their length, until the full length is reached or no candidates survive.
At the short lengths one window stands for each full window: of those inside
it, the one with the lowest hash. Equal passages choose the same one, so
comparing about a quarter of all short windows misses nothing.

Windows are compared in sorted order: Spark deals them out by ranges of their
hash and document, so that even a window in a third of all documents is spread
over many tasks. Two windows count as equal if their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from martkit.llm.columns import add_columns, persist
from martkit.llm.words import Words, hash_words, join_words, mix, runs

#: Lengths are halved from the full one until they are at most this long.
SHORTEST = 7
#: The passages found may be sent whole to every task up to so many numbers (32 MB); else texts are shuffled to them.
SENT_NUMBERS = 8_000_000

_BASE = np.uint64(0x9FB21C651E98DF25)


def window_lengths(window: int, shortest: int = SHORTEST) -> list[int]:
    """The lengths to compare, ascending: each is twice the one before, or one less."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _hashes(words: Words, size: int) -> np.ndarray:
    """Hashes of the windows that start at each word; those that leave the run of texts are cut off."""
    rolled = np.full(max(len(words.hashes) - size + 1, 0), size, np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + words.hashes[k : k + len(rolled)]
    return mix(rolled)


def _full_windows(words: Words, window: int) -> np.ndarray:
    """The words at which a full window of one text starts."""
    end = np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(np.arange(len(end)) + window <= end)


def _chosen(hashes: np.ndarray, starts: np.ndarray, choices: int) -> np.ndarray:
    """For each full window, the first of the shorter windows inside it that has the lowest hash."""
    least, at = hashes[starts], starts.copy()
    for k in range(1, choices):
        other = hashes[starts + k]
        lower = other < least
        least, at = np.where(lower, other, least), np.where(lower, starts + k, at)
    return at


def _candidates(texts: pa.Array, window: int, lengths: list[int], known: pa.Array | None) -> tuple[Words, np.ndarray, np.ndarray]:
    """Windows of the last of ``lengths`` to compare: hashes and first words.

    ``known`` has, for each text, the windows of the length before that repeat.
    """
    words = hash_words(texts, exact=True)
    starts = _full_windows(words, window)
    if known is not None and len(starts):
        hashes = _hashes(words, lengths[-2])
        at = _chosen(hashes, starts, window - lengths[-2] + 1)
        found, text = known.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(len(known)), known.value_lengths())
        # a text's own windows are told apart from those of others by mixing in its number
        salt = mix(np.arange(len(known), dtype=np.uint64) + np.uint64(1))
        starts = starts[np.isin(hashes[at] ^ salt[np.searchsorted(words.first, at, side="right") - 1], found ^ salt[text])]
    hashes = _hashes(words, lengths[-1])
    at = np.unique(_chosen(hashes, starts, window - lengths[-1] + 1)) if len(starts) else starts
    return words, hashes[at], at


def _windows(documents: DataFrame, window: int, lengths: list[int], places: bool) -> DataFrame:
    """The windows to compare: ``h``, ``id`` and, with ``places``, ``text_hash`` and the first word's number ``at``."""
    names = ["h", "id", *(["text_hash", "at"] if places else [])]
    known = "known" in documents.columns
    schema = StructType([StructField("h", LongType()), documents.schema["id"], *(
        [StructField("text_hash", IntegerType()), StructField("at", IntegerType())] if places else [])])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for low, high in runs(texts):
                part = batch.slice(low, high - low)
                words, hashes, at = _candidates(part.column("text"), window, lengths, part.column("known") if known else None)
                text = np.searchsorted(words.first, at, side="right") - 1
                if not places:  # a window counts once in each text
                    keep = np.unique(hashes ^ mix(text.astype(np.uint64)), return_index=True)[1]
                    hashes, text = hashes[keep], text[keep]
                columns = [pa.array(hashes.view(np.int64)), part.column("id").take(pa.array(text))]
                if places:
                    columns += [part.column("text_hash").take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    columns = ["id", "text", *(["known"] if known else []), *(["text_hash"] if places else [])]
    return documents.select(*columns).mapInArrow(find, schema)


class _Runs:
    """Goes through windows sorted by hash and id, and passes on those whose hash occurs under several ids.

    Only the rows of one hash and id are held. The first and last hash of a
    partition may go on in the next one: their rows are passed on in any case,
    and ``ends`` tells which ids they have here.
    """

    def __init__(self):
        self.held: pa.Table | None = None
        self.hash = self.low = self.high = self.first = None
        self.several = False
        self.ends: list[tuple] = []

    def add(self, batch: pa.RecordBatch) -> pa.Table:
        rows = pa.Table.from_batches([batch])
        if self.held is not None:
            rows = pa.concat_tables([self.held, rows])
        hashes, ids = (rows[c].to_numpy() for c in ("h", "id"))
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        last = np.append(starts[1:], len(rows)) - 1
        low, several = ids[starts], ids[starts] != ids[last]
        if self.hash == hashes[0]:
            low[0], several[0] = self.low, self.several or self.low != ids[last[0]]
        elif self.hash is not None:
            self._end()
        passed = several.copy()
        if self.first is None:
            self.first = hashes[0]
        if hashes[0] == self.first:
            if len(starts) > 1:
                self.ends.append((hashes[0], low[0], ids[last[0]]))
            passed[0] = True
        self.hash, self.low, self.high, self.several = hashes[-1], low[-1], ids[-1], bool(several[-1])
        self.held = None if passed[-1] else rows.slice(starts[-1])
        size = last - starts + 1
        rows = rows.append_column("low", pa.array(np.repeat(low, size), rows.schema.field("id").type)).append_column("several", pa.array(np.repeat(several, size)))
        return rows.filter(pa.array(np.repeat(passed, size)))

    def _end(self) -> None:
        if self.hash == self.first:
            self.ends.append((self.hash, self.low, self.high))

    def finish(self) -> pa.Table | None:
        self.ends.append((self.hash, self.low, self.high))
        if self.held is None:
            return None
        n = len(self.held)
        return self.held.append_column("low", pa.array([self.low] * n, self.held.schema.field("id").type)).append_column("several", pa.array([False] * n))


def repeated(windows: DataFrame) -> DataFrame:
    """Rows whose hash ``h`` occurs under two or more values of ``id``, with the lowest of these as ``low``."""
    fields = [*windows.schema.fields, StructField("low", windows.schema["id"].dataType), StructField("several", BooleanType()), StructField("ends", BooleanType())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, schema = _Runs(), None
        for batch in batches:
            if batch.num_rows:
                schema = batch.schema
                for part in state.add(batch).to_batches():
                    yield _flagged(part, False)
        if schema is not None:
            rest = state.finish()
            for part in rest.to_batches() if rest is not None else ():
                yield _flagged(part, False)
            names = ["h", "low", "id"]
            ends = {n: pa.array(v, schema.field("id" if n == "low" else n).type) for n, v in zip(names, zip(*state.ends))}
            others = {f.name: pa.nulls(len(state.ends), f.type) for f in schema if f.name not in names}
            columns = ends | others | {"several": pa.nulls(len(state.ends), pa.bool_())}
            yield _flagged(pa.RecordBatch.from_pydict({n: columns[n] for n in [*schema.names, "low", "several"]}), True)

    dealt = windows.repartitionByRange("h", "id").sortWithinPartitions("h", "id")
    rows = persist(dealt.mapInArrow(compare, StructType(fields)), "windows")
    # at most two hashes for each partition
    ends = rows.where("ends").groupBy("h").agg(F.min("low").alias("end_low"), F.max("id").alias("end_high"))
    joined = rows.where("not ends").join(F.broadcast(ends), "h", "left").where("several or end_low < end_high")
    return joined.withColumn("low", F.least("low", "end_low")).select(*windows.columns, "low")


def _flagged(rows: pa.RecordBatch, ends: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(rows.num_rows, ends))], names=[*rows.schema.names, "ends"])


def _merged(window: int):
    """Turn the first words of windows into the ranges of words that they cover."""

    def make(starts: pa.Array) -> list[pa.Array]:
        spans = []
        for x in starts:
            at = np.sort(x.values.to_numpy())
            new = np.flatnonzero(np.diff(at) > window)
            spans.append(np.stack([at[np.r_[0, new + 1]], at[np.r_[new, -1]] + window], 1).ravel())
        return [pa.array(spans, pa.list_(pa.int32()))]

    return make


def find_repeats(documents: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``window`` or more words that also occur in a document with a smaller id.

    One row for each document that has any: ``id``; ``text_hash``, which tells
    apart texts that share an id; and ``spans``, the ranges of words as start,
    end, start, end, ... (ends exclusive, ascending, disjoint). Words are runs
    of non-blank characters, compared as they are. Null, empty and short texts
    share nothing; neither do rows with the same id among themselves. A row
    without an id is not compared.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    texts = texts.withColumn("text_hash", F.hash("text"))
    lengths = window_lengths(window)
    rows = texts
    for step in range(1, len(lengths)):
        known = repeated(_windows(rows, window, lengths[:step], places=False)).groupBy("id").agg(F.collect_set("h").alias("known"))
        rows = texts.join(known, "id")
    found = repeated(_windows(rows, window, lengths, places=True)).where("id > low")
    later = found.groupBy("id", "text_hash").agg(F.collect_set("at").alias("starts"))
    spans = StructType([StructField("spans", ArrayType(IntegerType()))])
    return later.mapInArrow(_span_batches(window), StructType([later.schema["id"], later.schema["text_hash"], *spans.fields]))


def _span_batches(window: int):
    merge = _merged(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), *merge(batch.column("starts"))],
                                             names=["id", "text_hash", "spans"])

    return run


def _remove(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    words = hash_words(texts, exact=True)
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    edges = spans.flatten().to_numpy(zero_copy_only=False)
    edges = edges + np.repeat(words.first[:-1], np.asarray(spans.value_lengths().fill_null(0)))
    depth[edges[::2]] += 1  # the ranges are disjoint, so no place occurs twice
    depth[edges[1::2]] -= 1
    kept = np.cumsum(depth[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(kept)])[words.first]
    return [join_words(words, kept), pa.array(words.counts), pa.array(words.counts - np.diff(left))]


def remove_repeats(documents: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out of each text the passages that ``find_repeats`` finds in it.

    The text becomes its remaining words, joined by single blanks (empty for a
    null text). New columns: ``n_words``, the words before, and ``n_removed``.
    All rows and all other columns stay; columns of the new names are replaced.
    """
    spans = persist(find_repeats(documents, window, id_col, text_col).select(
        F.col("id").alias("_passage_id"), F.col("text_hash").alias("_passage_text"), F.col("spans").alias("_passages")), "passages")
    size = spans.agg(F.sum(F.size("_passages") + 4)).first()[0] or 0
    keyed = documents.withColumns({"_passage_id": F.col(id_col), "_passage_text": F.hash(text_col)})
    joined = keyed.join(F.broadcast(spans) if size <= SENT_NUMBERS else spans, ["_passage_id", "_passage_text"], "left")
    new = StructType([StructField(text_col, StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    cleaned = add_columns(joined, [text_col, "_passages"], new, lambda: _remove, drop=["_passage_id", "_passage_text", "_passages"])
    order = documents.columns + [c for c in ("n_words", "n_removed") if c not in documents.columns]
    return cleaned.select(*order)


def removal_report(documents: DataFrame, window: int = 13) -> DataFrame:
    """Per document: its words, how many are removed, and a checksum of what stays."""
    cleaned = remove_repeats(documents.select("doc_id", "text"), window)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
