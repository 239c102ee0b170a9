"""Score texts with a class-based bigram model whose classes come from exchange clustering.

A word's probability is that of its class after the class before, times its own
share of its class. Words are assigned to classes by the exchange algorithm:
each is moved to the class that makes the corpus likeliest.

It starts on the driver with the most frequent words, which move one by one, and
all others, which move together with those of the same form, that is, with the
same last letter and length. Then every other word seen a few times leaves its
form: Spark counts the classes beside each word over the whole corpus and moves
the word to the class that suits these neighbours best. This is repeated with the
new classes until few words move. The number of words with a class of their own
therefore grows with the corpus.

Counts cover the whole corpus and stay in tables. Tasks are sent the counts and
classes of the most frequent words; the rest are joined and go by their form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from martkit.llm.columns import add_columns, persist
from martkit.llm.words import HashTable, Words, hash_words, mix, runs

#: Words that are clustered on their own, and forms of other words: 64 kinds of last byte in 4 lengths.
FREQUENT, FORMS, CLASSES = 1024, 256, 64
#: Words whose counts and classes are sent to every task: 17 bytes each.
SENT_WORDS = 1_000_000
#: Words seen this often are classed by their neighbours; the neighbours of rarer ones say too little.
CLASSED_FROM = 3
#: Words are moved until those that still move make up less than this share of all that may, or for so many rounds.
SETTLED, ROUNDS = 0.05, 3
#: Words whose neighbours are gathered at a time; few, since writers and workers hold thousands of rows at once.
BUCKET = 32
#: Counts that a task gathers before it passes them on.
HELD = 2_000_000
#: Stands for the end of a text, which is counted as a word.
END = mix(np.array([0xE0F], np.uint64))[0]
UNITS = 1 + FREQUENT + FORMS


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and forms of all words with an end after each text (form -1), and where texts begin."""
    last = words.data[words.ends - 1].astype(np.int64) if len(words.hashes) else np.zeros(0, np.int64)
    last[(last >= ord("A")) & (last <= ord("Z"))] += 32
    form = (last & 63) * 4 + np.minimum((words.ends - words.starts) // 4, 3)
    return (np.insert(words.hashes, words.first[1:], END), np.insert(form, words.first[1:], -1),
            words.first + np.arange(len(words.first)))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


class _Counter:
    """Adds up counts by key within a task and passes them on when there are many."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = self.summed = 0

    def add(self, keys: np.ndarray) -> bool:
        """Count the keys; tells whether it is time to pass the counts on."""
        found, n = np.unique(keys, return_counts=True)
        self.parts.append((found, n))
        self.size += len(found)
        if self.size > 2 * max(self.summed, HELD // 4):
            self.parts = [_sum_by_key(*(np.concatenate(x) for x in zip(*self.parts)))]
            self.size = self.summed = len(self.parts[0][0])
        return self.summed > HELD

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        done = _sum_by_key(*(np.concatenate(x) for x in zip(*self.parts))) if self.parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        self.parts, self.size, self.summed = [], 0, 0
        return done


def count_words(texts: DataFrame) -> DataFrame:
    """Counts of all distinct words of a one-column table: ``word`` (its hash), ``form`` and ``n``; an end for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Counter()
        forms: list[tuple[np.ndarray, np.ndarray]] = []

        def result() -> pa.RecordBatch:
            words, n = held.take()
            known, form = (np.concatenate(x) for x in zip(*forms)) if forms else (words, n)
            order = np.argsort(known, kind="stable")
            place = np.searchsorted(known[order], words)
            form = form[order][place] if len(words) else form
            forms.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(form.astype(np.int32)), pa.array(n)], names=["word", "form", "n"])

        for batch in batches:
            for at, to in runs(batch.column(0)):
                words, form, _ = _with_ends(hash_words(batch.column(0).slice(at, to - at)))
                distinct, first = np.unique(words, return_index=True)
                forms.append((distinct, form[first].astype(np.int16)))
                if held.add(words):
                    yield result()
        yield result()

    return texts.mapInArrow(count, "word long, form int, n long").groupBy("word", "form").agg(F.sum("n").alias("n"))


def _units(words: np.ndarray, form: np.ndarray, frequent: HashTable) -> np.ndarray:
    """Number of what each word is clustered as: 0 for ends, then frequent words, then forms."""
    unit = 1 + FREQUENT + form
    unit[form < 0] = 0
    at, key = frequent.find(words)
    unit[at] = 1 + key
    return unit


def count_pairs(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one in all texts; a text's first word follows an end."""
    table = HashTable(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for at, to in runs(batch.column(0)):
                words, form, _ = _with_ends(hash_words(batch.column(0).slice(at, to - at)))
                unit = _units(words, form, table)
                pairs += np.bincount(np.concatenate([[0], unit[:-1]]) * UNITS + unit, minlength=UNITS * UNITS)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], names=["pair", "n"])

    summed = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(UNITS * UNITS)
    pairs[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return pairs.reshape(UNITS, UNITS)


def exchange(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 10) -> np.ndarray:
    """Assign units to classes so that the class bigrams are as telling as single moves can make them.

    Unit 0, the end of a text, keeps class 0 for itself.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    n = len(pairs)
    weight = pairs.sum(1) + pairs.sum(0)
    label = np.zeros(n, np.int64)
    movable = 1 + np.argsort(-weight[1:], kind="stable")
    label[movable] = 1 + np.arange(n - 1) % (classes - 1)
    member = np.eye(classes)[label]
    after, before = pairs @ member, pairs.T @ member  # unit by class
    table = member.T @ after
    for _ in range(rounds):
        moved = 0
        for u in movable[weight[movable] > 0]:
            old, alone = label[u], pairs[u, u]
            out, into = after[u].copy(), before[u].copy()
            out[old] -= alone
            into[old] -= alone
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= alone
            row, column = table.sum(1), table.sum(0)
            gain = (f(table + out) - f(table)).sum(1) + (f(table + into[:, None]) - f(table)).sum(0)
            own = table.diagonal()
            gain += f(own + out + into + alone) + f(own) - f(own + out) - f(own + into)
            gain -= f(row + out.sum() + alone) - f(row) + f(column + into.sum() + alone) - f(column)
            gain[0] = -np.inf
            new = int(gain.argmax())
            new = old if gain[new] <= gain[old] + 1e-9 else new
            table[new] += out
            table[:, new] += into
            table[new, new] += alone
            if new != old:
                moved += 1
                label[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if not moved:
            break
    return label


@dataclass(frozen=True)
class Classes:
    """The class of every word: its own if it has one, or else that of its form.

    ``own`` goes with the sorted ``words`` and is -1 for those without. The last
    of ``forms`` is the class of ends.
    """

    words: np.ndarray
    own: np.ndarray
    forms: np.ndarray

    def finder(self) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """A function that gives each word's class, and which words are among ``words``, at what place."""
        table = HashTable(self.words if len(self.words) else np.zeros(1, np.uint64))

        def find(words: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            label = self.forms[form].astype(np.int64)
            at, key = table.find(words) if len(self.words) else (np.zeros(0, np.int64),) * 2
            own = self.own[key]
            label[at] = np.where(own >= 0, own, label[at])
            return label, at, key

        return find


def count_class_pairs(texts: DataFrame, classes: Classes) -> np.ndarray:
    """How often each class follows each other one in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, pairs = classes.finder(), np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for at, to in runs(batch.column(0)):
                words, form, _ = _with_ends(hash_words(batch.column(0).slice(at, to - at)))
                label = find(words, form)[0]
                pairs += np.bincount(np.concatenate([[0], label[:-1]]) * CLASSES + label, minlength=CLASSES * CLASSES)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], names=["pair", "n"])

    summed = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return pairs.reshape(CLASSES, CLASSES)


def _transitions(table: np.ndarray) -> np.ndarray:
    """log10 P(class | class before), by absolute discounting: what is taken off the pairs seen is spread by how common classes are."""
    share = (table.sum(0) + 1) / (table.sum() + CLASSES)
    row = table.sum(1, keepdims=True)
    spare = np.where(row > 0, 0.5 * (table > 0).sum(1, keepdims=True) / np.maximum(row, 1), 1)
    return np.log10(np.maximum(table - 0.5, 0) / np.maximum(row, 1) + spare * share)


def count_beside(texts: DataFrame, classes: Classes, movable: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Count the classes before and after each movable word, and how often each class follows each other one.

    The first result is a written table with buckets of words. Its sorted ``keys``
    name a word and a class beside it, each as the distance from the key before.
    """
    sides = 2 * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held, pairs = classes.finder(), _Counter(), np.zeros(CLASSES * CLASSES, np.int64)

        def rows(buckets: np.ndarray, first: np.ndarray, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            bounds = pa.array(np.append(first, len(keys)).astype(np.int32))
            return pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), pa.ListArray.from_arrays(bounds, pa.array(keys.astype(np.int32))),
                                               pa.ListArray.from_arrays(bounds, pa.array(n.astype(np.int32)))], names=["bucket", "keys", "n"])

        def result() -> pa.RecordBatch:
            keys, n = held.take()
            bucket, keys = np.divmod(keys.astype(np.int64), BUCKET * sides)
            first = np.flatnonzero(np.diff(bucket, prepend=-1))
            steps = np.diff(keys, prepend=0)
            steps[first] = keys[first]
            return rows(bucket[first], first, steps, n)

        for batch in batches:
            for at, to in runs(batch.column(0)):
                words, form, _ = _with_ends(hash_words(batch.column(0).slice(at, to - at)))
                label, place, key = find(words, form)
                pairs += np.bincount(np.concatenate([[0], label[:-1]]) * CLASSES + label, minlength=CLASSES * CLASSES)
                place, key = place[movable[key]], key[movable[key]]
                before, after = np.concatenate([[0], label[:-1]])[place], label[place + 1]  # an end follows every word
                if held.add(np.concatenate([key * sides + before, key * sides + CLASSES + after])):
                    yield result()
        yield result()
        found = np.flatnonzero(pairs)
        yield rows(np.array([-1]), np.array([0]), found, pairs[found])

    beside = persist(texts.mapInArrow(count, "bucket int, keys array<int>, n array<int>"), "neighbours")
    counted = beside.where("bucket = -1").select(F.explode(F.arrays_zip("keys", "n")).alias("p")).groupBy("p.keys").agg(F.sum("p.n").alias("n")).toArrow()
    table = np.zeros(CLASSES * CLASSES)
    table[counted["keys"].to_numpy()] = counted["n"].to_numpy()
    return beside.where("bucket >= 0"), table.reshape(CLASSES, CLASSES)


def best_classes(beside: DataFrame, classes: Classes, table: np.ndarray) -> np.ndarray:
    """The class that suits the neighbours of each counted word best, given how often classes follow each other.

    A word's counts meet in one task, which holds one bucket of words at a time.
    """
    sides = 2 * CLASSES
    transition = _transitions(table)
    gains = np.concatenate([transition, transition.T])  # of each class for a word, by the class before and the class after
    emission = np.log10(np.maximum(table.sum(0), 1))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts, done = -1, np.zeros(BUCKET * sides), []

        def decide() -> None:
            beside = counts.reshape(BUCKET, sides)
            seen = np.flatnonzero(beside.any(1))
            gain = beside[seen] @ gains - beside[seen, :CLASSES].sum(1, keepdims=True) * emission
            gain[:, 0] = -np.inf  # kept for ends
            done.append((current * BUCKET + seen, gain.argmax(1)))

        def result() -> pa.RecordBatch:
            words, best = (np.concatenate(x) for x in zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(best.astype(np.int32))], names=["word", "class"])

        for batch in batches:
            buckets, keys, n = batch.columns
            bounds, keys, n = keys.offsets.to_numpy(), keys.values.to_numpy(), n.values.to_numpy()
            for bucket, a, b in zip(buckets.to_pylist(), bounds, bounds[1:]):
                if bucket != current:
                    decide()
                    current, counts = bucket, np.zeros(BUCKET * sides)
                counts[np.cumsum(keys[a:b])] += n[a:b]
            if done:
                yield result()
        decide()
        yield result()

    chosen = beside.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(choose, "word long, class int").toArrow()
    best = classes.own.copy()
    best[chosen["word"].to_numpy()] = chosen["class"].to_numpy()
    return best


@dataclass(frozen=True)
class ClassModel:
    """What tasks need to score texts, and the table of all word counts for the rest.

    ``transition`` is log10 P(class | class before). A seen word has log10
    P(word | class) = log10 n + ``seen``, and an unseen one ``unseen``; both
    are given for each class. ``word_counts`` go with the words of ``classes``.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    word_counts: np.ndarray
    classes: Classes
    transition: np.ndarray
    seen: np.ndarray
    unseen: np.ndarray


def fit(documents: DataFrame, text_col: str = "text") -> ClassModel:
    """Learn the model from all texts; an empty table gives a model that has seen nothing."""
    texts = documents.select(F.col(text_col))
    counts = persist(count_words(texts), "word_counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(SENT_WORDS).select("word", "n").toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    frequent = np.sort(words[words != END][:FREQUENT])
    order = np.argsort(words)
    words, n = words[order], n[order]
    padded = np.pad(frequent, (0, FREQUENT - len(frequent)), constant_values=np.uint64(0xFFFFFFFFFFFFFFFF))
    units = exchange(count_pairs(texts, padded))
    own = np.full(len(words), -1, np.int8)
    own[np.searchsorted(words, frequent)] = units[1 : 1 + len(frequent)]
    own[words == END] = 0
    classes = Classes(words, own, np.append(units[1 + FREQUENT :], 0).astype(np.int8))
    movable = (own < 0) & (n >= CLASSED_FROM)
    for _ in range(ROUNDS if movable.any() else 0):
        beside, pairs = count_beside(texts, classes, movable)
        best = best_classes(beside, classes, pairs)
        moved = n[best != classes.own].sum()
        classes = replace(classes, own=best)
        if moved < SETTLED * n[movable].sum():
            break
    table = count_class_pairs(texts, classes)

    # In each class, unseen words get the share of words seen once.
    once = np.zeros(CLASSES)
    for form, k in counts.where("n = 1 and form >= 0").groupBy("form").count().collect():
        once[classes.forms[form]] += k
    total = table.sum(0)
    unseen = np.minimum((once + 0.5) / (total + 1), 0.99)
    seen = np.log10((1 - unseen) / np.maximum(total, 1))
    return ClassModel(counts, tokens, distinct, n, classes, _transitions(table), seen, np.log10(unseen))


PARTIAL = StructType([
    StructField("n_tokens", LongType()), StructField("_known", LongType()), StructField("_base", DoubleType()),
    StructField("_score", DoubleType()), StructField("_words", ArrayType(LongType())), StructField("_classes", ArrayType(IntegerType())),
])


def _scorer(classes: Classes, n: np.ndarray, transition: np.ndarray, seen: np.ndarray):
    find = classes.finder()
    log_n, log_next = np.log10(np.maximum(n, 1)), np.log10(n + 1.0)

    def make(texts: pa.Array) -> list[pa.Array]:
        words, form, first = _with_ends(hash_words(texts))
        label, at, key = find(words, form)
        score = transition[np.concatenate([[0], label[:-1]]), label]
        base, found = np.zeros(len(words)), np.zeros(len(words), bool)
        found[at] = True
        base[at] = log_next[key]
        score[at] += log_n[key] + seen[label[at]]
        rest = np.flatnonzero(~found)
        bounds = pa.array(np.searchsorted(rest, first).astype(np.int32))
        return [
            pa.array(np.diff(first)), pa.array(np.add.reduceat(found.astype(np.int64), first[:-1])),
            pa.array(np.add.reduceat(base, first[:-1])), pa.array(np.add.reduceat(score, first[:-1])),
            pa.ListArray.from_arrays(bounds, pa.array(words[rest].view(np.int64))),
            pa.ListArray.from_arrays(bounds, pa.array(label[rest].astype(np.int32))),
        ]

    return make


def score(documents: DataFrame, model: ClassModel, text_col: str = "text") -> DataFrame:
    """Replace the texts by ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the words and the end of a text, and
    ``base_score`` that of a unigram model with one added to each count. Null and
    empty texts consist of their end. Each row gives one row, repeated ones too.
    """
    sent = (model.classes, model.word_counts, model.transition, model.seen)
    scored = persist(add_columns(documents, [text_col], PARTIAL, lambda: _scorer(*sent), drop=[text_col]).withColumn(
        "_row", F.monotonically_increasing_id()), "partial_scores")
    rare = scored.select("_row", F.explode(F.arrays_zip("_words", "_classes")).alias("w")).select(
        "_row", F.col("w._words").alias("word"), F.col("w._classes").alias("class"))
    rare = rare.groupBy("_row", "word", "class").agg(F.count("*").alias("k")).join(model.counts.select("word", "n"), "word", "left")

    def by_class(values: np.ndarray) -> Column:
        return F.array(*[F.lit(float(v)) for v in values])[F.col("class")]

    seen = F.col("n").isNotNull()
    gained = F.when(seen, F.log10("n") + by_class(model.seen)).otherwise(by_class(model.unseen))
    added = rare.groupBy("_row").agg(
        F.sum(F.when(seen, F.col("k")).otherwise(0)).alias("_known2"), F.sum(F.col("k") * gained).alias("_score2"),
        F.sum(F.col("k") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("_base2"))
    zero = F.lit(0.0)
    size = float(np.log10(model.tokens + model.distinct + 1))
    return scored.join(added, "_row", "left").withColumns({
        "n_known": F.col("_known") + F.coalesce("_known2", F.lit(0)),
        "train_tokens": F.lit(model.tokens).cast("long"),
        "base_score": F.col("_base") + F.coalesce("_base2", zero) - F.col("n_tokens") * size,
        "score": F.col("_score") + F.coalesce("_score2", zero),
    }).drop("_row", *[f.name for f in PARTIAL if f.name[0] == "_"], "_known2", "_score2", "_base2")


def text_scores(documents: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Score every document with a model that has seen all folds but one; a checksum of the id tells the fold."""
    folded = documents.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % folds == held_out).alias("held_out"), "text")
    return score(folded, fit(folded.where("not held_out")))
