"""Removal of shared passages against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import repeated_passages

RNG = np.random.default_rng(3)
COMMON = ["".join(RNG.choice(list("aeioustrnl"), 3)) for _ in range(60)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(COMMON, words))


PASSAGE, LICENCE = prose(60), prose(14)
TEXTS = [
    None, "", " \n\t", "one", prose(12), PASSAGE, PASSAGE, PASSAGE.upper(), PASSAGE.replace(" ", "\n  "), prose(50) + " " + PASSAGE,
    f"{prose(5)} {LICENCE} {prose(30)} {LICENCE} {prose(3)}", LICENCE, f"{LICENCE} end", prose(8000), "é ñ " * 40, "é ñ " * 9,
    " ".join(PASSAGE.split()[:12]), " ".join(PASSAGE.split()[7:20]), " ".join(PASSAGE.split()[20:45]) + prose(20), "x" * 9000,
    *[f"{prose(n)} {LICENCE} {prose(n)}" for n in (1, 2, 40)],
]


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    """Words left and removed, by comparing every window with every other document's."""
    split = [[w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w] for _, text in rows]
    first: dict[tuple, int] = {}
    for (i, _), words in zip(rows, split):
        for k in range(len(words) - window + 1) if i is not None else ():
            key = tuple(words[k : k + window])
            first[key] = min(i, first.get(key, i))
    done = []
    for (i, _), words in zip(rows, split):
        gone = {k + j for k in range(len(words) - window + 1) if i is not None and first[tuple(words[k : k + window])] < i for j in range(window)}
        done.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return done


@pytest.mark.parametrize("window", [13, 5, 30])
def test_removal_matches_brute_force(spark, window):
    rows = list(enumerate(TEXTS)) + [(20, prose(20)), (20, f"{prose(3)} {LICENCE}"), (7, PASSAGE.upper()), (None, PASSAGE), (None, None)]
    table = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, h string").repartition(4)
    found = repeated_passages.remove_repeats(table, window)
    assert found.columns == ["doc_id", "text", "h", "n_words", "n_removed"]
    order = lambda x: (x[0] is not None, x)
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()), key=order) == sorted(brute_force(rows, window), key=order)


def test_shuffled_joins_give_the_same(spark, monkeypatch):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    expected = {(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in brute_force(list(enumerate(TEXTS)), 13)}
    monkeypatch.setattr(repeated_passages, "SENT_NUMBERS", -1)
    assert {tuple(r) for r in repeated_passages.removal_report(table).collect()} == expected
    assert repeated_passages.removal_report(table.limit(0)).count() == 0
    assert repeated_passages.removal_report(table.withColumn("text", F.lit(None).cast("string"))).where("n_words > 0").count() == 0


def test_lengths_double():
    assert repeated_passages.window_lengths(13) == [7, 13]
    assert repeated_passages.window_lengths(50) == [7, 13, 25, 50]


@pytest.mark.parametrize("batch", [3, 10_000])
def test_frequent_windows_reach_across_partitions(spark, batch):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)}
    before = {k: spark.conf.get(k) for k in settings}
    rows = [(int(h), int(i), k) for k, (h, i) in enumerate(zip(RNG.choice([5, -3, 8, 9, 10, 11], 900, p=[0.7, 0.2, 0.04, 0.03, 0.02, 0.01]), RNG.integers(0, 300, 900)))]
    rows += [(20 + k, k, k) for k in range(30)] + [(60, 1, 1), (60, 1, 2), (60, 2, 1)]
    ids: dict = {}
    for h, i, _ in rows:
        ids.setdefault(h, set()).add(i)
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        table = spark.createDataFrame(rows, "h long, id long, at int")
        found = [tuple(r) for r in repeated_passages.repeated(table).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(found) == sorted((*r, min(ids[r[0]])) for r in rows if len(ids[r[0]]) > 1)
