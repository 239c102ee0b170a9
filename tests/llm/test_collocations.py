"""Phrase mining against plain counting, on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from martkit.llm import collocations

RNG = np.random.default_rng(4)
WORDS = ["alpha", "Beta", "g", "é", "😀", "zeta-x", "eta", "theta"]
PHRASES = ["new york city hall", "kick the bucket", "ping ping ping"]


def line() -> str:
    parts = RNG.choice(WORDS + PHRASES, RNG.integers(1, 9))
    return "".join(str(p) + str(RNG.choice([" ", "\t ", ", ", ".", "\n", " \x0b", "!? ", "\xa0"], p=[0.6, 0.1, 0.1, 0.05, 0.05, 0.03, 0.03, 0.04])) for p in parts)


ROWS = [(i, line(), [None, "en", "und", "a b"][i % 4]) for i in range(400)]
ROWS += [(1, None, "en"), (2, "", None), (None, " .,; ", None), (3, "New York City Hall " * 30, "en"), (3, "New York City Hall " * 30, "en"), (4, "x y", "xx")]


def brute_force(rows: list[tuple], least: int, longest: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            count.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, count in counts.items():
        total = sum(c for w, c in count.items() if len(w) == 1)
        frequent = {w: a for w, a in count.items() if len(w) > 1 and a >= least}
        inside = {w[i:j] for w, a in frequent.items() for i in range(len(w)) for j in range(i + 1, len(w) + 1) if j - i < len(w) and count[w[i:j]] <= a}
        scored = []
        for w, a in frequent.items():
            if w not in inside:
                score, _, left, right = min((1000 * a * total // (count[w[:k]] * count[w[k:]]), k, count[w[:k]], count[w[k:]]) for k in range(1, len(w)))
                scored.append((-score, -a, " ".join(w).encode(), left, right))
        result += [(lang, rank, phrase.decode(), -a, left, right, total, -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("least,longest,sent", [(5, 5, 5_000_000), (3, 4, -1), (40, 3, 5_000_000)])
def test_collocations_match_plain_counts(spark, monkeypatch, least, longest, sent):
    monkeypatch.setattr(collocations, "SENT_PHRASES", sent)
    table = spark.createDataFrame([(*r, 1, "own") for r in ROWS], "doc_id long, text string, lang string, n long, words string").repartition(3)
    expected = brute_force(ROWS, least, longest, 20)
    assert expected
    found = collocations.mine_collocations(table, min_count=least, longest=longest, top=20)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_nothing_frequent(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    assert collocations.mine_collocations(table, min_count=10_000).count() == 0
    assert collocations.mine_collocations(table.limit(0)).count() == 0
