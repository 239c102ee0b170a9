"""The corpus pipeline on a small made-up corpus with one case for each stage."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

RNG = np.random.default_rng(8)
VOCABULARY = ["".join(RNG.choice(list("abdegilmnorstu"), RNG.integers(2, 9))) for _ in range(500)]


def prose(words: int) -> str:
    chosen = RNG.choice(VOCABULARY, words)
    return "\n".join(" ".join(chosen[i : i + 12]) + "." for i in range(0, words, 12))


ITEM = prose(24)
COPIED = prose(200)
CASES = {
    100: "one two three",  # too short
    101: " ".join(["again and again"] * 60),  # repeats itself
    102: COPIED,
    103: COPIED.replace(" ", "  ", 5) + " end",  # nearly the document before
    104: f"{prose(100)}\n{ITEM}\n{prose(100)}",  # a benchmark item
    105: f"{prose(90)}\nWrite to jane.roe@example.org or call +49 30 1234567.\n{prose(90)}",  # an invented person's data
}


@pytest.mark.parametrize("extra", ["kept long, n_words string, strict int, candidates string, pii_spans string, leak_items int, _own0 int", "n_chars long"])
def test_each_stage_does_its_part(spark, scratch, extra):
    texts = {i: prose(int(RNG.integers(80, 300))) for i in range(100)} | CASES
    names = [c.split()[0] for c in extra.split(", ")]
    rows = [(i, t, "en", f"s{i % 2}", *[7 if c.split()[1] in ("int", "long") else "own" for c in extra.split(", ")]) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {extra}")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("b", ITEM)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left, gone = docs, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, left, scratch).write.parquet(f"{scratch}/{number}")
        before, left = left, spark.read.parquet(f"{scratch}/{number}")
        assert left.columns == docs.columns
        gone.append({r.doc_id for r in before.select("doc_id").exceptAll(left.select("doc_id")).collect()})
    assert {100, 101} <= gone[0] and not gone[0] & {102, 103, 104, 105} and len(gone[0]) < 10
    assert gone[1:] == [{103}, {104}, set()]
    result = {r.doc_id: r for r in left.collect()}
    assert "jane.roe" not in result[105].text and "1234567" not in result[105].text
    for i, row in result.items():
        assert i == 105 or row.text == texts[i]
        assert all(row[c] == (len(row.text) if c == "n_chars" else 7 if isinstance(row[c], int) else "own") for c in names)
    packed = corpus_pipeline.STAGES[-1][1](spark, left, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(result)
