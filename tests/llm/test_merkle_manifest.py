"""The manifest against a tree built in plain Python, on small made-up rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import merkle_manifest


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str], at: int, claimed: str) -> tuple[str, str, str]:
    """Root, siblings on the way from node ``at``, and the root reached with another hash in its place."""
    siblings, other = "", claimed
    while len(nodes) > 1:
        low = at - at % 3
        siblings += "".join(nodes[low:at] + nodes[at + 1 : low + 3])
        other = digest(*nodes[low:at], other, *nodes[at + 1 : low + 3])
        nodes, at = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)], at // 3
    return nodes[0], siblings, other


def expected(rows: list[tuple]) -> set[tuple]:
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    trees: dict = {}
    for row in sorted(rows, key=lambda r: (order(r[1]), order(r[0]), leaf_of(r))):
        trees.setdefault(row[1], []).append(row)
    subroots = [climb([leaf_of(r) for r in tree], 0, "")[0] for tree in trees.values()]
    found = set()
    for number, tree in enumerate(trees.values()):
        leaves = [leaf_of(r) for r in tree]
        for at, row in enumerate(tree):
            text = row[4].replace("\n", "") if row[4] and zlib.crc32(str(row[0]).encode()) % 2 == 0 else row[4]
            subroot, low, claimed = climb(leaves, at, leaf_of((*row[:4], text)))
            root, high, claimed = climb(subroots, number, claimed)
            found.add((row[0], leaves[at], subroot, root, digest(low + high), claimed, claimed == root))
    return found


SOURCES = [None, "", "a", "B", "é", "😀", "ａ", "alone"]


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_matches_plain_tree(spark, height):
    rows = [(i * 7919 - 40, SOURCES[0 if i % 3 == 0 else i % 7], None if i % 5 == 0 else "en", i, None if i % 11 == 0 else f"é {i}\n" * (i % 4)) for i in range(70)]
    rows += [(9, "alone", None, None, None), (5, "B", "en", 1, "x\ny"), (5, "B", "en", 1, "x\ny"), (5, "B", "en", 2, "x\ny")]
    schema = "doc_id long, source string, lang string, n_chars long, text string, leaf string"
    table = spark.createDataFrame([(*r, "own") for r in rows], schema).repartition(5)
    found = merkle_manifest.manifest_report(table, height).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)
    assert merkle_manifest.manifest_report(table.limit(0)).count() == 0
    lone = merkle_manifest.manifest_report(table.where("source = 'alone'")).collect()
    assert {tuple(r) for r in lone} == expected(rows[70:71])


def test_rows_are_hashed_once(spark):
    made = spark.sparkContext.accumulator(0)

    def text(number: int) -> str:
        made.add(1)
        return f"text {number}"

    texts = F.udf(text, "string").asNondeterministic()
    table = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("web").alias("source"), F.lit("en").alias("lang"), F.lit(8).alias("n_chars"), texts("id").alias("text"))
    assert merkle_manifest.manifest_report(table).count() == 200
    assert made.value == 200


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 28, 81])
def test_positions_follow_completion_order(leaves):
    nodes = [digest(str(k)) for k in range(leaves)]
    height = merkle_manifest.height_of(leaves)
    log = merkle_manifest.write_log(nodes, height)
    level = nodes
    for n in range(height + 1):
        at = merkle_manifest.log_positions(n, np.arange(len(level)), leaves, height) * merkle_manifest.DIGEST
        assert [log[a : a + merkle_manifest.DIGEST] for a in at] == level
        level = [digest(*level[k : k + 3]) for k in range(0, len(level), 3)]
    assert merkle_manifest.fold(nodes[-1], "".join(f"/{p}{s}" for p, s in merkle_manifest.read_siblings(log, leaves, height)[-1])) == log[-64:]
