"""A manifest of a dataset: a tree of hashes that proves what each row was.

Rows are the leaves; every three consecutive nodes are hashed into one, until
one is left for each source, and the sources' roots likewise until one root is
left for the whole dataset. Whoever knows the root can check any row with the
few sibling hashes on its way up.

Leaves are dealt to builders in aligned blocks, each the leaves of one complete
subtree, so that all nodes up to its top lie in one block. A builder appends its nodes
to a log in the order in which they are completed (postorder). Where a node lies
in the log follows from the sizes of the subtrees before it, so siblings are
addressed without any index. The tops of the blocks are the leaves of the next
level of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martkit.functions.keys import number_rows
from martkit.llm.columns import add_columns, persist, send_if_small

ARITY = 3
#: Levels that one builder completes: it gets up to 6561 leaves.
HEIGHT = 8
#: Characters of a hash in hexadecimal.
DIGEST = 64


def hash_row(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: ``-`` for a null, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def height_of(nodes: int) -> int:
    """Levels above the leaves of a tree."""
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // ARITY), height + 1
    return height


def log_positions(level: int, index: np.ndarray, leaves: int, height: int) -> np.ndarray:
    """Where nodes of a level lie in the log of a tree that is written in postorder.

    Before a node come all nodes of its own and lower levels that end with it or
    earlier, and the higher ones that end before it begins.
    """
    begin = index * ARITY**level
    end = np.minimum(begin + ARITY**level, leaves)
    lower = sum(-(-end // ARITY**m) for m in range(level + 1))
    return lower + sum(begin // ARITY**m for m in range(level + 1, height + 1)) - 1


def write_log(leaves: list[str], height: int) -> str:
    """The log of a tree over ``leaves``; its last node is the top."""
    log: list[str] = []
    open_nodes: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(level: int, node: str) -> None:
        log.append(node)
        if level < height:
            open_nodes[level].append(node)
            if len(open_nodes[level]) == ARITY:
                close(level)

    def close(level: int) -> None:
        run, open_nodes[level] = open_nodes[level], []
        complete(level + 1, sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if open_nodes[level]:
            close(level)
    return "".join(log)


def read_siblings(log: str, leaves: int, height: int) -> list[list[tuple[int, str]]]:
    """For each leaf and level: its place in the run of siblings, and the others' hashes in order."""
    steps = []
    leaf = np.arange(leaves)
    for level in range(height):
        count = -(-leaves // ARITY**level)
        at = log_positions(level, np.arange(count), leaves, height) * DIGEST
        nodes = [log[a : a + DIGEST] for a in at.tolist()]
        around = [(i % ARITY, "".join(nodes[i - i % ARITY : i] + nodes[i + 1 : i - i % ARITY + ARITY])) for i in range(count)]
        steps.append([around[i] for i in (leaf // ARITY**level).tolist()])
    return [list(x) for x in zip(*steps)] if steps else [[] for _ in range(leaves)]


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof.split("/")[1:]:
        at = 1 + int(step[0]) * DIGEST
        leaf = sha256((step[1:at] + leaf + step[at:]).encode()).hexdigest()
    return leaf


@dataclass(frozen=True)
class Level:
    """Nodes (``tree``, ``place``, ``block``, ``size``, ``node`` and others) and the logs that builders wrote over them."""

    nodes: DataFrame
    logs: DataFrame


def _builder(height: int):
    def build(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        log = write_log(block["node"].to_pylist(), min(height, height_of(size)))
        row = {"tree": key[0].as_py(), "block": key[1].as_py(), "size": size, "log": log, "top": log[-DIGEST:]}
        return pa.Table.from_pylist([row])

    return build


def build_trees(nodes: DataFrame, height: int = HEIGHT) -> tuple[list[Level], DataFrame]:
    """Build a tree over the nodes of each ``tree``: returns the levels of blocks and the roots (``tree``, ``root``).

    ``nodes`` has ``tree``, ``place`` (from 0, without gaps), ``size`` (nodes of the tree) and ``node`` (a hash).
    """
    full = ARITY**height
    levels: list[Level] = []
    roots = []
    while True:
        nodes = nodes.withColumn("block", F.expr(f"place div {full}"))
        logs = persist(nodes.select("tree", "place", "block", "size", "node").groupBy("tree", "block").applyInArrow(
            _builder(height), "tree long, block long, size long, log string, top string"), "merkle")
        levels.append(Level(nodes, logs))
        roots.append(logs.where(F.col("size") <= full).select("tree", F.col("top").alias("root")))
        nodes = logs.where(F.col("size") > full).select(
            "tree", F.col("block").alias("place"), F.expr(f"(size + {full - 1}) div {full}").alias("size"), F.col("top").alias("node"))
        if nodes.isEmpty():
            break
    found = roots[0]
    for more in roots[1:]:
        found = found.unionAll(more)
    return levels, found


def _prover(height: int):
    def prove_block(key: tuple, block: pa.Table, logs: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        above, log = logs["above"][0].as_py(), logs["log"][0].as_py()
        steps = read_siblings(log, len(block), min(height, height_of(logs["size"][0].as_py())))
        proofs = ["".join(f"/{place}{others}" for place, others in own) + above for own in steps]
        return block.drop_columns(["size", "node"]).append_column("proof", pa.array(proofs, pa.string()))

    return prove_block


def prove(levels: list[Level], above: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Add each lowest node's ``proof``: for every level up, a slash, its place among its siblings and their hashes.

    ``above`` has, for each ``tree``, the proof of its root in a larger tree
    (``proof``, empty if there is none).
    """
    full = ARITY**height
    for number, level in reversed(list(enumerate(levels))):
        tops = level.logs.where(F.col("size") <= full).join(above, "tree").select("tree", "block", "size", "log", F.col("proof").alias("above"))
        if number + 1 < len(levels):
            parents = found.select("tree", F.col("place").alias("block"), F.col("proof").alias("above"))
            tops = tops.unionAll(level.logs.where(F.col("size") > full).join(parents, ["tree", "block"]).select("tree", "block", "size", "log", "above"))
        kept = [f for f in level.nodes.schema.fields if f.name not in ("size", "node")]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", proof string"
        found = level.nodes.groupBy("tree", "block").cogroup(tops.groupBy("tree", "block")).applyInArrow(_prover(height), schema)
    return found


def build_manifest(rows: DataFrame, leaf: str, group: str, order: Sequence[str], keep: Sequence[str] = (),
                   height: int = HEIGHT) -> DataFrame:
    """Build the tree over a table and return each row's place in it, with a proof.

    ``leaf`` is the column with the row's hash. Rows are ordered by ``order``
    within their ``group`` (nulls first; text by its UTF-8 bytes), then by their
    hash, so that repeated rows have a fixed order. Returns the columns
    ``keep``, ``leaf``, ``subroot`` (the group's root), ``root`` and ``proof``,
    which ``fold`` turns back into the root. An empty table has no tree and gives no rows.
    """
    columns = {"_group": F.col(group), "leaf": F.col(leaf)} | {f"_order{i}": F.col(c) for i, c in enumerate(order)} | {f"_kept{i}": F.col(c) for i, c in enumerate(keep)}
    # written first, since numbering goes over its rows twice and their hashes are costly
    named = persist(rows.select(*[c.alias(name) for name, c in columns.items()]), "merkle-rows")
    numbered = number_rows(named, ["_group", *[f"_order{i}" for i in range(len(order))], "leaf"], "_number")
    groups = number_rows(numbered.groupBy("_group").agg(F.min("_number").alias("_first"), F.count("*").alias("size")), ["_group"], "tree", start=-1)
    groups = persist(groups, "merkle-groups").withColumnRenamed("_group", "_name")
    nodes = numbered.join(send_if_small(groups), F.col("_group").eqNullSafe(F.col("_name"))).select(
        "tree", (F.col("_number") - F.col("_first")).alias("place"), "size", F.col("leaf").alias("node"), "leaf", *[f"_kept{i}" for i in range(len(keep))])
    levels, subroots = build_trees(persist(nodes, "merkle-leaves"), height)
    trees = groups.count()
    top, roots = build_trees(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                             F.lit(trees).cast("long").alias("size"), F.col("root").alias("node"), F.col("root").alias("subroot")), height)
    root = roots.withColumn("proof", F.lit(""))
    above = persist(prove(top, root, height).select(F.col("place").alias("tree"), "subroot", "proof"), "merkle-sources")
    proven = prove(levels, above.select("tree", "proof"), height)
    whole = roots.first()  # the only root, if there are any rows
    return proven.join(send_if_small(above.select("tree", "subroot")), "tree").select(
        *[F.col(f"_kept{i}").alias(c) for i, c in enumerate(keep)], "leaf", "subroot",
        F.lit(whole and whole["root"]).cast("string").alias("root"), "proof")


def check_proofs(manifest: DataFrame, claimed: str) -> DataFrame:
    """Fold each row's ``proof`` over the hash in ``claimed``.

    Adds ``proof_sha256`` (the siblings' hashes, hashed together),
    ``folded_root`` and ``verified``, which tells whether that is the root.
    """
    def check(proofs: pa.Array, hashes: pa.Array) -> list[pa.Array]:
        proofs, hashes = proofs.to_pylist(), hashes.to_pylist()
        siblings = [sha256("".join(step[1:] for step in p.split("/")).encode()).hexdigest() for p in proofs]
        return [pa.array(siblings, pa.string()), pa.array([fold(h, p) for h, p in zip(hashes, proofs)], pa.string())]

    new = StructType([StructField("proof_sha256", StringType()), StructField("folded_root", StringType())])
    return add_columns(manifest, ["proof", claimed], new, lambda: check).withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest_report(documents: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Prove every document, and show that documents which lost their line breaks since are found out.

    Every second document, told by a checksum of its id, is checked as it would be without them.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    is_damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    damaged = hash_row([*map(F.col, fields), F.replace("text", F.lit("\n"), F.lit(""))])
    hashed = documents.select("doc_id", "source", hash_row([*map(F.col, fields), F.col("text")]).alias("leaf"),
                              F.when(is_damaged, damaged).alias("damaged"))
    proven = build_manifest(hashed, "leaf", "source", ["doc_id"], keep=["doc_id", "damaged"], height=height)
    claimed = proven.withColumn("claimed", F.coalesce("damaged", "leaf"))
    return check_proofs(claimed, "claimed").select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
