"""Group near-identical documents with a forest of sorted MinHash signatures.

1. Each text becomes the set of its distinct shingles (runs of consecutive
   words). Texts with equal sets are grouped at once, and one stands for all.
2. The others are sorted by several orders of their MinHash signature, the
   trees of the forest. Texts whose order starts alike share a region of a tree.
   Within a region, a text's neighbour has the longest common prefix with it, so
   that the comparison is as deep as the region is dense. Each text is compared
   with its neighbour and with the text that is closest to what most of the
   region agrees on, which is the original where a region holds its copies.
3. Texts that are joined by such likely pairs form a cluster. Within it, links
   are confirmed on the full shingle sets. Only texts that aren't connected yet
   are compared, so that a cluster of many copies takes few comparisons, but all
   of these are, so that no component is split.
4. Clusters of more than ``BLOCK`` texts are first handled in blocks. A sample of
   all blocks then joins the components that go on from one block to the next.
   Only texts that are still outside their cluster's largest component are
   compared with the other blocks, one block of them with one other at a time.

Two texts of the threshold's similarity, 0.8, miss each other in all trees with
a probability below 0.001, and the more similar they are the less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from martkit.llm.columns import add_columns, persist, send_if_small
from martkit.llm.components import connect
from martkit.llm.words import hash_windows, hash_words, mix

TREES = 24
DEPTH = 6
HASHES = TREES * DEPTH
#: Signatures that agree in a smaller share of places than this below the threshold aren't compared in full:
#: 3.6 standard deviations of the estimate.
MARGIN = 0.12
#: Texts of a region or cluster that are compared in one piece of work.
BLOCK = 4096
#: The sample that joins the blocks of a cluster has about ``BLOCK`` texts, but so many of each block at least.
SAMPLED = 16

SKETCH = StructType([
    StructField("n_shingles", LongType()), StructField("set_a", LongType()), StructField("set_b", LongType()),
    StructField("trees", ArrayType(LongType())), StructField("signature", BinaryType()),
])

_seeds = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_FACTORS = (_seeds[:HASHES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_seeds[HASHES:] >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    hashes, first = hash_windows(hash_words(texts), size)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _sketch(size: int):
    def make(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, size)
        counts = np.array([len(x) for x in sets], np.int64)
        sums = np.zeros((2, len(sets)), np.uint64)
        least = np.zeros((HASHES, len(sets)), np.uint32)
        full = np.flatnonzero(counts)
        if len(full):
            every = np.concatenate(sets)
            first = (np.cumsum(counts) - counts)[full]
            sums[0, full], sums[1, full] = np.add.reduceat(every, first), np.add.reduceat(mix(every), first)
            short = (every >> np.uint64(32)).astype(np.uint32)
            for k in range(HASHES):
                least[k, full] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], first)
        keys = np.zeros((TREES, len(sets)), np.uint64)
        for tree in range(TREES):
            keys[tree] = tree
            for k in range(tree * DEPTH, tree * DEPTH + DEPTH):
                keys[tree] = mix(keys[tree] ^ least[k])
        flat = pa.array(np.ascontiguousarray(keys.T).view(np.int64).ravel())
        trees = pa.ListArray.from_arrays(pa.array(np.arange(0, TREES * len(sets) + 1, TREES, dtype=np.int32)), flat)
        marks = np.ascontiguousarray((mix(least.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8).T)
        return [pa.array(counts), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), trees,
                pa.array([row.tobytes() for row in marks], pa.binary())]

    return make


def _by_group(work: Callable[[pa.Table], tuple[np.ndarray, ...]], names: list[str]):
    """Apply ``work`` to tables of whole groups; rows arrive sorted by the columns region and block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(table: pa.Table) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in work(table.combine_chunks())], names=names)

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            starts = _starts(table)
            if len(starts) > 2:
                yield result(table.slice(0, starts[-2]))
                table = table.slice(starts[-2])
            rest = table
        if rest is not None and rest.num_rows:
            yield result(rest)

    return run


def _starts(table: pa.Table) -> np.ndarray:
    region, block = (table.column(c).to_numpy() for c in ("region", "block"))
    change = (region[1:] != region[:-1]) | (block[1:] != block[:-1])
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(region)]])


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)


def _neighbours(least_alike: float):
    """Compare each text with the one sorted before it and with its region's centre."""

    def work(table: pa.Table) -> tuple[np.ndarray, ...]:
        ids, marks, starts = table.column("id").to_numpy(), _signatures(table), _starts(table)
        later = np.setdiff1d(np.arange(1, len(ids)), starts)
        pairs = [(later, later - 1)]
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a > 2:
                pairs.append((np.arange(a, b), np.full(b - a, a + _centre(marks[a:b]))))
        x, y = (np.concatenate(p) for p in zip(*pairs))
        good = ((marks[x] == marks[y]).mean(1) >= least_alike) & (ids[x] != ids[y])
        return ids[x[good]], ids[y[good]]

    return work


def _centre(marks: np.ndarray) -> int:
    """The row that agrees most with the others: with the middle value of each sorted column, the majority's if there is one."""
    agreed = np.sort(marks, axis=0)[len(marks) // 2]
    return int((marks == agreed).sum(1).argmax())


def _confirmed(least_alike: float, percent: int):
    """Connect the texts of each cluster by links that hold on the full sets; yields a star for each component.

    If a group has visitors, rows that aren't at home in it, only these are
    compared with the others. One that has joined the cluster's main component
    needs no more links: other texts outside that component seek theirs themselves.
    """

    def connect_group(component, home, main, marks, sets) -> list[tuple[int, int]]:
        names, group = np.unique(component, return_inverse=True)
        made = []
        if not home.any():
            return made

        def try_link(x: int, y: int) -> None:
            nonlocal group
            shared = int((sets[y][np.minimum(np.searchsorted(sets[y], sets[x]), len(sets[y]) - 1)] == sets[x]).sum())
            if 100 * shared >= percent * (len(sets[x]) + len(sets[y]) - shared):
                made.append((component[x], component[y]))
                group = np.where(group == group[y], group[x], group)

        seeking = np.arange(len(home)) if home.all() else np.flatnonzero(~home)
        centre = np.flatnonzero(home)[_centre(marks[home])]
        for x in seeking[(marks[seeking] == marks[centre]).mean(1) >= least_alike]:
            if group[x] != group[centre]:
                try_link(x, centre)
        settled = main if main.any() or not home.all() else group == np.bincount(group).argmax()
        settled = np.flatnonzero(settled)[:1]
        for x in seeking:
            if (group[settled] == group[x]).any():
                continue
            alike = (marks == marks[x]).mean(1)
            near = np.flatnonzero((alike >= least_alike) & home & (group != group[x]))
            for y in near[np.argsort(-alike[near], kind="stable")]:
                if group[x] != group[y]:
                    try_link(x, y)
        return made

    def work(table: pa.Table) -> tuple[np.ndarray, ...]:
        component, home, main = (table.column(c).to_numpy(zero_copy_only=False) for c in ("component", "home", "main"))
        marks, starts, made = _signatures(table), _starts(table), []
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        for a, b in zip(starts[:-1], starts[1:]):
            made += connect_group(component[a:b], home[a:b], main[a:b], marks[a:b], sets[a:b])
        return tuple(np.array(made, np.int64).reshape(-1, 2).T)

    return work


def _sorted_groups(rows: DataFrame) -> DataFrame:
    return rows.repartition("region", "block").sortWithinPartitions("region", "block", "signature", "id")


def _likely_pairs(texts: DataFrame, least_alike: float) -> DataFrame:
    """Pairs of texts that are neighbours in a tree, or a text and its region's centre, with similar signatures."""
    placed = texts.select("id", F.posexplode("trees").alias("tree", "region"))
    crowded = placed.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    deep = f"tree * {DEPTH} + {DEPTH}"  # each tree goes on where its own part of the signature ends
    rows = placed.join(crowded, "region").join(texts.select("id", "signature"), "id").select(
        "region", F.pmod(F.xxhash64("region", "id"), F.ceil(F.col("n") / BLOCK)).alias("block"), "id",
        F.expr(f"concat(substring(signature, {deep} + 1, {HASHES}), substring(signature, 1, {deep}))").alias("signature"))
    return _sorted_groups(rows).mapInArrow(_by_group(_neighbours(least_alike), ["a", "b"]), "a long, b long")


def _cluster_rows(texts: DataFrame, clusters: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """Signature and shingle set of every text that is in a cluster, with its cluster, block and number of blocks."""

    def maker():
        return lambda texts: [pa.array([x.tobytes() for x in shingle_sets(texts, size)], pa.binary())]

    wanted = documents.join(send_if_small(clusters.select("id")), "id", "left_semi")
    sets = add_columns(wanted, ["text"], StructType([StructField("shingles", BinaryType())]), maker, drop=["text"])
    blocks = clusters.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return clusters.join(blocks, "region").join(texts.select("id", "signature"), "id").join(sets, "id").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks"))


def _links(texts: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Map every text that has a confirmed link to the smallest text of its component."""
    least_alike = percent / 100 - MARGIN
    clusters = persist(connect(_likely_pairs(texts, least_alike)).select(F.col("a").alias("id"), F.col("component").alias("region")), "clusters")
    rows = persist(_cluster_rows(texts, clusters, documents, size), "cluster_texts")
    rows = rows.withColumns({"home": F.lit(True), "main": F.lit(False)})

    def confirm(groups: DataFrame) -> DataFrame:
        return _sorted_groups(groups).mapInArrow(_by_group(_confirmed(least_alike, percent), ["a", "b"]), "a long, b long")

    def joined_by(links: DataFrame) -> DataFrame:
        return persist(connect(joined.select("a", F.col("component").alias("b")).union(links)), "joined")

    joined = connect(confirm(rows.withColumn("component", F.col("id")).drop("blocks")))
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return joined
    joined = persist(joined, "joined")
    sampled = F.pmod(F.xxhash64("region", "id"), F.least("blocks", F.lit(max(1, BLOCK // SAMPLED)))) == 0
    sample = _with_components(large.where(sampled), joined).withColumn("block", F.lit(0).cast("long"))
    joined = joined_by(confirm(sample.drop("blocks")))
    return joined_by(confirm(_visits(_with_components(large, joined))))


def _with_components(rows: DataFrame, joined: DataFrame) -> DataFrame:
    return rows.join(joined.withColumnRenamed("a", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))


def _visits(rows: DataFrame) -> DataFrame:
    """Groups of one block of a cluster and at most about ``BLOCK`` visitors: texts of other blocks outside the largest component."""
    sizes = rows.groupBy("region", "component").agg(F.count("*").alias("n"))
    clusters = sizes.groupBy("region").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).alias("parts")).where("parts > 0")
    rows = rows.join(clusters, "region").withColumn("main", F.col("component") == F.col("largest"))
    at_home = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn("at", F.col("block"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("block"))
    visiting = rows.where("not main").withColumns({
        "part": F.pmod(F.xxhash64("region", "id"), "parts"), "at": F.explode(others), "home": F.lit(False)})
    return at_home.unionByName(visiting).withColumn("block", F.col("at") * F.col("parts") + F.col("part")).drop(
        "at", "part", "parts", "blocks", "largest")


def group_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                     percent: int = 80) -> DataFrame:
    """One row for each document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the intersection of their shingle sets is at
    least ``percent`` per cent of the union. ``component_id`` is the smallest id
    that links lead to, the document's own included, and ``kept`` marks the
    document with that id. Texts without words (null, empty or blank) are linked
    with nothing. Rows that repeat an id and a text are kept or dropped alike. A
    row without an id is kept and stands for no other; its component is that of
    equal texts, if any.
    """
    documents = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = persist(add_columns(documents, ["text"], SKETCH, lambda: _sketch(shingle_words), drop=["text"]), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    texts = persist(sketched.where("id is not null and n_shingles > 0").groupBy(*same).agg(
        F.min_by(F.struct("id", "trees", "signature"), "id").alias("t")).select(*same, "t.*"), "distinct_texts")
    groups = texts.select("id", *same).join(_links(texts, documents, shingle_words, percent).withColumnRenamed("a", "id"), "id", "left")
    groups = groups.select(*same, F.coalesce("component", "id").alias("component_id"))
    found = sketched.select("id", *same).join(groups, same, "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id stays."""
    copies = persist(group_duplicates(documents, id_col, text_col, shingle_words, percent).where("not kept").select(id_col), "copies")
    return documents.join(send_if_small(copies), id_col, "left_anti")
