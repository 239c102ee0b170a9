"""Surrogate keys and first-row selection that do not depend on partitioning.

A global ``row_number()`` runs in a single task and ``monotonically_increasing_id``
changes with partitioning, so neither suits a warehouse that must hand out the
same consecutive keys on every run. ``number_rows`` sorts the rows into ranges,
numbers each range on its own and adds the counts of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.sources.warehouse import new_run_dir

#: Low bits of Spark's increasing ids, which number the rows of one partition.
ROW_BITS = (1 << 33) - 1
#: Rows that one task groups at a time: a few hundred bytes each in its hash tables.
TASK_ROWS = 500_000


def spread_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, by ``keys`` to as many tasks as keep each one small.

    Grouping by nearly unique keys holds almost every row of a task in memory.
    With more rows there are more tasks, so a task's memory stays the same.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *keys)


def number_rows(df: DataFrame, order: Sequence[str], out: str, start: int | Column = 0) -> DataFrame:
    """Add ``out`` = start + 1, 2, ... in the order of ``order`` (ascending, nulls first).

    Equals ``start + row_number() OVER (ORDER BY order...)``. Spark deals the
    rows to partitions by bounds that it samples from the order columns, so
    sparse values, such as hashes, spread as well as dense ones, and rows that
    agree in the first column are split by the others. Each partition is sorted
    and written with its row numbers; the counts of the partitions before are
    then added. Rows that agree in all order columns get their numbers in any
    order, but keep them, as they are read from the written table.
    """
    path = f"{new_run_dir(df.sparkSession, 'numbered')}.parquet"
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id().bitwiseAND(ROW_BITS)}).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    # one row for each partition
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    first = start if isinstance(start, Column) else F.lit(start)
    numbered = rows.join(F.broadcast(offsets), "_part").withColumn(out, (first + F.col("_before") + F.col("_row") + 1).cast("long"))
    return numbered.select(*[c for c in df.columns if c != out], out)


def first_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    attrs: Sequence[str],
    first_col: str = "_first",
) -> DataFrame:
    """One row per key with ``attrs`` taken from the row that comes first in ``order``.

    Uses ``min_by`` over a struct, which Spark aggregates partially before the
    shuffle, so a key holding a large share of the rows is reduced map-side.
    The position of the first row is kept as struct column ``first_col``.
    """
    pos = F.struct(*[F.col(c) for c in order])
    if not attrs:
        return df.groupBy(*keys).agg(F.min(pos).alias(first_col))
    val = F.struct(*[F.col(c) for c in attrs])
    agg = df.groupBy(*keys).agg(
        F.min_by(val, pos).alias("_fb_val"), F.min(pos).alias(first_col)
    )
    return agg.select(*keys, *[F.col(f"_fb_val.{c}").alias(c) for c in attrs], first_col)


def max_key(df: DataFrame, key: str) -> Column:
    """Largest value of ``key`` as a literal column, 0 for an empty table.

    The one scalar is fetched to the driver; nothing else is collected.
    """
    value = df.agg(F.max(key)).first()[0]
    return F.lit(int(value) if value is not None else 0).cast("long")
