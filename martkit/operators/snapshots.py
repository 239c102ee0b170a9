"""Which warehouse snapshots exist and which one readers should use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_publish_history(manifests: DataFrame) -> DataFrame:
    """One row for each published snapshot and table in it, with the table's folders and rows.

    ``row_count`` is null if the count of any folder is missing. A snapshot
    without tables has one row with a null table. ``for_readers`` marks the
    snapshot published last among those whose audit found no faults.
    """
    published = manifests.where("published_at is not null")
    best = published.where("violations = 0").agg(F.max(F.struct("published_at", "snapshot_id")).alias("_best"))
    entries = F.filter("tables", lambda t: t.isNotNull())

    def table(name: Column) -> Column:
        own = F.filter(entries, lambda t: t["table_name"].eqNullSafe(name))
        return F.struct(
            name.alias("table_name"), F.transform(own, lambda t: t["folder"]).alias("folders"),
            F.aggregate(own, F.lit(0).cast("long"), lambda n, t: n + t["row_count"]).alias("row_count"))

    names = F.array_distinct(F.transform(entries, lambda t: t["table_name"]))
    listed = published.withColumn("_table", F.explode_outer(F.transform(names, table)))
    return listed.crossJoin(F.broadcast(best)).select(
        "snapshot_id", "_table.table_name", "load_kind", "published_at", "violations", "_table.folders", "_table.row_count",
        F.coalesce(F.col("snapshot_id") == F.col("_best.snapshot_id"), F.lit(False)).alias("for_readers"))


LOAD_PUBLISH_HISTORY_SQL = """
WITH published AS (SELECT * FROM snapshot_manifests WHERE published_at IS NOT NULL),
entries AS (
  SELECT snapshot_id, i, tables[i] AS t
  FROM (SELECT snapshot_id, tables, UNNEST(RANGE(1, LEN(tables) + 1)) AS i FROM published)
  WHERE tables[i] IS NOT NULL
),
per_table AS (
  SELECT snapshot_id, t.table_name AS table_name, LIST(t.folder ORDER BY i) AS folders,
         CASE WHEN COUNT(t.row_count) = COUNT(*) THEN CAST(SUM(t.row_count) AS BIGINT) END AS row_count
  FROM entries GROUP BY snapshot_id, t.table_name
),
best AS (SELECT snapshot_id FROM published WHERE violations = 0 ORDER BY published_at DESC, snapshot_id DESC LIMIT 1)
SELECT p.snapshot_id, e.table_name, p.load_kind, p.published_at, p.violations, e.folders, e.row_count,
       COALESCE(p.snapshot_id = (SELECT snapshot_id FROM best), FALSE) AS for_readers
FROM published p LEFT JOIN per_table e USING (snapshot_id)
"""
