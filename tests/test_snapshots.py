"""Published snapshots and the calendar, on small made-up tables."""

from __future__ import annotations

from datetime import datetime

from martkit.operators.snapshots import load_publish_history

SCHEMA = ("snapshot_id long, load_kind string, written_at timestamp, published_at timestamp, violations long, "
          "tables array<struct<table_name string, folder string, row_count long>>")


def test_publish_history(spark):
    def at(day: int) -> datetime:
        return datetime(2025, 1, day)

    rows = [
        (1, "full", at(1), at(2), 0, [("f", "a", 3), None, ("f", None, 4), ("d", "b", None), (None, "c", 1)]),
        (2, "full", at(2), at(5), 0, None),
        (3, "full", at(3), at(5), 0, []),
        (4, "full", at(4), at(6), 1, [("f", "a", 1)]),
        (5, "full", at(5), None, 0, [("f", "a", 1)]),
    ]
    found = load_publish_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.snapshot_id, r.table_name): (r.folders, r.row_count, r.for_readers) for r in found} == {
        (1, "f"): (["a", None], 7, False), (1, "d"): (["b"], None, False), (1, None): (["c"], 1, False),
        (2, None): (None, None, False), (3, None): (None, None, True), (4, "f"): (["a"], 1, False)}
