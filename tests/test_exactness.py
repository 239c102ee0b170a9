"""Cases in which results must not be cut, altered or dependent on arrival order."""

from __future__ import annotations

import os
from datetime import date

import pytest

from martkit.operators import baskets, forecast, segmentation
from martkit.plans import analytics
from martkit.sources.results import read_result_csv, write_result_csv


def test_rules_of_a_large_itemset(spark):
    items = [f"i{n:02}" for n in range(21)]
    sets = spark.createDataFrame([(items, 5), (items[:10], 8), (items[10:], 10)], "items array<string>, freq long")
    found = baskets.association_rules(sets, 100).collect()
    assert sorted((len(r.antecedents), len(r.consequents), r.confidence) for r in found) == [(10, 11, 5 / 8), (11, 10, 0.5)]


def test_itemsets_at_the_threshold_stay(spark):
    rows = [(["a", "b"],)] * 7 + [(["c", "d"],)] * 93
    found = baskets.frequent_itemsets(spark.createDataFrame(rows, "items array<string>"), 0.07).collect()
    assert {tuple(r["items"]): r.freq for r in found} == {("a",): 7, ("b",): 7, ("a", "b"): 7, ("c",): 93, ("d",): 93, ("c", "d"): 93}


def test_exact_short_series_is_continued_and_null_keys_stay(spark):
    def value(i: int) -> float:
        return 1000.0 + 10 * i + (300 if i % 12 == 11 else -20 * (i % 3))

    months = [date(2020 + i // 12, i % 12 + 1, 1) for i in range(26)]
    rows = [(k, months[i], value(i)) for k in ("x", None) for i in range(20)]
    series = spark.createDataFrame(rows, "category string, ds date, y double")
    found = forecast.forecast(series, ["category"]).collect()
    assert len(found) == 12 and {r.category for r in found} == {"x", None}
    # Months never seen before have no effect of their own; here all six after the twentieth have been seen.
    for r in found:
        assert r.yhat == pytest.approx(value(months.index(r.ds)), rel=0.01)


def test_segments_settle_or_raise(spark):
    points = spark.createDataFrame([(float(i),) for i in range(40)], "x double")
    with pytest.raises(segmentation.NotConverged):
        segmentation.lloyd_refine(points, [[0.0], [1.0]], ["x"], max_iter=1)


def test_saved_results_come_back_unchanged(spark, scratch):
    # Made-up values with blanks, quotes, commas and line breaks.
    rows = [("C1 ", 1), (" C1", 2), ('Tray 24", oak', 3), ("two\nlines", 4), ("a,b", 5)]
    table = spark.createDataFrame(rows, "id string, n int")
    write_result_csv(table, f"{scratch}/r.csv")
    assert sorted(map(tuple, read_result_csv(spark, f"{scratch}/r.csv", table.schema).collect())) == sorted(rows)


def test_null_category_has_a_forecast(spark, data_root):
    found = analytics.forecast_by_category(spark, os.path.join(data_root, "odd"))
    assert {r.category for r in found.select("category").distinct().collect()} >= {None}
