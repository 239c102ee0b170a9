"""Segments at several dates, and new revenue judged by saved forecasts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from martkit.operators import segmentation
from martkit.plans import analytics
from martkit.sources.warehouse import load_warehouse

DATES = ("2021-07-01", "2021-07-15", "2025-01-01")


def test_features_at_a_date_equal_those_of_earlier_facts(spark, data_root):
    for folder in ("odd", "sf0.001"):
        wh = load_warehouse(spark, os.path.join(data_root, folder))
        found = segmentation.rfm_at(wh.fact_sales, wh.dim_customer, DATES)
        for day in DATES:
            before = wh.fact_sales.where(F.col("date_key") < int(day.replace("-", "")))
            expected = segmentation.rfm_features(before, wh.dim_customer)
            own = found.where(F.col("snapshot") == day).drop("snapshot")
            shift = own.agg(F.min("recency")).first()[0] - 1  # features count from the last sale, not from a given date
            assert own.count() == expected.count() > 0
            assert own.withColumn("recency", (F.col("recency") - shift).cast("int")).exceptAll(expected).count() == 0


def test_moves_link_snapshots(spark, sf0001):
    moves = analytics.customer_segment_migration(spark, sf0001).toPandas()
    assert moves["to_label"].notna().all() and not moves.duplicated(["customer_id", "to_snapshot"]).any()
    first, second = (moves[moves["to_snapshot"] == d] for d in sorted(moves["to_snapshot"].unique()))
    both = second.merge(first, on="customer_id", how="left", suffixes=("", "_before"))
    assert (both["from_label"].fillna("-") == both["to_label_before"].fillna("-")).all()
    assert set(first["customer_id"]) <= set(second["customer_id"])


def test_saved_models_judge_new_months(spark, sf0001):
    found = analytics.forecast_vs_actuals(spark, sf0001)
    assert not found.isEmpty()
    ahead = analytics.forecast_by_category(spark, sf0001).toPandas().fillna({"category": "-"})
    rows = found.toPandas().fillna({"category": "-"}).merge(ahead, on=["region_name", "category", "ds"], suffixes=("", "_again"))
    assert len(rows) and all((rows[c].fillna(0) - rows[f"{c}_again"].fillna(0)).abs().max() < 1e-6 for c in ("yhat", "yhat_lower", "yhat_upper"))
    known = found.where("yhat_lower is not null")
    assert known.where("status != case when actual > yhat_upper then 'above' when actual < yhat_lower then 'below' else 'within' end").isEmpty()
    assert found.where("yhat_lower is null and status != 'unknown'").isEmpty()
