"""Segmentation, basket, forecast, approximation and dashboard jobs.

Each function takes a SparkSession and the folder holding the warehouse
tables and returns a DataFrame. Jobs that save results write them under a
fresh folder of the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import approx, baskets, cleaning, forecast, reports, segmentation
from martkit.sources.results import read_result_csv, write_result_csv
from martkit.sources.warehouse import load_warehouse, new_run_dir, read_table


# Segmentation

def _rfm(spark: SparkSession, location: str) -> DataFrame:
    return segmentation.rfm_features(read_table(spark, location, "fact_sales"), read_table(spark, location, "dim_customer"))


def rfm_features(spark: SparkSession, location: str) -> DataFrame:
    return _rfm(spark, location)


def rfm_zscores(spark: SparkSession, location: str) -> DataFrame:
    return segmentation.rfm_zscores(_rfm(spark, location))


def _segments(spark: SparkSession, location: str, run: str) -> tuple[DataFrame, DataFrame]:
    """RFM features and the k-means assignment, both written once under ``run``."""
    rfm = _rfm(spark, location)
    rfm.write.parquet(f"{run}/rfm.parquet")
    rfm = spark.read.parquet(f"{run}/rfm.parquet")
    segs = segmentation.kmeans_segments(segmentation.rfm_zscores(rfm))
    segs.write.parquet(f"{run}/segments.parquet")
    return rfm, spark.read.parquet(f"{run}/segments.parquet")


def kmeans_segments(spark: SparkSession, location: str) -> DataFrame:
    _, segs = _segments(spark, location, new_run_dir(spark, "kmeans_segments"))
    return segs


def segment_summary(spark: SparkSession, location: str) -> DataFrame:
    rfm, segs = _segments(spark, location, new_run_dir(spark, "segment_summary"))
    return segmentation.segment_summary(rfm, segs)


def customer_segmentation(spark: SparkSession, location: str) -> DataFrame:
    """Whole job: features, z-scores, k-means, labels; saves the CSV and its profile."""
    run = new_run_dir(spark, "customer_segmentation")
    rfm, segs = _segments(spark, location, run)
    segmentation.segment_summary(rfm, segs).write.parquet(f"{run}/segment_profile.parquet")
    labelled = segmentation.label_segments(rfm, segs)
    write_result_csv(labelled, f"{run}/customer_segments.csv")
    return read_result_csv(spark, f"{run}/customer_segments.csv", segmentation.SEGMENTS_SCHEMA)


def segment_sizes(spark: SparkSession, location: str) -> DataFrame:
    return segmentation.segment_sizes(customer_segmentation(spark, location))


def segment_count_sweep(spark: SparkSession, location: str) -> DataFrame:
    run = new_run_dir(spark, "segment_count_sweep")
    rfm = _rfm(spark, location)
    rfm.write.parquet(f"{run}/rfm.parquet")
    z = segmentation.rfm_zscores(spark.read.parquet(f"{run}/rfm.parquet"))
    rows = segmentation.segment_count_sweep(z)
    return spark.createDataFrame(rows, "k int, cost double")


def customer_segment_migration(spark: SparkSession, location: str,
                               snapshots: Sequence[str] = ("2024-01-01", "2025-01-01", "2026-01-01")) -> DataFrame:
    """How customers move between segments from one snapshot to the next; the counts per move are saved too."""
    run = new_run_dir(spark, "segment_migration")
    wh = load_warehouse(spark, location)
    segmentation.rfm_at(wh.fact_sales, wh.dim_customer, snapshots).write.parquet(f"{run}/rfm.parquet")
    features = spark.read.parquet(f"{run}/rfm.parquet")
    for snapshot in snapshots:
        rfm = features.where(F.col("snapshot") == F.lit(snapshot).cast("date"))
        segments = segmentation.kmeans_segments(segmentation.rfm_zscores(rfm))
        labelled = segmentation.label_segments(rfm, segments).withColumn("snapshot", F.lit(snapshot).cast("date"))
        labelled.write.mode("append").parquet(f"{run}/labels.parquet")
    segmentation.segment_moves(spark.read.parquet(f"{run}/labels.parquet"), snapshots).write.parquet(f"{run}/moves.parquet")
    moves = spark.read.parquet(f"{run}/moves.parquet")
    moves.groupBy("from_snapshot", "to_snapshot", "from_label", "to_label").agg(F.count("*").alias("customers")).write.parquet(f"{run}/move_counts.parquet")
    return moves


# Market baskets

def build_baskets(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return baskets.build_baskets(wh.fact_sales, wh.dim_product)


def basket_stats(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return baskets.basket_stats(wh.fact_sales, wh.dim_product)


def _baskets_written(spark: SparkSession, location: str, run: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    baskets.build_baskets(wh.fact_sales, wh.dim_product).write.parquet(f"{run}/baskets.parquet")
    return spark.read.parquet(f"{run}/baskets.parquet")


def frequent_itemsets(spark: SparkSession, location: str, min_support: float = 0.005) -> DataFrame:
    b = _baskets_written(spark, location, new_run_dir(spark, "frequent_itemsets"))
    return baskets.frequent_itemsets(b, min_support)


def _rules(spark: SparkSession, location: str, run: str, min_support: float, min_confidence: float):
    b = _baskets_written(spark, location, run)
    n = b.count()
    sets = baskets.frequent_itemsets(b, min_support)
    sets.write.parquet(f"{run}/itemsets.parquet")
    sets = spark.read.parquet(f"{run}/itemsets.parquet")
    return b, sets, baskets.association_rules(sets, n, min_confidence)


def association_rules(spark: SparkSession, location: str, min_support: float = 0.005,
                      min_confidence: float = 0.1) -> DataFrame:
    _, _, rules = _rules(spark, location, new_run_dir(spark, "association_rules"), min_support, min_confidence)
    return rules


def sub_category_recommendations(spark: SparkSession, location: str, min_support: float = 0.005,
                                 min_confidence: float = 0.1) -> DataFrame:
    """Up to three sub-categories for each customer to buy next."""
    run = new_run_dir(spark, "recommendations")
    _, _, rules = _rules(spark, location, run, min_support, min_confidence)
    rules.write.parquet(f"{run}/rules.parquet")
    wh = load_warehouse(spark, location)
    baskets.customer_items(wh.fact_sales, wh.dim_product, wh.dim_customer).write.parquet(f"{run}/customer_items.parquet")
    return baskets.recommend_items(spark.read.parquet(f"{run}/customer_items.parquet"), spark.read.parquet(f"{run}/rules.parquet"))


def market_basket_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Whole job: baskets, itemsets, rules; saves counts and the top 15 rules as CSV."""
    run = new_run_dir(spark, "market_basket_analysis")
    _, sets, rules = _rules(spark, location, run, 0.005, 0.1)
    wh = load_warehouse(spark, location)
    stats = baskets.basket_stats(wh.fact_sales, wh.dim_product).crossJoin(
        sets.agg(F.count(F.lit(1)).alias("frequent_itemsets"))
    )
    stats.write.parquet(f"{run}/basket_report.parquet")
    top = baskets.top_rules(rules, 15)
    write_result_csv(top, f"{run}/market_basket_rules.csv")
    return read_result_csv(spark, f"{run}/market_basket_rules.csv", top.schema)


# Forecasting

def _series(spark: SparkSession, location: str) -> DataFrame:
    return forecast.monthly_series(read_table(spark, location, "fact_sales"))


def _fitted(spark: SparkSession, location: str, job: str) -> tuple[str, DataFrame, DataFrame]:
    """The monthly series and its model, each saved once and read back: the facts are scanned once."""
    run = new_run_dir(spark, job)
    _series(spark, location).write.parquet(f"{run}/series.parquet")
    series = spark.read.parquet(f"{run}/series.parquet")
    forecast.fit_models(series).write.parquet(f"{run}/model.parquet")
    return run, series, spark.read.parquet(f"{run}/model.parquet")


def monthly_revenue_series(spark: SparkSession, location: str) -> DataFrame:
    return _series(spark, location)


def fit_forecast_models(spark: SparkSession, location: str) -> DataFrame:
    """Fit the revenue model and save it for later predictions."""
    return _fitted(spark, location, "fit_forecast_models")[2]


def future_months(spark: SparkSession, location: str, periods: int = 6) -> DataFrame:
    return forecast.future_months(_series(spark, location), (), periods)


def revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Whole job: fit, keep the model table for the component view, write the forecast."""
    run, series, models = _fitted(spark, location, "revenue_forecast")
    forecast.forecast(series, models=models).write.parquet(f"{run}/forecast.parquet")
    return spark.read.parquet(f"{run}/forecast.parquet")


def forecast_components(spark: SparkSession, location: str) -> DataFrame:
    _, series, models = _fitted(spark, location, "forecast_components")
    return forecast.forecast_components(series, models=models)


SERIES_KEYS = ["region_name", "category"]


def _category_series(spark: SparkSession, location: str, run: str) -> DataFrame:
    """Monthly revenue per region and category, saved once."""
    wh = load_warehouse(spark, location)
    keys = SERIES_KEYS
    per_key = forecast.monthly_series(wh.fact_sales, ("region_key", "product_key"))
    series = (
        per_key.join(wh.dim_region.select("region_key", "region_name"), "region_key")
        .join(wh.dim_product.select("product_key", "category"), "product_key")
        .groupBy(*keys, "ds")
        .agg(F.sum("y").alias("y"))
    )
    series.write.parquet(f"{run}/series.parquet")
    return spark.read.parquet(f"{run}/series.parquet")


def forecast_by_category(spark: SparkSession, location: str) -> DataFrame:
    return forecast.forecast(_category_series(spark, location, new_run_dir(spark, "forecast_by_category")), SERIES_KEYS)


def forecast_vs_actuals(spark: SparkSession, location: str) -> DataFrame:
    """Save a model per region and category, then judge newly landed revenue by the saved models."""
    run = new_run_dir(spark, "forecast_vs_actuals")
    series = _category_series(spark, location, run)
    forecast.fit_models(series, SERIES_KEYS).write.parquet(f"{run}/models.parquet")
    landed = cleaning.clean_order_lines(read_table(spark, location, "order_extract"))
    actuals = landed.groupBy(F.col("region").alias("region_name"), "category", F.trunc("order_date", "month").alias("ds")).agg(
        F.sum("sales").cast("decimal(22,2)").alias("actual"))
    return forecast.compare_actuals(actuals, spark.read.parquet(f"{run}/models.parquet"), SERIES_KEYS)


def forecast_backtest(spark: SparkSession, location: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'forecast_backtest')}/series.parquet"
    _series(spark, location).write.parquet(path)
    return forecast.backtest(spark.read.parquet(path))


# Approximations

def approx_distinct_customers_monthly(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return approx.approx_distinct_customers_monthly(wh.fact_sales, wh.dim_customer)


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return approx.approx_order_value_quantiles(wh.fact_sales, wh.dim_product)


def approx_top_products(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return approx.approx_top_products(wh.fact_sales, wh.dim_product)


# Dashboard

def dashboard_datasets(spark: SparkSession, location: str) -> DataFrame:
    """Refresh every dashboard dataset into a new folder; returns (dataset, rows, path).

    The segment view reads the saved segmentation CSV; a missing file gives an
    empty dataset rather than a failure.
    """
    run = new_run_dir(spark, "dashboard_datasets")
    wh = load_warehouse(spark, location)
    segments = customer_segmentation(spark, location)
    datasets = {
        "kpis": reports.kpis(wh.fact_sales),
        "revenue_by_region": reports.revenue_by_region(wh.fact_sales, wh.dim_region).drop("total_profit"),
        "monthly_trend": reports.monthly_trend(wh.fact_sales),
        "day_type_share": reports.day_type_share(wh.fact_sales),
        "top_products": reports.top_products(wh.fact_sales, wh.dim_product),
        "category_performance": reports.category_performance(wh.fact_sales, wh.dim_product),
        "segment_performance": reports.segment_performance(wh.fact_sales, wh.dim_customer),
        "segment_sizes": segmentation.segment_sizes(segments),
    }
    rows = []
    for name, df in datasets.items():
        path = f"{run}/{name}.parquet"
        df.write.parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "dataset string, row_count long, path string")
