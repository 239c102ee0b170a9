"""Report and audit jobs over a warehouse folder.

Each function takes a SparkSession and the folder holding the warehouse tables
(``fact_sales.parquet``, ``dim_product.parquet`` and so on) and returns a lazy
DataFrame. Only the columns a report needs are read; filters on ``date_key``
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import audits, reports, snapshots
from martkit.sources.warehouse import load_warehouse, read_table


def revenue_by_region(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return reports.revenue_by_region(wh.fact_sales, wh.dim_region)


def monthly_sales(spark: SparkSession, location: str, year: int = 2023) -> DataFrame:
    return reports.monthly_sales(read_table(spark, location, "fact_sales"), year)


def top_products(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    wh = load_warehouse(spark, location)
    return reports.top_products(wh.fact_sales, wh.dim_product, n)


def category_quarter_rollup(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return reports.category_quarter_rollup(wh.fact_sales, wh.dim_product)


def running_revenue(spark: SparkSession, location: str) -> DataFrame:
    return reports.running_revenue(read_table(spark, location, "fact_sales"))


def product_rank_in_category(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return reports.product_rank_in_category(wh.fact_sales, wh.dim_product)


def segment_performance(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return reports.segment_performance(wh.fact_sales, wh.dim_customer)


def weekend_vs_weekday(spark: SparkSession, location: str) -> DataFrame:
    return reports.weekend_vs_weekday(read_table(spark, location, "fact_sales"))


def monthly_sales_summary(spark: SparkSession, location: str, view_name: str = "monthly_sales_summary") -> DataFrame:
    """The summary, also registered as a temporary view for ad-hoc SQL."""
    wh = load_warehouse(spark, location)
    df = reports.monthly_sales_summary(wh.fact_sales, wh.dim_region, wh.dim_product)
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def kpis(spark: SparkSession, location: str) -> DataFrame:
    return reports.kpis(read_table(spark, location, "fact_sales"))


def top_cities(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    wh = load_warehouse(spark, location)
    return reports.top_cities(wh.fact_sales, wh.dim_customer, n)


def yoy_growth(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return reports.yoy_growth(wh.fact_sales, wh.dim_product)


def monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_trend(read_table(spark, location, "fact_sales"))


def day_type_share(spark: SparkSession, location: str) -> DataFrame:
    return reports.day_type_share(read_table(spark, location, "fact_sales"))


def category_performance(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return reports.category_performance(wh.fact_sales, wh.dim_product)


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return audits.check_constraints(
        {
            "fact_sales": wh.fact_sales,
            "dim_product": wh.dim_product,
            "dim_customer": wh.dim_customer,
            "dim_region": wh.dim_region,
        }
    )


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return audits.check_foreign_keys(wh.fact_sales, wh.dim_product, wh.dim_customer, wh.dim_region)


def natural_key_duplicates(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return audits.natural_key_duplicates(wh.dim_product, wh.dim_region, wh.dim_customer)


def duplicate_fact_loads(spark: SparkSession, location: str) -> DataFrame:
    return audits.duplicate_fact_loads(read_table(spark, location, "fact_sales"))


def customer_version_audit(spark: SparkSession, location: str) -> DataFrame:
    return audits.customer_version_audit(read_table(spark, location, "dim_customer"))


def load_summary(spark: SparkSession, location: str) -> DataFrame:
    wh = load_warehouse(spark, location)
    return audits.load_summary(wh.fact_sales, wh.dim_product, wh.dim_customer, wh.dim_region)


def load_publish_history(spark: SparkSession, location: str) -> DataFrame:
    return snapshots.load_publish_history(read_table(spark, location, "snapshot_manifests"))
