"""Customer-history jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import history
from martkit.sources.warehouse import new_run_dir, read_table


def read_customer_changes(spark: SparkSession, location: str) -> DataFrame:
    return history.read_customer_changes(read_table(spark, location, "customer_updates"))


def classify_incoming_customers(spark: SparkSession, location: str) -> DataFrame:
    return history.classify_incoming_customers(
        read_table(spark, location, "customer_updates"), read_table(spark, location, "dim_customer")
    )


def _write_snapshot(df: DataFrame, job: str) -> DataFrame:
    """Write the next dimension to a new folder and read it back from there."""
    spark = df.sparkSession
    out = f"{new_run_dir(spark, job)}/dim_customer.parquet"
    df.write.parquet(out)
    return spark.read.parquet(out)


def scd2_batch_update(spark: SparkSession, location: str, effective_date: str = "2026-04-01") -> DataFrame:
    """Merge the change batch and write the next dimension as a new snapshot.

    Before publishing, every changed customer must have exactly one current row.
    """
    dim = read_table(spark, location, "dim_customer")
    updates = read_table(spark, location, "customer_updates")
    merged = history.scd2_batch_update(dim, updates, effective_date)
    written = _write_snapshot(merged, "scd2_batch_update")
    touched = history.classify_incoming_customers(updates, dim).where("status != 'unchanged'")
    history.assert_single_current(written, touched)
    return written


def apply_customer_changes(spark: SparkSession, location: str) -> DataFrame:
    dim = read_table(spark, location, "dim_customer")
    updates = read_table(spark, location, "customer_updates")
    result, rejected = history.apply_customer_changes(dim, updates)
    run = new_run_dir(spark, "apply_customer_changes")
    rejected.write.parquet(f"{run}/rejected_changes.parquet")
    result.write.parquet(f"{run}/dim_customer.parquet")
    return spark.read.parquet(f"{run}/dim_customer.parquet")


def current_customers(spark: SparkSession, location: str) -> DataFrame:
    return history.current_customers(read_table(spark, location, "dim_customer"))


def customer_history_as_of(spark: SparkSession, location: str, as_of: str = "2024-01-01") -> DataFrame:
    return history.customer_history_as_of(read_table(spark, location, "dim_customer"), as_of)


def city_revenue_at_sale_time(spark: SparkSession, location: str) -> DataFrame:
    return history.city_revenue_at_sale_time(
        read_table(spark, location, "fact_sales"), read_table(spark, location, "dim_customer")
    )


def rebuild_customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Customer versions rebuilt from the dimension and the whole change log."""
    return history.rebuild_customer_history(read_table(spark, location, "dim_customer"), read_table(spark, location, "customer_updates"))
