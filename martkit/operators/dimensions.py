"""Building dimensions from cleaned extract lines.

Attributes of a product, customer or region come from its first line in file
order; later variants are ignored. Keys are handed out in the order of those
first lines. Both steps are partition-independent: the first line is a
``min_by`` aggregate and keys come from ``number_rows``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.dates import OPEN_END_DATE, date_key, is_weekend, padded_day_name, padded_month_name
from martkit.functions.keys import first_by_order, number_rows
from martkit.operators.cleaning import CLEAN_ORDER_LINES_SQL

FILE_ORDER = ("source_file", "line_no")

PRODUCT_ATTRS = ("product_name", "category", "sub_category")
CUSTOMER_ATTRS = ("customer_name", "segment", "city", "state")


def _first_lines(clean: DataFrame, key: str, attrs) -> DataFrame:
    firsts = first_by_order(clean, [key], FILE_ORDER, list(attrs))
    return firsts.withColumn("_fs", F.col("_first.source_file")).withColumn("_fl", F.col("_first.line_no")).drop("_first")


def _keyed(firsts: DataFrame, key_col: str, start: int | Column = 0) -> DataFrame:
    return number_rows(firsts, ["_fs", "_fl"], key_col, start=start)


def build_dim_product(clean: DataFrame) -> DataFrame:
    """One row per product id with first-line attributes and keys 1, 2, ... by first line."""
    firsts = _first_lines(clean, "product_id", PRODUCT_ATTRS)
    return _keyed(firsts, "product_key").select("product_key", "product_id", *PRODUCT_ATTRS)


def build_dim_customer(clean: DataFrame, load_date: date | str) -> DataFrame:
    """First version of every customer, open from ``load_date``."""
    firsts = _first_lines(clean, "customer_id", CUSTOMER_ATTRS)
    return _keyed(firsts, "customer_key").select(
        "customer_key",
        "customer_id",
        *CUSTOMER_ATTRS,
        F.lit(load_date).cast("date").alias("start_date"),
        F.to_date(F.lit(OPEN_END_DATE)).alias("end_date"),
        F.lit(True).alias("is_current"),
    )


def build_dim_region(clean: DataFrame, country: str = "United States") -> DataFrame:
    """Distinct region texts (exact) with a constant country, keyed by first line."""
    firsts = _first_lines(clean, "region", ())
    return _keyed(firsts, "region_key").select(
        "region_key", F.col("region").alias("region_name"), F.lit(country).alias("country")
    )


def assign_surrogate_keys(clean: DataFrame, dim_product: DataFrame, start_after: int | Column) -> DataFrame:
    """Products new to ``dim_product`` with keys ``start_after`` + 1, 2, ... by first line.

    ``start_after`` is the largest existing key (see ``martkit.functions.keys.max_key``).
    """
    firsts = _first_lines(clean, "product_id", PRODUCT_ATTRS)
    new = firsts.join(dim_product.select("product_id").distinct(), "product_id", "left_anti")
    return _keyed(new, "product_key", start=start_after).select("product_key", "product_id", *PRODUCT_ATTRS)


def new_regions(clean: DataFrame, dim_region: DataFrame, start_after: int | Column,
                country: str = "United States") -> DataFrame:
    """Region names new to ``dim_region``, keyed after the largest existing key."""
    firsts = _first_lines(clean, "region", ())
    new = firsts.join(
        dim_region.select(F.col("region_name").alias("region")).distinct(), "region", "left_anti"
    )
    return _keyed(new, "region_key", start=start_after).select(
        "region_key", F.col("region").alias("region_name"), F.lit(country).alias("country")
    )


def first_customer_records(clean: DataFrame) -> DataFrame:
    """Each customer's first line as an incoming record, with its file position."""
    return _first_lines(clean, "customer_id", CUSTOMER_ATTRS)


def build_dim_date(spark: SparkSession, start: date, end: date, pad_names: bool = True) -> DataFrame:
    """One calendar row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(0, (end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )
    month_name = padded_month_name(F.month("full_date"))
    day_name = padded_day_name("full_date")
    if not pad_names:
        month_name, day_name = F.rtrim(month_name), F.rtrim(day_name)
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        month_name.alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        day_name.alias("day_of_week"),
        is_weekend("full_date").alias("is_weekend"),
    )


# Check SQL for DuckDB over views of the extract and warehouse tables;
# tests compare the Spark results with it. Load date 2026-04-01.

def _first_lines_sql(key: str) -> str:
    return f"""clean AS ({CLEAN_ORDER_LINES_SQL}),
firsts AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY source_file, line_no) AS rn FROM clean
  ) WHERE rn = 1
)"""


BUILD_DIM_PRODUCT_SQL = f"""
WITH {_first_lines_sql("product_id")}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS BIGINT) AS product_key,
       product_id, product_name, category, sub_category
FROM firsts
"""

BUILD_DIM_CUSTOMER_SQL = f"""
WITH {_first_lines_sql("customer_id")}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS BIGINT) AS customer_key,
       customer_id, customer_name, segment, city, state,
       DATE '2026-04-01' AS start_date, DATE '9999-12-31' AS end_date, TRUE AS is_current
FROM firsts
"""

BUILD_DIM_REGION_SQL = f"""
WITH {_first_lines_sql("region")}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS BIGINT) AS region_key,
       region AS region_name, 'United States' AS country
FROM firsts
"""

ASSIGN_SURROGATE_KEYS_SQL = f"""
WITH {_first_lines_sql("product_id")},
new AS (SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id))
SELECT CAST((SELECT COALESCE(MAX(product_key), 0) FROM dim_product)
            + ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS BIGINT) AS product_key,
       product_id, product_name, category, sub_category
FROM new
"""
