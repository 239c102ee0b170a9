"""Turning cleaned lines into fact rows.

Natural keys are swapped for surrogate keys with equi-joins against one row
per natural key (the largest surrogate key when a dimension holds several).
The lookups are aggregates of the dimensions, so they are at most
dimension-sized; adaptive execution broadcasts them when small and splits a
skewed key (one customer holding many lines) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.keys import number_rows
from martkit.operators.cleaning import CLEAN_ORDER_LINES_SQL

FACT_COLUMNS = (
    "sale_key",
    "sale_id",
    "date_key",
    "product_key",
    "customer_key",
    "region_key",
    "quantity",
    "discount",
    "total_amount",
    "profit",
)


def product_lookup(dim_product: DataFrame) -> DataFrame:
    return dim_product.groupBy("product_id").agg(F.max("product_key").alias("product_key"))


def region_lookup(dim_region: DataFrame) -> DataFrame:
    return dim_region.groupBy(F.col("region_name").alias("region")).agg(F.max("region_key").alias("region_key"))


def current_customer_lookup(dim_customer: DataFrame) -> DataFrame:
    return (
        dim_customer.where(F.col("is_current"))
        .groupBy("customer_id")
        .agg(F.max("customer_key").alias("customer_key"))
    )


def with_surrogate_keys(clean: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                        dim_region: DataFrame) -> DataFrame:
    """Clean lines with product, customer and region keys attached (NULL when unknown)."""
    return (
        clean.join(product_lookup(dim_product), "product_id", "left")
        .join(current_customer_lookup(dim_customer), "customer_id", "left")
        .join(region_lookup(dim_region), "region", "left")
    )


def unresolved_keys(keyed: DataFrame) -> DataFrame:
    """Lines with at least one unknown key, listing the misses in product, customer, region order."""
    misses = F.filter(
        F.array(
            F.when(F.col("product_key").isNull(), F.lit("product")),
            F.when(F.col("customer_key").isNull(), F.lit("customer")),
            F.when(F.col("region_key").isNull(), F.lit("region")),
        ),
        lambda x: x.isNotNull(),
    )
    return keyed.select("source_file", "line_no", misses.alias("missing")).where(F.size("missing") > 0)


def resolve_natural_keys(clean: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                         dim_region: DataFrame) -> DataFrame:
    """Cleaned lines whose product, current customer or region is unknown to the warehouse."""
    return unresolved_keys(with_surrogate_keys(clean, dim_product, dim_customer, dim_region))


def fact_rows(keyed: DataFrame, start_after: int | Column = 0) -> DataFrame:
    """Fact rows for fully resolved lines, ``sale_key`` = start_after + 1, 2, ... in file order."""
    resolved = keyed.where(
        F.col("product_key").isNotNull() & F.col("customer_key").isNotNull() & F.col("region_key").isNotNull()
    )
    numbered = number_rows(resolved, ["source_file", "line_no"], "sale_key", start=start_after)
    return numbered.select(
        "sale_key",
        F.col("order_id").alias("sale_id"),
        "date_key",
        F.col("product_key").cast("long"),
        F.col("customer_key").cast("long"),
        F.col("region_key").cast("long"),
        "quantity",
        "discount",
        F.col("sales").alias("total_amount"),
        "profit",
    )


def build_fact_sales(clean: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, dim_region: DataFrame,
                     start_after: int | Column = 0) -> tuple[DataFrame, DataFrame]:
    """Fact rows for resolvable lines and the report of unresolvable ones.

    Returns ``(facts, unresolved)``; no line is silently dropped.
    """
    keyed = with_surrogate_keys(clean, dim_product, dim_customer, dim_region)
    return fact_rows(keyed, start_after), unresolved_keys(keyed)


def _keyed_sql() -> str:
    return f"""clean AS ({CLEAN_ORDER_LINES_SQL}),
pk AS (SELECT product_id, MAX(product_key) AS product_key FROM dim_product GROUP BY product_id),
ck AS (SELECT customer_id, MAX(customer_key) AS customer_key FROM dim_customer WHERE is_current GROUP BY customer_id),
rk AS (SELECT region_name, MAX(region_key) AS region_key FROM dim_region GROUP BY region_name),
keyed AS (
  SELECT c.*, pk.product_key, ck.customer_key, rk.region_key
  FROM clean c
  LEFT JOIN pk ON pk.product_id = c.product_id
  LEFT JOIN ck ON ck.customer_id = c.customer_id
  LEFT JOIN rk ON rk.region_name = c.region
)"""


# Check SQL for DuckDB; tests compare the Spark results with it.
BUILD_FACT_SALES_SQL = f"""
WITH {_keyed_sql()}
SELECT CAST((SELECT COALESCE(MAX(sale_key), 0) FROM fact_sales)
            + ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS BIGINT) AS sale_key,
       order_id AS sale_id, date_key, product_key, customer_key, region_key,
       quantity, discount, sales AS total_amount, profit
FROM keyed
WHERE product_key IS NOT NULL AND customer_key IS NOT NULL AND region_key IS NOT NULL
"""

RESOLVE_NATURAL_KEYS_SQL = f"""
WITH {_keyed_sql()}
SELECT source_file, line_no, missing FROM (
  SELECT source_file, line_no,
         list_filter([CASE WHEN product_key IS NULL THEN 'product' END,
                      CASE WHEN customer_key IS NULL THEN 'customer' END,
                      CASE WHEN region_key IS NULL THEN 'region' END], lambda x: x IS NOT NULL) AS missing
  FROM keyed
) WHERE len(missing) > 0
"""
