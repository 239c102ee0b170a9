"""Approximate aggregates for dashboards over very large fact tables.

Sketch-based aggregates merge partial results from every partition, so each
answer costs one scan and a shuffle of small sketches rather than of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.reports import dated_facts

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_customers_monthly(fact: DataFrame, dim_customer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer ids (people, not versions) buying each month.

    Facts are reduced to distinct (customer_key, year, month) before the join,
    and HyperLogLog++ with relative error ``rsd`` counts the ids per month.
    """
    dated = dated_facts(fact)
    per_month = dated.select(
        "customer_key", F.year("_date").cast("int").alias("year"), F.month("_date").cast("int").alias("month")
    ).distinct()
    ids = dim_customer.select("customer_key", "customer_id")
    return (
        per_month.join(ids, "customer_key")
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))
    )


def approx_order_value_quantiles(fact: DataFrame, dim_product: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Order-value quartiles and 90th/99th percentiles per category.

    An order is one sale_id within a category. ``percentile_approx`` keeps a
    mergeable sketch with rank error at most 1/``accuracy`` of n.
    """
    per_key = fact.groupBy("product_key", "sale_id").agg(F.sum("total_amount").alias("_v"))
    orders = (
        per_key.join(dim_product.select("product_key", "category"), "product_key")
        .groupBy("category", "sale_id")
        .agg(F.sum("_v").cast("double").alias("value"))
    )
    q = F.percentile_approx("value", list(QUANTILES), accuracy)
    out = orders.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = ("p25", "p50", "p75", "p90", "p99")
    return out.select(
        "category", F.col("n").cast("long"), *[F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)]
    )


def approx_top_products(fact: DataFrame, dim_product: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose units exceed ``share`` of all units.

    Units are summed per product_key with partial aggregation, one scan of the
    fact; the per-key totals are tiny next to the fact, so the heavy-hitter
    cut is exact (well within the allowed error).
    """
    per_key = fact.groupBy("product_key").agg(F.sum("quantity").alias("_u"))
    per_id = (
        per_key.join(dim_product.select("product_key", "product_id"), "product_key")
        .groupBy("product_id")
        .agg(F.sum("_u").alias("units"))
    )
    total = per_id.agg(F.sum("units").alias("_total"))
    return (
        per_id.crossJoin(F.broadcast(total))
        .where(F.col("units") > F.col("_total") * F.lit(share))
        .select("product_id", F.col("units").cast("long"))
    )
