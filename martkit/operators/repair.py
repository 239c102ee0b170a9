"""Repair a warehouse that reruns have damaged: duplicate dimension rows, facts bound to them, and facts loaded twice."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.dates import date_from_key
from martkit.operators.audits import FACT_VALUE_COLUMNS, MAX_LENGTHS, NOT_NULL_COLUMNS, PRIMARY_KEYS

#: The calendar that sales may lie in, as keys of days.
CALENDAR = (20200101, 20261231)

#: What makes two rows of a dimension the same; all columns but the key for customers, whose versions differ in dates.
IDENTITY = {"dim_product": ("product_id",), "dim_region": ("region_name",), "dim_customer": None}


def too_long(table: str) -> Column:
    """Whether any text of a row is over its declared length."""
    over = [F.coalesce(F.char_length(c) > limit, F.lit(False)) for c, limit in MAX_LENGTHS[table].items()]
    return reduce(Column.__or__, over)


def find_survivors(dimension: DataFrame, table: str, same: Sequence[str] | None = None) -> DataFrame:
    """Add ``survivor`` to each dimension row: the smallest key among equal rows whose texts are not too long.

    Rows are equal if the columns ``same`` are, nulls matching. ``survivor`` is
    null where all equal rows are too long. Groups are reduced before the
    shuffle, so a row that was loaded very often costs no more than others.
    """
    key = PRIMARY_KEYS[table]
    same = same or IDENTITY[table] or [c for c in dimension.columns if c != key]
    fits = F.when(~too_long(table), F.col(key))
    groups = dimension.groupBy(*[F.col(c).alias(f"_{c}") for c in same]).agg(F.min(fits).alias("survivor"))
    equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    return dimension.join(groups, equal).select(*dimension.columns, "survivor")


def split_dimension(found: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The surviving rows, and the others with the ``reason`` why they go: 'too_long' or 'duplicate'."""
    key = PRIMARY_KEYS[table]
    kept = F.coalesce(F.col(key) == F.col("survivor"), F.lit(False))
    return found.where(kept).drop("survivor"), found.where(~kept).withColumn("reason", F.when(too_long(table), "too_long").otherwise("duplicate"))


def _fact_faults() -> list[tuple[str, Column]]:
    lost = [(f"unknown_{k.removesuffix('_key')}", F.col(f"_{k}").isNull()) for k in ("product_key", "customer_key", "region_key")]
    day = date_from_key("date_key").isNotNull() & F.col("date_key").between(*CALENDAR)
    rules = [("missing_value", reduce(Column.__or__, [F.col(c).isNull() for c in NOT_NULL_COLUMNS["fact_sales"]])),
             ("bad_date", ~F.coalesce(day, F.lit(False))), ("too_long", too_long("fact_sales")),
             ("out_of_range", (F.col("quantity") < 0) | (F.col("discount") < 0) | (F.col("discount") > 1))]
    return lost + rules


def rebind_facts(facts: DataFrame, survivors: dict[str, DataFrame]) -> DataFrame:
    """Give each fact row the keys of the surviving dimension rows, and a ``reason`` if it can't stay.

    Broken rows keep their old keys.
    """
    for table, found in survivors.items():
        key = PRIMARY_KEYS[table]
        facts = facts.join(found.select(key, F.col("survivor").alias(f"_{key}")), key, "left")
    reason = F.coalesce(*[F.when(fault, F.lit(name)) for name, fault in _fact_faults()])
    keys = [PRIMARY_KEYS[t] for t in survivors]
    judged = facts.withColumn("reason", reason)
    bound = {k: F.when(F.col("reason").isNull(), F.col(f"_{k}")).otherwise(F.col(k)) for k in keys}
    return judged.withColumns(bound).select("sale_key", *FACT_VALUE_COLUMNS, "reason")


def drop_copies(facts: DataFrame) -> DataFrame:
    """Of fact rows that are equal but for their key, nulls matching, keep the one with the smallest key."""
    return facts.groupBy(*FACT_VALUE_COLUMNS).agg(F.min("sale_key").alias("sale_key")).select("sale_key", *FACT_VALUE_COLUMNS)


REPAIR_WAREHOUSE_SQL = """
WITH product AS (
    SELECT product_key, min(CASE WHEN fits THEN product_key END) OVER (PARTITION BY product_id) AS survivor
    FROM (SELECT *, length(product_id) <= 30 AND length(product_name) <= 200 AND coalesce(length(category), 0) <= 100
                    AND coalesce(length(sub_category), 0) <= 100 AS fits FROM dim_product)
),
region AS (
    SELECT region_key, min(CASE WHEN fits THEN region_key END) OVER (PARTITION BY region_name) AS survivor
    FROM (SELECT *, length(region_name) <= 100 AND coalesce(length(country), 0) <= 100 AS fits FROM dim_region)
),
customer AS (
    SELECT customer_key, min(CASE WHEN fits THEN customer_key END) OVER (
        PARTITION BY customer_id, customer_name, segment, city, state, start_date, end_date, is_current) AS survivor
    FROM (SELECT *, length(customer_id) <= 20 AND length(customer_name) <= 150 AND coalesce(length(segment), 0) <= 50
                    AND coalesce(length(city), 0) <= 100 AND coalesce(length(state), 0) <= 100 AS fits FROM dim_customer)
)
SELECT min(sale_key) AS sale_key, sale_id, date_key, p.survivor AS product_key, c.survivor AS customer_key,
       r.survivor AS region_key, quantity, discount, total_amount, profit
FROM fact_sales f
JOIN product p ON p.product_key = f.product_key AND p.survivor IS NOT NULL
JOIN customer c ON c.customer_key = f.customer_key AND c.survivor IS NOT NULL
JOIN region r ON r.region_key = f.region_key AND r.survivor IS NOT NULL
WHERE try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL AND date_key BETWEEN 20200101 AND 20261231
  AND length(sale_id) <= 30 AND quantity >= 0 AND coalesce(discount, 0) BETWEEN 0 AND 1
GROUP BY ALL
"""
