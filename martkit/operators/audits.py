"""Warehouse audits: constraints, foreign keys, duplicates and history invariants.

Plain Parquet enforces no key, NOT NULL or foreign-key rule, so loads run
these audits before publishing a snapshot. Each audit is a single aggregate
pass or an anti-join and returns only violations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import OPEN_END_DATE, date_from_key
from martkit.functions.keys import spread_rows

# Declared NOT NULL columns per table.
NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "fact_sales": ("sale_id", "date_key", "product_key", "customer_key", "region_key", "quantity", "total_amount"),
    "dim_product": ("product_id", "product_name"),
    "dim_customer": ("customer_id", "customer_name", "start_date", "end_date", "is_current"),
    "dim_region": ("region_name",),
}

# Declared maximum text lengths, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "fact_sales": {"sale_id": 30},
    "dim_product": {"product_id": 30, "product_name": 200, "category": 100, "sub_category": 100},
    "dim_customer": {"customer_id": 20, "customer_name": 150, "segment": 50, "city": 100, "state": 100},
    "dim_region": {"region_name": 100, "country": 100},
}

PRIMARY_KEYS: dict[str, str] = {
    "fact_sales": "sale_key",
    "dim_product": "product_key",
    "dim_customer": "customer_key",
    "dim_region": "region_key",
}

VIOLATION_COLUMNS = ("table_name", "column_name", "rule", "violations")


def _rule_counts(df: DataFrame, table: str) -> DataFrame:
    """NOT NULL, length and range violations of one table in a single aggregate pass."""
    rules: list[tuple[str, str, F.Column]] = []
    for c in NOT_NULL_COLUMNS.get(table, ()):
        rules.append((c, "not_null", F.col(c).isNull()))
    for c, limit in MAX_LENGTHS.get(table, {}).items():
        rules.append((c, "max_length", F.char_length(F.col(c)) > limit))
    if table == "fact_sales":
        rules.append(("quantity", "range", F.col("quantity") < 0))
        rules.append(("discount", "range", (F.col("discount") < 0) | (F.col("discount") > 1)))
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(col).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.col(f"r{i}").alias("violations"),
                    )
                    for i, (col, rule, _) in enumerate(rules)
                ]
            )
        ).alias("v")
    ).select("v.*")
    return stacked


def _primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or occurs more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = per_key.where(F.col(key).isNull() | (F.col("_n") > 1))
    return bad.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule"),
        "violations",
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column, rule) with at least one violating row."""
    parts = []
    for name, df in tables.items():
        if name in PRIMARY_KEYS:
            parts.append(_primary_key_violations(df, name, PRIMARY_KEYS[name]))
        parts.append(_rule_counts(df, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0).select(
        "table_name", "column_name", "rule", F.col("violations").cast("long")
    )


def calendar_keys(spark, start: date = date(2020, 1, 1), end: date = date(2026, 12, 31)) -> DataFrame:
    """Every ``yyyyMMdd`` key from ``start`` to ``end`` inclusive."""
    days = spark.range(0, (end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d")
    )
    return days.select((F.year("d") * 10000 + F.month("d") * 100 + F.dayofmonth("d")).cast("int").alias("date_key"))


def check_foreign_keys(
    fact: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_region: DataFrame,
    calendar_start: date = date(2020, 1, 1),
    calendar_end: date = date(2026, 12, 31),
) -> DataFrame:
    """Fact rows whose keys match no dimension row, or whose date is outside the calendar.

    The fact is scanned once: each dimension contributes its distinct keys to
    a left join (no fan-out, and adaptive execution broadcasts small key sets),
    the calendar check is an expression, and the misses are unpivoted.
    """
    checks = [
        ("product_key", dim_product),
        ("customer_key", dim_customer),
        ("region_key", dim_region),
    ]
    base = fact.select("sale_key", "product_key", "customer_key", "region_key", "date_key")
    for key, dim in checks:
        known = dim.select(key).distinct().withColumn(f"_has_{key}", F.lit(True))
        base = base.join(known, key, "left")
    lo = calendar_start.year * 10000 + calendar_start.month * 100 + calendar_start.day
    hi = calendar_end.year * 10000 + calendar_end.month * 100 + calendar_end.day
    in_calendar = F.coalesce(date_from_key("date_key").isNotNull() & F.col("date_key").between(lo, hi), F.lit(False))
    misses = [
        F.when(F.col(f"_has_{key}").isNull(), F.struct(F.lit(key).alias("column_name"), F.col(key).cast("long").alias("value")))
        for key, _ in checks
    ]
    misses.append(
        F.when(~in_calendar, F.struct(F.lit("date_key").alias("column_name"), F.col("date_key").cast("long").alias("value")))
    )
    exploded = base.select("sale_key", F.explode(F.filter(F.array(*misses), lambda m: m.isNotNull())).alias("_m"))
    return exploded.select("sale_key", F.col("_m.column_name").alias("column_name"), F.col("_m.value").alias("value"))


def natural_key_duplicates(dim_product: DataFrame, dim_region: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Natural keys mapping to several surrogate keys (customers: several current rows)."""

    def dupes(df: DataFrame, table: str, natural: str, key: str) -> DataFrame:
        return (
            df.groupBy(natural)
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(F.col(key).cast("long"))).alias("keys"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.col(natural).alias("natural_key"), "n", "keys")
        )

    return (
        dupes(dim_product, "dim_product", "product_id", "product_key")
        .unionByName(dupes(dim_region, "dim_region", "region_name", "region_key"))
        .unionByName(dupes(dim_customer.where(F.col("is_current")), "dim_customer", "customer_id", "customer_key"))
    )


FACT_VALUE_COLUMNS = (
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


def duplicate_fact_loads(fact: DataFrame, columns: Sequence[str] = FACT_VALUE_COLUMNS) -> DataFrame:
    """Fact rows equal to an earlier row in every column but ``sale_key``.

    Rows are first dealt to small tasks by ``sale_key``. Groups are found by an
    aggregate (partial in these tasks, so a large group of copies is reduced
    before it meets in one task); only groups with copies are joined
    back, with NULL-safe equality on every column.
    """
    cols = list(columns)
    groups = (
        spread_rows(fact.select("sale_key", *cols), fact.count(), "sale_key")
        .groupBy(*cols)
        .agg(F.min("sale_key").alias("kept_key"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    f = fact.select("sale_key", *cols).alias("f")
    g = groups.alias("g")
    cond = [F.col(f"f.{c}").eqNullSafe(F.col(f"g.{c}")) for c in cols]
    return (
        f.join(g, cond, "inner")
        .where(F.col("f.sale_key") != F.col("g.kept_key"))
        .select(F.col("f.sale_key").alias("sale_key"), F.col("g.kept_key").alias("kept_key"))
    )


def deduplicate_facts(fact: DataFrame) -> DataFrame:
    """The fact table without the rerun copies reported by ``duplicate_fact_loads``."""
    return fact.join(duplicate_fact_loads(fact).select("sale_key"), "sale_key", "left_anti")


def customer_version_audit(dim_customer: DataFrame) -> DataFrame:
    """Type-2 invariant violations per customer: currents, flags, overlaps and gaps.

    The window runs per customer over its versions, which are few per customer.
    """
    open_end = F.to_date(F.lit(OPEN_END_DATE))
    d = dim_customer.select("customer_id", "customer_key", "start_date", "end_date", "is_current")
    w = Window.partitionBy("customer_id").orderBy("start_date", "customer_key")
    paired = d.withColumn("_prev_end", F.lag("end_date").over(w))
    per_customer = paired.groupBy("customer_id").agg(
        F.count_if(F.col("is_current")).alias("_current"),
        F.count_if(F.col("end_date") < F.col("start_date")).alias("inverted"),
        F.count_if(
            (F.col("is_current") & (F.col("end_date") != open_end))
            | (~F.col("is_current") & (F.col("end_date") == open_end))
        ).alias("bad_flag"),
        F.count_if(F.col("start_date") < F.col("_prev_end")).alias("overlap"),
        F.count_if(F.col("start_date") > F.col("_prev_end")).alias("gap"),
    )
    problems = per_customer.select(
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.lit("no_current").alias("problem"), F.when(F.col("_current") == 0, 1).otherwise(0).alias("n")),
                F.struct(
                    F.lit("several_current").alias("problem"),
                    F.when(F.col("_current") > 1, F.col("_current")).otherwise(0).alias("n"),
                ),
                F.struct(F.lit("inverted").alias("problem"), F.col("inverted").alias("n")),
                F.struct(F.lit("bad_flag").alias("problem"), F.col("bad_flag").alias("n")),
                F.struct(F.lit("overlap").alias("problem"), F.col("overlap").alias("n")),
                F.struct(F.lit("gap").alias("problem"), F.col("gap").alias("n")),
            )
        ).alias("p"),
    )
    return problems.select("customer_id", "p.problem", F.col("p.n").cast("long").alias("n")).where(F.col("n") > 0)


def load_summary(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, dim_region: DataFrame) -> DataFrame:
    """One row of table sizes after a load; each count is its own one-row aggregate."""
    p = dim_product.agg(F.count(F.lit(1)).alias("products"))
    c = dim_customer.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("customer_versions"),
        F.count_if(F.col("is_current")).alias("current_versions"),
    )
    r = dim_region.agg(F.count(F.lit(1)).alias("regions"))
    f = fact.agg(F.count(F.lit(1)).alias("sales"), F.count_distinct("sale_id").alias("orders"))
    # Cross joins of four one-row aggregates.
    out = p.crossJoin(c).crossJoin(r).crossJoin(f)
    return out.select(*[F.col(x).cast("long") for x in
                        ("products", "customers", "customer_versions", "current_versions", "regions", "sales", "orders")])


# Check SQL for DuckDB over views named after the warehouse tables; tests
# compare the Spark results with it.

def _check_constraints_sql() -> str:
    parts = []
    for table, key in PRIMARY_KEYS.items():
        parts.append(
            f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'primary_key' AS rule, "
            f"(SELECT COALESCE(SUM(n), 0) FROM (SELECT {key}, COUNT(*) AS n FROM {table} GROUP BY {key}) "
            f"WHERE {key} IS NULL OR n > 1) AS violations"
        )
        for c in NOT_NULL_COLUMNS.get(table, ()):
            parts.append(
                f"SELECT '{table}', '{c}', 'not_null', (SELECT COUNT(*) FROM {table} WHERE {c} IS NULL)"
            )
        for c, limit in MAX_LENGTHS.get(table, {}).items():
            parts.append(
                f"SELECT '{table}', '{c}', 'max_length', (SELECT COUNT(*) FROM {table} WHERE length({c}) > {limit})"
            )
    parts.append("SELECT 'fact_sales', 'quantity', 'range', (SELECT COUNT(*) FROM fact_sales WHERE quantity < 0)")
    parts.append(
        "SELECT 'fact_sales', 'discount', 'range', "
        "(SELECT COUNT(*) FROM fact_sales WHERE discount < 0 OR discount > 1)"
    )
    body = "\nUNION ALL ".join(parts)
    return f"SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM ({body}) WHERE violations > 0"


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()

CHECK_FOREIGN_KEYS_SQL = """
SELECT sale_key, 'product_key' AS column_name, CAST(product_key AS BIGINT) AS value FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key)
UNION ALL
SELECT sale_key, 'customer_key', CAST(customer_key AS BIGINT) FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key)
UNION ALL
SELECT sale_key, 'region_key', CAST(region_key AS BIGINT) FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_region d WHERE d.region_key = f.region_key)
UNION ALL
SELECT sale_key, 'date_key', CAST(date_key AS BIGINT) FROM fact_sales
WHERE TRY_STRPTIME(CAST(date_key AS VARCHAR), '%Y%m%d') IS NULL OR date_key NOT BETWEEN 20200101 AND 20261231
   OR date_key IS NULL
"""

NATURAL_KEY_DUPLICATES_SQL = """
SELECT 'dim_product' AS table_name, product_id AS natural_key, COUNT(*) AS n,
       list(CAST(product_key AS BIGINT) ORDER BY product_key) AS keys
FROM dim_product GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_region', region_name, COUNT(*), list(CAST(region_key AS BIGINT) ORDER BY region_key)
FROM dim_region GROUP BY region_name HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_customer', customer_id, COUNT(*), list(CAST(customer_key AS BIGINT) ORDER BY customer_key)
FROM dim_customer WHERE is_current GROUP BY customer_id HAVING COUNT(*) > 1
"""

DUPLICATE_FACT_LOADS_SQL = """
SELECT sale_key, kept_key FROM (
  SELECT sale_key, MIN(sale_key) OVER (
    PARTITION BY sale_id, date_key, product_key, customer_key, region_key, quantity, discount, total_amount, profit
  ) AS kept_key
  FROM fact_sales
) WHERE sale_key <> kept_key
"""

CUSTOMER_VERSION_AUDIT_SQL = """
WITH v AS (
  SELECT *, LAG(end_date) OVER (PARTITION BY customer_id ORDER BY start_date, customer_key) AS prev_end
  FROM dim_customer
), c AS (
  SELECT customer_id,
         COUNT(*) FILTER (WHERE is_current) AS cur,
         COUNT(*) FILTER (WHERE end_date < start_date) AS inverted,
         COUNT(*) FILTER (WHERE (is_current AND end_date <> DATE '9999-12-31')
                             OR (NOT is_current AND end_date = DATE '9999-12-31')) AS bad_flag,
         COUNT(*) FILTER (WHERE start_date < prev_end) AS overlap,
         COUNT(*) FILTER (WHERE start_date > prev_end) AS gap
  FROM v GROUP BY customer_id
)
SELECT customer_id, problem, CAST(n AS BIGINT) AS n FROM (
  SELECT customer_id, 'no_current' AS problem, CASE WHEN cur = 0 THEN 1 ELSE 0 END AS n FROM c
  UNION ALL SELECT customer_id, 'several_current', CASE WHEN cur > 1 THEN cur ELSE 0 END FROM c
  UNION ALL SELECT customer_id, 'inverted', inverted FROM c
  UNION ALL SELECT customer_id, 'bad_flag', bad_flag FROM c
  UNION ALL SELECT customer_id, 'overlap', overlap FROM c
  UNION ALL SELECT customer_id, 'gap', gap FROM c
) WHERE n > 0
"""

LOAD_SUMMARY_SQL = """
SELECT (SELECT COUNT(*) FROM dim_product) AS products,
       (SELECT COUNT(DISTINCT customer_id) FROM dim_customer) AS customers,
       (SELECT COUNT(*) FROM dim_customer) AS customer_versions,
       (SELECT COUNT(*) FROM dim_customer WHERE is_current) AS current_versions,
       (SELECT COUNT(*) FROM dim_region) AS regions,
       (SELECT COUNT(*) FROM fact_sales) AS sales,
       (SELECT COUNT(DISTINCT sale_id) FROM fact_sales) AS orders
"""
