"""Revenue and profit reports over the star schema.

Every report takes DataFrames, returns a lazy DataFrame and never collects.
Reports that group by a dimension attribute first aggregate ``fact_sales`` by
the surrogate key (Spark aggregates partially before the shuffle), then join
the much smaller per-key aggregate to the dimension and re-aggregate by the
attribute. A hot customer or product is thus reduced map-side instead of
skewing a join, and dimension keys are unique, so the result is exact.

Conventions shared by all reports:

* rerun copies in the fact count as they stand;
* a fact row whose key has no dimension row drops out of joined reports;
* reports that need a calendar date keep only rows whose ``date_key`` names a
  real day;
* sums of ``decimal(12,2)`` are ``decimal(22,2)``, averages ``decimal(16,6)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import date_from_key, is_weekend, padded_month_name
from martkit.functions.keys import spread_rows

MONEY_SUM = "decimal(22,2)"
MONEY_AVG = "decimal(16,6)"


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(MONEY_SUM)


def _avg_from(sum_col: str, count_col: str) -> F.Column:
    """Mean from a sum and a count, rounded like Spark's decimal ``avg``."""
    return (F.sum(sum_col) / F.sum(count_col)).cast(MONEY_AVG)


def dated_facts(fact: DataFrame) -> DataFrame:
    """Fact rows whose ``date_key`` is a real day, with that date attached."""
    return fact.withColumn("_date", date_from_key("date_key")).where(F.col("_date").isNotNull())


def _by_key(fact: DataFrame, keys: list[str], with_profit: bool = False, with_qty: bool = False,
            with_count: bool = False) -> DataFrame:
    aggs = [F.sum("total_amount").alias("_rev")]
    if with_profit:
        aggs.append(F.sum("profit").alias("_prof"))
    if with_qty:
        aggs.append(F.sum("quantity").alias("_qty"))
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    return fact.groupBy(*keys).agg(*aggs)


# Check SQL for each report, written for DuckDB over views named after the
# warehouse tables; tests compare the Spark results with it.

REVENUE_BY_REGION_SQL = """
SELECT r.region_name,
       CAST(SUM(f.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(SUM(f.profit) AS DECIMAL(22,2)) AS total_profit
FROM fact_sales f JOIN dim_region r ON f.region_key = r.region_key
GROUP BY r.region_name
"""


def revenue_by_region(fact: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Total revenue and profit per region name, highest revenue first."""
    per_key = _by_key(fact, ["region_key"], with_profit=True)
    regions = dim_region.select("region_key", "region_name")
    return (
        per_key.join(regions, "region_key")
        .groupBy("region_name")
        .agg(_money_sum("_rev").alias("total_revenue"), _money_sum("_prof").alias("total_profit"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("region_name"))
    )


def _valid_date_sql(alias: str = "f") -> str:
    return f"TRY_STRPTIME(CAST({alias}.date_key AS VARCHAR), '%Y%m%d') IS NOT NULL"


MONTHLY_SALES_SQL = f"""
SELECT CAST(f.date_key // 10000 AS INTEGER) AS year,
       CAST((f.date_key // 100) % 100 AS INTEGER) AS month,
       RPAD(MONTHNAME(MAKE_DATE(2000, CAST((f.date_key // 100) % 100 AS INTEGER), 1)), 9, ' ') AS month_name,
       CAST(SUM(f.total_amount) AS DECIMAL(22,2)) AS monthly_revenue
FROM fact_sales f
WHERE f.date_key // 10000 = 2023 AND {_valid_date_sql()}
GROUP BY 1, 2, 3
"""


def monthly_sales(fact: DataFrame, year: int = 2023) -> DataFrame:
    """Revenue per calendar month of ``year``; months without sales are absent.

    The year filter is a range on ``date_key`` and reaches the Parquet scan.
    """
    lo, hi = year * 10000 + 101, year * 10000 + 1231
    rows = dated_facts(fact.where(F.col("date_key").between(lo, hi)))
    return (
        rows.groupBy(F.month("_date").alias("month"))
        .agg(_money_sum("total_amount").alias("monthly_revenue"))
        .select(
            F.lit(year).cast("int").alias("year"),
            F.col("month").cast("int"),
            padded_month_name(F.col("month")).alias("month_name"),
            "monthly_revenue",
        )
    )


TOP_PRODUCTS_SQL = """
SELECT p.product_name, p.category,
       CAST(SUM(f.total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(f.quantity) AS BIGINT) AS units_sold
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.product_name, p.category
ORDER BY revenue DESC, p.product_name ASC NULLS FIRST, p.category ASC NULLS FIRST
LIMIT 10
"""


def product_totals(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, profit and units per (product_name, category)."""
    per_key = _by_key(fact, ["product_key"], with_profit=True, with_qty=True)
    products = dim_product.select("product_key", "product_name", "category")
    return (
        per_key.join(products, "product_key")
        .groupBy("product_name", "category")
        .agg(
            _money_sum("_rev").alias("revenue"),
            _money_sum("_prof").alias("profit"),
            F.sum("_qty").cast("long").alias("units_sold"),
        )
    )


def top_products(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (name, category) groups with the highest revenue; ties by name, category."""
    return (
        product_totals(fact, dim_product)
        .orderBy(F.desc("revenue"), F.asc_nulls_first("product_name"), F.asc_nulls_first("category"))
        .limit(n)
        .select("product_name", "category", "revenue", "units_sold")
    )


CATEGORY_QUARTER_ROLLUP_SQL = f"""
WITH d AS (
  SELECT p.category, QUARTER(STRPTIME(CAST(f.date_key AS VARCHAR), '%Y%m%d')) AS quarter, f.total_amount
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  WHERE {_valid_date_sql()}
)
SELECT CASE GROUPING(category, quarter) WHEN 0 THEN 'detail' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, CAST(quarter AS INTEGER) AS quarter,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
FROM d GROUP BY ROLLUP (category, quarter)
"""


def category_quarter_rollup(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue by (category, quarter) with category subtotals and a grand total.

    Quarters are pooled across years. ``level`` tells detail, subtotal and
    total rows apart, so a NULL category stays distinguishable. The grand total
    is a global aggregate, which yields its single row even on empty input.
    """
    per_key = _by_key(
        dated_facts(fact).withColumn("_q", F.quarter("_date")), ["product_key", "_q"]
    )
    detail = per_key.join(dim_product.select("product_key", "category"), "product_key")
    rolled = (
        detail.rollup("category", "_q")
        .agg(_money_sum("_rev").alias("revenue"), F.grouping_id().alias("_gid"))
        .where(F.col("_gid") < 3)
        .select(
            F.when(F.col("_gid") == 0, F.lit("detail")).otherwise(F.lit("category")).alias("level"),
            "category",
            F.col("_q").cast("int").alias("quarter"),
            "revenue",
        )
    )
    total = detail.agg(_money_sum("_rev").alias("revenue")).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("int").alias("quarter"),
        "revenue",
    )
    return rolled.unionByName(total).orderBy(
        F.asc("level"), F.asc_nulls_last("category"), F.asc_nulls_last("quarter")
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per (year, month) over fact rows with a real date."""
    rows = dated_facts(fact)
    return rows.groupBy(
        F.year("_date").cast("int").alias("year"), F.month("_date").cast("int").alias("month")
    ).agg(_money_sum("total_amount").alias("monthly_revenue"))


RUNNING_REVENUE_SQL = f"""
WITH m AS (
  SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, CAST((f.date_key // 100) % 100 AS INTEGER) AS month,
         SUM(f.total_amount) AS monthly_revenue
  FROM fact_sales f WHERE {_valid_date_sql()} GROUP BY 1, 2
)
SELECT year, month, CAST(monthly_revenue AS DECIMAL(22,2)) AS monthly_revenue,
       CAST(SUM(monthly_revenue) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(22,2)) AS running_total
FROM m
"""


def running_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue with a year-to-date total restarting every January.

    The window runs over at most twelve aggregated rows per year.
    """
    w = Window.partitionBy("year").orderBy("month").rangeBetween(Window.unboundedPreceding, 0)
    return (
        monthly_revenue(fact)
        .withColumn("running_total", F.sum("monthly_revenue").over(w).cast(MONEY_SUM))
        .orderBy("year", "month")
    )


PRODUCT_RANK_IN_CATEGORY_SQL = """
WITH g AS (
  SELECT p.category, p.product_name, SUM(f.total_amount) AS revenue
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY p.category, p.product_name
)
SELECT category, product_name, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(RANK() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank_in_category
FROM g
"""


def product_rank_in_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rank every product name within its category by revenue (ties share, gaps follow).

    The window input is one row per (category, name), not per fact line.
    """
    groups = product_totals(fact, dim_product)
    w = Window.partitionBy("category").orderBy(F.desc("revenue"))
    return groups.select(
        "category",
        "product_name",
        "revenue",
        F.rank().over(w).cast("int").alias("rank_in_category"),
    )


SEGMENT_PERFORMANCE_SQL = """
SELECT c.segment, COUNT(DISTINCT c.customer_id) AS num_customers,
       CAST(SUM(f.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(AVG(f.total_amount) AS DECIMAL(16,6)) AS avg_order_value
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.segment
"""


def segment_performance(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Distinct customers, revenue and mean line value per segment of the stored version."""
    per_key = _by_key(fact, ["customer_key"], with_count=True)
    versions = dim_customer.select("customer_key", "customer_id", "segment")
    return (
        per_key.join(versions, "customer_key")
        .groupBy("segment")
        .agg(
            F.count_distinct("customer_id").alias("num_customers"),
            _money_sum("_rev").alias("total_revenue"),
            _avg_from("_rev", "_n").alias("avg_order_value"),
        )
        .orderBy(F.desc("total_revenue"))
    )


WEEKEND_VS_WEEKDAY_SQL = f"""
SELECT DAYOFWEEK(STRPTIME(CAST(f.date_key AS VARCHAR), '%Y%m%d')) IN (0, 6) AS is_weekend,
       COUNT(*) AS num_orders,
       CAST(SUM(f.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(AVG(f.total_amount) AS DECIMAL(16,6)) AS avg_order_value
FROM fact_sales f WHERE {_valid_date_sql()}
GROUP BY 1
"""


def _by_day_type(fact: DataFrame) -> DataFrame:
    per_day = _by_key(fact, ["date_key"], with_count=True)
    return dated_facts(per_day).withColumn("_weekend", is_weekend("_date"))


def weekend_vs_weekday(fact: DataFrame) -> DataFrame:
    """Lines, revenue and mean line value on weekends against weekdays.

    Facts are first reduced to one row per ``date_key``.
    """
    return _by_day_type(fact).groupBy(F.col("_weekend").alias("is_weekend")).agg(
        F.sum("_n").cast("long").alias("num_orders"),
        _money_sum("_rev").alias("total_revenue"),
        _avg_from("_rev", "_n").alias("avg_order_value"),
    )


MONTHLY_SALES_SUMMARY_SQL = f"""
SELECT CAST(f.date_key // 10000 AS INTEGER) AS year,
       CAST((f.date_key // 100) % 100 AS INTEGER) AS month,
       RPAD(MONTHNAME(MAKE_DATE(2000, CAST((f.date_key // 100) % 100 AS INTEGER), 1)), 9, ' ') AS month_name,
       r.region_name, p.category,
       CAST(SUM(f.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(SUM(f.profit) AS DECIMAL(22,2)) AS total_profit,
       COUNT(DISTINCT f.sale_id) AS num_orders
FROM fact_sales f
JOIN dim_region r ON f.region_key = r.region_key
JOIN dim_product p ON f.product_key = p.product_key
WHERE {_valid_date_sql()}
GROUP BY 1, 2, 3, 4, 5
"""


def monthly_sales_summary(fact: DataFrame, dim_region: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Monthly revenue, profit and distinct orders by region and category.

    ``num_orders`` is a distinct count and cannot be added across groups.
    Spark plans it as a two-level aggregate keyed by the group and ``sale_id``.
    """
    rows = (
        dated_facts(fact)
        .join(dim_region.select("region_key", "region_name"), "region_key")
        .join(dim_product.select("product_key", "category"), "product_key")
    )
    return (
        rows.groupBy(
            F.year("_date").cast("int").alias("year"),
            F.month("_date").cast("int").alias("month"),
            "region_name",
            "category",
        )
        .agg(
            _money_sum("total_amount").alias("total_revenue"),
            _money_sum("profit").alias("total_profit"),
            F.count_distinct("sale_id").alias("num_orders"),
        )
        .select(
            "year",
            "month",
            padded_month_name(F.col("month")).alias("month_name"),
            "region_name",
            "category",
            "total_revenue",
            "total_profit",
            "num_orders",
        )
    )


KPIS_SQL = """
SELECT CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(SUM(profit) AS DECIMAL(22,2)) AS total_profit,
       COUNT(DISTINCT sale_id) AS total_orders,
       COUNT(DISTINCT customer_key) AS total_customers
FROM fact_sales
"""


def kpis(fact: DataFrame) -> DataFrame:
    """One row of headline totals over the whole fact table.

    Orders are counted in tasks of bounded size, as almost every one is a group of its own.
    """
    orders = spread_rows(fact.select("sale_id"), fact.count(), "sale_id").distinct().agg(F.count("sale_id").alias("total_orders"))
    totals = _by_key(fact, ["customer_key"], with_profit=True).agg(
        _money_sum("_rev").alias("total_revenue"),
        _money_sum("_prof").alias("total_profit"),
        F.count("customer_key").alias("total_customers"),
    )
    return totals.crossJoin(F.broadcast(orders)).select("total_revenue", "total_profit", "total_orders", "total_customers")


TOP_CITIES_SQL = """
SELECT c.city, c.state, CAST(SUM(f.total_amount) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.city, c.state
ORDER BY revenue DESC, c.city ASC NULLS FIRST, c.state ASC NULLS FIRST
LIMIT 10
"""


def top_cities(fact: DataFrame, dim_customer: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (city, state) groups with the highest revenue, by the version on each sale."""
    per_key = _by_key(fact, ["customer_key"])
    versions = dim_customer.select("customer_key", "city", "state")
    return (
        per_key.join(versions, "customer_key")
        .groupBy("city", "state")
        .agg(_money_sum("_rev").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc_nulls_first("city"), F.asc_nulls_first("state"))
        .limit(n)
    )


YOY_GROWTH_SQL = f"""
WITH y AS (
  SELECT p.category, CAST(f.date_key // 10000 AS INTEGER) AS year, SUM(f.total_amount) AS revenue
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  WHERE {_valid_date_sql()}
  GROUP BY 1, 2
), l AS (
  SELECT category, year, revenue, LAG(revenue) OVER (PARTITION BY category ORDER BY year) AS prev
  FROM y
)
SELECT category, year, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(prev AS DECIMAL(22,2)) AS prev_year_revenue,
       CAST(ROUND(100 * (revenue - prev) / NULLIF(prev, 0), 2) AS DECIMAL(38,2)) AS yoy_growth_pct
FROM l
"""


def yoy_growth(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Yearly revenue per category with the previous year that has sales and the growth in %."""
    per_key = _by_key(dated_facts(fact).withColumn("_y", F.year("_date")), ["product_key", "_y"])
    yearly = (
        per_key.join(dim_product.select("product_key", "category"), "product_key")
        .groupBy("category", F.col("_y").cast("int").alias("year"))
        .agg(_money_sum("_rev").alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy("year")
    prev = F.lag("revenue").over(w)
    with_prev = yearly.withColumn("prev_year_revenue", prev)
    growth = F.round(
        (F.col("revenue") - F.col("prev_year_revenue")) * 100
        / F.nullif(F.col("prev_year_revenue"), F.lit(0)),
        2,
    ).cast("decimal(38,2)")
    return with_prev.withColumn("yoy_growth_pct", growth)


MONTHLY_TREND_SQL = f"""
SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, CAST((f.date_key // 100) % 100 AS INTEGER) AS month,
       CAST(SUM(f.total_amount) AS DECIMAL(22,2)) AS revenue,
       printf('%04d-%02d', f.date_key // 10000, (f.date_key // 100) % 100) AS period
FROM fact_sales f WHERE {_valid_date_sql()}
GROUP BY 1, 2, 4
"""


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Revenue for every (year, month) with sales, labelled ``YYYY-MM``."""
    return (
        monthly_revenue(fact)
        .select(
            "year",
            "month",
            F.col("monthly_revenue").alias("revenue"),
            F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("period"),
        )
        .orderBy("year", "month")
    )


DAY_TYPE_SHARE_SQL = f"""
WITH d AS (
  SELECT CASE WHEN DAYOFWEEK(STRPTIME(CAST(f.date_key AS VARCHAR), '%Y%m%d')) IN (0, 6)
              THEN 'Weekend' ELSE 'Weekday' END AS day_type,
         COUNT(*) AS num_orders, SUM(f.total_amount) AS revenue
  FROM fact_sales f WHERE {_valid_date_sql()} GROUP BY 1
)
SELECT day_type, num_orders, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(revenue AS DOUBLE) / SUM(CAST(revenue AS DOUBLE)) OVER () AS revenue_share
FROM d
"""


def day_type_share(fact: DataFrame) -> DataFrame:
    """Lines, revenue and revenue share for weekend against weekday sales."""
    grouped = _by_day_type(fact).groupBy(
        F.when(F.col("_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type")
    ).agg(F.sum("_n").cast("long").alias("num_orders"), _money_sum("_rev").alias("revenue"))
    # At most two rows reach this window.
    share = F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(Window.partitionBy())
    return grouped.withColumn("revenue_share", share)


CATEGORY_PERFORMANCE_SQL = """
WITH c AS (
  SELECT p.category, SUM(f.total_amount) AS revenue, SUM(f.profit) AS profit
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY p.category
)
SELECT category, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(profit AS DECIMAL(22,2)) AS profit,
       CAST(revenue AS DOUBLE) / SUM(CAST(revenue AS DOUBLE)) OVER () AS revenue_share
FROM c
"""


def category_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, profit and revenue share per category, highest revenue first."""
    per_key = _by_key(fact, ["product_key"], with_profit=True)
    grouped = (
        per_key.join(dim_product.select("product_key", "category"), "product_key")
        .groupBy("category")
        .agg(_money_sum("_rev").alias("revenue"), _money_sum("_prof").alias("profit"))
    )
    # One row per category reaches this window.
    share = F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(Window.partitionBy())
    return grouped.withColumn("revenue_share", share).orderBy(
        F.desc("revenue"), F.asc_nulls_first("category")
    )
