"""Market-basket analysis over product sub-categories.

Baskets are built with an aggregate per order, frequent itemsets are mined
with MLlib's distributed FP-Growth, and rules are derived from the itemset
counts themselves: every split of a frequent itemset S into non-empty A and C
is a rule A -> C. Both halves of a frequent set are frequent, so their counts
come from joins against the itemset table. Rules therefore include several
items on either side, and lift is computed from integer counts, so a rule and
its mirror tie exactly.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_items(fact: DataFrame, dim_product: DataFrame, item: str = "sub_category") -> DataFrame:
    """Distinct non-null items per order, sorted by code point.

    ``collect_set`` merges map-side, so repeated lines and rerun copies add
    nothing to the shuffle beyond one set per order and partition.
    """
    items = fact.select("sale_id", "product_key").join(
        dim_product.select("product_key", F.col(item).alias("_item")), "product_key"
    )
    return items.groupBy("sale_id").agg(F.array_sort(F.collect_set("_item")).alias("items"))


def build_baskets(fact: DataFrame, dim_product: DataFrame, item: str = "sub_category", min_items: int = 2) -> DataFrame:
    """One basket per order with at least ``min_items`` distinct items."""
    return order_items(fact, dim_product, item).where(F.size("items") >= min_items)


def basket_stats(fact: DataFrame, dim_product: DataFrame, item: str = "sub_category") -> DataFrame:
    """Multi-item orders against all orders with at least one joined line."""
    per_order = order_items(fact, dim_product, item)
    return per_order.agg(
        F.count_if(F.size("items") >= 2).alias("multi_item_orders"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every itemset in at least ``min_support`` of the baskets, with count and support."""
    n = baskets.count()
    schema = "items array<string>, freq bigint, support double"
    if n == 0:
        return baskets.sparkSession.createDataFrame([], schema)
    # The smallest count that reaches the share, from its decimal form: 0.07 of 100 baskets is 7, not 7.000000000000001.
    least = max(1, math.ceil(Fraction(str(min_support)) * n))
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n, minConfidence=1.0).fit(baskets.select("items"))
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("long"),
        (F.col("freq") / F.lit(n)).alias("support"),
    ).where(F.col("freq") >= least)


#: Bits of a split's number that are enumerated at once, and how often that is done: enough for sets of 60 items.
SPLIT_BITS, SPLIT_STEPS = 12, 5


def _splits(itemsets: DataFrame) -> DataFrame:
    """Number all splits of each set in two non-empty parts, in short ranges, so that no row holds them all."""
    size = F.size("items")
    out = itemsets.withColumn("mask", F.lit(0).cast("long"))
    for step in range(SPLIT_STEPS):
        bits = F.greatest(F.least(size - step * SPLIT_BITS, F.lit(SPLIT_BITS)), F.lit(0))
        digit = F.explode(F.sequence(F.lit(0).cast("long"), F.pow(F.lit(2), bits).cast("long") - 1))
        out = out.withColumn("_digit", digit).withColumn("mask", F.col("mask") + F.col("_digit") * (1 << step * SPLIT_BITS))
    return out.drop("_digit").where((F.col("mask") > 0) & (F.col("mask") < F.pow(F.lit(2), size).cast("long") - 1))


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.1) -> DataFrame:
    """All rules A -> C from splits of frequent itemsets, kept at ``min_confidence``.

    Every set of two or more items is split in all ways.
    """
    masks = _splits(itemsets.where(F.size("items") >= 2).select("items", F.col("freq").alias("n_s")))
    split = masks.select(
        "n_s",
        F.filter("items", lambda x, i: F.getbit(F.col("mask"), i) == 1).alias("antecedents"),
        F.filter("items", lambda x, i: F.getbit(F.col("mask"), i) == 0).alias("consequents"),
    )
    counts_a = itemsets.select(F.col("items").alias("antecedents"), F.col("freq").alias("n_a"))
    counts_c = itemsets.select(F.col("items").alias("consequents"), F.col("freq").alias("n_c"))
    n = F.lit(n_baskets).cast("double")
    rules = split.join(counts_a, "antecedents").join(counts_c, "consequents")
    return rules.select(
        "antecedents",
        "consequents",
        (F.col("n_s") / n).alias("support"),
        (F.col("n_s") / F.col("n_a")).alias("confidence"),
        ((F.col("n_s").cast("double") * n) / (F.col("n_a").cast("double") * F.col("n_c").cast("double"))).alias("lift"),
    ).where(F.col("confidence") >= F.lit(min_confidence))


def top_rules(rules: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` highest-lift rules as readable text; ties by antecedents, then consequents."""
    text = rules.select(
        F.array_join("antecedents", ", ").alias("antecedents"),
        F.array_join("consequents", ", ").alias("consequents"),
        "support",
        "confidence",
        "lift",
    )
    return text.orderBy(F.desc("lift"), F.asc("antecedents"), F.asc("consequents")).limit(n)


# Check SQL for DuckDB over views named fact_sales and dim_product; tests
# compare the Spark results with it.
_ORDER_ITEMS_SQL = """
SELECT f.sale_id, list_sort(list(DISTINCT p.sub_category) FILTER (WHERE p.sub_category IS NOT NULL)) AS items
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY f.sale_id
"""

BUILD_BASKETS_SQL = f"SELECT sale_id, items FROM ({_ORDER_ITEMS_SQL}) WHERE len(items) >= 2"

BASKET_STATS_SQL = f"""
SELECT COUNT(*) FILTER (WHERE len(items) >= 2) AS multi_item_orders, COUNT(*) AS total_orders
FROM ({_ORDER_ITEMS_SQL})
"""


def customer_items(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, item: str = "sub_category") -> DataFrame:
    """What each customer has ever bought: ``customer_id`` and the sorted distinct ``items``, over all versions and orders."""
    bought = fact.select("customer_key", "product_key").distinct()
    items = bought.join(dim_product.select("product_key", F.col(item).alias("_item")).where("_item is not null"), "product_key")
    owners = items.select("customer_key", "_item").distinct().join(dim_customer.select("customer_key", "customer_id"), "customer_key")
    return owners.groupBy("customer_id").agg(F.array_sort(F.collect_set("_item")).alias("items"))


def recommend_items(customers: DataFrame, rules: DataFrame, top: int = 3) -> DataFrame:
    """Suggest to each customer up to ``top`` items that rules lead to from what the customer has.

    A rule with one consequent applies if the customer has all its antecedents
    but not the consequent. Customers with equal items get equal suggestions, so
    each distinct set of items is looked up once. Rules are indexed by the
    antecedent that the fewest sets have: only sets with that item are compared
    with a rule. Returns ``customer_id``, ``position`` (by falling lift, then by
    name), the item as ``sub_category`` and its highest ``lift``.
    """
    sets = customers.select("items").distinct()
    owned = sets.select("items", F.explode("items").alias("_key"))
    rarity = owned.groupBy("_key").agg(F.count("*").alias("_n"))
    single = rules.where(F.size("consequents") == 1).select("antecedents", F.col("consequents")[0].alias("sub_category"), "lift")
    indexed = single.withColumn("_key", F.explode("antecedents")).join(rarity, "_key").groupBy("antecedents", "sub_category", "lift").agg(
        F.min_by("_key", F.struct("_n", "_key")).alias("_key"))
    applies = (F.size(F.array_except("antecedents", "items")) == 0) & ~F.array_contains("items", F.col("sub_category"))
    suggested = owned.join(indexed, "_key").where(applies).groupBy("items", "sub_category").agg(F.max("lift").alias("lift"))
    # a set has at most as many suggestions as there are items
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("lift")).alias("order"), "sub_category", "lift"))), 1, top)
    ranked = suggested.groupBy("items").agg(best.alias("_best"))
    return customers.join(ranked, "items").select("customer_id", F.posexplode("_best").alias("_at", "_b")).select(
        "customer_id", (F.col("_at") + 1).alias("position"), "_b.sub_category", "_b.lift")
