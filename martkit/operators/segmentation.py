"""Customer segmentation: RFM features, z-scores and k-means.

Features are computed with aggregates: facts are reduced to one row per customer
version before customers are joined, so a customer holding a large share of the
lines is spread over many tasks. Clustering runs on the executors with MLlib; only the k
centres and the cost of each start reach the driver. Points are never
collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from martkit.functions.keys import spread_rows
from martkit.operators.reports import dated_facts

FEATURES = ("recency", "frequency", "monetary")
Z_FEATURES = ("z_recency", "z_frequency", "z_monetary")

# Segment labels, from the highest mean spend down.
SEGMENT_LABELS = ("High-Value Loyal", "Steady Regulars", "At-Risk", "Low-Engagement")

SEGMENTS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType(), False),
        StructField("recency", IntegerType(), True),
        StructField("frequency", LongType(), True),
        StructField("monetary", DoubleType(), True),
        StructField("segment", IntegerType(), True),
        StructField("segment_label", StringType(), True),
    ]
)


def _orders_begun(sales: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """How many orders each customer began in each period: ``customer_id``, ``_period`` and ``_orders``.

    Orders are counted per customer version before customers are looked up, so
    the sales of a large customer never meet in one task. Only an order shared by
    several versions is followed by itself, as they may be the same customer.
    """
    bought = spread_rows(sales.select("sale_id", "customer_key", "_period"), rows, "sale_id")
    bought = bought.groupBy("sale_id", "customer_key").agg(F.min("_period").alias("_period"))
    shared = F.count("*").over(Window.partitionBy("sale_id")) > 1
    counts = bought.withColumn("_shared", F.when(shared, F.struct("sale_id"))).groupBy("customer_key", "_period", "_shared").agg(F.count("*").alias("_orders"))
    named = counts.join(ids, "customer_key")
    alone = F.when(F.col("_shared").isNull(), F.col("_period")).alias("_alone")
    return named.groupBy("customer_id", "_shared", alone).agg(
        F.min("_period").alias("_period"), F.when(F.col("_shared").isNull(), F.sum("_orders")).otherwise(1).alias("_orders")
    ).select("customer_id", "_period", "_orders")


def rfm_features(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer id.

    Recency is measured from the day after the last sale over all joined rows;
    versions of one customer merge on ``customer_id``.
    """
    ids = dim_customer.select("customer_key", "customer_id")
    sales = dated_facts(fact).withColumn("_period", F.lit(0))
    per_version = sales.groupBy("customer_key").agg(F.max("_date").alias("_last"), F.sum("total_amount").alias("_amount")).join(ids, "customer_key")
    orders = _orders_begun(sales.where("sale_id is not null"), ids, fact.count())
    per_customer = per_version.unionByName(orders, allowMissingColumns=True).groupBy("customer_id").agg(
        F.max("_last").alias("_last"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("frequency"),
        F.sum("_amount").alias("_monetary"),
    )
    # One-row global snapshot date attached to every customer.
    snapshot = per_version.agg(F.date_add(F.max("_last"), 1).alias("_snapshot"))
    return per_customer.crossJoin(F.broadcast(snapshot)).select(
        "customer_id",
        F.datediff("_snapshot", "_last").cast("int").alias("recency"),
        F.col("frequency").cast("long"),
        F.col("_monetary").cast("double").alias("monetary"),
    )


def rfm_at(fact: DataFrame, dim_customer: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Recency, frequency and monetary value as they were at each of several dates.

    Only sales before a snapshot count for it, and recency is the days up to it.
    Sales are summed per customer and period between snapshots; what held at a
    snapshot is merged from the periods before it. One row per ``snapshot`` and
    customer with a sale before it.
    """
    ids = dim_customer.select("customer_key", "customer_id")
    period = sum((F.col("_date") >= F.lit(s).cast("date")).cast("int") for s in snapshots)
    sales = dated_facts(fact).withColumn("_period", period).where(F.col("_period") < len(snapshots))
    per_version = sales.groupBy("customer_key", "_period").agg(F.max("_date").alias("_last"), F.sum("total_amount").alias("_amount")).join(ids, "customer_key")
    parts = per_version.unionByName(_orders_begun(sales, ids, fact.count()), allowMissingColumns=True)
    until = lambda i, c: F.when(F.col("_period") <= i, F.col(c))
    merged = parts.groupBy("customer_id").agg(F.array(*[F.struct(
        F.lit(s).cast("date").alias("snapshot"), F.datediff(F.lit(s).cast("date"), F.max(until(i, "_last"))).alias("recency"),
        F.sum(until(i, "_orders")).alias("frequency"), F.sum(until(i, "_amount")).cast("double").alias("monetary"),
    ) for i, s in enumerate(snapshots)]).alias("_at"))
    return merged.select(F.explode("_at").alias("_s"), "customer_id").where("_s.frequency > 0").select(
        "_s.snapshot", "customer_id", "_s.recency", "_s.frequency", "_s.monetary")


def segment_moves(labels: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """From which segment to which each customer moved between consecutive snapshots; null where there was no sale yet."""
    pairs = F.create_map(*[F.lit(s).cast("date") for pair in zip(snapshots[1:], snapshots) for s in pair])
    later = labels.withColumn("from_snapshot", F.element_at(pairs, F.col("snapshot"))).where("from_snapshot is not null")
    before = labels.select("customer_id", F.col("snapshot").alias("from_snapshot"), F.col("segment_label").alias("from_label"))
    return later.join(before, ["customer_id", "from_snapshot"], "left").select(
        "customer_id", "from_snapshot", F.col("snapshot").alias("to_snapshot"), "from_label", F.col("segment_label").alias("to_label"))


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Z-scores with the population standard deviation; a constant column becomes 0."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols],
    )
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        sd = F.col(f"_s_{c}")
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(c).cast("double") - F.col(f"_m_{c}")) / sd),
        )
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def rfm_zscores(rfm: DataFrame) -> DataFrame:
    return standardize(rfm, FEATURES).select("customer_id", *Z_FEATURES)


def _sq_dist(center: Sequence[float], cols: Sequence[str]) -> Column:
    expr = F.lit(0.0)
    for c, v in zip(cols, center):
        expr = expr + (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
    return expr


def assign_nearest(points: DataFrame, centers: Sequence[Sequence[float]], cols: Sequence[str],
                   out: str = "segment") -> DataFrame:
    """Nearest centre per point (lowest index on ties), as a built-in expression."""
    dists = [_sq_dist(c, cols) for c in centers]
    with_d = points.select("*", *[d.alias(f"_d{i}") for i, d in enumerate(dists)])
    best = F.least(*[F.col(f"_d{i}") for i in range(len(centers))]) if len(centers) > 1 else F.col("_d0")
    choice = None
    for i in range(len(centers)):
        cond = F.col(f"_d{i}") == best
        choice = F.when(cond, F.lit(i)) if choice is None else choice.when(cond, F.lit(i))
    return with_d.withColumn(out, choice.cast("int")).withColumn("_dist", best).drop(
        *[f"_d{i}" for i in range(len(centers))]
    )


def _means(assigned: DataFrame, cols: Sequence[str], k: int, previous) -> list[list[float]]:
    rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols]).collect()
    by_seg = {r["segment"]: [r[c] for c in cols] for r in rows}
    return [by_seg.get(i, list(previous[i])) for i in range(k)]


class NotConverged(RuntimeError):
    """The segments did not settle."""


def lloyd_refine(points: DataFrame, centers: list[list[float]], cols: Sequence[str],
                 max_iter: int = 1000) -> tuple[DataFrame, list[list[float]]]:
    """Iterate assignment and mean updates until every point is nearest its own mean; raise if that takes too long."""
    k = len(centers)
    assigned = assign_nearest(points, centers, cols)
    for _ in range(max_iter):
        means = _means(assigned, cols, k, centers)
        if all(abs(a - b) <= 1e-12 * max(1.0, abs(b)) for m, c in zip(means, centers) for a, b in zip(m, c)):
            return assigned, centers
        centers = means
        assigned = assign_nearest(points, centers, cols)
    raise NotConverged(f"segments still change after {max_iter} rounds")


def _fit_once(vectors: DataFrame, k: int, seed: int, max_iter: int) -> tuple[float, list[list[float]]]:
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="_features").fit(vectors)
    return float(model.summary.trainingCost), [list(map(float, c)) for c in model.clusterCenters()]


def kmeans_best_of(points: DataFrame, cols: Sequence[str], k: int, seeds: Sequence[int] = tuple(range(42, 52)),
                   max_iter: int = 100) -> tuple[DataFrame, float]:
    """Best of several seeded k-means starts, refined to a local optimum.

    Returns the points with ``segment`` (0..k-1, unordered) and ``_dist``, plus
    the cost. With at most k distinct points, each distinct point is its own
    segment and the cost is 0. Starts run concurrently as separate Spark jobs.
    """
    distinct = points.select(*cols).distinct()
    n_distinct = distinct.count()
    if n_distinct <= k:
        centers = [[r[c] for c in cols] for r in distinct.collect()]
        assigned = assign_nearest(points, centers, cols)
        return assigned, 0.0
    vectors = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(points).select("_features")
    vectors = vectors.cache()
    try:
        with ThreadPoolExecutor(max_workers=min(len(seeds), 4)) as pool:
            fits = list(pool.map(lambda s: _fit_once(vectors, k, s, max_iter), seeds))
    finally:
        vectors.unpersist()
    best_centers = min(fits, key=lambda f: f[0])[1]
    assigned, _ = lloyd_refine(points, best_centers, cols)
    cost = assigned.agg(F.sum("_dist")).first()[0] or 0.0
    return assigned, float(cost)


def order_segments_by_spend(assigned: DataFrame, spend_col: str) -> DataFrame:
    """Renumber segments 0.. by descending mean ``spend_col`` (0 spends most)."""
    order = assigned.groupBy("segment").agg(F.avg(spend_col).alias("_spend"))
    w = Window.orderBy(F.desc("_spend"), F.asc("segment"))
    # At most k rows reach this window.
    mapping = order.select("segment", (F.row_number().over(w) - 1).cast("int").alias("_new"))
    return assigned.join(F.broadcast(mapping), "segment").drop("segment").withColumnRenamed("_new", "segment")


def kmeans_segments(zscores: DataFrame, k: int = 4, seeds: Sequence[int] = tuple(range(42, 52))) -> DataFrame:
    """Four-way (by default) k-means on z-scores; segment 0 has the highest mean spend."""
    points = zscores.select("customer_id", *Z_FEATURES)
    assigned, _ = kmeans_best_of(points, Z_FEATURES, k, seeds)
    return order_segments_by_spend(assigned, "z_monetary").select("customer_id", "segment")


def segment_summary(rfm: DataFrame, segments: DataFrame) -> DataFrame:
    """Mean unscaled RFM values and size per segment, highest spend first."""
    return (
        rfm.join(segments, "customer_id")
        .groupBy("segment")
        .agg(
            F.avg(F.col("recency").cast("double")).alias("avg_recency"),
            F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
            F.avg("monetary").alias("avg_monetary"),
            F.count(F.lit(1)).alias("num_customers"),
        )
        .orderBy(F.desc("avg_monetary"))
    )


def label_segments(rfm: DataFrame, segments: DataFrame, labels: Sequence[str] = SEGMENT_LABELS) -> DataFrame:
    """RFM columns with segment and its label (by descending spend)."""
    label_map = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(i), F.lit(lab))])
    return rfm.join(segments, "customer_id").select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.col("segment").cast("int"),
        F.element_at(label_map, F.col("segment")).alias("segment_label"),
    )


def segment_sizes(labelled: DataFrame) -> DataFrame:
    """Customers per segment label, largest first."""
    return labelled.groupBy("segment_label").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.desc("count"), F.asc("segment_label")
    )


def segment_count_sweep(zscores: DataFrame, ks: Sequence[int] = tuple(range(2, 9)),
                        seeds: Sequence[int] = tuple(range(42, 52))) -> list[tuple[int, float]]:
    """Best k-means cost for each k (an elbow table), as (k, cost) pairs."""
    points = zscores.select("customer_id", *Z_FEATURES).cache()
    try:
        return [(k, kmeans_best_of(points, Z_FEATURES, k, seeds)[1]) for k in ks]
    finally:
        points.unpersist()


# Check SQL for DuckDB over views named fact_sales and dim_customer; tests
# compare the Spark results with it.
RFM_FEATURES_SQL = """
WITH j AS (
  SELECT c.customer_id, f.sale_id, f.total_amount,
         CAST(TRY_STRPTIME(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
), k AS (SELECT * FROM j WHERE d IS NOT NULL),
s AS (SELECT MAX(d) + 1 AS snap FROM k)
SELECT customer_id, CAST(date_diff('day', MAX(d), (SELECT snap FROM s)) AS INTEGER) AS recency,
       COUNT(DISTINCT sale_id) AS frequency, CAST(SUM(total_amount) AS DOUBLE) AS monetary
FROM k GROUP BY customer_id
"""

RFM_ZSCORES_SQL = f"""
WITH r AS ({RFM_FEATURES_SQL}),
s AS (SELECT AVG(recency) AS mr, STDDEV_POP(recency) AS sr, AVG(frequency) AS mf, STDDEV_POP(frequency) AS sf,
             AVG(monetary) AS mm, STDDEV_POP(monetary) AS sm FROM r)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS z_recency,
       CASE WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS z_frequency,
       CASE WHEN sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS z_monetary
FROM r, s
"""
