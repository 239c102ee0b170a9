"""Baskets, rules, k-means and forecasting on small planted inputs.

Orders, customers and revenue figures below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from martkit.operators import baskets, forecast, segmentation


def _facts(spark, orders):
    """Fact lines and a product dimension where each letter is a sub-category."""
    letters = sorted({x for o in orders.values() for x in o})
    products = spark.createDataFrame(
        [(i + 1, f"P{c}", f"name {c}", "cat", c) for i, c in enumerate(letters)],
        "product_key long, product_id string, product_name string, category string, sub_category string",
    )
    key = {c: i + 1 for i, c in enumerate(letters)}
    lines = [(sale, key[c]) for sale, items in orders.items() for c in items]
    fact = spark.createDataFrame(lines, "sale_id string, product_key long")
    return fact, products


def _brute_rules(baskets_list, min_support, min_conf):
    n = len(baskets_list)

    def count(s):
        return sum(1 for b in baskets_list if s <= b)

    items = sorted(set().union(*baskets_list))
    frequent = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            c = count(set(combo))
            if c / n >= min_support:
                frequent[combo] = c
    rules = {}
    for s, ns in frequent.items():
        if len(s) < 2:
            continue
        for r in range(1, len(s)):
            for a in itertools.combinations(s, r):
                c = tuple(x for x in s if x not in a)
                conf = ns / frequent[a]
                if conf >= min_conf:
                    rules[(a, c)] = (ns / n, conf, conf * n / frequent[c])
    return frequent, rules


def test_rules_match_brute_force_with_multi_item_consequents(spark):
    orders = {"1": "abc", "2": "abc", "3": "ab", "4": "bd", "5": "aa", "6": "d"}
    fact, products = _facts(spark, orders)
    b = baskets.build_baskets(fact, products)
    assert b.count() == 4
    sets = baskets.frequent_itemsets(b, 0.5)
    rules = baskets.association_rules(sets, 4, 0.0).collect()
    frequent, expected = _brute_rules([set(o) for o in orders.values() if len(set(o)) >= 2], 0.5, 0.0)
    assert sets.count() == len(frequent) == 7
    got = {(tuple(r.antecedents), tuple(r.consequents)): (r.support, r.confidence, r.lift) for r in rules}
    assert set(got) == set(expected) and len(got) == 12
    for k, v in expected.items():
        assert all(math.isclose(x, y) for x, y in zip(got[k], v))
    assert got[(("c",), ("a", "b"))] == pytest.approx((0.5, 1.0, 4 / 3))


def test_top_rules_break_ties_by_text(spark):
    orders = {"1": "abc", "2": "abc", "3": "ab", "4": "bd"}
    fact, products = _facts(spark, orders)
    b = baskets.build_baskets(fact, products)
    rules = baskets.association_rules(baskets.frequent_itemsets(b, 0.25), 4, 0.0)
    top = baskets.top_rules(rules, 15).collect()
    keys = [(-r.lift, r.antecedents, r.consequents) for r in top]
    assert keys == sorted(keys)


def _series(spark, months, values):
    return spark.createDataFrame([(m, float(v)) for m, v in zip(months, values)], "ds date, y double")


def _month(i, start=dt.date(2021, 1, 1)):
    y, m = divmod(start.month - 1 + i, 12)
    return dt.date(start.year + y, m + 1, 1)


def test_forecast_recovers_planted_trend_and_season(spark):
    months = [_month(i) for i in range(36)]
    values = [100 + 2 * i + (30 if d.month == 12 else 0) for i, d in enumerate(months)]
    out = forecast.forecast(_series(spark, months, values)).orderBy("ds").collect()
    assert [round(r.yhat, 6) for r in out] == [172, 174, 176, 178, 180, 182]
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in out)


def test_forecast_scales_with_the_series(spark):
    months = [_month(i) for i in range(40)]
    values = [50 + 3 * i + 10 * math.sin(i) for i in range(40)]
    base = forecast.forecast(_series(spark, months, values)).orderBy("ds").collect()
    scaled = forecast.forecast(_series(spark, months, [7 * v for v in values])).orderBy("ds").collect()
    for a, b in zip(base, scaled):
        assert b.yhat == pytest.approx(7 * a.yhat, rel=1e-9)
        assert b.yhat_upper == pytest.approx(7 * a.yhat_upper, rel=1e-9)


def test_forecast_short_series_and_gaps(spark):
    two = forecast.forecast(_series(spark, [_month(0), _month(1)], [5.0, 9.0])).collect()
    assert len(two) == 6 and all(r.yhat == 9.0 and r.yhat_lower is None for r in two)
    gap_months = [_month(i) for i in range(30) if i != 7]
    gap = _series(spark, gap_months, [10.0 + i for i in range(30) if i != 7])
    comp = forecast.forecast_components(gap).collect()
    assert len(comp) == 29 + 6
    assert all(abs(r.yhat - (r.trend + r.yearly)) <= 1e-9 * max(1.0, abs(r.yhat)) for r in comp)


def test_forecast_series_are_independent(spark):
    months = [_month(i) for i in range(30)]
    rows = [("x", d, 10.0 + i) for i, d in enumerate(months)] + [("y", d, 500.0 - i) for i, d in enumerate(months)]
    both = spark.createDataFrame(rows, "k string, ds date, y double")
    alone = both.where("k = 'x'")
    a = {r.ds: r.yhat for r in forecast.forecast(both, ["k"]).where("k = 'x'").collect()}
    b = {r.ds: r.yhat for r in forecast.forecast(alone, ["k"]).collect()}
    assert a == b


def test_kmeans_recovers_planted_clusters(spark):
    centers = [(0.0, 0.0, 10.0), (5.0, 5.0, 0.0), (-5.0, 5.0, -10.0), (5.0, -5.0, 3.0)]
    rows = []
    for c, (x, y, z) in enumerate(centers):
        for j in range(25):
            e = (j % 5 - 2) * 0.01
            rows.append((f"c{c}-{j}", x + e, y - e, z + e, c))
    pts = spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double, truth int")
    segs = segmentation.kmeans_segments(pts.drop("truth"))
    joined = segs.join(pts, "customer_id").select("segment", "truth").distinct().collect()
    assert len(joined) == 4
    mapping = {r.truth: r.segment for r in joined}
    # Segment 0 has the highest mean spend (z_monetary), and so on down.
    assert [mapping[t] for t in (0, 3, 1, 2)] == [0, 1, 2, 3]


def test_kmeans_with_fewer_distinct_points_than_k(spark):
    pts = spark.createDataFrame(
        [("a", 1.0, 1.0, 1.0), ("b", 1.0, 1.0, 1.0), ("c", 0.0, 0.0, 0.0)],
        "customer_id string, z_recency double, z_frequency double, z_monetary double",
    )
    segs = {r.customer_id: r.segment for r in segmentation.kmeans_segments(pts).collect()}
    assert segs["a"] == segs["b"] == 0 and segs["c"] == 1


def test_constant_feature_standardises_to_zero(spark):
    df = spark.createDataFrame([("a", 1, 5, 2.0), ("b", 1, 7, 4.0)], "customer_id string, recency int, frequency long, monetary double")
    z = segmentation.rfm_zscores(df).orderBy("customer_id").collect()
    assert [r.z_recency for r in z] == [0.0, 0.0]
    assert [r.z_frequency for r in z] == [-1.0, 1.0]


def _kmeanspp_best_cost(points, k, seeds=range(42, 52)):
    """Best cost of seeded k-means++ starts followed by Lloyd iterations, in NumPy."""
    import numpy as np

    best = None
    for seed in seeds:
        rng = np.random.default_rng(seed)
        centers = [points[rng.integers(len(points))]]
        for _ in range(1, k):
            d = np.min(((points[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), axis=1)
            centers.append(points[rng.choice(len(points), p=d / d.sum())])
        c = np.array(centers)
        for _ in range(300):
            labels = np.argmin(((points[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
            new = np.array([points[labels == j].mean(0) if (labels == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        cost = float(((points - c[labels]) ** 2).sum())
        best = cost if best is None else min(best, cost)
    return best


def test_kmeans_cost_and_local_optimum_on_warehouse(spark, sf001):
    import numpy as np

    from martkit.plans import analytics

    z = analytics.rfm_zscores(spark, sf001).cache()
    assigned, cost = segmentation.kmeans_best_of(
        z.select("customer_id", *segmentation.Z_FEATURES), segmentation.Z_FEATURES, 4
    )
    rows = assigned.collect()
    pts = np.array([[r[c] for c in segmentation.Z_FEATURES] for r in rows])
    seg = np.array([r.segment for r in rows])
    means = np.array([pts[seg == j].mean(0) for j in range(4)])
    nearest = np.argmin(((pts[:, None, :] - means[None]) ** 2).sum(-1), axis=1)
    own = ((pts - means[seg]) ** 2).sum(-1)
    best = ((pts - means[nearest]) ** 2).sum(-1)
    assert np.all(own <= best + 1e-9)
    assert cost <= 1.02 * _kmeanspp_best_cost(pts, 4)


def test_recommendations_match_brute_force(spark):
    rules = [(("a",), ("b",), 1.5), (("a", "c"), ("d",), 2.0), (("c",), ("d",), 2.5), (("a",), ("e",), 1.5), (("b",), ("a",), 1.1), (("z",), ("q",), 9.0),
             (("a",), ("é",), 1.5), (("a", "b"), ("c", "d"), 7.0), (("a", "b", "c"), ("e",), 3.0), (("d",), ("a",), 0.5)]
    names = ["a", "b", "c", "d", "e"]
    customers = {f"C{mask}": [n for i, n in enumerate(names) if mask >> i & 1] for mask in range(32)} | {"twin": ["a", "c"]}
    expected = set()
    for customer, items in customers.items():
        lifts: dict[str, float] = {}
        for left, right, lift in rules:
            if len(right) == 1 and set(left) <= set(items) and right[0] not in items:
                lifts[right[0]] = max(lift, lifts.get(right[0], 0.0))
        best = sorted(lifts.items(), key=lambda x: (-x[1], x[0]))[:3]
        expected |= {(customer, i, item, lift) for i, (item, lift) in enumerate(best, 1)}
    table = spark.createDataFrame([(list(a), list(c), x) for a, c, x in rules], "antecedents array<string>, consequents array<string>, lift double")
    owned = spark.createDataFrame(list(customers.items()), "customer_id string, items array<string>")
    assert {tuple(r) for r in baskets.recommend_items(owned, table).collect()} == expected
    assert baskets.recommend_items(owned, table.limit(0)).count() == 0


def test_customer_items_join_versions(spark):
    fact, products = _facts(spark, {"O1": ["a", "b"], "O2": ["b"], "O3": ["c"]})
    fact = fact.withColumn("customer_key", F.expr("case sale_id when 'O1' then 1L when 'O2' then 2L else 9L end"))
    owners = spark.createDataFrame([(1, "X"), (2, "X"), (3, "Y")], "customer_key long, customer_id string")
    assert [tuple(r) for r in baskets.customer_items(fact, products, owners).collect()] == [("X", ["a", "b"])]


def test_two_points_a_year_apart_repeat_the_last(spark):
    series = spark.createDataFrame([("s", dt.date(2020, 1, 1), 100.0), ("s", dt.date(2021, 1, 1), 200.0)], "name string, ds date, y double")
    assert {r["mode"] for r in forecast.fit_models(series, ["name"]).collect()} == {"last_value"}
