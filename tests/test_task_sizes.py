"""More facts are grouped in more tasks, not in larger ones."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest

from martkit.functions import keys
from martkit.operators import audits, reports, segmentation

FACT = "sale_key long, sale_id string, date_key int, product_key long, customer_key long, region_key long, quantity int, discount decimal(5,2), total_amount decimal(12,2), profit decimal(12,2)"


@pytest.fixture()
def fact(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 10)
    rows = [(i, f"o{i // 2 % 90}", 20240101 + i % 20, 1, i // 2 % 90 % 3, 1, 1, None, Decimal(5), None) for i in range(200)]
    return spark.createDataFrame(rows, FACT)


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame([(0, "a"), (1, "a"), (2, "b")], "customer_key long, customer_id string")


def test_features_are_grouped_in_small_tasks(fact, customers, capsys):
    found = segmentation.rfm_features(fact, customers)
    assert {(r.customer_id, r.frequency, r.monetary) for r in found.collect()} == {("a", 60, 670.0), ("b", 30, 330.0)}
    found.explain()
    assert "hashpartitioning(customer_id" in (plan := capsys.readouterr().out) and ", 20), REPARTITION_BY_NUM" in plan


def test_features_at_dates_are_grouped_in_small_tasks(fact, customers, capsys):
    found = segmentation.rfm_at(fact, customers, ["2024-01-01", "2024-02-01"])
    assert {(r.snapshot, r.customer_id, r.frequency, r.monetary) for r in found.collect()} == {
        (date(2024, 2, 1), "a", 60, 670.0), (date(2024, 2, 1), "b", 30, 330.0)}
    found.explain()
    assert ", 20), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_sales_of_a_large_customer_are_spread_over_tasks(fact, customers, capsys):
    for found in (segmentation.rfm_features(fact, customers), segmentation.rfm_at(fact, customers, ["2024-02-01"])):
        assert {r.customer_id: r.frequency for r in found.collect()} == {"a": 60, "b": 30}
        found.explain()
        dealt = re.findall(r"hashpartitioning\((\w+)#[^)]*, 20\), REPARTITION_BY_NUM", capsys.readouterr().out)
        assert set(dealt) == {"sale_id"}


def test_an_order_shared_by_versions_of_a_customer_counts_once(spark, customers):
    sales = [("o1", 0, 1), ("o1", 1, 40), ("o1", 2, 40), ("o2", 0, 1), ("o2", 0, 2), ("o3", 1, 40)]
    days = {1: 20240101, 2: 20240102, 40: 20240209}
    fact = spark.createDataFrame([(i, o, days[d], 1, c, 1, 1, None, Decimal(5), None) for i, (o, c, d) in enumerate(sales)], FACT)
    found = segmentation.rfm_features(fact, customers).collect()
    assert {(r.customer_id, r.recency, r.frequency, r.monetary) for r in found} == {("a", 1, 3, 25.0), ("b", 1, 1, 5.0)}
    found = segmentation.rfm_at(fact, customers, ["2024-02-01", "2024-03-01"]).collect()
    assert {(r.snapshot.month, r.customer_id, r.frequency, r.monetary) for r in found} == {(2, "a", 2, 15.0), (3, "a", 3, 25.0), (3, "b", 1, 5.0)}


def test_headline_orders_are_counted_in_small_tasks(fact, capsys):
    found = reports.kpis(fact)
    assert found.collect() == [(Decimal(1000), None, 90, 3)]
    found.explain()
    assert ", 20), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_copies_are_sought_in_small_tasks(fact, capsys):
    found = audits.duplicate_fact_loads(fact.unionAll(fact.withColumn("sale_key", fact.sale_key + 1000)))
    assert {(r.sale_key, r.kept_key) for r in found.collect()} >= {(i + 1000, i) for i in range(180)}
    found.explain()
    assert ", 40), REPARTITION_BY_NUM" in capsys.readouterr().out
