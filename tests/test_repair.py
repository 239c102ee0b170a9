"""Repair of a small damaged warehouse. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martkit.plans import loading
from martkit.sources.warehouse import WAREHOUSE_SCHEMAS, load_warehouse

DAY, OPEN = dt.date(2023, 1, 1), dt.date(9999, 12, 31)
PRODUCTS = [(1, "P1", "x" * 201, None, None), (2, "P1", "Pen", None, None), (3, "P1", "Pen v2", None, "Art"), (4, "P2", "y" * 300, None, None), (5, "p1", "Pen", None, None)]
CUSTOMERS = [(k, "C1", "Al", None, city, None, DAY, OPEN, True) for k, city in ((7, "Reno"), (3, "Reno"), (9, None), (8, None), (5, "reno"))]
REGIONS = [(1, "North", "X"), (2, "North", None), (3, "North ", "X")]


def sale(key: int, product: int = 2, customer: int = 3, region: int = 1, day: int = 20230506, quantity: int = 1, discount: str | None = None, order: str = "O1"):
    return (key, order, day, product, customer, region, quantity, discount and Decimal(discount), Decimal("5.00"), None)


FACTS = [sale(10), sale(11, 3, 7, 2), sale(12, 1), sale(13, 5), sale(14, customer=9), sale(15, customer=8), sale(16, region=3),
         sale(20, 4), sale(21, 99), sale(22, customer=99), sale(23, region=99), sale(24, day=20230229), sale(25, day=20190101),
         sale(26, quantity=-1), sale(27, discount="1.50"), sale(28, order="O" * 31), sale(9, quantity=2), sale(8, quantity=2, discount="0.00")]


def test_repair_keeps_one_of_each_and_says_why_rows_go(spark, scratch):
    tables = {"fact_sales": FACTS, "dim_product": PRODUCTS, "dim_customer": CUSTOMERS, "dim_region": REGIONS}
    for name, rows in tables.items():
        spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[name]).write.parquet(f"{scratch}/old/{name}.parquet")
    found = loading.repair_warehouse(spark, f"{scratch}/old", f"{scratch}/new").collect()
    assert {(r.sale_key, r.product_key, r.customer_key, r.region_key) for r in found} == {
        (10, 2, 3, 1), (13, 5, 3, 1), (14, 2, 8, 1), (16, 2, 3, 3), (9, 2, 3, 1), (8, 2, 3, 1)}
    quarantined = spark.read.parquet(f"{scratch}/new/quarantined_facts.parquet").collect()
    assert {r.sale_key: r.reason for r in quarantined} == {
        20: "unknown_product", 21: "unknown_product", 22: "unknown_customer", 23: "unknown_region", 24: "bad_date", 25: "bad_date",
        26: "out_of_range", 27: "out_of_range", 28: "too_long"}
    assert {r.product_key: r.reason for r in spark.read.parquet(f"{scratch}/new/removed_dim_product.parquet").collect()} == {
        1: "too_long", 3: "duplicate", 4: "too_long"}
    published = load_warehouse(spark, f"{scratch}/new")
    assert {r.customer_key for r in published.dim_customer.collect()} == {3, 8, 5}
    again = loading.repair_warehouse(spark, f"{scratch}/new", f"{scratch}/again").collect()
    assert sorted(again) == sorted(found)
    assert spark.read.parquet(f"{scratch}/again/quarantined_facts.parquet").isEmpty()
    assert spark.read.parquet(f"{scratch}/old/fact_sales.parquet").count() == len(FACTS)
