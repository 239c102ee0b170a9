"""Surrogate keys, calendar and the landed-CSV reader.

The CSV lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martkit.functions.keys import number_rows
from martkit.operators import dimensions
from martkit.sources.warehouse import work_root


def test_numbers_equal_global_row_number(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 7 > 0, (F.col("id") % 7).cast("string")).alias("f"), F.xxhash64("id").alias("n")
    )
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("f", "n")))
    for parts in (1, 23):
        got = number_rows(df.repartition(parts), ["f", "n"], "k", start=10)
        assert got.columns == expected.columns
        assert got.select("f", "n", (F.col("k") - 10).alias("k")).exceptAll(expected).count() == 0
    assert number_rows(df.limit(0), ["f", "n"], "k").count() == 0


@pytest.mark.parametrize("rows", ["xxhash64(id) as a, 0 as b", "timestamp'2024-01-01' as a, xxhash64(id) as b"], ids=["sparse", "one instant"])
def test_numbering_spreads_over_all_tasks(spark, rows):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        number_rows(spark.range(1_000_000).selectExpr(*rows.split(", ", 1)), ["a", "b"], "k")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    written = max(glob.glob(f"{work_root(spark)}/martkit/numbered/*"), key=os.path.getmtime)
    sizes = sorted(r["count"] for r in spark.read.parquet(written).groupBy("_part").count().collect())
    assert len(sizes) == 8 and sizes[-1] < 2 * sizes[4]


def test_calendar_rows_and_names(spark):
    cal = dimensions.build_dim_date(spark, dt.date(2020, 1, 1), dt.date(2026, 12, 31))
    assert cal.count() == 2557
    row = cal.where("date_key = 20230506").first()
    assert row.is_weekend and row.quarter == 2
    assert row.month_name == "May      " and row.day_of_week == "Saturday "


DIRTY_CSV = """Order ID,Order Date,Ship Mode,Customer ID,Customer Name,Segment,City,State,Postal Code,Region,Product ID,Product Name,Category,Sub-Category,Sales,Quantity,Discount,Profit
O1,5/6/2023,Std,C2,Zoë Ng,Consumer,Reno,Nevada,1,West,P2,"Tray 24"", oak",Furniture,Tables,10.005,2,0.2,1.5
O1,5/6/2023,Std,C2,Zoë Ng,Consumer,Reno,Nevada,1,West,P2,"Tray 24"", oak",Furniture,Tables,10.005,2,0.2,1.5
O1,5/6/2023,Std,C2,Zoë Ng,Consumer,Reno,Nevada,1,West,P1,Pen,Office,Art,5.00,1,0,-2
O2,12/4/2023,Std,C1,Al Roy,Corporate,Troy,Ohio,2,East,P1,Pen v2,Office,Art,20.00,4,0,
O3,1/2/2024,Std,C2,Zoë Ng,Consumer,Waco,Texas,3,Central,P2,"Tray 24"", oak",Furniture,Tables,30.00,3,0.1,6
O4,1/3/2024,Std,C3,Bo Li,Consumer,Erie,Ohio,4,East,P3,Pad,Office,Paper,NA,1,0,0
"""
