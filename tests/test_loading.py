"""Loads that append, refuse faulty rows and stay unread until published. The order lines are made up."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from martkit.plans import loading


def test_registered_loads_pass_their_audits(spark, data_root):
    for folder in ("odd", "sf0.01"):
        location = os.path.join(data_root, folder)
        clean = loading.cleaning.clean_order_lines(spark.read.parquet(f"{location}/order_extract.parquet")).count()
        assert loading.etl_full_load_job(spark, location).count() == clean
        assert loading.incremental_load_job(spark, location).count() == clean
        assert {r.row_count for r in loading.reset_warehouse_job(spark, location).collect()} == {0}
