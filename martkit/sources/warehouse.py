"""Warehouse tables: schemas, reading and the folders that jobs write to.

The warehouse is a folder holding one Parquet table per name
(``fact_sales``, ``dim_product``, ``dim_customer``, ``dim_region`` and
optionally ``dim_date``). Plain Parquet has no transactions, so every load
writes a new snapshot folder, which becomes readable when its manifest is
written. The manifest lists the folders of each table, so a snapshot can share
the facts of earlier ones. A table is never overwritten while it is being read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from martkit.sources.results import path_exists

#: What a load writes last, once its audits have passed: the folders of every table.
MANIFEST = "_manifest"
#: Ledger of the lines that a load has added, written by loads only.
LOADED_LINES = "loaded_lines"

FACT_SALES_SCHEMA = StructType(
    [
        StructField("sale_key", LongType(), False),
        StructField("sale_id", StringType(), False),
        StructField("date_key", IntegerType(), False),
        StructField("product_key", LongType(), False),
        StructField("customer_key", LongType(), False),
        StructField("region_key", LongType(), False),
        StructField("quantity", IntegerType(), False),
        StructField("discount", DecimalType(5, 2), True),
        StructField("total_amount", DecimalType(12, 2), False),
        StructField("profit", DecimalType(12, 2), True),
    ]
)

DIM_PRODUCT_SCHEMA = StructType(
    [
        StructField("product_key", LongType(), False),
        StructField("product_id", StringType(), False),
        StructField("product_name", StringType(), False),
        StructField("category", StringType(), True),
        StructField("sub_category", StringType(), True),
    ]
)

DIM_CUSTOMER_SCHEMA = StructType(
    [
        StructField("customer_key", LongType(), False),
        StructField("customer_id", StringType(), False),
        StructField("customer_name", StringType(), False),
        StructField("segment", StringType(), True),
        StructField("city", StringType(), True),
        StructField("state", StringType(), True),
        StructField("start_date", DateType(), False),
        StructField("end_date", DateType(), False),
        StructField("is_current", BooleanType(), False),
    ]
)

DIM_REGION_SCHEMA = StructType(
    [
        StructField("region_key", LongType(), False),
        StructField("region_name", StringType(), False),
        StructField("country", StringType(), True),
    ]
)

DIM_DATE_SCHEMA = StructType(
    [
        StructField("date_key", IntegerType(), False),
        StructField("full_date", DateType(), False),
        StructField("day", IntegerType(), False),
        StructField("month", IntegerType(), False),
        StructField("month_name", StringType(), False),
        StructField("quarter", IntegerType(), False),
        StructField("year", IntegerType(), False),
        StructField("day_of_week", StringType(), False),
        StructField("is_weekend", BooleanType(), False),
    ]
)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "fact_sales": FACT_SALES_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_region": DIM_REGION_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
}

CORE_TABLES = ("fact_sales", "dim_product", "dim_customer", "dim_region")


@dataclass(frozen=True)
class Warehouse:
    fact_sales: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_region: DataFrame


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(location, name))


class NotPublished(RuntimeError):
    """A snapshot's load has not finished, or its audits found faults."""


def table_folders(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """Folders that together hold each table of a published snapshot; empty for a plain folder of tables.

    A snapshot that was never published raises ``NotPublished``.
    """
    if path_exists(spark, f"{location}/{MANIFEST}"):
        return spark.read.parquet(f"{location}/{MANIFEST}").first()["tables"]
    if path_exists(spark, table_path(location, LOADED_LINES)):
        raise NotPublished(f"the snapshot {location} was not published")
    return {}


def read_published(spark: SparkSession, location: str, name: str, folders: dict[str, list[str]]) -> DataFrame:
    """One table of a snapshot or plain folder, given its ``table_folders``."""
    parts = [spark.read.parquet(path) for path in folders.get(name) or [table_path(location, name)]]
    if len(parts) == 1:
        return parts[0]
    schema = WAREHOUSE_SCHEMAS.get(name, parts[0].schema)
    return reduce(DataFrame.unionAll, [conform(part, schema) for part in parts])


def load_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The four core tables of a plain folder of tables or of a published snapshot."""
    folders = table_folders(spark, location)
    return Warehouse(*(read_published(spark, location, t, folders) for t in CORE_TABLES))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in order (nullability is not enforced by Parquet)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the cluster's ``spark.checkpoint.dir``.

    The setting is read from the session (or the SparkContext); the library
    never invents a machine-local folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise ValueError(
        "No shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a folder every executor can reach, or pass an explicit output location."
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named output folder for one run of ``job``."""
    return f"{work_root(spark)}/martkit/{job}/{uuid.uuid4().hex}"
