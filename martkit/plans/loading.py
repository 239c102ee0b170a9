"""Warehouse load jobs: full load, incremental load and reset.

Each run writes a new snapshot folder (dimensions, its own facts, calendar,
quarantine and a ledger of loaded lines), audits what it wrote and only then
publishes the snapshot by writing its manifest, which lists the folders of
each table. An incremental load shares the facts of the snapshots before it
instead of copying them. Existing snapshots are never modified, so a failed run
leaves the published warehouse untouched.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.dates import date_from_key
from martkit.functions.keys import max_key
from martkit.operators import audits, cleaning, dimensions, facts, history, repair
from martkit.sources.results import path_exists
from martkit.sources.warehouse import (
    DIM_CUSTOMER_SCHEMA,
    DIM_PRODUCT_SCHEMA,
    DIM_REGION_SCHEMA,
    FACT_SALES_SCHEMA,
    LOADED_LINES,
    MANIFEST,
    WAREHOUSE_SCHEMAS,
    conform,
    new_run_dir,
    read_published,
    read_table,
    table_folders,
    table_path,
)


@dataclass(frozen=True)
class LoadResult:
    """Where a load wrote its snapshot, and lazy views of what it wrote."""

    snapshot: str
    facts: DataFrame
    quarantine: DataFrame
    unresolved: DataFrame
    summary: DataFrame


class AuditFailed(RuntimeError):
    """A snapshot failed its audits and was not published."""


def _persist(df: DataFrame, location: str, name: str) -> DataFrame:
    """Write an intermediate result once and read it back, cutting its lineage."""
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(table_path(location, name))
    return read_table(spark, location, name)


def _write_tables(tables: dict[str, DataFrame], location: str) -> None:
    for name, df in tables.items():
        if name == "fact_sales":
            df = df.sortWithinPartitions("date_key")  # so that a range of dates skips most row groups
        df.write.mode("errorifexists").parquet(table_path(location, name))


def _audit_and_publish(spark: SparkSession, location: str, calendar: tuple[date, date], added: dict[str, DataFrame],
                       earlier: dict[str, list[str]]) -> DataFrame:
    """Publish a written snapshot unless an added fact breaks a declared rule, a key repeats or a fact has an orphan key.

    Other broken rules, such as a customer without a name, don't hold back the
    sales: they are saved with the snapshot as ``violations``.
    ``earlier`` names the folders of earlier snapshots that also belong to a table.
    """
    dims = {t: read_table(spark, location, t) for t in ("dim_product", "dim_customer", "dim_region")}
    found = _persist(audits.check_constraints(added), location, "violations")
    broken = found.where("table_name = 'fact_sales' or rule = 'primary_key'").collect()  # at most one row for each declared rule
    if broken:
        rules = ", ".join(f"{v.table_name}.{v.column_name} {v.rule} ({v.violations})" for v in broken)
        raise AuditFailed(f"rules broken in snapshot {location}; not published: {rules}")
    orphans = audits.check_foreign_keys(added["fact_sales"], *dims.values(), *calendar)
    if orphans.limit(1).count() > 0:
        raise AuditFailed(f"orphan keys in snapshot {location}; not published")
    tables = {t: [*earlier.get(t, []), table_path(location, t)] for t in (*dims, "fact_sales", "dim_date", LOADED_LINES)}
    summary = _persist(audits.load_summary(read_published(spark, location, "fact_sales", tables), *dims.values()), location, "load_summary")
    spark.createDataFrame([(location, tables)], "snapshot string, tables map<string, array<string>>").withColumn(
        "published_at", F.current_timestamp()
    ).coalesce(1).write.mode("errorifexists").parquet(f"{location}/{MANIFEST}")
    return summary


def _calendar_span(clean: DataFrame) -> tuple[date, date]:
    """Whole years spanned by the loaded order dates (at least 2020 to 2026)."""
    row = clean.agg(F.min("order_date"), F.max("order_date")).first()
    lo = min(row[0].year, 2020) if row[0] else 2020
    hi = max(row[1].year, 2026) if row[1] else 2026
    return date(lo, 1, 1), date(hi, 12, 31)


def etl_full_load(extract: DataFrame, load_date: date | str, out_dir: str,
                  country: str = "United States") -> LoadResult:
    """Load an extract into a brand-new warehouse snapshot under ``out_dir``."""
    spark = extract.sparkSession
    quarantine = _persist(cleaning.quarantine_bad_lines(extract), out_dir, "quarantine")
    clean = _persist(cleaning.clean_order_lines(extract), out_dir, "clean_lines")
    dim_product = _persist(conform(dimensions.build_dim_product(clean), DIM_PRODUCT_SCHEMA), out_dir, "dim_product")
    dim_customer = _persist(
        conform(dimensions.build_dim_customer(clean, load_date), DIM_CUSTOMER_SCHEMA), out_dir, "dim_customer"
    )
    dim_region = _persist(
        conform(dimensions.build_dim_region(clean, country), DIM_REGION_SCHEMA), out_dir, "dim_region"
    )
    fact, unresolved = facts.build_fact_sales(clean, dim_product, dim_customer, dim_region, 0)
    span = _calendar_span(clean)
    _write_tables(
        {
            "fact_sales": conform(fact, FACT_SALES_SCHEMA),
            "dim_date": dimensions.build_dim_date(spark, span[0], span[1]),
            LOADED_LINES: clean.select("source_file", "line_no"),
        },
        out_dir,
    )
    unresolved = _persist(unresolved, out_dir, "unresolved")
    written = read_published(spark, out_dir, "fact_sales", {})
    added = {"fact_sales": written, "dim_product": dim_product, "dim_customer": dim_customer, "dim_region": dim_region}
    summary = _audit_and_publish(spark, out_dir, span, added, {})
    return LoadResult(out_dir, written, quarantine, unresolved, summary)


def incremental_load(extract: DataFrame, warehouse: str, load_date: date | str, out_dir: str,
                     country: str = "United States") -> LoadResult:
    """Append an extract batch to an existing warehouse as a new snapshot under ``out_dir``.

    New products and regions get keys after the largest existing ones, customers
    are merged as type-2 versions on ``load_date`` (first line per customer as the
    incoming record, new keys in first-line order), and fact rows bind to the
    current customer versions after the merge. Lines already recorded in the
    warehouse's ledger are skipped, so rerunning a batch adds nothing twice.
    Only the batch's own fact rows are written and audited.
    """
    spark = extract.sparkSession
    folders = table_folders(spark, warehouse)
    old = {t: read_published(spark, warehouse, t, folders) for t in ("fact_sales", "dim_product", "dim_customer", "dim_region")}
    top = {t: max_key(df, audits.PRIMARY_KEYS[t]) for t, df in old.items()}
    if folders:
        ledger = read_published(spark, warehouse, LOADED_LINES, folders)
    else:
        ledger = spark.createDataFrame([], "source_file string, line_no long")
    quarantine = _persist(cleaning.quarantine_bad_lines(extract), out_dir, "quarantine")
    clean = cleaning.clean_order_lines(extract).join(ledger, ["source_file", "line_no"], "left_anti")
    clean = _persist(clean, out_dir, "clean_lines")

    new_products = dimensions.assign_surrogate_keys(clean, old["dim_product"], top["dim_product"])
    dim_product = _persist(
        conform(old["dim_product"].unionByName(new_products), DIM_PRODUCT_SCHEMA), out_dir, "dim_product"
    )
    added_regions = dimensions.new_regions(clean, old["dim_region"], top["dim_region"], country)
    dim_region = _persist(
        conform(old["dim_region"].unionByName(added_regions), DIM_REGION_SCHEMA), out_dir, "dim_region"
    )
    incoming = dimensions.first_customer_records(clean)
    merged = history.scd2_merge(
        old["dim_customer"], incoming, load_date, order_prefix=("_fs",), order_seq="_fl"
    )
    dim_customer = _persist(conform(merged, DIM_CUSTOMER_SCHEMA), out_dir, "dim_customer")

    fact, unresolved = facts.build_fact_sales(clean, dim_product, dim_customer, dim_region, top["fact_sales"])
    before = old["fact_sales"].select(date_from_key("date_key").alias("order_date"))
    span = _calendar_span(clean.select("order_date").union(before))
    _write_tables(
        {
            "fact_sales": conform(fact, FACT_SALES_SCHEMA),
            "dim_date": dimensions.build_dim_date(spark, span[0], span[1]),
            LOADED_LINES: clean.select("source_file", "line_no"),
        },
        out_dir,
    )
    unresolved = _persist(unresolved, out_dir, "unresolved")
    appended = read_published(spark, out_dir, "fact_sales", {})
    dims = {"dim_product": dim_product, "dim_customer": dim_customer, "dim_region": dim_region}
    added = {t: df.where(F.col(audits.PRIMARY_KEYS[t]) > top[t]) for t, df in dims.items()} | {"fact_sales": appended}
    earlier = {t: folders.get(t) or ([table_path(warehouse, t)] if t == "fact_sales" else []) for t in ("fact_sales", LOADED_LINES)}
    summary = _audit_and_publish(spark, out_dir, span, added, earlier)
    return LoadResult(out_dir, appended, quarantine, unresolved, summary)


def repair_warehouse(spark: SparkSession, warehouse: str, out_dir: str) -> DataFrame:
    """Write and publish a clean copy of a warehouse under ``out_dir``, and return its facts.

    Of equal dimension rows one survives, and facts are bound to it; of equal
    facts one stays. What goes is written beside the snapshot with the reason:
    ``removed_<dimension>``, ``quarantined_facts``. The old snapshot is only
    read, and repairing the new one changes nothing.
    """
    folders = table_folders(spark, warehouse)
    survivors = {}
    for name in ("dim_product", "dim_customer", "dim_region"):
        old = conform(read_published(spark, warehouse, name, folders), WAREHOUSE_SCHEMAS[name])
        survivors[name] = _persist(repair.find_survivors(old, name), out_dir, f"survivors_{name}")
        kept, removed = repair.split_dimension(survivors[name], name)
        _write_tables({name: kept, f"removed_{name}": removed}, out_dir)
    judged = _persist(repair.rebind_facts(read_published(spark, warehouse, "fact_sales", folders), survivors), out_dir, "judged_facts")
    kept = repair.drop_copies(judged.where("reason is null"))
    first, last = (date(k // 10000, k // 100 % 100, k % 100) for k in repair.CALENDAR)
    ledger = read_published(spark, warehouse, LOADED_LINES, folders) if folders else spark.createDataFrame([], "source_file string, line_no long")
    _write_tables({
        "fact_sales": conform(kept, FACT_SALES_SCHEMA),
        "quarantined_facts": judged.where("reason is not null"),
        "dim_date": dimensions.build_dim_date(spark, first, last),
        LOADED_LINES: ledger,
    }, out_dir)
    written = {t: read_table(spark, out_dir, t) for t in ("fact_sales", *survivors)}
    _audit_and_publish(spark, out_dir, (first, last), written, {})
    return written["fact_sales"]


def reset_warehouse(spark: SparkSession, warehouse: str, out_dir: str) -> DataFrame:
    """Write an empty snapshot of all five tables and report their row counts.

    Each table keeps the schema it has in ``warehouse`` (the declared schema
    when the table is absent). The next load into the empty snapshot numbers
    every key from 1, because the largest key of an empty table is 0.
    """
    counts = []
    for name in ("fact_sales", "dim_product", "dim_customer", "dim_region", "dim_date"):
        if path_exists(spark, table_path(warehouse, name)):
            schema = read_published(spark, warehouse, name, {}).schema
        else:
            schema = WAREHOUSE_SCHEMAS[name]
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(table_path(out_dir, name))
        counts.append(
            read_table(spark, out_dir, name)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Jobs over a folder of tables, writing their snapshot under the session's
# shared work folder.

def etl_full_load_job(spark: SparkSession, location: str, load_date: str = "2026-04-01") -> DataFrame:
    extract = read_table(spark, location, "order_extract")
    return etl_full_load(extract, load_date, new_run_dir(spark, "etl_full_load")).facts


def incremental_load_job(spark: SparkSession, location: str, load_date: str = "2026-04-01") -> DataFrame:
    extract = read_table(spark, location, "order_extract")
    return incremental_load(extract, location, load_date, new_run_dir(spark, "incremental_load")).facts


def repair_warehouse_job(spark: SparkSession, location: str) -> DataFrame:
    return repair_warehouse(spark, location, new_run_dir(spark, "repair_warehouse"))


def reset_warehouse_job(spark: SparkSession, location: str) -> DataFrame:
    return reset_warehouse(spark, location, new_run_dir(spark, "reset_warehouse"))
