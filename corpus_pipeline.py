"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and pack its documents.

Each stage takes the documents that the one before kept and is written before
the next one starts, so that a run can be resumed after any stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import decontamination, near_duplicates, packing, personal_data, quality_rules
from martkit.sources.warehouse import new_run_dir, read_table


def _apart(docs: DataFrame, used: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work`` with all columns but the ``used`` ones under private names, so that what it adds can't replace them."""
    private = {c: f"_own{i}" for i, c in enumerate(docs.columns) if c not in used}
    return work(docs.withColumnsRenamed(private)).select(*[F.col(private.get(c, c)).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents outside the limits of their language and source."""
    return _apart(docs, ("doc_id", "text", "lang", "source"), lambda d: quality_rules.judge_quality(d).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-identical documents keep the one with the smallest id."""
    return _apart(docs, ("doc_id", "text"), near_duplicates.drop_duplicates)


def keep_uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of benchmark items."""
    items = read_table(spark, sf_dir, "benchmark")
    return _apart(docs, ("doc_id", "text"), lambda d: decontamination.find_leaks(d, items).where(F.size("leak_items") == 0))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; a character count, if there is one, follows the new text."""
    redacted = _apart(docs, ("doc_id", "text"), personal_data.redact_documents)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' token ids into sequences whose lengths are powers of two."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated_documents),
    ("personal data", redact_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the packed sequences."""
    location = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{location}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
