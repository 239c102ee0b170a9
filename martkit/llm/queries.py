"""Each operator applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.llm import (
    class_model,
    collocations,
    decontamination,
    html_text,
    merkle_manifest,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    repeated_passages,
    token_files,
    toxicity,
    url_filter,
)
from martkit.sources.warehouse import read_table


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of near-identical documents, by shingles of two words."""
    return near_duplicates.group_duplicates(read_table(spark, location, "documents"), shingle_words=2)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labels."""
    return toxicity.toxicity_report(read_table(spark, location, "documents"), read_table(spark, location, "labels"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return quality_rules.quality_report(read_table(spark, location, "documents"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Which documents contain passages of benchmark items."""
    return decontamination.leak_report(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(read_table(spark, location, "documents"))


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Where each document has personal data."""
    return personal_data.span_report(read_table(spark, location, "documents"))


def stored_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Token counts and checksums of all documents, read back from newly written token files."""
    return token_files.token_report(read_table(spark, location, "documents"))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """How likely each document is under a class model of the corpus."""
    return class_model.text_scores(read_table(spark, location, "documents"))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page may be used, judged by its address."""
    pages = url_filter.judge_urls(read_table(spark, location, "pages").select("page_id", "url"))
    return pages.select("page_id", "host", "path", "rule", "verdict", "unwanted")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of each page."""
    return html_text.page_texts(read_table(spark, location, "pages"))


def shared_passages(spark: SparkSession, location: str) -> DataFrame:
    """What stays of each document without the passages that an earlier one has too."""
    return repeated_passages.removal_report(read_table(spark, location, "documents"))


def dataset_manifest(spark: SparkSession, location: str) -> DataFrame:
    """A proof for each document that it belongs to the dataset unchanged, tried on damaged documents too."""
    return merkle_manifest.manifest_report(read_table(spark, location, "documents"))


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The phrases of each language that belong together."""
    return collocations.mine_collocations(read_table(spark, location, "documents"))
