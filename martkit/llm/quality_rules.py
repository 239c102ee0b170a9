"""Filter documents by quality measures whose limits adapt to language and source.

Fixed cutoffs fit one kind of text and fail on others. Here a quantile sketch of
every measure is kept for each pair of language and source. Sketches merge, so
that they can be kept with each load and combined later. The limits are fences
around the middle half of the group's documents, joined back to the documents for
filtering. The fewer documents a group has, the more its language's count too.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.columns import persist
from martkit.llm.expressions import BLANK, let, split_words

WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Rates that are judged. For each, how far a fence lies from the quartile at least (for groups whose documents are all
#: alike), and whether low values are suspect too.
RATES = {
    "symbols_per_word": (0.15, False),
    "dup_lines_per_word": (0.05, False),
    "word_length": (1.50, True),
}
#: Fences lie this many interquartile ranges outside the quartiles.
FENCE_WIDTH = 3.0
#: A group's language counts as much as so many documents of its own.
LANGUAGE_WEIGHT = 20


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        at = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(at, lambda s: F.filter(
            s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["i"])), start,
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
            lambda a: a["n"])

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW)]))

    made = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    some = let(made, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, some).otherwise(0)


def measures(text: Column) -> Column:
    """The measures of a text as one struct of longs, all 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"(?!{BLANK})(?s:.)"))
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    repeated_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return let(split_words(text), lambda w: F.struct(*[c.cast("long").alias(n) for n, c in zip(MEASURES, (
        F.size(w), F.length(F.array_join(w, "")), symbols, repeated_lines, _repeated_words(w)), strict=True)]))


def add_measures(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the columns ``MEASURES`` and ``base_failed``, the fixed rule: too few words, or mostly repeated ones."""
    measured = documents.withColumn("_measures", measures(F.col(text_col)))
    measured = measured.withColumns({n: F.col(f"_measures.{n}") for n in MEASURES}).drop("_measures")
    return measured.withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def _rates() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    parts = dict(zip(RATES, ("n_symbols", "n_dup_lines", "word_chars"), strict=True))
    return {rate: F.col(n) / words for rate, n in parts.items()}


def sketch_rates(measured: DataFrame) -> DataFrame:
    """A mergeable quantile sketch of each rate for each language and source; keep these to merge them with later ones."""
    return measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(rate) for rate, c in _rates().items()])


def learn_limits(sketches: DataFrame, language_weight: float = LANGUAGE_WEIGHT) -> DataFrame:
    """One row of limits for each language and source: ``<rate>_low`` and ``<rate>_high``.

    Quartiles are averages of the group's and its language's, weighted by the
    group's size, so that limits change little with each document. How far the
    two lie apart widens the fences: a small source that differs from its language
    may well be right to.
    """
    merged = sketches.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(rate).alias(f"_{rate}") for rate in RATES])
    joined = sketches.join(merged, F.col("lang").eqNullSafe(F.col("_lang")))
    own = F.col("n") / (F.col("n") + language_weight)
    limits = []
    for rate, (slack, both) in RATES.items():
        quartiles = [[F.kll_sketch_get_quantile_double(c, F.lit(q)) for c in (rate, f"_{rate}")] for q in (0.25, 0.75)]
        low, high = (own * a + (1 - own) * b for a, b in quartiles)
        low_apart, high_apart = (own * (1 - own) * F.abs(a - b) for a, b in quartiles)
        top = high + FENCE_WIDTH * (high - low + high_apart) + slack
        bottom = low - FENCE_WIDTH * (high - low + low_apart) - slack
        limits += [top.alias(f"{rate}_high"), (bottom if both else F.lit(0.0)).alias(f"{rate}_low")]
    return joined.select("lang", "source", *limits)


def apply_limits(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept``: the fixed rule holds and every rate lies within the limits of the row's language and source."""
    own = limits.withColumnsRenamed({c: f"_limit_{c}" for c in limits.columns})
    same = F.col("lang").eqNullSafe(F.col("_limit_lang")) & F.col("source").eqNullSafe(F.col("_limit_source"))
    within = ~F.col("base_failed")
    for rate, value in _rates().items():
        within &= F.coalesce(value.between(F.col(f"_limit_{rate}_low"), F.col(f"_limit_{rate}_high")), F.lit(True))
    return measured.join(own, same, "left").withColumn("kept", within).drop(*own.columns)


def judge_quality(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every document.

    Each row gives one row, repeated rows too. Null and empty texts have no words
    and so fail. A null language or source is a group of its own. A document in a
    group without any acceptable document is judged by the fixed rule alone.
    Columns of the same names are replaced. Texts are measured twice: once for
    the limits and once to filter, so that they needn't be shuffled.
    """
    measured = add_measures(documents, text_col)
    return apply_limits(measured, persist(learn_limits(sketch_rates(measured)), "quality_limits"))


def quality_report(documents: DataFrame) -> DataFrame:
    """Measures and verdict per document, without the texts, which are read once."""
    measured = persist(
        add_measures(documents.select("doc_id", "lang", "source", "text")).drop("text"), "quality_measures")
    judged = apply_limits(measured, learn_limits(sketch_rates(measured)))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "lang", "source")
