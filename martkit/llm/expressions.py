"""Column helpers for expressions over arrays that run inside Spark's own operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Blank characters that separate words, as a regular expression.
BLANK = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words of a text: runs of non-blank characters."""
    return let(F.split(text, f"{BLANK}+"), lambda w: F.filter(w, lambda x: x != ""))
