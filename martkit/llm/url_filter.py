"""Judge URLs by rules on host and path, and by a small learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path. It is trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from martkit.llm.columns import add_columns
from martkit.llm.words import mix

#: (verdict, host and path): a rule holds for the host and its subdomains if the path starts as the rule's does.
DEFAULT_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Host names for the default training table, made up: what unwanted sites call themselves, and ordinary names.
UNWANTED = (
    "cheap-meds", "grand-casino", "free-spins", "spam-mails", "adult-cams", "ads-server", "best-casino", "online-pills",
    "live-bets", "sports-bets", "ad-tracker", "click-ads", "hot-adult", "link-farm", "win-prizes", "cheap-loans",
    "spam-host", "track-pixel", "adult-zone", "adult-chat", "pharma-pills", "poker-win", "betting-odds", "payday-loans", "xxx-cams", "content-farm",
)
ORDINARY = (
    "weather", "thehistory", "theriver", "northernpost", "gardeners", "cityhall", "museum", "nature", "education",
    "thegazette", "station", "stationers", "bakery", "theatre", "railways", "letters", "librarian", "science-notes",
    "old-town", "road-atlas", "tea-house", "football-club", "open-maps", "thunder", "brother", "another", "tablet",
    "sandwich", "election", "nationals", "fictions", "motherhood", "whether", "thistle", "tinsmith", "orchard",
)


def default_examples() -> list[tuple[str, int]]:
    """A small labelled URL table, 1 for unwanted: each host name with a few prefixes, endings and paths."""
    paths = ("/en/12", "/de/480.html", "/fr/7/", "/es/951", "/", "/news/today", "")
    hosts = ("{}.example.com", "www.{}.example.net", "blog.{}.example.org", "m.{}.example.com")
    return [
        (f"https://{host.format(name)}{paths[(i + j) % len(paths)]}", label)
        for label, names in ((1, UNWANTED), (0, ORDINARY))
        for i, name in enumerate(names)
        for j, host in enumerate(hosts)
    ]


class UrlModel:
    """Logistic regression on the presence of hashed character n-grams."""

    def __init__(self, sizes: Sequence[int] = (3, 4, 5), buckets: int = 1 << 16):
        self.sizes, self.buckets = tuple(sizes), buckets
        self.weights, self.bias = np.zeros(buckets), 0.0

    def features(self, text: str) -> np.ndarray:
        data = np.frombuffer(f"^{text}$".encode(), np.uint8).astype(np.uint64)
        made = []
        for n in self.sizes:
            if len(data) >= n:
                code = np.full(len(data) - n + 1, n, np.uint64)
                for k in range(n):
                    code = code * np.uint64(257) + data[k : len(data) - n + k + 1]
                made.append(mix(code) % np.uint64(self.buckets))
        return np.unique(np.concatenate(made)).astype(np.int64) if made else np.zeros(0, np.int64)

    def score(self, text: str) -> float:
        """Probability that the URL is unwanted; 0 for an empty one, which tells nothing."""
        x = self.features(text)
        if not len(x):
            return 0.0
        return float(1 / (1 + np.exp(-(self.bias + self.weights[x].sum() / np.sqrt(max(1, len(x)))))))

    def fit(self, examples: Sequence[tuple[str, int]], epochs: int = 60, rate: float = 0.5, decay: float = 1e-4) -> UrlModel:
        rows = [(self.features(text), label) for text, label in examples]
        order = np.random.default_rng(7)
        for epoch in range(epochs):
            step = rate / (1 + 0.1 * epoch)
            for i in order.permutation(len(rows)):
                x, label = rows[i]
                scale = 1 / np.sqrt(max(1, len(x)))
                error = label - 1 / (1 + np.exp(-(self.bias + self.weights[x].sum() * scale)))
                self.weights[x] += step * (error * scale - decay * self.weights[x])
                self.bias += 0.1 * step * error
        return self


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path without query and fragment; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return lower_ascii(host), path


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one."""
    rule = verdict = F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        site, _, rest = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{rest}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
               examples: Sequence[tuple[str, int]] | None = None, threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``unwanted`` and ``verdict`` (``allow`` or ``block``) to every row.

    The longest rule that fits decides; without one, the model blocks a URL whose
    probability ``unwanted`` reaches ``threshold``. A null URL, or one without
    ``://``, has an empty host and path, which no rule fits and the model judges
    as it does any other text. Columns of these names are replaced; repeated rows
    stay. ``examples`` is a small table of (URL, 1 if unwanted) on the driver.
    """
    parts = pages.withColumns(dict(zip(("host", "path"), split_url(F.col(url_col)), strict=True)))
    rows = parts.sparkSession.createDataFrame(list(examples or default_examples()), "url string, label int")
    host, path = split_url(F.col("url"))
    model = UrlModel().fit([(r[0], r[1]) for r in rows.select(F.concat(host, path), "label").collect()])

    def maker():
        return lambda hosts, paths: [pa.array([model.score(h + p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())], pa.float64())]

    scored = add_columns(parts, ["host", "path"], StructType([StructField("unwanted", DoubleType())]), maker)
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    return scored.withColumns({
        "rule": rule,
        "verdict": F.coalesce(verdict, F.when(F.col("unwanted") >= threshold, "block").otherwise("allow")),
    })
