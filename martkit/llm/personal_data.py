"""Find personal data and secrets by weak supervision.

Four kinds with a strict form (email addresses, IP addresses, card and phone
numbers) are taken by their patterns alone. Looser candidates, such as keys and
numbers that only their surroundings give away, are judged by labelers that each
look at one thing: the form, a gazetteer of telling words before the candidate,
and its context. None of them is right every time and no labelled data exist, so
expectation-maximisation over their votes on all documents estimates how
reliable each is. The votes, weighted that way, train the span classifier that
makes the decision from the candidate's features.

All work on texts and spans is done by Spark's own functions. The driver only
sees counts per combination of votes or features, whose number doesn't depend
on the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martkit.llm.columns import persist
from martkit.llm.expressions import let

#: Strict kinds in the order in which they are reported. Runs of repeated characters are matched possessively and
#: from their first character only, so that long runs take linear time; ``\G`` is the end of the match before.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that a text with such a span must have: a fast test that spares most texts the pattern.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Words that announce secrets or numbers, in the languages covered.
SECRET_WORDS = ("token", "key", "apikey", "api_key", "secret", "password", "passwd", "pwd", "auth", "bearer", "credential",
                "passwort", "kennwort", "contraseña", "clave", "schlüssel", "clé", "motdepasse", "mot de passe")
NUMBER_WORDS = ("phone", "tel", "call", "fax", "mobile", "handy", "telefon", "telefono", "teléfono", "téléphone", "iban", "konto", "account")
GAZETTEER = (*SECRET_WORDS, *NUMBER_WORDS)
#: Loose kinds: keys of 20 or more letters and digits; shorter values that are said to be a secret; account numbers that
#: begin with a country and check digits; and digits in groups, such as phone numbers without a country code.
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
    "password": rf"(?iu)(?<!\p{{L}})(?:{'|'.join(SECRET_WORDS)})[\"']?\s{{0,3}}(?:[:=]|is\s|ist\s|es\s|est\s)\s{{0,3}}[\"']?"
                r"(?![A-Za-z0-9_-]{20})[^\s\"'<>,;()=:]{4,64}+",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "number": r"(?<![0-9+.-])(?:\([0-9]{3}\)|[0-9]{3})[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])"
              r"|(?<![\p{L}0-9+.,/-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,8}){1,5}+(?![\p{L}0-9-]|[.,/][0-9])",
}
#: A match of these kinds begins with the words that announce the value, which is the rest.
ANNOUNCED = {"password": r"[^\s\"'<>,;()=:]+$"}
KINDS = (*PATTERNS, *CANDIDATES)
CONTEXT = 24
VOTES = ("form", "gazetteer", "context", "mixture")
FEATURES = ("kind", "shape", "assigned", "quoted", "announced", "digits", "long")


def _valid(kind: str, text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        byte = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return text.rlike(rf"^{byte}(?:\.{byte}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of the numbers up to each place, starting from 0; sums, for example.

    Arrays can only grow by copying, so the numbers are taken in blocks of about
    the square root of their count, which keeps long arrays fast.
    """
    none = F.array().cast("array<int>")

    def scan(numbers: Column, start: Column) -> Column:
        first = F.struct(start.alias("at"), none.alias("all"))
        return F.aggregate(numbers, first, lambda acc, v: let(combine(acc["at"], v), lambda at: F.struct(
            at.alias("at"), F.concat(acc["all"], F.array(at)).alias("all"))), lambda acc: acc["all"])

    def blocks(v: Column) -> Column:
        parts = _blocks(v)
        totals = F.transform(parts, lambda b: F.aggregate(b, F.lit(0), combine))
        return let(F.struct(parts.alias("parts"), F.concat(F.array(F.lit(0)), scan(totals, F.lit(0))).alias("before")), lambda x: F.flatten(
            F.transform(x["parts"], lambda b, i: scan(b, x["before"][i]))))

    return let(values, lambda v: F.when(F.size(v) > 0, blocks(v)).otherwise(none))


def _blocks(values: Column) -> Column:
    """A non-empty array cut into about as many parts as each part has elements."""
    width = F.ceil(F.sqrt(F.size(values))).cast("int")
    return let(width, lambda w: F.transform(F.sequence(F.lit(1), F.size(values), w), lambda i: F.slice(values, i, w)))


def locate(text: Column, pattern: str, context: int = 0) -> Column:
    """All matches from left to right as structs of begin, end (in characters, exclusive) and text.

    The text between the matches gives their positions. With ``context``, the
    structs also have up to so many characters ``before``, back to the match
    before, and the one character ``after``.
    """
    found = F.struct(F.split(text, pattern).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"))
    beside = ",before:string,after:string" if context else ""

    def positions(x: Column) -> Column:
        sizes = F.transform(x["m"], lambda m, i: F.length(x["between"][i]) + F.length(m))

        def span(m: Column, i: Column, ends: Column) -> Column:
            sides = [F.right(x["between"][i], F.lit(context)).alias("before"), F.left(x["between"][i + 1], F.lit(1)).alias("after")]
            return F.struct((ends[i] - F.length(m)).alias("begin"), ends[i].alias("end"), m.alias("text"), *(sides if context else []))

        return let(_running(sizes, lambda a, b: a + b), lambda ends: F.transform(x["m"], lambda m, i: span(m, i, ends)))

    return let(found, lambda x: F.when(F.size(x["m"]) > 0, positions(x)).otherwise(
        F.array().cast(f"array<struct<begin:int,end:int,text:string{beside}>>")))


def strict_spans(text: Column) -> Column:
    """Spans of the strict kinds as structs of kind, begin and end, ordered by kind and begin."""
    found = []
    for kind, pattern in PATTERNS.items():
        need = NEEDS[kind]
        spans = F.transform(F.filter(locate(text, pattern), lambda s: _valid(kind, s["text"])),
                            lambda s: F.struct(F.lit(kind).alias("kind"), s["begin"].alias("begin"), s["end"].alias("end")))
        found.append(F.when(text.contains(need) if need else text.rlike("[0-9]"), spans).otherwise(
            F.array().cast("array<struct<kind:string,begin:int,end:int>>")))
    return F.concat(*found)


def _check_digits_fit(account: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, with its first four characters at the end and letters as 10 to 35."""
    plain = F.regexp_replace(account, r"\x20", "")
    codes = F.transform(F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), ""), lambda c: F.ascii(c))
    return F.aggregate(codes, F.lit(0), lambda rest, c: F.when(c >= 65, rest * 100 + c - 55).when(c >= 48, rest * 10 + c - 48).otherwise(rest) % 97) == 1


def _form(kind: str, value: Column, mixed: Column) -> Column:
    if kind == "secret":
        hexadecimal = value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
        return F.when(hexadecimal & mixed, 1).when(~value.rlike("[0-9]"), 0).otherwise(-1)
    if kind == "password":
        return F.when(mixed, 1).when(value.rlike(r"^\p{L}+[.!?]?$"), 0).otherwise(-1)
    if kind == "account":
        return F.when(_check_digits_fit(value), 1).otherwise(0)
    date = r"^(?:(?:19|20)[0-9]{2}[\x20./-][0-9]{2}[\x20./-][0-9]{2}|[0-9]{2}[\x20./-][0-9]{2}[\x20./-](?:19|20)?[0-9]{2})$"
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return F.when(value.rlike(r"^(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[.-][0-9]{4}$"), 1).when(
        value.rlike(date) | ~digits.between(7, 15), 0).otherwise(-1)


def _describe(kind: str, span: Column) -> Column:
    """A candidate with its labelers' votes (1 personal, 0 not, -1 no opinion) and the classifier's features."""
    value, before = span["text"], F.lower(span["before"])
    if kind in ANNOUNCED:
        value = F.regexp_extract(span["text"], ANNOUNCED[kind], 0)
        before = F.lower(F.left(span["text"], F.length(span["text"]) - F.length(value)))

    def votes(x: Column) -> Column:
        b, value = x["before"], x["value"]
        announced = b.rlike(rf"(?:^|[^\p{{L}}])(?:{'|'.join(GAZETTEER)})[\"']?(?:\s+(?:is|ist|es|est))?[\s.:=\"'(]*$")
        assigned, quoted = b.rlike(r"[:=]\s*[\"']?$"), b.rlike(r"[\"']$") & span["after"].isin('"', "'")
        digits = F.length(F.regexp_replace(value, "[^0-9]", "")) * 4 >= F.length(value)
        mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
        # Numbers are seldom assigned or quoted, so only those that nothing announces lack their context.
        plain = F.when(announced, -1).otherwise(0) if kind in ("number", "account") else F.lit(0)
        form = _form(kind, value, mixed).cast("int")
        return F.struct(
            F.lit(kind).alias("kind"), (span["end"] - F.length(value)).alias("begin"), span["end"].alias("end"),
            form.alias("form"), F.when(announced, 1).otherwise(-1).alias("gazetteer"),
            F.when(assigned | quoted, 1).otherwise(plain).alias("context"),
            (F.when(mixed & digits, 1).otherwise(0) if kind == "secret" else F.lit(-1)).alias("mixture"), form.alias("shape"),
            assigned.alias("assigned"), quoted.alias("quoted"), announced.alias("announced"), digits.alias("digits"),
            (F.length(value) >= 32).alias("long"))

    return let(F.struct(before.alias("before"), value.alias("value")), votes)


def candidate_spans(text: Column) -> Column:
    """Loose candidates with votes and features."""
    return F.concat(*[
        F.transform(locate(text, pattern, CONTEXT), partial(_describe, kind)) for kind, pattern in CANDIDATES.items()])


def add_spans(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``strict`` and ``candidates``, the spans found in each text; null texts have none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.withColumns({"strict": strict_spans(text), "candidates": candidate_spans(text)})


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


@dataclass(frozen=True)
class SpanModel:
    """Reliability of each labeler, as P(vote 1) for personal and other spans, and the classifier's weights."""

    share: float
    reliability: dict[str, tuple[float, float]]
    bias: float
    weights: dict[tuple[str, object], float]

    def keeps(self, span: Column) -> Column:
        total = F.lit(self.bias)
        for (feature, value), weight in self.weights.items():
            total += F.when(span[feature] == F.lit(value), weight).otherwise(0.0)
        return total > 0


def _estimate(patterns: Sequence[Row], rounds: int = 50) -> tuple[float, dict[str, tuple[float, float]], list[float]]:
    """Expectation-maximisation over counted combinations of votes; starts from the majority vote."""
    posterior = []
    for p in patterns:
        cast = [p[v] for v in VOTES if p[v] >= 0]
        posterior.append((sum(cast) + 0.5) / (len(cast) + 1))
    share, reliability = 0.5, {}
    for _ in range(rounds):
        yes = [p["n"] * q for p, q in zip(patterns, posterior)]
        no = [p["n"] - y for p, y in zip(patterns, yes)]
        share = (sum(yes) + 1) / (sum(yes) + sum(no) + 2)
        for v in VOTES:
            reliability[v] = tuple(
                (sum(n for p, n in zip(patterns, side) if p[v] == 1) + prior)
                / (sum(n for p, n in zip(patterns, side) if p[v] >= 0) + 2) for side, prior in ((yes, 1.4), (no, 0.6)))
        posterior = []
        for p in patterns:
            odds = math.log(share / (1 - share))
            for v in VOTES:
                if p[v] >= 0:
                    a, b = reliability[v] if p[v] else [1 - x for x in reliability[v]]
                    odds += math.log(a / b)
            posterior.append(_sigmoid(odds))
    return share, reliability, posterior


def fit_spans(found: DataFrame) -> SpanModel:
    """Fit labeler reliabilities and the span classifier on the candidates of all documents."""
    spans = found.select(F.explode("candidates").alias("s")).select("s.*")
    rows = spans.groupBy(*VOTES, *FEATURES).agg(F.count("*").alias("n")).collect()  # at most a few hundred combinations
    share, reliability, posterior = _estimate(rows)
    weights, bias, total = {(f, r[f]): 0.0 for r in rows for f in FEATURES}, 0.0, sum(r["n"] for r in rows)
    for k in range(400 if rows else 0):
        slopes, slope = dict.fromkeys(weights, 0.0), 0.0
        for r, q in zip(rows, posterior):
            error = r["n"] / total * (q - _sigmoid(bias + sum(weights[f, r[f]] for f in FEATURES)))
            slope += error
            for f in FEATURES:
                slopes[f, r[f]] += error
        bias += 2 * slope
        weights = {key: w + 2 * slopes[key] - 1e-4 * w for key, w in weights.items()}
    return SpanModel(share, reliability, bias, weights)


def keep_spans(found: DataFrame, model: SpanModel) -> DataFrame:
    """Turn ``strict`` and ``candidates`` into ``pii_spans``: accepted spans ordered by kind, then begin.

    A loose span that overlaps a strict one is left out.
    """
    plain = F.filter("candidates", lambda c: model.keeps(c) & ~F.exists(
        "strict", lambda s: (s["begin"] < c["end"]) & (c["begin"] < s["end"])))
    accepted = F.transform(plain, lambda c: F.struct(c["kind"].alias("kind"), c["begin"].alias("begin"), c["end"].alias("end")))
    return found.withColumn("pii_spans", F.concat("strict", accepted)).drop("candidates")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced as one,
    named for the first, or the longest of those.

    Spans are taken in blocks, each with its own part of the text, so that no
    span is looked up from the beginning of a long text.
    """
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["begin"].alias("b"), (-s["end"]).alias("back"), s["kind"].alias("k"))))
    reached = _running(F.transform(ordered, lambda s: -s["back"]), lambda a, b: F.greatest(a, b))

    def block(steps: Column) -> Column:
        begin = steps[0]["from"]
        part = F.substring(text, begin + 1, F.element_at(steps, -1)["b"] - begin)
        return let(part, lambda t: F.array_join(F.transform(steps, lambda s: F.when(s["b"] < s["from"], "").otherwise(F.concat(
            F.substring(t, s["from"] - begin + 1, s["b"] - s["from"]), F.lit("["), F.upper(s["k"]), F.lit("]")))), ""))

    def joined(x: Column) -> Column:
        steps = F.transform(x["spans"], lambda s, i: F.struct(
            F.when(i == 0, 0).otherwise(x["reached"][F.greatest(i - 1, F.lit(0))]).alias("from"), s["b"].alias("b"), s["k"].alias("k")))
        return F.concat(F.array_join(F.transform(let(steps, _blocks), block), ""),
                        F.substring(text, F.element_at(x["reached"], -1) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, let(F.struct(ordered.alias("spans"), reached.alias("reached")), joined)).otherwise(text)


def redact_documents(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in every text; all rows and columns stay, and null texts stay null.

    Texts are searched twice, for the model and to replace, so that they needn't be shuffled.
    """
    found = add_spans(documents, text_col)
    judged = keep_spans(found, fit_spans(found.select("candidates")))
    return judged.withColumn(text_col, redact(F.col(text_col), F.col("pii_spans"))).drop("strict", "pii_spans")


def span_report(documents: DataFrame) -> DataFrame:
    """Per document: how many spans of each strict kind it has, a hash of those, and all spans as text."""
    found = persist(add_spans(documents.select("doc_id", "text")).drop("text"), "personal_data")
    judged = keep_spans(found, fit_spans(found))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    counts = [F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return judged.select("doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("pii_spans").alias("spans"),
                         F.size("pii_spans").cast("long").alias("n_spans"))
