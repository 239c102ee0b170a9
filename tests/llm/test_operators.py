"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import itertools
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martkit.llm import (
    class_model,
    decontamination,
    html_text,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    range_coder,
    token_files,
    toxicity,
    url_filter,
)
from martkit.llm.tokens import WordTokenizer, default_tokenizer

RNG = np.random.default_rng(11)
VOCABULARY = ["".join(RNG.choice(list("abdegilmnorstu"), RNG.integers(2, 9))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, words))


def changed(text: str, share: float) -> str:
    words = text.split()
    for i in RNG.choice(len(words), int(len(words) * share), replace=False):
        words[i] = "changed" + str(i)
    return " ".join(words)


BASE = prose(120)
#: Odd texts: null, empty, blank, one word, repeated rows, non-ASCII, a very long one and one without blanks.
TEXTS = [None, "", " \t\n", "one", "One", "one two", BASE, BASE, BASE.upper(), *[changed(BASE, s) for s in (0.03, 0.05, 0.06, 0.3)],
         "é😀 ñandú…", prose(9000), "x" * 20000, "a, a, a. " * 300, "line here\n" * 40, *[prose(n) for n in (5, 11, 40, 300)]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 2}", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int").repartition(3)


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]


@pytest.mark.parametrize("size,block", [(2, 4096), (5, 4096), (2, 2)])
def test_duplicates_match_all_pairs(spark, documents, monkeypatch, size, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = []
    for text in TEXTS:
        w = words_of(text)
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = near_duplicates.group_duplicates(documents, shingle_words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.group_duplicates(documents.limit(0)).count() == 0


def test_large_clusters_are_not_copied_to_every_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 32)
    grouped, sizes = near_duplicates._sorted_groups, []

    def counted(rows):
        sizes.append(rows.count())
        return grouped(rows)

    base = prose(300)
    other = changed(base, 0.03)  # near enough to be in the base's cluster, too far from it to be linked
    texts = [changed(base, 0.007) for _ in range(600)] + [changed(other, 0.007) for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "_sorted_groups", counted)
    found = near_duplicates.group_duplicates(table).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 600 * (i >= 600) for i in range(620)}
    assert max(sizes[1:]) < 5 * len(texts)


def test_leaks_match_brute_force(spark, documents):
    items = [("a", BASE), ("b", "one two"), ("b", "ÑANDÚ… x"), ("c", None), ("d", ""), (None, "one"), ("e", TEXTS[-1][:400])]
    table = spark.createDataFrame(items, "item_id string, text string")

    def split(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered) if w]

    expected = {}
    for i, text in enumerate(TEXTS):
        words, hit, names = split(text), set(), set()
        for name, item in items:
            item = split(item)
            n = min(10, len(item))
            for k, at in itertools.product(range(len(item) - n + 1), range(len(words) - n + 1)) if n and name else ():
                if words[at : at + n] == item[k : k + n]:
                    hit.update(range(at, at + n))
                    names.add(name)
        expected[i] = (len(words), len(hit), sorted(names))
    for block in (2_000_000, 30):  # all items at once, and in several blocks
        found = decontamination.find_leaks(documents, table, block_words=block).collect()
        assert {r.doc_id: (r.n_words, sum(r.leak_spans[1::2]) - sum(r.leak_spans[::2]), r.leak_items) for r in found} == expected
    assert decontamination.find_leaks(documents, table.limit(0)).where("size(leak_items) > 0").count() == 0


def test_tokens_equal_the_tokenizers_own():
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(default_tokenizer())
    model = WordTokenizer(default_tokenizer())
    odd = [*TEXTS, "don't WE'LL 'there x.'t", "a…. é.́ ≠= 1,2.3", "Á.b ΑΣ İx", "**a&&&"]
    for texts in (odd, [*odd, "a <|endoftext|> b"]):
        ids, first = model.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(first)] == [
            [*own.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


@pytest.mark.parametrize("ids", [[5], [7] * 900, RNG.integers(0, 49000, 30000), np.tile(RNG.integers(0, 90, 50), 700), [0] * 300000 + [*range(40000)]])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    coded = range_coder.encode(ids)
    assert (range_coder.decode(coded) == ids).all()
    damaged = range_coder.Coded(**{**coded.__dict__, "checksums": coded.checksums + 1})
    with pytest.raises(range_coder.BlockDamaged):
        range_coder.decode(damaged)


def test_token_files_and_packing(spark, documents, scratch):
    model = WordTokenizer(default_tokenizer())
    ids, first = model.encode(pa.array(TEXTS))
    token_files.write_tokens(documents, f"{scratch}/tokens", run_ids=5000)
    read = token_files.read_tokens(spark, f"{scratch}/tokens", with_ids=True).orderBy("doc_id").collect()
    assert [(r.start, r.n_tokens) for r in read] == [(a, b - a) for a, b in itertools.pairwise(first)]
    assert np.concatenate([r.ids for r in read]).tolist() == ids.tolist()
    pieces = packing.pack(documents).orderBy("doc_id", "start").collect()
    assert sorted(p.sequence_id for p in pieces) == list(range(len(pieces)))
    for i, group in itertools.groupby(pieces, lambda p: p.doc_id):
        at = int(first[i])
        for p in group:
            assert (p.start, p.length & (p.length - 1), p.offset) == (at - first[i], 0, 0) and p.length <= 4096
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].astype("<u4"))
            at += p.length
        assert at == first[i + 1]


def test_quality_measures(documents):
    for r in quality_rules.judge_quality(documents).collect():
        text = TEXTS[r.doc_id] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen: dict = {}
        for i, w in enumerate(windows):
            seen.setdefault(w, []).append(i)
        covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (r.kept and r.base_failed)


def test_limits_adapt_to_the_source(spark):
    """Symbols are junk where prose is usual, and usual where all documents have them."""
    rows = [(i, prose(50).replace(" ", "# " if s == "code" or i == 3 else " "), "en", s) for s in ("prose", "code") for i in range(250)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {(r.source, r.doc_id) for r in judged.where("not kept and not base_failed").collect()} == {("prose", 3)}


@pytest.mark.parametrize("size", [40, 199, 200])
def test_small_sources_are_judged_by_their_own_documents(spark, size):
    rows = [(i, prose(50).replace(" ", "# " if s == "code" or i == 3 else " "), "en", s)
            for s, n in (("prose", 1000), ("code", size)) for i in range(n)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {(r.source, r.doc_id) for r in judged.where("not kept and not base_failed").collect()} == {("prose", 3)}


def test_personal_data(spark):
    # Addresses, numbers and keys are made up.
    texts = [None, "", "a@b.c", "x@y.com_z@q.org", "1.2.3.4.5.6.7.8 256.1.1.1", "+1 (425) 555-9684", "é😀 4111 1111 1111 1111, 4111111111111112",
             'token = "96fdf291615913d21aee5ca96fdf291615913d21"', "plain-words-with-hyphens-only here", "1 " * 9000 + "@"]
    found = personal_data.span_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.spans for r in sorted(found)] == [
        "", "", "email:0:5", "email:0:7,email:7:15", "ip:0:7,ip:8:15", "phone:0:17", "card:3:22", "secret:9:49", "", ""]


def test_url_rules_and_model(spark):
    urls = {"http://WWW.Example.com/en/1?a": "allow", "https://x.example.com/en/": "block", "https://a.net/fr/#x": "block", "https://b.com": "allow",
            "https://casino-pills.org/x": "block", "https://riverstation.org/x": "allow", "no address": "allow"}
    pages = spark.createDataFrame([(u, v) for u, v in urls.items()] + [(None, "allow")], "url string, expected string")
    judged = url_filter.judge_urls(pages).collect()
    assert [(r.url, r.verdict) for r in judged] == [(r.url, r.expected) for r in judged]
    assert {(r.host, r.path, r.rule) for r in judged} >= {("www.example.com", "/en/1", "www.example.com/en/"), ("b.com", "", None), ("", "", None)}


def test_main_text():
    page = """<html><head><title>T</title></head><body><div class="top menu"><a href=1>Home</a></div><header>Site</header>
      <div><h1>Head&amp;line</h1><p>First, a <b>bo</b>ld line,\n of some length, with commas, and more of it.<p>Second<br>part, longer
      than a few words, so that it counts as text.</div><div id=comments><p>Nice, very nice, I like it, really, a lot, thank you.</p></div>
      <form>Name</form><script>if (a < b) "</p>"</script><footer>&copy; me</footer></body>"""
    assert html_text.main_text(page) == ("Head&line First, a bold line, of some length, with commas, and more of it. "
                                         "Second part, longer than a few words, so that it counts as text.")
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain &lt; text", "<p class='a")] == ["", "", "", "plain < text", ""]
    assert html_text.main_text("<div>" * 3000 + "deep") == "deep"


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>", "<form id=page><div>{}</div></form>"])
def test_main_text_of_nested_pages(around):
    long = "A long paragraph, with commas, and with enough words to be worth some points, as articles have."
    body = f"<h1>Title</h1><div>{f'<p>{long}</p>' * 5}</div><ul><li>One</li></ul><div><a href=x>More pages</a></div><p>Short end.</p>"
    page = f"<html><body><nav>Home</nav>{around.format(body)}<footer>Imprint</footer></body></html>"
    assert html_text.main_text(page) == " ".join(["Title", *[long] * 5, "One", "Short end."])


@pytest.mark.parametrize("page", [
    "<div class='layout with-sidebar'><article>{title}{text}</article><div class=sidebar>Other things</div></div>",
    "<div class=has-header><div class=header>Site name</div><div>{title}{text}</div></div>",
    "<article class='post notice'>{title}{text}</article>",
    "<article><header class=entry-header>{title}</header>{text}</article>",
    "<main><div class=article-header>{title}</div><div>{text}</div></main>",
    "<div class=post><div class=entry-header>{title}</div>{text}</div>",
    "<div id=page>{title}<div><div>{text}</div></div></div>",
    "{title}<div><div>{text}</div></div>",
    "<article>{title}{text}</article><div id=comments>" + "<article class=comment><p>So long, and so true, and so on, I say.</p></article>" * 40 + "</div>",
])
def test_main_text_keeps_whole_articles(page):
    long = "A long paragraph, with commas, and with enough words to be worth some points, as articles have."
    end = "" if page.startswith("{") else "<p>Short end.</p>"
    body = page.format(title="<h1>Title</h1>", text=f"<p>{long}</p>" * 5 + end)
    found = html_text.main_text(f"<html><body><nav><a href=/>Home</a></nav>{body}<footer>Imprint</footer></body></html>")
    assert found == " ".join(["Title", *[long] * 5, *(["Short end."] if end else [])])


def test_main_text_keeps_what_lies_around_nested_paragraphs():
    long = "A long paragraph, with commas, and with enough words to be worth some points, as articles have."
    page = f"<body><div class=x><h1>Title</h1><div><div>{f'<p>{long}</p>' * 5}</div></div><p>Short end.</p></div><div><a href=/>More</a></div></body>"
    assert html_text.main_text(page) == " ".join(["Title", *[long] * 5, "Short end."])


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults, in forms that training has not all seen.
    insults = ["gruk" + e for e in ("", "el", "en", "ish", "ster", "o")]
    rows = []
    for i in range(900):
        words = prose(int(RNG.integers(20, 150))).split()
        if i % 3 == 0:
            words[len(words) // 2] = insults[i // 3 % 6]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    rows += [(900, None, 0), (901, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.toxicity_report(table.drop("toxic"), table.drop("text")).join(table, "doc_id").where("held_out").collect()
    right = np.mean([r.predicted == r.toxic for r in found])
    assert right > 0.95 and all(0 <= r.score <= 1 for r in found)
    assert toxicity.toxicity_report(table, table.limit(0)).agg(F.max("score")).first()[0] == 0
    blank = table.withColumn("text", F.when(F.col("toxic") == 1, " \n").otherwise(F.col("text")))
    assert toxicity.toxicity_report(blank, table).agg(F.max("score")).first()[0] == 0


def test_class_model_scores(spark, documents, monkeypatch):
    monkeypatch.setattr(class_model, "SENT_WORDS", 30)  # most words are joined
    model = class_model.fit(documents.where("doc_id != 20"))
    counts: dict = {}
    for i, t in enumerate(TEXTS):
        for w in [*words_of(t), None] if i != 20 else ():
            counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    found = class_model.score(documents, model).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        words = [*words_of(TEXTS[r.doc_id]), None]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + distinct + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert class_model.score(documents, class_model.fit(documents.limit(0))).count() == len(TEXTS)


def test_words_move_to_the_class_their_neighbours_suit(spark, documents):
    texts = documents.select("text")
    model = class_model.fit(documents)
    classes = model.classes
    movable = model.word_counts >= 2
    movable[np.searchsorted(classes.words, class_model.END)] = False
    beside, table = class_model.count_beside(texts, classes, movable)
    best = class_model.best_classes(beside, classes, table)
    assert (class_model.count_class_pairs(texts, classes) == table).all()

    label = {int(w): int(c) for w, c in zip(classes.words, classes.own) if c >= 0}
    hashed = [class_model.hash_words(pa.array([t], pa.string())).hashes.tolist() for t in TEXTS]
    known = [[h for h in t] for t in hashed if all(h in label for h in t)]
    assert len(known) == len(TEXTS)  # so few words that each has its own class
    pairs, neighbours = np.zeros_like(table), {}
    for text in hashed:
        row = [0, *(label[h] for h in text), 0]
        for a, b in zip(row, row[1:]):
            pairs[a, b] += 1
        for i, h in enumerate(text):
            neighbours.setdefault(h, []).append((row[i], row[i + 2]))
    assert (pairs == table).all()
    follows = class_model._transitions(table)
    for i in np.flatnonzero(movable):
        gain = sum(follows[a] + follows[:, b] - np.log10(np.maximum(table.sum(0), 1)) for a, b in neighbours[int(classes.words[i])])
        assert best[i] > 0 and gain[best[i]] == pytest.approx(gain[1:].max())
    assert (best[~movable] == classes.own[~movable]).all()


def test_rarer_words_join_the_frequent_words_of_their_role(spark):
    rng = np.random.default_rng(3)

    def words(letter):  # 520 frequent words and 30 rare ones, all of one form
        return [f"{letter}{i}x" for i in range(100, 650)]

    def draw(letter):
        return np.array(words(letter))[np.where(rng.random(30_000) < 0.01, rng.integers(520, 550, 30_000), rng.integers(0, 520, 30_000))]

    phrases = [f"in the {a} of {b}" for a, b in zip(draw("a"), draw("b"))]
    model = class_model.fit(spark.createDataFrame([(" ".join(phrases[i : i + 100]),) for i in range(0, 30_000, 100)], "text string"))
    own = dict(zip(model.classes.words.tolist(), model.classes.own.tolist()))
    a, b = ({own[int(h)] for h in class_model.hash_words(pa.array([" ".join(words(x)[520:])])).hashes} for x in "ab")
    assert not a & b and -1 not in a | b


def _strict_spans(text):
    """The strict kinds as a plain search finds them."""
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m[0])]


def test_strict_spans_equal_a_plain_search(spark):
    rng = np.random.default_rng(5)  # made-up text of pieces that nearly form addresses and numbers
    pieces = ["a", "b.c", "@", "@x.org", ".", "-", " ", "+1 ", "+", "(", "12", "255", "256", "4111 1111", "1111 1111", "1.2.3.4", "7", "é", "😀", "_", "\n"]
    texts = ["".join(rng.choice(pieces, rng.integers(1, 60))) for _ in range(1500)]
    found = personal_data.span_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    strict = {r.doc_id: [s for s in r.spans.split(",") if s.split(":")[0] in personal_data.PATTERNS] for r in found}
    assert strict == {i: _strict_spans(t) for i, t in enumerate(texts)}


def test_announced_values_are_redacted(spark):
    # Secrets and numbers are made up.
    texts = {"password = hunter2": "password = [PASSWORD]", "Telefon 030 1234567": "Telefon [NUMBER]", "call 425.555.9684": "call [NUMBER]",
             "IBAN DE89 3704 0044 0532 0130 00, thanks": "IBAN [ACCOUNT], thanks", "on 2020-01-15 and 12 500 more": None,
             "The key is simple: read.": None, "write to a@b.org (1.2.3.4@c.org)": "write to [EMAIL] ([EMAIL])", "": None}
    done = personal_data.redact_documents(spark.createDataFrame([(t, t) for t in texts] + [(None, None)], "was string, text string")).collect()
    assert {r.was: r.text for r in done} == {t: e if e is not None else t for t, e in texts.items()} | {None: None}


def test_long_lists_of_addresses(spark):
    text = " ".join(f"user{i}@mail.example.org" for i in range(40_000))
    done = personal_data.redact_documents(spark.createDataFrame([(text,)], "text string")).first()
    assert done.text == " ".join(["[EMAIL]"] * 40_000)
