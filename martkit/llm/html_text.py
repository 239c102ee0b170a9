"""Extract the main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas, less the share of
its text that is links, and passes them to the elements around it, half as much
with each level. The element with the most points, again discounted by its link
density, marks the article. All of the article or main element around it is
kept, or else its neighbours and those of the elements around it, as long as
these are mostly text; what is mostly links goes.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martkit.llm.columns import add_columns

#: Comments; elements whose content isn't text; tags with quoted attributes; declarations; a tag cut off at the end.
MARKUP = re.compile(
    r"<!--(?:.*?-->|.*\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*>"
    r"|<[a-z/!?][^<>]*\Z",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img br".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that hold page furniture.
FURNITURE = frozenset("nav footer aside button menu dialog head".split())
#: The same, as told by the words of an element's class, id or role.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|complementary|consent|contentinfo|cookies?|footer|masthead|menu|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|"
    r"widget)(?:$|[\s_-])", re.IGNORECASE)
#: Names of readers' comments, which may be longer than the article.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|replies)(?:$|[\s_-])", re.IGNORECASE)
#: Names of a site's header; an article may have one too, with its title.
HEADER_NAMES = re.compile(r"(?:^|(?<!article)(?<!entry)(?<!post)[\s_-])header(?:$|[\s_-])", re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
ARTICLES = frozenset(("article", "main"))
#: Elements around the whole page.
WHOLE = frozenset(("#page", "html", "body"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre blockquote td li dd dt h1 h2 h3 h4 h5 h6".split())
#: An element of the first kind ends an open one of the second, unless one of the third lies between.
ENDS = {"li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}


class _Page:
    """Elements in page order, so that an element comes after its parent, and blocks of text."""

    def __init__(self, source: str):
        self.tags, self.parents, self.skipped = ["#page"], [0], [False]
        self.named = [False]  # whether an element's own name says that it is furniture
        self.forms = [0]  # the outermost form around each element, or 0
        self.blocks: list[tuple[int, str, int]] = []
        self._open, self._text, self._linked, self._in_link = [0], [], 0, False
        at = 0
        for m in MARKUP.finditer(source):
            if m.start() > at:
                self._add(source[at : m.start()])
            at = m.end()
            tag = m[3]
            if tag:
                self._tag(tag.lower(), bool(m[2]), m[4])
        if at < len(source):
            self._add(source[at:])
        self._flush()

    def _add(self, text: str) -> None:
        self._text.append(text)
        if self._in_link:
            self._linked += len(text)

    def _flush(self) -> None:
        if self._text:
            text = "".join(self._text)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                self.blocks.append((self._open[-1], text, min(self._linked, len(text))))
            self._text, self._linked = [], 0

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not closing
        if tag in INLINE:
            if tag == "br":
                self._text.append(" ")
            return
        self._flush()
        self._in_link = False
        if tag in VOID:
            return
        if closing:
            for i in range(len(self._open) - 1, 0, -1):
                if self.tags[self._open[i]] == tag:
                    del self._open[i:]
                    break
            return
        if self.tags[self._open[-1]] == "p":
            self._open.pop()
        ended, within = ENDS.get(tag, ((), ()))
        for i in range(len(self._open) - 1, 0, -1) if ended else ():
            if self.tags[self._open[i]] in within:
                break
            if self.tags[self._open[i]] in ended:
                del self._open[i:]
                break
        parent = self._open[-1]
        names = " ".join(next(filter(None, m.groups()), "") for m in NAMES.finditer(attributes)) if attributes and tag not in WHOLE else ""
        header = tag == "header" or bool(HEADER_NAMES.search(names))
        site_header = header and not any(self.tags[i] in ARTICLES for i in self._open)
        self.skipped.append(self.skipped[parent] or tag in FURNITURE or tag == "header" and site_header or bool(COMMENT_NAMES.search(names)))
        self.named.append(site_header or bool(FURNITURE_NAMES.search(names)))
        self.forms.append(self.forms[parent] or (len(self.tags) if tag == "form" else 0))
        self.tags.append(tag)
        self.parents.append(parent)
        self._open.append(len(self.tags) - 1)

    def skip_named(self) -> None:
        """Skip what is named as furniture, unless it holds most of the text: then the name only tells what else is in it."""
        length = [0] * len(self.tags)
        for node, text, _ in self.blocks:
            length[node] += len(text) * (not self.skipped[node])
        for i in range(len(length) - 1, 0, -1):
            length[self.parents[i]] += length[i]
        for i in range(1, len(length)):
            self.skipped[i] = self.skipped[i] or self.skipped[self.parents[i]] or self.named[i] and 2 * length[i] <= length[0]


def main_text(source: str | None) -> str:
    """The blocks of the article in page order, joined by one space; empty for null, empty or textless pages.

    A form is left out unless it holds most of the page's text.
    """
    if not source:
        return ""
    page = _Page(source)
    page.skip_named()
    blocks = [b for b in page.blocks if not page.skipped[b[0]]]
    in_form = [0] * len(page.tags)
    for node, text, _ in blocks:
        in_form[page.forms[node]] += len(text)
    total = sum(in_form)
    blocks = [b for b in blocks if not page.forms[b[0]] or 2 * in_form[page.forms[b[0]]] > total]
    if not blocks:
        return ""
    tags, parents = page.tags, page.parents
    points, length, linked = ([0.0] * len(tags) for _ in range(3))
    for node, text, links in blocks:
        length[node] += len(text)
        linked[node] += links
        earned = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        holder = parents[node] if tags[node] in PARAGRAPHS else node
        for _ in range(4):
            points[holder] += earned
            earned /= 2
            if not holder:
                break
            holder = parents[holder]
    for i in range(len(tags) - 1, 0, -1):
        length[parents[i]] += length[i]
        linked[parents[i]] += linked[i]
    worth = [(p + 10 * (t in ARTICLES)) * (1 - k / n) if n else 0.0 for p, t, k, n in zip(points, tags, linked, length)]
    best = max(range(len(tags)), key=worth.__getitem__)
    around = [best]
    while around[-1]:
        around.append(parents[around[-1]])
    article = max((k for k, i in enumerate(around) if tags[i] in ARTICLES), default=None)
    depth = 2 if article is None else article + 1
    while article is None and depth < len(around):
        outer, inner = around[depth], around[depth - 1]
        if 2 * (linked[outer] - linked[inner]) > length[outer] - length[inner]:
            break
        depth += 1
    path = set(around[:depth])
    whole = {i for i in around[2:depth] if tags[i] in WHOLE}  # of the page itself, only single paragraphs are taken
    top = None if article is None else around[article]
    inside = [False] * len(tags)
    for i in range(len(tags)):
        if i in path:
            inside[i] = True
        elif i and parents[i] in path and parents[i] != best:
            inside[i] = (2 * linked[i] <= length[i] or tags[i] in HEADINGS) and (parents[i] not in whole or tags[i] in PARAGRAPHS)
        elif i and top and parents[i] == parents[top]:
            inside[i] = worth[i] >= max(10, worth[best] / 5) or tags[i] == "p" and length[i] > 80 and linked[i] < length[i] / 4
        else:
            inside[i] = inside[parents[i]]
    return " ".join(text for node, text, _ in blocks if inside[node])


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the column of raw pages by one with their main text; each row, repeated ones too, gives one row.

    Character references are decoded, runs of white space inside a block become
    one space, and blocks are joined in page order. Null, empty and textless
    pages have an empty text. A column named ``text_col`` is replaced.
    """

    def maker():
        return lambda sources: [pa.array([main_text(x) for x in sources.to_pylist()], pa.string())]

    return add_columns(pages, [html_col], StructType([StructField(text_col, StringType())]), maker, drop=[html_col])


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page with its length in characters."""
    return extract_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
