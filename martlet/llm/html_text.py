"""The main text of web pages, found by scoring the page's tree.

Each block of text passes points for its length and its commas to the element
that holds it and, at a discount, to the elements around that. An element's
points count less the more of its text lies in links. The element with most
points is the main container. If an article or main element is around it, all
in that counts as well, but for parts that are mostly links. Of what stands
beside it, containers are kept if they score well, paragraphs if they read like
text, and headings if what follows them is kept. Menus, adverts, forms,
comments and other elements that say what they are by tag, role, class or id
take no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import slices, table

# Comments and elements whose content is no markup, up to their end or the
# page's. Both patterns use up what they have looked at, so that a page is read
# once, however damaged it is.
UNREAD = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|xmp|iframe|noembed|noframes)\b[^>]*+(?:>.*?(?:</\1\b[^>]*+>?|\Z)|\Z)",
    re.DOTALL | re.IGNORECASE)
TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>)|<[!?][^>]*>""")
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""\shidden(?=[\s=>/])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
# Words of a name such as "adBox" or "side_bar-left".
NAME_PART = re.compile(r"[A-Z]?[^\W_A-Z]+|[A-Z]+(?![^\W_A-Z])")

# Elements that start and end blocks of text; all others stand within a block.
BLOCKS = frozenset(
    "address article aside blockquote body button canvas caption center dd details dialog dir div dl "
    "dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup html legend li "
    "main map math menu nav noscript object ol optgroup option p pre search section select summary "
    "svg table tbody td template tfoot th thead tr ul video audio".split())
# An element ended by the start of another one: what ends it, and where the look for it stops.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
# Inline elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = frozenset({"noscript", "template"})

# Elements that are never part of an article's text.
ASIDE_TAGS = frozenset(
    "aside audio button canvas dialog fieldset footer form head map math menu nav noscript object "
    "optgroup option search select svg template video".split())
# Words in a class, id or role that mark an element as something beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs captcha "
    "comment comments commentlist complementary consent contentinfo cookie cookies copyright "
    "disclaimer discussion disqus dropdown footer form gdpr login masthead menu menubar modal nav "
    "navbar navigation newsletter notice notification notifications pagination pager paywall popup "
    "promo promoted promotion recommendations recommended related replies reply respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar "
    "widget".split())
# Words beside which the above tell how a page is laid out, as in "has-sidebar".
LAYOUT_WORDS = frozenset({"has", "no", "with", "without"})
MAIN_TAGS = frozenset({"article", "main"})
MAIN_WORDS = frozenset({"article", "main", "content", "post", "entry", "story"})

PARAGRAPHS = frozenset({"p", "pre"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
SENTENCE_END = re.compile(r"""[.!?:…。！？؟।]["'”’»)\]]*(?:\s|\Z)|[。！？]""")

MAIN_POINTS = 25.0
SIBLING_SHARE = 0.2
LINK_LIMIT = 0.5
LONG_PARAGRAPH = 80
PARAGRAPH_LINK_LIMIT = 0.25


class Page:
    """Elements of a page in order, each with its parent, and the blocks of text in them."""

    def __init__(self, html: str):
        self.tags = ["html"]
        self.parent = [0]
        self.aside = [False]
        self.main = [False]
        self.within_main = [False]
        self.blocks: list[tuple[int, str, int]] = []
        self._open = [0]
        # The depths at which elements of each name are open.
        self._depths: dict[str, list[int]] = {}
        # An inline element that is no part of the text: its name, how often
        # that is open, and the depth it stands at.
        self._muted: tuple[str, int, int] | None = None
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        html = UNREAD.sub(" ", html) if "<" in html else html
        at = 0
        # No tag ends after the last ">".
        for tag in TAG.finditer(html, 0, html.rfind(">") + 1):
            self._text(html[at:tag.start()])
            at = tag.end()
            name = (tag[2] or "").lower()
            if name in BLOCKS:
                self._end_block()
                self._close(name) if tag[1] else self._start(name, tag[3])
                if self._muted and len(self._open) < self._muted[2]:
                    self._muted = None
            elif self._muted:
                if name == self._muted[0]:
                    times = self._muted[1] + (-1 if tag[1] else 1)
                    self._muted = (name, times, self._muted[2]) if times else None
            elif name in ("br", "hr", "img"):
                self._parts.append(" ")
            elif name and not tag[1] and len(tag[3]) > 6 and name not in VOID and _is_aside(tag[3]):
                self._muted = (name, 1, len(self._open))
            elif name == "a":
                self._in_link = not tag[1]
        self._text(html[at:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and not self._muted:
            self._parts.append(text)
            if self._in_link:
                self._linked += len(text)

    def _end_block(self) -> None:
        if self._parts:
            text = "".join(self._parts)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text and not self.aside[self._open[-1]]:
                self.blocks.append((self._open[-1], text, min(self._linked, len(text))))
            self._parts = []
        self._linked, self._in_link = 0, False

    def _start(self, name: str, attributes: str) -> None:
        if self.tags[self._open[-1]] == "p" or self.tags[self._open[-1]] == "head" and name not in IN_HEAD:
            self._cut(len(self._open) - 1)
        if name in ENDED_BY:
            ended, limits = (max((self._depths[n][-1] for n in names if self._depths.get(n)), default=0)
                             for names in ENDED_BY[name])
            if ended > limits:
                self._cut(ended)
        if name in ("html", "body"):
            return
        parent = self._open[-1]
        words = _name_words(attributes)
        # An article within another one can be a comment or an advert.
        judged = name not in MAIN_TAGS or self._depths.get("article")
        aside = (name in ASIDE_TAGS or judged and _is_aside(attributes, words)
                 # The header of an article holds its title; that of a page does not.
                 or (name == "header" or "header" in words) and not self.within_main[parent])
        self.tags.append(name)
        self.parent.append(parent)
        self.aside.append(aside or self.aside[parent])
        self.main.append(name in MAIN_TAGS or bool(words & MAIN_WORDS))
        self.within_main.append(self.main[-1] or self.within_main[parent])
        self._depths.setdefault(name, []).append(len(self._open))
        self._open.append(len(self.tags) - 1)

    def _cut(self, depth: int) -> None:
        """End all elements that are open from ``depth`` on."""
        for element in self._open[depth:]:
            self._depths[self.tags[element]].pop()
        del self._open[depth:]

    def _close(self, name: str) -> None:
        if self._depths.get(name):
            self._cut(self._depths[name][-1])


def _name_words(attributes: str) -> set[str]:
    """Words of the class, id and role of an element."""
    words: set[str] = set()
    if len(attributes) > 1:
        for hint in HINT.finditer(attributes):
            words.update(map(str.lower, NAME_PART.findall(hint[1] or hint[2] or hint[3] or "")))
    return words


def _is_aside(attributes: str, words: set[str] | None = None) -> bool:
    """Whether an element says of itself that it is hidden or stands beside the article."""
    words = _name_words(attributes) if words is None else words
    return bool(words & ASIDE_WORDS) and not words & LAYOUT_WORDS or HIDDEN.search(attributes) is not None


def main_text(html: str | None) -> str:
    """Blocks of the main text of a page, one to a line; empty if there are none."""
    page = Page(html or "")
    if not page.blocks:
        return ""
    size = len(page.tags)
    points, length, linked = [0.0] * size, [0] * size, [0] * size
    for element, text, in_links in page.blocks:
        length[element] += len(text)
        linked[element] += in_links
        passed = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - in_links / len(text))
        # A paragraph passes its points on; text straight in a container is the container's.
        holder = page.parent[element] if page.tags[element] in ("p", "pre", "h1", "h2", "h3") else element
        points[holder] += passed
        if holder:
            points[page.parent[holder]] += passed / 2
            if page.parent[holder]:
                points[page.parent[page.parent[holder]]] += passed / 3
    for element in range(size - 1, 0, -1):
        length[page.parent[element]] += length[element]
        linked[page.parent[element]] += linked[element]
    scores = [(points[e] + MAIN_POINTS * (page.main[e] and length[e] > 0)) * (1 - linked[e] / max(length[e], 1))
              for e in range(size)]
    best = max(range(size), key=scores.__getitem__)
    whole = best
    while whole and page.tags[whole] not in MAIN_TAGS:
        whole = page.parent[whole]
    whole = whole or best
    between, element = set(), best
    while element != whole:
        element = page.parent[element]
        between.add(element)

    kept = [False] * size
    kept[whole] = True
    if whole:
        sentences = {element for element, text, _ in page.blocks if SENTENCE_END.search(text)}
        follows = False
        for element in range(size - 1, 0, -1):
            if page.parent[element] != page.parent[whole] or not length[element] or element == whole:
                follows |= element == whole
                continue
            tag, in_links = page.tags[element], linked[element] / length[element]
            kept[element] = in_links <= LINK_LIMIT and (
                scores[element] >= SIBLING_SHARE * scores[best] or tag in HEADINGS and follows
                or tag in PARAGRAPHS and (in_links < PARAGRAPH_LINK_LIMIT if length[element] > LONG_PARAGRAPH
                                          else not in_links and element in sentences))
            # A short line between a heading and its text, such as a date, does not part them.
            follows = kept[element] or follows and tag in PARAGRAPHS
    for element in range(1, size):
        parent = page.parent[element]
        if kept[parent]:
            # A title often links to its own page.
            kept[element] = (parent not in between or element in between or element == best
                             or page.tags[element] in HEADINGS or linked[element] <= LINK_LIMIT * length[element])
    return "\n".join(text for element, text, _ in page.blocks if kept[element])


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the html column of each row with its main ``text``.

    A null or empty page, and one without an article, has an empty text.
    Repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    source = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{html}`").alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_html"):
            texts = [main_text(page) for page in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             names=[*kept, "text"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1]]
    return source.mapInArrow(run, "".join(fields) + "text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
