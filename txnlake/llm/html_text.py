"""Extract the main text of web pages by scoring their element tree.

Each paragraph earns points for its length and its commas, less for links, and passes them to its parent
and, by half, to the element above.  The element with the most points, discounted by its share of link
text, holds the article; siblings that look like parts of it are kept too.  Elements that are page furniture
by their tag or name (menus, headers, footers, adverts, comments and the like) do not take part.  Names can
mislead: an element that holds most of the page's text is not furniture if the page has no article outside it.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import read_table, slices, without

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

# Elements whose content is not markup; it runs to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Page furniture, by tag and by the names in class, id and role.
FURNITURE = set(
    "head nav footer aside button select option dialog menu template svg math object canvas audio video script style "
    "textarea title noscript iframe xmp noembed noframes".split()
)
FURNITURE_NAMES = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary "
    "contentinfo cookie cookies consent dialog footer gdpr hidden login masthead menu modal nav navbar navigation "
    "newsletter notice notices outbrain pager pagination popup promo promoted promotion recommended related "
    "search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split()
)
# What readers wrote can be longer than the article.
COMMENT_NAMES = set("comment comments disqus replies respond".split())
# Words that leave a name furniture when they stand beside such a word, as in "site-footer" or "related-posts".
COMPANIONS = set(
    "area articles bar block bottom box button buttons container desktop global group holder icons inner items left link "
    "links list main mobile outer overlay page panel post posts primary right secondary section site slot stories thread "
    "top unit visually wrap wrapper".split()
)
ARTICLE_NAMES = set("article body content entry main post story text".split())
PARAGRAPHS = set("p pre blockquote li dd dt td th h1 h2 h3 h4 h5 h6 figcaption summary".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Shorter texts, such as a date or an author's name, do not show where the article is.
SHORTEST_PARAGRAPH = 25
# A start tag ends open elements of these kinds, up to the nearest of the second set.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


@lru_cache(maxsize=1 << 14)
def _named(value: str) -> tuple[str, bool]:
    """What the names in a class, id or role say: "comments", "furniture", "header" or nothing, and whether one
    has a word for articles.  A name is furniture if all its words are, companions aside."""
    kinds, article = set(), False
    for name in value.split():
        words = {w.lower() for w in _NAME_PART.findall(name) if not w.isdigit()}
        article |= bool(words & ARTICLE_NAMES)
        telling = words - COMPANIONS
        if telling and telling <= FURNITURE_NAMES | COMMENT_NAMES | {"header"}:
            kinds.add("comments" if telling & COMMENT_NAMES else "furniture" if telling & FURNITURE_NAMES else "header")
    return next((k for k in ("comments", "furniture", "header") if k in kinds), ""), article


class _Page:
    """The element tree as parallel lists, parents before children, and the text blocks in page order."""

    def __init__(self, source: str):
        self.tag, self.parent, self.barred, self.bonus = ["#page"], [0], [False], [0.0]
        self.named = [""]  # furniture by name alone
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._parts: list[tuple[str, bool]] = []
        self._open, self._links = [0], 0
        self._read(source)
        self._flush()
        self._bar_named()

    def _flush(self) -> None:
        if self._parts:
            text = " ".join("".join(t for t, _ in self._parts).split())
            if text:
                linked = sum(len(" ".join(t.split())) for t, in_link in self._parts if in_link)
                owner = next(e for e in reversed(self._open) if self.tag[e] not in INLINE)
                self.blocks.append((owner, text, min(linked, len(text))))
            self._parts = []

    def _start(self, tag: str, attributes: str) -> None:
        kinds: set[str] = set()
        hidden = article = False
        for m in _ATTRIBUTE.finditer(attributes) if attributes else ():
            key, value = m[1].lower(), m[2] or m[3] or m[4] or ""
            if key in ("class", "id", "role"):
                kind, own = _named(value)
                kinds.add(kind)
                article |= own
            hidden |= key == "hidden" or key == "aria-hidden" and value == "true"
            hidden |= key == "style" and "display:none" in value.replace(" ", "").lower()
        above = self._open[-1]
        # A header inside the article holds its headline; any other is the page's.
        if (tag == "header" or "header" in kinds) and any(self.tag[e] in ("article", "main") for e in self._open):
            kinds.discard("header")
            header = False
        else:
            header = tag == "header"
        if tag in ("html", "body", "article", "main"):
            kinds.clear()
        self.tag.append(tag)
        self.parent.append(above)
        self.barred.append(self.barred[above] or tag in FURNITURE or hidden or header)
        self.named.append("comments" if "comments" in kinds else "furniture" if tag == "form" or any(kinds) else "")
        self.bonus.append(25.0 if tag in ("article", "main") else 10.0 if article else 0.0)

    def _bar_named(self) -> None:
        """Bar comments, unless the page has nothing else, then what else is furniture by name."""
        for kind in ("comments", "furniture"):
            if kind not in self.named:
                continue
            spared = self._wrappers() if kind == "furniture" else set()
            barred = self.barred.copy()
            for e in range(1, len(barred)):
                barred[e] = barred[e] or barred[self.parent[e]] or self.named[e] == kind and e not in spared
            if kind == "furniture" or any(len(text) > linked and not barred[owner] for owner, text, linked in self.blocks):
                self.barred = barred

    def _wrappers(self) -> set[int]:
        """Elements with the name of furniture that wrap the page's article.

        Only elements with over half of the text come into question; they lie inside each other.  Of these, as
        many are spared from outside in as it takes to free an article element or, if there is none, a paragraph."""
        n = len(self.tag)
        held = [0] * n
        for owner, text, linked in self.blocks:
            if not self.barred[owner]:
                held[owner] += len(text) - linked
        for e in range(n - 1, 0, -1):
            held[self.parent[e]] += held[e]
        large = [e for e in range(1, n) if self.named[e] == "furniture" and not self.barred[e] and 2 * held[e] > held[0]]
        if not large:
            return set()
        # For each element: the large ones around it, whether other furniture is, and whether an article is.
        around, hidden, article, heading = [0] * n, self.barred.copy(), [False] * n, [False] * n
        candidates = set(large)
        for e in range(1, n):
            above = self.parent[e]
            around[e] = around[above] + (e in candidates)
            hidden[e] = hidden[e] or hidden[above] or self.named[e] == "furniture" and e not in candidates
            article[e] = article[above] or self.tag[e] in ("article", "main")
            heading[e] = heading[above] or self.tag[e] in HEADINGS
        articles, paragraphs = [], []
        for owner, text, linked in self.blocks:
            if not hidden[owner] and not heading[owner] and 2 * linked < len(text):
                if article[owner]:
                    articles.append(around[owner])
                elif len(text) >= SHORTEST_PARAGRAPH:
                    paragraphs.append(around[owner])
        return set(large[: min(articles or paragraphs or [len(large)])])

    def _close(self, kinds: set[str], stop: set[str]) -> None:
        """End the innermost open element of ``kinds``, and all inside it, unless ``stop`` comes first."""
        for at in range(len(self._open) - 1, 0, -1):
            tag = self.tag[self._open[at]]
            if tag in kinds:
                self._links -= sum(self.tag[e] == "a" for e in self._open[at:])
                del self._open[at:]
                return
            if tag in stop:
                return

    def _read(self, source: str) -> None:
        at = 0
        while True:
            m = _TOKEN.search(source, at)
            text = source[at : m.start() if m else len(source)]
            if text:
                self._parts.append((html.unescape(text), self._links > 0))
            if not m:
                return
            at = m.end()
            if not m[2]:
                continue
            tag = m[2].lower()
            if tag == "br":
                self._parts.append((" ", False))
            if tag not in INLINE:
                self._flush()
            if m[1]:
                self._close({tag}, {"table"} if tag in ("p", "li") else set())
                continue
            if tag in VOID:
                continue
            if tag in _ENDS:
                self._close(*_ENDS[tag])
            elif tag not in INLINE:
                self._close({"p"}, {"table", "td", "th", "li", "div", "blockquote", "article", "section", "button"})
            self._start(tag, m[3])
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif not m[3].endswith("/") or tag not in ("svg", "path", "circle", "rect"):
                self._open.append(len(self.tag) - 1)
                self._links += tag == "a"


def main_text(source: str) -> str:
    """The article's blocks in page order, joined by an empty line; an empty text if there are none."""
    page = _Page(source)
    tag, parent = page.tag, page.parent
    blocks = [b for b in page.blocks if not page.barred[b[0]]]
    n = len(tag)
    score, length, linked = [0.0] * n, [0] * n, [0] * n
    for owner, text, in_links in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - in_links / len(text))
        holder = parent[owner] if tag[owner] in PARAGRAPHS else owner
        score[holder] += points
        if holder:
            score[parent[holder]] += points / 2
        length[owner] += len(text)
        linked[owner] += in_links
    for e in range(n - 1, 0, -1):
        length[parent[e]] += length[e]
        linked[parent[e]] += linked[e]
    value = [(s + b) * (1 - k / m) if s and m else 0.0 for s, b, k, m in zip(score, page.bonus, linked, length)]
    best = max(range(n), key=lambda e: value[e])
    if not value[best]:
        return "\n\n".join(text for _, text, _ in blocks)
    # The article may be cut into sections: take all of the element that is declared to be the article.
    above, line = best, [best]
    while above:
        above = parent[above]
        line.append(above)
    best = next((e for kind in ("article", "main") for e in reversed(line) if tag[e] == kind), best)
    declared = tag[best] in ("article", "main")
    chosen = {best}
    for e in range(1, n):
        if parent[e] == parent[best] and e != best and length[e] and linked[e] < 0.25 * length[e]:
            # Beside a declared article, only other articles and long texts belong to it.
            if not declared or tag[e] in PARAGRAPHS or tag[e] == "article" or value[e] >= max(10, 0.2 * value[best]):
                chosen.add(e)
    inside = [False] * n
    for e in range(n):
        inside[e] = e in chosen or (e > 0 and inside[parent[e]])
    return "\n\n".join(text for owner, text, _ in blocks if inside[owner])


def extracted(source: Column) -> Column:
    """``main_text`` of an HTML column; empty for NULL."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for _, some in slices(pages) for p in some], pa.string())

    return texts(source)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text`` (a column of that name is replaced).  NULL, empty and
    text-free pages get an empty text; broken markup is read as far as it goes.  Every row is judged alone."""
    return without(pages, "text").withColumn("text", extracted(F.col("html")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
