"""Main-text extraction from web pages, by host-wide agreement on where articles stand.

Every page is read into blocks of text under its elements; navigation, adverts, forms,
comments and the like are left out by tag, role and class name. Each page then votes for the
element that holds its article, named by its generalised path of tags and classes; the path
with most votes on a host is used for all of that host's pages, and a page falls back on its
own choice when that path leaves out some of its article. Titles and paragraphs that stand
beside the chosen element belong to the article too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.tables import small_side, steps, texts_of
from placetrail.session import keep

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"<]*"|'[^'<]*'|["'])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Elements whose content is no markup, or is never part of an article.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object", "select"}
VOID = {"br", "img", "hr", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track", "param"}
DROPPED = {"head", "nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "fieldset", "canvas", "audio", "video"}
DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
DROPPED_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "banner", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer",
    "sidebar", "widget", "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter",
    "subscribe", "signup", "login", "comment", "comments", "disqus", "replies", "related", "recommended", "share",
    "sharing", "social", "toolbar", "pagination", "pager", "skip",
}
# Areas under these names are never the article, however long they are.
OTHER_VOICES = {"comment", "comments", "disqus", "replies", "related", "recommended", "cookie", "cookies", "consent", "gdpr",
                "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored"}
# An article element is left out only when its class says that it is a comment or a teaser.
DROPPED_ARTICLES = {"comment", "comments", "reply", "related", "recommended", "teaser", "ad", "promo", "sponsored"}
KEPT = {"", "html", "body", "main"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
# A start tag ends an open element of these kinds, unless one of the boundaries lies between.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, set())}
BOUNDARIES = {"table", "td", "th", "article", "section", "main", "body"}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "li", "blockquote", "pre"}
# A block reads as prose when it ends like a sentence or has this many characters.
SENTENCE_END = re.compile(r"""[.!?:;\u2026\u3002\uff01\uff1f]["')\]\u00bb\u201d\u2019]*$""")
PROSE_CHARS = 80
# A container is entered as long as one child holds this share of its text.
SHARE = 0.8
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# What follows such a word in a name says what stands beside the element's own content.
BESIDE = re.compile(r"(?:^|[-_])(?:has|with|without|no)[-_].*", re.I)


class Page:
    """Elements of a page with their parents, and its blocks of text in page order."""

    def __init__(self, source: str):
        self.parent, self.tag, self.names, self.blocks, self._doubtful = [-1], [""], [""], [], set()
        self._stack, self._drop, self._link, self._text, self._linked = [0], 0, 0, [], 0
        self._read(source)
        self.size = self._sizes()
        if self._doubtful:
            self._settle()

    def _sizes(self) -> list[int]:
        """Characters under each element, less those in links."""
        size = [0] * len(self.parent)
        for element, text, linked in self.blocks:
            size[element] += max(0, len(text) - 2 * linked)
        for i in range(len(self.parent) - 1, 0, -1):
            size[self.parent[i]] += size[i]
        return size

    def _settle(self) -> None:
        """Leave out the elements that only their names speak against, unless they hold most of
        the text of a page that marks no article elsewhere."""
        doubted = [False] * len(self.parent)
        for i in range(1, len(self.parent)):
            doubted[i] = doubted[self.parent[i]] or i in self._doubtful
        marked = any(self.size[i] and not doubted[i] for i, tag in enumerate(self.tag) if tag in ("article", "main"))
        out = doubted if marked else [False] * len(self.parent)
        for i in range(1, len(self.parent)):
            out[i] = out[i] or out[self.parent[i]] or (i in self._doubtful and 2 * self.size[i] <= self.size[0])
        self.blocks = [b for b in self.blocks if not out[b[0]]]
        self.size = self._sizes()

    def _read(self, source: str) -> None:
        at, stack = 0, self._stack
        while m := MARKUP.search(source, at):
            self._add(source[at:m.start()])
            at = m.end()
            tag = (m[2] or "").lower()
            if not tag:
                continue
            if m[1]:
                self._close(tag)
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag == "br" or tag == "hr":
                self._text.append(" ")
            elif tag not in VOID:
                self._open(tag, m[3])
        self._add(source[at:])
        self._end_block()
        del stack[1:]

    def _add(self, text: str) -> None:
        if text and not self._drop:
            text = html.unescape(text) if "&" in text else text
            self._text.append(text)
            if self._link:
                self._linked += len(text)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._stack[-1], text, self._linked))
        self._text, self._linked = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self._link += tag == "a"
            return
        self._end_block()
        ended, until = ENDS.get(tag, ({"p"}, BOUNDARIES))
        for depth in range(len(self._stack) - 1, 0, -1):
            open_tag = self.tag[self._stack[depth]]
            if open_tag in ended:
                self._cut(depth)
                break
            if open_tag in until:
                break
        found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        self._stack.append(len(self.parent))
        self.parent.append(self._stack[-2])
        self.tag.append(tag)
        self.names.append(found.get("class", ""))
        if self._drop or self._is_dropped(tag, found, attributes):
            self._drop += 1

    def _is_dropped(self, tag: str, found: dict, attributes: str) -> bool:
        """Whether an element is surely no part of the article; one with a doubtful name is noted for later."""
        if tag in KEPT:
            return False
        # Ids of headings and paragraphs name their subject.
        names = found.get("class", "") if tag in TEXT_TAGS else f"{found.get('class', '')} {found.get('id', '')}"
        words = {w.lower() for name in names.split() for w in NAME_WORD.findall(BESIDE.sub("", name))}
        if tag == "article":
            return bool(words & DROPPED_ARTICLES)
        if words & DROPPED_WORDS and not words & OTHER_VOICES:
            self._doubtful.add(len(self.parent) - 1)
        return (tag in DROPPED or bool(words & OTHER_VOICES) or found.get("role", "").lower() in DROPPED_ROLES
                or found.get("aria-hidden") == "true" or bool(re.search(r"(^|\s)hidden(\s|=|$)", attributes))
                or "display:none" in found.get("style", "").replace(" ", "").lower())

    def _close(self, tag: str) -> None:
        if tag in INLINE:
            self._link -= tag == "a" and self._link > 0
            return
        for depth in range(len(self._stack) - 1, 0, -1):
            if self.tag[self._stack[depth]] == tag:
                self._end_block()
                self._cut(depth)
                return

    def _cut(self, depth: int) -> None:
        self._drop = max(0, self._drop - (len(self._stack) - depth))
        self._link = 0
        del self._stack[depth:]

    def article(self) -> int:
        """The element that holds the article: from the top down to an article element, to a main
        element without one, or to where no single child holds most of the text or a title stands
        beside it."""
        best, children = 0, {}
        for i in range(1, len(self.parent)):
            if self.size[i]:
                children.setdefault(self.parent[i], []).append(i)
        articles = [self.size[i] for i, tag in enumerate(self.tag) if tag == "article"]
        while self.tag[best] != "article" and best in children:
            if self.tag[best] == "main" and max(articles, default=0) < SHARE * self.size[best]:
                break
            child = max(children[best], key=lambda i: (self.size[i], -i))
            titled = self.tag[best] not in KEPT and any(self.tag[i] == "h1" for i in children[best])
            if titled or self.size[child] < SHARE * self.size[best] or self.tag[child] in TEXT_TAGS:
                break
            best = child
        return best

    def path(self, element: int) -> str:
        """Tags and classes from the top to the element, with runs of digits generalised."""
        steps_up = []
        while element > 0:
            classes = ".".join(re.sub(r"\d+", "#", self.names[element]).split())
            steps_up.append(self.tag[element] + ("." + classes if classes else ""))
            element = self.parent[element]
        return "/".join(reversed(steps_up))

    def _prose(self, block: tuple[int, str, int]) -> bool:
        element, text, linked = block
        return (self.tag[element] in TEXT_TAGS and 2 * linked < len(text)
                and (len(text) >= PROSE_CHARS or bool(SENTENCE_END.search(text))))

    def _under(self, chosen: set[int]) -> list[bool]:
        """For each element, whether it belongs to the article that the chosen elements hold.

        Beside them, that is the page's title when they have none, and, unless they are article
        elements, whatever holds prose and no lines of links.
        """
        inside = [False] * len(self.parent)
        for i in range(len(self.parent)):
            inside[i] = i in chosen or (i > 0 and inside[self.parent[i]])
        above = set()
        for i in chosen:
            while i > 0 and self.parent[i] not in above:
                i = self.parent[i]
                above.add(i)
        titled = any(self.tag[e] == "h1" and inside[e] for e, _, _ in self.blocks)
        marked = any(self.tag[i] == "article" for i in chosen)
        beside, prose, listed = {}, set(), set()
        for block in self.blocks:
            element = top = block[0]
            if inside[element] or element in above:
                continue
            while self.parent[top] not in above:
                top = self.parent[top]
            beside[element] = top
            if self.tag[element] == "h1" and not titled:
                inside[element] = True
            if self._prose(block) and not marked:
                prose.add(top)
            if 2 * block[2] >= len(block[1]):
                listed.add(top)
        for element, top in beside.items():
            inside[element] = inside[element] or (top in prose and top not in listed)
        return inside

    def text(self, wanted: str | None) -> tuple[str, str]:
        """The text of the article at the wanted path, and the path used: the page's own choice
        when the wanted one is missing or leaves out prose of the page's own article."""
        own = self.article()
        path, inside = self.path(own), self._under({own})
        if wanted is not None and wanted != path:
            last = wanted.rpartition("/")[2].partition(".")[0]
            there = {i for i, tag in enumerate(self.tag) if tag == last and self.size[i] and self.path(i) == wanted}
            if there:
                other = self._under(there)
                if all(other[b[0]] for b in self.blocks if inside[b[0]] and self._prose(b)):
                    path, inside = wanted, other
        return " ".join(text for element, text, _ in self.blocks if inside[element]), path


def article_votes(pages: DataFrame) -> DataFrame:
    """One winning path for each ``host``: the one that most of its pages chose, ties to the
    first in alphabetical order. Votes are counted before the shuffle, so a large host is no
    burden. Pages without text don't vote."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "html"):
                found = [Page(t) for t in texts_of(part, "html")]
                paths = [p.path(p.article()) if p.blocks else None for p in found]
                yield pa.RecordBatch.from_arrays([part.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.select("host", "html").mapInArrow(choose, "host string, path string").where("path is not null")
    counts = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    return counts.groupBy("host").agg(F.min_by("path", F.struct(-F.col("n"), "path")).alias("path"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars`` and the ``path`` used.

    White space inside a block becomes one space, blocks are joined in page order by one space.
    A null or empty page gives an empty text; pages without a host in their url vote together.
    One row per input row, repeated ids included; columns beyond page_id, url and html are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string").alias("html"))
    # Stored first: measuring their size would read every page once more.
    winners = small_side(keep(article_votes(rows).withColumnRenamed("path", "wanted")), 32, ("host", "wanted"))
    id_type = rows.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "html"):
                found = [Page(t).text(w) for t, w in zip(texts_of(part, "html"), part.column("wanted").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array([t for t, _ in found], pa.string()),
                     pa.array([len(t) for t, _ in found], pa.int64()), pa.array([p for _, p in found], pa.string())],
                    ["page_id", "url", "text", "n_chars", "path"])

    joined = rows.join(winners, "host", "left").select("page_id", "url", "html", "wanted")
    return joined.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars bigint, path string")
