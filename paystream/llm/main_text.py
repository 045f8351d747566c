"""Main text of web pages by tree scoring.

Each paragraph gives points for its length and its commas to the containers
above it, fewer with each level. A container's points are discounted by the
share of its text that stands in links. The whole article or main around the best
container is kept, with others beside it; without one, the container and its
siblings that are no menus. A title that stands apart before them is kept as well. Menus, headers, footers, side bars,
notices, adverts, forms, scripts, styles and reader comments are left out
wherever they stand, unless the article itself stands in them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.tables import prepared

# As in browsers, quotes only count after an equals sign, and a tag that never ends takes the rest of the page.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
_SPACE = re.compile(r"\s+")

#: Elements whose content is not text.
_RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object", "canvas", "annotation", "annotation-xml"}
#: Elements that never belong to the main text.
_OUTSIDE = {"nav", "footer", "aside", "form", "head", "select", "button", "dialog", "menu", "header"}
#: Elements that end the paragraph before them.
_BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6",
           "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | _OUTSIDE
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end where another one like them begins.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Whole names in class, id or role that mark what surrounds an article.
_AROUND_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies disqus footer gdpr header login
menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion related replies responses share sharing sidebar signup
social sponsor sponsored subscribe toolbar widget contentinfo complementary search
ad-banner ad-container ad-slot ad-unit ad-wrapper comment-list comment-section comments-area comments-section cookie-banner cookie-bar cookie-consent cookie-notice cookie-popup
disqus_thread main-menu main-nav nav-bar nav-menu newsletter-signup page-footer page-header related-articles related-posts share-buttons sharing-buttons side-bar site-footer
site-header site-nav social-links social-share widget-area""".split())
_UNSHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)

#: Share of text in links from which a sibling of the best container is a menu.
MENU = 0.5


def _around(tag: str, attributes: str) -> bool:
    if tag in _OUTSIDE:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value).lower())
    names = " ".join(values.get(a, "") for a in ("class", "id", "role")).split()
    return (not _AROUND_NAMES.isdisjoint(names) or values.get("hidden", "false") != "false" or values.get("aria-hidden") == "true"
            or bool(_UNSHOWN.search(values.get("style", ""))))


def _points(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1, linked / len(text)))


class _Page:
    """The blocks of a page and the containers they stand in."""

    def __init__(self, page: str):
        self.parents, self.tags, self.outside = [-1], [""], [False]
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.open, self.link = [0], False
        self.words: list[str] = []
        self.linked: list[str] = []
        at = 0
        while found := _MARKUP.search(page, at):
            self._text(page[at : found.start()])
            at = found.end()
            if tag := (found[2] or "").lower():
                if found[1]:
                    self._end(tag)
                elif tag in _RAW and not found[3].endswith("/"):
                    close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                    at = close.end() if close else len(page)
                else:
                    self._start(tag, found[3])
        self._text(page[at:])
        self._close()

    def _text(self, raw: str) -> None:
        if raw:
            self.words.append(raw)
            if self.link:
                self.linked.append(raw)

    def _close(self) -> None:
        """End the current block."""
        if self.words:
            text = _SPACE.sub(" ", html.unescape("".join(self.words))).strip()
            if text:
                self.blocks.append((self.open[-1], text, len(_SPACE.sub(" ", html.unescape("".join(self.linked))).strip())))
            self.words, self.linked = [], []

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.link = True
        if tag == "br":
            self._text(" ")
        if tag not in _BLOCKS and not _around(tag, attributes) or tag in _EMPTY - {"hr"}:
            return
        self._close()
        if tag == "hr":
            return
        if self.tags[self.open[-1]] in _CLOSES.get(tag, {"p"} if tag in _BLOCKS else ()):
            self.open.pop()
        up = self.open[-1]
        self.open.append(len(self.tags))
        self.parents.append(up)
        self.tags.append(tag)
        # an article's own header holds its title
        own = tag == "header" and "article" in map(self.tags.__getitem__, self.open[:-1])
        self.outside.append(_around("div" if own else tag, attributes))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        for k in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[k]] == tag:
                self._close()
                del self.open[k:]
                return

    def _leave_out(self) -> None:
        """Drop the blocks of what surrounds the article.

        A container that holds the page's richest article or main stays, and on a
        page with neither elsewhere one that holds most of the points.
        """
        n = len(self.tags)
        held = [0.0] * n
        for at, text, linked in self.blocks:
            held[at] += _points(text, linked)
        for i in range(n - 1, 0, -1):
            held[self.parents[i]] += held[i]
        articles = [i for i in range(n) if self.tags[i] in ("article", "main") and held[i]]
        node, holds = max(articles, key=lambda i: (held[i], -i), default=-1), set()
        while node >= 0:
            holds.add(node)
            node = self.parents[node]
        dropped = [False] * n
        for i in range(1, n):
            stays = i in holds if articles else held[i] > held[0] / 2
            dropped[i] = dropped[self.parents[i]] or self.outside[i] and not stays
        self.blocks = [b for b in self.blocks if not dropped[b[0]]]

    def main_text(self) -> str:
        self._leave_out()
        n = len(self.tags)
        points, length, links = [0.0] * n, [0] * n, [0] * n
        for at, text, linked in self.blocks:
            # a paragraph's own element is no container
            up = self.parents[at] if self.tags[at] in ("p", "li", "pre", "blockquote", "td", "dd", "dt", "h1", "h2", "h3", "h4", "h5", "h6") else at
            given = _points(text, linked)
            share, node = 1.0, up
            while node >= 0 and share > 0.01:
                points[node] += given * share
                share, node = share / (2 if share == 1 else 1.5), self.parents[node]
            node = at
            while node >= 0:
                length[node] += len(text)
                links[node] += linked
                node = self.parents[node]
        score = [p * (1 - k / m) if m else 0.0 for p, k, m in zip(points, links, length)]
        best = max(range(n), key=lambda i: (score[i], -i))
        node, whole = best, 0
        while node > 0:
            whole = node if self.tags[node] in ("article", "main") else whole
            node = self.parents[node]
        top = whole or best
        beside = {i for i in range(1, n) if top and self.parents[i] == self.parents[top] and links[i] < MENU * length[i]}
        kept = {top} | {i for i in beside if not whole or self.tags[i] == self.tags[whole]}
        inside = [i in kept for i in range(n)]
        for i in range(1, n):
            inside[i] = inside[i] or inside[self.parents[i]]
        out = [inside[at] for at, _, _ in self.blocks]
        titles = [k for k, (at, _, _) in enumerate(self.blocks) if self.tags[at] == "h1"]
        if any(out) and not any(out[k] for k in titles):
            # the title may stand apart from the text, before it
            out[max((k for k in titles if k < out.index(True)), default=out.index(True))] = True
        return "\n\n".join(text for (_, text, _), stays in zip(self.blocks, out) if stays)


def main_text(page: str | None) -> str:
    """The main text of one page, blocks parted by blank lines; empty if there is none."""
    return _Page(page).main_text() if page else ""


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_text(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                                         ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, repeated and null ones too."""
    prepared(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")
