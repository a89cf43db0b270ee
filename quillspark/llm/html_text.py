"""The main text of web pages, by composite text density.

Every element of a page gets a density: its characters per tag, lowered where much of its text
stands in links.  The element whose children's densities have the largest sum holds the main
text.  The lowest density on its way up to the body is the threshold from which other parts of
the page count too.  A declared article around such an element stands whole, with the page's top
heading if it has none itself.  Without one, all that stands beside the main text belongs to it as
well, except for blocks that are mostly links.

Parts that are never main text go first: menus, headers, footers, sidebars, notices, adverts,
forms, scripts, styles and reader comments, known by their tags or by a whole name in their class,
id or role.  Comments and sidebars go even where they hold articles of their own, unless nearly all
text is in them.  Other names never remove an element that holds most of the page's article text,
or most of the text of a page without articles.  A null or empty page has an empty text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.session import read_table

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
# Elements that end when one of the tags beside them begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
ASIDE = frozenset("head nav footer aside form menu button select noscript template svg canvas dialog object".split()) | RAW
NAMES = r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"(?:[^"]*\s)?|'(?:[^']*\s)?|)(?:%s)(?=[\s"'/]|$)"""
BESIDE_WORDS = re.compile(NAMES % r"comments?|comment-?list|respond|replies|sidebar|side-?bar|related|complementary", re.I)
ASIDE_WORDS = re.compile(NAMES % (
    r"ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|masthead|site-?header|page-?header|share|sharing|social|newsletter|subscribe|popup|modal|search|"
    r"contentinfo"), re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)
ARTICLES = ("article", "main")
# Share of a page's text that must stand outside its comments and sidebars for them to go.
LEAST_OUTSIDE = 0.05


class Page:
    """Elements of a page in order: parents stand before their children."""

    def __init__(self, source: str):
        self.parent, self.tag, self.use, self.beside, self.named = [-1], ["body"], [True], [False], [False]
        self.pieces: list[tuple[int, str | None]] = []  # text with its element; None parts blocks
        self.open = [0]
        self.depths: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        at = 0
        while match := TAG.search(source, at):
            self._text(source[at:match.start()])
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if match[1]:
                self._close(tag)
                continue
            self._end_implied(tag)
            if tag in ("html", "body"):
                continue
            above = self.open[-1]
            if tag in BLOCKS:
                self.pieces.append((above, None))
            node = len(self.tag)
            self.parent.append(above)
            self.tag.append(tag)
            self.use.append(self.use[above] and not self._aside(tag, match[3]))
            self.beside.append(bool(BESIDE_WORDS.search(match[3])))
            self.named.append(bool(ASIDE_WORDS.search(match[3])))
            if tag == "br":
                self.pieces.append((node, " "))
            if tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(source, at)
                at = end.start() if end else len(source)
            if tag not in VOID:
                self.depths[tag].append(len(self.open))
                self.open.append(node)
        self._text(source[at:])
        self._drop(self.beside, self._text_outside())
        self._drop(self.named, False)

    def _text(self, text: str) -> None:
        if text and self.use[self.open[-1]]:
            self.pieces.append((self.open[-1], html.unescape(text)))

    def _aside(self, tag: str, attributes: str) -> bool:
        if tag in ASIDE or HIDDEN.search(attributes):
            return tag not in ARTICLES
        return tag == "header" and not any(self.depths[name] for name in ARTICLES)

    def _nearest(self, *tags: str) -> int:
        """Depth of the innermost open element with one of the tags; 0 if there is none."""
        return max(self.depths[tag][-1] if self.depths[tag] else 0 for tag in tags)

    def _end(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.tag[self.open.pop()]].pop()

    def _close(self, tag: str) -> None:
        if depth := self._nearest(tag):
            if tag in BLOCKS:
                self.pieces.append((self.open[-1], None))
            self._end(depth)

    def _end_implied(self, tag: str) -> None:
        if tag in BLOCKS and (depth := self._nearest("p", "td", "th", "li")) and self.tag[self.open[depth]] == "p":
            self._end(depth)
        for name, enders in ENDED_BY.items():
            if tag in enders and (depth := self._nearest(name, "ul", "ol", "dl", "table", "select")):
                if self.tag[self.open[depth]] == name:
                    self._end(depth)

    def _inherited(self, own: list[bool]) -> list[bool]:
        """Which elements are marked or stand inside a marked one."""
        out = own[:]
        for k in range(1, len(out)):
            out[k] = out[k] or out[self.parent[k]]
        return out

    def _text_outside(self) -> bool:
        """Whether the page has main text outside its comments and sidebars."""
        beside, article = self._inherited(self.beside), self._inherited([tag in ARTICLES for tag in self.tag])
        total = outside = 0
        for node, text in self.pieces:
            size = len((text or "").strip())
            if size and article[node] and not beside[node]:
                return True
            total += size
            outside += 0 if beside[node] else size
        return outside > LEAST_OUTSIDE * total

    def _drop(self, named: list[bool], always: bool) -> None:
        """Leave out the named elements; unless ``always``, keep those that hold most of the main text."""
        n = len(self.tag)
        inside = self._inherited([tag in ARTICLES for tag in self.tag])
        chars, article = [0] * n, [0] * n
        for node, text in self.pieces:
            size = len((text or "").strip())
            chars[node] += size
            article[node] += size * inside[node]
        for k in range(n - 1, 0, -1):
            chars[self.parent[k]] += chars[k]
            article[self.parent[k]] += article[k]
        held = article if article[0] else chars
        for k in range(1, n):
            gone = named[k] and (always or 2 * held[k] <= held[0])
            self.use[k] = self.use[k] and self.use[self.parent[k]] and not gone
        self.pieces = [(node, text) for node, text in self.pieces if text is None or self.use[node]]

    def main_nodes(self) -> list[bool]:
        """Which elements belong to the main text."""
        n = len(self.tag)
        chars, linked, tags, links, sums = [0] * n, [0] * n, [1] * n, [0] * n, [0.0] * n
        for node, text in self.pieces:
            chars[node] += len((text or "").strip())
        for k in range(n - 1, -1, -1):
            if self.tag[k] == "a":
                linked[k], links[k] = chars[k], links[k] + 1
            if k and self.use[k]:
                for column in (chars, linked, tags, links):
                    column[self.parent[k]] += column[k]
        everywhere = max(linked[0], 1) / max(chars[0], 1)
        density = [0.0] * n
        for k in range(n - 1, -1, -1):
            if chars[k] and self.use[k]:
                c, lc = chars[k], max(linked[k], 1)
                base = log(c / max(c - lc, 1) * lc + everywhere * c + e)
                density[k] = c / tags[k] * log(max(c / lc * tags[k] / max(links[k], 1), 1)) / log(base)
            if k:
                sums[self.parent[k]] += density[k]
        best = max(range(n), key=lambda k: (sums[k], -k))
        threshold, k = density[best], best
        while k > 0:
            k = self.parent[k]
            threshold = min(threshold, density[k])
        # The node with the largest sum below each node, itself included.
        top, article = list(range(n)), [0] * n
        for k in range(n - 1, 0, -1):
            if sums[top[k]] >= sums[top[self.parent[k]]]:
                top[self.parent[k]] = top[k]
        for k in range(1, n):
            article[k] = k if self.tag[k] in ARTICLES else article[self.parent[k]]
        main = [False] * n
        for k in range(n):
            if self.use[k] and chars[k] and density[k] >= threshold:
                main[article[top[k]] or top[k]] = True
        main = self._inherited(main)
        if article[best]:
            return self._with_heading(main, chars)
        menu = [self.tag[k] in BLOCKS and 2 * linked[k] > chars[k] for k in range(n)]
        return [own or not aside for own, aside in zip(main, self._inherited(menu))]

    def _with_heading(self, main: list[bool], chars: list[int]) -> list[bool]:
        """Add the last top heading before the main text, if that has none."""
        headings = [k for k, tag in enumerate(self.tag) if tag == "h1" and self.use[k] and chars[k]]
        before = [k for k in headings if k < main.index(True)]
        if before and not any(main[k] for k in headings):
            main[before[-1]] = True
            main = self._inherited(main)
        return main

    def text(self) -> str:
        main = self.main_nodes()
        kept = "".join("\n" if text is None else re.sub(r"\s", " ", text)
                       for node, text in self.pieces if main[node] or text is None)
        return "\n".join(block for line in kept.split("\n") if (block := " ".join(line.split())))


def main_text(source: Column) -> Column:
    """The main text of each whole page: one line for each block."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([Page(p.as_py() or "").text() for p in pages], pa.string())

    return extract(source)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
