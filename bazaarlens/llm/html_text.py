"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped first: each block element becomes one line, and whatever is
declared as something else than the article (menus, page headers, footers, side
bars, notices, adverts, forms, scripts, reader comments) is left out. A block
around the whole article is looked into, whatever it is called. Text lengths
are then summed over a sliding window of lines. Where the sum first surges, the
text begins; where it dives to nothing after the last surge, the text ends; all
lines between are kept. Text in links weighs nothing, as menus consist of it. If
the page marks its article, lines outside it weigh nothing and all text inside
it does.

The time grows in proportion to the page's length.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
SURGE = 120

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
# Elements whose content is not markup.
_RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title"}
# Elements that never belong to an article's text.
_ASIDE = {"head", "nav", "aside", "footer", "form", "select", "button", "dialog", "menu", "object"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that the next block ends when their own end tag is missing.
_OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Names in class, id or role that mark a block as something else than the article. Words of the
# second kind may stand beside them (main-menu, comments-area); any other word gives another meaning (has-sidebar).
_OTHER = ("nav navbar navigation menu breadcrumb breadcrumbs masthead banner footer sidebar complementary contentinfo "
          "ad ads advert adverts advertisement sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert popup "
          "modal newsletter subscribe subscription comment comments commentlist respond replies disqus share sharing social "
          "related recommended login signup search widget toolbar pagination pager skip")
_BESIDE = ("site page main primary secondary global top bottom left right upper lower inner outer header user reader post posts "
           "article articles entry blog area bar block box button buttons column container content form icon icons inline item items "
           "link links list module overlay panel section slot stories text thread to unit wrap wrapper")
_OTHER_WORDS, _BESIDE_WORDS = set(_OTHER.split()), set(_BESIDE.split())
_HEADER_WORDS = {"header", "topbar"}
_COMMENT_WORDS = {"comment", "comments", "commentlist", "respond", "replies", "disqus"}
_ARTICLE = re.compile(r"<(?:article|main)(?=[\s>/])")
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|head)(?=[\s>/]).*?(?:</\1\s*>|\Z)|<[^<>]*>", re.DOTALL)


def _called(names: str, words: set[str]) -> bool:
    """Whether one of the names consists of ``words``, numbers and words that may stand beside them."""
    for name in re.split(r"[\s\"']+", names.lower()):
        parts = [part for part in re.split("[_-]+", name) if part and not part.isdigit()]
        if not words.isdisjoint(parts) and all(part in words or part in _OTHER_WORDS or part in _BESIDE_WORDS for part in parts):
            return True
    return False


class _Outline:
    """Where the elements of a page in lower case end, and how much text lies between two places."""

    def __init__(self, lower: str) -> None:
        self.lower = lower
        self.articles = [tag.start() for tag in _ARTICLE.finditer(lower)]
        self._ends: dict[str, tuple[dict[int, int], int]] = {}

    def _tags(self, name: str) -> tuple[dict[int, int], int]:
        """For elements called ``name``: the end by the place of the start tag, and the place of the last end tag."""
        if name not in self._ends:
            ends, open_ones, last = {}, [], -1
            for tag in re.finditer(rf"<(/?){re.escape(name)}(?=[\s>/])", self.lower):
                if not tag[1]:
                    open_ones.append(tag.start())
                else:
                    last = tag.start()
                    if open_ones:
                        ends[open_ones.pop()] = last
            self._ends[name] = ends, last
        return self._ends[name]

    def ends(self, name: str, at: int) -> bool:
        """Whether an end tag called ``name`` follows."""
        return self._tags(name)[1] >= at

    @cached_property
    def _text(self) -> tuple[list[int], list[int]]:
        places, sizes, at = [0], [0], 0
        for tag in _MARKUP.finditer(self.lower):
            sizes.append(sizes[-1] + sum(map(len, self.lower[at:tag.start()].split())))
            at = tag.end()
            places.append(tag.start())
        places.append(len(self.lower))
        sizes.append(sizes[-1] + sum(map(len, self.lower[at:].split())))
        return places, sizes

    def _text_before(self, at: int) -> int:
        places, sizes = self._text
        return sizes[min(bisect_left(places, at), len(sizes) - 1)]

    def holds_article(self, name: str, start: int) -> bool:
        """Whether the element that starts there holds all articles of the page or, if none is marked, most of its text."""
        if self.articles and self.articles[0] < start:
            return False
        end = self._tags(name)[0].get(start, len(self.lower))
        if self.articles:
            return self.articles[-1] < end
        return 2 * (self._text_before(end) - self._text_before(start)) > self._text[1][-1]


def _lines(page: str) -> tuple[list[tuple[str, int, bool]], bool]:
    """(text, length outside links, inside the article) of each line, and whether an article is marked."""
    lines: list[tuple[str, int, bool]] = []
    line: list[str] = []
    plain = 0
    article = links = at = 0
    marked = False
    lower = re.sub("[A-Z]+", lambda run: run[0].lower(), page)  # as long as the page, whatever its letters
    outline = _Outline(lower)
    last_close = page.rfind(">")
    skipped, depth = "", 0

    def end_line() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            lines.append((text, plain, article > 0))
        line.clear()
        plain = 0

    while at < len(page):
        start = page.find("<", at)
        if start != at and not skipped:
            text = page[at:start if start >= 0 else len(page)]
            line.append(text)
            plain += 0 if links else len(text.strip())
        if start < 0:
            break
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        if page.startswith(("<!", "<?"), start):
            end = page.find(">", start)
            at = end + 1 if end >= 0 else len(page)
            continue
        tag = start < last_close and (_TAG.match(page, start) or _LOOSE_TAG.match(page, start))
        if not tag:
            if not skipped:
                line.append("<")
                plain += 0 if links else 1
            at = start + 1
            continue
        at = tag.end()
        closing, name, attributes = bool(tag[1]), tag[2].lower(), tag[3]
        if name in _RAW and not closing and not attributes.endswith("/"):
            end = lower.find("</" + name, at)
            close = page.find(">", end) if end >= 0 else -1
            at = close + 1 if close >= 0 else len(page)
            continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            if depth <= 0 or skipped in _OPEN_ENDED and name not in _INLINE and name != "br":
                ended = skipped
                skipped = ""
                if closing and name == ended:
                    continue
            else:
                continue
        if name == "a":
            links = 0 if closing else 1
        if name in _INLINE:
            continue
        if name == "br":
            line.append(" ")
            continue
        end_line()
        links = 0
        if closing:
            article = max(0, article - (name in ("article", "main")))
            continue
        if name in _VOID or name in ("html", "body"):
            continue
        names = " ".join(_NAMES.findall(attributes)) if attributes else ""
        other = (name in _ASIDE or _called(names, _OTHER_WORDS) or attributes and _HIDDEN.search(attributes)
                 or not article and (name == "header" or _called(names, _HEADER_WORDS)))
        if (other and (name in _OPEN_ENDED or outline.ends(name, at))
                and (_called(names, _COMMENT_WORDS) or not outline.holds_article(name, start))):
            skipped, depth = name, 1
        elif name in ("article", "main"):
            article += 1
            marked = True
    end_line()
    return lines, marked and any(inside for _, _, inside in lines)


def main_text(page: str) -> str:
    """The article's text: blocks in page order, joined by one space."""
    lines, marked = _lines(page)
    if marked:
        sizes = [len(text) if inside else 0 for text, _, inside in lines]
    else:
        sizes = [size for _, size, _ in lines]
    sums = [sum(sizes[n:n + WINDOW]) for n in range(len(sizes))]
    surge = min(SURGE, max(sums, default=0) / 2)
    runs, run, risen = [], [], False
    for n, (size, ahead) in enumerate(zip([*sizes, 0], [*sums, 0], strict=True)):
        if size:
            run.append(n)
            risen = risen or ahead >= surge
        elif not ahead:  # a dive: this line and those after it hold no text
            runs += run if risen else []
            run, risen = [], False
    return " ".join(text for text, _, inside in lines[runs[0]:runs[-1] + 1] if inside or not marked) if runs else ""


def extract(page: str = "html") -> Column:
    """Main text of the pages in a string column; null and empty pages give the empty text."""

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(value.as_py() or "") for value in column], pa.string())

    return extracted(F.col(page))
