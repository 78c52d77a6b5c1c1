"""Main text of web pages by line-block distribution.

A page is read as lines, one per block element. Markup that is never article
text (menus, scripts, forms, adverts, comments and so on) leaves blank lines.
Text lengths are summed over a sliding window of lines. The sum surges where an
article starts and dives to zero where it ends; the text between is kept.

``article`` and ``main`` elements are a hint about where to look: if they hold most
of the page's text, the rest of it weighs nothing, and if not, they don't.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from spendstate.llm.columns import add_columns

# Lines in the sliding window: a gap of this many blank lines ends a text.
WINDOW = 3
# A text counts as an article where its window sum reaches this many characters,
# or this share of the page's highest sum if that is more.
SURGE_CHARS = 80
SURGE_SHARE = 0.2

VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary "
    "table tbody tfoot thead tr ul".split()
)
NEVER_TEXT_TAGS = frozenset(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script select "
    "style svg template textarea title video".split()
)
NEVER_TEXT_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Words of class names and ids that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pagination pager popup promo promoted promotion related replies respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Layout flags such as "has-sidebar" describe a page, they do not mark furniture.
LAYOUT_FLAGS = ("has", "with", "no", "without")
WHOLE_PAGE_TAGS = frozenset(("html", "body", "main"))
MARKED_TEXT_TAGS = frozenset(("article", "main"))
# Elements of running text: "share-price" is no name of a share button there.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
HOLDER_TAGS = BLOCK_TAGS - TEXT_TAGS - {"li", "hr"}
# Text outside article elements is the main text if it is this many times as long.
OUTSIDE_WINS = 2


def _is_furniture(tag: str, attrs: list, inside: bool) -> bool:
    """Whether an element's attributes mark furniture; ``inside`` an article or not."""
    if tag in WHOLE_PAGE_TAGS:
        return False
    for name, value in attrs:
        if name == "hidden":
            return True
        if not value:
            continue
        if name == "role" and value.strip().lower() in NEVER_TEXT_ROLES:
            return True
        if name in ("class", "id"):
            for token in value.split():
                words = [w.lower() for w in NAME_WORDS.findall(token)]
                if not words or words[0] in LAYOUT_FLAGS or FURNITURE.isdisjoint(words):
                    continue
                if tag == "article" and not inside:
                    # The page's article may be named after what surrounds it.
                    if words[0] != "comment":
                        continue
                elif tag in TEXT_TAGS and not FURNITURE.issuperset(words):
                    continue
                return True
    return False


class _Lines(HTMLParser):
    """Reads a page into ``lines``: (text, inside an article element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.open: list[tuple[str, bool]] = []  # (tag, starts furniture)
        self.count: dict[str, int] = {}  # open elements by tag
        self.furniture = 0
        self.parts: list[str] = []
        self.dropped = False
        self.links = self.linked = 0
        # Numbers of the open elements that hold blocks.
        self.elements, self.holders = 0, [0]
        # The one that holds the last text, and the blank lines since then.
        self.holder: int | None = None
        self.blank = 0

    def _inside(self) -> bool:
        return any(self.count.get(tag) for tag in MARKED_TEXT_TAGS)

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_line()
            self._close_implied(tag)
        elif tag in ("br", "td", "th"):
            self._add(" ")
        if tag in VOID_TAGS:
            return
        furniture = tag in NEVER_TEXT_TAGS or (tag == "header" and not self._inside())
        furniture = furniture or (bool(attrs) and _is_furniture(tag, attrs, self._inside()))
        self.open.append((tag, furniture))
        if tag in HOLDER_TAGS:
            self.elements += 1
            self.holders.append(self.elements)
        self.count[tag] = self.count.get(tag, 0) + 1
        self.furniture += furniture
        self.links += tag == "a" and not self.furniture

    def handle_startendtag(self, tag, attrs):
        # An element like <svg/> is complete and has no text.
        if tag not in NEVER_TEXT_TAGS:
            self.handle_starttag(tag, attrs)

    def _close_implied(self, tag):
        """A block ends an open paragraph, a list item ends the item before it."""
        ends = ("p", "li") if tag == "li" else ("p",)
        if not any(self.count.get(name) for name in ends):
            return
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name in ends:
                self._close_to(at)
                if name == "li" or tag != "li":
                    return
            elif name in BLOCK_TAGS:
                return

    def _close_to(self, at):
        while len(self.open) > at:
            tag, furniture = self.open.pop()
            if tag in HOLDER_TAGS:
                self.holders.pop()
            self.count[tag] -= 1
            self.furniture -= furniture

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_line()
        if not self.count.get(tag):
            return  # a stray end tag
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close_to(at)
                return
            if self.open[at][0] in ("article", "main", "body") and tag not in BLOCK_TAGS:
                return  # a stray inline end tag closes nothing outside its article

    def handle_data(self, data):
        self._add(data)
        if self.count.get("a") and not self.furniture:
            self.linked += len(data)

    def _add(self, text: str):
        if self.furniture:
            self.dropped = self.dropped or not text.isspace()
        else:
            self.parts.append(text)

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def _end_line(self):
        if not self.parts and not self.dropped:
            return
        text, inside = " ".join("".join(self.parts).split()), self._inside()
        menu = self.links and self.linked >= 0.8 * len(text) and (self.links > 1 or self.count.get("li", 0) > 0)
        if text and (inside or not menu):
            holder = self.holders[-1]
            # Adverts and lists of links between blocks of one element don't end its text.
            if holder != self.holder or self.blank < WINDOW:
                self.lines += [("", False)] * self.blank
            self.lines.append((text, inside))
            self.holder, self.blank = holder, 0
        elif (text or self.dropped) and not inside:
            self.blank += 1
        self.parts, self.dropped = [], False
        self.links = self.linked = 0

    def finish(self):
        self.close()
        self._end_line()
        return self.lines


def text_between_surge_and_dive(lines: list[str]) -> list[str]:
    """The lines from the first text whose window sum surges high enough to the last.

    A text is a run of lines without ``WINDOW`` blank lines in a row. Short ones
    between two that surge belong to the article.
    """
    runs, blank = [[]], 0
    for line in lines:
        blank = 0 if line else blank + 1
        if blank >= WINDOW:
            if runs[-1]:
                runs.append([])
        else:
            runs[-1].append(line)
    peaks = []
    for run in runs:
        lengths = [len(line) for line in run]
        peaks.append(max((sum(lengths[i : i + WINDOW]) for i in range(len(lengths))), default=0))
    highest = max(peaks)
    surge = min(highest, max(SURGE_CHARS, SURGE_SHARE * highest))
    high = [at for at, peak in enumerate(peaks) if peak and peak >= surge]
    return [line for run in runs[high[0] : high[-1] + 1] for line in run if line] if high else []


def extract_text(html: str | None) -> str:
    """Main text of one page: its blocks joined by newlines, or ``""`` if it has none."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    lines = parser.finish()
    marked, outside = (sum(len(text) for text, inside in lines if inside == hinted) for hinted in (True, False))
    if marked:
        # What lies around the main text weighs nothing.
        chosen = marked * OUTSIDE_WINS >= outside
        lines = [(text if inside == chosen else "", inside) for text, inside in lines]
    return "\n".join(text_between_surge_and_dive([text for text, _ in lines]))


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` (main text) and ``n_chars`` (its code points).

    The ``html`` column is replaced by the two new ones. A null, empty or
    furniture-only page gets an empty text. Every row is kept.
    """

    def compute():
        def columns(values):
            texts = [extract_text(v) for v in values.to_pylist()]
            return texts, [len(t) for t in texts]

        return columns

    found = add_columns(pages, html, "text string, n_chars bigint", compute)
    return found.drop(html) if html != "text" else found
