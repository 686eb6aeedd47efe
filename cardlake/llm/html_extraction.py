"""Extract the main text of web pages using line-block text density.

Stripping the markup produces a list of lines in which layout and boilerplate are blank. The sliding-window sum of
line lengths rises sharply where the article begins and drops to zero where it ends.
Lines are delimited by block elements rather than source line breaks, so minified pages behave the same.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cardlake.llm.arrays import find_run_slices

# HTML tags grouped by role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
CONTROL_TAGS = set("button datalist label select textarea".split())
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
PARAGRAPH_TAGS = set(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split()
)
CONTAINER_TAGS = set(
    "article blockquote body center details div dl fieldset figure main ol section table tr ul".split()
)
BLOCK_TAGS = BOILERPLATE_TAGS | PARAGRAPH_TAGS | CONTAINER_TAGS
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Common class, id and role values that identify boilerplate, page state and article content.
BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
STATE_NAME_PATTERN = re.compile(r"(category|has|is|no|tag|with)[-_]")
ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|main|post|story)([-_]*(body|content|text))?", re.IGNORECASE
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

PAGE, MAIN, ARTICLE = range(3)
WINDOW_LINES = 3
LINK_DENSITY_THRESHOLD = 0.6
SERIES_RATIO_THRESHOLD = 0.5


def with_main_text(pages: DataFrame, min_text_ratio: float = 0.35) -> DataFrame:
    """Add ``text``: the article blocks extracted from ``html``, in order and joined by single spaces.

    A region is a run of non-zero windows. It is a candidate if it has at least ``min_text_ratio`` times the text of
    the largest region. Later candidates extend the article if their layout matches that of its first region.

    Null, empty or boilerplate-only HTML produces empty text. Malformed markup is parsed leniently, pages are never
    truncated, and every row is processed independently, including duplicates.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (
                extract_main_text(html.as_py() or "", min_text_ratio)
                for html in html_batch
            ),
            pa.string(),
        )

    return pages.withColumn("text", extract("html"))


def extract_main_text(html: str, min_text_ratio: float) -> str:
    """Return the text from the start of the article's first region to the end of its last."""
    lines = _HtmlLineParser().lines_of(html)
    if not any(lines):
        return ""
    # Window i ends at line i, so each run of non-zero windows starts at its first non-blank line.
    window_sums = np.convolve(
        [len(line.text) if line else 0 for line in lines], np.ones(WINDOW_LINES, int)
    )
    spans = [
        span for span in find_run_slices(window_sums > 0) if window_sums[span.start]
    ]
    regions = [list(filter(None, lines[span])) for span in spans]
    scores = np.array([window_sums[span].sum() for span in spans])
    candidates = np.flatnonzero(scores >= min_text_ratio * scores.max())
    # Reader comments can be longer than the article but come after it, so prefer the first region with a headline.
    headline_indices = (
        i
        for i, region in enumerate(regions)
        if any(line.is_headline for line in region[:-1])
    )
    first = next(
        (i for i in headline_indices if scores[i] >= min_text_ratio**2 * scores.max()),
        candidates[0],
    )
    last = max(
        [
            first,
            *(
                i
                for i in candidates
                if _get_dominant_layout(regions[i])
                == _get_dominant_layout(regions[first])
            ),
        ]
    )
    return " ".join(
        line.text for region in regions[first : last + 1] for line in region
    )


@dataclass
class _Line:
    text: str
    blanks_before: int
    zone: int
    is_links: bool
    is_headline: bool
    layout: tuple[str, int]


@dataclass
class _Element:
    tag: str
    hidden_by: str | None
    zone: int
    block_depth: int
    first_line: int = 0
    chars_before: int = 0
    kind: str = ""
    children: dict[str, list[int]] = field(default_factory=dict)


class _HtmlLineParser(HTMLParser):
    """Parse one page into lines. A line's zone records whether it is marked up as main content or an article."""

    def __init__(self):
        super().__init__()
        self._open = [_Element("", None, PAGE, 0)]
        self._open_tags: Counter[str] = Counter()
        self._lines: list[_Line] = []
        self._pieces: list[str] = []
        self._chars = self._link_chars = self._blanks = 0

    def lines_of(self, html: str) -> list[_Line | None]:
        """Return the page's lines, with ``None`` for blank lines, link menus and lines outside the content zone."""
        # Browsers treat marked sections as comments, whereas HTMLParser would reject a malformed one.
        self.feed(html.lstrip("\ufeff").replace("<![", "<! ["))
        self.close()
        self._close_from(1)
        self._end_line()
        prose = [line for line in self._lines if not line.is_links]
        headline_zones = [
            line.zone
            for line, next_line in zip(prose, prose[1:])
            if line.is_headline and line.zone == next_line.zone
        ]
        zone = max(headline_zones, default=PAGE) or max(
            (line.zone for line in prose), default=PAGE
        )
        padded_lines = []
        for line in self._lines:
            is_content = line.zone >= zone and (
                zone == ARTICLE or line.is_headline or not line.is_links
            )
            padded_lines += [None] * min(line.blanks_before, WINDOW_LINES) + [
                line if is_content else None
            ]
        return padded_lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        block = self._open[self._open[-1].block_depth]
        if tag in BLOCK_TAGS and (
            block.tag == "p" or tag in IMPLICITLY_CLOSED_BY.get(block.tag, ())
        ):
            self._close_from(block.block_depth)
        parent = self._open[-1]
        attributes = dict(attrs)
        hidden_by, zone = _classify_element(tag, attributes, parent)
        if tag in BLOCK_TAGS:
            self._end_line()
            self._blanks += _count_margin_lines(tag, zone, parent)
        depth = len(self._open) if tag in BLOCK_TAGS else parent.block_depth
        kind = (
            tag
            if tag == "p" or not attributes.get("class")
            else f"{tag}.{attributes['class']}"
        )
        self._open.append(
            _Element(tag, hidden_by, zone, depth, len(self._lines), self._chars, kind)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_from(
                next(
                    depth
                    for depth in range(len(self._open))[::-1]
                    if self._open[depth].tag == tag
                )
            )
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden_by:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            parent, element = self._open[-2:]
            if element.tag in BLOCK_TAGS:
                self._end_line()
                self._blanks += _count_margin_lines(element.tag, element.zone, parent)
                if element.zone == PAGE and self._chars > element.chars_before:
                    self._note_series(element, self._open[parent.block_depth])
            self._open_tags[self._open.pop().tag] -= 1

    def _note_series(self, block: _Element, parent: _Element) -> None:
        """Record a closed block's size on its parent, and isolate it if it mostly consists of same-kind children."""
        block_chars = self._chars - block.chars_before
        # Classless wrappers around several blocks look the same regardless of content, so they do not form a series.
        if (
            block.kind not in ("div", "td", "tr")
            or len(self._lines) == block.first_line + 1
        ):
            parent.children.setdefault(block.kind, []).append(block_chars)
        series_chars = max(
            (sum(sizes) for sizes in block.children.values() if len(sizes) > 1),
            default=0,
        )
        if series_chars >= SERIES_RATIO_THRESHOLD * block_chars or (
            block.tag != "body" and {"h1", "p"} <= block.children.keys()
        ):
            self._set_off(block.first_line)

    def _set_off(self, start: int) -> None:
        """Merge a series of similar blocks, such as paragraphs or comments, into one region padded by blank lines."""
        start -= start > 0 and self._lines[start - 1].is_headline
        for line in self._lines[start:]:
            line.blanks_before = 0
        self._lines[start].blanks_before = WINDOW_LINES
        self._blanks += WINDOW_LINES

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._open[self._open[-1].block_depth]
            is_links = self._link_chars > LINK_DENSITY_THRESHOLD * len(text)
            layout = block.kind, block.block_depth
            self._lines.append(
                _Line(
                    text,
                    self._blanks,
                    block.zone,
                    is_links,
                    self._open_tags["h1"] > 0,
                    layout,
                )
            )
            self._chars, self._blanks = self._chars + len(text), 0
        self._pieces, self._link_chars = [], 0


def _get_dominant_layout(lines: list[_Line]) -> tuple[str, int]:
    """Return the kind and depth of the block containing the longest line."""
    return max(lines, key=lambda line: len(line.text)).layout


def _count_margin_lines(tag: str, zone: int, parent: _Element) -> int:
    """Return the number of blank lines a block tag adds. Layout and ads inside a content zone add none."""
    if zone != parent.zone:
        return WINDOW_LINES
    return int(zone == PAGE and tag not in PARAGRAPH_TAGS)


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> tuple[str | None, int]:
    """Return the tag that hides the element's text (or ``None``) and the element's zone."""
    names = [
        name
        for key in ("class", "id", "role", "itemprop")
        for name in (attributes.get(key) or "").split()
    ]
    is_main = (
        tag == "main"
        or tag in CONTAINER_TAGS
        and tag != "body"
        and any(map(ARTICLE_NAME_PATTERN.fullmatch, names))
    )
    zone = max(parent.zone, ARTICLE if tag == "article" else MAIN if is_main else PAGE)
    # Some sites wrap the whole page in a form, or in a layout element that is named after its sidebar.
    overrides_hidden = (
        parent.hidden_by == "form"
        and zone > parent.zone
        or parent.hidden_by == "div"
        and tag == "main"
    )
    if parent.hidden_by and not overrides_hidden:
        return parent.hidden_by, zone
    tokens = {
        token.lower()
        for name in names
        if not STATE_NAME_PATTERN.match(name)
        for token in NAME_TOKEN_PATTERN.findall(name)
    }
    is_hidden = (
        tag in INVISIBLE_TAGS
        or tag in CONTROL_TAGS
        or (tag in BOILERPLATE_TAGS and (tag, zone) != ("header", ARTICLE))
        or (
            tag not in ("html", "body", "main")
            and not tokens.isdisjoint(BOILERPLATE_KEYWORDS)
        )
        or "hidden" in attributes
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    return tag if is_hidden else None, zone
