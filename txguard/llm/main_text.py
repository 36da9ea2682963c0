"""Takes the main text out of web pages by text-to-tag ratios.

A page is read as a stream of parser events and cut into lines, one for each block
of text. A line's ratio is its characters for each tag in it. The ratios are smoothed
with a Gaussian, so that a short line between long ones counts as one of them, and
lines above a threshold (the spread of the ratios, or half their mean if that is
less) are content. Articles that together hold most of the content are all taken whole.
Other pages give the innermost container around all content lines, whatever their share of
the text; lines that are mostly links don't widen it. It is taken from the first to the
last content line and on at both ends, up to a list of links.

Menus, sidebars, forms, notices, adverts, reader comments and the page's header and
footer are left out by their tags and class names, and so are scripts and styles. Forms,
asides and elements marked by a class name alone stay if they hold more than half of the
page's text, comments aside, and no article stands outside them: then they wrap the page.
Null, empty and text-free pages give an empty text. Unclosed tags are closed where
the next block begins; a tag that the end of a page cuts off is dropped.
"""

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split())
_CONTAINERS = frozenset("article main section div body td".split())
_ARTICLES = frozenset(["article", "main"])
_LEFT_OUT = frozenset("""script style noscript template head title nav aside footer form button select textarea iframe
    svg canvas object menu dialog""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What may turn out to wrap the whole page.
_WRAPPERS = frozenset("form aside dialog".split())
#: Parts of class names and ids that mark what is no main text.
_NAMES = frozenset("""ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup
    modal newsletter menu nav navbar navigation breadcrumb breadcrumbs sidebar related share social footer masthead""".split())
_COMMENTS = frozenset("comment comments disqus respond".split())
#: With these, a class name tells of the page's state or layout: has-sidebar, comments-open.
_STATES = frozenset("has no with without is show hide open opened closed on off enabled disabled active".split())
_SPREAD = 2.0


def _marks(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether class names or an id mark an element as no main text, and as comments."""
    if tag in ("html", "body", *_ARTICLES):
        return False, False
    names = [set(re.split("[_-]+", name.lower())) for key, value in attrs if key in ("class", "id", "role") and value
             for name in value.split()]
    parts = set().union(*(name for name in names if not name & _STATES))
    return bool(parts & (_NAMES | _COMMENTS)), bool(parts & _COMMENTS)


class _Lines(HTMLParser):
    """Collects (text, tags, containers around it, whether it is mostly links) of each block of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...], bool]] = []
        #: Tag, whether it hides its text, and whether it only does so unless it wraps the page.
        self.open: list[tuple[str, bool, bool]] = []
        #: For each element that may wrap the page: the one around it, and whether it holds comments.
        self.wrappers: list[tuple[int, bool]] = []
        self.inside = [-1]
        self.wrapper_of: list[int] = []
        self.article_outside = False
        self.around: list[int] = []
        self.kinds: list[str] = []
        self.text: list[str] = []
        self.tags = self.hidden = self.linked = 0
        self.in_link = False

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, tuple(self.around), 2 * self.linked > len(text.replace(" ", ""))))
            self.wrapper_of.append(self.inside[-1])
        self.text, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        if tag == "br":
            self.text.append("\n")
        if tag in _VOID:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        inside = any(self.kinds[i] in _ARTICLES for i in self.around)
        marked, comments = _marks(tag, attrs)
        hide = tag in _LEFT_OUT or tag == "header" and not inside or marked
        wraps = hide and tag in _BLOCKS | _WRAPPERS and (tag in _WRAPPERS or tag not in _LEFT_OUT and tag != "header")
        if tag in _ARTICLES and not self.hidden and self.inside[-1] < 0:
            self.article_outside = True
        if hide or tag in _CONTAINERS or self.hidden or tag in _BLOCKS:
            self.open.append((tag, hide and not wraps, wraps))
            self.hidden += hide and not wraps
            if wraps:
                around = self.inside[-1]
                self.wrappers.append((around, comments or around >= 0 and self.wrappers[around][1]))
                self.inside.append(len(self.wrappers) - 1)
            if tag in _CONTAINERS:
                self.around.append(len(self.kinds))
                self.kinds.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "a":
            self.in_link = False
        if any(tag == name for name, *_ in self.open):
            while True:
                name, hide, wraps = self.open.pop()
                self.hidden -= hide
                if wraps:
                    self.inside.pop()
                if name in _CONTAINERS:
                    self.around.pop()
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.in_link:
                self.linked += len("".join(data.split()))

    def shown(self) -> list[tuple[str, int, tuple[int, ...], bool]]:
        """The lines that no element around them hides."""
        held = [0] * (len(self.wrappers) + 1)  # the last one is for text outside
        for (text, *_), wrapper in zip(self.lines, self.wrapper_of):
            held[wrapper] += len(text)
        half = (held[-1] + sum(n for n, (_, comments) in zip(held, self.wrappers) if not comments)) / 2
        wraps = [False] * len(self.wrappers) + [True]
        for i in reversed(range(len(self.wrappers))):
            around, comments = self.wrappers[i]
            wraps[i] = held[i] > half and not comments and not self.article_outside
            held[around] += held[i] * wraps[i]
        for i, (around, _) in enumerate(self.wrappers):
            wraps[i] &= wraps[around]
        return [line for line, wrapper in zip(self.lines, self.wrapper_of) if wraps[wrapper]]


def _content(ratios: np.ndarray) -> np.ndarray:
    """Which lines are content, by their smoothed ratios."""
    reach = np.arange(-4, 5)
    kernel = np.exp(-((reach / _SPREAD) ** 2) / 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)[4:-4]
    smooth = np.convolve(ratios, kernel)[4:-4] / weights
    return smooth >= min(smooth.std(), smooth.mean() / 2)


def _around_content(lines: list[tuple[str, int, tuple[int, ...], bool]], content: list[int],
                    densest: int | None) -> tuple[int | None, int, int]:
    """The container of all content lines, ``densest`` at least, and the first and last line to take of it."""
    texts = [i for i in content if not lines[i][3]] or content
    region = max(set.intersection(*(set(lines[i][2]) for i in texts)), default=None)
    region = None if region is None or densest is None else min(region, densest)
    inside = [i for i, line in enumerate(lines) if region is None or region in line[2]]
    # Links right beside text, like a list of sources, belong to it; those in a box of their own are a menu.
    boxes = {lines[i][2][-1:] for i in texts}
    known = [i for i in content if lines[i][2][-1:] in boxes]
    ends = []
    for end, step in ((min(known), -1), (max(known), 1)):
        links = 0
        for i in [i for i in inside if (i - end) * step > 0][::step]:
            links = links + 1 if lines[i][3] else 0
            if links > 1:
                break
            if not links:
                end = i
        ends.append(end)
    return region, ends[0], ends[1]


def main_text(html: str | None) -> str:
    """The main text of a page, one line for each block."""
    html = html or ""
    cut = html.rfind("<")
    if cut >= 0 and ">" not in html[cut:] and re.match(r"</?[a-zA-Z]|<!|<$|</$", html[cut: cut + 3]):
        html = html[:cut]
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.shown()
    if not lines:
        return ""
    content = np.flatnonzero(_content(np.array([len(text) / max(tags, 1) for text, tags, *_ in lines], dtype=float))).tolist()
    # The outermost article or main element around each line.
    article = [next((box for box in line[2] if page.kinds[box] in _ARTICLES), None) for line in lines]
    whole = sum(len(lines[i][0]) for i in content)
    if 2 * sum(len(lines[i][0]) for i in content if article[i] is not None) >= whole:
        return "\n".join(line[0] for line, box in zip(lines, article) if box is not None)
    mass: dict[int, int] = {}
    for i in content:
        for box in lines[i][2]:
            mass[box] = mass.get(box, 0) + len(lines[i][0])
    densest = max((box for box, chars in mass.items() if chars >= 0.9 * whole), default=None)
    region, first, last = _around_content(lines, content, densest)
    return "\n".join(text for i, (text, _, around, _) in enumerate(lines)
                     if first <= i <= last and (region is None or region in around))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and ``n_chars``, its length, of each row of ``pages`` (page_id, url, html)."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    rows = pages.select("page_id", "url", "html").mapInArrow(extract, f"{kinds}, text string")
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
