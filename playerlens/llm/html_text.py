"""Main text of web pages, from parser events and the text-to-tag ratio of each line.

A page is read as a stream of tags and text and cut into lines at block tags. Navigation,
adverts, forms, scripts and reader comments are named as such by their tags, roles or class
names and never become lines. Lines with much text and few tags are content: their ratios are
smoothed with a Gaussian over neighbouring lines and split into two clusters. An element named
article or main that holds most of the upper cluster's text is the article. Other pages may
divide theirs unevenly, so there it is the smallest container with all of that text and the
headings around it. All lines of the article are kept, so short ones inside it stay; only lines
that are links go if they lie outside the part with most of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playerlens.session import ship_package

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article body div main section td".split())
OMITTED = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template "
    "textarea title".split())
CLOSING = (BLOCKS | OMITTED) - {"p"}        # their end tags also end containers left open inside
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OMITTED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
OMITTED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert(?:s|isement|ising)?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|"
    r"login|masthead|menu|modal|nav(?:bar|igation)?|newsletter|notices?|pager|pagination|popup|promo(?:tion)?|related|"
    r"replies|respond|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
# Class names that say what an element has or lacks, not what it is.
DESCRIBING_NAMES = re.compile(r"(?:^|[_-])(?:with|without|has|no|not|hide|show)[_-]|[_-]free$", re.IGNORECASE)
# Names that page builders also give to what surrounds the article. An element with another name
# is read only if it holds a main heading or next to all of the text.
LAYOUT_NAMES = frozenset("banner masthead notice notices promo promotion related share sharing sidebar social toolbar widget".split())
SPACE = re.compile(r"\s+")


def omitted_names(names: str) -> set[str]:
    """The words in class names and ids that mark an element as not part of the article."""
    if not OMITTED_NAMES.search(names):
        return set()
    return {found[0].strip(" \t\r\n\f_-").lower() for name in names.split() if not DESCRIBING_NAMES.search(name)
            for found in OMITTED_NAMES.finditer(name)}


class PageLines(HTMLParser):
    """Collects (text, tags, container, innermost tag around its end) for every line of a page."""

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self._kept = kept                   # named elements that are read all the same
        self._layouts = [0]                 # the named element around each such element
        self._places = [0]                  # the container around each of them
        self._unread: Counter[int] = Counter()   # characters left out for the innermost of them only
        self._likely = {0}                  # those whose name, or a main heading inside, speaks for an article
        self._plain: set[int] = set()       # those called by an omitted name and nothing else
        self._tags_open: Counter[str] = Counter()
        self.lines: list[tuple[str, int, int, str]] = []
        self.parents = {0: 0}               # of containers
        self.articles: set[int] = set()
        # tag, whether its content is omitted, container, named element around it if that is why
        self._open: list[tuple[str, bool, int, int]] = []
        self._text: list[str] = []
        self._last = ""                     # tag around the last text
        self._tags = 0

    def _here(self) -> tuple[bool, int, int]:
        return self._open[-1][1:] if self._open else (False, 0, 0)

    def main_layouts(self) -> frozenset[int]:
        """Forms and elements with omitted names that hold most of the page's text.

        On pages with an article, they must lie in it: a sidebar may be longer than a short article.
        """
        places = set(self.parents) if not self.articles else {
            container for container, article in self.nearest(self.articles | {0}).items() if article}
        likely = {0}                        # comments and the like count only if nothing else holds the text
        for element, around in enumerate(self._layouts):
            if around in likely and element in self._likely:
                likely.add(element)
        return self._holding(places, likely, 0.5) or self._holding(places, set(range(len(self._layouts))) - self._plain, 0.95)

    def _holding(self, places: set[int], elements: set[int], share: float) -> frozenset[int]:
        """Those of `elements` with more than a share of the text that lies in none or one of them."""
        sizes = Counter({element: size for element, size in self._unread.items() if element in elements})
        for element in range(len(self._layouts) - 1, 0, -1):
            sizes[self._layouts[element]] += sizes[element]
        total = sizes[0] + sum(len(text) for text, *_ in self.lines)
        return frozenset(element for element, size in sizes.items() if element and size > share * total and self._places[element] in places)

    def inside(self, container: int) -> list[bool]:
        """Whether each line lies in a container; 0 is the whole page."""
        found = {container}
        for child, parent in self.parents.items():
            if parent in found:
                found.add(child)
        return [own in found for _, _, own, _ in self.lines]

    def nearest(self, wanted: set[int]) -> dict[int, int]:
        """For every container the first of the `wanted` ones, 0 among them, from itself outwards."""
        found: dict[int, int] = {}
        for container, parent in self.parents.items():
            found[container] = container if container in wanted else found[parent]
        return found

    def break_line(self) -> None:
        text = SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            self.lines.append((text, self._tags, self._here()[1], self._last))
            self._tags = 0
        self._text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.break_line()
        elif tag == "br":
            self._text.append(" ")
        if tag in EMPTY:
            return
        if tag in BLOCKS:                   # a new block ends a paragraph that was left open
            while self._open and self._open[-1][0] not in BLOCKS and any(name == "p" for name, *_ in self._open[-8:]):
                self._close(len(self._open) - 1)
            if self._open and self._open[-1][0] == "p":
                self._close(len(self._open) - 1)
        omitted, container, layout = self._here()
        named = dict(attrs) if attrs else {}
        inside = self._tags_open["article"] or self._tags_open["main"]
        if tag in ("h1", "article", "main"):
            around = layout
            while around not in self._likely:
                self._likely.add(around)
                around = self._layouts[around]
        if not omitted or layout:
            if (tag in OMITTED or (tag == "header" and not inside) or "hidden" in named
                    or (named.get("role") or "").lower() in OMITTED_ROLES):
                omitted, layout = True, 0
            elif tag == "form" or (named and tag not in ("html", "body", "article", "main")):
                called = f"{named.get('class') or ''} {named.get('id') or ''}"
                names = {tag} if tag == "form" else omitted_names(called)
                if names:
                    self._layouts.append(layout)
                    self._places.append(container)
                    if names <= LAYOUT_NAMES:
                        self._likely.add(len(self._layouts) - 1)
                    if tag != "form" and names.issuperset(called.lower().split()):
                        self._plain.add(len(self._layouts) - 1)
                    if omitted or len(self._layouts) - 1 not in self._kept:
                        omitted, layout = True, len(self._layouts) - 1
        if tag in CONTAINERS:
            self.parents[len(self.parents)] = container
            container = len(self.parents) - 1
            if tag in ("article", "main") and not omitted:
                self.articles.add(container)
        self._open.append((tag, omitted, container, layout))
        self._tags_open[tag] += 1

    def _close(self, place: int) -> None:
        """End the open element at `place` and all inside it."""
        self._tags_open.subtract(tag for tag, *_ in self._open[place:])
        del self._open[place:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.break_line()
        if not self._tags_open[tag]:
            return
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] == tag:
                self._close(place)
                break
            if self._open[place][0] in CONTAINERS and (tag not in CLOSING):
                break                       # ends of paragraphs and inline tags do not close what lies around their container

    def handle_data(self, data: str) -> None:
        omitted, _, layout = self._here()
        if layout:
            self._unread[layout] += len(data.strip())
        if not omitted:
            self._text.append(data)
            if self._open and not data.isspace():
                self._last = self._open[-1][0]


def smoothed(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Gaussian mean over neighbouring lines; lines past the ends do not count."""
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach / width) ** 2 / 2)
    return (np.convolve(ratios, weights)[3:-3] / np.convolve(np.ones(len(ratios)), weights)[3:-3])


def content_threshold(values: np.ndarray) -> float:
    """Border between the two clusters of `values`; their common value if they are all equal."""
    low, high = values.min(), values.max()
    for _ in range(50):
        border = (low + high) / 2
        upper = values >= border
        if upper.all():
            return float(border)
        means = values[~upper].mean(), values[upper].mean()
        if means == (low, high):
            break
        low, high = means
    return float((low + high) / 2)


def read_page(html: str, kept: frozenset[int] = frozenset()) -> PageLines:
    page = PageLines(kept)
    page.feed(html)
    page.close()
    page.break_line()
    return page


def main_text(html: str) -> str:
    """The lines of the page's article, joined by line feeds; empty if the page has no text."""
    page = read_page(html)
    main = page.main_layouts()
    if main:
        page = read_page(html, main)
    if not page.lines:
        return ""
    sizes = np.array([len(text) for text, *_ in page.lines])
    ratios = smoothed(sizes / np.array([max(tags, 1) for _, tags, *_ in page.lines]))
    upper = ratios >= content_threshold(ratios)
    mass: Counter[int] = Counter()
    for (_, _, container, _), size, chosen in zip(page.lines, sizes.tolist(), upper, strict=True):
        mass[container] += size if chosen else 0
    for container in range(len(page.parents) - 1, 0, -1):      # containers come after those around them
        mass[page.parents[container]] += mass[container]
    del mass[0]
    total = int(sizes[upper].sum())
    best = [c for c in sorted(page.articles) if 2 * mass[c] > total][:1]
    if best:
        return "\n".join(text for (text, *_), own in zip(page.lines, page.inside(best[0]), strict=True) if own)
    core = max((c for c in mass if 2 * mass[c] > total), default=0)
    around, article = {0}, core
    while core and article:
        around.add(article)
        article = page.parents[article]
    content = [c for (_, _, c, tag), chosen in zip(page.lines, upper.tolist(), strict=True)
               if chosen or tag == "h1" or (tag in HEADINGS and c in around)]
    nearest = page.nearest(around)
    article = min(nearest[c] for c in {*content, core})
    return "\n".join(text for (text, _, _, tag), own, main in zip(
        page.lines, page.inside(article), page.inside(core), strict=True) if main or (own and tag != "a"))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of `pages` (page_id, url, html).

    Null or empty html gives an empty text. Each row is read alone, so repeated rows give equal
    results; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    kind = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        _extracted, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars bigint")
