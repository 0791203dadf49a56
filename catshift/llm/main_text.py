"""The main text of web pages by scoring the containers of their element tree.

Every paragraph passes points for its length and commas to the elements around it, fewer the
further out, and links discount them.  The best container and those of its siblings that hold
text of the same kind or few links make up the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from catshift.llm.storage import read_columns, store

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text stands in blocks of its own.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul"
    .split())
#: Elements that never hold article text.
DROPPED = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title".split())
#: Parts of class, id and role values that mark other page furniture.
FURNITURE = re.compile(
    r"(?<![a-z])(ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|share|sidebar|social|sponsor[a-z]*|"
    r"subscribe)(?![a-z])")
#: Those that also name sections of articles, as in related-work; there text decides.
DOUBTFUL = frozenset("menu related share social".split())
#: Characters from which a section of an article with such a name belongs to it.
ENOUGH_TEXT = 80
#: Share of linked characters up to which text beside the best container belongs to the article.
FEW_LINKS = 0.25
_ENDS_PARAGRAPH = BLOCKS - {"body", "html"}
_SPACES = re.compile(r"\s+")


class _Page(HTMLParser):
    """Reads a page into text blocks and the elements that hold them, however broken its tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.dropped, self.marks = [-1], ["html"], [False], [""]
        self.article = [-1]
        self.open = [0]
        self.open_tags = Counter(["html"])
        self.blocks: list[tuple[int, str, int]] = []
        self.text: list[str] = []
        self.linked = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def flush(self) -> None:
        if self.text:
            text = _SPACES.sub(" ", "".join(self.text)).strip()
            if text:
                holder = next(i for i in reversed(self.open) if self.tags[i] in BLOCKS)
                self.blocks.append((holder, text, min(self.linked, len(text))))
            self.text, self.linked = [], 0

    def close_up_to(self, place: int) -> None:
        if any(self.tags[i] in BLOCKS for i in self.open[place:]):
            self.flush()
        self.open_tags.subtract(self.tags[i] for i in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and len(self.open) > 1:
            return
        if tag in BLOCKS:
            self.flush()
        if tag in _ENDS_PARAGRAPH:
            ends = {"li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "tr": ("p", "td", "th", "tr"),
                    "td": ("p", "td", "th"), "th": ("p", "td", "th")}.get(tag, ("p",))
            for place in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[place]]
                if name in ends:
                    self.close_up_to(place)
                elif name in BLOCKS:
                    break
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        inside = self.open[-1]
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        article = self.article[inside]
        hidden = any(name == "hidden" for name, _ in attrs)
        self.parents.append(inside)
        self.tags.append(tag)
        marked = bool(marks and FURNITURE.search(marks))
        self.marks.append(marks if marked else "")
        self.article.append(len(self.tags) - 1 if tag in ("article", "main") else article)
        self.open_tags[tag] += 1
        self.dropped.append(self.dropped[inside] or tag in DROPPED or hidden or (tag == "header" and article < 0)
                            or (marked and tag not in BLOCKS))
        self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[place]] == tag:
                self.close_up_to(place)
                return

    def handle_data(self, data: str) -> None:
        if not self.dropped[self.open[-1]]:
            self.text.append(data)
            if any(self.tags[i] == "a" for i in self.open[-4:]):
                self.linked += len(data.strip())


def _worth(text: str) -> float:
    return 1 + text.count(",") + len(text) / 100


def _sums(page: _Page, blocks: list[tuple[int, float]]) -> list[float]:
    """For each element the sum over the ``blocks`` (element, number) in it.  Elements come after the
    one around them, so one pass from the last to the first is enough."""
    sums = [0.0] * len(page.tags)
    for element, number in blocks:
        sums[element] += number
    for element in range(len(sums) - 1, 0, -1):
        sums[page.parents[element]] += sums[element]
    return sums


def _only_furniture(marks: str) -> bool:
    """Whether one of the names says nothing else, as cookie-notice does and has-sidebar does not."""
    return any(FURNITURE.search(name) and not FURNITURE.sub("", name).strip("-_0123456789") for name in marks.split())


def _without_furniture(page: _Page) -> list[tuple[int, str, int]]:
    """The text blocks outside of elements whose class, id or role marks them as furniture.

    A mark that says something else too does not count on an element that holds most of the articles'
    text, or most of the page's text if it has no article, unless that is mostly links: wrappers are often
    named after what stands beside the text.  Nor does a doubtful one count on a longer section of an article with few links.
    """
    if not any(page.marks):
        return page.blocks
    counted = [(holder, _worth(text)) for holder, text, _ in page.blocks
               if page.article[holder] >= 0 and not page.marks[page.article[holder]]]
    held = _sums(page, counted or [(holder, _worth(text)) for holder, text, _ in page.blocks])
    size = _sums(page, [(holder, len(text)) for holder, text, _ in page.blocks])
    linked = _sums(page, [(holder, links) for holder, _, links in page.blocks])
    dropped = [False] * len(page.tags)
    for element, marks in enumerate(page.marks[1:], 1):
        dropped[element] = dropped[page.parents[element]]
        if marks and page.tags[element] not in ("body", "html") and not dropped[element]:
            section = (page.article[page.parents[element]] >= 0 and set(FURNITURE.findall(marks)) <= DOUBTFUL
                       and size[element] >= ENOUGH_TEXT and linked[element] <= FEW_LINKS * size[element])
            dropped[element] = _only_furniture(marks) or not (
                section or (2 * held[element] > held[0] and 2 * linked[element] <= size[element]))
    return [block for block in page.blocks if not dropped[block[0]]]


def extract_main_text(html: str) -> str:
    """The article of a page, its blocks in page order joined by line feeds; empty if none.

    Character references are decoded and white space inside a block becomes one space.
    """
    page = _Page()
    page.feed(html)
    page.close()
    page.flush()
    blocks = _without_furniture(page)
    if not blocks:
        return ""
    size = _sums(page, [(holder, len(text)) for holder, text, _ in blocks])
    linked = _sums(page, [(holder, links) for holder, _, links in blocks])
    own, passed = [0.0] * len(page.tags), [0.0] * len(page.tags)
    for holder, text, _ in blocks:
        own[holder] += _worth(text)
    score: dict[int, float] = {}
    for element in range(len(page.tags) - 1, -1, -1):
        # Text in a paragraph counts in full for the element around it, and half as much each step on.
        holds = page.tags[element] in ("div", "section", "article", "main", "td", "html", "body")
        points = passed[element] + (own[element] if holds else 0)
        if points:
            score[element] = points * (1 - linked[element] / size[element])
        if element:
            passed[page.parents[element]] += points / 2 + (0 if holds else own[element])
    best = max(score, key=lambda i: (score[i], -i))
    articles = [i for i in score if page.article[i] == i and page.article[page.parents[i]] < 0]
    if page.article[best] >= 0:
        best = page.article[best]
    elif 2 * sum(size[i] for i in articles) > size[0]:
        best = max(articles, key=lambda i: (score[i], -i))
    chosen, beside = {best}, -1
    if page.tags[best] != "main":
        beside = page.parents[best]
        alone = page.tags[best] == "article" and page.tags[beside] in ("body", "html")
        chosen |= {i for i, parent in enumerate(page.parents) if parent == beside and size[i]
                   and (page.tags[i] == "article" or not alone)
                   and (linked[i] <= FEW_LINKS * size[i] or score.get(i, 0) >= 0.2 * score[best])}
        beside = -1 if alone else beside
    kept, inside = [], {-1: False}
    for holder, text, links in blocks:
        trail, element = [], holder
        while element not in inside and element not in chosen:
            trail.append(element)
            element = page.parents[element]
        within = element in chosen or inside[element]
        inside.update(dict.fromkeys(trail, within))
        if within or (holder == beside and links <= FEW_LINKS * len(text)):
            kept.append(text)
    return "\n".join(kept)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (page_id, url, html).

    A null or empty page and one without an article have an empty text.  Repeated rows are read
    alike; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of an export folder."""
    return store(main_texts(read_columns(spark, tables_dir, "pages", "page_id", "url", "html")), "main-texts")
