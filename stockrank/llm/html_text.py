"""Main text of web pages by the distribution of text over their lines."""
from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BREAKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.S | re.I)
#: Elements whose content is not text of the page.
UNSEEN = {"noscript", "template", "title", "svg", "iframe", "object", "button", "select", "textarea"}
TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>")
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Elements, and words in class, id or role, that mark what is not part of an article.
SIDE_ELEMENTS = {"nav", "header", "footer", "aside", "dialog"}
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer footer header masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted promotion related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
LABELLED = {"article", "details", "div", "dl", "fieldset", "figure", "li", "ol", "p", "section", "span", "table", "td", "ul"}
#: Elements that hold several blocks; the text of a page mostly fills one of them.
BOXES = {"article", "div", "main", "section", "td"}
WIDTH = 3
SURGE = 80
#: Marked text counts as the page's own if it is so many times as long as all unmarked text.
MOST = 4


class Line(NamedTuple):
    """Text of a block, the length of its text outside links, its outermost article (0: none), innermost marked part and innermost box."""

    text: str
    solid: int
    article: int
    part: int
    box: int


def _marked(name: str, attributes: str) -> bool:
    if name == "form":
        return True
    if not attributes or name not in LABELLED:
        return False
    words = {w for m in LABEL.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower())}
    return bool(words & SIDE_WORDS)


def _unseen(tags: list[re.Match[str]]) -> dict[int, int]:
    """For each tag that opens an unseen element, the tag that closes it. Elements that are never closed are left out."""
    ends, opened = {}, {name: [] for name in UNSEEN}
    for i, tag in enumerate(tags):
        if (name := tag[2].lower()) in UNSEEN:
            if not tag[1]:
                if not tag[3].endswith("/"):
                    opened[name].append(i)
            elif opened[name]:
                ends[opened[name].pop()] = i
    return ends


def _lines(page: str) -> tuple[list[Line], list[int], dict[int, int], list[int]]:
    """All lines outside side elements; for each marked part and each box the one around it; for each article the part around it."""
    # Behind the last ">" no tag is complete; one that begins there never ends, and is left out with what follows.
    whole = page.rfind(">") + 1
    page = RAW.sub(" ", page[:whole] + re.split(r"<[a-zA-Z/!?]", page[whole:], maxsplit=1)[0])
    tags = list(TAG.finditer(page))
    ends = _unseen(tags)
    lines: list[Line] = []
    text, solid, links, at, until = [], 0, 0, 0, -1
    # Open elements with the article, marked part, side element (0 or 1) and box that held before them.
    inside: list[tuple[str, int, int, int, int]] = []
    opened: Counter[str] = Counter()
    article = part = side = box = 0
    around, homes, boxes = [0], {}, [0]

    def end_line() -> None:
        nonlocal text, solid
        if not side and (line := " ".join(html.unescape("".join(text)).split())):
            lines.append(Line(line, solid, article, part, box))
        text, solid = [], 0

    def close(name: str) -> None:
        nonlocal article, part, side, box
        while opened[name]:
            last, *before = inside.pop()
            opened[last] -= 1
            if before != [article, part, side, box]:
                end_line()
                article, part, side, box = before
            if last == name:
                break

    for i, tag in enumerate([*tags, None]):
        if i > until:
            piece = page[at : tag.start() if tag else len(page)]
            text.append(piece)
            solid += 0 if links else len(piece.strip())
        if tag is None:
            break
        at = tag.end()
        if i <= until:
            continue
        closing, name, attributes = tag[1] == "/", tag[2].lower(), tag[3]
        if i in ends:
            until = ends[i]
            continue
        if name in BREAKS:
            end_line()
            links = 0
            if not closing and inside and inside[-1][0] == "p":
                close("p")
            if not closing and name == "li" and inside and inside[-1][0] == "li":
                close("li")
        elif name == "br":
            text.append(" ")
        elif name == "a":
            links = 0 if closing else 1
        if closing:
            close(name)
        elif (name in BREAKS or name == "span") and name != "hr" and not attributes.endswith("/"):
            if name in ("article", "main"):
                while opened["nav"] or opened["header"]:  # they were never closed
                    close("nav" if opened["nav"] else "header")
            inside.append((name, article, part, side, box))
            opened[name] += 1
            if name in BOXES:
                boxes.append(box)
                box = len(boxes) - 1
            # An article's own header holds its title.
            if name in SIDE_ELEMENTS and not (name == "header" and article) or name in LABELLED and HIDDEN.search(attributes):
                end_line()
                side = 1
            elif not side and _marked(name, attributes):
                end_line()
                around.append(part)
                part = len(around) - 1
            elif not article and not side and name in ("article", "main"):
                article = len(homes) + 1
                homes[article] = part
    end_line()
    return lines, around, homes, boxes


def _own(lines: list[Line], around: list[int], homes: dict[int, int]) -> list[Line]:
    """Lines outside marked parts, and those of a marked part that holds the page's article or nearly all its text."""
    sizes: Counter[int] = Counter()
    articles: Counter[int] = Counter()
    for line in lines:
        sizes[line.part] += line.solid
        if line.article and homes[line.article] == line.part:
            articles[line.part] += line.solid
    kept = {0}
    for part, size in sizes.most_common():
        if part and (size > MOST * sizes[0] or articles[part] > sizes[0] and not articles[0]):
            while part:
                kept.add(part)
                part = around[part]
            break
    return [line for line in lines if line.part in kept]


def _box_of(lines: list[Line], dense: np.ndarray, boxes: list[int]) -> np.ndarray:
    """All lines of the smallest box that holds the dense ones.

    Where only the page itself does, its menus may stand beside the text: then
    lines from the first to the last dense one, and those next to them with text outside links.
    """

    def chain(box: int) -> list[int]:
        found = [box]
        while box:
            box = boxes[box]
            found.append(box)
        return found

    common = chain(lines[dense[0]].box)
    for box in {lines[i].box for i in dense}:
        above = set(chain(box))
        common = [b for b in common if b in above]
    if common[0]:
        return np.array([i for i, line in enumerate(lines) if common[0] in chain(line.box)])
    first, last = int(dense[0]), int(dense[-1])
    while first and lines[first - 1].solid:
        first -= 1
    while last + 1 < len(lines) and lines[last + 1].solid:
        last += 1
    return np.arange(first, last + 1)


def main_text(page: str | None) -> str:
    """The article of a page, its blocks separated by empty lines.

    Markup, scripts, menus, headers and footers are taken out, and so are parts
    marked as notices, forms, comments and the like, unless such a part holds
    the page's article. Of the lines that remain, the lengths of text outside
    links are summed over windows of ``WIDTH`` lines. Between the first surge of
    the sums and their last dive lies the main text. All of the smallest element
    around it belongs to it, also short and linked blocks at its ends. Where most
    of it lies in article or main elements, all lines of these belong to it, and
    nothing outside them.
    """
    lines, around, homes, boxes = _lines(page or "")
    lines = _own(lines, around, homes)
    if not lines:
        return ""
    length = np.array([line.solid for line in lines], float)
    sums = np.convolve(length, np.ones(WIDTH), "same") if len(lines) >= WIDTH else np.full(len(lines), length.sum())
    dense = np.flatnonzero((sums >= min(SURGE, sums.max() / 4)) & (length > 0))
    if not len(dense):
        return ""
    article = np.array([line.article for line in lines])
    if 2 * length[dense][article[dense] > 0].sum() >= length[dense].sum():
        at = np.flatnonzero(article)
    else:
        at = _box_of(lines, dense, boxes)
    return "\n\n".join(lines[i].text for i in at)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``, and without ``html``.

    Null and empty pages, and pages without text, have an empty text. A column
    ``text`` that is there already is replaced.
    """

    @F.pandas_udf("string")
    def text(page: pd.Series) -> pd.Series:
        return page.map(main_text)

    return pages.drop("text").withColumn("text", text("html")).drop("html")
