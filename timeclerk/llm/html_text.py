"""Visible text of web pages, laid out as a reader sees it.

A small tree builder follows the page: some tags end others that are still open (a new
``li`` ends the last one), closing tags without an opening one don't matter, and what a
browser doesn't show is left out. Blocks start on new lines, list items get their mark
and indent, and the cells of a table are aligned in columns.

The time for a page grows with its length alone, however broken its markup is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.llm.tables import read

#: The inside of a tag. A quote counts only where a value begins, and nothing is tried twice.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""", re.ASCII)
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?:>|(?P<unfinished>\Z))",
    re.DOTALL | re.ASCII,
)
LONG_NUMBER = re.compile("&#([0-9]{9,}+)")
#: Elements whose content is not markup; it ends only with their own closing tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
HIDDEN = {"head", "script", "style", "title", "noscript", "iframe", "template", "object", "audio", "video", "canvas", "datalist"}
#: Parts of a drawing that aren't drawn where they stand. Of the others only some hold text.
DRAWING_HIDDEN = {"clippath", "defs", "desc", "marker", "mask", "metadata", "pattern", "symbol"}
DRAWING_TEXT = {"text", "foreignobject"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Blocks that stand between blank lines, then those that only start on a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "article", "section"}
BLOCKS = SPACED | {"address", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "nav", "summary", "tr"}
#: Opening the first ends an open element of the second kind, within the third.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"caption", "thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
#: What can stand in a page's head; anything else ends it, as both its tags may be left out.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
MAY_HIDE = re.compile("hidden|style", re.IGNORECASE)
#: Elements whose attributes matter for more than hiding them.
DESCRIBED = {"td", "th", "select", "option", "dialog"}
#: Elements nested deeper are laid out as parts of the one at this depth.
MAX_DEPTH = 200
#: Table columns that are aligned: so many, within so many characters. Wider cells than
#: ``CELL_WIDTH`` run over instead of pushing the next column away.
COLUMNS, LINE_WIDTH, CELL_WIDTH = 100, 240, 80
SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass(slots=True)
class Node:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Node | str] = field(default_factory=list)


class Open(NamedTuple):
    """An element without its end tag so far; what follows goes into ``node``."""

    tag: str
    node: Node
    visible: bool
    drawn: bool


def decoded(text: str) -> str:
    """``text`` with its character references replaced, those with endless numbers too."""
    return unescape(LONG_NUMBER.sub(lambda found: "&#" + (found[1].lstrip("0")[:8] or "0"), text))


def attributes_of(source: str) -> dict[str, str]:
    """The attributes of a tag by name; of those with the same name the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), decoded("".join(values)))
    return found


def inline_style(attributes: dict[str, str]) -> dict[str, str]:
    style = {}
    for declaration in attributes.get("style", "").lower().split(";"):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.replace("!important", "").strip()
    return style


class Tree:
    """The elements that a page shows, built while its tags are read.

    An element that isn't displayed is left out with all it holds. One that is only
    invisible can hold visible ones.
    """

    def __init__(self) -> None:
        self.root = Node("html")
        self.open = [Open("html", self.root, True, True)]
        #: Where in ``open`` the elements of each tag stand.
        self.places: dict[str, list[int]] = defaultdict(list)

    def innermost(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def cut(self, place: int) -> None:
        for element in self.open[place:]:
            self.places[element.tag].pop()
        del self.open[place:]

    def close(self, tags: set[str], within: set[str]) -> None:
        place = self.innermost(tags)
        if place and place >= self.innermost(within):
            self.cut(place)

    def end(self, tag: str) -> None:
        self.close({tag}, {"table"} - {tag} if tag in BLOCKS or tag in ("td", "th") else BLOCKS)

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and text.strip():
            self.cut(len(self.open) - 1)
        _, node, visible, drawn = self.open[-1]
        node.children.append(text if visible and drawn else " ")

    def start(self, tag: str, source: str) -> bool:
        """Add an element; whether it stays open."""
        if self.open[-1].tag == "head":
            if tag in ("html", "head"):
                return False
            if tag not in IN_HEAD:
                self.cut(len(self.open) - 1)
        if tag in BLOCKS and tag not in {"html", "body", "tr", "li", "dt", "dd", "caption"}:
            self.close({"p"}, {"table", "td", "th", "li", "div"})
        if tag in IMPLIED_END:
            self.close(*IMPLIED_END[tag])
        attributes = attributes_of(source) if tag in DESCRIBED or MAY_HIDE.search(source) else {}
        style = inline_style(attributes)
        drawing = bool(self.places.get("svg"))
        _, parent, visible, drawn = self.open[-1]
        node = Node(tag, attributes if tag in DESCRIBED else {})
        hidden = tag in HIDDEN or "hidden" in attributes or style.get("display") == "none"
        if hidden or (drawing and tag in DRAWING_HIDDEN) or (tag == "dialog" and "open" not in attributes):
            inside = node
        else:
            parent.children.append(node)
            inside = node if len(self.open) < MAX_DEPTH or tag in RAW else parent
        if tag in VOID or (drawing and source.endswith("/")):
            return False
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            visible = style["visibility"] == "visible"
        drawn = tag != "svg" and (drawn or tag in DRAWING_TEXT)
        self.places[tag].append(len(self.open))
        self.open.append(Open(tag, inside, visible, drawn))
        return True


def parse(html: str) -> Node:
    """What a page shows, as a tree. A tag that the page doesn't finish counts as text."""
    tree = Tree()
    place = 0
    while (found := TOKEN.search(html, place)) and found["unfinished"] is None:
        tree.text(decoded(html[place : found.start()]))
        place = found.end()
        tag = (found["tag"] or "").lower()
        if found["end"]:
            tree.end(tag)
        elif tag and tree.start(tag, found["attributes"]) and tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)|\Z", re.IGNORECASE).search(html, place)
            tree.text(decoded(html[place : end.start()]))
            tree.cut(len(tree.open) - 1)
            place = end.end()
    tree.text(decoded(html[place:]))
    return tree.root


class Page:
    """Lines of text, with white space joined as a browser does."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.gap = 2, False

    def text(self, text: str, kept: bool = False) -> None:
        words = text if kept else SPACE.sub(" ", text)
        if not kept:
            self.gap |= words.startswith(" ")
            words, ends = words.strip(" "), words.endswith(" ")
            if not words:
                return
        if self.gap and not self.breaks:
            self.parts.append(" ")
        self.parts.append(words)
        self.breaks, self.gap = 0, not kept and ends

    def line(self, breaks: int = 1) -> None:
        """At least so many line breaks before what follows."""
        self.parts.append("\n" * (breaks - self.breaks))
        self.breaks, self.gap = max(self.breaks, breaks), False

    def __str__(self) -> str:
        return "".join(self.parts).strip("\n")


def text_of(node: Node) -> str:
    page = Page()
    render(node, page)
    return str(page)


def span(cell: Node, name: str) -> int:
    """Columns or rows that a cell takes."""
    number = re.match("[0-9]{1,5}", cell.attributes.get(name, "").strip())
    return max(int(number[0]), 1) if number else 1


class Cell(NamedTuple):
    column: int
    columns: int
    text: str


class Table:
    """Rows of cells, each in its column, and lines that stand across the table."""

    def __init__(self, table: Node) -> None:
        self.rows: list[list[Cell] | str] = []
        #: For a column that a cell from a row above reaches into, the first row below that cell.
        self.free_from: dict[int, int] = {}
        self.gather(table)

    def gather(self, node: Node) -> None:
        for child in node.children:
            if isinstance(child, str):
                self.rows += [SPACE.sub(" ", child).strip()] if child.strip() else []
            elif child.tag == "tr":
                self.add_row([c if isinstance(c, Node) else Node("td", children=[c]) for c in child.children if not isinstance(c, str) or c.strip()])
            elif child.tag in ("thead", "tbody", "tfoot"):
                self.gather(child)
            elif text := text_of(child):
                self.rows += text.split("\n")

    def add_row(self, nodes: list[Node]) -> None:
        row, column, cells = len(self.rows), 0, []
        for node in nodes:
            while self.free_from.get(column, 0) > row:
                column += 1
            columns, rows = span(node, "colspan"), span(node, "rowspan")
            cells.append(Cell(column, columns, SPACE.sub(" ", text_of(node))))
            if rows > 1:
                self.free_from.update(dict.fromkeys(range(column, min(column + columns, COLUMNS)), row + rows))
            column += columns
        self.rows.append(cells)

    def lines(self) -> list[str]:
        """The table as text, its columns as wide as their widest cell."""
        widths = [0] * COLUMNS
        for row in self.rows:
            for column, columns, text in row if isinstance(row, list) else []:
                if columns == 1 and column < COLUMNS and len(text) <= CELL_WIDTH:
                    widths[column] = max(widths[column], len(text))
        begins = [min(begin, LINE_WIDTH) for begin in accumulate((width + 2 for width in widths), initial=0)]
        lines = []
        for row in self.rows:
            if isinstance(row, str):
                lines.append(row)
                continue
            parts, length = [], 0
            for column, _, text in row:
                if text:
                    gap = max(begins[min(column, COLUMNS)] - length, 2 if length else 0)
                    parts += [" " * gap, text]
                    length += gap + len(text)
            lines.append("".join(parts))
        return lines


def chosen_options(select: Node) -> list[Node]:
    """The options that a closed list shows, or all of an open one."""
    options = [o for c in select.children if isinstance(c, Node) for o in ([c] if c.tag == "option" else c.children)]
    options = [option for option in options if isinstance(option, Node)]
    if "multiple" in select.attributes or select.attributes.get("size", "1").strip() not in ("", "0", "1"):
        return options
    return [option for option in options if "selected" in option.attributes][-1:] or options[:1]


def render(node: Node, page: Page, depth: int = 0, kept: bool = False) -> None:
    """Add what ``node`` holds to ``page``; ``depth`` counts the lists around it."""
    number = 0
    for child in node.children:
        if isinstance(child, str):
            page.text(child, kept)
            continue
        tag = child.tag
        if tag == "br":
            page.parts.append("\n")
            page.breaks, page.gap = page.breaks + 1, False
        elif tag in BLOCKS or tag == "hr":
            breaks = 2 if tag in SPACED and not (depth and tag in ("ul", "ol")) else 1
            page.line(breaks)
            if tag == "table":
                for line in Table(child).lines():
                    page.text(line, kept=True)
                    page.line()
            elif tag == "li":
                number += 1
                page.text("  " * max(depth - 1, 0) + (f"{number}. " if node.tag == "ol" else "- "), kept=True)
                page.breaks = 2
                render(child, page, depth)
            else:
                render(child, page, depth + (tag in ("ul", "ol")), kept or tag == "pre")
            page.line(breaks)
        elif tag in ("select", "text"):
            for part in chosen_options(child) if tag == "select" else [child]:
                page.gap = True
                render(part, page, depth, kept)
            page.gap = True
        else:
            render(child, page, depth, kept)


def html_to_text(html: str | None) -> str:
    """The visible text of a page; empty for a null."""
    return text_of(parse(html)) if html else ""


def _texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield batch.map(html_to_text, na_action=None)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page with its visible text.

    One row for each row of ``pages``, repeated ones too. A null or empty page, and one
    that shows nothing, has an empty text.
    """
    pages = read(spark, data_dir, "pages")
    return pages.select("page_id", "url", F.pandas_udf(_texts, "string")("html").alias("text"))
