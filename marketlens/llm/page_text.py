"""Visible text of web pages, laid out as a text browser would show it.

A page is parsed into open elements with the end tags that HTML implies.  Hidden
elements are skipped.  Blocks stand on lines of their own, paragraphs and headings
between blank lines, list items behind their marks, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.html_tags import TagScanner
from marketlens.sources.landed import table_path

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head script style template noscript title iframe object audio video canvas datalist rp".split())
#: Parts of formulas and drawings that are not shown.
_UNSEEN_WITHIN = {
    "math": frozenset("annotation annotation-xml mphantom".split()),
    "svg": frozenset("defs desc metadata symbol clippath mask pattern marker filter lineargradient "
                     "radialgradient".split()),
}
#: The only elements of a drawing whose text is shown.
_DRAWN_TEXT = frozenset(("text", "foreignobject"))
#: Tags that may stand in a head; any other, and any text, ends it.
_HEAD_PARTS = frozenset("base basefont bgsound head html link meta noframes noscript script style template "
                        "title".split())
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol menu dl table blockquote pre figure".split())
_BLOCKS = _SPACED | frozenset("address article aside body dd details dialog div dt fieldset figcaption footer "
                              "form header hgroup hr html legend li main nav search section summary center "
                              "caption".split())
#: Elements inside a paragraph that stand on lines of their own.
_OWN_LINES = _DRAWN_TEXT | {"textarea", "option", "optgroup"}
_VERBATIM = frozenset(("pre", "textarea"))
_LISTS = frozenset(("ul", "ol", "menu"))
_CELLS = frozenset(("td", "th"))
_GROUPS = frozenset(("thead", "tbody", "tfoot"))
#: Tags that mean nothing outside a table.
_TABLE_PARTS = _CELLS | _GROUPS | {"tr", "caption"}
#: Elements whose end a start tag implies, and the elements that such an end never leaves.
_IMPLIED_ENDS = {
    "li": (frozenset(("li",)), _LISTS), "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))), "tr": (frozenset(("tr",)), frozenset(("table",))),
    "option": (frozenset(("option",)), frozenset(("select",))),
    "optgroup": (frozenset(("option", "optgroup")), frozenset(("select",))),
    **{cell: (_CELLS, frozenset(("tr", "table"))) for cell in _CELLS},
    **{group: (_GROUPS | {"caption"}, frozenset(("table",))) for group in _GROUPS},
}
_NOT_DISPLAYED = re.compile(r"(?<![\w-])display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(hidden|collapse|visible|initial)", re.IGNORECASE)
_SPACES = re.compile(r"[ \t\n\r\f]+")
#: Columns are this wide at most; a longer cell moves its right neighbours.
CELL_WIDTH = 40
#: The most spaces before a cell, so that far columns cannot fill a page with spaces.
_MAX_GAP = 400
#: The most columns and rows of one cell in HTML.
_MAX_COLUMNS, _MAX_ROWS = 1000, 65534
#: Deeper lists, quotes and tables are neither indented nor aligned; their text stays.
_MAX_NESTING = 50


class _Box:
    """Lines of a part of the page that is placed as a whole: the page, a list item, a quote or a cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.pieces: list[str] = []
        self.gap = False

    def end_line(self, keep_empty: bool = False) -> None:
        line = _SPACES.sub(" ", "".join(self.pieces)).strip(" ")
        self.pieces.clear()
        if line or keep_empty:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines and lines:
            self.lines.append("")
        self.gap = self.gap and not lines
        self.lines.extend(lines)


class _Element:
    """An open element: ``hidden`` with all it holds, or ``unseen`` but for parts made visible again."""

    __slots__ = ("tag", "box", "hidden", "unseen", "verbatim", "nesting", "items", "span", "rows")

    def __init__(self, tag: str, box: _Box, hidden: bool = False, unseen: bool = False, verbatim: bool = False,
                 nesting: int = 0) -> None:
        self.tag, self.box, self.hidden, self.unseen, self.verbatim = tag, box, hidden, unseen, verbatim
        self.nesting = nesting
        self.items = 0
        self.span = (1, 1)
        self.rows: list = []


class _PageText(TagScanner):
    def __init__(self) -> None:
        self.page = _Box()
        self.open = [_Element("", self.page)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in _HEAD_PARTS:
            self._pop()
        if tag in _TABLE_PARTS and not self.places["table"]:
            return
        self._close_implied(tag)
        if tag in _CELLS and self._nearest(("tr", "table")).tag == "table":
            self._push("tr", {})
        self._push(tag, dict(attrs))
        if tag in _VOID:
            self._pop()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._pop()
        element = self.open[-1]
        if element.hidden or element.unseen or self.places["svg"] and not any(self.places[tag] for tag in _DRAWN_TEXT):
            return
        if element.verbatim:
            if element.tag in _VERBATIM and not element.items:
                data = data.removeprefix("\n")
                element.items = 1
            first, *rest = data.split("\n")
            element.box.pieces.append(first)
            for line in rest:
                self._end_verbatim_line(element.box)
                element.box.pieces.append(line)
        else:
            element.box.pieces.append(data)

    def text(self) -> str:
        while len(self.open) > 1:
            self._pop()
        self.page.end_line()
        return "\n".join(self.page.lines)

    def _end_verbatim_line(self, box: _Box) -> None:
        line = "".join(box.pieces).rstrip()
        box.pieces.clear()
        box.add([line])

    def _nearest(self, tags: Collection[str]) -> _Element:
        return self.open[max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)]

    def _close_implied(self, tag: str) -> None:
        if tag in _BLOCKS and self.places["p"]:
            inner = self._nearest(("p", "td", "th", "li", "button"))
            if inner.tag == "p":
                self.handle_endtag("p")
        ends, limits = _IMPLIED_ENDS.get(tag, (frozenset(), frozenset()))
        if any(self.places[t] for t in ends):
            found = self._nearest(ends | limits)
            if found.tag in ends:
                self.handle_endtag(found.tag)

    def _push(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self.open[-1]
        style = attrs.get("style") or ""
        hidden = (parent.hidden or tag in _UNSEEN or "hidden" in attrs or tag == "dialog" and "open" not in attrs
                  or any(tag in parts and self.places[whole] for whole, parts in _UNSEEN_WITHIN.items())
                  or bool(_NOT_DISPLAYED.search(style)))
        visibility = _VISIBILITY.findall(style)
        unseen = visibility[-1].lower() in ("hidden", "collapse") if visibility else parent.unseen
        element = _Element(tag, parent.box, hidden, unseen, parent.verbatim or tag in _VERBATIM, parent.nesting)
        if not hidden:
            if tag == "br":
                parent.box.end_line(keep_empty=bool(parent.box.pieces))
            elif tag in _BLOCKS:
                parent.box.end_line()
                parent.box.gap |= tag in _SPACED and not (tag in _LISTS and self.places["li"])
            elif tag in _OWN_LINES:
                parent.box.end_line()
                if tag == "optgroup" and not unseen:
                    parent.box.pieces.append(attrs.get("label") or "")
            if (tag in _CELLS or tag in ("li", "blockquote")) and parent.nesting < _MAX_NESTING:
                element.box = _Box()
                element.nesting += 1
            if tag in _CELLS:
                element.span = (min(max(_whole(attrs.get("colspan"), 1), 1), _MAX_COLUMNS),
                                min(_whole(attrs.get("rowspan"), 1), _MAX_ROWS) or _MAX_ROWS)
            elif tag == "ol":
                element.items = _whole(attrs.get("start"), 1) - 1
            elif tag == "li":
                holder = self._nearest(_LISTS)
                holder.items = _whole(attrs.get("value"), holder.items + 1)
                element.items = holder.items
        self.places[tag].append(len(self.open))
        self.open.append(element)

    def _pop(self) -> str:
        element = self.open.pop()
        self.places[element.tag].pop()
        if not element.hidden:
            self._finish(element, self.open[-1])
        return element.tag

    def _finish(self, element: _Element, parent: _Element) -> None:
        tag, box = element.tag, element.box
        if element.verbatim and box.pieces and tag in _VERBATIM:
            self._end_verbatim_line(box)
        if box is parent.box and (tag in _CELLS or tag in ("li", "blockquote")):
            box.end_line()
        elif tag in _CELLS:
            box.end_line()
            self._nearest(("tr",)).rows.append((box.lines, *element.span))
        elif tag == "tr":
            self._nearest(("table",)).rows.append(element.rows)
        elif tag in _GROUPS:
            self._nearest(("table",)).rows.append(None)
        elif tag == "table":
            box.end_line()
            box.add(_aligned(_placed(element.rows)))
        elif tag == "li":
            box.end_line()
            holder = self._nearest(_LISTS)
            mark = f"{element.items}. " if holder.tag == "ol" else "- "
            parent.box.end_line()
            parent.box.add([(mark if k == 0 else " " * len(mark) * bool(line)) + line
                            for k, line in enumerate(box.lines)])
        elif tag == "blockquote":
            box.end_line()
            parent.box.add([f"> {line}".rstrip() for line in box.lines])
        elif tag in _BLOCKS or tag in _OWN_LINES:
            box.end_line()
        if tag in _SPACED and not (tag in _LISTS and self.places["li"]):
            parent.box.gap = True


def _whole(value: str | None, default: int) -> int:
    """A whole number of up to nine digits, else the default."""
    return int(value) if value and re.fullmatch(r"-?[0-9]{1,9}", value.strip()) else default


def _placed(rows: list) -> list[list[tuple[int, list[str]]]]:
    """The column and lines of each cell.

    Rows hold (lines, columns, rows) for each cell; None ends a group of rows, and with it all cells that
    reach down from above.
    """
    out: list[list[tuple[int, list[str]]]] = []
    taken: list[tuple[int, int, int]] = []
    for row in rows:
        if row is None:
            taken = []
            continue
        # Columns taken from above, as (first column, column after the last, row after the last).
        taken = sorted(part for part in taken if part[2] > len(out))
        cells, below, column, k = [], [], 0, 0
        for lines, columns, down in row:
            while k < len(taken) and taken[k][0] <= column:
                column = max(column, taken[k][1])
                k += 1
            cells.append((column, lines))
            if down > 1:
                until = len(out) + down
                if below and below[-1][1:] == (column, until):
                    below[-1] = (below[-1][0], column + columns, until)
                else:
                    below.append((column, column + columns, until))
            column += columns
        taken += below
        out.append(cells)
    return out


def _aligned(rows: list[list[tuple[int, list[str]]]]) -> list[str]:
    """Lines of table rows; the cells of a column start at the same place in every row."""
    widths: dict[int, int] = {}
    for row in rows:
        for column, lines in row:
            widths[column] = max([widths.get(column, 0), *(min(len(line), CELL_WIDTH) for line in lines)])
    starts, start = {}, 0
    for column in sorted(widths):
        starts[column] = start
        start += widths[column] + 2
    out = []
    for row in rows:
        for n in range(max((len(lines) for _, lines in row), default=0)):
            pieces, end = [], 0
            for column, lines in row:
                if n < len(lines) and lines[n]:
                    gap = min(max(starts[column] - end, 2 if end else 0), _MAX_GAP)
                    pieces += [" " * gap, lines[n]]
                    end += gap + len(lines[n])
            out.append("".join(pieces))
    return out


def visible_text(html: str | None) -> str:
    """Visible text of one page; empty for null or empty pages.  Broken markup never fails."""
    parser = _PageText()
    parser.feed(html or "")
    return parser.text()


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), pa.array((visible_text(x.as_py()) for x in batch.column("html")), pa.string())],
            names=["page_id", "text"])


def render_pages(pages: DataFrame) -> DataFrame:
    """Visible text of every page: one row ``(page_id, text)`` for each input row."""
    return (pages.selectExpr("cast(page_id as long) page_id", "cast(html as string) html")
            .mapInArrow(_text_batches, "page_id long, text string"))


def pages_visible_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of all pages."""
    return render_pages(spark.read.parquet(table_path(tables_dir, "pages")))
