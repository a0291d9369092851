"""HTML page decoders that run inside Spark tasks.

Each landed page is decoded by the task that reads it, in one pass over its
characters; a page becomes one output row carrying an array of its table rows, so later per-page rules (such as "keep rows before the first
bad one") are array expressions that need no shuffle.  Number parsing and all
other logic stay in Column expressions.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlens.sources.batches import small_batches
from marketlens.sources.html_tags import TagScanner

# Tasks receive this module's decoders by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
# Elements that a browser lays out as blocks; their boundaries read as line breaks.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote dd div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table ul".split())
TABLE_ELEMENTS = frozenset("caption table tbody td tfoot th thead tr".split())

LEADERBOARD_ROW_CLASSES = ("lb-row", "lb-row-hover")


class OfferMarkup(NamedTuple):
    """Names by which a listing page marks its offers, their parts and its pagination."""

    row_attribute: str = "data-e2e-row-offer-id"
    node_attribute: str = "data-e2e"
    sku: str = "offer-id"
    price: str = "price-cell"
    showcase: str = "showcase-cell"
    pager_class: str = "pager-pages"


OFFER_MARKUP = OfferMarkup()


def _classes(attrs) -> set[str]:
    for name, val in attrs:
        if name == "class" and val:
            return set(val.split())
    return set()


def _attr(attrs, key):
    for name, val in attrs:
        if name == key:
            return val
    return None


class _TableRows(TagScanner):
    """Cells of ``tr`` elements carrying all of the given classes."""

    def __init__(self, row_classes: Sequence[str]):
        self.row_classes = set(row_classes)
        self.rows: list[list[str]] = []
        self.in_row = False
        self.cell: list[str] | None = None
        self.cells: list[str] = []
        self.skip = 0
        self.line_open = False

    def _break_line(self, always: bool = False):
        """End the line; the edges of adjacent blocks end it once."""
        if always or self.line_open:
            self.cell.append("\n")
            self.line_open = False

    def _close_cell(self):
        if self.cell is not None:
            self.cells.append("".join(self.cell).strip())
            self.cell = None

    def _close_row(self):
        if self.in_row:
            self._close_cell()
            self.rows.append(self.cells)
            self.in_row = False
            self.cells = []

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        if tag == "tr":
            self._close_row()
            if self.row_classes <= _classes(attrs):
                self.in_row = True
            return
        if not self.in_row:
            return
        if tag in ("td", "th"):
            self._close_cell()
            if tag == "td":
                self.cell, self.line_open = [], False
        elif self.cell is not None and (tag == "br" or tag in BLOCK_ELEMENTS):
            self._break_line(always=tag == "br")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if not self.in_row:
            return
        if tag == "tr" or tag in ("table", "tbody", "thead", "tfoot"):
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()
        elif self.cell is not None and tag in BLOCK_ELEMENTS:
            self._break_line()

    def handle_data(self, data):
        if self.cell is not None and not self.skip:
            self.cell.append(data)
            self.line_open = self.line_open or not data.isspace()

    def finish(self) -> list[list[str]]:
        self._close_row()
        return self.rows


def table_rows(html: str | None, row_classes: Sequence[str] = LEADERBOARD_ROW_CLASSES
               ) -> list[list[str]]:
    """Stripped ``td`` texts of each matching row, ``<br>`` and block edges as line breaks."""
    if not html:
        return []
    parser = _TableRows(row_classes)
    parser.feed(html)
    return parser.finish()


class _OfferRows(TagScanner):
    """Offer rows with their tagged nodes and links, plus the first pagination block.

    Open elements are kept with what they collect, so tagged nodes may lie within one another
    and an offer may hold tables of its own.
    """

    def __init__(self, markup: OfferMarkup):
        self.markup = markup
        self.fields = {markup.sku: "sku_text", markup.price: "price_text", markup.showcase: "showcase_text"}
        self.rows: list[dict] = []
        self.pager_titles: list[str] | None = None
        self.pager_level: int | None = None
        # Open elements: the tag, and how many offers and texts were open around it.
        self.elements: list[tuple[str, int, int]] = []
        self.levels: dict[str, list[int]] = defaultdict(list)
        self.offers: list[dict] = []
        self.texts: list[list[str]] = []

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` with all inside it, but never one around the current table or cell."""
        if not self.levels[tag]:
            return
        level = self.levels[tag][-1]
        borders = ("table",) if tag in TABLE_ELEMENTS else ("table", "td", "th")
        if any(self.levels[border][-1:] > [level] for border in borders):
            return
        _, offers, texts = self.elements[level]
        for name, _, _ in self.elements[level:]:
            self.levels[name].pop()
        del self.elements[level:], self.offers[offers:], self.texts[texts:]
        if self.pager_level is not None and self.pager_level >= level:
            self.pager_level = None

    def handle_starttag(self, tag, attrs):
        if tag in ("tr", "td", "th"):
            for sibling in ("tr",) if tag == "tr" else ("td", "th"):
                self._close(sibling)
        if tag not in VOID_ELEMENTS:
            self.levels[tag].append(len(self.elements))
            self.elements.append((tag, len(self.offers), len(self.texts)))
        if tag == "div" and self.pager_titles is None and self.markup.pager_class in _classes(attrs):
            self.pager_titles, self.pager_level = [], len(self.elements) - 1
        elif tag == "button" and self.pager_level is not None:
            title = _attr(attrs, "title")
            if title is not None:
                self.pager_titles.append(title)
        if self.offers:
            self._collect(tag, attrs)
        if tag == "tr" and any(name == self.markup.row_attribute for name, _ in attrs):
            self.rows.append({"hrefs": [], **{field: None for field in self.fields.values()}})
            self.offers.append(self.rows[-1])

    def _collect(self, tag, attrs):
        """Note a link or the start of a tagged node for every offer around it."""
        href = _attr(attrs, "href") if tag == "a" else None
        field = self.fields.get(_attr(attrs, self.markup.node_attribute))
        for offer in self.offers:
            if href is not None:
                offer["hrefs"].append(href)
            if field is not None and offer[field] is None:
                offer[field] = []
                if tag not in VOID_ELEMENTS:
                    self.texts.append(offer[field])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        for text in self.texts:
            text.append(data.strip())

    def finish(self):
        for offer in self.rows:
            for field in self.fields.values():
                if offer[field] is not None:
                    offer[field] = "".join(offer[field])
        return self.rows, self.pager_titles


def offer_rows(html: str | None, markup: OfferMarkup = OFFER_MARKUP):
    """Offer rows (tagged node texts and all hrefs) and the titles of the first pager block."""
    if not html:
        return [], None
    parser = _OfferRows(markup)
    parser.feed(html)
    return parser.finish()


# --- Spark wiring -------------------------------------------------------------------------

LEADERBOARD_ROWS = T.ArrayType(T.StructType([
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType()))]))

OFFER_ROWS = T.ArrayType(T.StructType([
    T.StructField("row_no", T.IntegerType()),
    T.StructField("sku_text", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("showcase_text", T.StringType()),
    T.StructField("hrefs", T.ArrayType(T.StringType()))]))


def _with_column(df: DataFrame, html_col: str, fields: list[T.StructField]) -> T.StructType:
    kept = [f for f in df.schema.fields if f.name != html_col]
    return T.StructType(kept + fields)


def decode_leaderboards(pages: DataFrame, html_col: str = "html",
                        row_classes: Sequence[str] = LEADERBOARD_ROW_CLASSES) -> DataFrame:
    """Replace the HTML column by ``rows``: the numbered cell arrays of each data row."""
    schema = _with_column(pages, html_col, [T.StructField("rows", LEADERBOARD_ROWS)])
    row_type = pa.list_(pa.struct([("row_no", pa.int32()), ("cells", pa.list_(pa.string()))]))
    classes = tuple(row_classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            decoded = [[{"row_no": i, "cells": cells} for i, cells in
                        enumerate(table_rows(h, classes))]
                       for h in batch.column(html_col).to_pylist()]
            kept = batch.drop_columns([html_col])
            yield kept.append_column("rows", pa.array(decoded, type=row_type))

    return pages.mapInArrow(run, schema)


def decode_offer_pages(pages: DataFrame, html_col: str = "html",
                       markup: OfferMarkup = OFFER_MARKUP) -> DataFrame:
    """Replace the HTML column by offer ``rows`` and the first pager block's ``pager_titles``."""
    schema = _with_column(pages, html_col, [
        T.StructField("rows", OFFER_ROWS),
        T.StructField("pager_titles", T.ArrayType(T.StringType()))])
    row_type = pa.list_(pa.struct([
        ("row_no", pa.int32()), ("sku_text", pa.string()), ("price_text", pa.string()),
        ("showcase_text", pa.string()), ("hrefs", pa.list_(pa.string()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows_out, titles_out = [], []
            for h in batch.column(html_col).to_pylist():
                rows, titles = offer_rows(h, markup)
                rows_out.append([dict(r, row_no=i) for i, r in enumerate(rows)])
                titles_out.append(titles)
            kept = batch.drop_columns([html_col])
            kept = kept.append_column("rows", pa.array(rows_out, type=row_type))
            yield kept.append_column("pager_titles", pa.array(titles_out, type=pa.list_(pa.string())))

    return pages.mapInArrow(run, schema)
