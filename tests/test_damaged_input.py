"""Broken pages, workbooks and bodies: bounded time, nothing lost beside them, every refusal named.

All pages and workbooks here are made up for the tests, some deliberately damaged.
"""

from __future__ import annotations

import io
import random
import tempfile
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.operators import sinks
from marketlens.operators.changes import ChangeTable
from marketlens.sources.html_pages import offer_rows, table_rows
from marketlens.sources.html_tags import TagScanner

from conftest import utc

ROW = '<tr class="lb-row lb-row-hover"><td>1<br>{}</td><td>1,0 %</td><td>{}</td><td>0,5</td></tr>'
OFFER = ('<tr data-e2e-row-offer-id="x"><td data-e2e="offer-id">{}</td><td data-e2e="price-cell">{}</td>'
         '<td data-e2e="showcase-cell">9 ₽</td></tr>')


class _Parts(TagScanner):
    def __init__(self):
        self.parts = []

    def handle_starttag(self, tag, attrs):
        self.parts.append((tag, *attrs))

    def handle_endtag(self, tag):
        self.parts.append("/" + tag)

    def handle_data(self, data):
        self.parts.append(data.strip())


@pytest.mark.parametrize("page, parts", [
    ("a < b<!-- <p> -->c", ["a < b", "c"]),
    ("<A Href='/x?a=1&copy=2&amp;b' checked>&lt;ok", [("a", ("href", "/x?a=1&copy=2&b"), ("checked", None)), "<ok"]),
    ("<i a=x/y b = \"1>2\" >t</I >", [("i", ("a", "x/y"), ("b", "1>2")), "t", "/i"]),
    ("<script>if (a</b>c) '<p>'</Script>d", [("script",), "if (a</b>c) '<p>'", "/script", "d"]),
    ("<title>&amp;<b></title>", [("title",), "&<b>", "/title"]),
    ("<!doctype html><?x?></><//>e<!-->f<p ", ["e", "f"]),
])
def test_tags_are_read_as_browsers_do(page, parts):
    scanner = _Parts()
    scanner.feed(page)
    assert scanner.parts == parts


@pytest.mark.parametrize("junk", ["<a ", "<!--", "</", "<a b='", "<div>", "<div></span>", "<![", "<script", "& "])
def test_a_broken_page_takes_linear_time(junk):
    page = ROW.format("Shop", "5 ₽") + junk * (1_000_000 // len(junk))
    start = time.process_time()
    assert table_rows(page)[0][0] == "1\nShop"
    offer_rows(page)
    assert time.process_time() - start < 10  # reading the tail again for each tag would take hours


def _damaged(content: bytes, rng: random.Random) -> bytes:
    """A workbook with some bytes of the archive, or of one part before packing, overwritten."""
    if rng.random() < 0.3:
        data = bytearray(content)
        data[rng.randrange(len(data))] = rng.randrange(256)
        return bytes(data[:rng.randrange(len(data))]) if rng.random() < 0.3 else bytes(data)
    packed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(packed, "w") as new:
        hit = rng.choice(old.namelist())
        for name in old.namelist():
            data = bytearray(old.read(name))
            for _ in range(2 if name == hit else 0):
                at = rng.randrange(len(data))
                data[at:at + rng.randrange(7)] = bytes(rng.choices(b'<>/="0129 rtsIdTarget-&\xff', k=rng.randrange(4)))
            new.writestr(name, bytes(data))
    return packed.getvalue()


def test_only_whole_json_bodies_are_read(spark):
    bodies = {'{"a":1},"b":[1]': None, '{"a":1,"a":2}': '{"a":2}', "1,2": None, "1],[2": None, "": None, " [1] ": "[1]"}
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r[0]: r[1] for r in frame.select("body", J.parse_body("body").cast("string")).collect()} == bodies


def test_a_small_load_leaves_other_parts_of_its_day_alone(spark):
    path = f"{tempfile.mkdtemp()}/table"
    rows = spark.range(500).selectExpr("id", "date'2026-06-01' day", "0 value", "0 seq")

    def load(batch):
        sinks.merge_last_wins_into(spark, path, batch, ["id", "day"], ["seq"], ["id", "day", "value"])

    def files():
        return {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}

    load(rows)
    before = files()
    load(rows.filter("id = 7").withColumn("value", F.lit(1)))
    assert len(before - files()) <= len(before) / sinks.KEY_PARTS + 1
    stored = spark.read.parquet(path)
    assert (stored.count(), stored.filter("value = 1").count()) == (500, 1)


def test_changes_are_folded_once_and_replays_replace_them(spark):
    changes = ChangeTable(spark, tempfile.mkdtemp())
    folded = []

    def merge(rows):
        folded.append(sorted(r.id for r in rows.collect()))

    changes.fold(merge)
    changes.append(spark.range(2), 0)
    changes.append(spark.range(2, 5), 1)
    changes.append(spark.range(2, 4), 1)
    changes.fold(merge)
    changes.fold(merge)
    changes.append(spark.range(9, 10), 2)
    changes.fold(merge)
    assert folded == [[0, 1, 2, 3], [9]]
