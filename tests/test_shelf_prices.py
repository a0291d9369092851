"""Shelf prices: offer decoding, price parsing, page prefixes, worklist, summary, keyed loads."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from marketlens.plans import shelf_prices as sp
from marketlens.sources.html_pages import OfferMarkup, offer_rows
from marketlens.sources.landed import SCHEMAS
from marketlens.streaming import jobs

from conftest import rows_of, utc


def _offer(sku, price, shelf, link="//shelf.example/product/1", extra_link="/cart"):
    parts = ['<tr data-e2e-row-offer-id="x">']
    if sku is not None:
        parts.append(f'<td><span data-e2e="offer-id">  {sku}  </span></td>')
    if price is not None:
        parts.append(f'<td><div data-e2e="price-cell"><span>{price}</span> </div></td>')
    if shelf is not None:
        parts.append(f'<td><div data-e2e="showcase-cell">{shelf}</div></td>')
    parts.append(f'<td><a href="{extra_link}">c</a>')
    if link:
        parts.append(f'<a href="{link}">p</a>')
    parts.append("</td></tr>")
    return "".join(parts)


def _page(offers, pager=None):
    pager_html = ""
    if pager is not None:
        pager_html = ('<div class="pager-pages x">' + "".join(f'<button title="{t}">{t}</button>'
                                                              for t in pager) + "</div>"
                      '<div class="pager-pages"><button title="99">99</button></div>')
    return f"<html><body><table><tbody>{''.join(offers)}</tbody></table>{pager_html}</body></html>"


def _op(seq, at, page_no, html, run="run-1", account=1):
    return {"run_id": run, "account_id": account, "captured_at": utc(at), "seq": seq,
            "page_no": page_no, "html": html}


# Made-up listing pages for the test, with deliberately bad offers.
P1 = _page([_offer("A-1", "1 299 ₽", "1 200 ₽"),
            _offer("A-2", "1 299,50 ₽", "1 000,00 ₽", link="https://shelf.example/product/2"),
            _offer(None, "100 ₽", "90 ₽"),                                   # no seller SKU
            _offer("A-3", "160 ₽", "157 ₽", link=None)], pager=["1", "2", "3", "Next"])
P2 = _page([_offer("B-1", "500 ₽", "450 ₽"),
            _offer("B-2", "0 ₽", "10 ₽"),                                    # seller price 0: bad
            _offer("B-3", "600 ₽", "500 ₽")])
P1_LATER = _page([_offer("A-1", "1 299 ₽", "1 100 ₽")], pager=["1", "2"])
P_NEXT_DAY = _page([_offer("A-1", "1 299 ₽", "1 100 ₽"), _offer("A-3", "160 ₽", None)])

PAGES = [
    _op(1, "2026-06-01 06:00:00", 1, P1),
    _op(1, "2026-06-01 06:00:00", 1, P1),                                    # copy of a landing
    _op(2, "2026-06-01 06:00:10", 2, P2),
    _op(3, "2026-06-01 07:00:00", 1, P1_LATER, run="run-2"),
    _op(4, "2026-06-01 21:00:00", 1, P_NEXT_DAY, run="run-3"),               # Moscow June 2
]


def test_decoder_fields():
    rows, titles = offer_rows(P1)
    assert rows[0] == {"hrefs": ["/cart", "//shelf.example/product/1"], "sku_text": "A-1",
                       "price_text": "1 299 ₽", "showcase_text": "1 200 ₽"}
    assert rows[2]["sku_text"] is None
    assert titles == ["1", "2", "3", "Next"]


def test_offer_fields_prices_and_links(spark, land):
    d = land(offer_pages=PAGES)
    fields = rows_of(sp.offer_row_fields(spark, d), ["seq", "row_no"])
    assert [(r["seq"], r["row_no"]) for r in fields][:4] == [(1, 0), (1, 1), (1, 2), (1, 3)]
    prices = {(r["seq"], r["row_no"]): (r["my_price"], r["price_in_display"])
              for r in rows_of(sp.clean_price(spark, d))}
    assert prices[(1, 1)] == (129950, 100000) and prices[(4, 1)] == (160, None)
    rates = {(r["seq"], r["row_no"]): r["cofinancing"] for r in rows_of(sp.cofinancing_rate(spark, d))}
    assert rates[(1, 3)] == 0.0187 and (2, 1) not in rates and (4, 1) not in rates
    links = {(r["seq"], r["row_no"]): r["link"] for r in rows_of(sp.first_product_url(spark, d))}
    assert links[(1, 0)] == "https://shelf.example/product/1" and links[(1, 3)] is None


def test_shelf_prices_load(spark, land):
    d = land(offer_pages=PAGES)
    got = rows_of(sp.shelf_prices_load(spark, d), sp.KEY)
    assert [(r["sku_seller"], r["day"], r["my_price"], r["price_in_display"]) for r in got] == [
        ("A-1", date(2026, 6, 1), 1299, 1100),            # run-2 landed later: last wins
        ("A-1", date(2026, 6, 2), 1299, 1100),
        ("A-2", date(2026, 6, 1), 129950, 100000),
        ("A-3", date(2026, 6, 1), 160, 157),
        ("B-1", date(2026, 6, 1), 500, 450)]
    assert got[0]["cofinancing"] == round((1299 - 1100) / 1299, 4)


def test_worklist_and_summary(spark, land):
    d = land(offer_pages=PAGES)
    work = rows_of(sp.offer_page_worklist(spark, d), ["run_id", "page_no"])
    assert [(r["run_id"], r["page_no"], r["max_page"], r["landed"]) for r in work] == [
        ("run-1", 1, 3, True), ("run-1", 2, 3, True), ("run-1", 3, 3, False),
        ("run-2", 1, 2, True), ("run-2", 2, 2, False)]
    summary = {r["run_id"]: r for r in rows_of(sp.scrape_run_summary(spark, d))}
    assert (summary["run-1"]["pages_ok"], summary["run-1"]["pages_failed"],
            summary["run-1"]["failed_pages"], summary["run-1"]["rows"]) == (1, 1, [2], 5)
    assert summary["run-3"]["failed_pages"] == [1] and summary["run-3"]["rows"] == 1


def test_price_changes(spark, land):
    d = land(offer_pages=PAGES + [_op(5, "2026-06-02 22:00:00", 1,
                                      _page([_offer("A-1", "1 299 ₽", "1 000 ₽")]), run="run-4")])
    got = rows_of(sp.shelf_price_changes(spark, d), sp.KEY)
    assert [(r["sku_seller"], r["day"], r["prev_day"], r["prev_price"], r["price_in_display"])
            for r in got] == [("A-1", date(2026, 6, 3), date(2026, 6, 2), 1100, 1000)]


def test_overlapping_loads_and_stream(spark, land):
    d = land(offer_pages=PAGES)
    want = rows_of(sp.shelf_prices_load(spark, d), sp.KEY)
    table = os.path.join(tempfile.mkdtemp(prefix="shelf-"), "shelf_prices")
    early = land(offer_pages=[p for p in PAGES if p["seq"] <= 2])
    sp.run_shelf_prices_load(spark, early, table)
    sp.run_shelf_prices_load(spark, d, table)
    sp.run_shelf_prices_load(spark, d, table)
    assert rows_of(spark.read.parquet(table).select(*sp.COLUMNS), sp.KEY) == want
    source = tempfile.mkdtemp(prefix="shelf-stream-")
    schema = SCHEMAS["offer_pages"]
    for seq in sorted({p["seq"] for p in PAGES}):
        part = [p for p in PAGES if p["seq"] == seq]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in part], schema) \
            .coalesce(1).write.mode("append").parquet(source)
    streamed = os.path.join(tempfile.mkdtemp(prefix="shelf-stream-t-"), "shelf_prices")
    jobs.run_shelf_prices_stream(spark, source, streamed, tempfile.mkdtemp(prefix="ck-"),
                                 max_files_per_trigger=1)
    assert rows_of(spark.read.parquet(streamed).select(*sp.COLUMNS), sp.KEY) == want


def test_load_side_outputs(spark, land):
    d = land(offer_pages=PAGES)
    base = tempfile.mkdtemp(prefix="shelf-side-")
    sp.run_shelf_prices_load(spark, d, f"{base}/shelf_prices", worklist_path=f"{base}/worklist",
                             summary_path=f"{base}/summary", rejects_path=f"{base}/rejects")
    assert len(rows_of(spark.read.parquet(f"{base}/worklist"))) == 5
    assert {r["run_id"] for r in rows_of(spark.read.parquet(f"{base}/summary"))} == {
        "run-1", "run-2", "run-3"}
    rejects = [(r["seq"], r["row_no"], r["reason"]) for r in rows_of(spark.read.parquet(f"{base}/rejects"))]
    assert rejects == [(1, 2, "missing_sku_seller")]


def test_nested_nodes_and_tables():
    # Made-up markup: one node inside another, and a table of its own inside an offer.
    rows, _ = offer_rows(
        '<table><tr data-e2e-row-offer-id="1"><td data-e2e="price-cell">10 ₽<b data-e2e="showcase-cell">9 ₽</b>'
        '<td><table><tr><td>note</td></tr></table><a href="/after">x</a><i data-e2e="offer-id"> N </i></td></tr>'
        '<tr data-e2e-row-offer-id="2"><td><p data-e2e="offer-id">M</tr></table><a href="/outside">y</a>')
    assert rows == [
        {"hrefs": ["/after"], "sku_text": "N", "price_text": "10 ₽9 ₽", "showcase_text": "9 ₽"},
        {"hrefs": [], "sku_text": "M", "price_text": None, "showcase_text": None}]


def test_load_of_pages_with_other_markup(spark, land):
    def renamed(page):
        html = page["html"].replace("data-e2e", "data-q").replace("price-cell", "own").replace("pager-pages", "pages")
        return {**page, "html": html.replace("shelf.example/product", "mall.example/card")}

    base = tempfile.mkdtemp(prefix="shelf-markup-")
    raw = spark.read.parquet(f"{land(offer_pages=[renamed(p) for p in PAGES])}/offer_pages.parquet")
    markup = OfferMarkup("data-q-row-offer-id", "data-q", price="own", pager_class="pages")
    sp.load_offer_pages(raw, f"{base}/table", f"{base}/worklist", markup=markup, link_marker="mall.example/card")
    got = rows_of(spark.read.parquet(f"{base}/table").select(*sp.COLUMNS), sp.KEY)
    want = rows_of(sp.shelf_prices_load(spark, land(offer_pages=PAGES)), sp.KEY)
    assert [{**r, "link": None} for r in got] == [{**r, "link": None} for r in want]
    assert got[0]["link"] == "https://mall.example/card/1"
    assert spark.read.parquet(f"{base}/worklist").count() == 5
