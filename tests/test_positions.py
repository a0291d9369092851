"""Leaderboard positions: HTML decoding, row parsing, page prefixes, sellers, categories, loads."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from marketlens.plans import positions
from marketlens.sources.html_pages import table_rows
from marketlens.sources.landed import SCHEMAS
from marketlens.streaming import jobs

from conftest import rows_of, utc


def _row(pos, seller, share, revenue, speed, extra_cells=("10", "1 000 ₽")):
    first = f'<span class="pos">{pos}</span><br><a href="/s">{seller}</a>' if seller is not None \
        else f'<span class="pos">{pos}</span>'
    cells = [first, share, revenue, *extra_cells, speed]
    return '<tr class="lb-row lb-row-hover">' + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def _page(*rows):
    return ('<html><body><table><thead><tr class="lb-head"><th>h</th></tr></thead><tbody>'
            + "\n".join(rows) + "</tbody></table></body></html>")


# Made-up leaderboard pages and seller names for the test, with deliberately bad rows.
PAGE_A = _page(
    _row(1, "Shop One", "12,5 %", "1&nbsp;234&#8239;567 ₽", "0,8"),
    '<tr class="lb-row lb-row-hover"><td></td><td> </td></tr>',            # all empty
    _row(2, "SHOP ONE ", "3,0 %", "48 374 ,50 ₽", " 1,5 "),                 # alias spelling
    '<tr class="lb-row lb-row-hover"><td>Итого</td></tr>',                  # total row
    '<tr class="lb-row other"><td>not a data row</td></tr>',
    _row(3, "Третий", "-0,2 %", "— ₽", "0,1"),                               # no revenue: bad
    _row(4, "After Bad", "1,0 %", "10 ₽", "0,1"),
)
PAGE_B = _page(
    _row(1, "Shop One", "20,0 %", "5 000 ₽", "2,0"),
    _row(2, None, "1,0 %", "7 ₽", "1,0"),                                   # no seller line: bad
)
PAGE_C = _page(_row(1, "Unlabelled", "1,0 %", "1 ₽", "1,0"))


def _lb(seq, at, html, leaf="leaf-1", parent="p-1", account=1):
    return {"run_id": f"l{seq}", "account_id": account, "captured_at": utc(at), "seq": seq,
            "parent_id": parent, "leaf_id": leaf, "html": html}


PAGES = [
    _lb(1, "2026-06-02 07:00:00", PAGE_A),
    _lb(1, "2026-06-02 07:00:00", PAGE_A),                                  # copy of a landing
    _lb(2, "2026-06-02 08:00:00", PAGE_B),                                  # later: first wins
    _lb(3, "2026-06-02 08:00:00", PAGE_C, leaf="leaf-x"),
    _lb(4, "2026-06-02 08:30:00", "<html><body>no table</body></html>", leaf="leaf-2"),
    _lb(5, "2026-06-02 21:10:00", PAGE_B, leaf="leaf-2", parent="p-2"),     # next Moscow day
]
ALIASES = [{"raw": "SHOP ONE ", "alias": "Shop One"}, {"raw": "Shop One", "alias": "Shop One"}]
TREE = [{"parent_id": "p-1", "leaves": ["leaf-1", "leaf-x"]}, {"parent_id": "p-2", "leaves": ["leaf-9"]}]
LABELS = [{"leaf_id": "leaf-1", "label": "Kids"}, {"leaf_id": "leaf-2", "label": "Toys"},
          {"leaf_id": "leaf-none", "label": "Orphan"}]


def _tables(land):
    return land(leaderboard_pages=PAGES, seller_aliases=ALIASES, category_tree=TREE,
                category_labels=LABELS)


def test_decoder_cells():
    rows = table_rows(PAGE_A)
    assert rows[0] == ["1\nShop One", "12,5 %", "1\xa0234 567 ₽", "10", "1 000 ₽", "0,8"]
    assert rows[1] == ["", ""]
    assert rows[3] == ["Итого"]
    assert len(rows) == 6
    assert table_rows(None) == [] and table_rows("<p>x</p>") == []


def test_cells_and_filtered_rows(spark, land):
    d = _tables(land)
    cells = rows_of(positions.leaderboard_cells(spark, d), ["seq", "row_no"])
    assert [(r["seq"], r["row_no"]) for r in cells if r["seq"] == 1] == [(1, i) for i in range(6)]
    kept = rows_of(positions.leaderboard_rows_filtered(spark, d), ["seq", "row_no"])
    assert [r["row_no"] for r in kept if r["seq"] == 1] == [0, 2, 4, 5]


def test_field_parsers_over_pages(spark, land):
    d = _tables(land)
    rub = {(r["seq"], r["row_no"]): r["revenue"] for r in rows_of(positions.parse_ruble_amount(spark, d))}
    assert rub[(1, 0)] == 1234567 and rub[(1, 2)] == 50 and rub[(1, 4)] is None
    dec = {(r["seq"], r["row_no"]): (r["share"], r["speed"])
           for r in rows_of(positions.parse_comma_decimal(spark, d))}
    assert dec[(1, 0)] == (12.5, 0.8) and dec[(1, 4)] == (0.2, 0.1)
    split = {(r["seq"], r["row_no"]): (r["position"], r["seller_text"])
             for r in rows_of(positions.split_rank_seller(spark, d))}
    assert split[(1, 2)] == ("2", "SHOP ONE") and split[(2, 1)] == ("2", None)


def test_page_prefix_rule(spark, land):
    d = _tables(land)
    got = rows_of(positions.page_prefix_rows(spark, d), ["seq", "row_no"])
    assert [(r["seq"], r["row_no"], r["failed"]) for r in got] == [
        (1, 0, True), (1, 2, True), (2, 0, True), (3, 0, False), (5, 0, True)]


def test_canonical_sellers(spark, land):
    d = _tables(land)
    got = {r["seller_text"]: r["seller"] for r in rows_of(positions.canonical_sellers(spark, d))}
    # Stripping makes "SHOP ONE " arrive as "SHOP ONE", which is not listed as a raw name.
    assert got == {"Shop One": "SHOP ONE", "SHOP ONE": "SHOP ONE", "Третий": "ТРЕТИЙ",
                   "After Bad": "AFTER BAD", "Unlabelled": "UNLABELLED"}


def test_leaf_labels(spark, land):
    d = _tables(land)
    got = {r["seq"]: (r["category"], r["listed"]) for r in rows_of(positions.leaf_category_labels(spark, d))}
    assert got == {1: ("Kids", True), 2: ("Kids", True), 3: (None, True), 4: ("Toys", False),
                   5: ("Toys", False)}


def test_positions_load_first_wins(spark, land):
    d = _tables(land)
    got = rows_of(positions.positions_load(spark, d), ["day", "category", "seller"])
    assert [(r["seller"], r["day"], r["category"], r["position"], r["share"], r["revenue"], r["speed"])
            for r in got] == [
        ("SHOP ONE", date(2026, 6, 1), "Kids", "1", 12.5, 1234567, 0.8),
        ("SHOP ONE", date(2026, 6, 2), "Toys", "1", 20.0, 5000, 2.0)]


def test_load_and_stream_store_the_same_rows(spark, land):
    d = _tables(land)
    want = rows_of(positions.positions_load(spark, d), positions.KEY)
    table = os.path.join(tempfile.mkdtemp(prefix="pos-"), "positions")
    positions.run_positions_load(spark, d, table)
    assert positions.run_positions_load(spark, d, table) == 0
    assert rows_of(spark.read.parquet(table).select(*positions.COLUMNS), positions.KEY) == want
    source = tempfile.mkdtemp(prefix="pos-stream-")
    schema = SCHEMAS["leaderboard_pages"]
    for seq in sorted({p["seq"] for p in PAGES}):
        part = [p for p in PAGES if p["seq"] == seq]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in part], schema) \
            .coalesce(1).write.mode("append").parquet(source)
    streamed = os.path.join(tempfile.mkdtemp(prefix="pos-stream-t-"), "positions")
    jobs.run_positions_stream(spark, source, d, streamed, tempfile.mkdtemp(prefix="ck-"),
                              max_files_per_trigger=2)
    assert rows_of(spark.read.parquet(streamed).select(*positions.COLUMNS), positions.KEY) == want


def test_seller_share_changes(spark, land):
    later = [_lb(6, "2026-06-03 07:00:00", _page(_row(1, "Shop One", "20,0 %", "5 ₽", "2,0"))),
             _lb(7, "2026-06-04 07:00:00", _page(_row(1, "Shop One", "25,5 %", "5 ₽", "2,0"))),
             _lb(8, "2026-06-05 07:00:00", _page(_row(1, "Shop One", "25,5 %", "6 ₽", "2,0")))]
    d = land(leaderboard_pages=PAGES + later, seller_aliases=ALIASES, category_tree=TREE,
             category_labels=LABELS)
    got = rows_of(positions.seller_share_changes(spark, d), ["category", "day"])
    # Kids: 12.5 on June 1, 20.0 on June 2, 25.5 on June 3 and 4; Toys has one day.
    assert [(r["category"], r["day"], r["prev_day"], r["prev_share"], r["share"]) for r in got] == [
        ("Kids", date(2026, 6, 2), date(2026, 6, 1), 12.5, 20.0),
        ("Kids", date(2026, 6, 3), date(2026, 6, 2), 20.0, 25.5)]


def test_load_side_outputs(spark, land):
    d = _tables(land)
    base = tempfile.mkdtemp(prefix="pos-side-")
    positions.run_positions_load(spark, d, f"{base}/positions", rejects_path=f"{base}/rejects",
                                 failed_pages_path=f"{base}/failed")
    rejects = {(r["seq"], r["row_no"], r["reason"]) for r in rows_of(spark.read.parquet(f"{base}/rejects"))}
    assert rejects == {(3, 0, "unlabelled_category")}
    failed = sorted(r["seq"] for r in rows_of(spark.read.parquet(f"{base}/failed")))
    assert failed == [1, 2, 5]


def test_category_share_concentration(spark, land):
    page = _page(_row(1, "A", "30,0 %", "5 ₽", "1,0"), _row(2, "B", "15,0 %", "5 ₽", "1,0"),
                 _row(3, "C", "15,0 %", "5 ₽", "1,0"), _row(4, "D", "5,0 %", "5 ₽", "1,0"))
    small = _page(_row(1, "E", "20,0 %", "5 ₽", "1,0"))
    d = land(leaderboard_pages=[_lb(1, "2026-06-02 07:00:00", page),
                                _lb(2, "2026-06-02 07:00:00", small, leaf="leaf-2")],
             seller_aliases=ALIASES, category_tree=TREE, category_labels=LABELS)
    got = {r["category"]: r for r in rows_of(positions.category_share_concentration(spark, d))}
    kids = got["Kids"]
    assert (kids["sellers"], kids["total_share"], kids["top_share"], kids["sellers_to_half"]) == (
        4, 65.0, 60.0, 3)
    assert got["Toys"]["sellers_to_half"] is None and got["Toys"]["top_share"] == 20.0


def test_bad_rows_may_cost_only_themselves(spark, land):
    d, base = _tables(land), tempfile.mkdtemp(prefix="positions-rows-")
    positions.run_positions_load(spark, d, f"{base}/table", bad_rows_path=f"{base}/bad", on_error="row")
    stored = rows_of(spark.read.parquet(f"{base}/table"), positions.KEY)
    assert ("AFTER BAD", "Kids") in {(r["seller"], r["category"]) for r in stored}
    assert "ТРЕТИЙ" not in {r["seller"] for r in stored}
    bad = rows_of(spark.read.parquet(f"{base}/bad"), ["seq", "row_no"])
    assert [(r["seq"], r["row_no"], r["reason"]) for r in bad] == [
        (1, 4, "missing_revenue"), (2, 1, "missing_seller_text"), (5, 1, "missing_seller_text")]


def test_revenue_ranking(spark):
    # Sellers made up for the test; D has no revenue at all.
    day, other = date(2026, 6, 1), date(2026, 6, 2)
    stored = spark.createDataFrame(
        [(1, "A", day, "x", 10), (1, "A", day, "y", 20), (1, "B", day, "x", 30), (1, "C", day, "x", 40),
         (1, "D", other, "x", 0), (2, "A", day, "x", 5)],
        "account_id long, seller string, day date, category string, revenue long")
    got = {(r["account_id"], r["seller"]): (r["categories"], r["revenue"], r["revenue_share"], r["revenue_rank"])
           for r in rows_of(positions.revenue_ranking(stored))}
    assert got == {(1, "A"): (2, 30, 0.3, 2), (1, "B"): (1, 30, 0.3, 2), (1, "C"): (1, 40, 0.4, 1),
                   (1, "D"): (1, 0, None, 1), (2, "A"): (1, 5, 1.0, 1)}
