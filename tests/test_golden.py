"""Small worked examples, each with its expected result written out by hand."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

from marketlens.functions.money import cofinancing_rate
from marketlens.operators.merge import insert_first_wins, upsert_last_wins
from marketlens.plans import ads, price_check, shelf_prices

from conftest import rows_of, utc


def _poll(seq, at_utc, views, spent, day="2026-06-01"):
    body = json.dumps([{"advertId": 7, "dates": [day, day], "views": views, "sum": spent}])
    return {"run_id": "r", "account_id": 1, "captured_at": utc(at_utc), "seq": seq,
            "http_status": 200, "body": body}


def test_ledger_of_one_campaign(spark, land):
    # Moscow wall times 10:00, 11:00, 11:00 again, 12:00 on June 1 and 00:10 on June 2.
    polls = [_poll(1, "2026-06-01 07:00:00", 100, 50.00), _poll(2, "2026-06-01 08:00:00", 160, 80.50),
             _poll(3, "2026-06-01 08:00:00", 170, 90.00), _poll(4, "2026-06-01 09:00:00", 150, 80.50),
             _poll(5, "2026-06-01 21:10:00", 5, 1.00, day="2026-06-02")]
    got = rows_of(ads.ad_increments(spark, land(ad_stat_polls=polls)), ["api_received_at"])
    assert [(r["api_received_at"], r["views"], r["spent"]) for r in got] == [
        (datetime(2026, 6, 1, 10, 0), 100, Decimal("50.00")),
        (datetime(2026, 6, 1, 11, 0), 60, Decimal("30.50")),
        (datetime(2026, 6, 1, 12, 0), -10, Decimal("0.00")),
        (datetime(2026, 6, 2, 0, 10), 5, Decimal("1.00"))]


def test_cofinancing_values(spark):
    pairs = [(1299, 999), (1000, 1100), (160, 159), (160, 157), (32, 31), (0, 5)]
    df = spark.createDataFrame(pairs, "m bigint, s bigint")
    got = [r[0] for r in df.select(cofinancing_rate("m", "s")).collect()]
    assert got == [0.2309, -0.1, 0.0063, 0.0187, 0.0312, None]


def test_price_reconciliation_and_page_counts(spark, land):
    def item(offer, min_price, price):
        return {"offer_id": offer, "product_id": 1,
                "price": {"min_price": None if min_price is None else str(min_price),
                          "price": str(price)}}

    def page(seq, snapshot, items, total):
        return {"run_id": "run", "account_id": 1, "captured_at": utc("2026-06-01 06:00:00"),
                "seq": seq, "snapshot": snapshot, "page_no": 1, "http_status": 200,
                "body": json.dumps({"cursor": "", "items": items, "total": total})}

    pages = [page(1, "before", [item("A", 90, 100), item("B", 5, 9), item("C", None, 7)], 3),
             page(2, "after", [item("A", 90, 110), item("C", None, 7), item("D", 1, 2)], 3)]
    d = land(price_pages=pages)
    got = {r["offer_id"]: (r["equal_min_price"], r["equal_price"])
           for r in rows_of(price_check.price_check_run(spark, d))}
    assert got == {"A": (True, False), "B": (False, False), "C": (False, True)}
    assert rows_of(price_check.price_check_verdict(spark, d))[0]["verdict"] is False
    totals = [page(10 + i, "before", [], t) for i, t in enumerate([0, 1000, 1001])]
    for i, p in enumerate(totals):
        p["run_id"] = f"t{i}"
    expected = {r["run_id"]: r["expected"] for r in
                rows_of(price_check.price_page_coverage(spark, land(price_pages=totals)))}
    assert expected == {"t0": 1, "t1": 1, "t2": 2}


def test_merge_winners(spark):
    stored = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 2, 0), ("a", None, 1), ("b", 3, 2)], "k string, v int, o int")
    assert rows_of(upsert_last_wins(stored, batch, ["k"], ["o"]), ["k"]) == [
        {"k": "a", "v": None}, {"k": "b", "v": 3}]
    batch = spark.createDataFrame([("a", 2, 0), ("b", 3, 1), ("b", 4, 2)], "k string, v int, o int")
    assert rows_of(insert_first_wins(stored, batch, ["k"], ["o"]), ["k"]) == [
        {"k": "a", "v": 1}, {"k": "b", "v": 3}]


def test_worklist_from_pager_titles(spark, land):
    html = ('<div class="pager-pages">' + "".join(f'<button title="{t}">{t}</button>'
                                                   for t in ["1", "2", "17", "Next"]) + "</div>")
    d = land(offer_pages=[{"run_id": "r", "account_id": 1, "captured_at": utc("2026-06-01 06:00:00"),
                           "seq": 1, "page_no": 1, "html": html}])
    got = rows_of(shelf_prices.offer_page_worklist(spark, d), ["page_no"])
    assert [r["page_no"] for r in got] == list(range(1, 18))
    assert [r["landed"] for r in got] == [True] + [False] * 16
