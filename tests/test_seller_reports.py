"""Reports that look for gaps: silent campaigns, missing products, price drift, sellers that may be one, full refresh."""

from __future__ import annotations

import itertools
import json
import os
import tempfile
from datetime import date
from decimal import Decimal

from marketlens.plans import ads, positions, price_check, search

from conftest import rows_of, utc


def test_silent_campaigns(spark, land):
    # Made-up campaign lists and polls for the test.
    def landed(seq, at, elements, status=200):
        return {"run_id": f"r{seq}", "account_id": 1, "captured_at": utc(at), "seq": seq, "http_status": status,
                "body": json.dumps(elements)}
    running = [{"advertId": 5, "status": 9}, {"advertId": 6, "status": 9}, {"advertId": 7, "status": 11}]
    tables = land(
        campaign_lists=[landed(1, "2026-06-02 09:00:00", running), landed(2, "2026-06-03 22:00:00", running),
                        landed(3, "2026-06-05 09:00:00", running, status=500)],
        ad_stat_polls=[landed(10, "2026-06-02 10:00:00", [{"advertId": 5, "dates": ["2026-06-02"], "views": 3}]),
                       landed(11, "2026-06-02 11:00:00", [{"advertId": 6, "dates": ["2026-06-02"], "views": None}]),
                       landed(11, "2026-06-02 11:00:00", [{"advertId": 6, "dates": ["2026-06-02"], "views": None}])])
    assert rows_of(ads.campaigns_without_statistics(spark, tables), ["day", "campaign_id"]) == [
        {"account_id": 1, "day": date(2026, 6, 2), "campaign_id": 6, "polls": 2, "last_reported": None},
        {"account_id": 1, "day": date(2026, 6, 4), "campaign_id": 5, "polls": 0, "last_reported": date(2026, 6, 2)},
        {"account_id": 1, "day": date(2026, 6, 4), "campaign_id": 6, "polls": 0, "last_reported": None}]


def test_products_missing_from_search(spark, land):
    # Made-up search runs for the test; the third has a batch that never arrived.
    def response(seq, day, batch, skus, status=200):
        return {"run_id": f"run-{day}", "account_id": 1, "captured_at": utc(f"2026-06-0{day} 05:00:00"), "seq": seq,
                "batch_no": batch, "http_status": status,
                "body": json.dumps({"data": {"items": [{"nmId": sku} for sku in skus]}})}

    def product(sku, day):
        return {"sku": sku, "account_id": 1, "title": "t", "added_at": utc(f"2026-06-0{day} 00:00:00")}
    tables = land(
        sku_catalog=[product(1, 1), product(2, 1), product(2, 3), product(3, 1), product(4, 4), product(5, 9),
                     product(None, 1)],
        search_responses=[response(1, 1, 0, [1, 2]), response(2, 2, 0, [1, 4]), response(3, 3, 0, [2]),
                          response(4, 3, 1, [], status=504), response(5, 4, 0, [], status=504),
                          response(6, 4, 0, [1])])
    assert rows_of(search.products_missing_from_search(spark, tables), ["sku"]) == [
        {"account_id": 1, "sku": 2, "missed_runs": 2, "last_seen": date(2026, 5, 31)},
        {"account_id": 1, "sku": 3, "missed_runs": 3, "last_seen": None},
        {"account_id": 1, "sku": 4, "missed_runs": 1, "last_seen": None}]


def test_price_drift(spark, land):
    # Made-up price lists for the test.
    def page(seq, run, snapshot, offers, total=1, page_no=1):
        items = [{"offer_id": o, "product_id": None, "price": {"price": p}} for o, p in offers]
        return {"run_id": run, "account_id": 1, "captured_at": utc(f"2026-06-0{run[-1]} 06:00:00"), "seq": seq,
                "snapshot": snapshot, "page_no": page_no, "http_status": 200,
                "body": json.dumps({"items": items, "total": total})}
    tables = land(price_pages=[
        page(1, "run-1", "after", [("a", "1"), ("b", "2"), ("c", "3"), ("a", "5")]),
        page(2, "run-2", "before", [("a", "5.00"), ("b", "2.5"), ("d", "4")]), page(3, "run-2", "after", [], total=0),
        page(4, "run-3", "before", [("a", "5")]), page(5, "run-3", "after", [("a", "5")], total=1001),
        page(6, "run-4", "before", [("z", "9")])])
    got = rows_of(price_check.price_drift_between_runs(spark, tables), ["run_id", "offer_id"])
    assert [(r["run_id"], r["prev_run_id"], r["offer_id"], r["change"], r["prev_price"], r["price"]) for r in got] == [
        ("run-2", "run-1", "b", "changed", Decimal("2.00"), Decimal("2.50")),
        ("run-2", "run-1", "c", "removed", Decimal("3.00"), None),
        ("run-2", "run-1", "d", "added", None, Decimal("4.00")),
        ("run-3", "run-2", "a", "added", None, Decimal("5.00"))]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_match_all_pairs(spark):
    names = ["".join(letters) for n in (1, 2, 3, 4) for letters in itertools.product("АБ ", repeat=n)]
    names += ["ЁЛКА", "ЕЛКА", "ЕЛКИ", "Е-Л-К-А", "😀АБ", "...", "", "АББАББАББ", "БАББАББАББ"]
    core = {n: "".join(c for c in n.replace("Ё", "Е") if c.isalnum()) for n in names}
    want = {(a, b, _edits(core[a], core[b])) for a, b in itertools.combinations(sorted(set(names)), 2)
            if core[a] and core[b] and _edits(core[a], core[b]) <= 1}
    got = [tuple(r) for r in positions.similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert set(got) == want and len(got) == len(want)


def test_alias_candidates(spark, land):
    # Made-up leaderboards for the test.
    def page(seq, *sellers):
        rows = "".join(f'<tr class="lb-row lb-row-hover"><td>{i}<br>{s}</td><td>1</td></tr>' for i, s in enumerate(sellers))
        return {"run_id": "r", "account_id": 1, "captured_at": utc("2026-06-02 06:00:00"), "seq": seq,
                "parent_id": "p", "leaf_id": "l", "html": f"<table>{rows}</table>"}
    tables = land(seller_aliases=[{"raw": "ромашка ооо", "alias": "Ромашка"}],
                  leaderboard_pages=[page(1, "Ромашка", "ромашка ооо", "Ромашки", "Василёк"), page(2, "Василек", "Ромашки"),
                                     page(1, "Ромашка", "ромашка ооо", "Ромашки", "Василёк")])
    assert [tuple(r.values()) for r in rows_of(positions.seller_alias_candidates(spark, tables), ["seller_a"])] == [
        ("ВАСИЛЁК", "ВАСИЛЕК", 0, 0), ("РОМАШКА", "РОМАШКИ", 1, 1)]
