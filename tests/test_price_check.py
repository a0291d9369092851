"""Price check: page landings, coverage, exact decimals, null-safe reconciliation, outbox, CSV."""

from __future__ import annotations

import json
import tempfile
from decimal import Decimal

from marketlens.plans import price_check as pc

from conftest import rows_of, utc


def _item(offer, product, price, min_price):
    p = {"currency_code": "RUB", "auto_action_enabled": "UNKNOWN", "old_price": "0"}
    if price != "absent":
        p["price"] = price
    if min_price != "absent":
        p["min_price"] = min_price
    return {"offer_id": offer, "product_id": product, "price": p, "volume_weight": 0.1}


def _pg(seq, run, snapshot, page_no, items=None, total=None, status=200, raw=None, account=1):
    body = raw if raw is not None else json.dumps({"cursor": "c", "items": items, "total": total})
    return {"run_id": run, "account_id": account, "captured_at": utc("2026-06-01 06:00:00"),
            "seq": seq, "snapshot": snapshot, "page_no": page_no, "http_status": status,
            "body": body}


# Made-up price pages for the test; one body is deliberately truncated.
BEFORE_1 = [_item("007", 1, "1299", "1000"), _item("008", 2, "10.5", None),
            _item("009", None, "5", "4"), _item("009", None, "5", "4")]
AFTER_1 = [_item("007", 1, "1299.00", "1000"), _item("008", 2, "10.5", None),
           _item("009", None, "5", "4"), _item("new", 9, "1", "1")]

PAGES = [
    _pg(1, "run-1", "before", 1, BEFORE_1, total=1500),
    _pg(1, "run-1", "before", 1, BEFORE_1, total=1500),                  # copy of a landing
    _pg(2, "run-1", "before", 2, [_item("010", 3, "7", "absent")], total=0),
    _pg(3, "run-1", "before", 2, [_item("011", 4, "8", "8")], total=0),   # page landed again
    _pg(4, "run-1", "before", 3, [_item("012", 5, "9", "9")], total=0),   # beyond the total
    _pg(5, "run-1", "after", 1, AFTER_1, total=1500),
    _pg(6, "run-2", "before", 1, [_item("1", 1, "2", "1")], total=2500),
    _pg(7, "run-2", "before", 3, [_item("3", 3, "2", "1")], total=2500),
    _pg(8, "run-2", "after", 1, status=500, raw='{"error":"x"}'),
    _pg(9, "run-3", "before", 1, raw='{"cursor":"c","items":[{"offer_id":'),
    _pg(10, "run-4", "after", 1, [], total=0),
]


def test_page_items(spark, land):
    d = land(price_pages=PAGES)
    got = rows_of(pc.price_page_items(spark, d), ["run_id", "snapshot", "page_no", "item_no"])
    run1 = [(r["snapshot"], r["page_no"], r["item_no"], r["offer_id"]) for r in got
            if r["run_id"] == "run-1"]
    assert run1 == [("after", 1, i, o) for i, o in enumerate(["007", "008", "009", "new"])] + [
        ("before", 1, 0, "007"), ("before", 1, 1, "008"), ("before", 1, 2, "009"),
        ("before", 1, 3, "009"), ("before", 2, 0, "010"), ("before", 3, 0, "012")]
    first = got[[r["offer_id"] for r in got].index("007")]
    assert first["price"] == Decimal("1299.00") and first["min_price"] == Decimal("1000.00")
    assert [r["min_price"] for r in got if r["offer_id"] == "010"] == [None]


def test_coverage(spark, land):
    d = land(price_pages=PAGES)
    got = {(r["run_id"], r["snapshot"]): (r["expected"], r["landed"], r["missing"], r["complete"])
           for r in rows_of(pc.price_page_coverage(spark, d))}
    assert got == {("run-1", "before"): (2, 2, [], True), ("run-1", "after"): (2, 1, [2], False),
                   ("run-2", "before"): (3, 2, [2], False),
                   ("run-2", "after"): (None, 0, [], False),
                   ("run-3", "before"): (None, 1, [], False),
                   ("run-4", "after"): (1, 1, [], True)}


def test_reconciliation_and_verdict(spark, land):
    d = land(price_pages=PAGES)
    got = rows_of(pc.price_check_run(spark, d), ["run_id", "offer_id"])
    run1 = [(r["offer_id"], r["offer_id_after"], r["equal_price"], r["equal_min_price"])
            for r in got if r["run_id"] == "run-1"]
    # "009" appears twice before and once after: two rows; "010" has no match.
    assert run1 == [("007", "007", True, True), ("008", "008", True, False),
                    ("009", "009", True, True), ("009", "009", True, True),
                    ("010", None, False, False)]
    all_pages = rows_of(pc.price_reconciliation(spark, d), ["run_id", "offer_id"])
    assert [r["offer_id"] for r in all_pages if r["run_id"] == "run-1"][-1] == "012"
    verdict = {r["run_id"]: (r["rows"], r["verdict"]) for r in rows_of(pc.price_check_verdict(spark, d))}
    assert verdict == {"run-1": (5, False), "run-2": (2, False), "run-3": (0, True),
                       "run-4": (0, True)}


def test_outbox_payloads(spark, land):
    d = land(price_pages=PAGES)
    got = rows_of(pc.price_update_outbox(spark, d), ["run_id", "offer_id"])
    assert [r["offer_id"] for r in got if r["run_id"] == "run-1"] == ["007", "009", "009"]
    assert json.loads(got[0]["payload"]) == {"prices": [
        {"offer_id": "007", "product_id": 1, "price": "1299.00", "min_price": "1000.00"}]}
    assert json.loads(got[1]["payload"])["prices"][0]["product_id"] is None


def test_csv_report_round_trip(spark, land):
    d = land(price_pages=PAGES)
    path = tempfile.mkdtemp(prefix="csv-") + "/reports"
    got = rows_of(pc.price_check_csv(spark, d, path), ["run_id", "offer_id"])
    assert list(got[0].keys()) == pc.CSV_COLUMNS
    assert got[0] == {"run_id": "run-1", "min_price": "1000.00", "price": "1299.00",
                      "offer_id": "007", "product_id": "1", "min_price_after": "1000.00",
                      "price_after": "1299.00", "offer_id_after": "007",
                      "equal_min_price": "true", "equal_price": "true"}
    unmatched = [r for r in got if r["offer_id"] == "010"][0]
    assert unmatched["offer_id_after"] is None and unmatched["equal_price"] == "false"
    import glob
    files = glob.glob(f"{path}/report=*/*.csv")
    assert len(files) == 2
    with open(sorted(files)[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(pc.CSV_COLUMNS)


def test_run_writes_every_side_output(spark, land):
    d = land(price_pages=PAGES)
    out = tempfile.mkdtemp(prefix="price-run-")
    verdicts = {r["run_id"]: r["verdict"] for r in rows_of(pc.run_price_check(spark, d, out))}
    assert verdicts == {"run-1": False, "run-2": False, "run-3": True, "run-4": True}
    outbox = [json.loads(r["payload"]) for r in rows_of(spark.read.json(f"{out}/outbox"))]
    assert len(outbox) == 5 and all(len(p["prices"]) == 1 for p in outbox)
    rejects = {r["offer_id"] for r in rows_of(spark.read.parquet(f"{out}/outbox_rejects"))}
    assert rejects == {"008", "010"}
    unparsable = [(r["run_id"], r["page_no"]) for r in rows_of(spark.read.parquet(f"{out}/unparsable_pages"))]
    assert unparsable == [("run-3", 1)]
    coverage = {(r["run_id"], r["snapshot"]): r["missing"]
                for r in rows_of(spark.read.parquet(f"{out}/coverage"))}
    assert coverage[("run-1", "after")] == [2]
    assert len(rows_of(spark.read.option("header", True).csv(f"{out}/reports"))) == 7


def test_run_history(spark, land):
    d = land(price_pages=PAGES)
    got = rows_of(pc.price_check_history(spark, d), ["run_id"])
    # All runs start together, so the run id orders them.
    assert [(r["run_id"], r["rows"], r["failing"], r["verdict"], r["previous_run_id"],
             r["previous_verdict"]) for r in got] == [
        ("run-1", 5, 2, False, None, None), ("run-2", 2, 2, False, "run-1", False),
        ("run-3", 0, 0, True, "run-2", False), ("run-4", 0, 0, True, "run-3", True)]


def test_pages_that_landed_again(spark, land):
    # Made-up pages: the first landing of each is deliberately truncated.
    d = land(price_pages=[_pg(1, "r", "before", 1, raw='{"items":['), _pg(2, "r", "before", 1, [_item("a", 1, "5", "4")], 1),
                          _pg(3, "r", "before", 1, [_item("b", 2, "5", "4")], 1), _pg(4, "r", "after", 1, raw="{"),
                          _pg(5, "r", "after", 1, [_item("a", 1, "5", "4")], 1)])
    assert [r["offer_id"] for r in rows_of(pc.price_page_items(spark, d), ["snapshot"])] == ["a", "a"]
    got = rows_of(pc.price_reconciliation(spark, d), ["offer_id"])
    assert [(r["offer_id"], r["offer_id_after"]) for r in got] == [("a", "a"), ("b", None)]
    assert rows_of(pc.price_check_run(spark, d)) == []
