"""Search funnel: request batching, response flattening, last-wins upsert, top phrases, stream."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import date, timedelta

from marketlens.plans import search
from marketlens.sources.landed import SCHEMAS
from marketlens.streaming import jobs

from conftest import rows_of, utc

NAMES = ["frequency", "avgPosition", "openCard", "addToCart", "orders", "visibility", "openToCart"]


def _item(sku, text, **metrics):
    item = {"nmId": sku, "text": text, "vendorCode": "v", "subjectName": "s"}
    for name in NAMES:
        if name in metrics:
            if metrics[name] != "absent":
                item[name] = metrics[name]
        else:
            item[name] = {"current": 1, "dynamics": 0}
    return item


def _resp(seq, at, items=None, status=200, raw=None, account=1, batch=0):
    body = raw if raw is not None else json.dumps({"data": {"items": items}, "error": False},
                                                  ensure_ascii=False)
    return {"run_id": f"s{seq}", "account_id": account, "captured_at": utc(at), "seq": seq,
            "batch_no": batch, "http_status": status, "body": body}


def _cur(v):
    return {"current": v, "dynamics": 0}


# Made-up responses for the test; some bodies are deliberately empty or truncated.
RESPONSES = [
    _resp(1, "2026-06-02 05:00:00", [
        _item(100, "Кроссовки", frequency=_cur(50), avgPosition=_cur(3.5), openCard=_cur(9)),
        _item(100, "кроссовки ", frequency=_cur(7)),                   # other key: case, space
        _item(100, "ёлка", frequency="absent", openCard={}),           # absent and no current: 0
        _item(100, "елка", orders=_cur(None)),                         # current null stays null
        _item(100, "Кроссовки", frequency=_cur(51)),                   # repeated inside the body
        _item(None, "x"),                                              # null sku
        {"nmId": 101, "frequency": _cur(1)},                           # absent text
        _item(101, "y", visibility=None),                              # metric JSON null
        _item(101, "z", openToCart=None),                              # not a load metric
    ]),
    _resp(1, "2026-06-02 05:00:00", [_item(100, "Кроссовки")]),        # copy of a landing (same seq)
    _resp(2, "2026-06-02 05:00:05", status=504, raw='{"error":"timeout"}'),
    _resp(3, "2026-06-02 05:01:05", raw=""),
    dict(_resp(4, "2026-06-02 05:01:06", raw=""), body=None),
    _resp(5, "2026-06-02 05:01:07", raw='{"data":{"items":[{"nmId":1'),
    _resp(6, "2026-06-02 05:01:08", raw='{"data":{},"error":true}'),
    _resp(7, "2026-06-02 09:00:00", [                                  # refetched later that day
        _item(100, "ёлка", frequency=_cur(3), openCard=_cur(None)),
        _item(200, "шапка", frequency=_cur(2)),
    ]),
    _resp(8, "2026-06-02 22:00:00", [_item(100, "ёлка", frequency=_cur(4))]),   # next report day
]
RESPONSES[1] = dict(RESPONSES[0])

FIELDS = {"frequency": "frequency", "rank": "avgPosition", "clicks": "openCard",
          "baskets": "addToCart", "orders": "orders", "visibility_in_search": "visibility"}


def _expected_table(responses, extra=None):
    """Brute force from the rules: accepted items, last per key by (seq, item position)."""
    fields = dict(FIELDS, **(extra or {}))
    best = {}
    for r in sorted({r["seq"]: r for r in responses}.values(), key=lambda r: r["seq"]):
        if r["http_status"] != 200:
            continue
        try:
            body = json.loads(r["body"])
            items = body["data"]["items"]
        except (ValueError, TypeError, KeyError):
            continue
        if not isinstance(items, list):
            continue
        day = (r["captured_at"] + timedelta(hours=3)).date() - timedelta(days=1)
        for n, it in enumerate(items):
            if it.get("nmId") is None or it.get("text") is None:
                continue
            if any(k in it and it[k] is None for k in fields.values()):
                continue
            row = {"account_id": r["account_id"], "sku": it["nmId"], "keyword": it["text"],
                   "day": day}
            for out, src in fields.items():
                m = it.get(src)
                row[out] = 0 if m is None or "current" not in m else m["current"]
                if row[out] is not None and out in ("rank", "visibility_in_search"):
                    row[out] = float(row[out])
            best[(r["account_id"], it["nmId"], it["text"], day)] = row
    return [best[k] for k in sorted(best)]


ORDER = ["account_id", "sku", "keyword", "day"]


def test_load_matches_brute_force(spark, land):
    d = land(search_responses=RESPONSES)
    got = rows_of(search.search_funnel_load(spark, d), ORDER)
    assert got == _expected_table(RESPONSES)
    row = {(r["keyword"], r["day"]): r for r in got}
    assert row[("Кроссовки", date(2026, 6, 1))]["frequency"] == 51
    assert row[("ёлка", date(2026, 6, 1))]["clicks"] is None
    assert row[("елка", date(2026, 6, 1))]["orders"] is None


def test_rejects_and_items(spark, land):
    d = land(search_responses=RESPONSES)
    rejects = {(r["seq"], r["item_no"]): r["reason"] for r in rows_of(search.search_item_rejects(spark, d))}
    assert rejects == {(2, None): "failed_status", (3, None): "unreadable_body",
                       (4, None): "unreadable_body", (5, None): "unreadable_body",
                       (6, None): "no_items", (1, 5): "null_sku", (1, 6): "null_keyword",
                       (1, 7): "null_metric"}
    items = rows_of(search.search_response_items(spark, d), ["seq", "item_no"])
    assert [(r["seq"], r["item_no"]) for r in items][:9] == [(1, i) for i in range(9)]
    assert items[6]["keyword"] is None
    flat = rows_of(search.search_metrics_flat(spark, d), ["seq", "item_no"])
    assert [(r["seq"], r["item_no"]) for r in flat] == [
        (1, 0), (1, 1), (1, 2), (1, 3), (1, 4), (1, 8), (7, 0), (7, 1), (8, 0)]
    assert flat[2]["frequency"] == 0 and flat[2]["clicks"] == 0


def test_by_sku_sums_ignore_nulls(spark, land):
    d = land(search_responses=RESPONSES)
    got = {(r["sku"], r["day"]): r for r in rows_of(search.search_funnel_by_sku(spark, d))}
    r = got[(100, date(2026, 6, 1))]
    assert r["keywords"] == 4
    assert r["frequency"] == 51 + 7 + 3 + 1
    assert r["orders"] == 1 + 1 + 1          # one phrase's orders are null


def test_top_phrases_cut_and_display_rank(spark, land):
    items = [_item(300, f"p{i:02d}", openToCart=_cur(i % 7), avgPosition=_cur(float(40 - i)))
             for i in range(35)]
    items.append(_item(300, "nulled", openToCart=_cur(None), avgPosition=_cur(None)))
    items.append(_item(300, "dropped", openToCart=None))
    d = land(search_responses=[_resp(1, "2026-06-02 05:00:00", items)])
    got = rows_of(search.top_search_queries(spark, d), ["display_rank"])
    assert len(got) == 30
    # Brute force: highest openToCart first, ties by keyword, null lowest.
    ranked = sorted(range(35), key=lambda i: (-(i % 7), f"p{i:02d}"))[:30]
    assert {r["keyword"] for r in got} == {f"p{i:02d}" for i in ranked}
    by_position = sorted(ranked, key=lambda i: (40 - i, f"p{i:02d}"))
    assert [r["keyword"] for r in got] == [f"p{i:02d}" for i in by_position]
    assert [r["display_rank"] for r in got] == list(range(1, 31))


def _catalog(n_skus, account, start=1000):
    return [{"sku": start + i, "account_id": account, "vendor_code": None, "title": "t",
             "added_at": utc("2026-05-01 00:00:00")} for i in range(n_skus)]


def test_balanced_batches(spark, land):
    rows = _catalog(103, 1) + _catalog(103, 1)[:5] + _catalog(51, 2) + _catalog(50, 3)
    rows += [{"sku": None, "account_id": 1, "title": "t", "added_at": utc("2026-05-01 00:00:00")}]
    rows += _catalog(1, 4, start=1000)                      # a sku also listed under account 1
    d = land(sku_catalog=rows)
    got = rows_of(search.sku_request_batches(spark, d), ["account_id", "batch_no"])
    sizes = {(r["account_id"], r["batch_no"]): r["batch_size"] for r in got}
    assert sizes == {(1, 0): 35, (1, 1): 35, (1, 2): 33, (2, 0): 26, (2, 1): 25, (3, 0): 50,
                     (4, 0): 1}
    flat = [s for r in got if r["account_id"] == 1 for s in r["skus"]]
    assert flat == list(range(1000, 1103))
    distinct = rows_of(search.distinct_catalog_skus(spark, d), ["account_id", "sku"])
    assert len(distinct) == 103 + 51 + 50 + 1


def test_request_bodies(spark, land):
    d = land(sku_catalog=_catalog(51, 2))
    got = rows_of(search.search_request_bodies(spark, d, "2026-07-31"), ["batch_no"])
    body = json.loads(got[1]["body"])
    assert body == {"currentPeriod": {"start": "2026-07-30", "end": "2026-07-31"},
                    "pastPeriod": {"start": "2026-07-28", "end": "2026-07-29"},
                    "nmIds": list(range(1026, 1051)), "topOrderBy": "openToCart",
                    "orderBy": {"field": "avgPosition", "mode": "asc"}, "limit": 30}


def test_comparison_periods_from_first_capture(spark, land):
    rows = [_resp(1, "2026-06-02 21:30:00", [], batch=0), _resp(2, "2026-06-02 20:00:00", [], batch=1)]
    rows[1]["run_id"] = rows[0]["run_id"]
    d = land(search_responses=rows)
    got = rows_of(search.comparison_periods(spark, d))
    assert [(r["run_day"], r["current_start"], r["past_start"], r["past_end"]) for r in got] == [
        (date(2026, 6, 2), date(2026, 6, 1), date(2026, 5, 30), date(2026, 5, 31))]


def test_load_rewrites_touched_days_and_rerun_is_stable(spark, land):
    early = [r for r in RESPONSES if r["seq"] <= 7]
    table = os.path.join(tempfile.mkdtemp(prefix="sq-"), "search_queries")
    search.run_search_funnel_load(spark, land(search_responses=early), table)
    before = rows_of(spark.read.parquet(table).select(*search.COLUMNS), ORDER)
    d_all = land(search_responses=RESPONSES)
    search.run_search_funnel_load(spark, d_all, table)
    search.run_search_funnel_load(spark, d_all, table)
    after = rows_of(spark.read.parquet(table).select(*search.COLUMNS), ORDER)
    assert after == _expected_table(RESPONSES)
    assert [r for r in after if r["day"] == date(2026, 6, 1)] == before


def test_stream_equals_batch_for_any_split(spark):
    want = _expected_table(RESPONSES)
    schema = SCHEMAS["search_responses"]
    for size in (1, 3):
        source = tempfile.mkdtemp(prefix="search-stream-")
        seqs = sorted({r["seq"] for r in RESPONSES})
        for i in range(0, len(seqs), size):
            part = [r for r in RESPONSES if r["seq"] in seqs[i:i + size]]
            spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in part],
                                  schema).coalesce(1).write.mode("append").parquet(source)
        table = os.path.join(tempfile.mkdtemp(prefix="search-stream-t-"), "search_queries")
        jobs.run_search_funnel_stream(spark, source, table, tempfile.mkdtemp(prefix="ck-"),
                                      max_files_per_trigger=1)
        assert rows_of(spark.read.parquet(table).select(*search.COLUMNS), ORDER) == want


def test_position_changes(spark, land):
    rows = [_resp(1, "2026-06-02 05:00:00", [_item(100, "a", avgPosition=_cur(3.0)),
                                             _item(100, "b", avgPosition=_cur(1.0))]),
            _resp(2, "2026-06-03 05:00:00", [_item(100, "a", avgPosition=_cur(2.5)),
                                             _item(100, "b", avgPosition=_cur(1.0))]),
            _resp(3, "2026-06-04 05:00:00", [_item(100, "a", avgPosition=_cur(None))])]
    d = land(search_responses=rows)
    got = rows_of(search.search_position_changes(spark, d), ["keyword", "day"])
    assert [(r["keyword"], r["day"], r["prev_rank"], r["rank"]) for r in got] == [
        ("a", date(2026, 6, 2), 3.0, 2.5), ("a", date(2026, 6, 3), 2.5, None)]


def test_stream_restart_resumes_without_loss(spark):
    schema = SCHEMAS["search_responses"]
    source = tempfile.mkdtemp(prefix="search-restart-")
    table = os.path.join(tempfile.mkdtemp(prefix="search-restart-t-"), "search_queries")
    checkpoint = tempfile.mkdtemp(prefix="search-restart-ck-")

    def land_seqs(seqs):
        part = [r for r in RESPONSES if r["seq"] in seqs]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in part], schema) \
            .coalesce(1).write.mode("append").parquet(source)

    land_seqs({1, 2, 3, 4})
    jobs.run_search_funnel_stream(spark, source, table, checkpoint, max_files_per_trigger=1)
    land_seqs({5, 6, 7, 8})
    jobs.run_search_funnel_stream(spark, source, table, checkpoint, max_files_per_trigger=1)
    jobs.run_search_funnel_stream(spark, source, table, checkpoint, max_files_per_trigger=1)
    got = rows_of(spark.read.parquet(table).select(*search.COLUMNS), ORDER)
    assert got == _expected_table(RESPONSES)


def test_funnel_conversion(spark, land):
    d = land(search_responses=RESPONSES)
    got = {(r["sku"], r["day"]): r for r in rows_of(search.search_funnel_conversion(spark, d))}
    r = got[(100, date(2026, 6, 1))]
    assert r["click_rate"] == r["clicks"] / r["frequency"]
    assert r["order_rate"] == r["orders"] / r["baskets"]
