"""Advertising ledger: flattening, rejects, differencing, loads and the stream."""

from __future__ import annotations

import json
import os
import re
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.plans import ads
from marketlens.sources.landed import SCHEMAS
from marketlens.streaming import jobs

from conftest import rows_of, utc

D1 = ["2026-06-01", "2026-06-01"]


def _poll(seq, at, elements, status=200, account=1, raw=None):
    body = raw if raw is not None else json.dumps(elements)
    return {"run_id": f"r{seq}", "account_id": account, "captured_at": utc(at), "seq": seq,
            "http_status": status, "body": body}


def _el(advert, views=None, clicks=None, spent=None, atbs=None, shks=None, revenue=None,
        dates=D1, **extra):
    e = {"dates": dates}
    if advert is not None:
        e["advertId"] = advert
    for k, v in (("views", views), ("clicks", clicks), ("sum", spent), ("atbs", atbs),
                 ("shks", shks), ("sum_price", revenue)):
        if v is not None:
            e[k] = v
    e.update(extra)
    return e


# Made-up polls for the test; some bodies are deliberately empty, truncated or errors.
POLLS = [
    _poll(1, "2026-06-01 06:00:00", [_el(10, 100, 5, 12.3, 1, 0, 0)]),
    _poll(1, "2026-06-01 06:00:00", [_el(10, 100, 5, 12.3, 1, 0, 0)]),       # copy of a landing
    _poll(2, "2026-06-01 07:00:00", [_el(10, 150, 7, 20.05, 2, 1, 999.99),
                                     _el(11, clicks=3),                        # absent counters
                                     _el(None, 4, 0, 0.1)]),                   # absent advertId
    _poll(3, "2026-06-01 08:00:00", [_el(10, 140, 7, 20.15, 2, 1, 999.99),    # views go down
                                     _el(11, views=None, clicks=5, extra_null=True),
                                     _el(0, 8, 1, 0.2)]),
    _poll(4, "2026-06-01 07:00:00", [_el(10, 999, 99, 99.99, 9, 9, 9)]),      # poll second seen
    _poll(5, "2026-06-01 06:30:00", [_el(10, 160, 8, 21.0, 2, 2, 1500.5)]),   # landed late
    _poll(6, "2026-06-01 09:00:00", None, status=500, raw='{"error":"x"}'),
    _poll(7, "2026-06-01 09:00:01", None, raw=""),
    _poll(8, "2026-06-01 09:00:02", None, raw="null"),
    _poll(9, "2026-06-01 09:00:03", None, raw="[]"),
    _poll(10, "2026-06-01 09:00:04", None, raw='[{"advertId":10,"views":'),
    _poll(11, "2026-06-01 20:59:59", [_el(10, 170, 8, 21.0, 2, 2, 1500.5)]),   # 23:59:59 Moscow
    _poll(12, "2026-06-01 21:00:00", [_el(10, 3, 0, 0.05, 0, 0, 0, dates=["2026-06-02"] * 2)]),
    _poll(13, "2026-06-01 21:05:00", [_el(12, None, 1, dates=["2026-13-01"] * 2),
                                      {"advertId": 12, "views": None, "dates": D1},
                                      {"advertId": 12, "views": 1}]),
    _poll(14, "2026-06-01 22:00:00", [_el(10, 5, 1, 0.07, 0, 0, 0, dates=["2026-06-02"] * 2)],
          account=2),
]


def _expected_ledger(polls) -> list[dict]:
    """Brute force: flatten, first per key, then difference within campaign and day by seq."""
    seen_seq, elements = set(), []
    for p in sorted(polls, key=lambda p: p["seq"]):
        if p["http_status"] != 200 or p["seq"] in seen_seq:
            continue
        seen_seq.add(p["seq"])
        try:
            arr = json.loads(p["body"], parse_float=Decimal)
        except (ValueError, TypeError):
            continue
        if not isinstance(arr, list):
            continue
        wall = (p["captured_at"] + timedelta(hours=3)).replace(tzinfo=None, microsecond=0)
        for n, e in enumerate(arr):
            fields = {"views": "views", "clicks": "clicks", "spent": "sum", "baskets": "atbs",
                      "orders": "shks", "revenue": "sum_price"}
            if any(k in e and e[k] is None for k in fields.values()):
                continue
            first = (e.get("dates") or [None])[0]
            if not (isinstance(first, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", first)):
                continue
            try:
                day = date.fromisoformat(first)
            except ValueError:
                continue
            row = {"account_id": p["account_id"], "campaign_id": e.get("advertId", 0),
                   "api_received_at": wall, "day": day, "seq": p["seq"], "n": n}
            for out, src in fields.items():
                v = e.get(src, 0)
                row[out] = Decimal(v).quantize(Decimal("0.01")) if out in ("spent", "revenue") else v
            elements.append(row)
    kept, keys = [], set()
    for r in elements:
        k = (r["account_id"], r["campaign_id"], r["api_received_at"])
        if k not in keys:
            keys.add(k)
            kept.append(r)
    last: dict = {}
    out = []
    for r in kept:
        g = (r["account_id"], r["campaign_id"], r["day"])
        prev = last.get(g)
        stored = {c: r[c] - (prev[c] if prev else 0) for c in ads.COUNTERS}
        last[g] = r
        out.append({"account_id": r["account_id"], "campaign_id": r["campaign_id"],
                    "api_received_at": r["api_received_at"], "day": r["day"], **stored})
    return out


KEY_ORDER = ["account_id", "campaign_id", "api_received_at"]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple(r[c] for c in KEY_ORDER))


def test_ledger_matches_brute_force(spark, land):
    d = land(ad_stat_polls=POLLS)
    got = rows_of(ads.ad_increments(spark, d), KEY_ORDER)
    assert got == _sorted(_expected_ledger(POLLS))
    assert ads.ad_increments(spark, d).columns == ads.LEDGER_COLUMNS


def test_ledger_law_and_daily_totals(spark, land):
    d = land(ad_stat_polls=POLLS)
    ledger = ads.ad_increments(spark, d)
    sums = {(r["account_id"], r["campaign_id"], r["day"]): r for r in
            rows_of(ledger.groupBy(*ads.DAY_GROUP).agg(*[F.sum(c).alias(c) for c in ads.COUNTERS]))}
    totals = {(r["account_id"], r["campaign_id"], r["day"]): r
              for r in rows_of(ads.daily_campaign_totals(spark, d))}
    assert sums.keys() == totals.keys()
    for k in sums:
        assert all(sums[k][c] == totals[k][c] for c in ads.COUNTERS)
    # Campaign 10 on June 1: the last kept poll by seq is seq 11.
    t = totals[(1, 10, date(2026, 6, 1))]
    assert (t["views"], t["spent"], t["revenue"]) == (170, Decimal("21.00"), Decimal("1500.50"))


def test_daily_report(spark, land):
    d = land(ad_stat_polls=POLLS)
    got = {(r["account_id"], r["day"]): r for r in rows_of(ads.ads_daily_report(spark, d))}
    june1 = got[(1, date(2026, 6, 1))]
    # Campaigns 10, 11 and 0 (absent advertId and id 0 share campaign 0); every element
    # of campaign 12 is refused.
    assert june1["campaigns"] == 3
    assert june1["views"] == 170 + 0 + 8
    assert got[(2, date(2026, 6, 2))]["spent"] == Decimal("0.07")


def test_campaign_efficiency(spark, land):
    d = land(ad_stat_polls=POLLS)
    got = {(r["account_id"], r["campaign_id"], r["day"]): r
           for r in rows_of(ads.campaign_daily_efficiency(spark, d))}
    c10 = got[(1, 10, date(2026, 6, 1))]
    assert (c10["ctr"], c10["cpc"], c10["cr"]) == (8 / 170, 21.0 / 8, 2 / 8)
    assert c10["ad_cost_share"] == 21.0 / 1500.5
    c11 = got[(1, 11, date(2026, 6, 1))]
    assert c11["ctr"] is None and c11["cpc"] == 0.0 and c11["ad_cost_share"] is None


def test_flat_rows_keep_absent_and_null_apart(spark, land):
    d = land(ad_stat_polls=POLLS)
    flat = {(r["seq"], r["element_no"]): r for r in rows_of(ads.ad_stats_flat(spark, d))}
    assert (1, 0) in flat and len([k for k in flat if k[0] == 1]) == 1
    assert flat[(2, 1)]["views"] == 0 and flat[(2, 1)]["clicks"] == 3
    assert flat[(2, 2)]["campaign_id"] == 0
    assert flat[(13, 1)]["views"] is None
    assert flat[(13, 0)]["day"] is None
    assert flat[(2, 0)]["api_received_at"] == datetime(2026, 6, 1, 10, 0, 0)


def test_rejects(spark, land):
    d = land(ad_stat_polls=POLLS)
    got = {(r["seq"], r["element_no"]): r["reason"] for r in rows_of(ads.ad_poll_rejects(spark, d))}
    assert got == {(7, None): "unreadable_body", (10, None): "unreadable_body",
                   (13, 0): "bad_day", (13, 1): "null_counter", (13, 2): "bad_day"}


def test_poll_minus_stored_totals(spark, land):
    d = land(ad_stat_polls=POLLS)
    got = rows_of(ads.poll_minus_stored_totals(spark, d), ["account_id", "campaign_id"])
    # Account 1's newest status-200 row is seq 13: its one readable element is bad-dayed,
    # so it passes through unchanged with no day; account 2 has no history.
    by_account = {}
    for r in got:
        by_account.setdefault(r["account_id"], []).append(r)
    assert [r["views"] for r in by_account[2]] == [5]
    assert {r["campaign_id"] for r in by_account[1]} == {12}


def test_load_is_rerun_safe_and_runs_per_day(spark, land):
    d = land(ad_stat_polls=POLLS)
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ad_ledger")
    first = ads.run_ads_ledger_load(spark, d, ledger, day="2026-06-01")
    second = ads.run_ads_ledger_load(spark, d, ledger)
    again = ads.run_ads_ledger_load(spark, d, ledger)
    stored = rows_of(spark.read.parquet(ledger).select(*ads.LEDGER_COLUMNS), KEY_ORDER)
    assert first > 0 and second > 0 and again == 0
    assert stored == _sorted(_expected_ledger(POLLS))


def _land_in_files(spark, polls, chunks) -> str:
    """Write polls in ``seq`` order as one Parquet file per chunk of distinct seqs."""
    folder = tempfile.mkdtemp(prefix="polls-stream-")
    seqs = sorted({p["seq"] for p in polls})
    size = max(1, -(-len(seqs) // chunks))
    schema = SCHEMAS["ad_stat_polls"]
    for i in range(0, len(seqs), size):
        part = [p for p in polls if p["seq"] in seqs[i:i + size]]
        df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in part], schema)
        df.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_stream_equals_batch_for_any_split(spark, land):
    want = _sorted(_expected_ledger(POLLS))
    for chunks in (1, 4, 15):
        source = _land_in_files(spark, POLLS, chunks)
        ledger = os.path.join(tempfile.mkdtemp(prefix="stream-"), "ad_ledger")
        checkpoint = tempfile.mkdtemp(prefix="stream-ck-")
        jobs.run_ads_ledger_stream(spark, source, ledger, checkpoint, max_files_per_trigger=1)
        got = rows_of(spark.read.parquet(ledger).select(*ads.LEDGER_COLUMNS), KEY_ORDER)
        assert got == want, chunks


def test_stream_restart_resumes_without_double_counting(spark):
    early = [p for p in POLLS if p["seq"] <= 5]
    late = [p for p in POLLS if p["seq"] > 5]
    source = _land_in_files(spark, early, 2)
    ledger = os.path.join(tempfile.mkdtemp(prefix="restart-"), "ad_ledger")
    checkpoint = tempfile.mkdtemp(prefix="restart-ck-")
    jobs.run_ads_ledger_stream(spark, source, ledger, checkpoint, max_files_per_trigger=1)
    jobs.run_ads_ledger_stream(spark, source, ledger, checkpoint, max_files_per_trigger=1)
    schema = SCHEMAS["ad_stat_polls"]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in late], schema) \
        .coalesce(1).write.mode("append").parquet(source)
    jobs.run_ads_ledger_stream(spark, source, ledger, checkpoint, max_files_per_trigger=1)
    got = rows_of(spark.read.parquet(ledger).select(*ads.LEDGER_COLUMNS), KEY_ORDER)
    assert got == _sorted(_expected_ledger(POLLS))


CAMPAIGN_LISTS = [
    {"run_id": "c1", "account_id": 1, "captured_at": utc("2026-06-01 21:30:00"), "seq": 1,
     "http_status": 200, "body": json.dumps([
         {"advertId": 5, "type": 8, "status": 9}, {"advertId": 6, "status": 11},
         {"advertId": None, "status": 9}, {"advertId": 5, "status": 9}, {"advertId": 0, "status": 9},
         {"status": 9}, {"advertId": 7}])},
    {"run_id": "c2", "account_id": 1, "captured_at": utc("2026-06-02 08:00:00"), "seq": 2,
     "http_status": 200, "body": json.dumps([{"advertId": 6, "status": 11}])},
    {"run_id": "c3", "account_id": 2, "captured_at": utc("2026-06-02 08:00:00"), "seq": 3,
     "http_status": 429, "body": '{"error":"too many"}'},
    {"run_id": "c4", "account_id": 2, "captured_at": utc("2026-06-02 08:00:00"), "seq": 4,
     "http_status": 200, "body": None},
]


def test_campaign_elements_and_running_ids(spark, land):
    # seq 1 is landed twice: its elements appear once each.
    lists = [CAMPAIGN_LISTS[0]] * 2 + CAMPAIGN_LISTS[1:]
    d = land(campaign_lists=lists)
    els = rows_of(ads.campaign_payload_elements(spark, d), ["seq", "element_no"])
    assert [(r["seq"], r["element_no"], r["advert_id"], r["status"]) for r in els] == [
        (1, 0, 5, 9), (1, 1, 6, 11), (1, 2, None, 9), (1, 3, 5, 9), (1, 4, 0, 9),
        (1, 5, None, 9), (1, 6, 7, None), (2, 0, 6, 11)]
    running = rows_of(ads.active_campaign_ids(spark, d), ["seq", "element_no"])
    assert [(r["element_no"], r["campaign_id"]) for r in running] == [(0, 5), (3, 5), (4, 0)]
    bodies = rows_of(ads.campaign_request_bodies(spark, d), ["seq"])
    assert len(bodies) == 1
    assert json.loads(bodies[0]["body"]) == [
        {"id": 5, "dates": ["2026-06-02", "2026-06-02"]},
        {"id": 5, "dates": ["2026-06-02", "2026-06-02"]},
        {"id": 0, "dates": ["2026-06-02", "2026-06-02"]}]


def test_report_day(spark, land):
    d = land(ad_stat_polls=POLLS[:3])
    got = rows_of(ads.report_day(spark, d), ["seq"])
    assert [r["seq"] for r in got] == [1, 2]
    assert got[0]["moscow_time"] == datetime(2026, 6, 1, 9, 0, 0)
    assert (got[0]["today_label"], got[0]["yesterday_label"]) == ("01.06.2026", "31.05.2026")


def test_load_side_outputs(spark, land):
    d = land(ad_stat_polls=POLLS, campaign_lists=CAMPAIGN_LISTS)
    base = tempfile.mkdtemp(prefix="ads-side-")
    ads.run_ads_ledger_load(spark, d, f"{base}/ad_ledger", rejects_path=f"{base}/rejects",
                            requests_path=f"{base}/requests")
    rejects = {(r["seq"], r["element_no"]) for r in rows_of(spark.read.parquet(f"{base}/rejects"))}
    assert rejects == {(7, None), (10, None), (13, 0), (13, 1), (13, 2)}
    requests = rows_of(spark.read.json(f"{base}/requests"))
    assert [r["seq"] for r in requests] == [1]


def test_poll_gaps(spark, land):
    d = land(ad_stat_polls=POLLS)
    got = {(r["account_id"], r["day"]): r for r in rows_of(ads.ad_poll_gaps(spark, d))}
    june1 = got[(1, date(2026, 6, 1))]
    # Readable polls on June 1 (Moscow): seqs 1-5, 9 (an empty array) and 11; seq 8 is
    # JSON null, not an array, and seqs 7 and 10 do not parse.
    assert june1["polls"] == 7 and june1["hours_covered"] == 5
    assert june1["missing_hours"] == [h for h in range(24) if h not in (9, 10, 11, 12, 23)]
    assert got[(1, date(2026, 6, 2))]["missing_hours"] == list(range(1, 24))
