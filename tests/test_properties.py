"""Properties over random inputs: the ledger law, batch coverage and idempotent merges."""

from __future__ import annotations

import json
import math
from datetime import timedelta

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators.merge import insert_first_wins, upsert_last_wins
from marketlens.plans import ads, search

from conftest import rows_of, utc
from test_ads import _expected_ledger

# Each example runs Spark jobs, so examples are few and failures are not shrunk.
SETTINGS = settings(max_examples=6, deadline=None, database=None,
                    phases=[Phase.explicit, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up campaign counters for the test: one element per campaign and poll.
element = st.fixed_dictionaries({
    "advertId": st.integers(1, 3), "views": st.integers(0, 500), "clicks": st.integers(0, 50),
    "sum": st.integers(0, 100000).map(lambda c: c / 100), "atbs": st.integers(0, 9),
    "shks": st.integers(0, 9), "sum_price": st.integers(0, 100000).map(lambda c: c / 100)})
poll = st.tuples(st.integers(0, 40), st.lists(element, max_size=4))


@SETTINGS
@given(polls=st.lists(poll, min_size=1, max_size=8), order=st.randoms(use_true_random=False),
       copies=st.integers(0, 2))
def test_ledger_matches_brute_force_and_telescopes(spark, land, polls, order, copies):
    seqs = list(range(1, len(polls) + 1))
    order.shuffle(seqs)                       # landing order differs from capture order
    start = utc("2026-06-01 06:00:00")
    rows = []
    for seq, (second, elements) in zip(seqs, polls):
        for e in elements:
            e["dates"] = ["2026-06-01", "2026-06-01"]
        rows.append({"run_id": "r", "account_id": 1, "captured_at": start + timedelta(seconds=second),
                     "seq": seq, "http_status": 200, "body": json.dumps(elements)})
    rows += rows[:copies]                     # copies of a landing
    d = land(ad_stat_polls=rows)
    ledger = ads.ad_increments(spark, d)
    key = ["account_id", "campaign_id", "api_received_at"]
    assert rows_of(ledger, key) == sorted(_expected_ledger(rows), key=lambda r: tuple(r[k] for k in key))
    sums = ledger.groupBy(*ads.DAY_GROUP).agg(*[F.sum(c).alias(c) for c in ads.COUNTERS])
    assert rows_of(sums, ads.DAY_GROUP) == rows_of(ads.daily_campaign_totals(spark, d), ads.DAY_GROUP)


@SETTINGS
@given(sizes=st.lists(st.integers(1, 160), min_size=1, max_size=4))
def test_batches_cover_every_sku_once_with_balanced_sizes(spark, land, sizes):
    catalog = [{"sku": 10_000 * a + i, "account_id": a, "title": "t",
                "added_at": utc("2026-05-01 00:00:00")}
               for a, n in enumerate(sizes, start=1) for i in range(n)]
    got = rows_of(search.sku_request_batches(spark, land(sku_catalog=catalog)), ["account_id", "batch_no"])
    for a, n in enumerate(sizes, start=1):
        batches = [r for r in got if r["account_id"] == a]
        parts = math.ceil(n / 50)
        size = math.ceil(n / parts)
        assert [r["batch_size"] for r in batches] == [len(range(i, min(i + size, n)))
                                                      for i in range(0, n, size)]
        assert [s for r in batches for s in r["skus"]] == [10_000 * a + i for i in range(n)]
        assert max(r["batch_size"] for r in batches) <= 50


@SETTINGS
@given(target=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 9)), max_size=8),
       batch=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 9), st.integers(0, 20)), max_size=8))
def test_merges_are_idempotent(spark, target, batch):
    t = spark.createDataFrame(list({k: (k, v) for k, v in target}.values()) or [], "k int, v int")
    b = spark.createDataFrame(batch or [], "k int, v int, o int")
    once = upsert_last_wins(t, b, ["k"], ["o"])
    twice = upsert_last_wins(once, b, ["k"], ["o"])
    assert rows_of(once, ["k"]) == rows_of(twice, ["k"])
    assert len({r["k"] for r in rows_of(once)}) == len(rows_of(once))
    first = insert_first_wins(t, b, ["k"], ["o"])
    assert rows_of(insert_first_wins(first, b, ["k"], ["o"]), ["k"]) == rows_of(first, ["k"])
    stored = {r["k"]: r["v"] for r in rows_of(t)}
    assert all(r["v"] == stored[r["k"]] for r in rows_of(first) if r["k"] in stored)
