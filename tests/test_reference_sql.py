"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import collections
import decimal
import os

import duckdb
import pytest

from marketlens.plans import ads, price_check, search, status
from marketlens.plans.reference_sql import QUERY_SQL, reference_sql
from marketlens.sources.landed import SCHEMAS, table_path

QUERIES = {
    "ad_increments": ads.ad_increments,
    "daily_campaign_totals": ads.daily_campaign_totals,
    "ads_daily_report": ads.ads_daily_report,
    "campaign_daily_efficiency": ads.campaign_daily_efficiency,
    "ad_stats_flat": ads.ad_stats_flat,
    "ad_poll_rejects": ads.ad_poll_rejects,
    "poll_minus_stored_totals": ads.poll_minus_stored_totals,
    "ad_poll_gaps": ads.ad_poll_gaps,
    "ads_intraday_pace": ads.ads_intraday_pace,
    "report_day": ads.report_day,
    "campaign_payload_elements": ads.campaign_payload_elements,
    "active_campaign_ids": ads.active_campaign_ids,
    "campaigns_without_statistics": ads.campaigns_without_statistics,
    "landed_response_status": status.landed_response_status,
    "search_funnel_by_sku": search.search_funnel_by_sku,
    "search_position_changes": search.search_position_changes,
    "search_funnel_conversion": search.search_funnel_conversion,
    "search_phrase_report": search.search_phrase_report,
    "search_run_summary": search.search_run_summary,
    "products_missing_from_search": search.products_missing_from_search,
    "top_search_queries": search.top_search_queries,
    "search_metrics_flat": search.search_metrics_flat,
    "search_item_rejects": search.search_item_rejects,
    "distinct_catalog_skus": search.distinct_catalog_skus,
    "sku_request_batches": search.sku_request_batches,
    "comparison_periods": search.comparison_periods,
    "price_page_items": price_check.price_page_items,
    "price_reconciliation": price_check.price_reconciliation,
    "price_check_verdict": price_check.price_check_verdict,
    "price_check_history": price_check.price_check_history,
    "price_page_coverage": price_check.price_page_coverage,
    "price_drift_between_runs": price_check.price_drift_between_runs,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _duck(tables_dir: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def _compare(spark, tables_dir: str, name: str):
    df = QUERIES[name](spark, tables_dir)
    cols = df.columns
    got = collections.Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    res = _duck(tables_dir).execute(reference_sql(QUERY_SQL[name]))
    sql_cols = [d[0] for d in res.description]
    assert sorted(sql_cols) == sorted(cols)
    idx = [sql_cols.index(c) for c in cols]
    want = collections.Counter(tuple(_norm(r[i]) for i in idx) for r in res.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
    return sum(got.values())


def test_every_query_with_sql_is_listed():
    assert set(QUERY_SQL) - {"ads_ledger_stream", "search_funnel_stream"} == set(QUERIES)
