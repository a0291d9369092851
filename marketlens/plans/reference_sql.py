"""Reference SQL that states, in the DuckDB dialect, what several queries return.

Each file in ``sql/`` is named for what it computes and reads the landed
tables by their names.  Steps shared by several files are written once and
spliced in by name: ``{ad_poll_rows}`` stands for the text of
``ad_poll_rows.sql``.  The tests run a query and its reference SQL over the
same tables and compare the rows.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def expand(text: str, sql_dir: str = SQL_DIR) -> str:
    """Replace every ``{name}`` by the expanded text of ``name.sql``."""
    def fragment(match: re.Match) -> str:
        return expand(read_sql(match.group(1), sql_dir), sql_dir)
    return _PLACEHOLDER.sub(fragment, text)


def read_sql(name: str, sql_dir: str = SQL_DIR) -> str:
    with open(os.path.join(sql_dir, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The complete statement of ``name.sql`` with its shared steps spliced in."""
    return expand(read_sql(name))


# Query -> the reference SQL that states its result.
QUERY_SQL = {
    "ad_increments": "ad_increments",
    "ads_ledger_stream": "ad_increments",
    "daily_campaign_totals": "daily_campaign_totals",
    "ads_daily_report": "ads_daily_report",
    "campaign_daily_efficiency": "campaign_daily_efficiency",
    "ad_stats_flat": "ad_stats_flat",
    "ad_poll_rejects": "ad_poll_rejects",
    "poll_minus_stored_totals": "poll_minus_stored_totals",
    "ad_poll_gaps": "ad_poll_gaps",
    "ads_intraday_pace": "ads_intraday_pace",
    "report_day": "report_day",
    "campaign_payload_elements": "campaign_payload_elements",
    "active_campaign_ids": "active_campaign_ids",
    "campaigns_without_statistics": "campaigns_without_statistics",
    "landed_response_status": "landed_response_status",
    "search_funnel_stream": "search_queries",
    "search_funnel_by_sku": "search_funnel_by_sku",
    "search_position_changes": "search_position_changes",
    "search_funnel_conversion": "search_funnel_conversion",
    "search_phrase_report": "search_phrase_report",
    "search_run_summary": "search_run_summary",
    "products_missing_from_search": "products_missing_from_search",
    "top_search_queries": "top_search_queries",
    "search_metrics_flat": "search_metrics_flat",
    "search_item_rejects": "search_item_rejects",
    "distinct_catalog_skus": "distinct_catalog_skus",
    "sku_request_batches": "sku_request_batches",
    "comparison_periods": "comparison_periods",
    "price_page_items": "price_page_items",
    "price_reconciliation": "price_reconciliation",
    "price_check_verdict": "price_check_verdict",
    "price_check_history": "price_check_history",
    "price_page_coverage": "price_page_coverage",
    "price_drift_between_runs": "price_drift_between_runs",
}
