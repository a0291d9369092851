"""The morning overview keeps an account's day if any pipeline has results for it."""

from __future__ import annotations

from datetime import date

from marketlens.plans import scorecard

from conftest import rows_of


def test_days_of_any_report_are_listed(spark):
    first, second = date(2026, 6, 1), date(2026, 6, 2)
    a = spark.createDataFrame([(1, first, 5), (1, second, 6)], "account_id long, day date, a long")
    b = spark.createDataFrame([(1, second, 7), (2, first, 8)], "account_id long, day date, b long")
    got = rows_of(scorecard.join_days(a, b), scorecard.KEY)
    assert [tuple(r.values()) for r in got] == [(1, first, 5, None), (1, second, 6, 7), (2, first, None, 8)]
