"""Column-level parsers, money rounding and Moscow calendar rules."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from marketlens.functions import text as tx
from marketlens.functions.money import amount_text, cofinancing_rate, round_exact
from marketlens.functions.time import comparison_periods, day_label, moscow_day, moscow_wall_time

from conftest import utc


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("cell, expected", [
    ("1 234 567 ₽", 1234567),
    ("1 234 567₽", 1234567),
    ("1 299,50 ₽", 50),
    ("48 374 ,50 ₽", 50),
    ("—", None),
    ("   ₽", None),
    ("12 ₽ and 34 ₽", 12),
    (None, None),
])
def test_parse_ruble_amount(spark, cell, expected):
    assert _one(spark, tx.parse_ruble_amount, cell) == expected


@pytest.mark.parametrize("cell, expected", [
    ("12,5 %", 12.5),
    ("-3,5", 3.5),
    ("12.5", 12.0),
    ("1 234,5", 1.0),
    (",", None),
    ("1,2,3", None),
    (",5", 0.5),
    ("0, 8", 0.0),
    ("—", None),
])
def test_parse_comma_decimal(spark, cell, expected):
    assert _one(spark, tx.parse_comma_decimal, cell) == expected


@pytest.mark.parametrize("text, expected", [
    ("1 299 ₽", 1299),
    ("1 299,50 ₽", 129950),
    ("-", None),
    ("1-2", None),
    ("—", None),
    ("", None),
    ("0 ₽", 0),
    ("-150", -150),
])
def test_clean_price(spark, text, expected):
    assert _one(spark, tx.clean_price, text) == expected


@pytest.mark.parametrize("number, expected", [
    (1400000123.0, "1400000123"), (123.9, "123"), (-7.5, "-7"), (None, None)])
def test_normalize_sku(spark, number, expected):
    assert _one(spark, tx.normalize_sku, number, "double") == expected


def test_split_rank_seller(spark):
    df = spark.createDataFrame([("1\nShop\nextra",), ("2",)], "c string")
    pos, seller = tx.split_rank_seller(F.col("c"))
    got = [tuple(r) for r in df.select(pos, seller).collect()]
    assert got == [("1", "Shop"), ("2", None)]


def test_first_product_url(spark):
    df = spark.createDataFrame([
        (["/cart", "//shelf.example/product/1", "https://shelf.example/product/2"],),
        (["https://SHELF.EXAMPLE/product/3"],),
        ([],)], "h array<string>")
    got = [r[0] for r in df.select(tx.first_product_url("h")).collect()]
    assert got == ["https://shelf.example/product/1", None, None]


@pytest.mark.parametrize("my, shelf, expected", [
    (160, 157, 0.0187),   # 3/160: the double lies just below the half
    (160, 159, 0.0063),   # 1/160
    (1000, 1100, -0.1),
    (100, 100, 0.0),
    (0, 10, None),
])
def test_cofinancing_rate(spark, my, shelf, expected):
    df = spark.createDataFrame([(my, shelf)], "m bigint, s bigint")
    assert df.select(cofinancing_rate("m", "s")).first()[0] == expected


def test_round_exact_matches_decimal_rounding(spark):
    from decimal import ROUND_HALF_EVEN, Decimal
    values = [i / 160 for i in range(-40, 41)] + [0.12345, 0.00005, 2.5e-5, 1 / 3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_exact(F.col("x"), 4)).collect()]
    want = [float(Decimal(v).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN)) for v in values]
    assert got == want


def test_amount_text(spark):
    df = spark.createDataFrame([("1299",), ("12.5",), (None,)], "a string")
    got = [r[0] for r in df.select(amount_text(F.col("a").cast("decimal(18,2)"))).collect()]
    assert got == ["1299.00", "12.50", None]


def test_moscow_day_and_labels(spark):
    df = spark.createDataFrame([(utc("2024-01-01 21:30:00"),), (utc("2024-01-01 20:59:59"),)],
                               "t timestamp")
    got = df.select(moscow_wall_time("t").alias("w"), moscow_day("t").alias("d"),
                    moscow_day("t", days_back=1).alias("y"),
                    day_label(moscow_day("t")).alias("label")).collect()
    assert got[0]["w"] == datetime(2024, 1, 2, 0, 30, 0)
    assert (got[0]["d"], got[0]["y"], got[0]["label"]) == (date(2024, 1, 2), date(2024, 1, 1),
                                                          "02.01.2024")
    assert got[1]["d"] == date(2024, 1, 1)


def test_wall_time_cuts_to_seconds(spark):
    df = spark.createDataFrame([(utc("2026-06-01 09:00:00").replace(microsecond=999999),)],
                               "t timestamp")
    assert df.select(moscow_wall_time("t")).first()[0] == datetime(2026, 6, 1, 12, 0, 0)


def test_comparison_periods(spark):
    df = spark.createDataFrame([(date(2024, 3, 1),)], "d date")
    p = comparison_periods(F.col("d"), 1)
    r = df.select(*[c.alias(n) for n, c in p.items()]).first().asDict()
    assert r == {"current_start": date(2024, 2, 29), "current_end": date(2024, 3, 1),
                 "past_start": date(2024, 2, 27), "past_end": date(2024, 2, 28)}
