"""Landing health: responses per source, account, Moscow day and HTTP status."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.functions.time import moscow_day
from marketlens.sources.landed import read_table

API_SOURCES = ("search_responses", "campaign_lists", "ad_stat_polls", "price_pages")


def response_status(landings: dict[str, DataFrame]) -> DataFrame:
    """Distinct landings and unreadable bodies per source, account, day and status.

    Landings are first reduced to one row per ``seq`` within each group with a
    partial aggregation, then counted, so copies never reach the final count.
    """
    rows = [df.select(F.lit(name).alias("source"), "account_id",
                      moscow_day("captured_at").alias("day"), "http_status", "seq",
                      J.unreadable("body").alias("_bad"))
            for name, df in landings.items()]
    union = reduce(DataFrame.unionByName, rows)
    group = ["source", "account_id", "day", "http_status"]
    per_seq = union.groupBy(*group, "seq").agg(F.max("_bad").alias("_bad"))
    return per_seq.groupBy(*group).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("_bad").cast("bigint").alias("unreadable"))


def landed_response_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API responses per source, account, Moscow day and HTTP status."""
    return response_status({name: read_table(spark, tables_dir, name) for name in API_SOURCES})
