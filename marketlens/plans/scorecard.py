"""The morning overview: one row per seller account and Moscow day over all pipelines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.time import moscow_day
from marketlens.plans import ads, positions, price_check, ratings, search, shelf_prices

KEY = ["account_id", "day"]


def join_days(*reports: DataFrame) -> DataFrame:
    """Daily reports side by side; an account's day is listed if any report has it."""
    return reduce(lambda left, right: left.join(right, KEY, "full"), reports)


def account_daily_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertising, search, shelf price, rating, leaderboard and price-check results per account and day.

    Columns of a pipeline without results that day are null.  Search and leaderboard
    results count for the day that they report on, the others for the day of collection.
    """
    advertising = ads.ads_daily_report(spark, tables_dir).select(
        *KEY, F.col("campaigns").alias("ad_campaigns"),
        *[F.col(m).alias(f"ad_{m}") for m in ads.COUNTERS],
        F.when(F.col("revenue") != 0, F.col("spent").cast("double") / F.col("revenue").cast("double"))
        .alias("ad_cost_share"))
    funnel = search.search_funnel_by_sku(spark, tables_dir).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("search_skus"), F.sum("clicks").alias("search_clicks"),
        F.sum("baskets").alias("search_baskets"), F.sum("orders").alias("search_orders"))
    shelf = shelf_prices.shelf_prices_load(spark, tables_dir).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("shelf_offers"), F.avg("cofinancing").alias("mean_cofinancing"))
    rated = ratings.ratings_load(spark, tables_dir).groupBy(*KEY).agg(
        F.count("rating").alias("rated_skus"), F.avg("rating").alias("mean_rating"))
    leaderboard = positions.positions_load(spark, tables_dir).groupBy(*KEY).agg(
        F.count_distinct("category").alias("leaderboard_categories"),
        F.count_distinct("seller").alias("competing_sellers"),
        F.sum("revenue").alias("competitor_revenue"))
    checks = price_check.price_check_history(spark, tables_dir).groupBy(
        "account_id", moscow_day("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("price_checks"), F.count_if(~F.col("verdict")).alias("failed_price_checks"))
    return join_days(advertising, funnel, shelf, rated, leaderboard, checks)
