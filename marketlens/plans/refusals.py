"""What the page and workbook loads refuse, in one list.

A load keeps going when a page, an offer or a file is damaged.  This report names each refusal
once, so that a change in a marketplace's pages or reports is noticed before its data is missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import positions, shelf_prices
from marketlens.sources.html_pages import decode_offer_pages
from marketlens.sources.landed import read_table
from marketlens.sources.workbooks import decode_workbooks

COLUMNS = ["source", "item", "row_no", "account_id", "reason"]


def refused_leaderboards(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Pages of unlabelled categories, and the first bad row of every other page."""
    known = labels.select("leaf_id", F.lit(True).alias("known")).distinct()
    pages = positions.parsed_pages(positions.decoded_pages(raw)).join(known, "leaf_id", "left")
    first_bad = F.get(F.filter("_parsed", lambda r: r["bad"]), F.lit(0))["row_no"]
    return (pages.select(F.lit("leaderboard_pages").alias("source"), F.col("seq").cast("string").alias("item"),
                         F.when(F.col("known"), first_bad).alias("row_no"), "account_id",
                         F.when(F.col("known"), "bad_row").otherwise("unlabelled_category").alias("reason"))
            .filter("row_no is not null or reason = 'unlabelled_category'"))


def refused_offers(raw: DataFrame) -> DataFrame:
    """The first bad offer of every page, and the offers before it that have no seller SKU."""
    pages = shelf_prices.page_offers(decode_offer_pages(raw.select("run_id", "account_id", "seq", "captured_at",
                                                                   "page_no", "html")))
    offers = pages.select("seq", "account_id", "kept_count", F.explode("rows").alias("_r"))
    row_no = F.col("_r.row_no")
    reason = (F.when(row_no == F.col("kept_count"), "bad_offer")
              .when((row_no < F.col("kept_count")) & (F.coalesce("_r.sku_text", F.lit("")) == ""), "no_sku"))
    return (offers.select(F.lit("offer_pages").alias("source"), F.col("seq").cast("string").alias("item"),
                          row_no.alias("row_no"), "account_id", reason.alias("reason"))
            .filter("reason is not null"))


def refused_workbooks(files: DataFrame) -> DataFrame:
    """Files that are no workbooks or lack a wanted header."""
    return (decode_workbooks(files.select("file", "account_id", "content")).filter("reason is not null")
            .select(F.lit("rating_workbooks").alias("source"), F.col("file").alias("item"),
                    F.lit(None).cast("int").alias("row_no"), "account_id", "reason"))


def page_and_workbook_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leaderboard page, shelf-price offer and rating workbook that the loads refuse, with a reason."""
    refused = [
        refused_leaderboards(read_table(spark, tables_dir, "leaderboard_pages"),
                             read_table(spark, tables_dir, "category_labels")),
        refused_offers(read_table(spark, tables_dir, "offer_pages")),
        refused_workbooks(read_table(spark, tables_dir, "rating_workbooks")),
    ]
    return reduce(DataFrame.unionByName, refused).select(*COLUMNS).dropDuplicates(["source", "item", "row_no"])
