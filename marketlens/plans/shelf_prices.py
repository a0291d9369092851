"""Shelf prices: seller price, shelf price, co-financing rate and product link per offer and day.

Listing pages are decoded into offer rows, one page per row.  An offer
whose price node is missing, whose price has no digits, or whose seller
price is 0 ends its page, unless the load is told to drop only that offer.  Offers without a seller SKU are quarantined.  The
last landing of each seller SKU and day wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions import text as tx
from marketlens.functions.money import cofinancing_rate as cofinancing_expr
from marketlens.functions.time import moscow_day
from marketlens.operators.merge import last_per_key
from marketlens.plans.positions import DROP_REST_OF_PAGE, DROP_ROW
from marketlens.session import write_scratch
from marketlens.sources.html_pages import OFFER_MARKUP, OfferMarkup, decode_offer_pages
from marketlens.sources.landed import read_table

KEY = ["account_id", "sku_seller", "day"]
COLUMNS = ["account_id", "sku_seller", "day", "my_price", "price_in_display", "cofinancing", "link"]


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_offer_pages(read_table(spark, tables_dir, "offer_pages"))


def exploded_offers(pages: DataFrame) -> DataFrame:
    """One row per offer ``tr``, copies of a landing collapsed."""
    return (pages.select("account_id", "seq", F.explode("rows").alias("_r"))
            .select("account_id", "seq", "_r.*")
            .dropDuplicates(["seq", "row_no"]))


def is_bad_offer(r: Column) -> Column:
    """A missing price node, a price without digits, or a seller price of 0."""
    my_price = tx.clean_price(r["price_text"])
    return my_price.isNull() | tx.clean_price(r["showcase_text"]).isNull() | (my_price == 0)


def page_offers(pages: DataFrame) -> DataFrame:
    """Per page: how many offers precede the first bad one, and whether the page failed.

    Only the bad-offer test runs inside the array (where Spark evaluates
    lambdas without code generation); the offers themselves are parsed after
    they are exploded, by compiled expressions.
    """
    page_cols = ["run_id", "account_id", "seq", "captured_at", "page_no"]
    first_bad = F.array_position(F.transform(F.col("rows"), is_bad_offer), F.lit(True))
    marked = pages.select(*page_cols, "rows", first_bad.alias("_first_bad"))
    return marked.select(
        *page_cols, "rows",
        F.when(F.col("_first_bad") == 0, F.size("rows"))
         .otherwise(F.col("_first_bad") - 1).alias("kept_count"),
        (F.col("_first_bad") > 0).alias("failed"))


def kept_offers(pages: DataFrame, link_marker: str = tx.PRODUCT_LINK_MARKER,
                on_error: str = DROP_REST_OF_PAGE) -> DataFrame:
    """Offers before the first bad one of each page, or all good ones, one row per offer, with the day.

    The product link is the offer's first link that contains ``link_marker``.

    Copies of a landing are not collapsed: they share ``seq`` and offer order,
    so they cannot change a last-wins result.
    """
    if on_error not in (DROP_REST_OF_PAGE, DROP_ROW):
        raise ValueError(f"on_error must be {DROP_REST_OF_PAGE!r} or {DROP_ROW!r}, not {on_error!r}")
    r = F.col("_r")
    if on_error == DROP_ROW:
        offers = (pages.select("account_id", "seq", "captured_at", F.explode("rows").alias("_r"))
                  .filter(~is_bad_offer(r)))
    else:
        offers = (page_offers(pages)
                  .select("account_id", "seq", "captured_at", "kept_count",
                          F.posexplode("rows").alias("_pos", "_r"))
                  .filter(F.col("_pos") < F.col("kept_count")))
    my_price = tx.clean_price(r["price_text"])
    shelf = tx.clean_price(r["showcase_text"])
    return offers.select(
        "account_id", "seq", moscow_day("captured_at").alias("day"),
        r["row_no"].alias("row_no"),
        F.when(F.coalesce(r["sku_text"], F.lit("")) != "", r["sku_text"]).alias("sku_seller"),
        my_price.alias("my_price"), shelf.alias("price_in_display"),
        cofinancing_expr(my_price, shelf).alias("cofinancing"),
        tx.first_product_url(r["hrefs"], link_marker).alias("link"))


def latest_shelf_prices(pages: DataFrame) -> DataFrame:
    """shelf_prices rows: last offer by ``(seq, row_no)`` per account, seller SKU and day."""
    offers = kept_offers(pages).filter(F.col("sku_seller").isNotNull())
    return last_per_key(offers.select(*COLUMNS, "seq", "row_no"), KEY, ["seq", "row_no"]) \
        .select(*COLUMNS)


def bad_offers(pages: DataFrame) -> DataFrame:
    """Every bad offer with its page, row number and the first thing wrong with it."""
    my_price, shelf = tx.clean_price("price_text"), tx.clean_price("showcase_text")
    reason = (F.when(F.col("price_text").isNull(), "missing_price").when(F.col("showcase_text").isNull(), "missing_shelf_price")
              .when(my_price.isNull(), "unreadable_price").when(shelf.isNull(), "unreadable_shelf_price")
              .when(my_price == 0, "zero_price"))
    return (exploded_offers(pages).select("account_id", "seq", "row_no", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def offers_without_sku(pages: DataFrame, on_error: str = DROP_REST_OF_PAGE) -> DataFrame:
    return kept_offers(pages, on_error=on_error).filter(F.col("sku_seller").isNull()).select(
        "account_id", "seq", "row_no", F.lit("missing_sku_seller").alias("reason")
    ).dropDuplicates(["seq", "row_no"])


def page_worklist(pages_raw: DataFrame, markup: OfferMarkup = OFFER_MARKUP) -> DataFrame:
    """Pages 1..max of each run from the first pager block of the run's first page 1."""
    first_pages = pages_raw.filter(F.col("page_no") == 1)
    return _worklist(decode_offer_pages(first_pages, markup=markup), pages_raw)


def _worklist(first_pages: DataFrame, all_pages: DataFrame) -> DataFrame:
    """:func:`page_worklist` from the decoded first pages and the numbers of all pages."""
    first = (first_pages.groupBy("run_id")
             .agg(F.min_by(F.struct("account_id", "pager_titles"), F.col("seq")).alias("_p"))
             .select("run_id", "_p.account_id", "_p.pager_titles"))
    numbers = F.transform(F.filter("pager_titles", lambda t: t.rlike("^[0-9]+$")),
                          lambda t: t.try_cast("int"))
    with_max = first.withColumn("max_page", F.array_max(numbers)).filter(F.col("max_page") >= 1)
    pages = with_max.select("run_id", "account_id", "max_page",
                            F.explode(F.sequence(F.lit(1), F.col("max_page"))).alias("page_no"))
    landed = all_pages.select("run_id", "page_no").distinct().withColumn("landed", F.lit(True))
    return (pages.join(landed, ["run_id", "page_no"], "left")
            .select("run_id", "page_no", "account_id", "max_page",
                    F.coalesce(F.col("landed"), F.lit(False)).alias("landed")))


def run_summary(pages: DataFrame) -> DataFrame:
    """Per run: pages without a bad offer, failed pages with their numbers, offers kept."""
    per_page = (page_offers(pages).select("run_id", "account_id", "seq", "page_no", "failed",
                                          F.col("kept_count").alias("_kept"))
                .dropDuplicates(["seq"]))
    return per_page.groupBy("run_id").agg(
        F.min("account_id").alias("account_id"),
        F.count_if(~F.col("failed")).cast("bigint").alias("pages_ok"),
        F.count_if(F.col("failed")).cast("bigint").alias("pages_failed"),
        F.sort_array(F.collect_list(F.when(F.col("failed"), F.col("page_no")))).alias("failed_pages"),
        F.sum("_kept").cast("bigint").alias("rows"))


# --- registered queries -------------------------------------------------------------------

def offer_row_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw seller SKU, price texts and links of every offer row."""
    return exploded_offers(_pages(spark, tables_dir)).select(
        "account_id", "seq", "row_no", "sku_text", "price_text", "showcase_text", "hrefs")


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller and shelf price texts read as whole numbers."""
    offers = exploded_offers(_pages(spark, tables_dir))
    return offers.select("seq", "row_no", "price_text",
                         tx.clean_price("price_text").alias("my_price"), "showcase_text",
                         tx.clean_price("showcase_text").alias("price_in_display"))


def cofinancing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-financing share of every offer with both prices and a non-zero seller price."""
    offers = exploded_offers(_pages(spark, tables_dir)).select(
        "seq", "row_no", tx.clean_price("price_text").alias("my_price"),
        tx.clean_price("showcase_text").alias("price_in_display"))
    return (offers.filter(F.col("my_price").isNotNull() & F.col("price_in_display").isNotNull()
                          & (F.col("my_price") != 0))
            .withColumn("cofinancing", cofinancing_expr("my_price", "price_in_display")))


def first_product_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first product-card link of every offer, made absolute."""
    offers = exploded_offers(_pages(spark, tables_dir))
    return offers.select("seq", "row_no", tx.first_product_url("hrefs").alias("link"))


def offer_page_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's pages to fetch, from its pagination, with whether they landed."""
    return page_worklist(read_table(spark, tables_dir, "offer_pages"))


def scrape_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: pages succeeded, pages failed with their numbers, and offers kept."""
    return run_summary(_pages(spark, tables_dir))


def shelf_prices_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily shelf_prices table from every landed listing page."""
    return latest_shelf_prices(_pages(spark, tables_dir))


def price_changes(shelf_prices: DataFrame) -> DataFrame:
    """Stored days whose shelf price differs from the previous stored day of the offer."""
    w = Window.partitionBy("account_id", "sku_seller").orderBy("day")
    prev = shelf_prices.select(
        "account_id", "sku_seller", "day", "price_in_display",
        F.lag("day").over(w).alias("prev_day"), F.lag("price_in_display").over(w).alias("prev_price"))
    return (prev.filter(F.col("prev_day").isNotNull()
                        & (F.col("price_in_display") != F.col("prev_price")))
            .select("account_id", "sku_seller", "day", "prev_day", "prev_price", "price_in_display"))


def shelf_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an offer's shelf price differs from its previous stored day."""
    return price_changes(shelf_prices_load(spark, tables_dir))


def run_shelf_prices_load(spark: SparkSession, tables_dir: str, table_path: str,
                          worklist_path: str | None = None, summary_path: str | None = None,
                          rejects_path: str | None = None, bad_offers_path: str | None = None,
                          on_error: str = DROP_REST_OF_PAGE) -> int:
    """:func:`load_offer_pages` for the landed listing pages of ``tables_dir``."""
    return load_offer_pages(read_table(spark, tables_dir, "offer_pages"), table_path, worklist_path, summary_path,
                            rejects_path, bad_offers_path=bad_offers_path, on_error=on_error)


def load_offer_pages(raw: DataFrame, table_path: str, worklist_path: str | None = None,
                     summary_path: str | None = None, rejects_path: str | None = None,
                     markup: OfferMarkup = OFFER_MARKUP, link_marker: str = tx.PRODUCT_LINK_MARKER,
                     bad_offers_path: str | None = None, on_error: str = DROP_REST_OF_PAGE) -> int:
    """Upsert listing pages into shelf_prices at ``table_path``, rewriting touched days.

    A bad offer drops the rest of its page, or only itself if ``on_error`` is ``"row"``.
    Side outputs: the page worklist, the per-run summary, the offers quarantined for a missing
    seller SKU and the bad offers.  ``markup`` and ``link_marker`` say how the pages
    mark their offers and product links.  Returns the rows in the rewritten days.
    """
    # Decoding costs far more than the rest, so all outputs share one pass over the pages.
    pages = write_scratch(decode_offer_pages(raw, markup=markup), "offer-pages")
    if worklist_path:
        _worklist(pages.filter(F.col("page_no") == 1), pages).write.mode("overwrite").parquet(worklist_path)
    if summary_path:
        run_summary(pages).write.mode("overwrite").parquet(summary_path)
    if rejects_path:
        offers_without_sku(pages, on_error).write.mode("overwrite").parquet(rejects_path)
    if bad_offers_path:
        bad_offers(pages).write.mode("overwrite").parquet(bad_offers_path)
    return store_shelf_prices(raw.sparkSession, pages, table_path, link_marker, on_error)


def store_shelf_prices(spark: SparkSession, decoded_pages: DataFrame, table_path: str,
                       link_marker: str = tx.PRODUCT_LINK_MARKER, on_error: str = DROP_REST_OF_PAGE) -> int:
    """Last-wins merge of decoded pages into the day-partitioned table at ``table_path``."""
    from marketlens.operators.sinks import merge_last_wins_into
    offers = kept_offers(decoded_pages, link_marker, on_error).filter(F.col("sku_seller").isNotNull())
    return merge_last_wins_into(spark, table_path, offers.select(*COLUMNS, "seq", "row_no"),
                                KEY, ["seq", "row_no"], COLUMNS)
