"""Search funnel: SKU request batches, landed search reports and the daily search_queries table.

Requests ask for the last two days against the two days before them, for
balanced batches of at most 50 SKUs.  Landed reports are flattened into one
row per account, SKU, search phrase and report day (the Moscow day before the
capture), where the last landing wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlens.functions import json as J
from marketlens.functions.time import comparison_periods as periods_of
from marketlens.functions.time import iso_day, moscow_day
from marketlens.operators.merge import last_per_key
from marketlens.operators.sequence import balanced_batch_numbers, ordinal_within_group
from marketlens.session import write_scratch
from marketlens.sources.landed import read_table

MAX_BATCH = 50
RESULT_LIMIT = 30
TOP_BY = "openToCart"
ORDER_BY = "avgPosition"

# search_queries column -> (report metric, type).
METRICS: dict[str, tuple[str, str]] = {
    "frequency": ("frequency", "bigint"),
    "rank": ("avgPosition", "double"),
    "clicks": ("openCard", "bigint"),
    "baskets": ("addToCart", "bigint"),
    "orders": ("orders", "bigint"),
    "visibility_in_search": ("visibility", "double"),
}
KEY = ["account_id", "sku", "keyword", "day"]
COLUMNS = ["account_id", "sku", "keyword", "day", *METRICS]


# --- requests -----------------------------------------------------------------------------

def distinct_skus(catalog: DataFrame) -> DataFrame:
    """Distinct non-null SKUs per account."""
    return catalog.filter(F.col("sku").isNotNull()).select("account_id", "sku").distinct()


def distinct_catalog_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's distinct catalog SKUs, the input of request batching."""
    return distinct_skus(read_table(spark, tables_dir, "sku_catalog"))


def sku_batches(catalog: DataFrame, max_size: int = MAX_BATCH) -> DataFrame:
    """Balanced consecutive batches of each account's SKUs in ascending order."""
    numbered = ordinal_within_group(distinct_skus(catalog), "account_id", "sku", "_r")
    batched = balanced_batch_numbers(numbered, "account_id", "_r", max_size)
    return batched.groupBy("account_id", "batch_no").agg(
        F.sort_array(F.collect_list("sku")).alias("skus"),
        F.count(F.lit(1)).cast("int").alias("batch_size"))


def sku_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's distinct SKUs split into balanced batches of at most 50."""
    return sku_batches(read_table(spark, tables_dir, "sku_catalog"))


def search_request_table(catalog: DataFrame, run_day: str, max_size: int = MAX_BATCH) -> DataFrame:
    """One report request body per SKU batch for ``run_day``; nothing is sent."""
    d = F.lit(run_day).cast("date")
    p = periods_of(d, 1)
    body = F.struct(
        F.struct(iso_day(p["current_start"]).alias("start"),
                 iso_day(p["current_end"]).alias("end")).alias("currentPeriod"),
        F.struct(iso_day(p["past_start"]).alias("start"),
                 iso_day(p["past_end"]).alias("end")).alias("pastPeriod"),
        F.col("skus").alias("nmIds"),
        F.lit(TOP_BY).alias("topOrderBy"),
        F.struct(F.lit(ORDER_BY).alias("field"), F.lit("asc").alias("mode")).alias("orderBy"),
        F.lit(RESULT_LIMIT).alias("limit"))
    return sku_batches(catalog, max_size).select("account_id", "batch_no",
                                                 F.to_json(body).alias("body"))


def search_request_bodies(spark: SparkSession, tables_dir: str, run_day: str) -> DataFrame:
    """Request bodies for every balanced SKU batch of each account on ``run_day``."""
    return search_request_table(read_table(spark, tables_dir, "sku_catalog"), run_day)


def comparison_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and comparison periods of each search run, from its first capture day."""
    runs = read_table(spark, tables_dir, "search_responses").groupBy("run_id").agg(
        F.min("account_id").alias("account_id"), F.min("captured_at").alias("_first"))
    d = moscow_day("_first")
    p = periods_of(d, 1)
    return runs.select("run_id", "account_id", d.alias("run_day"),
                       *[c.alias(n) for n, c in p.items()])


# --- responses ----------------------------------------------------------------------------

def _metric(item, field: str, dtype: str):
    """Current value of a metric object: absent metric or ``current`` is 0, null stays null."""
    return J.value_absent_as(item, f"$.{field}.current", dtype, 0)


def landed_items(responses: DataFrame, extra_metrics: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Every item of the landed responses and every refused response, from one reading of each body.

    ``reason`` says why the load refuses a row: a null SKU, a null phrase or a metric that is JSON
    null, or for a response as a whole, whose ``item_no`` is null, its status or its body.
    Copies of a landing are not collapsed here.
    """
    metrics = dict(METRICS, **(extra_metrics or {}))
    status, body, items = F.col("http_status"), F.col("_body"), F.col("_items")
    keys = ["account_id", "seq", "captured_at"]
    # Each step reads the one before in a projection of its own, so no body is parsed twice.  The
    # outer explode keeps responses without items, and with them one row to refuse.
    parsed = responses.select(*keys, "http_status", F.when(
        F.coalesce(status == 200, F.lit(True)), J.parse_body("body")).alias("_body"))
    listed = parsed.select(*keys, "http_status", body.isNull().alias("_unreadable"),
                           J.json_array(body, "$.data.items").alias("_items"))
    exploded = listed.select(
        *keys, F.when(status != 200, F.lit("failed_status")).when(F.col("_unreadable"), F.lit("unreadable_body"))
                .when(items.isNull(), F.lit("no_items")).alias("_refused"),
        F.posexplode_outer(F.when(status == 200, items)).alias("item_no", "_i"))
    i = F.col("_i")
    null_metric = F.lit(False)
    for _, (field, _) in metrics.items():
        null_metric = null_metric | J.is_json_null(i, f"$.{field}")
    sku = J.value(i, "$.nmId", "bigint")
    keyword = J.value(i, "$.text", "string")
    return exploded.select(
        "account_id", "seq", F.col("item_no").cast("int").alias("item_no"),
        sku.alias("sku"), keyword.alias("keyword"),
        moscow_day("captured_at", days_back=1).alias("day"),
        *[_metric(i, field, dtype).alias(name) for name, (field, dtype) in metrics.items()],
        F.when(F.col("item_no").isNull(), F.col("_refused"))
         .when(sku.isNull(), F.lit("null_sku"))
         .when(keyword.isNull(), F.lit("null_keyword"))
         .when(null_metric, F.lit("null_metric")).alias("reason"))


def response_items(responses: DataFrame, extra_metrics: dict[str, tuple[str, str]] | None = None
                   ) -> DataFrame:
    """One row per element of ``data.items`` of each readable status-200 response.

    Rows carry ``reason`` for items the load refuses; copies of a landing are not collapsed here.
    """
    return landed_items(responses, extra_metrics).filter(F.col("item_no").isNotNull())


def search_response_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``data.items`` of successful responses, one row per item."""
    items = response_items(read_table(spark, tables_dir, "search_responses"))
    return (items.dropDuplicates(["seq", "item_no"])
            .select("account_id", "seq", "item_no", "sku", "keyword"))


def item_rejects(responses: DataFrame) -> DataFrame:
    """Refused responses (``item_no`` null) and refused items, each with a reason."""
    return _refused(landed_items(responses))


def _refused(landed: DataFrame) -> DataFrame:
    return (landed.filter(F.col("reason").isNotNull()).select("seq", "item_no", "account_id", "reason")
            .dropDuplicates(["seq", "item_no"]))


def search_item_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and items the funnel load refuses, with a reason."""
    return item_rejects(read_table(spark, tables_dir, "search_responses"))


def accepted_items(responses: DataFrame) -> DataFrame:
    return _accepted(landed_items(responses))


def _accepted(landed: DataFrame) -> DataFrame:
    return landed.filter(F.col("item_no").isNotNull() & F.col("reason").isNull()).drop("reason")


def search_metrics_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted item flattened to SKU, phrase, report day and six funnel metrics."""
    items = accepted_items(read_table(spark, tables_dir, "search_responses"))
    return items.dropDuplicates(["seq", "item_no"]).select(
        "account_id", "seq", "item_no", "sku", "keyword", "day", *METRICS)


def latest_search_rows(responses: DataFrame) -> DataFrame:
    """search_queries rows: the last item by ``(seq, item_no)`` per account, SKU, phrase and day."""
    items = accepted_items(responses).select(*COLUMNS, "seq", "item_no")
    return last_per_key(items, KEY, ["seq", "item_no"]).select(*COLUMNS)


def search_funnel_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily search_queries table built from every landed response."""
    return latest_search_rows(read_table(spark, tables_dir, "search_responses"))


def search_funnel_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funnel of each SKU summed over its search phrases."""
    rows = search_funnel_load(spark, tables_dir)
    return rows.groupBy("account_id", "sku", "day").agg(
        F.count(F.lit(1)).alias("keywords"),
        *[F.sum(m).cast("bigint").alias(m) for m in ["frequency", "clicks", "baskets", "orders"]])


def funnel_conversion(by_sku: DataFrame) -> DataFrame:
    """Funnel ratios of each SKU and day; null where the denominator is 0 or null."""
    def ratio(num: str, den: str):
        return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))
    return by_sku.select(
        "account_id", "sku", "day", "frequency", "clicks", "baskets", "orders",
        ratio("clicks", "frequency").alias("click_rate"),
        ratio("baskets", "clicks").alias("basket_rate"),
        ratio("orders", "baskets").alias("order_rate"))


def search_funnel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU and report day: clicks per search, baskets per click and orders per basket."""
    return funnel_conversion(search_funnel_by_sku(spark, tables_dir))


def position_changes(stored: DataFrame) -> DataFrame:
    """Stored report days whose average position differs from the phrase's previous stored day.

    Nulls compare as values: a position that becomes null, or stops being null,
    is a change.  The window holds one phrase's history for one SKU.
    """
    w = Window.partitionBy("account_id", "sku", "keyword").orderBy("day")
    prev = stored.select("account_id", "sku", "keyword", "day", "rank",
                         F.lag("day").over(w).alias("prev_day"),
                         F.lag("rank").over(w).alias("prev_rank"))
    return (prev.filter(F.col("prev_day").isNotNull()
                        & ~F.col("rank").eqNullSafe(F.col("prev_rank")))
            .select("account_id", "sku", "keyword", "day", "prev_day", "prev_rank", "rank"))


def search_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a phrase's average search position for a SKU moved from its previous day."""
    return position_changes(search_funnel_load(spark, tables_dir))


def phrase_of(keyword: Column) -> Column:
    """A search phrase without its spelling's case, white space and ``ё``."""
    plain = F.translate(F.lower(keyword), "ё", "е")
    return F.trim(F.regexp_replace(plain, r"(?U)\s+", " "))


def phrase_report(stored: DataFrame) -> DataFrame:
    """Per account, day and phrase, over all SKUs and spellings: its SKUs, clicks, orders and best position."""
    best = F.min(F.when(F.col("rank") > 0, F.struct("rank", "sku")))
    return (stored.groupBy("account_id", "day", phrase_of(F.col("keyword")).alias("phrase"))
            .agg(F.count_distinct("sku").alias("skus"), F.sum("clicks").alias("clicks"),
                 F.sum("orders").alias("orders"), best.alias("_best"))
            .select("account_id", "day", "phrase", "skus", "clicks", "orders",
                    F.col("_best.sku").alias("best_sku"), F.col("_best.rank").alias("best_rank")))


def search_phrase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search phrase per account and day: the SKUs that compete for it and the one that ranks best."""
    return phrase_report(search_funnel_load(spark, tables_dir))


def run_summary(responses: DataFrame) -> DataFrame:
    """Per search run: batches that landed, were delivered, were retried and failed, and the items delivered.

    A response delivers if its status is 200 and its body has an item list, even an empty one.
    A batch's items are those of its last delivering response.
    """
    items = F.when(F.col("http_status") == 200, F.size(J.json_array(J.parse_body("body"), "$.data.items")))
    landings = responses.select("account_id", "run_id", "batch_no", "seq", items.alias("items"))
    batches = landings.groupBy("account_id", "run_id", "batch_no").agg(
        F.count_distinct("seq").alias("responses"),
        F.max(F.when(F.col("items") >= 0, F.struct("seq", "items"))).alias("last"))
    failed = F.col("last").isNull()
    return batches.groupBy("account_id", "run_id").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(~failed).alias("delivered"),
        F.count_if(F.col("responses") > 1).alias("retried"),
        F.sort_array(F.collect_list(F.when(failed, F.col("batch_no")))).alias("failed_batches"),
        F.coalesce(F.sum("last.items"), F.lit(0)).alias("items"))


def search_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search run's delivered, retried and failed SKU batches, so that the failed ones can be requested again."""
    return run_summary(read_table(spark, tables_dir, "search_responses"))


def missing_products(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Catalog products absent from their account's latest complete search run, and for how many runs.

    A run is complete if each of its batches was delivered at least once; other runs say nothing about
    a product.  Neither do runs that started before the product was added.  An account's complete runs,
    a few a day, travel as one array.
    """
    items = F.when(F.col("http_status") == 200, J.json_array(J.parse_body("body"), "$.data.items"))
    landings = responses.select("account_id", "run_id", "batch_no", "captured_at", items.alias("_items"))
    batches = landings.groupBy("account_id", "run_id", "batch_no").agg(
        F.min("captured_at").alias("start"), F.bool_or(F.col("_items").isNotNull()).alias("delivered"))
    runs = (batches.groupBy("account_id", "run_id")
            .agg(F.min("start").alias("start"), F.bool_and("delivered").alias("complete"))
            .filter("complete").select("account_id", "run_id", F.struct("start", "run_id").alias("run")))
    skus = F.array_distinct(F.transform("_items", lambda i: J.value(i, "$.nmId", "bigint")))
    seen = (landings.select("account_id", "run_id", F.explode(skus).alias("sku")).join(runs, ["account_id", "run_id"])
            .groupBy("account_id", "sku").agg(F.max("run").alias("last")))
    products = (catalog.filter(F.col("sku").isNotNull())
                .groupBy("account_id", "sku").agg(F.min("added_at").alias("added_at")))
    last = F.when(F.col("last.start") >= F.col("added_at"), F.col("last"))
    missed = F.filter("runs", lambda run: (run["start"] >= F.col("added_at"))
                      & F.coalesce(run > F.col("last_run"), F.lit(True)))
    return (products.join(runs.groupBy("account_id").agg(F.collect_list("run").alias("runs")), "account_id")
            .join(seen, ["account_id", "sku"], "left").withColumn("last_run", last)
            .select("account_id", "sku", F.size(missed).cast("bigint").alias("missed_runs"),
                    moscow_day("last_run.start", days_back=1).alias("last_seen"))
            .filter("missed_runs > 0"))


def products_missing_from_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that no longer show up in the search reports; skipped batches don't count as absence."""
    return missing_products(read_table(spark, tables_dir, "sku_catalog"),
                            read_table(spark, tables_dir, "search_responses"))


def top_search_queries(spark: SparkSession, tables_dir: str, k: int = RESULT_LIMIT) -> DataFrame:
    """Per SKU and day, the ``k`` phrases with the most add-to-cart conversion, by position.

    The top-k is a ``row_number`` filter over one SKU-day, which Spark plans
    as a group limit before the shuffle; the display rank is a second window
    over the same partitioning.
    """
    extra = {"open_to_cart": (TOP_BY, "bigint")}
    items = (response_items(read_table(spark, tables_dir, "search_responses"), extra)
             .filter(F.col("reason").isNull())
             .select("account_id", "sku", "keyword", "day", "rank", "open_to_cart",
                     "seq", "item_no"))
    latest = last_per_key(items, KEY, ["seq", "item_no"])
    group = ["account_id", "sku", "day"]
    by_conversion = Window.partitionBy(*group).orderBy(
        F.col("open_to_cart").desc_nulls_last(), F.col("keyword"))
    top = latest.withColumn("_n", F.row_number().over(by_conversion)).filter(F.col("_n") <= k)
    by_position = Window.partitionBy(*group).orderBy(F.col("rank").asc_nulls_last(),
                                                     F.col("keyword"))
    return top.select("account_id", "sku", "day", "keyword", "open_to_cart", "rank",
                      F.row_number().over(by_position).cast("int").alias("display_rank"))


# --- load ---------------------------------------------------------------------------------

def run_search_funnel_load(spark: SparkSession, tables_dir: str, table_path: str,
                           rejects_path: str | None = None, requests_path: str | None = None,
                           run_day: str | None = None) -> int:
    """Merge landed responses into search_queries at ``table_path``, rewriting touched days.

    Refused responses and items go to ``rejects_path``; with ``run_day``, the
    request bodies of that day's SKU batches go to ``requests_path``.
    Returns the number of rows in the rewritten day partitions.
    """
    from marketlens.operators.sinks import merge_last_wins_into, write_text_table
    responses = read_table(spark, tables_dir, "search_responses")
    # Reading the bodies costs far more than the rest, so both outputs share one pass over them.
    landed = write_scratch(landed_items(responses), "search-items")
    if rejects_path:
        _refused(landed).write.mode("overwrite").parquet(rejects_path)
    if requests_path and run_day:
        write_text_table(search_request_table(read_table(spark, tables_dir, "sku_catalog"),
                                              run_day), requests_path)
    batch = _accepted(landed).select(*COLUMNS, "seq", "item_no")
    return merge_last_wins_into(spark, table_path, batch, KEY, ["seq", "item_no"], COLUMNS)
