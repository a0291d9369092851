"""Price check: snapshot the price list, re-post it unchanged, snapshot again and compare.

A snapshot is the set of landed status-200 pages of one run and side
(``before`` or ``after``); in a check, a page landed more than once counts once, by
its first landing.  Bodies are parsed where they are read; only parsed items
and page keys are shuffled.  Page 1's ``total`` fixes how many pages of 1,000 offers the
snapshot should have.  The comparison left-joins each before item to the
after items with the same offer and product ids (null matching null); the
re-post payloads carry the before prices unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import json as J
from marketlens.functions.money import amount_text
from marketlens.sources.landed import read_table

PAGE_SIZE = 1000
PAGE_KEY = ["run_id", "snapshot", "page_no"]
ITEM_COLUMNS = ["offer_id", "product_id", "min_price", "price"]
COMPARISON_COLUMNS = ["account_id", "run_id", "offer_id", "product_id", "min_price", "price",
                      "offer_id_after", "min_price_after", "price_after",
                      "equal_min_price", "equal_price"]
CSV_COLUMNS = ["run_id", "min_price", "price", "offer_id", "product_id", "min_price_after",
               "price_after", "offer_id_after", "equal_min_price", "equal_price"]


def _ok(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("http_status") == 200)


def first_landing_seqs(pages: DataFrame, readable: bool = False) -> DataFrame:
    """The lowest ``seq`` of each status-200 ``(run_id, snapshot, page_no)``, or the lowest readable one.

    Only keys are aggregated, partially before the shuffle; bodies never move.
    """
    landings = _ok(pages)
    if readable:
        landings = landings.filter(J.json_array(J.parse_body("body"), "$.items").isNotNull())
    return landings.groupBy(*PAGE_KEY).agg(F.min("seq").alias("seq"))


def expected_pages(pages: DataFrame) -> DataFrame:
    """``max(1, ceil(total / 1000))`` from the first landing of page 1; null if unreadable."""
    page1 = (_ok(pages).filter(F.col("page_no") == 1)
             .select("run_id", "snapshot", "seq",
                     J.value(J.parse_body("body"), "$.total", "bigint").alias("total")))
    total = F.min_by("total", "seq")
    return page1.groupBy("run_id", "snapshot").agg(
        F.when(total.isNotNull(), _page_count(total)).alias("expected"))


def _page_count(total: Column) -> Column:
    return F.greatest(F.lit(1).cast("bigint"), F.ceil(total / F.lit(PAGE_SIZE)).cast("bigint"))


def _item_fields(i: Column) -> list[Column]:
    return [J.value(i, "$.offer_id", "string").alias("offer_id"),
            J.value(i, "$.product_id", "bigint").alias("product_id"),
            J.value(i, "$.price.price", "decimal(18,2)").alias("price"),
            J.value(i, "$.price.min_price", "decimal(18,2)").alias("min_price")]


def first_landings(pages: DataFrame, keys: Sequence[str] = PAGE_KEY) -> DataFrame:
    """The first status-200 landing of each page with its total and parsed items (null if unreadable).

    A body is parsed once, where it is read, and only what the check needs of it is shuffled.
    """
    parsed = _ok(pages).select("account_id", *PAGE_KEY, "seq", J.parse_body("body").alias("_body"))
    rest = [c for c in ("account_id", "seq") if c not in keys]
    landing = F.struct(*rest, J.value(F.col("_body"), "$.total", "bigint").alias("total"), F.transform(
        J.json_array(F.col("_body"), "$.items"), lambda i: F.struct(*_item_fields(i))).alias("items"))
    return parsed.groupBy(*keys).agg(F.min_by(landing, "seq").alias("_first")).select(*keys, "_first.*")


def landed_items(pages: DataFrame) -> DataFrame:
    """One row per element of ``items`` of every readable status-200 landing, with its ``seq``.

    Bodies are parsed and exploded in the task that reads them; copies of a
    landing are not collapsed here.
    """
    items = J.json_array(J.parse_body("body"), "$.items")
    exploded = _ok(pages).select("account_id", *PAGE_KEY, "seq",
                                 F.posexplode(items).alias("item_no", "_i"))
    i = F.col("_i")
    return exploded.select(
        "account_id", *PAGE_KEY, "seq", F.col("item_no").cast("int").alias("item_no"),
        *_item_fields(i))


def _collapse_copies(items: DataFrame) -> DataFrame:
    """One row for each item of a landing, however often the landing is repeated."""
    return (items.groupBy("seq", "item_no")
            .agg(F.first(F.struct("account_id", *PAGE_KEY, *ITEM_COLUMNS)).alias("_x"))
            .select("_x.account_id", *[f"_x.{c}" for c in PAGE_KEY], "item_no", *[f"_x.{c}" for c in ITEM_COLUMNS]))


def page_items(pages: DataFrame, readable: bool = False) -> DataFrame:
    """Items of the first landing of each page, with exact decimal prices.

    Parsed items, not bodies, are joined to the first ``seq`` of their page.
    An unreadable first landing leaves its page without items, unless
    ``readable`` asks for the first landing that can be read.
    """
    return _collapse_copies(landed_items(pages).join(first_landing_seqs(pages, readable), [*PAGE_KEY, "seq"]))


def unparsable_pages(pages: DataFrame) -> DataFrame:
    """First landings of status-200 pages whose body is not an object with an ``items`` array."""
    bad = (_ok(pages).filter(J.json_array(J.parse_body("body"), "$.items").isNull())
           .select("account_id", *PAGE_KEY, "seq"))
    return (bad.join(first_landing_seqs(pages), [*PAGE_KEY, "seq"]).dropDuplicates([*PAGE_KEY])
            .select("account_id", *PAGE_KEY, "seq", F.lit("unparsable_body").alias("reason")))


def snapshot_items(pages: DataFrame) -> DataFrame:
    """Items of each snapshot's pages 1 to the number that its total calls for."""
    total = F.max(F.when(F.col("page_no") == 1, F.col("total"))).over(Window.partitionBy("run_id", "snapshot"))
    return (first_landings(pages).withColumn("_total", total)
            .filter(F.col("page_no").between(F.lit(1), _page_count(F.col("_total"))) & F.col("_total").isNotNull())
            .select("account_id", *PAGE_KEY, F.posexplode("items").alias("item_no", "_i"))
            .select("account_id", *PAGE_KEY, "item_no", *[f"_i.{c}" for c in ITEM_COLUMNS]))


def reconcile(items: DataFrame) -> DataFrame:
    """Before items left-joined to after items of the run; flags are false unless both prices match."""
    before = items.filter(F.col("snapshot") == "before").select("account_id", "run_id", *ITEM_COLUMNS)
    after = items.filter(F.col("snapshot") == "after").select(
        F.col("run_id").alias("_run"), F.col("offer_id").alias("offer_id_after"),
        F.col("product_id").alias("_product"), F.col("min_price").alias("min_price_after"),
        F.col("price").alias("price_after"))
    cond = ((before["run_id"] == after["_run"])
            & before["offer_id"].eqNullSafe(after["offer_id_after"])
            & before["product_id"].eqNullSafe(after["_product"]))
    joined = before.join(after, cond, "left")
    return joined.select(
        "account_id", "run_id", *ITEM_COLUMNS, "offer_id_after", "min_price_after", "price_after",
        F.coalesce(F.col("min_price") == F.col("min_price_after"), F.lit(False)).alias("equal_min_price"),
        F.coalesce(F.col("price") == F.col("price_after"), F.lit(False)).alias("equal_price")
    ).select(*COMPARISON_COLUMNS)


def verdicts(pages: DataFrame, comparison: DataFrame) -> DataFrame:
    """Per run in ``pages``: comparison rows and whether every row kept both prices."""
    runs = pages.groupBy("run_id").agg(F.min("account_id").alias("account_id"))
    per_run = comparison.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_and(F.col("equal_min_price") & F.col("equal_price")).alias("_all"))
    return (runs.join(per_run, "run_id", "left")
            .select("account_id", "run_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("_all", F.lit(True)).alias("verdict")))


def outbox(items: DataFrame) -> DataFrame:
    """One unchanged-price update payload per before item with both prices present."""
    before = items.filter((F.col("snapshot") == "before") & F.col("price").isNotNull()
                          & F.col("min_price").isNotNull())
    payload = F.struct(F.array(F.struct(
        F.col("offer_id").alias("offer_id"), F.col("product_id").alias("product_id"),
        amount_text("price").alias("price"), amount_text("min_price").alias("min_price")))
        .alias("prices"))
    # Null ids stay in the payload as JSON nulls rather than vanishing.
    return before.select("account_id", "run_id", "offer_id", "product_id",
                         F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"))


def outbox_rejects(items: DataFrame) -> DataFrame:
    return items.filter((F.col("snapshot") == "before")
                        & (F.col("price").isNull() | F.col("min_price").isNull())).select(
        "account_id", "run_id", "page_no", "item_no", "offer_id", "product_id",
        F.lit("null_price").alias("reason"))


def coverage(pages: DataFrame) -> DataFrame:
    """Per run and snapshot: expected pages, landed pages, missing page numbers, completeness."""
    pairs = pages.groupBy("run_id", "snapshot").agg(F.min("account_id").alias("account_id"))
    expected = expected_pages(pages)
    landed = _ok(pages).select("run_id", "snapshot", "page_no").distinct()
    in_range = F.col("page_no").between(F.lit(1), F.col("expected"))
    stats = (landed.join(expected, ["run_id", "snapshot"], "left")
             .groupBy("run_id", "snapshot")
             .agg(F.count_if(F.col("expected").isNull() | in_range).alias("landed"),
                  F.collect_set(F.when(in_range, F.col("page_no"))).alias("_in")))
    out = pairs.join(expected, ["run_id", "snapshot"], "left") \
        .join(stats, ["run_id", "snapshot"], "left")
    landed_n = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    missing = F.when(F.col("expected").isNull(), F.array().cast("array<int>")).otherwise(
        F.array_sort(F.array_except(F.sequence(F.lit(1), F.col("expected").cast("int")),
                                    F.coalesce(F.col("_in"), F.array().cast("array<int>")))))
    return out.select("run_id", "snapshot", "account_id", "expected", landed_n.alias("landed"),
                      missing.alias("missing"),
                      F.coalesce(landed_n == F.col("expected"), F.lit(False)).alias("complete"))


def csv_lines(comparison: DataFrame) -> DataFrame:
    """The comparison in report form: every value as text, two-decimal amounts."""
    text = {c: F.col(c).cast("string") for c in CSV_COLUMNS}
    for c in ["min_price", "price", "min_price_after", "price_after"]:
        text[c] = amount_text(c)
    return comparison.select(*[text[c].alias(c) for c in CSV_COLUMNS])


def write_csv_reports(comparison: DataFrame, path: str) -> None:
    """One CSV file per run, header row first, no index column."""
    from marketlens.operators.sinks import write_csv_per_group
    write_csv_per_group(csv_lines(comparison), path, "run_id")


def read_csv_reports(spark: SparkSession, path: str) -> DataFrame:
    from marketlens.operators.sinks import EXACT_CSV
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])
    return spark.read.options(header=True, multiLine=True, **EXACT_CSV).schema(schema).csv(path).select(*CSV_COLUMNS)


# --- registered queries -------------------------------------------------------------------

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_pages")


def price_page_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every landed page with its decimal prices, whatever ``total`` says."""
    return page_items(_pages(spark, tables_dir), readable=True).select(
        "account_id", "run_id", "snapshot", "page_no", "item_no", *ITEM_COLUMNS[:2], "price",
        "min_price")


def price_page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page the first page's total calls for has landed."""
    return coverage(_pages(spark, tables_dir))


def price_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before items of each run left-joined to its after items over every landed page,
    pages that landed again included."""
    return reconcile(_collapse_copies(landed_items(_pages(spark, tables_dir))))


def price_check_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer-by-offer comparison of each run over the pages its totals call for."""
    return reconcile(snapshot_items(_pages(spark, tables_dir)))


def price_check_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: comparison rows and whether all offers kept both prices."""
    pages = _pages(spark, tables_dir)
    return verdicts(pages, reconcile(snapshot_items(pages)))


def price_update_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unchanged-price update payloads for the before snapshot of each run."""
    items = snapshot_items(_pages(spark, tables_dir)).filter(F.col("snapshot") == "before")
    return outbox(items)


def run_history(pages: DataFrame, comparison: DataFrame) -> DataFrame:
    """Every run of each account in start order, with its outcome and the previous run's.

    A run starts at its earliest landing.  The window holds one account's runs,
    a few a day, never its offers.
    """
    runs = pages.groupBy("run_id").agg(F.min("account_id").alias("account_id"),
                                       F.min("captured_at").alias("started_at"))
    outcome = comparison.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~(F.col("equal_min_price") & F.col("equal_price"))).alias("failing"))
    w = Window.partitionBy("account_id").orderBy("started_at", "run_id")
    joined = runs.join(outcome, "run_id", "left").select(
        "account_id", "run_id", "started_at",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("failing", F.lit(0)).cast("bigint").alias("failing"))
    verdict = F.col("failing") == 0
    return joined.select(
        "account_id", "run_id", "started_at", "rows", "failing", verdict.alias("verdict"),
        F.lag("run_id").over(w).alias("previous_run_id"),
        F.lag(verdict).over(w).alias("previous_verdict"))


def price_check_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's price-check runs in time order with rows, failing rows and verdicts."""
    pages = _pages(spark, tables_dir)
    return run_history(pages, reconcile(snapshot_items(pages)))


def complete_snapshots(landings: DataFrame) -> DataFrame:
    """Snapshots of which every page that page 1's total calls for can be read, with that number of pages."""
    readable = F.collect_list(F.when(F.col("items").isNotNull(), F.col("page_no")))
    total = F.max(F.when(F.col("page_no") == 1, F.col("total")))
    snapshots = landings.groupBy("account_id", "run_id", "snapshot").agg(
        F.when(total.isNotNull(), _page_count(total)).alias("expected"), readable.alias("_readable"))
    wanted = F.filter("_readable", lambda page: page.between(F.lit(1), F.col("expected")))
    return snapshots.filter(F.size(wanted) == F.col("expected")).drop("_readable")


def drift_between_runs(pages: DataFrame) -> DataFrame:
    """Offers added, removed or repriced between the end of one run and the start of the account's next.

    The earlier run's after snapshot and the later run's before snapshot meet in one aggregation by
    offer, so the price lists themselves are never joined.  A pair of runs with an incomplete snapshot
    gives no rows.
    """
    landings = first_landings(pages, ["account_id", *PAGE_KEY])
    in_order = Window.partitionBy("account_id").orderBy("started_at", "run_id")
    runs = (pages.groupBy("account_id", "run_id").agg(F.min("captured_at").alias("started_at"))
            .select("account_id", "run_id", F.lag("run_id").over(in_order).alias("prev_run_id"))
            .filter(F.col("prev_run_id").isNotNull()))
    snapshots = complete_snapshots(landings)
    later = snapshots.filter("snapshot = 'before'").drop("snapshot").withColumnRenamed("expected", "_later")
    earlier = snapshots.filter("snapshot = 'after'").select(
        "account_id", F.col("run_id").alias("prev_run_id"), F.col("expected").alias("_earlier"))
    sides = (runs.join(later, ["account_id", "run_id"]).join(earlier, ["account_id", "prev_run_id"])
             .select("account_id", F.struct("run_id", "prev_run_id").alias("_pair"), F.explode(F.array(
                 F.struct("run_id", F.lit("before").alias("snapshot"), F.col("_later").alias("expected")),
                 F.struct(F.col("prev_run_id").alias("run_id"), F.lit("after").alias("snapshot"),
                          F.col("_earlier").alias("expected")))).alias("_side"))
             .select("account_id", "_pair", "_side.*"))
    items = (landings.join(sides, ["account_id", "run_id", "snapshot"])
             .filter(F.col("page_no").between(F.lit(1), F.col("expected")))
             .select("account_id", "_pair.*", "snapshot", "page_no", F.posexplode("items").alias("item_no", "_i"))
             .select("account_id", "run_id", "prev_run_id", "snapshot", "page_no", "item_no", "_i.*"))

    def last_of(snapshot: str) -> Column:
        return F.max(F.when(F.col("snapshot") == snapshot, F.struct("page_no", "item_no", "price", "min_price")))

    offers = items.groupBy("account_id", "run_id", "prev_run_id", "offer_id", "product_id").agg(
        last_of("after").alias("_old"), last_of("before").alias("_new"))
    same = (F.col("_old.price").eqNullSafe(F.col("_new.price"))
            & F.col("_old.min_price").eqNullSafe(F.col("_new.min_price")))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~same, "changed"))
    return offers.select(
        "account_id", "run_id", "prev_run_id", "offer_id", "product_id", change.alias("change"),
        F.col("_old.price").alias("prev_price"), F.col("_new.price").alias("price"),
        F.col("_old.min_price").alias("prev_min_price"), F.col("_new.min_price").alias("min_price"),
    ).filter(F.col("change").isNotNull())


def price_drift_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in each account's price list since its last price-check run left it."""
    return drift_between_runs(_pages(spark, tables_dir))


def price_check_csv(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Write each run's comparison as a CSV report and read its lines back."""
    from marketlens.session import scratch_path
    path = report_path or scratch_path(spark, "price-check-csv")
    write_csv_reports(price_check_run(spark, tables_dir), path)
    return read_csv_reports(spark, path)


def run_price_check(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the whole check: coverage, outbox, rejects, comparison CSVs; returns the verdicts.

    Writes ``coverage``, ``outbox`` (JSON lines), ``outbox_rejects``, ``unparsable_pages``,
    ``comparison`` and ``reports`` (the comparison as CSV per run) under ``out_dir``.
    """
    from marketlens.operators.sinks import write_text_table
    pages = _pages(spark, tables_dir)
    items = snapshot_items(pages).checkpoint(eager=True)
    coverage(pages).write.mode("overwrite").parquet(f"{out_dir}/coverage")
    write_text_table(outbox(items), f"{out_dir}/outbox")
    outbox_rejects(items).write.mode("overwrite").parquet(f"{out_dir}/outbox_rejects")
    unparsable_pages(pages).write.mode("overwrite").parquet(f"{out_dir}/unparsable_pages")
    comparison = reconcile(items)
    comparison.write.mode("overwrite").parquet(f"{out_dir}/comparison")
    comparison = spark.read.schema(comparison.schema).parquet(f"{out_dir}/comparison")
    write_csv_reports(comparison, f"{out_dir}/reports")
    return verdicts(pages, comparison)
