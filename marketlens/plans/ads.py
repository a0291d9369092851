"""Advertising: campaign lists, cumulative statistics polls and the increment ledger.

Statistics polls report counters that are cumulative since Moscow midnight.
The ledger stores, per account, campaign and poll second, what each poll
added since the previous accepted poll of that campaign and day, so that a
day's stored values always sum to its last accepted counters.  A poll key
already stored is never stored again, which makes reloads and stream replays
safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.functions.time import day_label, iso_day, moscow_day, moscow_wall_time, strict_iso_date
from marketlens.operators.merge import anti_join, first_per_key, last_per_key, left_join
from marketlens.operators.sequence import difference_in_order
from marketlens.sources.landed import read_table

RUNNING_STATUS = 9

# Ledger column -> (statistics field, type).
COUNTERS: dict[str, tuple[str, str]] = {
    "views": ("views", "bigint"),
    "clicks": ("clicks", "bigint"),
    "spent": ("sum", "decimal(18,2)"),
    "baskets": ("atbs", "bigint"),
    "orders": ("shks", "bigint"),
    "revenue": ("sum_price", "decimal(18,2)"),
}
METRIC_TYPES = {name: dtype for name, (_, dtype) in COUNTERS.items()}
LEDGER_KEY = ["account_id", "campaign_id", "api_received_at"]
DAY_GROUP = ["account_id", "campaign_id", "day"]
LEDGER_COLUMNS = ["account_id", "campaign_id", "api_received_at", "day", *COUNTERS]


def _ok(df: DataFrame) -> DataFrame:
    return df.filter(F.col("http_status") == 200)


# --- statistics polls ---------------------------------------------------------------------

def poll_elements(polls: DataFrame) -> DataFrame:
    """One row per element of every status-200 array body, with a reject reason.

    Absent counters and an absent ``advertId`` read as 0; a counter that is
    present but null marks the element ``null_counter``; a missing or
    malformed first date marks it ``bad_day``.  Copies of a landing are not
    collapsed here.
    """
    parsed = _ok(polls).select("account_id", "seq", "captured_at",
                               J.parse_body("body").alias("_v"))
    exploded = parsed.select("account_id", "seq", "captured_at",
                             F.posexplode(J.json_array(F.col("_v"))).alias("element_no", "_e"))
    e = F.col("_e")
    counters = {name: J.value_absent_as(e, f"$.{field}", dtype, 0)
                for name, (field, dtype) in COUNTERS.items()}
    null_counter = F.lit(False)
    for name, (field, _) in COUNTERS.items():
        null_counter = null_counter | (J.member(e, f"$.{field}").isNotNull() & counters[name].isNull())
    day = strict_iso_date(J.value(e, "$.dates[0]", "string"))
    return exploded.select(
        "account_id", "seq", F.col("element_no").cast("int").alias("element_no"),
        J.value_absent_as(e, "$.advertId", "bigint", 0).alias("campaign_id"),
        day.alias("day"),
        moscow_wall_time("captured_at").alias("api_received_at"),
        *[c.alias(n) for n, c in counters.items()],
        F.when(null_counter, F.lit("null_counter"))
         .when(day.isNull(), F.lit("bad_day")).alias("reason"),
    )


def ad_stats_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each statistics element as one cumulative poll row with its poll second."""
    elements = poll_elements(read_table(spark, tables_dir, "ad_stat_polls"))
    return (elements.dropDuplicates(["seq", "element_no"])
            .select("account_id", "seq", "element_no", "campaign_id", "day", "api_received_at",
                    *COUNTERS))


def poll_rejects(polls: DataFrame) -> DataFrame:
    """Unreadable status-200 bodies and refused elements, with a reason."""
    ok = _ok(polls)
    bodies = (ok.filter(J.unreadable("body"))
              .select("seq", F.lit(None).cast("int").alias("element_no"), "account_id",
                      F.lit("unreadable_body").alias("reason")))
    elements = (poll_elements(polls).filter(F.col("reason").isNotNull())
                .select("seq", "element_no", "account_id", "reason"))
    return bodies.unionByName(elements).dropDuplicates(["seq", "element_no"])


def ad_poll_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll responses and elements the ledger load refuses, with a reason."""
    return poll_rejects(read_table(spark, tables_dir, "ad_stat_polls"))


def accepted_poll_rows(polls: DataFrame) -> DataFrame:
    """Readable poll rows before any key check."""
    rows = poll_elements(polls).filter(F.col("reason").isNull())
    return rows.select(*LEDGER_COLUMNS, "seq", "element_no")


def kept_poll_rows(polls: DataFrame, day: str | None = None) -> DataFrame:
    """The first row by ``(seq, element_no)`` of every ledger key, optionally those of one day.

    The day is chosen after the winner: a key that landed under two days belongs to the first.
    """
    kept = first_per_key(accepted_poll_rows(polls), LEDGER_KEY, ["seq", "element_no"])
    return kept if day is None else kept.filter(F.col("day") == F.lit(day).cast("date"))


def increments(kept: DataFrame, stored_keys: DataFrame | None = None,
               stored_days: DataFrame | None = None) -> DataFrame:
    """Difference kept poll rows into ledger rows.

    ``stored_keys`` holds ledger rows whose keys must not be stored again and
    ``stored_days`` the stored rows of the days being extended (both may be
    pruned slices of one stored ledger).  The first new row of each campaign
    and day subtracts the stored total of that day, which equals the last
    stored counters.
    """
    rows = kept if stored_keys is None else anti_join(kept, stored_keys, LEDGER_KEY)
    base = None
    if stored_days is not None:
        totals = daily_totals(stored_days).select(
            *DAY_GROUP, *[F.col(m).alias(f"_stored_{m}") for m in COUNTERS])
        rows = left_join(rows, totals, DAY_GROUP)
        base = {m: f"_stored_{m}" for m in COUNTERS}
    diffed = difference_in_order(rows, DAY_GROUP, ["seq", "element_no"], METRIC_TYPES, base)
    return diffed.select(*LEDGER_COLUMNS)


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Stored ledger sums per account, campaign and day."""
    return ledger.groupBy(*DAY_GROUP).agg(
        *[F.sum(m).cast(METRIC_TYPES[m]).alias(m) for m in COUNTERS])


def last_counters(kept: DataFrame) -> DataFrame:
    """Counters of the last kept poll per account, campaign and day.

    The ledger telescopes, so these equal the day's stored sums; computing
    them this way needs only partial aggregations and no sorted window.
    """
    return last_per_key(kept.select(*DAY_GROUP, "seq", "element_no", *COUNTERS),
                        DAY_GROUP, ["seq", "element_no"]).drop("seq", "element_no")


def ad_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A whole poll history differenced in one pass, as repeated loads would store it."""
    return increments(kept_poll_rows(read_table(spark, tables_dir, "ad_stat_polls")))


def ads_ledger_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger a load of every landed poll into an empty table stores.

    ``run_ads_ledger_load`` performs the load itself against a stored table.
    """
    return ad_increments(spark, tables_dir)


def daily_campaign_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger sums per account, campaign and day."""
    kept = kept_poll_rows(read_table(spark, tables_dir, "ad_stat_polls"))
    return last_counters(kept).select(*DAY_GROUP, *COUNTERS)


def ledger_day_slice(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    """The stored ledger rows of one day, as the differencing step reads them."""
    return ad_increments(spark, tables_dir).filter(F.col("day") == F.lit(day).cast("date"))


def ads_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard totals per account and day over all campaigns with kept polls."""
    totals = daily_campaign_totals(spark, tables_dir)
    return totals.groupBy("account_id", "day").agg(
        F.countDistinct("campaign_id").alias("campaigns"),
        *[F.sum(m).cast(METRIC_TYPES[m]).alias(m) for m in COUNTERS])


def efficiency_ratios(totals: DataFrame) -> DataFrame:
    """Daily ratios of a campaign from its ledger sums; null where the denominator is 0.

    ``ctr`` = clicks / views, ``cpc`` = spend / clicks, ``cr`` = orders / clicks and
    ``ad_cost_share`` = spend / revenue, all as doubles.  Ratios of the day's sums are
    exact for the day, unlike averages of the per-poll ratios a statistics poll reports.
    """
    def ratio(num: str, den: str) -> Column:
        return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))
    return totals.select(
        *DAY_GROUP, *COUNTERS,
        ratio("clicks", "views").alias("ctr"), ratio("spent", "clicks").alias("cpc"),
        ratio("orders", "clicks").alias("cr"), ratio("spent", "revenue").alias("ad_cost_share"))


def campaign_daily_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily click-through, cost per click, conversion and ad-cost share per campaign."""
    return efficiency_ratios(daily_campaign_totals(spark, tables_dir))


def newest_minus_stored(polls: DataFrame) -> DataFrame:
    """Each account's newest poll minus the day's totals stored from all earlier polls.

    Bodies are parsed once.  Per ledger key, the earlier polls come down to the row that was stored and
    the newest poll's rows stay as a set; per campaign and day, the last stored row holds the totals.
    """
    newest = _ok(polls).groupBy("account_id").agg(F.max("seq").alias("_newest"))
    rows = (poll_elements(polls).filter(F.coalesce(F.col("reason"), F.lit("")) != "null_counter")
            .join(newest, "account_id"))
    row = F.struct("seq", "element_no", "day", *COUNTERS)
    is_newest = F.col("seq") == F.col("_newest")
    keys = rows.groupBy(*LEDGER_KEY).agg(F.min(F.when(~is_newest, row)).alias("_stored"),
                                         F.collect_set(F.when(is_newest, row)).alias("_latest"))
    found = keys.select(*LEDGER_KEY, F.explode(F.concat(
        F.transform("_latest", lambda r: F.struct(r.alias("row"), F.lit(True).alias("latest"))),
        F.array(F.struct(F.col("_stored").alias("row"), F.lit(False).alias("latest"))))).alias("_r"))
    latest = F.when(F.col("_r.latest"), F.struct("api_received_at", "_r.row"))
    days = (found.filter("_r.row is not null")
            .groupBy("account_id", "campaign_id", F.col("_r.row.day").alias("day"))
            .agg(F.max(F.when(~F.col("_r.latest"), F.col("_r.row"))).alias("_stored"),
                 F.collect_list(latest).alias("_latest")))
    return days.select(*DAY_GROUP, "_stored", F.explode("_latest").alias("_l")).select(
        *DAY_GROUP, "_l.api_received_at",
        *[(F.col(f"_l.row.{m}") - F.coalesce(F.col(f"_stored.{m}"), F.lit(0))).cast(METRIC_TYPES[m]).alias(m)
          for m in COUNTERS])


def poll_minus_stored_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's newest poll minus the day's totals stored from all earlier polls.

    Campaigns without stored rows pass through unchanged; zero and negative
    results are kept.
    """
    return newest_minus_stored(read_table(spark, tables_dir, "ad_stat_polls"))


def poll_gaps(polls: DataFrame) -> DataFrame:
    """Per account and Moscow day with readable polls: polls, hours covered, hours missing.

    A readable poll is a status-200 landing whose body is a JSON array (an empty
    array included).  Hours are collected as a set per account and day, at most
    24 values, so the aggregation stays partial however many polls a day has.
    """
    readable = polls.filter((F.col("http_status") == 200)
                            & J.json_array(J.parse_body("body")).isNotNull())
    t = moscow_wall_time("captured_at")
    per_poll = readable.select("account_id", F.to_date(t).alias("day"),
                               F.hour(t).alias("hour"), "seq")
    days = per_poll.groupBy("account_id", "day").agg(
        F.count_distinct("seq").alias("polls"), F.collect_set("hour").alias("_hours"))
    return days.select(
        "account_id", "day", "polls", F.size("_hours").cast("int").alias("hours_covered"),
        F.array_sort(F.array_except(F.sequence(F.lit(0), F.lit(23)), F.col("_hours")))
        .alias("missing_hours"))


def ad_poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moscow hours of each account and day without a readable statistics poll."""
    return poll_gaps(read_table(spark, tables_dir, "ad_stat_polls"))


def intraday_pace(ledger: DataFrame) -> DataFrame:
    """Hourly ledger sums per account and day, with the day's spend so far and the day before's by that hour.

    A day holds at most 24 hours, so a day's hours travel as one array, and the window
    over an account holds one row for each of its days.
    """
    measures = [m for m in COUNTERS if m != "baskets"]
    hours = ledger.groupBy("account_id", "day", F.hour("api_received_at").alias("hour")).agg(
        *[F.sum(m).cast(METRIC_TYPES[m]).alias(m) for m in measures])
    days = hours.groupBy("account_id", "day").agg(F.collect_list(F.struct("hour", *measures)).alias("_hours"))
    by_day = Window.partitionBy("account_id").orderBy("day")
    day_before = F.when(F.lag("day").over(by_day) == F.date_sub("day", 1), F.lag("_hours").over(by_day))
    money = METRIC_TYPES["spent"]

    def spent_to(hours_of_day: str) -> Column:
        so_far = F.filter(hours_of_day, lambda h: h["hour"] <= F.col("_h.hour"))
        return F.when(F.size(so_far) > 0, F.aggregate(
            so_far, F.lit(0).cast(money), lambda total, h: (total + h["spent"]).cast(money)))

    return (days.select("account_id", "day", "_hours", day_before.alias("_before"))
            .select("*", F.explode("_hours").alias("_h"))
            .select("account_id", "day", "_h.*", spent_to("_hours").alias("spent_to_hour"),
                    spent_to("_before").alias("prev_spent_to_hour")))


def ads_intraday_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertising hour by hour, with the spend so far against the day before at the same hour."""
    return intraday_pace(ad_increments(spark, tables_dir))


def report_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moscow poll time, today and yesterday with their ``dd.MM.yyyy`` labels, per landing."""
    polls = read_table(spark, tables_dir, "ad_stat_polls").select("seq", "captured_at") \
        .dropDuplicates(["seq"])
    t = moscow_wall_time("captured_at")
    today = F.to_date(t)
    yesterday = F.date_sub(today, 1)
    return polls.select("seq", t.alias("moscow_time"), today.alias("today"),
                        yesterday.alias("yesterday"), day_label(today).alias("today_label"),
                        day_label(yesterday).alias("yesterday_label"))


# --- campaign lists -----------------------------------------------------------------------

def campaign_elements(lists: DataFrame) -> DataFrame:
    """One row per element of every status-200 array body of a campaign list."""
    parsed = _ok(lists).select("account_id", "seq", "captured_at",
                               J.parse_body("body").alias("_v"))
    exploded = parsed.select("account_id", "seq", "captured_at",
                             F.posexplode(J.json_array(F.col("_v"))).alias("element_no", "_e"))
    return exploded.select(
        "account_id", "seq", "captured_at", F.col("element_no").cast("int").alias("element_no"),
        J.value(F.col("_e"), "$.advertId", "bigint").alias("advert_id"),
        J.value(F.col("_e"), "$.status", "int").alias("status"))


def campaign_payload_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed campaign lists exploded to one row per campaign element."""
    lists = read_table(spark, tables_dir, "campaign_lists")
    return (campaign_elements(lists).dropDuplicates(["seq", "element_no"])
            .select("account_id", "seq", "element_no", "advert_id", "status"))


def _running(e: Column) -> Column:
    return (e["status"] == RUNNING_STATUS) & e["advert_id"].isNotNull()


def active_campaign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running campaign ids of each landed list; repeats and id 0 are kept."""
    lists = read_table(spark, tables_dir, "campaign_lists")
    return (campaign_elements(lists).filter(_running(F.struct("status", "advert_id")))
            .dropDuplicates(["seq", "element_no"])
            .select("account_id", "seq", "element_no", F.col("advert_id").alias("campaign_id")))


def campaign_request_table(lists: DataFrame) -> DataFrame:
    """Statistics request body per landed list: ``[{"id", "dates": [D, D]}]`` in list order.

    The running ids are filtered inside each list's own array, so no shuffle
    is needed beyond collapsing copies of a landing.
    """
    parsed = (_ok(lists)
              .select("account_id", "seq", moscow_day("captured_at").alias("_d"),
                      J.json_array(J.parse_body("body")).alias("_a")))
    elements = F.transform(F.col("_a"), lambda e: F.struct(
        J.value(e, "$.advertId", "bigint").alias("advert_id"),
        J.value(e, "$.status", "int").alias("status")))
    running = F.filter(elements, _running)
    d = iso_day(F.col("_d"))
    bodies = F.transform(running, lambda e: F.struct(e["advert_id"].alias("id"),
                                                     F.array(d, d).alias("dates")))
    return (parsed.withColumn("_b", bodies).filter(F.size("_b") > 0)
            .select("account_id", "seq", F.to_json("_b").alias("body"))
            .dropDuplicates(["seq"]))


def campaign_request_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics request bodies for the running campaigns of each landed list."""
    return campaign_request_table(read_table(spark, tables_dir, "campaign_lists"))


def silent_campaigns(lists: DataFrame, polls: DataFrame) -> DataFrame:
    """Running campaigns of each account and Moscow day without usable statistics for that day.

    ``polls`` counts the account's readable polls of the day, so that a day on which nothing was
    collected differs from one on which the marketplace left a campaign out; ``last_reported`` is the
    campaign's latest earlier day with statistics.  The window holds one campaign's days.
    """
    running = (campaign_elements(lists).filter(_running(F.struct("status", "advert_id")))
               .select("account_id", F.col("advert_id").alias("campaign_id"), moscow_day("captured_at").alias("day"),
                       F.lit(False).alias("reported")))
    reported = (poll_elements(polls).filter(F.col("reason").isNull() & F.col("campaign_id").isNotNull())
                .select("account_id", "campaign_id", "day", F.lit(True).alias("reported")))
    days = running.unionByName(reported).groupBy(*DAY_GROUP).agg(
        F.bool_or(~F.col("reported")).alias("running"), F.bool_or("reported").alias("reported"))
    earlier = Window.partitionBy("account_id", "campaign_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    silent = days.withColumn("last_reported", F.max(F.when(F.col("reported"), F.col("day"))).over(earlier)) \
        .filter(F.col("running") & ~F.col("reported"))
    collected = (_ok(polls).filter(J.json_array(J.parse_body("body")).isNotNull())
                 .groupBy("account_id", moscow_day("captured_at").alias("day"))
                 .agg(F.count_distinct("seq").alias("polls")))
    return silent.join(collected, ["account_id", "day"], "left").select(
        "account_id", "day", "campaign_id", F.coalesce("polls", F.lit(0)).cast("bigint").alias("polls"),
        "last_reported")


def campaigns_without_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running campaigns whose statistics for a day never arrived, so that they can be requested again."""
    return silent_campaigns(read_table(spark, tables_dir, "campaign_lists"),
                            read_table(spark, tables_dir, "ad_stat_polls"))


# --- load ---------------------------------------------------------------------------------

def extend_ledger(spark: SparkSession, polls: DataFrame, ledger_path: str,
                  day: str | None = None) -> int:
    """Append the increments of ``polls`` to the stored ledger; returns rows appended.

    Only the stored days the new rows touch are read for totals, and only
    stored keys within the new rows' poll-second range for the key check;
    the ledger is partitioned by day and Parquet statistics on
    ``api_received_at`` skip the rest.  Polls must land after the stored ones.
    """
    from marketlens.operators.sinks import append_rows, read_stored
    kept = kept_poll_rows(polls, day).checkpoint(eager=True)
    stored = read_stored(spark, ledger_path, kept.select(*LEDGER_COLUMNS).schema)
    if stored is None:
        return append_rows(increments(kept), ledger_path)
    bounds = kept.agg(F.min("api_received_at").alias("lo"), F.max("api_received_at").alias("hi"),
                      F.collect_set("day").alias("days")).first()
    if bounds["lo"] is None:
        return 0
    keys = stored.filter(F.col("api_received_at").between(bounds["lo"], bounds["hi"]))
    days = stored.filter(F.col("day").isin(bounds["days"]))
    return append_rows(increments(kept, keys, days), ledger_path)


def run_ads_ledger_load(spark: SparkSession, tables_dir: str, ledger_path: str,
                        rejects_path: str | None = None, requests_path: str | None = None,
                        day: str | None = None) -> int:
    """Append the increments of landed polls to the stored ledger at ``ledger_path``.

    Runs for one Moscow ``day`` or, by default, the whole history.  Keys
    already stored are skipped, so a rerun over the same polls appends
    nothing.  Refused bodies and elements go to ``rejects_path`` and the
    statistics request bodies for running campaigns to ``requests_path``.
    Returns the number of ledger rows appended.
    """
    from marketlens.operators.sinks import write_text_table
    polls = read_table(spark, tables_dir, "ad_stat_polls")
    if rejects_path:
        poll_rejects(polls).write.mode("overwrite").parquet(rejects_path)
    if requests_path:
        write_text_table(campaign_request_table(read_table(spark, tables_dir, "campaign_lists")),
                         requests_path)
    return extend_ledger(spark, polls, ledger_path, day)
