"""Streams over landed tables, with the same merges as the batch loads.

The ledger is extended by every micro-batch.  The other jobs collect the changes of each
micro-batch and fold them into the stored table every ``FOLD_EVERY`` batches and when they stop,
so a small landing never waits for a rewrite of its days.  A micro-batch replayed after a failure
finds its keys already stored (first wins) or gives the same values again (last wins), so progress
in the checkpoint and rows in the table can never disagree.  Landings are expected
in ``seq`` order across micro-batches, which is how they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.text import PRODUCT_LINK_MARKER
from marketlens.operators.changes import ChangeTable
from marketlens.operators.merge import first_per_key, last_per_key
from marketlens.plans import ads, positions, search, shelf_prices
from marketlens.operators.sinks import append_first_wins_into, merge_last_wins_into, read_stored
from marketlens.functions.time import moscow_day
from marketlens.session import scratch_path
from marketlens.sources.html_pages import LEADERBOARD_ROW_CLASSES, OFFER_MARKUP, OfferMarkup, decode_offer_pages
from marketlens.sources.landed import read_stream, read_table, table_path


def run_stream(spark: SparkSession, source_path: str, table: str,
               handle: Callable[[DataFrame, int], None], checkpoint_path: str,
               max_files_per_trigger: int | None = None):
    """Process everything landed so far, micro-batch by micro-batch, then stop."""
    stream = read_stream(spark, source_path, table, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


#: Micro-batches between two folds of the collected changes into the stored table.
FOLD_EVERY = 20


def run_folded_stream(spark: SparkSession, source_path: str, table: str, changes_of: Callable[[DataFrame], DataFrame],
                      merge: Callable[[DataFrame], object], checkpoint_path: str,
                      max_files_per_trigger: int | None = None):
    """:func:`run_stream` that collects ``changes_of`` each micro-batch and hands them to ``merge`` at intervals."""
    changes = ChangeTable(spark, f"{checkpoint_path.rstrip('/')}/changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes.append(changes_of(batch), batch_id)
        if (batch_id + 1) % FOLD_EVERY == 0:
            changes.fold(merge)

    query = run_stream(spark, source_path, table, handle, checkpoint_path, max_files_per_trigger)
    changes.fold(merge)
    return query


def _stored_or_empty(spark: SparkSession, path: str, columns, schema_of: DataFrame) -> DataFrame:
    schema = schema_of.select(*columns).schema
    stored = read_stored(spark, path, schema)
    return stored if stored is not None else spark.createDataFrame([], schema)


# --- advertising ledger -------------------------------------------------------------------

def ledger_batch_handler(ledger_path: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        ads.extend_ledger(batch.sparkSession, batch, ledger_path)
    return handle


def run_ads_ledger_stream(spark: SparkSession, source_path: str, ledger_path: str,
                          checkpoint_path: str, max_files_per_trigger: int | None = None):
    return run_stream(spark, source_path, "ad_stat_polls", ledger_batch_handler(ledger_path),
                      checkpoint_path, max_files_per_trigger)


def ads_ledger_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger kept by the stream over every landed poll, read back."""
    ledger = scratch_path(spark, "ad-ledger")
    run_ads_ledger_stream(spark, table_path(tables_dir, "ad_stat_polls"), ledger,
                          scratch_path(spark, "ad-ledger-checkpoint"))
    empty = ads.ad_increments(spark, tables_dir)
    return _stored_or_empty(spark, ledger, ads.LEDGER_COLUMNS, empty)


# --- search funnel ------------------------------------------------------------------------

REJECT_COLUMNS = ["seq", "item_no", "account_id", "reason"]


def run_search_funnel_stream(spark: SparkSession, source_path: str, table: str,
                             checkpoint_path: str, max_files_per_trigger: int | None = None,
                             rejects: str | None = None):
    """Keep search_queries at ``table`` current, and with ``rejects`` a quarantine table, by landing day."""
    order = ["seq", "item_no"]

    def changes(batch: DataFrame) -> DataFrame:
        if rejects:
            days = batch.select("seq", moscow_day("captured_at").alias("day")).distinct()
            refused = search.item_rejects(batch).join(days, "seq")
            append_first_wins_into(batch.sparkSession, rejects, refused, ["day", "seq", "item_no"], ["reason"],
                                   [*REJECT_COLUMNS, "day"])
        return last_per_key(search.accepted_items(batch).select(*search.COLUMNS, *order), search.KEY, order)

    def merge(rows: DataFrame) -> int:
        return merge_last_wins_into(spark, table, rows, search.KEY, order, search.COLUMNS)

    return run_folded_stream(spark, source_path, "search_responses", changes, merge, checkpoint_path,
                             max_files_per_trigger)


def search_rejects_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of refused search responses and items, as kept by the search stream."""
    rejects = scratch_path(spark, "search-rejects")
    run_search_funnel_stream(spark, table_path(tables_dir, "search_responses"),
                             scratch_path(spark, "search-queries"), scratch_path(spark, "search-checkpoint"),
                             rejects=rejects)
    return _stored_or_empty(spark, rejects, REJECT_COLUMNS, search.search_item_rejects(spark, tables_dir))


def search_funnel_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """search_queries as kept by the stream over every landed response, read back."""
    table = scratch_path(spark, "search-queries")
    run_search_funnel_stream(spark, table_path(tables_dir, "search_responses"), table,
                             scratch_path(spark, "search-queries-checkpoint"))
    return _stored_or_empty(spark, table, search.COLUMNS, search.search_funnel_load(spark, tables_dir))


# --- leaderboard positions ----------------------------------------------------------------

def run_positions_stream(spark: SparkSession, source_path: str, tables_dir: str, table: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None,
                         row_classes: Sequence[str] = LEADERBOARD_ROW_CLASSES):
    """Keep positions at ``table`` current; ``row_classes`` mark the data rows of the pages."""
    aliases = read_table(spark, tables_dir, "seller_aliases")
    labels = read_table(spark, tables_dir, "category_labels")
    order = ["seq", "row_no"]

    def changes(batch: DataFrame) -> DataFrame:
        rows = positions.position_rows(positions.decoded_pages(batch, row_classes), aliases, labels)
        return first_per_key(rows.filter(rows["category"].isNotNull()).select(*positions.COLUMNS, *order),
                             positions.KEY, order)

    def merge(rows: DataFrame) -> int:
        return append_first_wins_into(spark, table, rows, positions.KEY, order, positions.COLUMNS)

    return run_folded_stream(spark, source_path, "leaderboard_pages", changes, merge, checkpoint_path,
                             max_files_per_trigger)


def positions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """positions as kept by the stream over every landed leaderboard page, read back."""
    table = scratch_path(spark, "positions")
    run_positions_stream(spark, table_path(tables_dir, "leaderboard_pages"), tables_dir, table,
                         scratch_path(spark, "positions-checkpoint"))
    return _stored_or_empty(spark, table, positions.COLUMNS, positions.positions_load(spark, tables_dir))


# --- shelf prices -------------------------------------------------------------------------

def run_shelf_prices_stream(spark: SparkSession, source_path: str, table: str,
                            checkpoint_path: str, max_files_per_trigger: int | None = None,
                            markup: OfferMarkup = OFFER_MARKUP, link_marker: str = PRODUCT_LINK_MARKER):
    """Keep shelf_prices at ``table`` current; ``markup`` and ``link_marker`` are those of the batch load."""
    order = ["seq", "row_no"]

    def changes(batch: DataFrame) -> DataFrame:
        offers = shelf_prices.kept_offers(decode_offer_pages(batch, markup=markup), link_marker)
        return last_per_key(offers.filter("sku_seller is not null").select(*shelf_prices.COLUMNS, *order),
                            shelf_prices.KEY, order)

    def merge(rows: DataFrame) -> int:
        return merge_last_wins_into(spark, table, rows, shelf_prices.KEY, order, shelf_prices.COLUMNS)

    return run_folded_stream(spark, source_path, "offer_pages", changes, merge, checkpoint_path,
                             max_files_per_trigger)


def shelf_prices_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """shelf_prices as kept by the stream over every landed listing page, read back."""
    table = scratch_path(spark, "shelf-prices")
    run_shelf_prices_stream(spark, table_path(tables_dir, "offer_pages"), table,
                            scratch_path(spark, "shelf-prices-checkpoint"))
    return _stored_or_empty(spark, table, shelf_prices.COLUMNS,
                            shelf_prices.shelf_prices_load(spark, tables_dir))
