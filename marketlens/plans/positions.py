"""Category leaderboards: seller share, revenue and sales speed per category and day.

Leaderboard pages are decoded into cell arrays, one page per row.  Each data
row is parsed with Column expressions inside the page's array; the first row
that cannot be parsed ends its page, as the collector stopped at it, unless the
load is told to drop only that row.  Sellers
get their canonical upper-case name through the alias table, pages their
category label, and the first landing of each seller, category and day wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import text as tx
from marketlens.functions.time import moscow_day
from marketlens.operators.merge import first_per_key
from marketlens.operators.sequence import has_bad, prefix_before_first
from marketlens.session import write_scratch
from marketlens.sources.html_pages import LEADERBOARD_ROW_CLASSES, decode_leaderboards
from marketlens.sources.landed import read_table

KEY = ["account_id", "seller", "day", "category"]
COLUMNS = ["account_id", "seller", "day", "category", "position", "share", "revenue", "speed"]
PARSED_FIELDS = ["position", "seller_text", "share", "revenue", "speed"]
#: What a bad row costs: itself and the rest of its page, or itself alone.
DROP_REST_OF_PAGE, DROP_ROW = "page", "row"


PAGE_COLUMNS = ["account_id", "captured_at", "seq", "parent_id", "leaf_id", "html"]


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_pages(read_table(spark, tables_dir, "leaderboard_pages"))


def decoded_pages(raw: DataFrame, row_classes: Sequence[str] = LEADERBOARD_ROW_CLASSES) -> DataFrame:
    """Pages with the cells of their data rows, the ``tr`` elements with all of ``row_classes``."""
    # Columns are pruned before decoding: the scan cannot see through the decoder.
    return decode_leaderboards(raw.select(*PAGE_COLUMNS), row_classes=row_classes)


def exploded_rows(pages: DataFrame) -> DataFrame:
    """One row per data ``tr``, copies of a landing collapsed."""
    return (pages.select("account_id", "seq", "leaf_id", F.explode("rows").alias("_r"))
            .select("account_id", "seq", "leaf_id",
                    F.col("_r.row_no").alias("row_no"), F.col("_r.cells").alias("cells"))
            .dropDuplicates(["seq", "row_no"]))


def is_data_row(cells: Column) -> Column:
    """At least one non-empty cell, and not a single-cell row such as a total."""
    return F.exists(cells, lambda c: c != "") & (F.size(cells) != 1)


def parse_row(r: Column) -> Column:
    """Parsed fields of one ``(row_no, cells)`` element; ``bad`` when any is missing."""
    cells = r["cells"]
    first = F.get(cells, 0)
    fields = {
        "position": tx.line(first, 0),
        "seller_text": tx.line(first, 1),
        "share": tx.parse_comma_decimal(F.get(cells, 1)),
        "revenue": tx.parse_ruble_amount(F.get(cells, 2)),
        "speed": tx.parse_comma_decimal(F.get(cells, F.size(cells) - 1)),
    }
    bad = F.lit(False)
    for c in fields.values():
        bad = bad | c.isNull()
    return F.struct(r["row_no"].alias("row_no"), *[c.alias(n) for n, c in fields.items()],
                    bad.alias("bad"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Per page: all its data rows with their parsed fields.

    Rows are parsed in a projection of their own, so later rules, which read
    the parsed array several times, do not parse every row again.  Pages that
    were parsed and stored before are taken as they are.
    """
    if "_parsed" in pages.columns:
        return pages
    return pages.select("account_id", "seq", "captured_at", "parent_id", "leaf_id", F.transform(
        F.filter(F.col("rows"), lambda r: is_data_row(r["cells"])), parse_row).alias("_parsed"))


def page_rows(pages: DataFrame, on_error: str = DROP_REST_OF_PAGE) -> DataFrame:
    """Per page: the parsed rows that are kept, and whether the page has a bad row."""
    if on_error not in (DROP_REST_OF_PAGE, DROP_ROW):
        raise ValueError(f"on_error must be {DROP_REST_OF_PAGE!r} or {DROP_ROW!r}, not {on_error!r}")
    parsed = F.col("_parsed")
    kept = (F.filter(parsed, lambda x: ~x["bad"]) if on_error == DROP_ROW
            else prefix_before_first(parsed, lambda x: x["bad"]))
    return parsed_pages(pages).select(
        "account_id", "seq", "captured_at", "parent_id", "leaf_id",
        kept.alias("kept"), has_bad(parsed, lambda x: x["bad"]).alias("failed"))


def bad_rows(pages: DataFrame) -> DataFrame:
    """Every row that cannot be parsed, with its page, row number and the first field it lacks."""
    row = F.col("_r")
    reason = F.coalesce(*[F.when(row[f].isNull(), F.lit(f"missing_{f}")) for f in PARSED_FIELDS])
    return (parsed_pages(pages).select("account_id", "seq", "leaf_id", F.explode("_parsed").alias("_r"))
            .filter(row["bad"])
            .select("account_id", "seq", "leaf_id", row["row_no"].alias("row_no"), reason.alias("reason"))
            .dropDuplicates(["seq", "row_no"]))


def prefix_rows(pages: DataFrame, on_error: str = DROP_REST_OF_PAGE) -> DataFrame:
    """Kept rows of every page, one per row, with the page's failure flag.

    Copies of a landing are not collapsed: they share ``seq`` and row order,
    so they cannot change a first-wins result, and collapsing them would cost
    a shuffle.
    """
    return (page_rows(pages, on_error)
            .select("account_id", "seq", "captured_at", "leaf_id", "failed",
                    F.explode("kept").alias("_k"))
            .select("account_id", "seq", "captured_at", "leaf_id", "failed",
                    "_k.row_no", *[f"_k.{f}" for f in PARSED_FIELDS]))


def canonical_seller(rows: DataFrame, aliases: DataFrame, text_col: str = "seller_text") -> DataFrame:
    """``seller`` = upper case of the alias whose raw name equals the text exactly, else of the text."""
    a = aliases.select(F.col("raw").alias("_raw"), F.col("alias").alias("_alias"))
    return (rows.join(a, rows[text_col] == a["_raw"], "left")
            .withColumn("seller", F.upper(F.coalesce(F.col("_alias"), F.col(text_col))))
            .drop("_raw", "_alias"))


def with_category(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the label of each row's leaf; null when the leaf has no label."""
    lab = labels.select(F.col("leaf_id").alias("_leaf"), F.col("label").alias("category"))
    return rows.join(lab, rows["leaf_id"] == lab["_leaf"], "left").drop("_leaf")


def position_rows(pages: DataFrame, aliases: DataFrame, labels: DataFrame,
                  on_error: str = DROP_REST_OF_PAGE) -> DataFrame:
    """Parsed, named and labelled rows of decoded pages, before the first-wins rule."""
    rows = canonical_seller(prefix_rows(pages, on_error), aliases)
    rows = with_category(rows, labels)
    return rows.withColumn("day", moscow_day("captured_at", days_back=1))


def first_positions(rows: DataFrame) -> DataFrame:
    """First landing of each account, seller, day and category by ``(seq, row_no)``."""
    labelled = rows.filter(F.col("category").isNotNull()).select(*COLUMNS, "seq", "row_no")
    return first_per_key(labelled, KEY, ["seq", "row_no"]).select(*COLUMNS)


def unlabelled_rows(rows: DataFrame) -> DataFrame:
    """Rows of pages whose leaf has no category label: quarantined, never stored."""
    return rows.filter(F.col("category").isNull()).select(
        "account_id", "seq", "row_no", "leaf_id", F.lit("unlabelled_category").alias("reason")
    ).dropDuplicates(["seq", "row_no"])


# --- registered queries -------------------------------------------------------------------

def leaderboard_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leaderboard data row as its array of cell texts, in page order."""
    return exploded_rows(_pages(spark, tables_dir)).select(
        "account_id", "seq", "leaf_id", "row_no", "cells")


def leaderboard_rows_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard rows without all-empty and single-cell rows."""
    rows = exploded_rows(_pages(spark, tables_dir))
    return rows.filter(is_data_row(F.col("cells"))).select("account_id", "seq", "row_no", "cells")


def split_rank_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and seller text from the lines of the first cell."""
    rows = exploded_rows(_pages(spark, tables_dir)).filter(F.size("cells") >= 1)
    first = F.get(F.col("cells"), 0)
    return rows.select("seq", "row_no", tx.line(first, 0).alias("position"),
                       tx.line(first, 1).alias("seller_text"))


def parse_ruble_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-ruble revenue of the third cell of each row that has one."""
    rows = exploded_rows(_pages(spark, tables_dir)).filter(F.size("cells") >= 3)
    cell = F.get(F.col("cells"), 2)
    return rows.select("seq", "row_no", cell.alias("cell"), tx.parse_ruble_amount(cell).alias("revenue"))


def parse_comma_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share (second cell) and speed (last cell) of each row with two or more cells."""
    rows = exploded_rows(_pages(spark, tables_dir)).filter(F.size("cells") >= 2)
    return rows.select("seq", "row_no",
                       tx.parse_comma_decimal(F.get(F.col("cells"), 1)).alias("share"),
                       tx.parse_comma_decimal(F.element_at(F.col("cells"), -1)).alias("speed"))


def page_prefix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows of each page up to its first bad row, with the page's failure flag."""
    return prefix_rows(_pages(spark, tables_dir)).dropDuplicates(["seq", "row_no"]).select(
        "seq", "row_no", "position", "seller_text", "share", "revenue", "speed", "failed")


def canonical_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seller text seen on leaderboards with its canonical upper-case name."""
    rows = exploded_rows(_pages(spark, tables_dir)).filter(F.size("cells") >= 2)
    texts = (rows.select(tx.line(F.get(F.col("cells"), 0), 1).alias("seller_text"))
             .filter(F.col("seller_text").isNotNull()).distinct())
    return canonical_seller(texts, read_table(spark, tables_dir, "seller_aliases")) \
        .select("seller_text", "seller")


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different ``name`` values whose letters and digits are equal or one edit apart.

    Names meet through their spelling without any one character, as two spellings one edit apart
    share such a form.  Only the forms' hashes are joined, between distinct spellings, and a
    bounded edit distance confirms each meeting.
    """
    core = F.regexp_replace(F.translate("name", "Ё", "Е"), r"[^\p{L}\p{N}]", "")
    cored = names.select("name", core.alias("core")).distinct().filter("core != ''")
    places = F.sequence(F.lit(1), F.length("core"))
    forms = F.array_distinct(F.concat(F.array(F.xxhash64("core")), F.transform(places, lambda at: F.xxhash64(
        F.concat(F.substring("core", F.lit(1), at - 1), F.substring("core", at + 1, F.length("core")))))))
    filed = cored.select("core").distinct().select("core", F.explode(forms).alias("form"))
    edits = F.levenshtein("core", "other", 1)
    near = (filed.join(filed.withColumnRenamed("core", "other"), "form").filter("core < other")
            .select("core", "other", edits.alias("edits")).filter("edits = 1").distinct())
    others = cored.select(F.col("name").alias("_name"), F.col("core").alias("other"))
    one_edit = cored.join(near, "core").join(others, "other").select("name", "_name", "edits")
    same = (cored.join(others, F.col("core") == F.col("other")).filter("name < _name")
            .select("name", "_name", F.lit(0).alias("edits")))
    return one_edit.unionByName(same).select(F.least("name", "_name").alias("seller_a"),
                                             F.greatest("name", "_name").alias("seller_b"), "edits")


def alias_candidates(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Nearly equal seller names, with the number of leaderboards that list both.

    One seller stands once on a leaderboard, so a pair often listed together is two sellers.
    """
    rows = exploded_rows(pages).filter(F.size("cells") >= 2)
    texts = rows.select("seq", F.trim(tx.line(F.get(F.col("cells"), 0), 1)).alias("seller_text"))
    listed = write_scratch(canonical_seller(texts.filter("seller_text != ''"), aliases)
                           .select("seq", F.col("seller").alias("name")).distinct(), "listed-sellers")
    pairs = write_scratch(similar_names(listed.select("name").distinct()), "similar-sellers")
    together = (pairs.join(listed.withColumnRenamed("name", "seller_a"), "seller_a")
                .join(listed.withColumnRenamed("name", "seller_b"), ["seller_b", "seq"])
                .groupBy("seller_a", "seller_b").agg(F.count(F.lit(1)).alias("pages_together")))
    return pairs.join(together, ["seller_a", "seller_b"], "left").select(
        "seller_a", "seller_b", "edits", F.coalesce("pages_together", F.lit(0)).cast("bigint").alias("pages_together"))


def seller_alias_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested entries for the seller alias table: leaderboard sellers whose names are nearly the same."""
    return alias_candidates(_pages(spark, tables_dir), read_table(spark, tables_dir, "seller_aliases"))


def leaf_category_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed page with its category label and whether its leaf is in its parent's tree."""
    pages = (read_table(spark, tables_dir, "leaderboard_pages")
             .select("account_id", "seq", "parent_id", "leaf_id").dropDuplicates(["seq"]))
    labelled = with_category(pages, read_table(spark, tables_dir, "category_labels"))
    tree = (read_table(spark, tables_dir, "category_tree")
            .select(F.col("parent_id").alias("_parent"), "leaves"))
    joined = labelled.join(tree, labelled["parent_id"] == tree["_parent"], "left")
    return joined.select("account_id", "seq", "parent_id", "leaf_id", "category",
                         F.coalesce(F.array_contains("leaves", F.col("leaf_id")),
                                    F.lit(False)).alias("listed"))


def positions_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily positions table: first landing per account, seller, day and category."""
    rows = position_rows(_pages(spark, tables_dir),
                         read_table(spark, tables_dir, "seller_aliases"),
                         read_table(spark, tables_dir, "category_labels"))
    return first_positions(rows)


def share_changes(stored: DataFrame) -> DataFrame:
    """Stored days whose share differs from the previous stored day of the seller and category.

    The window holds one seller's history in one category, a row per day.
    """
    w = Window.partitionBy("account_id", "seller", "category").orderBy("day")
    prev = stored.select("account_id", "seller", "category", "day", "share",
                         F.lag("day").over(w).alias("prev_day"),
                         F.lag("share").over(w).alias("prev_share"))
    return (prev.filter(F.col("prev_day").isNotNull()
                        & ~F.col("share").eqNullSafe(F.col("prev_share")))
            .select("account_id", "seller", "category", "day", "prev_day", "prev_share", "share"))


def seller_share_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a seller's category share differs from its previous stored day."""
    return share_changes(positions_load(spark, tables_dir))


TOP_SELLERS = 3
HALF_SHARE = 50.0


def share_concentration(stored: DataFrame, top: int = TOP_SELLERS) -> DataFrame:
    """Per account, category and day: sellers, their total share, the top sellers' share,
    and how many leading sellers reach half of the category (null if they never do).

    Shares are percentages as shown on the leaderboard.  Both windows and the final
    grouping share one partitioning, so the plan has a single shuffle; a category-day
    holds only the sellers listed on its leaderboard.
    """
    group = ["account_id", "category", "day"]
    w = Window.partitionBy(*group).orderBy(F.col("share").desc(), F.col("seller"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = stored.select(*group, "seller", "share",
                           F.row_number().over(w).alias("_rank"),
                           F.sum(F.col("share").cast("decimal(18,6)")).over(running).alias("_cumulative"))
    return ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("share").alias("total_share"),
        F.sum(F.when(F.col("_rank") <= top, F.col("share"))).alias("top_share"),
        F.min(F.when(F.col("_cumulative") >= HALF_SHARE, F.col("_rank"))).cast("int")
        .alias("sellers_to_half"))


def category_share_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated each category's leaderboard is per day: top-seller share and
    the number of sellers that hold half of it."""
    return share_concentration(positions_load(spark, tables_dir))


def revenue_ranking(stored: DataFrame) -> DataFrame:
    """Sellers of each account and day by their revenue over all categories, with their share of the total.

    Sellers with equal revenue share a rank.  The windows hold one row for each seller of an account's day.
    """
    sellers = stored.groupBy("account_id", "day", "seller").agg(
        F.count(F.lit(1)).alias("categories"), F.sum("revenue").alias("revenue"))
    day = Window.partitionBy("account_id", "day")
    total = F.sum("revenue").over(day)
    return sellers.select(
        "account_id", "day", "seller", "categories", "revenue",
        F.when(total != 0, F.col("revenue") / total).alias("revenue_share"),
        F.rank().over(day.orderBy(F.col("revenue").desc())).alias("revenue_rank"))


def seller_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Competing sellers ranked by their daily revenue over all leaderboard categories."""
    return revenue_ranking(positions_load(spark, tables_dir))


def run_positions_load(spark: SparkSession, tables_dir: str, table_path: str,
                       rejects_path: str | None = None, failed_pages_path: str | None = None,
                       bad_rows_path: str | None = None, on_error: str = DROP_REST_OF_PAGE,
                       row_classes: Sequence[str] = LEADERBOARD_ROW_CLASSES) -> int:
    """:func:`load_leaderboards` for the landed pages and fixed tables of ``tables_dir``."""
    return load_leaderboards(
        read_table(spark, tables_dir, "leaderboard_pages"), read_table(spark, tables_dir, "seller_aliases"),
        read_table(spark, tables_dir, "category_labels"), table_path, rejects_path, failed_pages_path, bad_rows_path,
        on_error, row_classes)


def load_leaderboards(raw: DataFrame, aliases: DataFrame, labels: DataFrame, table_path: str,
                      rejects_path: str | None = None, failed_pages_path: str | None = None,
                      bad_rows_path: str | None = None, on_error: str = DROP_REST_OF_PAGE,
                      row_classes: Sequence[str] = LEADERBOARD_ROW_CLASSES) -> int:
    """Insert unseen keys of leaderboard pages into positions at ``table_path``.

    ``row_classes`` are the classes that mark a page's data rows.  A bad row drops the rest of its page, or only itself if ``on_error`` is ``"row"``.
    Rows of unlabelled categories go to ``rejects_path``, the pages with a bad row
    to ``failed_pages_path`` and the bad rows to ``bad_rows_path``.  Stored rows never change.
    Returns the number of rows appended.
    """
    from marketlens.operators.sinks import append_first_wins_into
    # Decoding and parsing cost far more than the rest, so all outputs share one pass over the pages.
    pages = write_scratch(parsed_pages(decoded_pages(raw, row_classes)), "leaderboard-pages")
    rows = position_rows(pages, aliases, labels, on_error)
    if bad_rows_path:
        bad_rows(pages).write.mode("overwrite").parquet(bad_rows_path)
    if rejects_path:
        unlabelled_rows(rows).write.mode("overwrite").parquet(rejects_path)
    if failed_pages_path:
        (page_rows(pages).filter("failed").select("account_id", "seq", "leaf_id")
         .dropDuplicates(["seq"]).write.mode("overwrite").parquet(failed_pages_path))
    batch = rows.filter(F.col("category").isNotNull()).select(*COLUMNS, "seq", "row_no")
    return append_first_wins_into(raw.sparkSession, table_path, batch, KEY, ["seq", "row_no"], COLUMNS)
