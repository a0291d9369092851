"""Landed tables: declared schemas, batch reads and streaming reads.

Every landed table carries an envelope of ``run_id``, ``account_id``,
``captured_at`` (UTC instant) and ``seq`` (landing number).  Rows that share a
``seq`` are copies of one landing; the jobs collapse them after decoding,
where rows are small, instead of shuffling raw bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.session import hadoop_path

OLDEST_FILE_AGE = "36500d"

_ENVELOPE = [
    T.StructField("run_id", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
]


def _envelope_with(*fields: T.StructField) -> T.StructType:
    return T.StructType(list(_ENVELOPE) + list(fields))


SCHEMAS: dict[str, T.StructType] = {
    "ad_stat_polls": _envelope_with(
        T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType())),
    "campaign_lists": _envelope_with(
        T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType())),
    "search_responses": _envelope_with(
        T.StructField("batch_no", T.IntegerType()), T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType())),
    "price_pages": _envelope_with(
        T.StructField("snapshot", T.StringType()), T.StructField("page_no", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType())),
    "leaderboard_pages": _envelope_with(
        T.StructField("parent_id", T.StringType()), T.StructField("leaf_id", T.StringType()),
        T.StructField("html", T.StringType())),
    "offer_pages": _envelope_with(
        T.StructField("page_no", T.IntegerType()), T.StructField("html", T.StringType())),
    "rating_workbooks": T.StructType([
        T.StructField("file", T.StringType()), T.StructField("account_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()), T.StructField("content", T.BinaryType())]),
    "sku_catalog": T.StructType([
        T.StructField("sku", T.LongType()), T.StructField("account_id", T.LongType()),
        T.StructField("vendor_code", T.StringType()), T.StructField("title", T.StringType()),
        T.StructField("added_at", T.TimestampType())]),
    "seller_aliases": T.StructType([
        T.StructField("raw", T.StringType()), T.StructField("alias", T.StringType())]),
    "category_tree": T.StructType([
        T.StructField("parent_id", T.StringType()),
        T.StructField("leaves", T.ArrayType(T.StringType()))]),
    "category_labels": T.StructType([
        T.StructField("leaf_id", T.StringType()), T.StructField("label", T.StringType())]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (columns by name)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a landed table as a file stream.

    ``path`` is either a folder that receives landed Parquet files or a single
    Parquet file; a single file is read through its parent folder with a glob
    filter, because a file source watches folders.  Files count however old
    their dates are, so landings may be copied in with their dates kept.
    """
    reader = (spark.readStream.schema(SCHEMAS[name]).format("parquet")
              .option("maxFileAge", OLDEST_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, source = hadoop_path(spark, path)
    if fs.exists(source) and fs.getFileStatus(source).isFile():
        return (reader.option("pathGlobFilter", source.getName())
                .load(source.getParent().toString()))
    return reader.load(path)
