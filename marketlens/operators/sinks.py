"""Sinks: day-partitioned keyed tables, CSV reports and text payload tables.

Keyed tables are Parquet folders partitioned by ``day``; tables whose rows are replaced
are also split by a hash of the key.  A load rewrites only the parts of days that its
batch touches (dynamic partition overwrite) and leaves everything else as it was.  The merged rows are checkpointed to the
shared checkpoint folder before the overwrite, so the write never reads the
files it replaces and a lost executor cannot leave a half-merged partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.operators.merge import anti_join, first_per_key, last_per_key, upsert_last_wins
from marketlens.session import path_exists


#: Parts that each day of an upserted table is split into.  Stored tables depend on this number.
KEY_PARTS = 8
_PART = "key_part"


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The stored table with its declared columns; None before the first load.

    A folder that a stopped first load left empty reads as an empty table.
    """
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _touched_days(batch: DataFrame, partition_col: str) -> list:
    # The distinct days of one load: bounded by the calendar, not by the data.
    return [r[0] for r in batch.select(partition_col).distinct().collect()]


def _touched_parts(batch: DataFrame, partition_col: str) -> Column:
    """Condition for the stored parts that can hold keys of the batch; it prunes partitions."""
    days = defaultdict(list)
    # Days times parts: bounded by the calendar, not by the data.
    for day, part in batch.select(partition_col, _PART).distinct().collect():
        days[part].append(day)
    return reduce(lambda a, b: a | b, [(F.col(_PART) == part) & F.col(partition_col).isin(of_part)
                                       for part, of_part in days.items()], F.lit(False))


def merge_last_wins_into(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                         order_cols: Sequence[str], columns: Sequence[str],
                         partition_col: str = "day") -> int:
    """Upsert ``batch`` into the table at ``path``; returns the number of rows written.

    Only the parts of days that can hold a key of the batch are read and rewritten.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(KEY_PARTS)).cast("int")
    winners = last_per_key(batch, keys, order_cols).select(*columns, part.alias(_PART)).checkpoint(eager=True)
    if winners.isEmpty():
        return 0
    stored = read_stored(spark, path, winners.schema)
    if stored is None:
        merged = winners
    else:
        touched = stored.filter(_touched_parts(winners, partition_col))
        merged = upsert_last_wins(touched, winners.withColumn("_order", F.lit(0)), keys, ["_order"])
    merged = merged.checkpoint(eager=True)
    (_spread(merged, partition_col, [_PART, *keys]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col, _PART).parquet(path))
    return merged.count()


def append_first_wins_into(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                           order_cols: Sequence[str], columns: Sequence[str],
                           partition_col: str = "day") -> int:
    """Append the batch rows whose key the table lacks; returns the number appended.

    The day is part of the key, so only the stored partitions of the batch's
    days are read for the key check.
    """
    if partition_col not in keys:
        raise ValueError(f"{partition_col} must be part of the key")
    winners = first_per_key(batch, keys, order_cols).select(*columns).checkpoint(eager=True)
    days = _touched_days(winners, partition_col)
    if not days:
        return 0
    stored = read_stored(spark, path, winners.select(*keys).schema)
    if stored is not None:
        winners = anti_join(winners, stored.filter(F.col(partition_col).isin(days)), keys)
    return append_rows(winners, path, partition_col)


def append_rows(rows: DataFrame, path: str, partition_col: str = "day") -> int:
    """Append already-keyed rows to a day-partitioned table; returns the number appended."""
    rows = rows.checkpoint(eager=True)
    n = rows.count()
    if n:
        _spread(rows, partition_col, rows.columns).write.mode("append") \
            .partitionBy(partition_col).parquet(path)
    return n


def _spread(df: DataFrame, partition_col: str, keys: Sequence[str]) -> DataFrame:
    """Range-partition by day, then key: few files per day, and a heavy day spans several tasks."""
    order = [partition_col] + [k for k in keys if k != partition_col]
    return df.repartitionByRange(*[F.col(c) for c in order])


#: Options that carry texts through CSV unchanged: spaces, quotes and line breaks included.
EXACT_CSV = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"',
             "lineSep": "\n"}


def write_csv_per_group(df: DataFrame, path: str, group_col: str, folder_col: str = "report") -> None:
    """One CSV file with a header row per value of ``group_col``, the column kept in the file.

    One file per group means one writing task per group, so groups must be of report
    size (such as one price-check run's comparison), not whole tables.
    """
    (df.withColumn(folder_col, F.col(group_col)).repartition(folder_col)
     .write.mode("overwrite").options(header=True, **EXACT_CSV).partitionBy(folder_col).csv(path))


def write_text_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Write a table of JSON payloads as JSON Lines, one payload per line."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.json(path)
