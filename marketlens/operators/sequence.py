"""Order-dependent operators: differencing, forward fill, numbering, batching, prefixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def difference_in_order(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                        metrics: dict[str, str], base: dict[str, str] | None = None) -> DataFrame:
    """Turn cumulative counters into increments along ``order_cols``.

    Each row stores its counter minus the previous row's counter of the same
    partition; the first row subtracts ``base`` (a column holding an already
    stored total) or nothing.  Negative and zero increments are kept.
    ``metrics`` maps counter columns to their result types.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    out = df
    for name, dtype in metrics.items():
        previous = F.lag(F.col(name)).over(w)
        if base and name in base:
            previous = F.coalesce(previous, F.col(base[name]))
        out = out.withColumn(name, (F.col(name) - F.coalesce(previous, F.lit(0))).cast(dtype))
    if base:
        out = out.drop(*base.values())
    return out


def forward_fill(df: DataFrame, column: str, partition_cols: Sequence[str], order_col: str,
                 out_col: str) -> DataFrame:
    """Last non-null value of ``column`` at or above each row, per partition."""
    w = (Window.partitionBy(*partition_cols).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out_col, F.last(F.col(column), ignorenulls=True).over(w))


def ordinal_within_group(df: DataFrame, group_col: str, order_col: str, out_col: str = "ordinal",
                         partitions: int | None = None) -> DataFrame:
    """Number rows ``0..n-1`` within each group by ``order_col`` without one task per group.

    A single seller account may own a third of the catalog, so a plain
    ``row_number`` window over the account would put it in one task.  Rows
    are instead range-partitioned on ``(group, order)``; each range partition
    numbers its own slice of a group, and a small table of per-slice counts
    gives every slice its offset.  The range-partitioned rows are checkpointed
    so that both uses see the same partition ids even if a stage is
    recomputed after an executor loss.  Order values must be unique within a
    group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(group_col), F.col(order_col))
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_slice", group_col).agg(F.count(F.lit(1)).alias("_count"))
    before = Window.partitionBy(group_col).orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_count").over(before), F.lit(0)))
    local = Window.partitionBy("_slice", group_col).orderBy(order_col)
    numbered = ranged.withColumn("_local", F.row_number().over(local) - 1)
    return (numbered.join(offsets.select("_slice", group_col, "_offset"), ["_slice", group_col])
            .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_slice", "_offset", "_local"))


def balanced_batch_numbers(numbered: DataFrame, group_col: str, ordinal_col: str,
                           max_size: int, out_col: str = "batch_no") -> DataFrame:
    """Batch number of each row: ``parts = ceil(n/max)``, ``size = ceil(n/parts)``, ``r div size``.

    This is not equal tiling: 103 ids give batches of 35, 35 and 33.
    """
    sizes = numbered.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    parts = F.ceil(F.col("_n") / F.lit(max_size))
    size = F.ceil(F.col("_n") / parts)
    return (numbered.join(sizes, group_col)
            .withColumn(out_col, F.floor(F.col(ordinal_col) / size).cast("int"))
            .drop("_n"))


def prefix_before_first(items: Column, is_bad) -> Column:
    """Elements of an array before its first element for which ``is_bad`` holds."""
    first_bad = F.array_position(
        F.transform(items, lambda x: F.coalesce(is_bad(x), F.lit(False))), F.lit(True))
    return F.when(first_bad == 0, items).otherwise(F.slice(items, 1, first_bad - 1))


def has_bad(items: Column, is_bad) -> Column:
    return F.exists(items, lambda x: F.coalesce(is_bad(x), F.lit(False)))
