"""Keyed merges that choose a winner per key.

Winners are picked with ``min``/``max`` over a struct whose leading fields are
the ordering columns.  Unlike a window, this plans as a partial aggregation:
each map task reduces its own duplicates before the shuffle, so a key repeated
millions of times (copies of one landing, a hot campaign) never lands whole in
one task.  ``dropDuplicates`` is never used to choose a winner because it
keeps an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"


def _pick(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(agg(packed).alias(_WINNER))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"{_WINNER}.{c}").alias(c) for c in list(order_cols) + rest]) \
        .select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order_cols``."""
    return _pick(df, keys, order_cols, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order_cols``."""
    return _pick(df, keys, order_cols, F.max)


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` where null matches null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key (null-safe) is absent from ``right``."""
    r = right.select(*keys)
    return left.join(r, null_safe_match(left, r, keys), "left_anti")


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where null matches null; the keys appear once."""
    r = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    match = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_right_{k}"]) for k in keys])
    return left.join(r, match, "left").drop(*[f"_right_{k}" for k in keys])


def upsert_last_wins(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     order_cols: Sequence[str]) -> DataFrame:
    """New keys are inserted and existing keys fully replaced, nulls included.

    The batch is first reduced to the last row per key by ``order_cols``;
    stored rows whose key the batch does not carry are kept unchanged.
    """
    winners = last_per_key(batch, keys, order_cols).select(*target.columns)
    return anti_join(target, winners, keys).unionByName(winners)


def insert_first_wins(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                      order_cols: Sequence[str]) -> DataFrame:
    """Only keys the target lacks are inserted; stored rows never change.

    Within the batch the first row per key by ``order_cols`` wins.
    """
    winners = first_per_key(batch, keys, order_cols).select(*target.columns)
    return target.unionByName(anti_join(winners, target, keys))
