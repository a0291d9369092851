"""Benchmark decontamination by spaced-seed hashing.

A mask selects some of ten consecutive words and ignores the rest, so a passage
still meets its benchmark item when ignored words were substituted.  The masked
hashes of the benchmark items and of all documents are joined; around each hit the
aligned words of both sides are compared.

Before the join, documents drop hashes that no benchmark item can have.  They test
a bit table of fixed size, whatever the size of the benchmark; a fuller table only
lets more rows through to the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.word_arrays import (PUNCTUATION, sequence_hashes, split_words, text_pieces,
                                        window_starts)
from marketlens.session import write_scratch
from marketlens.sources.landed import table_path

#: Places of the words that each mask reads, out of SPAN.  Any three words of an overlap may differ:
#: some mask fits between them at some place.
MASKS = ((0, 1, 2, 6, 7, 9), (0, 4, 6, 7, 8, 9), (0, 1, 2, 3, 6, 9), (0, 1, 2, 4, 5, 9))
SPAN = 10
#: An overlap is this many aligned words, of which this share or more are equal.
OVERLAP_WORDS = 15
EQUAL_PERCENT = 80
TABLE_BITS = 23

_REACH = OVERLAP_WORDS - SPAN
_CONTEXT = SPAN + 2 * _REACH
_SEED_SCHEMA = "id long, seed long, context binary"


def _seed_batches(table: np.ndarray | None = None) -> Callable:
    """Masked hashes of every place of each text, with the words around it.

    With a bit table, only hashes whose bit is set.
    """
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_pieces(batch.column("text")):
                words = split_words(data, offsets, fold_case=True, separators=PUNCTUATION)
                yield _seeds_of_piece(batch.column("id")[rows], words, table)
    return seeds


def _seeds_of_piece(ids: pa.Array, words, table: np.ndarray | None) -> pa.RecordBatch:
    starts = window_starts(words.row_first, SPAN)
    found = []
    for number, mask in enumerate(MASKS):
        hashes = sequence_hashes(words.hash, mask)[starts] if len(starts) else np.empty(0, np.uint64)
        hit = slice(None) if table is None else _in_table(hashes, table)
        found.append((hashes[hit] ^ np.uint64(number), starts[hit]))
    seeds, places = (np.concatenate(x) for x in zip(*found))
    rows = np.searchsorted(words.row_first, places, side="right") - 1
    around = places[:, None] + np.arange(-_REACH, SPAN + _REACH)
    within = (around >= words.row_first[rows, None]) & (around < words.row_first[rows + 1, None])
    context = np.zeros((len(places), _CONTEXT), np.uint32)
    if len(places):
        context[within] = (words.hash[around[within]] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    # A repeated passage says nothing new about its text.
    whole = np.column_stack([rows.astype(np.uint64), seeds, context.view(np.uint64)])
    kept = np.unique(whole, axis=0, return_index=True)[1] if len(whole) else np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(rows[kept])), pa.array(seeds[kept].view(np.int64)),
        pa.array([c.tobytes() for c in context[kept]], pa.binary()),
    ], names=["id", "seed", "context"])


def _in_table(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(2 ** TABLE_BITS - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """One bit for each possible end of a seed's hash, set where a seed has it."""
    table = np.zeros(2 ** TABLE_BITS // 8, np.uint8)
    bits = F.explode(F.array(*[F.col("seed").bitwiseXOR(F.lit(m)) for m in range(len(MASKS))])).alias("hash")
    bit = F.col("hash").bitwiseAND(F.lit(2 ** TABLE_BITS - 1))
    cells = (seeds.select(bits).select(F.shiftright(bit, 3).alias("cell"),
                                       F.expr("shiftleft(1, int(hash & 7))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")))
    for row in cells.toLocalIterator():
        table[row.cell] = row.bits
    return table


def _verified_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each hit, the equal words in the best aligned overlap that holds it."""
    for batch in batches:
        ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32)
                        .reshape(-1, _CONTEXT) for c in ("context", "item_context"))
        equal = (ours == theirs) & (ours != 0)
        sums = np.zeros((len(equal), _CONTEXT + 1), np.int64)
        np.cumsum(equal, axis=1, out=sums[:, 1:])
        best = (sums[:, OVERLAP_WORDS:] - sums[:, :-OVERLAP_WORDS]).max(axis=1, initial=0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(best, pa.int64())],
            names=["doc_id", "item_id", "n_equal"])


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored.  An overlap is fifteen aligned words of which twelve or more are equal.
    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.  Returns one row
    for each distinct pair: doc_id, item_id and n_equal, the equal words of the best fifteen.
    Items and texts under twelve words (and null or empty ones) never overlap.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string"))
    seeds = write_scratch(items.mapInArrow(_seed_batches(), _SEED_SCHEMA).distinct(), "benchmark-seeds")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    hits = texts.mapInArrow(_seed_batches(_bit_table(seeds)), _SEED_SCHEMA)
    pairs = hits.select(F.col("id").alias("doc_id"), "seed", "context").join(
        seeds.select(F.col("id").alias("item_id"), "seed", F.col("context").alias("item_context")), "seed")
    return (pairs.select("doc_id", "item_id", "context", "item_context")
            .mapInArrow(_verified_batches, "doc_id long, item_id long, n_equal long")
            .filter(F.col("n_equal") * 100 >= OVERLAP_WORDS * EQUAL_PERCENT)
            .groupBy("doc_id", "item_id").agg(F.max("n_equal").alias("n_equal")))


def documents_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold a passage of a benchmark item."""
    return benchmark_overlaps(spark.read.parquet(table_path(tables_dir, "documents")),
                              spark.read.parquet(table_path(tables_dir, "benchmark")))
