"""Ranked lexical search by Block-Max MaxScore over an index in shards.

A shard holds the postings of some thousand documents, packed by term in blocks.  Each block
notes its highest term count and its shortest document, which bound what any of its documents
can gain.  For each search and shard, the terms with the highest bounds are essential: their
lists are unpacked until the bounds of all other terms together can't lift a new document into
the results.  Documents found so far are then held against the block bounds of the other terms,
and only blocks with a document still in the running are unpacked.  The best of all shards are
merged at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.word_arrays import PUNCTUATION, split_words, text_pieces
from marketlens.session import write_scratch
from marketlens.sources.landed import table_path

#: A shard is closed when its texts reach this size or its documents this number.
SHARD_BYTES = 16_000_000
SHARD_DOCUMENTS = 60_000
BLOCK = 128
#: Distinct terms of the searches that are run together; a search is never split.
TERMS_AT_ONCE = 200_000

_INDEX_SCHEMA = ("shard long, term long, n_documents long, n_terms long, documents binary, counts binary, "
                 "block_counts binary, block_lengths binary")


# --- Index --------------------------------------------------------------------------------

def _term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text with their counts, sorted by term, and the length of each text."""
    words = split_words(data, offsets, fold_case=True, separators=PUNCTUATION)
    order = np.argsort(words.hash, kind="stable")
    terms, rows = words.hash[order], words.rows()[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return terms[first], rows[first], np.diff(np.append(first, len(terms))), np.diff(words.row_first)


def _binaries(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Consecutive parts of an array, each as one binary value."""
    offsets = np.append(first, len(values)).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(first),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
                                 ).cast(pa.binary())


class _Shard:
    """Postings gathered for one shard."""

    def __init__(self) -> None:
        self.ids, self.lengths, self.postings = [], [], []
        self.n_documents = self.n_bytes = 0

    def add(self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
        terms, rows, counts, lengths = _term_counts(data, offsets)
        kept = lengths > 0
        places = np.cumsum(kept) - 1 + self.n_documents
        self.postings.append((terms, places[rows].astype(np.uint16), counts))
        self.ids.append(ids[kept])
        self.lengths.append(lengths[kept])
        self.n_documents += int(kept.sum())
        self.n_bytes += len(data)

    def rows(self, shard: int) -> pa.RecordBatch:
        """One row for the documents (without a term), and one for each term."""
        terms, documents, counts = (np.concatenate(x) for x in zip(*self.postings))
        order = np.argsort(terms, kind="stable")
        terms, documents, counts = terms[order], documents[order], counts[order].astype(np.uint32)
        lengths = np.concatenate(self.lengths).astype(np.uint32)
        first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
        sizes = np.diff(np.append(first, len(terms)))
        n_blocks = -(-sizes // BLOCK)
        block_first = np.cumsum(n_blocks) - n_blocks
        blocks = np.repeat(first, n_blocks) + BLOCK * (np.arange(int(n_blocks.sum())) - np.repeat(block_first, n_blocks))
        packed = counts.astype(np.min_scalar_type(int(counts.max())))
        term_rows = [
            pa.array(np.full(len(first), shard)), pa.array(terms[first].view(np.int64)), pa.array(sizes),
            pa.array(np.add.reduceat(counts, first).astype(np.int64)), _binaries(documents, first),
            _binaries(packed, first), _binaries(np.maximum.reduceat(counts, blocks), block_first),
            _binaries(np.minimum.reduceat(lengths[documents], blocks), block_first)]
        own = [pa.array([shard]), pa.array([None], pa.int64()), pa.array([self.n_documents]),
               pa.array([int(lengths.sum())]), pa.array([np.concatenate(self.ids).tobytes()], pa.binary()),
               pa.array([lengths.tobytes()], pa.binary()), pa.array([None], pa.binary()), pa.array([None], pa.binary())]
        return pa.RecordBatch.from_arrays([pa.concat_arrays(x) for x in zip(own, term_rows)],
                                          names=[part.split()[0] for part in _INDEX_SCHEMA.split(", ")])


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, shard = TaskContext.get().partitionId() << 32, _Shard()
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for rows, data, offsets in text_pieces(batch.column("text")):
            for start in range(rows.start, rows.stop, SHARD_DOCUMENTS):
                stop = min(start + SHARD_DOCUMENTS, rows.stop)
                if shard.n_bytes >= SHARD_BYTES or shard.n_documents + stop - start > SHARD_DOCUMENTS:
                    if shard.n_documents:
                        yield shard.rows(number)
                    number, shard = number + 1, _Shard()
                inside = offsets[start - rows.start:stop - rows.start + 1]
                shard.add(ids[start:stop], data[inside[0]:inside[-1]], inside - inside[0])
    if shard.n_documents:
        yield shard.rows(number)


def build_index(documents: DataFrame) -> DataFrame:
    """Index of all texts, to be stored and searched any number of times.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Terms are runs of letters,
    digits and non-ASCII characters, A-Z in lower case.  Texts without a term (null and empty ones too)
    and rows without an id are left out; repeated rows are documents of their own.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.filter("doc_id is not null").mapInArrow(_index_batches, _INDEX_SCHEMA)


# --- Search -------------------------------------------------------------------------------

def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_pieces(batch.column("text")):
            terms, places, counts, _ = _term_counts(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("search")[rows].take(pa.array(places)), pa.array(terms.view(np.int64)), pa.array(counts)],
                names=["search", "term", "count"])


class _Search(NamedTuple):
    number: int
    terms: list[int]
    factors: list[int]  # each term's weight times its count


class _Postings:
    """One term's packed list in a shard, with what its blocks can gain at most."""

    def __init__(self, row: dict, gain: Callable) -> None:
        self.documents = np.frombuffer(row["documents"], np.uint16)
        self.width = len(row["counts"]) // len(self.documents)
        self.counts = np.frombuffer(row["counts"], f"u{self.width}")
        self.bounds = gain(np.frombuffer(row["block_counts"], np.uint32), np.frombuffer(row["block_lengths"], np.uint32))
        self.last = self.documents[np.minimum(np.arange(1, len(self.bounds) + 1) * BLOCK, len(self.documents)) - 1]
        self.bound = int(self.bounds.max())

    def blocks(self, documents: np.ndarray) -> np.ndarray:
        """The block that would hold each document; one past the last for documents behind it."""
        return np.searchsorted(self.last, documents)

    def find(self, documents: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the documents are in the list, and their counts; only their blocks are unpacked."""
        wanted = np.unique(blocks[blocks < len(self.last)])
        places = (wanted[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        places = places[places < len(self.documents)]
        if not len(places):
            return np.zeros(len(documents), bool), places
        unpacked = self.documents[places]
        at = np.minimum(np.searchsorted(unpacked, documents), len(unpacked) - 1)
        found = unpacked[at] == documents
        return found, self.counts[places[at[found]]]


def _best_of_shard(search: _Search, lists: dict[int, _Postings], lengths: np.ndarray, gain: Callable,
                   k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that can be among the ``k`` best, with their scores."""
    present = sorted(((f * lists[t].bound, f, lists[t]) for t, f in zip(search.terms, search.factors) if t in lists),
                     key=lambda x: -x[0])
    left = sum(bound for bound, _, _ in present)
    scores = np.zeros(len(lengths), np.int64)
    lowest, essential = 1, 0
    for bound, factor, postings in present:
        if left < lowest:
            break
        documents = postings.documents
        scores[documents] += factor * gain(postings.counts, lengths[documents])
        if len(scores) > k:
            lowest = max(lowest, int(np.partition(scores, -k)[-k]))
        left -= bound
        essential += 1
    running = np.flatnonzero((scores > 0) & (scores + left >= lowest)).astype(np.uint16)
    found, others = scores[running], present[essential:]
    blocks = [postings.blocks(running) for _, _, postings in others]
    bounds = [factor * np.append(postings.bounds, 0)[b] for (_, factor, postings), b in zip(others, blocks)]
    rest = np.sum(bounds, axis=0, dtype=np.int64) if others else np.zeros(len(running), np.int64)
    for n, (_, factor, postings) in enumerate(others):
        stays = found + rest >= lowest
        running, found, rest = running[stays], found[stays], rest[stays]
        blocks[n:] = [b[stays] for b in blocks[n:]]
        bounds[n:] = [b[stays] for b in bounds[n:]]
        has, counts = postings.find(running, blocks[n])
        found[has] += factor * gain(counts, lengths[running[has]])
        rest = rest - bounds[n]
        if len(found) > k:
            lowest = max(lowest, int(np.partition(found, -k)[-k]))
    stays = found >= lowest
    return running[stays], found[stays]


def _shard_results(searches: list[_Search], n_documents: int, n_terms: int, k: int) -> Callable:
    """The ``k`` best documents of one shard for each search."""
    def gain(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        size = 25 + 75 * lengths.astype(np.int64) * n_documents // n_terms
        return 1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 8 * size)

    def results(shard: pa.Table) -> pa.Table:
        lists, ids, lengths = {}, None, None
        for row in shard.select(["term", "documents", "counts", "block_counts", "block_lengths"]).to_pylist():
            if row["term"] is None:
                ids, lengths = np.frombuffer(row["documents"], np.int64), np.frombuffer(row["counts"], np.uint32)
            else:
                lists[row["term"]] = _Postings(row, gain)
        out = [(np.empty(0, np.int64),) * 3]
        for search in searches:
            documents, scores = _best_of_shard(search, lists, lengths, gain, k)
            best = np.lexsort((ids[documents], -scores))[:k]
            out.append((np.full(len(best), search.number), ids[documents[best]], scores[best]))
        return pa.table([np.concatenate(x) for x in zip(*out)], names=["search", "doc_id", "score"])
    return results


def _together(weighted: DataFrame) -> Iterator[list[_Search]]:
    """The searches in blocks of bounded size."""
    block, size = [], 0
    for row in weighted.orderBy("search").toLocalIterator():
        if block and size + len(row.terms) > TERMS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append(_Search(row.search, [t.term for t in row.terms], [t.factor for t in row.terms]))
        size += len(row.terms)
    if block:
        yield block


def search_index(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of a stored index for the whole text of each item.

    ``items`` has ``item_id`` and ``text``; repeated rows are searched once.  A term weighs
    floor(1000 ln((2N+2) / (2n+1))) for n of N documents that hold it, and gains more with its count
    in a document and less with the document's length against the mean.  Returns item_id, rank (from 1),
    doc_id and score; equal scores rank by doc_id.  Documents without a common term of some weight
    are no results, so items without terms have none.
    """
    spark = index.sparkSession
    items = write_scratch(items.select(F.col("item_id"), F.col("text").cast("string").alias("text")).distinct()
                          .withColumn("search", F.monotonically_increasing_id()), "search-items")
    terms = write_scratch(items.select("search", "text").mapInArrow(_item_batches, "search long, term long, count long"),
                          "search-terms")
    n_documents, n_terms = index.filter("term is null").agg(F.sum("n_documents"), F.sum("n_terms")).first()
    frequency = (index.select("term", "n_documents").join(terms.select("term").distinct(), "term")
                 .groupBy("term").agg(F.sum("n_documents").alias("n")))
    weight = F.floor(1000 * F.log((2.0 * (n_documents or 0) + 2) / (2.0 * F.col("n") + 1)))
    weighted = write_scratch(
        terms.join(frequency, "term").select("search", "term", (weight * F.col("count")).alias("factor"))
        .filter("factor > 0").groupBy("search").agg(F.collect_list(F.struct("term", "factor")).alias("terms")),
        "search-weights")
    found = spark.createDataFrame([], "search long, doc_id long, score long")
    for searches in _together(weighted):
        wanted = weighted.filter(F.col("search").between(min(s.number for s in searches), max(s.number for s in searches)))
        lists = index.join(wanted.select(F.explode("terms.term").alias("term")).distinct(), "term", "left_semi")
        best = (index.filter("term is null").unionByName(lists).groupBy("shard")
                .applyInArrow(_shard_results(searches, n_documents, n_terms, k), "search long, doc_id long, score long"))
        found = found.unionByName(best)
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("search").orderBy(F.desc("score"), "doc_id"))).filter(F.col("rank") <= k)
    return ranked.join(items.select("search", "item_id"), "search").select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = write_scratch(build_index(spark.read.parquet(table_path(tables_dir, "documents"))), "search-index")
    return search_index(index, spark.read.parquet(table_path(tables_dir, "benchmark")))
