"""Quality scores of documents by an additive model over counts of their text.

Counts are taken once, over whole texts.  The model learns from a bounded sample of
labelled documents and then scores every document by adding up table entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.additive_model import AdditiveModel, fit
from marketlens.llm.word_arrays import (PUNCTUATION, SPACE, repeated, repeated_window_words, row_sums,
                                        split_words, text_pieces)
from marketlens.session import write_scratch
from marketlens.sources.landed import table_path

#: The model learns from at most this many labelled documents, drawn by the hash of their id.
SAMPLE_DOCUMENTS = 20_000

_BYTES = np.arange(256)
_SIGNS = {"end_marks": b".?!", "shouts": b"!", "markup": b"#*$%&|<>{}[]\\^~=_@", "digits": b"0123456789",
          "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "breaks": b"\n"}
FEATURES = ("log_words", "word_length", "longest_word", "distinct_words", "repeated_words", "signs",
            "foreign_bytes", "bare_words", *_SIGNS)
_SCHEMA = "row_id long, doc_id long, features array<float>"


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each text; all zero but where noted for an empty one."""
    words = split_words(data, offsets, fold_case=True)
    n_words, n_bytes = np.diff(words.row_first), np.diff(offsets)
    per_word, per_byte = np.maximum(n_words, 1), np.maximum(n_bytes, 1)
    lengths = words.end - words.start

    def share(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks[data])])
        return np.diff(sums[offsets]) / per_byte

    longest = np.zeros(len(n_words))
    if len(lengths):
        filled = n_words > 0
        longest[filled] = np.maximum.reduceat(lengths, words.row_first[:-1][filled])
    signs = np.concatenate([[0], np.cumsum(PUNCTUATION[data] & ~SPACE[data])])
    bare = signs[words.end] - signs[words.start] == lengths
    later = repeated(words.hash, words.rows(), later_only=True)
    columns = [np.log1p(n_words), row_sums(lengths, words.row_first) / per_word, np.log1p(longest),
               1 - row_sums(later, words.row_first) / per_word, repeated_window_words(words) / per_word,
               share(PUNCTUATION & ~SPACE), share(_BYTES >= 128), row_sums(bare, words.row_first) / per_word,
               *(share(np.isin(_BYTES, list(signs))) for signs in _SIGNS.values())]
    return np.stack(columns, axis=1).astype(np.float32)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_pieces(batch.column("text")):
            values = _features(data, offsets)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)), pa.array(values.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id")[rows], batch.column("doc_id")[rows], lists],
                names=["row_id", "doc_id", "features"])


def _score_batches(model: AdditiveModel) -> Callable:
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(features))], names=["doc_id", "score"])
    return scores


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the model for testing: a third of them, by the hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's quality between 0 and 1.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (0 or 1, null:
    unlabelled).  Only the text is scored.  The model learns from labelled documents that are not held
    out, at most ``SAMPLE_DOCUMENTS`` of them; without any, every score is 0.5.  Returns one row for each
    input row: doc_id, held_out, score, and predicted (1 from a score of 0.5).  Null texts score as
    empty ones.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row_id"),
                            F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    features = write_scratch(rows.mapInArrow(_feature_batches, _SCHEMA), "text-features")
    marks = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = (features.join(marks.filter(~held_out(F.col("doc_id"))), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "row_id").limit(SAMPLE_DOCUMENTS)
              .select("features", "quality").toArrow())
    values = sample.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    model = fit(values, sample.column("quality").to_numpy().astype(float))
    return (features.select("doc_id", "features").mapInArrow(_score_batches(model), "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return score_quality(spark.read.parquet(table_path(tables_dir, "documents")),
                         spark.read.parquet(table_path(tables_dir, "labels")))
