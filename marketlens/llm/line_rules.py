"""Quality rules that know how often each line occurs on its host.

Lines are normalised to their words in lower case and hashed.  A line that more
documents of one host share than the limit is boilerplate and is removed; a document
that keeps too few of its words is rejected.  Short and repetitive documents are
rejected by their own counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.word_arrays import (mix, repeated, repeated_window_words, row_sums, span_hashes,
                                        split_words, text_pieces)
from marketlens.session import write_scratch
from marketlens.sources.landed import table_path

#: Documents of one host that may share a line before it counts as boilerplate.
LINE_DOCUMENTS = 20
#: Share of its words that a document must keep without boilerplate.
KEPT_PERCENT = 30
MIN_WORDS = 50
REPEATED_PERCENT = 50

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_KEYS = ("doc_key", "host", "text_id")
_FOUND_SCHEMA = ("row_id long, doc_key long, host string, text_id long, "
                 + ", ".join(f"{c} long" for c in _COUNTS) + ", lines array<long>")
_CLEANED_SCHEMA = ("doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS)
                   + ", text string, n_boilerplate_words long")
_WHITE = " \t\n\r\x0b\f"
_WORD = re.compile(f"[^{_WHITE}]+")


def _line_spans(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the newline-split lines that hold a word, given the words' starts."""
    breaks = np.flatnonzero(data == 10)
    first = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    first = first[first < len(data)]
    last = np.minimum(np.append(first[1:], len(data)), len(data))
    last = last - ((data[last - 1] == 10) & (last > first))
    filled = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    return first[filled], last[filled]


def _found_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_pieces(batch.column("text")):
            yield _found_in_piece(batch.slice(rows.start, rows.stop - rows.start), data, offsets)


def _found_in_piece(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    words = split_words(data, offsets)
    folded = split_words(data, offsets, fold_case=True)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
    first, last = _line_spans(data, offsets, words.start)
    line_first = np.searchsorted(first, offsets)
    line_rows = np.repeat(np.arange(len(offsets) - 1), np.diff(line_first))
    inside = np.repeat(first - (np.cumsum(last - first) - (last - first)), last - first) \
        + np.arange(int((last - first).sum()))
    later = repeated(span_hashes(data[inside], last - first, False), line_rows, later_only=True)
    word_first = np.searchsorted(words.start, np.append(first, len(data)))
    n_line_words = np.diff(word_first)
    place = np.arange(len(words.hash)) - np.repeat(word_first[:-1], n_line_words)
    normalised = np.add.reduceat(mix(folded.hash + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                 word_first[:-1]) if len(first) else np.empty(0, np.uint64)
    counts = {
        "n_words": np.diff(words.row_first),
        "word_chars": row_sums(characters[words.end] - characters[words.start], words.row_first),
        "n_symbols": np.diff(symbols[offsets]),
        "n_dup_lines": row_sums(later, line_first),
        "n_repeat_words": repeated_window_words(words),
    }
    line_offsets = pa.array(line_first, pa.int32())
    return pa.RecordBatch.from_arrays(
        [batch.column(c) for c in ("row_id", *_KEYS)]
        + [pa.array(counts[c], pa.int64()) for c in _COUNTS]
        + [pa.ListArray.from_arrays(line_offsets, pa.array(normalised.view(np.int64)))],
        names=["row_id", *_KEYS, *_COUNTS, "lines"])


def _without_lines(text: str, places: list[int]) -> tuple[str, int]:
    """The text without some of its lines, and the number of words in those; only lines with a word count."""
    kept, n_words, place, places = [], 0, 0, set(places)
    for line in text.split("\n"):
        filled = bool(line.strip(_WHITE))
        if filled and place in places:
            n_words += len(_WORD.findall(line))
        else:
            kept.append(line)
        place += filled
    return "\n".join(kept), n_words


def _cleaned_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cleaned = [_without_lines(text.as_py(), places.as_py()) if places.is_valid else (text.as_py(), 0)
                   for text, places in zip(batch.column("text"), batch.column("boilerplate"))]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", *_COUNTS)), pa.array([text for text, _ in cleaned], pa.string()),
             pa.array([n for _, n in cleaned], pa.int64())],
            names=["doc_id", *_COUNTS, "text", "n_boilerplate_words"])


def judge_documents(documents: DataFrame, host: Column) -> DataFrame:
    """Each document without its boilerplate lines, with counts of its whole text and a verdict.

    ``documents`` has ``doc_id`` and ``text``; ``host`` is an expression over its columns (null: a host of
    its own).  Returns one row for each input row: doc_id; n_words; word_chars; n_symbols, the signs
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line; n_repeat_words, words in
    three-word windows found twice or more; n_boilerplate_words, words of the removed lines, those that
    more than ``LINE_DOCUMENTS`` documents of the host have; base_failed (too short or too repetitive);
    kept (neither that nor depleted by the removal of boilerplate); and ``text``, what the removal leaves.
    Rows that repeat a doc_id count as one document.  Null and empty texts have no words and fail.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                             F.col("text").cast("string").alias("text"))
    # What is removed follows from host and text; the id only spreads copies of one text.
    texts = texts.select("*", F.xxhash64("doc_id").alias("doc_key"), F.xxhash64("text").alias("text_id"))
    rows = texts.select(F.monotonically_increasing_id().alias("row_id"), *_KEYS, "text")
    found = write_scratch(rows.mapInArrow(_found_batches, _FOUND_SCHEMA), "document-lines")
    lines = found.select("row_id", "doc_key", "host", F.posexplode("lines").alias("place", "line")) \
        .select("row_id", "doc_key", "place", F.xxhash64("host", "line").alias("line"))
    common = (lines.select("line", "doc_key").distinct().groupBy("line").count()
              .filter(F.col("count") > LINE_DOCUMENTS).select("line"))
    boilerplate = lines.join(common, "line").groupBy("row_id").agg(F.collect_list("place").alias("boilerplate"))
    judged = found.drop("lines").join(boilerplate, "row_id", "left").drop("row_id").dropDuplicates([*_KEYS])
    cleaned = (texts.join(judged, [*_KEYS]).select("doc_id", *_COUNTS, "text", "boilerplate")
               .mapInArrow(_cleaned_batches, _CLEANED_SCHEMA))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * REPEATED_PERCENT))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return cleaned.select("doc_id", *_COUNTS, "n_boilerplate_words", failed.alias("base_failed"),
                          (~failed & (left * 100 >= F.col("n_words") * KEPT_PERCENT)).alias("kept"), "text")


def documents_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of all documents, with their source as host."""
    return judge_documents(spark.read.parquet(table_path(tables_dir, "documents")), F.col("source")).drop("text")
