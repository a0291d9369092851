"""SentencePiece columns for documents: whole texts encoded by vectorised merge rounds, and decoded again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.piece_merges import PieceTables, compile_tables, decode_pieces, encode_pieces
from marketlens.llm.tokenizer_files import tokenizer_path
from marketlens.sources.landed import table_path

#: Characters that are encoded together; a longer text is encoded alone.
ROUND_CHARACTERS = 500_000


def _text_groups(texts: pa.Array) -> Iterator[list[str]]:
    group, size = [], 0
    for value in texts:
        text = value.as_py()
        if group and size + len(text) > ROUND_CHARACTERS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _encode_batches(tables: Broadcast) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _text_groups(batch.column("text")):
                pieces, first = encode_pieces(texts, tables.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)),
                     pa.ListArray.from_arrays(first.astype(np.int32), pieces.astype(np.int32))],
                    names=["doc_id", "pieces"])
                done += len(texts)
    return encode


def _decode_batches(tables: Broadcast) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_pieces(p.values.to_numpy(), tables.value) for p in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "text"])
    return decode


def read_pieces(spark: SparkSession, model: str) -> Broadcast[PieceTables]:
    """The tables of the model file at the path ``model``, a few megabytes, for every task."""
    with open(model, "rb") as file:
        return spark.sparkContext.broadcast(compile_tables(file.read()))


def encode_documents(documents: DataFrame, tables: Broadcast[PieceTables]) -> DataFrame:
    """Pieces of every text, the end piece last, as the sentencepiece library gives them.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row for each
    input row: doc_id and ``pieces``, the piece ids.  Null and empty texts have the end piece only.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(_encode_batches(tables), "doc_id long, pieces array<int>")


def decode_documents(encoded: DataFrame, tables: Broadcast[PieceTables]) -> DataFrame:
    """Adds ``text``, decoded from the column ``pieces``, to the result of :func:`encode_documents`."""
    return encoded.select("doc_id", "pieces").mapInArrow(
        _decode_batches(tables), "doc_id long, pieces array<int>, text string")


def documents_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's pieces and of the text that they decode to."""
    tables = read_pieces(spark, tokenizer_path("piece_bpe_32k.model"))
    encoded = encode_documents(spark.read.parquet(table_path(tables_dir, "documents")), tables)
    return decode_documents(encoded, tables).select(
        "doc_id", F.size("pieces").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
