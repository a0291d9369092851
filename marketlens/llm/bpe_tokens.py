"""Token columns for documents: whole texts encoded by the BPE automaton, and decoded again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.bpe_automaton import BpeAutomaton
from marketlens.llm.tokenizer_files import read_tokenizer, tokenizer_path
from marketlens.sources.landed import table_path

_worker_automaton: dict[int, BpeAutomaton] = {}


def _automaton(definition: str) -> BpeAutomaton:
    """The worker's automaton for a tokenizer definition, compiled once."""
    key = hash(definition)
    if key not in _worker_automaton:
        _worker_automaton.clear()
        _worker_automaton[key] = BpeAutomaton(definition)
    return _worker_automaton[key]


def _column_batches(definition: Broadcast, source: str, name: str, kind: pa.DataType, convert: Callable) -> Callable:
    """Append the column ``name``, converted value by value from the column ``source``."""
    def batches_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(definition.value)
        for batch in batches:
            made = pa.array((convert(automaton, x.as_py()) for x in batch.column(source)), kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, name])
    return batches_with


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of every text under the byte-level tokenizer file at the path ``tokenizer``.

    ``documents`` has ``doc_id`` and ``text``.  Returns one row for each input row: doc_id, and ``tokens``,
    the token ids as little-endian unsigned 32-bit integers.  Special strings inside texts become their own
    tokens, none are added.  Null and empty texts have no tokens.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    encode = _column_batches(definition, "text", "tokens", pa.binary(), BpeAutomaton.encode)
    return texts.mapInArrow(encode, "doc_id long, text string, tokens binary").select("doc_id", "tokens")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``text``, decoded from the column ``tokens``, to the result of :func:`encode_documents`."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def text_of(automaton: BpeAutomaton, tokens: bytes) -> str:
        return automaton.decode(np.frombuffer(tokens, "<u4").tolist())

    decode = _column_batches(definition, "tokens", "text", pa.string(), text_of)
    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens binary, text string")


def documents_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    encoded = encode_documents(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer)
    return decode_documents(encoded, tokenizer).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
