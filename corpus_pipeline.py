"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept, and its result is stored
before the next begins.  The stages reject poor texts, keep one of each group of near
duplicates, drop documents with benchmark passages, blank out live-looking credentials,
and encode what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.bpe_tokens import encode_documents
from marketlens.llm.decontamination import benchmark_overlaps
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.quality_classifier import score_quality
from marketlens.llm.secret_scan import blank_secrets
from marketlens.llm.tokenizer_files import tokenizer_path
from marketlens.operators.merge import first_per_key
from marketlens.session import write_scratch
from marketlens.sources.landed import table_path


def _stored_ids(found: DataFrame) -> DataFrame:
    """Distinct document ids as a stored table: Spark knows its size then, and need not shuffle texts to meet a short one."""
    return write_scratch(found.select("doc_id").distinct(), "document-ids")


def _with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Documents whose id is kept.  That list grows with the documents, so it is never broadcast."""
    return docs.join(kept.select("doc_id").hint("merge"), "doc_id", "left_semi")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; those without an id cannot be followed and go."""
    scores = score_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _with_ids(docs, scores.filter("predicted = 1"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose shingle sets overlap by 80 percent or more.

    Of rows that share an id, the one whose columns sort first stays.
    """
    kept = near_duplicate_groups(docs, threshold_percent=80).filter("kept")
    repeated = _stored_ids(docs.groupBy("doc_id").count().filter("count > 1"))
    others = [c for c in docs.columns if c != "doc_id"]
    single = docs.join(repeated, "doc_id", "left_anti").unionByName(
        first_per_key(docs.join(repeated, "doc_id", "left_semi"), ["doc_id"], others))
    return _with_ids(single, kept)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    leaks = benchmark_overlaps(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(_stored_ids(leaks), "doc_id", "left_anti")


def blank_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark unless many sources share them."""
    return blank_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id and tokens."""
    return encode_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", blank_live_secrets),
    ("byte pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
