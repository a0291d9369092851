"""Token counts of whole texts, by looking up the lengths of their words.

A text is split into words as its tokenizer does.  Frequent words, those that the
vocabulary holds whole, have their token counts in a table of fixed size that every task
gets.  Any other word is encoded once and then remembered by the worker.  No word is
ever shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from marketlens.llm.tokenizer_files import byte_characters, read_tokenizer, tokenizer_path
from marketlens.sources.landed import table_path

#: A worker forgets the rare words it has met when it holds this many words.
REMEMBERED_WORDS = 500_000
TOKEN_LIMIT = 2048

#: Texts of these characters alone are split here, three times as fast as by the tokenizer's own splitter.
#: They are common letters, digits and signs that no neighbour changes: there are no combining marks, and no
#: capital sigma, whose small form depends on its place.
PLAIN_TEXT = regex.compile("[\t\n\r -~\u00a0-\u017f\u0388-\u03a1\u03a4-\u03ce\u0400-\u0482\u048a-\u052f"
                           "\u2010-\u2027\u3001-\u3003\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*+")


class WordLengths(dict):
    """Tokens of each word: the frequent ones from a table, the rest encoded when first met."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.update(self.frequent)
        length = self[word] = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return length


class WordSplitter:
    """Splits texts as a tokenizer of lower-case words does: special strings, then normalised words."""

    def __init__(self, definition: str) -> None:
        settings = json.loads(definition)
        special = [regex.escape(t["content"]) for t in settings["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        kinds = [step["type"] for step in settings["normalizer"]["normalizers"]]
        split = settings["pre_tokenizer"]["pretokenizers"][0]
        if kinds != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split":
            raise ValueError("this tokenizer does not split into normalised lower-case words")
        pattern = split["pattern"]["Regex"]
        self.plain_words = regex.compile(pattern)
        self.normalizer = Tokenizer.from_str(definition).normalizer
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def __call__(self, text: str) -> tuple[list[str], int]:
        """The words of a text, and how many special strings it holds."""
        if self.special is None or not self.special.search(text):
            return self.words(text), 0
        parts = self.special.split(text)
        return [word for part in parts for word in self.words(part)], len(parts) - 1

    def words(self, text: str) -> list[str]:
        if PLAIN_TEXT.fullmatch(text):
            return self.plain_words.findall(text.lower())
        return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]


def _word_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer for words that are normalised already; a second time could change them."""
    return Tokenizer.from_str(json.dumps(json.loads(definition) | {"normalizer": None}))


def frequent_word_lengths(definition: str) -> dict[str, int]:
    """Token counts of the words that the vocabulary holds whole."""
    model = json.loads(definition)["model"]
    ending, values = model["end_of_word_suffix"], byte_characters()
    whole = [token.removesuffix(ending) for token in model["vocab"] if token.endswith(ending)]
    words = [bytes(values[c] for c in token).decode("utf-8", "replace") for token in whole]
    words = [word for word in words if word and "�" not in word]
    encoded = _word_tokenizer(definition).encode_batch(words, add_special_tokens=False)
    return {word: len(e.ids) for word, e in zip(words, encoded)}


_worker_lengths: dict[int, tuple[WordSplitter, WordLengths]] = {}


def _count_batches(table: Broadcast) -> Callable:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = table.value
        key = hash(definition)
        if key not in _worker_lengths:
            _worker_lengths.clear()
            _worker_lengths[key] = WordSplitter(definition), WordLengths(_word_tokenizer(definition), frequent)
        split, lengths = _worker_lengths[key]
        for batch in batches:
            texts, tokens = batch.column("text"), []
            for text in texts:
                words, n_special = split(text.as_py())
                tokens.append(n_special + sum(map(lengths.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])
    return counts


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every text under the tokenizer file at the path ``tokenizer``.

    ``documents`` has ``doc_id`` and ``text``.  Counts are those of the tokenizers library without added
    tokens, truncation or padding; special strings inside texts count as one token.  Returns one row for
    each input row: doc_id, n_bytes (UTF-8), n_tokens and over_limit.  Null texts are empty.
    """
    definition = read_tokenizer(tokenizer)
    table = documents.sparkSession.sparkContext.broadcast((definition, frequent_word_lengths(definition)))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (texts.mapInArrow(_count_batches(table), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def documents_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the lower-case word vocabulary."""
    return count_tokens(spark.read.parquet(table_path(tables_dir, "documents")),
                        tokenizer_path("word_bpe_49k.json"))
