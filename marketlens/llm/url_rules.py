"""URL filtering by pattern rules that are looked up, not tried one by one.

Each rule names tokens that every address it matches must hold.  A rule is filed under
the one of them that is rarest among the addresses at hand; an address fetches the rules
filed under its tokens, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import write_scratch
from marketlens.sources.landed import table_path

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = str.maketrans(_UPPER, _LOWER)
_RULE_SCHEMA = "rule string, verdict string, priority int, pattern string, tokens array<string>"
_RULE_ARROW = pa.schema([("rule", pa.string()), ("verdict", pa.string()), ("priority", pa.int32()),
                         ("pattern", pa.string()), ("tokens", pa.list_(pa.string()))])
#: Files rules that name no token; every address has it.
_ANY = ""


class Rule(NamedTuple):
    """A rule over addresses (host and path).  Of those that match, the highest priority wins."""

    rule: str
    verdict: str
    priority: int
    pattern: str
    tokens: list[str]


def site_rule(verdict: str, site: str) -> Rule:
    """Rule for a host with its subdomains and a path prefix, such as ``example.com/de/``.

    Longer sites win over shorter ones, and any site over word rules.  The host's case does not
    matter, the path's does.
    """
    host, _, path = site.partition("/")
    host = host.translate(_TO_LOWER)
    whole = re.findall("[a-z0-9]+", host) + re.findall("[a-z0-9]+(?=[^a-z0-9])", path.translate(_TO_LOWER))
    return Rule(site, verdict, len(site), rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}", whole)


def word_rule(verdict: str, *words: str) -> Rule:
    """Rule for addresses that hold the words one after the other, joined by any signs."""
    words = [word.translate(_TO_LOWER) for word in words]
    pattern = "(^|[^a-z0-9])" + "[^a-z0-9]+".join(map(re.escape, words)) + "($|[^a-z0-9])"
    return Rule(" ".join(words), verdict, 0, pattern, re.findall("[a-z0-9]+", " ".join(words)))


def rules_of(table: DataFrame) -> DataFrame:
    """Rules of a table with the columns ``kind`` (site or words), ``verdict`` and ``text``."""
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules = [site_rule(row["verdict"], row["text"]) if row["kind"] == "site"
                     else word_rule(row["verdict"], *row["text"].split()) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist([rule._asdict() for rule in rules], _RULE_ARROW)
    wanted = table.select("kind", "verdict", "text").filter("kind in ('site', 'words') and trim(text) != ''")
    return wanted.mapInArrow(built, _RULE_SCHEMA)


#: Sites with a verdict of their own.
SITE_RULES = (site_rule("block", "net/"), site_rule("allow", "example.net/en/"),
              site_rule("block", "example.com/de/"), site_rule("allow", "org/fr/"))
#: Words of gambling, pharmacy, adult and advertising addresses.
WORD_RULES = tuple(word_rule("block", *words.split()) for words in (
    "casino", "poker", "slots", "jackpot", "free bets", "sports betting", "cheap pills",
    "online pharmacy", "viagra", "porn", "xxx", "escort", "ads track", "ad server", "payday loans"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z in lower case) and path of a URL; both empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def _tokens(address: Column) -> Column:
    found = F.regexp_extract_all(address, F.lit("[a-z0-9]+"), F.lit(0))
    return F.array_distinct(F.concat(F.array(F.lit(_ANY)), found))


def judge_urls(pages: DataFrame, rules: Iterable[Rule] | DataFrame) -> DataFrame:
    """Verdict on the ``url`` of every row; columns stay unless they have the name of an added one.

    Rules may come as a table with the fields of :class:`Rule`, such as :func:`rules_of` gives.
    Adds host, path, ``rule`` (the winning rule, null if none matches), ``from_site`` (whether its
    priority is above that of word rules) and ``verdict`` (allow if no rule matches).  Site rules
    compare paths as written, word rules in lower case.  Null URLs and those without a ``://`` have an
    empty host and path and are allowed.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "from_site", "verdict").select(
        "*", host.alias("host"), path.alias("path"))
    addresses = pages.select("host", "path").distinct()
    lowered = F.translate(F.concat("host", "path"), _UPPER, _LOWER)
    tokens = write_scratch(addresses.select("host", "path", F.explode(_tokens(lowered)).alias("token")),
                           "url-tokens")
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), _RULE_SCHEMA)
    named = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit(_ANY)))
    literals = rules.select("rule", F.explode(named).alias("token"))
    counts = (tokens.join(literals.select("token").distinct(), "token", "left_semi")
              .groupBy("token").count())
    # Stored, the index has a known size: Spark sends a small one to every task, so no token is hot.
    index = write_scratch(literals.join(counts, "token", "left")
             .groupBy("rule").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("rarest"))
             .select("rule", F.col("rarest.token").alias("token")).join(rules.drop("tokens"), "rule"), "url-rules")
    address = F.when(F.col("priority") > 0, F.concat("host", "path")).otherwise(lowered)
    winners = (tokens.join(index, "token").filter(F.regexp_like(address, F.col("pattern")))
               .groupBy("host", "path").agg(F.max(F.struct("priority", "rule", "verdict")).alias("won")))
    return (pages.join(winners, ["host", "path"], "left")
            .select(*pages.columns, F.col("won.rule").alias("rule"),
                    (F.coalesce("won.priority", F.lit(0)) > 0).alias("from_site"),
                    F.coalesce("won.verdict", F.lit("allow")).alias("verdict")))


def pages_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL; ``rule`` is the site rule that decided, ``word_rule`` the word rule."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    judged = judge_urls(pages, SITE_RULES + WORD_RULES)
    return judged.select("page_id", "host", "path", F.when(F.col("from_site"), F.col("rule")).alias("rule"),
                         "verdict", F.when(~F.col("from_site"), F.col("rule")).alias("word_rule"))
