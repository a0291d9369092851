"""Credentials in texts, judged by how many owners share them.

Every text is searched for assigned passwords and tokens, access key ids, long
hexadecimal strings and other long mixed strings.  Their values are counted over the
whole corpus by distinct repository and owner, copies of one text as one.  A value that
many owners carry was copied from an example; any other looks like a live credential.
The first three kinds are always reported, mixed strings only when they look live.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import write_scratch
from marketlens.sources.landed import table_path

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
#: Kinds in report order, with the pattern of each.
KINDS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}",
    "token": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}",
}
BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_CHARS = 12
BLANK = "[credential]"
#: A value found with at least so many owners is a copied example.
COPIED_OWNERS = 10
SPANS_TOGETHER = 200


def _spans(text: Column, kind: str) -> Column:
    """Spans of one kind as ``array<struct<start, kind_no, end, value>>``, placed by the text between them."""
    none = F.array().cast("array<struct<start:int,kind_no:int,end:int,value:string>>")
    pieces = F.struct(F.regexp_extract_all(text, F.lit(KINDS[kind]), F.lit(0)).alias("found"),
                      F.split(text, KINDS[kind], -1).alias("between"))

    def placed(piece: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            match = F.get(piece["found"], i)
            start = state["at"] + F.length(F.get(piece["between"], i))
            value = F.regexp_extract(match, ASSIGNED, 1) if kind == "assign" else match
            span = F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("kind_no"),
                            (start + F.length(match)).alias("end"), value.alias("value"))
            return F.struct(span["end"].alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        def add_block(state: Column, block: Column) -> Column:
            last = F.least((block + 1) * SPANS_TOGETHER, F.size(piece["found"])) - 1
            done = F.aggregate(F.sequence(block * SPANS_TOGETHER, last),
                               F.struct(state["at"].alias("at"), none.alias("spans")), add)
            return F.struct(done["at"].alias("at"), F.concat(state["blocks"], F.array(done["spans"])).alias("blocks"))

        # Adding to an array copies it, so long lists are put together from short ones.
        last_block = F.floor((F.size(piece["found"]) - 1) / SPANS_TOGETHER).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_block),
                           F.struct(F.lit(0).alias("at"), F.array(none).alias("blocks")), add_block,
                           lambda state: F.flatten(state["blocks"]))

    return F.when(text.rlike(KINDS[kind]), F.get(F.transform(F.array(pieces), placed), F.lit(0))).otherwise(none)


def _candidates(text: Column) -> Column:
    assigned = F.filter(_spans(text, "assign"), lambda s: F.length(s["value"]) >= MIN_ASSIGNED_CHARS)
    return F.concat(assigned, _spans(text, "access"), _spans(text, "hex"))


def _mixed_strings(text: Column, base: Column) -> Column:
    """Long strings of lower and upper case letters and digits that no base span touches."""
    return F.filter(_spans(text, "token"), lambda s: s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")
                    & s["value"].rlike("[0-9]")
                    & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    """How many of ``spans`` are of one kind."""
    kind_no = list(KINDS).index(kind)
    return F.size(F.filter("spans", lambda s: s["kind_no"] == kind_no)).cast("long")


def scan_secrets(documents: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Credentials of every text with how widely each value is shared.

    ``documents`` has ``doc_id`` and ``text``; ``repository`` and ``owner`` are expressions over its
    columns (null counts as one repository or owner of its own).  Returns one row for each input
    row: doc_id and ``spans``, an array of structs (start, kind_no, end, n_repositories, n_owners)
    with code point positions, end exclusive.  A text that several owners have counts for the first of
    them only.  Null and empty texts have no spans.
    """
    return _scanned(documents, repository, owner).drop("text_id")


def _scanned(documents: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """The result of :func:`scan_secrets` with ``text_id``, a hash of the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.select(
        "doc_id", F.coalesce(repository, F.lit("")).alias("repository"),
        F.coalesce(owner, F.lit("")).alias("owner"), text.alias("text"), _candidates(text).alias("base"))
    found = found.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", "repository", "owner",
        F.xxhash64("text").alias("text_id"),
        F.transform(F.concat("base", _mixed_strings(F.col("text"), F.col("base"))), lambda s: F.struct(
            s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end"),
            F.xxhash64(s["value"]).alias("value"))).alias("spans"))
    found = write_scratch(found, "secret-candidates")
    each = found.select("row_id", "doc_id", "repository", "owner", "text_id", F.explode("spans").alias("span"))
    texts = (each.groupBy(F.col("span.value").alias("value"), "text_id")
             .agg(F.min(F.struct("owner", "repository")).alias("first")))
    shared = (texts.select("value", "first.*").distinct()
              .groupBy("value").agg(F.countDistinct("repository").alias("n_repositories"),
                                    F.countDistinct("owner").alias("n_owners")))
    counted = (each.withColumn("value", F.col("span.value")).join(shared, "value")
               .groupBy("row_id", "doc_id", "text_id").agg(F.sort_array(F.collect_list(F.struct(
                   "span.start", "span.kind_no", "span.end", "n_repositories", "n_owners"))).alias("spans")))
    without = found.filter(F.size("spans") == 0).select("row_id", "doc_id", "text_id", F.array().cast(
        counted.schema["spans"].dataType).alias("spans"))
    return counted.unionByName(without).drop("row_id")


def blank_secrets(documents: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """The documents with live-looking credentials in ``text`` replaced by ``BLANK``; all else stays.

    Takes what :func:`scan_secrets` takes.  Copied examples stay.
    Every row is blanked by the spans of its own text, whatever its doc_id.
    """
    keys = {"doc_key": F.xxhash64("doc_id"), "text_id": F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))}
    live = (_scanned(documents, repository, owner)
            .select(keys["doc_key"].alias("doc_key"), "text_id", F.filter("spans", lambda s: s["n_owners"] < COPIED_OWNERS).alias("live_spans"))
            .filter(F.size("live_spans") > 0).dropDuplicates([*keys]))

    def add(state: Column, span: Column) -> Column:
        start = F.greatest(state["at"], span["start"])
        gap = F.substring(F.col("text"), state["at"] + 1, start - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["end"] > state["at"], F.concat(state["text"], gap, F.lit(BLANK))).otherwise(state["text"])
            .alias("text"))

    blanked = F.aggregate("live_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add,
                          lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    joined = documents.withColumns(keys).join(live, [*keys], "left")
    return joined.select(*[F.when(F.col("live_spans").isNull(), F.col("text")).otherwise(blanked).alias("text")
                           if name == "text" else F.col(name) for name in documents.columns])


def secret_report(scanned: DataFrame) -> DataFrame:
    """Counts, positions and sharing of the credentials of each document.

    Takes the result of :func:`scan_secrets`.  Adds to doc_id: n_assign, n_access, n_hex; base_sha256,
    the digest of the ``kind:start:end`` list of those kinds; ``spans``, the same list with live-looking
    mixed strings; n_live and n_copied, the reported spans that look live and the copied examples.
    """
    base_count = len(BASE_KINDS)
    base = F.filter("spans", lambda s: s["kind_no"] < base_count)
    reported = F.filter("spans", lambda s: (s["kind_no"] < base_count) | (s["n_owners"] < COPIED_OWNERS))
    counts = [_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    live = F.size(F.filter(reported, lambda s: s["n_owners"] < COPIED_OWNERS)).cast("long")
    return scanned.select(
        "doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"),
        _written(reported).alias("spans"), live.alias("n_live"),
        (F.size(reported) - live).alias("n_copied"))


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of all documents; a source is an owner, its texts in one language a repository."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return secret_report(scan_secrets(documents, F.concat_ws("/", "source", "lang"), F.col("source")))
