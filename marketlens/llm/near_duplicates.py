"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct five-word shingles.  Its sketch has one
register for each bucket of the hash space: the number of leading zeros of the
bucket's smallest hash, with the next ten bits.  Documents whose sketches agree
in a whole band of registers are candidates.  Within a band's bucket each
document is compared with the bucket's most central one (the one that shares
most buckets with others: the original of a family of edited copies), so a
group of any size costs one comparison for each member.  The sketches' Jaccard
estimate, corrected for accidental register matches, drops hopeless pairs, and
the full shingle sets of the rest decide.

Large buckets whose classes are still apart after that are searched in full.  Their
sets are written as differences from a reference, the shingles that most of them
have.  What two sets differ in follows from the sizes of their differences and the
elements that these share.  Two large differences must share many elements to make up for
their size, so each set only looks for partners by its rarest ones: as many as are sure to
hold one that a partner of a given size shares.

Documents with equal sets are one class from the start: they never form pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.components import smallest_reachable
from marketlens.llm.word_arrays import mix, shingle_sets, split_words, text_pieces
from marketlens.session import write_scratch

BANDS = 32
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Registers of two unrelated sets that agree by chance, as a share of 2^-MANTISSA_BITS
#: (the published collision constant of the sketch for sets of equal size).
CHANCE_MATCHES = 0.1699
#: Pairs whose estimate lies this many standard deviations below the threshold are dropped.
ESTIMATE_DEVIATIONS = 4.0
#: Classes of a band bucket that are compared pair by pair.
SMALL_BUCKET = 32
#: Texts, on average, that a large family's reference set is taken from; any reference gives the same links.
REFERENCE_TEXTS = 32

_SKETCH_SCHEMA = ("row_id long, doc_id long, n_shingles long, set_a long, set_b long, "
                  "registers binary")


def _registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sketches of the rows whose sorted shingle hashes are given, one row of 16-bit registers each."""
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(counts)), counts)
    spread = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    smallest = np.full(len(counts) * REGISTERS, np.iinfo(np.uint64).max)
    np.minimum.at(smallest, rows * REGISTERS + (hashes % np.uint64(REGISTERS)).astype(np.int64),
                  spread >> np.uint64(1))
    filled = smallest != np.iinfo(np.uint64).max
    exponent = np.frexp(np.maximum(smallest, 1).astype(np.float64))[1]
    zeros = np.clip(63 - exponent, 0, 62)
    mantissa = (smallest << (zeros + 2).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    registers = ((zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)
    return _borrowed(registers.reshape(-1, REGISTERS), filled.reshape(-1, REGISTERS))


def _borrowed(registers: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Give each empty register the value of the next filled one, around the end."""
    place = np.where(np.tile(filled, 2), np.arange(2 * REGISTERS), 2 * REGISTERS)
    following = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :REGISTERS]
    return np.take_along_axis(registers, following % REGISTERS, axis=1)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_pieces(batch.column("text")):
            hashes, first = shingle_sets(split_words(data, offsets, fold_case=True))
            counts = np.diff(first)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes, dtype=np.uint64)])
            mixed = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
            registers = _registers(hashes, first)
            yield pa.RecordBatch.from_arrays([
                batch.column("row_id")[rows], batch.column("doc_id")[rows], pa.array(counts, pa.int64()),
                pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                pa.array((mixed[first[1:]] - mixed[first[:-1]]).view(np.int64)),
                pa.array([r.tobytes() for r in registers], pa.binary()),
            ], names=["row_id", "doc_id", "n_shingles", "set_a", "set_b", "registers"])


def _intersection_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common, together = [], []
        left, right = (_sets_by_row(batch.column(c)) for c in ("text_a", "text_b"))
        for a, b in zip(left, right):
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            common.append(shared)
            together.append(len(both) - shared)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(common, pa.int64()),
             pa.array(together, pa.int64())], names=["a", "b", "n_common", "n_union"])


def _sets_by_row(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_pieces(texts):
        hashes, first = shingle_sets(split_words(data, offsets, fold_case=True))
        yield from (hashes[first[i]:first[i + 1]] for i in range(len(first) - 1))


def _reference_set(family: pa.Table) -> pa.Table:
    """The shingles that more than half of a family's texts have."""
    sets = list(_sets_by_row(family.column("text").combine_chunks()))
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    common = shingles[2 * counts > len(sets)].view(np.int64)
    return pa.table({"centre_id": family.column("centre_id")[:1],
                     "reference": pa.array([common], pa.list_(pa.int64()))})


def _difference_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, differences = [], []
        for shingles, reference in zip(_sets_by_row(batch.column("text")), batch.column("reference")):
            common = reference.values.to_numpy().view(np.uint64) if reference.is_valid else np.empty(0, np.uint64)
            sizes.append(len(shingles))
            differences.append(np.setxor1d(shingles, common, assume_unique=True).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("centre_id", "class_id", "root")), pa.array(sizes, pa.int64()),
             pa.array(differences, pa.list_(pa.int64()))],
            names=["centre_id", "class_id", "root", "n_shingles", "difference"])


def _may_reach(threshold_percent: int) -> Column:
    """Whether the sketches of a pair leave the threshold within reach."""
    threshold = threshold_percent / 100
    matches = F.aggregate(
        F.sequence(F.lit(0), F.lit(REGISTERS - 1)), F.lit(0),
        lambda n, i: n + F.when(F.substring("registers_a", 2 * i + 1, F.lit(2))
                                == F.substring("registers_b", 2 * i + 1, F.lit(2)), 1).otherwise(0))
    chance = (F.lit(CHANCE_MATCHES * 2.0 ** -MANTISSA_BITS) * 4 * F.col("n_a") * F.col("n_b")
              / F.pow(F.col("n_a") + F.col("n_b"), F.lit(2)))
    estimate = (matches / F.lit(REGISTERS) - chance) / (1 - chance)
    deviation = F.lit(math.sqrt(threshold * (1 - threshold))) / F.sqrt(F.least(F.lit(REGISTERS), "n_a", "n_b"))
    return estimate >= threshold - ESTIMATE_DEVIATIONS * deviation


def _band_key(band: Column, depth: int) -> Column:
    """Hash of the registers of ``depth`` consecutive bands from ``band`` on, around the end."""
    width = 2 * BAND_REGISTERS
    around = F.concat("registers", "registers")
    return F.xxhash64(band, F.substring(around, band * width + 1, F.lit(depth * width)))


def _alike_in_size(n_a: Column, n_b: Column, threshold_percent: int) -> Column:
    return F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * threshold_percent


def _pairs_within(bucket: DataFrame, threshold_percent: int) -> DataFrame:
    """All pairs of similar size within each bucket; buckets must be small."""
    ids = F.col("members")
    pairs = F.flatten(F.transform(ids, lambda a: F.transform(
        F.filter(ids, lambda b: (b["class_id"] > a["class_id"])
                 & _alike_in_size(a["n_shingles"], b["n_shingles"], threshold_percent)),
        lambda b: F.struct(a["class_id"].alias("a"), b["class_id"].alias("b")))))
    return (bucket.groupBy("band_key").agg(F.collect_list(F.struct("class_id", "n_shingles")).alias("members"))
            .select(F.explode(pairs).alias("pair")).select("pair.*"))


def _with_centre(buckets: DataFrame, weights: DataFrame) -> DataFrame:
    """Each bucket's classes with its most central one."""
    centre = F.max(F.struct("weight", (-F.col("class_id")).alias("order"), "n_shingles")).alias("centre")
    centres = buckets.join(weights, "class_id").groupBy("band_key").agg(centre).select(
        "band_key", (-F.col("centre.order")).alias("centre_id"), F.col("centre.n_shingles").alias("n_centre"))
    return buckets.join(centres, "band_key")


def _pairs_with_centre(centred: DataFrame, threshold_percent: int) -> DataFrame:
    return (centred.filter((F.col("class_id") != F.col("centre_id"))
                           & _alike_in_size(F.col("n_shingles"), F.col("n_centre"), threshold_percent))
            .select(F.least("class_id", "centre_id").alias("a"), F.greatest("class_id", "centre_id").alias("b")))


def _candidate_pairs(classes: DataFrame, threshold_percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs (a, b) of classes that share a bucket of some band, a < b: those with a centre, and others.

    Every bucket pairs its classes with the most central one.  Up to ``SMALL_BUCKET`` classes are also
    paired with one another.  A larger bucket is split by the registers that follow, twice as many each
    time, and its parts are treated alike, until they are small or all registers count.  That leaves
    pairs of larger buckets out, so these are returned too, as families (centre_id, class_id).
    """
    members = classes.select("class_id", "n_shingles", "registers",
                             F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    central, within, weights, depth = [], [], None, 1
    while True:
        members = members.select("class_id", "n_shingles", "band", _band_key(F.col("band"), depth).alias("band_key"))
        sizes = members.groupBy("band_key").agg(F.count("*").alias("size")).filter("size > 1")
        members = write_scratch(members.join(sizes, "band_key"), "band-members")
        if depth == 1:
            weights = write_scratch(members.groupBy("class_id").agg(F.sum("size").alias("weight")), "band-weights")
        within.append(_pairs_within(members.filter(F.col("size") <= SMALL_BUCKET), threshold_percent))
        centred = _with_centre(members, weights)
        central.append(_pairs_with_centre(centred, threshold_percent))
        if depth == 1:
            families = centred.filter(F.col("size") > SMALL_BUCKET).select("centre_id", "class_id").distinct()
        members = members.filter(F.col("size") > SMALL_BUCKET)
        if depth >= BANDS or members.isEmpty():
            break
        depth *= 2
        members = members.join(classes.select("class_id", "registers"), "class_id")
    return reduce(DataFrame.union, central).distinct(), reduce(DataFrame.union, within).distinct(), families


def _within_reach(pairs: DataFrame, classes: DataFrame, threshold_percent: int) -> DataFrame:
    """Pairs whose sketches leave the threshold within reach."""
    def side(name: str) -> DataFrame:
        return classes.select(F.col("class_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                              F.col("registers").alias(f"registers_{name}"))

    return write_scratch(pairs.join(side("a"), "a").join(side("b"), "b").filter(_may_reach(threshold_percent))
                         .select("a", "b"), "near-duplicate-pairs")


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold_percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap by the threshold or more."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class_id")).distinct()
    texts = texts.join(wanted, "class_id", "left_semi")
    compared = (pairs.join(texts.select(F.col("class_id").alias("b"), F.col("text").alias("text_b")), "b")
                .join(texts.select(F.col("class_id").alias("a"), F.col("text").alias("text_a")), "a")
                .select("a", "b", "text_a", "text_b")
                .mapInArrow(_intersection_batches, "a long, b long, n_common long, n_union long"))
    return write_scratch(compared.filter(F.col("n_common") * 100 >= F.col("n_union") * threshold_percent)
                         .select("a", "b"), "near-duplicate-links")


def _differences(families: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Sets of the families that lie in several groups, as differences from the family's reference."""
    members = (families.join(groups.select(F.col("node").alias("class_id"), "root"), "class_id", "left")
               .select("centre_id", "class_id", F.coalesce("root", "class_id").alias("root")))
    apart = (members.groupBy("centre_id").agg(F.count("*").alias("size"), F.min("root").alias("first_root"),
                                              F.max("root").alias("last_root"))
             .filter("first_root != last_root").select("centre_id", "size"))
    members = write_scratch(members.join(apart, "centre_id"), "family-members")
    sampled = members.filter(F.pmod(F.xxhash64("class_id"), "size") < REFERENCE_TEXTS)
    references = write_scratch(
        sampled.join(texts, "class_id").select("centre_id", "text").groupBy("centre_id")
        .applyInArrow(_reference_set, "centre_id long, reference array<long>"), "family-references")
    found = (members.join(texts, "class_id").join(references, "centre_id", "left")
             .select("centre_id", "class_id", "root", "reference", "text")
             .mapInArrow(_difference_batches, "centre_id long, class_id long, root long, n_shingles long, "
                                              "difference array<long>"))
    return write_scratch(found.withColumn("set_id", F.xxhash64("difference"))
                         .dropDuplicates(["centre_id", "class_id", "set_id"]), "family-differences")


def _links_within_families(differences: DataFrame, threshold_percent: int) -> DataFrame:
    """Links (a, b) that join all near duplicates of each family, given by :func:`_differences`.

    Two sets reach the threshold if their ``excess`` adds up to no more than the weight of the elements
    that their differences share.  Where nothing need be shared, both also reach it with the set of least
    excess, so links to that one do.  All others share an element, and :func:`_pairs_sharing` finds them.
    """
    weight = 100 + threshold_percent
    sets = differences.withColumn(
        "excess", F.size("difference") * weight - F.col("n_shingles") * (100 - threshold_percent))
    least = sets.groupBy("centre_id").agg(F.min(F.struct("excess", "class_id", "root")).alias("least"))
    linked = F.col("excess") + F.col("least.excess") <= 0
    sets = write_scratch(sets.join(least, "centre_id").withColumn("linked", linked).withColumn(
        "joined", F.col("linked") | (F.col("root") == F.col("least.root"))), "family-sets")
    to_least = sets.filter(F.col("linked") & (F.col("class_id") != F.col("least.class_id"))).select(
        F.least("class_id", "least.class_id").alias("a"), F.greatest("class_id", "least.class_id").alias("b"))

    def side(name: str) -> DataFrame:
        return sets.select(*[F.col(c).alias(f"{c}_{name}") for c in ("centre_id", "class_id", "set_id", "excess", "difference")])

    pairs = write_scratch(_pairs_sharing(sets, 2 * weight), "family-pairs")
    n_shared = F.size(F.array_intersect("difference_a", "difference_b"))
    shared = (pairs.join(side("a"), ["centre_id_a", "class_id_a", "set_id_a"])
              .join(side("b").withColumnRenamed("centre_id_b", "centre_id_a"), ["centre_id_a", "class_id_b", "set_id_b"])
              .filter(n_shared * 2 * weight >= F.col("excess_a") + F.col("excess_b")))
    return to_least.union(shared.select(F.least("class_id_a", "class_id_b"), F.greatest("class_id_a", "class_id_b")))


def _pairs_sharing(sets: DataFrame, gain: int) -> DataFrame:
    """Pairs of sets in different groups that may share enough elements, each of which gains ``gain``.

    Sets are filed by the level of their excess.  With partners of a level, a set must share at least
    so many elements as the lowest excess there calls for.  Of the elements that it has in common with
    any other set, rarest first, all but the last so many less one are sure to hold the rarest shared one.
    """
    key = ["centre_id", "class_id", "set_id"]
    level = F.floor(F.log2((F.col("excess") - F.col("least.excess")) / gain + 1)) * 2 + F.col("joined").cast("int")
    sets = sets.select(*key, "root", "joined", "excess", level.alias("level"), "difference")
    lowest = (sets.groupBy("centre_id", "level").agg(F.min("excess").alias("lowest"))
              .groupBy("centre_id").agg(F.collect_list(F.struct("level", "lowest")).alias("levels")))
    holders = F.count("*").over(Window.partitionBy("centre_id", "element"))
    common = (sets.repartition("class_id").select(*key, F.explode("difference").alias("element"))
              .withColumn("holders", holders).filter("holders > 1")
              .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("holders", "element"))).alias("common")))

    def rarest(partner: Column) -> Column:
        needed = F.greatest(F.lit(1), F.ceil((F.col("excess") + partner["lowest"]) / gain))
        return F.greatest(F.lit(0), F.size("common") - needed + 1).cast("int")

    partners = F.filter("levels", lambda x: (rarest(x) > 0) & ~(F.col("joined") & (x["level"] % 2 == 1)))
    filed = write_scratch(
        sets.drop("difference").join(common, key).join(lowest, "centre_id")
        .select(*key, "root", "joined", "level", F.explode(F.transform(partners, lambda x: F.struct(
            x["level"].alias("level"), F.slice("common.element", 1, rarest(x)).alias("elements")))).alias("partner"))
        .select(*key, "root", "joined", "level", F.col("partner.level").alias("other"),
                F.explode("partner.elements").alias("element")), "family-elements")

    def side(name: str, level: str, other: str) -> DataFrame:
        return filed.select(F.col("centre_id").alias("centre_id_a"), "element", F.col("level").alias(level),
                            F.col("other").alias(other),
                            *[F.col(c).alias(f"{c}_{name}") for c in ("class_id", "set_id", "root", "joined")])

    return (side("a", "level", "other").filter("not joined_a")
            .join(side("b", "other", "level"), ["centre_id_a", "element", "level", "other"])
            .filter("root_a != root_b and (joined_b or class_id_a < class_id_b)")
            .select("centre_id_a", "class_id_a", "set_id_a", "class_id_b", "set_id_b").distinct())


def near_duplicate_links(classes: DataFrame, texts: DataFrame, threshold_percent: int) -> DataFrame:
    """Links (a, b) that join every group of near-duplicate classes, confirmed on full shingle sets.

    ``classes`` has class_id, n_shingles and registers; ``texts`` has class_id and text.  Pairs with
    centres come first; the others are compared only where those links leave them apart.
    """
    central, within, families = _candidate_pairs(classes, threshold_percent)
    links = _confirmed(_within_reach(central, classes, threshold_percent), texts, threshold_percent)
    groups = smallest_reachable(links)
    apart = within
    for name in ("a", "b"):
        apart = apart.join(groups.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}")), name, "left")
    apart = apart.filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    links = links.union(_confirmed(_within_reach(apart, classes, threshold_percent), texts, threshold_percent))
    differences = _differences(families, groups, texts)
    return links if differences.isEmpty() else links.union(_links_within_families(differences, threshold_percent))


def near_duplicate_groups(documents: DataFrame, threshold_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least the threshold, directly or in a chain.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row for
    each input row: doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept
    (whether this document is that one).  Words are runs of characters other than ASCII white
    space, A-Z in lower case.  One to four words count as one shingle.  A null or wordless text
    has no shingles and stays alone.  Repeated rows each get the same result.  A null doc_id
    never links and is kept with a null component.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row_id"),
                            F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    sketches = write_scratch(rows.mapInArrow(_sketch_batches, _SKETCH_SCHEMA), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    grouped = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = write_scratch(
        grouped.groupBy(*same_set).agg(F.min("doc_id").alias("class_id"),
                                       F.first("registers").alias("registers")), "classes")
    texts = (rows.filter("doc_id is not null").select(F.col("doc_id").alias("class_id"), "text"))
    links = near_duplicate_links(classes, texts, threshold_percent)
    joined = smallest_reachable(links)
    component = (classes.join(joined, classes["class_id"] == joined["node"], "left")
                 .select(*same_set, F.coalesce("root", "class_id").alias("component_id")))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return (sketches.select("doc_id", *same_set).join(component, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce(alone, "component_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 percent shared shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), 85)
