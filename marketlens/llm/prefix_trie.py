"""Prefix trie of conversations, built as a burst trie over all of them.

Equal conversations count as one with a number of copies.  At first all lie in one container
under the root.  A container with too many turns bursts: it becomes a trie head, and its
conversations move to containers for their next turn.  What remains is sorted and swept
into nodes, a container at a time, and the sums of the heads follow from the containers below.

A turn is known by a hash of its role and text, so texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import write_scratch

#: A container of several conversations bursts when it holds more turns than this.
CONTAINER_TURNS = 20_000
#: Conversation ids that are joined to one text before it is digested.
IDS_TOGETHER = 50_000
#: Start of a text by which rows of one turn are put in order.
ORDER_CHARACTERS = 100

_NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ending long, parent_head string")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in order: conv_id and ``turns``, an array of (id, n_bytes).

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Rows
    without a turn come first.  Rows that share a turn follow by role and the start of their text, and
    repeated rows are turns of their own.  A null role or text is empty.  Rows without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, ORDER_CHARACTERS).alias("start"),
                    F.md5(F.concat(F.md5(role), text)).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"))
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["id"], t["n_bytes"]))
    # array_sort puts nulls inside structs first.
    return (conversations.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(turns.alias("turns")))


def _path(head: Column, turn: Column) -> Column:
    return F.md5(F.concat(head, turn["id"]))


# --- Containers ---------------------------------------------------------------------------

class _Node:
    """An open or finished node of the container being swept."""

    def __init__(self, parent: _Node | None, depth: int, n_bytes: int) -> None:
        self.parent, self.depth, self.n_bytes = parent, depth, n_bytes
        self.conv_id = self.ending = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0

    def end_here(self, conv_id: int, n_convs: int) -> None:
        self.conv_id, self.ending, self.n_convs = conv_id, conv_id, n_convs

    def close(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.n_bytes
        above = self.parent
        if above is not None:
            above.conv_id = self.conv_id if above.conv_id is None else min(above.conv_id, self.conv_id)
            above.n_convs += self.n_convs
            above.n_children += 1
            above.n_leaves += self.n_leaves
            above.saved += self.saved


def _sweep(rows: Iterator[dict]) -> Iterator[list[tuple]]:
    """Nodes of each container; rows come by container and, within it, by their turns."""
    head, nodes, path, ids, parent_head = None, [], [], [], None

    def finished() -> list[tuple]:
        while path:
            path.pop().close()
        return [(n.conv_id, n.depth, n.parent and n.parent.conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved,
                 n.ending, None if n.parent else parent_head) for n in nodes]

    for row in rows:
        turns, top = row["turns"], row["depth"]
        if row["head"] != head:
            if nodes:
                yield finished()
            head, parent_head, ids = row["head"], row["parent_head"], []
            path = [_Node(None, top, turns[top - 1]["n_bytes"] if top else 0)]
            nodes = list(path)
        new_ids = [t["id"] for t in turns[top:]]
        shared = next((k for k, (a, b) in enumerate(zip(ids, new_ids)) if a != b), min(len(ids), len(new_ids)))
        while len(path) > shared + 1:
            path.pop().close()
        for turn in turns[top + shared:]:
            path.append(_Node(path[-1], path[-1].depth + 1, turn["n_bytes"]))
            nodes.append(path[-1])
        path[-1].end_here(row["conv_id"], row["n_convs"])
        ids = new_ids
    if nodes:
        yield finished()


def _node_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _NODE_SCHEMA.split(", ")]
    kinds = [pa.int64()] * (len(names) - 1) + [pa.string()]
    for nodes in _sweep(row for batch in batches for row in batch.to_pylist()):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*nodes), kinds)], names=names)


def _burst(distinct: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Conversations in containers of bounded size, and the heads above them, a table for each depth."""
    state = distinct.withColumns({"head": F.lit(""), "parent_head": F.lit(None).cast("string"),
                                  "depth": F.lit(0).cast("long")})
    containers, heads, depth = [], [], 0
    while True:
        sizes = (state.groupBy("head").agg(F.sum(F.size("turns") - depth + 1).alias("n_turns"), F.count("*").alias("n"))
                 .select("head", ((F.col("n") > 1) & (F.col("n_turns") > CONTAINER_TURNS)).alias("bursts")))
        state = write_scratch(state.join(sizes, "head"), "trie-containers")
        containers.append(state.filter("not bursts").drop("bursts"))
        bursting = state.filter("bursts").drop("bursts")
        if bursting.isEmpty():
            return reduce(DataFrame.unionByName, containers), heads
        n_bytes = F.when(F.col("depth") > 0, F.try_element_at("turns", F.greatest("depth", F.lit(1)).cast("int"))["n_bytes"])
        heads.append(write_scratch(bursting.groupBy("head", "parent_head", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
            F.max(F.when(F.size("turns") == depth, F.col("conv_id"))).alias("ending"),
            F.coalesce(F.max(n_bytes), F.lit(0)).alias("n_bytes")), "trie-heads"))
        following = F.try_element_at("turns", F.lit(depth + 1))
        state = bursting.filter(F.size("turns") > depth).withColumns(
            {"parent_head": F.col("head"), "head": _path(F.col("head"), following), "depth": F.lit(depth + 1).cast("long")})
        depth += 1


def _head_nodes(heads: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Heads as nodes, from the deepest up; ``tops`` are the containers' uppermost nodes."""
    below, solved = tops.select("parent_head", "n_leaves", "saved_tokens"), []
    for level in reversed(heads):
        sums = below.groupBy("parent_head").agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
        level = write_scratch(
            level.join(sums.withColumnRenamed("parent_head", "head"), "head").withColumn(
                "saved_tokens", F.col("saved") + (F.col("n_convs") - 1) * F.col("n_bytes")), "trie-head-nodes")
        below = below.unionByName(level.select("parent_head", "n_leaves", "saved_tokens"))
        solved.append(level)
    return reduce(DataFrame.unionByName, solved)


# --- Members ------------------------------------------------------------------------------

def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids of one path as texts."""
    path, ids = None, []

    def run() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"path": [path], "first_id": pa.array(ids[:1], pa.int64()),
                                           "ids": [",".join(map(str, ids))]})

    for batch in batches:
        for key, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (key != path or len(ids) >= IDS_TOGETHER):
                yield run()
                ids = []
            path = key
            ids.append(conv_id)
    if ids:
        yield run()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each path's ids, read run by run; the first id names the conversation class."""
    path = first_id = digest = None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"ending": pa.array([first_id], pa.int64()), "digest": [digest.hexdigest()]})

    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] != path:
                if digest:
                    yield result()
                path, first_id, digest = row["path"], row["first_id"], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["ids"].encode())
    if digest:
        yield result()


def _copies_digests(paths: DataFrame, distinct: DataFrame) -> DataFrame:
    """Digests of the ids of conversations with copies.

    Copies may be a large share of all conversations, so their ids are joined to texts in many tasks;
    only the digest itself, which has to be read in order, runs in one.
    """
    members = paths.join(distinct.filter("n_convs > 1").select("path"), "path", "left_semi").select("path", "conv_id")
    runs = (members.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .mapInArrow(_joined_ids, "path string, first_id long, ids string"))
    return (runs.repartition("path").sortWithinPartitions("path", "first_id")
            .mapInArrow(_digests, "ending long, digest string"))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root (depth 0) to whole conversations.

    ``sequences`` has ``conv_id`` and ``turns`` as :func:`turn_sequences` gives them, one row each; a
    conversation without turns ends at the root.  Returns per node conv_id (its smallest conversation),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves, saved_tokens (bytes of
    its subtree's turns that need not be stored again) and ends_sha256, the digest of the comma-joined ids
    of the conversations that end there.  An empty table has no nodes.
    """
    path = F.aggregate("turns", F.lit(""), _path)
    paths = write_scratch(sequences.withColumn("path", path), "trie-paths")
    distinct = write_scratch(paths.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("turns").alias("turns")), "trie-distinct")
    containers, heads = _burst(distinct.drop("path"))
    swept = write_scratch(
        containers.repartition("head").sortWithinPartitions("head", "turns").mapInArrow(_node_batches, _NODE_SCHEMA),
        "trie-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending"]
    nodes = swept.filter("parent_head is null").select(columns)
    if heads:
        tops = swept.filter("parent_head is not null")
        inner = _head_nodes(heads, tops)
        parents = inner.select(F.col("head").alias("parent_head"), F.col("conv_id").alias("above"))
        below = tops.select(*columns, "parent_head").unionByName(
            inner.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent_head"))
        nodes = nodes.unionByName(below.join(parents, "parent_head", "left")
                                  .withColumn("parent_conv_id", F.col("above")).select(columns))
    single = F.when(F.col("ending").isNull(), F.lit("")).otherwise(F.col("ending").cast("string"))
    return (nodes.join(_copies_digests(paths, distinct), "ending", "left")
            .withColumn("ends_sha256", F.coalesce("digest", F.sha2(single, 256))).drop("ending", "digest"))
