"""Chat transcripts from reply trees.

Messages answer one another, so a thread is a tree and each way from its root to a
leaf is a conversation.  Self-joins that double their reach each time find every
message's ancestors; the best-scored leaves' ways are written in the chat template.

The template writes a turn as ``<|turn|>role<|text|>text<|end|>``.  Control strings
inside roles and texts get a backslash after their first character, and those that
have one get one more, so the original always comes back.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import write_scratch

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of common chat templates, without their first character.
_CONTROL_TAIL = r"(\||/?s>|/?INST\]|/?SYS>)"
_PLAIN = r"([<\[])(\\*)" + _CONTROL_TAIL
_ESCAPED = r"([<\[])\\(\\*)" + _CONTROL_TAIL


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _keyed(messages: DataFrame) -> DataFrame:
    """The messages with ``tree_id`` inside a struct, which joins where it is null, too."""
    return messages.withColumn("tree_id", F.struct("tree_id"))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path: ``(tree_id, leaf_id, message_id, depth)``.

    ``messages`` has tree_id, message_id (unique within the tree) and parent_id.  A message without
    a parent, or whose parent is missing, is a root.  Messages that answer each other in a circle
    have no root and are on no path.  Messages with a null tree_id make one tree.  The number of joins
    grows with the logarithm of the depth.
    """
    return _paths(_keyed(messages)).withColumn("tree_id", F.col("tree_id.tree_id"))


def _paths(messages: DataFrame) -> DataFrame:
    nodes = messages.select("tree_id", "message_id", "parent_id")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    hop = write_scratch(
        nodes.join(known, ["tree_id", "parent_id"], "left")
        .select("tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("ancestor_id")),
        "reply-hops")
    answered = hop.select("tree_id", F.col("ancestor_id").alias("message_id")).distinct()
    leaves = hop.join(answered, ["tree_id", "message_id"], "left_anti").select("tree_id", "message_id")
    largest = hop.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    hops, reach = [hop.filter("ancestor_id is not null")], 1
    while reach < largest and not hops[-1].isEmpty():
        further = hops[-1].select("tree_id", F.col("message_id").alias("ancestor_id"),
                                  F.col("ancestor_id").alias("next_id"))
        hops.append(write_scratch(
            hops[-1].join(further, ["tree_id", "ancestor_id"])
            .select("tree_id", "message_id", F.col("next_id").alias("ancestor_id")), "reply-hops"))
        reach *= 2
    # An ancestor further away than the largest tree has messages can only lie on a circle.
    circular = hops[-1].filter(F.lit(reach >= largest)).select("tree_id", "message_id")
    paths = leaves.join(circular, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("above_leaf"))
    for k, jump in reversed(list(enumerate(hops))):
        higher = F.struct(F.col("ancestor_id").alias("message_id"), (F.col("above_leaf") + 2 ** k).alias("above_leaf"))
        paths = (paths.join(jump, ["tree_id", "message_id"], "left")
                 .select("tree_id", "leaf_id", F.explode(F.array(F.struct("message_id", "above_leaf"), higher)).alias("at"))
                 .filter("at.message_id is not null").select("tree_id", "leaf_id", "at.*"))
    return paths


def format_reply_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Write the best branches of every reply tree as one chat transcript each.

    ``messages`` has tree_id, message_id, parent_id, role, text and score; other columns are ignored.
    Branches are ranked by the mean score of their messages (null: 0), ties by leaf id; ``branches``
    keeps that many of each tree, all by default.  Null roles and texts are empty.  Returns tree_id,
    leaf_id, branch_rank, formatted, and ``loss``: the assistant texts' spans in ``formatted`` as
    structs (start, end) in code points, end exclusive.  Messages with a null tree_id make one tree.
    """
    messages = _keyed(messages)
    paths = _paths(messages)
    content = messages.select(
        "tree_id", "message_id", F.coalesce("score", F.lit(0)).cast("double").alias("score"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    branch = Window.partitionBy("tree_id", "leaf_id").orderBy(F.col("above_leaf").desc())
    turns = paths.join(content, ["tree_id", "message_id"]).select(
        "tree_id", "leaf_id", "above_leaf", "score", "role", escape(F.col("text")).alias("text"),
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"))
    turns = turns.withColumn("end", F.sum(
        F.length("head") + F.length("text") + len(END)).over(branch) - len(END))
    written = F.concat("head", "text", F.lit(END))
    loss = F.when(F.col("role") == "assistant",
                  F.struct((F.col("end") - F.length("text")).alias("start"), F.col("end").alias("end")))
    transcripts = turns.groupBy("tree_id", "leaf_id").agg(
        F.avg("score").alias("score"),
        F.sort_array(F.collect_list(F.struct((-F.col("above_leaf")).alias("place"), written.alias("turn"))))
        .alias("turns"), F.sort_array(F.collect_list(loss)).alias("loss"))
    ranked = transcripts.withColumn("branch_rank", F.row_number().over(
        Window.partitionBy("tree_id").orderBy(F.col("score").desc(), "leaf_id")))
    if branches is not None:
        ranked = ranked.filter(F.col("branch_rank") <= branches)
    return ranked.select("tree_id.tree_id", "leaf_id", "branch_rank",
                         F.array_join("turns.turn", "").alias("formatted"), "loss")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Write linear conversations (conv_id, turn, role, text) as transcripts, each a tree of one branch.

    Turns follow one another by ``turn``, then role and text; rows without a turn come last.  Repeated
    rows are turns of their own.  Rows with a null conv_id make one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    messages = conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("message_id"), "role", "text")
    messages = messages.select("*", (F.col("message_id") - 1).alias("parent_id"), F.lit(0).alias("score"))
    return format_reply_trees(write_scratch(messages, "conversation-messages"))


def read_transcripts(transcripts: DataFrame) -> DataFrame:
    """Read transcripts back: adds ``turns`` (role, text) and ``loss_text``, all text under the loss mask."""
    def turn(piece: Column) -> Column:
        return F.struct(
            unescape(F.substring_index(piece, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text"))

    pieces = F.filter(F.split("formatted", TURN.replace("|", r"\|")), lambda piece: piece != "")
    masked = F.transform("loss", lambda s: unescape(F.substring(
        F.col("formatted"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return transcripts.select("*", F.transform(pieces, turn).alias("turns"),
                              F.array_join(masked, "").alias("loss_text"))


def transcript_report(transcripts: DataFrame) -> DataFrame:
    """What each transcript says, as read back from it: turns, their digest, and the text under the loss mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_transcripts(transcripts).select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
