"""Training texts from trees of replies.

Every message names the one it answers.  Self-joins that double the known part
of each message's way to its root enumerate all paths after few rounds.  The
paths that end in an unanswered message are the branches of a tree; they are
ranked by the mean score of their messages, and the best are formatted as one
conversation each, with the spans that a model shall learn from.

A turn reads ``### role: text</turn>`` and a line feed.  Backslashes break up
these marks where they occur inside a role or text, and can be taken out again.
A null role or text is an empty one.  A message whose parent does not exist
begins a tree; messages that answer each other in a circle are left out.  Only
SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

LEARNED_ROLE = "assistant"
END = "</turn>\n"


def escape(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    text = F.regexp_replace(text, "#(?=#)", r"#\\")
    return F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def in_sequence(turns: DataFrame) -> DataFrame:
    """Messages of trees without branches: each row of a conversation answers
    the one before it, by turn and, for equal turns, by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumn("node", F.row_number().over(order).cast("bigint"))
    return turns.select(F.col("conv_id").alias("tree"), "node", F.nullif(F.col("node") - 1, F.lit(0)).alias("parent"),
                        "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame) -> DataFrame:
    """(tree, node, path): for each unanswered message, the nodes from its root to it."""
    links = messages.select("tree", "node", "parent")
    known = links.select(F.col("tree").alias("_tree"), F.col("node").alias("_node"))
    paths = links.join(known, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("parent") == F.col("_node")), "left")
    paths = materialize(paths.select("tree", "node", F.col("_node").alias("up"), F.array("node").alias("path")))
    answered = paths.filter("up is not null").select(F.col("tree").alias("_tree"), F.col("up").alias("_node")).distinct()
    while not paths.filter("up is not null").isEmpty():
        above = paths.select(F.col("tree").alias("_tree"), F.col("node").alias("_node"), F.col("up").alias("_up"),
                             F.col("path").alias("_path"))
        longer = paths.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("up") == F.col("_node")), "left")
        # The next message up is missing only if it was found to be in a circle.
        paths = materialize(longer.filter("up is null or _node is not null").select(
            "tree", "node", F.col("_up").alias("up"), F.concat(F.coalesce("_path", F.array().cast("array<bigint>")), "path")
            .alias("path")).filter("up is null or not array_contains(path, up)"))
    return paths.drop("up").join(answered, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("node") == F.col("_node")),
                                 "left_anti")


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """(tree, branch, formatted, learned) for the ``best`` branches of each
    tree in ``messages`` (tree, node, parent, role, text, score): the text and
    the spans in it, as start and end, that hold the learned role's words."""
    steps = branches(messages).select("tree", F.col("node").alias("leaf"), F.posexplode("path").alias("place", "node"))
    rows = messages.select(F.col("tree").alias("_tree"), F.col("node").alias("_node"), "role", "text", "score")
    # A colon would end a role, so it gets a backslash too.
    turn = F.struct("place", F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")).alias("role"),
                    escape(F.col("text")).alias("text"), (F.col("role") == LEARNED_ROLE).alias("learned"))
    chosen = (steps.join(rows, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("node") == F.col("_node")))
              .groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.sort_array(F.collect_list(turn)).alias("turns"))
              .withColumn("branch", F.row_number().over(
                  Window.partitionBy("tree").orderBy(F.desc_nulls_last("score"), "leaf")))
              .filter(F.col("branch") <= best))

    def head(t: Column) -> Column:
        return F.concat(F.lit("### "), t["role"], F.lit(": "))

    whole = F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(END))), "")

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(head(t))
        end = start + F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(t["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    return chosen.select("tree", "branch", whole.alias("formatted"),
                         F.aggregate("turns", begin, add, lambda state: state["spans"]).alias("learned"))


def turns(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation."""
    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^### ((?:\\.|[^\\:])*+): ", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"(?s)^### (?:\\.|[^\\:])*+: ", "")).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """The words under the learned spans, as they were."""
    return unescape(F.array_join(F.transform(
        spans, lambda s: F.substring(formatted, s["start"] + 1, s["end"] - s["start"])), ""))
