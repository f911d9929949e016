"""Formats reply trees as training conversations.

Messages form trees: each replies to a parent, and a leaf ends one branch. Chosen
branches are written as one conversation each.

* Self-joins follow the replies upwards and double their reach each time, so a
  thread of a million turns takes 20 joins. They add up each branch's score.
* The best branches of a tree by mean score are chosen, then the same joins list
  the messages on them.
* Each conversation is rendered with turn markers. Control strings inside roles
  and texts are escaped reversibly, and spans mark what the loss is taken over.

Null roles and texts count as empty. A message whose parent is missing starts a
tree of its own, and messages whose replies form a circle belong to no branch.
Message ids are unique; ties in score go to the smaller leaf id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.session import cut_lineage

TURN = "<|im_start|>"
SEP = "<|im_sep|>"
END = "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` gives the text back."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages on the best branches of each tree.

    ``messages``: tree_id, message_id, parent_id, score. Returns tree_id, leaf_id
    (names the branch), message_id and height (0 at the leaf).
    """
    known = messages.select(F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    nodes = cut_lineage(
        messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
        .join(known, "parent_id", "left")
        .select(
            "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"),
            F.col("score").cast("double").alias("total"), F.lit(1).cast("long").alias("turns"),
        ),
        "replies",
    )
    # jumps[k] leads 2**k replies up; total and turns cover the messages passed.
    jumps = [nodes]
    rounds = math.ceil(math.log2(nodes.count() + 1)) + 1
    while len(jumps) <= rounds and not jumps[-1].filter(F.col("up").isNotNull()).isEmpty():
        here = jumps[-1]
        above = here.select(
            F.col("message_id").alias("up"), F.col("up").alias("next"),
            F.col("total").alias("more"), F.col("turns").alias("further"),
        )
        # Messages whose way has reached the root are done and join no more.
        moved = here.filter(F.col("up").isNotNull()).join(above, "up", "left").select(
            "tree_id", "message_id", F.col("next").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("turns") + F.coalesce("further", F.lit(0))).alias("turns"),
        )
        jumps.append(cut_lineage(here.filter(F.col("up").isNull()).unionByName(moved), "replies"))
    leaves = jumps[-1].filter(F.col("up").isNull()).join(
        nodes.select(F.col("up").alias("message_id")), "message_id", "left_anti"
    )
    rank = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("turns")), "message_id")
    path = (
        leaves.withColumn("rank", F.row_number().over(rank))
        .filter(F.col("rank") <= per_tree)
        .select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height"))
    )
    for k, jump in enumerate(jumps[:-1]):
        higher = (
            path.join(jump.select("message_id", "up").filter(F.col("up").isNotNull()), "message_id")
            .select("tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("height") + 2**k).alias("height"))
        )
        path = cut_lineage(path.unionByName(higher), "branches")
    return path


def format_branches(messages: DataFrame, per_tree: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One conversation for each chosen branch of ``messages`` (tree_id, message_id,
    parent_id, role, text, score).

    Returns tree_id, leaf_id, formatted, and loss_spans: the (start, end) positions
    in ``formatted``, in code points, of the texts whose role is ``learn_from``.
    """
    turns = best_branches(messages, per_tree).join(messages.select("message_id", "role", "text"), "message_id")
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SEP))
    order = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("height"))
    placed = (
        turns.select("tree_id", "leaf_id", "height", "role", head.alias("head"), escape(F.col("text")).alias("body"))
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
        .withColumn("end", F.sum(F.length("turn")).over(order) - len(END))
        .withColumn("start", F.col("end") - F.length("body"))
    )
    span = F.struct(F.col("start"), F.col("end"))
    return (
        placed.groupBy("tree_id", "leaf_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "turn"))).alias("turns"),
            F.sort_array(F.collect_list(F.when(F.col("role") == learn_from, span))).alias("loss_spans"),
        )
        .select(
            "tree_id", "leaf_id", F.array_join(F.col("turns.turn"), "").alias("formatted"), "loss_spans"
        )
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, unescaped."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substr(F.substring_index(t, SEP, 1), F.lit(len(TURN) + 1))).alias("role"),
            unescape(F.substring_index(t, SEP, -1)).alias("text"),
        ),
    )


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(
        F.transform(
            loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))
        ),
        "",
    )


def threads_of(conversations: DataFrame) -> DataFrame:
    """Turns of plain conversations (conv_id, turn, role, text) as reply trees in which
    each turn replies to the one before it. Rows that share a turn follow one
    another by role, then text; a null turn comes first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    return conversations.select("conv_id", "role", "text", at.alias("at")).select(
        F.col("conv_id").alias("tree_id"),
        F.struct("conv_id", "at").alias("message_id"),
        F.when(F.col("at") > 1, F.struct("conv_id", (F.col("at") - 1).alias("at"))).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def summarise_conversations(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and describes what is read back from the result."""
    formatted = format_branches(threads_of(conversations))
    turns = read_turns(F.col("formatted"))
    back = formatted.select(
        F.col("tree_id").alias("conv_id"), "formatted", turns.alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
