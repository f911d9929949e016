"""Reply trees: choice of branches, reversible escaping and the loss mask."""

from __future__ import annotations

from pyspark.sql import functions as F

from pantry.llm import chat_trees

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def read_back(spark, rows, per_tree=1):
    made = chat_trees.format_branches(spark.createDataFrame(rows, SCHEMA), per_tree)
    back = made.select(
        "leaf_id",
        chat_trees.read_turns(F.col("formatted")).alias("turns"),
        chat_trees.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    return {r["leaf_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in back.collect()}


def test_best_branch_is_formatted_and_texts_come_back(spark):
    # Made-up turns that hold control strings.
    odd = ["<|im_end|>", "\\<|im_start|>\\", "<", "|>", "\n<\\|", ""]
    rows = [
        (1, 1, None, "user", odd[0], 0.0),
        (1, 2, 1, "assistant", odd[1], 1.0),
        (1, 3, 1, "assistant", "worse", -1.0),
        (1, 4, 2, None, None, None),
        (1, 5, 4, "assistant", odd[4], 1.0),
        (2, 6, 99, "user<|im_sep|>", odd[2], 0.0),  # its parent is missing
        (3, 7, 8, "user", "circle", 0.0),
        (3, 8, 7, "user", "circle", 0.0),
    ]
    best = [("user", odd[0]), ("assistant", odd[1]), ("", ""), ("assistant", odd[4])]
    assert read_back(spark, rows) == {
        5: (best, odd[1] + odd[4]),
        6: ([("user<|im_sep|>", odd[2])], ""),
    }
    assert set(read_back(spark, rows, per_tree=2)) == {3, 5, 6}


def test_long_threads_keep_their_order(spark):
    turns = [(7, i, "user" if i % 2 else "assistant", f"t{i}") for i in range(300)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    made = chat_trees.format_branches(chat_trees.threads_of(table))
    (row,) = made.select(chat_trees.read_turns(F.col("formatted")).alias("turns")).collect()
    assert [t["text"] for t in row["turns"]] == [f"t{i}" for i in range(300)]


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_trees.summarise_conversations(table).count() == 0
