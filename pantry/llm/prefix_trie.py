"""The tree of conversation beginnings, with what sharing them saves.

A node is a distinct sequence of first turns (role and text); the root has none.
Conversations that begin with it are its members. A node is named by its smallest member
and its depth: nodes of one depth have no member in common.

1. Every turn gets a 128-bit key of the turns up to it. Turns are counted by key, with
   partial counts before the shuffle, so a beginning that everyone uses is one row early.
2. Nodes are cut into shards: whole subtrees of a bounded number of turns. Nodes above
   them form shards of the next level, bounded in the same way, and so on. A table a
   billion times larger needs three levels more.
3. Time-forward processing: a shard's nodes are sorted deepest first, and each passes its
   subtree's totals to its parent through a priority queue, which writes to disk what
   exceeds its memory. Shard roots pass theirs, added up by parent, to the next level.

Null roles and texts count as empty. Turns are ordered by number, null first, then role,
then text. Rows without a conversation id are dropped. No conversations: no nodes.
"""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.session import cut_lineage

#: Turns below a shard's root, and by how much each further level exceeds the one before.
SHARD_TURNS = 10_000
#: Messages that a task's priority queue holds in memory.
QUEUED = 200_000
#: Conversation ids that are joined into one string before strings of a node are hashed.
_IDS_PER_PIECE = 10_000

_COLUMNS = [
    "shard", "depth", "conv_id", "parent_conv_id", "is_top", "n_convs", "cost", "n_ends", "end",
    "n_children", "n_leaves", "saved_tokens",
]


class SpillingQueue:
    """A priority queue of equally long tuples of 64-bit integers, smallest first. At most
    ``most`` wait in memory; more are written, in order, to unnamed files of this task."""

    def __init__(self, width: int, most: int = QUEUED):
        self.packed = struct.Struct(f"<{width}q")
        self.most = most
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # first item, number of the run, the items after it

    def push(self, item: tuple) -> None:
        if len(self.heap) >= self.most:
            file = tempfile.TemporaryFile()
            for held in sorted(self.heap):
                file.write(self.packed.pack(*held))
            file.seek(0)
            self.heap = []
            self._next(len(self.runs), iter(lambda: file.read(self.packed.size), b""))
        heappush(self.heap, item)

    def _next(self, number: int, rest: Iterator[bytes]) -> None:
        for packed in rest:
            heappush(self.runs, (self.packed.unpack(packed), number, rest))
            break

    def peek(self) -> tuple | None:
        heads = [*self.heap[:1], *[run[0] for run in self.runs[:1]]]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, number, rest = heappop(self.runs)
            self._next(number, rest)
            return item
        return heappop(self.heap)


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the totals of all nodes below to each node. Rows come by shard, deepest first,
    then by conv_id; totals from lower levels are in them already."""
    shard, number, waiting = None, 0, SpillingQueue(5)
    for batch in batches:
        read = [batch.column(c).to_pylist() for c in ("shard", "depth", "conv_id", "parent_conv_id", "is_top", "cost")]
        sums = [batch.column(c).to_pylist() for c in ("n_children", "n_leaves", "saved_tokens")]
        for at, (place, depth, conv, parent, is_top, cost) in enumerate(zip(*read)):
            if place != shard:
                shard, number = place, number + 1
            children, leaves, saved = (c[at] for c in sums)
            while (waiting.peek() or ())[:3] == (number, -depth, conv):
                *_, more_leaves, more = waiting.pop()
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more
            leaves, saved = leaves or 1, saved + cost
            if not is_top:
                waiting.push((number, 1 - depth, parent, leaves, saved))
            sums[0][at], sums[1][at], sums[2][at] = children, leaves, saved
        kept = batch.columns[:-3]
        yield pa.RecordBatch.from_arrays([*kept, *[pa.array(c, pa.int64()) for c in sums]], names=batch.schema.names)


def key_turns(turns: DataFrame) -> DataFrame:
    """conv_id, depth, high and low (the key of the turns up to this one), chars (the
    length of this one's text) and left (turns from this one to the last)."""
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.asc_nulls_first("turn"), "role", "text")
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
    )
    placed = said.withColumn("depth", F.row_number().over(order).cast("long"))
    # A key is the exclusive or of a random value for each turn and place.
    mixed = placed.select(
        "conv_id", "turn", "depth", F.length("text").cast("long").alias("chars"),
        F.xxhash64("depth", "role", "text").alias("high"),
        F.xxhash64(F.lit("low"), "text", "depth", "role").alias("low"),
    )
    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return mixed.select(
        "conv_id", "depth", "chars",
        F.bit_xor("high").over(so_far).alias("high"),
        F.bit_xor("low").over(so_far).alias("low"),
        (F.count(F.lit(1)).over(whole) - F.col("depth") + 1).alias("left"),
    )


def _digest_ends(ends: DataFrame) -> DataFrame:
    """conv_id, depth and ends_sha256: the digest of all values of ``member`` in ascending
    order, joined by commas. Ids become long strings first, in parallel; only those strings
    of one node meet."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def piece() -> pa.RecordBatch:
            row = [*key, held[0], ",".join(map(str, held))]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["conv_id", "depth", "member", "ids"])

        for batch in batches:
            for *now, member in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "depth", "member")]):
                if held and (now != key or len(held) >= _IDS_PER_PIECE):
                    yield piece()
                    held = []
                key = now
                held.append(member)
        if held:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None

        def result() -> pa.RecordBatch:
            row = [*key, state.hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["conv_id", "depth", "ends_sha256"])

        for batch in batches:
            for *now, ids in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")]):
                if now == key:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        yield result()
                    key, state = now, hashlib.sha256(ids.encode())
        if state:
            yield result()

    order = ["conv_id", "depth", "member"]
    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        join, "conv_id long, depth long, member long, ids string"
    )
    return pieces.repartition("conv_id", "depth").sortWithinPartitions(*order).mapInArrow(
        digest, "conv_id long, depth long, ends_sha256 string"
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of ``turns`` (conv_id, turn, role, text). ``conversations`` (conv_id) may
    name further conversations, which have no turns.

    Returns conv_id (the smallest member) and depth, which name the node; parent_conv_id;
    n_convs, its members; n_children; n_leaves, the childless nodes of its subtree, itself
    included; saved_tokens, the sum over its subtree of (n_convs - 1) times the characters
    of a node's last text; and ends_sha256, the SHA-256 of the ids of the conversations
    that end here, ascending, joined by commas.
    """
    keyed = cut_lineage(key_turns(turns), "keyed-turns")
    spoken = keyed.filter("depth = 1").select("conv_id")
    ids = spoken
    if conversations is not None:
        more = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null")
        ids = cut_lineage(spoken.unionByName(more).distinct(), "conversations")
    whole = ids.agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs")).first()
    first = F.lit(whole["first"]).cast("long")

    last = F.col("left") == 1
    known = keyed.groupBy("high", "low", "depth").agg(
        F.min("conv_id").alias("owner"),
        F.count(F.lit(1)).alias("n_convs"),
        F.sum("left").alias("below"),
        F.count_if(last).alias("n_ends"),
        F.min(F.when(last, F.col("conv_id"))).alias("end"),
    )
    # Written first, so that the rows of a beginning that everyone uses can be split.
    known = cut_lineage(known, "beginnings")
    placed = cut_lineage(keyed.join(known, ["high", "low", "depth"]).drop("high", "low"), "placed-turns")
    nodes = cut_lineage(_cut_shards(placed, first, shard_turns), "nodes")

    totals = ["n_children", "n_leaves", "saved_tokens"]
    empty = turns.sparkSession.createDataFrame([], "conv_id long, depth long, n_children long, n_leaves long, saved_tokens long")
    done, passed = nodes.select(*_COLUMNS).limit(0), empty
    levels = nodes.agg(F.max("level")).first()[0]
    for level in range(0 if levels is None else levels + 1):
        below = passed.groupBy("conv_id", "depth").agg(*[F.sum(c).alias(c) for c in totals])
        here = (
            nodes.filter(F.col("level") == level)
            .drop(*totals)
            .join(below, ["conv_id", "depth"], "left")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in totals})
            .select(*_COLUMNS)
            .repartition("shard")
            .sortWithinPartitions("shard", F.desc("depth"), "conv_id")
            .mapInArrow(_pass_up, nodes.select(*_COLUMNS).schema)
        )
        here = cut_lineage(here, "subtrees")
        done = done.unionByName(here)
        passed = passed.unionByName(
            here.filter("is_top").select(
                F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"),
                F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
            )
        )
    silent = ids.join(spoken, "conv_id", "left_anti")
    quiet = silent.agg(F.count(F.lit(1)).alias("n_ends"), F.min("conv_id").alias("end"))
    root = (
        passed.filter("depth = 0")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals])
        .select(
            first.alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
            F.lit(whole["n_convs"]).cast("long").alias("n_convs"), "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens",
        )
        .join(quiet, F.lit(True))
        .filter("n_convs > 0")
    )
    nodes = done.select(root.columns).unionByName(root)

    ends = placed.filter("left = 1 and n_ends > 1").select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    silent = silent.select(first.alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("member"))
    digests = cut_lineage(_digest_ends(ends.unionByName(silent)), "ends")
    # Nodes at which one conversation or none ends need no meeting.
    own = F.when(F.col("n_ends") <= 1, F.sha2(F.coalesce(F.col("end").cast("string"), F.lit("")), 256))
    return nodes.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *totals, F.coalesce(own, "ends_sha256").alias("ends_sha256")
    )


def _cut_shards(placed: DataFrame, first: Column, shard_turns: int) -> DataFrame:
    """One row for each node but the root, with its level and shard. A shard of level 0 is
    a subtree of up to ``shard_turns`` turns, one of level 1 has up to that number squared
    with the shards below it, and so on. ``is_top`` marks the shard's root."""
    size = F.log(F.col("below").cast("double")) / F.log(F.lit(float(shard_turns)))
    path = Window.partitionBy("conv_id").orderBy("depth")
    part = Window.partitionBy("conv_id", "level").orderBy("depth")
    return (
        placed.withColumn("level", F.greatest(F.ceil(size) - 1, F.lit(0)).cast("int"))
        .withColumn("parent_conv_id", F.coalesce(F.lag("owner").over(path), first))
        .withColumn("top", F.first(F.struct("depth", "owner")).over(part))
        .filter("conv_id = owner")
        .select(
            "level", F.concat_ws(" ", "top.depth", "top.owner").alias("shard"), "depth", "conv_id", "parent_conv_id",
            (F.col("depth") == F.col("top.depth")).alias("is_top"), "n_convs",
            ((F.col("n_convs") - 1) * F.col("chars")).alias("cost"), "n_ends", "end",
            *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
        )
    )
