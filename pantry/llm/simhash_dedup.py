"""Near-duplicate documents by SimHash fingerprints.

Words are split at ASCII white space, with A-Z in lower case. Every run of four words,
repeats included, votes with its 64-bit hash on each bit of the text's fingerprint. Texts
are linked when their fingerprints differ in four bits or fewer; the smallest document id
that links can reach names a text's component.

1. Texts with the same fingerprint are one from here on.
2. Pigeonhole blocks: a fingerprint is cut into m blocks. Four differing bits spoil at
   most four of them, so a close pair agrees on some m - 4 blocks. Fingerprints meet at
   each choice of m - 4 blocks, and their Hamming distance is verified there. The more
   fingerprints there are, the more blocks are used, so that those far apart rarely meet.
3. A meeting of many fingerprints is not compared pair by pair. Each of them goes to all
   values within two bits of it instead: two fingerprints share such a value exactly when
   they differ in four bits or fewer.
4. Links are merged into connected components.

A text of one to three words is one run. Texts that are null or without words have the
fingerprint zero, which is linked like any other. Null ids are dropped; of rows with
the same id each keeps its fingerprint, and they share a component only if linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pantry.llm.batches import small_batches
from pantry.llm.components import connected_components
from pantry.session import cut_lineage
from pantry.sources.tables import read_table

RUN_WORDS = 4
SEED = 42
DISTANCE = 4
#: Fingerprints that are compared one by one where they meet.
MEETING = 10_000


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text in UTF-8."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *[e + 1 for e in ends[:-1]]]
    hashes = [xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends[RUN_WORDS - 1 :] or ends[-1:])]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        some = np.array(hashes[at : at + 100_000], "<u8")
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """doc_id and fingerprint, as a signed 64-bit integer, of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [fingerprint(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return texts.filter("doc_id is not null").mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(fingerprints: int) -> list[int]:
    """The bits on which close fingerprints are to agree, one mask for each choice of
    blocks. Each mask has enough bits that unrelated fingerprints, of so many, rarely agree."""
    wanted = max(fingerprints, 2).bit_length()
    blocks = DISTANCE + 1
    while blocks < 10 and 64 * (blocks - DISTANCE) // blocks < wanted:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - DISTANCE)]


def chain(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the fingerprints that close pairs connect. A fingerprint
    is compared only with those that nothing has reached yet."""
    left = prints
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count(left ^ one) <= DISTANCE
            if near.any():
                reached = left[near]
                left = left[~near]
                queue.extend(reached)
                yield from ((int(one), int(other)) for other in reached)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each meeting; the rows of a meeting follow one another."""

    def links(prints: list[np.ndarray]) -> pa.RecordBatch:
        found = np.array(list(chain(np.concatenate(prints))), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    key, held = None, []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("mask", "block")])
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *edges], [*edges, len(prints)]):
            now = tuple(keys[:, start]) if end > start else key
            if now != key and held:
                yield links(held)
                held = []
            key = now
            held.append(prints[start:end])
    if held:
        yield links(held)


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All values within half the distance of each fingerprint."""
    flips = [sum(1 << b for b in bits) for n in range(DISTANCE // 2 + 1) for bits in combinations(range(64), n)]
    flips = np.array(flips, np.uint64)
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        for some in np.array_split(prints, len(prints) // 500 + 1):
            values = (some[:, None] ^ flips).ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values), pa.array(np.repeat(some, len(flips)).view(np.int64))], names=["value", "fingerprint"]
            )


def close_links(prints: DataFrame, meeting: int = MEETING) -> DataFrame:
    """Links (a, b) that connect exactly those of the distinct values ``fingerprint`` that
    pairs at four bits or fewer connect."""
    masks = block_masks(prints.count())
    sent = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("block")) for i, m in enumerate(masks)]))
    met = prints.select("fingerprint", sent.alias("at")).select("at.mask", "at.block", "fingerprint")
    sizes = cut_lineage(met.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "meetings")
    few = met.join(sizes.filter(F.col("size") <= meeting), ["mask", "block"]).select("mask", "block", "fingerprint")
    links = few.repartition("mask", "block").sortWithinPartitions("mask", "block").mapInArrow(_verify, "a long, b long")
    crowded = met.join(sizes.filter(F.col("size") > meeting), ["mask", "block"]).select("fingerprint").distinct()
    around = cut_lineage(crowded.mapInArrow(_around, "value long, fingerprint long"), "surroundings")
    least = around.groupBy("value").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return links.unionByName(around.join(least, "value").select("a", F.col("fingerprint").alias("b")).filter("a <> b"))


def find_close_texts(docs: DataFrame, text: str = "text", id_col: str = "doc_id", meeting: int = MEETING) -> DataFrame:
    """One row for each row of ``docs``: its id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest id of its component."""
    signed = cut_lineage(fingerprints(docs, text, id_col), "fingerprints")
    distinct = cut_lineage(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    parts = connected_components(close_links(distinct.select("fingerprint"), meeting))
    # A component is named by a fingerprint first, then by its smallest document id.
    named = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("part")
    )
    named = cut_lineage(named, "parts")
    smallest = named.groupBy("part").agg(F.min("first").alias("component_id"))
    return signed.join(named.join(smallest, "part").select("fingerprint", "component_id"), "fingerprint").select(
        F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_close_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and component."""
    return find_close_texts(read_table(spark, folder, "documents"))
