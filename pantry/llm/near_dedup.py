"""Near-duplicate documents by BagMinHash signatures of their word runs.

Two texts are near copies when the multisets of their runs of five words overlap by
0.8 or more (weighted Jaccard similarity). Classes are the connected groups of near
copies.

1. Each text gets a signature of 256 registers, cut into 32 bands of 8. Texts at a
   similarity of 0.8 share a band with a probability of 0.997, at 0.9 of 1 - 1e-8.
2. Texts with the same words are one text from here on, so a text copied a million
   times is compared once.
3. Texts that share a band are compared by their whole multisets. A bucket gives back
   a chain through each linked group, not all its pairs. A large bucket is cut into
   blocks that meet two by two, so no task holds all of it and no pair is missed.
4. Chains from all buckets are merged into connected components.

Words are compared in lower case without punctuation. A text of fewer than five words
is one run. Null texts and texts without words are near copies of nothing. Ids are
whole numbers and unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.bag_minhash import band_hashes, count_elements, signatures
from pantry.llm.batches import small_batches
from pantry.llm.components import connected_components
from pantry.llm.word_hashes import hash_shingles, hash_words, mix
from pantry.session import cut_lineage
from pantry.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 8
#: Texts of one bucket that are compared in one go.
BLOCK = 1000


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words, counts = hash_words(batch.column("text").to_pylist())
        bands = band_hashes(signatures(*hash_shingles(words, counts, SHINGLE_WORDS), BANDS * ROWS), ROWS)
        ends = np.cumsum(counts)
        raw = words.tobytes()
        digests = [
            hashlib.blake2b(raw[8 * (e - n) : 8 * e], digest_size=16).digest() if n else None
            for e, n in zip(ends.tolist(), counts.tolist())
        ]
        offsets = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
            ],
            names=["id", "words", "bands"],
        )


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sends each text's multiset to its buckets, once for each pair of blocks it is in."""
    for batch in small_batches(batches):
        words, counts = hash_words(batch.column("text").to_pylist())
        bag, element, weight = count_elements(*hash_shingles(words, counts, SHINGLE_WORDS))
        # The k-th occurrence of a run is an element of its own: multisets become sets.
        nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
        elements = mix(np.repeat(element, weight) + nth.astype(np.uint64)).astype(np.uint32)
        ends = np.cumsum(np.bincount(bag, weight, len(counts)).astype(np.int64))
        ids = batch.column("id").to_pylist()
        rows: list[tuple] = []
        for i, buckets in enumerate(batch.column("buckets").to_pylist()):
            own = elements[ends[i - 1] if i else 0 : ends[i]].tobytes()
            for b in buckets:
                blocks = -(-b["size"] // BLOCK)
                mine = int(mix(np.array([ids[i]], np.int64).view(np.uint64))[0]) % blocks
                for other in range(blocks):
                    if blocks == 1 or other != mine:
                        rows.append((b["band"], min(mine, other), max(mine, other), ids[i], own))
            if len(rows) >= 2000:
                yield _bucket_rows(rows)
                rows = []
        if rows:
            yield _bucket_rows(rows)


_BUCKET_ROW = pa.schema(
    [("band", pa.int64()), ("one", pa.int32()), ("two", pa.int32()), ("id", pa.int64()), ("elements", pa.binary())]
)


def _bucket_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(zip(*rows), _BUCKET_ROW.types)], schema=_BUCKET_ROW
    )


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each bucket; the rows of a bucket follow one another."""
    key, ids, sets = None, [], []
    for batch in batches:
        a: list[int] = []
        b: list[int] = []
        columns = [batch.column(n).to_pylist() for n in ("band", "one", "two", "id", "elements")]
        for *now, i, elements in zip(*columns):
            if now != key:
                _chain(ids, sets, a, b)
                key, ids, sets = now, [], []
            ids.append(i)
            sets.append(np.frombuffer(elements, np.uint32))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
    a, b = [], []
    _chain(ids, sets, a, b)
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _chain(ids: list[int], sets: list[np.ndarray], a: list[int], b: list[int]) -> None:
    """Appends links that connect exactly the near copies among ``sets``.

    Walks each group from text to text. A text is compared only with those that no
    group has reached yet.
    """
    if len(ids) < 2:
        return
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [codes[e - n : e] for e, n in zip(ends, sizes)]
    marked = np.zeros(codes.max() + 1, bool)
    left = np.arange(len(ids))
    rest, first = codes, ends - sizes
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        rest, first = rest[sizes[queue[0]] :], first[1:] - sizes[queue[0]]
        while queue and len(left):
            i = queue.pop()
            marked[own[i]] = True
            shared = np.add.reduceat(marked[rest], first, dtype=np.int64)
            marked[own[i]] = False
            near = shared >= SIMILARITY * (sizes[left] + sizes[i] - shared) - 1e-9
            if near.any():
                for j in left[near]:
                    a.append(ids[i])
                    b.append(ids[j])
                queue += left[near].tolist()
                rest = rest[np.repeat(~near, sizes[left])]
                left = left[~near]
                first = np.cumsum(sizes[left]) - sizes[left]


def find_near_copies(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row for each row of ``docs``: its id and class_id, the smallest id of its class."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    signed = cut_lineage(
        texts.mapInArrow(_sign, "id long, words binary, bands array<long>"), "signatures"
    )
    same = signed.filter("words is not null").groupBy("words").agg(F.min("id").alias("first"))
    members = (
        signed.select("id", "words", "bands")
        .join(same, "words")
        .filter("id = first")
        .select("id", F.explode("bands").alias("band"))
    )
    members = cut_lineage(members, "bands")
    buckets = (
        members.groupBy("band")
        .agg(F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
        .filter("size > 1")
        # Buckets with the same members need one comparison.
        .groupBy("size", "who")
        .agg(F.min("band").alias("band"))
    )
    wanted = (
        members.join(buckets.select("band", "size"), "band")
        .groupBy("id")
        .agg(F.collect_list(F.struct("band", "size")).alias("buckets"))
    )
    links = (
        texts.join(wanted, "id")
        .mapInArrow(_spread, "band long, one int, two int, id long, elements binary")
        .repartition("band", "one", "two")
        .sortWithinPartitions("band", "one", "two")
        .mapInArrow(_link, "a long, b long")
    )
    classes = connected_components(links)
    return (
        signed.select("id", "words")
        .join(same, "words", "left")
        .withColumn("node", F.coalesce("first", "id"))
        .join(classes, "node", "left")
        .select(F.col("id").alias(id_col), F.coalesce("component", "node").alias("class_id"))
    )


def drop_near_copies(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with all its columns, one row for each class of near copies."""
    surplus = find_near_copies(docs, text, id_col).filter(F.col(id_col) != F.col("class_id"))
    return docs.join(cut_lineage(surplus.select(id_col), "near-copies"), id_col, "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies."""
    return find_near_copies(read_table(spark, folder, "documents"))
