"""Samples SentencePiece segmentations of texts, and decodes them without loss.

Forward filtering sums the probabilities of all segmentations of each word;
backward sampling then draws one of them, piece by piece from the word's end. The
random numbers are hashes of the row's key, the seed and the place in the text, so a
row gets the same pieces on any cluster and after any retry. Characters without a
piece become byte pieces, so decoding gives every text back.

Null text gives null pieces; empty text gives the one blank that starts every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import small_batches
from pantry.llm.piece_lattice import Lattice, Pieces, number_units, units
from pantry.sources.tables import read_table

#: Bytes of text sampled at once; the lattice of their words takes a hundred times as much.
SAMPLED_BYTES = 1_000_000


def piece_log_p(pieces: Pieces, sharpness: float) -> np.ndarray:
    """Log probabilities by Zipf's law over the vocabulary, whose ids follow the order in
    which pieces were merged, raised to ``sharpness``."""
    rank = np.arange(len(pieces.values)) + 10.0
    return sharpness * -np.log(rank * np.log(len(rank)))


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sample_pieces(
    texts: list[str], keys: np.ndarray, pieces: Pieces, log_p: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all ``texts`` in turn, and how many each text has."""
    words, index, lengths = number_units([units(t) for t in texts])
    lattice = Lattice(words, pieces)
    known = np.minimum(lattice.symbol, len(log_p) - 1)
    edge_log_p = np.where(lattice.symbol < len(log_p), log_p[known], log_p.min())[:, None]
    total = lattice.forward(edge_log_p)
    share = np.exp(total[lattice.before] + edge_log_p - total[lattice.node])[:, 0]
    # Each node owns the interval (node, node + 1]; its edges split it by their shares.
    run = np.cumsum(share)
    first = np.flatnonzero(np.diff(lattice.node, prepend=-1))
    base = np.repeat(run[first] - share[first], np.diff(first, append=len(run)))
    upto = lattice.node + np.minimum(run - base, 1)
    upto[np.append(first[1:], len(run)) - 1] = np.arange(lattice.size) + 1

    text_of = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(index)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    state = _mix(_mix(keys.astype(np.int64).view(np.uint64) + np.uint64(seed))[text_of] + place.astype(np.uint64))
    # Taken word by word, so that look-ups near one another follow one another.
    alive, steps = np.argsort(index, kind="stable"), []
    node = lattice.last[index[alive]]
    alive, node = alive[node >= 0], node[node >= 0]
    while len(alive):
        state_now = state[alive] = _mix(state[alive] + np.uint64(0x9E3779B97F4A7C15))
        edge = np.searchsorted(upto, node + (state_now >> np.uint64(20)) / 2.0**44, side="right")
        edge = np.minimum(edge, len(upto) - 1)
        steps.append((alive, lattice.symbol[edge]))
        node = lattice.before[edge]
        alive, node = alive[node >= 0], node[node >= 0]

    taken = np.zeros(len(index), np.int64)
    for own, _ in steps:
        taken[own] += 1
    ends = np.cumsum(taken)
    symbols = np.empty(int(ends[-1]) if len(ends) else 0, np.int64)
    for k, (own, drawn) in enumerate(steps):
        symbols[ends[own] - 1 - k] = drawn
    per_text = np.bincount(text_of, taken, len(texts)).astype(np.int64)
    return _spell_out(symbols, per_text, pieces)


def _spell_out(symbols: np.ndarray, per_text: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Replaces characters that have no piece by their byte pieces."""
    rare = np.flatnonzero(symbols >= len(pieces.values))
    if not len(rare):
        return symbols, per_text
    width = np.ones(len(symbols), np.int64)
    codes = symbols[rare] - len(pieces.values)
    width[rare] = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    out = np.repeat(symbols, width)
    at = np.cumsum(width) - width
    distinct, which = np.unique(codes, return_inverse=True)
    for k, code in enumerate(distinct):
        own = at[rare[which == k]]
        for i, b in enumerate(chr(code).encode()):
            out[own + i] = pieces.byte_ids[b]
    text_of = np.repeat(np.arange(len(per_text)), per_text)
    return out, np.bincount(text_of, width, len(per_text)).astype(np.int64)


def encode(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    pieces: Pieces | None = None,
    sharpness: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """``key`` and ``piece_ids``, a sampled segmentation of each row's text.

    A lower ``sharpness`` gives more varied segmentations. Rows with equal keys and
    texts get equal pieces; a null key counts as 0.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(pieces or Pieces.load())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        log_p = piece_log_p(vocabulary, sharpness)
        for batch in small_batches(batches, most=SAMPLED_BYTES):
            texts = batch.column("text").to_pylist()
            keys = batch.column("seed_key").to_numpy(zero_copy_only=False)
            ids, counts = sample_pieces([t or "" for t in texts], keys, vocabulary, log_p, seed)
            offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            listed = pa.ListArray.from_arrays(
                offsets, pa.array(ids.astype(np.int32)), mask=pa.array([t is None for t in texts])
            )
            yield pa.RecordBatch.from_arrays([batch.column("key"), listed], names=["key", "piece_ids"])

    key_type = docs.schema[key].dataType.simpleString()
    seed_key = F.coalesce(F.col(key).cast("long"), F.lit(0)) if key_type in ("bigint", "int") else F.xxhash64(key)
    return (
        docs.select(F.col(key).alias("key"), seed_key.alias("seed_key"), F.col(text).alias("text"))
        .mapInArrow(run, f"key {key_type}, piece_ids array<int>")
        .withColumnRenamed("key", key)
    )


def decode_ids(ids: np.ndarray, values: list[bytes]) -> str:
    return b"".join([values[i] for i in ids])[1:].decode()


def decode(encoded: DataFrame, key: str = "doc_id", pieces: Pieces | None = None) -> DataFrame:
    """``key`` and the ``text`` that its ``piece_ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast((pieces or Pieces.load()).values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = shared.value
        for batch in batches:
            lists = batch.column("piece_ids")
            texts = [None if x is None else decode_ids(x, values) for x in _rows(lists)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], names=["key", "text"])

    key_type = encoded.schema[key].dataType.simpleString()
    return (
        encoded.select(F.col(key).alias("key"), "piece_ids")
        .mapInArrow(run, f"key {key_type}, text string")
        .withColumnRenamed("key", key)
    )


def _rows(lists: pa.ListArray) -> Iterator[np.ndarray | None]:
    flat = lists.values.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy()
    for i, valid in enumerate(lists.is_valid().to_numpy(zero_copy_only=False)):
        yield flat[offsets[i] : offsets[i + 1]].tolist() if valid else None


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document."""
    encoded = encode(read_table(spark, folder, "documents"))
    return encoded.withColumn("n_pieces", F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long"))
