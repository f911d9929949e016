"""Aligns the token ids that two tokenizers give the same text.

Tokenizer A is byte-level BPE over the text with a blank before it, tokenizer B a
SentencePiece model, which adds that blank itself. Where a token of A and a token of B
end at the same byte, the text is cut; the ids between two cuts form a group. Within a
group, every A and B token whose bytes overlap are linked.

1. Neither tokenizer joins a character to a blank that follows it, so both always cut
   there. A worker aligns each stretch between such places once: the cumulative ends of
   both token lists go into dictionaries from end to index, their common keys, in order,
   slice both lists into groups, and links are expanded slice by slice.
2. How often the corpus links a pair of ids is counted over all documents. The most
   frequent pairs, a fixed number, are sent to every worker; documents meet the counts of
   the others through a join, in which no pair can be frequent.

Strings of special tokens inside texts are plain text. A text that is null, empty, or
that B's tokens do not give back byte for byte has no tokens. Document ids may repeat.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from pantry.llm.batches import small_batches
from pantry.llm.token_files import byte_alphabet
from pantry.session import cut_lineage
from pantry.sources.tables import read_table

#: Pairs of ids whose counts every worker holds.
COMMON_PAIRS = 500_000
#: Stretches that a worker keeps from batch to batch.
_KEPT = 60_000
#: Bytes of text aligned at once.
_TEXT_BYTES = 500_000
#: Pairs counted in memory before a task passes them on.
_COUNTED = 2_000_000
_CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
#: How byte-level BPE splits text before merging.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_vocabularies() -> tuple[str, str]:
    """byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def groups_of(a_sizes: list[int], b_sizes: list[int]) -> Iterator[tuple[int, int, int]]:
    """Where groups end in two token lists that cover the same bytes, given the bytes of
    each token: the end in bytes, in tokens of A and in tokens of B."""
    a_at = dict(zip(accumulate(a_sizes), count(1)))
    b_at = dict(zip(accumulate(b_sizes), count(1)))
    for end in sorted(a_at.keys() & b_at.keys()):
        yield end, a_at[end], b_at[end]


def links_of(a_sizes: list[int], b_sizes: list[int]) -> Iterator[tuple[int, int]]:
    """The places of all A and B tokens of one group whose bytes overlap. They form a
    chain: the token that ends first makes way for the next."""
    i = j = 0
    yield i, j
    ahead = a_sizes[0] - b_sizes[0]
    while ahead:
        if ahead < 0:
            i += 1
            ahead += a_sizes[i]
        else:
            j += 1
            ahead -= b_sizes[j]
        yield i, j


class Aligner:
    """Aligned stretches of text, kept while a worker lives. Each is its groups as text
    (None where B does not give the text back), its links and its numbers of tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        alphabet, stored = byte_alphabet(), json.loads(vocabulary)
        special = {t["id"] for t in stored.get("added_tokens", [])}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in stored["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("a", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_size = {i: len(t) for t, i in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)])
            if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.b_size = [len(x) for x in self.b_bytes]
        self.known: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def learn(self, stretches: set[str]) -> None:
        """Aligns those of ``stretches`` not met lately, all in one go."""
        if len(self.known) > _KEPT:
            self.known, self.older = {}, self.known
        new = stretches - self.known.keys()
        self.known.update({s: self.older[s] for s in new & self.older.keys()})
        new = list(new - self.older.keys())
        same, b_ids, ends = [], [], [0]
        for s, ids in zip(new, self.b.encode(new, num_threads=1)):
            said = b" " + s.encode()
            if b"".join(map(self.b_bytes.__getitem__, ids)) == said:
                same.append(s)
                b_ids += ids
                ends.append(ends[-1] + len(said))
            else:
                self.known[s] = (None, b"", 0, 0)
        if same:
            self._align(same, ends, self.a.encode_ordinary(" " + " ".join(same)), b_ids)

    def _align(self, stretches: list[str], ends: list[int], a_ids: list[int], b_ids: list[int]) -> None:
        a_sizes = list(map(self.a_size.__getitem__, a_ids))
        b_sizes = list(map(self.b_size.__getitem__, b_ids))
        i = j = first_i = first_j = at = 0
        groups, links = [], array("q")
        for end, to_i, to_j in groups_of(a_sizes, b_sizes):
            if to_i - i == 1 == to_j - j:
                groups.append(f"{a_ids[i]}|{b_ids[j]}")
                links.append(a_ids[i] << 32 | b_ids[j])
            else:
                groups.append(f"{','.join(map(str, a_ids[i:to_i]))}|{','.join(map(str, b_ids[j:to_j]))}")
                links.extend([a_ids[i + x] << 32 | b_ids[j + y] for x, y in links_of(a_sizes[i:to_i], b_sizes[j:to_j])])
            i, j = to_i, to_j
            if end == ends[at + 1]:
                self.known[stretches[at]] = (";".join(groups), links.tobytes(), i - first_i, j - first_j)
                first_i, first_j, at = i, j, at + 1
                groups, links = [], array("q")

    def texts(self, texts: list[str | None]) -> list[tuple]:
        """For each text its groups, its links and its numbers of A and B tokens."""
        cut = [_CUT.split(t) if t else [] for t in texts]
        self.learn({s for stretches in cut for s in stretches})
        out = []
        for stretches in cut:
            said, links, n_a, n_b = zip(*map(self.known.__getitem__, stretches)) if stretches else ((None,), (), (), ())
            out.append(("", b"", 0, 0) if None in said else (";".join(said), b"".join(links), sum(n_a), sum(n_b)))
        return out


_aligners: dict[int, Aligner] = {}


def align_tokens(
    docs: DataFrame, vocabularies: tuple[str, str], text: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Each document's groups and links.

    Returns doc_id, n_a, n_b, n_groups, n_links, groups (``a1,a2|b1;a3|b2,b3``: ids in
    text order, groups apart by ``;``) and links (64-bit integers, a id * 2**32 + b id).
    """
    with open(vocabularies[0], encoding="utf-8") as f, open(vocabularies[1], "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _aligners:
            _aligners.clear()
            _aligners[key] = Aligner(*shared.value)
        for batch in small_batches(batches, most=_TEXT_BYTES):
            said, links, n_a, n_b = zip(*_aligners[key].texts(batch.column("text").to_pylist()))
            numbers = [n_a, n_b, [s.count("|") for s in said], [len(x) // 8 for x in links]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in numbers], pa.array(said), pa.array(links, pa.binary())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
    )


def _pairs(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of all rows in turn, and the row that each is in."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.int64), np.repeat(np.arange(len(rows)), [len(x) // 8 for x in rows])


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links of all documents hold each pair of ids: pair, n, and best, whether
    no other pair with the same b id has more."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in small_batches(batches, "links"):
            more, times = np.unique(_pairs(batch.column("links"))[0], return_counts=True)
            pairs, where = np.unique(np.concatenate([pairs, more]), return_inverse=True)
            n = np.bincount(where, np.concatenate([n, times]), len(pairs)).astype(np.int64)
            if len(pairs) > _COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])
                pairs, n = pairs[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    counts = aligned.select("links").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.withColumn("b", F.expr("pair & 4294967295")), "pair-counts")
    # One row for each id of B's vocabulary.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` without its links, but with n_best, the links whose pair is the most
    frequent one of its b id in all documents, and count_sum, the links' summed counts."""
    spark = aligned.sparkSession
    counts = cut_lineage(count_pairs(aligned), "pair-counts")
    common = counts.sort(F.desc("n"), "pair").limit(common_pairs).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])
    kept = [c for c in aligned.columns if c != "links"]
    schema = aligned.drop("links").schema.add("n_best", "long").add("count_sum", "long").add("rare", ArrayType(LongType()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in small_batches(batches, "links"):
            pairs, row = _pairs(batch.column("links"))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            bests, sums = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            np.add.at(bests, row[found], best[at[found]].astype(np.int64))
            np.add.at(sums, row[found], n[at[found]])
            ends = np.append(0, np.cumsum(np.bincount(row[~found], minlength=len(batch)))).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs[~found]))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(bests), pa.array(sums), rare], names=schema.names
            )

    # Document ids may repeat, so rows are told apart by a number of their own.
    scored = cut_lineage(
        aligned.mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()), "scored-links"
    )
    rest = (
        scored.select("_row", F.explode("rare").alias("pair"))
        .join(counts, "pair")
        .groupBy("_row")
        .agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_sum"))
    )
    return scored.join(rest, "_row", "left").select(
        *kept,
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's numbers of tokens, groups and links, how common its links are in
    all documents, and a digest of its groups."""
    aligned = align_tokens(read_table(spark, folder, "documents"), default_vocabularies())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = cut_lineage(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return score_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
