"""Token ids of whole corpora in compact files.

Texts are encoded once. Ids are then numbered by how often the corpus uses them, so
that the common ones are below 256 and take one byte. A document's ids are written as
two byte strings: ``data`` has the 1 to 4 bytes of each id, lowest first, and
``control`` has their lengths, 2 bits each and four to a byte. A decoder looks up a
control byte in a table and gets four lengths at once.

A folder of token files holds ``documents`` (doc_id, n_tokens, control, data, and the ids
before the document in its file; numbered files and their rows ascend by id) and ``ranks`` (the token ids by rank). Both are written
by the cluster's own file committer, so a lost executor leaves no partial file.

Each document ends with the id ``end``. Null text counts as empty. Strings of special
tokens inside texts are ordinary text. Document ids are unique.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pantry.llm.batches import small_batches, without_cycle_search
from pantry.session import scratch_dir
from pantry.sources.tables import read_table

#: Words whose ids a worker keeps from batch to batch and from task to task.
_KEPT_WORDS = 1_000_000
_UNEVEN = re.compile(r" \s| $")
_WORD_START = re.compile(r" (?=\S)")
#: Latin letters end before this character; a run of them is one word to the tokenizer.
_LATIN_END = "\u0250"
_MARKS = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"
#: The four lengths that each control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def default_tokenizer() -> str:
    """The tokenizer file byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable Latin-1
    characters for themselves, the others by characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def split_words(text: str) -> list[str]:
    """``text`` cut at each blank that a word follows, without those blanks. A byte-level
    tokenizer never joins characters across such a place, so each part can be encoded by
    itself, all but the first with a blank before it."""
    return _WORD_START.split(text) if _UNEVEN.search(text) else text.split(" ")


class WordIds(dict):
    """The token ids, as bytes, of words that follow ``blank``; encoded when first asked
    for. Line feeds and punctuation after a word are tokens of their own."""

    def __init__(self, tokenizer: Tokenizer, blank: str = "", bare: WordIds | None = None):
        self.tokenizer, self.blank, self.bare = tokenizer, blank, self if bare is None else bare
        self.merge, self.shown = tokenizer.model.tokenize, {b: c for c, b in byte_alphabet().items()}

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if word.isalpha() and max(word) < _LATIN_END:
            # One word: its bytes go straight to merging, without being split first.
            shown = (self.blank + word).encode().decode("latin-1").translate(self.shown)
            ids = array("I", [t.id for t in self.merge(shown)]).tobytes()
        elif stem != word and stem[-1:].isalpha():
            ids = self[stem] + self.bare[word[len(stem) :]]
        elif "\n" in word and _even_lines(lines := word.split("\n")):
            feed = self.bare["\n"]
            ids = self[lines[0]] + b"".join([feed + self.bare[x] for x in lines[1:]])
        else:
            ids = array("I", self.tokenizer.encode(self.blank + word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


def _even_lines(lines: list[str]) -> bool:
    """Whether each line feed stands between two characters that are not white space."""
    return len(lines) > 1 and all(x and not x[0].isspace() and not x[-1].isspace() for x in lines)


_known: dict[int, tuple[WordIds, WordIds]] = {}


def _word_ids(tokenizer: str) -> tuple[WordIds, WordIds]:
    """For a tokenizer's definition, the ids of first and of later words; this process
    keeps them for its next tasks."""
    key = hash(tokenizer)
    if key not in _known or sum(map(len, _known[key])) > _KEPT_WORDS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cluster hands out the cores
        model = Tokenizer.from_str(tokenizer)
        model.encode_special_tokens = True
        first = WordIds(model)
        _known.clear()
        _known[key] = first, WordIds(model, " ", first)
    return _known[key]


@without_cycle_search()
def encode_texts(texts: list[str | None], tokenizer: str) -> list[bytes]:
    """The token ids of each text as little-endian unsigned 32-bit integers."""
    first, later = _word_ids(tokenizer)
    out = []
    for text in texts:
        words = split_words(text or "")
        out.append(first[words[0]] + b"".join(map(later.__getitem__, words[1:])))
    return out


def encode(docs: DataFrame, tokenizer: str, end: int, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """doc_id and ids, the token ids as little-endian unsigned 32-bit integers."""
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = [x + last for x in encode_texts(batch.column("text").to_pylist(), shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, ids binary"
    )


def rank_tokens(encoded: DataFrame) -> DataFrame:
    """token, n and rank for each id in use, the most frequent first, ties by id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(0, np.int64)
        for batch in small_batches(batches, "ids"):
            more = np.bincount(_flat(batch.column("ids"), "<u4")[0], minlength=len(used))
            more[: len(used)] += used
            used = more
        token = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(used[token])], names=["token", "n"])

    counts = encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # One row for each token in use: bounded by the vocabulary.
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "token")) - 1)


def _flat(column: pa.BinaryArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of byte strings in turn, and how many each string has."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.frombuffer(data.tobytes(), kind), np.diff(offsets) // np.dtype(kind).itemsize


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _quads(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The control bytes of each text, and each value's place among their 2-bit codes."""
    quads = -(-counts // 4)
    skipped = 4 * (np.cumsum(quads) - quads) - (np.cumsum(counts) - counts)
    return quads, np.arange(counts.sum()) + np.repeat(skipped, counts)


def pack(values: np.ndarray, counts: np.ndarray) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """The control and data bytes of texts with ``counts`` of the ``values`` each."""
    length = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads, place = _quads(counts)
    codes = np.zeros(4 * quads.sum(), np.uint8)
    codes[place] = length - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    end = np.append(0, np.cumsum(length))
    data = np.empty(end[-1], np.uint8)
    for k in range(length.max(initial=0)):
        own = np.flatnonzero(length > k)
        data[end[own] + k] = values[own] >> 8 * k & 0xFF
    return _strings(control, quads), _strings(data, np.diff(end[np.append(0, np.cumsum(counts))]))


def unpack(control: pa.BinaryArray, data: pa.BinaryArray, counts: np.ndarray) -> np.ndarray:
    """The values that ``pack`` wrote, of all texts in turn."""
    length = _LENGTHS[_flat(control, "u1")[0]].ravel()[_quads(counts)[1]]
    start = np.cumsum(length) - length
    stored = _flat(data, "u1")[0]
    values = stored[start].astype(np.int64)
    for k in range(1, length.max(initial=0)):
        own = np.flatnonzero(length > k)
        values[own] |= stored[start[own] + k].astype(np.int64) << 8 * k
    return values


def write_token_files(encoded: DataFrame, path: str) -> None:
    """Writes ``encoded`` (doc_id, ids) as a new folder of token files, one for each range
    of document ids."""
    spark = encoded.sparkSession
    rank_tokens(encoded).sort("rank").coalesce(1).write.parquet(f"{path}/ranks")
    shared = spark.sparkContext.broadcast(_read_ranks(spark, path))
    files = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    points = encoded.select(F.percentile_approx("doc_id", [k / files for k in range(1, files)])).first()[0]
    bounds = np.array(points or [], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        rank = np.zeros(tokens.max(initial=0) + 1, np.int64)
        rank[tokens] = np.arange(len(tokens))
        for batch in small_batches(batches, "ids"):
            ids, counts = _flat(batch.column("ids"), "<u4")
            file = np.searchsorted(bounds, batch.column("doc_id").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(file), batch.column("doc_id"), pa.array(counts.astype(np.int64)), *pack(rank[ids], counts)],
                names=["file", "doc_id", "n_tokens", "control", "data"],
            )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds how many ids come before each document in its file."""
        last, held = -1, 0
        for batch in batches:
            file, counts = batch.column("file").to_numpy(), batch.column("n_tokens").to_numpy()
            before = np.cumsum(counts) - counts
            for start in np.flatnonzero(np.diff(file, prepend=-1)):
                if file[start] != last:
                    last, held = file[start], 0
                own = slice(start, np.searchsorted(file, last, side="right"))
                before[own] += held - before[start]
                held = before[own][-1] + counts[own][-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], names=[*batch.schema.names, "before"])

    row = "file long, doc_id long, n_tokens long, control binary, data binary"
    (
        encoded.mapInArrow(run, row)
        .repartitionById(files, F.col("file").cast("int"))
        .sortWithinPartitions("file", "doc_id")
        .mapInArrow(number, f"{row}, before long")
        .sortWithinPartitions("file", "doc_id")
        .write.option("compression", "zstd")
        .partitionBy("file")
        .parquet(f"{path}/documents")
    )


def _read_ranks(spark: SparkSession, path: str) -> np.ndarray:
    return spark.read.parquet(f"{path}/ranks").select("rank", "token").toPandas().sort_values("rank")["token"].to_numpy()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of each document."""
    stored = "doc_id long, n_tokens long, control binary, data binary, before long, file long"
    docs = spark.read.schema(stored).parquet(f"{path}/documents")
    # One row for each file.
    upto = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = docs.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("offset")
    )
    shared = spark.sparkContext.broadcast(_read_ranks(spark, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value.astype("<u4")
        for batch in small_batches(batches, "data"):
            counts = batch.column("n_tokens").to_numpy()
            ids = tokens[unpack(batch.column("control"), batch.column("data"), counts)]
            columns = [batch.column(c) for c in ("doc_id", "file", "before", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*columns, _strings(ids, 4 * counts)], names=["doc_id", "file", "before", "n_tokens", "ids"]
            )

    decoded = docs.mapInArrow(run, "doc_id long, file long, before long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def document_tokens(spark: SparkSession, folder: str, end: int = 2) -> DataFrame:
    """Writes every document's token ids to files and describes what is read back."""
    path = scratch_dir(spark, "token-files")
    docs = read_table(spark, folder, "documents")
    encode(docs, default_tokenizer(), end).write.option("compression", "zstd").parquet(f"{path}/unranked")
    write_token_files(spark.read.parquet(f"{path}/unranked"), path)
    back = read_token_files(spark, path)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
