"""Exact deduplication through an extendible-hash index kept on shared files.

Two texts are equal when they are identical after each run of white space
(blank, tab, line feed, vertical tab, form feed, carriage return) is replaced by
one blank. The row with the smallest id stays.

1. Rows with equal text meet by their 64-bit key and their bytes: the engine's
   hash aggregation compares the texts themselves, so two texts whose keys
   collide stay apart. Copies are combined before the shuffle, so a text that a
   third of all rows share moves once per map task.
2. The distinct texts are indexed by the leading bits of their keys. The
   directory doubles as long as a bucket holds more entries than its capacity;
   only overfull buckets are split. It stays a table and never visits the driver.
3. Owner tasks each write one range of buckets to the shared folder and link the
   entries whose keys collide into a chain.
4. Every row looks its text up in the index by key and digest.

Null text counts as empty, and all empty texts are copies of one another. Rows
with a null id are kept apart from the choice of the row that stays unless all
copies have one. An empty table gives an empty result. Other columns of the
input play no part, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.session import cut_lineage
from pantry.sources.tables import read_table

#: Entries (distinct texts) that a bucket may hold before it is split.
BUCKET_CAPACITY = 10_000
#: Directory bits counted at once; a bucket at this depth is never split further.
MAX_DEPTH = 20

# Everything but a lone blank: the same result as replacing each run by one
# blank, with far fewer replacements.
_WHITE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalise_space(text: Column) -> Column:
    """``text`` with each run of white space replaced by one blank; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _WHITE_SPACE, " ")


def split_directory(
    keys: DataFrame, capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """The directory of an extendible-hash index over the column ``key``.

    One row per slot of ``max_depth`` leading key bits in use: slot, depth (the
    bits that its bucket is told apart by) and bucket (the first slot of the
    bucket). A bucket is split, and its depth raised by one bit, while it holds
    more than ``capacity`` entries.
    """
    slots = keys.groupBy(_slot(F.col("key"), max_depth).alias("slot")).agg(
        F.count(F.lit(1)).alias("n")
    )
    levels = slots.select(
        "slot", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth")
    ).withColumn("bucket", _first_slot("slot", "depth", max_depth))
    fitting = (
        levels.groupBy("depth", "bucket")
        .agg(F.sum("n").alias("n"))
        .filter((F.col("n") <= capacity) | (F.col("depth") == max_depth))
        .select("depth", "bucket")
    )
    return (
        levels.select("slot", "depth", "bucket")
        .join(fitting, ["depth", "bucket"])
        .groupBy("slot")
        .agg(F.min("depth").alias("depth"))
        .withColumn("bucket", _first_slot("slot", "depth", max_depth))
    )


def _slot(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def _first_slot(slot: str, depth: str, bits: int) -> Column:
    return F.expr(f"shiftleft(shiftright({slot}, {bits} - {depth}), {bits} - {depth})")


def build_index(
    docs: DataFrame,
    text: str = "text",
    id_col: str = "doc_id",
    capacity: int = BUCKET_CAPACITY,
    key_bits: int = 64,
) -> DataFrame:
    """Writes the index of all distinct texts to the shared folder and reads it back.

    Columns: bucket, depth, key, chain (0 for the first entry of a key, 1 for the
    next text whose key collides with it, ...), text_sha256, keep_id, group_size.
    Fewer ``key_bits`` make keys collide more often.
    """
    body = normalise_space(F.col(text))
    entries = cut_lineage(
        docs.select(F.col(id_col).alias("id"), body.alias("body"))
        .withColumn("key", _key("body", key_bits))
        .groupBy("key", "body")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "distinct-texts",
    )
    directory = split_directory(entries, capacity)
    owned = (
        entries.withColumn("slot", _slot(F.col("key"), MAX_DEPTH))
        .join(directory, "slot")
        .drop("slot")
        .repartitionByRange("bucket", "key")
    )
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    return cut_lineage(owned.withColumn("chain", F.row_number().over(chain) - 1), "text-index")


def _key(body: str, bits: int) -> Column:
    # The leading bits choose the bucket, so a shortened key keeps those.
    key = F.xxhash64(body)
    return key if bits == 64 else F.shiftleft(F.shiftrightunsigned(key, 64 - bits), 64 - bits)


def find_copies(
    docs: DataFrame,
    text: str = "text",
    id_col: str = "doc_id",
    capacity: int = BUCKET_CAPACITY,
    key_bits: int = 64,
) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept, text_sha256."""
    index = build_index(docs, text, id_col, capacity, key_bits)
    rows = docs.select(
        F.col(id_col), normalise_space(F.col(text)).alias("body")
    ).select(id_col, _key("body", key_bits).alias("key"), F.sha2("body", 256).alias("text_sha256"))
    return rows.join(
        index.select("key", "text_sha256", "keep_id", "group_size"), ["key", "text_sha256"]
    ).select(
        id_col,
        "keep_id",
        "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with all its columns, one row for each distinct text. Ids are unique."""
    surplus = find_copies(docs, text, id_col).filter(~F.col("kept")).select(id_col)
    return docs.join(cut_lineage(surplus, "surplus-copies"), id_col, "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal document that stays."""
    return find_copies(read_table(spark, folder, "documents"))
