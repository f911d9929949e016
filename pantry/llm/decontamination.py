"""Finds documents that hold benchmark questions, also with other numbers and names.

Texts are turned into templates: numbers, units and names (capitalised words inside a
sentence) become typed placeholders, other words stay, in lower case. Windows of eight
template words, and of the eight words themselves in lower case, are joined by hash with
those of the benchmark: the first find copies with other values, the second copies in
other letter case, where names cannot be told from other words. A document is looked at
every fourth word, which finds every common passage of eleven words. Each hit aligns the
document with an item; then some stretch of ``RUN`` words must

* have equal words or equal template words, and
* fill the placeholders consistently: one value in the item always stands for one value
  in the document, and the other way round.

What surrounds the stretch does not matter, so one changed value does not hide a copy.

Both a copied question and one with replaced values pass; texts that merely share a
form do not. Template windows with fewer than four plain words are too common to look
for; such passages are found by their own words.

Items shorter than ``RUN`` words must be held whole, those under eleven words also with
their own values. Items of one or two words, such as "Yes", say nothing inside a sentence:
they only count where they fill a whole line or sentence.

Null texts and items without words hold nothing and are in nothing. An empty benchmark
leaves all documents clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.session import cut_lineage
from pantry.sources.tables import read_table

#: Consecutive template words that a document shares with an item.
RUN = 13
WINDOW = 8
STEP = 4
PLAIN_WORDS = 4
#: The shortest passage that always has a whole window at one of every ``STEP`` words.
SURE = WINDOW + STEP - 1
#: Words from which an item counts anywhere in a text.
TELLING = 3
#: Words of a document whose hits with one item are compared together.
STRETCH = 10_000
#: Benchmark windows (about 30 bytes each) up to which they are sent to all tasks.
BROADCAST_WINDOWS = 1_000_000

NUMBER, NAME, UNIT = "#", "@", "~"
UNITS = (
    "kg km cm mm ml lb lbs oz ft mph kmh percent dollars dollar euros euro cents pounds miles mile "
    "meters metres kilometers kilometres grams kilograms liters litres hours hour minutes minute seconds"
).split()
# Put before a capitalised word inside a sentence: such words are names.
_MARK = "\ue000"
_NAME_START = r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;:)](?:\x20|\r?\n))"
_LINE_END, _SENTENCE_END = r"[\r\n]+", r"[\r\n]+|(?<=[.!?])\s+"
_WORD = rf"{_MARK}?\p{{L}}+|\p{{N}}+(?:[.,]\p{{N}}+)*|[%$€£]"


def split_words(text: Column) -> Column:
    """Words, numbers and currency or percent signs of ``text``, in order; names are marked."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), _NAME_START, _MARK)
    return F.regexp_extract_all(marked, F.lit(_WORD), F.lit(0))


def plain_word(word: Column) -> Column:
    """``word`` in lower case, whether it is a name or not."""
    return F.lower(F.translate(word, _MARK, ""))


def template(word: Column) -> Column:
    """The typed placeholder of ``word``, or the word itself in lower case."""
    return (
        F.when(word.between("0", "9~"), NUMBER)
        .when(F.startswith(word, F.lit(_MARK)), NAME)
        .when(word.isin(*UNITS, "%", "$", "€", "£"), UNIT)
        .otherwise(F.lower(word))
    )


def _windows(words: str, step: int, width: int | Column = WINDOW) -> Column:
    """(at, key) of the windows that start at every ``step``-th word, at from 1."""
    last = F.size(words) - width + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i, width)).alias("key"))
    )


def _short_lines(text: Column) -> Column:
    """The words of each line and sentence of ``text`` that has fewer than ``TELLING``."""
    parts = F.array_union(F.split(text, _LINE_END), F.split(text, _SENTENCE_END))
    words = F.transform(parts, lambda p: F.transform(F.regexp_extract_all(p, F.lit(_WORD), F.lit(0)), plain_word))
    return F.array_distinct(F.filter(words, lambda w: F.size(w).between(1, TELLING - 1)))


def _forms(marked: str) -> list[Column]:
    return [F.transform(marked, plain_word).alias("words"), F.transform(marked, template).alias("templates")]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, run: int = RUN, text: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """One row for each document that holds an item: its id, items (their ids in order)
    and verbatim (whether a stretch of ``run`` words of one of them has its own values).

    ``benchmark``: item_id, text.
    """
    items = cut_lineage(
        benchmark.select("item_id", split_words(F.col("text")).alias("marked"))
        .filter(F.size("marked") > 0)
        .select("item_id", *_forms("marked")),
        "benchmark-items",
    )
    length = F.size("words")
    lengths = [r["n"] for r in items.select(length.alias("n")).filter(F.col("n") < SURE).distinct().collect()]
    telling = F.filter(
        _windows("templates", 1),
        lambda w: F.size(F.filter(F.slice("templates", w["at"], WINDOW), lambda t: ~t.isin(NUMBER, NAME, UNIT)))
        >= PLAIN_WORDS,
    )
    searched = F.when(length < SURE, _windows("words", 1, length)).otherwise(F.concat(telling, _windows("words", 1)))
    keys = cut_lineage(
        items.filter(length >= TELLING)
        .select("item_id", (length < SURE).alias("whole"), F.explode(searched).alias("w"))
        .select(F.col("w.key").alias("key"), "item_id", "whole", F.col("w.at").alias("item_at"))
        .distinct(),
        "benchmark-windows",
    )
    small = keys.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    probes = [_windows("templates", STEP), _windows("words", STEP), *(_windows("words", 1, n) for n in lengths if n >= TELLING)]
    seen = (
        texts.select("id", split_words(F.col("text")).alias("marked"))
        .select("id", *_forms("marked"))
        .select("id", F.explode(F.concat(*probes)).alias("w"))
        .select("id", F.col("w.at").alias("at"), F.col("w.key").alias("key"))
    )
    # One place is enough for an item that is held whole.
    shift = F.col("at") - F.col("item_at")
    hits = cut_lineage(
        seen.join(F.broadcast(keys) if small else keys, "key")
        .groupBy("id", "item_id", F.when(~F.col("whole"), F.floor(shift / STRETCH)).alias("place"))
        .agg(F.collect_set(F.when(~F.col("whole"), shift)).alias("shifts"), F.min(shift).alias("first"))
        .select("id", "item_id", F.when(F.size("shifts") > 0, F.col("shifts")).otherwise(F.array("first")).alias("shifts")),
        "benchmark-hits",
    )
    # A text is split once for all places of a stretch; each place goes on with its own words.
    held = F.transform(
        "shifts",
        lambda s: F.struct(s.alias("shift"), F.slice("said", F.greatest(s, F.lit(0)) + 1, length).alias("said")),
    )
    aligned = (
        hits.join(texts, "id")
        .select("id", "item_id", "shifts", split_words(F.col("text")).alias("said"))
        .join(F.broadcast(items) if small else items, "item_id")
        .select("id", "item_id", "words", "templates", F.explode(held).alias("hit"))
        .select("id", "item_id", "words", "templates", "hit.*")
        .select("id", "item_id", _stretches(_align("said", "words", "templates", "shift"), F.least(F.lit(run), length)).alias("found"))
        .filter(F.size("found") > 0)
        .select("id", "item_id", F.exists("found", lambda s: F.forall(s, lambda p: p["said"] == p["asked"])).alias("verbatim"))
    )
    if any(n < TELLING for n in lengths):
        lines = texts.select("id", F.explode(_short_lines(F.col("text"))).alias("words"))
        filled = lines.join(items.filter(length < TELLING).select("item_id", "words"), "words")
        aligned = aligned.unionAll(filled.select("id", "item_id", F.lit(True)))
    return (
        aligned.groupBy("id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"), F.max("verbatim").alias("verbatim"))
        .withColumnRenamed("id", id_col)
    )


def _align(said: str, asked: str, templates: str, shift: str) -> Column:
    """Pairs of words that meet when the item starts ``shift`` words into the document;
    ``said`` are the document's words from there on."""
    skip = F.greatest(-F.col(shift), F.lit(0))
    length = F.least(F.size(said), F.size(asked) - skip)
    mine = F.slice(said, 1, length)
    theirs = F.slice(F.arrays_zip(F.col(asked).alias("word"), F.col(templates).alias("template")), skip + 1, length)
    return F.zip_with(
        mine,
        theirs,
        lambda a, b: F.struct(
            plain_word(a).alias("said"),
            b["word"].alias("asked"),
            ((template(a) == b["template"]) | (plain_word(a) == b["word"])).alias("same"),
            b["template"].isin(NUMBER, NAME, UNIT).alias("slot"),
        ),
    )


def _stretches(pairs: Column, run: Column) -> Column:
    """The slots of each stretch of ``run`` pairs that are all ``same`` and have consistent slots."""
    last = F.size(pairs) - run + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    alike = F.filter(
        F.transform(starts, lambda i: F.slice(pairs, i, run)), lambda s: F.forall(s, lambda p: p["same"])
    )
    slots = F.transform(
        alike,
        lambda s: F.array_distinct(
            F.transform(F.filter(s, lambda p: p["slot"]), lambda p: F.struct(p["said"], p["asked"]))
        ),
    )
    return F.filter(
        slots,
        lambda s: (F.size(F.array_distinct(s["said"])) == F.size(s))
        & (F.size(F.array_distinct(s["asked"])) == F.size(s)),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    found = cut_lineage(find_contamination(docs, benchmark, text=text, id_col=id_col).select(id_col), "contaminated")
    return docs.join(found, id_col, "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items it holds."""
    docs = read_table(spark, folder, "documents")
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
        F.coalesce("verbatim", F.lit(False)).alias("verbatim"),
    )
