"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
forward pass over all segmentations of a word sums their probabilities, so no single
segmentation decides. A text's language is the one under which its words are most
likely.

Piece probabilities are learnt by expectation maximisation from the word counts of a
sample of about ``rows_per_language`` labelled texts of each language.

Only letters count, in lower case. Null texts and texts without letters are ``und``
with a score of 0. Rows with a null language are not learnt from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import small_batches
from pantry.llm.piece_lattice import SPACE, Lattice, Pieces
from pantry.session import cut_lineage
from pantry.sources.tables import read_table

UNKNOWN = "und"
#: Labelled texts to learn from, about as many for each language.
ROWS_PER_LANGUAGE = 2000
ROUNDS = 3
_SMOOTHING = 0.1
#: A text is foreign when its letters' log-likelihood is so many times the usual one of its
#: best language. Most texts in a language left out of a model had over 2 times, known ones up to 1.5.
FOREIGN = 1.75
#: Letters of the usual likelihood added to each text, since chance decides in short ones.
USUAL_LETTERS = 10
_LETTERS = re.compile(r"[^\W\d_]+")
#: Bytes of text scored at once; the lattice of their words takes a hundred times as much.
_SCORED_BYTES = 1_000_000
#: Words whose scores a worker keeps.
_KEPT_WORDS = 400_000


@dataclass(frozen=True)
class LanguageModel:
    """``log_p``: a row for each piece and a last one for characters without a piece, a
    column for each language."""

    languages: list[str]
    log_p: np.ndarray
    pieces: Pieces

    def edge_log_p(self, lattice: Lattice) -> np.ndarray:
        return self.log_p[np.minimum(lattice.symbol, len(self.log_p) - 1)]

    def score_words(self, words: list[str]) -> np.ndarray:
        """The log-likelihood of each word under each language."""
        lattice = Lattice([SPACE + w for w in words], self.pieces)
        return lattice.forward(self.edge_log_p(lattice))[lattice.last]


def learn(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE,
    rounds: int = ROUNDS,
    pieces: Pieces | None = None,
) -> LanguageModel:
    """Learns a model from ``labelled``; the sample depends on the texts alone."""
    pieces = pieces or Pieces.load()
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((len(pieces.values) + 1, 0)), pieces)
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, rows_per_language / sizes[name]).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64("text", F.lit("sample")), 11) / 2.0**53
    counts = cut_lineage(
        rows.filter(draw < share)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n")),
        "language-words",
    )
    size = len(pieces.values) + 1
    model = LanguageModel(languages, np.full((size, len(languages)), -np.log(size)), pieces)
    for _ in range(rounds):
        used = _expected_pieces(counts, model)
        total = used + _SMOOTHING
        model = replace(model, log_p=np.log(total / total.sum(axis=0)))
    return model


def _expected_pieces(counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """How often each language uses each piece, over all segmentations of its words."""
    spark = counts.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        used = np.zeros(known.log_p.shape)
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            words = np.array(batch.column("word").to_pylist(), object)
            times = batch.column("n").to_numpy()
            for k, name in enumerate(known.languages):
                own = languages == name
                if own.any():
                    lattice = Lattice([SPACE + w for w in words[own]], known.pieces)
                    log_p = known.edge_log_p(lattice)[:, [k]]
                    ahead, behind = lattice.forward(log_p), lattice.backward(log_p)
                    word = np.searchsorted(lattice.last, lattice.node)
                    through = ahead[lattice.before] + log_p + behind[lattice.node] - ahead[lattice.last][word]
                    symbol = np.minimum(lattice.symbol, len(used) - 1)
                    used[:, k] += np.bincount(symbol, np.exp(through[:, 0]) * times[own][word], len(used))
        piece, language = np.nonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(piece), pa.array(language), pa.array(used[piece, language])], names=["piece", "lang", "n"]
        )

    # At most one row for each piece and language comes back.
    rows = counts.mapInArrow(run, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
    used = np.zeros(model.log_p.shape)
    used[rows["piece"], rows["lang"]] = rows["n"]
    return used


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The id, lang_pred and score of each row. The score is the language's probability
    given the text's average word, 0 for ``und``."""
    return _scored(docs, model, text, id_col).select(id_col, "lang_pred", "score")


def _scored(docs: DataFrame, model: LanguageModel, text: str, id_col: str) -> DataFrame:
    """``identify`` with letters, how many the text has, and fit, the log-likelihood of a
    letter under the text's language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        seen: dict[str, int] = {}
        scores = np.zeros((0, len(known.languages)))
        for batch in small_batches(batches, most=_SCORED_BYTES):
            if len(seen) > _KEPT_WORDS:
                seen, scores = {}, scores[:0]
            best = np.full(batch.num_rows, len(known.languages))
            sure = np.zeros(batch.num_rows)
            fit = np.zeros(batch.num_rows)
            letters = np.zeros(batch.num_rows, np.int64)
            at = []
            for i, t in enumerate(batch.column("text").to_pylist()):
                words = _LETTERS.findall((t or "").lower())
                if not any(c.isalpha() for w in words for c in w):
                    words = []
                letters[i] = sum(map(len, words))
                at.append([seen.setdefault(w, len(seen)) for w in words])
            new = list(seen)[len(scores) :]
            if new and known.languages:
                scores = np.concatenate([scores, known.score_words(new)])
            for i, own in enumerate(at):
                if own and known.languages:
                    mean = scores[own].mean(axis=0)
                    best[i] = mean.argmax()
                    sure[i] = 1 / np.exp(mean - mean.max()).sum()
                    fit[i] = mean.max() * len(own) / letters[i]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names[best], pa.string()), pa.array(sure), pa.array(letters), pa.array(fit)],
                names=["id", "lang_pred", "score", "letters", "fit"],
            )

    return (
        docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
        .mapInArrow(run, f"id {id_type}, lang_pred string, score double, letters long, fit double")
        .withColumnRenamed("id", id_col)
    )


def drop_unknown(docs: DataFrame, text: str = "text", language: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with all its columns, without texts that are in none of the languages that
    it labels: those without letters, and unlabelled ones that are far less likely under
    every language than its labelled texts. Without labels all texts with letters stay."""
    model = learn(docs, text, language)
    if not model.languages:
        return docs.filter(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.col(language).alias("label")).alias("row"), F.col(text).alias("text"))
    scored = cut_lineage(_scored(rows, model, "text", "row").select("row.*", "lang_pred", "letters", "fit"), "language-fit")
    usual = scored.filter(F.col("label") == F.col("lang_pred")).groupBy("lang_pred").agg(F.percentile_approx("fit", 0.5).alias("usual"))
    fit = (F.col("fit") * F.col("letters") + F.col("usual") * USUAL_LETTERS) / (F.col("letters") + USUAL_LETTERS)
    foreign = F.col("label").isNull() & (fit < FOREIGN * F.col("usual"))
    unknown = cut_lineage(
        scored.join(F.broadcast(usual), "lang_pred", "left")
        .filter((F.col("lang_pred") == UNKNOWN) | foreign)
        .select(F.col("id").alias(id_col)),
        "no-language",
    )
    return docs.join(unknown, id_col, "left_anti").select(docs.columns)


def held_out_fold(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is never learnt from."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs.filter(~held_out_fold()))
    return identify(docs, model).select("doc_id", held_out_fold().alias("held_out"), "lang_pred", "score")
