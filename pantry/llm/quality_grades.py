"""Grades documents by an ordinal regression on hashed text.

A cumulative-link model has one weight for each hashed feature, shared by all grades,
and ordered thresholds between neighbouring grades: the chance of a grade above k is
the logistic function of the text's score minus threshold k. It gives the expected
grade and the chance of reaching a grade, by which documents are selected.

Features are the distinct words of a text, its distinct runs of punctuation, and how
many of its words are in capitals. The model is fitted on about ``rows_per_grade``
rated texts of each grade; features of fewer than ``LEAST_TEXTS`` of them are ignored.

Null texts count as empty. Rows with a null grade are not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import small_batches
from pantry.llm.word_hashes import edges_of, hash_spans
from pantry.sources.tables import read_table

#: Rated texts to learn from, about as many for each grade.
ROWS_PER_GRADE = 3000
FEATURE_BITS = 18
LEAST_TEXTS = 5
_STEPS = 200
_SHRINK = 1e-3

_LETTER = np.zeros(256, bool)
_LETTER[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def extract_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The text and the feature of each distinct pair of them, sorted."""
    parts = [b"\n" + (t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"".join(parts) + b"\n", np.uint8)
    upto = np.cumsum([len(p) for p in parts])
    starts, ends = edges_of(_LETTER[data])
    words = hash_spans(_LOWER[data], starts, ends)
    text_of = np.searchsorted(upto, starts, side="right")
    capitals = np.append(0, np.cumsum(_CAPITAL[data]))
    loud = (capitals[ends] - capitals[starts] == ends - starts) & (ends - starts > 1)
    n_loud = np.bincount(text_of[loud], minlength=len(texts))
    # What follows each word, unless it is a lone blank or the end of the text.
    until = np.minimum(np.append(starts[1:], len(data)), upto[text_of])
    marked = (until - ends > 1) | ((until > ends) & (data[np.minimum(ends, len(data) - 1)] != 32))
    marks = hash_spans(data, ends[marked], until[marked])
    some = np.flatnonzero(n_loud)
    feature = np.concatenate([words, marks + np.uint64(1), np.log2(n_loud[some]).astype(np.uint64) << np.uint64(64 - FEATURE_BITS)])
    owner = np.concatenate([text_of, text_of[marked], some])
    pairs = np.unique(owner << FEATURE_BITS | (feature >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@dataclass(frozen=True)
class GradeModel:
    """Weights by feature, and a threshold below each grade but the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, texts: list[str | None]) -> np.ndarray:
        """The chance of each text to reach grade 1, 2, ..."""
        owner, feature = extract_features(texts)
        score = np.bincount(owner, self.weights[feature], len(texts))
        return _logistic(score[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(owner: np.ndarray, feature: np.ndarray, grades: np.ndarray, n_grades: int) -> GradeModel:
    """Maximum likelihood with shrinkage, by Adam over all rows."""
    known = np.bincount(feature, minlength=1 << FEATURE_BITS) >= LEAST_TEXTS
    owner, feature = owner[known[feature]], feature[known[feature]]
    rows, n = np.arange(len(grades)), max(1, len(grades))
    # Thresholds are a first one and the logarithms of the gaps above it.
    params = np.zeros((1 << FEATURE_BITS) + n_grades - 1)
    cut = 1 << FEATURE_BITS
    params[cut] = -1
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        gaps = np.exp(params[cut + 1 :])
        thresholds = params[cut] + np.append(0, np.cumsum(gaps))
        score = np.bincount(owner, params[feature], len(grades))
        reach = np.ones((len(grades), n_grades + 1))
        reach[:, 1:-1] = _logistic(score[:, None] - thresholds)
        reach[:, -1] = 0
        low, high = reach[rows, grades], reach[rows, grades + 1]
        likely = np.maximum(low - high, 1e-9)
        d_low, d_high = low * (1 - low) / likely, high * (1 - high) / likely
        slope = (d_high - d_low) / n
        by_threshold = (np.bincount(grades, d_low, n_grades)[1:] - np.bincount(grades + 1, d_high, n_grades + 1)[1:-1]) / n
        gradient = np.concatenate(
            [
                np.bincount(feature, slope[owner], cut) + _SHRINK * params[:cut],
                [by_threshold.sum()],
                np.cumsum(by_threshold[:0:-1])[::-1] * gaps,
            ]
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        params -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return GradeModel(params[:cut].astype(np.float32), params[cut] + np.append(0, np.cumsum(np.exp(params[cut + 1 :]))))


def learn(docs: DataFrame, ratings: DataFrame, rows_per_grade: int = ROWS_PER_GRADE, text: str = "text", id_col: str = "doc_id") -> GradeModel:
    """Fits a model on ``docs`` that ``ratings`` (id, grade from 0) rate.

    Only the sampled ids, a bounded number, are sent to the tasks that read the texts.
    """
    rated = ratings.select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade")).dropna()
    sizes = {r["grade"]: r["count"] for r in rated.groupBy("grade").count().collect()}
    n_grades = max([1, *sizes]) + 1
    share = F.lit(0.0)
    for grade, size in sizes.items():
        share = F.when(F.col("grade") == grade, rows_per_grade / size).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit("sample")), 11) / 2.0**53
    sample = F.broadcast(rated.filter(draw < share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            owner, feature = extract_features(batch.column("text").to_pylist())
            offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=batch.num_rows))).astype(np.int32)
            features = pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("grade"), features], names=["id", "grade", "features"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
        .join(sample, "id")
        .mapInArrow(run, f"id {id_type}, grade int, features array<int>")
        .toArrow()
        .sort_by("id")
        .combine_chunks()
    )
    lists = [x.as_py() for x in rows["features"]]
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    feature = np.concatenate([np.zeros(0, np.int64), *[np.array(x, np.int64) for x in lists]])
    return fit(owner, feature, rows["grade"].to_numpy().astype(np.int64), n_grades)


def grade(docs: DataFrame, model: GradeModel, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The id, expected_grade and reach (the chances to reach grade 1, 2, ...) of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            reach = shared.value.reach(batch.column("text").to_pylist())
            offsets = pa.array(np.arange(len(reach) + 1, dtype=np.int32) * reach.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(reach.sum(axis=1)), pa.ListArray.from_arrays(offsets, pa.array(reach.ravel()))],
                names=["id", "expected_grade", "reach"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
        .mapInArrow(run, f"id {id_type}, expected_grade double, reach array<double>")
        .withColumnRenamed("id", id_col)
    )


def rate_labels(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for toxic, 1 for poor, 2 for good documents."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document, and whether to keep it as a good one."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs, rate_labels(read_table(spark, folder, "labels")))
    good = F.element_at("reach", -1)
    return grade(docs, model).select(
        "doc_id", "expected_grade", good.alias("good_chance"), (good >= 0.5).alias("keep")
    )
