"""Incremental catalogue jobs with Structured Streaming.

The raw export arrives as Parquet files in a folder; each job reads it as a
stream and keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off without losing or repeating rows.

* ``stream_clean_catalogue`` cleans rows as they arrive. Exact duplicates are
  dropped across the whole stream by a keyed state store (one entry per
  distinct clean row, partitioned by the row's hash), and the clean rows are
  appended to a Parquet table through the exactly-once file sink.
* ``stream_rejects_by_reason`` keeps running counts of rejected rows per
  reason. Row rules are stateless; the duplicate test uses the same keyed
  deduplication. Each micro-batch writes its own counts partition, replacing
  it when a batch is replayed after a failure, so counts are never doubled.
* ``merge_catalogue_updates`` upserts clean rows into a current-product table
  keyed by code, keeping the most recently modified version. A batch appends only
  its own newest row per code; readers take the newest row over all batches, so a
  replayed batch is harmless. ``compact_products`` folds the batches into one.

Nothing is ever deleted: replaced bucket versions and replayed attempts stay
on storage for the owner of the table to clean up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.functions.text import is_plain_ascii
from pantry.operators.cleaning import (
    clean_rule,
    dated_versions,
    newest_per_code,
    project_cast,
    round_nutrients,
    row_reject_reason,
)
from pantry.schemas import ASCII_COLUMNS, CATALOGUE_COLUMNS, CATALOGUE_TYPES, DEFAULT_COUNTRY_TAG
from pantry.session import path_exists
from pantry.sources.versioned import list_dirs, new_version_name



def catalogue_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None
) -> DataFrame:
    """The raw export folder as a stream of rows; the schema comes from the
    files already there (every column text)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(source)


def _dedupe_key() -> list[Column]:
    # Float values are normalised (-0.0 becomes 0.0) so that state keys compare
    # values the way batch grouping does.
    keys = []
    for name, dtype in CATALOGUE_TYPES:
        c = F.col(name)
        if isinstance(dtype, T.FloatType):
            c = c + F.lit(0.0).cast("float")
        keys.append(c.alias(f"_k_{name}"))
    return keys


def _run(writer, wait: bool):
    query = writer.start()
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_clean_catalogue(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    tag: str = DEFAULT_COUNTRY_TAG,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Cleans the export incrementally and appends clean rows to ``target``.

    With ``available_now`` the query processes what is in ``source`` and stops;
    otherwise it keeps running and the caller manages the returned query.
    """
    parsed = project_cast(catalogue_stream(spark, source, files_per_trigger))
    keys = [f"_k_{c}" for c in CATALOGUE_COLUMNS]
    clean = (
        parsed.filter(clean_rule(tag))
        .select("*", *_dedupe_key())
        .dropDuplicates(keys)
        .select(*CATALOGUE_COLUMNS)
    )
    writer = (
        round_nutrients(clean)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer, available_now)


# Outcomes counted per batch by the reject counter.
_PASSING = "passing"
_KEPT = "kept"
NON_ASCII = "non_ascii"
DUPLICATE = "duplicate"


def stream_rejects_by_reason(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    tag: str = DEFAULT_COUNTRY_TAG,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Counts rejected rows per reason as the export streams in.

    Two branches of one query read each micro-batch: the row rules give a
    reason or 'passing' per row, and the deduplicated passing rows give 'kept'
    or 'non_ascii'. Per batch, the counts of both are written to
    ``target/batch_id=<n>``; ``reject_counts`` turns them into reasons.
    """
    parsed = project_cast(catalogue_stream(spark, source, files_per_trigger))
    judged = parsed.withColumn("_reason", row_reject_reason(tag))
    rules = judged.select(F.coalesce(F.col("_reason"), F.lit(_PASSING)).alias("outcome"))
    keys = [f"_k_{c}" for c in CATALOGUE_COLUMNS]
    ascii_ok = F.coalesce(_all_ascii(), F.lit(False))
    firsts = (
        judged.filter(F.col("_reason").isNull())
        .select("*", *_dedupe_key())
        .dropDuplicates(keys)
        .select(F.when(ascii_ok, F.lit(_KEPT)).otherwise(F.lit(NON_ASCII)).alias("outcome"))
    )
    outcomes = rules.unionByName(firsts)

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a second attempt; readers count one attempt per batch.
        batch.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.mode(
            "errorifexists"
        ).parquet(f"{target.rstrip('/')}/batch_id={batch_id}/attempt={new_version_name()}")

    writer = (
        outcomes.writeStream.foreachBatch(write_counts)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer, available_now)


def _all_ascii() -> Column:
    conds = [is_plain_ascii(c) for c in ASCII_COLUMNS]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def reject_counts(spark: SparkSession, target: str) -> DataFrame:
    """Running totals per reason from the per-batch counts: reason, rows."""
    counts = spark.read.parquet(target)
    first_attempt = F.min("attempt").over(Window.partitionBy("batch_id"))
    counts = counts.withColumn("_first", first_attempt).filter(F.col("attempt") == F.col("_first"))
    totals = counts.groupBy("outcome").agg(F.sum("rows").alias("rows"))
    pivot = totals.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("rows"))), F.lit(0)).alias(o)
            for o in ["missing", "country", "grade", "range", _PASSING, _KEPT, NON_ASCII]
        ]
    )
    dup = F.col(_PASSING) - F.col(_KEPT) - F.col(NON_ASCII)
    stacked = pivot.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("reason"), F.col(r).cast("bigint").alias("rows"))
                    for r in ["missing", "country", "grade", "range"]
                ],
                F.struct(F.lit(DUPLICATE).alias("reason"), dup.cast("bigint").alias("rows")),
                F.struct(F.lit(NON_ASCII).alias("reason"), F.col(NON_ASCII).cast("bigint").alias("rows")),
            )
        )
    )
    return stacked.filter(F.col("rows") > 0)


_FULL = "full-"


def _committed_writes(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    """(batch, path) of the completed writes that make up the table at ``target``.

    A write is complete once it has its _SUCCESS marker; one that was cut short is
    ignored. Writes before the last full one are covered by it.
    """
    base = target.rstrip("/")
    writes = []
    for batch in list_dirs(spark, base):
        if batch.startswith("batch_id="):
            for attempt in list_dirs(spark, f"{base}/{batch}"):
                path = f"{base}/{batch}/{attempt}"
                if path_exists(spark, f"{path}/_SUCCESS"):
                    writes.append((int(batch.removeprefix("batch_id=")), path))
    full = max((w for w in writes if f"attempt={_FULL}" in w[1]), default=None)
    return [w for w in writes if full is None or w == full or w[0] > full[0]]


def merge_into_current(batch: DataFrame, target: str, batch_id: int) -> None:
    """Adds the newest row per code of ``batch`` (clean rows with last_modified_t) to the
    current-product table at ``target``. Nothing stored is read or written again."""
    newest_per_code(batch).write.parquet(
        f"{target.rstrip('/')}/batch_id={batch_id}/attempt={new_version_name()}"
    )


def compact_products(spark: SparkSession, target: str) -> None:
    """Writes the current products as one full version, so that readers need no earlier
    batch. Run it between runs of the stream."""
    last = max(_committed_writes(spark, target))[0]
    current_products(spark, target).write.parquet(
        f"{target.rstrip('/')}/batch_id={last}/attempt={_FULL}{new_version_name()}"
    )


def merge_catalogue_updates(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    tag: str = DEFAULT_COUNTRY_TAG,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Merges each micro-batch of clean rows into the current-product table.

    A row counts when it passes the cleaning rules and its last_modified_t is
    an integer; an older row never replaces a newer one.
    """
    raw = catalogue_stream(spark, source, files_per_trigger)
    counting = dated_versions(raw, tag)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(batch, target, batch_id)

    writer = (
        counting.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer, available_now)


def current_products(spark: SparkSession, target: str) -> DataFrame:
    """The current-product table: one row per code with its last_modified_t."""
    paths = [path for _, path in _committed_writes(spark, target)]
    return newest_per_code(spark.read.parquet(*paths)).select(*CATALOGUE_COLUMNS, "last_modified_t")
