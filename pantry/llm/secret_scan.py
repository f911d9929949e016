"""Finds secrets in every version of every file, and scans each content only once.

A ledger on shared storage records which content was scanned by which version of which
rule, and what was found. Contents are addressed by their digest, so a file that is
copied or reverted needs no new scan. A run scans only the pairs of content and rule
version that the ledger lacks, appends them, and joins the findings back to all paths.

A run that is stopped appends nothing; the next one scans the same pairs again.

Rules find the leftmost spans that do not overlap, in code points, the end exclusive.
Null text counts as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.batches import small_batches
from pantry.session import cut_lineage, path_exists, scratch_dir
from pantry.sources.tables import read_table
from pantry.sources.versioned import list_dirs, write_version


@dataclass(frozen=True)
class Rule:
    """``group`` of each match must have ``least`` characters; shorter ones are dropped.
    A changed rule needs a new ``version`` to be applied to known contents."""

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1
    flags: int = re.ASCII


RULES = (
    Rule(
        "assign", 1,
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=8, flags=re.ASCII | re.IGNORECASE,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)
BASE_RULES = ("assign", "access", "hex")
_FINDINGS = "blob string, rule string, version int, spans array<struct<start:int,end:int>>"


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """blob, rule, version and spans of all completed runs."""
    runs = [f"{ledger}/{d}" for d in list_dirs(spark, ledger) if d.startswith("version=")]
    done = [r for r in runs if path_exists(spark, f"{r}/_SUCCESS")]
    return spark.read.schema(_FINDINGS).parquet(*done) if done else spark.createDataFrame([], _FINDINGS)


def scan_versions(
    versions: DataFrame, ledger: str, text: str = "text", id_col: str = "doc_id", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Each row's id with its secrets: an array of (start, end, rule), by position.

    ``versions`` has one row for each historical version of each file. Ids may repeat or
    be null; each row gets the secrets of its own text.
    """
    spark = versions.sparkSession
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    paths = cut_lineage(versions.select(F.col(id_col).alias("id"), blob.alias("blob")), "blobs")
    current = spark.createDataFrame([(i, r.name, r.version) for i, r in enumerate(rules)], "at int, rule string, version int")
    current = F.broadcast(current)
    scanned = read_ledger(spark, ledger).join(current, ["rule", "version"]).groupBy("blob").agg(F.collect_set("at").alias("done"))
    everything = F.lit(list(range(len(rules))))
    todo = (
        paths.groupBy("blob")
        .agg(F.min("id").alias("id"))
        .join(scanned, "blob", "left")
        .withColumn("todo", F.array_except(everything, F.coalesce("done", F.array().cast("array<int>"))))
        .filter(F.size("todo") > 0)
        .select("id", "blob", "todo")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(r.pattern, r.flags) for r in rules]
        for batch in small_batches(batches):
            rows = []
            for name, body, wanted in zip(*(batch.column(c).to_pylist() for c in ("blob", "text", "todo"))):
                for i in wanted:
                    rule = rules[i]
                    spans = [
                        {"start": m.start(), "end": m.end()}
                        for m in compiled[i].finditer(body or "")
                        if m.end(rule.group) - m.start(rule.group) >= rule.least
                    ]
                    rows.append({"blob": name, "rule": rule.name, "version": rule.version, "spans": spans})
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    unseen = cut_lineage(todo, "unseen-blobs").alias("unseen")
    contents = versions.select(F.col(id_col).alias("id"), F.col(text).alias("text"), blob.alias("blob")).alias("version")
    # The content is compared too, since an id may stand for several texts or be null.
    same = F.col("version.id").eqNullSafe(F.col("unseen.id")) & (F.col("version.blob") == F.col("unseen.blob"))
    write_version(contents.join(unseen, same).select("unseen.blob", "text", "todo").mapInArrow(scan, _FINDINGS), ledger)

    found = (
        read_ledger(spark, ledger)
        .filter(F.size("spans") > 0)
        .join(current, ["rule", "version"])
        .distinct()
        .groupBy("blob")
        .agg(F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(s["start"], s["end"], F.col("at"))))).alias("spans"))
    )
    names = F.lit([r.name for r in rules])
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["at"].alias("at"), s["end"].alias("end"))))
    named = F.transform(
        ordered,
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["at"]).alias("rule")),
    )
    return paths.join(found.select("blob", named.alias("secrets")), "blob", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("secrets", F.array().cast("array<struct<start:int,end:int,rule:string>>")).alias("secrets"),
    )


_ARROW = pa.schema(
    [
        ("blob", pa.string()),
        ("rule", pa.string()),
        ("version", pa.int32()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def list_secrets(secrets: Column) -> Column:
    """``rule:start:end`` of each secret, joined by commas."""
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, found with a new ledger."""
    found = scan_versions(read_table(spark, folder, "documents"), scratch_dir(spark, "secret-ledger"))
    secrets = F.col("secrets")
    return found.select(
        "doc_id",
        *(F.size(F.filter(F.transform(secrets, lambda s: s["rule"]), lambda r: r == F.lit(k))).cast("long").alias(f"n_{k}") for k in BASE_RULES),
        F.sha2(list_secrets(F.filter(secrets, lambda s: s["rule"].isin(*BASE_RULES))), 256).alias("base_sha256"),
        list_secrets(secrets).alias("spans"),
    )
