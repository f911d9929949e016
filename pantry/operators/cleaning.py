"""Cleaning the raw catalogue export.

The raw export holds every column as text. Cleaning parses 20 columns, keeps
rows with all essential values, sold in France, with a valid grade and plausible
values, drops exact duplicates, keeps plain-ASCII text and rounds nutrients.

Plan shape: every row rule is a filter in the scan's stage (parsing and filtering
are fused by whole-stage code generation), then one hash aggregate removes exact
duplicates with a map-side partial aggregate, so copies of a hot row collapse
before the shuffle. Rounding happens after deduplication.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.functions.parsing import parse_code, parse_float, parse_unix_seconds, parse_whole
from pantry.functions.text import is_plain_ascii
from pantry.schemas import (
    ASCII_COLUMNS,
    CATALOGUE_COLUMNS,
    CATALOGUE_TYPES,
    DEFAULT_COUNTRY_TAG,
    GRADES,
    HYPHENATED,
    NUTRIENTS,
    PRODUCT_COLUMNS,
    RANGES,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
)



def raw_column(raw: DataFrame, name: str) -> Column:
    """The raw column for ``name``, accepting the hyphenated export spelling."""
    cols = set(raw.columns)
    if name in cols:
        return F.col(f"`{name}`")
    alt = HYPHENATED.get(name)
    if alt and alt in cols:
        return F.col(f"`{alt}`")
    raise ValueError(f"catalogue column {name!r} is missing from the input")


def normalise_raw(raw: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """The raw text columns under underscore names, in export order."""
    return raw.select(*[raw_column(raw, c).cast("string").alias(c) for c in columns])


def parsed_columns(raw: DataFrame) -> list[Column]:
    """Expressions converting the 20 used raw columns to their types."""
    return parse_expressions(lambda name: raw_column(raw, name))


def parse_expressions(source) -> list[Column]:
    """Typed expressions for the 20 used columns; ``source(name)`` gives the raw text."""
    out = []
    for name, dtype in CATALOGUE_TYPES:
        c = source(name)
        if name == "code":
            e = parse_code(c)
        elif isinstance(dtype, T.FloatType):
            e = parse_float(c)
        elif isinstance(dtype, T.IntegerType):
            e = parse_whole(c)
        else:
            e = c.cast("string")
        out.append(e.alias(name))
    return out


def project_cast(raw: DataFrame) -> DataFrame:
    """The 20 used columns, typed; values that do not convert become NULL."""
    return raw.select(*parsed_columns(raw))


# Row rules over parsed columns. Each returns a boolean column that is never NULL.


def present_rule(columns: list[str] = REQUIRED_COLUMNS) -> Column:
    float_cols = {c for c, t in CATALOGUE_TYPES if isinstance(t, T.FloatType)}
    conds = []
    for c in columns:
        cond = F.col(c).isNotNull()
        if c in float_cols:
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    return reduce(lambda a, b: a & b, conds)


def country_rule(tag: str = DEFAULT_COUNTRY_TAG) -> Column:
    return F.coalesce(F.col("countries_tags").contains(tag), F.lit(False))


def grade_rule(grades: list[str] = GRADES) -> Column:
    return F.coalesce(F.col("nutriscore_grade").isin(*grades), F.lit(False))


def ranges_rule(ranges: dict[str, tuple[float, float]] = RANGES) -> Column:
    conds = [F.col(c).between(lo, hi) for c, (lo, hi) in ranges.items()]
    return F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False))


def ascii_rule(columns: list[str] = ASCII_COLUMNS) -> Column:
    conds = [is_plain_ascii(c) for c in columns]
    return F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False))


def drop_missing(parsed: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows with none of the essential values NULL or NaN; empty text is not missing."""
    return parsed.filter(present_rule(columns))


def filter_country(parsed: DataFrame, tag: str = DEFAULT_COUNTRY_TAG) -> DataFrame:
    """Rows whose country tag list contains ``tag`` (case-sensitive substring)."""
    return parsed.filter(country_rule(tag))


def filter_grade(parsed: DataFrame, grades: list[str] = GRADES) -> DataFrame:
    """Rows whose grade is exactly one of the valid lower-case letters."""
    return parsed.filter(grade_rule(grades))


def filter_ranges(parsed: DataFrame, ranges: dict = RANGES) -> DataFrame:
    """Rows whose group, energy, nutrients and score lie in their inclusive ranges."""
    return parsed.filter(ranges_rule(ranges))


def filter_ascii(parsed: DataFrame, columns: list[str] = ASCII_COLUMNS) -> DataFrame:
    """Rows whose name, categories and country tags are non-empty plain ASCII."""
    return parsed.filter(ascii_rule(columns))


def dedupe_rows(parsed: DataFrame) -> DataFrame:
    """One row per distinct combination of the 20 parsed values (NULL = NULL, NaN = NaN)."""
    return parsed.select(*CATALOGUE_COLUMNS).dropDuplicates()


def round_nutrients(df: DataFrame, columns: list[str] = NUTRIENTS) -> DataFrame:
    """Rounds nutrients half up to one decimal from their 32-bit value (0.35 gives 0.3)."""
    return df.withColumns({c: F.round(F.col(c), 1).cast("float") for c in columns})


def clean_rule(tag: str | None = DEFAULT_COUNTRY_TAG) -> Column:
    """All row rules of the cleaning, in one predicate; without a tag, for every country."""
    sold = F.lit(True) if tag is None else country_rule(tag)
    return present_rule() & sold & grade_rule() & ranges_rule() & ascii_rule()


def clean_unrounded(raw: DataFrame, tag: str | None = DEFAULT_COUNTRY_TAG) -> DataFrame:
    """Parsed rows that pass every rule, exact duplicates removed, not yet rounded.

    The ASCII rule depends only on deduplicated columns, so it is applied before
    the deduplication: the filter runs in the scan's stage and fewer rows shuffle.
    """
    return project_cast(raw).filter(clean_rule(tag)).dropDuplicates()


def clean_products(
    raw: DataFrame, tag: str | None = DEFAULT_COUNTRY_TAG, partitions: int | None = None
) -> DataFrame:
    """The clean catalogue: 20 typed columns, valid rows only, nutrients rounded.

    ``partitions`` optionally spreads the result over that many partitions
    round-robin; by default adaptive execution sizes the partitions.
    """
    out = round_nutrients(clean_unrounded(raw, tag))
    return out.repartition(partitions) if partitions else out


def clean_versions(raw: DataFrame, tag: str = DEFAULT_COUNTRY_TAG) -> DataFrame:
    """The clean catalogue with exact copies left in, for results that merge the rows
    of a code or value anyway: no shuffle, and only the columns in use are read."""
    return round_nutrients(project_cast(raw).filter(clean_rule(tag)))


def dated_versions(raw: DataFrame, tag: str = DEFAULT_COUNTRY_TAG) -> DataFrame:
    """Clean rows, copies included, whose last_modified_t is an integer, with that column."""
    changed = parse_unix_seconds(raw_column(raw, "last_modified_t")).alias("last_modified_t")
    parsed = raw.select(*parsed_columns(raw), changed)
    return round_nutrients(parsed.filter(clean_rule(tag) & F.col("last_modified_t").isNotNull()))


def ingredient_versions(raw: DataFrame, tag: str = DEFAULT_COUNTRY_TAG) -> DataFrame:
    """Code, allergens and ingredients_text of the clean rows, copies included."""
    parsed = raw.select(*parsed_columns(raw), raw_column(raw, "ingredients_text").alias("ingredients_text"))
    return parsed.filter(clean_rule(tag)).select("code", "allergens", "ingredients_text")


def newest_per_code(rows: DataFrame) -> DataFrame:
    """One row per code: the largest last_modified_t, ties broken by the
    largest row, so the result does not depend on row order. ``max`` over a
    struct combines map-side, so a hot code never gathers in one task."""
    others = [c for c in CATALOGUE_COLUMNS if c != "code"]
    return (
        rows.groupBy("code")
        .agg(F.max(F.struct("last_modified_t", *others)).alias("_r"))
        .select("code", *[F.col(f"_r.{c}").alias(c) for c in others], F.col("_r.last_modified_t").alias("last_modified_t"))
    )


def cache_catalogue(clean: DataFrame) -> DataFrame:
    """Keeps the clean catalogue in executor memory, spilling to disk, for jobs
    that read it several times within one application. Cached blocks are lost
    with their executor and recomputed from lineage; jobs that must survive
    executor loss cheaply stage the catalogue as a table instead."""
    return clean.persist(StorageLevel.MEMORY_AND_DISK)


def one_row_per_code(clean: DataFrame) -> DataFrame:
    """One clean row per code, every value taken from the same row.

    The smallest row (as a struct of the 20 columns) is kept, so the choice is the
    same under any partitioning; ``min`` combines map-side, so a code with many
    versions never gathers them in one task.
    """
    others = [c for c in CATALOGUE_COLUMNS if c != "code"]
    return (
        clean.groupBy("code")
        .agg(F.min(F.struct(*others)).alias("row"))
        .select("code", *[F.col(f"row.{c}").alias(c) for c in others])
    )


def conform_outputs(rows: DataFrame) -> DataFrame:
    """Catalogue rows shaped as the warehouse products table: names, types, order."""
    return rows.select(*[F.col(src).cast(t).alias(dst) for dst, src, t in PRODUCT_COLUMNS])


# Reasons a raw row is set aside, in the order the rules are applied.
REJECT_REASONS = ["missing", "country", "grade", "range", "duplicate", "non_ascii"]


def row_reject_reason(tag: str = DEFAULT_COUNTRY_TAG) -> Column:
    """First failing row rule of a parsed row, or NULL when every row rule passes.

    Row rules exclude the duplicate test, which needs the other rows.
    """
    return (
        F.when(~present_rule(), F.lit("missing"))
        .when(~country_rule(tag), F.lit("country"))
        .when(~grade_rule(), F.lit("grade"))
        .when(~ranges_rule(), F.lit("range"))
    )


def judge_rows(raw: DataFrame, tag: str = DEFAULT_COUNTRY_TAG) -> DataFrame:
    """Every raw row with ``_row_id``, its raw columns prefixed ``_raw_``, the first row
    rule it fails as ``_reason``, and, if it fails none, its 20 values as ``_parsed``.

    Nothing is filtered here: a filter would be evaluated below the parsing and parse
    each value again for every rule that looks at it.
    """
    prefixed = normalise_raw(raw).select(
        F.monotonically_increasing_id().alias("_row_id"),
        *[F.col(c).alias(f"_raw_{c}") for c in RAW_COLUMNS],
    )
    rows = prefixed.select("*", *parse_expressions(lambda name: F.col(f"_raw_{name}")))
    return rows.withColumn("_reason", row_reject_reason(tag)).select(
        *prefixed.columns, "_reason", F.when(F.col("_reason").isNull(), F.struct(*CATALOGUE_COLUMNS)).alias("_parsed")
    )


def keep_one_copy(judged: DataFrame) -> DataFrame:
    """One row for each distinct set of 20 parsed values that passes the row rules, with
    the lowest ``_row_id`` of its copies. ``min`` combines map-side, so a hot row
    never gathers in one task."""
    passing = judged.filter(F.col("_reason").isNull()).select("_row_id", "_parsed.*")
    return passing.groupBy(*CATALOGUE_COLUMNS).agg(F.min("_row_id").alias("_row_id"))


def reject_late(judged: DataFrame, kept: DataFrame) -> DataFrame:
    """``_row_id`` and ``_late`` of rows that pass the row rules and are still rejected:
    'duplicate' if another copy is kept, 'non_ascii' if the kept row fails the ASCII rule.
    Only row ids meet here, not the wide rows."""
    verdicts = kept.select("_row_id", ascii_rule().alias("_ascii"))
    return (
        judged.filter(F.col("_reason").isNull())
        .select("_row_id")
        .join(verdicts, "_row_id", "left")
        .filter(F.col("_ascii").isNull() | ~F.col("_ascii"))
        .select("_row_id", F.when(F.col("_ascii").isNull(), "duplicate").otherwise("non_ascii").alias("_late"))
    )
