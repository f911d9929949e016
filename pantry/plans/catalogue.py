"""Catalogue jobs and reports over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``food_products.parquet`` and friends) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.operators import catalogue_reports as reports
from pantry.operators import cleaning as C
from pantry.operators.sampling import sample_rows as _sample
from pantry.schemas import CATALOGUE_COLUMNS, RAW_COLUMNS
from pantry.session import cut_lineage, scratch_dir
from pantry.sources.versioned import write_version
from pantry.sources.delimited import read_delimited
from pantry.sources.tables import CATALOGUE, read_table


def raw_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOGUE)


def clean_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_products(raw_catalogue(spark, folder))


def clean_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalogue with its exact copies, for results that merge them anyway."""
    return C.clean_versions(raw_catalogue(spark, folder))


def project_cast(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 used columns parsed to their types, one row per raw row."""
    return C.project_cast(raw_catalogue(spark, folder))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows that have every essential value."""
    return C.drop_missing(C.project_cast(raw_catalogue(spark, folder)))


def filter_country(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows sold in France."""
    return C.filter_country(C.project_cast(raw_catalogue(spark, folder)))


def filter_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows with a valid lower-case grade."""
    return C.filter_grade(C.project_cast(raw_catalogue(spark, folder)))


def filter_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows whose values lie in their plausible ranges."""
    return C.filter_ranges(C.project_cast(raw_catalogue(spark, folder)))


def filter_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows whose name, categories and country tags are plain ASCII."""
    return C.filter_ascii(C.project_cast(raw_catalogue(spark, folder)))


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct parsed rows over the 20 columns, before rounding."""
    return C.dedupe_rows(C.project_cast(raw_catalogue(spark, folder)))


def round_nutrients(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows with the nine nutrients rounded to one decimal."""
    return C.round_nutrients(C.project_cast(raw_catalogue(spark, folder)))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalogue."""
    return clean_catalogue(spark, folder)


def one_row_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per code."""
    return C.one_row_per_code(clean_versions(spark, folder))


def conform_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per code in the warehouse products layout."""
    return C.conform_outputs(C.one_row_per_code(clean_versions(spark, folder)))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each cleaning stage."""
    return reports.cleaning_funnel(raw_catalogue(spark, folder))


def conflicting_code_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Codes with several differing clean rows."""
    return reports.conflicting_code_versions(clean_versions(spark, folder))


def brand_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each brands value's share of the clean catalogue's codes."""
    return reports.brand_share(clean_versions(spark, folder))


def grade_nova_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean codes per grade and processing group."""
    return reports.grade_nova_matrix(clean_versions(spark, folder))


def product_allergen_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct allergen tags of the clean catalogue with their code counts."""
    return reports.product_allergen_tags(clean_versions(spark, folder))


def undeclared_allergens(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose ingredients name an allergen that their tags, which menus trust, omit."""
    return reports.undeclared_allergens(C.ingredient_versions(raw_catalogue(spark, folder)))


def sample_rows(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded sample of the clean catalogue, each row kept with ``fraction``.

    Sampling hashes the unrounded clean rows, which are distinct, and rounds
    the kept ones.
    """
    unrounded = C.clean_unrounded(raw_catalogue(spark, folder))
    return C.round_nutrients(_sample(unrounded, fraction, seed, CATALOGUE_COLUMNS))


def write_clean_catalogue(raw: DataFrame, target: str, partitions: int | None = None) -> DataFrame:
    """Cleans ``raw`` into a new version of the clean table at ``target``, which
    replaces the earlier one for readers; returns the table as written."""
    path = write_version(C.clean_products(raw, partitions=partitions), target)
    return raw.sparkSession.read.parquet(path)


def clean_catalogue_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Reads the raw export, cleans it and writes the clean table."""
    target = target or scratch_dir(spark, "clean_catalogue")
    return write_clean_catalogue(raw_catalogue(spark, folder), target)


def clean_export_job(spark: SparkSession, export_path: str, target: str, sep: str = "\t") -> DataFrame:
    """Reads a delimited export with its header, every column as text (hyphen or
    underscore nutrient names), cleans it and writes a new version of the
    clean table at ``target``. A missing used column fails before writing."""
    return write_clean_catalogue(read_delimited(spark, export_path, sep, header=True), target)


def split_and_write(raw: DataFrame, clean_target: str, quarantine_target: str) -> DataFrame:
    """Writes rejected rows with their first failing rule, and kept rows
    (cleaned, rounded), each as a new version of its table; returns the
    quarantine table as written.

    Rows are parsed and judged by the row rules once and staged, which also fixes
    their row ids; the copies to keep are staged for both outputs.
    """
    spark = raw.sparkSession
    judged = cut_lineage(C.judge_rows(raw), "judged")
    kept = cut_lineage(C.keep_one_copy(judged), "kept")
    raw_out = [F.col(f"_raw_{c}").alias(c) for c in RAW_COLUMNS]
    by_rule = judged.filter(F.col("_reason").isNotNull()).select(*raw_out, F.col("_reason").alias("reason"))
    passing = judged.filter(F.col("_reason").isNull())
    late = passing.join(C.reject_late(judged, kept), "_row_id").select(*raw_out, F.col("_late").alias("reason"))
    path = write_version(by_rule.unionByName(late), quarantine_target)
    clean = kept.filter(C.ascii_rule()).select(*CATALOGUE_COLUMNS)
    write_version(C.round_nutrients(clean), clean_target)
    return spark.read.parquet(path)


def quarantine_bad_products(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Sets aside every rejected raw row with the first rule it breaks."""
    base = target or scratch_dir(spark, "quarantine")
    return split_and_write(raw_catalogue(spark, folder), f"{base}/clean", f"{base}/quarantine")
