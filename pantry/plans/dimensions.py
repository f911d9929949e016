"""Seeding the dimension tables from delimited files.

The service ships its dimensions as delimited seed files: users separated by
semicolons, diets, allergies and countries by commas, quoted where a value
holds a separator or quote. Seeding writes those files, reads each back with
its declared column types and replaces the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.operators.compare import same_rows
from pantry.schemas import DIMENSION_SCHEMAS
from pantry.session import scratch_dir
from pantry.sources.delimited import read_delimited, write_delimited
from pantry.sources.tables import Tables
from pantry.sources.versioned import write_version

# Separator of each seed file.
SEED_SEPARATORS = {"users": ";", "regimes": ",", "allergies": ",", "countries": ","}


def write_seed_files(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Writes each table as its seed file under ``folder``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_delimited(
            df.select(*DIMENSION_SCHEMAS[name].fieldNames()), path, SEED_SEPARATORS[name], mode="errorifexists"
        )
        paths[name] = path
    return paths


def load_seed_file(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Reads one seed file with the table's declared column types."""
    return read_delimited(spark, path, SEED_SEPARATORS[name], schema=DIMENSION_SCHEMAS[name])


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Writes ``df`` as the new version of the table at ``table``; returns it."""
    return df.sparkSession.read.parquet(write_version(df, table))


def seed_dimensions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the four seed files, replaces each dimension table from its file,
    and reports per table the rows read back and whether they equal the source."""
    base = (target or scratch_dir(spark, "seed_dimensions")).rstrip("/")
    t = Tables(spark, folder)
    sources = {name: getattr(t, name) for name in SEED_SEPARATORS}
    paths = write_seed_files(sources, f"{base}/seeds")
    report = []
    for name, path in paths.items():
        table = replace_table(load_seed_file(spark, name, path), f"{base}/tables/{name}")
        report.append((name, table.count(), same_rows(table, sources[name])))
    return spark.createDataFrame(report, "table_name string, row_count bigint, same boolean")
