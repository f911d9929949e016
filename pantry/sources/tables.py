"""Parquet tables stored one file (or folder) per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOGUE = "food_products"
USERS = "users"
REGIMES = "regimes"
ALLERGIES = "allergies"
COUNTRIES = "countries"
STORED_MENUS = "stored_menus"
STORED_MENU_DAYS = "stored_menu_days"
STORED_PRODUCTS = "stored_products"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
