"""Checks and reports over the stored warehouse in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.operators import integrity as I
from pantry.operators import warehouse as W
from pantry.operators.cleaning import dated_versions
from pantry.operators.profiles import user_profiles
from pantry.operators.repair import repair_menus
from pantry.plans.catalogue import clean_catalogue, clean_versions, raw_catalogue
from pantry.plans.pipeline import NAME_RULE
from pantry.session import cut_lineage, scratch_dir
from pantry.sources.tables import Tables
from pantry.sources.versioned import read_latest, write_version
from pantry.sources.warehouse_store import ParquetWarehouse

# Tables checked by the integrity rules, under the names the rules use.
CHECKED_TABLES = [
    "users",
    "regimes",
    "allergies",
    "countries",
    "stored_menus",
    "stored_menu_days",
    "stored_products",
]


def checked_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {name: getattr(t, name) for name in CHECKED_TABLES}


def _profiles(t: Tables) -> DataFrame:
    return user_profiles(t.users, t.regimes, t.allergies)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary keys and users holding several menus."""
    return I.check_unique(checked_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """References to missing parent rows."""
    return I.check_foreign_keys(checked_tables(spark, folder))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Required values, text lengths and the gender rule."""
    return I.check_columns(checked_tables(spark, folder))


def warehouse_integrity_report(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """All findings; with ``fail`` set, raises ``IntegrityError`` when there are any."""
    tables = checked_tables(spark, folder)
    if fail:
        I.assert_consistent(tables)
    return I.integrity_report(tables)


def repair_stored_menus(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Repairs the stored menus and loads them into a new warehouse, with the menus left
    out and why in its table ``left_out_menus``. Returns one row per menu, day and slot.

    Loading checks keys, references and column rules; stored products may already have
    names beyond the column's limit, so that rule is not applied.
    """
    t = Tables(spark, folder)
    clean = cut_lineage(clean_catalogue(spark, folder), "clean")
    repair = repair_menus(clean, _profiles(t), t.stored_menus, t.stored_menu_days, t.stored_products)
    store = ParquetWarehouse(spark, warehouse_root or scratch_dir(spark, "repaired"), waived=(NAME_RULE,))
    repair.left_out.write.parquet(store.path("left_out_menus"))
    tables = {"menus": repair.menus, "products": repair.products, "menu_days": repair.menu_days}
    store.stage("repair", tables, spark.createDataFrame([], "user_id long, reason string"))
    store.commit("repair", {"users": t.users})
    return repair.picks


def audit_stored_menus(spark: SparkSession, folder: str) -> DataFrame:
    """Broken weeks, repeated and reused products, and unsafe products."""
    t = Tables(spark, folder)
    return W.audit_stored_menus(_profiles(t), t.stored_menus, t.stored_menu_days, t.stored_products)


def users_without_menu(spark: SparkSession, folder: str) -> DataFrame:
    """Users with no stored menu and their profile status."""
    t = Tables(spark, folder)
    return W.users_without_menu(_profiles(t), t.stored_menus)


def empty_menus(spark: SparkSession, folder: str) -> DataFrame:
    """Stored menus without days."""
    t = Tables(spark, folder)
    return W.empty_menus(t.stored_menus, t.stored_menu_days)


def menu_day_nutrients(spark: SparkSession, folder: str) -> DataFrame:
    """Nutrient totals per consistent stored menu day."""
    t = Tables(spark, folder)
    return W.menu_day_nutrients(t.stored_menu_days, t.stored_products)


def menu_energy_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Energy of each served user's stored menu days against their diet's calorie cap."""
    t = Tables(spark, folder)
    return W.menu_energy_by_user(t.users, t.regimes, t.stored_menus, menu_day_nutrients(spark, folder))


def menus_by_diet(spark: SparkSession, folder: str) -> DataFrame:
    """Users, users with a menu and users with a complete menu, per diet."""
    t = Tables(spark, folder)
    return W.menus_by_diet(t.users, t.regimes, t.stored_menus, t.stored_menu_days)


def product_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored products whose clean catalogue data changed or disappeared."""
    return W.product_drift(clean_versions(spark, folder), Tables(spark, folder).stored_products)


def dedupe_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each exactly repeated stored menu-day row."""
    return W.dedupe_stored_rows(Tables(spark, folder).stored_menu_days)


def refresh_stored_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The stored products with the catalogue's newest values, written as a new version
    of the table at ``target``; a failed run leaves the earlier version in place."""
    target = target or scratch_dir(spark, "refreshed_products")
    dated = dated_versions(raw_catalogue(spark, folder))
    write_version(W.refresh_products(dated, Tables(spark, folder).stored_products), target)
    return read_latest(spark, target)


def missed_allergens(spark: SparkSession, folder: str) -> DataFrame:
    """Stored menu products whose allergen tags name an allergy that its term misses."""
    t = Tables(spark, folder)
    return W.missed_allergens(t.users, t.allergies, t.stored_menus, t.stored_menu_days, t.stored_products)
