"""Menu allocation and menu-layout queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.operators import menus as M
from pantry.operators import warehouse as W
from pantry.operators.allocation import DEFAULT_SEED, Allocation, allocate_menus, allocate_profiles
from pantry.operators.cleaning import clean_products, one_row_per_code
from pantry.operators.profiles import user_profiles, with_country
from pantry.operators.sampling import pick_some
from pantry.plans.catalogue import clean_catalogue, clean_versions
from pantry.schemas import SLOT_COLUMNS
from pantry.session import cut_lineage
from pantry.sources.tables import Tables


def allocation(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> Allocation:
    """Allocates exclusive weekly menus to the users of ``folder``."""
    t = Tables(spark, folder)
    # The clean catalogue is read twice (eligibility, product rows); staging it
    # once means the raw export is parsed once.
    clean = cut_lineage(clean_catalogue(spark, folder), "clean")
    return allocate_menus(clean, t.users, t.regimes, t.allergies, seed=seed)


def generate_weekly_menus(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The menu_days table of an allocation run."""
    return allocation(spark, folder, seed).menu_days


def allocation_menus(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The menus table of an allocation run."""
    return allocation(spark, folder, seed).menus


def allocation_products(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The products table of an allocation run."""
    return allocation(spark, folder, seed).products


def menu_failures(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Users an allocation run could not serve, with the reason."""
    return allocation(spark, folder, seed).failures


def country_allocation(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> Allocation:
    """Allocates exclusive weekly menus of products sold in each user's own country."""
    t = Tables(spark, folder)
    clean = cut_lineage(clean_products(t.food_products, tag=None), "clean")
    profiles = with_country(user_profiles(t.users, t.regimes, t.allergies), t.users, t.country_tags)
    return allocate_profiles(clean, profiles, seed=seed)


def allocation_by_country(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The menu days of an allocation by country, with their user."""
    made = country_allocation(spark, folder, seed)
    owners = made.menus.select(F.col("id").alias("menu_id"), "user_id")
    return made.menu_days.join(owners, "menu_id").select("id", "menu_id", "user_id", "day_of_week", *SLOT_COLUMNS)


def stored_used_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes already used by the stored warehouse (slots and stored products)."""
    t = Tables(spark, folder)
    return W.used_codes(t.stored_menu_days, t.stored_products)


def exclude_used(spark: SparkSession, folder: str) -> DataFrame:
    """Clean codes that no stored menu or stored product uses."""
    return W.exclude_used(clean_versions(spark, folder), stored_used_codes(spark, folder))


def used_products(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse product rows for the codes stored menu days use."""
    return W.used_products(clean_versions(spark, folder), Tables(spark, folder).stored_menu_days)


def pick_one(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, k: int = 1) -> DataFrame:
    """``k`` unused clean codes chosen by seeded hash, with one clean row each."""
    unused = clean_versions(spark, folder).join(stored_used_codes(spark, folder), on="code", how="left_anti")
    return pick_some(one_row_per_code(unused), "code", k, seed)


def weekly_menu(
    spark: SparkSession,
    folder: str,
    user_id: int | None = None,
    menu_id: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One user's week outside the codes the stored warehouse already uses."""
    t = Tables(spark, folder)
    days, _ = M.weekly_menu(
        clean_versions(spark, folder),
        t.users,
        t.regimes,
        t.allergies,
        used_codes=stored_used_codes(spark, folder),
        user_id=user_id,
        menu_id=menu_id,
        seed=seed,
    )
    return days


def number_menus(spark: SparkSession, folder: str, offset: int = 0, seed: int = DEFAULT_SEED) -> DataFrame:
    """Consecutive menu ids after ``offset`` for the servable users."""
    t = Tables(spark, folder)
    return M.number_menus(user_profiles(t.users, t.regimes, t.allergies), offset, seed)


def menu_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Stored menu days unfolded to one row per slot."""
    return M.menu_slots(Tables(spark, folder).stored_menu_days)


def menu_day_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt key of each stored menu day compared with its stored id."""
    return M.menu_day_keys(Tables(spark, folder).stored_menu_days)
