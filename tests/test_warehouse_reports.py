"""Warehouse and menu reports on a few rows whose answers are written by hand."""

from __future__ import annotations

import pytest

from pantry.operators import warehouse
from pantry.operators.cleaning import cache_catalogue, clean_products
from pantry.operators.eligibility import Entry, filter_calorie_cap, suited_codes
from pantry.schemas import CATALOGUE_COLUMNS, MENU_DAYS_SCHEMA, MENUS_SCHEMA, PRODUCTS_SCHEMA
from pantry.sources.tables import Tables

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def product(code, name="Soup", energy=100.0, allergens="en:milk"):
    values = {"id": code, "product_name": name, "categories_en": "Soups", "brands": None, "countries_tags": "en:france"}
    values |= {"energy_kcal_100g": energy, "allergens": allergens, "nutriscore_grade": "a", "nova_group": 1}
    return tuple(values.get(f.name, 1.0) for f in PRODUCTS_SCHEMA)


def versions(spark, *rows):
    """Clean catalogue rows with last_modified_t from (code, name, energy, allergens, time)."""
    stored = spark.createDataFrame([product(*r[:4]) for r in rows], PRODUCTS_SCHEMA)
    times = spark.createDataFrame([(*r[:2], r[4]) for r in rows], "id long, product_name string, last_modified_t long")
    out = stored.join(times, ["id", "product_name"]).withColumnsRenamed({"id": "code", "categories_en": "categories"})
    missing = [c for c in CATALOGUE_COLUMNS if c not in out.columns]
    return out.selectExpr("*", *[f"CAST(NULL AS STRING) AS {c}" for c in missing])


def test_refreshed_products_take_the_newest_version_or_stay(spark):
    stored = spark.createDataFrame([product(1, "Old"), product(1, "Older"), product(2, "Gone"), product(2, "Gone")], PRODUCTS_SCHEMA)
    dated = versions(spark, (1, "Newest", 5.0, None, 30), (1, "New", 6.0, "en:milk", 20), (3, "Other", 7.0, None, 99))
    got = {r["id"]: (r["product_name"], r["energy_kcal_100g"], r["allergens"], r["current"]) for r in warehouse.refresh_products(dated, stored).collect()}
    assert got == {1: ("Newest", 5.0, None, True), 2: ("Gone", 100.0, "en:milk", False)}


def test_missed_allergens(spark):
    users = spark.createDataFrame([(1, 10), (2, 11), (3, 12), (4, None)], "id long, allergy_id long")
    allergies = spark.createDataFrame([(10, "Milk and Dairy"), (11, "Gluten"), (12, "None")], "id long, name string")
    menus = spark.createDataFrame([(5, 1), (5, 1), (6, 2), (7, 3), (8, 4)], MENUS_SCHEMA)
    days = spark.createDataFrame([(f"{m}_1", m, 1, 100, 101, 102, 103, 104) for m in (5, 6, 7, 8)], MENU_DAYS_SCHEMA)
    tags = ["en:milk, en:sand", "en:Gluten", "en:gluten", None, "en:soy and milk,,"]
    products = spark.createDataFrame([product(100 + i, allergens=t) for i, t in enumerate(tags)], PRODUCTS_SCHEMA)
    got = {tuple(r) for r in warehouse.missed_allergens(users, allergies, menus, days, products).collect()}
    assert got == {(1, 5, 100, "en:milk"), (1, 5, 104, "en:soy and milk"), (2, 6, 101, "en:gluten")}


def test_audit_names_each_fault(spark):
    profiles = spark.createDataFrame([(1, 150.0, None, "ok"), (2, 150.0, "milk", "ok")], "user_id long, calories_max float, allergen_term string, status string")
    menus = spark.createDataFrame([(5, 1), (6, 2), (7, 9)], MENUS_SCHEMA)
    days = [(f"5_{d}", 5, d, *range(d * 10, d * 10 + 5)) for d in range(1, 8)]
    days.append(("6_1", 6, 1, 10, 90, 90, 91, 92))
    products = [product(c, allergens="en:nuts") for d in range(1, 8) for c in range(d * 10, d * 10 + 5)]
    products += [product(90, allergens="en:milk"), product(91, energy=151.0, allergens="en:nuts"), product(92, allergens="en:nuts")]
    found = warehouse.audit_stored_menus(
        profiles, menus, spark.createDataFrame(days, MENU_DAYS_SCHEMA), spark.createDataFrame(products, PRODUCTS_SCHEMA)
    )
    assert {tuple(r) for r in found.collect()} == {
        ("reused", 5, 10), ("reused", 6, 10), ("repeat_in_menu", 6, 90),
        ("not_eligible", 6, 90), ("not_eligible", 6, 91),
        # A menu without days is an incomplete week as well.
        ("incomplete_week", 6, None), ("incomplete_week", 7, None), ("no_profile", 7, None),
    }


def test_used_products_have_one_row_per_used_code(spark):
    clean = versions(spark, (1, "A", 5.0, None, 1), (1, "B", 6.0, None, 2), (2, "C", 7.0, None, 3), (3, "D", 8.0, None, 4))
    days = spark.createDataFrame([("1_1", 1, 1, 1, 2, 2, 1, 77)], MENU_DAYS_SCHEMA)
    got = {r["id"]: (r["product_name"], r["energy_kcal_100g"]) for r in warehouse.used_products(clean, days).collect()}
    assert got == {1: ("A", 5.0), 2: ("C", 7.0)}


def test_one_plan_covers_hundreds_of_diets_and_profiles(spark):
    clean = versions(spark, (1, "A", 10.0, "en:milk", 1), (1, "B", 290.5, "en:nuts", 2), (2, "C", 299.0, None, 3))
    regimes = spark.createDataFrame([(i, float(i)) for i in range(300)], "regime_id long, calories_max float")
    pairs = {tuple(r) for r in filter_calorie_cap(clean, regimes).collect()}
    assert pairs == {(i, 1) for i in range(10, 300)} | {(299, 2)}
    kinds = [(float(i), t) for i in range(300) for t in (None, "milk")]
    entries = [Entry(cap, term) for cap, term in kinds]
    suited = suited_codes(clean, entries)
    got = {(r["idx"], r["code"]) for r in suited.collect()}
    want = {(i, 1) for i, (cap, term) in enumerate(kinds) if cap >= (10 if term is None else 291)}
    assert got == want | {(i, 2) for i, (cap, term) in enumerate(kinds) if cap >= 299 and term is None}
    # Caps and terms are data: more of them make no larger plan.
    nodes = [len(suited_codes(clean, e)._jdf.queryExecution().optimizedPlan().toString().split("\n")) for e in (entries, entries[:3])]
    assert nodes[0] == nodes[1]


def run_tables(spark, user=7, menu=1, name="Soup"):
    return {
        "menus": spark.createDataFrame([(menu, user)], MENUS_SCHEMA),
        "products": spark.createDataFrame([product(10 * menu + i, name) for i in range(5)], PRODUCTS_SCHEMA),
        "menu_days": spark.createDataFrame([(f"{menu}_1", menu, 1, *range(10 * menu, 10 * menu + 5))], MENU_DAYS_SCHEMA),
    }


def test_partitions_and_caching_keep_the_clean_rows(spark, small_dir):
    raw = Tables(spark, small_dir).food_products
    spread = clean_products(raw, partitions=5)
    assert spread.rdd.getNumPartitions() == 5
    kept = cache_catalogue(spread)
    assert kept.is_cached and sorted(map(str, kept.collect())) == sorted(map(str, clean_products(raw).collect()))
    kept.unpersist()
