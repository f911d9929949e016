"""Cleaning and eligibility edge cases on small rows built here.

Every row below is made up for the test: one valid raw product, then copies
that change one value.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pantry.operators import cleaning as C
from pantry.operators.catalogue_reports import undeclared_allergens
from pantry.operators.eligibility import profile_condition
from pantry.schemas import RAW_COLUMNS

VALID = {
    "code": "3000000000123",
    "product_name": "Plain yoghurt",
    "brands": "Some Brand",
    "categories": "Dairies",
    "countries_tags": "en:france",
    "allergens": "en:milk",
    "nutriscore_score": "2",
    "nutriscore_grade": "b",
    "nova_group": "1",
    "energy_kcal_100g": "60",
    "fat_100g": "3.2",
    "saturated_fat_100g": "2.1",
    "carbohydrates_100g": "4.5",
    "sugars_100g": "4.5",
    "fiber_100g": "0",
    "proteins_100g": "3.8",
    "salt_100g": "0.1",
    "sodium_100g": "0.04",
    "pnns_groups_1": "Milk and dairy products",
    "pnns_groups_2": "Dairy desserts",
    "creator": "someone",
    "created_t": "1600000000",
    "last_modified_t": "1700000000",
    "quantity": "500 g",
    "ingredients_text": "milk, ferments",
}


def raw_rows(spark, *changes):
    rows = []
    for change in changes:
        r = dict(VALID)
        r.update(change)
        rows.append(tuple(r[c] for c in RAW_COLUMNS))
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(rows, schema)


def kept(spark, change) -> bool:
    return C.clean_products(raw_rows(spark, change)).count() == 1


@pytest.mark.parametrize(
    "change,expected",
    [
        ({}, True),
        ({"product_name": None}, False),
        ({"fiber_100g": None}, False),
        ({"salt_100g": None}, False),
        ({"brands": None, "allergens": None, "pnns_groups_1": None}, True),
        ({"fat_100g": "0"}, True),
        ({"fat_100g": "100"}, True),
        ({"energy_kcal_100g": "1000"}, True),
        ({"nutriscore_score": "-15"}, True),
        ({"nutriscore_score": "40"}, True),
        ({"fat_100g": "100.04"}, False),
        ({"fat_100g": "-0.01"}, False),
        ({"fat_100g": "NaN"}, False),
        ({"fat_100g": "abc"}, False),
        ({"fat_100g": "1,5"}, False),
        ({"fat_100g": " 3.2 "}, True),
        ({"nutriscore_grade": "A"}, False),
        ({"nutriscore_grade": "unknown"}, False),
        ({"nova_group": "0"}, False),
        ({"nova_group": "5"}, False),
        ({"nova_group": "4.0"}, True),
        ({"countries_tags": "en:belgium,en:france"}, True),
        ({"countries_tags": " en:france"}, True),
        ({"countries_tags": "en:France"}, False),
        ({"product_name": "Crème"}, False),
        ({"brands": "Crème"}, True),
        ({"product_name": "Yoghurt "}, False),
        ({"product_name": ""}, False),
        ({"code": "n/a"}, False),
        ({"code": " 0012345 "}, True),
    ],
)
def test_row_rules(spark, change, expected):
    assert kept(spark, change) is expected


def test_code_keeps_all_digits_and_drops_leading_zeros(spark):
    got = C.project_cast(raw_rows(spark, {}, {"code": "0012345"})).select("code").collect()
    assert sorted(r.code for r in got) == [12345, 3000000000123]


def test_rounding_from_the_float_value(spark):
    out = C.clean_products(raw_rows(spark, {"fat_100g": "0.25"}, {"fat_100g": "0.35"}))
    assert sorted(round(r.fat_100g, 4) for r in out.collect()) == [0.3, 0.3]


def test_exact_copies_collapse_but_versions_stay(spark):
    same = C.clean_products(raw_rows(spark, {}, {}))
    assert same.count() == 1
    versions = C.clean_products(raw_rows(spark, {"fat_100g": "1.21"}, {"fat_100g": "1.24"}))
    assert versions.count() == 2
    assert [round(r.fat_100g, 4) for r in versions.collect()] == [1.2, 1.2]


def test_missing_used_column_fails(spark):
    raw = raw_rows(spark, {}).drop("fat_100g")
    with pytest.raises(ValueError):
        C.project_cast(raw)


def test_hyphenated_export_names_are_accepted(spark):
    raw = raw_rows(spark, {}).withColumnRenamed("energy_kcal_100g", "energy-kcal_100g")
    assert C.clean_products(raw).columns[9] == "energy_kcal_100g"
    assert C.clean_products(raw).count() == 1


@pytest.mark.parametrize(
    "energy,allergens,cap,term,expected",
    [
        (60.0, "en:milk", 60.0, None, True),
        (60.1, "en:milk", 60.0, None, False),
        (60.0, None, 100.0, None, True),
        (60.0, None, 100.0, "gluten", False),
        (60.0, None, 100.0, "none", False),
        (60.0, "en:milk", 100.0, "milk and dairy", True),
        (60.0, "en:peanuts", 100.0, "nuts", False),
        (60.0, "en:Gluten", 100.0, "gluten", True),
    ],
)
def test_profile_eligibility(spark, energy, allergens, cap, term, expected):
    df = spark.createDataFrame(
        [(energy, allergens)], "energy_kcal_100g float, allergens string"
    )
    got = df.select(F.coalesce(profile_condition(cap, term), F.lit(False)).alias("ok")).first().ok
    assert got is expected


def test_undeclared_allergens_are_whole_words_of_the_same_row(spark):
    rows = [
        (1, "en:milk", "Salt, Sesame seeds; MILK"), (2, "en:sesame-seeds, fr:Nuts,,:", "hazelnuts"), (3, None, "sesame. SEEDS"),
        (3, "en:nuts", None), (4, "", "nuts"), (4, "nuts", "nuts"), (5, None, "sesame oil seeds"), (6, "en:milk", ""),
    ]
    found = undeclared_allergens(spark.createDataFrame(rows, "code long, allergens string, ingredients_text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "sesame seeds"), (3, "sesame seeds"), (4, "nuts")]
    assert undeclared_allergens(spark.createDataFrame(rows[4:5], "code long, allergens string, ingredients_text string")).count() == 0
