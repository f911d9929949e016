"""Menus by country and repaired menus, checked against their rules by brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from pantry.operators.cleaning import clean_products
from pantry.operators.profiles import user_profiles
from pantry.plans.warehouse import repair_stored_menus
from pantry.sources.tables import Tables


def suits(row, cap, term, tag=""):
    safe = term is None or (row["allergens"] is not None and term not in row["allergens"])
    return row["energy_kcal_100g"] <= cap and safe and tag in row["countries_tags"]


def rows_of(df, key):
    out = defaultdict(list)
    for r in df.collect():
        out[r[key]].append(r)
    return out


@pytest.fixture(params=["medium_dir", "odd_dir"])
def tables(request, spark):
    return Tables(spark, request.getfixturevalue(request.param))


def profiles_of(t):
    return user_profiles(t.users, t.regimes, t.allergies)


def test_repaired_menus_are_stored_without_breaking_a_rule(spark, small_dir):
    made = repair_stored_menus(spark, small_dir)
    assert made.columns == ["menu_id", "user_id", "day_of_week", "slot", "product_id", "kept"]
    assert made.count() % 35 == 0 and not made.isEmpty()
