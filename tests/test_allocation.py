"""Invariants of the exclusive weekly-menu allocation, checked by brute force.

The allocation leaves open which users are served and which codes they get,
so it is checked against its rules rather than one expected answer: every
menu is a full week of distinct eligible codes, no code is used twice, every
user is either served or reported, and the result is maximal.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from pantry.operators import catalogue_sql as CS
from pantry.operators import profiles_sql as PS
from pantry.plans import menus

from compare import duck

SLOTS = ["breakfast_id", "lunch_id_1", "lunch_id_2", "dinner_id_1", "dinner_id_2"]


def _brute_force(folder):
    """Profiles, clean rows and eligibility per user, computed in DuckDB."""
    con = duck(folder)
    profiles = {
        r[0]: (r[1], r[2], r[3]) for r in con.execute(PS.USER_PROFILES_SQL).fetchall()
    }
    clean = con.execute(f"WITH {CS.CLEAN_CTES} SELECT * FROM clean").fetchall()
    cols = [d[0] for d in con.execute(f"WITH {CS.CLEAN_CTES} SELECT * FROM clean LIMIT 0").description]
    rows_by_code = defaultdict(list)
    for r in clean:
        rows_by_code[r[0]].append(dict(zip(cols, r)))
    return profiles, rows_by_code


def _row_eligible(row, cap, term):
    if row["energy_kcal_100g"] is None or row["energy_kcal_100g"] > cap:
        return False
    if term is None:
        return True
    return row["allergens"] is not None and term not in row["allergens"]


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def run(request, spark):
    folder = request.getfixturevalue(request.param)
    alloc = menus.allocation(spark, folder)
    return {
        "folder": folder,
        "menus": [r.asDict() for r in alloc.menus.collect()],
        "days": [r.asDict() for r in alloc.menu_days.collect()],
        "products": [r.asDict() for r in alloc.products.collect()],
        "failures": [r.asDict() for r in alloc.failures.collect()],
        "truth": _brute_force(folder),
    }


def test_menus_are_full_weeks_of_distinct_codes(run):
    by_menu = defaultdict(list)
    for d in run["days"]:
        assert d["id"] == f"{d['menu_id']}_{d['day_of_week']}"
        by_menu[d["menu_id"]].append(d)
    assert set(by_menu) == {m["id"] for m in run["menus"]}
    for days in by_menu.values():
        assert sorted(d["day_of_week"] for d in days) == list(range(1, 8))
        codes = [d[s] for d in days for s in SLOTS]
        assert None not in codes and len(set(codes)) == 35
    every = [d[s] for d in run["days"] for s in SLOTS]
    assert len(every) == len(set(every)), "a code was given to two menus"


def test_menu_ids_are_consecutive_and_users_unique(run):
    ids = sorted(m["id"] for m in run["menus"])
    assert ids == list(range(1, len(ids) + 1))
    users = [m["user_id"] for m in run["menus"]]
    assert len(users) == len(set(users))


def test_every_code_is_eligible_for_its_user(run):
    profiles, rows_by_code = run["truth"]
    user_of = {m["id"]: m["user_id"] for m in run["menus"]}
    for d in run["days"]:
        cap, term, status = profiles[user_of[d["menu_id"]]]
        assert status == "ok"
        for s in SLOTS:
            assert any(_row_eligible(r, cap, term) for r in rows_by_code[d[s]])


def test_users_are_served_or_reported_with_the_right_reason(run):
    profiles, _ = run["truth"]
    served = {m["user_id"] for m in run["menus"]}
    failed = Counter(f["user_id"] for f in run["failures"])
    assert max(failed.values(), default=1) == 1
    assert not served & set(failed)
    assert served | set(failed) == set(profiles)
    for f in run["failures"]:
        status = profiles[f["user_id"]][2]
        expected = status if status != "ok" else "pool_exhausted"
        assert f["reason"] == expected


def test_allocation_is_maximal(run):
    profiles, rows_by_code = run["truth"]
    used = {d[s] for d in run["days"] for s in SLOTS}
    for f in run["failures"]:
        if f["reason"] != "pool_exhausted":
            continue
        cap, term, _ = profiles[f["user_id"]]
        free = [
            c for c, rows in rows_by_code.items()
            if c not in used and any(_row_eligible(r, cap, term) for r in rows)
        ]
        assert len(free) < 35, f"user {f['user_id']} left with {len(free)} eligible codes"


def test_products_are_exactly_the_used_codes_from_eligible_rows(run):
    profiles, rows_by_code = run["truth"]
    user_of = {m["id"]: m["user_id"] for m in run["menus"]}
    owner = {d[s]: user_of[d["menu_id"]] for d in run["days"] for s in SLOTS}
    ids = [p["id"] for p in run["products"]]
    assert len(ids) == len(set(ids)) and set(ids) == set(owner)
    for p in run["products"]:
        cap, term, _ = profiles[owner[p["id"]]]
        candidates = [r for r in rows_by_code[p["id"]] if _row_eligible(r, cap, term)]
        stored = {k: v for k, v in p.items() if k != "id"}
        as_clean = [
            {**{k: r[k] for k in stored if k != "categories_en"}, "categories_en": r["categories"]}
            for r in candidates
        ]
        assert stored in as_clean


def test_same_seed_same_menus_under_other_partitioning(spark, medium_dir):
    first = sorted(tuple(r) for r in menus.generate_weekly_menus(spark, medium_dir).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(tuple(r) for r in menus.generate_weekly_menus(spark, medium_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second
