"""Round trips through delimited files and JDBC, the warehouse load, and the
queries whose choice is open (quarantine, sampling, picking, numbering)."""

from __future__ import annotations

import os
import subprocess
import sys
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pantry.operators import catalogue_sql as CS
from pantry.operators.cleaning import clean_products
from pantry.operators.warehouse import menu_energy_by_user
from pantry.plans import catalogue, dimensions, menus
from pantry.schemas import RAW_COLUMNS
from pantry.sources.tables import Tables
from pantry.sources.versioned import read_latest

from compare import duck, rows_of_duck, rows_of_spark

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_seed_files_round_trip_exactly(spark, odd_dir, tmp_path):
    report = dimensions.seed_dimensions(spark, odd_dir, str(tmp_path / "seeds")).collect()
    assert {r.table_name for r in report} == {"users", "regimes", "allergies", "countries"}
    assert all(r.same for r in report)
    users = read_latest(spark, str(tmp_path / "seeds" / "tables" / "users"))
    assert users.filter(F.col("country_code") == "NA").count() == Tables(
        spark, odd_dir
    ).users.filter(F.col("country_code") == "NA").count()


def test_the_quarantine_reads_the_export_once(spark, small_dir, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    raw = Tables(spark, small_dir).food_products
    catalogue.split_and_write(raw.mapInArrow(count, raw.schema), str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert read.value == raw.count()


def test_quarantine_and_kept_rows_partition_the_export(spark, odd_dir, tmp_path):
    rejected = catalogue.quarantine_bad_products(spark, odd_dir, str(tmp_path / "q"))
    kept = read_latest(spark, str(tmp_path / "q" / "clean"))
    raw = Tables(spark, odd_dir).food_products
    assert rejected.count() + kept.count() == raw.count()
    assert rejected.columns == RAW_COLUMNS + ["reason"]
    by_reason = {r.reason: r.n for r in rejected.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    want = {r[0]: r[1] for r in duck(odd_dir).execute(CS.REJECTS_BY_REASON_SQL).fetchall()}
    assert by_reason == want
    assert rows_of_spark(kept) == rows_of_duck(duck(odd_dir), CS.CLEAN_PRODUCTS_SQL)
    assert rejected.drop("reason").exceptAll(raw).isEmpty()


def test_sample_is_seeded_and_within_bounds(spark, medium_dir):
    n = clean_products(Tables(spark, medium_dir).food_products).count()
    a = rows_of_spark(catalogue.sample_rows(spark, medium_dir, 0.1, 7))
    b = rows_of_spark(catalogue.sample_rows(spark, medium_dir, 0.1, 7))
    c = rows_of_spark(catalogue.sample_rows(spark, medium_dir, 0.1, 8))
    assert a == b and a != c
    k = sum(a.values())
    assert abs(k - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1
    assert not a - rows_of_spark(catalogue.clean_products(spark, medium_dir))


def test_pick_is_reproducible_and_unused(spark, medium_dir):
    first = menus.pick_one(spark, medium_dir, seed=3, k=5).collect()
    again = menus.pick_one(spark, medium_dir, seed=3, k=5).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again)) and len(first) == 5
    unused = {r.code for r in menus.exclude_used(spark, medium_dir).collect()}
    assert {r.code for r in first} <= unused


def test_number_menus_after_offset(spark, medium_dir):
    ids = sorted(r.menu_id for r in menus.number_menus(spark, medium_dir, offset=40).collect())
    assert ids == list(range(41, 41 + len(ids)))


def test_weekly_menu_for_lowest_servable_user(spark, medium_dir):
    days = menus.weekly_menu(spark, medium_dir, menu_id=9).collect()
    assert sorted(d.day_of_week for d in days) == list(range(1, 8))
    codes = [c for d in days for c in d[3:]]
    assert len(set(codes)) == 35 and None not in codes
    unused = {r.code for r in menus.exclude_used(spark, medium_dir).collect()}
    assert set(codes) <= unused
    assert {d.id for d in days} == {f"9_{k}" for k in range(1, 8)}


def test_replacing_a_table_keeps_the_old_version_readable_until_done(spark, small_dir, tmp_path):
    target = str(tmp_path / "clean")
    first = catalogue.clean_catalogue_job(spark, small_dir, target).count()
    second = catalogue.clean_catalogue_job(spark, small_dir, target)
    assert second.count() == first == read_latest(spark, target).count()


def test_menu_energy_by_user(spark):
    users = spark.createDataFrame([(1, 5), (2, None), (3, 5), (4, 5)], "id long, diet_id long")
    regimes = spark.createDataFrame([(5, 1000.0)], "regime_id long, calories_max float")
    menus = spark.createDataFrame([(10, 1), (10, 1), (11, 1), (12, 2), (13, 3), (14, 99)], "id long, user_id long")
    nan = float("nan")
    days = spark.createDataFrame(
        [(10, 900.0), (10, 1000.004), (11, 1300.0), (11, None), (12, 50.0), (13, nan), (14, 1.0)],
        "menu_id long, energy_kcal_100g double",
    )
    got = {r["user_id"]: tuple(r)[1:] for r in menu_energy_by_user(users, regimes, menus, days).collect()}
    total = 900.0 + 1000.004 + 1300.0
    assert got == {
        1: (1000.0, 4, 1, pytest.approx(total), pytest.approx(total / 3), 1300.0, 1),
        2: (None, 1, 0, 50.0, 50.0, 50.0, None),
        3: (1000.0, 1, 1, None, None, None, 0),
    }
