"""Streaming jobs: equal to the batch results, independent of batch split, restartable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pantry.operators import catalogue_sql as CS
from pantry.sources.tables import Tables
from pantry.streaming import catalogue as S

from compare import assert_same, duck, rows_of_duck, rows_of_spark


def _export_files(spark, folder, path, parts=3, where=None):
    raw = Tables(spark, folder).food_products
    if where is not None:
        raw = raw.filter(where)
    raw.repartition(parts).write.mode("append").parquet(path)


def test_stream_clean_equals_batch_clean(spark, odd_dir, tmp_path):
    src = str(tmp_path / "src")
    _export_files(spark, odd_dir, src, parts=4)
    S.stream_clean_catalogue(spark, src, str(tmp_path / "out"), str(tmp_path / "ckpt"), files_per_trigger=1)
    assert_same(spark.read.parquet(str(tmp_path / "out")), duck(odd_dir), CS.CLEAN_PRODUCTS_SQL)


def test_stream_clean_resumes_without_loss_or_repeats(spark, odd_dir, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = F.xxhash64("code", "product_name", "fat_100g") % 2 == 0
    _export_files(spark, odd_dir, src, parts=2, where=half)
    S.stream_clean_catalogue(spark, src, out, ckpt, files_per_trigger=1)
    first = spark.read.parquet(out).count()
    # The stream stops; the rest of the export arrives; the same checkpoint resumes.
    _export_files(spark, odd_dir, src, parts=2, where=~half | half.isNull())
    S.stream_clean_catalogue(spark, src, out, ckpt, files_per_trigger=1)
    result = spark.read.parquet(out)
    assert result.count() >= first
    assert_same(result, duck(odd_dir), CS.CLEAN_PRODUCTS_SQL)


def test_reject_counts_equal_batch_counts_after_restart(spark, odd_dir, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    half = F.xxhash64("code", "nova_group") % 2 == 0
    _export_files(spark, odd_dir, src, parts=2, where=half)
    S.stream_rejects_by_reason(spark, src, out, ckpt, files_per_trigger=1)
    _export_files(spark, odd_dir, src, parts=3, where=~half | half.isNull())
    S.stream_rejects_by_reason(spark, src, out, ckpt, files_per_trigger=1)
    assert_same(S.reject_counts(spark, out), duck(odd_dir), CS.REJECTS_BY_REASON_SQL)


def test_merge_keeps_newest_version_whatever_the_order(spark, odd_dir, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "current"), str(tmp_path / "ckpt")
    newer = F.col("last_modified_t") >= F.lit("1700000000")
    # Newer rows arrive first, older ones later.
    _export_files(spark, odd_dir, src, parts=2, where=newer)
    S.merge_catalogue_updates(spark, src, out, ckpt, files_per_trigger=1)
    _export_files(spark, odd_dir, src, parts=2, where=~newer | newer.isNull())
    S.merge_catalogue_updates(spark, src, out, ckpt, files_per_trigger=1)
    got = rows_of_spark(S.current_products(spark, out))

    candidates = rows_of_duck(duck(odd_dir), CS.STAMPED_CLEAN_ROWS_SQL)
    newest = {}
    for row in candidates:
        newest[row[0]] = max(newest.get(row[0], row[20]), row[20])
    assert sum(got.values()) == len(newest)
    for row in got:
        assert row[20] == newest[row[0]]
        assert row in candidates, f"code {row[0]} holds a row that never arrived"


def _product(spark, rows):
    """Clean rows of the given (code, last_modified_t), other columns NULL."""
    table = spark.createDataFrame(rows, "code long, last_modified_t long")
    others = [f"CAST(NULL AS {t.simpleString()}) AS {c}" for c, t in dict(S.CATALOGUE_TYPES).items() if c != "code"]
    return table.selectExpr("code", *others, "last_modified_t")


def test_a_write_cut_short_loses_no_stored_product(spark, tmp_path):
    target = str(tmp_path / "current")
    S.merge_into_current(_product(spark, [(c, 10) for c in range(20)]), target, 0)
    # A second batch stopped after one of its files: there is no _SUCCESS marker.
    half = f"{target}/batch_id=1/attempt=0"
    _product(spark, [(3, 99)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert S.current_products(spark, target).count() == 20
    S.merge_into_current(_product(spark, [(3, 12), (4, 9), (50, 1)]), target, 1)
    want = {**{c: 10 for c in range(20)}, 3: 12, 50: 1}
    for _ in range(2):
        got = S.current_products(spark, target).select("code", "last_modified_t").collect()
        assert sorted(map(tuple, got)) == sorted(want.items())
        S.compact_products(spark, target)
    S.merge_into_current(_product(spark, [(4, 11)]), target, 2)
    assert S.current_products(spark, target).filter("code = 4").first()["last_modified_t"] == 11


@pytest.fixture(autouse=True)
def _no_active_streams(spark):
    yield
    for q in spark.streams.active:
        q.stop()
