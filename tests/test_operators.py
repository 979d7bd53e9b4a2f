"""Operators checked against brute-force versions on small built rows."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sifter.operators.metrics import global_rank, period_sums, rank_bands, share_of_total
from sifter.operators.relational import broadcast_if_small, cache_scope, latest_per_key, mark_known
from sifter.plans import monitoring, reports


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_global_rank_equals_single_partition_rank(spark, buckets):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 0, 1, 2, 2, 3, 5, 5, 5, 8, 13, i + 20]) if i % 9 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v int")
    expected = df.select(
        "id",
        F.rank().over(Window.orderBy(F.desc("v"))).alias("r"),
        F.when(F.col("v").isNotNull(), F.rank().over(Window.orderBy(F.asc_nulls_last("v")))).alias("a"),
    )
    got = global_rank(df, "v", "r", ascending_rank_col="a", buckets=buckets).select("id", "r", "a")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_global_rank_within_groups_equals_partitioned_rank(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, 1, 2, 2, 3, 7, 7])) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    expected = df.select("id", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))).alias("r"))
    got = global_rank(df, "v", "r", buckets=4, by=["g"]).select("id", "r")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_rank_bands_need_21_rows_for_a_middle(spark):
    for n, middles in ((20, 0), (21, 1)):
        df = spark.createDataFrame([(i, i) for i in range(n)], "id int, v int")
        ranked = global_rank(df, "v", "r", ascending_rank_col="a")
        bands = [r[0] for r in ranked.select(rank_bands(F.col("r"), F.col("a"))).collect()]
        assert bands.count("Middle") == middles
        assert bands.count("Top 10") == 10


def test_period_sums_boundaries(spark):
    as_of = date(2024, 3, 17)
    rows = [(as_of - timedelta(days=d), Decimal(d + 1)) for d in (0, 6, 7, 13, 14)]
    df = spark.createDataFrame(rows, "d date, v decimal(12,2)").withColumn("as_of", F.lit(as_of))
    last, prev = period_sums(F.col("d"), F.col("as_of"), F.col("v"))
    r = df.agg(last.alias("l"), prev.alias("p")).first()
    assert r.l == Decimal("1") + Decimal("7") and r.p == Decimal("8") + Decimal("14")


def test_share_of_total_per_group_and_overall(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 4)], "g string, v int")
    per = sorted((str(r.g), r.v, r.t) for r in share_of_total(df, "v", "t", by=["g"]).collect())
    assert per == [("None", 4, 4), ("a", 1, 4), ("a", 3, 4)]
    assert {r.t for r in share_of_total(df, "v", "t").collect()} == {8}


def test_mark_known_never_multiplies_rows(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    dim = spark.createDataFrame([(1,), (1,), (3,)], "k bigint")
    for limit in (0, 10):
        out = sorted((r.k, r.m) for r in mark_known(facts, dim, "k", "m", max_broadcast_rows=limit).collect()
                     if r.k is not None)
        assert out == [(1, True), (2, None)]
        assert mark_known(facts, dim, "k", "m", max_broadcast_rows=limit).count() == 3


def test_a_heavy_key_is_dealt_out_to_many_tasks(spark):
    rows = [(1 if i % 10 == 0 else None if i % 10 == 1 else i, i) for i in range(4000)]
    facts = spark.createDataFrame(rows, "k bigint, n int")
    dim = spark.createDataFrame([(1,)] + [(i,) for i in range(0, 4000, 3)], "k bigint")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        out = mark_known(facts, dim, "k", "m", max_broadcast_rows=0).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    known = {1, *range(0, 4000, 3)}
    assert sorted((r.n, bool(r.m)) for r in out) == [(n, k in known) for k, n in rows]
    assert len({r.task for r in out if r.k == 1}) > 4 and len({r.task for r in out if r.k is None}) > 4


def test_latest_per_key_collapses_copies(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (2, 1, "z")] + [(3, 1, "x")] * 50,
                               "k int, c int, h string")
    out = sorted((r.k, r.h) for r in latest_per_key(df, ["k"], [F.desc("c"), F.desc("h")]).collect())
    assert out == [(1, "c"), (2, "z"), (3, "x")]


def test_empty_entity_has_null_quarantine_rate(spark):
    empty = spark.createDataFrame([], "x int")
    one = spark.createDataFrame([(1,)], "x int")
    silver = {e: spark.createDataFrame([], "_dq_warnings array<string>") for e in monitoring.UPDATE_ORDER}
    bronze = {e: (empty if e == "suppliers" else one) for e in monitoring.UPDATE_ORDER}
    q = spark.createDataFrame([("franchises",)], "entity string")
    rows = {r.entity: r for r in monitoring.dq_entities(bronze, silver, q).collect()}
    assert rows["suppliers"].quarantine_pct is None and rows["suppliers"].bronze_records == 0
    assert rows["franchises"].quarantine_pct == 100.0 and rows["customers"].quarantined_records == 0


def test_supplier_without_trading_shop_and_unknown_bucket(spark):
    suppliers = spark.createDataFrame(
        [(1, "One", "flour", "Asia", "Y"), (2, "Two", "milk", "Europe", "N")],
        "supplier_id bigint, supplier_name string, ingredient string, continent string, approved string",
    )
    perf = spark.createDataFrame(
        [(10, 1, True, Decimal("10.00"), Decimal("5.00")), (11, 9, False, Decimal("4.00"), Decimal("1.00")),
         (12, None, False, Decimal("6.00"), Decimal("2.00"))],
        "franchise_id bigint, supplier_id bigint, supplier_known boolean, revenue decimal(32,2), "
        "avg_daily_revenue decimal(33,2)",
    )
    rows = {r.supplier_id: r for r in reports.supplier_performance(suppliers, perf).collect()}
    assert rows[2].franchises_supplied == 0 and rows[2].revenue == 0 and rows[2].avg_revenue_per_franchise is None
    assert rows[-1].supplier_name == "Unknown supplier" and rows[-1].franchises_supplied == 2
    assert rows[-1].revenue == Decimal("10.00") and rows[-1].avg_revenue_per_franchise == Decimal("5.00")


def test_lookup_caches_are_released_with_their_scope(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "k int")
    with cache_scope():
        small = broadcast_if_small(df, max_rows=100)
        assert small.count() == 10
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
    assert broadcast_if_small(df, max_rows=5) is df
    assert not df.storageLevel.useMemory
