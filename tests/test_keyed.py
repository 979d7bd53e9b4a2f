"""Keyed tables stored as appended versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from sifter.sources import keyed, store

ORDER = lambda: [F.col("commit").desc()]


def add(spark, table, batch, rows):
    df = spark.createDataFrame(rows, "id bigint, day string, commit bigint")
    keyed.append_changes(df, table, batch, "id", ORDER(), ("day",))


def current(spark, table, **options):
    rows = keyed.read_current(spark, table, "id", ORDER(), **options)
    return {r.id: (r.day, r.commit) for r in rows.collect()}


def test_reads_are_the_same_before_and_after_merging(spark, tmp_path):
    table = f"{tmp_path}/sales"
    assert keyed.read_current(spark, table, "id", ORDER()) is None
    add(spark, table, 0, [(i, "a", 1) for i in range(2000)] + [(0, "a", 0)])
    size = store.stored_bytes(spark, table)
    add(spark, table, 1, [(1, "b", 2), (2, "a", 0)])
    add(spark, table, 1, [(1, "b", 2), (2, "a", 0)])
    assert store.stored_bytes(spark, f"{table}/changes/v=1") < size
    expected = {i: ("a", 1) for i in range(2000)} | {1: ("b", 2)}
    assert current(spark, table) == expected
    assert not keyed.merge_if_due(spark, table, "id", ORDER(), ("day",), share=100)
    assert keyed.merge_if_due(spark, table, "id", ORDER(), ("day",), share=0)
    assert store.versions(spark, f"{table}/merged") == [1]
    assert current(spark, table) == expected
    assert current(spark, table, before=1)[1] == ("a", 1)


def test_a_moved_row_leaves_its_old_day(spark, tmp_path):
    table = f"{tmp_path}/sales"
    add(spark, table, 0, [(1, "a", 1), (2, "a", 1)])
    add(spark, table, 1, [(1, "b", 2)])
    assert current(spark, table, where=F.col("day") == "a") == {2: ("a", 1)}
    assert current(spark, table, where=F.col("day") == "b") == {1: ("b", 2)}
