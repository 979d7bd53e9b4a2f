"""The streaming update job: equality with the batch definition, replays, increments, gates."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from sifter.plans import monitoring, reports
from sifter.plans.retail import RetailRun
from sifter.sources import days, store
from sifter.sources.changelog import RAW_SCHEMAS, ChangeFeed, read_change_log, read_feed, table_feeds
from sifter.streaming import tables, update
from sifter.streaming.changes import restated_days
from sifter.streaming.tables import Layout, read_quarantine, read_report, read_silver
from sifter.streaming.update import run_update

CUT = datetime(2024, 3, 4)
ENTITIES = ("suppliers", "franchises", "customers", "transactions")


def same_rows(a, b, drop=("_ingested_at",)) -> bool:
    a, b = a.drop(*drop), b.drop(*drop)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def counts(df) -> dict:
    return {r.dataset: r.records for r in df.collect()}


@pytest.fixture(scope="module")
def single(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("single"))
    first = counts(run_update(spark, table_feeds(sf001), root))
    again = counts(run_update(spark, table_feeds(sf001), root))
    return Layout(root), first, again


def deliver(spark, sf_dir, feeds_root, part):
    feeds = {}
    for e in ENTITIES:
        log = read_change_log(spark, sf_dir, e)
        rows = log.where(F.col("_committed_at") <= F.lit(CUT)) if part == 1 else log.where(F.col("_committed_at") > F.lit(CUT))
        rows.write.mode("overwrite").parquet(f"{feeds_root}/raw_{e}/delivery={part}")
        feeds[e] = ChangeFeed(e, f"{feeds_root}/raw_{e}/*", "*.parquet")
    return feeds


@pytest.fixture(scope="module")
def two(spark, sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("two"))
    layout = Layout(f"{base}/data")
    feeds = deliver(spark, sf001, f"{base}/feeds", 1)
    run_update(spark, feeds, layout.root)
    deliver(spark, sf001, f"{base}/feeds", 2)
    final = counts(run_update(spark, feeds, layout.root, touched_dates_only=True))
    return layout, feeds, final


def test_stream_equals_batch(spark, sf001, single):
    layout, first, _ = single
    run = RetailRun.from_folder(spark, sf001)
    for e in ENTITIES:
        assert same_rows(read_silver(spark, layout, e), run.silver(e))
    assert same_rows(read_quarantine(spark, layout), run.quarantine)
    assert first["bronze_transactions"] == run.bronze("transactions").count()


def test_rerun_without_new_commits_changes_nothing(single):
    _, first, again = single
    assert first == again
    assert len(first) == 17


def test_reports_stored_after_gates(spark, sf001, single):
    layout, _, _ = single
    run = RetailRun.from_folder(spark, sf001)
    stored = read_report(spark, layout, "franchise_daily")
    assert same_rows(stored, reports.franchise_daily(run.silver("transactions"), run.silver("franchises")))


def test_two_deliveries_ingest_every_appended_row_once(two, single):
    _, _, final = two
    _, full, _ = single
    for e in ENTITIES:
        assert final[f"bronze_{e}"] == full[f"bronze_{e}"]
    for e in ("suppliers", "franchises", "customers"):
        assert final[f"silver_{e}"] == full[f"silver_{e}"]


def test_touched_dates_refresh_equals_full_recompute(spark, two):
    layout = two[0]
    stored = read_report(spark, layout, "franchise_daily")
    full = reports.franchise_daily(read_silver(spark, layout, "transactions"), read_silver(spark, layout, "franchises"))
    assert same_rows(stored, full, drop=())


def test_a_late_sale_rewrites_its_own_day_only(spark, two):
    layout, feeds, _ = two
    table = layout.gold("franchise_daily")
    before = days.written_by(spark, table, 2)
    day = sorted(before)[3]
    sale = read_silver(spark, layout, "transactions", where=F.col("txn_date") == day).first()
    # A made-up further sale of the same customer, committed last.
    copied = F.trim("transactionID") == str(sale.transaction_id)
    late = read_feed(spark, feeds["transactions"]).where(copied & (F.col("_commit") == sale["_commit"])).limit(1)
    late = late.withColumns({"transactionID": F.lit("99"), "_commit": F.lit(10**9).cast("bigint")})
    late.write.parquet(feeds["transactions"].folder.replace("*", "delivery=3"))
    run_update(spark, feeds, layout.root, touched_dates_only=True)
    assert days.written_by(spark, table, 3) == before | {day: 3}
    assert store.folders(spark, f"{table}/rows/v=3", "sales_date=") == [day.isoformat()]
    full = reports.franchise_daily(read_silver(spark, layout, "transactions"), read_silver(spark, layout, "franchises"))
    assert same_rows(read_report(spark, layout, "franchise_daily"), full, drop=())


def test_restated_days_differ_where_both_present(spark, two):
    diff = restated_days(*(read_report(spark, two[0], "franchise_daily", v) for v in (1, 2)))
    both = diff.where(F.col("revenue_before").isNotNull() & F.col("revenue_after").isNotNull())
    assert both.where((F.col("revenue_before") == F.col("revenue_after")) &
                      (F.col("transactions_before") == F.col("transactions_after"))).count() == 0
    assert diff.count() > 0


def test_orphans_empty_after_single_run_and_drift_empty(spark, single):
    layout = single[0]
    assert update.orphans_after_update(spark, layout).count() == 0
    assert update.drift_after_update(spark, layout).count() == 0


def test_full_refresh_needs_a_new_root(spark, sf001, single):
    with pytest.raises(ValueError):
        update.full_refresh(spark, table_feeds(sf001), single[0].root)


def test_backlog_split_into_micro_batches_gives_the_same_tables(spark, sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("split"))
    deliver(spark, sf001, f"{base}/feeds", 1)
    feeds = deliver(spark, sf001, f"{base}/feeds", 2)
    layout = Layout(f"{base}/data")
    run_update(spark, feeds, layout.root, max_files_per_batch=1)
    assert len(store.versions(spark, layout.silver("transactions") + "/changes")) >= 2
    run = RetailRun.from_folder(spark, sf001)
    for e in ENTITIES:
        assert same_rows(read_silver(spark, layout, e), run.silver(e))
    assert same_rows(read_quarantine(spark, layout), run.quarantine)


def supplier_rows(spark, rows):
    """Made-up supplier log rows of (commit, change type, supplier id)."""
    schema = RAW_SCHEMAS["suppliers"]
    known = {"_commit": 0, "_change_type": 1, "supplierID": 2}
    return spark.createDataFrame([tuple(r[known[n]] if n in known else None for n in schema.names) for r in rows], schema)


@pytest.mark.parametrize("delivered", ["at once", "file by file", "in two runs"])
def test_rewrite_commit_in_two_files_is_skipped_whole(spark, tmp_path, delivered):
    folder, layout = f"{tmp_path}/feed", Layout(f"{tmp_path}/data")
    feed = ChangeFeed("suppliers", f"{folder}/*", "*.parquet")
    clock = F.lit(CUT)

    def take(files_per_batch=None):
        update._await_all([update.start_ingest(spark, feed, layout, clock, files_per_batch)])

    supplier_rows(spark, [(1, "insert", "1"), (2, "insert", "3")]).coalesce(1).write.parquet(f"{folder}/a")
    if delivered == "in two runs":
        take()
    supplier_rows(spark, [(2, "update", "1")]).coalesce(1).write.parquet(f"{folder}/b")
    take(1 if delivered == "file by file" else None)
    assert [r["supplierID"] for r in tables.read_bronze(spark, layout, "suppliers").collect()] == ["1"]


def test_report_catches_up_after_an_update_that_stopped_before_it(spark, sf001, tmp_path, monkeypatch):
    feeds, layout = deliver(spark, sf001, f"{tmp_path}/feeds", 1), Layout(f"{tmp_path}/data")
    run_update(spark, feeds, layout.root)
    deliver(spark, sf001, f"{tmp_path}/feeds", 2)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(update, "refresh_reports", stop)
        with pytest.raises(KeyboardInterrupt):
            run_update(spark, feeds, layout.root, touched_dates_only=True)
    run_update(spark, feeds, layout.root, touched_dates_only=True)
    stored = read_report(spark, layout, "franchise_daily")
    tables = [read_silver(spark, layout, e) for e in ("transactions", "franchises")]
    assert same_rows(stored, reports.franchise_daily(*tables), drop=())


def test_empty_partitioned_version_can_be_read(spark, tmp_path):
    empty = spark.createDataFrame([], "id bigint, day date")
    store.write_version(empty, f"{tmp_path}/t", 0, ("day",))
    assert dict(store.read_latest(spark, f"{tmp_path}/t").dtypes) == {"id": "bigint", "day": "date"}


def test_each_update_stores_its_report_checks(spark, single):
    layout, first, _ = single
    found = tables.report_check_history(spark, layout).collect()
    assert len(found) == 10 and {r.update_id for r in found} == {1, 2}
    assert all(r.violations == 0 and r.checked_rows == first[r.report] for r in found)


def test_a_commit_that_proves_to_be_a_rewrite_is_taken_back_everywhere(spark, sf001, tmp_path):
    """Made-up delivery: all inserts first, then the updates and deletes of the same commits."""
    feeds, layout = {}, Layout(f"{tmp_path}/data")
    for part in (1, 2):
        for e in ENTITIES:
            log, folder = read_change_log(spark, sf001, e), f"{tmp_path}/feeds/raw_{e}"
            inserted = F.col("_change_type") == "insert"
            log.where(inserted if part == 1 else ~inserted).write.parquet(f"{folder}/delivery={part}")
            feeds[e] = ChangeFeed(e, f"{folder}/*", "*.parquet")
        found = counts(run_update(spark, feeds, layout.root))
    run = RetailRun.from_folder(spark, sf001)
    for e in ENTITIES:
        assert found[f"bronze_{e}"] == run.bronze(e).count()
        assert same_rows(read_silver(spark, layout, e), run.silver(e))
    assert same_rows(read_quarantine(spark, layout), run.quarantine)
    rule = ["entity", "rule", "passed_records", "failed_records"]
    history = tables.rule_metrics_history(spark, layout)
    summed = history.groupBy("entity", "rule").agg(*(F.sum(c).alias(c) for c in rule[2:]))
    expected = monitoring.rule_metrics({e: run.checked(e) for e in ENTITIES}, run.now)
    assert same_rows(summed, expected.select(*rule), drop=())
    assert {r.update_id for r in history.collect()} == {1, 2}
    daily = reports.franchise_daily(run.silver("transactions"), run.silver("franchises"))
    assert same_rows(read_report(spark, layout, "franchise_daily"), daily)
    assert counts(run_update(spark, feeds, layout.root)) == found
