"""Refresh the stored reports from silver, bronze and quarantine, after their gating checks pass."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.operators.quality import ExpectationFailed, count_violations, gated
from sifter.operators.relational import cache_scope
from sifter.plans import monitoring, reports
from sifter.plans.entities import UPDATE_ORDER
from sifter.sources import days, keyed, store
from sifter.streaming.changes import touched_dates
from sifter.streaming.tables import (
    BY_DAY,
    Layout,
    judged_anew,
    read_bronze,
    read_quarantine,
    read_report,
    read_silver,
    report_versions,
    silver_folder,
    silver_tables,
)

# Beyond this many touched sale days, centuries of sales, the shop-day report is recomputed whole.
MAX_LISTED_DATES = 100_000


def publish(
    spark: SparkSession,
    layout: Layout,
    report: str,
    rows: DataFrame,
    version: int,
    gates: Mapping[str, Column] | None = None,
    replaced: list[date] | None = None,
) -> DataFrame:
    """Write a report as a new version, failing on the first row that breaks a gating check.

    The gate is evaluated inside the write (one pass over the report): a violating row aborts the
    job, the new version never becomes complete, and the previous version stays current.
    ``ExpectationFailed`` is raised in that case. ``replaced`` lists the days that ``rows`` replace
    in a report stored by day. Returns the stored report.
    """
    checked, table = gated(rows, gates) if gates else rows, layout.gold(report)
    try:
        if report in BY_DAY:
            days.write_days(checked, table, version, BY_DAY[report], replaced)
        else:
            store.write_version(checked, table, version)
    except Exception as err:
        if gates and "expectation failed" in str(err):
            raise ExpectationFailed(f"{table}: {str(err).splitlines()[0]}") from err
        raise
    return read_report(spark, layout, report, version)


def _sources(spark: SparkSession, layout: Layout) -> list[tuple[str, int, int, int]]:
    """State of the silver tables that the shop-day report is built from."""
    out = []
    for e in ("transactions", "franchises"):
        table = silver_folder(spark, layout, e)
        out.append((e, keyed.newest_batch(spark, table), keyed.repairs(spark, table), judged_anew(spark, layout, e)))
    return out


def built_from(spark: SparkSession, layout: Layout, version: int) -> dict[str, int]:
    """Silver micro-batches that the shop-day report of an update was built from.

    Empty if not known, or if rows entered or left silver since in another way than by a micro-batch.
    """
    if version not in store.versions(spark, layout.report_sources):
        return {}
    stored = {r["entity"]: r for r in store.read_version(spark, layout.report_sources, version).collect()}
    now = {e: (repairs, anew) for e, _, repairs, anew in _sources(spark, layout)}
    if any((r["repairs"], r["judged_anew"]) != now[e] for e, r in stored.items()):
        return {}
    return {e: r["silver_batch"] for e, r in stored.items()}


def touched_since(spark: SparkSession, layout: Layout, batches: Mapping[str, int]) -> list[date] | None:
    """Sale days whose shop-day rows may differ from those built from the given silver micro-batches."""
    sales, shops = batches["transactions"], batches["franchises"]
    table, fr = silver_folder(spark, layout, "transactions"), read_silver(spark, layout, "franchises")
    before_fr = read_silver(spark, layout, "franchises", before=shops + 1)
    before_tx = keyed.read_versions(spark, table, before=sales + 1)
    dates = touched_dates(before_tx, keyed.changes_after(spark, table, sales), before_fr, fr)
    listed = [r[0] for r in dates.limit(MAX_LISTED_DATES + 1).collect()]
    return listed if len(listed) <= MAX_LISTED_DATES else None


def report_checks(report: str) -> dict[str, Mapping[str, Column]]:
    """Checks of a report by action: 'fail' ones stop its refresh, 'count' ones only count rows."""
    checks = {
        "franchise_daily": {"fail": reports.franchise_daily_gates(), "count": reports.franchise_daily_counted()},
        "franchise_performance": {"fail": reports.franchise_performance_gates()},
        "payment_daily": {"count": reports.payment_daily_counted()},
        "dq_entities": {"count": monitoring.dq_entities_counted()},
    }
    return checks.get(report, {})


def refresh_report(
    spark: SparkSession, layout: Layout, report: str, rows: DataFrame, version: int, replaced: list[date] | None = None
) -> DataFrame:
    """Publish one report and store the outcome of its checks, also when one of them stops it."""
    checks = report_checks(report)

    def record(checked: DataFrame) -> None:
        counted = [count_violations(checked, c).withColumn("action", F.lit(action)) for action, c in checks.items()]
        if counted:
            store.write_batch(reduce(DataFrame.unionByName, counted), f"{layout.report_checks}/report={report}", version)

    try:
        stored = publish(spark, layout, report, rows, version, checks.get("fail"), replaced)
    except ExpectationFailed:
        record(rows)
        raise
    record(stored)
    return stored


def refresh_franchise_daily(
    spark: SparkSession, layout: Layout, version: int, sales: DataFrame, shops: DataFrame, touched_only: bool
) -> DataFrame:
    """The shop-day report of an update, with only the touched sale days written where that is possible."""
    earlier = [v for v in report_versions(spark, layout, "franchise_daily") if v < version]
    batches = built_from(spark, layout, earlier[-1]) if touched_only and earlier else {}
    touched = touched_since(spark, layout, batches) if batches else None
    if touched is not None:
        # A literal list of days prunes the day folders of silver sales at planning time.
        day = F.col("txn_date").isin(touched) if touched else F.lit(False)
        sales = read_silver(spark, layout, "transactions", where=day)
    sources = spark.createDataFrame(
        _sources(spark, layout), "entity string, silver_batch int, repairs int, judged_anew int"
    )
    rows = reports.franchise_daily(sales, shops, gate=False)
    stored = refresh_report(spark, layout, "franchise_daily", rows, version, touched)
    store.write_version(sources, layout.report_sources, version)
    return stored


def refresh_reports(
    spark: SparkSession, layout: Layout, update_id: int, touched_dates_only: bool = False
) -> dict[str, DataFrame]:
    """Recompute the sales and data-quality reports from the stored silver, bronze and quarantine.

    With ``touched_dates_only`` the shop-day report writes only the sale dates touched since the
    silver rows that the stored report was built from, which are noted with each refresh. An update
    that stopped before its reports is therefore caught up by the next one.
    """
    with ExitStack() as held:
        silver = silver_tables(spark, layout)
        if not keyed.is_settled(spark, silver_folder(spark, layout, "transactions")):
            # All reports read the sales, so the latest version of each is picked once for them.
            current = silver["transactions"].drop("_row_hash")
            silver["transactions"] = held.enter_context(store.written_once(current, "current-sales"))
        return _refresh_all(spark, layout, update_id, silver, touched_dates_only)


def _refresh_all(
    spark: SparkSession, layout: Layout, update_id: int, silver: Mapping[str, DataFrame], touched_dates_only: bool
) -> dict[str, DataFrame]:
    tx, fr, sup = silver["transactions"], silver["franchises"], silver["suppliers"]
    out: dict[str, DataFrame] = {}

    def refresh(report: str, rows: DataFrame) -> None:
        out[report] = refresh_report(spark, layout, report, rows, update_id)

    def franchise_chain() -> None:
        daily = refresh_franchise_daily(spark, layout, update_id, tx, fr, touched_dates_only)
        out["franchise_daily"] = daily
        refresh("franchise_performance", reports.franchise_performance(daily, fr, sup, gate=False))
        refresh("supplier_performance", reports.supplier_performance(sup, out["franchise_performance"]))

    def product_chain() -> None:
        refresh("product_daily", reports.product_daily(tx, fr))
        refresh("product_performance", reports.product_performance(out["product_daily"], tx))

    def payment() -> None:
        refresh("payment_daily", reports.payment_daily(tx, fr))

    def quality() -> None:
        quarantine = read_quarantine(spark, layout)
        bronze = {e: read_bronze(spark, layout, e) for e in UPDATE_ORDER}
        refresh("dq_rules", monitoring.dq_rules(quarantine, silver))
        refresh("dq_entities", monitoring.dq_entities(bronze, silver, quarantine))

    # The chains are independent Spark jobs; submitting them together lets the scheduler use
    # the cluster while a small job of one chain is being planned.
    def scoped(chain):
        def run() -> None:
            with cache_scope():
                chain()

        return run

    with ThreadPoolExecutor(max_workers=4) as pool:
        chains = (franchise_chain, product_chain, payment, quality)
        for done in [pool.submit(scoped(chain)) for chain in chains]:
            done.result()
    return out
