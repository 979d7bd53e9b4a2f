"""Daily and data-quality reports against plain sums over the curated rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from sifter.plans import queries
from sifter.plans.retail import RetailRun
from sifter.sources.changelog import ENTITIES

CENT = Decimal("0.01")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def run(spark, folder) -> RetailRun:
    return RetailRun.from_folder(spark, folder)


@pytest.fixture(scope="module")
def sales(run) -> list[tuple]:
    """Every silver sale beside its shop."""
    shops = {r.franchise_id: r for r in run.silver("franchises").collect()}
    return [(s, shops[s.franchise_id]) for s in run.silver("transactions").collect()]


def summed(sales, key) -> dict:
    """Revenue, sales and units per key."""
    out = defaultdict(lambda: [Decimal(0), 0, 0])
    for sale, shop in sales:
        total = out[key(sale, shop)]
        total[0] += sale.total_price
        total[1] += 1
        total[2] += sale.quantity
    return {k: tuple(v) for k, v in out.items()}


def test_shop_days(spark, folder, sales):
    rows = queries.franchise_daily(spark, folder).collect()
    found = {(r.franchise_id, r.sales_date): (r.revenue, r.transactions, r.items_sold) for r in rows}
    assert len(found) == len(rows) and found == summed(sales, lambda s, _: (s.franchise_id, s.txn_date))
    customers, shops = defaultdict(set), {}
    for s, shop in sales:
        customers[s.franchise_id, s.txn_date] |= {s.customer_id} - {None}
        shops[s.franchise_id] = (shop.franchise_name, shop.city, shop.country, shop.region, shop["size"], shop.supplier_id)
    for r in rows:
        assert r.customers == len(customers[r.franchise_id, r.sales_date])
        assert (r.franchise_name, r.city, r.country, r.region, r["size"], r.supplier_id) == shops[r.franchise_id]
        assert r.avg_basket == (r.revenue / r.transactions).quantize(CENT, ROUND_HALF_UP)


def test_product_and_payment_days(spark, folder, sales):
    found = {(r["product"], r.sales_date, r.region): (r.revenue, r.transactions, r.units_sold) for r in queries.product_daily(spark, folder).collect()}
    assert found == summed(sales, lambda s, shop: (s["product"], s.txn_date, shop.region))
    found = {(r.sales_date, r.country, r.payment_method, r.region): (r.revenue, r.transactions) for r in queries.payment_daily(spark, folder).collect()}
    expected = summed(sales, lambda s, shop: (s.txn_date, shop.country, s.payment_method, shop.region))
    assert found == {k: v[:2] for k, v in expected.items()}


def test_revenue_agrees_in_all_reports(spark, folder, sales):
    rows = queries.revenue_reconciliation(spark, folder).collect()
    assert {r.sales_date: r.revenue_silver for r in rows} == {k: v[0] for k, v in summed(sales, lambda s, _: s.txn_date).items()}
    assert all(r.all_equal and len(set(r[1:6])) == 1 for r in rows)


def test_quality_reports(spark, folder, run):
    quarantine = run.quarantine.select("entity", "dq_failed_rules").collect()
    warned = [(e, r[0]) for e in ENTITIES for r in run.silver(e).select("_dq_warnings").collect()]
    expected = Counter((r.entity, rule, "quarantine") for r in quarantine for rule in r.dq_failed_rules)
    expected += Counter((e, rule, "warning") for e, rules in warned for rule in rules)
    assert {(r.entity, r.rule, r.severity): r.failed_records for r in queries.dq_rules(spark, folder).collect()} == expected

    rejected, held = Counter(r.entity for r in quarantine), Counter(e for e, _ in warned)
    warnings = Counter(e for e, rules in warned if rules)
    for r in queries.dq_entities(spark, folder).collect():
        e, delivered = r.entity, run.bronze(r.entity).count()
        assert (r.bronze_records, r.silver_records, r.quarantined_records, r.warned_records) == (delivered, held[e], rejected[e], warnings[e])
        assert r.duplicates_removed == delivered - held[e] - rejected[e]
        assert r.quarantine_pct == float((Decimal(100 * rejected[e]) / delivered).quantize(CENT, ROUND_HALF_UP))


def test_report_checks_find_nothing(spark, folder):
    rows = queries.report_expectations(spark, folder).collect()
    assert sorted((r.report, r.rule, r.action) for r in rows) == [
        ("dq_entities", "reconciles", "count"), ("franchise_daily", "non_negative_revenue", "count"),
        ("franchise_daily", "pk_not_null", "fail"), ("franchise_performance", "pk_not_null", "fail"),
        ("payment_daily", "known_method", "count"),
    ]
    assert not any(r.violations for r in rows)
