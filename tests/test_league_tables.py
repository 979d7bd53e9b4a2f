"""League tables of shops and products against sums over small hand-made daily sales."""

from __future__ import annotations

from collections import defaultdict

from sifter.plans.retail import RetailRun
from sifter.plans import reports


def test_shop_totals_ranks_and_growth(spark, sf001):
    run = RetailRun.from_folder(spark, sf001)
    franchises, suppliers = run.silver("franchises"), run.silver("suppliers")
    daily = reports.franchise_daily(run.silver("transactions"), franchises)
    days = daily.select("franchise_id", "sales_date", "revenue").collect()
    last = max(d.sales_date for d in days)
    total, week, week_before = defaultdict(int), defaultdict(int), defaultdict(int)
    for d in days:
        age = (last - d.sales_date).days
        total[d.franchise_id] += d.revenue
        if age < 14:
            (week if age < 7 else week_before)[d.franchise_id] += d.revenue
    rows = reports.franchise_performance(daily, franchises, suppliers).collect()
    assert {r.franchise_id for r in rows} == set(total)
    for r in rows:
        assert r.revenue == total[r.franchise_id]
        assert r.revenue_rank == 1 + sum(v > r.revenue for v in total.values())
        assert (r.revenue_last_7d, r.revenue_prev_7d) == (week[r.franchise_id], week_before[r.franchise_id])


def test_product_totals_and_shares(spark, sf001):
    run = RetailRun.from_folder(spark, sf001)
    sales = run.silver("transactions")
    rows = reports.product_performance(reports.product_daily(sales, run.silver("franchises")), sales).collect()
    total, price = defaultdict(int), {}
    for s in sales.select("product", "total_price", "unit_price").collect():
        total[s["product"]] += s.total_price
        price[s["product"]] = max(price.get(s["product"], 0), s.unit_price)
    assert {r["product"]: r.revenue for r in rows} == total
    assert {r["product"]: r.list_price for r in rows} == price
    assert abs(sum(r.revenue_share_pct for r in rows) - 100) < 1
