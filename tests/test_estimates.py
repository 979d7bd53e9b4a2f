"""Approximate queries against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sifter.plans import analysis, queries, reports
from sifter.plans.retail import RetailRun


def within(approx: int, exact: int, rel: float, floor: int) -> bool:
    return abs(approx - exact) <= max(floor, rel * exact)


def test_approx_distinct_customers_per_shop_day(spark, sf01):
    run = RetailRun.from_folder(spark, sf01)
    tx, fr = run.silver("transactions"), run.silver("franchises")
    exact = {(r.franchise_id, r.sales_date): r.customers for r in reports.franchise_daily(tx, fr).collect()}
    approx = {(r.franchise_id, r.sales_date): r.customers_approx
              for r in analysis.approx_franchise_daily_customers(analysis.shop_day_sketches(tx), fr).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k], 0.10, 2) for k in exact)
    assert sum(within(approx[k], exact[k], 0.05, 1) for k in exact) >= 0.95 * len(exact)


def test_region_customers_merged_from_shop_day_sketches(spark, sf01):
    run = RetailRun.from_folder(spark, sf01)
    key = lambda r: (r.region, r.sales_date, r.revenue, r.transactions)
    exact = {key(r): r.customers for r in analysis.region_daily(run.silver("transactions"), run.silver("franchises")).collect()}
    approx = {key(r): r.customers_approx for r in queries.approx_region_daily(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k], 0.10, 2) for k in exact)


def test_approx_product_reach(spark, sf01):
    tx = RetailRun.from_folder(spark, sf01).silver("transactions")
    exact = {r["product"]: r["n"] for r in tx.groupBy("product").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r["product"]: r["customers_approx"] for r in analysis.approx_product_reach(tx).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k], 0.10, 2) for k in exact)


def test_basket_quantiles_fall_within_allowed_positions(spark, sf01):
    tx = RetailRun.from_folder(spark, sf01).silver("transactions")
    prices: dict[int, list] = {}
    for r in tx.select("franchise_id", "total_price").collect():
        prices.setdefault(r.franchise_id, []).append(r.total_price)
    for r in queries.basket_quantiles(spark, sf01).collect():
        values = sorted(prices[r.franchise_id])
        n = len(values)
        assert r.transactions == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.basket_p50), (0.9, r.basket_p90)):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got in allowed
