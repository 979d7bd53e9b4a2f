"""Previews of rule changes and customer segments, against plain recomputation."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from sifter.functions.rules import Rule
from sifter.plans.entities import PAYMENT_METHODS, TRANSACTIONS
from sifter.plans.queries import customer_segments, preview_rule_change
from sifter.plans.retail import RetailRun, clock
from sifter.plans.rule_preview import accepting_payment, preview_rule_change as preview
from sifter.plans.segments import segment_customers, segment_errors


def _shops(run) -> dict:
    """Sales, revenue and rank per shop, from the silver sales."""
    shops = defaultdict(lambda: [0, 0])
    for shop, price in run.silver("transactions").select("franchise_id", "total_price").collect():
        shops[shop][0] += 1
        shops[shop][1] += price
    return {s: (n, r, 1 + sum(other > r for _, other in shops.values())) for s, (n, r) in shops.items()}


def test_preview_equals_two_separate_runs(spark, odd):
    rules = lambda now: [
        Rule(r.name, F.col("payment_method").isin(*PAYMENT_METHODS, "CASH")) if r.name == "payment_method_valid" else r
        for r in TRANSACTIONS.rules(now)
    ]
    now = _shops(RetailRun.from_folder(spark, odd))
    new = _shops(RetailRun.from_folder(spark, odd, specs={"transactions": replace(TRANSACTIONS, rules=rules)}))
    assert now != new
    found = {r[0]: tuple(r)[1:] for r in preview_rule_change(spark, odd).collect()}
    none = (0, 0, None)
    pairs = {s: zip(now.get(s, none), new.get(s, none), strict=True) for s in now.keys() | new.keys()}
    assert found == {s: tuple(v for pair in p for v in pair) for s, p in pairs.items()}


def test_unchanged_rules_change_nothing_and_no_method_leaves_no_sales(spark, odd):
    run = RetailRun.from_folder(spark, odd)
    same = preview(run, accepting_payment(*PAYMENT_METHODS)).collect()
    assert same and all(r.transactions_now == r.transactions_new and r.rank_now == r.rank_new for r in same)
    none = preview(run, accepting_payment("")).collect()
    assert {(r.transactions_new, r.revenue_new, r.rank_new) for r in none} == {(0, 0, None)}


def _distance(a, b) -> float:
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def test_segments_are_tight_and_ordered(spark, sf001):
    rows = customer_segments(spark, sf001).select("customer_id", "transactions", "revenue", "last_sale_ts")
    found = segment_customers(rows, clock("2024-03-21"))
    groups = defaultdict(list)
    for r in found.collect():
        groups[r.segment].append(r)
    assert sorted(groups) == [1, 2, 3, 4, 5]
    revenue = [sum(r.revenue for r in groups[s]) / len(groups[s]) for s in sorted(groups)]
    assert revenue == sorted(revenue, reverse=True)
    means = {s: [sum(x) / len(g) for x in zip(*(r.measures for r in g), strict=True)] for s, g in groups.items()}
    error = sum(_distance(r.measures, means[s]) for s, g in groups.items() for r in g)
    nearest = sum(min(_distance(r.measures, m) for m in means.values()) for g in groups.values() for r in g)
    assert nearest >= 0.99 * error

    line = sorted((r for g in groups.values() for r in g), key=lambda r: (r.revenue, r.customer_id), reverse=True)
    parts = [[r.measures for i, r in enumerate(line) if i * 5 // len(line) == p] for p in range(5)]
    plain = sum(_distance(m, [sum(x) / len(p) for x in zip(*p, strict=True)]) for p in parts for m in p)
    errors = segment_errors(found).first()
    assert abs(errors.error - error) < 1e-6 * error and abs(errors.plain_error - plain) < 1e-6 * plain
    assert error <= plain


def test_equal_and_missing_customers(spark):
    """Made-up customers: three alike, one without sales."""
    schema = "customer_id bigint, transactions bigint, revenue decimal(22,2), last_sale_ts timestamp"
    at = F.lit("2024-03-02").cast("timestamp")
    rows = spark.range(4).select(
        F.col("id").alias("customer_id"), F.when(F.col("id") < 3, 2).otherwise(0).cast("bigint").alias("transactions"),
        F.lit(5).cast("decimal(22,2)").alias("revenue"), at.alias("last_sale_ts"),
    )
    found = segment_customers(rows, clock("2024-03-21")).collect()
    assert len(found) == 3 and {(r.segment, tuple(r.measures)) for r in found} == {(1, (0.0, 0.0, 0.0))}
    assert segment_customers(spark.createDataFrame([], schema), clock("2024-03-21")).isEmpty()
