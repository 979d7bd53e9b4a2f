"""Version histories and planning analyses on small made-up deliveries, against plain Python."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from builders import customer, franchise, sale, supplier, tables
from sifter.plans import history, queries
from sifter.plans.retail import RetailRun

DAY = {n: datetime(2024, 3, n) for n in range(1, 10)}


def at(commit: int, row: dict) -> dict:
    return row | {"_commit": commit, "_committed_at": DAY[commit]}


def run_of(spark, **rows) -> RetailRun:
    return RetailRun(tables(spark, **rows))


def histories(run: RetailRun, *entities: str) -> list:
    return [history.versions(run.checked(e), run.bronze(e), run.specs[e]) for e in entities]


def test_versions_open_on_changes_only(spark):
    run = run_of(spark, franchises=[
        at(1, franchise()), at(2, franchise()), at(3, franchise(country="uk", name="New")),
        at(4, franchise(size="wrong")), at(5, franchise(country="uk", name="New")), at(6, franchise(supplierID=None)),
    ])
    (found,) = histories(run, "franchises")
    rows = found.orderBy("version").collect()
    assert [(r["version"], r["_commit"], r.valid_from, r.valid_to, r.is_current, r.changed_columns) for r in rows] == [
        (1, 1, DAY[1], DAY[3], False, []),
        (2, 3, DAY[3], DAY[6], False, ["franchise_name", "country", "region"]),
        (3, 6, DAY[6], None, True, ["franchise_name", "country", "supplier_id", "region"]),
    ]


def test_sales_meet_the_supplier_of_their_time(spark):
    run = run_of(
        spark,
        suppliers=[at(1, supplier()), at(3, supplier(approved="N")), at(5, supplier()), at(1, supplier("102", approved="N"))],
        franchises=[at(2, franchise()), at(6, franchise(supplierID="102"))],
        transactions=[sale(str(day), dateTime=f"2024-03-0{day} 00:00:00") for day in range(1, 9)],
    )
    shops, suppliers = histories(run, "franchises", "suppliers")
    found = history.unapproved_supply_sales(run.silver("transactions"), shops, suppliers).orderBy("supplier_id").collect()
    assert [(r.supplier_id, r.transactions, r.revenue, r.first_sale_ts, r.last_sale_ts) for r in found] == [
        (101, 2, 10, DAY[3], DAY[4]), (102, 3, 15, DAY[6], DAY[8]),
    ]


def test_sales_wait_for_the_first_valid_shop_record(spark):
    run = run_of(
        spark,
        franchises=[at(2, franchise("1", size="wrong")), at(3, franchise("1")), at(1, franchise("2"))],
        transactions=[
            at(c, sale(str(i), franchiseID=shop)) for i, (c, shop) in enumerate([(1, "1"), (2, "1"), (3, "1"), (4, "2"), (2, "3"), (2, None)])
        ],
    )
    found = history.shop_opening_gap(run.bronze("transactions"), run.checked("franchises"), run.bronze("franchises"))
    assert {r.franchise_id: (r.gap_hours, r.waiting_sales) for r in found.collect()} == {1: (48.0, 2), 2: (-72.0, 0), 3: (None, 1)}


def test_rewrites_that_silver_does_not_show(spark):
    change = lambda commit, kind, row: at(commit, row) | {"_change_type": kind}
    run = run_of(spark, customers=[
        at(1, customer("1")), at(1, customer("2")), change(2, "delete", customer("1")), change(2, "insert", customer("3")),
        change(2, "update", customer("2")), change(2, "update", customer("n/a")), at(3, customer("2")),
    ])
    found = history.unapplied_rewrites(run.raw["customers"], run.silver("customers"), run.specs["customers"]).collect()
    assert {r.key_value: (r.updates, r.deletes, r.inserts, r.silver_commit, r.outdated) for r in found} == {
        1: (0, 1, 0, 1, True), 2: (1, 0, 0, 3, False), 3: (0, 0, 1, None, False),
    }
