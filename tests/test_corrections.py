"""Deletes and updates of the source carried into copies of the stored tables (all rows made up)."""

from __future__ import annotations

import pytest
from builders import customer, franchise, sale, supplier, tables
from pyspark.sql import functions as F
from sifter.plans.entities import UPDATE_ORDER
from sifter.plans.retail import DEFAULT_NOW, clock
from sifter.sources.changelog import read_change_log, table_feeds
from sifter.streaming.corrections import apply_rewrites
from sifter.streaming.tables import Layout, read_bronze, read_report, read_silver
from sifter.streaming.update import run_update

GONE, BACK, STAYS = "5000000002", "5000000003", "5000000001"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Tables after one update. One customer was deleted, another deleted and appended again."""
    folder, lake = (str(tmp_path_factory.mktemp(name)) for name in ("landing", "lake"))
    change = lambda kind, commit: {"_change_type": kind, "_commit": commit}
    rows = tables(
        spark,
        suppliers=[supplier(), supplier("102"), supplier("102", name="New Mill", **change("update", 2))],
        franchises=[franchise()],
        customers=[
            customer(STAYS), customer(GONE), customer(GONE, email_address="none"), customer(BACK),
            customer(GONE, **change("delete", 2)), customer(BACK, **change("delete", 2)),
            customer(BACK, first_name="eve", _commit=3),
        ],
        transactions=[
            sale("1", customerID=STAYS), sale("2", customerID=GONE), sale("3", customerID=f" {GONE}"),
            sale("4", customerID=GONE, paymentMethod="cash"), sale("5", customerID=None),
            sale("6", customerID=BACK), sale("7", customerID=BACK, **change("update", 2)),
        ],
    )
    for entity, df in rows.items():
        df.coalesce(1).write.parquet(f"{folder}/raw_{entity}.parquet")
    layout = Layout(f"{lake}/tables")
    run_update(spark, table_feeds(folder), layout.root)
    return folder, layout


def counts(df) -> dict:
    return {r["dataset"]: tuple(r)[1:] for r in df.collect()}


def test_updates_and_deletes_reach_silver(spark, stored):
    folder, layout = stored
    logs, new = {e: read_change_log(spark, folder, e) for e in UPDATE_ORDER}, Layout(f"{layout.root}-corrected")
    found = apply_rewrites(spark, layout, new.root, logs, clock(DEFAULT_NOW)).collect()
    assert {(r.entity, r.key_value, r.outcome, r["_commit"]) for r in found} == {
        ("suppliers", 102, "replaced", 2), ("customers", int(GONE), "removed", None), ("transactions", 7, "added", 2),
    }
    assert {r.customer_id for r in read_silver(spark, new, "customers").collect()} == {int(STAYS), int(BACK)}
    assert read_silver(spark, new, "transactions").count() == 6
    assert {r.supplier_name for r in read_silver(spark, new, "suppliers").collect()} == {"Mill", "New Mill"}
    assert read_report(spark, new, "franchise_daily").agg(F.sum("transactions")).first()[0] == 6
    assert read_bronze(spark, new, "transactions").count() == read_bronze(spark, layout, "transactions").count()
    assert apply_rewrites(spark, new, f"{layout.root}-twice", logs, clock(DEFAULT_NOW)).isEmpty()
