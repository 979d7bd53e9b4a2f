"""Rows that several steps of an update read are stored once, outside the executors' memory."""

from __future__ import annotations

from builders import tables
from pyspark.sql import functions as F
from sifter.plans import reports
from sifter.plans.entities import TRANSACTIONS
from sifter.sources import keyed, store
from sifter.sources.changelog import table_feeds
from sifter.streaming import publish, update
from sifter.streaming.tables import Layout


def source_tables(spark, folder) -> str:
    for entity, rows in tables(spark).items():
        rows.write.parquet(f"{folder}/raw_{entity}.parquet")
    return str(folder)


def test_reports_share_the_latest_sales(spark, tmp_path, monkeypatch):
    layout, plans, product_daily = Layout(f"{tmp_path}/root"), [], reports.product_daily
    update.run_update(spark, table_feeds(source_tables(spark, tmp_path)), layout.root)
    sales = layout.silver("transactions")
    assert keyed.is_settled(spark, sales)
    corrected = keyed.read_versions(spark, sales).withColumns({"quantity": F.lit(3), "_commit": F.lit(2).cast("bigint")})
    keyed.append_repaired(corrected, sales, TRANSACTIONS.key, TRANSACTIONS.version_order())
    assert not keyed.is_settled(spark, sales)

    def daily(transactions, franchises):
        plans.append(transactions._jdf.queryExecution().optimizedPlan().toString())
        return product_daily(transactions, franchises)

    monkeypatch.setattr(reports, "product_daily", daily)
    stored = publish.refresh_reports(spark, layout, 2)
    assert [r.units_sold for r in stored["product_daily"].collect()] == [3]
    assert len(plans) == 1 and "Window" not in plans[0]


def test_rows_written_once_are_removed_after_use(spark):
    with store.written_once(spark.range(5), "numbers") as rows:
        folder = rows.inputFiles()[0].rsplit("/", 1)[0]
        assert rows.count() == 5 and store.exists(spark, folder)
    assert not store.exists(spark, folder)
