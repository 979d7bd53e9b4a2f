"""Entity curation on hand-built change logs: typing, rules, foreign keys, versions, quarantine."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from builders import customer, franchise, raw, sale, supplier, tables
from sifter.plans.retail import RetailRun
from sifter.sources.changelog import appended_rows


def run_of(spark, **kw) -> RetailRun:
    return RetailRun(tables(spark, **kw))


def failed_of(run, entity):
    return [(r[0], r[1]) for r in run.checked(entity).select(F.col(run.specs[entity].key), "_dq_failed_rules").collect()]


def test_rewrite_commit_is_skipped_whole(spark):
    log = raw(spark, "suppliers", [
        supplier("101", _commit=1),
        supplier("102", _commit=2, _change_type="update"),
        supplier("103", _commit=2, _change_type="insert"),
        supplier("104", _commit=3, _change_type="INSERT"),
        supplier("105", _commit=4),
        supplier("105", _commit=4),
    ])
    kept = sorted((r.supplierID, r._commit) for r in appended_rows(log).collect())
    assert kept == [("101", 1), ("105", 4), ("105", 4)]


def test_key_that_fails_to_type_is_quarantined_with_null_record_key(spark):
    run = run_of(spark, suppliers=[supplier("abc"), supplier("101")])
    q = run.rejected("suppliers").collect()
    assert len(q) == 1 and q[0].record_key is None and q[0].dq_failed_rules == ["supplier_id_not_null"]
    assert q[0].quarantined_at == datetime(2024, 3, 21)
    assert '"supplierID":"abc"' in q[0].raw_record


def test_quantity_bounds_and_multiple_failures(spark):
    rows = [sale("1", quantity="0", totalPrice="0.00"), sale("2", quantity="1", totalPrice="2.50"),
            sale("3", quantity="100", totalPrice="250.00"), sale("4", quantity="101", totalPrice="252.50"),
            sale("5", quantity="9", totalPrice="5.00")]
    out = dict(failed_of(run_of(spark, transactions=rows), "transactions"))
    assert out[1] == ["quantity_in_range"]
    assert out[2] == [] and out[3] == []
    assert out[4] == ["quantity_in_range"]
    assert out[5] == ["total_price_matches"]


def test_email_null_and_localhost_fail(spark):
    rows = [customer("1", email_address=None), customer("2", email_address="user@localhost"),
            customer("3", email_address=" User3@Example.COM ")]
    out = dict(failed_of(run_of(spark, customers=rows), "customers"))
    assert out == {1: ["email_valid"], 2: ["email_valid"], 3: []}


def test_anonymous_sale_is_valid_and_null_shop_fails_one_rule(spark):
    rows = [sale("1", customerID=None), sale("2", customerID="guest"), sale("3", franchiseID=None),
            sale("4", franchiseID="42"), sale("5", customerID="42")]
    out = dict(failed_of(run_of(spark, transactions=rows), "transactions"))
    assert out[1] == [] and out[2] == []
    assert out[3] == ["franchise_id_not_null"]
    assert out[4] == ["franchise_known"]
    assert out[5] == ["customer_known"]


def test_time_rule_is_relative_to_the_clock(spark):
    rows = [sale("1", dateTime="2019-12-31 23:59:59"), sale("2", dateTime="2024-03-22 00:00:00"),
            sale("3", dateTime="2024-03-22 00:00:01"), sale("4", dateTime="2020-01-01 00:00:00")]
    out = dict(failed_of(run_of(spark, transactions=rows), "transactions"))
    assert out == {1: ["txn_ts_in_range"], 2: [], 3: ["txn_ts_in_range"], 4: []}


def test_shop_with_unknown_supplier_is_kept_with_a_warning(spark):
    run = run_of(spark, franchises=[franchise("1", supplierID="999"), franchise("2", supplierID=None),
                                    franchise("3", supplierID="101")])
    silver = {r.franchise_id: r._dq_warnings for r in run.silver("franchises").collect()}
    assert silver == {1: ["supplier_known"], 2: ["supplier_known"], 3: []}


def test_later_commit_wins_and_within_a_commit_the_greater_hash(spark):
    rows = [supplier("101", name="Old", _commit=1), supplier("101", name="New", _commit=2),
            supplier("102", name="A", _commit=5), supplier("102", name="B", _commit=5)]
    run = run_of(spark, suppliers=rows)
    silver = {r.supplier_id: (r.supplier_name, r._row_hash) for r in run.silver("suppliers").collect()}
    checked = run.checked("suppliers").where("supplier_id = 102").select("supplier_name", "_row_hash").collect()
    assert silver[101][0] == "New"
    assert silver[102][0] == max(checked, key=lambda r: r._row_hash).supplier_name


def test_invalid_later_version_leaves_the_old_row(spark):
    rows = [supplier("101", name="Good", _commit=1), supplier("101", name="   ", _commit=2)]
    run = run_of(spark, suppliers=rows)
    assert [r.supplier_name for r in run.silver("suppliers").collect()] == ["Good"]
    assert run.rejected("suppliers").count() == 1


def test_valid_plus_rejected_is_every_ingested_row(spark, sf001):
    run = RetailRun.from_folder(spark, sf001)
    for e in ("suppliers", "franchises", "customers", "transactions"):
        n = run.bronze(e).count()
        assert run.valid(e).count() + run.rejected(e).count() == n == run.checked(e).count()
        keys = run.silver(e).select(run.specs[e].key)
        assert keys.where(F.col(run.specs[e].key).isNull()).count() == 0
        assert keys.distinct().count() == keys.count()


@pytest.mark.parametrize("entity", ["suppliers", "customers"])
def test_upsert_is_idempotent_and_order_free(spark, sf001, entity):
    from sifter.plans.entities import SPECS, current_rows

    run = RetailRun.from_folder(spark, sf001)
    spec = SPECS[entity]
    valid = run.valid(entity)
    once = current_rows(valid, spec)
    twice = current_rows(valid, spec, current=once)
    early = valid.where(F.col("_commit") <= 10)
    late = valid.where(F.col("_commit") > 10)
    late_first = current_rows(early, spec, current=current_rows(late, spec))
    cols = [c for c in once.columns]
    for other in (twice, late_first):
        assert once.select(cols).exceptAll(other.select(cols)).count() == 0
        assert other.select(cols).exceptAll(once.select(cols)).count() == 0


def test_redaction_keeps_only_last_four_digits(spark):
    from sifter.plans.entities import TRANSACTIONS, redact_card_numbers, with_redaction

    t = tables(spark, transactions=[sale("1", cardNumber="9999 0000 1111 2222"), sale("2", cardNumber=None)])
    run = RetailRun(t, specs={"transactions": with_redaction(TRANSACTIONS, redact_card_numbers)})
    records = [r._raw_record for r in run.checked("transactions").orderBy("transaction_id").collect()]
    assert '"cardNumber":"2222"' in records[0] and "cardNumber" not in records[1]


def test_update_waves_follow_references():
    from sifter.streaming.update import update_waves

    assert update_waves() == [["suppliers", "customers"], ["franchises"], ["transactions"]]


def test_cast_failures_separate_blank_from_bad_text(spark):
    from sifter.plans import monitoring

    t = tables(spark, transactions=[sale("1", quantity="2.5"), sale("2", quantity="  "), sale("3", quantity=None),
                                    sale("4", dateTime="03/02/2024")])
    run = RetailRun(t)
    rows = {(r.entity, r.column_name): (r.failed_records, r.blank_records)
            for r in monitoring.cast_failures(run.bronze_tables()).collect()}
    assert rows[("transactions", "quantity")] == (1, 2)
    assert rows[("transactions", "txn_ts")] == (1, 0)
    assert rows[("suppliers", "supplier_id")] == (0, 0)
