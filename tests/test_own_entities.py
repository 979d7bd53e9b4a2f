"""The streamed update with specifications of the caller's own."""

from __future__ import annotations

from collections import Counter

from sifter.plans.entities import PRODUCTS, TRANSACTIONS, redact_card_numbers, with_redaction
from sifter.plans.retail import DEFAULT_NOW, RetailRun
from sifter.sources.changelog import table_feeds
from sifter.streaming.tables import Layout, read_metrics, read_quarantine, read_silver
from sifter.streaming.update import run_update


def test_price_list_and_redacted_sales_in_one_update(spark, odd, scratch):
    redacted = with_redaction(TRANSACTIONS, redact_card_numbers)
    layout = Layout(f"{scratch}/lake")
    run_update(spark, table_feeds(odd), layout.root, DEFAULT_NOW, specs={"products": PRODUCTS, "transactions": redacted})

    batch = RetailRun.from_folder(spark, odd, specs={"transactions": redacted, "products": PRODUCTS})
    hashes = lambda df: Counter(r[0] for r in df.select("_row_hash").collect())
    for entity in ("suppliers", "franchises", "customers", "transactions"):
        assert hashes(read_silver(spark, layout, entity)) == hashes(batch.silver(entity))

    # Plain search for the latest valid price; the fingerprints come from unredacted sales.
    plain = RetailRun.from_folder(spark, odd).checked("transactions").select("product", "unit_price", "_commit", "_row_hash")
    latest, rejected = {}, 0
    for product, price, commit, row_hash in plain.collect():
        if product is None or price is None or price <= 0:
            rejected += 1
        else:
            latest[product] = max(latest.get(product, (-1, "", 0)), (commit, row_hash, price))
    products = read_silver(spark, layout, "products", spec=PRODUCTS).collect()
    assert len(products) == len(latest)
    assert {r["product"]: (r["_commit"], r["_row_hash"], r["unit_price"]) for r in products} == latest

    quarantine = read_quarantine(spark, layout)
    assert quarantine.where("entity = 'products'").count() == rejected > 0
    sales = quarantine.where("entity = 'transactions'")
    assert sales.where("length(get_json_object(raw_record, '$.cardNumber')) > 4").isEmpty() and not sales.isEmpty()
    rules = {r.rule for r in read_metrics(spark, layout).where("entity = 'products'").collect()}
    assert rules == {"product_not_null", "unit_price_positive"}
