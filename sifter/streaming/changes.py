"""Comparisons between successive states of the stored tables: restated days, recoverable
orphans, warning drift and the sale dates an update touched."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.functions import safe_cast
from sifter.operators.relational import broadcast_if_small


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Shop-days whose revenue or transaction count differs between two versions of the report."""
    key = ["franchise_id", "sales_date"]
    b = before.select(*key, F.col("revenue").alias("revenue_before"), F.col("transactions").alias("transactions_before"))
    a = after.select(*key, F.col("revenue").alias("revenue_after"), F.col("transactions").alias("transactions_after"))
    joined = b.join(a, on=key, how="full")
    changed = ~F.col("revenue_before").eqNullSafe(F.col("revenue_after")) | ~F.col("transactions_before").eqNullSafe(
        F.col("transactions_after")
    )
    return joined.where(changed).select(
        *key, "revenue_before", "revenue_after", "transactions_before", "transactions_after"
    )


def recoverable_orphans(quarantine: DataFrame, transactions: DataFrame, franchises: DataFrame, customers: DataFrame) -> DataFrame:
    """Quarantined sales rejected only for an unknown shop or customer that silver now holds."""
    fk_rules = F.array(F.lit("franchise_known"), F.lit("customer_known"))
    only_fk = (F.size("dq_failed_rules") > 0) & (F.size(F.array_except("dq_failed_rules", fk_rules)) == 0)
    rows = quarantine.where((F.col("entity") == "transactions") & only_fk).select(
        "record_key",
        safe_cast(F.get_json_object("raw_record", "$.franchiseID"), "bigint").alias("franchise_id"),
        safe_cast(F.get_json_object("raw_record", "$.customerID"), "bigint").alias("customer_id"),
        "dq_failed_rules",
        "_commit",
    )
    shops = franchises.select("franchise_id").distinct()
    custs = customers.select(F.col("customer_id").alias("_cid")).distinct()
    known = rows.join(shops, on="franchise_id", how="left_semi").join(
        custs, on=F.col("customer_id") == F.col("_cid"), how="left"
    ).where(F.col("customer_id").isNull() | F.col("_cid").isNotNull()).drop("_cid")
    keys = transactions.select(F.col("transaction_id").cast("string").alias("_key"), F.lit(True).alias("_held"))
    return known.join(keys, on=F.col("record_key") == F.col("_key"), how="left").select(
        "record_key",
        "franchise_id",
        "customer_id",
        "dq_failed_rules",
        "_commit",
        F.coalesce(F.col("_held"), F.lit(False)).alias("superseded"),
    )


def supplier_warning_drift(franchises: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Silver shops whose stored supplier warning disagrees with the suppliers as they stand now."""
    known = suppliers.select("supplier_id", F.lit(True).alias("_known")).distinct()
    joined = franchises.select("franchise_id", "supplier_id", "_dq_warnings").join(
        broadcast_if_small(known), on="supplier_id", how="left"
    )
    stored = F.array_contains("_dq_warnings", "supplier_known")
    now_known = F.col("supplier_id").isNotNull() & F.coalesce(F.col("_known"), F.lit(False))
    return joined.select(
        "franchise_id", "supplier_id", stored.alias("stored_warning"), now_known.alias("supplier_known_now")
    ).where(F.col("stored_warning") == F.col("supplier_known_now"))


def touched_dates(
    before_tx: DataFrame, new_tx: Sequence[DataFrame], before_fr: DataFrame, after_fr: DataFrame
) -> DataFrame:
    """Sale dates whose shop-day figures may have changed since an earlier state of silver.

    A date is touched when a sale of that date was inserted, replaced or moved away (either
    version's date counts), or when a shop with sales on that date changed. Stored sales are
    searched for the few changed sales and shops only; ``new_tx`` holds the changes since.
    """
    days = ["transaction_id", "franchise_id", "txn_date"]
    stored = before_tx.select(*days)
    changed = reduce(DataFrame.unionByName, [df.select(*days) for df in new_tx]) if new_tx else stored.limit(0)
    shop = ["franchise_id", "_row_hash"]
    before, after = before_fr.select(*shop), after_fr.select(*shop)
    shops = after.join(before, shop, "left_anti").unionByName(before.join(after, shop, "left_anti"))
    sales_ids = broadcast_if_small(changed.select("transaction_id").distinct())
    shop_ids = broadcast_if_small(shops.select("franchise_id").distinct())
    return (
        changed.select("txn_date")
        .unionByName(stored.join(sales_ids, "transaction_id", "left_semi").select("txn_date"))
        .unionByName(stored.join(shop_ids, "franchise_id", "left_semi").select("txn_date"))
        .distinct()
    )
