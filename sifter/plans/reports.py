"""Sales reports over the silver tables.

Sales are aggregated per shop before they meet the shop table, so the large side is reduced by
partial (map-side) aggregation before any join, and a busy shop never becomes a hot join key.
Silver transaction ids are unique and non-NULL, so a count of rows is the distinct count of
transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.operators.metrics import (
    attach_max,
    best_per_group,
    global_rank,
    growth_pct,
    period_sums,
    rank_bands,
    ratio,
)
from sifter.operators.quality import gated
from sifter.operators.relational import attach_scalars, broadcast_if_small, join_with_defaults

MONEY = "decimal(22,2)"

def shop_day_sales(transactions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Partial sums of silver sales per shop, sale day and extra ``keys``."""
    return transactions.groupBy("franchise_id", "txn_date", *keys).agg(
        F.sum("total_price").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("items_sold"),
    )


def franchise_daily(transactions: DataFrame, franchises: DataFrame, gate: bool = True) -> DataFrame:
    """Revenue, transactions, items and distinct customers per shop and sale day."""
    daily = transactions.groupBy("franchise_id", "txn_date").agg(
        F.sum("total_price").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("items_sold"),
        F.count_distinct("customer_id").alias("customers"),
    )
    shops = franchises.select("franchise_id", "franchise_name", "city", "country", "region", "size", "supplier_id")
    out = daily.join(shops, on="franchise_id", how="inner").select(
        "franchise_id",
        F.col("txn_date").alias("sales_date"),
        "franchise_name",
        "city",
        "country",
        "region",
        "size",
        "supplier_id",
        "revenue",
        "transactions",
        "items_sold",
        "customers",
        ratio(F.col("revenue"), F.col("transactions"), 2).alias("avg_basket"),
    )
    return gated(out, franchise_daily_gates()) if gate else out


# Checks attached to the reports: gating checks abort a refresh, counted checks only count rows.


def franchise_daily_gates():
    return {"pk_not_null": F.col("franchise_id").isNotNull() & F.col("sales_date").isNotNull()}


def franchise_daily_counted():
    return {"non_negative_revenue": F.col("revenue") >= 0}


def franchise_performance_gates():
    return {"pk_not_null": F.col("franchise_id").isNotNull()}


def payment_daily_counted():
    return {"known_method": F.col("payment_method").isin("VISA", "MASTERCARD", "AMEX")}


def franchise_performance(
    daily: DataFrame, franchises: DataFrame, suppliers: DataFrame, gate: bool = True
) -> DataFrame:
    """League table of the shops that have sales, from the shop-day report."""
    dated = attach_max(daily, "sales_date", "as_of")
    last, prev = period_sums(F.col("sales_date"), F.col("as_of"), F.col("revenue"))
    agg = dated.groupBy("franchise_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("transactions").alias("transactions"),
        F.sum("items_sold").alias("items_sold"),
        last.alias("revenue_last_7d"),
        prev.alias("revenue_prev_7d"),
        F.count(F.lit(1)).alias("trading_days"),
        F.max("as_of").alias("as_of"),
    )
    sup = suppliers.select(
        "supplier_id",
        F.col("supplier_name").alias("_supplier_name"),
        F.col("ingredient").alias("supplier_ingredient"),
        F.lit(True).alias("_matched"),
    )
    shops = franchises.select(
        "franchise_id", "franchise_name", "city", "district", "country", "region", "size", "supplier_id"
    )
    joined = join_with_defaults(
        agg.join(shops, on="franchise_id", how="inner"),
        broadcast_if_small(sup),
        "supplier_id",
        {"_supplier_name": "Unknown supplier", "_matched": False},
    )
    ranked = global_rank(joined, "revenue", "revenue_rank", ascending_rank_col="_asc_rank")
    out = ranked.select(
        "franchise_id",
        "franchise_name",
        "city",
        "district",
        "country",
        "region",
        "size",
        "supplier_id",
        F.col("_supplier_name").alias("supplier_name"),
        "supplier_ingredient",
        F.col("_matched").alias("supplier_known"),
        "revenue",
        "transactions",
        "items_sold",
        ratio(F.col("revenue"), F.col("transactions"), 2).alias("avg_basket"),
        ratio(F.col("revenue"), F.col("trading_days"), 2).alias("avg_daily_revenue"),
        "revenue_last_7d",
        "revenue_prev_7d",
        growth_pct(F.col("revenue_last_7d"), F.col("revenue_prev_7d")).alias("growth_pct"),
        "revenue_rank",
        rank_bands(F.col("revenue_rank"), F.col("_asc_rank")).alias("performance_band"),
        "as_of",
    )
    return gated(out, franchise_performance_gates()) if gate else out


def product_daily(transactions: DataFrame, franchises: DataFrame) -> DataFrame:
    """Units, revenue and transactions per product, sale day and shop region."""
    part = shop_day_sales(transactions, ("product",))
    shops = franchises.select("franchise_id", "region")
    return (
        part.join(shops, on="franchise_id", how="inner")
        .groupBy("product", "txn_date", "region")
        .agg(
            F.sum("items_sold").alias("units_sold"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("transactions").alias("transactions"),
        )
        .select("product", F.col("txn_date").alias("sales_date"), "region", "units_sold", "revenue", "transactions")
    )


def product_performance(daily: DataFrame, transactions: DataFrame) -> DataFrame:
    """Product league table: list price, units, share, rank, 7-day growth and best region."""
    dated = attach_max(daily, "sales_date", "as_of")
    last, prev = period_sums(F.col("sales_date"), F.col("as_of"), F.col("revenue"))
    agg = dated.groupBy("product").agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.sum("transactions").alias("transactions"),
        last.alias("revenue_last_7d"),
        prev.alias("revenue_prev_7d"),
    )
    by_region = daily.groupBy("product", "region").agg(F.sum("revenue").alias("_region_revenue"))
    best = best_region(by_region)
    prices = transactions.groupBy("product").agg(F.max("unit_price").alias("list_price"))
    total = agg.agg(F.sum("revenue").alias("_total"))
    joined = attach_scalars(
        agg.join(prices, on="product", how="inner").join(best, on="product", how="inner"), total
    )
    ranked = global_rank(joined, "revenue", "revenue_rank")
    return ranked.select(
        "product",
        "list_price",
        "units_sold",
        "revenue",
        "transactions",
        F.round(F.lit(100) * F.col("revenue") / F.col("_total"), 2).alias("revenue_share_pct"),
        "revenue_rank",
        growth_pct(F.col("revenue_last_7d"), F.col("revenue_prev_7d")).alias("growth_pct"),
        "best_region",
    )


def best_region(by_region: DataFrame) -> DataFrame:
    """Per product, the region with the greatest revenue; ties go to the smallest name, NULL last."""
    top = best_per_group(
        by_region, ["product"], [F.col("_region_revenue").desc(), F.col("region").asc_nulls_last()]
    )
    return top.select("product", F.col("region").alias("best_region"))


def payment_daily(transactions: DataFrame, franchises: DataFrame) -> DataFrame:
    """Transactions and revenue per sale day, shop country, card brand and region."""
    part = shop_day_sales(transactions, ("payment_method",))
    shops = franchises.select("franchise_id", "country", "region")
    return (
        part.join(shops, on="franchise_id", how="inner")
        .groupBy("txn_date", "country", "payment_method", "region")
        .agg(F.sum("transactions").alias("transactions"), F.sum("revenue").cast(MONEY).alias("revenue"))
        .select(F.col("txn_date").alias("sales_date"), "country", "payment_method", "region", "transactions", "revenue")
    )


def supplier_performance(suppliers: DataFrame, performance: DataFrame) -> DataFrame:
    """Shop revenue per curated supplier, idle suppliers kept, unknown suppliers pooled under -1.

    The league table is aggregated per supplier first; only the aggregates meet the supplier table
    in the full outer join.
    """
    bucket = F.when(F.col("supplier_known"), F.col("supplier_id")).otherwise(F.lit(-1).cast("bigint"))
    per_supplier = (
        performance.withColumn("_bucket", bucket)
        .groupBy("_bucket")
        .agg(
            F.count("franchise_id").alias("_n"),
            F.sum("revenue").alias("_revenue"),
            F.round(F.avg("revenue"), 2).alias("avg_revenue_per_franchise"),
            F.round(F.avg("avg_daily_revenue"), 2).alias("avg_daily_revenue_per_franchise"),
        )
    )
    sup = suppliers.select("supplier_id", "supplier_name", "ingredient", "continent", "approved")
    joined = sup.join(per_supplier, on=sup["supplier_id"] == per_supplier["_bucket"], how="full")
    return joined.select(
        F.coalesce(F.col("supplier_id"), F.col("_bucket")).alias("supplier_id"),
        F.coalesce(F.col("supplier_name"), F.lit("Unknown supplier")).alias("supplier_name"),
        "ingredient",
        "continent",
        "approved",
        F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("franchises_supplied"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        "avg_revenue_per_franchise",
        "avg_daily_revenue_per_franchise",
    )
