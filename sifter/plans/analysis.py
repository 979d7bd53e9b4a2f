"""Further sales analyses over the silver tables.

Like the core reports, these aggregate sales per shop (or per customer or product) before joining
dimension attributes, rank with the distributed ``global_rank`` or per-group windows over
aggregated rows only, and compute shares from group totals that are aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.operators.metrics import best_per_group, global_rank, share_of_total
from sifter.operators.relational import broadcast_if_small
from sifter.plans.reports import MONEY, shop_day_sales

DOUBLE = "double"


def region_daily(transactions: DataFrame, franchises: DataFrame) -> DataFrame:
    """Daily sales per shop region: revenue, sales, items, trading shops and distinct customers.

    Sales are reduced to one row per shop, day and customer before they meet the shops; all
    anonymous sales of a shop and day are one such row.
    """
    visits = transactions.groupBy("franchise_id", "txn_date", "customer_id").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("items_sold")
    )
    shops = broadcast_if_small(franchises.select("franchise_id", "region"))
    return visits.join(shops, "franchise_id").groupBy("region", F.col("txn_date").alias("sales_date")).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("transactions").alias("transactions"),
        F.sum("items_sold").alias("items_sold"),
        F.count_distinct("franchise_id").alias("franchises"),
        F.count_distinct("customer_id").alias("customers"),
    )


def supplier_daily(transactions: DataFrame, franchises: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Daily revenue of the shops each curated supplier serves; unknown suppliers pooled under -1."""
    known = suppliers.select(F.col("supplier_id").alias("_sid")).distinct()
    shops = franchises.select("franchise_id", "supplier_id").join(
        known, on=F.col("supplier_id") == F.col("_sid"), how="left"
    ).select("franchise_id", F.coalesce(F.col("_sid"), F.lit(-1).cast("bigint")).alias("supplier_id"))
    part = shop_day_sales(transactions)
    return (
        part.join(shops, on="franchise_id", how="inner")
        .groupBy("supplier_id", "txn_date")
        .agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("transactions").alias("transactions"),
            F.count(F.lit(1)).alias("franchises"),
        )
        .select("supplier_id", F.col("txn_date").alias("sales_date"), "revenue", "transactions", "franchises")
    )


def payment_share(transactions: DataFrame, franchises: DataFrame) -> DataFrame:
    """Card-brand mix per shop country: sales, revenue and the brand's share of the country's revenue."""
    part = transactions.groupBy("franchise_id", "payment_method").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )
    shops = franchises.select("franchise_id", "country")
    mix = (
        part.join(shops, on="franchise_id", how="inner")
        .groupBy("country", "payment_method")
        .agg(F.sum("transactions").alias("transactions"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    with_total = share_of_total(mix, "revenue", "_country_revenue", by=["country"])
    return with_total.select(
        "country",
        "payment_method",
        "transactions",
        "revenue",
        (F.col("revenue").cast(DOUBLE) / F.nullif(F.col("_country_revenue"), F.lit(0)).cast(DOUBLE)).alias(
            "revenue_share"
        ),
    )


def product_region_revenue(transactions: DataFrame, franchises: DataFrame) -> DataFrame:
    """Each product's sales per shop region, with the region's share and rank within the product."""
    part = transactions.groupBy("franchise_id", "product").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("total_price").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
    )
    shops = franchises.select("franchise_id", "region")
    per_region = (
        part.join(shops, on="franchise_id", how="inner")
        .groupBy("product", "region")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("transactions").alias("transactions"),
        )
    )
    with_total = share_of_total(per_region, "revenue", "_product_revenue", by=["product"])
    w = Window.partitionBy("product").orderBy(F.col("revenue").desc())
    return with_total.select(
        "product",
        "region",
        "units_sold",
        "revenue",
        "transactions",
        (F.col("revenue").cast(DOUBLE) / F.nullif(F.col("_product_revenue"), F.lit(0)).cast(DOUBLE)).alias(
            "region_share"
        ),
        F.rank().over(w).alias("region_rank"),
    )


def franchise_rank_in_region(transactions: DataFrame, franchises: DataFrame) -> DataFrame:
    """Rank of each trading shop by revenue within its region, with its share of the region.

    The rank is distributed within each region (``global_rank`` with ``by``), so a region that
    holds most shops is not ranked in a single task.
    """
    per_shop = transactions.groupBy("franchise_id").agg(F.sum("total_price").alias("revenue"))
    shops = franchises.select("franchise_id", "region")
    joined = per_shop.join(shops, on="franchise_id", how="inner")
    totals = joined.groupBy("region").agg(
        F.sum("revenue").alias("_region_revenue"), F.count(F.lit(1)).alias("region_shops")
    )
    with_total = joined.join(totals, on=joined["region"].eqNullSafe(totals["region"]), how="inner").drop(
        totals["region"]
    )
    ranked = global_rank(with_total, "revenue", "region_rank", by=["region"])
    return ranked.select(
        "franchise_id",
        "region",
        "revenue",
        "region_rank",
        "region_shops",
        (F.col("revenue").cast(DOUBLE) / F.nullif(F.col("_region_revenue"), F.lit(0)).cast(DOUBLE)).alias(
            "region_share"
        ),
    )


def franchise_best_product(transactions: DataFrame) -> DataFrame:
    """Each trading shop's best-selling product by revenue and its share of the shop's revenue."""
    per_product = transactions.groupBy("franchise_id", "product").agg(F.sum("total_price").alias("product_revenue"))
    with_total = share_of_total(per_product, "product_revenue", "franchise_revenue", by=["franchise_id"])
    best = best_per_group(
        with_total, ["franchise_id"], [F.col("product_revenue").desc(), F.col("product").asc()]
    )
    return best.select(
        "franchise_id",
        F.col("product").alias("best_product"),
        "product_revenue",
        F.col("franchise_revenue").cast(MONEY).alias("franchise_revenue"),
        (F.col("product_revenue").cast(DOUBLE) / F.nullif(F.col("franchise_revenue"), F.lit(0)).cast(DOUBLE)).alias(
            "product_share"
        ),
    )


def customer_summary(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase history per curated customer, buyers or not, with a revenue rank over all of them."""
    per_customer = (
        transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("total_price").alias("_revenue"),
            F.min("txn_ts").alias("first_sale_ts"),
            F.max("txn_ts").alias("last_sale_ts"),
            F.count_distinct("franchise_id").alias("_shops"),
        )
    )
    joined = customers.select("customer_id").join(per_customer, on="customer_id", how="left").select(
        "customer_id",
        F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("transactions"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        "first_sale_ts",
        "last_sale_ts",
        F.coalesce(F.col("_shops"), F.lit(0).cast("bigint")).alias("franchises_visited"),
    )
    return global_rank(joined, "revenue", "revenue_rank")


def product_price_range(transactions: DataFrame) -> DataFrame:
    """Lowest and highest unit price, distinct prices, sales and revenue per product."""
    return transactions.groupBy("product").agg(
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.count_distinct("unit_price").alias("distinct_prices"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_price").alias("revenue"),
    )


def idle_franchises(transactions: DataFrame, franchises: DataFrame) -> DataFrame:
    """Curated shops with no silver sale at all."""
    trading = transactions.select("franchise_id").distinct()
    return franchises.join(trading, on="franchise_id", how="left_anti").select(
        "franchise_id", "franchise_name", "country", "region", "supplier_id"
    )


def commit_times(log: DataFrame) -> DataFrame:
    """``_commit`` -> ``committed_at`` of a change log (one row per commit)."""
    return log.groupBy("_commit").agg(F.max("_committed_at").alias("_committed_at"))


def late_sales(transactions: DataFrame, transactions_log: DataFrame) -> DataFrame:
    """Per sale day, the valid sales committed more than 24 hours after the sale, and their revenue."""
    delay = (F.unix_micros(F.col("_committed_at")) - F.unix_micros(F.col("txn_ts"))).cast(DOUBLE) / F.lit(3.6e9)
    rows = transactions.select("txn_date", "txn_ts", "total_price", "_commit").join(
        broadcast_if_small(commit_times(transactions_log)), on="_commit", how="inner"
    ).withColumn("_delay", delay)
    late = F.col("_delay") > F.lit(24.0)
    return rows.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(late).alias("late_transactions"),
        F.coalesce(F.sum(F.when(late, F.col("total_price"))), F.lit(0)).cast(MONEY).alias("late_revenue"),
        F.max("_delay").alias("max_delay_hours"),
    ).select(F.col("txn_date").alias("sales_date"), "transactions", "late_transactions", "late_revenue", "max_delay_hours")


def revenue_reconciliation(
    transactions: DataFrame,
    franchises: DataFrame,
    franchise_daily: DataFrame,
    product_daily: DataFrame,
    payment_daily: DataFrame,
    region_daily: DataFrame,
) -> DataFrame:
    """Per day, silver revenue against the revenue of every daily report built from it."""
    money = "decimal(38,2)"
    shops = franchises.select("franchise_id")
    silver = (
        shop_day_sales(transactions)
        .join(shops, on="franchise_id", how="inner")
        .groupBy(F.col("txn_date").alias("sales_date"))
        .agg(F.sum("revenue").cast(money).alias("revenue_silver"))
    )
    out = silver
    for name, report in (
        ("franchise_daily", franchise_daily),
        ("product_daily", product_daily),
        ("payment_daily", payment_daily),
        ("region_daily", region_daily),
    ):
        col = f"revenue_{name}"
        per_day = report.groupBy("sales_date").agg(F.sum("revenue").cast(money).alias(col))
        out = out.join(per_day, on="sales_date", how="left").withColumn(
            col, F.coalesce(F.col(col), F.lit(0).cast(money))
        )
    cols = ["revenue_silver", "revenue_franchise_daily", "revenue_product_daily", "revenue_payment_daily",
            "revenue_region_daily"]
    all_equal = None
    for c in cols[1:]:
        term = F.col(c) == F.col("revenue_silver")
        all_equal = term if all_equal is None else all_equal & term
    return out.select("sales_date", *cols, all_equal.alias("all_equal"))


def customer_country_sales(transactions: DataFrame, customers: DataFrame, franchises: DataFrame) -> DataFrame:
    """Sales by loyalty customers' home country and the country of the shop they bought in."""
    per_pair = transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "franchise_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_price").alias("_revenue")
    )
    cust = customers.select("customer_id", F.col("country").alias("customer_country"))
    shops = franchises.select("franchise_id", F.col("country").alias("shop_country"))
    joined = per_pair.join(cust, on="customer_id", how="inner").join(shops, on="franchise_id", how="inner")
    return joined.groupBy("customer_country", "shop_country").agg(
        F.sum("_n").alias("transactions"),
        F.sum("_revenue").cast(MONEY).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def loyalty_share(transactions: DataFrame) -> DataFrame:
    """Per trading shop, the share of sales made by identified loyalty customers."""
    loyal = F.col("customer_id").isNotNull()
    agg = transactions.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(loyal).alias("loyalty_transactions"),
        F.coalesce(F.sum(F.when(loyal, F.col("total_price"))), F.lit(0)).cast(MONEY).alias("loyalty_revenue"),
    )
    return agg.select(
        "franchise_id",
        "transactions",
        "loyalty_transactions",
        (F.col("loyalty_transactions").cast(DOUBLE) / F.col("transactions").cast(DOUBLE)).alias("loyalty_share"),
        "loyalty_revenue",
    )


def shop_day_sketches(transactions: DataFrame) -> DataFrame:
    """Per shop and day: revenue, sales, and a sketch of the distinct loyalty customers.

    The sketches can be stored and merged over any set of shops and days, which plain counts of
    distinct customers cannot. A sketch starts with a few bytes and never exceeds some 4 KB.
    """
    return transactions.groupBy("franchise_id", F.col("txn_date").alias("sales_date")).agg(
        F.sum("total_price").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.hll_sketch_agg("customer_id", F.lit(12)).alias("customers"),
    )


def approx_franchise_daily_customers(sketches: DataFrame, franchises: DataFrame) -> DataFrame:
    """Shop-day revenue and sales with an estimate of distinct loyalty customers from their sketches."""
    return sketches.join(broadcast_if_small(franchises.select("franchise_id")), "franchise_id").select(
        "franchise_id", "sales_date", "revenue", "transactions", F.hll_sketch_estimate("customers").alias("customers_approx")
    )


def approx_region_daily(sketches: DataFrame, franchises: DataFrame) -> DataFrame:
    """Daily sales per shop region with estimated customers, merged from the shop-day sketches."""
    shops = broadcast_if_small(franchises.select("franchise_id", "region"))
    return sketches.join(shops, "franchise_id").groupBy("region", "sales_date").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("transactions").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_approx"),
    )


def approx_product_reach(transactions: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per product, exact sales and revenue with an estimate of distinct loyalty customers."""
    return transactions.groupBy("product").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_price").alias("revenue"),
        F.approx_count_distinct("customer_id", relative_error).alias("customers_approx"),
    )


def basket_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of basket value per trading shop (one pass, mergeable)."""
    agg = transactions.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("total_price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "franchise_id",
        "transactions",
        F.col("_q")[0].cast("decimal(12,2)").alias("basket_p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("basket_p90"),
    )


def price_change_log(transactions: DataFrame) -> DataFrame:
    """Each unit price a product sold at, with the first and last sale day at that price.

    Explains a product's list price (its highest price) and shows when a price rise took effect.
    """
    return transactions.groupBy("product", "unit_price").agg(
        F.min("txn_date").alias("first_sale_date"),
        F.max("txn_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("units_sold"),
        F.sum("total_price").alias("revenue"),
    )
