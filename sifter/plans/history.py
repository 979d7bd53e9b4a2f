"""How the curated records changed over time, and what follows from the records of each moment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.operators.quality import FAILED
from sifter.operators.relational import broadcast_if_small, latest_per_key
from sifter.plans.entities import SPECS, EntitySpec
from sifter.sources.changelog import rewrite_commits


def commit_times(bronze: DataFrame) -> DataFrame:
    """Time of every ingested commit."""
    return bronze.groupBy("_commit").agg(F.min("_committed_at").alias("_committed_at"))


def valid_with_time(checked: DataFrame, bronze: DataFrame) -> DataFrame:
    """Checked rows that fail no quarantine rule, with the time of their commit."""
    return checked.where(F.size(FAILED) == 0).join(broadcast_if_small(commit_times(bronze)), "_commit")


def versions(checked: DataFrame, bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every valid version of each key, with the period in which it held.

    A delivered row opens a version if a business column differs from the key's row before; rows
    sent again unchanged open none. Of several rows in one commit only the current one counts, so
    a key has at most one row per commit to compare. The business columns come along with
    ``version``, ``valid_from``, ``valid_to`` (NULL for the current version), ``is_current`` and
    ``changed_columns``.
    """
    names = [*spec.typed_names, *spec.extra]
    rows = latest_per_key(valid_with_time(checked, bronze), [spec.key, "_commit"], [F.col("_row_hash").desc()])
    in_order = Window.partitionBy(spec.key).orderBy("_commit")
    before = F.lag(F.struct(*names)).over(in_order)
    changed = F.array_compact(F.array(*(F.when(~F.col(n).eqNullSafe(F.col(f"_before.{n}")), F.lit(n)) for n in names)))
    opened = (
        rows.withColumn("_before", before)
        .withColumn("changed_columns", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(changed))
        .where(F.col("_before").isNull() | (F.size("changed_columns") > 0))
    )
    valid_to = F.lead("_committed_at").over(in_order)
    return opened.select(
        *names,
        F.row_number().over(in_order).cast("bigint").alias("version"),
        "_commit",
        F.col("_committed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.lead("_commit").over(in_order).isNull().alias("is_current"),
        "changed_columns",
    )


def version_list(histories: Mapping[str, DataFrame]) -> DataFrame:
    """The versions of several entities in one table, without their business columns."""
    out = None
    for entity, history in histories.items():
        part = history.select(
            F.lit(entity).alias("entity"), F.col(SPECS[entity].key).alias("key_value"), "version", "_commit",
            "valid_from", "valid_to", "is_current", "changed_columns",
        )
        out = part if out is None else out.unionByName(part)
    return out


def unapproved_supply_sales(sales: DataFrame, shops: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Sales made while the supplier that the shop then had was not approved.

    ``shops`` and ``suppliers`` are version histories; the first version of a record also stands
    for the time before it. Both are first reduced to the periods in which a shop had an
    unapproved supplier. These are few and do not overlap, so sales meet them in one join and
    count once.
    """
    start = F.when(F.col("version") > 1, F.col("valid_from"))
    supplier = suppliers.where("approved = 'N'").select(
        "supplier_id", start.alias("supplier_from"), F.col("valid_to").alias("supplier_to")
    )
    shop = shops.select("franchise_id", "supplier_id", start.alias("shop_from"), F.col("valid_to").alias("shop_to"))
    # greatest and least pass over NULL, which stands for an open end.
    periods = shop.join(supplier, "supplier_id").select(
        "supplier_id", "franchise_id",
        F.greatest("shop_from", "supplier_from").alias("since"), F.least("shop_to", "supplier_to").alias("until"),
    ).where("since IS NULL OR until IS NULL OR since < until")
    held = (F.col("since").isNull() | (F.col("txn_ts") >= F.col("since"))) & (
        F.col("until").isNull() | (F.col("txn_ts") < F.col("until"))
    )
    found = sales.select("franchise_id", "txn_ts", "total_price").join(broadcast_if_small(periods), "franchise_id").where(held)
    return found.groupBy("supplier_id", "franchise_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_price").alias("revenue"),
        F.min("txn_ts").alias("first_sale_ts"),
        F.max("txn_ts").alias("last_sale_ts"),
    )


def shop_opening_gap(sales: DataFrame, checked_shops: DataFrame, shops: DataFrame) -> DataFrame:
    """Per shop, how long its sales were delivered before its first valid record.

    ``sales`` and ``shops`` are ingested rows. Sales are counted per shop and commit before
    anything else, so the busiest shop is a handful of rows in the join.
    """
    franchise_id = SPECS["transactions"].typed()["franchise_id"]
    delivered = (
        sales.select(franchise_id.alias("franchise_id"), "_committed_at")
        .where(F.col("franchise_id").isNotNull())
        .groupBy("franchise_id", "_committed_at")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    opened = valid_with_time(checked_shops, shops).groupBy("franchise_id").agg(F.min("_committed_at").alias("shop_valid_at"))
    waits = F.col("shop_valid_at").isNull() | (F.col("_committed_at") < F.col("shop_valid_at"))
    gap = (F.unix_micros("shop_valid_at") - F.unix_micros("first_sale_at")) / F.lit(3_600_000_000)
    return (
        delivered.join(opened, "franchise_id", "left")
        .groupBy("franchise_id")
        .agg(
            F.min("_committed_at").alias("first_sale_at"),
            F.max("shop_valid_at").alias("shop_valid_at"),
            F.sum(F.when(waits, F.col("sales")).otherwise(0)).alias("waiting_sales"),
        )
        .select("franchise_id", "first_sale_at", "shop_valid_at", gap.alias("gap_hours"), "waiting_sales")
    )


def unapplied_rewrites(log: DataFrame, silver: DataFrame, spec: EntitySpec) -> DataFrame:
    """Records of one entity that upstream rewrote, and whether silver still shows an older state."""
    of_type = lambda kind: F.count_if(F.col("_change_type") == kind).alias(f"{kind}s")
    rewritten = (
        log.join(broadcast_if_small(rewrite_commits(log)), "_commit", "left_semi")
        .select(spec.typed()[spec.key].alias("key_value"), "_commit", "_change_type")
        .where(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(of_type("update"), of_type("delete"), of_type("insert"), F.max("_commit").alias("last_rewrite_commit"))
    )
    current = silver.select(F.col(spec.key).alias("key_value"), F.col("_commit").alias("silver_commit"))
    outdated = F.coalesce(F.col("silver_commit") < F.col("last_rewrite_commit"), F.lit(False))
    return rewritten.join(current, "key_value", "left").select(
        F.lit(spec.name).alias("entity"), "key_value", "updates", "deletes", "inserts", "last_rewrite_commit",
        "silver_commit", outdated.alias("outdated"),
    )
