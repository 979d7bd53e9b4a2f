"""Data-quality monitoring: rule metrics, failure reports and layer reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.functions import blank
from sifter.operators.quality import FAILED, WARNINGS, count_violations, rule_counts
from sifter.operators.relational import union_tagged
from sifter.plans.entities import SPECS, UPDATE_ORDER


def rule_metrics(
    checked: Mapping[str, DataFrame], now: Column, by_commit: bool = False
) -> DataFrame:
    """Passed and failed counts of every rule of every entity, before deduplication.

    With ``by_commit`` the counts are per source commit, every rule appearing for every commit.
    """
    frames = {}
    for entity in UPDATE_ORDER:
        spec = SPECS[entity]
        by = ["_commit"] if by_commit else []
        frames[entity] = rule_counts(checked[entity], spec.rules(now), spec.warnings(), by=by)
    out = union_tagged(frames, "entity")
    cols = ["entity", "_commit"] if by_commit else ["entity"]
    return out.select(*cols, "rule", "severity", "passed_records", "failed_records")


def dq_rules(quarantine: DataFrame, silver: Mapping[str, DataFrame]) -> DataFrame:
    """Records failing each rule per entity and severity: quarantine rows, and warnings on silver rows.

    Rules that never fail are absent (the rule metrics carry the zero counts).
    """
    failures = (
        quarantine.select("entity", F.explode("dq_failed_rules").alias("rule"))
        .groupBy("entity", "rule")
        .agg(F.count(F.lit(1)).alias("failed_records"))
        .select("entity", "rule", F.lit("quarantine").alias("severity"), "failed_records")
    )
    warned = union_tagged({e: silver[e].select(WARNINGS) for e in UPDATE_ORDER}, "entity")
    warnings = (
        warned.select("entity", F.explode(WARNINGS).alias("rule"))
        .groupBy("entity", "rule")
        .agg(F.count(F.lit(1)).alias("failed_records"))
        .select("entity", "rule", F.lit("warning").alias("severity"), "failed_records")
    )
    return failures.unionByName(warnings)


def _counts(frames: Mapping[str, DataFrame], alias: str, extra: Mapping[str, Column] | None = None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(alias)] + [c.alias(n) for n, c in (extra or {}).items()]
    out = None
    for entity in UPDATE_ORDER:
        counted = frames[entity].agg(*aggs).select(F.lit(entity).alias("entity"), "*")
        out = counted if out is None else out.unionByName(counted)
    return out


def dq_entities(
    bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], quarantine: DataFrame
) -> DataFrame:
    """Row counts reconciled across layers per entity, with collapsed duplicates and quarantine rate."""
    b = _counts(bronze, "bronze_records")
    s = _counts(silver, "silver_records", {"warned_records": F.count_if(F.size(WARNINGS) > 0)})
    q = quarantine.groupBy("entity").agg(F.count(F.lit(1)).alias("_q"))
    joined = b.join(s, on="entity", how="inner").join(q, on="entity", how="left")
    quarantined = F.coalesce(F.col("_q"), F.lit(0).cast("bigint"))
    pct = F.round(F.try_divide(F.lit(100) * quarantined, F.nullif(F.col("bronze_records"), F.lit(0))), 2)
    return joined.select(
        "entity",
        "bronze_records",
        "silver_records",
        quarantined.alias("quarantined_records"),
        (F.col("bronze_records") - F.col("silver_records") - quarantined).alias("duplicates_removed"),
        "warned_records",
        pct.cast("double").alias("quarantine_pct"),
    )


def dq_entities_counted():
    return {"reconciles": F.col("duplicates_removed") >= 0}


def report_expectations(checks: Sequence[tuple[str, DataFrame, Mapping[str, Column], str]]) -> DataFrame:
    """Violation counts of the checks attached to reports, with the action each one takes.

    Each entry is (report name, report, checks, action) where action is 'fail' or 'count'.
    """
    out = None
    for name, df, named_checks, action in checks:
        counted = count_violations(df, named_checks).select(
            F.lit(name).alias("report"), "rule", F.lit(action).alias("action"), "violations"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


# Typed columns whose source text is checked for values that failed to type.
CAST_COLUMNS = {
    "suppliers": {"supplier_id": "supplierID", "longitude": "longitude", "latitude": "latitude"},
    "franchises": {
        "franchise_id": "franchiseID",
        "longitude": "longitude",
        "latitude": "latitude",
        "supplier_id": "supplierID",
    },
    "customers": {"customer_id": "customerID"},
    "transactions": {
        "transaction_id": "transactionID",
        "customer_id": "customerID",
        "franchise_id": "franchiseID",
        "txn_ts": "dateTime",
        "quantity": "quantity",
        "unit_price": "unitPrice",
        "total_price": "totalPrice",
    },
}


def cast_failures(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity and typed column: values present as text that failed to type, and blank values."""
    out = None
    for entity in UPDATE_ORDER:
        typed = SPECS[entity].typed()
        columns = CAST_COLUMNS[entity]
        aggs, entries = [], []
        for i, (name, source) in enumerate(columns.items()):
            is_blank = blank(source)
            aggs += [
                F.count_if(~is_blank & typed[name].isNull()).alias(f"_f{i}"),
                F.count_if(is_blank).alias(f"_b{i}"),
            ]
            entries.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"_f{i}").alias("failed_records"),
                    F.col(f"_b{i}").alias("blank_records"),
                )
            )
        counted = bronze[entity].agg(*aggs).select(F.lit(entity).alias("entity"), F.inline(F.array(*entries)))
        out = counted if out is None else out.unionByName(counted)
    return out


def failure_combinations(quarantine: DataFrame) -> DataFrame:
    """How often each exact list of failed rules occurs among rejected rows, per entity."""
    return quarantine.groupBy("entity", F.col("dq_failed_rules").alias("failed_rules")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("record_key").alias("distinct_keys")
    )


def duplicate_keys(checked_tagged: DataFrame) -> DataFrame:
    """Business keys delivered more than once: copies, versions, commits and valid copies.

    A key reaches silver exactly when one of its copies is valid, so ``in_silver`` follows from
    the valid copies without another join.
    """
    keyed = checked_tagged.where(F.col("key_value").isNotNull())
    # Exact copies collapse in a first, map-side-combined aggregate, so a key delivered a huge
    # number of times does not carry all its copies into one task.
    versions = keyed.groupBy("entity", "key_value", "_row_hash", "_commit").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.size(FAILED) == 0).alias("_valid")
    )
    agg = versions.groupBy("entity", "key_value").agg(
        F.sum("_n").alias("copies"),
        F.count_distinct("_row_hash").alias("versions"),
        F.count_distinct("_commit").alias("commits"),
        F.sum("_valid").alias("valid_copies"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "entity", "key_value", "copies", "versions", "commits", "valid_copies",
        (F.col("valid_copies") > 0).alias("in_silver"),
    )


def quarantine_trend(bronze: Mapping[str, DataFrame], quarantine: DataFrame) -> DataFrame:
    """Quarantine rate per entity and appended source commit."""
    ingested = union_tagged(
        {
            e: bronze[e].groupBy("_commit").agg(
                F.max("_committed_at").alias("committed_at"), F.count(F.lit(1)).alias("ingested_records")
            )
            for e in UPDATE_ORDER
        },
        "entity",
    )
    rejected = quarantine.groupBy("entity", "_commit").agg(F.count(F.lit(1)).alias("_q"))
    joined = ingested.join(rejected, on=["entity", "_commit"], how="left")
    q = F.coalesce(F.col("_q"), F.lit(0).cast("bigint"))
    return joined.select(
        "entity",
        "_commit",
        "committed_at",
        "ingested_records",
        q.alias("quarantined_records"),
        (F.lit(100.0) * q.cast("double") / F.col("ingested_records").cast("double")).alias("quarantine_pct"),
    )


def quarantine_resolution(quarantine: DataFrame, silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per quarantined key: rejected rows, last rejection, and whether a later valid version won."""
    rejected = (
        quarantine.where(F.col("record_key").isNotNull())
        .groupBy("entity", "record_key")
        .agg(F.count(F.lit(1)).alias("rejected_rows"), F.max("_commit").alias("last_rejected_commit"))
    )
    current = union_tagged(
        {
            e: silver[e].select(F.col(SPECS[e].key).cast("string").alias("record_key"), F.col("_commit").alias("silver_commit"))
            for e in UPDATE_ORDER
        },
        "entity",
    )
    joined = rejected.join(current, on=["entity", "record_key"], how="left")
    in_silver = F.col("silver_commit").isNotNull()
    return joined.select(
        "entity",
        "record_key",
        "rejected_rows",
        "last_rejected_commit",
        in_silver.alias("in_silver"),
        "silver_commit",
        (in_silver & (F.col("silver_commit") > F.col("last_rejected_commit"))).alias("fixed_later"),
    )


def card_number_exposure(
    bronze_transactions: DataFrame, quarantine: DataFrame, silver_transactions: DataFrame
) -> DataFrame:
    """Stored rows that still carry more than the last four characters of a card number."""
    card_in_record = F.get_json_object(F.col("raw_record"), "$.cardNumber")
    parts = [
        bronze_transactions.agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.length("cardNumber") > 4).alias("records_with_card"),
        ).select(F.lit("bronze_transactions").alias("dataset"), "*"),
        quarantine.where(F.col("entity") == "transactions").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.length(card_in_record) > 4).alias("records_with_card"),
        ).select(F.lit("quarantine").alias("dataset"), "*"),
        silver_transactions.agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.length("card_last4") > 4).alias("records_with_card"),
        ).select(F.lit("silver_transactions").alias("dataset"), "*"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def layer_counts(datasets: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """(dataset, layer, records) for each named DataFrame."""
    out = None
    for name, layer, df in datasets:
        counted = df.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(name).alias("dataset"), F.lit(layer).alias("layer"), "records"
        )
        out = counted if out is None else out.unionByName(counted)
    return out
