"""Lineage views over the change logs: commits, fingerprints, redaction and spelling maps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.functions import business_columns, canonicalize, lookup_value, raw_record, row_fingerprint, whole_number
from sifter.plans.entities import UPDATE_ORDER, redact_card_numbers
from sifter.sources.changelog import commit_summary


def appends_only(log: DataFrame) -> DataFrame:
    """Which commits of a change log are plain appends and which are rewrites to be skipped."""
    return commit_summary(log)


def row_fingerprints(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Raw-record JSON and SHA-256 fingerprint of every ingested row of every entity."""
    out = None
    for entity in UPDATE_ORDER:
        df = bronze[entity]
        record = raw_record(business_columns(df))
        part = df.select(
            F.lit(entity).alias("entity"), "_commit", record.alias("raw_record")
        ).withColumn("row_hash", row_fingerprint(F.col("raw_record")))
        out = part if out is None else out.unionByName(part)
    return out


def redacted_raw_records(bronze_transactions: DataFrame) -> DataFrame:
    """Raw records of ingested sales with the card number cut to its last four characters."""
    record = raw_record(business_columns(bronze_transactions), redact_card_numbers())
    return bronze_transactions.select(
        whole_number("transactionID").cast("string").alias("record_key"),
        "_commit",
        record.alias("raw_record"),
    ).withColumn("row_hash", row_fingerprint(F.col("raw_record")))


def country_canonical(franchises_bronze: DataFrame, customers_bronze: DataFrame) -> DataFrame:
    """Every distinct raw country text with its canonical country, region and row counts."""
    f = franchises_bronze.groupBy(F.col("country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("franchise_rows")
    )
    c = customers_bronze.groupBy(F.col("country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("customer_rows")
    )
    joined = f.join(c, on=f["raw_country"].eqNullSafe(c["raw_country"]), how="full").select(
        F.coalesce(f["raw_country"], c["raw_country"]).alias("raw_country"),
        F.coalesce(F.col("franchise_rows"), F.lit(0).cast("bigint")).alias("franchise_rows"),
        F.coalesce(F.col("customer_rows"), F.lit(0).cast("bigint")).alias("customer_rows"),
    )
    country = canonicalize("raw_country")
    return joined.select(
        "raw_country",
        country.alias("country"),
        lookup_value(country).alias("region"),
        "franchise_rows",
        "customer_rows",
    )
