"""Change-log source tables.

Each source table is its own change log: every row carries the commit that wrote it
(``_commit``, ``_committed_at``) and its change type. Consumers take appended rows only; a commit
holding any ``update`` or ``delete`` row is an upstream rewrite and is skipped whole, including its
stray inserts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sifter.operators.relational import DEFAULT_BROADCAST_ROWS, broadcast_if_small

CHANGE_COLUMNS = ("_commit", "_committed_at", "_change_type")
INSERT = "insert"


def _text_schema(*names: str) -> T.StructType:
    fields = [T.StructField(n, T.StringType()) for n in names]
    fields += [
        T.StructField("_commit", T.LongType()),
        T.StructField("_committed_at", T.TimestampType()),
        T.StructField("_change_type", T.StringType()),
    ]
    return T.StructType(fields)


# Declared schemas of the four retail sources: business columns are text as typed at the source.
RAW_SCHEMAS = {
    "suppliers": _text_schema(
        "supplierID", "name", "ingredient", "continent", "city", "district", "size", "approved",
        "longitude", "latitude",
    ),
    "franchises": _text_schema(
        "franchiseID", "name", "city", "district", "zipcode", "country", "size", "longitude",
        "latitude", "supplierID",
    ),
    "customers": _text_schema(
        "customerID", "first_name", "last_name", "email_address", "phone_number", "address", "city",
        "state", "country", "continent", "postal_zip_code", "gender",
    ),
    "transactions": _text_schema(
        "transactionID", "customerID", "franchiseID", "dateTime", "product", "quantity", "unitPrice",
        "totalPrice", "paymentMethod", "cardNumber",
    ),
}

ENTITIES = ("suppliers", "franchises", "customers", "transactions")


@dataclass(frozen=True)
class ChangeFeed:
    """Where a change-log table's files live: a folder (or pattern) and a file-name glob inside it."""

    entity: str
    folder: str
    glob: str = "*.parquet"

    @property
    def table(self) -> str:
        return f"raw_{self.entity}"


def table_feeds(folder: str) -> dict[str, ChangeFeed]:
    """Feeds for a folder holding one ``raw_<entity>.parquet`` file (or directory) per entity."""
    # A pattern that fits one name lets a stream read a file and a directory of files alike.
    return {e: ChangeFeed(e, f"{folder}/raw_{e}.parquet*") for e in ENTITIES}


def read_feed(spark: SparkSession, feed: ChangeFeed) -> DataFrame:
    """Batch read of a change feed with its declared schema."""
    return (
        spark.read.schema(RAW_SCHEMAS[feed.entity])
        .option("pathGlobFilter", feed.glob)
        .option("recursiveFileLookup", "true")
        .parquet(feed.folder)
    )


def read_change_log(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Batch read of ``raw_<entity>`` from a folder of source tables."""
    return read_feed(spark, table_feeds(folder)[entity])


def rewrite_commits(log: DataFrame) -> DataFrame:
    """Distinct ``_commit`` values holding at least one row that is not an insert."""
    return log.where(F.col("_change_type") != F.lit(INSERT)).select("_commit").distinct()


# Rewrite commits are rare; up to this many are filtered out with a literal list on the scan.
MAX_LISTED_COMMITS = 10_000


def appended_rows(log: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of commits whose rows are all inserts; a rewrite commit is dropped whole."""
    return without_commits(log, rewrite_commits(log), max_broadcast_rows)


def without_commits(log: DataFrame, skipped: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``log`` whose commit is not in ``skipped`` (distinct ``_commit`` values).

    When there are at most ``MAX_LISTED_COMMITS`` of them they become a literal ``NOT IN`` filter
    that Spark pushes into the Parquet scan, so the change log is neither joined nor shuffled;
    beyond that the set is broadcast after a size check, or joined by commit as a last resort.
    """
    listed = [r[0] for r in skipped.limit(MAX_LISTED_COMMITS + 1).collect()]
    if len(listed) <= MAX_LISTED_COMMITS:
        commit = F.col("_commit")
        return log.where(commit.isNull() | ~commit.isin(listed)) if listed else log
    kept = log.join(broadcast_if_small(skipped, max_broadcast_rows), on="_commit", how="left_anti")
    return kept.select(log.columns)


def commit_summary(log: DataFrame) -> DataFrame:
    """One row per commit: time, row counts per change type, and whether it is a plain append."""
    ct = F.col("_change_type")
    return log.groupBy("_commit").agg(
        F.max("_committed_at").alias("committed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ct == "insert").alias("inserts"),
        F.count_if(ct == "update").alias("updates"),
        F.count_if(ct == "delete").alias("deletes"),
    ).select(
        "_commit",
        "committed_at",
        "rows",
        "inserts",
        "updates",
        "deletes",
        (F.col("inserts") == F.col("rows")).alias("appended"),
        F.when(F.col("inserts") == F.col("rows"), F.col("rows")).otherwise(F.lit(0)).alias("ingested_rows"),
    )


def with_lineage(df: DataFrame, source_table: str, ingested_at=None) -> DataFrame:
    """Add ``_source_table`` and ``_ingested_at``: the given run clock, else the current time."""
    if ingested_at is None:
        at = F.current_timestamp()
    elif isinstance(ingested_at, Column):
        at = ingested_at.cast("timestamp")
    else:
        at = F.lit(ingested_at).cast("timestamp")
    return df.withColumns({"_source_table": F.lit(source_table), "_ingested_at": at})


def committed_until(log: DataFrame, cut) -> DataFrame:
    """Rows of commits made at or before ``cut``: the table as it stood at that moment."""
    return log.where(F.col("_committed_at") <= F.lit(cut).cast("timestamp"))
