"""A keyed table stored as appended row versions, so that an update writes only what it changed.

Folders of a table::

    changes/v=<batch>/   rows of one micro-batch, one per key
    merged/v=<batch>/    one row per key of everything up to that micro-batch
    repaired/v=<n>/      rows accepted later from quarantine, one per key

Readers start from the newest merged rows and take the latest version of each key from those and
all later changes. Merged rows are written anew only when the changes since have grown to a share
of their size, so the data written over time stays in proportion to the data delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from sifter.operators.relational import latest_per_key
from sifter.sources import store

MERGE_SHARE = 0.25


def append_changes(
    rows: DataFrame, table: str, batch: int, key: str, order: Sequence[Column], partition_by: tuple[str, ...] = ()
) -> None:
    """Store the latest version per key of one micro-batch; a replay of the batch overwrites it."""
    _write(latest_per_key(rows, [key], order), f"{table}/changes", batch, partition_by)


def append_repaired(rows: DataFrame, table: str, key: str, order: Sequence[Column]) -> None:
    """Store rows that were accepted outside the stream."""
    folder = f"{table}/repaired"
    store.write_version(latest_per_key(rows, [key], order), folder, store.next_version(rows.sparkSession, folder))


def _write(rows: DataFrame, folder: str, version: int, partition_by: tuple[str, ...]) -> None:
    # Gathering each folder's rows first keeps the files few; a very large folder is still split.
    laid_out = rows.hint("rebalance", *partition_by) if partition_by else rows
    store.write_version(laid_out, folder, version, partition_by)


def write_merged(rows: DataFrame, table: str, batch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Store one row per key as the state of the table after micro-batch ``batch``."""
    _write(rows if partition_by else rows.hint("rebalance"), f"{table}/merged", batch, partition_by)


def is_merged(spark: SparkSession, table: str, batch: int) -> bool:
    """Whether the state after ``batch`` is stored."""
    return batch in store.versions(spark, f"{table}/merged")


def newest_batch(spark: SparkSession, table: str) -> int | None:
    """The last micro-batch whose rows the table holds."""
    newest = [store.latest_version(spark, f"{table}/{part}") for part in ("changes", "merged")]
    return max((v for v in newest if v is not None), default=None)


def is_settled(spark: SparkSession, table: str) -> bool:
    """Whether readers find one stored row per key and need not pick the latest of several."""
    return len(_parts(spark, table, None)) == 1


def repairs(spark: SparkSession, table: str) -> int:
    """How many times rows were accepted outside the stream."""
    return len(store.versions(spark, f"{table}/repaired"))


def _base(spark: SparkSession, table: str, before: int | None) -> tuple[str, int] | None:
    """Folder and micro-batch that readers start from: merged rows, else the first changes."""
    merged = store.latest_version(spark, f"{table}/merged", before)
    if merged is not None:
        return f"{table}/merged", merged
    first = [v for v in store.versions(spark, f"{table}/changes") if before is None or v < before]
    return (f"{table}/changes", first[0]) if first else None


def changes_after(spark: SparkSession, table: str, batch: int, before: int | None = None) -> list[DataFrame]:
    """Changes of the micro-batches after ``batch``, oldest first."""
    later = [v for v in store.versions(spark, f"{table}/changes") if v > batch and (before is None or v < before)]
    return [store.read_version(spark, f"{table}/changes", v) for v in later]


def _parts(spark: SparkSession, table: str, before: int | None) -> list[DataFrame]:
    base = _base(spark, table, before)
    if base is None:
        return []
    repaired = [store.read_version(spark, f"{table}/repaired", v) for v in store.versions(spark, f"{table}/repaired")]
    return [store.read_version(spark, *base), *changes_after(spark, table, base[1], before), *repaired]


def read_versions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Merged rows and all changes since, where a key may have several versions."""
    parts = _parts(spark, table, before)
    return reduce(DataFrame.unionByName, parts) if parts else None


def read_current(
    spark: SparkSession,
    table: str,
    key: str,
    order: Sequence[Column],
    before: int | None = None,
    where: Column | None = None,
) -> DataFrame | None:
    """One row per key, the latest version (of the micro-batches below ``before``, if given).

    ``where`` selects current rows. It also prunes the scan of the merged rows; changes are read
    whole, since a later version that fails the condition still replaces an earlier one.
    """
    parts = _parts(spark, table, before)
    if not parts:
        return None
    if where is not None:
        parts[0] = parts[0].where(where)
    if len(parts) == 1:
        return parts[0]
    rows = latest_per_key(reduce(DataFrame.unionByName, parts), [key], order)
    return rows if where is None else rows.where(where)


def merge_if_due(
    spark: SparkSession,
    table: str,
    key: str,
    order: Sequence[Column],
    partition_by: tuple[str, ...] = (),
    share: float = MERGE_SHARE,
) -> bool:
    """Write merged rows anew if the changes since have reached ``share`` of their size."""
    base, newest = _base(spark, table, None), newest_batch(spark, table)
    if base is None or newest == base[1]:
        return False
    later = [v for v in store.versions(spark, f"{table}/changes") if v > base[1]]
    grown = sum(store.stored_bytes(spark, f"{table}/changes/v={v}") for v in later)
    if grown < share * store.stored_bytes(spark, f"{base[0]}/v={base[1]}"):
        return False
    _write(read_current(spark, table, key, order), f"{table}/merged", newest, partition_by)
    return True
