"""Joins, unions and version selection.

Lookups are the only place where a small table meets a large one. A side is broadcast only after
its row count has been checked against a bound; beyond the bound the join falls back to a
shuffle join, and adaptive execution splits hot keys (see ``sifter.session``).
"""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000

_scopes = threading.local()


@contextmanager
def cache_scope():
    """Release, on exit, the lookup sides cached by ``broadcast_if_small`` inside the block.

    Long-running jobs (one micro-batch after another) wrap each unit of work in a scope so
    cached lookups do not pile up in executor memory.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    held: list[DataFrame] = []
    stack.append(held)
    try:
        yield
    finally:
        stack.pop()
        for df in held:
            df.unpersist()


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The row count is the proof that the broadcast side is bounded. Inside a ``cache_scope`` the
    side that passes the check stays cached until the scope ends, so the join reuses the rows the
    check computed; outside a scope nothing is cached (the side is computed again for the join).
    A lost executor only means recomputing cached rows from their lineage. Pass ``max_rows=0`` to
    never broadcast.
    """
    if max_rows <= 0:
        return df
    stack = getattr(_scopes, "stack", None)
    checked = df.persist(StorageLevel.MEMORY_AND_DISK) if stack else df
    if checked.limit(max_rows + 1).count() <= max_rows:
        if stack:
            stack[-1].append(checked)
        return F.broadcast(checked)
    if stack:
        checked.unpersist()
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage by writing it to the session's checkpoint folder.

    Used for intermediate results that several branches of a plan read (a table that is
    aggregated, ranked and joined back), so the work behind them is not repeated per branch.
    """
    from sifter.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_out(df: DataFrame) -> DataFrame:
    """Deal out rows whose files give fewer tasks than there are cores.

    A Parquet row group is never read by two tasks, so costly expressions over one large file
    would keep one core busy. Tables of many files, and all large ones, are returned unchanged.
    """
    if df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(F.xxhash64(*df.columns))


def heavy_keys(df: DataFrame, key: str, parts: int) -> list:
    """Values of ``key`` that more than one in ``parts`` rows have, so fewer than ``parts`` of them."""
    known = df.select(key).where(F.col(key).isNotNull())
    least = known.count() / parts
    return [r[0] for r in known.groupBy(key).count().where(F.col("count") > least).collect()]


def mark_known(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    marker: str,
    dim_key: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    spread: int = 64,
) -> DataFrame:
    """Left join that adds ``marker`` = True where ``df.key`` exists in ``dim`` (else NULL).

    Every row of ``df`` is kept exactly once: the lookup keys are made distinct first, so a
    dimension with repeated keys cannot multiply rows. The key set is broadcast when its size
    check passes. Otherwise both sides are shuffled by key. Rows of a key that would fill more
    than an average partition (the busiest shop), and rows without a key, which never match
    (anonymous sales), are then dealt out to ``spread`` partitions by a hash of the row; of the
    lookup side, only those few keys are repeated as often.
    """
    keys = (
        dim.select(F.col(dim_key or key).alias(key))
        .where(F.col(key).isNotNull())
        .distinct()
        .withColumn(marker, F.lit(True))
    )
    small = broadcast_if_small(keys, max_broadcast_rows)
    if small is not keys:
        return df.join(small, on=key, how="left")
    heavy = heavy_keys(df, key, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    is_heavy = F.col(key).isin(heavy) if heavy else F.lit(False)
    dealt = F.when(F.col(key).isNull() | is_heavy, F.pmod(F.xxhash64(*df.columns), F.lit(spread))).otherwise(F.lit(0))
    salts = F.when(is_heavy, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    salted_keys = keys.withColumn("_salt", F.explode(salts.cast("array<bigint>")))
    return df.withColumn("_salt", dealt).join(salted_keys, on=[key, "_salt"], how="left").drop("_salt")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (give it descending columns for "latest").

    ``row_number() == 1`` is planned as a group limit before and after the shuffle, so repeated
    copies of one key are collapsed map-side and a hot key does not ship all its copies to one
    task. Ties must be broken by ``order`` (e.g. a row hash) for the result to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert_latest(
    current: DataFrame | None, changes: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keyed upsert without history: new keys are inserted, a later version replaces the row.

    Nothing is deleted. Applying the same changes twice gives the same table.
    """
    merged = changes if current is None else current.unionByName(changes)
    return latest_per_key(merged, keys, order)


def union_tagged(frames: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Bag union by column name with a literal ``tag`` column naming each branch."""
    out = None
    for name, frame in frames.items():
        tagged = frame.select(F.lit(name).alias(tag), *frame.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (a global aggregate) to every row of ``df``.

    The one-row side is broadcast (its size is fixed by construction) and joined on a constant
    key, so the large side is never shuffled.
    """
    k = "_scalar_key"
    right = F.broadcast(one_row.withColumn(k, F.lit(1)))
    return df.withColumn(k, F.lit(1)).join(right, on=k, how="inner").drop(k)


def join_with_defaults(
    df: DataFrame, dim: DataFrame, on: Column | str | Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """Left join that replaces NULL attributes of unmatched rows with defaults."""
    out = df.join(dim, on=on, how="left")
    for name, value in defaults.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out
