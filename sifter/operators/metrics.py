"""Ratios, period-over-period sums, distributed ranking, shares and best-per-group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sifter.operators.relational import attach_scalars, broadcast_if_small, materialize


def ratio(num: Column, den: Column, places: int | None = None) -> Column:
    """``num / den`` rounded half up to ``places``; NULL when ``den`` is 0 or NULL."""
    q = F.try_divide(num, F.nullif(den, F.lit(0)))
    return q if places is None else F.round(q, places)


def growth_pct(last: Column, prev: Column, places: int = 1) -> Column:
    """100 x (last - prev) / prev, half up to ``places``; NULL when ``prev`` is 0."""
    return F.round(F.lit(100) * (last - prev) / F.nullif(prev, F.lit(0)), places)


def period_sums(date: Column, as_of: Column, value: Column, days: int = 7) -> tuple[Column, Column]:
    """Aggregates summing ``value`` over (as_of - days, as_of] and (as_of - 2 days, as_of - days]."""
    last = (date > F.date_sub(as_of, days)) & (date <= as_of)
    prev = (date <= F.date_sub(as_of, days)) & (date > F.date_sub(as_of, 2 * days))
    zero = F.lit(0)
    return F.sum(F.when(last, value).otherwise(zero)), F.sum(F.when(prev, value).otherwise(zero))


def attach_max(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Attach the greatest value of ``col`` over the whole DataFrame to every row."""
    return attach_scalars(df, df.agg(F.max(col).alias(alias)))


def global_rank(
    df: DataFrame,
    measure: str,
    rank_col: str = "rank",
    ascending_rank_col: str | None = None,
    buckets: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank of every row by ``measure`` descending (ties share a rank, gaps follow), NULLs last.

    Equivalent to ``rank() OVER (PARTITION BY by ORDER BY measure DESC)`` but without moving a
    whole group (or, with no ``by``, the whole table) into one task. Rows are sorted into
    ``buckets`` ranges of (group, measure); equal rows are told apart by a hash, so a value that
    many rows share is spread over several ranges. Each range is ranked by itself and shifted by
    the rows of its group in the ranges before. A value at the edge of several ranges takes its
    first place in any of them. Only the edges, two per range and group, are joined back.

    ``ascending_rank_col`` adds the rank by ``measure`` ascending for non-NULL values.
    """
    by = list(by)
    # Ranges are chosen on a sample, so the input would be computed twice; their numbers must last.
    df = materialize(df)
    n = buckets or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = df.repartitionByRange(n, *by, F.desc(measure), F.xxhash64(*df.columns))
    ranges = materialize(ranges.withColumn("_range", F.spark_partition_id()))
    local = Window.partitionBy("_range", *by).orderBy(F.desc(measure))
    placed = ranges.withColumns({"_start": F.rank().over(local), "_end": F.count(F.lit(1)).over(local)})

    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    edge = lambda value, start, end: F.struct(value.alias("_value"), start.alias("_from"), end.alias("_to"))
    edges = placed.groupBy("_range", *by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(measure).alias("_known"),
        edge(F.min_by(measure, "_start"), F.min("_start"), F.min("_end")).alias("_top"),
        edge(F.max_by(measure, "_start"), F.max("_start"), F.max("_end")).alias("_bottom"),
    )
    edges = materialize(
        edges.withColumns({
            "_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)),
            "_all_known": F.sum("_known").over(Window.partitionBy(*by)),
        })
    )
    shared = (
        edges.select(*by, "_range", "_before", F.explode(F.array("_top", "_bottom")).alias("_edge"))
        .groupBy(*by, F.col("_edge._value").alias(measure))
        .agg(
            F.min(F.col("_before") + F.col("_edge._from")).alias("_first"),
            F.max(F.col("_before") + F.col("_edge._to")).alias("_last"),
            F.count_distinct("_range").alias("_ranges"),
        )
        .where("_ranges > 1")
        .drop("_ranges")
    )
    out = placed
    for side, keys in ((edges.select("_range", *by, "_before", "_all_known"), ["_range", *by]), (shared, [*by, measure])):
        names = {k: f"_key{i}" for i, k in enumerate(keys)}
        side = broadcast_if_small(side.withColumnsRenamed(names))
        same = [F.col(k).eqNullSafe(F.col(name)) for k, name in names.items()]
        out = out.join(side, on=same, how="left").drop(*names.values())
    first = F.coalesce("_first", F.col("_before") + F.col("_start")).cast("int")
    last = F.coalesce("_last", F.col("_before") + F.col("_end"))
    ranks = {rank_col: first}
    if ascending_rank_col:
        ranks[ascending_rank_col] = F.when(F.col(measure).isNotNull(), (F.col("_all_known") - last + 1).cast("int"))
    return out.select(*df.columns, *[rank.alias(name) for name, rank in ranks.items()])


def rank_bands(rank: Column, ascending_rank: Column, n: int = 10) -> Column:
    """'Top n' by rank, else 'Bottom n' by ascending rank, else 'Middle'; ties may overfill a band."""
    return (
        F.when(rank <= n, F.lit(f"Top {n}"))
        .when(ascending_rank <= n, F.lit(f"Bottom {n}"))
        .otherwise(F.lit("Middle"))
    )


def share_of_total(df: DataFrame, measure: str, alias: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the total of ``measure`` over all rows (or per ``by`` group) as ``alias``.

    Group totals are aggregated first and joined back, so no window moves a large group into a
    single task.
    """
    if not by:
        return attach_scalars(df, df.agg(F.sum(measure).alias(alias)))
    totals = df.groupBy(*by).agg(F.sum(measure).alias(alias))
    return df.join(totals, on=[df[c].eqNullSafe(totals[c]) for c in by], how="inner").drop(
        *[totals[c] for c in by]
    )


def best_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """The first row of each group under ``order`` (a top-1 per group with a deterministic tie-break)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
