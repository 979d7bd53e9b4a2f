"""Carry updates and deletes of the source, which ingestion skips, into the silver tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.operators.quality import FAILED
from sifter.operators.relational import broadcast_if_small, cache_scope, latest_per_key, materialize
from sifter.plans.entities import SPECS, UPDATE_ORDER, EntitySpec, check_entity
from sifter.sources.changelog import rewrite_commits, with_lineage
from sifter.streaming.compact import copy_root
from sifter.streaming.tables import Layout, read_silver


def rewritten_keys(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keys with a row in any commit that updates or deletes rows; no other key can have changed."""
    commits = broadcast_if_small(rewrite_commits(log))
    keys = log.join(commits, "_commit", "left_semi").select(spec.typed()[spec.key].alias("_key"))
    return keys.where(F.col("_key").isNotNull()).distinct()


def corrections(
    log: DataFrame, spec: EntitySpec, silver: DataFrame, lookups: Mapping[str, DataFrame], now: Column
) -> DataFrame:
    """Keys whose silver row is not what the whole change log says, with the row they should have.

    In each commit the valid row with the greatest hash counts, or else a delete; the last commit
    with either decides. Returns the silver columns and ``outcome``: ``added``, ``replaced``, or
    ``removed``, where all columns but the key are those of the deleting row.
    """
    keys = broadcast_if_small(materialize(rewritten_keys(log, spec)))
    touched = log.withColumn("_key", spec.typed()[spec.key]).join(keys, "_key", "left_semi").drop("_key")
    delivered = with_lineage(touched, f"raw_{spec.delivered_as}", now)
    checked = check_entity(delivered, spec, now, lookups, carry=("_change_type",))
    deletes = F.coalesce(F.col("_change_type") == "delete", F.lit(False))
    events = checked.withColumn("_deletes", deletes).where(F.col("_deletes") | (F.size(FAILED) == 0))
    order = [F.col("_commit").desc(), F.col("_deletes"), F.col("_row_hash").desc()]
    last = latest_per_key(events, [spec.key], order).select(*spec.silver_columns(), "_deletes")
    held = silver.withColumn("_key", F.col(spec.key)).join(keys, "_key", "left_semi")
    held = held.select(spec.key, F.col("_row_hash").alias("_held"))
    outcome = (
        F.when(F.col("_deletes"), F.when(F.col("_held").isNotNull(), "removed"))
        .when(F.col("_held").isNull(), "added")
        .when(F.col("_held") != F.col("_row_hash"), "replaced")
    )
    compared = last.join(held, spec.key, "left").withColumn("outcome", outcome)
    return compared.where(F.col("outcome").isNotNull()).select(*spec.silver_columns(), "outcome")


def apply_rewrites(
    spark: SparkSession, layout: Layout, new_root: str, logs: Mapping[str, DataFrame], now: Column,
    specs: Mapping[str, EntitySpec] = SPECS,
) -> DataFrame:
    """Copy a root to ``new_root`` with silver tables that show what the source holds now.

    ``logs`` are the whole change logs by entity. Only keys that some update or delete commit names
    are judged again, against the silver tables of ``layout``. Sales of removed customers stay. The
    reports are computed anew, and updates go on under the new root; applying the same logs again
    changes nothing. Bronze and quarantine stay as delivered, so if an entity is later judged anew
    from bronze, apply the logs once more. Returns ``entity``, ``key_value``, ``outcome`` and the
    commit and hash of the new row, which are NULL for a removed one.
    """
    with cache_scope():
        silver = {e: read_silver(spark, layout, e, spec=specs[e]) for e in UPDATE_ORDER}
        changed = {
            e: materialize(corrections(logs[e], specs[e], silver[e], {n: silver[n] for n in specs[e].lookups}, now))
            for e in UPDATE_ORDER
        }

        def edit(dataset: str, rows: DataFrame) -> DataFrame:
            layer, _, entity = dataset.partition("_")
            if layer != "silver" or entity not in changed:
                return rows
            change, key = changed[entity], specs[entity].key
            kept = rows.join(broadcast_if_small(change.select(key)), key, "left_anti").select(rows.columns)
            return kept.unionByName(change.where("outcome != 'removed'").drop("outcome"))

        copy_root(spark, layout, new_root, specs, edit)
    new_row = lambda c: F.when(F.col("outcome") != "removed", F.col(c)).alias(c)
    return reduce(
        DataFrame.unionByName,
        [
            df.select(
                F.lit(e).alias("entity"), F.col(specs[e].key).alias("key_value"), "outcome",
                new_row("_commit"), new_row("_row_hash"),
            )
            for e, df in changed.items()
        ],
    )
