"""The triggered update job: change feeds -> bronze -> silver + quarantine + metrics -> reports.

Every stream runs with ``trigger(availableNow=True)``: it processes what has arrived since its
checkpoint, then stops. Streams run one after another in dependency order, so each entity is
checked against the silver tables of the entities it references as they stand after this run's
dimension updates. Reports are then recomputed from the stored silver tables and written only
after their gating checks pass (``streaming.publish``). ``streaming.tables`` has the folder layout.

A source commit may arrive in pieces, and only a later piece may show that it is an upstream
rewrite. Its rows are hidden in bronze from then on. If an earlier update has already curated some
of them, all rows of the entity are judged anew from bronze by the same stream, in bounded
micro-batches, into tables beside the old ones, which stay in use until the new ones are complete.
Entities that refer to a key that has gone follow.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.operators.quality import FAILED, ExpectationFailed, rule_counts
from sifter.operators.relational import broadcast_if_small, cache_scope
from sifter.plans.entities import SPECS, UPDATE_ORDER, EntitySpec, check_entity, rejects, valid_versions
from sifter.plans.retail import DEFAULT_NOW, clock
from sifter.session import ensure_utc
from sifter.sources import keyed, store
from sifter.sources.changelog import RAW_SCHEMAS, ChangeFeed, rewrite_commits, with_lineage, without_commits
from sifter.streaming.changes import recoverable_orphans, supplier_warning_drift
from sifter.streaming.publish import refresh_reports
from sifter.streaming.tables import (
    BASE,
    BATCH,
    NOTHING,
    Layout,
    begin_update,
    bronze_schema,
    dataset_counts,
    finish_update,
    judged_anew,
    read_quarantine,
    read_silver,
    rewrites,
    silver_folder,
)


def _await_all(queries) -> None:
    """Wait until every available-now query has processed its input and stopped."""
    errors = []
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            errors.append(query.exception())
    if errors:
        raise errors[0]


def update_waves(specs: Mapping[str, EntitySpec] = SPECS) -> list[list[str]]:
    """Entities grouped so that each group only references entities of earlier groups."""
    waves: list[list[str]] = []
    done: set[str] = set()
    while len(done) < len(specs):
        wave = [e for e, spec in specs.items() if e not in done and done.issuperset(spec.lookups)]
        if not wave:
            raise ValueError(f"these entities reference each other or unknown ones: {sorted(specs.keys() - done)}")
        waves.append(wave)
        done.update(wave)
    return waves


def start_ingest(
    spark: SparkSession,
    feed: ChangeFeed,
    layout: Layout,
    now: Column | None = None,
    max_files_per_batch: int | None = None,
):
    """Start the bronze stream of one change feed; returns the running query.

    The source is read as a file stream with its declared schema. Each micro-batch notes which of
    its commits hold an update or delete row, drops the commits that it or an earlier one has
    noted, adds ``_source_table`` and ``_ingested_at`` (the run clock ``now``, else the
    micro-batch's current time) and overwrites its own batch folder, so a replay adds nothing
    twice. ``read_bronze`` hides rows of a commit that only a later file shows to be a rewrite, so
    no source file is read again for a later one. ``max_files_per_batch`` bounds a micro-batch when
    a large backlog is first loaded.
    """
    target = layout.bronze(feed.entity)
    source_table = feed.table

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(rewrite_commits(batch), layout.rewrites(feed.entity), batch_id)
        rows = without_commits(batch, rewrites(spark, layout, feed.entity))
        store.write_batch(with_lineage(rows, source_table, now), target, batch_id)

    reader = spark.readStream.schema(RAW_SCHEMAS[feed.entity]).option("pathGlobFilter", feed.glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(feed.folder)
    return (
        stream.writeStream.foreachBatch(write)
        .queryName(f"bronze_{feed.entity}_{uuid.uuid4().hex[:8]}")
        .option("checkpointLocation", layout.checkpoint("bronze", feed.entity))
        .trigger(availableNow=True)
        .start()
    )


def ingest(spark: SparkSession, feed: ChangeFeed, layout: Layout, now: Column | None = None) -> None:
    """Copy newly appended commits of a change feed, uncleaned, into bronze with lineage."""
    _await_all([start_ingest(spark, feed, layout, now)])


def merge_silver(spark: SparkSession, layout: Layout, spec: EntitySpec) -> None:
    """Merge the appended versions of one entity once they have grown to a share of the table."""
    table = silver_folder(spark, layout, spec.name)
    keyed.merge_if_due(spark, table, spec.key, spec.version_order(), spec.partition_by)


def _ingesting_update(spark: SparkSession, layout: Layout, entity: str, update_id: int) -> Column:
    """The update that ingested a bronze row, by the last micro-batch of each earlier update."""
    ended = spark.read.parquet(f"{layout.updates}/finished").where((F.col("entity") == entity) & (F.col("v") < update_id))
    last = sorted((r["bronze"], r["v"]) for r in ended.select("bronze", "v").collect())
    earlier = F.size(F.filter(F.lit([batch for batch, _ in last]), lambda batch: batch < F.col("batch")))
    return F.get(F.lit([*(v for _, v in last), update_id]), earlier).cast("bigint")


def start_curate(
    spark: SparkSession,
    spec: EntitySpec,
    layout: Layout,
    now: Column,
    max_files_per_batch: int | None = None,
    specs: Mapping[str, EntitySpec] = SPECS,
    update_id: int = 1,
    anew: int | None = None,
):
    """Start the silver stream of one entity: new bronze rows to silver, quarantine and metrics.

    Per micro-batch: check the rows against the current silver tables of the referenced
    entities, append the latest valid version per key to silver, and write the rejects and the
    rule counts to this batch's folders. Every output is keyed by the batch id, so a
    replayed batch reproduces the same tables. ``anew`` names the update whose tables of the entity
    are written, by default those in use; another one starts with all of bronze.
    """
    entity, used = spec.name, judged_anew(spark, layout, spec.name)
    anew = used if anew is None else anew
    this = F.lit(update_id).cast("bigint")
    # Rows that are judged anew still count for the update that ingested them.
    ingested_in = this if anew == used else _ingesting_update(spark, layout, spec.delivered_as, update_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        with cache_scope():
            lookups = {}
            for name in spec.lookups:
                snapshot = read_silver(spark, layout, name, spec=specs[name])
                if snapshot is None:
                    raise RuntimeError(f"{entity} needs silver {name}: update it first")
                lookups[name] = snapshot
            rows = without_commits(batch, rewrites(spark, layout, spec.delivered_as))
            rows = rows.withColumn("_update", ingested_in).drop("batch")
            judged = check_entity(rows, spec, now, lookups, carry=("_update",))
            # Only quarantine keeps the record as delivered, by far the widest column.
            record = F.when(F.size(FAILED) > 0, F.col("_raw_record"))
            with store.written_once(judged.withColumn("_raw_record", record), f"checked-{entity}") as checked:
                valid, order = valid_versions(checked, spec), spec.version_order()
                keyed.append_changes(valid, layout.silver(entity, anew), batch_id, spec.key, order, spec.partition_by)
                rejected = rejects(checked, spec, now).drop("entity")
                store.write_batch(rejected, f"{layout.quarantine(anew)}/entity={entity}", batch_id)
                counts = rule_counts(checked, spec.rules(now), spec.warnings(), [] if anew == used else ["_update"])
                counts = counts.withColumn("update_id", this if anew == used else F.col("_update")).drop("_update")
                store.write_batch(counts, f"{layout.metrics(anew)}/entity={entity}", batch_id)

    reader = spark.readStream.schema(bronze_schema(spec.delivered_as).add(BATCH))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(layout.bronze(spec.delivered_as))
    if keyed.is_merged(spark, layout.silver(entity, anew), BASE):
        # A compacted silver table already holds what compacted bronze rows have led to.
        stream = stream.where(F.col("batch") > BASE)
    return (
        stream.writeStream.foreachBatch(process)
        .queryName(f"silver_{entity}_{uuid.uuid4().hex[:8]}")
        .option("checkpointLocation", layout.checkpoint("silver", entity, anew))
        .trigger(availableNow=True)
        .start()
    )


def curate(spark: SparkSession, spec: EntitySpec, layout: Layout, now: Column) -> None:
    """Run the silver stream of one entity until it has processed every bronze row."""
    _await_all([start_curate(spark, spec, layout, now)])


def rewritten_since(spark: SparkSession, layout: Layout, entity: str, update_id: int) -> bool:
    """Whether rows that earlier updates took have proved to be part of a rewrite in this one."""
    started = store.read_version(spark, f"{layout.updates}/started", update_id)
    last = started.where(F.col("entity") == entity).first()["bronze"]
    proved = rewrites(spark, layout, entity, after=last)
    if last == NOTHING or proved.isEmpty():
        return False
    taken = store.read_batches(spark, layout.bronze(entity), bronze_schema(entity).add(BATCH)).where(F.col("batch") <= last)
    return not taken.join(broadcast_if_small(proved), "_commit", "left_semi").isEmpty()


def lost_keys(spark: SparkSession, layout: Layout, spec: EntitySpec, update_id: int) -> bool:
    """Whether judging an entity anew in this update has taken keys out of its silver table."""
    if judged_anew(spark, layout, spec.name) != update_id:
        return False
    table = layout.silver(spec.name, judged_anew(spark, layout, spec.name, before=update_id))
    before = keyed.read_current(spark, table, spec.key, spec.version_order()).select(spec.key)
    now = read_silver(spark, layout, spec.name, spec=spec).select(spec.key)
    return not before.join(now, spec.key, "left_anti").isEmpty()


def curate_all(
    spark: SparkSession,
    layout: Layout,
    specs: Mapping[str, EntitySpec],
    now: Column,
    update_id: int,
    max_files_per_batch: int | None = None,
) -> None:
    """Bring the silver tables, quarantine and metrics of all entities up to date with bronze."""
    shrunk: set[str] = set()
    for wave in update_waves(specs):
        streams, renewed = [], []
        for e in wave:
            spec, anew = specs[e], judged_anew(spark, layout, e)
            known = keyed.newest_batch(spark, layout.silver(e, anew)) is not None
            stale = shrunk.intersection(spec.lookups) or rewritten_since(spark, layout, spec.delivered_as, update_id)
            if known and anew != update_id and stale:
                anew = update_id
                renewed.append(e)
            streams.append(start_curate(spark, spec, layout, now, max_files_per_batch, specs, update_id, anew))
        _await_all(streams)
        for e in renewed:
            marker = spark.createDataFrame([(update_id,)], "update_id bigint")
            store.write_version(marker, layout.judged_anew(e), update_id)
        for e in wave:
            merge_silver(spark, layout, specs[e])
            if lost_keys(spark, layout, specs[e], update_id):
                shrunk.add(e)


def run_update(
    spark: SparkSession,
    feeds: Mapping[str, ChangeFeed],
    root: str,
    now: datetime | str | Column | None = DEFAULT_NOW,
    touched_dates_only: bool = False,
    max_files_per_batch: int | None = None,
    specs: Mapping[str, EntitySpec] | None = None,
) -> DataFrame:
    """One triggered update of all seventeen datasets under ``root``, in dependency order.

    Returns (dataset, layer, records). Running it again with no new commits changes no count;
    a stopped run restarts from the checkpoints, under the same number, and finishes with the same
    result. With ``touched_dates_only`` the shop-day report rewrites only the sale dates this update
    touched. ``max_files_per_batch`` splits a large backlog of source files into several
    micro-batches. ``specs`` may replace how an entity is curated, such as with card numbers cut to
    four digits, and add entities of the caller's own, which get a silver table, rule counts and a
    checkpoint each and share the quarantine.
    """
    ensure_utc(spark)
    layout = Layout(root)
    clock_col = clock(now)
    specs = {**SPECS, **(specs or {})}
    update_id = begin_update(spark, layout)
    # Sources are independent: their streams run side by side. Entities then run in waves, each
    # after the entities it references.
    _await_all(
        [start_ingest(spark, feeds[e], layout, clock_col, max_files_per_batch) for e in UPDATE_ORDER]
    )
    curate_all(spark, layout, specs, clock_col, update_id, max_files_per_batch)
    try:
        refresh_reports(spark, layout, update_id, touched_dates_only)
    except ExpectationFailed:
        # A report that its checks stopped still ends the update.
        finish_update(spark, layout, update_id)
        raise
    finish_update(spark, layout, update_id)
    return dataset_counts(spark, layout, specs)


def full_refresh(
    spark: SparkSession,
    feeds: Mapping[str, ChangeFeed],
    new_root: str,
    now: datetime | str | Column | None = DEFAULT_NOW,
) -> DataFrame:
    """Rebuild every dataset from the sources under a new root with fresh checkpoints.

    Earlier roots are left untouched; rows an earlier incremental update left in quarantine
    because a shop or customer arrived later are re-evaluated against complete dimensions.
    """
    if store.exists(spark, new_root):
        raise ValueError(f"full refresh needs a new root; {new_root} exists")
    return run_update(spark, feeds, new_root, now)


def orphans_after_update(spark: SparkSession, layout: Layout) -> DataFrame:
    """Quarantined sales of a root that its current silver shops and customers would now accept."""
    return recoverable_orphans(
        read_quarantine(spark, layout),
        read_silver(spark, layout, "transactions"),
        read_silver(spark, layout, "franchises"),
        read_silver(spark, layout, "customers"),
    )


def drift_after_update(spark: SparkSession, layout: Layout) -> DataFrame:
    """Silver shops of a root whose stored supplier warning disagrees with current suppliers."""
    return supplier_warning_drift(read_silver(spark, layout, "franchises"), read_silver(spark, layout, "suppliers"))
