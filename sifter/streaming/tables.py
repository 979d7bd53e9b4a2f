"""The stored datasets of one root folder: where they lie, how they are read, which update wrote them.

Folders under ``root``::

    _checkpoints/<layer>_<entity>/         streaming checkpoints
    bronze/<entity>/batch=<id>/            appended source rows with lineage (append-only)
    bronze_rewrites/<entity>/batch=<id>/   commits found to be upstream rewrites, whose rows are hidden
    silver/<entity>/                       valid row versions, appended per micro-batch (``sources.keyed``)
    quarantine/entity=<entity>/batch=<id>/ rejected rows (append-only, partitioned by entity)
    metrics/entity=<entity>/batch=<id>/    rule pass/fail counts of each micro-batch
    gold/<report>/v=<n>/                   report as update <n> left it; shop-day sales by day (``sources.days``)
    report_sources/v=<n>/                  silver micro-batches that the reports of update <n> were built from
    report_checks/report=<r>/batch=<n>/    outcome of every check of report <r> in update <n>
    updates/started|finished/v=<n>/        time and newest micro-batches when update <n> began and ended
    judged_anew/<entity>/v=<n>/            update <n> judged every row of the entity again

When all rows of an entity are judged anew, its silver, quarantine and metrics are written beside the
old ones, in folders that end in the number of that update, and count once they are complete.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sifter.operators.relational import attach_scalars
from sifter.plans import monitoring
from sifter.plans.entities import SPECS, UPDATE_ORDER, EntitySpec
from sifter.sources import days, keyed, store
from sifter.sources.changelog import RAW_SCHEMAS, without_commits

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("dq_failed_rules", T.ArrayType(T.StringType())),
        T.StructField("raw_record", T.StringType()),
        T.StructField("_commit", T.LongType()),
        T.StructField("_source_table", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("quarantined_at", T.TimestampType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("passed_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
        T.StructField("update_id", T.LongType()),
    ]
)

COMMIT = T.StructField("_commit", T.LongType())
BATCH = T.StructField("batch", T.LongType())

# Number of the micro-batch that stands for all rows of a compacted table, and of none at all.
BASE, NOTHING = -1, -2

SALES_REPORTS = (
    "franchise_daily",
    "franchise_performance",
    "product_daily",
    "product_performance",
    "payment_daily",
    "supplier_performance",
)
DQ_REPORTS = ("dq_rules", "dq_entities")

# Reports stored by day, with the column that holds the day.
BY_DAY = {"franchise_daily": "sales_date"}


def bronze_schema(entity: str) -> T.StructType:
    fields = list(RAW_SCHEMAS[entity].fields) + [
        T.StructField("_source_table", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
    return T.StructType(fields)


@dataclass(frozen=True)
class Layout:
    """Paths of every dataset of one deployment root.

    ``anew`` is the update that last judged all rows of an entity again, 0 if none did.
    """

    root: str

    def _curated(self, name: str, anew: int) -> str:
        return f"{self.root}/{name}-{anew}" if anew else f"{self.root}/{name}"

    def checkpoint(self, layer: str, entity: str, anew: int = 0) -> str:
        return self._curated(f"_checkpoints/{layer}_{entity}", anew)

    def bronze(self, entity: str) -> str:
        return f"{self.root}/bronze/{entity}"

    def rewrites(self, entity: str) -> str:
        return f"{self.root}/bronze_rewrites/{entity}"

    def silver(self, entity: str, anew: int = 0) -> str:
        return self._curated(f"silver/{entity}", anew)

    def quarantine(self, anew: int = 0) -> str:
        return self._curated("quarantine", anew)

    def metrics(self, anew: int = 0) -> str:
        return self._curated("metrics", anew)

    def judged_anew(self, entity: str) -> str:
        return f"{self.root}/judged_anew/{entity}"

    @property
    def report_checks(self) -> str:
        return f"{self.root}/report_checks"

    @property
    def report_sources(self) -> str:
        return f"{self.root}/report_sources"

    @property
    def updates(self) -> str:
        return f"{self.root}/updates"

    def gold(self, report: str) -> str:
        return f"{self.root}/gold/{report}"


def judged_anew(spark: SparkSession, layout: Layout, entity: str, before: int | None = None) -> int:
    """The update that last judged all rows of ``entity`` again (below ``before``), 0 if none did."""
    return store.latest_version(spark, layout.judged_anew(entity), before) or 0


def silver_folder(spark: SparkSession, layout: Layout, entity: str) -> str:
    """Folder of the silver table that readers of ``entity`` take."""
    return layout.silver(entity, judged_anew(spark, layout, entity))


def rewrites(spark: SparkSession, layout: Layout, entity: str, after: int = NOTHING) -> DataFrame:
    """Commits found to be upstream rewrites (by bronze micro-batches later than ``after``)."""
    found = store.read_batches(spark, layout.rewrites(entity), T.StructType([COMMIT, BATCH]))
    return found.where(F.col("batch") > after).select("_commit").distinct()


def read_bronze(spark: SparkSession, layout: Layout, entity: str, with_batch: bool = False) -> DataFrame:
    """Ingested rows, without commits that have turned out to be rewrites since."""
    schema = bronze_schema(entity)
    rows = store.read_batches(spark, layout.bronze(entity), schema.add(BATCH) if with_batch else schema)
    return without_commits(rows, rewrites(spark, layout, entity))


def read_silver(
    spark: SparkSession,
    layout: Layout,
    entity: str,
    before: int | None = None,
    spec: EntitySpec | None = None,
    where: Column | None = None,
) -> DataFrame | None:
    """The current silver rows of ``entity`` (or those before micro-batch ``before``).

    ``spec`` is needed for an entity that is not one of the retail chain's four. ``where`` selects
    rows, pruning the day folders of silver sales where it names their day.
    """
    spec = spec or SPECS[entity]
    table = silver_folder(spark, layout, entity)
    df = keyed.read_current(spark, table, spec.key, spec.version_order(), before, where)
    return None if df is None else df.select(*spec.silver_columns())


def silver_tables(spark: SparkSession, layout: Layout, specs: Mapping[str, EntitySpec] = SPECS) -> dict[str, DataFrame]:
    out = {}
    for name, spec in specs.items():
        df = read_silver(spark, layout, name, spec=spec)
        if df is None:
            raise RuntimeError(f"no silver table for {name} under {layout.root}")
        out[name] = df
    return out


def read_curated(spark: SparkSession, layout: Layout, kind: str, schema: T.StructType) -> DataFrame:
    """``quarantine`` or ``metrics``, for each entity from where its rows were last judged."""
    entities = store.folders(spark, f"{layout.root}/judged_anew")
    anew = {e: n for e in entities if (n := judged_anew(spark, layout, e))}
    folder = getattr(layout, kind)
    rows = store.read_batches(spark, folder(), schema)
    if anew:
        rows = rows.where(~F.col("entity").isin(list(anew)))
    for entity, number in anew.items():
        rows = rows.unionByName(store.read_batches(spark, folder(number), schema).where(F.col("entity") == entity))
    return rows


def read_quarantine(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_curated(spark, layout, "quarantine", QUARANTINE_SCHEMA)


def read_metrics(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_curated(spark, layout, "metrics", METRICS_SCHEMA)


def report_versions(spark: SparkSession, layout: Layout, report: str) -> list[int]:
    """Updates that refreshed a report."""
    table = layout.gold(report)
    return days.versions(spark, table) if report in BY_DAY else store.versions(spark, table)


def read_report(spark: SparkSession, layout: Layout, report: str, version: int | None = None) -> DataFrame | None:
    """A report as one update left it, by default the newest; None if it was never refreshed."""
    table = layout.gold(report)
    if report in BY_DAY:
        return days.read_days(spark, table, BY_DAY[report], version)
    return store.read_latest(spark, table) if version is None else store.read_version(spark, table, version)


def dataset_counts(spark: SparkSession, layout: Layout, specs: Mapping[str, EntitySpec] = SPECS) -> DataFrame:
    """(dataset, layer, records) of the datasets of a root, with a silver table for each of ``specs``."""
    datasets = [(f"bronze_{e}", "bronze", read_bronze(spark, layout, e)) for e in UPDATE_ORDER]
    datasets += [(f"silver_{e}", "silver", df) for e, df in silver_tables(spark, layout, specs).items()]
    datasets.append(("quarantine", "quarantine", read_quarantine(spark, layout)))
    datasets += [(r, "gold", read_report(spark, layout, r)) for r in SALES_REPORTS + DQ_REPORTS]
    return monitoring.layer_counts(datasets)


def _note(spark: SparkSession, layout: Layout, moment: str, update_id: int) -> None:
    newest = []
    for e in UPDATE_ORDER:
        anew = judged_anew(spark, layout, e)
        silver = keyed.newest_batch(spark, layout.silver(e, anew))
        newest.append((e, store.newest_batch(spark, layout.bronze(e)), silver, anew))
    rows = spark.createDataFrame(newest, "entity string, bronze bigint, silver bigint, judged_anew bigint").fillna(NOTHING)
    store.write_version(rows.withColumn("at", F.current_timestamp()), f"{layout.updates}/{moment}", update_id)


def begin_update(spark: SparkSession, layout: Layout, number: int | None = None) -> int:
    """Number of the update that begins now, by default the next one.

    An update that was stopped goes on under its own number.
    """
    started = store.latest_version(spark, f"{layout.updates}/started") or 0
    if started > (store.latest_version(spark, f"{layout.updates}/finished") or 0):
        return started
    number = number or started + 1
    _note(spark, layout, "started", number)
    return number


def finish_update(spark: SparkSession, layout: Layout, update_id: int) -> None:
    _note(spark, layout, "finished", update_id)


def rule_metrics_history(spark: SparkSession, layout: Layout) -> DataFrame:
    """Pass and fail counts of every rule in each update, zeros for an update without new rows."""
    rule = ["entity", "rule", "severity"]
    metrics = read_metrics(spark, layout)
    recorded = metrics.groupBy("update_id", *rule).agg(
        F.sum("passed_records").alias("passed_records"), F.sum("failed_records").alias("failed_records")
    )
    finished = spark.read.schema("v bigint").parquet(f"{layout.updates}/finished")
    rules = attach_scalars(metrics.select(*rule).distinct(), finished.agg(F.max("v").alias("updates")))
    every = rules.select(F.explode(F.sequence(F.lit(1).cast("bigint"), "updates")).alias("update_id"), *rule)
    return every.join(recorded, ["update_id", *rule], "left").select(
        "update_id", *rule, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("passed_records", "failed_records"))
    )


def report_check_history(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows checked and rows in violation for every report check of every update."""
    return spark.read.parquet(layout.report_checks).select(
        F.col("batch").cast("bigint").alias("update_id"), "report", "rule", "action", "checked_rows", "violations"
    )
