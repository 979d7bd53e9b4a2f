"""A report stored by day, so that a refresh writes only the days that changed.

Folders of a table::

    rows/v=<n>/<day column>=<day>/   rows of the days that version n wrote
    days/v=<n>/                      every day of version n, with the version that wrote its rows

A version exists once its list of days is complete, so readers see either all changed days or none,
and the files of the other days stay as they are.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sifter.sources import store


def versions(spark: SparkSession, table: str) -> list[int]:
    return store.versions(spark, f"{table}/days")


def written_by(spark: SparkSession, table: str, version: int) -> dict[date, int]:
    """Each day of a version with the version that wrote its rows."""
    return {r["day"]: r["written_by"] for r in store.read_version(spark, f"{table}/days", version).collect()}


def write_days(
    rows: DataFrame, table: str, version: int, day: str, replaced: Collection[date] | None = None
) -> None:
    """Store ``rows`` as a version. With ``replaced``, all other days are taken from the one before.

    ``rows`` then holds the replaced days only; one without any rows disappears.
    """
    spark = rows.sparkSession
    path = store.write_version(rows.hint("rebalance", day), f"{table}/rows", version, (day,))
    written = [date.fromisoformat(name) for name in store.folders(spark, path, f"{day}=")]
    held = {}
    if replaced is not None:
        before = max(v for v in versions(spark, table) if v < version)
        held = {d: v for d, v in written_by(spark, table, before).items() if d not in replaced}
    listed = sorted((held | dict.fromkeys(written, version)).items())
    days = spark.createDataFrame(listed, "day date, written_by int").coalesce(1)
    store.write_version(days, f"{table}/days", version)


def read_days(spark: SparkSession, table: str, day: str, version: int | None = None) -> DataFrame | None:
    """All rows of a version, by default the newest; None if there is none."""
    known = versions(spark, table)
    if not known:
        return None
    version = known[-1] if version is None else version
    schema = store.saved_schema(spark, f"{table}/rows/v={version}")
    paths = [f"{table}/rows/v={v}/{day}={d}" for d, v in written_by(spark, table, version).items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table}/rows").parquet(*paths).select(schema.names)
