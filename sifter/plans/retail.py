"""The retail configuration as one lazily built batch run.

``RetailRun`` wires the four entities in dependency order over change-log DataFrames: appended
rows become bronze, each entity is checked against the silver tables it references, and the
silver tables and rejects follow. Every attribute is a lazy DataFrame built once, so reports that
share an input share its plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.operators.relational import DEFAULT_BROADCAST_ROWS, materialize, spread_out, union_tagged
from sifter.plans.entities import (
    SPECS,
    UPDATE_ORDER,
    Curation,
    EntitySpec,
    check_entity,
    current_rows,
    rejects,
    valid_versions,
)
from sifter.sources.changelog import ENTITIES, appended_rows, committed_until, read_change_log, with_lineage

# Clock of the published runs: the moment the last delivery had arrived.
DEFAULT_NOW = datetime(2024, 3, 21, 0, 0, 0)


def clock(now: datetime | str | Column | None) -> Column:
    """A timestamp Column for the run clock; ``None`` means the current time."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")


def load_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four change-log tables ``raw_<entity>`` of a folder."""
    return {e: read_change_log(spark, folder, e) for e in ENTITIES}


class RetailRun:
    """One full batch run over the change logs: bronze, checked, silver and quarantine.

    ``now`` is the run clock: it bounds the time rules, stamps ``quarantined_at`` and, unless
    ``ingested_at`` is given, stamps bronze rows as ``_ingested_at``. ``specs`` may override an
    entity, e.g. to redact a column before fingerprinting. The silver tables of entities that others
    refer to are stored when they are first needed. With ``store_checked`` the checked rows of every
    entity are, for reports that read valid and rejected rows alike.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        now: datetime | str | Column | None = DEFAULT_NOW,
        ingested_at: datetime | str | Column | None = None,
        specs: Mapping[str, EntitySpec] | None = None,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        store_checked: bool = False,
    ):
        self.raw = dict(raw)
        self.store_checked = store_checked
        self.now = clock(now)
        self.ingested_at = ingested_at
        self.specs = {**SPECS, **(specs or {})}
        self.max_broadcast_rows = max_broadcast_rows
        self._bronze: dict[str, DataFrame] = {}
        self._curated: dict[str, Curation] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> RetailRun:
        return cls(load_raw(spark, folder), **kwargs)

    def as_of(self, cut: datetime | str, now: datetime | str | None = None) -> RetailRun:
        """The run over only what had been committed by ``cut`` (clock ``now``, default ``cut``)."""
        raw = {e: committed_until(df, cut) for e, df in self.raw.items()}
        return RetailRun(raw, now if now is not None else cut, self.ingested_at, self.specs, self.max_broadcast_rows)

    def bronze(self, entity: str) -> DataFrame:
        if entity not in self._bronze:
            rows = appended_rows(self.raw[entity], self.max_broadcast_rows)
            at = self.now if self.ingested_at is None else self.ingested_at
            self._bronze[entity] = with_lineage(rows, f"raw_{entity}", at)
        return self._bronze[entity]

    def curated(self, entity: str) -> Curation:
        if entity not in self._curated:
            spec = self.specs[entity]
            lookups = {name: self.silver(name) for name in spec.lookups}
            checked = check_entity(spread_out(self.bronze(entity)), spec, self.now, lookups, self.max_broadcast_rows)
            if self.store_checked:
                checked = materialize(checked)
            silver = current_rows(valid_versions(checked, spec), spec)
            if any(entity in other.lookups for other in self.specs.values()):
                silver = materialize(silver)
            self._curated[entity] = Curation(checked, silver, rejects(checked, spec, self.now))
        return self._curated[entity]

    def checked(self, entity: str) -> DataFrame:
        return self.curated(entity).checked

    def valid(self, entity: str) -> DataFrame:
        return valid_versions(self.checked(entity), self.specs[entity])

    def silver(self, entity: str) -> DataFrame:
        return self.curated(entity).silver

    def rejected(self, entity: str) -> DataFrame:
        return self.curated(entity).rejected

    @cached_property
    def quarantine(self) -> DataFrame:
        """All rejects of the four entities in one table shape."""
        out = None
        for e in UPDATE_ORDER:
            out = self.rejected(e) if out is None else out.unionByName(self.rejected(e))
        return out

    def silver_tables(self) -> dict[str, DataFrame]:
        return {e: self.silver(e) for e in UPDATE_ORDER}

    def bronze_tables(self) -> dict[str, DataFrame]:
        return {e: self.bronze(e) for e in UPDATE_ORDER}

    def checked_tagged(self) -> DataFrame:
        """Key, hash, commit and failed rules of every checked row of every entity."""
        frames = {
            e: self.checked(e).select(
                F.col(self.specs[e].key).alias("key_value"), "_row_hash", "_commit", "_dq_failed_rules"
            )
            for e in UPDATE_ORDER
        }
        return union_tagged(frames, "entity")
