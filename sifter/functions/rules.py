"""Named data-quality rules.

A rule is a boolean ``Column`` with a name and a severity. Rules are evaluated row by row; an
unknown (NULL) outcome counts as a failure unless the rule says otherwise, so a missing value can
never slip through a check by accident.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from sifter.functions.text import ColumnOrName, _col

QUARANTINE = "quarantine"
WARNING = "warning"

# Pattern of a well-formed e-mail address (matched after lower-casing).
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$"


@dataclass(frozen=True)
class Rule:
    """A named check. ``condition`` is a Column or Spark SQL text that is true for a good row."""

    name: str
    condition: Column | str
    severity: str = QUARANTINE
    null_fails: bool = True

    def column(self) -> Column:
        cond = F.expr(self.condition) if isinstance(self.condition, str) else self.condition
        return null_safe(cond) if self.null_fails else F.coalesce(cond, F.lit(True))


def null_safe(cond: Column) -> Column:
    """Make an unknown outcome a failure."""
    return F.coalesce(cond, F.lit(False))


def outcomes(rules: Sequence[Rule], severity: str | None = None) -> Column:
    """Every rule applied to the row once: an array of rule, severity and whether it passed.

    ``severity`` replaces that of the rules. Failures, warnings and counts are all read from
    this array.
    """
    results = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(severity or rule.severity).alias("severity"),
            rule.column().alias("passed"),
        )
        for rule in rules
    ]
    return F.array(*results).cast("array<struct<rule:string,severity:string,passed:boolean>>")


def names_of_failures(results: ColumnOrName, severity: str) -> Column:
    """Names of the failed rules of one severity, in the order of ``results``."""
    failures = F.filter(_col(results), lambda r: (r["severity"] == severity) & ~r["passed"])
    return failures["rule"]


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the failed rules, in declaration order, whatever their severity; empty if none."""
    return names_of_failures(outcomes(rules, QUARANTINE), QUARANTINE)


# Rule constructors, one per kind of check.


def not_null(*cols: ColumnOrName) -> Column:
    """Required field, or every part of a composite key."""
    cond = None
    for c in cols:
        part = _col(c).isNotNull()
        cond = part if cond is None else cond & part
    return cond


def one_of(c: ColumnOrName, values: Iterable, allow_null: bool = False) -> Column:
    """Membership of a closed domain."""
    cond = _col(c).isin(list(values))
    return (_col(c).isNull() | cond) if allow_null else cond


def in_range(c: ColumnOrName, low=None, high=None, strict: bool = False) -> Column:
    """Inclusive range, or a one-sided bound; ``strict`` excludes the bounds."""
    col = _col(c)
    parts = []
    if low is not None:
        parts.append(col > F.lit(low) if strict else col >= F.lit(low))
    if high is not None:
        parts.append(col < F.lit(high) if strict else col <= F.lit(high))
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def coordinates(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Latitude within +-90 and longitude within +-180, bounds included; NaN fails."""
    return _col(lat).between(-90, 90) & _col(lon).between(-180, 180)


def matches(c: ColumnOrName, pattern: str) -> Column:
    """Regular-expression format check (Java syntax, a real dot needs ``\\.``)."""
    return _col(c).rlike(pattern)


def equals(left: Column, right: Column) -> Column:
    """Exact identity across columns, e.g. total = quantity x unit price in decimals."""
    return left == right


def time_window(c: ColumnOrName, earliest: datetime | str, now: Column, slack_days: int = 1) -> Column:
    """Fixed lower bound and a clock-relative upper bound, both inclusive."""
    upper = now + F.expr(f"INTERVAL {int(slack_days)} DAYS")
    return (_col(c) >= F.lit(earliest).cast("timestamp")) & (_col(c) <= upper)


def references(c: ColumnOrName, marker: ColumnOrName, allow_null: bool = True) -> Column:
    """Foreign key present in the referenced table, as marked by a lookup join."""
    known = F.coalesce(_col(marker), F.lit(False))
    return (_col(c).isNull() | known) if allow_null else (_col(c).isNotNull() & known)
