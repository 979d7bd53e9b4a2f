"""Raw-record JSON and row fingerprints.

The raw record keeps a source row exactly as delivered (before any cleaning) so that a quarantined
row can be inspected and replayed; its SHA-256 fingerprint orders versions of one key and detects
copies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def business_columns(df: DataFrame) -> list[str]:
    """Columns that belong to the business record: every name not starting with ``_``."""
    return [c for c in df.columns if not c.startswith("_")]


def raw_record(columns: Sequence[str], redact: Mapping[str, Column] | None = None) -> Column:
    """Compact JSON object of ``columns`` in order; NULL fields are left out.

    ``redact`` replaces a column's value before the JSON is made, e.g. a card number cut to its
    last four characters, so neither the record nor its fingerprint carries the secret.
    """
    redact = redact or {}
    fields = [redact[c].alias(c) if c in redact else F.col(c) for c in columns]
    return F.to_json(F.struct(*fields))


def row_fingerprint(record: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the record's UTF-8 bytes."""
    return F.sha2(record, 256)
