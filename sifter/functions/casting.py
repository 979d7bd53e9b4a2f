"""Safe typing of text columns: input that does not spell a value of the type becomes NULL.

``try_cast`` never raises (whatever the ANSI setting), so one malformed value cannot abort a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sifter.functions.text import ColumnOrName, _col

# An ISO date-time: date, 'T' or a space, time, optional fraction of a second.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"


# A plain decimal number: no exponent, type suffix or hexadecimal form.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
NOT_A_NUMBER = r"^\s*NaN\s*$"


def safe_cast(c: ColumnOrName, data_type: str) -> Column:
    """Cast text to ``data_type``; surrounding white space is ignored and bad input gives NULL.

    Whole-number types reject fractions ('2.5') and overflow; decimals reject currency signs and
    comma separators; doubles accept 'NaN'. Numbers in scientific notation or with a type suffix
    ('1e2', '12.5d') are not plain decimal text and give NULL.
    """
    text = _col(c).cast("string")
    typed = text.try_cast(data_type)
    if data_type == "double":
        return F.when(text.rlike(DECIMAL_TEXT) | text.rlike(NOT_A_NUMBER), typed)
    return F.when(text.rlike(DECIMAL_TEXT), typed) if data_type.startswith("decimal") else typed


def whole_number(c: ColumnOrName) -> Column:
    """A whole number in plain notation, with nothing but spaces (U+0020) around it, else NULL."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))


def parse_timestamp(c: ColumnOrName) -> Column:
    """An ISO date-time text as a timestamp in the session time zone, else NULL.

    Date-only text, US-style dates and other words give NULL rather than a guessed instant.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def event_date(c: ColumnOrName) -> Column:
    """Calendar day of a timestamp in the session time zone."""
    return F.to_date(_col(c))


def blank(c: ColumnOrName) -> Column:
    """True when the text is NULL or only spaces."""
    return F.coalesce(F.trim(_col(c).cast("string")) == F.lit(""), F.lit(True))
