"""Column expressions: cleaning, safe typing, raw records and data-quality rules."""

from sifter.functions.casting import blank, event_date, parse_timestamp, safe_cast, whole_number
from sifter.functions.records import business_columns, raw_record, row_fingerprint
from sifter.functions.rules import (
    EMAIL_PATTERN,
    QUARANTINE,
    WARNING,
    Rule,
    coordinates,
    equals,
    failed_rules,
    in_range,
    matches,
    not_null,
    null_safe,
    one_of,
    references,
    time_window,
)
from sifter.functions.text import (
    COUNTRY_ALIASES,
    REGIONS,
    canonicalize,
    clean_text,
    lookup_value,
    mask_keep_last,
    normalize_case,
)

__all__ = [
    "COUNTRY_ALIASES", "EMAIL_PATTERN", "QUARANTINE", "REGIONS", "WARNING", "Rule", "blank",
    "business_columns", "canonicalize", "clean_text", "coordinates", "equals", "event_date",
    "failed_rules", "in_range", "lookup_value", "mask_keep_last", "matches", "normalize_case",
    "not_null", "null_safe", "one_of", "parse_timestamp", "raw_record", "references",
    "row_fingerprint", "safe_cast", "time_window", "whole_number",
]
