"""Column functions and rules on hand-built values, including the awkward ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sifter.functions import (
    Rule,
    canonicalize,
    clean_text,
    coordinates,
    failed_rules,
    in_range,
    lookup_value,
    mask_keep_last,
    matches,
    normalize_case,
    one_of,
    parse_timestamp,
    safe_cast,
    EMAIL_PATTERN,
)


def values(spark, rows, expr, schema="x string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr.alias("y")).collect()]


def test_clean_text_trims_spaces_only(spark):
    assert values(spark, ["  a ", "   ", "\ta", None, ""], clean_text("x")) == ["a", None, "\ta", None, None]


def test_title_case_splits_on_spaces_only(spark):
    out = values(spark, ["jean-luc", "ÅSA", " o'neil  x "], normalize_case("x", "title"))
    assert out == ["Jean-luc", "Åsa", "O'neil  X"]


def test_country_aliases_and_title_case(spark):
    out = values(spark, [" usa ", "UK", "new zealand", "U.K.", "u.s.a.", "   ", None], canonicalize("x"))
    assert out == ["United States", "United Kingdom", "New Zealand", "U.k.", "United States", None, None]


def test_region_lookup_is_exact(spark):
    out = values(spark, ["Japan", "United Kingdom", None, "japan"], lookup_value("x"))
    assert out == ["Asia", None, None, None]


def test_safe_cast_whole_numbers(spark):
    out = values(spark, [" 12 ", "2.5", "S-106", "n/a", "007", "9223372036854775808", "", None], safe_cast("x", "bigint"))
    assert out == [12, None, None, None, 7, None, None, None]


def test_safe_cast_decimals_and_doubles(spark):
    assert values(spark, ["6.50", "$6.50", "12,50"], safe_cast("x", "decimal(10,2)")) == [
        __import__("decimal").Decimal("6.50"), None, None]
    out = values(spark, ["NaN", "1.5", "abc"], safe_cast("x", "double"))
    assert math.isnan(out[0]) and out[1:] == [1.5, None]


def test_parse_timestamp_needs_iso_date_time(spark):
    out = values(spark, ["2024-03-01 10:00:00", "2024-03-01T10:00:00", "2024-03-01 10:00:00.5", "03/02/2024",
                         "2019", "2024-03-01", "not a date", None], parse_timestamp("x"))
    assert [o is not None for o in out] == [True, True, True, False, False, False, False, False]


def test_mask_keeps_last_four_as_given(spark):
    assert values(spark, ["9999 0000 1111 2222", "12", None], mask_keep_last("x")) == ["2222", "12", None]


def test_no_rules_give_empty_array_not_null(spark):
    assert values(spark, ["a"], failed_rules([])) == [[]]


def test_null_outcome_fails_a_rule(spark):
    rules = [Rule("lat_ok", in_range("v", -90, 90))]
    df = spark.createDataFrame([(90.0,), (90.01,), (None,), (float("nan"),)], "v double")
    assert [r[0] for r in df.select(failed_rules(rules)).collect()] == [[], ["lat_ok"], ["lat_ok"], ["lat_ok"]]


def test_coordinates_inclusive_bounds(spark):
    df = spark.createDataFrame([(90.0, 180.0), (-90.0, -180.0), (90.01, 0.0), (0.0, float("nan"))], "la double, lo double")
    assert [r[0] for r in df.select(coordinates("la", "lo")).collect()] == [True, True, False, False]


def test_failed_rules_keep_declaration_order(spark):
    rules = [Rule("b_rule", F.col("b") > 0), Rule("a_rule", F.col("a") > 0)]
    df = spark.createDataFrame([(0, 0), (1, 0), (1, 1)], "a int, b int")
    assert [r[0] for r in df.select(failed_rules(rules)).collect()] == [["b_rule", "a_rule"], ["b_rule"], []]


def test_email_pattern_needs_a_real_dot(spark):
    cond = matches("x", EMAIL_PATTERN)
    out = values(spark, ["user@example.com", "user@localhost", "no-at-sign", "chloé@x.com", None], cond)
    assert out == [True, False, False, False, None]


def test_one_of_with_and_without_null(spark):
    assert values(spark, ["male", None, "f"], one_of("x", ["male", "female"], allow_null=True)) == [True, True, False]
    assert values(spark, ["Y", None], one_of("x", ["Y", "N"])) == [True, None]


def test_only_plain_decimal_text_is_a_number(spark):
    df = spark.createDataFrame([("12.5",), (" -3 ",), ("12.5d",), ("0x1p3",), ("1e2",), ("$4",), ("NaN",)], "t string")
    typed = df.select(safe_cast("t", "double").alias("x"), safe_cast("t", "decimal(10,2)").alias("y")).collect()
    assert [r.x for r in typed[:6]] == [12.5, -3.0, None, None, None, None] and typed[6].x != typed[6].x
    assert [r.y and float(r.y) for r in typed] == [12.5, -3.0, None, None, None, None, None]
