"""Parsers and text expressions, including the odd inputs vendors print."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tierline.functions import (
    format_money,
    line_key,
    normalize_id,
    parse_date,
    parse_money,
    parse_percent,
    parse_percent_auto,
    trim_ws,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_money(spark):
    vals = ["$1,234.50", " 12.00 ", "1234.5", "(12.00)", "nan", "n/a", "-", "#VALUE!", None,
            " 617.26 ", "$-998.27", "0.005"]
    got = one_col(spark, vals, parse_money)
    assert got == [Decimal("1234.50"), Decimal("12.00"), Decimal("1234.50"), None, None, None,
                   None, None, None, Decimal("617.26"), Decimal("-998.27"), Decimal("0.01")]


def test_parse_money_default(spark):
    got = one_col(spark, ["bad", None, "3"], lambda c: parse_money(c, default=0))
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("3.00")]


def test_parse_percent_forms(spark):
    vals = ["7,0%", "7%", "0.07", "7.00 %", "junk"]
    divided = one_col(spark, vals, lambda c: parse_percent(c, divide=True, decimal_comma=True))
    assert divided == [Decimal("0.070000"), Decimal("0.070000"), Decimal("0.000700"),
                       Decimal("0.070000"), None]
    kept = one_col(spark, ["7,0%", "12.5%"],
                   lambda c: parse_percent(c, divide=False, decimal_comma=True, scale=4))
    assert kept == [Decimal("7.0000"), Decimal("12.5000")]


def test_parse_percent_auto(spark):
    vals = ["5%", "5", "0.05", "1", "0,5%", "n/a", None]
    got = one_col(spark, vals, parse_percent_auto)
    assert got == [Decimal("0.0500"), Decimal("0.0500"), Decimal("0.0500"), Decimal("0.0100"),
                   Decimal("0.0050"), Decimal("0.0000"), Decimal("0.0000")]


def test_normalize_id(spark):
    vals = ["1234.0", "02134", "A-17", " 0042 ", "000", None]
    plain = one_col(spark, vals, normalize_id)
    assert plain == ["1234", "02134", "A-17", "0042", "000", None]
    stripped = one_col(spark, vals, lambda c: normalize_id(c, strip_zeros=True))
    assert stripped == ["1234", "2134", "A-17", "42", "0", None]


def test_parse_date_shapes(spark):
    vals = ["2025-04-02 00:00:00", "1/5/2025", "2025-02-30", "TBD", "12-31-2024", None]
    got = one_col(spark, vals, lambda c: parse_date(c, ("iso_time", "mdy_slash")))
    assert [str(x) if x else None for x in got] == ["2025-04-02", "2025-01-05", None, None,
                                                    None, None]
    dashed = one_col(spark, ["12-31-2024", "2024-12-31"], lambda c: parse_date(c, ("mdy_dash", "iso")))
    assert [str(x) for x in dashed] == ["2024-12-31", "2024-12-31"]


def test_trim_handles_no_break_space(spark):
    got = one_col(spark, [" Acme\t", " Scope Care ", "x  y"], trim_ws)
    assert got == ["Acme", "Scope Care", "x  y"]
    keys = one_col(spark, ["Scope Care ", "SCOPE CARE"], line_key)
    assert keys == ["scope care", "scope care"]


@pytest.mark.parametrize("value, text", [
    ("1234.5", "$1,234.50"), ("-1234.5", "$-1,234.50"), ("0.005", "$0.01"), (None, ""),
])
def test_format_money(spark, value, text):
    df = spark.createDataFrame([(value,)], "v string").select(F.col("v").cast("decimal(15,3)"))
    assert df.select(format_money("v")).first()[0] == text
