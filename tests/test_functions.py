"""Scalar rules: key normalisation, tolerant comparison, locale parsing, fingerprints."""

import datetime as dt
from decimal import Decimal

import pytest

import model
from strata.functions.locale import date_fails, decimal_fails, parse_coordinate, parse_day_first_date, parse_decimal
from strata.functions.text import composite_key, is_blank, tolerant_equal

# The values in these tables are made up for the tests.
KEY_CASES = [
    (None, "EMPTY"),
    ("", "EMPTY"),
    ("  ", "EMPTY"),
    ("\t ", "EMPTY"),
    ("EMPTY", "empty"),
    (" Москва\t", "москва"),
    ("a|b", "a\\|b"),
    ("a\\b", "a\\\\b"),
    ("　P1 ", "p1"),
    ("1.3.2024", "1.3.2024"),
]


def test_key_parts_follow_the_model(spark):
    df = spark.createDataFrame([(v,) for v, _ in KEY_CASES], "v string")
    got = [r[0] for r in df.select(composite_key(["v"])).collect()]
    assert got == [want for _, want in KEY_CASES]
    assert got == [model.key_part(v) for v, _ in KEY_CASES]


def test_separator_in_a_part_does_not_collide(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c")], "x string, y string")
    keys = [r[0] for r in df.select(composite_key(["x", "y"])).collect()]
    assert keys[0] != keys[1]


def test_integer_key_parts_are_plain_digits(spark):
    df = spark.createDataFrame([(7, "x"), (None, "y")], "code bigint, name string")
    assert [r[0] for r in df.select(composite_key(["code", "name"])).collect()] == ["7|x", "EMPTY|y"]


TOLERANT_CASES = [
    (None, None, True),
    (None, "", False),
    (" Москва\t", "москва", True),
    ("007", "7", True),
    ("1", "1.0000005", True),
    ("1", "1.000002", False),
    ("1,5", "1,50", False),
    ("1d", "1", False),
    ("nan", "nan", True),
    ("1e3", "1000", True),
    ("abc", "ABC ", True),
    ("x", None, False),
]


@pytest.mark.parametrize("a,b,want", TOLERANT_CASES)
def test_tolerant_compare(spark, a, b, want):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(tolerant_equal("a", "b")).first()[0] is want
    assert model.tolerant_equal(a, b) is want


def test_blank_detection(spark):
    df = spark.createDataFrame([("",), (" \t",), (None,), ("x",)], "v string")
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, False, False]


DECIMAL_CASES = [
    ("12,34565", Decimal("12.3457"), False),
    ("-0,00005", Decimal("-0.0001"), False),
    (None, None, False),
    ("", None, True),
    ("1 234,5", None, True),
    ("1 234,5", None, True),
    ("100000000000000", None, True),
    ("#ЗНАЧ!", None, True),
    (" 5,5 ", Decimal("5.5000"), False),
    ("1.5", Decimal("1.5000"), False),
]


@pytest.mark.parametrize("text,want,fails", DECIMAL_CASES)
def test_measure_parsing(spark, text, want, fails):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(parse_decimal("v").alias("p"), decimal_fails("v").alias("f")).first()
    assert row["p"] == want and row["f"] is fails
    assert model.parse_decimal(text) == (want, fails)


DATE_CASES = [
    ("01.02.2024", dt.date(2024, 2, 1), False),
    ("1.2.2024", dt.date(2024, 2, 1), False),
    ("31.02.2024", None, True),
    ("30.02.2024", None, True),
    (None, None, False),
    ("2024-02-01", None, True),
    ("1.2.20245", None, True),
]


@pytest.mark.parametrize("text,want,fails", DATE_CASES)
def test_date_parsing(spark, text, want, fails):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(parse_day_first_date("v").alias("d"), date_fails("v").alias("f")).first()
    assert row["d"] == want and row["f"] is fails
    assert model.parse_date(text) == want


def test_coordinates(spark):
    df = spark.createDataFrame([("",), (None,), ("55,1234565",), ("37.5",)], "v string")
    got = [r[0] for r in df.select(parse_coordinate("v")).collect()]
    assert got == [None, None, Decimal("55.123457"), Decimal("37.500000")]
