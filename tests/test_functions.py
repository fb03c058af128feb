"""Typed casts of source text, hashed keys and address normalisation."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.functions import columns as C


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2", 2), ("2.0", 2), ("2.5", 3), (" 7 ", 7), ("\t3", 3), ("", None), ("   ", None), (None, None), ("-2.5", -3),
])
def test_to_int_rounds_half_up(spark, text, expected):
    assert one(spark, C.to_int, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("52.89", Decimal("52.89")), ("30", Decimal("30.00")), (" 12.5", Decimal("12.50")),
    ("1.005", Decimal("1.01")), ("\t9.994 ", Decimal("9.99")), ("", None), (None, None),
])
def test_to_money_two_places(spark, text, expected):
    assert one(spark, C.to_money, text) == expected


def test_garbage_fails_the_job(spark):
    with pytest.raises(Exception):
        one(spark, C.to_int, "abc")
    with pytest.raises(Exception):
        one(spark, C.to_timestamp, "2021-02-30 25:00:00")


def test_to_timestamp_strips_and_blanks(spark):
    assert one(spark, C.to_timestamp, "\t2022-08-19 01:50:57 ") == dt.datetime(2022, 8, 19, 1, 50, 57)
    assert one(spark, C.to_timestamp, "") is None


@pytest.mark.parametrize("text,expected", [
    ("1310", "01310"), ("013100", "01310"), (" 75619 ", "75619"), ("123", "00123"), ("1234567", "12345"),
    (None, None),
])
def test_pad_zip(spark, text, expected):
    assert one(spark, C.pad_zip, text) == expected


def test_city_and_state(spark):
    assert one(spark, C.normalize_city, "  São PAULO ") == "são paulo"
    assert one(spark, C.normalize_state, " sp") == "SP"


def test_surrogate_key_null_token(spark):
    df = spark.createDataFrame([("a", None), ("a", "b")], "x string, y string")
    keys = [r[0] for r in df.select(C.surrogate_key("x", "y")).collect()]
    import hashlib
    assert keys == [hashlib.md5(b"a|~null~").hexdigest(), hashlib.md5(b"a|b").hexdigest()]


def test_address_hash_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("01310", None, "SP"), ("01310", "x", "SP")], "z string, c string, s string")
    assert [r[0] for r in df.select(C.address_hash("z", "c", "s")).collect()] == [None, "01310|x|SP"]


def test_date_key(spark):
    assert one(spark, C.date_key, dt.datetime(2021, 3, 4, 23, 59), "timestamp_ntz") == 20210304
    assert one(spark, C.date_key, None, "timestamp_ntz") is None


def test_ratio_rounds_once_from_exact_value(spark):
    df = spark.createDataFrame([(12346, 100010), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(C.ratio("n", "d", 4)).collect()]
    assert got[0] == Decimal("0.1234") and got[1] is None
