from datetime import datetime

from pyspark.sql import functions as F

from claimflow.functions.scalars import (
    mail_time_parse,
    serial_to_timestamp,
    shortest_decimal_text,
    strip_whitespace,
)


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first()["v"]


def test_strip_whitespace_removes_only_ascii_blanks(spark):
    assert one(spark, strip_whitespace("s"), "s string", " A\tB\r\n") == "AB"
    assert one(spark, strip_whitespace("s"), "s string", "A　B") == "A　B"
    assert one(spark, strip_whitespace("s"), "s string", "A B") == "A B"
    assert one(spark, strip_whitespace("s"), "s string", " \t") == ""


def serial(spark, value, mode=0):
    df = spark.createDataFrame([(value, mode)], "n double, m int")
    return df.select(serial_to_timestamp("n", "m").alias("v")).first()["v"]


def test_serial_dates_1900_system(spark):
    assert serial(spark, 43101.5) == datetime(2018, 1, 1, 12, 0, 0)
    assert serial(spark, 43101.999999) == datetime(2018, 1, 2, 0, 0, 0)
    assert serial(spark, 43101.01171875) == datetime(2018, 1, 1, 0, 16, 52)
    assert serial(spark, 61.0) == datetime(1900, 3, 1)


def test_serial_dates_out_of_range_are_null(spark):
    for bad in (60.0, 0.5, -1.0, 2958466.0):
        assert serial(spark, bad) is None


def test_serial_dates_1904_system(spark):
    assert serial(spark, 41639.0, 1) == datetime(2018, 1, 1)
    assert serial(spark, 0.5, 1) is None


def test_mail_time_exact_layout_only(spark):
    f = mail_time_parse("d")
    assert one(spark, f, "d string", "Mon, 1 Jan 2018 09:30:00 +0800") == datetime(2018, 1, 1, 9, 30)
    assert one(spark, f, "d string", "Mon, 1 Jan 2018 09:30:00 +0000") is None
    assert one(spark, f, "d string", "Mon, 1 Jan 2018 09:30:00 +0800 (CST)") is None
    assert one(spark, f, "d string", "2018-01-01 09:30") is None
    assert one(spark, f, "d string", "Wed, 31 Feb 2018 09:30:00 +0800") is None


def test_shortest_decimal_text(spark):
    cases = {12345678.0: "12345678", 1.5: "1.5", 0.30000000000000004: "0.30000000000000004", -5.0: "-5", 1e-7: "0.0000001", 1e20: "100000000000000000000"}
    cases |= {1.5e-21: "0.0000000000000000000015", 1.2345678901234567e-08: "0.000000012345678901234567", -2.5e-5: "-0.000025", 1.25e30: "125" + "0" * 28}
    df = spark.createDataFrame([(k,) for k in cases], "n double")
    got = {r["n"]: r["v"] for r in df.select("n", shortest_decimal_text("n").alias("v")).collect()}
    assert got == cases
    assert one(spark, shortest_decimal_text(F.col("n")), "n double", None) is None
