"""Column helpers: stripping, rounding, calendar."""

import datetime as dt

from pyspark.sql import functions as F

from stockwise.functions import days_after, iso_week, round_half_even, round_half_up, season_of, strip, utc_week_start


def test_strip_removes_unicode_white_space(spark):
    # Made-up labels padded with tab, newline, no-break and ideographic spaces.
    rows = [("\t Camera \n",), (" Lens　",), ("Grip  Kit",), (None,), ("",)]
    out = [r[0] for r in spark.createDataFrame(rows, "s string").select(strip("s")).collect()]
    assert out == ["Camera", "Lens", "Grip  Kit", None, ""]


def test_rounding_styles(spark):
    df = spark.createDataFrame([(0.125,), (2.5,), (3.5,), (1.005,)], "x double")
    up = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    even = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    qty = [r[0] for r in df.select(F.rint("x")).collect()]
    assert up[0] == 0.13 and even[0] == 0.12
    assert qty[1:3] == [2.0, 4.0]


def test_calendar_year_with_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),)], "d date")
    r = df.select(F.year("d"), F.quarter("d"), F.month("d"), iso_week("d"), season_of("d")).first()
    assert tuple(r) == (2024, 4, 12, 1, "Winter")


def test_utc_week_start_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 1, 7, 23, 30, tzinfo=dt.timezone.utc)  # a Sunday night in UTC
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        week = df.select(utc_week_start("t")).first()[0]
        deadline = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date").select(F.unix_seconds(days_after("d", 14))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert week == dt.date(2024, 1, 1)
    assert deadline == int(dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc).timestamp())
