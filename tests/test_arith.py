import datetime as dt

import pytest
from pyspark.sql import functions as F

from fetchlens.functions import arith


@pytest.mark.parametrize("num,den,want", [(5, 2, 3), (4, 2, 2), (7, 2, 4), (-5, 2, -3), (5, -2, -3), (1, 3, 0),
                                          (2, 3, 1), (0, 5, 0), (3, 0, None)])
def test_half_up_div(spark, num, den, want):
    got = spark.range(1).select(arith.half_up_div(F.lit(num), F.lit(den))).collect()[0][0]
    assert got == want


@pytest.mark.parametrize("minutes,hours", [(0, 0.0), (2, 0.0), (3, 0.1), (129, 2.2), (9, 0.2), (720, 12.0),
                                           (-3, -0.1), (100_000, 1666.7)])
def test_minutes_to_hours_round_half_up(spark, minutes, hours):
    got = spark.range(1).select(arith.tenths_to_hours(arith.minutes_to_tenths(F.lit(minutes)))).collect()[0][0]
    assert got == hours


def test_whole_minutes_drop_partial_minutes(spark):
    utc = dt.timezone.utc
    start = dt.datetime(2024, 1, 30, 8, 0, 59, tzinfo=utc)
    end = dt.datetime(2024, 1, 30, 8, 3, 1, tzinfo=utc)
    df = spark.createDataFrame([(start, end)], "s timestamp, e timestamp")
    row = df.select(arith.whole_minutes("s", "e"), arith.whole_minutes("e", "s")).collect()[0]
    assert tuple(row) == (2, -2)


def test_rates_and_rebuilt_counts(spark):
    row = spark.range(1).select(
        arith.rate(F.lit(23), F.lit(160)),
        arith.rate(F.lit(1), F.lit(0)),
        arith.count_from_rate(F.lit(50.0), F.lit(10001)),
        arith.count_from_rate(F.lit(12.5), F.lit(20)),
        arith.pct_tenth(F.lit(3), F.lit(200)),
        arith.mean_one_decimal(F.lit(3), F.lit(2)),
        arith.mean_tenths(F.lit(143), F.lit(2)),
    ).collect()[0]
    assert tuple(row) == (14.37, None, 5000, 2, 1.5, 1.5, 7.2)


def test_utc_date_ignores_the_session_time_zone(spark):
    ts = dt.datetime(2024, 1, 30, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(arith.utc_date("t")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2024, 1, 30)
