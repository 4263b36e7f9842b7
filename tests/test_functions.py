import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import ratio_half_up, timestamp_ntz


def test_ratio_is_null_without_a_positive_denominator(spark):
    df = spark.createDataFrame([(5, 0), (5, None), (0, 3)], "n long, d long")
    assert [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()] == [None, None, 0.0]


def test_time_literal_ignores_the_session_time_zone(spark):
    mark = dt.datetime(2026, 2, 1, 23, 59, 59, 999999)
    df = spark.createDataFrame([(dt.datetime(2026, 2, 1, 23, 59, 59, 999999),), (dt.datetime(2026, 2, 2),)],
                               "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            later = [r[0] for r in df.where(F.col("t") > timestamp_ntz(mark)).collect()]
            assert later == [dt.datetime(2026, 2, 2)], zone
            assert df.where(F.to_date("t") == F.lit("2026-02-01").cast("date")).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
