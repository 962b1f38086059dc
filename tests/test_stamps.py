from datetime import datetime, timezone

from lakeload.operators import stamp_date_keys, stamp_load_time
from lakeload.session import conf_override

INSTANT = datetime(2024, 1, 1, 1, 2, 3, 999000, tzinfo=timezone.utc)


def test_date_keys_are_utc_whatever_the_session_zone(spark):
    for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
        with conf_override(spark, "spark.sql.session.timeZone", zone):
            df = spark.createDataFrame([(INSTANT,)], "timestamp_ing timestamp")
            row = stamp_date_keys(df).first()
            assert (row["day_dash"], row["day"], row["month"], row["stamp"]) == (
                "2024-01-01", "20240101", "202401", "20240101T010203"
            ), zone


def test_date_keys_in_the_session_zone_when_asked(spark):
    with conf_override(spark, "spark.sql.session.timeZone", "America/Sao_Paulo"):
        df = spark.createDataFrame([(INSTANT,)], "timestamp_ing timestamp")
        assert stamp_date_keys(df, time_zone=None).first()["stamp"] == "20231231T220203"


def test_load_time_is_one_instant(spark):
    df = spark.range(1000).repartition(8)
    pinned = stamp_load_time(df, "load_time", INSTANT)
    assert pinned.select("load_time").distinct().count() == 1
    now = stamp_load_time(df, "load_time")
    assert now.select("load_time").distinct().count() == 1


def test_date_keys_around_clock_changes_of_the_session_zone(spark):
    instants = [datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc), datetime(2024, 3, 10, 7, 30, tzinfo=timezone.utc),
                datetime(2024, 11, 3, 5, 30, tzinfo=timezone.utc), datetime(2024, 11, 3, 6, 30, tzinfo=timezone.utc), None]
    with conf_override(spark, "spark.sql.session.timeZone", "America/New_York"):
        df = spark.createDataFrame([(i,) for i in instants], "timestamp_ing timestamp")
        stamps = [r["stamp"] for r in stamp_date_keys(df).collect()]
    assert stamps == ["20240310T023000", "20240310T073000", "20241103T053000", "20241103T063000", None]
