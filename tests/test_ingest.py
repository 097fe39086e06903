"""Requests, first pages and cursor chains against the recorded endpoint."""

import pytest


def _answers(spark, rows):
    df = spark.createDataFrame(
        [(i, 1, "2025-03-01 00:00:00", tok, st, "2025-03-01 01:00:00", body) for i, (tok, st, body) in enumerate(rows)],
        "response_id bigint, query_id bigint, window_start string, request_token string, status int, "
        "fetched_at string, body string")
    return (df.withColumn("window_start", df.window_start.cast("timestamp"))
            .withColumn("fetched_at", df.fetched_at.cast("timestamp")))


def _page(tok=None, pid="x"):
    meta = f'"meta":{{"next_token":"{tok}"}}' if tok else '"meta":{}'
    return f'{{"data":[{{"id":"{pid}"}}],{meta}}}'


def test_bounds_in_a_daylight_saving_session(spark):
    """UTC clocks that fall in the session zone's spring-forward gap still format exactly."""
    import datetime as dt
    from pyspark.sql import functions as F
    from postlake.functions.dates import utc_date, utc_hour, window_bound
    instants = [dt.datetime(2025, 3, 9, 2, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=20 * i)
                for i in range(6)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(i, x.timestamp()) for i, x in enumerate(instants)], "i int, e double")
        rows = df.select("i", window_bound(F.timestamp_seconds("e")).alias("b"),
                         utc_date(F.timestamp_seconds("e")).alias("d"),
                         utc_hour(F.timestamp_seconds("e")).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in rows:
        x = instants[r.i]
        assert (r.b, r.d, r.h) == (x.strftime("%Y-%m-%dT%H:%M:%S") + ".00Z", x.date(), x.hour)
