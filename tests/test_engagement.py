"""Daily engagement and its parts, checked against DuckDB statements."""

import pytest

from postlake.operators import engagement as E
from postlake.plans import reports
from tests.helpers import assert_same

CASES = [
    (reports.daily_engagement, E.DAILY_ENGAGEMENT_SQL),
    (reports.daily_engagement_by_topic, E.DAILY_ENGAGEMENT_BY_TOPIC_SQL),
    (reports.run_date_engagement, E.RUN_DATE_ENGAGEMENT_SQL),
    (reports.group_by_day, E.GROUP_BY_DAY_SQL),
    (reports.distinct_authors, E.DISTINCT_AUTHORS_SQL),
    (reports.engagement_sums, E.ENGAGEMENT_SUMS_SQL),
    (reports.post_date, E.POST_DATE_SQL),
    (reports.weekday_label, E.WEEKDAY_LABEL_SQL),
    (reports.alias_and_derive, E.ALIAS_AND_DERIVE_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tables, plan, sql):
    folder, con = tables
    assert_same(plan(spark, folder), con, sql)


def test_golden_days(spark):
    """Two known days of ten posts each with their expected gold rows."""
    day1 = ("2024-08-30T10:00:00.000Z", [16, 93, 3, 94, 81, 63, 98, 53, 50, 52],
            [1, 34, 64, 90, 63, 16, 23, 91, 65, 68], [66, 22, 15, 12, 92, 28, 84, 85, 16, 69],
            [61, 23, 26, 41, 40, 73, 51, 99, 48, 48], [59, 43, 75, 89, 51, 25, 57, 60, 7, 42])
    day2 = ("2024-09-03T10:00:00.000Z", [80, 25, 77, 1, 12, 100, 72, 89, 80, 17],
            [28, 62, 3, 25, 1, 47, 78, 100, 66, 59], [29, 68, 77, 98, 55, 4, 4, 22, 2, 8],
            [11, 16, 35, 61, 31, 16, 98, 37, 52, 59], [61, 15, 86, 20, 26, 46, 92, 35, 1, 10])
    rows = []
    for created, authors, likes, quotes, replies, reposts in (day1, day2):
        for i in range(10):
            rows.append((str(authors[i]), None, created, f"{created}-{i}", likes[i], quotes[i],
                         replies[i], reposts[i], "data engineer"))
    posts = spark.createDataFrame(rows, "author_id string, conversation_id string, created_at string, "
                                        "id string, like_count bigint, quote_count bigint, "
                                        "reply_count bigint, retweet_count bigint, text string")
    got = {str(r.create_date): tuple(r)[1:] for r in E.daily_engagement(posts).collect()}
    assert got == {"2024-08-30": (10, 515, 489, 510, 508, "Fri"),
                   "2024-09-03": (9, 469, 367, 416, 392, "Tue")}


def test_written_date_rules(spark):
    rows = [("2021-03-05T23:30:00.000000-0300", "2021-03-05"), (" 2025-03-05 ", "2025-03-05"),
            ("2025-03-05 10:00", "2025-03-05"), ("2025-02-30T00:00:00+0000", None), ("junk", None),
            ("03/05/2025 10:11", None), ("", None), (None, None), ("2025-03-05x", None),
            ("2025-03-05", "2025-03-05")]
    df = spark.createDataFrame(rows, "created_at string, want string")
    for tz in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        got = E.post_date(df.withColumn("id", df.want)).collect()
        assert [None if r.create_date is None else str(r.create_date) for r in got] == \
            [w for _, w in rows]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sum_overflow_raises(spark):
    big = 9_000_000_000_000_000_000
    df = spark.createDataFrame([("a", "2025-03-01", "1", big), ("b", "2025-03-01", "2", big)],
                               "author_id string, created_at string, id string, like_count bigint")
    for m in ("quote_count", "reply_count", "retweet_count"):
        df = df.withColumn(m, df.like_count * 0)
    with pytest.raises(Exception):
        E.engagement_sums(df).collect()
