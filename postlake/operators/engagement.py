"""Daily engagement (the gold table) and the aggregates it is made of.

All groupings use the *written date* of ``created_at`` (see
:mod:`postlake.functions.dates`), so results do not depend on the session
time zone. ``count_distinct`` is planned by Spark as a two-level aggregate
(by day and author, then by day), so one very busy author or day is
combined map-side and never lands whole in one task. Sums run under ANSI
mode: an overflow raises instead of wrapping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.dates import weekday, written_date, written_date_sql
from postlake.schemas import METRICS

SUM_NAMES = {"like_count": "n_like", "quote_count": "n_quote",
             "reply_count": "n_reply", "retweet_count": "n_retweet"}


def with_create_date(posts: DataFrame, name: str = "create_date") -> DataFrame:
    return posts.withColumn(name, written_date("created_at"))


def post_date(posts: DataFrame) -> DataFrame:
    """Each post's written calendar date next to its id and created_at."""
    return posts.select("id", "created_at", written_date("created_at").alias("create_date"))


def group_by_day(posts: DataFrame) -> DataFrame:
    """Rows per written date; null dates form one group."""
    return (with_create_date(posts).groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def distinct_authors(posts: DataFrame) -> DataFrame:
    """Exact distinct non-null authors per written date."""
    return (with_create_date(posts).groupBy("create_date")
            .agg(F.count_distinct("author_id").alias("n_usuarios")))


def engagement_sums(posts: DataFrame) -> DataFrame:
    """Sums of the four counters per written date (null when all are null)."""
    return (with_create_date(posts).groupBy("create_date")
            .agg(*[F.sum(m).alias(n) for m, n in SUM_NAMES.items()]))


def daily_engagement(posts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The gold table: per ``keys`` and written date, distinct authors, the four
    summed counters and the weekday. Repeated rows count again."""
    agg = (with_create_date(posts).groupBy(*keys, "create_date")
           .agg(F.count_distinct("author_id").alias("n_usuarios"),
                *[F.sum(m).alias(n) for m, n in SUM_NAMES.items()]))
    return agg.withColumn("weekday", weekday("create_date"))


def weekday_label(posts: DataFrame) -> DataFrame:
    """Distinct non-null written dates with their English weekday."""
    dates = with_create_date(posts).select("create_date").where(F.col("create_date").isNotNull())
    return dates.distinct().withColumn("weekday", weekday("create_date"))


def alias_and_derive(posts: DataFrame) -> DataFrame:
    """Renamed post columns plus the written date and a total engagement figure."""
    total = sum((F.coalesce(F.col(m), F.lit(0)) for m in METRICS[1:]),
                F.coalesce(F.col(METRICS[0]), F.lit(0)))
    p = posts.alias("p")
    return p.select(F.col("p.id").alias("post_id"), F.col("p.author_id").alias("author"),
                    written_date("p.created_at").alias("create_date"),
                    total.cast("bigint").alias("engagement"),
                    F.col("p.topic"), F.col("p.process_data"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests as an oracle.
CREATE_DATE_SQL = written_date_sql("created_at")

_SUMS_SQL = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {n}" for m, n in SUM_NAMES.items())


def _daily_engagement_sql(keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return (f"SELECT {k}create_date, count(DISTINCT author_id) AS n_usuarios, {_SUMS_SQL}, "
            f"strftime(create_date, '%a') AS weekday "
            f"FROM (SELECT *, {CREATE_DATE_SQL} AS create_date FROM posts) "
            f"GROUP BY {k}create_date")


DAILY_ENGAGEMENT_SQL = _daily_engagement_sql()
DAILY_ENGAGEMENT_BY_TOPIC_SQL = _daily_engagement_sql("topic")
RUN_DATE_ENGAGEMENT_SQL = _daily_engagement_sql("process_data")
GOLD_JOB_SQL = _daily_engagement_sql("topic, process_data")
GROUP_BY_DAY_SQL = (f"SELECT {CREATE_DATE_SQL} AS create_date, count(*) AS n_rows "
                    f"FROM posts GROUP BY 1")
DISTINCT_AUTHORS_SQL = (f"SELECT {CREATE_DATE_SQL} AS create_date, "
                        f"count(DISTINCT author_id) AS n_usuarios FROM posts GROUP BY 1")
ENGAGEMENT_SUMS_SQL = f"SELECT {CREATE_DATE_SQL} AS create_date, {_SUMS_SQL} FROM posts GROUP BY 1"
POST_DATE_SQL = f"SELECT id, created_at, {CREATE_DATE_SQL} AS create_date FROM posts"
WEEKDAY_LABEL_SQL = (f"SELECT DISTINCT create_date, strftime(create_date, '%a') AS weekday "
                     f"FROM (SELECT {CREATE_DATE_SQL} AS create_date FROM posts) "
                     f"WHERE create_date IS NOT NULL")
ALIAS_AND_DERIVE_SQL = (
    f"SELECT id AS post_id, author_id AS author, {CREATE_DATE_SQL} AS create_date, "
    f"CAST(coalesce(like_count, 0) + coalesce(quote_count, 0) + coalesce(reply_count, 0) "
    f"+ coalesce(retweet_count, 0) AS BIGINT) AS engagement, topic, process_data FROM posts")
