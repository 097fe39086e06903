"""Request building, fetching and cursor following against the recorded endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import search
from postlake.plans.jobs import fetch_windows
from postlake.sources.endpoint import RecordedEndpoint
from postlake.sources.tables import read_table

FIRST_DAY, LAST_DAY = "2025-03-01", "2025-03-30"


def _windows(spark: SparkSession, root: str, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    return search.daily_windows(read_table(spark, root, "search_queries"),
                                search.days(spark, first, last))


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    """The search request URL of every saved search for every day of March 2025."""
    return search.search_requests(read_table(spark, root, "search_queries"),
                                  search.days(spark, FIRST_DAY, LAST_DAY))


def window_bound_format(spark: SparkSession, root: str) -> DataFrame:
    """Each saved search's creation instant as the endpoint's bound string."""
    return search.window_bounds(read_table(spark, root, "search_queries"))


def partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Compact, dashed and folder keys of every window start."""
    return search.partition_keys(read_table(spark, root, "api_responses"))


def lookback_window(spark: SparkSession, root: str) -> DataFrame:
    """The window from the previous UTC midnight to each fetch instant."""
    return search.lookback_windows(read_table(spark, root, "api_responses"))


def paged_fetch(spark: SparkSession, root: str) -> DataFrame:
    """First page of every window, answered by the recorded endpoint."""
    endpoint = RecordedEndpoint(read_table(spark, root, "api_responses"))
    first = _windows(spark, root).select("query_id", "window_start",
                                         F.lit(None).cast("string").alias("request_token"))
    got = endpoint.fetch(first)
    return got.select("query_id", "window_start", "status",
                      F.when(F.col("ok"), F.col("body")).alias("body"), "next_token")


def cursor_pagination(spark: SparkSession, root: str) -> DataFrame:
    """How many pages each window's cursor chain yields and why it stops."""
    report, _ = fetch_windows(_windows(spark, root), read_table(spark, root, "api_responses"))
    return report


def daily_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every saved search's one-day UTC windows over the date range."""
    return _windows(spark, root).select("query_id", "topic", "max_pages", "window_start", "window_end")


DAILY_WINDOWS_SQL = """
SELECT q.query_id, q.topic, CAST(coalesce(q.max_pages, 100) AS INTEGER) AS max_pages,
       CAST(d.day AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start,
       CAST(d.day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_end
FROM search_queries q,
     (SELECT CAST(unnest(generate_series(DATE '2025-03-01', DATE '2025-03-30', INTERVAL 1 DAY)) AS DATE) AS day) d"""
