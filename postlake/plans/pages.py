"""Reports over landed bronze lines and recorded endpoint answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import flatten, graph, quality
from postlake.session import spread
from postlake.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "bronze_pages"))


def flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines to the nine-column posts table, one row per post element."""
    return flatten.flatten_posts(_lines(spark, root))


def flatten_users(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines to the four-column users table, one row per included user."""
    return flatten.flatten_users(_lines(spark, root))


def field_selection(spark: SparkSession, root: str) -> DataFrame:
    """The eight requested post fields of every post element, language included."""
    return flatten.field_selection(_lines(spark, root))


def struct_expand(spark: SparkSession, root: str) -> DataFrame:
    """Each post element's public metrics as columns in alphabetical order."""
    return flatten.struct_expand(_lines(spark, root))


def explode_array(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each post's edit history list."""
    return flatten.edit_history(_lines(spark, root))


def nested_field(spark: SparkSession, root: str) -> DataFrame:
    """Page metadata of each landed line, read by nested path."""
    return flatten.page_meta(_lines(spark, root))


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """What each landed line holds, read with the declared page schema."""
    return flatten.scan_summary(_lines(spark, root))


def json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Recorded response bodies decoded into page metadata."""
    return flatten.decode_responses(read_table(spark, root, "api_responses"))


def json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each silver post as one line of page-style JSON."""
    return flatten.encode_posts(read_table(spark, root, "posts"))


def history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with its key in raw form and the day it names."""
    return quality.history_scan(_lines(spark, root))


def bronze_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic-day of landed lines: unreadable, empty, repeated lines, posts, key forms."""
    return quality.bronze_quality(_lines(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Fields of landed pages that the declared page schema does not know."""
    return quality.schema_drift(_lines(spark, root))


def edit_history_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of edit-history lengths over landed post elements."""
    return quality.edit_history_stats(_lines(spark, root))


def lang_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    """Post elements per declared language and key day."""
    return quality.lang_daily_mix(_lines(spark, root))


def fetch_retry_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests answered more than once, with their statuses in arrival order."""
    return quality.fetch_retries(read_table(spark, root, "api_responses"))


def reply_target_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users replied to in landed pages: replies, repliers, self replies."""
    return graph.reply_target_counts(_lines(spark, root))


def reply_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the undirected reply graph."""
    return graph.reply_graph_components(_lines(spark, root))


def reply_graph_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of users over the reply graph."""
    return graph.reply_graph_rank(_lines(spark, root))
