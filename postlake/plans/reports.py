"""Read-only reports over the silver tables, bound to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators import approx, authors, engagement, hashtags, models, profiles, quality, replies, series
from postlake.session import spread
from postlake.sources.tables import read_table


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "posts"))


def daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: daily engagement over the whole silver posts table."""
    return engagement.daily_engagement(_posts(spark, root))


def daily_engagement_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Daily engagement per topic and written post date over every run."""
    return engagement.daily_engagement(_posts(spark, root), keys=["topic"])


def run_date_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Daily engagement per run day and written post date, all topics together."""
    return engagement.daily_engagement(_posts(spark, root), keys=["process_data"])


def group_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Post rows per written post date; null dates form one group."""
    return engagement.group_by_day(_posts(spark, root))


def distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct post authors per written post date."""
    return engagement.distinct_authors(_posts(spark, root))


def engagement_sums(spark: SparkSession, root: str) -> DataFrame:
    """Summed likes, quotes, replies and reposts per written post date."""
    return engagement.engagement_sums(_posts(spark, root))


def post_date(spark: SparkSession, root: str) -> DataFrame:
    """Each post's written calendar date next to its id and created_at."""
    return engagement.post_date(_posts(spark, root))


def weekday_label(spark: SparkSession, root: str) -> DataFrame:
    """Each written post date with its English weekday abbreviation."""
    return engagement.weekday_label(_posts(spark, root))


def alias_and_derive(spark: SparkSession, root: str) -> DataFrame:
    """Renamed post columns with the written date and a total engagement figure."""
    return engagement.alias_and_derive(_posts(spark, root))


def run_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose written date is missing or differs from the run day that landed them."""
    return quality.run_date_mismatch(_posts(spark, root))


def duplicate_post_report(spark: SparkSession, root: str) -> DataFrame:
    """Posts stored more than once within a topic: rows, runs, versions, like growth."""
    return quality.duplicate_posts(_posts(spark, root))


def cross_topic_posts(spark: SparkSession, root: str) -> DataFrame:
    """Post ids landed under two or more topics."""
    return quality.cross_topic_posts(_posts(spark, root))


def created_offset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per written UTC offset and how often the written date is not the UTC date."""
    return quality.created_offset_profile(_posts(spark, root))


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_users")


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per author: rows, distinct posts, topics, first and last date, active days, likes."""
    return authors.author_activity(_posts(spark, root))


def top_authors_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten authors with the most likes on each written post date."""
    return authors.top_authors_daily(_posts(spark, root))


def user_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each user as last seen, from a row of its latest run day."""
    return authors.user_latest(_users(spark, root))


def user_name_history(spark: SparkSession, root: str) -> DataFrame:
    """When each (user, display name) pair was first and last seen, and in how many runs."""
    return authors.user_name_history(_users(spark, root))


def author_expansion(spark: SparkSession, root: str) -> DataFrame:
    """User rows of the authors of posts in the same topic and run day."""
    return authors.author_expansion(_posts(spark, root), _users(spark, root))


def authors_without_profile(spark: SparkSession, root: str) -> DataFrame:
    """Post authors with no user row in the same topic and run day."""
    return authors.authors_without_profile(_posts(spark, root), _users(spark, root))


def profiles_without_posts(spark: SparkSession, root: str) -> DataFrame:
    """User rows that no post of the same topic and run day names as author."""
    return authors.profiles_without_posts(_posts(spark, root), _users(spark, root))


def conversation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size, participants and time span of each conversation thread."""
    return authors.conversation_stats(_posts(spark, root))


def author_posting_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of posting per author, split by gaps of thirty minutes or more."""
    return authors.posting_sessions(_posts(spark, root))


def author_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly author cohorts by first post week and their activity in later weeks."""
    return authors.cohort_retention(_posts(spark, root))


def repeated_text_authors(spark: SparkSession, root: str) -> DataFrame:
    """Authors posting the same normalised text under five or more post ids."""
    return authors.repeated_text_authors(_posts(spark, root))


def hashtag_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct authors per lower-cased hashtag and written post date."""
    return hashtags.hashtag_daily_counts(_posts(spark, root))


def mention_edges(spark: SparkSession, root: str) -> DataFrame:
    """Counts of @-mentions from each author to each handle."""
    return hashtags.mention_edges(_posts(spark, root))


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose text holds every term of the search text 'data engineer'."""
    return hashtags.keyword_filter(_posts(spark, root), "data engineer")


def query_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per saved search and post date, posts of its topic that match its terms."""
    return hashtags.query_match_counts(_posts(spark, root), read_table(spark, root, "search_queries"))


def heavy_hitter_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags carried by at least one percent of post rows."""
    return hashtags.heavy_hitter_hashtags(_posts(spark, root))


def trending_hashtags_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag counts in one-hour windows sliding every fifteen minutes."""
    return hashtags.trending_hashtags(_posts(spark, root))


def time_window_filter(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose instant lies in the UTC day of 2025-03-05."""
    return hashtags.time_window_filter(_posts(spark, root), "2025-03-05T00:00:00Z",
                                       "2025-03-06T00:00:00Z")


def rolling_7day_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day moving likes, rows and exact distinct authors per post date."""
    return series.rolling_7day(_posts(spark, root))


def day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Each date's likes and authors next to the previous calendar day's."""
    return series.day_over_day(_posts(spark, root))


def weekday_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Average daily likes and authors per weekday over the whole history."""
    return series.weekday_engagement(_posts(spark, root))


def topic_daily_share(spark: SparkSession, root: str) -> DataFrame:
    """Each topic's share of the post rows of each date."""
    return series.topic_daily_share(_posts(spark, root))


def hourly_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Rows and likes per UTC weekday and hour of the post instant."""
    return series.hourly_engagement(_posts(spark, root))


def engagement_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank 50th, 90th and 99th percentiles of likes per date."""
    return series.engagement_percentiles(_posts(spark, root))


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per topic and post date (HyperLogLog)."""
    return approx.approx_distinct_authors(_posts(spark, root))


def approx_like_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate like percentiles per date with a bounded rank error."""
    return approx.approx_like_quantiles(_posts(spark, root))


def stratified_post_sample(spark: SparkSession, root: str) -> DataFrame:
    """About one percent of the posts of every (topic, post date) stratum."""
    return approx.stratified_sample(read_table(spark, root, "posts"))


def post_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Posts that break a validity rule, with the first rule broken."""
    return quality.quarantined(_posts(spark, root))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose texts are near copies, grouped by MinHash bands and components."""
    from postlake.operators.near_duplicates import near_duplicate_groups
    return near_duplicate_groups(_posts(spark, root))


def engagement_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next week's daily likes and authors per topic from a trend-plus-weekday fit."""
    from postlake.operators.models import forecast_daily
    return forecast_daily(_posts(spark, root))


def weekly_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Exact weekly authors, rows, likes and active days per topic."""
    return series.weekly_engagement(_posts(spark, root))


def engagement_gained(spark: SparkSession, root: str) -> DataFrame:
    """Engagement that each run day added per topic, known posts counting only by their change."""
    return series.engagement_gained(_posts(spark, root))


def reach_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct authors of every date range a reader can pick, per topic and overall."""
    return series.reach_by_range(_posts(spark, root))


def posts_with_author(spark: SparkSession, root: str) -> DataFrame:
    """Every post with its author's name and handle as known on its run day."""
    return profiles.posts_with_author(_posts(spark, root), read_table(spark, root, "post_users"))


def author_reply_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long each author's posts wait for the first reply by someone else."""
    return replies.author_reply_latency(read_table(spark, root, "topic_posts"))


def topic_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Share of authors who posted under both of two topics, by written date."""
    return authors.topic_overlap(read_table(spark, root, "topic_posts"))


def post_language_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of posts whose declared language is missing or undetermined."""
    return models.classify_languages(read_table(spark, root, "topic_posts"))
