"""How long posts wait for their first reply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.dates import post_instant, post_instant_sql

#: Threads are cut into stretches of this many seconds.
STRETCH = 3600


def first_replies(posts: DataFrame) -> DataFrame:
    """Every distinct post with the microseconds until the first reply by someone else.

    A post is a distinct ``(id, author_id, conversation_id, instant)`` with none of
    them null. Its first reply is the earliest strictly later post of the same
    conversation that answers its author and has another one. Returns ``author_id``
    and ``wait``, null for a post without a reply.

    A thread is cut into stretches of time. The first reply is looked for within the
    post's own stretch, and else taken from the next stretch that has any, so that a
    very long thread is spread over many tasks.
    """
    at = F.unix_micros(post_instant("created_at"))
    rows = posts.select("id", "author_id", "conversation_id", "in_reply_to_user_id", at.alias("at")).where(
        "conversation_id IS NOT NULL AND author_id IS NOT NULL AND at IS NOT NULL")
    thread = ["conversation_id", "author_id"]
    asked = rows.where("id IS NOT NULL").select(*thread, "at", "id").distinct().groupBy(*thread, "at").agg(
        F.count("*").alias("n_posts"))
    replies = rows.where("in_reply_to_user_id <> author_id").select(
        "conversation_id", F.col("in_reply_to_user_id").alias("author_id"), "at", F.lit(0).cast("long").alias("n_posts")).distinct()
    stretch = F.floor(F.col("at") / (STRETCH * 1_000_000)).alias("stretch")
    events = asked.union(replies).select("*", stretch, F.when(F.col("n_posts") == 0, F.col("at")).alias("reply"))
    starts = events.groupBy(*thread, "stretch").agg(F.min("reply").alias("first_reply"))
    # from the last to the first, as such windows are summed up on the way
    after = Window.partitionBy(*thread).orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("next_reply", F.min("first_reply").over(after)).drop("first_reply")
    later = Window.partitionBy(*thread, "stretch").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    return (events.withColumn("reply", F.min("reply").over(later)).where("n_posts > 0")
            .join(starts, [*thread, "stretch"])
            .select("author_id", "n_posts", (F.coalesce("reply", "next_reply") - F.col("at")).alias("wait")))


def author_reply_latency(posts: DataFrame) -> DataFrame:
    """Per author: posts, answered posts, and mean and median seconds until the first
    reply (null without any). The median is the latency at rank ``ceil(n / 2)``.

    It is found in two steps, as one author may have a large share of all posts:
    first the minute that holds it, from counts, then its place within that minute.
    """
    waits = first_replies(posts).groupBy("author_id", "wait").agg(F.sum("n_posts").alias("n")).withColumn(
        "minute", F.floor(F.col("wait") / 60_000_000))
    answered = F.when(F.col("wait").isNotNull(), F.col("n"))
    authors = waits.groupBy("author_id").agg(
        F.sum("n").alias("n_posts"), F.coalesce(F.sum(answered), F.lit(0)).alias("n_answered"),
        ((F.sum(answered * F.col("wait").cast("decimal(38,0)")) / F.sum(answered)).cast("double") / 1_000_000)
        .alias("avg_seconds"))
    half = F.ceil(F.col("n_answered") / 2)
    by_minute = Window.partitionBy("author_id").orderBy("minute")
    middle = (waits.where("wait IS NOT NULL").groupBy("author_id", "minute").agg(F.sum("n").alias("n"))
              .withColumn("until", F.sum("n").over(by_minute)).join(authors.select("author_id", "n_answered"), "author_id")
              .where((F.col("until") >= half) & (F.col("until") - F.col("n") < half))
              .select("author_id", "minute", (half - F.col("until") + F.col("n")).alias("place")))
    by_wait = Window.partitionBy("author_id").orderBy("wait")
    median = (waits.join(middle, ["author_id", "minute"]).withColumn("until", F.sum("n").over(by_wait))
              .where("until >= place").groupBy("author_id").agg((F.min("wait") / 1_000_000).alias("median_seconds")))
    return authors.join(median, "author_id", "left")


# ---------------------------------------------------------------------------
# DuckDB statement of the same result, used by the tests as an oracle.
AUTHOR_REPLY_LATENCY_SQL = f"""
WITH r AS (SELECT *, epoch_us({post_instant_sql("created_at")}) AS t FROM topic_posts),
p AS (SELECT DISTINCT id, author_id, conversation_id, t FROM r
      WHERE id IS NOT NULL AND author_id IS NOT NULL AND conversation_id IS NOT NULL AND t IS NOT NULL),
w AS (SELECT p.*, (SELECT min(r.t) FROM r WHERE r.conversation_id = p.conversation_id AND r.t > p.t
                   AND r.in_reply_to_user_id = p.author_id AND r.author_id <> p.author_id) - t AS wait FROM p)
SELECT author_id, count(*) AS n_posts, count(wait) AS n_answered, avg(wait) / 1e6 AS avg_seconds,
       list_sort(list(wait) FILTER (wait IS NOT NULL))[CAST(ceil(count(wait) / 2) AS INTEGER)] / 1e6 AS median_seconds
FROM w GROUP BY author_id"""
