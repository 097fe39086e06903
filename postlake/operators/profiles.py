"""Each post with its author's profile as known when the post was landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.lookup import look_up
from postlake.session import shared_dir


def posts_with_author(posts: DataFrame, users: DataFrame) -> DataFrame:
    """``posts`` with ``profile_run``, ``name`` and ``username`` of the author's latest
    profile that is not from a later run day.

    Every post comes out once, with its columns unchanged. Profiles of any topic
    count; of several on one run day the one with the greatest name is taken whole.
    Authors that were not seen by then, and null ones, get nulls.

    Posts are first counted by author and run day, and the last profile is carried
    forward along each author's run days. So an author is a handful of rows there,
    and the posts of a very busy one never meet in one task.
    """
    shared_dir(posts.sparkSession)
    keys = ["author_id", "process_data"]
    written = posts.where("author_id IS NOT NULL").groupBy(*keys).agg(F.count("*").alias("n_rows"))
    seen = users.where("id IS NOT NULL").groupBy(F.col("id").alias("author_id"), "process_data").agg(
        F.max(F.struct(F.struct("name", "username").alias("names"))).alias("seen"))
    so_far = Window.partitionBy("author_id").orderBy("process_data")
    profile = F.last(F.when(F.col("seen").isNotNull(), F.struct(
        F.col("process_data").alias("profile_run"), "seen.names.name", "seen.names.username")), ignorenulls=True)
    known = (written.join(seen, keys, "full").withColumn("profile", profile.over(so_far))
             .where("n_rows IS NOT NULL").select(*keys, "n_rows", "profile").checkpoint())
    return look_up(posts, known, "profile", keys).select(*posts.columns, "profile.*")


# ---------------------------------------------------------------------------
# DuckDB statement of the same result, used by the tests as an oracle.
POSTS_WITH_AUTHOR_SQL = """
WITH u AS (SELECT id AS author_id, process_data AS profile_run, name, username FROM post_users QUALIFY row_number() OVER (
             PARTITION BY id, process_data ORDER BY name DESC NULLS LAST, username DESC NULLS LAST) = 1)
SELECT p.*, u.profile_run, u.name, u.username
FROM posts p ASOF LEFT JOIN u ON p.author_id = u.author_id AND p.process_data >= u.profile_run"""
