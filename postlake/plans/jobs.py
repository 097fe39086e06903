"""The lake's jobs: bronze, silver and gold stages, daily runs and backfills.

Every stage takes the whole requested range in one pass: rows carry their
topic and run day, each stage writes once with dynamic partition
overwrite, and gold groups by (topic, run day, post date). Stage outputs
are checkpointed in the shared folder before they are written, so a
retried task never refetches from the endpoint. Which topic-days a stage has
touched is itself a table, however many there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.dates import compact_day, key_day, run_day_key, unescape_key, utc_midnight, window_bound
from postlake.operators import cursor, engagement, flatten, quality, search
from postlake.schemas import METRICS, POST_COLUMNS, POST_TABLE_COLUMNS, USER_COLUMNS
from postlake.session import shared_dir, spread
from postlake.functions.pages import with_page
from postlake.sources.endpoint import latest_answers
from postlake.sources.lake import KEYS, Lake, Run
from postlake.sources.one_file import write_one_file


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _run_days(first, last) -> list[str]:
    a, b = _day(first), _day(last)
    return [(a + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]


def _days_of(rows: DataFrame) -> DataFrame:
    """The topic-days that occur in some rows, as a small written table."""
    return _checkpoint(rows.select(*KEYS).distinct())


def rows_of(table: DataFrame, days: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """The rows of a partitioned table in the partitions that ``days`` lists; folders of
    earlier and later days aren't read."""
    first, last = days.agg(F.min(keys[1]), F.max(keys[1])).first()
    return table.where(F.col(keys[1]).between(first, last)).join(days.select(*keys), keys, "left_semi")


@dataclass
class BronzeResult:
    pages: DataFrame      # landed pages: topic, extract_data, query_id, page_no, truncated, body
    windows: DataFrame    # one row per window: cursor report plus topic and day
    landed: DataFrame     # topic and process_data of the partitions landed by this run


def fetch_windows(windows: DataFrame, responses: DataFrame | None, live_endpoint=None,
                  base: str = "https://api.example.invalid") -> tuple[DataFrame, DataFrame]:
    """All pages of search windows: a report for each window, and the pages with ``body``.

    ``windows`` needs ``query_id, query, max_pages, window_start, window_end``, with one row
    for each id and start. With recorded ``responses`` chains are resolved by pointer
    doubling, from a table of tokens and flags; with a ``live_endpoint`` (see
    ``sources.endpoint.HttpEndpoint``) they are followed page by page.
    """
    key = ["query_id", "window_start"]
    if live_endpoint is not None:
        return cursor.follow_cursors(live_endpoint, windows.select(*key, "max_pages", search.request_url(
            F.col("query"), F.col("window_start"), F.col("window_end"), base).alias("url")))
    first, last = windows.agg(F.min("window_start"), F.max("window_start")).first()
    asked = responses.where(F.col("window_start").between(F.lit(first), F.lit(last))).join(
        windows.select(*key), key, "left_semi")
    answers = _checkpoint(latest_answers(asked))
    report, taken = cursor.resolve_chains(windows.select(*key, "max_pages"), answers.drop("body"))
    return report, taken.join(answers.select(*key, "response_id", "body"), [*key, "response_id"])


def bronze_job(lake: Lake, searches: DataFrame, responses: DataFrame | None, first, last,
               windows_filter: DataFrame | None = None, live_endpoint=None,
               base: str = "https://api.example.invalid", run: Run | None = None) -> BronzeResult:
    """Fetch every page of each saved search's daily windows and land them.

    Pages come from recorded ``responses`` or a ``live_endpoint`` at ``base``, see
    ``fetch_windows``. A topic-day lands only if all of its windows were
    fetched without failure; its folder is then replaced as a whole. The
    folder of a failed topic-day is left as it was. The report of all windows,
    with what failed and why, is added to the lake's fetch reports.
    """
    spark, run = lake.spark, run or Run()
    windows = search.daily_windows(searches, search.days(spark, first, last))
    if windows_filter is not None:
        windows = windows.join(windows_filter, ["topic", "window_start"], "left_semi")
    windows = _checkpoint(windows.withColumn("process_data", compact_day("window_start")))
    report, taken = fetch_windows(windows, responses, live_endpoint, base)
    report, pages = pages_of_whole_days(windows, report, taken, KEYS)
    pages = _checkpoint(pages.withColumn("extract_data", window_bound("window_start")))
    landed = _days_of(pages)
    report.withColumn("run_id", F.lit(run.run_id)).write.mode("append").parquet(lake.fetch_reports)
    lake.record_commits("begun", landed, run)  # before any folder changes
    lines = pages.select("topic", "extract_data", "query_id", "page_no", F.col("body").alias("value"))
    lake.replace_partitions(lines, lake.bronze, ["topic", "extract_data"], order=["query_id", "page_no"], fmt="text")
    lake.record_commits("bronze", landed, run)
    return BronzeResult(pages.select("topic", "extract_data", "query_id", "page_no", "truncated", "body"), report, landed)


def pages_of_whole_days(windows: DataFrame, report: DataFrame, taken: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The report with each window's partition ``keys``, and the pages of those partitions
    that had no failed window."""
    window = ["query_id", "window_start"]
    report = _checkpoint(report.join(windows.select(*window, *keys), window))
    failed = report.where("failed").select(*keys).distinct()
    return report, taken.join(report.select(*window, *keys, "truncated"), window).join(failed, keys, "left_anti")


def silver_frames(lines: DataFrame):
    """Landed lines ``(topic, extract_data, body)`` to silver posts and users rows."""
    keyed = lines.withColumn("process_data", run_day_key(key_day(unescape_key("extract_data"))))
    posts = flatten.flatten_posts(keyed, keep=("topic", "process_data")).select(*POST_TABLE_COLUMNS)
    users = flatten.flatten_users(keyed, keep=("topic", "process_data")).select(
        *USER_COLUMNS, "topic", "process_data")
    return posts, users


def replace_rows_of_pages(lake: Lake, pages: DataFrame, keys: list[str], posts_path: str, users_path: str,
                          requested: DataFrame | None = None) -> DataFrame:
    """Flatten pages into the posts and users partitions of their ``keys``.

    Each body is parsed once into a checkpointed frame of post and user arrays. Every
    requested partition is replaced, by an empty one when its pages hold no posts (or
    no users). Returns the partitions replaced: those requested, or all that have pages.
    """
    parsed = with_page(pages.select(*keys, "body"))
    arrays = _checkpoint(parsed.select(*keys, F.col("page.data").alias("data"),
                                       F.col("page.includes.users").alias("users")))
    filled = _checkpoint(arrays.groupBy(*keys).agg(F.max(F.coalesce(F.size("data"), F.lit(0)) > 0).alias("has_posts"),
                                                   F.max(F.coalesce(F.size("users"), F.lit(0)) > 0).alias("has_users")))
    requested = filled.select(*keys) if requested is None else requested
    posts = (flatten.explode_elements(arrays, keys, F.col("data"), "post")
             .select(*[F.col(f"post.{c}").alias(c) for c in ("author_id", "conversation_id", "created_at", "id")],
                     *[F.col(f"post.public_metrics.{m}").alias(m) for m in METRICS],
                     F.col("post.text").alias("text"), *keys))
    users = (flatten.explode_elements(arrays, keys, F.col("users"), "u")
             .select(*[F.col(f"u.{c}").alias(c) for c in USER_COLUMNS], *keys))
    for rows, path, has_rows in ((posts, posts_path, "has_posts"), (users, users_path, "has_users")):
        cleared = requested.join(filled.where(has_rows), keys, "left_anti")
        lake.replace_partitions(rows, path, keys, cleared, order=["id"])
    return requested


def silver_job(lake: Lake, lines: DataFrame, requested: DataFrame | None = None,
               run: Run | None = None) -> DataFrame:
    """Flatten landed lines into the silver posts and users partitions of their topic-days.

    ``requested`` lists topic-days (``topic, process_data``) to replace even if they have
    no lines; by default, all that have lines are. Returns the posts written.
    """
    keyed = spread(lines).withColumn("process_data", run_day_key(key_day(unescape_key("extract_data"))))
    requested = replace_rows_of_pages(lake, keyed, KEYS, lake.posts, lake.users, requested)
    lake.record_commits("silver", requested, run)
    return rows_of(lake.read_posts(), requested)


def gold_job(lake: Lake, posts: DataFrame, requested: DataFrame | None = None,
             run: Run | None = None) -> DataFrame:
    """Daily engagement of each (topic, run day) partition of posts, written as gold.

    ``requested`` lists topic-days to replace even if they have no posts."""
    gold = engagement.daily_engagement(posts, keys=KEYS)
    gold = _checkpoint(gold.select("create_date", "n_usuarios", "n_like", "n_quote", "n_reply",
                                   "n_retweet", "weekday", *KEYS))
    filled = _days_of(gold)
    requested = filled if requested is None else requested
    lake.replace_partitions(gold, lake.gold, KEYS, requested.join(filled, KEYS, "left_anti"))
    lake.record_commits("gold", requested, run)
    return gold


def backfill(lake: Lake, searches: DataFrame, responses: DataFrame | None, first, last,
             days_per_pass: int | None = None,
             on_commit: Callable[[str, DataFrame], None] | None = None,
             run_id: str | None = None, **source) -> DataFrame:
    """Bronze, silver and gold for every day from ``first`` to ``last``, resumable.

    Days are processed in passes of ``days_per_pass`` (all at once by
    default); each stage of a pass writes once and records the topic-days it
    committed. A topic-day that this run has taken through all three stages is
    skipped, so starting it again after a stop finishes only the rest; any
    other is redone from bronze, also one that another run has written since.
    ``run_id`` names the run and is made from the range by default: give a new
    one to redo every day. ``on_commit`` is called after each stage with its name and the
    topic-days. ``source`` goes to ``bronze_job`` (``live_endpoint``,
    ``base``). Returns the gold rows of the topic-days that the run completed.
    """
    run_id = run_id or f"backfill {_day(first)} {_day(last)}"
    all_days = _run_days(first, last)
    step = days_per_pass or max(1, len(all_days))
    topics = searches.select("topic").distinct()
    for i in range(0, len(all_days), step):
        chunk = all_days[i:i + step]
        days = lake.spark.createDataFrame([(d,) for d in chunk], "process_data string")
        todo = (topics.crossJoin(F.broadcast(days))
                .join(lake.complete_days(run_id), KEYS, "left_anti"))
        if todo.isEmpty():
            continue
        wanted = todo.select("topic", utc_midnight(F.to_date("process_data", "yyyyMMdd")).alias("window_start"))
        _all_stages(lake, searches, responses, _from_key(chunk[0]), _from_key(chunk[-1]), Run(run_id), on_commit,
                    windows_filter=wanted, **source)
    complete = lake.complete_days(run_id).where(F.col("process_data").between(all_days[0], all_days[-1])) if all_days \
        else lake.complete_days(run_id).where("false")
    return rows_of(lake.read_gold(), _checkpoint(complete))


def _from_key(day: str) -> dt.date:
    return dt.datetime.strptime(day, "%Y%m%d").date()


def _all_stages(lake: Lake, searches: DataFrame, responses: DataFrame | None, first: dt.date, last: dt.date, run: Run,
                on_commit: Callable[[str, DataFrame], None] | None = None, **source) -> DataFrame:
    """Bronze, silver and gold of some days, one after the other. Returns the topic-days landed."""
    done = on_commit or (lambda stage, days: None)
    landed = bronze_job(lake, searches, responses, first, last, run=run, **source).landed
    done("bronze", landed)
    lines = lake.read_bronze().where(F.col("extract_data").between(*(f"{day}T00:00:00.00Z" for day in (first, last))))
    lines = lines.withColumn("process_data", run_day_key(key_day("extract_data"))).join(landed, KEYS, "left_semi")
    posts = silver_job(lake, lines.drop("process_data"), landed, run)
    done("silver", landed)
    gold_job(lake, posts, landed, run)
    done("gold", landed)
    return landed


def daily_run(lake: Lake, searches: DataFrame, responses: DataFrame | None, day, **source) -> DataFrame:
    """Bronze, silver and gold for one run day across all saved searches.

    A rerun of a day redoes it even when it was committed before. ``source``
    goes to ``bronze_job``: with a ``live_endpoint`` and the service's address
    as ``base``, pages are fetched from the service and ``responses`` is None.
    """
    landed = _all_stages(lake, searches, responses, _day(day), _day(day), Run(f"daily {_day(day)}"), **source)
    return rows_of(lake.read_gold(), landed)


def history_flatten(lake: Lake, lines: DataFrame, out: str) -> DataFrame:
    """All landed lines to unpartitioned posts and users snapshots under ``out``."""
    posts = flatten.flatten_posts(lines, keep=("topic",)).select(*POST_COLUMNS, "topic")
    users = flatten.flatten_users(lines, keep=("topic",)).select(*USER_COLUMNS, "topic")
    posts.write.mode("overwrite").format(lake.fmt).save(f"{out}/posts")
    users.write.mode("overwrite").format(lake.fmt).save(f"{out}/users")
    return lake.spark.read.format(lake.fmt).schema(posts.schema).load(f"{out}/posts")


def history_engagement(lake: Lake, posts: DataFrame, out: str) -> DataFrame:
    """Daily engagement per topic over every run, written as one unpartitioned table."""
    g = engagement.daily_engagement(posts, keys=["topic"])
    g.write.mode("overwrite").format(lake.fmt).save(out)
    return lake.spark.read.format(lake.fmt).schema(g.schema).load(out)


def single_file_sink(posts: DataFrame, out: str) -> DataFrame:
    """The whole table as exactly one JSON Lines file replacing folder ``out``."""
    write_one_file(posts, out)
    return posts.sparkSession.read.schema(posts.schema).json(out)


def quarantine_job(lake: Lake, posts: DataFrame) -> DataFrame:
    """Split posts into valid silver rows and quarantined rows with their reason.

    Each row lands in exactly one of the two tables, both partitioned by
    (topic, run day). Returns the quarantined rows as written.
    """
    checked = _checkpoint(quality.quarantine_reason(posts))
    days = _checkpoint(checked.groupBy(*KEYS).agg(F.max(F.col("reason").isNull()).alias("has_valid"),
                                                  F.max(F.col("reason").isNotNull()).alias("has_bad")))
    valid = checked.where(F.col("reason").isNull()).select(*POST_TABLE_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull()).select(*POST_COLUMNS, "reason", *KEYS)
    lake.replace_partitions(valid, lake.posts, KEYS, days.where("NOT has_valid"), order=["id"])
    lake.replace_partitions(bad, lake.quarantine, KEYS, days.where("NOT has_bad"), order=["id"])
    return lake.read_quarantine()


def upsert_latest(spark: SparkSession, store: str, runs: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge runs of silver posts into a store of the latest row per (topic, id).

    The store is partitioned by a hash bucket of the key; a merge rewrites
    only the buckets its rows fall in. A stored row is replaced only by a
    row of a strictly later run, so merging a run twice, or an older run
    after a newer one, changes nothing.
    """
    cols = ["topic", "id", "author_id", "conversation_id", "created_at", *METRICS, "text", "process_data"]
    incoming = (runs.select(*cols)
                .withColumn("bucket", F.pmod(F.xxhash64("topic", "id"), F.lit(buckets)).cast("int"))
                .withColumn("_prio", F.lit(0)))
    try:
        stored = spark.read.parquet(store).select(*cols, "bucket")
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        stored = None
    touched = incoming.select("bucket").distinct()
    if stored is not None:
        both = incoming.unionByName(stored.join(touched, "bucket", "left_semi").withColumn("_prio", F.lit(1)))
    else:
        both = incoming
    best = F.max_by(F.struct(*cols), F.struct("process_data", "_prio"))
    merged = (both.groupBy("bucket", "topic", "id").agg(best.alias("r")).select("bucket", "r.*"))
    merged = _checkpoint(merged.select(*cols, "bucket"))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(store))
    return spark.read.parquet(store).select(*cols)
