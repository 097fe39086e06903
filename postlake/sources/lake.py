"""The lake's folders: bronze pages, silver posts and users, gold engagement.

Layout under a root folder (partition folders are Hive-style ``key=value``,
so one Spark write covers every topic and day of a run):

* ``bronze/topic=<t>/extract_data=<window start>/``: one page per text line;
  Spark writes the key with ``:`` escaped as ``%3A`` and reads raw and
  escaped folders alike as the same raw key.
* ``silver/posts/topic=<t>/process_data=<yyyyMMdd>/`` and ``silver/users/...``
* ``silver/quarantine/topic=<t>/process_data=<yyyyMMdd>/``
* ``gold/daily_engagement/topic=<t>/process_data=<yyyyMMdd>/``
* ``_fetch_reports/``: one row per window that a run fetched, with what failed and why.
* ``_commits/``: one row per (stage, topic, run day) begun or committed, with the run and its attempt.

Writes replace only the partitions they produce (dynamic partition
overwrite, which stages files and swaps them at commit, so a failed write
leaves the earlier partition intact). As Spark leaves a partition alone that gets no
row, one that is to become empty gets a mark instead: a row with ``_empty`` set, or
a blank line in bronze. All readers here pass over such marks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.schemas import POSTS_DDL, USERS_DDL

GOLD_DDL = ("create_date date, n_usuarios bigint, n_like bigint, n_quote bigint, n_reply bigint, "
            "n_retweet bigint, weekday string")
QUARANTINE_DDL = POSTS_DDL + ", reason string"
COMMITS_DDL = ("stage string, topic string, process_data string, run_id string, attempt string, "
               "committed_at timestamp")

STAGES = ("bronze", "silver", "gold")
# What names a partition of silver and gold.
KEYS = ["topic", "process_data"]
# Set in the one row of a partition that holds nothing.
EMPTY = "_empty"


@dataclass(frozen=True)
class Run:
    """Who writes: a run, which may be resumed under its id, and one attempt of it."""
    run_id: str = "single"
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex)


class Lake:
    """Paths, readers and writers of one lake root. ``fmt`` is the silver and
    gold file format ('parquet' by default; 'json' gives JSON Lines)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    # -- paths ---------------------------------------------------------------
    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def posts(self) -> str:
        return f"{self.root}/silver/posts"

    @property
    def users(self) -> str:
        return f"{self.root}/silver/users"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver/quarantine"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/daily_engagement"

    @property
    def commits(self) -> str:
        return f"{self.root}/_commits"

    @property
    def fetch_reports(self) -> str:
        return f"{self.root}/_fetch_reports"

    def live(self, table: str) -> str:
        """Tables of searches run on demand, by topic and ``extract_date``."""
        return f"{self.root}/live/{table}"

    # -- readers ---------------------------------------------------------------
    def read(self, path: str, ddl: str, keys: Sequence[str]) -> DataFrame:
        """A table partitioned by ``keys``; without rows if it has not been written yet."""
        schema = f"{ddl}, {EMPTY} boolean" + "".join(f", {k} string" for k in keys)
        try:
            rows = self.spark.read.format(self.fmt).schema(schema).load(path)
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            rows = self.spark.createDataFrame([], schema)
        return rows.where(F.col(EMPTY).isNull()).drop(EMPTY)

    def read_bronze(self) -> DataFrame:
        """Every landed line: ``topic, extract_data`` (raw key form) and ``body``."""
        schema = "value string, topic string, extract_data string"
        try:
            known = self.spark.read.text(self.bronze).columns  # without keys there are no folders yet
            df = (self.spark.read.format("text").schema(schema).load(self.bronze) if "extract_data" in known
                  else self.spark.createDataFrame([], schema))
        except Exception as e:
            if not any(m in str(e) for m in ("PATH_NOT_FOUND", "does not exist", "single column")):
                raise
            df = self.spark.createDataFrame([], schema)
        return df.where("value <> ''").select("topic", "extract_data", F.col("value").alias("body"))

    def read_posts(self) -> DataFrame:
        return self.read(self.posts, POSTS_DDL, ["topic", "process_data"])

    def read_users(self) -> DataFrame:
        return self.read(self.users, USERS_DDL, ["topic", "process_data"])

    def read_quarantine(self) -> DataFrame:
        return self.read(self.quarantine, QUARANTINE_DDL, ["topic", "process_data"])

    def read_gold(self) -> DataFrame:
        g = self.read(self.gold, GOLD_DDL, ["topic", "process_data"])
        return g.select("topic", "process_data", *[c for c in g.columns
                                                   if c not in ("topic", "process_data")])

    def read_commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS_DDL).parquet(self.commits)
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            return self.spark.createDataFrame([], COMMITS_DDL)

    # -- writers ---------------------------------------------------------------
    def replace_partitions(self, rows: DataFrame, path: str, keys: Sequence[str], cleared: DataFrame | None = None,
                           order: Sequence[str] = (), fmt: str | None = None) -> None:
        """Replace the partitions that ``rows`` has, and empty those of ``cleared``.

        ``cleared`` lists further partitions by their ``keys``; all are emptied in the same
        write. Rows are first gathered by partition, so that each gets few files. With
        ``order`` they are dealt by ranges of the keys and these columns, so that a very
        large partition spreads over several tasks; without it, each is written by one.
        The format ``text`` takes the column ``value``.
        """
        fmt = fmt or self.fmt
        gathered = (rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order) if order
                    else rows.repartition(*keys))
        gathered = (gathered.select("value", *keys) if fmt == "text"
                    else gathered.withColumn(EMPTY, F.lit(None).cast("boolean")))
        if cleared is not None:
            marks = {f.name: F.lit("" if fmt == "text" else f.name == EMPTY or None).cast(f.dataType)
                     for f in gathered.schema if f.name not in keys}
            gathered = gathered.unionByName(cleared.select(*keys).distinct().withColumns(marks))
        (gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*keys).format(fmt).save(path))

    def record_commits(self, stage: str, days: DataFrame, run: Run | None = None) -> None:
        """Append one row for each (topic, run day) of ``days`` to the commit log."""
        run = run or Run()
        (days.select(F.lit(stage).alias("stage"), *KEYS, F.lit(run.run_id).alias("run_id"),
                     F.lit(run.attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
         .coalesce(1).write.mode("append").parquet(self.commits))

    def complete_days(self, run_id: str) -> DataFrame:
        """(topic, process_data) that this run took through all stages.

        Only the attempt that last began to land a topic-day counts, so a day is
        open again once another run, or a later attempt that stopped, touches it.
        """
        log = self.read_commits()
        key = ["topic", "process_data"]
        last = (log.where(F.col("stage") == "begun").groupBy(*key)
                .agg(F.max_by(F.struct("run_id", "attempt"), "committed_at").alias("last"))
                .select(*key, "last.*").where(F.col("run_id") == run_id))
        return (log.where(F.col("stage").isin(*STAGES)).join(last, [*key, "run_id", "attempt"])
                .groupBy(*key).agg(F.count_distinct("stage").alias("n"))
                .where(F.col("n") == len(STAGES)).select(*key))
