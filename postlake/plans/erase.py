"""Erasing accounts from every layer of a lake, as when a person asks for it.

Only partitions that lose something are rewritten, and daily engagement is worked out
again for those of them that hold posts. What the accounts wrote and their profiles go;
other people's replies to them and mentions of them stay.

Spark's own working copies lie under ``spark.checkpoint.dir``. Set
``spark.cleaner.referenceTracking.cleanCheckpoints`` in sessions that write the lake, so
that none of them outlives its job.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.dates import key_day, run_day_key, unescape_key
from postlake.plans.jobs import _checkpoint, gold_job, rows_of
from postlake.session import fresh_dir
from postlake.sources.lake import KEYS, Lake
from postlake.sources.tables import read_table

#: Lines that are held as Python strings at a time.
LINES = 100
#: The busy author of the given tables.
ACCOUNT = "1377492051836620801"


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def erase_from_page(body: str, accounts: set[str]) -> tuple[str | None, int]:
    """A landed line without these accounts' posts and profiles, and how many went.

    Everything else in a page stays, fields that the page schema doesn't know included. A
    line that isn't one JSON object can't be searched: it goes whole, leaving None, if it
    holds such an id anywhere.
    """
    if not any(account in body for account in accounts):
        return body, 0
    try:
        page = json.loads(body, parse_constant=_refuse)
    except ValueError:
        page = None
    if not isinstance(page, dict):
        return None, 1
    removed = 0
    for holder, field, key in ((page, "data", "author_id"), (page.get("includes"), "users", "id")):
        if isinstance(holder, dict) and isinstance(holder.get(field), list):
            kept = [e for e in holder[field] if not (isinstance(e, dict) and str(e.get(key)) in accounts)]
            removed += len(holder[field]) - len(kept)
            holder[field] = kept
    return (json.dumps(page, ensure_ascii=False) if removed else body), removed


def edit_batches(batches: Iterator[pa.RecordBatch], accounts: set[str]) -> Iterator[pa.RecordBatch]:
    """Batches of lines with ``body`` edited and the number ``removed``, a few lines at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, LINES):
            part = batch.slice(start, LINES)
            bodies, removed = zip(*(erase_from_page(body.as_py(), accounts) for body in part.column("body")))
            yield pa.RecordBatch.from_arrays(
                [part.column("topic"), part.column("extract_data"), part.column("place"), pa.array(bodies, pa.string()),
                 pa.array(removed, pa.int64())], ["topic", "extract_data", "place", "body", "removed"])


def _edited(lines: DataFrame, accounts: list[str]) -> DataFrame:
    """Lines with ``body`` edited, null if the whole line goes, and the number ``removed``."""
    ids = set(accounts)
    # the place keeps the lines of a folder in order
    return lines.withColumn("place", F.monotonically_increasing_id()).select(
        "topic", "extract_data", "place", "body").mapInArrow(
        lambda batches: edit_batches(batches, ids), "topic string, extract_data string, place long, body string, removed long")


def erase_accounts(lake: Lake, accounts: list[str]) -> DataFrame:
    """Remove all that these accounts posted, and their profiles, from the lake.

    Returns one row for each ``layer, topic, process_data`` that lost something, with
    ``n_removed`` (rows, page elements and whole lines) and ``n_left`` (rows or lines). A
    second run finds nothing and returns no rows.
    """
    folder = ["topic", "extract_data"]
    named = F.exists(F.array(*map(F.lit, accounts)), lambda account: F.contains("body", account))
    hit = _edited(lake.read_bronze().where(named), accounts).where("removed > 0")
    touched = _checkpoint(hit.select(*folder).distinct())
    edited = _checkpoint(_edited(rows_of(lake.read_bronze(), touched, folder), accounts))
    kept = edited.where("body IS NOT NULL")
    counts = edited.groupBy(*folder).agg(F.sum("removed").alias("n_removed"), F.count("body").alias("n_left"))
    report = [_checkpoint(counts.select(F.lit("bronze").alias("layer"), "topic", run_day_key(key_day("extract_data")).alias(
        "process_data"), "n_removed", "n_left"))]
    lake.replace_partitions(kept.select(*folder, "place", F.col("body").alias("value")), lake.bronze, folder,
                            counts.where("n_left = 0"), order=["place"], fmt="text")
    for layer, path, rows, owner in (("posts", lake.posts, lake.read_posts(), "author_id"),
                                     ("users", lake.users, lake.read_users(), "id"),
                                     ("quarantine", lake.quarantine, lake.read_quarantine(), "author_id")):
        report.append(_erase_rows(lake, layer, path, rows, F.coalesce(F.col(owner).isin(accounts), F.lit(False))))
    changed = report[1].select(*KEYS)
    gold_job(lake, rows_of(lake.read_posts(), changed), changed)
    whole = report[0]
    for part in report[1:]:
        whole = whole.union(part)
    return whole


def _erase_rows(lake: Lake, layer: str, path: str, rows: DataFrame, gone: Column) -> DataFrame:
    counts = _checkpoint(rows.groupBy(*KEYS).agg(F.count_if(gone).alias("n_removed"), F.count_if(~gone).alias("n_left"))
                         .where("n_removed > 0").select(F.lit(layer).alias("layer"), *KEYS, "n_removed", "n_left"))
    kept = _checkpoint(rows_of(rows, counts).where(~gone))  # as the folders it is read from are replaced
    lake.replace_partitions(kept, path, KEYS, counts.where("n_left = 0"), order=["id"])
    return counts


def erased_account(spark: SparkSession, root: str) -> DataFrame:
    """Lay the given tables out as a lake, then erase its busiest account."""
    lake = Lake(spark, fresh_dir(spark, "lake"))
    lay_out(lake, root)
    return erase_accounts(lake, [ACCOUNT])


def lay_out(lake: Lake, root: str) -> None:
    """Bronze lines, posts and users of a folder of tables as partitions of a lake."""
    lines = read_table(lake.spark, root, "bronze_pages").select(
        "topic", unescape_key("extract_data").alias("extract_data"), "line_no", F.col("body").alias("value"))
    lake.replace_partitions(lines, lake.bronze, ["topic", "extract_data"], order=["line_no"], fmt="text")
    lake.replace_partitions(read_table(lake.spark, root, "posts"), lake.posts, KEYS, order=["id"])
    lake.replace_partitions(read_table(lake.spark, root, "post_users"), lake.users, KEYS, order=["id"])


# ---------------------------------------------------------------------------
# DuckDB statement of what is removed, used by the tests as an oracle.
_ELEMENTS = ("CASE WHEN json_type(body, '{0}') = 'ARRAY' THEN len(list_filter(CAST(json_extract(body, '{0}') AS JSON[]), "
             "lambda e: (e ->> '$.{1}') = '{2}')) ELSE 0 END")
ERASED_ACCOUNT_SQL = f"""
WITH b AS (SELECT topic, replace(left(extract_data, 10), '-', '') AS process_data, body,
                  coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS page FROM bronze_pages),
r AS (SELECT 'bronze' AS layer, topic, process_data, NOT page AND contains(body, '{ACCOUNT}') AS gone,
             CASE WHEN page THEN {_ELEMENTS.format("$.data", "author_id", ACCOUNT)}
                               + {_ELEMENTS.format("$.includes.users", "id", ACCOUNT)} ELSE CAST(gone AS BIGINT) END AS n FROM b
      UNION ALL SELECT 'posts', topic, process_data, author_id IS NOT DISTINCT FROM '{ACCOUNT}', CAST(gone AS BIGINT) FROM (
        SELECT *, author_id IS NOT DISTINCT FROM '{ACCOUNT}' AS gone FROM posts)
      UNION ALL SELECT 'users', topic, process_data, gone, CAST(gone AS BIGINT) FROM (
        SELECT *, id = '{ACCOUNT}' AS gone FROM post_users))
SELECT layer, topic, process_data, CAST(sum(n) AS BIGINT) AS n_removed, count_if(NOT gone) AS n_left
FROM r GROUP BY ALL HAVING sum(n) > 0"""
