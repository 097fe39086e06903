"""Pages to tables: posts, users, selected fields, metrics and page metadata.

Every operator takes a DataFrame of landed lines holding at least ``body``
plus whatever key columns the caller wants carried (``line_id``, ``topic``,
``process_data`` ...). A body is parsed once with the declared page schema;
lines that are not JSON objects, or that hold no posts, add no rows.
These are narrow, map-only plans: no shuffle is needed to flatten.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.pages import with_page
from postlake.schemas import METRICS, POST_COLUMNS, USER_COLUMNS


def _post_fields(alias: str = "post"):
    return [F.col(f"{alias}.author_id").alias("author_id"),
            F.col(f"{alias}.conversation_id").alias("conversation_id"),
            F.col(f"{alias}.created_at").alias("created_at"),
            F.col(f"{alias}.id").alias("id"),
            *[F.col(f"{alias}.public_metrics.{m}").alias(m) for m in METRICS],
            F.col(f"{alias}.text").alias("text")]


def explode_elements(df: DataFrame, keep: Sequence[str], array, alias: str) -> DataFrame:
    """One row per element of ``array`` (none for a null or empty array).

    ``posexplode_outer`` plus a filter on the position is used instead of
    ``explode``: the filter Spark infers from ``explode`` would be pushed
    below the projection that parses the body and parse it again per use.
    """
    out = df.select(*keep, F.posexplode_outer(array).alias("_pos", alias))
    return out.where(F.col("_pos").isNotNull()).drop("_pos")


def post_elements(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per element of ``data`` of every JSON-object line: ``keep`` + ``post``.

    A missing, null or empty ``data`` gives no row; a null element gives a
    row whose ``post`` is null.
    """
    parsed = with_page(lines.select(*keep, "body"))
    return explode_elements(parsed, keep, F.col("page.data"), "post")


def flatten_posts(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Pages to the nine-column posts table (after ``keep``); duplicates kept."""
    return post_elements(lines, keep).select(*keep, *_post_fields())


def flatten_users(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Pages to the four-column users table (after ``keep``); duplicates kept."""
    parsed = with_page(lines.select(*keep, "body"))
    users = explode_elements(parsed, keep, F.col("page.includes.users"), "u")
    return users.select(*keep, *[F.col(f"u.{c}").alias(c) for c in USER_COLUMNS])


def field_selection(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The eight requested post fields, including language and reply target."""
    return post_elements(lines, keep).select(
        *keep,
        *[F.col(f"post.{c}").alias(c) for c in
          ["author_id", "conversation_id", "created_at", "id", "in_reply_to_user_id", "lang", "text"]],
        *[F.col(f"post.public_metrics.{m}").alias(m) for m in METRICS])


def struct_expand(lines: DataFrame) -> DataFrame:
    """Every public_metrics field as its own column, in alphabetical order."""
    return post_elements(lines).select("line_id", F.col("post.id").alias("id"),
                                       "post.public_metrics.*")


def edit_history(lines: DataFrame) -> DataFrame:
    """One row per element of each post's edit history list, with its position."""
    posts = post_elements(lines)
    return posts.select("line_id", F.col("post.id").alias("post_id"),
                        F.posexplode(F.col("post.edit_history_tweet_ids")).alias("pos", "edit_id"))


def page_meta(lines: DataFrame) -> DataFrame:
    """Page metadata read by nested path; null for lines that are not JSON objects."""
    parsed = with_page(lines.select("line_id", "body"))
    return parsed.select("line_id",
                         F.col("page.meta.result_count").alias("result_count"),
                         F.col("page.meta.newest_id").alias("newest_id"),
                         F.col("page.meta.oldest_id").alias("oldest_id"),
                         F.col("page.meta.next_token").alias("next_token"))


def scan_summary(lines: DataFrame) -> DataFrame:
    """What each line holds, read with the declared schema (no inference)."""
    parsed = with_page(lines.select("line_id", "body"))
    return parsed.select("line_id", "is_page",
                         F.size(F.col("page.data")).cast("int").alias("n_posts"),
                         F.size(F.col("page.includes.users")).cast("int").alias("n_users"),
                         F.col("page.meta.next_token").alias("next_token"))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Response bodies, pretty-printed or not, decoded into page metadata."""
    parsed = with_page(responses.select("response_id", "body"))
    return parsed.select("response_id", "is_page",
                         F.col("page.meta.result_count").alias("result_count"),
                         F.col("page.meta.next_token").alias("next_token"),
                         F.size(F.col("page.data")).cast("int").alias("n_posts"),
                         F.size(F.col("page.includes.users")).cast("int").alias("n_users"),
                         F.get(F.col("page.data"), 0)["id"].alias("first_post_id"))


def encode_posts(posts: DataFrame) -> DataFrame:
    """Each silver post as one line of page-style JSON, counters nested.

    ``to_json`` leaves null fields out, writes non-ASCII text unescaped and
    escapes quotes, backslashes and control characters.
    """
    any_metric = reduce(lambda a, b: a | b, [F.col(m).isNotNull() for m in METRICS])
    metrics = F.when(any_metric, F.struct(*[F.col(m) for m in METRICS]))
    record = F.struct("author_id", "conversation_id", "created_at", "id",
                      metrics.alias("public_metrics"), "text")
    return posts.select("topic", "process_data", F.to_json(record).alias("line"))


__all__ = ["POST_COLUMNS", "post_elements", "flatten_posts", "flatten_users", "field_selection",
           "struct_expand", "edit_history", "page_meta", "scan_summary", "decode_responses",
           "encode_posts"]


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests as an oracle.
_LINES_SQL = ("SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, "
              "false) AS is_page FROM bronze_pages")
_ELEMS_SQL = (f"SELECT line_id, unnest(CASE WHEN is_page THEN CASE WHEN json_type(body, '$.data') "
              f"= 'ARRAY' THEN CAST(json_extract(body, '$.data') AS JSON[]) END END) AS e "
              f"FROM ({_LINES_SQL})")
_USERS_ELEMS_SQL = (f"SELECT line_id, unnest(CASE WHEN is_page THEN CASE WHEN "
                    f"json_type(body, '$.includes.users') = 'ARRAY' THEN "
                    f"CAST(json_extract(body, '$.includes.users') AS JSON[]) END END) AS u "
                    f"FROM ({_LINES_SQL})")


def _s(obj: str, path: str) -> str:
    return f"json_extract_string({obj}, '$.{path}')"


def _n(obj: str, path: str, typ: str = "BIGINT") -> str:
    return f"TRY_CAST(json_extract_string({obj}, '$.{path}') AS {typ})"


_METRICS_SQL = ", ".join(f"{_n('e', 'public_metrics.' + m)} AS {m}" for m in METRICS)
FLATTEN_POSTS_SQL = (f"SELECT line_id, {_s('e', 'author_id')} AS author_id, "
                     f"{_s('e', 'conversation_id')} AS conversation_id, "
                     f"{_s('e', 'created_at')} AS created_at, {_s('e', 'id')} AS id, "
                     f"{_METRICS_SQL}, {_s('e', 'text')} AS text FROM ({_ELEMS_SQL})")
FLATTEN_USERS_SQL = (f"SELECT line_id, {_s('u', 'created_at')} AS created_at, {_s('u', 'id')} AS id, "
                     f"{_s('u', 'name')} AS name, {_s('u', 'username')} AS username "
                     f"FROM ({_USERS_ELEMS_SQL})")
FIELD_SELECTION_SQL = (f"SELECT line_id, {_s('e', 'author_id')} AS author_id, "
                       f"{_s('e', 'conversation_id')} AS conversation_id, "
                       f"{_s('e', 'created_at')} AS created_at, {_s('e', 'id')} AS id, "
                       f"{_s('e', 'in_reply_to_user_id')} AS in_reply_to_user_id, "
                       f"{_s('e', 'lang')} AS lang, {_s('e', 'text')} AS text, {_METRICS_SQL} "
                       f"FROM ({_ELEMS_SQL})")
STRUCT_EXPAND_SQL = f"SELECT line_id, {_s('e', 'id')} AS id, {_METRICS_SQL} FROM ({_ELEMS_SQL})"
EXPLODE_ARRAY_SQL = (
    f"SELECT line_id, post_id, CAST(pos - 1 AS INTEGER) AS pos, "
    f"TRY_CAST(ids[pos] AS BIGINT) AS edit_id FROM ("
    f"  SELECT line_id, {_s('e', 'id')} AS post_id, "
    f"  CASE WHEN json_type(e, '$.edit_history_tweet_ids') = 'ARRAY' THEN "
    f"  CAST(json_extract(e, '$.edit_history_tweet_ids') AS VARCHAR[]) END AS ids FROM ({_ELEMS_SQL})) "
    f", range(1, 100000) r(pos) WHERE pos <= len(ids)")
NESTED_FIELD_SQL = (f"SELECT line_id, CASE WHEN is_page THEN {_n('body', 'meta.result_count')} END "
                    f"AS result_count, CASE WHEN is_page THEN {_s('body', 'meta.newest_id')} END "
                    f"AS newest_id, CASE WHEN is_page THEN {_s('body', 'meta.oldest_id')} END "
                    f"AS oldest_id, CASE WHEN is_page THEN {_s('body', 'meta.next_token')} END "
                    f"AS next_token FROM ({_LINES_SQL})")
JSON_SCAN_SQL = (f"SELECT line_id, is_page, CASE WHEN is_page THEN CASE WHEN "
                 f"json_type(body, '$.data') = 'ARRAY' THEN CAST(json_array_length(body, '$.data') "
                 f"AS INTEGER) END END AS n_posts, CASE WHEN is_page THEN CASE WHEN "
                 f"json_type(body, '$.includes.users') = 'ARRAY' THEN "
                 f"CAST(json_array_length(body, '$.includes.users') AS INTEGER) END END AS n_users, "
                 f"CASE WHEN is_page THEN {_s('body', 'meta.next_token')} END AS next_token "
                 f"FROM ({_LINES_SQL})")
JSON_DECODE_SQL = (
    "SELECT response_id, is_page, CASE WHEN is_page THEN "
    "TRY_CAST(json_extract_string(body, '$.meta.result_count') AS BIGINT) END AS result_count, "
    "CASE WHEN is_page THEN json_extract_string(body, '$.meta.next_token') END AS next_token, "
    "CASE WHEN is_page THEN CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN "
    "CAST(json_array_length(body, '$.data') AS INTEGER) END END AS n_posts, "
    "CASE WHEN is_page THEN CASE WHEN json_type(body, '$.includes.users') = 'ARRAY' THEN "
    "CAST(json_array_length(body, '$.includes.users') AS INTEGER) END END AS n_users, "
    "CASE WHEN is_page THEN json_extract_string(body, '$.data[0].id') END AS first_post_id "
    "FROM (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, "
    "false) AS is_page FROM api_responses)")
