"""Declared schemas of the lake's layers.

Pages are always read with PAGE_SCHEMA; inference is never used, so a day
whose pages lack a field still yields a well-typed (possibly empty) table.
Public-metrics counters are declared in alphabetical order, which is the
column order of the silver posts table.
"""

from pyspark.sql import types as T

METRICS = ["like_count", "quote_count", "reply_count", "retweet_count"]

POST_SCHEMA = T.StructType([
    T.StructField("author_id", T.StringType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("edit_history_tweet_ids", T.ArrayType(T.LongType())),
    T.StructField("id", T.StringType()),
    T.StructField("in_reply_to_user_id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("public_metrics", T.StructType(
        [T.StructField(m, T.LongType()) for m in METRICS])),
    T.StructField("text", T.StringType()),
])

USER_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
])

META_SCHEMA = T.StructType([
    T.StructField("next_token", T.StringType()),
    T.StructField("result_count", T.LongType()),
    T.StructField("newest_id", T.StringType()),
    T.StructField("oldest_id", T.StringType()),
])

PAGE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(POST_SCHEMA)),
    T.StructField("includes", T.StructType([T.StructField("users", T.ArrayType(USER_SCHEMA))])),
    T.StructField("meta", META_SCHEMA),
])

# Column order of the silver posts table, without and with its partition keys.
POST_COLUMNS = ["author_id", "conversation_id", "created_at", "id",
                *METRICS, "text"]
POST_TABLE_COLUMNS = [*POST_COLUMNS, "topic", "process_data"]

USER_COLUMNS = ["created_at", "id", "name", "username"]

POSTS_DDL = ("author_id string, conversation_id string, created_at string, id string, "
             "like_count bigint, quote_count bigint, reply_count bigint, "
             "retweet_count bigint, text string")
POSTS_TABLE_DDL = POSTS_DDL + ", topic string, process_data string"
USERS_DDL = "created_at string, id string, name string, username string"

GOLD_COLUMNS = ["create_date", "n_usuarios", "n_like", "n_quote", "n_reply",
                "n_retweet", "weekday"]
