"""Flattening landed pages and decoding bodies, checked against DuckDB."""

import json

import pytest

from postlake.operators import flatten as FL
from postlake.plans import pages
from tests.helpers import assert_same, spark_rows

CASES = [
    (pages.flatten_posts, FL.FLATTEN_POSTS_SQL),
    (pages.flatten_users, FL.FLATTEN_USERS_SQL),
    (pages.field_selection, FL.FIELD_SELECTION_SQL),
    (pages.struct_expand, FL.STRUCT_EXPAND_SQL),
    (pages.explode_array, FL.EXPLODE_ARRAY_SQL),
    (pages.nested_field, FL.NESTED_FIELD_SQL),
    (pages.json_scan, FL.JSON_SCAN_SQL),
    (pages.json_decode, FL.JSON_DECODE_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tables, plan, sql):
    folder, con = tables
    assert_same(plan(spark, folder), con, sql)


# Made-up pages for the test, including a deliberately broken line and non-JSON bodies.
EDGE_LINES = [
    '{"data":[{"id":"p1","author_id":"a1","created_at":"2021-03-05T00:00:00.000000+0000",'
    '"text":"olá café","public_metrics":{"retweet_count":4,"reply_count":3,"like_count":1,'
    '"quote_count":2}},{"id":"p2","author_id":"a1","created_at":"2021-03-05T23:30:00.000000-0300",'
    '"public_metrics":{"like_count":10,"quote_count":20,"reply_count":30,"retweet_count":40}}],'
    '"includes":{"users":[{"id":"a1","name":"One"}]},"meta":{"next_token":"t1"}}',
    '{"data":[{"id":"p2","author_id":"a1","created_at":"2021-03-05T23:30:00.000000-0300",'
    '"public_metrics":{"like_count":10,"quote_count":20,"reply_count":30,"retweet_count":40}},'
    '{"id":"p3","author_id":"a2","created_at":"2021-03-04T23:59:59.999999+0000"}],'
    '"includes":{"users":[{"id":"a1","name":"One again"},{"id":"a9","name":"No posts"}]}}',
    '{"data":[{"id":"p4","created_at":"2021-03-05T12:00:00.000000+0000","public_metrics":{"like_count":100}}]}',
    '{"data":[]}',
    '{"meta":{}}',
    '{"data":[{"id":"p5","author_id":"a3","created_at":"junk","public_metrics":{"like_count":5,'
    '"quote_count":5,"reply_count":5,"retweet_count":5}}]}',
    '{broken',
    '[1, 2]',
    '{\n  "data": [null, {"id": "p6", "public_metrics": {"like_count": "7"}}]\n}',
]


def _edge(spark):
    return spark.createDataFrame(list(enumerate(EDGE_LINES)), "line_id bigint, body string")


def test_edge_pages(spark):
    posts = FL.flatten_posts(_edge(spark))
    assert [r.id for r in posts.orderBy("line_id").collect()] == \
        ["p1", "p2", "p2", "p3", "p4", "p5", None, "p6"]
    users = FL.flatten_users(_edge(spark))
    assert sorted(r.name for r in users.collect()) == ["No posts", "One", "One again"]
    scan = {r.line_id: (r.is_page, r.n_posts) for r in FL.scan_summary(_edge(spark)).collect()}
    assert scan[4] == (True, None) and scan[6] == (False, None) and scan[7] == (False, None)
    assert scan[8] == (True, 2)


def test_encode_round_trip(spark, tables):
    folder, _ = tables
    df = pages.json_encode(spark, folder)
    from postlake.sources.tables import read_table
    posts = spark_rows(read_table(spark, folder, "posts").select(
        "topic", "process_data", "author_id", "conversation_id", "created_at", "id",
        "like_count", "quote_count", "reply_count", "retweet_count", "text"))
    back = []
    for r in df.collect():
        assert "\n" not in r.line and ": " not in r.line[:0]
        d = json.loads(r.line)
        m = d.get("public_metrics", {})
        back.append((r.topic, r.process_data, d.get("author_id"), d.get("conversation_id"),
                     d.get("created_at"), d.get("id"), m.get("like_count"), m.get("quote_count"),
                     m.get("reply_count"), m.get("retweet_count"), d.get("text")))
    from tests.helpers import normalise
    assert normalise(back) == posts
