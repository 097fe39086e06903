"""Looking up rows by keys of very different frequency, and posts' profiles over time."""

from collections import Counter

from postlake.operators import lookup
from postlake.operators.profiles import posts_with_author
from postlake.schemas import POSTS_TABLE_DDL


def test_heavy_light_and_missing_keys(spark, monkeypatch):
    monkeypatch.setattr(lookup, "HEAVY_KEYS", 4)
    keys = ["a"] * 60 + ["b"] * 5 + ["c"] + [None] * 20 + ["unknown"]
    rows = spark.createDataFrame([(k, "d", n) for n, k in enumerate(keys)], "k string, day string, n int").repartition(5)
    counts = spark.createDataFrame([("a", "d", 60, ("A",)), ("b", "d", 5, ("B",)), ("c", "d", 1, None)],
                                   "k string, day string, n_rows long, found struct<name string>")
    got = lookup.look_up(rows, counts, "found", ["k", "day"])
    assert got.columns == ["k", "day", "n", "found"]
    assert Counter((r.k, r.found and r.found.name) for r in got.collect()) == {
        ("a", "A"): 60, ("b", "B"): 5, ("c", None): 1, (None, None): 20, ("unknown", None): 1}


def test_rows_of_heavy_and_missing_keys_are_spread(spark, monkeypatch):
    monkeypatch.setattr(lookup, "HEAVY_KEYS", 4)
    rows = spark.range(8000).selectExpr("if(id % 2 = 0, 'busy', if(id % 4 = 1, null, string(id))) AS k", "id")
    counts = rows.where("k IS NOT NULL").groupBy("k").count().selectExpr("k", "count AS n_rows", "struct(k AS name) AS found")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        tasks = lookup.look_up(rows, counts, "found", ["k"]).rdd.glom().map(len).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(tasks) == 8000 and max(tasks) < 1.3 * 8000 / len(tasks)


def test_later_profiles_change_nothing(spark):
    post = lambda author, day: (author, None, None, "1", 0, 0, 0, 0, "t", "topic", day)
    posts = spark.createDataFrame([post("u", d) for d in ("20250301", "20250303", "20250303", "20250305")]
                                  + [post("v", "20250303"), post(None, "20250303")], POSTS_TABLE_DDL)
    seen = [("u", "old", "20250302"), ("u", "new", "20250304"), ("v", "late", "20250304")]
    users = lambda rows: spark.createDataFrame(rows, "id string, name string, process_data string").selectExpr(
        "*", "upper(name) AS username")
    names = lambda rows: sorted((r.author_id or "", r.process_data, r.profile_run, r.name, r.username)
                                for r in posts_with_author(posts, users(rows)).collect())
    want = [("", "20250303", None, None, None), ("u", "20250301", None, None, None)] + [
        ("u", "20250303", "20250302", "old", "OLD")] * 2 + [("u", "20250305", "20250304", "new", "NEW"),
                                                            ("v", "20250303", None, None, None)]
    assert names(seen) == want
    assert names(seen + [("u", "newest", "20250306"), ("v", "latest", "20250309")]) == want
    assert posts_with_author(posts.limit(0), users(seen)).count() == 0
