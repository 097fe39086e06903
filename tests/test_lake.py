"""Lake jobs on small partitions the test builds: edge pages, reruns, both key forms."""

import datetime as dt
import os

from pyspark.sql import functions as F
from postlake.plans import jobs
from postlake.session import fresh_dir
from postlake.sources.lake import Lake
from tests.helpers import spark_rows

# Made-up pages of one run day: a midnight post, a non-UTC offset, non-ASCII text, a
# repeated post and user, a post of the day before without counters, a missing
# author, an empty array, a page without data, a bad date and a deliberately broken line.
EDGE = [
    '{"data":[{"id":"p1","author_id":"a1","created_at":"2021-03-05T00:00:00.000000+0000","text":"olá café",'
    '"public_metrics":{"retweet_count":4,"reply_count":3,"like_count":1,"quote_count":2}},{"id":"p2",'
    '"author_id":"a1","created_at":"2021-03-05T23:30:00.000000-0300","public_metrics":{"like_count":10,'
    '"quote_count":20,"reply_count":30,"retweet_count":40}}],"includes":{"users":[{"id":"a1","name":"One"}]},'
    '"meta":{"next_token":"t1"}}',
    '{"data":[{"id":"p2","author_id":"a1","created_at":"2021-03-05T23:30:00.000000-0300","public_metrics":'
    '{"like_count":10,"quote_count":20,"reply_count":30,"retweet_count":40}},{"id":"p3","author_id":"a2",'
    '"created_at":"2021-03-04T23:59:59.999999+0000"}],"includes":{"users":[{"id":"a1","name":"One again"},'
    '{"id":"a9","name":"No posts"}]}}',
    '{"data":[{"id":"p4","created_at":"2021-03-05T12:00:00.000000+0000","public_metrics":{"like_count":100}}]}',
    '{"data":[]}',
    '{"meta":{}}',
    '{"data":[{"id":"p5","author_id":"a3","created_at":"junk","public_metrics":{"like_count":5,"quote_count":5,'
    '"reply_count":5,"retweet_count":5}}]}',
    '{broken',
]


def _lines(spark, topic, key, bodies):
    return spark.createDataFrame([(topic, key, b) for b in bodies], "topic string, extract_data string, body string")


def _lake(spark):
    return Lake(spark, fresh_dir(spark, "lake"))


def test_both_key_forms_are_one_partition(spark):
    lake = _lake(spark)
    lines = _lines(spark, "t", "2021-03-05T00%3A00%3A00.00Z", EDGE[:1]).union(
        _lines(spark, "t", "2021-03-05T00:00:00.00Z", EDGE[2:3]))
    jobs.silver_job(lake, lines)
    assert {tuple(r) for r in lake.read_posts().select("topic", "process_data").distinct().collect()} == \
        {("t", "20210305")}


def _post(pid, author, day, likes):
    return (f'{{"data":[{{"id":"{pid}","author_id":"{author}","created_at":"{day}T10:00:00.000000+0000",'
            f'"public_metrics":{{"like_count":{likes},"quote_count":0,"reply_count":0,"retweet_count":0}}}}]}}')


def _run(spark, lake, key, bodies, requested):
    requested = spark.createDataFrame(requested, "topic string, process_data string")
    posts = jobs.silver_job(lake, _lines(spark, "t", key, bodies), requested=requested)
    jobs.gold_job(lake, posts, requested=requested)


def test_reruns(spark):
    lake = _lake(spark)
    d5, d6 = "2021-03-05T00:00:00.00Z", "2021-03-06T00:00:00.00Z"
    _run(spark, lake, d5, [_post("p1", "a", "2021-03-05", 1)], [("t", "20210305")])
    _run(spark, lake, d6, [_post("p2", "a", "2021-03-05", 2), _post("p3", "b", "2021-03-06", 4)],
         [("t", "20210306")])
    before = spark_rows(lake.read_gold())
    _run(spark, lake, d5, [_post("p1", "a", "2021-03-05", 1)], [("t", "20210305")])
    assert spark_rows(lake.read_gold()) == before
    _run(spark, lake, d5, [_post("p9", "c", "2021-03-05", 7)], [("t", "20210305")])
    after = spark_rows(lake.read_gold())
    assert [r for r in after if r[1] == "20210306"] == [r for r in before if r[1] == "20210306"]
    assert [r[3:5] for r in after if r[1] == "20210305"] == [(1, 7)]
    _run(spark, lake, d5, ["{broken"], [("t", "20210305")])
    emptied = spark_rows(lake.read_gold())
    assert [r for r in emptied if r[1] == "20210305"] == []
    assert [r for r in emptied if r[1] == "20210306"] == [r for r in before if r[1] == "20210306"]
    assert lake.read_posts().where(F.col("process_data") == "20210305").count() == 0


def test_history_counts_an_author_once(spark):
    lake = _lake(spark)
    d5, d6 = "2021-03-05T00:00:00.00Z", "2021-03-06T00:00:00.00Z"
    _run(spark, lake, d5, [_post("p1", "a", "2021-03-05", 1)], [("t", "20210305")])
    _run(spark, lake, d6, [_post("p2", "a", "2021-03-05", 2)], [("t", "20210306")])
    per_run = {r.process_data: r.n_usuarios for r in lake.read_gold().collect()}
    assert per_run == {"20210305": 1, "20210306": 1}
    hist = jobs.history_engagement(lake, lake.read_posts(), f"{lake.root}/history").collect()
    assert [(r.n_usuarios, r.n_like) for r in hist] == [(1, 3)]


def test_raw_folder_names_are_read(spark):
    lake = _lake(spark)
    local = lake.root[len("file:"):] if lake.root.startswith("file:") else lake.root
    for key, body in (("2025-03-04T00:00:00.00Z", "a"), ("2025-03-04T00%3A00%3A00.00Z", "b")):
        folder = f"{local}/bronze/topic=t/extract_data={key}"
        os.makedirs(folder)
        with open(f"{folder}/part-0.txt", "w") as fh:
            fh.write(body + "\n")
    got = sorted(tuple(r) for r in lake.read_bronze().collect())
    assert got == [("t", "2025-03-04T00:00:00.00Z", "a"), ("t", "2025-03-04T00:00:00.00Z", "b")]


def test_input_is_dealt_anew_only_on_request(spark):
    from postlake.session import spread
    few = spark.range(0, 1000, numPartitions=1)
    assert spread(few) is few
    spark.conf.set("spark.postlake.input.partitions", "5")
    try:
        dealt = spread(few)
        assert dealt.rdd.getNumPartitions() == 5
        assert sorted(r.id for r in dealt.collect()) == list(range(1000))
    finally:
        spark.conf.unset("spark.postlake.input.partitions")


SEARCHES = "query_id long, topic string, query string, max_pages int"
ANSWERS = ("response_id long, query_id long, window_start timestamp, request_token string, status int, "
           "fetched_at timestamp, body string")


def _answers(spark, *rows):
    """Recorded answers, made up for the test: (day of March 2021, body)."""
    utc = dt.timezone.utc
    return spark.createDataFrame(
        [(k, 1, dt.datetime(2021, 3, day, tzinfo=utc), None, 200, dt.datetime(2021, 4, 1, tzinfo=utc), body)
         for k, (day, body) in enumerate(rows)], ANSWERS)


def test_backfill_redoes_days_of_other_runs(spark):
    lake = _lake(spark)
    searches = spark.createDataFrame([(1, "t", "x", None)], SEARCHES)
    old = _answers(spark, (5, _post("p1", "a", "2021-03-05", 1)), (6, _post("p2", "a", "2021-03-06", 2)))
    new = _answers(spark, (5, '{"meta":{"result_count":0}}'), (6, _post("p2", "a", "2021-03-06", 9)))
    likes = lambda gold: {r.process_data: r.n_like for r in gold.collect()}
    assert likes(jobs.daily_run(lake, searches, old, "2021-03-05")) == {"20210305": 1}
    assert likes(jobs.backfill(lake, searches, new, "2021-03-05", "2021-03-06")) == {"20210306": 9}
    assert likes(lake.read_gold()) == {"20210306": 9}
    assert likes(jobs.backfill(lake, searches, old, "2021-03-05", "2021-03-06")) == {"20210306": 9}
    jobs.bronze_job(lake, searches, old, "2021-03-06", "2021-03-06")  # lands anew, then stops
    assert likes(jobs.backfill(lake, searches, old, "2021-03-05", "2021-03-06")) == {"20210306": 2}
    again = jobs.backfill(lake, searches, old, "2021-03-05", "2021-03-06", run_id="again")
    assert likes(again) == {"20210305": 1, "20210306": 2}


def test_many_partitions_get_few_files_and_are_emptied_at_once(spark):
    lake = _lake(spark)
    rows = spark.range(20_000).repartition(20).selectExpr(
        "string(id) AS id", "concat('t', id % 40) AS topic", "'20250301' AS process_data")
    folder = lake.posts.removeprefix("file:")
    files = lambda: [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    lake.replace_partitions(rows, lake.posts, ["topic", "process_data"])
    assert len(files()) == 40
    lake.replace_partitions(rows, lake.posts, ["topic", "process_data"], order=["id"])
    assert len(files()) <= 40 + 8  # each of 8 tasks goes on where the one before it stopped
    left = rows.where("topic = 't7'")
    lake.replace_partitions(left, lake.posts, ["topic", "process_data"], rows.where("topic <> 't7'"))
    assert lake.read_posts().groupBy("topic").count().collect() == [("t7", 500)]
    assert len(files()) == 40
