"""Searching an index of posts, on rows made up for the test."""

import math

from postlake.operators import history_search as HS
from postlake.operators.history_search import build_index, search_index


def _search(spark, folder, *queries):
    searches = spark.createDataFrame(list(enumerate(queries)), "query_id int, query string")
    return search_index(spark, folder, searches, top=3)


def test_best_matches_first(spark, tmp_path):
    texts = ["data data data", "data and more words than that", "Café data", "café", "nothing here", "", None, "data data data"]
    rows = [(str(9 - k), text) for k, text in enumerate(texts)] + [("9", texts[0])]
    build_index(spark.createDataFrame(rows, "id string, text string"), f"{tmp_path}/i")
    found = _search(spark, f"{tmp_path}/i", "DATA", "café", "unknown", "", "café data data").collect()
    by_query = {q: [r.id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in range(5)}
    assert by_query == {0: ["2", "9", "7"], 1: ["6", "7"], 2: [], 3: [], 4: ["7", "6", "2"]}
    n, mean, df = 7, (3 + 6 + 2 + 1 + 2 + 0 + 3) / 7, 4
    score = math.log(1 + (n - df + .5) / (df + .5)) * 3 * 2.2 / (3 + 1.2 * (.25 + .75 * 3 / mean))
    assert {r.score for r in found if r.query_id == 0 and r.id in "29"} == {round(score, 9)}


def test_a_search_reads_only_the_folders_of_its_words(spark, tmp_path):
    posts = spark.range(500).selectExpr("string(id) AS id", "concat('word', id, ' data') AS text")
    build_index(posts, f"{tmp_path}/i")
    found = _search(spark, f"{tmp_path}/i", "word7")
    plan = found._jdf.queryExecution().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "times#" in line)
    assert "PartitionFilters: [isnotnull(bucket" in scan and "text#" not in scan
    assert [(r.id, r.text) for r in found.collect()] == [("7", "word7 data")]


def test_an_index_of_nothing(spark, tmp_path):
    build_index(spark.createDataFrame([], "id string, text string"), f"{tmp_path}/i")
    assert _search(spark, f"{tmp_path}/i", "data").count() == 0


def test_tasks_grow_with_the_words(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(HS, "PER_TASK", 100)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        posts = spark.createDataFrame([(str(i), f"data word{i} more of it") for i in range(200)], "id string, text string")
        HS.build_index(posts, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    tasks = {f.name.split("-")[1] for f in tmp_path.glob("postings/*/part-*")}
    assert len(tasks) > 5
    searches = spark.createDataFrame([(2, "word7 data"), (1, "Data WORD7"), (3, "nothing")], "query_id long, query string")
    found = HS.search_index(spark, str(tmp_path), searches, top=2).collect()
    assert {(r.query_id, r.rank, r.id) for r in found} == {(q, k, i) for q in (1, 2) for k, i in ((1, "7"), (2, "0"))}
