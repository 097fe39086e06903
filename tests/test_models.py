"""Near copies, forecasts and language prediction, checked by brute force or held-out data."""

import datetime as dt
import itertools
from collections import defaultdict
from pathlib import Path

import regex
from pyspark.sql import functions as F

from postlake.operators import models as M
from postlake.session import shared_dir
from postlake.sources.tables import read_table
from tests.helpers import data_dir


def _norm(text):
    return " ".join(regex.sub(r"[^\p{L}\p{Nd}]+", " ", text.lower()).split())


def _shingles(t, k=3):
    w = t.split(" ")
    return {" ".join(w[i:i + k]) for i in range(max(1, len(w) - k + 1))}


def test_forecast_recovers_trend_and_weekday(spark):
    start = dt.date(2025, 3, 3)
    bump = {0: 5, 1: -2, 2: 0, 3: 1, 4: -4, 5: 3, 6: -3}
    rows = []
    for d in range(28):
        day = start + dt.timedelta(days=d)
        likes = 100 + 10 * d + bump[day.weekday()]
        for a in range(3 + day.weekday() % 2):
            rows.append(("t", f"a{a}", f"{day}T12:00:00.000000+0000", f"{d}-{a}", likes if a == 0 else 0))
    posts = spark.createDataFrame(rows, "topic string, author_id string, created_at string, id string, "
                                        "like_count bigint").withColumn("quote_count", F_lit0()) \
        .withColumn("reply_count", F_lit0()).withColumn("retweet_count", F_lit0())
    got = sorted(M.forecast_daily(posts).collect(), key=lambda r: r.forecast_date)
    assert [r.forecast_date for r in got] == [start + dt.timedelta(days=28 + i) for i in range(7)]
    for r in got:
        d = (r.forecast_date - start).days
        assert abs(r.pred_like - (100 + 10 * d + bump[r.forecast_date.weekday()])) < 1e-6
        assert abs(r.pred_authors - (3 + r.forecast_date.weekday() % 2)) < 1e-6


def F_lit0():
    return F.lit(0).cast("bigint")


def test_languages_come_back(spark):
    """Every tenth declared language is taken out, then predicted."""
    posts = read_table(spark, data_dir("sf0.01"), "topic_posts")
    declared = {r.row_id: r.lang for r in posts.select("row_id", M.set_language().alias("lang")).collect()}
    taken = F.pmod(F.xxhash64("row_id"), F.lit(10)) == 0
    got = {r.row_id: r.predicted_lang for r in M.classify_languages(
        posts.withColumn("lang", F.when(~taken, F.col("lang")))).collect()}
    assert {k for k, lang in declared.items() if lang is None} <= set(got)
    texts = {r.row_id: r.text for r in posts.where("text IS NOT NULL").collect() if any(map(str.isalpha, r.text or ""))}
    hits = [got[k] == declared[k] for k in got if declared[k] and k in texts]
    assert len(hits) > 200 and sum(hits) >= 0.9 * len(hits)
    same = defaultdict(set)
    for k in got:
        same[texts.get(k)].add(got[k])
    assert all(len(langs) == 1 for text, langs in same.items() if text)
    nothing = M.classify_languages(posts.withColumn("lang", F.lit("und")))
    assert {r.predicted_lang for r in nothing.collect()} == {None}


def test_forecast_of_an_unseen_weekday(spark):
    """Three days of history, none of them a Sunday."""
    rows = [("t", f"a{d}", f"2025-03-0{d}T12:00:00.000000+0000", 100, 0, 0, 0) for d in (3, 4, 5)]
    posts = spark.createDataFrame(rows, "topic string, author_id string, created_at string, like_count bigint, "
                                        "quote_count bigint, reply_count bigint, retweet_count bigint")
    assert {round(r.pred_like) for r in M.forecast_daily(posts).collect()} == {100}
