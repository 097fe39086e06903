"""The lake's jobs, end to end on fresh lakes, checked against DuckDB statements."""

import os

import pytest
from pyspark.sql import functions as F


def test_single_file(spark, tables):
    folder, _ = tables
    from postlake.plans import jobs
    from postlake.session import fresh_dir
    from postlake.sources.tables import read_table
    out = fresh_dir(spark, "one")
    jobs.single_file_sink(read_table(spark, folder, "posts"), out)
    local = out[len("file:"):] if out.startswith("file:") else out
    data = [f for f in os.listdir(local) if not f.startswith(("_", "."))]
    assert len(data) == 1


def test_single_file_is_written_by_many_tasks(spark, tmp_path):
    from postlake.plans import jobs
    out = tmp_path / "one"
    out.mkdir()
    (out / "part-old.json").write_text('{"id": 1}\n')
    texts = ["", None, "two\nlines", "\u00e9\u2028 \U0001f600", '"quoted" \\']
    posts = spark.range(30_000, numPartitions=6).withColumn(
        "text", F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % 5 + 1).cast("int")))
    spark.sparkContext.setJobGroup("one file", "one file")
    try:
        back = jobs.single_file_sink(posts, str(out))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("one file")
              for s in tracker.getJobInfo(job).stageIds]
    assert sum(s.numCompletedTasks > 1 for s in stages if s) > 1  # not only the scan, but the writing too
    data, = (f for f in out.iterdir() if not f.name.startswith(("_", ".")))
    assert data.read_bytes().count(b"\n") == 30_000
    assert sorted(map(tuple, back.collect())) == [(k, texts[k % 5]) for k in range(30_000)]


def test_single_file_of_an_empty_table(spark, tmp_path):
    from postlake.plans import jobs
    assert jobs.single_file_sink(spark.createDataFrame([], "id long"), str(tmp_path / "none")).count() == 0
    assert len([f for f in os.listdir(tmp_path / "none") if not f.startswith(("_", "."))]) == 1
