"""A whole table as one JSON Lines file, written by many tasks at once."""

from __future__ import annotations

import os
import uuid
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import fresh_dir


def write_one_file(rows: DataFrame, out: str) -> None:
    """Replace the folder ``out`` by one JSON Lines file of all ``rows``.

    Lines are first packed in parallel, which tells how long each partition's text is and
    so where it belongs in the file; then every task writes its lines at their place. That
    needs a folder that executors reach by its path (``file:``). Other file systems
    take a file from one writer only, so there one task takes in all rows.
    """
    spark = rows.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(out).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() != "file":
        rows.repartition(1).write.mode("overwrite").json(out)
        return
    folder = fresh_dir(spark, "packed-lines")
    # packed here and not by the file, so that the usual limit on a task's input bounds what it holds
    (rows.select(F.spark_partition_id().alias("part"), F.to_json(F.struct("*")).cast("binary").alias("line"))
     .mapInArrow(_pack, "part int, at long, size long, lines binary").write.option("compression", "none").parquet(folder))
    packed = spark.read.parquet(folder)
    parts = sorted(packed.groupBy("part").agg(F.sum("size")).collect())
    starts = zip((part for part, _ in parts), accumulate((size for _, size in parts), initial=0))
    # partitioned and without rows, it leaves no data file in the folder
    spark.range(0).withColumn("key", F.col("id")).write.mode("overwrite").partitionBy("key").json(out)
    name = f"part-00000-{uuid.uuid4()}.json"
    unfinished = hadoop.Path(out, f"_{name}")  # readers pass over such names
    fs.getRawFileSystem().create(unfinished).close()  # without a checksum, which would be that of an empty file
    path = fs.makeQualified(unfinished).toUri().getPath()

    def write(batches):
        for batch in batches:
            with os.fdopen(os.open(path, os.O_WRONLY), "wb") as file:
                for start, size, lines in zip(*(batch.column(c) for c in ("start", "size", "lines"))):
                    file.seek(start.as_py())
                    file.write(pa.decompress(lines.as_buffer(), size.as_py(), "zstd"))
            yield pa.RecordBatch.from_arrays([batch.column("size")], ["size"])

    (packed.join(F.broadcast(spark.createDataFrame(list(starts), "part int, start long")), "part")
     .select((F.col("start") + F.col("at")).alias("start"), "size", "lines")
     .mapInArrow(write, "size long").agg(F.sum("size")).collect())
    if not fs.rename(unfinished, hadoop.Path(out, name)):
        raise OSError(f"{path} could not be given its final name")


def _pack(batches):
    """The lines of each batch, packed, with their place within the partition's text."""
    at = 0
    for batch in batches:
        if batch.num_rows:
            lines = b"\n".join([*batch.column("line").to_pylist(), b""])
            yield pa.RecordBatch.from_arrays(
                [batch.column("part")[:1], pa.array([at]), pa.array([len(lines)]),
                 pa.array([pa.compress(lines, "zstd", asbytes=True)], pa.binary())], ["part", "at", "size", "lines"])
            at += len(lines)
