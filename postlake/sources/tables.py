"""Reading the lake's tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
