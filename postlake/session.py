"""Session helpers: the shared working folder and settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or stage a lake write under it. On a cluster
    it must be configured; in a local session with none set, a private folder
    is created and registered so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="postlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder (not yet created)."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over as many partitions as the setting
    ``spark.postlake.input.partitions`` names; as it was scanned where that is unset.

    Set it only for inputs in a few files that cannot be split (one large row
    group), as it costs a shuffle of the whole input.
    """
    partitions = df.sparkSession.conf.get("spark.postlake.input.partitions", None)
    return df.repartition(int(partitions)) if partitions else df
