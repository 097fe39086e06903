"""From raw documents to token ids: the stages of a training corpus, in order.

Toxic documents go, one document of each group of near copies stays, passages
that stand earlier in the corpus are cut out, sources are mixed to their target
weights, and what is left is encoded. Each stage takes the documents that the
one before it kept, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.merge_replay import encode
from postlake.llm.mixture import mix_sources
from postlake.llm.near_copies import near_copy_groups
from postlake.llm.repeated_passages import remove_repeats
from postlake.llm.toxicity import without_toxic
from postlake.session import fresh_dir
from postlake.sources.tables import read_table


def own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` that no other row has, and as ``given_id`` the one
    they came with. Where ids are missing or repeated, rows are numbered in the
    order of their ids, those without one last, and written to the shared folder,
    so that the numbers stay the same however often they are read."""
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn("given_id", F.col("doc_id"))
    folder = fresh_dir(docs.sparkSession, "rows")
    (docs.withColumn("given_id", F.col("doc_id"))
     .orderBy(F.col("given_id").asc_nulls_last(), F.xxhash64("text"))
     .withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def given_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    """These columns of ``rows``, with the ids they came with."""
    return rows.select(*(F.col("given_id").alias(c) if c == "doc_id" else F.col(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    rows = own_ids(docs)
    copies = near_copy_groups(rows).where("doc_id <> component_id").select("doc_id")
    return given_ids(rows.join(copies, "doc_id", "left_anti"), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus. One that
    loses all its words goes; one that loses none stays as it is."""
    cut = remove_repeats(own_ids(docs), carry=("given_id", "lang", "source"), tidy=False)
    return cut.where("n_removed = 0 OR n_removed < n_words").select(
        F.col("carried.given_id").alias("doc_id"), "text", "carried.lang", "carried.source", F.length("text").cast("long").alias("n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as a mix with source weights 1, 2, 3, 1, ... takes it."""
    rows = own_ids(docs)
    taken = mix_sources(rows, weights=[1, 2, 3]).where("copies > 0").select(
        "doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return given_ids(rows.join(taken, "doc_id"), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document in the mix."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to
    the shared folder, so a lost executor costs at most one stage's work."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
