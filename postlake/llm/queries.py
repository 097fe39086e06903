"""The corpus operators bound to a folder of tables, with production settings.

Every function takes ``(spark, root)``; ``root`` holds ``documents``, ``labels``,
``pages`` and ``embeddings`` as ``<name>.parquet``. Tokenizer vocabularies are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import merge_replay, prefix_tokens
from postlake.llm.collocations import collocations
from postlake.llm.language_id import languages
from postlake.llm.lexicon_fingerprints import fingerprints
from postlake.llm.mixture import mix_sources
from postlake.llm.multi_index import nearest
from postlake.llm.near_copies import near_copy_groups
from postlake.llm.quality import quality_scores
from postlake.llm.repeated_passages import remove_repeats
from postlake.llm.source_audit import source_divergence
from postlake.llm.toxicity import toxicity_scores
from postlake.llm.web_archives import read_archives, write_archives
from postlake.session import fresh_dir
from postlake.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prefix_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 512 tokens."""
    return prefix_tokens.token_counts(
        read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), limit=512)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = merge_replay.encode(read_table(spark, root, "documents"), ranks)
    return merge_replay.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 20-word passages that stand earlier in the corpus."""
    return remove_repeats(read_table(spark, root, "documents"), size=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among documents, and the one document of each group to keep."""
    return near_copy_groups(read_table(spark, root, "documents"), percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def lexicon_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness."""
    return fingerprints(read_table(spark, root, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to a mix in which sources weigh 1, 2, 3, 1, ..."""
    return mix_sources(read_table(spark, root, "documents"), weights=[1, 2, 3], most=3).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    return nearest(read_table(spark, root, "embeddings"), queries="vec_id % 20 = 0", k=20)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives in the shared folder, and list what they hold."""
    folder = fresh_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), folder, least_revisit=0)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    held_out = "crc32(cast(doc_id AS string)) % 4 = 2"
    return toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                           learn_from=f"NOT {held_out}", threshold=0.3).select(
        "doc_id", F.expr(held_out).alias("held_out"), "score", "predicted")


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out."""
    held_out = "crc32(cast(doc_id AS string)) % 3 = 1"
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                          learn_from=f"NOT {held_out}", threshold=0.5).select(
        "doc_id", F.expr(held_out).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out."""
    held_out = "crc32(cast(doc_id AS string)) % 4 = 2"
    return languages(read_table(spark, root, "documents"), learn_from=f"NOT {held_out}").select(
        "doc_id", F.expr(held_out).alias("held_out"), "lang_pred", "score", "trusted")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best collocations of each language among documents."""
    return collocations(read_table(spark, root, "documents"), least=100, top=2000)


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return source_divergence(read_table(spark, root, "documents"), least_docs=10, top=10)
