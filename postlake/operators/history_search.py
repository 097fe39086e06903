"""Searching the whole history of posts through an inverted index.

The index is built once for many searches and lies in a folder of its own:

* ``documents``: every distinct (id, text), numbered in the order of id and text
* ``postings``: for each word the documents that hold it, how often, and their length
* ``words``: how many documents hold each word
* ``corpus``: number of documents and of their words

Postings and words are spread over folders by a hash of the word. A search reads
only the folders of its own words; texts are read for the best documents alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.text import words

#: Folders that the words are spread over.
BUCKETS = 64
#: Words, or matches of searches, that one task sorts at most, roughly.
PER_TASK = 1_000_000
#: Weight of repeated words, and of a document's length, in a score.
REPEATS, LENGTH = 1.2, 0.75


# Columns of each table; folders of an empty index hold no file to read them from.
TABLES = {
    "documents": "doc bigint, id string, text string, words array<string>",
    "postings": "word string, doc bigint, length int, times bigint, bucket int",
    "words": "word string, n_docs bigint, bucket int",
    "corpus": "n bigint, length bigint",
}


def _bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def _tasks(rows: int) -> int:
    return 1 + rows // PER_TASK


def read_index(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(f"{folder}/{table}")


def build_index(posts: DataFrame, folder: str) -> None:
    """Index every distinct ``(id, text)`` of ``posts`` under ``folder``.

    Null texts are left out; a text without words is a document that no search
    finds. An index that is there already is replaced.
    """
    spark = posts.sparkSession
    texts = posts.where("text IS NOT NULL").select("id", "text").distinct()
    # sorted before they are numbered, so that numbers break ties by id and text
    (texts.orderBy("id", "text").select(F.monotonically_increasing_id().alias("doc"), "id", "text", words("text").alias("words"))
     .write.mode("overwrite").parquet(f"{folder}/documents"))
    documents = read_index(spark, folder, "documents").select("doc", F.size("words").alias("length"), "words")
    documents.agg(F.count("*").alias("n"), F.sum("length").alias("length")).write.mode("overwrite").parquet(
        f"{folder}/corpus")
    held = documents.select("doc", "length", F.explode("words").alias("word")).withColumn("bucket", _bucket("word"))
    # the range keeps a word of very many documents out of a single task
    n_words = read_index(spark, folder, "corpus").first().length or 0
    (held.repartitionByRange(_tasks(n_words), "bucket", "word", "doc").groupBy("bucket", "word", "doc", "length")
     .agg(F.count("*").alias("times")).sortWithinPartitions("bucket", "word", "doc")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/postings"))
    (read_index(spark, folder, "postings").groupBy("bucket", "word").agg(F.count("*").alias("n_docs"))
     .repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/words"))


def search_index(spark: SparkSession, folder: str, searches: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of an index for every search, best first.

    ``searches`` needs ``query_id`` and ``query``. A document matches if it holds a
    word of the query. Each such word scores the more, the rarer it is, the more
    often it occurs in the document and the shorter the document is (BM25); scores
    have nine decimals. Ties go to the smaller id, then text. Returns ``query_id,
    rank, id, text, score``; a search without matches gives no row. Searches for the
    same words are answered once, for the one of them with the least id.
    """
    same_words = Window.partitionBy("words")
    askers = searches.select("query_id", F.array_sort(F.array_distinct(words("query"))).alias("words")).withColumn(
        "asker", F.min("query_id").over(same_words))
    asked = askers.where("query_id = asker").select("asker", F.explode("words").alias("word")).distinct().withColumn(
        "bucket", _bucket("word"))
    buckets = [row.bucket for row in asked.select("bucket").distinct().collect()]  # at most BUCKETS numbers
    table = lambda name: read_index(spark, folder, name)
    if table("corpus").where("n > 0").isEmpty() or not buckets:
        return searches.where("false").select("query_id", F.lit(0).alias("rank"), F.lit("").alias("id"), F.lit("").alias("text"),
                                              F.lit(0.0).alias("score"))
    n, length = table("corpus").first()
    known = table("words").where(F.col("bucket").isin(buckets))
    rarity = F.log(1 + (n - F.col("n_docs") + 0.5) / (F.col("n_docs") + 0.5))
    asked = asked.join(known, ["bucket", "word"]).select("asker", "bucket", "word", "n_docs", rarity.alias("rarity"))
    matches = asked.agg(F.sum("n_docs")).first()[0] or 0
    long = 1 - LENGTH + LENGTH * F.col("length") / (length / n)
    score = F.col("rarity") * F.col("times") * (REPEATS + 1) / (F.col("times") + REPEATS * long)
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "doc")
    found = (table("postings").where(F.col("bucket").isin(buckets)).join(asked, ["bucket", "word"])
             .select("asker", "doc", score.alias("score")).repartition(_tasks(matches), "doc")
             .groupBy("asker", "doc").agg(F.round(F.sum("score"), 9).alias("score"))
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    return (found.join(table("documents").select("doc", "id", "text"), "doc")
            .join(askers.select("query_id", "asker").distinct(), "asker").select("query_id", "rank", "id", "text", "score"))


# ---------------------------------------------------------------------------
# DuckDB statement of the same result: it scores every text for every search.
_WORDS = "regexp_extract_all(lower(nfc_normalize({})), '[\\pL\\pM\\p{{Nd}}]+')"
HISTORY_SEARCH_SQL = f"""
WITH d AS (SELECT id, text, {_WORDS.format("text")} AS words FROM posts WHERE text IS NOT NULL GROUP BY id, text),
s AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM d),
p AS (SELECT id, text, word, count(*) AS tf, any_value(length) AS length
      FROM (SELECT id, text, len(words) AS length, unnest(words) AS word FROM d) GROUP BY id, text, word),
f AS (SELECT word, count(*) AS df FROM p GROUP BY word),
q AS (SELECT DISTINCT query_id, unnest({_WORDS.format("query")}) AS word FROM search_queries),
r AS (SELECT query_id, id, text, round(sum(
        ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean))), 9) AS score
      FROM q JOIN p USING (word) JOIN f USING (word), s GROUP BY query_id, id, text)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id, text) AS INTEGER) AS rank,
       id, text, score FROM r QUALIFY rank <= 10"""
