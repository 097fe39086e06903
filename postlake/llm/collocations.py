"""Phrases whose words belong together, mined by counting pairs in tiles.

Phrases of two words are pairs of words; phrases of three are pairs of a frequent
phrase of two and a word, and so on. So one way of counting pairs serves every
length. Within a block of text words are numbered by frequency, and the plane of all
pairs of numbers is cut into tiles. Nearly all text falls in the tile of the most
frequent numbers, which is counted directly in an array with a place for each pair;
the thinly filled rest is a sorted list of pairs with their counts. Pairs that go on
to the next length are ranked anew and take the place of the first word.

Numbers hold within a block only; between blocks phrases are added up by their text,
so counts are exact. A phrase can only be frequent if the two phrases inside it, one
word shorter, are frequent: each length looks up those of the last one in a bitmap of
fixed size, which may let a few more through but loses none. What is left is still much,
and most of it is rare: phrases are first counted by hashed cells, in two bytes each, and
only those whose cell is full enough go on to be counted by their text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.bitmaps import cell_pages, has_cells, share_cells, share_full_cells
from postlake.llm.numbered import LOWER, as_text, numbered_blocks
from postlake.llm.words import mix, run_hashes
from postlake.session import fresh_dir, shared_dir

#: Words in the longest phrase.
LONGEST = 5
#: Words of one block of text, about.
BLOCK_WORDS = 1_000_000
#: Numbers along one side of the tile that is counted directly.
TILE = 1024
FILTER_BITS = 27
#: Phrases handed on at once.
BATCH_ROWS = 20_000

_BREAK = b"\xff"  # no byte of UTF-8
_packer = pa.Codec("zstd", 1)
_PIECES = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in LOWER)


def split_pieces(text: bytes) -> list[bytes]:
    """The words of a text, with a break in front of it and for each sign that ends a piece."""
    return (_BREAK + text.translate(_PIECES)).replace(_BREAK, b" \xff ").split()


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together far more
    often than by chance.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``); other columns are ignored,
    and repeated rows count again. A-Z are turned into a-z, line breaks and ``.,;:!?``
    end a piece, and words are what stands between spaces and tabs. ``n`` is the number
    of words of a language. Phrases have two to five words of one piece and occur
    ``a >= least`` times, overlaps included. Cut in two, with the first part occurring
    ``l`` times and the second ``r`` times, a phrase scores ``floor(1000 a n / (l r))``;
    of its cuts the lowest score counts, and the first of equal ones. A phrase is left
    out if a longer one around it is as frequent.

    Returns ``lang, rank, phrase, a, l, r, n, score``, by falling score and ``a``, then
    by phrase in UTF-8 order. Texts without words add nothing.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    folder = fresh_dir(spark, "word-numbers")
    # numbers are packed block by block, and the file isn't, so that the usual limit on a
    # task's input bounds what it holds
    (docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
     .mapInArrow(_number, "lang string, words array<string>, counts array<long>, n int, numbers binary")
     .write.option("compression", "none").parquet(folder))
    blocks = spark.read.parquet(folder)
    words = (blocks.select("lang", F.inline(F.arrays_zip("words", "counts"))).groupBy("lang", "words")
             .agg(F.sum("counts").alias("f")).toDF("lang", "phrase", "f"))
    words = words.withColumn("k", F.lit(1)).where((F.col("f") >= least) | F.col("phrase").isNull()).checkpoint()
    totals = words.where("phrase IS NULL").select("lang", F.col("f").alias("n"))
    levels = [words.where("phrase IS NOT NULL")]
    for k in range(2, LONGEST + 1):
        shorter = share_cells(_cells(levels[-1], k - 1), FILTER_BITS)
        full = share_full_cells(_phrase_cells(blocks, shorter, k), least, FILTER_BITS)
        levels.append(_count(blocks, shorter, full, k).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
                      .where(F.col("f") >= least).withColumn("k", F.lit(k)).checkpoint())
        shorter.destroy()
        full.destroy()
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.unionByName(level)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(_maximal(frequent), frequent, totals).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _number(batches):
    """Blocks of one language: the words by falling frequency, how often each occurs,
    and the text as ``n`` numbers, packed, -1 for a break. The null word counts all words."""
    for block in numbered_blocks(batches, ("lang",), split_pieces, BLOCK_WORDS):
        langs = np.array([lang for lang, in block.keys], object)
        for lang in dict.fromkeys(langs):
            text = np.concatenate([block.texts[k] for k in np.flatnonzero(langs == lang)])
            counts = np.bincount(text, minlength=len(block.words))
            counts[block.words.index(_BREAK)] = 0
            order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
            rank = np.full(len(counts), -1, np.int32)
            rank[order] = np.arange(len(order))
            names = [block.words[k] for k in order]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang], pa.string()), _one_list(pa.concat_arrays([as_text(names), pa.nulls(1, pa.string())])),
                 _one_list(pa.array(np.append(counts[order], counts.sum()))), pa.array([len(text)], pa.int32()),
                 pa.array([_packer.compress(rank[text].tobytes(), asbytes=True)], pa.binary())], ["lang", "words", "counts", "n", "numbers"])


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _word_hashes(words: list[str], lang: str) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def _cells(phrases: DataFrame, k: int) -> DataFrame:
    """Where phrases of ``k`` words stand in the bitmap."""
    def place(batches):
        for batch in batches:
            cells = [run_hashes(_word_hashes(phrase.split(" "), lang), k)
                     for lang, phrase in zip(*(batch.column(c).to_pylist() for c in ("lang", "phrase")))]
            yield pa.RecordBatch.from_arrays([pa.array(mix(np.concatenate(cells), FILTER_BITS))], ["cell"])

    return phrases.select("lang", "phrase").mapInArrow(place, "cell long")


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two lists of numbers, and how often each occurs."""
    common = (first < TILE) & (second < TILE)
    tile = np.bincount(first[common] * TILE + second[common], minlength=TILE * TILE)
    full = np.flatnonzero(tile)
    rest, n = np.unique(first[~common] << 32 | second[~common], return_counts=True)
    return (np.concatenate([full // TILE, rest >> 32]), np.concatenate([full % TILE, rest & 0xFFFFFFFF]),
            np.concatenate([tile[full], n]))


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Each pair's rank by frequency, and so the number that stands for it from now on."""
    _, place, n = np.unique(first << 32 | second, return_inverse=True, return_counts=True)
    rank = np.empty(len(n), np.int64)
    rank[np.argsort(-n, kind="stable")] = np.arange(len(n))
    return rank[place]


@dataclass
class Phrases:
    """The phrases of ``k`` words in a block whose parts, one word shorter, may both be
    frequent: where they start in ``text``, and their cells."""
    lang: str
    words: pa.Array
    text: np.ndarray
    start: np.ndarray
    cells: np.ndarray

    @classmethod
    def of_blocks(cls, batches, shorter: np.ndarray, k: int):
        """One for each block; ``shorter`` is the bitmap of frequent phrases of ``k - 1`` words."""
        for batch in batches:
            for row in range(batch.num_rows):
                lang, words = batch.column("lang")[row].as_py(), batch.column("words")[row].values[:-1]
                packed, n = batch.column("numbers")[row].as_buffer(), batch.column("n")[row].as_py()
                text = np.frombuffer(_packer.decompress(packed, n * 4), np.int32).astype(np.int64)
                hashes = np.append(_word_hashes(words.to_pylist(), lang), np.uint64(0))[text]  # the last is for breaks
                usable = has_cells(shorter, mix(run_hashes(hashes, k - 1), FILTER_BITS))
                for offset in range(k - 1):
                    usable &= text[offset:len(text) - k + 2 + offset] >= 0
                start = np.flatnonzero(usable[:-1] & usable[1:])
                yield cls(lang, words, text, start, mix(run_hashes(hashes, k)[start], FILTER_BITS))


def _phrase_cells(blocks: DataFrame, shorter: Broadcast, k: int) -> DataFrame:
    """The cells of all phrases of ``k`` words that may be frequent."""
    def name(batches):
        for phrases in Phrases.of_blocks(batches, shorter.value, k):
            yield cell_pages(phrases.cells)

    return blocks.select("lang", "words", "n", "numbers").mapInArrow(name, "page int, cells binary")


def _count(blocks: DataFrame, shorter: Broadcast, full: Broadcast, k: int) -> DataFrame:
    """How often phrases of ``k`` words occur in each block, where both phrases inside
    that are one word shorter are in the bitmap ``shorter``, and its cell is in ``full``."""
    def count(batches):
        for phrases in Phrases.of_blocks(batches, shorter.value, k):
            text, start = phrases.text, phrases.start[has_cells(full.value, phrases.cells)]
            first, parts = text[start], [text[start]]
            for offset in range(1, k - 1):
                parts.append(text[start + offset])
                first = _ranks(first, parts[-1])
            a, b, n = count_pairs(first, text[start + k - 1])
            example = np.zeros(first.max(initial=-1) + 1, np.int64)
            example[first] = np.arange(len(first))
            columns = [phrases.words.take(pa.array(part[example[a]])) for part in parts] + [phrases.words.take(pa.array(b))]
            for at in range(0, len(n), BATCH_ROWS):
                some = [column[at:at + BATCH_ROWS] for column in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([phrases.lang] * len(some[0]), pa.string()), pc.binary_join_element_wise(*some, " "),
                     pa.array(n[at:at + BATCH_ROWS])], ["lang", "phrase", "f"])

    return blocks.select("lang", "words", "n", "numbers").mapInArrow(count, "lang string, phrase string, f long")


def _parts(phrase: Column, k: Column) -> Column:
    """All runs of two or more words inside a phrase of ``k`` words, without itself."""
    words = F.split(phrase, " ")
    runs = F.transform(F.sequence(F.lit(2), k - 1), lambda size: F.transform(
        F.sequence(F.lit(1), k - size + 1), lambda start: F.array_join(F.slice(words, start, size), " ")))
    return F.explode(F.flatten(runs))


def _maximal(frequent: DataFrame) -> DataFrame:
    """Phrases that no longer one around them matches in frequency."""
    inside = (frequent.where("k > 2").select("lang", _parts(F.col("phrase"), F.col("k")).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("around")))
    return frequent.where("k > 1").join(inside, ["lang", "phrase"], "left").where(
        "around IS NULL OR around < f").drop("around")


def _scored(phrases: DataFrame, frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """The lowest score over all cuts. Both parts of a frequent phrase are frequent.
    ``totals`` has a row for each language."""
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("k") - 1))
    cuts = phrases.select("lang", "phrase", "k", F.col("f").alias("a"), cut.alias("cut")).withColumns({
        "left": F.array_join(F.slice(words, 1, F.col("cut")), " "),
        "right": F.array_join(F.slice(words, F.col("cut") + 1, F.col("k") - F.col("cut")), " ")})
    part = frequent.select("lang", "phrase", "f")
    wide = lambda name: F.col(name).cast("decimal(38,0)")
    score = F.call_function("div", wide("a") * wide("n") * F.lit(1000), wide("l") * wide("r"))
    return (cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
            .join(F.broadcast(totals), "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
            .select("lang", "phrase", "a", "n", "lowest.l", "lowest.r", "lowest.score"))
