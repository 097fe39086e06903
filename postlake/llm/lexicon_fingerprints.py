"""Fingerprints that survive edits, after the I-Match scheme, in built-in functions only.

Very common words say nothing about a text and very rare ones are the first to
change, so only words within a band of document frequency count: the lexicon.
The distinct lexicon words of a text, sorted and hashed, name its content. One
hash breaks with any change of those words; so the text is also hashed under
many random subsets of the lexicon, and the share of subsets that two texts
agree on tells how alike they are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Words are counted in this many hashed cells, so the lexicon has a fixed size.
CELL_BITS = 18
#: Random subsets of the lexicon.
SUBSETS = 32
#: Documents in one run of neighbours, about, and the most runs.
RUN_DOCS, MOST_RUNS = 256, 1 << 16


def word_cells(text: Column) -> Column:
    """The distinct words of a text, without regard to case, as hashed cells."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w).bitwiseAND((1 << CELL_BITS) - 1)))


def lexicon(docs: DataFrame, least: float, most: float) -> Column:
    """A bit for each cell: whether a share of all documents between ``least``
    and ``most`` has a word of it. Counts cover every document."""
    total = docs.count()
    cells = (docs.select(F.explode(word_cells(F.col("text"))).alias("cell"))
             .groupBy("cell").count().where(F.col("count").between(least * total, most * total)))
    bits = np.zeros(1 << CELL_BITS, np.uint8)
    bits[[row.cell for row in cells.select("cell").collect()]] = 1  # at most 2 ** CELL_BITS rows
    return F.lit(np.packbits(bits, bitorder="little").view(np.int64))


def fingerprint(text: Column, bits: Column) -> Column:
    """One hash for each random subset of the lexicon; null where a text has none
    of its words. The more lexicon words a text has, the sparser its subsets, so
    that each holds about one of them. A text without lexicon words is known by
    all its words, and one without any words, or with none in any subset, by its
    characters."""
    word = lambda c: F.get(bits, F.shiftright(c, 6).cast("int"))
    known = _let(word_cells(text), lambda cells: _let(
        F.filter(cells, lambda c: F.getbit(word(c), c.bitwiseAND(63).cast("int")) == 1),
        lambda found: F.sort_array(F.when(F.size(found) > 0, found).otherwise(cells))))
    parts = lambda words: F.pow(F.lit(2), F.ceil(F.log2(F.size(words)))).cast("long")
    hashes = _let(_let(known, lambda words: F.struct(words.alias("known"), parts(words).alias("parts"))),
                  lambda t: F.when(F.size(t["known"]) > 0, F.transform(
                      F.sequence(F.lit(1), F.lit(SUBSETS)), lambda r: _hash(
                          F.filter(t["known"], lambda c: F.pmod(F.xxhash64(c, r), t["parts"]) == 0)))))
    return _let(hashes, lambda h: F.when(F.exists(h, lambda x: x.isNotNull()), h).otherwise(
        F.array_repeat(F.xxhash64(text), SUBSETS)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _hash(words: Column) -> Column:
    return _let(words, lambda w: F.when(F.size(w) > 0, F.xxhash64(w)))


def likeness(a: Column, b: Column) -> Column:
    """The share of subsets with words in which two fingerprints agree, 0 to 1.
    Subsets without words say nothing, so fingerprints of only such aren't alike."""
    pairs = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).when(x.isNotNull() | y.isNotNull(), 0))
    share = _let(F.filter(pairs, lambda p: p.isNotNull()), lambda used: F.try_divide(
        F.size(F.filter(used, lambda p: p == 1)), F.size(used)))
    return F.coalesce(share, F.lit(0.0))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the document with the next ``doc_id``;
    after the last comes the first.

    Ids are cut into runs of neighbours, so no task sees them all. The first
    text of each run also goes to the run before it.
    """
    low, high, total = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    if not total:
        return docs.withColumn("next_text", F.col("text"))
    runs = min(MOST_RUNS, total // RUN_DOCS + 1)
    width = (high - low) // runs + 1
    docs = docs.withColumn("run", F.floor((F.col("doc_id") - low) / width))
    heads = docs.groupBy("run").agg(F.min("doc_id").alias("doc_id"))  # at most MOST_RUNS rows
    in_order = Window.orderBy("run")
    before = heads.select("doc_id", F.coalesce(
        F.lag("run").over(in_order), F.max("run").over(Window.partitionBy())).alias("before"))
    guests = (docs.join(F.broadcast(before), "doc_id").groupBy("before").agg(F.min("text").alias("text"))
              .select(F.lit(None).cast("long").alias("doc_id"), "text", F.col("before").alias("run")))
    neighbours = Window.partitionBy("run").orderBy(F.col("doc_id").asc_nulls_last(), "text")
    return (docs.unionByName(guests).withColumn("next_text", F.lead("text").over(neighbours))
            .where("doc_id IS NOT NULL").drop("run"))


def fingerprints(docs: DataFrame, least: float = 0.005, most: float = 0.2) -> DataFrame:
    """Fingerprint every whole text, and measure how well fingerprints hold under
    a heavy edit: the second half replaced by the start of the next document.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_chars``, ``edited``
    (the edited text), ``fingerprint`` and ``edited_fingerprint`` (hex, a dot
    after each subset's hash), ``near_edited`` and ``near_next``, the likeness
    of the text's fingerprint to those of its edit and of the next document. A
    null text counts as empty. Equal texts have equal fingerprints. Rows that
    repeat a ``doc_id`` follow each other in the order of their texts.
    """
    docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    bits = lexicon(docs, least, most)
    half = F.floor(F.length("text") / 2).cast("int")
    texts = with_next_text(docs).withColumn("edited", F.concat(
        F.left("text", F.length("text") - half), F.left("next_text", half)))
    prints = texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "edited",
        *(fingerprint(F.col(c), bits).alias(f"{c}_print") for c in ("text", "edited", "next_text")))
    as_text = lambda c: F.array_join(F.transform(c, lambda h: F.concat(F.coalesce(F.hex(h), F.lit("")), F.lit("."))), "")
    return prints.select(
        "doc_id", "n_chars", "edited", as_text("text_print").alias("fingerprint"),
        as_text("edited_print").alias("edited_fingerprint"),
        likeness(F.col("text_print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("text_print"), F.col("next_text_print")).alias("near_next"))
