"""How far the sources of a language differ in the terms that they use.

The share of a term in a source is set against its share in another source, or in
the whole language. Most terms are rare, so very many have the same counts. Those
with the same count in the source and in the language make one cell: the measure
is worked out once a cell, and cells are ranked by it with the number of their
terms. Only the few cells that reach the top ranks are spelled out as terms.

All arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.numbered import LOWER, as_text, numbered_blocks
from postlake.session import shared_dir

#: Shares are given in billionths.
SCALE = 1_000_000_000
#: Words of one block of documents, about, and counts in one table of terms and sources.
BLOCK_WORDS, TABLE_COUNTS = 3_000_000, 2_000_000

# Terms are runs of ASCII letters and of all that is beyond ASCII.
_TERMS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in LOWER)


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare every source of a language with each other one, and list the terms
    that it uses more than the language does.

    ``docs`` needs ``text``, ``lang`` and ``source``; null is read as ''. Other
    columns are ignored, and repeated rows count again. A term is kept for a
    language if at least ``least_docs`` of its documents hold it. With ``V`` kept
    terms, ``N`` of whose occurrences are in a group of documents, a term that
    occurs ``c`` times there has the share ``p = 1 + floor(1e9 (c + 2) / (N + 2 V))``,
    and two shares differ by ``floor((p - q)**2 / (p + q))``.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the item is
    another source of the language and the value the sum over all kept terms; every
    pair is there, also of groups without terms. In part ``term`` it is a term that
    the source has and uses more than the language does, to rank ``top``. Ranks go
    by value, then by item in UTF-8 order. The pairs of a language grow with the
    square of its sources, as does the work for them.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    shared_dir(docs.sparkSession)
    # one shuffle by term serves the counts by source, the choice of terms and their join
    counts = docs.mapInArrow(_count, "lang string, source string, term string, n long, n_docs long").repartition(
        "lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    held = F.sum("n_docs").over(Window.partitionBy("lang", "term"))
    kept = (counts.withColumn("held", held).where(F.col("term").isNull() | (F.col("held") >= least_docs))
            .drop("held", "n_docs").checkpoint())
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    terms = kept.where("term IS NOT NULL")
    wide = terms.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("counts")).checkpoint()
    langs = sizes.groupBy("lang").agg(F.sum("size").alias("lang_size")).join(
        wide.groupBy("lang").agg(F.count("*").alias("v")), "lang", "left").fillna(0, ["v"])
    sizes = sizes.join(langs, "lang").checkpoint()  # a row for each source of a language
    return _pairs(wide, sizes).union(_terms(wide, sizes, top))


def _count(batches):
    """Occurrences of each term in a block by language and source, and the documents
    that hold it; one row without a term for each group."""
    for block in numbered_blocks(batches, ("lang", "source"), lambda text: text.translate(_TERMS).split(), BLOCK_WORDS):
        groups = {key: k for k, key in enumerate(dict.fromkeys(block.keys))}
        width = max(1, len(block.words))
        doc = np.repeat(np.arange(len(block.texts)), [len(text) for text in block.texts])
        in_doc, n = np.unique(doc * width + np.concatenate(block.texts), return_counts=True)
        group = np.array([groups[key] for key in block.keys])
        cells, place = np.unique(group[in_doc // width] * width + in_doc % width, return_inverse=True)
        n_docs = np.bincount(place, minlength=len(cells))
        n = np.bincount(place, n, len(cells)).astype(np.int64)
        lang, source = (pa.array([key[k] for key in groups], pa.string()) for k in (0, 1))
        of = pa.array(cells // width)
        none = pa.array(np.zeros(len(groups), np.int64))
        names = ["lang", "source", "term", "n", "n_docs"]
        yield pa.RecordBatch.from_arrays([lang, source, pa.nulls(len(groups), pa.string()), none, none], names)
        yield pa.RecordBatch.from_arrays(
            [lang.take(of), source.take(of), as_text(block.words).take(pa.array(cells % width)),
             pa.array(n), pa.array(n_docs)], names)


def shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * counts / sizes)`` for counts up to the sizes, by long
    division in steps of a thousand, so that nothing passes 64 bits."""
    whole, rest = np.divmod(counts, sizes)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, sizes)
        whole = whole * 1000 + digit
    return whole + 1


def _pairs(wide: DataFrame, sizes: DataFrame) -> DataFrame:
    """Part ``pair``. The list of sources and their sizes is sent to all executors;
    it is far smaller than the result, which has a row for each two of them."""
    groups: dict[str, dict[str, tuple]] = {}
    for row in sizes.orderBy("lang", "source").toLocalIterator():
        groups.setdefault(row.lang, {})[row.source] = row.size + 2 * row.v
    groups = wide.sparkSession.sparkContext.broadcast(groups)

    def compare(batches):
        sums = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                total = np.array(list(groups.value[lang].values()), np.int64)
                place = {source: k for k, source in enumerate(groups.value[lang])}
                rows, step = np.flatnonzero(langs == lang), max(1, TABLE_COUNTS // len(place))
                for start in range(0, len(rows), step):
                    lists = batch.column("counts").take(pa.array(rows[start:start + step]))
                    flat, lengths = lists.flatten(), np.diff(lists.offsets.to_numpy())
                    table = np.zeros((len(lists), len(place)), np.int64)
                    table[np.repeat(np.arange(len(lists)), lengths),
                          [place[s] for s in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
                    cells, times = np.unique(table, axis=0, return_counts=True)  # terms with the same counts
                    p = shares(cells + 2, total)
                    sum_of = sums.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
                    for k in range(len(place) - 1):
                        one, others = p[:, k:k + 1], p[:, k + 1:]
                        sum_of[k, k + 1:] += ((one - others) ** 2 // (one + others) * times[:, None]).sum(axis=0)
        for lang, sum_of in sums.items():
            names = pa.array(list(groups.value[lang]), pa.string())
            for k, row in enumerate(sum_of + sum_of.T):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(row), pa.string()), names.take(
                    pa.array(np.full(len(row), k))), names, pa.array(row)], ["lang", "source", "item", "value"])

    found = wide.select("lang", "counts").mapInArrow(compare, "lang string, source string, item string, value long")
    sources = sizes.select("lang", "source")
    every = sources.join(sources.withColumnRenamed("source", "item"), "lang").withColumn("value", F.lit(0).cast("long"))
    return _ranked(found.union(every).where("source <> item").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")), "pair")


def _terms(wide: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """Part ``term``: the best ``top`` values of each source's cells hold its best terms."""
    terms = wide.select("lang", "term", "lang_n", F.inline("counts"))
    cell = ["lang", "source", "n", "lang_n"]
    p = _share(F.col("n"), F.col("size") + 2 * F.col("v"))
    q = _share(F.col("lang_n"), F.col("lang_size") + 2 * F.col("v"))
    cells = (terms.groupBy(*cell).agg(F.count("*").alias("times")).join(sizes, ["lang", "source"])
             .withColumns({"p": p, "q": q}).where("p > q")
             .withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("times").alias("times"))
              .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
              .withColumn("better", F.sum("times").over(by_value) - F.col("times")).where(F.col("better") < top))
    best = cells.join(values.select("lang", "source", "value"), ["lang", "source", "value"]).select(*cell, "value")
    return _ranked(terms.join(best, cell).withColumnRenamed("term", "item"), "term", top)


def _share(count: Column, size: Column) -> Column:
    wide = "decimal(38,0)"
    return F.call_function("div", (count + 2).cast(wide) * F.lit(SCALE), size.cast(wide)) + 1


def _ranked(rows: DataFrame, part: str, top: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
