"""Removing passages that already stand earlier in the corpus.

A passage is a window of consecutive words. Nearly all windows occur once, and
shuffling them all only to find that out would cost many times the corpus. So a
count-min sketch comes first: each partition counts hashed cells, the counts
are added up, and as different windows may share a cell but equal ones always
do, a cell's count is never below the true count of a window. Only windows
whose cell was counted twice or more go on to exact grouping; none is lost.

Neighbouring windows of a text need not be counted one by one: each is counted
through its anchor, the short run of words inside it with the least hash. Equal
windows have equal anchors at different places, so the bound still holds, and
about one anchor serves five windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlake.llm.bitmaps import has_cells, share_cells
from postlake.llm.words import mix, run_hashes, slide, word_blocks, word_hashes

#: Words that one block of documents holds, about; it bounds a task's memory.
BLOCK_WORDS = 400_000


class Windows:
    """The windows of a block of documents, in the order of their ids.

    ``keys`` are hashes of the windows' words, ``row`` and ``start`` tell where
    they start, and ``anchors`` hold each window's anchor.
    """

    def __init__(self, texts: list[list[bytes]], size: int):
        self.anchor = max(1, size // 2)
        lengths = np.array([len(words) for words in texts], np.int64)
        words = word_hashes(texts)
        row = np.repeat(np.arange(len(texts)), lengths)
        start = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.runs = run_hashes(words, self.anchor)
        count = max(0, len(words) - size + 1)
        self.inside = start[:count] + size <= lengths[row[:count]]  # of one document
        self.keys = run_hashes(words, size)[self.inside]
        self.row, self.start = row[:count][self.inside], start[:count][self.inside]
        self.span = size - self.anchor + 1
        self.least = slide(np.minimum, self.runs, self.span)
        self.anchors = self.least[self.inside]

    def anchor_places(self) -> np.ndarray:
        """The anchors, one for each place that is the anchor of some window."""
        if not self.inside.any():  # fewer words than a window
            return self.runs[:0]
        least = np.pad(np.where(self.inside, self.least, np.uint64(0)), self.span - 1)
        return self.runs[slide(np.maximum, least, self.span) == self.runs]


def remove_repeats(docs: DataFrame, size: int = 20, sketch_bits: int = 28,
                   carry: tuple[str, ...] = (), tidy: bool = True) -> DataFrame:
    """Take out of each text every word that lies in a window of ``size`` words
    whose words also start earlier: in a document with a smaller ``doc_id``, or
    earlier in the same one. Windows are judged on the texts as they came.

    ``docs`` needs an integer ``doc_id`` and ``text``. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that
    stay, joined by single spaces; without ``tidy``, a text that loses nothing
    stays as it came. Columns named in ``carry`` come along inside ``carried``. A
    null or blank text has no words and comes back empty. Texts shorter than a
    window keep all words. Rows that repeat a ``doc_id`` are read as one
    document written twice: neither is earlier, so both keep their first use.

    The sketch takes ``2 ** sketch_bits / 8`` bytes on every executor whatever
    the size of the corpus. When it fills up, more windows are grouped than need
    be, and the result stays the same.
    """
    whole, docs = docs, docs.select("doc_id", "text")
    sketch = _sketch(docs, size, sketch_bits)
    found = _estimated_repeats(docs, sketch, size, sketch_bits)
    by_words = Window.partitionBy("known", "key").orderBy("doc_id", "start")
    cuts = (found.withColumn("place", F.rank().over(by_words))
            .where("known OR place > 1")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("cuts")))
    whole = whole.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    return _cut(whole.join(cuts, "doc_id", "left"), size, tidy)


def _sketch(docs: DataFrame, size: int, bits: int) -> Broadcast:
    """The cells that anchors were counted in more than once."""
    def count(batches):
        for texts, _ in word_blocks(batches, BLOCK_WORDS):
            cells, n = np.unique(mix(Windows(texts, size).anchor_places(), bits), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    counts = docs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return share_cells(counts.where("n > 1"), bits)


def _estimated_repeats(docs: DataFrame, sketch: Broadcast, size: int, bits: int) -> DataFrame:
    """Windows that may occur more than once. Of equal ones in a block only the
    first is left to compare with other blocks; the later are ``known`` repeats.
    So a passage that stands in a third of all documents gives one row a block."""
    def find(batches):
        for texts, ids in word_blocks(batches, BLOCK_WORDS):
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            all_windows = Windows([texts[k] for k in order], size)
            keep = np.flatnonzero(has_cells(sketch.value, mix(all_windows.anchors, bits)))
            keep = keep[np.argsort(all_windows.keys[keep], kind="stable")]
            keys, start = all_windows.keys[keep], all_windows.start[keep]
            doc = ids[all_windows.row[keep]]
            first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
            lead = np.flatnonzero(first)[np.cumsum(first) - 1] if len(keys) else keep
            later = (doc != doc[lead]) | (start != start[lead])
            yield _rows(keys[first], doc[first], start[first], np.ones(first.sum(), np.int64), False)
            # runs of later windows that follow each other become one row
            at = np.lexsort((start[later], doc[later]))
            doc, start = doc[later][at], start[later][at]
            new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])[:len(doc)]
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(doc))[:len(heads)] - 1
            yield _rows(doc[heads].astype(np.uint64) * np.uint64(31) + start[heads].astype(np.uint64),
                        doc[heads], start[heads], start[tails] - start[heads] + 1, True)

    return docs.where("doc_id IS NOT NULL").mapInArrow(
        find, "key long, doc_id long, start int, windows int, known boolean")


def _rows(key, doc, start, windows, known: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)),
         pa.array(windows.astype(np.int32)), pa.array(np.full(len(key), known))],
        ["key", "doc_id", "start", "windows", "known"])


def _cut(docs: DataFrame, size: int, tidy: bool) -> DataFrame:
    def cut(batches):
        for batch in batches:
            n_words, n_removed, texts = [], [], []
            for text, cuts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("cuts")):
                words = (text or b"").split()
                n_words.append(len(words))
                if cuts.is_valid:
                    start, windows = (part.to_numpy() for part in cuts.values.flatten())
                    edges = np.bincount(start, minlength=len(words) + 1)
                    ends = np.minimum(start + windows + size - 1, len(edges) - 1)
                    edges = edges - np.bincount(ends, minlength=len(edges))
                    words = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words) if tidy or n_removed[-1] else text or b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string()), batch.column("carried")],
                ["doc_id", "n_words", "n_removed", "text", "carried"])

    return docs.select("doc_id", "text", "cuts", "carried").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string, "
             f"carried {docs.schema['carried'].dataType.simpleString()}")
