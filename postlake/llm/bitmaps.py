"""A fixed-size set of hashed cells that every executor can hold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAGE = 1 << 15  # cells in one page of Spark's bitmap functions


def share_cells(cells: DataFrame, bits: int) -> Broadcast:
    """Broadcast which of ``2 ** bits`` cells occur in the column ``cell``.

    The bitmap takes ``2 ** bits / 8`` bytes however large the input is; its
    pages are built on the executors.
    """
    pages = (cells.groupBy(F.shiftright("cell", 15).alias("page"))
             .agg(F.bitmap_construct_agg(F.col("cell") % _PAGE).alias("bits")))
    bitmap = np.zeros((max(1, (1 << bits) // _PAGE), _PAGE // 8), np.uint8)
    for page, part in pages.toLocalIterator():
        bitmap[page] = np.frombuffer(part, np.uint8)
    return cells.sparkSession.sparkContext.broadcast(bitmap.ravel())


def share_full_cells(places: DataFrame, least: int, bits: int) -> Broadcast:
    """Broadcast which of ``2 ** bits`` cells are named ``least`` times or more.

    ``places`` has rows as from ``cell_pages``. Each page of cells is summed up as its rows
    come, never gathered, so a task holds the counts of one page.
    """
    def add_up(batches):
        held, counts = None, np.zeros(_CELLS, np.int64)
        for batch in batches:
            for page, cells in zip(batch.column("page").to_pylist(), batch.column("cells").to_pylist()):
                if page != held:
                    if held is not None:
                        yield _full(held, counts, least)
                    held, counts = page, np.zeros(_CELLS, np.int64)
                np.add.at(counts, np.frombuffer(cells, np.uint16), 1)
        if held is not None:
            yield _full(held, counts, least)

    pages = places.repartition("page").sortWithinPartitions("page").mapInArrow(add_up, "page int, bits binary")
    bitmap = np.zeros((max(1, (1 << bits) // _CELLS), _CELLS // 8), np.uint8)
    for page, part in pages.collect():  # as large as the bitmap
        bitmap[page] = np.frombuffer(part, np.uint8)
    return places.sparkSession.sparkContext.broadcast(bitmap.ravel())


_CELLS = 1 << 16  # cells in one page of counts, so that a place in it takes two bytes


def _full(page: int, counts: np.ndarray, least: int) -> pa.RecordBatch:
    bits = np.packbits(counts >= least, bitorder="little").tobytes()
    return pa.RecordBatch.from_arrays([pa.array([page], pa.int32()), pa.array([bits], pa.binary())], ["page", "bits"])


def cell_pages(cells: np.ndarray) -> pa.RecordBatch:
    """Named cells, repeats kept, as rows of ``page`` and ``cells``."""
    cells = np.sort(cells)
    pages, start = np.unique(cells >> 16, return_index=True)
    parts = np.split(cells.astype(np.uint16), start[1:])
    return pa.RecordBatch.from_arrays([pa.array(pages.astype(np.int32)), pa.array(
        [part.tobytes() for part in parts[:len(pages)]], pa.binary())], ["page", "cells"])


def has_cells(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """For each cell whether it is in the set."""
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
