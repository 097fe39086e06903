"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves, each quantised with its own small codebook, so
every pair of centroids is a cell: 16 and 16 centroids give 256 cells. A query
ranks the centroids of each half by their inner product with its own half and
walks the pairs by their sum, best first, with a heap, until it has met a set
share of all vectors. Those are compared exactly.

How large that share must be depends on the data, a few hundredths where vectors
cluster and most of them where they don't. It is measured on the sample that the
codebooks are fitted on, for a wanted recall.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CENTROIDS = 16
#: Vectors that the codebooks are fitted on and the share is measured with.
SAMPLE = 10_000
SAMPLE_QUERIES = 200
#: Queries whose best matches a task holds before it passes them on.
HELD_QUERIES = 50_000


class MultiIndex:
    """Codebooks of both halves, the size of each cell and the share to walk."""

    def __init__(self, sample: np.ndarray, k: int, recall: float):
        self.half = max(1, sample.shape[1] // 2)
        self.books = [_codebook(part) for part in self._halves(sample)]
        self.sizes = np.bincount(self.cells(sample), minlength=CENTROIDS ** 2)
        self.share = self._measure(sample, k, recall)

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (_nearest(part, book) for part, book in zip(self._halves(vectors), self.books))
        return first * CENTROIDS + second

    def walk(self, query: np.ndarray, least: float) -> list[int]:
        """Cells by summed inner product until they hold ``least`` vectors."""
        parts = [book @ part[0] for part, book in zip(self._halves(query[None]), self.books)]
        first, second = (np.argsort(-part, kind="stable") for part in parts)
        a, b = parts[0][first], parts[1][second]
        due, seen, cells, met = [(-(a[0] + b[0]), 0, 0)], {(0, 0)}, [], 0
        while due and met < least:
            _, i, j = heappop(due)
            cell = int(first[i] * CENTROIDS + second[j])
            if self.sizes[cell]:
                cells.append(cell)
                met += self.sizes[cell]
            for i, j in ((i + 1, j), (i, j + 1)):
                if i < CENTROIDS and j < CENTROIDS and (i, j) not in seen:
                    seen.add((i, j))
                    heappush(due, (-(a[i] + b[j]), i, j))
        return cells

    def _measure(self, sample: np.ndarray, k: int, recall: float) -> float:
        """The share of the sample to walk so that ``recall`` of the true neighbours are met."""
        cells, needed = self.cells(sample), []
        for row in range(0, len(sample), len(sample) // SAMPLE_QUERIES + 1):
            scores = sample @ sample[row]
            scores[row] = -np.inf
            order = self.walk(sample[row], len(sample))
            met = np.zeros(CENTROIDS ** 2)
            met[order] = np.cumsum(self.sizes[order])
            needed.extend(met[cells[np.argsort(-scores)[:k]]])
        return float(np.quantile(needed, recall)) / len(sample)


def _codebook(vectors: np.ndarray, rounds: int = 15) -> np.ndarray:
    """k-means centroids; where there are fewer vectors, some repeat."""
    book = vectors[np.linspace(0, len(vectors) - 1, CENTROIDS).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(vectors, book)
        book = np.array([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else book[c]
                         for c in range(CENTROIDS)])
    return book


def _nearest(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ book.T - (book ** 2).sum(axis=1) / 2, axis=1)


def nearest(vectors: DataFrame, queries: str, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` needs an integer ``vec_id`` and ``embedding``, an array of
    numbers; other columns are ignored. ``queries`` is an SQL condition on
    ``vec_id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, in double precision; ties go to the smaller ``vec_id``. A query
    is never its own match; with fewer other vectors, all are returned.

    Vectors that are null, all zero, or hold null, NaN or infinite components
    take no part, nor do those of another length than most. ``recall`` is the
    share of true neighbours aimed at. Rows that repeat a ``vec_id`` are all
    indexed, and each can match.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
              .select(F.col("vec_id").cast("long"), value.alias("v"))
              .where(sound & F.exists("v", lambda x: x != 0)))
    length = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return _ranked(usable.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")), k)
    usable = usable.where(F.size("v") == length.n)
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    index = MultiIndex(np.stack(sample["v"]), k, recall)
    spark = vectors.sparkSession
    fitted = spark.sparkContext.broadcast(index)

    def file(batches):
        """Vectors of a batch packed by cell."""
        for batch in batches:
            ids, rows = _matrix(batch, length.n)
            cells = fitted.value.cells(rows)
            yield _packed({cell: np.flatnonzero(cells == cell) for cell in np.unique(cells)}, ids, rows)

    filed = usable.mapInArrow(file, "cell int, ids binary, rows binary")
    width = 8
    index.sizes = np.zeros(CENTROIDS ** 2, np.int64)
    for cell, size in filed.groupBy("cell").agg(F.sum(F.octet_length("ids") / width).cast("long")).collect():
        index.sizes[cell] = size  # a row for each of at most 256 cells
    ready = spark.sparkContext.broadcast((index, sample["vec_id"].to_numpy(), np.stack(sample["v"])))

    def ask(batches):
        """Queries of a batch packed by each cell that they walk. Each brings the
        score of its k-th match in the sample, in these cells: none below counts."""
        for batch in batches:
            ids, rows = _matrix(batch, length.n)
            (index, known_ids, known), asked = ready.value, {}
            floors = np.full(len(rows), -np.inf)
            known_cells = index.cells(known)
            least = max(k + 1, index.share * index.sizes.sum())
            for row, query in enumerate(rows):
                walked = np.zeros(CENTROIDS ** 2, bool)
                for cell in index.walk(query, least):
                    asked.setdefault(cell, []).append(row)
                    walked[cell] = True
                scores = known[walked[known_cells] & (known_ids != ids[row])] @ query
                if len(scores) >= k:
                    floors[row] = np.partition(scores, -k)[-k]
            yield _packed(asked, ids, np.column_stack([rows, floors]))

    asked = usable.where(queries).mapInArrow(ask, "cell int, query_ids binary, query_rows binary")
    met = filed.join(asked, "cell").select("query_ids", "query_rows", "ids", "rows")
    return _ranked(met.mapInArrow(lambda batches: _compare(batches, length.n, k),
                                  "query_id long, vec_id long, score double"), k)


def _matrix(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    return (batch.column("vec_id").to_numpy(),
            batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, length))


def _packed(places: dict, ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([int(cell) for cell in places], pa.int32()),
         pa.array([ids[at].tobytes() for at in places.values()], pa.binary()),
         pa.array([rows[at].tobytes() for at in places.values()], pa.binary())], ["cell", "ids", "rows"])


def _compare(batches, length: int, k: int):
    """The best matches of each query in this task, exactly compared."""
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            query_ids, ids = (np.frombuffer(row[c], np.int64) for c in (0, 2))
            queries, vectors = np.frombuffer(row[1]).reshape(-1, length + 1), np.frombuffer(row[3]).reshape(-1, length)
            queries, floors = queries[:, :-1], queries[:, -1]
            scores = queries @ vectors.T
            scores[query_ids[:, None] == ids] = -np.inf
            kth = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            kth = np.maximum(kth, floors)
            for q, query_id in enumerate(query_ids.tolist()):
                at = np.flatnonzero((scores[q] >= kth[q] - 1e-9) & (scores[q] > -np.inf))
                # summed alike for each pair, so equal vectors tie
                if not len(at):
                    continue
                exact = (queries[q] * vectors[at]).sum(axis=1)
                old_ids, old = best.get(query_id, (ids[:0], exact[:0]))
                all_ids, exact = np.concatenate([old_ids, ids[at]]), np.concatenate([old, exact])
                order = np.lexsort((all_ids, -exact))[:k]
                best[query_id] = all_ids[order], exact[order]
        if len(best) >= HELD_QUERIES:
            yield _matches(best)
            best = {}
    if best:
        yield _matches(best)


def _matches(best: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(list(best), [len(ids) for ids, _ in best.values()])),
         pa.array(np.concatenate([ids for ids, _ in best.values()])),
         pa.array(np.concatenate([scores for _, scores in best.values()]))], ["query_id", "vec_id", "score"])


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (matches.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
