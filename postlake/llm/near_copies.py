"""Near copies among documents, by MinHash with tensored table keys.

Finding pairs of similar shingle sets takes many hash tables, and each table's
key several MinHash values. Here two small collections of short keys are made,
and every pair of one key from each collection is the key of a table: 10 and 10
short keys of three values give 100 tables from 60 values instead of 600. Two
sets of similarity ``s`` meet in some table with probability
``(1 - (1 - s**3)**10) ** 2``, 0.9985 at 0.8, 0.9998 at 0.85 and more above.

What meets in a table is only a candidate. Sizes and MinHash sketches rule out
most, and the rest are confirmed on their full shingle sets. Where many sets meet
at once, they form a crowd: all its pairs are compared on full sets, in blocks
that count what their sets share by matrix products, so none is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.bitmaps import has_cells, share_cells
from postlake.llm.memo import Memo
from postlake.llm.words import run_hashes, word_blocks, word_hashes
from postlake.operators.graph import connected_components
from postlake.session import shared_dir

SHINGLE_WORDS = 5
#: Short keys in each collection, and MinHash values in each short key.
SHORT_KEYS, KEY_VALUES = 10, 3
#: MinHash values of a sketch; the first ones also make the short keys.
SKETCH_VALUES = 128
#: Sets that a table's bucket holds at most for its pairs to be candidates one by
#: one; the sets of a fuller bucket are a crowd.
FEW = 13
#: Sets and shingles in one block of a crowd, at most about; a task compares two blocks.
BLOCK_SETS, BLOCK_SHINGLES = 1500, 1_000_000
#: Shingles that at least this many sets of two blocks have are counted by matrix products.
COMMON = 32
#: Words that one block of documents holds, about.
BLOCK_WORDS = 400_000
FILTER_BITS = 25


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; a shorter text is one run."""
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def near_copy_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by ``percent`` of
    their union or more, directly or through others.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored. Words are split at ASCII white space after turning A-Z into a-z.
    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` of its group. Null and blank texts
    have no shingles and stand alone; so does a text that is like no other.
    Rows that repeat a ``doc_id`` keep their rows, and share a group if alike.

    Documents with equal sets are joined first and go on as one, so a passage of
    a million exact copies costs one set. Each table's bucket is read in order,
    never gathered. Joins by document are merged, not broadcast: their tables grow
    with the corpus, and a broadcast one lies whole in the driver's memory. Crowds are dealt out in pairs of blocks, each of which gives
    at most one link a set; the time for a crowd grows with the square of its sets.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = _checkpoint(_signatures(docs))
    sets = _checkpoint(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "left", "right", "sketch")).alias("s")).select("digest", "s.*"))
    # a tenth of the tables finds most crowds, whose pairs the others then needn't list
    alone = sets.withColumn("crowd", F.col("doc_id"))
    crowds = _crowds(_checkpoint(_meetings(alone, percent, tables="i = j").where("crowded")))
    met = _checkpoint(_meetings(sets.join(crowds.hint("merge"), "doc_id", "left").withColumn(
        "crowd", F.coalesce("crowd", "doc_id")), percent))
    crowds = _crowds(met.where("crowded").select("src", "dst").union(crowds.select("crowd", "doc_id")))
    likely = _checkpoint(_likely(met.where("NOT crowded").select("src", "dst"), sets, percent))
    links = _checkpoint(_confirmed(likely, docs, percent).union(_within(crowds, sets, docs, percent)))
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(links, linked).withColumnRenamed("node", "doc_id")
    group_of_set = sets.select("digest", "doc_id").join(groups.hint("merge"), "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(group_of_set, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document its set's size, digest, short keys and sketch."""
    factors = np.random.default_rng(5).integers(0, 2**63, SKETCH_VALUES, np.uint64) * 2 + 1

    def sign(batches):
        for texts, ids in word_blocks(batches, BLOCK_WORDS, lower=True):
            words = np.split(word_hashes(texts), np.cumsum([len(t) for t in texts])[:-1])
            sets = [shingle_set(w) for w in words]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            values = np.zeros((len(sets), SKETCH_VALUES), np.uint64)
            if len(full):
                shingles = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                for k, factor in enumerate(factors):
                    values[full, k] = np.minimum.reduceat(shingles * factor, starts)
            used = values[:, :2 * SHORT_KEYS * KEY_VALUES].reshape(len(sets), 2, SHORT_KEYS, KEY_VALUES)
            short = np.zeros(used.shape[:3], np.uint64)
            for k in range(KEY_VALUES):
                short = (short ^ (short >> np.uint64(29))) * factors[0] + used[..., k]
            sketch = ((values * factors[1]) >> np.uint64(56)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(sizes.astype(np.int64)),
                 pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array(list(short[:, 0].view(np.int64)), pa.list_(pa.int64())),
                 pa.array(list(short[:, 1].view(np.int64)), pa.list_(pa.int64())),
                 pa.array([row.tobytes() for row in sketch], pa.binary())],
                ["doc_id", "n_shingles", "digest", "left", "right", "sketch"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, left array<long>, "
                                 "right array<long>, sketch binary")


def _meetings(sets: DataFrame, percent: int, tables: str = "true") -> DataFrame:
    """Pairs of sets that meet in one of the ``tables`` and aren't in one ``crowd``
    yet. In buckets of up to ``FEW`` sets these are all whose sizes allow the
    similarity; in fuller ones, ``crowded`` pairs that link the whole bucket."""
    keys = (sets.select("doc_id", "crowd", "n_shingles", "right", F.posexplode("left").alias("i", "a"))
            .select("*", F.posexplode("right").alias("j", "b")).where(tables)
            .select(F.xxhash64("i", "j", "a", "b").alias("key"), "n_shingles", "doc_id", "crowd"))

    def meet(batches):
        held = np.zeros((4, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch.column(k).to_numpy() for k in range(4)])], axis=1)
            key, size, doc, crowd = rows
            late = np.arange(held.shape[1], len(key))
            before = lambda late, offset: np.maximum(late - offset, 0)
            same = lambda late, offset: (late >= offset) & (key[late] == key[before(late, offset)])
            full = same(late, FEW)
            new = np.diff(key, prepend=~key[:1]) != 0
            head = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))[late]
            # the first set over the limit is linked to all before it, later ones to the
            # first that is at hand, so that few steps lead from any set to any other
            found = full & (crowd[late] != crowd[head])
            ends = np.sort(np.stack([doc[head], doc[late]])[:, found], axis=0)
            pairs = [np.concatenate([ends, full[None, found]])]
            for offset in range(1, FEW + 1):
                links = full & ~same(late, FEW + 1)
                sizes = np.sort(np.stack([size[before(late, offset)], size[late]]), axis=0)
                found = same(late, offset) & (crowd[late] != crowd[before(late, offset)]) & (
                    links | ~full & (100 * sizes[0] >= percent * sizes[1]))
                ends = np.sort(np.stack([doc[before(late, offset)], doc[late]])[:, found], axis=0)
                pairs.append(np.concatenate([ends, full[None, found]]))
            pairs = np.unique(np.concatenate(pairs, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[0]), pa.array(pairs[1]), pa.array(pairs[2] > 0)], ["src", "dst", "crowded"])
            held = rows[:, -FEW - 1:]

    return (keys.repartition("key").sortWithinPartitions("key", "doc_id")
            .mapInArrow(meet, "src long, dst long, crowded boolean").distinct())


def _crowds(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``crowd`` of all sets that are linked."""
    links = links.toDF("src", "dst", *links.columns[2:])
    return connected_components(links, links.select(F.col("src").alias("node")).union(links.select("dst"))).toDF(
        "doc_id", "crowd")


def _within(crowds: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links that join all sets of a crowd that are similar enough, directly or
    through others. Each two blocks of a crowd meet in one task."""
    members = _checkpoint(crowds.hint("merge").join(sets.select("doc_id", "n_shingles"), "doc_id"))
    blocks = members.groupBy("crowd").agg(F.ceil(F.greatest(
        F.sqrt(F.count("*") / 64), F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    places = (members.join(blocks, "crowd")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .where("block <> other OR blocks = 1")
              .select("doc_id", "crowd", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def compare(table):
        ids = table.column("doc_id").to_numpy()
        found = similar_groups([shingle_set(word_hashes([text.as_py().lower().split()]))
                                for text in table.column("text").cast(pa.binary())], percent)
        linked = found != np.arange(len(found))
        return pa.table({"src": ids[found[linked]], "dst": ids[linked]})

    return (_texts(members.select("doc_id"), docs).join(places, "doc_id").groupBy("crowd", "i", "j")
            .applyInArrow(compare, "src long, dst long"))


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its group, when all pairs are compared."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((column, count[column]))
    owner, column, count = owner[order], column[order], count[column[order]]
    shared = np.zeros((len(sets), len(sets)), np.float32)  # exact up to 2 ** 24
    rare = np.searchsorted(count, COMMON)
    for offset in range(1, COMMON - 1):
        late = np.arange(offset, rare)
        late = late[column[late] == column[late - offset]]
        np.add.at(shared, (owner[late - offset], owner[late]), 1)
    shared += shared.T
    owner, column = owner[rare:], column[rare:]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    for start in range(0, column[-1] + 1 if len(column) else 0, 1024):
        low, high = np.searchsorted(column, [start, start + 1024])
        has = np.zeros((len(sets), 1024), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        shared += has @ has.T
    group = np.arange(len(sets))
    for start in range(0, len(sets), 500):
        both = shared[start:start + 500].astype(np.int64)
        a, b = np.nonzero(100 * both >= percent * (sizes[start:start + 500, None] + sizes - both))
        group = _joined(group, a + start, b)
    return group


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The groups after those of ``a`` and ``b`` are joined pair by pair."""
    while (group[a] != group[b]).any():
        first = np.arange(len(group))
        np.minimum.at(first, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (first[first] != first).any():
            first = first[first]
        group = first[group]
    return group


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches agree about enough: 4.5 standard deviations below
    ``percent`` are let through, so about one true pair in 300,000 is lost."""
    share = percent / 100
    least = SKETCH_VALUES * (share - 4.5 * (share * (1 - share) / SKETCH_VALUES) ** 0.5)
    sketches = sets.select("doc_id", "sketch")
    both = (pairs.join(sketches.toDF("src", "a").hint("merge"), "src")
            .join(sketches.toDF("dst", "b").hint("merge"), "dst"))

    def agree(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                    .reshape(-1, SKETCH_VALUES) for c in ("a", "b"))
            yield batch.select(["src", "dst"]).filter(pa.array((a == b).sum(axis=1) >= least))

    return both.select("src", "dst", "a", "b").mapInArrow(agree, "src long, dst long")


def _texts(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``ids`` and of few others, so
    that no more need be shuffled."""
    cell = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS))
    wanted = share_cells(ids.select(cell(ids.columns[0]).alias("cell")), FILTER_BITS)

    def pick(batches):
        for batch in batches:
            found = has_cells(wanted.value, batch.column("cell").to_numpy())
            yield batch.select(["doc_id", "text"]).filter(pa.array(found))

    return docs.withColumn("cell", cell("doc_id")).mapInArrow(pick, "doc_id long, text string")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    texts = _texts(pairs.select("src").union(pairs.select("dst")), docs)
    both = (pairs.join(texts.toDF("src", "a").hint("merge"), "src")
            .join(texts.toDF("dst", "b").hint("merge"), "dst"))

    def compare(batches):
        sets = Memo(lambda text: shingle_set(word_hashes([text.lower().split()])), 50, longest=None)
        for batch in batches:
            a, b = (batch.column(c).cast(pa.binary()) for c in ("a", "b"))
            similar = []
            for x, y in zip(a, b):
                x, y = sets[x.as_py()], sets[y.as_py()]
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["src", "dst"]).filter(pa.array(similar, pa.bool_()))

    return both.select("src", "dst", "a", "b").mapInArrow(compare, "src long, dst long")
