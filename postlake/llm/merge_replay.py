"""Byte-level BPE over a corpus by replaying the merges once for many words.

Encoding word by word searches each word for its next merge again and again.
Here the distinct words of a block of documents are laid side by side, an
inverted index leads from every pair of neighbouring tokens to the places where
it stands, and the merges are applied in rank order to all places at once. A
merge changes only its two neighbours' pairs, so only these enter the index anew.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from postlake.llm.memo import take_turn
from postlake.llm.pretokens import chunks, split

#: Characters of the distinct stretches of text whose ids a worker holds at a time.
MEMO_CHARS = 3_000_000
#: Characters of text encoded as one block.
BLOCK_CHARS = 3_000_000
#: In place of a token: no token, and one that a merge has taken.
NONE, GONE = -1, -2


class MergeReplay:
    """Encoder and decoder for a ``tiktoken`` rank file (its content)."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.base = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        #: What two neighbouring tokens merge into, the token of their joined bytes, by pair.
        merged = sorted((self.ranks[token[:k]] << 32 | self.ranks[token[k:]], rank)
                        for token, rank in self.ranks.items() for k in range(1, len(token))
                        if token[:k] in self.ranks and token[k:] in self.ranks)
        self.pairs, self.into = np.array(merged, np.int64).reshape(-1, 2).T.copy()
        self.forget()

    def forget(self) -> None:
        """Drop the ids of texts encoded before."""
        self.words: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        cut = [chunks(text) for text in texts]
        first = {parts[0] for parts in cut}
        new = set().union(*(parts[1:] for parts in cut)).difference(self.after_space)
        if self.held + sum(map(len, new)) > MEMO_CHARS:
            self.forget()
            new = set().union(*(parts[1:] for parts in cut))
        self.held += sum(map(len, new))
        pieces = {" " + chunk: split(" " + chunk) for chunk in new} | {c: split(c) for c in first}
        self.words |= self.replay(list(set().union(*pieces.values()).difference(self.words)))
        whole = {c: b"".join(map(self.words.__getitem__, found)) for c, found in pieces.items()}
        self.after_space |= {chunk: whole[" " + chunk] for chunk in new}
        ids = self.after_space.__getitem__
        return [whole[parts[0]] + b"".join(map(ids, parts[1:])) for parts in cut]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def replay(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of each word, a match of the split pattern."""
        data = [word.encode() for word in words]
        ends = np.cumsum([len(word) + 1 for word in data], dtype=np.int64) - 1
        tokens = self.base[np.frombuffer(b" ".join([*data, b""]), np.uint8)]
        tokens[ends] = NONE  # no pair crosses the end of a word
        after = np.arange(1, len(tokens) + 1)
        before = np.arange(-1, len(tokens) - 1)
        places: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def index(at: np.ndarray) -> None:
            """Enter the pairs that begin at these places, by the rank they merge into."""
            ranks = self.merge(tokens[at], tokens[after[at]])
            found = ranks >= 0
            at, ranks = at[found], ranks[found]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(at)]
            for start, end in zip(cuts, cuts[1:]):
                if start < end:
                    rank = int(ranks[start])
                    if rank not in places:
                        places[rank] = []
                        heappush(due, rank)
                    places[rank].append(at[start:end])

        index(np.flatnonzero(tokens != NONE))
        while due:
            rank = heappop(due)
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[tokens[at] >= 0]
            at = at[self.merge(tokens[at], tokens[after[at]]) == rank]  # others have changed since
            at = every_other(at, after[at])
            gone = after[at]
            tokens[at], tokens[gone] = rank, GONE
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            index(np.union1d(left[(left >= 0) & (tokens[left] >= 0)], at))

        kept = tokens >= 0
        stops = (np.cumsum(kept)[ends] * 4).tolist()
        ids = tokens[kept].astype("<u4").tobytes()
        return {word: ids[start:stop] for word, start, stop in zip(words, [0, *stops], stops)}

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or ``NONE``."""
        pairs = left << 32 | right
        k = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[k] == pairs) & (right >= 0), self.into[k], NONE)


def every_other(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of places whose pairs overlap, as in "aaa", every other one from the left."""
    joined = np.concatenate([[False], following[:-1] == at[1:]])[:len(at)]
    if not joined.any():
        return at
    k = np.arange(len(at))
    return at[(k - np.maximum.accumulate(np.where(joined, 0, k))) % 2 == 0]


@lru_cache(maxsize=2)
def replayer(rank_file: bytes) -> MergeReplay:
    """One encoder for each worker process."""
    return MergeReplay(rank_file)


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every whole text; special tokens written in it are ordinary text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_tokens`` and ``ids``, the token ids
    as little-endian unsigned 32-bit integers. A null text counts as empty and
    has no ids.

    The rank file (a fixed size, under 1 MB) is read once and sent to the
    executors; nothing is shuffled.
    """
    ranks = _send(docs, rank_file)

    def run(batches):
        encoder = replayer(ranks.value)
        take_turn("byte-level BPE", replayer.cache_clear)
        for batch in batches:
            for part in blocks(batch):
                ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stands for (null ids: none), to
    what ``encode`` returned; other columns are left out."""
    ranks = _send(encoded, rank_file)

    def run(batches):
        decoder = replayer(ranks.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                texts = [decoder.decode(ids or b"") for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary")


def _send(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def blocks(batch: pa.RecordBatch):
    """Slices of about ``BLOCK_CHARS`` characters of text, of a row at least."""
    start = size = 0
    for row, length in enumerate(pc.utf8_length(batch.column("text")).to_pylist()):
        size += length or 0
        if size >= BLOCK_CHARS:
            yield batch.slice(start, row + 1 - start)
            start, size = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)
