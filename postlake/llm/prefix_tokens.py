"""Exact token counts for every prefix of a text.

Counting tokens for a budget normally means encoding each candidate prefix
again. Here one pass of dynamic programming finds the count of every prefix:
the encoding of a prefix is that of a shorter prefix plus one last token, and
two tokens can stand side by side only if encoding their joined bytes gives
back the same two. So the last token of each prefix follows from the last
tokens of shorter ones, and its count is theirs plus one. Tables of stretches
that recur in the corpus are kept and reused.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from postlake.llm.memo import Memo, take_turn
from postlake.llm.pretokens import chunks, split

#: Distinct stretches of text whose counts a worker holds at a time, in some 300 MB.
MEMO_LIMIT = 1_000_000


class PrefixCounter:
    """Token counts of texts and their prefixes under a byte-level BPE vocabulary.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file. Special tokens
    written inside a text count as one token each, as that library does by
    default; no begin or end tokens are added.
    """

    def __init__(self, vocabulary: bytes):
        data = json.loads(vocabulary)
        letters = byte_letters()
        as_bytes = lambda token: bytes(map(letters.__getitem__, token))
        merges = (m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): k for k, (a, b) in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.longest = max(map(len, self.tokens))
        special = [re.escape(t["content"]) for t in data["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})" if special else r"(\Z.)")
        self.built = {a + b: (rank, (a, b)) for (a, b), rank in self.ranks.items()}
        self.left_edges = Memo(lambda token: self._edges(token, 0), MEMO_LIMIT)
        self.right_edges = Memo(lambda token: self._edges(token, 1), MEMO_LIMIT)
        self.neighbours = Memo(self._neighbours, MEMO_LIMIT)
        self.words = Memo(self._word, MEMO_LIMIT)
        self.after_space = Memo(lambda chunk: self._count(" " + chunk), MEMO_LIMIT)

    def prefix_counts(self, piece: str | bytes) -> list[int]:
        """The count after 0, 1, 2, ... bytes of one match of the split pattern."""
        data = piece.encode() if isinstance(piece, str) else piece
        tokens, neighbours, longest = self.tokens, self.neighbours, self.longest
        last, counts = [b""], [0]
        for end in range(1, len(data) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = data[start:end]
                if token in tokens and (not start or neighbours[last[start], token]):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def _word(self, piece: str) -> int:
        """The count of a whole piece. One that is a token needs no shorter prefixes."""
        data = piece.encode()
        return 1 if data in self.tokens else self.prefix_counts(data)[-1]

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        first, *rest = chunks(text)
        return self._count(first) + sum(map(self.after_space.__getitem__, rest))

    def measure(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of the whole text, and how many characters from its start
        can be kept within ``limit`` tokens."""
        first, *rest = chunks(text)
        ends = list(accumulate(map(self.after_space.__getitem__, rest), initial=self._count(first)))
        if ends[-1] <= limit:
            return ends[-1], len(text)
        k = bisect_right(ends, limit)
        whole = " ".join([first, *rest[:k - 1]]) if k else ""
        crossing = " " + rest[k - 1] if k else first
        return ends[-1], len(whole) + self._fit(crossing, limit - (ends[k - 1] if k else 0))

    def _fit(self, chunk: str, limit: int) -> int:
        """Characters of a chunk that fit; it has more than ``limit`` tokens."""
        kept = 0
        for piece, special in self._pieces(chunk):
            counts = [0, 1] if special else self.prefix_counts(piece)
            if counts[-1] > limit:
                sizes = list(accumulate((len(char.encode()) for char in piece), initial=0))
                return kept if special else kept + max(
                    n for n, size in enumerate(sizes)
                    if counts[size] <= limit and (n < 2 or n > 3 or len(split(piece[:n])) == 1))
            limit -= counts[-1]
            kept += len(piece)
        return kept

    def _count(self, chunk: str) -> int:
        return sum(1 if special else self.words[piece]
                   for piece, special in self._pieces(chunk))

    def _pieces(self, chunk: str):
        if not self.special.search(chunk):
            return [(piece, False) for piece in split(chunk)]
        return [(piece, k % 2 == 1) for k, part in enumerate(self.special.split(chunk))
                for piece in ([part] if k % 2 else split(part))]

    def _neighbours(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether two tokens can stand side by side: no merge across their border
        comes before the merges that build them. Of equal merges the left comes first."""
        left, right = pair
        return not any(
            (rank := self.ranks.get((a, b))) is not None and rank < a_until and rank <= b_until
            for a, a_until in self.right_edges[left] for b, b_until in self.left_edges[right])

    def _edges(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at one edge of a token while it is built, each with the
        rank of the merge that takes it in."""
        edges = [(token, len(self.ranks))]
        while token in self.built:
            rank, parts = self.built[token]
            token = parts[side]
            edges.append((token, rank))
        return edges


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such vocabulary files: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def counter(vocabulary: bytes) -> PrefixCounter:
    """One counter for each worker process."""
    return PrefixCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """Token count of every whole text, and where to cut it for a token budget.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` (more than ``limit`` tokens) and ``fitting_chars``, the
    characters from the start that fit the limit. A null text counts as empty:
    0 bytes, 0 tokens. Repeated rows are each counted.

    The vocabulary file (a fixed size, about 1.5 MB) is read once and sent to
    the executors; nothing is shuffled.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        measure = counter(vocabulary.value).measure
        take_turn("prefix counts", counter.cache_clear)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens, fitting = zip(*(measure(text, limit) for text in texts)) if texts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_()),
                 pa.array(fitting, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")
