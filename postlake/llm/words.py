"""Words of UTF-8 texts as 64-bit hashes, and hashes of runs of words.

Words are split at ASCII white space, as ``bytes.split`` does. Equal runs have
equal hashes; two different ones agree with a chance of 2^-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from postlake.llm.memo import Memo, take_turn

_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying loses nothing
_STIR = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)

hashes = Memo(xxhash.xxh64_intdigest, 300_000)


def word_hashes(texts: list[list[bytes]]) -> np.ndarray:
    """The hashes of all words of these texts, one after the other."""
    return np.fromiter(map(hashes.__getitem__, chain.from_iterable(texts)), np.uint64)


def word_blocks(batches: Iterable[pa.RecordBatch], limit: int, lower: bool = False
                ) -> Iterator[tuple[list[list[bytes]], np.ndarray]]:
    """The words and ``doc_id`` of each document, in blocks of about ``limit`` words.

    A null text has no words. ``lower`` turns A-Z into a-z first.
    """
    take_turn("word hashes", hashes.clear)
    texts, ids, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            content = text.as_py() or b""
            texts.append((content.lower() if lower else content).split())
            ids.append(doc_id or 0)
            size += len(texts[-1])
            if size >= limit:
                yield texts, np.array(ids, np.int64)
                texts, ids, size = [], [], 0
    if texts:
        yield texts, np.array(ids, np.int64)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` consecutive words, by the place where it starts.

    The sum of both halves is mixed again: plain sums of sums would be equal for
    runs whose words stand in another order.
    """
    if n == 1:
        return words
    half = n // 2
    left = run_hashes(words, half)
    right = left if n % 2 == 0 else run_hashes(words, n - half)
    count = max(0, len(words) - n + 1)
    mixed = left[:count] * _MIX
    mixed ^= mixed >> _HALF
    mixed += right[half:half + count]
    mixed *= _STIR
    mixed ^= mixed >> _HALF
    return mixed


def slide(choose: Callable, values: np.ndarray, n: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` of each ``n`` consecutive values."""
    if n == 1:
        return values
    half = (n + 1) // 2
    part = slide(choose, values, half)
    count = max(0, len(values) - n + 1)
    return choose(part[:count], part[n - half:n - half + count])


def mix(values: np.ndarray, bits: int) -> np.ndarray:
    """An even spread of hashes over ``2 ** bits`` cells."""
    return ((values ^ (values >> _HALF)) * _MIX >> np.uint64(64 - bits)).astype(np.int64)
