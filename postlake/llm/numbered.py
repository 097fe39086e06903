"""Texts as arrays of word numbers, so that numpy can count what they hold."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: A-Z turned into a-z; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class Numbers(dict):
    """Numbers keys from 0 on, in the order in which they first come."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


@dataclass
class Block:
    """Some documents: the ``words`` that occur, each document's ``key``, and the
    numbers of its words in ``texts``. Numbers hold within their block only."""
    words: list[bytes]
    keys: list[tuple]
    texts: list[np.ndarray]


def numbered_blocks(batches: Iterable[pa.RecordBatch], keys: tuple[str, ...],
                    split: Callable[[bytes], list[bytes]], limit: int) -> Iterator[Block]:
    """Documents in blocks of about ``limit`` words, or of one longer text. ``split``
    makes words of a text's UTF-8 bytes; a null text is read as empty."""
    block, words, size = Block([], [], []), Numbers(), 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for text, *key in zip(texts, *(batch.column(k).to_pylist() for k in keys)):
            found = split(text.as_py() or b"")
            block.keys.append(tuple(key))
            block.texts.append(np.fromiter(map(words.__getitem__, found), np.int64, len(found)))
            size += len(found)
            if size >= limit:
                block.words = list(words)
                yield block
                block, words, size = Block([], [], []), Numbers(), 0
    if block.keys:
        block.words = list(words)
        yield block


def as_text(words: list[bytes]) -> pa.Array:
    return pa.array(words, pa.binary()).cast(pa.string())
