"""Bounded memos for work that repeats across texts."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable

#: Longer keys are worked out each time, so that a memo's size in bytes is bounded too.
LONGEST_KEY = 100


class Memo(dict):
    """``memo[key]`` computes ``make(key)`` once and remembers it.

    It forgets everything when ``limit`` results are held, and never holds keys of
    more than ``longest`` characters, so a worker's memory stays bounded however many
    different keys the corpus has; a forgotten result is simply computed again.
    """

    def __init__(self, make: Callable, limit: int, longest: int | None = LONGEST_KEY):
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, key):
        value = self.make(key)
        if self.longest is None or len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def release_memory() -> None:
    """Give memory that is no longer used back to the system, after a model has been fitted
    in a process that lives on. The C library keeps it otherwise; where it has no such call,
    nothing happens."""
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


_owner: tuple[str, Callable[[], None]] = ("", lambda: None)


def take_turn(name: str, forget: Callable[[], None]) -> None:
    """Called as a task of operator ``name`` starts. Worker processes live on from one
    job to the next: what another operator remembered there is forgotten now."""
    global _owner
    if _owner[0] != name:
        _owner[1]()
    _owner = name, forget
