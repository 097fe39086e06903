"""Cutting text where a byte-level tokenizer cannot merge across.

Byte-level BPE first splits a text with a fixed pattern, then merges inside
each match only. No match crosses from a character that isn't white space to a
single space with such a character behind it, so a text falls apart there into
chunks that encode on their own, and the same chunks come back all over a corpus.
"""

from __future__ import annotations

import re

import regex

#: The split pattern of the byte-level vocabularies; white space is Unicode's White_Space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

split = regex.compile(PATTERN).findall
SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace()]
cut = re.compile(r"(?<=\S)(?= \S)").split


def chunks(text: str) -> list[str]:
    """The text in chunks that encode independently. Of every chunk but the
    first, the leading space is left off: it is always there."""
    if len(text.split()) != 1 + sum(map(text.count, SPACES)):  # not one between each two words
        first, *rest = cut(text)
        return [first, *(chunk[1:] for chunk in rest)]
    return text.split(" ")
