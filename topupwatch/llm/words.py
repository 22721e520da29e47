"""Word tokenization for phrase matching, with offset mapping back to the original text."""

from __future__ import annotations

import re
from collections.abc import Iterable

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
# Translation table for UTF-8 bytes: lowercases A-Z and maps non-word bytes to spaces.
_CASE_FOLD_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def folded_words(text: str | None) -> list[bytes]:
    """Split ``text`` into UTF-8 words with A-Z lowercased. Return an empty list for ``None``."""
    return (text or "").encode().translate(_CASE_FOLD_TABLE).split()


def spaced(words: list[bytes]) -> bytes:
    """Join and pad ``words`` with spaces so that substring searches match only whole words."""
    return b" %b " % b" ".join(words)


def word_offsets(text: str) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` code point offsets in ``text`` of each of ``folded_words``."""
    return [match.span() for match in _WORD_PATTERN.finditer(text)]


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Sort word ranges and merge those that are adjacent or overlapping."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
