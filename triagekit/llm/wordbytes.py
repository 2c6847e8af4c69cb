"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of ASCII digits, ASCII letters (lower-cased) and non-ASCII
characters.  Texts are laid end to end as ``" w1 w2 \\xff w3 ... "``: one space
around each word, and the byte 0xFF, which UTF-8 never uses, between texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE, BREAK = 0x20, 0xFF
CHUNK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = SPACE
_FOLD[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, dtype=np.uint64))


@dataclass
class Words:
    """``flat``: the bytes; ``starts``: where each word begins; ``text_of``: the text of each word."""

    flat: np.ndarray
    starts: np.ndarray
    text_of: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.text_of, minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes everywhere."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        blank = (self.flat == SPACE) | (self.flat == BREAK)
        spaces = np.flatnonzero(self.flat == SPACE)
        before = np.repeat(spaces, np.diff(np.append(spaces, len(self.flat))))
        offset = np.arange(spaces[0], len(self.flat)) - before
        value = self.flat.astype(np.uint64) + np.uint64(1)
        value[blank] = 0
        value[spaces[0]:] *= _POWERS[offset & 255]
        total = np.add.reduceat(value, self.starts)
        total ^= total >> np.uint64(29)
        total *= np.uint64(0xBF58476D1CE4E5B9)
        return total ^ (total >> np.uint64(32))


def fold(texts: list[bytes]) -> Words:
    """Lay out the words of ``texts``."""
    raw = _FOLD[np.frombuffer(b" " + b" \xff ".join(texts) + b" ", dtype=np.uint8)]
    space = raw == SPACE
    keep = np.ones(len(raw), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    flat = raw[keep]
    starts = np.flatnonzero(flat[:-1] == SPACE) + 1
    first = flat[starts]
    breaks = first == BREAK
    text_of = np.cumsum(breaks)
    return Words(flat, starts[~breaks], text_of[~breaks], len(texts))


def chunks(texts, limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """UTF-8 texts in order, in lists of about ``limit`` bytes; a null is an empty text."""
    held, size = [], 0
    for text in texts:
        raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if held and size + len(raw) > limit:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield held


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]
