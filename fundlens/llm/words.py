"""Texts as NumPy arrays: a batch of texts becomes one array of characters, cut into words.

Models in this package score whole batches with array operations instead of
looping over words in Python. A word is a run of letters and digits; case is
folded one character at a time, so positions stay those of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import TypeVar

import numpy as np
import pyarrow as pa

Batch = TypeVar("Batch")

#: Characters handled at once; bounds the memory of a Python worker. A longer text is a slice of its own.
SLICE_CHARS = 500_000
SLICE_TEXTS = 50_000


@cache
def _folded(letters_only: bool) -> np.ndarray:
    """For every code point its lower case if it belongs to words, else 0."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha() or (not letters_only and char.isalnum()):
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@cache
def _place_keys() -> np.ndarray:
    """A random odd number for each place in a word; places beyond the table start it again."""
    return np.random.default_rng(20).integers(0, 1 << 63, 4093, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers over the whole 64-bit range."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return values


@dataclass(frozen=True)
class Words:
    """Words of several texts.

    ``codes`` holds the folded characters of all texts, 0 for everything that
    is no word character, with one 0 before, between and after the texts.
    Word ``i`` covers ``codes[start[i]:end[i]]`` and belongs to text ``text[i]``.
    """

    n_texts: int
    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Adds up what stands at each word's characters and the gap after it, word by word."""
        return np.add.reduceat(values, self.start, axis=0) if len(self.start) else values[:0]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word that depends on its characters and their order."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        place = np.arange(self.start[0], len(self.codes), dtype=np.int32)
        place -= np.repeat(self.start.astype(np.int32), np.diff(self.start, append=len(self.codes)))
        keys = _place_keys()[place % 4093]
        keys *= self.codes[self.start[0] :]
        return mix(np.add.reduceat(keys, self.start - self.start[0]) + np.uint64(1))

    def pick(self, chosen: np.ndarray) -> Words:
        """The chosen words alone, as one text."""
        counts = self.end[chosen] - self.start[chosen]
        after = np.cumsum(counts + 1) + 1
        codes = np.zeros(int(after[-1]) if len(after) else 1, np.uint32)
        start = after - counts - 1
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        codes[np.repeat(start, counts) + within] = self.codes[np.repeat(self.start[chosen], counts) + within]
        return Words(1, codes, start, start + counts, np.zeros(len(chosen), np.int64))


def split_words(texts: list[str], letters_only: bool = False) -> Words:
    """Cuts texts into words; with ``letters_only`` digits separate words too."""
    joined = " " + " ".join(texts) + " "
    raw = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = _folded(letters_only)[raw]
    inside = codes != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    return Words(len(texts), codes, start, end, np.searchsorted(begins, start, side="right") - 1)


def slices(texts: Iterable[str | None], limit: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Cuts texts into runs of about ``limit`` characters and at most ``SLICE_TEXTS`` texts; a missing text is an empty one."""
    run: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if run and (size + len(text) > limit or len(run) == SLICE_TEXTS):
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def released(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Passes batches on and, after the last one, gives memory that Arrow holds in store back to the system.

    Python workers live on after a task and would keep it from the next stage.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
