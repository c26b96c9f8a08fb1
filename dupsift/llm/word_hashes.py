"""Words of many texts at once, as numpy arrays, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in groups of about this many bytes; one longer text is a group of its own.
GROUP_BYTES = 4 << 20

# Words are hashed in stretches of about this many bytes, which stay in a processor's cache.
_STRETCH = 1 << 17

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(b" \t\n\x0b\f\r")] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def text_groups(
    batch: pa.RecordBatch, column: int, group_bytes: int = GROUP_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, bytes, offsets)`` for groups of a batch's texts or byte strings; nulls are empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    every = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + group_bytes, "right")) - 1)
        yield first, last, every[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word and the number of words before each text (and after the last)."""
    letter = ~_IS_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = letter[inner]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets, "left")


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a fixed odd number and of its inverse, modulo 2^64."""
    tables = []
    for base in (_FACTOR, _INVERSE):
        out, done = np.ones(n, np.uint64), 1
        while done < n:
            more = min(done, n - done)
            out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
            done += more
        tables.append(out)
    return tables[0], tables[1]


class WordHasher:
    """64-bit hashes of words; keeps its tables of powers between groups."""

    def __init__(self, lower: bool) -> None:
        self._values = (_LOWER if lower else np.arange(256, dtype=np.uint64)) + np.uint64(1)
        self._values = np.where(_IS_SPACE, np.uint64(0), self._values)
        self._up = self._down = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes, first = np.empty(len(starts), np.uint64), 0
        while first < len(starts):
            begin = starts[first]
            last, end = len(starts), len(data)
            if end - begin > _STRETCH:
                last = max(first + 1, int(np.searchsorted(starts, begin + _STRETCH, "right")) - 1)
                end = starts[last] if last < len(starts) else end
            part, at = data[begin:end], starts[first:last] - begin
            if len(part) > len(self._up):
                self._up, self._down = powers(len(part))
            # A word is a polynomial in its bytes; spaces add nothing, so a sum up to the next word is the word's.
            sums = np.add.reduceat(self._values[part] * self._up[: len(part)], at)
            hashes[first:last] = mixed(sums * self._down[at])
            first = last
        return hashes


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h
