"""Split whole batches of texts into words and hash words and word windows, all in numpy.

Texts are handled as UTF-8 bytes.  Every separator is an ASCII character, and no byte of a longer
character is ASCII, so splitting bytes gives the same words as splitting characters.

Hashes are polynomials modulo 2**64 over random byte codes, taken from running sums: the hash of any
stretch is a difference of two sums, shifted to a common origin.  Equal words have equal hashes in
every task and run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes whose running sums are held at a time.
HASHED_AT_ONCE = 1 << 18

_BYTES = np.arange(256)
SPACES = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: ASCII letters in lower case, digits and everything beyond ASCII make words; the rest separates them.
NOT_ALPHANUMERIC = ~(((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80))
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all of their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = {seed: mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95 + 2 * seed)) for seed in (0, 1)}


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    return _power_table(base, 1 << max(16, (n - 1).bit_length()))[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and the offset of each text and of the end; null counts as empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32, count=len(texts) + 1 + texts.offset)
    offsets = offsets[texts.offset:].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    data: np.ndarray  # bytes of all texts, case-folded if asked for
    start: np.ndarray  # byte range of each word in data
    end: np.ndarray
    first: np.ndarray  # number of the first word of each text, and the number of all words

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word; ``seed`` 0 or 1 gives independent ones."""
        out = np.empty(len(self.start), np.uint64)
        cuts = np.searchsorted(self.start, np.arange(0, len(self.data) + HASHED_AT_ONCE, HASHED_AT_ONCE))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            origin = self.start[a]
            codes = _CODES[seed][self.data[origin:self.end[b - 1]]]
            codes *= powers(_BASE, len(codes))
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes, out=sums[1:])
            start = self.start[a:b] - origin
            out[a:b] = (sums[self.end[a:b] - origin] - sums[start]) * powers(_INVERSE, len(codes) + 1)[start]
        return mix(out)

    def join(self, i: int, n: int) -> bytes:
        """Words ``i`` to ``i + n - 1``, joined by single spaces."""
        data = self.data
        return b" ".join(data[a:b].tobytes() for a, b in zip(self.start[i:i + n], self.end[i:i + n]))


def split_words(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Words are the longest runs of bytes that are no ``separators`` (a flag for each byte value)."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts[filled] = inside[filled]  # texts follow each other without a separator
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive elements of ``hashes`` (runs may cross texts)."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(_INVERSE, n + 1)[:n - size + 1])


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the words at which a window of ``size`` words of one text starts."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]`` to ``starts[i] + counts[i] - 1``, for each i in turn."""
    total = int(counts.sum())
    skipped = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - skipped, counts)


def covered(starts: np.ndarray, sizes: np.ndarray | int, n: int) -> np.ndarray:
    """Flags for ``n`` words: whether any of the windows covers the word."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + sizes, 1)
    return np.cumsum(change[:-1]) > 0


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the words' ``values`` for each text."""
    sums = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
