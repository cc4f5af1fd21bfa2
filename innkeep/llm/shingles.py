"""Word and shingle hashes of whole Arrow columns of text, computed in numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A word's hash is a polynomial in its bytes modulo 2**64, read off running
sums, so that no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
CHUNK = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection of multiplications and shifts)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes the words of byte arrays; holds the powers of the polynomial."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        codes = np.arange(256, dtype=np.uint64)
        codes[65:91] += np.uint64(32)
        self.codes = mixed(codes + np.uint64(1))
        self.powers = np.empty(0, np.uint64)
        self.inverse = np.empty(0, np.uint64)

    def _reach(self, n: int) -> None:
        if n > len(self.powers):
            n = max(n, 2 * CHUNK)
            for name, base in (("powers", self.BASE), ("inverse", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each word of ``data``; a word also ends at each of ``breaks``."""
        n = len(data)
        if not n:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        self._reach(n + 1)
        filled = ~SPACE[data]
        first = filled.copy()
        first[1:] &= ~filled[:-1]
        inner = breaks[(breaks > 0) & (breaks < n)]
        first[inner] |= filled[inner]
        starts = np.flatnonzero(first)
        last = filled.copy()
        last[:-1] &= ~filled[1:]
        last[inner - 1] |= filled[inner - 1]
        ends = np.flatnonzero(last) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:n], out=sums[1:])
        return starts, mixed((sums[ends] - sums[starts]) * self.inverse[starts])


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts of one long text into chunks that end at white space."""
    start = 0
    while start < len(data):
        end = start + CHUNK
        while end < len(data):
            gap = np.flatnonzero(SPACE[data[end:end + CHUNK]])
            if len(gap):
                end += int(gap[0])
                break
            end += CHUNK
        yield start, min(end, len(data))
        start = end


def word_batches(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of a text column, some rows at a time.

    Yields first row, row after the last, the bounds of each row's words
    (one more than rows), and the hashes of all their words in order.  Null
    counts as empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    hasher, row = WordHasher(), 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, "right")) - 1)
        text, bounds = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        if end == row + 1:
            found = [hasher.words(text[a:b], np.empty(0, np.int64))[1] for a, b in _pieces(text)]
            words = np.concatenate(found) if found else np.empty(0, np.uint64)
            yield row, end, np.array([0, len(words)]), words
        else:
            starts, words = hasher.words(text, bounds)
            yield row, end, np.searchsorted(starts, bounds), words
        row = end


#: One odd factor for each place in a shingle.
FACTORS = mixed(np.arange(11, 11 + WIDTH, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles of one text, in order; a shorter text
    is one shingle, an empty one has none."""
    if not len(words):
        return words
    if len(words) < WIDTH:
        return mixed((words * FACTORS[:len(words)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(words)))
    n = len(words) - WIDTH + 1
    total = words[:n] * FACTORS[0]
    for k in range(1, WIDTH):
        total += words[k:k + n] * FACTORS[k]
    return mixed(total)


def shingle_lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle hashes of each row of a text column, in order, repeats kept."""
    for row, end, bounds, words in word_batches(column):
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield shingle_hashes(words[a:b])
