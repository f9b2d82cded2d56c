"""Hashes of the words and shingles of many texts at once, with numpy.

A text column arrives as one Arrow buffer. All of its words are found and
hashed in a few passes over that buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 19

#: Words are hashed over about this many bytes at a time, so a long text takes little more memory than a short one.
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: White space: tab to carriage return, and the space.
WHITE_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])


def _byte_values() -> np.ndarray:
    """A random 64-bit number for each byte; A-Z share those of a-z."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``length`` of each."""
    if "up" not in _powers or len(_powers["up"]) < length:
        size = 1 << max(20, (length - 1).bit_length())
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them can pick a group."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def groups(offsets: np.ndarray, size: int = GROUP_BYTES, texts: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``texts`` consecutive texts that hold about ``size`` bytes together."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + texts, len(offsets) - 1)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words of each text.

    A word is a longest run of bytes that are not separators; A-Z count as
    a-z. The hash depends on the word alone, not on its place.
    """
    low = int(offsets[0])
    data, offsets = data[low : int(offsets[-1])], offsets - low
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    begins[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(begin), np.uint64)
    first = 0
    while first < len(begin):
        low = int(begin[first])
        last = max(first + 1, int(np.searchsorted(end, low + PIECE_BYTES, "right")))
        size = int(end[last - 1]) - low
        up, down = _power_table(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[data[low : low + size]] * up[:size], out=sums[1:])
        a, b = begin[first:last] - low, end[first:last] - low
        hashes[first:last] = mix((sums[b] - sums[a]) * down[a])
        first = last
    return hashes, np.diff(np.searchsorted(begin, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text, sorted, and how many each text has.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    word, counts = words(data, offsets)
    first = np.cumsum(counts) - counts
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.cumsum(made) - made
    out = np.zeros(int(made.sum()), np.uint64)
    owner = np.repeat(np.arange(len(counts)), made)
    at = np.arange(len(out)) - begin[owner] + first[owner]
    length = np.minimum(counts, size)[owner]
    for k in range(size):
        full = length > k
        step = out[full] * _STEP + word[at[full] + k]
        out[full] = step
    out = mix(out + length.astype(np.uint64))
    for a, b in zip(begin[made > 1], (begin + made)[made > 1], strict=True):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[new], np.bincount(owner[new], minlength=len(counts))
