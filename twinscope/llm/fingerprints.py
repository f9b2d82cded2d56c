"""Document fingerprints by content-defined chunking.

A rolling gear hash of the last 32 bytes decides where a text is cut, so the
cuts move with the content: after an insertion, all later chunks are the same
as before. Normalised chunking keeps the sizes close together: up to the usual
size a cut needs more zero bits than after it. The fingerprint is the set of
the chunks' digests, each with its length, and likeness is the share of a
text's bytes that lie in chunks the other text has too.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from twinscope.llm.text import groups, utf8

#: Sizes of a chunk in bytes.
SHORTEST, USUAL, LONGEST = 16, 64, 256

#: Zero bits that a cut needs before and after the usual size.
HARD_BITS, EASY_BITS = 7, 5

_GEAR = np.random.default_rng(64).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: every earlier byte's random number, shifted by its distance."""
    rolled = _GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        longer = rolled.copy()
        longer[reach:] += rolled[:-reach] << np.uint32(reach)
        rolled = longer
    return rolled


def cuts(hashes: np.ndarray) -> list[int]:
    """Where the chunks of one text end."""
    size, hard_zero = len(hashes), hashes >> np.uint32(32 - HARD_BITS) == 0
    easy = np.flatnonzero(hashes >> np.uint32(32 - EASY_BITS) == 0)
    hard, easy = (np.flatnonzero(hard_zero) + 1).tolist(), (easy + 1).tolist()
    out, begin = [], 0
    while size - begin > SHORTEST:
        at = bisect_left(hard, begin + SHORTEST)
        if at < len(hard) and hard[at] <= begin + USUAL:
            begin = hard[at]
        else:
            at = bisect_left(easy, begin + USUAL)
            begin = min(easy[at] if at < len(easy) else size, begin + LONGEST, size)
        out.append(begin)
    if begin < size:
        out.append(size)
    return out


def chunk_codes(data: bytes, hashes: np.ndarray) -> list[int]:
    """The distinct chunks of a text in order: 52 bits of the digest, then 9 bits for the length."""
    begin, codes = 0, set()
    for end in cuts(hashes):
        digest = xxhash.xxh3_64_intdigest(data[begin:end])
        codes.add((digest >> 12 << 9 | end - begin) - (1 << 60))
        begin = end
    return sorted(codes)


def _chunk_sets(texts: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    sizes, codes = [0], []
    for first, last in groups(offsets):
        for a, b in zip(offsets[first:last].tolist(), offsets[first + 1 : last + 1].tolist(), strict=True):
            if b > a:
                codes += chunk_codes(data[a:b].tobytes(), gear_hashes(data[a:b]))
            sizes.append(len(codes))
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(codes, pa.int64()))


def chunk_set(text: str) -> Column:
    """The fingerprint of a text column as a sorted set of chunks; empty for a null or empty text.

    Each number holds a digest and, in its lowest 9 bits, the chunk's length.
    """
    return F.arrow_udf(_chunk_sets, "array<long>")(text)


def fingerprint_text(chunks: Column) -> Column:
    """A chunk set as text: its numbers in order, between commas. Equal texts have equal fingerprints."""
    return F.array_join(chunks.cast("array<string>"), ",")


def read_fingerprint(fingerprint: Column) -> Column:
    """The chunk set that ``fingerprint_text`` wrote, to compare stored fingerprints."""
    return F.when(fingerprint == "", F.array().cast("array<long>")).otherwise(F.split(fingerprint, ",").cast("array<long>"))


def _weight(chunks: Column) -> Column:
    return F.aggregate(chunks, F.lit(0).cast("long"), lambda total, chunk: total + chunk.bitwiseAND(511))


def containment(chunks: Column, other: Column) -> Column:
    """The share of a text's bytes (repeated chunks once) in chunks that the other text has, 0 to 1.

    Two texts without content are alike (1); one with content isn't contained in
    one without, nor the other way round (0).
    """
    own = _weight(chunks)
    both_empty = (own == 0) & (_weight(other) == 0)
    shared = _weight(F.array_intersect(chunks, other))
    return F.when(both_empty, 1.0).when(own == 0, 0.0).otherwise(shared / own)
