"""Best-fit packing of documents into sequences of several permitted lengths.

Long sequences waste less room at their end but cost more for each token, short
ones the other way round. Documents are placed from the longest to the
shortest: each goes into the open sequence where the least room stays, or, if
it fits nowhere, opens a sequence of the length that costs least for the tokens
it can still get. At the end each sequence shrinks to the shortest permitted
length that holds it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscope.llm.text import utf8

#: Permitted lengths of a sequence, in UTF-8 bytes (the tokens of a byte-level model).
LENGTHS = (1024, 2048, 4096, 8192, 16_384)

#: Bytes of text that are packed together; what a task holds at once.
BLOCK_BYTES = 32 << 20

SCHEMA = (
    "sequence_id long, capacity int, used int, doc_ids array<long>, starts array<long>, lengths array<int>, text string"
)


def sequence_cost(length: int) -> float:
    """Cost of a sequence: its tokens, attention among them, and a fixed part."""
    return length + length * length / 65_536 + 256


def best_fit(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size, and the capacity of each bin. No size may exceed the largest length."""
    lengths = sorted(lengths)
    bins, capacity, used = np.zeros(len(sizes), np.int64), [], []
    rooms: list[tuple[int, int]] = []  # (room left, bin), in order
    unplaced = int(sizes.sum())
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        unplaced -= size
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, into = rooms.pop(at)
        else:
            room = min(
                (n for n in lengths if n >= size),
                key=lambda n: sequence_cost(n) / (size + min(n - size, unplaced)),
            )
            into = len(used)
            capacity.append(room)
            used.append(0)
        bins[item] = into
        used[into] += size
        if room > size:
            insort(rooms, (room - size, into))
    return bins, np.array([lengths[bisect_left(lengths, content)] for content in used], np.int64)


def _pieces(data: np.ndarray, begin: int, end: int, longest: int) -> Iterator[tuple[int, int]]:
    """Cut a text with its end mark into pieces of at most ``longest`` bytes, between characters."""
    while end + 1 - begin > longest:
        cut = begin + longest
        while cut < end and data[cut] & 0xC0 == 0x80:
            cut -= 1
        yield begin, cut
        begin = cut
    yield begin, end + 1


def pack_documents(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lengths: Sequence[int] = LENGTHS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack all texts whole into sequences: one row for each sequence.

    ``text`` holds the pieces one after another, each document ended by a line
    feed. Piece i is ``lengths[i]`` bytes of document ``doc_ids[i]`` from byte
    ``starts[i]`` on; the last piece of a document includes its line feed.
    ``used`` of the ``capacity`` bytes are filled. Only texts longer than the
    largest length are cut. Null and empty texts take their line feed alone,
    repeated rows are packed each, a null key stays null, other columns are not
    read, and an empty table gives no sequences.

    Each task packs its own rows, a block at a time: nothing is shuffled, and
    only the last few sequences of a block have room left.
    """
    longest = max(lengths)
    if longest < 8:
        raise ValueError("the largest length must hold at least 8 bytes")

    def packed(keys: list, texts: list[pa.Array], first: int) -> pa.RecordBatch:
        data, offsets = utf8(pa.chunked_array(texts).combine_chunks())
        owner, begins, ends = [], [], []
        for document, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            for a, b in _pieces(data, begin, end, longest):
                owner.append(document)
                begins.append(a)
                ends.append(b)
        sizes = np.array(ends) - np.array(begins)
        bins, capacity = best_fit(sizes, lengths)
        whole = data.tobytes()
        members: list[list[int]] = [[] for _ in capacity]
        for piece, into in enumerate(bins.tolist()):
            members[into].append(piece)
        text_end = offsets[1:].tolist()
        rows = {name: [] for name in ("doc_ids", "starts", "lengths", "text", "used")}
        for pieces in members:
            rows["doc_ids"].append([keys[owner[p]] for p in pieces])
            rows["starts"].append([begins[p] - int(offsets[owner[p]]) for p in pieces])
            rows["lengths"].append([int(sizes[p]) for p in pieces])
            rows["used"].append(sum(rows["lengths"][-1]))
            parts = (
                whole[begins[p] : min(ends[p], text_end[owner[p]])] + b"\n" * (ends[p] > text_end[owner[p]])
                for p in pieces
            )
            rows["text"].append(b"".join(parts).decode())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(first, first + len(members))),
                pa.array(capacity, pa.int32()),
                pa.array(rows["used"], pa.int32()),
                pa.array(rows["doc_ids"], pa.list_(pa.int64())),
                pa.array(rows["starts"], pa.list_(pa.int64())),
                pa.array(rows["lengths"], pa.list_(pa.int32())),
                pa.array(rows["text"], pa.string()),
            ],
            ["sequence_id", "capacity", "used", "doc_ids", "starts", "lengths", "text"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        keys, texts, held = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                keys += part.column(0).to_pylist()
                texts.append(part.column(1).cast(pa.large_string()))
                held += texts[-1].nbytes
                if held >= block_bytes:
                    out = packed(keys, texts, first)
                    first += len(out)
                    yield out
                    keys, texts, held = [], [], 0
        if keys:
            yield packed(keys, texts, first)

    return documents.select(F.col(key).cast("long"), F.col(text)).mapInArrow(pack, SCHEMA)
