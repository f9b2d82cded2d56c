"""Benchmark decontamination by latent semantic retrieval.

The benchmark's passages span a space of word use: a randomised SVD of their
TF-IDF rows finds its main directions. Directions that many passages share are
scaled down, so that common words do not hide what an item has of its own.
Windows of every document are placed in that space, and those close to an item
are compared with it word by word: a
long common subsequence finds copies and light rewordings, and a weaker one
counts where the item's answer is there too. An item that no window holds is
looked for in pieces and judged by what is found of all of them. Very short
items must be there word for word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinscope.llm.text import groups, utf8, words

#: Hashed words that TF-IDF rows have.
TERMS = 8192

#: Directions of the latent space: at least so many, and one for so many passages.
RANK, PASSAGES_A_DIRECTION = 128, 8

#: Words in a document's windows. An item is looked for with the smallest that holds it; longer items in pieces.
WINDOWS = (16, 32, 64)

#: Windows begin at every quarter of their size, so their words are added up in units of this many.
UNIT = WINDOWS[0] // 4

#: Windows that are placed at once, few enough for a processor's cache, and neighbours whose words are counted together.
AT_ONCE, TOGETHER = 1024, 8

#: Cosine, inside the latent space, from which a window is compared with an item.
NEAR = 0.25

#: Share of an item's words, in their order, that makes a leak alone, and with the answer.
COPIED, REWORDED = 0.7, 0.6

#: Share of the answer's words that must be there. Without an answer column, an item's last third is its answer.
ANSWERED = 0.5

#: Items with fewer words are a leak only where all of their words follow one another.
LEAST_WORDS = 8

#: Words of a text that are worked on at once. Longer texts are read in stretches that share two windows.
STRETCH = 1 << 16

#: Passages that one latent space and one function call hold; more are searched block by block.
BLOCK = 4096

#: Parts of the directions' matrix that are added up apart.
SLICES = 16

LEAK = "struct<item_id:long,cosine:double,copied:double,answered:double>"
LEAKS = pa.list_(
    pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("copied", pa.float64()), ("answered", pa.float64())])
)


def _terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of groups of texts, and how many words each text has."""
    data, offsets = utf8(column)
    for first, last in groups(offsets, texts=1024):
        yield words(data, offsets[first : last + 1])


def term_weights(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of each hashed word over all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(TERMS + 1, np.int64), 0
        for batch in batches:
            for hashes, counts in _terms(batch.column(0)):
                owner = np.repeat(np.arange(len(counts)), counts)
                seen = np.zeros((len(counts), TERMS), bool)
                seen[owner, hashes % np.uint64(TERMS)] = True
                found[:TERMS] += seen.sum(axis=0)
                texts += len(counts)
        found[TERMS] = texts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1, dtype=np.int32)), pa.array(found)], ["term", "found"])

    rows = documents.select(text).mapInArrow(counted, "term int, found long").groupBy("term").sum("found").collect()
    found = np.zeros(TERMS + 1)
    for term, count in rows:
        found[term] = count
    return np.log((2 + found[TERMS]) / (1 + found[:TERMS])).astype(np.float32)


def latent_directions(passages: DataFrame, weights: np.ndarray, text: str = "text", rank: int = RANK, rounds: int = 3) -> np.ndarray:
    """The main directions of the passages' TF-IDF rows, one column each, by randomised SVD.

    Each round multiplies random directions by the rows and back; every task
    adds up its own rows' share, so only matrices of terms by directions move.
    A direction is divided by its singular value where that is above 1, the
    value of a passage that shares no word with others.
    """
    directions = np.random.default_rng(3).standard_normal((TERMS, rank)).astype(np.float32)
    height = TERMS // SLICES
    for _ in range(rounds):
        directions = np.linalg.qr(directions)[0].astype(np.float32)
        now = directions

        def multiplied(batches: Iterator[pa.RecordBatch], now: np.ndarray = now) -> Iterator[pa.RecordBatch]:
            total = np.zeros((TERMS, now.shape[1]), np.float32)
            for batch in batches:
                for hashes, counts in _terms(batch.column(0)):
                    owner = np.repeat(np.arange(len(counts)), counts)
                    rows = np.zeros((len(counts), TERMS), np.float32)
                    np.add.at(rows, (owner, (hashes % np.uint64(TERMS)).astype(np.int64)), 1)
                    rows *= weights
                    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
                    total += rows.T @ (rows @ now)
            parts = [total[k * height : (k + 1) * height].tobytes() for k in range(SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "part"])

        def added(group: pa.Table) -> pa.Table:
            parts = (np.frombuffer(part.as_py(), np.float32) for part in group.column("part"))
            return pa.table({"slice": group.column("slice")[:1], "part": pa.array([sum(parts).tobytes()], pa.binary())})

        kind = "slice int, part binary"
        found = passages.select(text).mapInArrow(multiplied, kind).groupBy("slice").applyInArrow(added, kind).collect()
        if found:
            slices = [np.frombuffer(row.part, np.float32) for row in sorted(found, key=lambda row: row.slice)]
            directions = np.concatenate(slices).reshape(TERMS, -1)
    squares, turned = np.linalg.eigh(now.T @ directions)
    return (now @ turned / np.sqrt(np.maximum(squares, 1))).astype(np.float32)


def common_subsequence(places: dict[int, int], text: list[int], least: int = 0) -> int:
    """Length of the longest common subsequence, or 0 where too few words are common for ``least``.

    ``places`` has each word's places in the item as bits.
    """
    common = [places[word] for word in text if word in places]
    if len(common) < least:
        return 0
    row = 0
    for at in common:
        both = row | at
        row = both & ~(both - (row << 1 | 1))
    return row.bit_count()


def _places(item: np.ndarray) -> dict[int, int]:
    out: dict[int, int] = {}
    for place, word in enumerate(item.tolist()):
        out[word] = out.get(word, 0) | 1 << place
    return out


@dataclass
class Piece:
    """A passage to look for: an item, or a part of a long one. ``answer`` is what it can hold of the answer."""

    entry: int
    size: int
    window: int
    places: dict[int, int]
    answer: dict[int, int]


@dataclass
class Entry:
    """A benchmark item in words. An answer that is part of the item is spread over its pieces."""

    item: int
    size: int
    answer_size: int
    spread: bool


def _sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """One number for each ``size`` consecutive words."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(out)]
    return out


class LeakFinder:
    """Finds a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str, str | None]], weights: np.ndarray, directions: np.ndarray):
        self.space = np.pad(directions * weights[:, None], ((0, 1), (0, 0)))  # the last row stands for no word
        self.entries: list[Entry] = []
        self.pieces: list[Piece] = []
        self.phrases: dict[int, dict[int, set[int]]] = {}
        vectors = []
        terms = []
        for number, text, answer in items:
            hashes, _ = next(_terms(pa.array([text or ""])))
            if len(hashes) < LEAST_WORDS:
                if len(hashes):
                    alike = self.phrases.setdefault(len(hashes), {})
                    alike.setdefault(int(_sequences(hashes, len(hashes))[0]), set()).add(number)
                continue
            known = next(_terms(pa.array([answer])))[0] if answer else hashes[-(len(hashes) // 3) :]
            parts = np.array_split(hashes, -(-len(hashes) // WINDOWS[-1]))
            self.entries.append(Entry(number, len(hashes), max(1, len(known)), not answer))
            left = len(hashes)
            for part in parts:
                window = next(size for size in WINDOWS if size >= len(part))
                left -= len(part)
                held = known if answer else part[max(0, len(part) + left - len(known)) :]
                self.pieces.append(Piece(len(self.entries) - 1, len(part), window, _places(part), _places(held)))
                term = (part % np.uint64(TERMS)).astype(np.int64)
                terms.append(np.pad(term, (0, WINDOWS[-1] - len(part)), constant_values=TERMS))
                vector = self.space[term].sum(axis=0)
                vectors.append(vector / max(float(np.linalg.norm(vector)), 1e-9))
        self.terms = np.array(terms, np.int64).reshape(-1, WINDOWS[-1])
        self.vectors = np.array(vectors, np.float32).reshape(-1, directions.shape[1])
        self.of_window = {size: np.flatnonzero([p.window == size for p in self.pieces]) for size in WINDOWS}
        self.sizes = np.array([p.size for p in self.pieces])
        self.most = {size: self._most(pieces) for size, pieces in self.of_window.items()}

    def _most(self, pieces: np.ndarray) -> np.ndarray:
        """How often any of the pieces has each term at most."""
        most = np.zeros(TERMS, np.int64)
        for piece in pieces:
            term, times = np.unique(self.terms[piece, : self.sizes[piece]], return_counts=True)
            most[term] = np.maximum(most[term], times)
        return most

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """The leaks in each text, each item once, in the order of their numbers."""
        out = []
        for hashes, counts in _terms(texts):
            found: list[dict[int, tuple[int, int, float]]] = [{} for _ in counts]
            phrases = self._phrases(hashes, counts)
            for first, some, sizes in _stretches(hashes, counts):
                if len(some) and self.pieces:
                    for document, piece, cosine, begin, end in self._near(some, sizes):
                        self._compare(found[first + document], piece, cosine, some[begin:end])
            out += [self._leaks(pieces, short) for pieces, short in zip(found, phrases, strict=True)]
        return out

    def _phrases(self, hashes: np.ndarray, counts: np.ndarray) -> list[set[int]]:
        """The very short items that each text holds word for word."""
        found: list[set[int]] = [set() for _ in counts]
        ends = np.cumsum(counts)
        for size, items in self.phrases.items():
            known = np.array(list(items), np.uint64)
            for at in range(0, len(hashes), STRETCH):
                made = _sequences(hashes[at : at + STRETCH + size - 1], size)
                begin = np.flatnonzero(np.isin(made, known))
                document = np.searchsorted(ends, begin + at, "right")
                inside = begin + at + size <= ends[document]
                for owner, sequence in set(zip(document[inside].tolist(), made[begin[inside]].tolist(), strict=True)):
                    found[owner] |= items[sequence]
        return found

    def _leaks(self, pieces: dict[int, tuple[int, int, float]], phrases: set[int]) -> list[dict]:
        """What was found of each item's pieces, taken together."""
        leaks = {item: {"item_id": item, "cosine": 1.0, "copied": 1.0, "answered": 1.0} for item in phrases}
        totals: dict[int, tuple[int, int, float]] = {}
        for number, (copied, answered, cosine) in pieces.items():
            entry = self.pieces[number].entry
            before = totals.get(entry, (0, 0, 0.0))
            answered = before[1] + answered if self.entries[entry].spread else max(before[1], answered)
            totals[entry] = before[0] + copied, answered, max(before[2], cosine)
        for number, (copied, answered, cosine) in totals.items():
            entry = self.entries[number]
            share, known = copied / entry.size, answered / entry.answer_size
            if share >= COPIED or share >= REWORDED and known >= ANSWERED:
                if share > leaks.get(entry.item, {"copied": 0})["copied"]:
                    leaks[entry.item] = {"item_id": entry.item, "cosine": min(1.0, cosine), "copied": share, "answered": min(1.0, known)}
        return [leaks[item] for item in sorted(leaks)]

    def _near(self, hashes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """Windows near a piece: document, piece, cosine, and the words around the window."""
        term = (hashes % np.uint64(TERMS)).astype(np.int64)
        units = -(-counts // UNIT)
        ends, unit_ends = np.cumsum(counts), np.cumsum(units)
        padded = np.full(int(unit_ends[-1]) * UNIT, TERMS)
        padded[np.arange(len(term)) + np.repeat((unit_ends - units) * UNIT - (ends - counts), counts)] = term
        sums = np.zeros((int(unit_ends[-1]) + 1, self.space.shape[1]), np.float32)
        for k in range(UNIT):
            sums[1:] += self.space.take(padded[k::UNIT], axis=0)
        np.cumsum(sums, axis=0, out=sums)
        for size, pieces in self.of_window.items():
            if not len(pieces):
                continue
            of_piece = self.terms[:, :size]  # a window's pieces have no more words than it
            step = size // 4
            made = np.maximum(0, -(-(counts - size) // step)) + (counts > 0)
            document = np.repeat(np.arange(len(counts)), made)
            number = np.arange(len(document)) - np.repeat(np.cumsum(made) - made, made)
            begin = ends[document] - counts[document] + number * step
            end = np.minimum(begin + size, ends[document])
            unit = unit_ends[document] - units[document] + number * (step // UNIT)
            unit_end = np.minimum(unit + size // UNIT, unit_ends[document])
            low = np.maximum(begin - size // 2, ends[document] - counts[document])
            high = np.minimum(end + size // 2, ends[document])
            # a window without enough of the pieces' words around it can't hold any of them
            passed = np.append(0, np.cumsum(self.most[size][term]))
            kept = np.flatnonzero(passed[high] - passed[low] >= REWORDED * self.sizes[pieces].min())
            document, run_number, unit, unit_end, low, high = (
                column[kept] for column in (document, number // TOGETHER, unit, unit_end, low, high)
            )
            for at in range(0, len(kept), AT_ONCE):
                some = slice(at, at + AT_ONCE)
                placed = sums.take(unit_end[some], axis=0) - sums.take(unit[some], axis=0)
                placed /= np.maximum(np.sqrt(np.einsum("ij,ij->i", placed, placed)), 1e-9)[:, None]
                cosines = placed @ self.vectors[pieces].T
                # neighbouring windows of a document share most words, so they are looked at together first
                a, b, owner = low[some], high[some], document[some]
                starts = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(run_number[some], prepend=-1) != 0))
                run, near = np.nonzero(np.maximum.reduceat(cosines, starts, axis=0) >= NEAR)
                # how many words of a piece are around some windows bounds their common subsequence
                first, last = a[starts], b[np.append(starts[1:], len(a)) - 1]
                around = np.zeros((len(starts), TERMS + 1), bool)
                place = np.minimum(first[:, None] + np.arange(2 * size + (TOGETHER - 1) * step), last[:, None] - 1)
                around[np.arange(len(starts))[:, None], term[place]] = True
                held = around.ravel()
                for part in range(0, len(near), 1 << 16):
                    piece, here = near[part : part + (1 << 16)], run[part : part + (1 << 16)]
                    words_held = held[(here * (TERMS + 1))[:, None] + of_piece[pieces[piece]]].sum(axis=1)
                    enough = words_held >= REWORDED * self.sizes[pieces[piece]]
                    for k, window in zip(piece[enough].tolist(), here[enough].tolist(), strict=True):
                        stop = starts[window + 1] if window + 1 < len(starts) else len(a)
                        for w in range(int(starts[window]), int(stop)):
                            if cosines[w, k] >= NEAR:
                                yield int(owner[w]), int(pieces[k]), float(cosines[w, k]), int(a[w]), int(b[w])

    def _compare(self, found: dict[int, tuple[int, int, float]], number: int, cosine: float, text: np.ndarray) -> None:
        """Keep the most that any window holds of a piece, if that is enough of it."""
        piece, before = self.pieces[number], found.get(number, (0, 0, 0.0))
        if before[0] == piece.size:
            return
        around = text.tolist()
        copied = common_subsequence(piece.places, around, int(REWORDED * piece.size))
        if copied >= REWORDED * piece.size:
            answered = common_subsequence(piece.answer, around)
            if (copied, answered) > before[:2]:
                found[number] = copied, answered, cosine


def _stretches(hashes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts in parts of bounded size: number of the first text, words, and how many each text has."""
    if len(hashes) <= STRETCH or len(counts) > 1:  # several texts are a group of bounded size already
        yield 0, hashes, counts
        return
    for begin in range(0, len(hashes) - 2 * WINDOWS[-1], STRETCH - 2 * WINDOWS[-1]):
        some = hashes[begin : begin + STRETCH]
        yield 0, some, np.array([len(some)])


def _passages(text: str | None) -> list[str]:
    """An item's text in parts that a window holds."""
    found = (text or "").split()
    return [" ".join(part) for part in np.array_split(np.array(found, object), -(-len(found) // WINDOWS[-1]))] if found else []


def _blocks(items: list[tuple[int, str, str | None]]) -> Iterator[tuple[list[tuple[int, str, str | None]], list[str]]]:
    """Items in blocks of about ``BLOCK`` passages, with these; items of one number stay together."""
    block, passages = [], []
    for row in items:
        parts = _passages(row[1])
        if block and len(passages) + len(parts) > BLOCK and row[0] != block[-1][0]:
            yield block, passages
            block, passages = [], []
        block.append(row)
        passages += parts
    yield block, passages


def _leaks_in(finder: Broadcast) -> Callable[[str], Column]:
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array(finder.value.find(texts), LEAKS)

    return F.arrow_udf(leaks, f"array<{LEAK}>")


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", answer: str | None = None
) -> DataFrame:
    """Add ``leaks`` to each row: the benchmark items that its text contains.

    ``benchmark`` has ``item_id``, ``text`` and, if named, an answer column; it
    is read to the driver, block by block on the executors. Each leak has the
    cosine of the window, the share of the item's words found in their order
    (``copied``) and the share of its answer's. Both are shares of the whole item,
    however long it is; of a piece of it that is less than ``REWORDED`` copied
    nothing counts. Items with fewer than eight words are found where all of
    them follow one another. Items without words are not looked for; a null or
    empty text, or an empty benchmark, gives no leaks. Repeated rows get equal lists, repeated items one
    entry, and a column ``leaks`` of the input is replaced.
    """
    columns = [F.col(item).cast("long"), F.col("text"), F.col(answer) if answer else F.lit(None).cast("string")]
    rows = benchmark.select(*columns).where(F.col(item).isNotNull()).collect()
    items = sorted((tuple(row) for row in rows), key=lambda row: (row[0], row[1] or ""))
    weights = term_weights(documents, text)
    spark = documents.sparkSession
    blocks = []
    for block, passages in _blocks(items):
        rows = spark.createDataFrame([(passage,) for passage in passages], "text string")
        directions = latent_directions(rows, weights, rank=max(RANK, len(passages) // PASSAGES_A_DIRECTION))
        sent = spark.sparkContext.broadcast(LeakFinder(block, weights, directions))
        blocks.append(_leaks_in(sent)(text))
    found = blocks[0] if len(blocks) == 1 else F.concat(*blocks)
    return documents.withColumn("leaks", found)

