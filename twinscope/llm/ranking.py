"""Ranked word search of many queries over bit-sliced Bloom signatures.

``index_documents`` keeps, for every document, a Bloom signature of its terms.
The signatures of a block of documents are stored as slices: one bitmap for
each signature bit, with one bit for each document. The bitmaps of a term's
bits, combined by AND, tell which documents may hold the term. They err on one
side only: no holder is missing.

``rank_documents`` sums the weights of a query's terms over these bitmaps. The
sum is an upper bound of each document's score. A document is left out only
where its bound lies below the score that enough other documents are known to
reach; all others are scored exactly from their texts.

A term that occurs often in a document is worth more, so the counts 2, 4 and 8
have signature bits of their own, which keeps the bounds close.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinscope.llm.text import groups, mix, utf8, words
from twinscope.session import fresh_folder

#: Bytes that end a term: all of ASCII but its letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Occurrences of a term in a document from which it has further signature bits.
LEVELS = (1, 2, 4, 8)

#: Signature bits for each entry of the fullest document of a block, and how many of them an entry sets.
WIDTH, PLACES = 12, 3

#: Documents in a block, and entries that a task gathers before it writes blocks.
BLOCK, GATHERED = 4096, 2_000_000

#: Queries, and distinct terms of queries, that are sent to the executors at once.
QUERIES, TERMS = 1024, 50_000

#: Keys of documents that are broadcast; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000

#: A score's parts are in thousandths of thousandths; see ``_worth``.
_WHOLE = 1_000_000_000


def _counted(term: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text: number of the text, term and occurrences."""
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((term, owner))
    term, owner = term[order], owner[order]
    begin = np.flatnonzero(np.concatenate([np.ones(min(len(term), 1), bool), (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])]))
    return owner[begin], term[begin], np.diff(np.append(begin, len(term)))


def _places(term: np.ndarray, level: int) -> np.ndarray:
    """Two numbers for each term, from which its signature bits at a level follow."""
    spread = mix(term + np.uint64(level) * np.uint64(0x9E3779B97F4A7C15))
    return np.stack([spread & np.uint64(0xFFFFFFFF), spread >> np.uint64(32) | np.uint64(1)])


def _bits(places: np.ndarray, width: int) -> np.ndarray:
    """The signature bits of each entry, one row for each of its places."""
    steps = np.arange(PLACES, dtype=np.uint64)[:, None]
    return ((places[0] + steps * places[1]) % np.uint64(width)).astype(np.int64)


def _slices(owner: np.ndarray, term: np.ndarray, often: np.ndarray, documents: int) -> tuple[int, bytes]:
    """The width of a block's signatures, and its bitmaps one after another."""
    entries = [(owner[often >= level], _places(term[often >= level], level)) for level in LEVELS]
    fullest = np.bincount(np.concatenate([o for o, _ in entries]), minlength=documents).max()
    width = int(fullest) * WIDTH
    table = np.zeros((width, documents), bool)
    for holders, places in entries:
        for bits in _bits(places, width):
            table[bits, holders] = True
    return width, np.packbits(table, axis=1).tobytes()


def index_documents(documents: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the signatures of all documents into a new ``folder``, and return them as a table.

    One row stands for a block of documents of similar length: their ``keys``,
    ``lengths`` in terms, ``width`` and ``slices`` of the signatures, and the
    distinct ``terms`` of the block with the number of their ``holders``.
    Documents without terms, null texts among them, are in no block.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys = pa.concat_arrays([h[0] for h in held])
            lengths = np.concatenate([h[1] for h in held])
            firsts = np.cumsum([0, *(len(h[1]) for h in held)])
            owner = np.concatenate([h[2] + first for h, first in zip(held, firsts[:-1], strict=True)])
            term, often = (np.concatenate([h[i] for h in held]) for i in (3, 4))
            entries = np.bincount(owner, minlength=len(lengths))
            ends = np.cumsum(entries)
            by_size = np.argsort(entries, kind="stable")
            by_size = by_size[np.searchsorted(entries[by_size], 1) :]
            kind = np.log2(entries[by_size]).astype(int)  # a block's fullest document has less than twice the entries of any other
            for alike in np.split(by_size, np.flatnonzero(np.diff(kind)) + 1):
                for at in range(0, len(alike), BLOCK):
                    mine = alike[at : at + BLOCK]
                    counts = entries[mine]
                    begin = np.cumsum(counts) - counts
                    rows = np.arange(counts.sum()) + np.repeat(ends[mine] - counts - begin, counts)
                    width, slices = _slices(np.repeat(np.arange(len(mine)), counts), term[rows], often[rows], len(mine))
                    terms, holders = np.unique(term[rows], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.ListArray.from_arrays(pa.array([0, len(mine)], pa.int32()), keys.take(pa.array(mine))),
                            *(pa.array([v], kind) for v, kind in (
                                (lengths[mine].astype(np.int64).tobytes(), pa.binary()),
                                (width, pa.int64()),
                                (slices, pa.binary()),
                                (terms.tobytes(), pa.binary()),
                                (holders.astype(np.int64).tobytes(), pa.binary()),
                            )),
                        ],
                        ["keys", "lengths", "width", "slices", "terms", "holders"],
                    )

        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in groups(offsets, texts=BLOCK):
                term, counts = words(data, offsets[first : last + 1], SEPARATORS)
                if len(term):
                    held.append((batch.column(0).slice(first, last - first), counts, *_counted(term, counts)))
                    size += len(held[-1][3])
                if size >= GATHERED:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"keys array<{kind}>, lengths binary, width long, slices binary, terms binary, holders binary"
    rows.mapInArrow(blocks, schema).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _worth(often: np.ndarray | int, length_rate: np.ndarray) -> np.ndarray:
    """What one unit of a term's weight counts for, by its occurrences; longer documents get less."""
    return _WHOLE * often // (1000 * often + 20 * length_rate)


@dataclass(frozen=True)
class Corpus:
    """Documents with terms, and all of their terms, repeats included."""

    documents: int
    terms: int

    def length_rate(self, lengths: np.ndarray) -> np.ndarray:
        """Each length in hundredths of the mean one, of which half is the same for all documents."""
        return 50 + 50 * lengths * self.documents // self.terms

    def weight(self, holders: int) -> int:
        """A term's weight: the rarer, the more."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


@dataclass(frozen=True)
class Queries:
    """Some queries: all of their distinct terms with weights, and the terms of each query one after another."""

    terms: np.ndarray
    weights: np.ndarray
    members: np.ndarray
    begins: np.ndarray

    def of(self, number: int) -> np.ndarray:
        return self.members[self.begins[number] : self.begins[number + 1]]

    def bounds(self, corpus: Corpus, lengths: np.ndarray, width: int, slices: bytes) -> np.ndarray:
        """An upper bound of each query's score for each document of a block."""
        table = np.frombuffer(slices, np.uint8).reshape(width, -1)
        rate = corpus.length_rate(lengths)
        bound = np.zeros((len(self.begins) - 1, len(lengths)), np.int64)
        below = np.zeros(len(lengths), np.int64)
        for level, following in zip(LEVELS, (*LEVELS[1:], None), strict=True):
            most = lengths if following is None else np.minimum(following - 1, lengths)
            worth = _worth(most, rate)
            held = np.bitwise_and.reduce(table[_bits(_places(self.terms, level), width)], axis=0)
            held = np.unpackbits(held, axis=1, count=len(lengths))
            for number in range(len(bound)):
                mine = self.of(number)
                bound[number] += (worth - below) * (self.weights[mine].astype(np.float64) @ held[mine]).astype(np.int64)
            below = worth
        return bound

    def scores(self, corpus: Corpus, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The exact score of each query for each text."""
        term, counts = words(data, offsets, SEPARATORS)
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[at] == term
        asked = np.add.reduceat(np.append(known, False), np.minimum(np.cumsum(counts) - counts, len(known)), dtype=np.int64)
        owner, found, often = _counted(at[known].astype(np.uint64), np.where(counts > 0, asked, 0))
        worth = np.zeros((len(counts), len(self.terms)), np.int64)
        found = found.astype(np.int64)
        worth[owner, found] = self.weights[found] * _worth(often, corpus.length_rate(counts)[owner])
        return np.add.reduceat(worth[:, self.members], self.begins[:-1], axis=1)


def _query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and distinct terms of the queries that have terms, a bounded number at a time."""
    keys, terms, size = [], [], 0
    for row in queries.select(F.col(key).alias("key"), F.col(text).alias("text")).toLocalIterator():
        found = np.unique(words(*utf8(pa.array([row.text], pa.string())), SEPARATORS)[0])
        if len(found):
            if keys and (len(keys) == QUERIES or size + len(found) > TERMS):
                yield keys, terms
                keys, terms, size = [], [], 0
            keys.append(row.key)
            terms.append(found)
            size += len(found)
    if keys:
        yield keys, terms


def _holders(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the terms."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, holders in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                known = np.frombuffer(known, np.uint64)
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                total += np.where(known[at] == terms, np.frombuffer(holders, np.int64)[at], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "holders"])

    out = np.zeros(len(terms), np.int64)
    for row in index.select("terms", "holders").mapInArrow(counted, "term long, holders long").groupBy("term").agg(F.sum("holders")).collect():
        out[row[0]] = row[1]
    return out


def _promising(index: DataFrame, corpus: Corpus, asked: Queries, best: int) -> DataFrame:
    """``key``: for each query, the documents with the highest bounds."""
    keys = index.schema["keys"].dataType.elementType.simpleString()

    def highest(item: np.ndarray, bound: np.ndarray) -> np.ndarray:
        order = np.lexsort((-bound, item))
        item = item[order]
        return order[np.arange(len(item)) - np.searchsorted(item, item) < best]

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for row in range(batch.num_rows):
                lengths, width, slices = (batch.column(i)[row].as_py() for i in (1, 2, 3))
                bound = asked.bounds(corpus, np.frombuffer(lengths, np.int64), width, slices)
                top = np.argpartition(-bound, min(best, bound.shape[1]) - 1, axis=1)[:, :best]
                item, value = np.repeat(np.arange(len(bound)), top.shape[1]), np.take_along_axis(bound, top, 1).ravel()
                key = batch.column(0)[row].values.take(pa.array(top.ravel()))
                if held is not None:
                    item, value, key = np.append(held[0], item), np.append(held[1], value), pa.concat_arrays([held[2], key])
                kept = highest(item, value)
                held = item[kept], value[kept], key.take(pa.array(kept))
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1]), held[2]], ["query", "bound", "key"])

    found = index.select("keys", "lengths", "width", "slices").mapInArrow(promising, f"query long, bound long, key {keys}")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound")))
    return found.withColumn("_place", place).where(F.col("_place") <= best).select("key").distinct()


def _not_excluded(index: DataFrame, corpus: Corpus, asked: Queries, least: np.ndarray) -> DataFrame:
    """``key``: all documents whose bound reaches the least score of interest of any query."""
    keys = index.schema["keys"].dataType.elementType.simpleString()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths, width, slices = (batch.column(i)[row].as_py() for i in (1, 2, 3))
                bound = asked.bounds(corpus, np.frombuffer(lengths, np.int64), width, slices)
                some = np.flatnonzero((bound >= least[:, None]).any(axis=0))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row].values.take(pa.array(some))], ["key"])

    return index.select("keys", "lengths", "width", "slices").mapInArrow(kept, f"key {keys}").distinct()


def _scored(documents: DataFrame, keys: DataFrame, corpus: Corpus, asked: Queries, least: np.ndarray) -> DataFrame:
    """``query``, ``key`` and ``score`` of the documents with these keys, where the score is high enough."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in groups(offsets, texts=128):
                score = asked.scores(corpus, data, offsets[first : last + 1])
                text, query = np.nonzero(score >= least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), batch.column(0).take(pa.array(text + first)), pa.array(score[text, query])], ["query", "key", "score"]
                )

    texts = documents.join(keys.withColumnRenamed("key", "_wanted"), F.col("key").eqNullSafe(F.col("_wanted")), "left_semi")
    return texts.mapInArrow(scored, f"query long, key {documents.schema['key'].dataType.simpleString()}, score long")


def _best(scores: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def rank_documents(
    documents: DataFrame,
    index: DataFrame,
    queries: DataFrame,
    best: int = 50,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``best`` documents of each query: ``query_key``, ``rank`` from 1, ``key`` and ``score``.

    ``index`` comes from ``index_documents`` over the same documents. Equal
    scores rank by ascending key; documents without any of a query's terms
    don't rank. Queries without terms, null texts among them, have no rows, and
    repeated queries or documents are ranked each on its own. An empty table on
    either side gives no rows, and other columns are not read.

    Queries are sent to the executors in blocks of bounded size; each block
    reads all signatures twice and the texts that they don't exclude.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sizes = index.select(F.size("keys").alias("documents"), "lengths").mapInArrow(_lengths, "documents long, terms long")
    corpus = Corpus(*(v or 0 for v in sizes.agg(F.sum("documents"), F.sum("terms")).first()))
    kinds = (queries.schema[query_key].dataType, documents.schema[key].dataType)
    schema = f"query_key {kinds[0].simpleString()}, rank int, key {kinds[1].simpleString()}, score long"
    found = spark.createDataFrame([], schema)
    for keys, terms in _query_blocks(queries, query_key, query_text) if corpus.documents else ():
        found = found.unionByName(_ranked(spark, texts, index, corpus, keys, terms, best, kinds[0].simpleString()))
    return found.select(F.col("query_key").alias(query_key), "rank", F.col("key").alias(key), "score")


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [int(np.frombuffer(lengths, np.int64).sum()) for lengths in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(terms, pa.int64())], ["documents", "terms"])


def _ranked(
    spark: SparkSession, texts: DataFrame, index: DataFrame, corpus: Corpus, keys: list, terms: list[np.ndarray], best: int, kind: str
) -> DataFrame:
    """The best documents of one block of queries."""
    vocabulary, members = np.unique(np.concatenate(terms), return_inverse=True)
    begins = np.cumsum([0, *map(len, terms)])
    weights = np.array([corpus.weight(n) for n in _holders(index, vocabulary).tolist()], np.int64)
    asked = Queries(vocabulary, weights, members, begins)
    # the documents that look best show what score is needed; there are at most `best` for each query
    first = _scored(texts, F.broadcast(_promising(index, corpus, asked, best)), corpus, asked, np.ones(len(keys), np.int64))
    least = np.ones(len(keys), np.int64)
    for row in _best(first, best).where(F.col("rank") == best).select("query", "score").collect():
        least[row.query] = row.score
    rest = _not_excluded(index, corpus, asked, least).checkpoint()
    if rest.count() <= BROADCAST_KEYS:
        rest = F.broadcast(rest)
    ranked = _best(_scored(texts, rest, corpus, asked, least), best)
    names = spark.createDataFrame(list(enumerate(keys)), f"query long, query_key {kind}")
    return ranked.join(F.broadcast(names), "query").select("query_key", "rank", "key", "score")


def search_documents(documents: DataFrame, queries: DataFrame, best: int = 50) -> DataFrame:
    """Index the documents in a new folder below the shared one, and rank them for every query."""
    index = index_documents(documents, fresh_folder(documents.sparkSession, "signatures"))
    return rank_documents(documents, index, queries, best)
