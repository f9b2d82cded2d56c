"""Spelling variants of words, by an index of variable-length grams.

1. Grams that many words hold are looked at letter by letter longer: the
   dictionary is the set of grams that are too frequent to stop at.
2. Every position of a word starts one gram, the shortest that is not in the
   dictionary. All grams of all words are listed, by their position and the
   word's length.
3. One edit only affects the grams that span it. So two grams of a word that
   don't overlap are never both affected, and a near word is on the list of at
   least one of them. Each word therefore merges just two lists, the two that
   are expected to be shortest.
4. What the lists bring together is verified by its edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscope.llm.text import mix
from twinscope.session import shared_folder

#: Letters: those of ASCII and Latin-1 (two signs between them included).
LETTERS = "A-Za-zÀ-ÿ"

#: A gram is frequent if it makes up more than one in so many of all grams; there are fewer frequent ones of a length.
GRAMS = 65_536

#: Letters in the shortest and the longest gram; a gram is packed into 64 bits.
SHORTEST, LONGEST = 2, 8

#: Positions at either end of a word that start grams, so that a very long word has no more lists than others.
ENDS = 16


def count_words(documents: DataFrame, text: str = "text", letters: int = 7) -> DataFrame:
    """``word`` and ``n``: the words with at least so many letters, A-Z lower-cased, and how often they occur."""
    found = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{letters},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return documents.select(F.explode(found).alias("word")).groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.count("*").alias("n"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words as one row of numbers from 1 to 255, each followed by an end mark, and their lengths with it."""
    joined = "\0".join([*words.to_pylist(), ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return (points % 255 + 1).astype(np.uint64), pc.utf8_length(words).to_numpy().astype(np.int64) + 1


def _grams(letters: np.ndarray, start: np.ndarray, room: np.ndarray, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each start the gram there and its length; a frequent gram grows while there is ``room``."""
    gram = letters[start] | letters[start + 1] << np.uint64(8)
    length = np.full(len(start), SHORTEST)
    growing = np.arange(len(start))
    for size, known in enumerate(frequent, SHORTEST):
        if len(known) and len(growing):
            at = np.minimum(np.searchsorted(known, gram[growing]), len(known) - 1)
            growing = growing[known[at] == gram[growing]]
        else:
            growing = growing[:0]
        able = growing[room[growing] > size]
        if size + 1 > LONGEST or not len(able):
            break
        gram[able] |= letters[start[able] + size] << np.uint64(8 * size)
        length[able] = size + 1
        growing = able
    return gram, length


def frequent_grams(words: DataFrame) -> list[np.ndarray]:
    """The dictionary: for each length from the shortest, the frequent grams in order.

    A longer gram is only counted where the one before it is frequent. By their
    share of all grams there are fewer than ``GRAMS`` of each length, however
    many words there are.
    """
    most = words.agg(F.sum(F.length("word"))).first()[0] or 0
    found: list[np.ndarray] = []

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                letters, lengths = _letters(batch.column(0))
                ends = np.cumsum(lengths)
                start = np.setdiff1d(np.arange(len(letters)), ends - 1, assume_unique=True)
                room = np.repeat(ends, lengths)[start] - start
                gram, length = _grams(letters, start, room, found)
                grams, counts = np.unique(gram[length == SHORTEST + len(found)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    for _ in range(SHORTEST, LONGEST):
        grams = words.select("word").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        rows = grams.where(F.col("n") > most / GRAMS).select("gram").collect()
        if not rows:
            break
        found.append(np.sort(np.array([row.gram for row in rows], np.int64).view(np.uint64)))
    return found


def _starts(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions that start a gram, for each word: its number and the position."""
    front = np.minimum(lengths - 1, ENDS)
    count = front + np.minimum(np.maximum(lengths - 1 - ENDS, 0), ENDS)
    word = np.repeat(np.arange(len(lengths)), count)
    place = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    return word, np.where(place < front[word], place, place + (lengths - 1 - count)[word])


def _pair_bits(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64 bits for each word, of which each pair of letters that follow one another sets one.

    One edit takes at most two pairs away and brings at most two.
    """
    following = np.append(letters[1:], np.uint64(0))
    bits = np.uint64(1) << (mix(letters << np.uint64(8) | following) >> np.uint64(58))
    ends = np.cumsum(lengths)
    bits[ends - 1] = 0
    return np.bitwise_or.reduceat(bits, ends - lengths).view(np.int64)


def _keys(gram: np.ndarray, place: np.ndarray, length: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The list of a gram at a place of words of a length, for near words of the same length or a shorter one."""
    where = (place.astype(np.uint64) << np.uint64(33)) | (length.astype(np.uint64) << np.uint64(1)) | shorter.astype(np.uint64)
    return mix(gram ^ mix(where + np.uint64(1))).view(np.int64)


def _decomposed(letters: np.ndarray, lengths: np.ndarray, rule: np.ndarray, frequent: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The grams of each word: word, place, gram and length. No gram is longer than half a word of the length in ``rule``."""
    word, place = _starts(lengths)
    begins = np.cumsum(lengths) - lengths
    room = np.minimum(lengths[word] - place, rule[word] // 2)
    return word, place, *_grams(letters, begins[word] + place, room, frequent)


def _two_lists(words: int, lengths: np.ndarray, word: np.ndarray, place: np.ndarray, size: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word two of its grams that don't overlap, with the shortest lists as far as is known.

    The first is counted from the word's begin and the second from its end, so
    that an edit of the other one leaves it on the same list.
    """
    first, second = np.zeros(words, np.int64), np.zeros(words, np.int64)
    begins = np.searchsorted(word, np.arange(words + 1))
    for length in np.unique(lengths):
        mine = np.flatnonzero(lengths == length)
        rows = begins[mine][:, None] + np.arange(begins[mine[0] + 1] - begins[mine[0]])
        cost, start = often[rows], place[rows]
        end = start + size[rows]
        least = np.full(len(mine), np.inf)
        for cut in np.unique(start[0]).tolist():
            before = np.where((end <= cut) & (start < ENDS), cost, np.inf)
            after = np.where((start >= cut) & (start >= length - 1 - ENDS), cost, np.inf)
            a, b = before.argmin(axis=1), after.argmin(axis=1)
            total = np.take_along_axis(before, a[:, None], 1)[:, 0] + np.take_along_axis(after, b[:, None], 1)[:, 0]
            better = total < least
            least = np.where(better, total, least)
            first[mine[better]], second[mine[better]] = rows[better, a[better]], rows[better, b[better]]
    return first, second


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (``a``, ``b``, with their counts) that differ by one inserted, deleted or replaced letter, once each."""
    frequent = frequent_grams(words)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word on the lists of all its grams, for words of its own length and for those one letter shorter."""
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                letters, lengths = _letters(part.column(0))
                columns = [*part.columns, pa.array(_pair_bits(letters, lengths))]
                for shorter in (0, 1):
                    word, place, gram, _ = _decomposed(letters, lengths, lengths - shorter, frequent)
                    key = _keys(gram, place, lengths[word], np.full(len(word), shorter))
                    yield pa.RecordBatch.from_arrays([pa.array(key), *(c.take(pa.array(word)) for c in columns)], ["key", "b", "b_n", "b_bits"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word with the lists that it merges."""
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                letters, lengths = _letters(part.column(0))
                columns = [*part.columns, pa.array(_pair_bits(letters, lengths))]
                word, place, gram, size = _decomposed(letters, lengths, lengths, frequent)
                # a gram that could not grow on is frequent; the longer it is, the shorter its list
                stuck = np.zeros(len(gram), bool)
                for length, known in enumerate(frequent, SHORTEST):
                    stuck |= (size == length) & np.isin(gram, known)
                chosen = _two_lists(len(lengths), lengths, word, place, size, np.where(stuck, 1e6, 1.0) / 8.0**size)
                every = np.arange(len(lengths))
                for longer in (0, 1):
                    for side, row in enumerate(chosen):  # behind an inserted letter all places move by one
                        key = _keys(gram[row], place[row] + longer * side, lengths + longer, np.full(len(every), longer))
                        yield pa.RecordBatch.from_arrays([pa.array(key), *columns], ["key", "a", "a_n", "a_bits"])

    rows = words.select("word", "n")
    lists = rows.mapInArrow(listed, "key long, b string, b_n long, b_bits long")
    asked = rows.mapInArrow(merged, "key long, a string, a_n long, a_bits long")
    near = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    alike = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= 4
    return asked.join(lists, "key").where(near & alike & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The accepted form of each ``word``: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has distinct words of four letters or more and their counts ``n``.
    Two words are near if one inserted, deleted or replaced letter turns one
    into the other, and ``n_near`` counts a word's near ones. Its ``form`` is
    the most frequent of these (of several, the first in code-point order) if
    that occurs at least ``times`` as often as the word; otherwise it is null.
    ``root`` is where following the forms ends, the word itself if it has none.
    """
    shared_folder(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    pairs = near_words(words)
    side = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    best = pairs.select(side.alias("p")).select("p.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    accepted = -F.col("best.order") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        F.when(accepted, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    # counts grow at least `times`-fold along the forms, so a few rounds reach all ends
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next").checkpoint()
        if roots.where("_next is not null").isEmpty():
            break
        roots = roots.drop("_next")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(documents: DataFrame, text: str = "text", letters: int = 7, least: int = 2) -> DataFrame:
    """``group_variants`` of all words with at least so many letters and occurrences in the documents.

    Null and empty texts have no words, repeated documents count each time,
    other columns are not read, and an empty table gives an empty one.
    """
    return group_variants(count_words(documents, text, letters).where(F.col("n") >= least))
