"""Uniform shuffle into shards of exact size.

How many rows each partition sends to each shard is drawn first: the matrix of
these counts follows the multivariate hypergeometric law that a perfect shuffle
of all rows would give, and its columns add up to the exact shard sizes. Each
partition then deals its own rows at random by its row of the matrix, the rows
move to their shards, and each shard is put in random order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscope.session import shared_folder

#: With more partitions, neighbours are read together, so the matrix has at most this many rows.
MAX_PARTITIONS = 16_384


def hypergeometric(good: int, bad: int, drawn: int, random: np.random.Generator) -> int:
    """How many good items are among ``drawn`` ones taken without putting back.

    The chances of all counts within 12 standard deviations of the most likely
    one follow from their ratios, which works for populations of any size.
    """
    total = good + bad
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    peak = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    spread = math.sqrt(drawn * (good / total) * (bad / total) * (total - drawn) / max(1, total - 1))
    reach = math.ceil(12 * spread) + 12
    up = np.arange(peak, min(high, peak + reach), dtype=np.float64)
    down = np.arange(peak, max(low, peak - reach), -1, dtype=np.float64)
    above = np.cumprod((good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1)))
    below = np.cumprod(down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1)))
    chances = np.cumsum(np.concatenate([below[::-1], [1.0], above]))
    return peak - len(below) + int(np.searchsorted(chances, random.random() * chances[-1], "right"))


def deal(rooms: np.ndarray, drawn: int, random: np.random.Generator) -> np.ndarray:
    """How many of ``drawn`` items go to each shard, given the places left in each."""
    out, left = np.zeros_like(rooms), int(rooms.sum())
    for shard, room in enumerate(rooms.tolist()):
        left -= room
        out[shard] = hypergeometric(room, left, drawn, random)
        drawn -= int(out[shard])
    return out


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0, cell_rows: int = 1_000_000, cell_bytes: int = 128 << 20) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, to each row.

    Shard sizes differ by one row at most, slots count from 0 without gaps, and
    every assignment is equally likely. Rows are only counted, never compared:
    nulls, empty texts and repeated rows each take a slot of their own, and an
    empty table gives an empty one. Columns named ``shard`` or ``slot`` are
    replaced. ``seed`` repeats a shuffle of equal partitions.

    A shard is ordered in cells of about ``cell_rows`` rows or ``cell_bytes`` of
    text, whichever is less, so no task holds a whole shard. The rows are checkpointed once in the cluster's shared folder,
    and dealing them is repeatable from there; pass only the columns that have
    to move.
    """
    shared_folder(rows.sparkSession)
    rows = rows.drop("shard", "slot").select(F.struct("*").alias("row")).coalesce(MAX_PARTITIONS).checkpoint()
    rows = rows.withColumn("part", F.spark_partition_id())
    texts = [F.octet_length(F.col(f"row.`{f.name}`")) for f in rows.schema["row"].dataType if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    size = sum((F.coalesce(text, F.lit(0)) for text in texts), F.lit(0).cast("long"))
    found = rows.groupBy("part").agg(F.count("*"), F.sum(size)).collect()
    counts, held = {part: count for part, count, _ in found}, sum(size for _, _, size in found)
    total = sum(counts.values())
    rooms = np.array([total // shards + (shard < total % shards) for shard in range(shards)], np.int64)
    random, matrix = np.random.default_rng(seed), {}
    for part in sorted(counts):
        matrix[part] = deal(rooms, counts[part], random)
        rooms = rooms - matrix[part]
    sent = rows.sparkSession.sparkContext.broadcast(matrix)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = random = None
        for batch in batches:
            if not len(batch):
                continue
            if random is None:
                part = batch.column(1)[0].as_py()
                left, random = sent.value[part].copy(), np.random.default_rng([seed, part])
            took = deal(left, len(batch), random)
            left -= took
            shard = random.permutation(np.repeat(np.arange(shards, dtype=np.int32), took))
            key = random.integers(0, 1 << 62, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shard), pa.array(key)], ["row", "shard", "key"])

    cells = max(1, -(-total // (shards * cell_rows)), -(-held // (shards * cell_bytes)))
    schema = T.StructType([rows.schema["row"], T.StructField("shard", T.IntegerType()), T.StructField("key", T.LongType())])
    moved = rows.mapInArrow(dealt, schema).withColumn("cell", F.col("key") % cells)
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = moved.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key"))
    placed = moved.withColumn("place", place).join(offsets, ["shard", "cell"])
    return placed.select("row.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
