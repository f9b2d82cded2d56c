"""Keys missing on either side while the clone's copy arrives as a stream.

The source table is static. Each micro-batch of the clone is reduced to row
counts per key and landed under its batch id, exactly once. The
current reconciliation sums the landed counts per key and compares them with
the source's counts in one grouping: keys on one side only, with both sides'
row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from twinscope.functions.rows import col
from twinscope.operators.reconcile import one_sided_keys
from twinscope.streaming.landing import OnceWriter, landed


def start_key_stream(
    stream: DataFrame,
    key: str,
    folder: str,
    checkpoint_folder: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing per-batch key counts of the clone stream."""
    write = OnceWriter(f"{folder.rstrip('/')}/counts")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).alias("n")), batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_folder).foreachBatch(
        on_batch
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_reconciliation(
    spark: SparkSession, source: DataFrame, key: str, key_type: T.DataType, folder: str
) -> DataFrame:
    """Keys present on exactly one side, as of the last committed batch."""
    schema = T.StructType([T.StructField(key, key_type), T.StructField("n", T.LongType())])
    clone_counts = landed(spark, f"{folder.rstrip('/')}/counts", schema)
    s = source.select(col(key).alias(key), F.lit(1).alias("_s"), F.lit(0).alias("_c"))
    c = clone_counts.select(col(key).alias(key), F.lit(0).alias("_s"), F.col("n").alias("_c"))
    counts = (
        s.unionByName(c)
        .groupBy(col(key))
        .agg(
            F.sum("_s").cast("bigint").alias("source_rows"),
            F.sum("_c").cast("bigint").alias("clone_rows"),
        )
    )
    return one_sided_keys(counts, key)
