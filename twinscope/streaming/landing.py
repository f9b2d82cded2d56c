"""Writing micro-batch output exactly once, without deleting anything.

``foreachBatch`` may run a micro-batch again after a failure (same batch id,
same input). Each attempt writes to a folder of its own,
``<folder>/batch_id=<id>/attempt=<uuid>``, and only after that write succeeds
records (batch id, attempt) in a small append-only commit log,
``<folder>/_commits``. A batch already in the log is not written again, and
readers see only committed attempts, one per batch. An attempt cut short
before its commit stays invisible; nothing is overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
COMMIT_SCHEMA = "batch_id bigint, attempt string"


def _commits(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{folder.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None


def committed(spark: SparkSession, folder: str, batch_id: int) -> bool:
    commits = _commits(spark, folder)
    return commits is not None and commits.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def _write_attempt(batch: DataFrame, base: str, batch_id: int) -> None:
    attempt = uuid.uuid4().hex
    batch.write.mode("errorifexists").parquet(f"{base}/batch_id={batch_id}/attempt={attempt}")
    batch.sparkSession.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA).write.mode(
        "append"
    ).parquet(f"{base}/{COMMITS}")


def write_batch_once(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``batch`` as the output of micro-batch ``batch_id``, unless already done."""
    base = folder.rstrip("/")
    if not committed(batch.sparkSession, base, batch_id):
        _write_attempt(batch, base, batch_id)


class OnceWriter:
    """A ``foreachBatch`` writer of one query's outputs into ``folder``, exactly once.

    Only the batch that was in flight when the query stopped can be replayed, so
    the commit log is looked up for the first micro-batch alone; each later one
    costs one write and one commit record.
    """

    def __init__(self, folder: str) -> None:
        self.base = folder.rstrip("/")
        self._last: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = self._last is None
        if batch_id == self._last or first and committed(batch.sparkSession, self.base, batch_id):
            self._last = batch_id
            return
        _write_attempt(batch, self.base, batch_id)
        self._last = batch_id


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every committed micro-batch output, with the writer's schema plus ``batch_id``."""
    base = folder.rstrip("/")
    commits = _commits(spark, base)
    with_keys = T.StructType(
        [
            *schema.fields,
            T.StructField("batch_id", T.LongType()),
            T.StructField("attempt", T.StringType()),
        ]
    )
    if commits is None:
        return spark.createDataFrame([], with_keys).drop("attempt")
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    data = spark.read.schema(with_keys).parquet(base)
    return data.join(chosen, ["batch_id", "attempt"]).select(
        *schema.fieldNames(), "batch_id"
    )


def landed(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Everything landed so far, with the stream's own schema."""
    return read_batches(spark, folder, schema).drop("batch_id")
