"""Session helpers: the shared folder for intermediate data and scoped settings."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, as set by ``spark.checkpoint.dir``.

    Intermediate tables, streaming state and reports default to places below it,
    so that every executor can reach them and they survive the loss of one.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder the whole cluster shares"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, not yet existing path below the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def sql_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a SQL setting for the duration of a block, then restore it.

    Nothing is changed when the setting already has the value, so blocks that
    run at once in several threads and agree on the value do not interfere.
    """
    before = spark.conf.get(key, None)
    if before == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
