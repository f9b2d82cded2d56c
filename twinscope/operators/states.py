"""Comparing a table and its copy as they stood at a chosen time.

Rows of one key are versions of it: the latest ones loaded by that time are the
key's *state*. A restatement after it changes nothing, so two sides that are
refreshed at different times can still be compared.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinscope.functions.rows import col, row_hash
from twinscope.operators.reconcile import MATCH, MISMATCH, MISSING_IN_CLONE, MISSING_IN_SOURCE, aligned


def states_as_of(
    source: DataFrame, clone: DataFrame, as_of: datetime, key: str = "order_id", loaded: str = "loaded_at", amount: str = "amount"
) -> DataFrame:
    """Every key's state on both sides at ``as_of``.

    A state is the set of a key's rows with its latest ``loaded`` not after
    ``as_of``: exact repeats are one row, and different rows loaded at once all
    belong to it. Two states match if their sets are equal in the common
    columns. Per key that has a state on either side: when it was loaded and
    the least non-NULL ``amount`` in it, per side, and ``status``.

    Rows are compared by fingerprints, so only these and the shown columns are
    exchanged, and later rows are never read past the filter.
    """
    s, c, _ = aligned(source, clone)

    def versions(df: DataFrame, side: str) -> DataFrame:
        rows = df.where(col(loaded) <= F.lit(as_of).cast(df.schema[loaded].dataType))
        return rows.select(
            col(key).alias("key"), F.lit(side).alias("side"), col(loaded).alias("loaded"), col(amount).alias("amount"),
            row_hash(df, 1).alias("a"), row_hash(df, 2).alias("b"),
        )

    def total(name: str) -> Column:
        return F.sum(F.col(name).cast("decimal(38,0)")).alias(name)

    distinct = versions(s, "s").unionByName(versions(c, "c")).distinct()
    sets = distinct.groupBy("key", "side", "loaded").agg(
        F.min("amount").alias("amount"), F.struct(F.count("*").alias("rows"), total("a"), total("b")).alias("set")
    )
    # the latest version of each side; its other fields only follow along, since a side has one set for each time
    latest = [F.max(F.when(F.col("side") == side, F.struct("loaded", "set", "amount"))).alias(side) for side in ("s", "c")]
    both = sets.groupBy("key").agg(*latest)
    status = (
        F.when(F.col("c").isNull(), MISSING_IN_CLONE)
        .when(F.col("s").isNull(), MISSING_IN_SOURCE)
        .when((F.col("s.loaded") == F.col("c.loaded")) & (F.col("s.set") == F.col("c.set")), MATCH)
        .otherwise(MISMATCH)
    )
    return both.select(
        F.col("key").alias(key),
        F.col("s.loaded").alias(f"source_{loaded}"),
        F.col("c.loaded").alias(f"clone_{loaded}"),
        F.col("s.amount").alias(f"source_{amount}"),
        F.col("c.amount").alias(f"clone_{amount}"),
        status.alias("status"),
    )
