"""Reconciliation per deployment batch.

A *load* is one arrival of a row, named by its key columns (for orders their id
and the time they were loaded). The clone says which batch brought each of its
rows. The source doesn't: a deployment plan lists the batch of each load, and
may lack some loads or repeat them.

Two tables are compared by short fingerprints of their rows, so the exchange
between executors carries a few numbers for each row and not the row itself.
Equal rows of a batch are counted before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinscope.functions.rows import col, row_hash
from twinscope.operators.reconcile import MATCH, MISMATCH, aligned
from twinscope.session import shared_folder

LOAD = ("order_id", "loaded_at")


def load_key(keys: Sequence[str]) -> Column:
    """The key columns as one value; NULLs in it are equal."""
    return F.struct(*[col(k).alias(f"k{i}") for i, k in enumerate(keys)])


def planned_batches(plan: DataFrame, keys: Sequence[str] = LOAD, batch: str = "batch_id") -> DataFrame:
    """``load`` and ``batch``: one row for each load of the plan, however often it is listed."""
    return plan.groupBy(load_key(keys).alias("load")).agg(F.min(col(batch)).alias("batch"))


def with_planned_batch(
    source: DataFrame, plan: DataFrame, name: str, keys: Sequence[str] = LOAD, batch: str = "batch_id"
) -> DataFrame:
    """The source's rows with their planned batch in a new column ``name``, NULL where the plan lacks the load."""
    rows = source.select(F.struct(*[col(c) for c in source.columns]).alias("row"), load_key(keys).alias("load"))
    found = rows.join(planned_batches(plan, keys, batch), "load", "left")
    return found.select("row.*", F.col("batch").alias(name))


def batch_reconciliation(
    source: DataFrame, clone: DataFrame, plan: DataFrame, keys: Sequence[str] = LOAD, batch: str = "batch_id"
) -> DataFrame:
    """What each batch lost, added or changed on its way into the clone.

    One row per batch found on either side, NULL being one: ``source_rows`` and
    ``clone_rows``, which add up to the tables' row counts; ``missing_rows``,
    source rows whose load is nowhere in the clone; ``extra_rows``, clone rows
    whose load is nowhere in the source; ``changed_rows``, clone rows whose load
    the source has, but not with the same values in the common columns.
    """
    shared_folder(source.sparkSession)
    kind = clone.schema[batch].dataType
    s, c, _ = aligned(source.drop(batch).withColumn(batch, F.lit(None).cast(kind)), clone)

    def counted(df: DataFrame, in_source: int) -> DataFrame:
        values = df.drop(batch)
        return df.select(
            load_key(keys).alias("load"),
            F.struct(row_hash(values, 1).alias("a"), row_hash(values, 2).alias("b")).alias("print"),
            col(batch).alias("batch"),
            F.lit(in_source).alias("s"),
            F.lit(1 - in_source).alias("c"),
        )

    rows = counted(s, 1).unionByName(counted(c, 0)).groupBy("load", "print", "batch").agg(F.sum("s").alias("s"), F.sum("c").alias("c")).checkpoint()
    loads = rows.groupBy("load").agg(F.sum("s").alias("in_source"), F.sum("c").alias("in_clone"))
    same = rows.groupBy("load", "print").agg(F.sum("s").alias("equal"))
    none = F.lit(0)
    of_source = loads.where("in_source > 0").join(planned_batches(plan, keys, batch), "load", "left").select(
        "batch",
        F.col("in_source").alias("source_rows"),
        none.alias("clone_rows"),
        F.when(F.col("in_clone") == 0, F.col("in_source")).otherwise(none).alias("missing_rows"),
        none.alias("extra_rows"),
        none.alias("changed_rows"),
    )
    known = F.col("in_source") > 0
    of_clone = rows.where("c > 0").join(loads, "load").join(same, ["load", "print"]).select(
        "batch",
        none.alias("source_rows"),
        F.col("c").alias("clone_rows"),
        none.alias("missing_rows"),
        F.when(known, none).otherwise(F.col("c")).alias("extra_rows"),
        F.when(known & (F.col("equal") == 0), F.col("c")).otherwise(none).alias("changed_rows"),
    )
    counts = ["source_rows", "clone_rows", "missing_rows", "extra_rows", "changed_rows"]
    totals = of_source.unionByName(of_clone).groupBy(F.col("batch").alias(batch)).agg(*[F.sum(n).cast("bigint").alias(n) for n in counts])
    clean = (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0) & (F.col("changed_rows") == 0)
    return totals.withColumn("status", F.when(clean, MATCH).otherwise(MISMATCH))
