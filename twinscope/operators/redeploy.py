"""Loading what a deployment lost.

A load (see ``twinscope.operators.batches``) is lost if the clone has no row of
it. ``redeploy`` writes a copy of the clone's table that also holds the rows of
all lost loads. The copy is written whole under a name of its own, checked, and
only then gets its final name: a run that stops part-way leaves no table that
others could take for the result, and the next run starts afresh.

Lost loads are found by their keys alone, so whole rows only move where a load
is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscope.functions.rows import col
from twinscope.operators.batches import LOAD, load_key, planned_batches
from twinscope.operators.mirror import STAGING_PREFIX
from twinscope.session import shared_folder
from twinscope.sources.tableset import namespace_path, quote_identifier


def lost_rows(
    source: DataFrame, clone: DataFrame, plan: DataFrame, keys: Sequence[str] = LOAD, batch: str = "batch_id"
) -> DataFrame:
    """The source's rows whose load the clone lacks, as often as the source has them, in the clone's columns.

    ``batch`` is the load's planned batch, NULL where the plan lacks it; a column
    that only the clone has is NULL, and one that only the source has is left out.
    """
    load = load_key(keys).alias("load")
    lost = source.select(load).distinct().join(clone.select(load).distinct(), "load", "left_anti")
    lost = lost.join(planned_batches(plan, keys, batch), "load", "left")
    rows = source.select(load, F.struct(*[col(c) for c in source.columns]).alias("row"))
    found = rows.join(lost, "load")
    spelled = {c.lower(): c for c in source.columns}

    def value(name: str):
        if name.lower() == batch.lower():
            return F.col("batch")
        return F.col("row").getField(spelled[name.lower()]) if name.lower() in spelled else F.lit(None)

    return found.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in clone.schema.fields])


def redeploy(
    source: DataFrame,
    clone: DataFrame,
    plan: DataFrame,
    namespace: str,
    table: str,
    keys: Sequence[str] = LOAD,
    batch: str = "batch_id",
    fmt: str = "parquet",
) -> DataFrame:
    """Write the clone's rows and the lost ones into the new table ``namespace.table``; returns the added rows.

    The clone itself isn't changed. With the new table as the clone, another
    run adds nothing. An existing table is refused, and a copy that lacks a row
    or a load raises before it gets its name.
    """
    spark = source.sparkSession
    shared_folder(spark)
    path = namespace_path(spark, namespace)
    final = f"{path}.{quote_identifier(table)}"
    if spark.catalog.tableExists(final):
        raise ValueError(f"table {final} exists already")
    added = lost_rows(source, clone, plan, keys, batch).checkpoint()
    staging = f"{path}.{quote_identifier(f'{STAGING_PREFIX}{table}_{uuid.uuid4().hex[:12]}')}"
    clone.unionByName(added).write.format(fmt).saveAsTable(staging)
    written = spark.table(staging)
    wanted, found = clone.count() + added.count(), written.count()
    load = load_key(keys).alias("load")
    missing = source.select(load).distinct().join(written.select(load).distinct(), "load", "left_anti").count()
    if found != wanted or missing:
        raise RuntimeError(f"the copy {staging} has {found} of {wanted} rows and lacks {missing} loads")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {quote_identifier(namespace)}.{quote_identifier(table)}")
    return added
