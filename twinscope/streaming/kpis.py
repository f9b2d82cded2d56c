"""Stored KPI values kept current while the fact table arrives as a stream.

A KPI is arbitrary SQL, so it cannot be maintained incrementally in general.
Each micro-batch of the fact table is landed exactly once (see ``landing``), and
the KPIs are evaluated when their values are asked for, over everything landed
so far plus the schema's static tables: the cost doesn't grow with the number of
batches, and the values are those of a batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from twinscope.operators import kpis
from twinscope.sources.tableset import TableSet
from twinscope.streaming.landing import OnceWriter, landed


def start_kpi_stream(
    stream: DataFrame, folder: str, checkpoint_folder: str, available_now: bool = True
) -> StreamingQuery:
    """Land the fact table's ``stream`` below ``folder`` as its batches arrive."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_folder).foreachBatch(
        OnceWriter(f"{folder.rstrip('/')}/landed")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_values(
    spark: SparkSession,
    stream_schema: T.StructType,
    table: str,
    static: TableSet,
    kpi_table: DataFrame,
    folder: str,
) -> DataFrame:
    """The KPIs over all that has landed as ``table``: kpi_id, kpi_name, value, value_type, error."""
    tables = dict(static.without([table]).tables)
    tables[table] = landed(spark, f"{folder.rstrip('/')}/landed", stream_schema)
    return kpis.kpi_values(spark, TableSet(static.name, tables), kpi_table)
