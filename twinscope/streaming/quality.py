"""Row-count and duplicate checks kept current while a table arrives as a stream.

One streaming aggregation keeps, in Spark's state store, the number of copies
of every distinct row and, through an empty grouping set next to the whole-row
one, the number of all rows. In update mode each micro-batch emits the new
totals of the groups it touched: the running row count, and every distinct row
it touched with its copies so far.

``foreachBatch`` keeps two small things per micro-batch, written exactly once
per batch id (see ``landing``): the running row count, and the touched rows
that now have two or more copies. The current
duplicate check counts the distinct rows among those; rows seen once never
leave the state store. The state is as large as the table's distinct rows, so
it is kept on disk (RocksDB), not in executor memory. Everything runs in the JVM, and the query's checkpoint
(offsets and state) makes the result exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from twinscope.functions.rows import col, comparable
from twinscope.operators.quality import _details, _duplicate_struct, _row_count_struct
from twinscope.session import sql_conf
from twinscope.streaming.landing import OnceWriter, read_batches

ROW_GROUP, ALL_ROWS = "row", "all"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_key(field: T.StructField) -> Column:
    """A whole-row key whose stored form is equal exactly when the values are.

    NaN and -0.0 are normalised explicitly, so the key does not depend on
    how a writer encoded them.
    """
    value = comparable(field)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        c = col(field.name)
        value = (
            F.when(F.isnan(c), F.lit(float("nan")).cast(field.dataType))
            .when(c == 0, F.lit(0.0).cast(field.dataType))
            .otherwise(c)
        )
    return value


def copy_counts(stream: DataFrame) -> DataFrame:
    """Running copies per distinct row plus one running total of all rows.

    Columns: ``row`` (a struct of the whole row), ``copies`` and ``level``
    ('row' or 'all'). The row is one grouping key, so tables of any width fit
    the grouping sets.
    """
    keys = [_state_key(f).alias(f"k{i}") for i, f in enumerate(stream.schema.fields)]
    keyed = stream.select(F.struct(*keys).alias("row"))
    counted = keyed.groupingSets([["row"], []], "row").agg(
        F.count(F.lit(1)).alias("copies"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, ROW_GROUP).otherwise(ALL_ROWS)
    return counted.select("row", "copies", level.alias("level"))


def start_quality_stream(
    stream: DataFrame,
    progress_folder: str,
    checkpoint_folder: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the checks current; progress is written below ``progress_folder``."""
    write = OnceWriter(progress_folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write(batch.where((F.col("level") == ALL_ROWS) | (F.col("copies") >= 2)), batch_id)

    writer = (
        copy_counts(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_folder)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    # a query takes its settings when it starts; a restarted one keeps the store it began with
    with sql_conf(stream.sparkSession, STATE_STORE, ROCKSDB):
        return writer.start()


def copy_counts_schema(spark: SparkSession, stream_schema: T.StructType) -> T.StructType:
    """The schema of ``copy_counts`` for a stream with ``stream_schema``."""
    return copy_counts(spark.createDataFrame([], stream_schema)).schema


def current_checks(
    spark: SparkSession,
    progress_folder: str,
    stream_schema: T.StructType,
    table_name: str,
    min_rows: int = 1,
) -> DataFrame:
    """The row-count and duplicate checks as of the last committed batch."""
    progress = read_batches(spark, progress_folder, copy_counts_schema(spark, stream_schema))
    is_row = F.col("level") == ROW_GROUP
    profile = progress.agg(
        F.coalesce(F.max(F.when(~is_row, F.col("copies"))), F.lit(0)).cast("bigint").alias("rows"),
        F.count_distinct(F.when(is_row, F.col("row"))).cast("bigint").alias("duplicate_groups"),
    )
    return _details(
        profile,
        table_name,
        [_row_count_struct(F.col("rows"), min_rows), _duplicate_struct(F.col("duplicate_groups"))],
    )
