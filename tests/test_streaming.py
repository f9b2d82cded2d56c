"""Streaming checks end equal to their batch counterparts, across a restart."""

from __future__ import annotations

from twinscope.operators import kpis, quality, reconcile
from twinscope.sources.tableset import TableSet
from twinscope.streaming import keys as key_stream
from twinscope.streaming import kpis as kpi_stream
from twinscope.streaming import quality as quality_stream

SCHEMA = "order_id bigint, status string, d double, tags array<string>"
FIRST = [(1, "A", 0.5, ["x"]), (1, "A", 0.5, ["x"]), (2, None, float("nan"), None), (3, "B", -0.0, [])]
SECOND = [(1, "A", 0.5, ["x"]), (2, None, float("nan"), None), (3, "B", 0.0, []), (4, "C", None, ["y", None])]


def arrive(spark, rows, inbox):
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.mode("append").parquet(inbox)


def stream(spark, inbox, files=1):
    reader = spark.readStream.schema(SCHEMA)
    if files:
        reader = reader.option("maxFilesPerTrigger", files)
    return reader.parquet(inbox)


def test_quality_stream_survives_restart(spark, tmp_path):
    inbox, progress, ckpt = (str(tmp_path / n) for n in ("in", "progress", "ckpt"))
    for rows in (FIRST, SECOND):
        arrive(spark, rows, inbox)
        query = quality_stream.start_quality_stream(stream(spark, inbox), progress, ckpt)
        query.awaitTermination()
        assert any("rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics)
    checks = quality_stream.current_checks(spark, progress, spark.createDataFrame([], SCHEMA).schema, "t")
    got = {r.check_name: r.actual for r in checks.collect()}
    batch = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    want = {r.check_name: r.actual for r in quality.quality_checks(batch, "t").collect()}
    assert got == want == {"Row Count": 8, "Duplicates": 3}


def test_key_stream_matches_batch(spark, tmp_path):
    inbox, state, ckpt = (str(tmp_path / n) for n in ("in", "state", "ckpt"))
    source = spark.createDataFrame(FIRST + [(9, "Z", None, None)], SCHEMA)
    for rows in (FIRST, SECOND):
        arrive(spark, rows, inbox)
        key_stream.start_key_stream(stream(spark, inbox), "order_id", state, ckpt).awaitTermination()
    from pyspark.sql import types as T

    got = key_stream.current_reconciliation(spark, source, "order_id", T.LongType(), state)
    want = reconcile.key_reconciliation(source, spark.createDataFrame(FIRST + SECOND, SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_kpi_stream_matches_batch(spark, tmp_path):
    inbox, state, ckpt = (str(tmp_path / n) for n in ("in", "state", "ckpt"))
    lines = spark.createDataFrame([(1, 1)], "order_id bigint, line_no int")
    static = TableSet("source", {"order_data": spark.createDataFrame([], SCHEMA), "order_lines": lines})
    defs = spark.createDataFrame(
        [(1, "n", "SELECT COUNT(*) FROM order_data"), (2, "lines", "SELECT COUNT(*) FROM order_lines"),
         (3, "bad", "SELECT nope FROM order_data")],
        "kpi_id bigint, kpi_name string, kpi_value string",
    )
    for rows in (FIRST, SECOND):  # two files each, one a batch: four batches in all
        arrive(spark, rows, inbox)
        kpi_stream.start_kpi_stream(stream(spark, inbox), state, ckpt).awaitTermination()
    schema = spark.createDataFrame([], SCHEMA).schema
    values = kpi_stream.current_values(spark, schema, "order_data", static, defs, state)
    got = sorted((r.kpi_id, r.value, r.error is None) for r in values.collect())
    full = TableSet("source", {"order_data": spark.createDataFrame(FIRST + SECOND, SCHEMA), "order_lines": lines})
    want = sorted((r.kpi_id, r.value, r.error is None) for r in kpis.kpi_values(spark, full, defs).collect())
    assert got == want == [(1, "8", True), (2, "1", True), (3, None, False)]


def test_batches_are_written_once_and_partial_attempts_stay_hidden(spark, tmp_path):
    from pyspark.sql import types as T

    from twinscope.streaming.landing import read_batches, write_batch_once

    folder = str(tmp_path / "out")
    schema = T.StructType([T.StructField("x", T.LongType())])
    first = spark.createDataFrame([(1,), (2,)], schema)
    write_batch_once(first, folder, 0)
    write_batch_once(first, folder, 0)  # a replay of a committed batch writes nothing
    # An attempt that was cut short before its commit: files exist, no commit.
    spark.createDataFrame([(99,)], schema).write.parquet(f"{folder}/batch_id=1/attempt=cut")
    write_batch_once(spark.createDataFrame([(3,)], schema), folder, 1)
    got = sorted((r.x, r.batch_id) for r in read_batches(spark, folder, schema).collect())
    assert got == [(1, 0), (2, 0), (3, 1)]


def test_a_restarted_writer_skips_committed_batches(spark, tmp_path):
    from pyspark.sql import types as T

    from twinscope.streaming.landing import OnceWriter, read_batches

    folder = str(tmp_path / "out")
    schema = T.StructType([T.StructField("x", T.LongType())])
    OnceWriter(folder)(spark.createDataFrame([(1,)], schema), 0)
    restarted = OnceWriter(folder)
    restarted(spark.createDataFrame([(1,)], schema), 0)  # the replayed batch
    restarted(spark.createDataFrame([(2,)], schema), 1)
    got = sorted((r.x, r.batch_id) for r in read_batches(spark, folder, schema).collect())
    assert got == [(1, 0), (2, 1)]


def test_quality_stream_takes_wide_tables(spark, tmp_path):
    from pyspark.sql import functions as F

    inbox, progress, ckpt = (str(tmp_path / n) for n in ("in", "progress", "ckpt"))
    wide = spark.range(6).select(*[(F.col("id") % 3 + i).alias(f"c{i}") for i in range(80)])
    wide.write.parquet(inbox)
    stream_df = spark.readStream.schema(wide.schema).parquet(inbox)
    quality_stream.start_quality_stream(stream_df, progress, ckpt).awaitTermination()
    got = {r.check_name: r.actual for r in quality_stream.current_checks(spark, progress, wide.schema, "w").collect()}
    assert got == {"Row Count": 6, "Duplicates": 3}
