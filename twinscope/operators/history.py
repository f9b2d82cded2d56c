"""Stored KPIs per slice of a table, such as per deployment batch.

A KPI is any SQL query, so it can't be grouped by the slice. Instead, the
table is written once with its slices apart, and each KPI runs on one slice at a
time: all slices together cost about one scan of the table for each KPI, and
not one for each KPI and slice. KPIs that don't name the table run once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscope.functions.rows import col
from twinscope.operators.kpis import COMPARE_SCHEMA, outcome, both_sides, compare_cells, evaluate_kpis, load_kpis
from twinscope.operators.rules import Cell, rule_settings
from twinscope.session import fresh_folder
from twinscope.sources.tableset import TableSet

#: Slices whose KPIs run at once.
SLICE_THREADS = 4


class Slices:
    """A table written with its slices apart; each can be read alone, with the table's own columns."""

    def __init__(self, df: DataFrame, label: str, folder: str, hide: bool = False) -> None:
        """Column ``label`` names each row's slice; NULL is a slice too. With ``hide`` the slices lack this column."""
        self.spark, self.folder = df.sparkSession, folder
        self.schema = T.StructType([f for f in df.schema.fields if not (hide and f.name == label)])
        names = {c.lower() for c in df.columns}
        self.part = next(n for n in (f"slice{i}" for i in range(len(names) + 1)) if n not in names)
        text = next(n for n in (f"label{i}" for i in range(len(names) + 1)) if n not in names)
        # a digest is a safe folder name whatever the label holds
        part = F.coalesce(F.concat(F.lit("s"), F.sha2(F.col(text).cast("binary"), 256)), F.lit("none"))
        df.withColumn(text, col(label).cast("string")).withColumn(self.part, part).write.partitionBy(self.part).parquet(folder)
        written = self.spark.read.schema(T.StructType([T.StructField(text, T.StringType()), T.StructField(self.part, T.StringType())])).parquet(folder)
        self.parts: dict[str | None, str] = {r[1]: r[0] for r in written.groupBy(self.part).agg(F.any_value(text)).collect()}

    def labels(self) -> set[str | None]:
        return set(self.parts)

    def rows(self, label: str | None) -> DataFrame:
        """The rows of one slice; none if the table lacks it."""
        if label not in self.parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{self.part}={self.parts[label]}")


def kpi_history(
    spark: SparkSession,
    source: TableSet,
    clone: TableSet,
    kpis: DataFrame,
    table: str,
    source_slices: Slices,
    clone_slices: Slices,
    name: str = "batch_id",
) -> DataFrame:
    """Reconcile every KPI between both schemas for each slice of ``table``.

    One row per KPI definition and slice found on either side: the slice in
    column ``name``, then the columns of ``kpi_compare``. On a side that lacks
    the slice the table is empty. A KPI that fails on one slice leaves its
    other slices and the other KPIs alone.
    """
    definitions = load_kpis(kpis)
    sliced = [table.lower() in (text or "").lower() for _, _, text in definitions]
    labels = sorted(source_slices.labels() | clone_slices.labels(), key=lambda v: (v is not None, v or ""))
    slices = {id(source): source_slices, id(clone): clone_slices}

    def run(wanted: bool, label: str | None = None) -> tuple[list[Cell], list[Cell]]:
        chosen = [d for d, own in zip(definitions, sliced, strict=True) if own == wanted]

        def on(schema: TableSet) -> list[Cell]:
            tables = dict(schema.tables)
            if wanted:
                tables[schema.spelling(table)] = slices[id(schema)].rows(label)
            return evaluate_kpis(spark, TableSet(schema.name, tables), chosen) if chosen else []

        return both_sides(on, spark, source, clone)

    with rule_settings(spark), ThreadPoolExecutor(SLICE_THREADS) as pool:
        common = run(False)
        per_slice = list(pool.map(lambda label: run(True, label), labels))
    out = []
    for label, cells in zip(labels, per_slice, strict=True):
        own, shared = zip(*cells, strict=True), zip(*common, strict=True)
        for (kpi_id, kpi_name, _), changes in zip(definitions, sliced, strict=True):
            s_cell, c_cell = next(own if changes else shared)
            difference, status = compare_cells(s_cell, c_cell)
            out.append((label, kpi_id, kpi_name, outcome(s_cell)[0], outcome(c_cell)[0], difference, status))
    return spark.createDataFrame(out, T.StructType([T.StructField(name, T.StringType()), *COMPARE_SCHEMA.fields]))


def slice_table(df: DataFrame, label: str, hide: bool = False) -> Slices:
    """The table sliced by one of its columns, below the cluster's shared folder.

    With ``hide`` the column only tells the slices apart and is no column of theirs.
    """
    return Slices(df, label, fresh_folder(df.sparkSession, "slices"), hide)
