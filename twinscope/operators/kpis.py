"""KPI evaluation and reconciliation between a schema and its clone.

KPI definitions live in a rule table (``kpi_id``, ``kpi_name``, ``kpi_value``)
whose ``kpi_value`` holds SQL text, not a value. Every definition runs against
both schemas; the two values are then compared:

* ``Error`` when either side failed (no text, not a query, an error, no row);
* both cells numeric (booleans are not) and non-NULL: the difference is
  source minus clone, computed exactly for integers and decimals and as
  DOUBLE when either side is floating point; ``Match`` only at 0, or within a
  relative tolerance when one is given. NaN never matches;
* otherwise the texts are compared, two NULLs matching, with no difference.

A failing KPI never changes another KPI's result. Definitions are joined by
position, so repeated rows repeat in the report.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from twinscope.functions.types import is_floating, is_numeric
from twinscope.operators.rules import NO_ROW, Cell, Probe, evaluate, rule_settings
from twinscope.sources.tableset import TableSet

VALUES_SCHEMA = T.StructType(
    [
        T.StructField("kpi_id", T.LongType()),
        T.StructField("kpi_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
COMPARE_SCHEMA = T.StructType(
    [
        T.StructField("kpi_id", T.LongType()),
        T.StructField("kpi_name", T.StringType()),
        T.StructField("source_value", T.StringType()),
        T.StructField("clone_value", T.StringType()),
        T.StructField("difference", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)
MATCH, MISMATCH, ERROR = "Match", "Mismatch", "Error"


def both_sides(run, spark: SparkSession, source: TableSet, clone: TableSet):
    """Run ``run`` on both schemas at once; their Spark jobs share the cluster."""
    with rule_settings(spark), ThreadPoolExecutor(2) as pool:
        s_future = pool.submit(run, source)
        c_future = pool.submit(run, clone)
        return s_future.result(), c_future.result()


def load_kpis(kpis: DataFrame) -> list[tuple[int | None, str | None, str | None]]:
    """The KPI definitions: a rule table, small by nature, read to the driver."""
    return [
        (r["kpi_id"], r["kpi_name"], r["kpi_value"])
        for r in kpis.select("kpi_id", "kpi_name", "kpi_value").collect()
    ]


def outcome(cell: Cell) -> tuple[str | None, str | None]:
    """(value, error) of a KPI: no row is an error, and a failed value is NULL."""
    if not cell.ok:
        return None, cell.error
    if not cell.has_row:
        return None, NO_ROW
    return cell.value, None


def evaluate_kpis(
    spark: SparkSession, schema: TableSet, definitions: list[tuple[int | None, str | None, str | None]]
) -> list[Cell]:
    return evaluate(spark, schema, [Probe(text) for _, _, text in definitions])


def kpi_values(spark: SparkSession, schema: TableSet, kpis: DataFrame) -> DataFrame:
    """One row per KPI definition: its value on ``schema`` as text, type and error."""
    definitions = load_kpis(kpis)
    cells = evaluate_kpis(spark, schema, definitions)
    rows = []
    for (kpi_id, name, _), cell in zip(definitions, cells):
        value, error = outcome(cell)
        rows.append((kpi_id, name, value, cell.type_name, error))
    return spark.createDataFrame(rows, VALUES_SCHEMA)


def _double(cell: Cell) -> float:
    return float(cell.value) if cell.number is None else cell.number


def _number(text: str) -> Decimal | None:
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


def compare_cells(source: Cell, clone: Cell, tolerance: float = 0.0) -> tuple[float | None, str]:
    """(difference, status) of one KPI's two outcomes."""
    s_value, s_error = outcome(source)
    c_value, c_error = outcome(clone)
    if s_error is not None or c_error is not None:
        return None, ERROR
    s_type, c_type = source.data_type, clone.data_type
    if (
        s_value is not None
        and c_value is not None
        and s_type is not None
        and c_type is not None
        and is_numeric(s_type)
        and is_numeric(c_type)
    ):
        floating = is_floating(s_type) or is_floating(c_type)
        # a FLOAT's text is shorter than its value, so doubles come from the cell
        s_num = _double(source) if floating else _number(s_value)
        c_num = _double(clone) if floating else _number(c_value)
        if s_num is not None and c_num is not None:
            diff = s_num - c_num
            as_double = float(diff)
            if floating and (math.isnan(s_num) or math.isnan(c_num) or math.isnan(as_double)):
                return as_double, MISMATCH
            if tolerance == 0:
                ok = diff == 0
            elif floating:
                ok = abs(diff) <= tolerance * max(abs(s_num), abs(c_num))
            else:
                ok = abs(diff) <= Decimal(repr(tolerance)) * max(abs(s_num), abs(c_num))
            return as_double, MATCH if ok else MISMATCH
    return None, MATCH if s_value == c_value else MISMATCH


def kpi_compare(
    spark: SparkSession,
    source: TableSet,
    clone: TableSet,
    kpis: DataFrame,
    tolerance: float = 0.0,
) -> DataFrame:
    """Reconcile every KPI definition between ``source`` and ``clone``."""
    if tolerance < 0 or math.isnan(tolerance):
        raise ValueError("tolerance must be 0 or more")
    definitions = load_kpis(kpis)
    s_cells, c_cells = both_sides(
        lambda schema: evaluate_kpis(spark, schema, definitions), spark, source, clone
    )
    rows = []
    for (kpi_id, name, _), s_cell, c_cell in zip(definitions, s_cells, c_cells):
        diff, status = compare_cells(s_cell, c_cell, tolerance)
        rows.append((kpi_id, name, outcome(s_cell)[0], outcome(c_cell)[0], diff, status))
    return spark.createDataFrame(rows, COMPARE_SCHEMA)
