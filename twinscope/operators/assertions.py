"""Stored SQL test cases: selection, runs, summaries and regressions.

The rule table ``test_cases`` holds one assertion per row: ``test_case_id``,
``test_abbreviation``, ``table_name`` (a category as typed by authors),
``test_description``, ``sql_code`` and ``expected_result``.

A run compares the first cell of each statement with the expected text:

* expected: ``expected_result`` without leading or trailing spaces, tabs, CR
  and LF (NULL stays NULL);
* actual: ``'0'`` when the query returns no row, NULL for a NULL cell,
  ``'True'``/``'False'`` for booleans, decimals with their scale (``'5.00'``),
  anything else as ``CAST(v AS STRING)``;
* ``PASS`` when both are equal (two NULLs are equal) or, for floating-point
  and timestamp cells, when the expected text parses to the cell's value;
  ``FAIL`` otherwise; ``ERROR`` with ``'ERROR: '`` and the first 50 characters
  of the message when the statement is missing, not a query, or fails.

``table_name`` is only a category; the statement's own table names bind to
the schema. DDL and DML never run, and one failing test never stops another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscope.operators.kpis import both_sides
from twinscope.operators.rules import Cell, Probe, evaluate
from twinscope.sources.tableset import TableSet

RULE_COLUMNS = [
    "test_case_id",
    "test_abbreviation",
    "table_name",
    "test_description",
    "sql_code",
    "expected_result",
]
RUN_SCHEMA = T.StructType(
    [
        T.StructField("test_case_id", T.LongType()),
        T.StructField("test_case", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
PASS, FAIL, ERROR = "PASS", "FAIL", "ERROR"
BLANKS = " \t\r\n"
ERROR_CHARS = 50


def _lower_columns(test_cases: DataFrame) -> DataFrame:
    by_lower = {c.lower(): c for c in test_cases.columns}
    return test_cases.select(*[F.col(f"`{by_lower[c]}`").alias(c) for c in RULE_COLUMNS])


def test_categories(test_cases: DataFrame) -> DataFrame:
    """Distinct non-NULL categories exactly as stored, sorted."""
    names = _lower_columns(test_cases).select("table_name")
    return names.where(F.col("table_name").isNotNull()).distinct().orderBy("table_name")


def categories_of(schema: TableSet, table: str = "test_cases") -> DataFrame | None:
    """The test categories of a schema, or None when it has no test-case table."""
    return test_categories(schema.table(table)) if schema.has(table) else None


def select_test_cases(
    test_cases: DataFrame,
    category: str | None = None,
    abbreviations: Sequence[str] | None = None,
) -> DataFrame:
    """Test cases of one category (None: all) with the chosen abbreviations, by id.

    The category matches exactly, case included. An abbreviation shared by
    several tests selects them all; repeated rows stay repeated.
    """
    out = _lower_columns(test_cases)
    if category is not None:
        out = out.where(F.col("table_name") == F.lit(category))
    if abbreviations is not None:
        out = out.where(F.col("test_abbreviation").isin(list(abbreviations)))
    return out.orderBy("test_case_id")


def expected_text(expected: str | None) -> str | None:
    return None if expected is None else expected.strip(BLANKS)


def actual_text(cell: Cell) -> str | None:
    """The text form of a cell, as a Python report would print it."""
    if not cell.has_row:
        return "0"
    if cell.value is not None and isinstance(cell.data_type, T.BooleanType):
        return "True" if cell.value == "true" else "False"
    return cell.value


def outcome(cell: Cell, expected: str | None) -> tuple[str | None, str]:
    """(actual, status) of one test."""
    if not cell.ok:
        return f"ERROR: {(cell.error or '')[:ERROR_CHARS]}", ERROR
    actual = actual_text(cell)
    if actual == expected or (cell.has_row and cell.matches):
        return actual, PASS
    return actual, FAIL


def load_tests(test_cases: DataFrame) -> list[tuple]:
    """The test definitions: a rule table, small by nature, read to the driver."""
    return [tuple(r) for r in _lower_columns(test_cases).collect()]


def run_loaded(spark: SparkSession, schema: TableSet, tests: list[tuple]) -> list[tuple]:
    expected = [expected_text(t[5]) for t in tests]
    cells = evaluate(spark, schema, [Probe(t[4], e) for t, e in zip(tests, expected)])
    rows = []
    for t, e, cell in zip(tests, expected, cells):
        actual, status = outcome(cell, e)
        rows.append((t[0], t[1], t[2], e, actual, status))
    return rows


def run_test_cases(spark: SparkSession, schema: TableSet, test_cases: DataFrame) -> DataFrame:
    """One result row per test case row (repeats repeat)."""
    return spark.createDataFrame(run_loaded(spark, schema, load_tests(test_cases)), RUN_SCHEMA)


def test_summary(run: DataFrame) -> DataFrame:
    """Passed, failed and errored tests of a run."""
    status = F.col("status")
    return run.agg(
        F.count_if(status == PASS).cast("bigint").alias("passed"),
        F.count_if(status == FAIL).cast("bigint").alias("failed"),
        F.count_if(status == ERROR).cast("bigint").alias("errors"),
    )


def test_status_by_category(run: DataFrame) -> DataFrame:
    """Passed, failed and errored tests per category (NULL is a category)."""
    status = F.col("status")
    return run.groupBy("category").agg(
        F.count_if(status == PASS).cast("bigint").alias("passed"),
        F.count_if(status == FAIL).cast("bigint").alias("failed"),
        F.count_if(status == ERROR).cast("bigint").alias("errors"),
    )


REGRESSION_SCHEMA = T.StructType(
    [
        T.StructField("test_case_id", T.LongType()),
        T.StructField("test_case", T.StringType()),
        T.StructField("source_status", T.StringType()),
        T.StructField("clone_status", T.StringType()),
        T.StructField("source_actual", T.StringType()),
        T.StructField("clone_actual", T.StringType()),
    ]
)


def test_regression(
    spark: SparkSession, source: TableSet, clone: TableSet, test_cases: DataFrame
) -> DataFrame:
    """Distinct tests whose status differs between the schemas, or whose actual
    text differs while neither side is an error."""
    tests = list(dict.fromkeys(load_tests(test_cases)))
    s_rows, c_rows = both_sides(lambda schema: run_loaded(spark, schema, tests), spark, source, clone)
    out = []
    for s, c in zip(s_rows, c_rows):
        s_actual, s_status = s[4], s[5]
        c_actual, c_status = c[4], c[5]
        changed = s_status != c_status or (
            ERROR not in (s_status, c_status) and s_actual != c_actual
        )
        if changed:
            out.append((s[0], s[1], s_status, c_status, s_actual, c_actual))
    return spark.createDataFrame(out, REGRESSION_SCHEMA)


VALIDATION_SCHEMA = "rule_table string, rule_id bigint, problem string"
MISSING_STATEMENT = "missing statement"
REPEATED_ROW = "repeated row"
ID_REUSED = "id reused"


def _rule_problems(rules: DataFrame, table: str, id_col: str, text_col: str) -> DataFrame:
    rid = F.col(id_col).cast("bigint").alias("rule_id")
    blank = F.col(text_col).isNull() | (F.regexp_replace(F.col(text_col), r"\s+", "") == "")
    missing = rules.where(blank).select(rid, F.lit(MISSING_STATEMENT).alias("problem"))
    cols = [F.col(f"`{c}`") for c in rules.columns]
    repeated = (
        rules.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(rid, F.lit(REPEATED_ROW).alias("problem"))
    )
    reused = (
        rules.distinct()
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(rid, F.lit(ID_REUSED).alias("problem"))
    )
    out = missing.unionByName(repeated).unionByName(reused)
    return out.select(F.lit(table).alias("rule_table"), "rule_id", "problem")


def rule_table_validation(test_cases: DataFrame, kpis: DataFrame) -> DataFrame:
    """Problems of the rule tables before a run: missing statements, repeated
    rows and ids reused by different rows; each once per rule table and id."""
    tests = _rule_problems(test_cases, "test_cases", "test_case_id", "sql_code")
    kpi = _rule_problems(kpis, "order_kpis", "kpi_id", "kpi_value")
    return tests.unionByName(kpi).distinct()
