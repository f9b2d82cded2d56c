"""Stored SQL rules: binding, first cell, error isolation, and never running DDL/DML."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from twinscope.operators import assertions, kpis
from twinscope.operators.rules import MISSING_STATEMENT, Cell, Probe, evaluate, statement_text
from twinscope.sources.tableset import TableSet

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("discount", T.DoubleType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("is_test", T.BooleanType()),
        T.StructField("order_ts", T.TimestampNTZType()),
    ]
)
ROWS = [
    (1, "SHIPPED", Decimal("10.50"), 0.0, "EU-N", False, dt.datetime(2024, 1, 1, 0, 0, 0, 500000)),
    (2, "SHIPPED", Decimal("-3.00"), float("nan"), "EU-S", True, dt.datetime(2024, 1, 2)),
    (3, "PENDING", None, None, "US-E", False, None),
]


@pytest.fixture(scope="module")
def schema(spark):
    orders = spark.createDataFrame(ROWS, ORDERS)
    lines = spark.createDataFrame([(1, 1), (1, 2), (9, 1)], "order_id bigint, line_no int")
    return TableSet("source", {"order_data": orders, "order_lines": lines})


def one(spark, schema, text, expected=None) -> Cell:
    return evaluate(spark, schema, [Probe(text, expected)])[0]


def test_statement_text_strips_one_semicolon():
    assert statement_text("  SELECT 1;  ") == "SELECT 1"
    assert statement_text("SELECT 1;;") == "SELECT 1;"
    assert statement_text("   ") is None
    assert statement_text(None) is None


def test_names_bind_ignoring_case_and_literals_stay(spark, schema):
    assert one(spark, schema, "select count(*) from ORDER_DATA").value == "3"
    assert one(spark, schema, "SELECT MAX('order_data') FROM Order_Data").value == "order_data"


def test_names_bind_ignoring_case_in_a_case_sensitive_session(spark, schema):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        assert one(spark, schema, "SELECT COUNT(*) FROM ORDER_DATA").value == "3"
        assert spark.conf.get("spark.sql.caseSensitive") == "true"
    finally:
        spark.conf.unset("spark.sql.caseSensitive")


def test_rule_may_bring_with_order_by_and_comments(spark, schema):
    text = "-- top status\nWITH t AS (SELECT status, COUNT(*) n FROM order_data GROUP BY status)\nSELECT status, n FROM t ORDER BY n DESC -- most first"
    assert one(spark, schema, text).value == "SHIPPED"


def test_first_cell_of_first_row_in_query_order(spark, schema):
    cell = one(spark, schema, "SELECT order_id, status FROM order_data ORDER BY order_id DESC")
    assert cell.value == "3" and cell.type_name == "bigint"


def test_no_row_and_null_cell_differ(spark, schema):
    none = one(spark, schema, "SELECT order_id FROM order_data WHERE order_id < 0")
    null = one(spark, schema, "SELECT MAX(status) FROM order_data WHERE order_id < 0")
    assert (none.has_row, none.value) == (False, None)
    assert (null.has_row, null.value) == (True, None)


def test_ddl_and_dml_never_run(spark, schema):
    for text in ["DROP TABLE order_data", "INSERT INTO order_data SELECT * FROM order_data",
                 "CREATE TABLE x AS SELECT 1", "DELETE FROM order_lines"]:
        cell = one(spark, schema, text)
        assert not cell.ok
    assert one(spark, schema, "SELECT COUNT(*) FROM order_data").value == "3"
    assert not spark.catalog.tableExists("x")


def test_statements_cannot_break_out_of_the_wrapper(spark, schema):
    spark.sql("CREATE TABLE IF NOT EXISTS kept_table (x INT) USING parquet")
    attempts = [
        "SELECT 1); DROP TABLE kept_table; SELECT (1",
        "SELECT 1)\n;\nDROP TABLE kept_table;\nSELECT * FROM (SELECT 1",
        "SELECT 1) AS q; BEGIN DROP TABLE kept_table; END; SELECT * FROM (SELECT 1",
        "BEGIN DROP TABLE kept_table; END",
    ]
    cells = evaluate(spark, schema, [Probe(t) for t in attempts])
    assert all(c.error and c.error.startswith("[PARSE_SYNTAX_ERROR]") for c in cells)
    assert spark.catalog.tableExists("kept_table")


def test_missing_and_blank_statements(spark, schema):
    cells = evaluate(spark, schema, [Probe(None), Probe(" \n\t ")])
    assert [c.error for c in cells] == [MISSING_STATEMENT, MISSING_STATEMENT]


def test_failures_stay_with_their_rule(spark, schema):
    probes = [Probe("SELECT COUNT(*) FROM order_data")]
    probes.append(Probe("SELECT MAX(CAST(region_code AS INT)) FROM order_data"))
    probes.append(Probe("SELECT COUNT(*) DIV 0 FROM order_data"))
    probes.append(Probe("SELECT no_such_column FROM order_data"))
    probes.append(Probe("SELECT COUNT(*) FROM no_such_table"))
    probes += [Probe(f"SELECT COUNT(*) + {i} FROM order_lines") for i in range(20)]
    cells = evaluate(spark, schema, probes)
    assert cells[0].value == "3"
    assert cells[1].error.startswith("[CAST_INVALID_INPUT]")
    assert cells[2].error.startswith("[DIVIDE_BY_ZERO]")
    assert cells[3].error.startswith("[UNRESOLVED_COLUMN")
    assert cells[4].error.startswith("[TABLE_OR_VIEW_NOT_FOUND]")
    assert [c.value for c in cells[5:]] == [str(3 + i) for i in range(20)]


def test_temporary_views_are_removed(spark, schema):
    before = {t.name for t in spark.catalog.listTables()}
    evaluate(spark, schema, [Probe("SELECT 1")])
    assert {t.name for t in spark.catalog.listTables()} == before


def test_actual_text_forms(spark, schema):
    def actual(text, expected=None):
        return assertions.outcome(one(spark, schema, text, expected), expected)

    assert actual("SELECT MAX(is_test) FROM order_data", "True") == ("True", "PASS")
    assert actual("SELECT MAX(is_test) FROM order_data", "TRUE") == ("True", "FAIL")
    assert actual("SELECT CAST(3 AS DECIMAL(6,2)) FROM order_data", "3") == ("3.00", "FAIL")
    assert actual("SELECT order_id FROM order_data WHERE order_id < 0", "0") == ("0", "PASS")
    assert actual("SELECT MAX(status) FROM order_data WHERE order_id < 0", None) == (None, "PASS")
    assert actual("SELECT MIN(discount) FROM order_data WHERE discount = 0", "0") == ("0.0", "PASS")
    ts = "SELECT MIN(order_ts) FROM order_data"
    assert actual(ts, "2024-01-01 00:00:00.500000") == ("2024-01-01 00:00:00.5", "PASS")
    failed = actual("SELECT COUNT(*) DIV 0 FROM order_data", "0")
    assert failed[1] == "ERROR" and failed[0].startswith("ERROR: [DIVIDE_BY_ZERO]")
    assert len(failed[0]) == len("ERROR: ") + 50


def test_expected_text_strips_blanks_only():
    assert assertions.expected_text("\t0 \r\n") == "0"
    assert assertions.expected_text(None) is None
    assert assertions.expected_text(" a b ") == "a b"


def cell(value, dtype, has_row=True, error=None):
    return Cell(value=value, type_name=dtype.simpleString(), data_type=dtype, has_row=has_row, error=error)


def test_kpi_comparison_rules():
    big = T.LongType()
    dec = T.DecimalType(28, 2)
    dbl = T.DoubleType()
    s = T.StringType()
    assert kpis.compare_cells(cell("15000", big), cell("14850", big)) == (150.0, "Mismatch")
    assert kpis.compare_cells(cell("0.10", dec), cell("0.1", dbl)) == (0.0, "Match")
    # Integers above 2^53 still compare exactly.
    assert kpis.compare_cells(cell("9007199254740993", big), cell("9007199254740992", big))[1] == "Mismatch"
    assert kpis.compare_cells(cell("NaN", dbl), cell("NaN", dbl))[1] == "Mismatch"
    assert kpis.compare_cells(cell(None, dbl), cell(None, dbl)) == (None, "Match")
    assert kpis.compare_cells(cell("true", T.BooleanType()), cell("true", T.BooleanType())) == (None, "Match")
    assert kpis.compare_cells(cell("P", s), cell("F", s)) == (None, "Mismatch")
    failed = Cell(error="boom")
    assert kpis.compare_cells(failed, failed) == (None, "Error")
    assert kpis.compare_cells(cell(None, big, has_row=False), cell("1", big)) == (None, "Error")
    assert kpis.compare_cells(cell("100.0", dbl), cell("100.001", dbl), 1e-6)[1] == "Mismatch"
    assert kpis.compare_cells(cell("100.0", dbl), cell("100.00000001", dbl), 1e-6)[1] == "Match"
    assert kpis.compare_cells(cell("1000000", big), cell("1000001", big), 1e-6)[1] == "Match"


def test_kpi_values_and_compare(spark, schema):
    defs = spark.createDataFrame(
        [(1, "count", "SELECT COUNT(*) FROM ORDER_DATA;"), (1, "count", "SELECT COUNT(*) FROM ORDER_DATA;"),
         (2, "none", None), (3, "no_row", "SELECT order_id FROM order_data WHERE order_id < 0")],
        "kpi_id bigint, kpi_name string, kpi_value string",
    )
    values = kpis.kpi_values(spark, schema, defs).collect()
    assert [(r.kpi_id, r.value, r.error is None) for r in values] == [
        (1, "3", True), (1, "3", True), (2, None, False), (3, None, False)
    ]
    fewer = TableSet("clone", {"order_data": schema.table("order_data").where("order_id < 3"),
                               "order_lines": schema.table("order_lines")})
    report = kpis.kpi_compare(spark, schema, fewer, defs).collect()
    assert [(r.difference, r.status) for r in report] == [
        (1.0, "Mismatch"), (1.0, "Mismatch"), (None, "Error"), (None, "Error")
    ]


def test_categories_of_a_schema_without_tests_is_none(spark, schema):
    assert assertions.categories_of(schema) is None
    cases = spark.createDataFrame(
        [(1, "A", "X", "d", "SELECT 1", "1"), (2, "B", None, "d", "SELECT 1", "1"), (3, "C", "x", "d", "SELECT 1", "1")],
        "test_case_id bigint, test_abbreviation string, table_name string, test_description string, "
        "sql_code string, expected_result string",
    )
    with_tests = TableSet("s", {**schema.tables, "TEST_CASES": cases})
    assert [r.table_name for r in assertions.categories_of(with_tests).collect()] == ["X", "x"]
