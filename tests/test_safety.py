"""Cases in which a check could pass, or a mirror lose data, without a word."""

from __future__ import annotations

import uuid

import pytest

from twinscope.operators import assertions, kpis, mirror
from twinscope.operators.rules import Probe, evaluate
from twinscope.sources.tableset import TableSet


@pytest.fixture
def target(spark):
    name = f"copy_{uuid.uuid4().hex[:8]}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_only_queries_are_rules(spark):
    schema = TableSet("s", {"order_data": spark.range(3)})
    texts = ["order_data", "range(3)", "order_data a JOIN order_data b ON true", "DROP TABLE order_data",
             "SELECT 1), x AS (SELECT 2", "SELECT 1) UNION ALL (SELECT 2"]
    assert all(cell.error for cell in evaluate(spark, schema, [Probe(text) for text in texts]))
    good = "WITH t AS (SELECT id FROM ORDER_DATA) SELECT id FROM t ORDER BY id DESC -- the largest"
    assert evaluate(spark, schema, [Probe(good)])[0].value == "2"


def test_float_and_double_compare_as_doubles(spark):
    one = TableSet("a", {"t": spark.sql("SELECT CAST(0.1 AS FLOAT) v")})
    two = TableSet("b", {"t": spark.sql("SELECT CAST(0.1 AS DOUBLE) v")})
    definitions = spark.createDataFrame([(1, "v", "SELECT v FROM t")], "kpi_id long, kpi_name string, kpi_value string")
    row = kpis.kpi_compare(spark, one, two, definitions).first()
    assert row.status == "Mismatch" and row.difference != 0


def test_resume_copies_a_changed_target_again(spark, target):
    source = TableSet("source", {"t": spark.range(2)})
    mirror.mirror_schema(spark, source, target)
    spark.range(5, 6).write.insertInto(f"{target}.t")
    row = mirror.mirror_schema(spark, source, target, resume=True).first()
    assert (row.copied_rows, row.status, spark.table(f"{target}.t").count()) == (2, "Success", 2)


def test_nulls_inside_lists_count(spark, target):
    before = TableSet("source", {"t": spark.sql("SELECT array('a', NULL) v")})
    after = TableSet("source", {"t": spark.sql("SELECT array(NULL, 'a') v")})
    mirror.mirror_schema(spark, before, target)
    mirror.mirror_schema(spark, after, target, resume=True)
    assert spark.table(f"{target}.t").first().v == [None, "a"]


def test_failed_overwrite_keeps_the_old_tables(spark, target):
    mirror.mirror_schema(spark, TableSet("source", {"t": spark.range(2), "old": spark.range(1)}), target)
    broken = TableSet("source", {"t": spark.range(4).selectExpr("assert_true(id < 0) IS NULL AS id")})
    with pytest.raises(Exception):
        mirror.mirror_schema(spark, broken, target, overwrite=True)
    assert spark.table(f"{target}.t").count() == 2 and spark.table(f"{target}.old").count() == 1


def test_views_and_odd_folders(spark, target, tmp_path):
    source = TableSet("source", {"t": spark.range(2)})
    mirror.mirror_schema(spark, source, target, location=str(tmp_path / "it's"))
    spark.sql(f"CREATE VIEW {target}.v AS SELECT 1 AS one")
    assert mirror.mirror_schema(spark, source, target, overwrite=True).first().status == "Success"
    assert [t.name for t in spark.catalog.listTables(target) if not t.isTemporary] == ["t"]


def test_summary_of_passed_failed_and_broken_tests(spark):
    schema = TableSet("s", {"t": spark.range(3)})
    rows = [
        (1, "A", "t", "", "SELECT count(*) FROM t", "3"),
        (2, "B", "t", "", "SELECT count(*) FROM t", "4"),
        (3, "C", "t", "", "SELECT nope FROM t", "0"),
        (4, "D", "u", "", "SELECT max(id) FROM t", "2"),
    ]
    columns = "test_case_id long, test_abbreviation string, table_name string, test_description string, sql_code string, expected_result string"
    cases = spark.createDataFrame(rows, columns)
    run = assertions.run_test_cases(spark, schema, cases)
    assert tuple(assertions.test_summary(run).first()) == (2, 1, 1)
    chosen = assertions.run_test_cases(spark, schema, assertions.select_test_cases(cases, "t", ["A", "D"]))
    assert [row.test_case_id for row in chosen.collect()] == [1]
