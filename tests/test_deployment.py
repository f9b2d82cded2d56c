"""A deployment validated by the names of its schemas."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from twinscope.__main__ import main
from twinscope.plans import workflows

KPIS = "kpi_id long, kpi_name string, kpi_value string"
TESTS = "test_case_id long, test_abbreviation string, table_name string, test_description string, sql_code string, expected_result string"


@pytest.fixture
def schemas(spark):
    source = f"sales_{uuid.uuid4().hex[:8]}"
    names = (source, f"{source}_clone")
    for name in names:
        spark.sql(f"CREATE NAMESPACE {name}")
        spark.range(4 if name == source else 3).selectExpr("id", "id % 2 AS odd").write.saveAsTable(f"{name}.facts")
        rules = [(1, "rows", "SELECT count(*) FROM facts"), (2, "odd", "SELECT count(distinct odd) FROM facts"), (3, "none", "SELECT count(*) FROM missing")]
        spark.createDataFrame(rules, KPIS).write.saveAsTable(f"{name}.order_kpis")
        cases = [(1, "rows", "facts", "", "SELECT count(*) FROM facts", "4"), (2, "drop", "facts", "", f"DROP TABLE {name}.facts", "0")]
        spark.createDataFrame(cases, TESTS).write.saveAsTable(f"{name}.test_cases")
    yield names
    for name in names:
        spark.sql(f"DROP NAMESPACE {name} CASCADE")


def test_one_verdict_per_validation(spark, schemas, tmp_path):
    want = [
        ("Schema Validation", 14, 14, 0, 0, "Pass"),
        ("KPI Validation", 3, 1, 1, 1, "Fail"),
        ("Test Case Validation", 2, 0, 1, 1, "Fail"),
        ("Data Quality Validation", 2, 2, 0, 0, "Pass"),
    ]
    got = workflows.deployment_validation(spark, *schemas, report_folder=str(tmp_path))
    assert [tuple(r) for r in got.collect()] == want
    kinds = sorted(path.name.rsplit("_", 2)[0] for path in Path(tmp_path).iterdir())
    assert kinds == ["col_diff", "dq_report", "kpi_results", "table_diff", "test_results", "type_diff"]
    own = spark.catalog.currentCatalog()
    assert [tuple(r) for r in workflows.deployment_validation(spark, *schemas, database=own).collect()] == want


def test_a_missing_schema_stops_the_run_first(spark, schemas, tmp_path, monkeypatch):
    monkeypatch.setattr(workflows.drift, "tableset_comparison", lambda *_: pytest.fail("a check ran"))
    for names in ((schemas[0], "missing"), ("missing", schemas[1])):
        with pytest.raises(ValueError, match="missing"):
            workflows.deployment_validation(spark, *names, report_folder=str(tmp_path))
    assert not list(Path(tmp_path).iterdir())


def test_command_line_fails_with_the_deployment(spark, schemas, capsys):
    assert main(["--source", schemas[0], "--clone", schemas[1]]) == 1
    assert "KPI Validation" in capsys.readouterr().out
    for name in schemas:
        spark.sql(f"DROP TABLE {name}.order_kpis")
        spark.sql(f"DROP TABLE {name}.test_cases")
    assert main(["--source", schemas[0], "--clone", schemas[1], "--database", spark.catalog.currentCatalog()]) == 0
    with pytest.raises(SystemExit):
        main(["--source", schemas[0]])
