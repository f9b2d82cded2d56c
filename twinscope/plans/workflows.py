"""End-to-end workflows: run a check, keep its report, export it as CSV.

Each workflow returns its report as a DataFrame and, given a folder, also
writes it as CSV named ``<kind>_<YYYYmmdd_HHMMSS>``. A report computed from
table data is checkpointed (written once to the shared checkpoint folder)
before it is exported, so exporting and returning it do not run the scans and
shuffles twice, and the lineage is cut. Reports of rule runs are already
materialised, one row per rule.

Errors are not swallowed: a failing catalog read raises instead of looking
like a clean result.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscope.operators import assertions, drift, kpis, quality, reconcile
from twinscope.session import shared_folder
from twinscope.sources import export, layout
from twinscope.sources.tableset import TableSet


def _materialise(df: DataFrame) -> DataFrame:
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass(frozen=True)
class DriftReport:
    drift: DataFrame
    paths: dict[str, str]


def _export_drift(
    found: DataFrame, pair: list[str], report_folder: str, when: datetime | None = None
) -> dict[str, str]:
    """Write schema drift as three reports: tables, columns and types."""
    when = when or datetime.now()
    is_table = F.col("column_name").isNull()
    is_type = F.col("difference") == drift.TYPE_CHANGED
    parts = {
        export.TABLE_DIFF: found.where(is_table).select(*pair, "table_name", "difference"),
        export.COLUMN_DIFF: found.where(~is_table & ~is_type),
        export.TYPE_DIFF: found.where(is_type),
    }
    return {kind: export.export_report(part, report_folder, kind, when) for kind, part in parts.items()}


def schema_drift_workflow(
    catalog_tables: DataFrame,
    catalog_columns: DataFrame,
    report_folder: str | None = None,
    when: datetime | None = None,
) -> DriftReport:
    """Every table, column and type difference of every schema/clone pair of a
    catalog snapshot; written as three reports (tables, columns, types)."""
    cmp = drift.catalog_comparison(catalog_tables, catalog_columns)
    result = drift.schema_drift(cmp)
    paths: dict[str, str] = {}
    if report_folder is not None:
        result = _materialise(result)
        paths = _export_drift(result, drift.PAIR, report_folder, when)
    return DriftReport(result, paths)


def kpi_workflow(
    spark: SparkSession,
    source: TableSet,
    clone: TableSet,
    kpi_table: DataFrame,
    tolerance: float = 0.0,
    report_folder: str | None = None,
) -> DataFrame:
    """Reconcile stored KPIs between two schemas; export ``kpi_results``."""
    report = kpis.kpi_compare(spark, source, clone, kpi_table, tolerance)
    if report_folder is not None:
        export.export_report(report, report_folder, export.KPI_RESULTS)
    return report


def test_workflow(
    spark: SparkSession,
    schema: TableSet,
    test_cases: DataFrame,
    report_folder: str | None = None,
) -> DataFrame:
    """Run stored test cases on a schema; export ``test_results``."""
    report = assertions.run_test_cases(spark, schema, test_cases)
    if report_folder is not None:
        export.export_report(report, report_folder, export.TEST_RESULTS)
    return report


def quality_workflow(
    schema: TableSet,
    min_rows: int = 1,
    check_row_count: bool = True,
    check_duplicates: bool = True,
    report_folder: str | None = None,
) -> DataFrame:
    """Quality checks on every data table of a schema; export ``dq_report``.

    Each table is scanned once for both checks.
    """
    report = quality.quality_run(
        quality.data_tables(schema), min_rows, check_row_count, check_duplicates
    )
    if report_folder is not None:
        report = _materialise(report)
        export.export_report(report, report_folder, export.DQ_REPORT)
    return report


@dataclass(frozen=True)
class DeploymentReport:
    """Every report of one deployment check, by name, and the CSV paths written."""

    reports: dict[str, DataFrame]
    paths: dict[str, str]


def validate_deployment(
    spark: SparkSession,
    source: TableSet,
    clone: TableSet,
    kpi_table: DataFrame | None = None,
    test_cases: DataFrame | None = None,
    min_rows: int = 1,
    report_folder: str | None = None,
    when: datetime | None = None,
) -> DeploymentReport:
    """Run the whole check of a deployment: drift between the two schemas,
    row counts per table, the stored KPIs on both, the stored tests on the
    clone and the quality checks of both, each also written as a CSV report.

    Reports built from table data are checkpointed before they are written,
    so each is computed once.
    """
    cmp = drift.tableset_comparison(spark, source, clone)
    reports: dict[str, DataFrame] = {
        "schema_drift": drift.schema_drift(cmp),
        "table_counts": reconcile.table_row_count_compare(source, clone),
        "source_quality": quality.quality_run(quality.data_tables(source), min_rows),
        "clone_quality": quality.quality_run(quality.data_tables(clone), min_rows),
    }
    if kpi_table is not None:
        reports[export.KPI_RESULTS] = kpis.kpi_compare(spark, source, clone, kpi_table)
    if test_cases is not None:
        reports[export.TEST_RESULTS] = assertions.run_test_cases(spark, clone, test_cases)
    paths: dict[str, str] = {}
    if report_folder is not None:
        when = when or datetime.now()
        for name in list(reports):
            reports[name] = _materialise(reports[name])
            paths[name] = export.export_report(reports[name], report_folder, name, when)
    return DeploymentReport(reports, paths)


VERDICTS = "validation string, total bigint, passed bigint, failed bigint, errors bigint, status string"


def deployment_validation(
    spark: SparkSession,
    source_schema: str,
    clone_schema: str,
    database: str | None = None,
    report_folder: str | None = None,
    when: datetime | None = None,
) -> DataFrame:
    """Validate a deployed schema against its source, both given by name.

    One row for each validation: 'Schema Validation' (tables, and columns of
    common tables), 'KPI Validation' (the source's stored KPIs on both),
    'Test Case Validation' (the source's stored tests on the clone) and 'Data
    Quality Validation' (the clone's tables). ``passed``, ``failed`` and
    ``errors`` add up to ``total``, and ``status`` is 'Pass' only if nothing
    failed. A schema without stored KPIs or tests has none to fail.

    ``database`` is the catalog of both schemas, by default the current one. A
    missing schema raises before any check. With ``report_folder`` each
    validation's full report is written as CSV.
    """
    source = TableSet.from_namespace(spark, source_schema, database)
    clone = TableSet.from_namespace(spark, clone_schema, database)
    when = when or datetime.now()

    def written(report: DataFrame, kind: str) -> DataFrame:
        if report_folder is not None:
            export.export_report(report, report_folder, kind, when)
        return report

    compared = drift.tableset_comparison(spark, source, clone)
    found = _materialise(drift.schema_drift(compared))
    if report_folder is not None:
        _export_drift(found, drift.TABLESET_PAIR, report_folder, when)
    counts = [("Schema Validation", compared.tables.count() + drift.compared_columns(compared).count(), found.count(), 0)]

    def counted(name: str, report: DataFrame, failed: str, error: str | None = None) -> None:
        status = [row.status for row in report.select("status").collect()]
        counts.append((name, len(status), status.count(failed), status.count(error) if error else 0))

    if source.has(layout.ORDER_KPIS):
        report = written(kpis.kpi_compare(spark, source, clone, source.table(layout.ORDER_KPIS)), export.KPI_RESULTS)
        counted("KPI Validation", report, kpis.MISMATCH, kpis.ERROR)
    else:
        counts.append(("KPI Validation", 0, 0, 0))
    if source.has(layout.TEST_CASES):
        report = written(assertions.run_test_cases(spark, clone, source.table(layout.TEST_CASES)), export.TEST_RESULTS)
        counted("Test Case Validation", report, assertions.FAIL, assertions.ERROR)
    else:
        counts.append(("Test Case Validation", 0, 0, 0))
    report = written(_materialise(quality.quality_run(quality.data_tables(clone), 1)), export.DQ_REPORT)
    counted("Data Quality Validation", report, quality.FAIL)
    rows = [(n, total, total - failed - errors, failed, errors, "Fail" if failed + errors else "Pass") for n, total, failed, errors in counts]
    return spark.createDataFrame(rows, VERDICTS)
