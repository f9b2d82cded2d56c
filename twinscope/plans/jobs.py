"""Validation jobs over an order warehouse export.

Each job takes a SparkSession and the folder of the export (one Parquet
dataset per table, see ``twinscope.sources.layout``) and returns a DataFrame.
The source schema is ``order_data``, ``order_lines``, ``test_cases`` and
``order_kpis``; the clone schema is the same with ``order_data_clone`` as its
``order_data``. ``load_batches`` is the deployment's plan: the batch that was to
carry each load of an order. Catalog jobs read the warehouse catalog snapshot
(``catalog_tables``, ``catalog_columns``), where a schema's clone is the
schema of the same name plus ``_CLONE``.

Jobs that write (reports, mirrors) write below the cluster's shared folder
(``spark.checkpoint.dir``) into a new subfolder per run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscope.operators import (
    assertions,
    batches,
    drift,
    drilldown,
    history,
    impact,
    inventory,
    kpis,
    masking,
    mirror,
    quality,
    quarantine,
    reconcile,
    redeploy,
    sketches,
    states,
)
from twinscope.plans import workflows
from twinscope.session import fresh_folder
from twinscope.sources import export, layout
from twinscope.sources.tableset import TableSet, quote_identifier, sql_string

# Parameters of the standard runs.
ROW_COUNT_MIN_ROWS = 1000
KPI_TOLERANCE = 1e-6
LINE_KEY = ("order_id", "line_no")
PLANNED_BATCH = "planned_batch"
STATES_AS_OF = datetime(2025, 7, 1)
ORDER_VALUES = ("order_ts", "loaded_at", "amount", "quantity", "discount")
PERSONAL_COLUMNS = {
    "customer_id": masking.REPLACED,
    "ship_to.city": masking.REPLACED,
    "ship_to.postcode": masking.REPLACED,
    "note": masking.BLANKED,
}
RUN_CATEGORY = "ORDER_LINES"
RUN_ABBREVIATIONS = ("ORD_ID_NOT_NULL", "ORPHAN_LINES", "DROP_ATTEMPT", "TOP_STATUS")
SELECTED_CATEGORY = "ORDER_LINES"
SELECTED_ABBREVIATIONS = ("ORD_ID_NOT_NULL", "ORPHAN_LINES", "DROP_ATTEMPT", "TOP_STATUS")


def _reports(spark: SparkSession) -> str:
    return fresh_folder(spark, "reports")


def _catalog(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return layout.catalog_tables(spark, folder), layout.catalog_columns(spark, folder)


# Schema drift over the catalog snapshot.


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every table, column and type difference of every schema/clone pair;
    also written as table_diff_, col_diff_ and type_diff_ CSV reports."""
    tables, columns = _catalog(spark, folder)
    return workflows.schema_drift_workflow(tables, columns, _reports(spark)).drift


def schema_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each schema with its clone schema."""
    pairs = drift.schema_pairs(layout.catalog_tables(spark, folder))
    return pairs.select("table_catalog", "source_schema", "clone_schema")


def table_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Tables present in only one schema of a pair."""
    return drift.table_drift(drift.catalog_comparison(layout.catalog_tables(spark, folder)))


def common_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables present in both schemas of a pair, spelled as in the source."""
    return drift.common_tables(drift.catalog_comparison(layout.catalog_tables(spark, folder)))


def column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of common tables present on one side only, with that side's type."""
    return drift.column_drift(drift.catalog_comparison(*_catalog(spark, folder)))


def type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns on both sides whose declared type text differs."""
    return drift.type_drift(drift.catalog_comparison(*_catalog(spark, folder)))


def drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind of difference per pair, pairs without drift included."""
    tables, columns = _catalog(spark, folder)
    return drift.drift_summary(drift.catalog_comparison(tables, columns), drift.schema_pairs(tables))


def type_family_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Type changes that move a column into another type family."""
    return drift.type_family_drift(drift.catalog_comparison(*_catalog(spark, folder)))


def mirror_status_from_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair: tables on each side, and whether the clone is complete."""
    tables = layout.catalog_tables(spark, folder)
    return drift.mirror_status(drift.catalog_comparison(tables), drift.schema_pairs(tables))


def catalog_row_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Common tables whose catalog row counts differ."""
    return drift.row_count_drift(drift.catalog_comparison(layout.catalog_tables(spark, folder)))


# Inventories of the catalog snapshot.


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogued table or view, repeated snapshot rows once."""
    return inventory.table_inventory(layout.catalog_tables(spark, folder))


def column_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogued column with its position and declared type."""
    return inventory.column_inventory(layout.catalog_columns(spark, folder))


def data_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued tables eligible for quality checks (all but the rule tables)."""
    return inventory.data_tables(layout.catalog_tables(spark, folder))


def classify_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogued column labelled numeric, date, string or other."""
    return inventory.classify_columns(layout.catalog_columns(spark, folder))


def catalog_row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """The row-count check of every data table from the catalog's counts."""
    return inventory.catalog_row_count_check(layout.catalog_tables(spark, folder), min_rows=1)


# KPIs.


def kpi_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored KPI evaluated on the source schema."""
    source = layout.source_schema(spark, folder)
    return kpis.kpi_values(spark, source, source.table(layout.ORDER_KPIS))


def kpi_values_clone(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored KPI (the source's definitions) evaluated on the clone schema."""
    source = layout.source_schema(spark, folder)
    clone = layout.clone_schema(spark, folder)
    return kpis.kpi_values(spark, clone, source.table(layout.ORDER_KPIS))


def kpi_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored KPI on both schemas, matched exactly; also written as a
    kpi_results_ CSV report."""
    source = layout.source_schema(spark, folder)
    clone = layout.clone_schema(spark, folder)
    return workflows.kpi_workflow(
        spark, source, clone, source.table(layout.ORDER_KPIS), report_folder=_reports(spark)
    )


def kpi_compare_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored KPI on both schemas, numbers matching within a relative 1e-6."""
    source = layout.source_schema(spark, folder)
    clone = layout.clone_schema(spark, folder)
    return kpis.kpi_compare(
        spark, source, clone, source.table(layout.ORDER_KPIS), tolerance=KPI_TOLERANCE
    )


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored KPI on both schemas for each deployment batch of order_data,
    to find the batch that broke a KPI."""
    source, clone = layout.source_schema(spark, folder), layout.clone_schema(spark, folder)
    orders, plan = source.table("order_data"), layout.read_table(spark, folder, layout.LOAD_BATCHES)
    planned = batches.with_planned_batch(orders, plan, PLANNED_BATCH)
    of_source = history.slice_table(planned, PLANNED_BATCH, hide=True)
    of_clone = history.slice_table(clone.table("order_data"), "batch_id")
    return history.kpi_history(
        spark, source, clone, source.table(layout.ORDER_KPIS), "order_data", of_source, of_clone
    )


# Test cases.


def test_case_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored SQL test on the source schema: PASS, FAIL or ERROR; also
    written as a test_results_ CSV report."""
    source = layout.source_schema(spark, folder)
    return workflows.test_workflow(
        spark, source, source.table(layout.TEST_CASES), report_folder=_reports(spark)
    )


def selected_test_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the chosen tests of the order lines on the source schema, and write their report."""
    source = layout.source_schema(spark, folder)
    chosen = assertions.select_test_cases(source.table(layout.TEST_CASES), RUN_CATEGORY, RUN_ABBREVIATIONS)
    return workflows.test_workflow(spark, source, chosen, report_folder=_reports(spark))


def test_case_run_clone(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored SQL test on the clone schema."""
    source = layout.source_schema(spark, folder)
    clone = layout.clone_schema(spark, folder)
    return assertions.run_test_cases(spark, clone, source.table(layout.TEST_CASES))


def test_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct categories (table names) that have stored tests."""
    return assertions.test_categories(layout.read_table(spark, folder, layout.TEST_CASES))


def select_test_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tests of one category with the chosen abbreviations, by id."""
    return assertions.select_test_cases(
        layout.read_table(spark, folder, layout.TEST_CASES),
        SELECTED_CATEGORY,
        SELECTED_ABBREVIATIONS,
    )


def test_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Passed, failed and errored tests of a run on the source schema."""
    source = layout.source_schema(spark, folder)
    run = assertions.run_test_cases(spark, source, source.table(layout.TEST_CASES))
    return assertions.test_summary(run)


def test_status_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Passed, failed and errored tests per category on the source schema."""
    source = layout.source_schema(spark, folder)
    run = assertions.run_test_cases(spark, source, source.table(layout.TEST_CASES))
    return assertions.test_status_by_category(run)


def test_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Tests whose outcome differs between the source and clone schemas."""
    source = layout.source_schema(spark, folder)
    clone = layout.clone_schema(spark, folder)
    return assertions.test_regression(spark, source, clone, source.table(layout.TEST_CASES))


def rule_table_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Missing statements, repeated rows and reused ids in the rule tables."""
    return assertions.rule_table_validation(
        layout.read_table(spark, folder, layout.TEST_CASES),
        layout.read_table(spark, folder, layout.ORDER_KPIS),
    )


def rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """The tables and columns that each stored test and KPI needs, and which of
    them the clone lacks or changed; no rule runs."""
    source = layout.source_schema(spark, folder)
    tests = source.table(layout.TEST_CASES).selectExpr(
        f"'{layout.TEST_CASES}' AS rule_table", "test_case_id AS rule_id", "test_abbreviation AS rule_name", "sql_code AS statement"
    )
    stored = source.table(layout.ORDER_KPIS).selectExpr(
        f"'{layout.ORDER_KPIS}' AS rule_table", "kpi_id AS rule_id", "kpi_name AS rule_name", "kpi_value AS statement"
    )
    return impact.rule_impact(spark, source, layout.clone_schema(spark, folder), tests.unionByName(stored))


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """The test run written as a test_results_ CSV report, read back as text."""
    source = layout.source_schema(spark, folder)
    report = assertions.run_test_cases(spark, source, source.table(layout.TEST_CASES))
    path = export.export_report(report, _reports(spark), export.TEST_RESULTS)
    return export.read_back(spark, path, report.columns)


# Data quality.


def data_quality_run(spark: SparkSession, folder: str) -> DataFrame:
    """Row-count and duplicate checks of the source's data tables, one scan per
    table; also written as a dq_report_ CSV report."""
    source = layout.source_schema(spark, folder)
    return workflows.quality_workflow(source, min_rows=1, report_folder=_reports(spark))


def quality_checks_clone(spark: SparkSession, folder: str) -> DataFrame:
    """Row-count and duplicate checks of the clone's data tables."""
    return quality.quality_run(quality.data_tables(layout.clone_schema(spark, folder)), 1)


def row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether order_data holds at least 1000 rows."""
    df = layout.read_table(spark, folder, "order_data")
    return quality.row_count_check(df, "order_data", ROW_COUNT_MIN_ROWS)


def duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of fully identical order_data rows; passes at zero."""
    return quality.duplicate_check(layout.read_table(spark, folder, "order_data"), "order_data")


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Share of passed checks per data table of the source schema."""
    source = layout.source_schema(spark, folder)
    return quality.quality_summary(quality.quality_run(quality.data_tables(source), 1))


def quality_band(spark: SparkSession, folder: str) -> DataFrame:
    """Each data table's score graded passed, warning or failed."""
    return quality.quality_band(quality_summary(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each group of fully identical order_lines rows with its number of copies."""
    return quality.duplicate_groups(layout.read_table(spark, folder, "order_lines"))


def key_duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate check on order_lines' (order_id, line_no)."""
    lines = layout.read_table(spark, folder, "order_lines")
    return quality.key_duplicate_check(lines, "order_lines", LINE_KEY)


def quality_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Quality checks of the source and clone schemas side by side."""
    source = quality.quality_run(quality.data_tables(layout.source_schema(spark, folder)), 1)
    clone = quality.quality_run(quality.data_tables(layout.clone_schema(spark, folder)), 1)
    keys = ["table_name", "check_name"]
    s = source.select(*keys, F.col("actual").alias("source_actual"), F.col("status").alias("source_status"))
    c = clone.select(*keys, F.col("actual").alias("clone_actual"), F.col("status").alias("clone_status"))
    return s.join(c, keys).select(
        *keys,
        "source_actual",
        "clone_actual",
        "source_status",
        "clone_status",
        F.col("source_actual").eqNullSafe(F.col("clone_actual")).alias("same"),
    )


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines behind each failing line test; they are also written to
    a quarantine table, and all other lines to a clean one."""
    lines = layout.read_table(spark, folder, "order_lines")
    tests = [
        quarantine.Reference("ORPHAN_LINES", "order_id", layout.read_table(spark, folder, "order_data")),
        quarantine.Unique("LINE_KEY_UNIQUE", LINE_KEY),
        quarantine.Condition("LINE_AMOUNT", "line_amount <> quantity * unit_price"),
        quarantine.Condition("SKU_PRESENT", "sku IS NULL"),
    ]
    found = quarantine.split_rows(lines, tests, fresh_folder(spark, "lines")).quarantined
    shown = ["order_id", "line_no", "sku", "quantity", "unit_price", "line_amount"]
    return found.select(*shown, F.explode("broken_tests").alias("test_case"))


def approx_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and sketch estimates of distinct rows of the data tables."""
    return quality.approx_distinct_rows(quality.data_tables(layout.source_schema(spark, folder)))


def duplicate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, duplicate groups and surplus copies of order_data per load date."""
    return quality.duplicate_trend(layout.read_table(spark, folder, "order_data"), "loaded_at")


# Reconciliation of the source schema with the clone.


def _order_data_pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (
        layout.read_table(spark, folder, "order_data"),
        layout.read_table(spark, folder, "order_data_clone"),
    )


def table_row_count_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every table on both schemas."""
    return reconcile.table_row_count_compare(
        layout.source_schema(spark, folder), layout.clone_schema(spark, folder)
    )


def mirror_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tables on each schema, and whether the clone holds the same tables and counts."""
    return reconcile.mirror_report(
        layout.source_schema(spark, folder), layout.clone_schema(spark, folder)
    )


def mirror_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: whether the clone holds exactly the source's rows."""
    return reconcile.mirror_verify(
        layout.source_schema(spark, folder), layout.clone_schema(spark, folder)
    )


def row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of order_data that one side holds more often than the other."""
    return reconcile.row_reconciliation(*_order_data_pair(spark, folder))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per deployment batch: order rows that it lost, added or changed on their way into the clone."""
    plan = layout.read_table(spark, folder, layout.LOAD_BATCHES)
    return batches.batch_reconciliation(*_order_data_pair(spark, folder), plan)


def key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids present in only one of order_data and its clone."""
    return reconcile.key_reconciliation(*_order_data_pair(spark, folder))


def changed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose value changed, for orders held once on each side."""
    return reconcile.changed_values(*_order_data_pair(spark, folder))


def daily_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts and values per order date on both sides."""
    return reconcile.daily_reconciliation(*_order_data_pair(spark, folder))


def orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every order on both sides in the state it had on 1 July 2025, so that
    later restatements don't count as drift."""
    return states.states_as_of(*_order_data_pair(spark, folder), STATES_AS_OF)


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per load month, how far the distribution of each order value has moved in the clone."""
    return sketches.distribution_drift(*_order_data_pair(spark, folder), ORDER_VALUES, "loaded_at")


def kpi_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts and revenue on both sides by region, currency, status and
    load date, and by each pair of these."""
    dimensions = {n: F.col(n) for n in ("region_code", "currency", "status")} | {"load_date": F.to_date("loaded_at")}
    return drilldown.drilldown(*_order_data_pair(spark, folder), dimensions)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct customers on both sides."""
    return reconcile.approx_distinct_pair(*_order_data_pair(spark, folder))


def column_profile_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of every common column of order_data and its clone, side by side."""
    return reconcile.column_profiles(*_order_data_pair(spark, folder))


# Mirror.


def _mirror_target(spark: SparkSession) -> tuple[str, str]:
    location = fresh_folder(spark, "mirror")
    name = "source_clone_" + location.rsplit("-", 1)[-1]
    return name, f"{location}/{name}.db"


def mirror_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the source schema into a new namespace and verify every table."""
    target, location = _mirror_target(spark)
    return mirror.mirror_schema(
        spark, layout.source_schema(spark, folder), target, location=location
    )


def mirror_then_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the source schema, then list the drift between source and mirror."""
    source = layout.source_schema(spark, folder)
    target, location = _mirror_target(spark)
    mirror.mirror_schema(spark, source, target, location=location)
    copy = TableSet.from_namespace(spark, target)
    cmp = drift.tableset_comparison(spark, source, copy)
    return drift.schema_drift(cmp).select(*drift.DRIFT_COLUMNS)


def masked_mirror(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Mirror the source schema with its personal data replaced, so that tests,
    KPIs and joins still run there; returns the mirror's order_data.

    ``key`` is the secret that replacements depend on, by default the setting
    ``spark.twinscope.masking.secret``.
    """
    masks = {"order_data": PERSONAL_COLUMNS}
    source = masking.mask_tables(layout.source_schema(spark, folder), masks, masking.masking_key(spark, key))
    target, location = _mirror_target(spark)
    report = mirror.mirror_schema(spark, source, target, location=location)
    failed = [row.table_name for row in report.where(F.col("status") != mirror.SUCCESS).collect()]
    if failed:
        raise RuntimeError(f"the mirror {target} is incomplete: {', '.join(failed)}")
    return TableSet.from_namespace(spark, target).table("order_data")


def batch_redeploy(spark: SparkSession, folder: str) -> DataFrame:
    """Load the orders that a deployment lost into a copy of the clone's table,
    under their planned batches; returns the added rows."""
    target, location = _mirror_target(spark)
    spark.sql(f"CREATE NAMESPACE {quote_identifier(target)} LOCATION {sql_string(location)}")
    plan = layout.read_table(spark, folder, layout.LOAD_BATCHES)
    return redeploy.redeploy(*_order_data_pair(spark, folder), plan, target, "order_data")
