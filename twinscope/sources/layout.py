"""The order warehouse's export layout: one Parquet dataset per table in a folder.

The source schema holds ``order_data``, ``order_lines`` and the two rule tables
``test_cases`` and ``order_kpis``. The clone schema is the deployed copy: it
shares the folder, and its ``order_data`` is the dataset ``order_data_clone``.
The folder also holds snapshots of the warehouse's catalog, ``catalog_tables``
and ``catalog_columns``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinscope.sources.tableset import TableSet

# Rule tables: stored SQL assertions and stored KPI queries.
TEST_CASES = "test_cases"
ORDER_KPIS = "order_kpis"
RULE_TABLES = (TEST_CASES, ORDER_KPIS)

# The deployment's plan: which batch was to carry each load of an order.
LOAD_BATCHES = "load_batches"

SOURCE_FILES = {
    "order_data": "order_data",
    "order_lines": "order_lines",
    TEST_CASES: TEST_CASES,
    ORDER_KPIS: ORDER_KPIS,
}
CLONE_FILES = {**SOURCE_FILES, "order_data": "order_data_clone"}


def source_schema(spark: SparkSession, folder: str, name: str = "source") -> TableSet:
    return TableSet.from_parquet(spark, name, folder, SOURCE_FILES)


def clone_schema(spark: SparkSession, folder: str, name: str = "clone") -> TableSet:
    return TableSet.from_parquet(spark, name, folder, CLONE_FILES)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_tables")


def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_columns")
