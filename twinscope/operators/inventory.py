"""Table and column inventories.

They come from a snapshot of a catalog (``catalog_tables``, ``catalog_columns``,
shaped like ``information_schema.tables`` and ``.columns``), which may list a row
twice when the collector ran twice. ``sources.catalog`` takes one of a live catalog.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscope.functions.types import type_family
from twinscope.sources.layout import RULE_TABLES

TABLE_KEY = ["table_catalog", "table_schema", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]


def distinct_tables(catalog_tables: DataFrame) -> DataFrame:
    """One row per (catalog, schema, table) as stored; repeated rows count once."""
    return catalog_tables.dropDuplicates(TABLE_KEY)


def distinct_columns(catalog_columns: DataFrame) -> DataFrame:
    """One row per (catalog, schema, table, column) as stored."""
    return catalog_columns.dropDuplicates(COLUMN_KEY)


def table_inventory(catalog_tables: DataFrame) -> DataFrame:
    """Every table or view of the snapshot, names exactly as stored."""
    return distinct_tables(catalog_tables).select(
        "table_catalog",
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "table_type",
    )


def column_inventory(catalog_columns: DataFrame) -> DataFrame:
    """Every column of the snapshot with its position and declared type.

    Columns of tables that the table snapshot lacks are kept; gaps in the
    positions stay as they are.
    """
    return distinct_columns(catalog_columns).select(
        "table_catalog",
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "column_name",
        F.col("ordinal_position").cast("int").alias("ordinal_position"),
        "data_type",
    )


def _not_rule_table(name: F.Column, rule_tables: Iterable[str]) -> F.Column:
    return ~F.upper(name).isin([t.upper() for t in rule_tables])


def data_tables(catalog_tables: DataFrame, rule_tables: Iterable[str] = RULE_TABLES) -> DataFrame:
    """Tables eligible for quality checks: all but the rule tables, case ignored."""
    inv = table_inventory(catalog_tables)
    return inv.where(_not_rule_table(F.col("table_name"), rule_tables)).select(
        "table_catalog", "schema_name", "table_name"
    )


def classify_columns(catalog_columns: DataFrame) -> DataFrame:
    """The column inventory with a ``type_class`` from the declared type text."""
    inv = column_inventory(catalog_columns)
    return inv.withColumn("type_class", type_family(F.col("data_type")))


def catalog_row_count_check(
    catalog_tables: DataFrame, min_rows: int = 1, rule_tables: Iterable[str] = RULE_TABLES
) -> DataFrame:
    """The row-count check from the catalog's row counts; views (no count) are N/A."""
    if isinstance(min_rows, bool) or not isinstance(min_rows, int) or min_rows < 0:
        raise ValueError(f"min_rows must be a whole number of at least 0, not {min_rows!r}")
    tables = distinct_tables(catalog_tables).where(
        _not_rule_table(F.col("table_name"), rule_tables)
    )
    actual = F.col("row_count").cast("bigint")
    return tables.select(
        "table_catalog",
        F.col("table_schema").alias("schema_name"),
        "table_name",
        F.lit(f">= {min_rows}").alias("expected"),
        actual.alias("actual"),
        F.when(actual.isNull(), "N/A")
        .when(actual >= min_rows, "Pass")
        .otherwise("Fail")
        .alias("status"),
    )
