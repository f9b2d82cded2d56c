"""A snapshot of a live Spark catalog, shaped like a warehouse's catalog relations.

The drift and inventory operators read two relations: one row per table or
view (``catalog_tables``) and one row per column (``catalog_columns``), as an
``information_schema`` would list them. This module builds both from the
session's catalog, so those operators run on live namespaces as well as on a
stored snapshot. Only metadata is read: names come from the catalog API and
declared types from each table's schema (``varchar(n)`` kept), so no table
data is scanned and row counts are left NULL unless asked for.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscope.functions.types import declared_type
from twinscope.sources.tableset import namespace_path, quote_identifier

TABLES_SCHEMA = (
    "table_catalog string, table_schema string, table_name string, table_type string, "
    "row_count bigint, bytes bigint, created timestamp_ntz, last_altered timestamp_ntz, "
    "comment string"
)
COLUMNS_SCHEMA = (
    "table_catalog string, table_schema string, table_name string, column_name string, "
    "ordinal_position int, data_type string, is_nullable string, column_default string, "
    "comment string"
)


def _row_counts(
    spark: SparkSession, names: list[tuple[str, str]], catalog: str
) -> dict[tuple[str, str], int]:
    """Row counts of the given tables, answered by one Spark job."""
    frames = [
        spark.table(f"{namespace_path(spark, ns, catalog)}.{quote_identifier(t)}")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(ns).alias("ns"), F.lit(t).alias("t"), "n")
        for ns, t in names
    ]
    if not frames:
        return {}
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return {(r["ns"], r["t"]): r["n"] for r in union.collect()}


def catalog_snapshot(
    spark: SparkSession,
    namespaces: Iterable[str] | None = None,
    count_rows: bool = False,
    catalog: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(catalog_tables, catalog_columns) of the given namespaces (default: all)
    of one catalog (default: the current one). Temporary views are not part of
    any namespace.

    With ``count_rows`` the base tables' row counts are filled in (one job
    over all of them; Parquet answers counts from its footers). Views keep a
    NULL count, as in a warehouse catalog.
    """
    catalog = catalog or spark.catalog.currentCatalog()
    if namespaces is None:
        shown = spark.sql(f"SHOW NAMESPACES IN {quote_identifier(catalog)}").collect()
        # names that need quotes come back quoted
        namespaces = [
            n[1:-1].replace("``", "`") if n.startswith("`") else n for n in (row["namespace"] for row in shown)
        ]
    tables, columns = [], []
    for namespace in namespaces:
        path = namespace_path(spark, namespace, catalog)
        for t in spark.catalog.listTables(path):
            if t.isTemporary:
                continue
            kind = "VIEW" if (t.tableType or "").upper() == "VIEW" else "BASE TABLE"
            tables.append((catalog, namespace, t.name, kind, None, None, None, None, t.description))
            schema = spark.table(f"{path}.{quote_identifier(t.name)}").schema
            for position, field in enumerate(schema.fields, 1):
                columns.append(
                    (
                        catalog,
                        namespace,
                        t.name,
                        field.name,
                        position,
                        declared_type(field),
                        "YES" if field.nullable else "NO",
                        None,
                        (field.metadata or {}).get("comment"),
                    )
                )
    if count_rows:
        counts = _row_counts(spark, [(t[1], t[2]) for t in tables if t[3] == "BASE TABLE"], catalog)
        tables = [(*t[:4], counts.get((t[1], t[2])), *t[5:]) for t in tables]
    return (
        spark.createDataFrame(tables, TABLES_SCHEMA),
        spark.createDataFrame(columns, COLUMNS_SCHEMA),
    )
