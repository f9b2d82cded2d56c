"""Schema drift on small hand-built catalog snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from twinscope.operators import inventory

TABLES = "table_catalog string, table_schema string, table_name string, table_type string, row_count bigint, bytes bigint, created timestamp_ntz, last_altered timestamp_ntz, comment string"
COLUMNS = "table_catalog string, table_schema string, table_name string, column_name string, ordinal_position int, data_type string, is_nullable string, column_default string, comment string"
T0 = dt.datetime(2025, 1, 1)


def table(schema, name, rows=10, kind="BASE TABLE", catalog="DW"):
    return (catalog, schema, name, kind, rows, 100, T0, T0, None)


def column(schema, tbl, name, dtype, pos=1, catalog="DW"):
    return (catalog, schema, tbl, name, pos, dtype, "YES", None, None)


@pytest.fixture(scope="module")
def snapshot(spark):
    tables = [
        table("SALES", "ORDERS", 5),
        table("SALES", "ORDERS", 5),  # the collector ran twice
        table("SALES", "Customers", 3),
        table("SALES", "REGION", 2),
        table("SALES", "TEST_CASES", 1),
        table("SALES_clone", "ORDERS", 4),
        table("SALES_clone", "CUSTOMERS", 3),
        table("SALES_clone", "SUPPLIER", 1),
        table("SALES_clone", "V_ORDERS", None, "VIEW"),
        table("SALES_clone", "TEST_CASES", 1),
        table("HR", "PEOPLE"),
        table("HR_CLONE_OLD", "PEOPLE"),
        table("EMPTYPAIR", "T"),
        table("EMPTYPAIR_CLONE", "T"),
    ]
    columns = [
        column("SALES", "ORDERS", "ID", "NUMBER(38,0)"),
        column("SALES", "ORDERS", "AMOUNT", "NUMBER(18,2)", 2),
        column("SALES", "ORDERS", "NOTE", "VARCHAR(256)", 3),
        column("SALES", "ORDERS", "NOTE", "VARCHAR(256)", 3),
        column("SALES", "Customers", "Name", "TEXT"),
        column("SALES", "Customers", "SINCE", "DATE", 2),
        column("SALES_clone", "ORDERS", "ID", "NUMBER(38,0)"),
        column("SALES_clone", "ORDERS", "AMOUNT", "NUMBER(18, 2)", 2),
        column("SALES_clone", "ORDERS", "BATCH", "VARCHAR(16)", 3),
        column("SALES_clone", "CUSTOMERS", "NAME", "TEXT"),
        column("SALES_clone", "CUSTOMERS", "SINCE", "TIMESTAMP_NTZ(9)", 2),
        column("SALES", "REGION", "R", "INT"),
        column("SALES", "GHOST", "G", "INT"),
        column("EMPTYPAIR", "T", "A", "BOOLEAN"),
        column("EMPTYPAIR_CLONE", "T", "A", "VARIANT"),
    ]
    return spark.createDataFrame(tables, TABLES), spark.createDataFrame(columns, COLUMNS)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_inventories(snapshot):
    tables, columns = snapshot
    assert inventory.table_inventory(tables).count() == 13
    assert "TEST_CASES" not in {r.table_name for r in inventory.data_tables(tables).collect()}
    classes = {(r.column_name, r.data_type): r.type_class for r in inventory.classify_columns(columns).collect()}
    assert classes[("ID", "NUMBER(38,0)")] == "numeric"
    assert classes[("SINCE", "DATE")] == "date"
    assert classes[("Name", "TEXT")] == "string"
    assert classes[("A", "VARIANT")] == "other"
    checks = {(r.schema_name, r.table_name): r.status for r in inventory.catalog_row_count_check(tables).collect()}
    assert checks[("SALES_clone", "V_ORDERS")] == "N/A"
    assert ("SALES", "TEST_CASES") not in checks


def brute_drift(tables, columns):
    """Schema drift computed directly from its definition, for one pair S / S_CLONE."""
    src = {t[2].upper(): t[2] for t in tables if t[1] == "S"}
    cln = {t[2].upper(): t[2] for t in tables if t[1] == "S_CLONE"}
    out = set()
    for key in src.keys() - cln.keys():
        out.add((src[key], None, "Missing in clone", None, None))
    for key in cln.keys() - src.keys():
        out.add((cln[key], None, "Missing in source", None, None))
    for key in src.keys() & cln.keys():
        s_cols = {c[3].upper(): (c[3], c[5]) for c in columns if c[1] == "S" and c[2] == src[key]}
        c_cols = {c[3].upper(): (c[3], c[5]) for c in columns if c[1] == "S_CLONE" and c[2] == cln[key]}
        for ck in s_cols.keys() - c_cols.keys():
            out.add((src[key], s_cols[ck][0], "Missing in clone", s_cols[ck][1], None))
        for ck in c_cols.keys() - s_cols.keys():
            out.add((src[key], c_cols[ck][0], "Missing in source", None, c_cols[ck][1]))
        for ck in s_cols.keys() & c_cols.keys():
            if s_cols[ck][1] != c_cols[ck][1]:
                out.add((src[key], s_cols[ck][0], "Type Changed", s_cols[ck][1], c_cols[ck][1]))
    return out


TABLE_NAMES = ["orders", "lines", "users", "fees"]
COLUMN_NAMES = ["id", "amount", "note", "ts"]
TYPES = ["NUMBER(38,0)", "NUMBER(18, 2)", "VARCHAR(16)", "varchar(16)", "DATE"]
side_strategy = st.dictionaries(
    st.sampled_from(TABLE_NAMES),
    st.tuples(
        st.booleans(),
        st.dictionaries(st.sampled_from(COLUMN_NAMES), st.tuples(st.booleans(), st.sampled_from(TYPES))),
    ),
    max_size=4,
)


def test_type_families_follow_substring_rules(spark):
    from twinscope.functions.types import type_family

    cases = {
        "NUMBER(38,0)": "numeric", "INTEGER": "numeric", "INTERVAL DAY": "numeric",
        "float": "numeric", "DOUBLE": "numeric", "DATE": "date", "TIMESTAMP_NTZ(9)": "date",
        "timestamp_ltz(9)": "date", "VARCHAR(256)": "string", "varchar(16)": "string",
        "TEXT": "string", "STRING": "string", "TIME(9)": "other", "CHAR(32)": "other",
        "BOOLEAN": "other", "VARIANT": "other", "ARRAY": "other", "OBJECT": "other",
        "BINARY(8388608)": "other", "GEOGRAPHY": "other", "DATETIME_INT": "numeric",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.f for r in df.select("t", type_family(F.col("t")).alias("f")).collect()}
    assert got == cases
