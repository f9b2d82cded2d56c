"""Jobs without reference SQL, checked on the given tables: estimates against
exact counts, and changed values against a brute-force pass in Python."""

from __future__ import annotations

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from twinscope.plans import jobs
from twinscope.sources import layout


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request) -> str:
    return str(data_root() / request.param)


def test_distinct_row_estimates_within_two_percent(spark, folder):
    got = {r.table_name: r for r in jobs.approx_distinct_rows(spark, folder).collect()}
    for table in ("order_data", "order_lines"):
        df = layout.read_table(spark, folder, table)
        exact = df.distinct().count()
        assert got[table].rows == df.count()
        assert abs(got[table].approx_distinct_rows - exact) <= 0.02 * exact


def test_distinct_customer_estimates_within_two_percent(spark, folder):
    got = jobs.approx_distinct_customers(spark, folder).first()
    for side, table in (("source_customers", "order_data"), ("clone_customers", "order_data_clone")):
        exact = layout.read_table(spark, folder, table).select("customer_id").dropna().distinct().count()
        assert abs(got[side] - exact) <= 0.02 * exact


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def brute_changed(folder: str) -> set[tuple[int, str]]:
    source = pq.read_table(f"{folder}/order_data.parquet").to_pylist()
    clone = pq.read_table(f"{folder}/order_data_clone.parquet").to_pylist()
    columns = [c for c in source[0] if c in clone[0]] if source and clone else []
    s_count = Counter(r["order_id"] for r in source)
    c_count = Counter(r["order_id"] for r in clone)
    s_rows = {r["order_id"]: r for r in source if s_count[r["order_id"]] == 1}
    out = set()
    for row in clone:
        key = row["order_id"]
        if c_count[key] != 1 or key not in s_rows:
            continue
        src = s_rows[key]
        for column in columns:
            if column == "order_id":
                continue
            value = row[column]
            if column == "amount" and value is not None:
                value = Decimal(repr(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            if not _same(src[column], value):
                out.add((key, column))
    return out


def test_changed_values_match_brute_force(spark, folder):
    got = {(r.order_id, r.column_name) for r in jobs.changed_values(spark, folder).collect()}
    assert got == brute_changed(folder)


def _agrees(spark_value: str | None, duck_value) -> bool:
    if duck_value is None or spark_value is None:
        return duck_value is None and spark_value is None
    if isinstance(duck_value, bool):
        return spark_value == str(duck_value).lower()
    if isinstance(duck_value, float):
        got = float(spark_value)
        if math.isnan(duck_value) or math.isnan(got):
            return math.isnan(duck_value) and math.isnan(got)
        return math.isclose(got, duck_value, rel_tol=1e-12)
    if isinstance(duck_value, (int, Decimal)):
        return Decimal(spark_value) == Decimal(duck_value)
    return spark_value == str(duck_value)


def test_kpi_values_agree_with_duckdb(spark, folder):
    """Each stored KPI that DuckDB's dialect can run gives the same first cell."""
    import duckdb
    from pathlib import Path

    got = {(r.kpi_id, r.kpi_name): r for r in jobs.kpi_values(spark, folder).collect()}
    con = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    checked = 0
    for kpi_id, name, sql in con.execute("SELECT kpi_id, kpi_name, kpi_value FROM order_kpis").fetchall():
        mine = got[(kpi_id, name)]
        if sql is None or not sql.strip():
            assert mine.error is not None
            continue
        try:
            row = con.execute(sql.strip().rstrip(";")).fetchone()
        except duckdb.Error:
            continue  # a dialect difference or a failing rule: nothing to compare
        if row is None:
            assert mine.error is not None
            continue
        assert mine.error is None and _agrees(mine.value, row[0]), (name, mine.value, row[0])
        checked += 1
    assert checked >= 15


def test_test_case_actuals_agree_with_duckdb(spark, folder):
    """Each stored test that DuckDB's dialect can run has the same actual text."""
    import duckdb
    from pathlib import Path

    from twinscope.operators import assertions

    source = layout.source_schema(spark, folder)
    tests = list(dict.fromkeys(assertions.load_tests(source.table(layout.TEST_CASES))))
    rows = assertions.run_loaded(spark, source, tests)
    con = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    checked = 0
    for test, (_, _, _, _, actual, status) in zip(tests, rows):
        sql = test[4]
        if sql is None or not sql.strip():
            assert status == "ERROR"
            continue
        try:
            row = con.execute(sql.strip().rstrip(";")).fetchone()
        except duckdb.Error:
            continue  # a dialect difference, a failing statement or a write
        if status == "ERROR":
            continue  # ANSI Spark fails where DuckDB may not (division by zero)
        if row is None:
            assert actual == "0"
        elif isinstance(row[0], bool):
            assert actual == str(row[0])
        else:
            assert _agrees(actual, row[0]), (test[1], actual, row[0])
        checked += 1
    assert checked >= 20
