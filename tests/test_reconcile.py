"""Reconciliation against brute-force multiset counts, including odd rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from twinscope.operators import reconcile
from twinscope.sources.tableset import TableSet

SOURCE = "id bigint, status string, amount decimal(18,2), qty int, d double"
CLONE = "id bigint, status string, amount double, qty bigint, d double, extra string"


def key(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def brute_surplus(src, cln):
    a = Counter(tuple(key(v) for v in r) for r in src)
    b = Counter(tuple(key(v) for v in r) for r in cln)
    return a - b, b - a


def test_conform_rounds_half_up(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-0.125,), (None,)], "x double")
    from pyspark.sql import types as T

    out = df.select(reconcile.conform(df.x, T.DecimalType(18, 2), T.DoubleType()).alias("x"))
    assert [r.x for r in out.collect()] == [Decimal("1.01"), Decimal("2.68"), Decimal("-0.13"), None]


rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.sampled_from(["A", "B", None]),
        st.sampled_from([Decimal("1.00"), Decimal("2.50"), None]),
        st.integers(-1, 1),
        st.sampled_from([0.5, float("nan"), None]),
    ),
    max_size=20,
)


@settings(max_examples=15, deadline=None)
@given(src=rows, cln=rows)
def test_row_reconciliation_matches_multisets(spark, src, cln):
    s = spark.createDataFrame(src, SOURCE)
    c = spark.createDataFrame(
        [(i, st_, None if a is None else float(a), q, d, "x") for i, st_, a, q, d in cln], CLONE
    )
    got_s, got_c = Counter(), Counter()
    for r in reconcile.row_reconciliation(s, c, identify=("id", "status", "amount", "qty", "d")).collect():
        target = got_s if r.side == "source_only" else got_c
        target[(r.id, r.status, r.amount, r.qty, key(r.d))] += r.copies
    want_s, want_c = brute_surplus(src, cln)
    assert got_s == want_s and got_c == want_c


def test_keys_and_changed_values(spark):
    s = spark.createDataFrame(
        [(1, "A", Decimal("1.00"), 1, 0.5), (2, "A", Decimal("2.00"), 1, float("nan")),
         (2, "B", Decimal("2.00"), 1, 0.5), (3, None, None, 1, None), (4, "A", Decimal("1.00"), 1, 0.5)],
        SOURCE,
    )
    c = spark.createDataFrame(
        [(1, "A", 1.004, 1, 0.5, "x"), (3, "C", 9.0, 2, None, "y"), (5, "A", 1.0, 1, 0.5, None),
         (4, "A", 1.0, 1, 0.5, "z")],
        CLONE,
    )
    keys = {(r.id, r.difference, r.source_rows, r.clone_rows) for r in reconcile.key_reconciliation(s, c, "id").collect()}
    assert keys == {(2, "Missing in clone", 2, 0), (5, "Missing in source", 0, 1)}
    changed = {(r.id, r.column_name, r.source_value, r.clone_value) for r in reconcile.changed_values(s, c, "id").collect()}
    assert changed == {(3, "status", None, "C"), (3, "amount", None, "9.00"), (3, "qty", "1", "2")}


def test_daily_totals(spark):
    import datetime as dt

    schema_s = "order_ts timestamp_ntz, amount decimal(18,2)"
    schema_c = "order_ts timestamp_ntz, amount double"
    d1 = dt.datetime(2024, 1, 1, 10)
    s = spark.createDataFrame([(d1, Decimal("1.00")), (d1, None), (None, Decimal("5.00"))], schema_s)
    c = spark.createDataFrame([(d1, 0.995), (d1, None), (dt.datetime(2024, 1, 2), None)], schema_c)
    got = {r.order_date: r for r in reconcile.daily_reconciliation(s, c).collect()}
    assert got[dt.date(2024, 1, 1)].status == "Match"
    assert got[dt.date(2024, 1, 2)].source_amount is None and got[dt.date(2024, 1, 2)].status == "Mismatch"
    assert got[None].source_rows == 1 and got[None].clone_rows == 0


def test_table_counts_and_verify(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    b = spark.createDataFrame([(1,), (2,), (2,)], "k int")
    other = spark.createDataFrame([(1, "x")], "k int, v string")
    source = TableSet("s", {"A": a, "same": a, "changed": a, "only_src": a})
    clone = TableSet("c", {"a": b, "SAME": a, "changed": other, "only_clone": b})
    counts = {r.table_name: (r.source_rows, r.clone_rows, r.status) for r in reconcile.table_row_count_compare(source, clone).collect()}
    assert counts == {"A": (3, 3, "Match"), "same": (3, 3, "Match"), "changed": (3, 1, "Mismatch"),
                      "only_src": (3, None, "Missing in clone"), "only_clone": (None, 3, "Missing in source")}
    verify = {r.table_name: (r.only_in_source, r.only_in_clone, r.status) for r in reconcile.mirror_verify(source, clone).collect()}
    assert verify["A"] == (1, 1, "Data Changed")
    assert verify["same"] == (0, 0, "Success")
    assert verify["changed"] == (None, None, "Schema Changed")
    assert verify["only_src"][2] == "Missing in clone"
    report = reconcile.mirror_report(source, clone).first()
    assert (report.source_tables, report.cloned_tables, report.status) == (4, 4, "Partial")


def test_equal_table_counts_alone_are_not_success(spark):
    a = spark.createDataFrame([(1,)], "k int")
    report = reconcile.mirror_report(TableSet("s", {"x": a}), TableSet("c", {"y": a})).first()
    assert (report.source_tables, report.cloned_tables, report.status) == (1, 1, "Partial")
    same = reconcile.mirror_report(TableSet("s", {"x": a}), TableSet("c", {"X": a})).first()
    assert same.status == "Success"


def test_approx_distinct_within_two_percent(spark):
    s = spark.range(0, 20000).selectExpr("id % 7919 AS customer_id")
    c = spark.range(0, 5000).selectExpr("CAST(NULL AS BIGINT) AS customer_id").unionByName(
        spark.range(0, 3000).selectExpr("id AS customer_id")
    )
    r = reconcile.approx_distinct_pair(s, c).first()
    assert abs(r.source_customers - 7919) <= 0.02 * 7919
    assert abs(r.clone_customers - 3000) <= 0.02 * 3000


def test_column_profiles_match_brute_force(spark):
    s_rows = [(1, "A", Decimal("1.00"), 1, 0.5), (2, None, Decimal("2.50"), 1, None), (2, "B", None, -1, 0.5)]
    c_rows = [(1, "A", 1.004, 1, 0.5, "x"), (2, "C", 2.5, 1, None, None)]
    s = spark.createDataFrame(s_rows, SOURCE)
    c = spark.createDataFrame(c_rows, CLONE)
    got = {r.column_name: r for r in reconcile.column_profiles(s, c).collect()}
    assert list(got) == ["id", "status", "amount", "qty", "d"]
    status = got["status"]
    assert (status.source_values, status.clone_values, status.source_nulls, status.clone_nulls) == (2, 2, 1, 0)
    assert (status.source_min, status.source_max, status.clone_max, status.status) == ("A", "B", "C", "Mismatch")
    amount = got["amount"]
    assert (amount.source_min, amount.clone_min, amount.source_max, amount.clone_max) == ("1.00", "1.00", "2.50", "2.50")
    assert (amount.source_distinct, amount.clone_distinct) == (2.0, 2.0)
    assert got["d"].source_nulls == 1 and got["id"].status == "Mismatch"
