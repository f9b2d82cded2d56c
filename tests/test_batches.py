"""KPIs per deployment batch, and rows set apart by the tests they break."""

from __future__ import annotations

from collections import Counter

import pytest

from twinscope.operators import batches, history, kpis, quarantine
from twinscope.plans import jobs
from twinscope.sources import layout
from twinscope.sources.tableset import TableSet


def test_batch_counts_add_up(spark, sf0001):
    rows = jobs.batch_reconciliation(spark, sf0001).collect()
    assert sum(r.source_rows for r in rows) == layout.read_table(spark, sf0001, "order_data").count()
    assert sum(r.clone_rows for r in rows) == layout.read_table(spark, sf0001, "order_data_clone").count()


def test_batches_of_odd_loads(spark):
    schema = "order_id long, loaded_at int, amount double"
    source = spark.createDataFrame([(1, 1, 5.0), (1, 1, 5.0), (1, 1, None), (2, 1, 7.0), (None, 1, 1.0), (3, 3, float("nan"))], schema)
    clone = spark.createDataFrame(
        [(1, 1, 5.0, "b"), (1, 1, 6.0, "a"), (9, 1, 5.0, None), (None, 1, 1.0, ""), (3, 3, float("nan"), "a")], schema + ", batch_id string"
    )
    plan = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (2, 1, None), (8, 8, "unused")], "order_id long, loaded_at int, batch_id string")
    got = {r[0]: tuple(r)[1:] for r in batches.batch_reconciliation(source, clone, plan).collect()}
    assert got == {
        "a": (3, 2, 0, 0, 1, "Mismatch"),
        "b": (0, 1, 0, 0, 0, "Match"),
        "": (0, 1, 0, 0, 0, "Match"),
        None: (3, 1, 1, 1, 0, "Mismatch"),
    }


def test_every_kpi_runs_on_every_slice(spark):
    schema = "id long, v int, batch_id string"
    rows = spark.createDataFrame([(1, 1, "a/b"), (2, 0, "a/b"), (3, 5, None), (4, 2, "")], schema)
    copy = spark.createDataFrame([(1, 1, "a/b"), (2, 3, "a/b"), (4, 2, "c")], schema)
    other = spark.range(7)
    source, clone = TableSet("s", {"Facts": rows, "other": other}), TableSet("c", {"facts": copy, "other": other})
    texts = ["SELECT sum(v) FROM FACTS", "SELECT count(*) FROM other", "SELECT max(10 / v) FROM facts", "DROP TABLE facts", None,
             "SELECT count(*) FROM facts WHERE batch_id IS NULL", "SELECT count(*) FROM facts", "SELECT count(*) FROM facts"]
    definitions = spark.createDataFrame([(i, f"k{i}", text) for i, text in enumerate(texts)], "kpi_id long, kpi_name string, kpi_value string")
    got = history.kpi_history(spark, source, clone, definitions, "facts", history.slice_table(rows, "batch_id"), history.slice_table(copy, "batch_id"))
    want = []
    for label in ("a/b", None, "", "c"):
        part = [df.where(df.batch_id.eqNullSafe(label)) for df in (rows, copy)]
        whole = kpis.kpi_compare(spark, TableSet("s", {"facts": part[0], "other": other}), TableSet("c", {"facts": part[1], "other": other}), definitions)
        want += [(label, *row) for row in whole.collect()]
    assert got.columns == ["batch_id", "kpi_id", "kpi_name", "source_value", "clone_value", "difference", "status"]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_kpi_history_of_the_export(spark, sf0001):
    rows = jobs.kpi_history(spark, sf0001).collect()
    found = {(r.batch_id, r.kpi_id): r for r in rows}
    counts = {r.batch_id: r for r in jobs.batch_reconciliation(spark, sf0001).collect()}
    assert {r.batch_id for r in rows} == set(counts)
    assert len(rows) == len(counts) * layout.read_table(spark, sf0001, layout.ORDER_KPIS).count()
    for label, row in counts.items():  # KPI 1 counts the orders
        assert (found[label, 1].source_value, found[label, 1].clone_value) == (str(row.source_rows), str(row.clone_rows))


def test_both_tables_hold_exactly_the_rows(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (2, None), (None, "b"), (3, "b"), (4, "b"), (4, "c"), (5, "d"), (5, "d")]
    table = spark.createDataFrame(rows, "k int, row string")
    tests = [
        quarantine.Unique("unique", ("k", "row")),
        quarantine.Condition("present", "row IS NULL"),
        quarantine.Reference("known", "k", spark.createDataFrame([(i,) for i in (None, 1, 2, 3, 4, 4)], "k int")),
    ]
    split = quarantine.split_rows(table, tests, str(tmp_path / "split"))
    assert split.clean.columns == ["k", "row"]
    broken = [(r.k, r.row, *r.broken_tests) for r in split.quarantined.collect()]
    assert Counter(broken) == Counter(
        [(1, "a", "unique")] * 2 + [(2, None, "present"), (None, "b", "known")] + [(5, "d", "unique", "known")] * 2
    )
    assert Counter([tuple(r) for r in split.clean.collect()] + [b[:2] for b in broken]) == Counter(rows)
    with pytest.raises(ValueError):
        quarantine.split_rows(table, tests, str(tmp_path / "other"), reasons="ROW")
    assert quarantine.split_rows(table, [], str(tmp_path / "none")).quarantined.count() == 0


def test_as_many_lines_as_the_stored_tests_count(spark, sf001):
    found = Counter(r.test_case for r in jobs.quarantine_lines(spark, sf001).collect())
    stored = {r.test_case: r.actual for r in jobs.test_case_run(spark, sf001).collect()}
    for name in ("ORPHAN_LINES", "LINE_AMOUNT", "SKU_PRESENT"):
        assert str(found[name]) == stored[name], name
