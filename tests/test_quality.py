"""Quality checks against brute-force counts, including odd rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from twinscope.operators import quality


def brute_duplicate_groups(rows) -> int:
    def key(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        if isinstance(v, list):
            return tuple(key(x) for x in v)
        return v

    counts = Counter(tuple(key(v) for v in row) for row in rows)
    return sum(1 for n in counts.values() if n > 1)


def checks(df, name="t", min_rows=1):
    return {r.check_name: r for r in quality.quality_checks(df, name, min_rows).collect()}


def test_three_equal_rows_are_one_group(spark):
    df = spark.createDataFrame([(1, "a")] * 3 + [(2, "b")], "k int, v string")
    got = checks(df)
    assert got["Row Count"].actual == 4
    assert got["Duplicates"].actual == 1
    assert got["Duplicates"].details == "Duplicates: 1"


def test_nulls_nans_arrays_and_structs_compare_by_value(spark):
    schema = "a int, b double, c array<string>, d struct<x: string, y: int>"
    rows = [
        (None, float("nan"), ["x", None], ("p", None)),
        (None, float("nan"), ["x", None], ("p", None)),
        (None, 1.0, ["x"], None),
        (None, 1.0, ["x"], ("p", None)),
        (1, None, None, None),
    ]
    got = checks(spark.createDataFrame(rows, schema))
    assert got["Duplicates"].actual == 1


def test_maps_group_by_their_entries(spark):
    rows = [({"a": 1, "b": 2},), ({"b": 2, "a": 1},), ({"a": 1},)]
    df = spark.createDataFrame(rows, "m map<string,int>")
    assert checks(df)["Duplicates"].actual == 1
    assert quality.duplicate_groups(df).count() == 1


def test_empty_table_and_thresholds(spark):
    empty = spark.createDataFrame([], "k int")
    got = checks(empty, min_rows=1)
    assert (got["Row Count"].actual, got["Row Count"].status) == (0, "Fail")
    assert got["Duplicates"].status == "Pass"
    one_row = spark.createDataFrame([(1,)], "k int")
    assert checks(one_row, min_rows=1)["Row Count"].status == "Pass"
    assert checks(one_row, min_rows=0)["Row Count"].expected == ">= 0"
    with pytest.raises(ValueError):
        quality.quality_checks(one_row, "t", min_rows=-1)


def test_table_without_columns_is_not_applicable(spark):
    no_columns = spark.range(3).select()
    got = checks(no_columns)
    assert got["Duplicates"].status == "N/A"
    assert got["Row Count"].actual == 3


def test_summary_scores_and_bands(spark):
    details = spark.createDataFrame(
        [("a", "Pass"), ("a", "Pass"), ("b", "Pass"), ("b", "Fail"), ("c", "Fail"), ("c", "N/A")],
        "table_name string, status string",
    )
    tables = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "table_name string")
    summary = {r.table_name: r for r in quality.quality_summary(details, tables).collect()}
    assert (summary["a"].score, summary["a"].score_text) == (100.0, "100.0%")
    assert (summary["b"].score, summary["b"].failed) == (50.0, 1)
    assert (summary["c"].failed, summary["c"].score) == (2, 0.0)
    assert (summary["d"].total_checks, summary["d"].score) == (0, 0.0)
    scores = spark.createDataFrame(
        [("x", 80.0), ("y", 79.9), ("z", 50.0), ("w", 49.9)], "table_name string, score double"
    )
    bands = {r.table_name: r.band for r in quality.quality_band(scores).collect()}
    assert bands == {"x": "passed", "y": "warning", "z": "warning", "w": "failed"}


def test_key_duplicate_check_names_its_columns(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (1, 2, "c")], "o bigint, l int, s string")
    row = quality.key_duplicate_check(df, "lines", ["o", "l"]).first()
    assert (row.column_name, row.actual, row.status) == ("o, l", 1, "Fail")


def test_one_scan_per_table(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string").write.parquet(path)
    plan = quality.quality_checks(spark.read.parquet(path), "t")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


values = st.one_of(st.none(), st.integers(-2, 2))
floats = st.one_of(st.none(), st.sampled_from([0.0, 1.5, float("nan")]))
rows_strategy = st.lists(
    st.tuples(values, floats, st.one_of(st.none(), st.lists(values, max_size=2))), max_size=25
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy)
def test_duplicate_groups_match_a_counter(spark, rows):
    schema = T.StructType(
        [
            T.StructField("a", T.IntegerType()),
            T.StructField("b", T.DoubleType()),
            T.StructField("c", T.ArrayType(T.IntegerType())),
        ]
    )
    df = spark.createDataFrame(rows, schema)
    got = checks(df)
    assert got["Row Count"].actual == len(rows)
    assert got["Duplicates"].actual == brute_duplicate_groups(rows)
    assert quality.duplicate_groups(df).count() == brute_duplicate_groups(rows)


def test_variants_and_nested_maps_group_by_value(spark):
    df = spark.sql(
        """
        SELECT parse_json(j) AS v, m
        FROM VALUES ('{"a":1}', map('k', array(map('x', 1)))),
                    ('{"a":1}', map('k', array(map('x', 1)))),
                    ('{"a":2}', map('k', array(map('x', 1)))) AS t(j, m)
        """
    )
    got = checks(df)
    assert (got["Row Count"].actual, got["Duplicates"].actual) == (3, 1)
    assert quality.duplicate_groups(df).count() == 1
