"""Sketches against exact distributions and sets of values."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random

import pytest

from twinscope.operators import sketches
from twinscope.plans import jobs
from twinscope.sources import layout
from twinscope.sources.tableset import TableSet


def exact(rows, column, month):
    def number(v):
        return (v - dt.datetime(1970, 1, 1)).total_seconds() if isinstance(v, dt.datetime) else float(v)

    values = [r[column] for r in rows if r.loaded_at.strftime("%Y-%m-01") == month]
    return sorted(n for n in (number(round(v, 2) if column == "amount" else v) for v in values if v is not None) if not math.isnan(n))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distances_are_close_to_exact_ones(spark, sf001, data):
    folder = sf001.replace("sf0.01", data)
    sides = [layout.read_table(spark, folder, t).select(*jobs.ORDER_VALUES).collect() for t in ("order_data", "order_data_clone")]
    got = {(r.column_name, str(r.load_month)): r for r in jobs.distribution_drift(spark, folder).collect()}
    months = {r.loaded_at.strftime("%Y-%m-01") for rows in sides for r in rows}
    assert set(got) == {(c, m) for c in jobs.ORDER_VALUES for m in months}
    for (column, month), row in got.items():
        s, c = (exact(rows, column, month) for rows in sides)
        assert (row.source_values, row.clone_values) == (len(s), len(c))
        for values, median in ((s, row.source_median), (c, row.clone_median)):
            if values:
                assert bisect.bisect_left(values, median) <= 0.51 * len(values)
                assert len(values) - bisect.bisect_right(values, median) <= 0.51 * len(values)
            else:
                assert median is None
        if s and c:
            far = max(abs(bisect.bisect_right(s, x) / len(s) - bisect.bisect_right(c, x) / len(c)) for x in {*s, *c})
            assert abs(row.distance - far) < 0.01
        else:
            assert row.distance is None


def test_distance_of_many_values(spark):
    """More values than a sketch holds, so that it has to estimate."""
    at = "TIMESTAMP_NTZ'2025-03-05 10:00:00' AS loaded_at"
    even = spark.range(300_000).selectExpr("CAST(id % 100000 AS DOUBLE) AS v", at)
    moved = spark.range(200_000).selectExpr("CAST(id % 100000 + 7000 AS DOUBLE) AS v", at)
    row = sketches.distribution_drift(even, moved, ["v"], "loaded_at").first()
    assert abs(row.distance - 0.07) < 0.01 and str(row.load_month) == "2025-03-01"


def test_renamed_columns_are_found_by_their_values(spark):
    draw = random.Random(2)
    rows = [(i, f"c{draw.randrange(5000)}", draw.randrange(3), None, i) for i in range(20_000)]
    table = spark.createDataFrame(rows, "id long, code string, kind int, empty string, same long")
    copy = table.where("id % 50 <> 0").selectExpr("id AS number", "code AS `the code`", "kind + 7 AS sort", "empty AS none", "same AS SAME", "same AS twin")
    found = sketches.renamed_columns(spark, TableSet("s", {"t": table, "only": table}), TableSet("c", {"T": copy}))
    got = {(r.source_column, r.clone_column): (r.difference, r.likeness) for r in found.collect()}
    assert set(got) == {("id", "number"), ("code", "the code"), ("kind", None), ("empty", None), (None, "sort"), (None, "none"), (None, "twin")}
    assert got["id", "number"][0] == "Renamed" and abs(got["id", "number"][1] - 0.98) < 0.05
    assert got["kind", None] == ("Missing in clone", None) and got[None, "twin"] == ("Missing in source", None)
