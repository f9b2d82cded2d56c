"""The command-line runner, and properties of the KPI comparison."""

from __future__ import annotations

import math

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import types as T

from twinscope.__main__ import job_names, main
from twinscope.operators.kpis import compare_cells
from twinscope.operators.rules import Cell


def test_cli_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"schema_drift", "kpi_reconciliation", "data_quality_run", "mirror_schema"} <= set(listed)


def cell(value, dtype):
    return Cell(value=value, type_name=dtype.simpleString(), data_type=dtype, has_row=True)


numbers = st.one_of(
    st.integers(-(10**20), 10**20).map(lambda n: (str(n), T.DecimalType(38, 0))),
    st.decimals(-10**6, 10**6, places=2, allow_nan=False).map(lambda d: (str(d), T.DecimalType(18, 2))),
    st.floats(allow_nan=True, allow_infinity=False, width=64).map(lambda f: (repr(f) if not math.isnan(f) else "NaN", T.DoubleType())),
)


@given(a=numbers, b=numbers, tolerance=st.sampled_from([0.0, 1e-6]))
def test_swapping_sides_negates_the_difference(a, b, tolerance):
    forward = compare_cells(cell(*a), cell(*b), tolerance)
    backward = compare_cells(cell(*b), cell(*a), tolerance)
    assert forward[1] == backward[1]
    if forward[0] is None or math.isnan(forward[0]):
        assert backward[0] is None or math.isnan(backward[0])
    else:
        assert forward[0] == -backward[0]


@given(a=numbers)
def test_a_value_matches_itself_unless_nan(a):
    diff, status = compare_cells(cell(*a), cell(*a))
    assert status == ("Mismatch" if a[0] == "NaN" else "Match")


def test_exact_values_keep_their_precision():
    big = T.DecimalType(38, 0)
    diff, status = compare_cells(cell("100000000000000000001", big), cell("100000000000000000000", big))
    assert (diff, status) == (1.0, "Mismatch")
    dec = T.DecimalType(18, 2)
    assert compare_cells(cell("0.30", dec), cell("0.3", T.DecimalType(18, 1))) == (0.0, "Match")
