"""Every job with reference SQL returns what the SQL returns, run by DuckDB over
the same tables: on the standard tables and on the odd ones (NULLs, repeated
rows, repeated keys)."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from tests.conftest import as_multiset, data_root
from twinscope.plans import jobs
from twinscope.plans.oracles import ORACLE_SQL

NAMES = sorted(n for n in ORACLE_SQL if hasattr(jobs, n))


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, data):
    folder = str(data_root() / data)
    if not Path(folder).exists():
        pytest.skip(f"{folder} is absent")
    df = getattr(jobs, name)(spark, folder)
    columns, expected = duckdb_rows(folder, ORACLE_SQL[name])
    assert df.columns == columns
    got = as_multiset(df.collect())
    want = as_multiset(expected)
    assert got == want, (
        f"only in job: {list((got - want).items())[:5]}; only in SQL: {list((want - got).items())[:5]}"
    )
