"""From failing tests back to the rows behind them.

A stored test only says how many rows break it. Here a test is stated so that
its rows can be found: as a condition on a row, as a key that must exist in
another table, or as a key that must be unique. ``split_rows`` writes the rows
that break any test into one table and all others into another.

Keys are checked without the rows around them, which leaves the few broken ones;
only these are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinscope.functions.rows import col
from twinscope.session import shared_folder


@dataclass(frozen=True)
class Condition:
    """Rows for which the SQL expression ``broken`` is true break the test; NULL is not true."""

    name: str
    broken: str


@dataclass(frozen=True)
class Reference:
    """Rows whose ``key`` is not in the same column of ``table`` break the test, NULL keys among them."""

    name: str
    key: str
    table: DataFrame


@dataclass(frozen=True)
class Unique:
    """All rows that share their ``keys`` with another row break the test; NULLs are equal."""

    name: str
    keys: tuple[str, ...]


Test = Condition | Reference | Unique


def _key(names: Sequence[str]) -> Column:
    return F.struct(*[col(n).alias(f"k{i}") for i, n in enumerate(names)]).alias("key")


def _broken_keys(rows: DataFrame, test: Reference | Unique) -> DataFrame:
    """The distinct keys whose rows break the test."""
    if isinstance(test, Unique):
        return rows.groupBy(_key(test.keys)).agg(F.count("*").alias("n")).where("n > 1").select("key")
    known = test.table.select(_key([test.key])).where("key.k0 is not null").distinct()
    return rows.select(_key([test.key])).distinct().join(known, "key", "left_anti")


def broken_tests(rows: DataFrame, tests: Sequence[Test]) -> DataFrame:
    """``row``, each whole row, and ``broken``, the names of the tests that it breaks, in the order given."""
    flags = {}
    columns = [F.struct(*[col(c) for c in rows.columns]).alias("row")]
    for i, test in enumerate(tests):
        if isinstance(test, Condition):
            columns.append(F.coalesce(F.expr(test.broken), F.lit(False)).alias(f"t{i}"))
        else:
            columns.append(_key([test.key] if isinstance(test, Reference) else test.keys).alias(f"k{i}"))
    out = rows.select(*columns)
    for i, test in enumerate(tests):
        if isinstance(test, Condition):
            flags[i] = F.col(f"t{i}")
        else:
            found = _broken_keys(rows, test).select(F.col("key").alias(f"k{i}"), F.lit(True).alias(f"t{i}"))
            out = out.join(found, f"k{i}", "left")
            flags[i] = F.col(f"t{i}").isNotNull()
    names = F.array(*[F.when(flags[i], F.lit(t.name)) for i, t in enumerate(tests)]) if tests else F.array().cast("array<string>")
    return out.select("row", F.array_compact(names).alias("broken"))


@dataclass(frozen=True)
class Split:
    """The table's clean rows, and its quarantined rows with a last column that names the tests they break."""

    clean: DataFrame
    quarantined: DataFrame


def split_rows(rows: DataFrame, tests: Sequence[Test], folder: str, reasons: str = "broken_tests") -> Split:
    """Write each row once, into ``folder/clean`` or ``folder/quarantine``, and read both tables back.

    Together they hold exactly the rows of the table, repeats included; the
    counts are compared after writing, and a difference raises.
    """
    if reasons.lower() in {c.lower() for c in rows.columns}:
        raise ValueError(f"the table has a column {reasons!r} already; choose another name for the reasons")
    spark = rows.sparkSession
    shared_folder(spark)
    checked = broken_tests(rows, tests).checkpoint()
    clean, quarantine = f"{folder.rstrip('/')}/clean", f"{folder.rstrip('/')}/quarantine"
    checked.where("size(broken) = 0").select("row.*").write.parquet(clean)
    checked.where("size(broken) > 0").select("row.*", F.col("broken").alias(reasons)).write.parquet(quarantine)
    split = Split(spark.read.parquet(clean), spark.read.parquet(quarantine))
    written, wanted = split.clean.count() + split.quarantined.count(), rows.count()
    if written != wanted:
        raise RuntimeError(f"{written} rows were written, but the table has {wanted}")
    return split
