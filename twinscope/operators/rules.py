"""Evaluating stored SQL rules against a table set.

A rule is one Spark SQL query stored as text (a KPI or a test case). Its value
is the first column of its first row, in the query's own order.

How a rule runs:

1. The table set's tables are registered as uniquely named temporary views.
2. The rule becomes the last of several named queries, ``WITH <table> AS
   (SELECT * FROM <view>), ..., <rule> AS (...)``, on lines of its own. Names in
   it bind to the table set ignoring case, literals are left alone, and the
   rule may bring its own ``WITH``, ``ORDER BY`` and comments. Only a query can
   stand there: DDL, DML, a bare table name, a function call or a join is a
   parse error, so it never runs. It must also stand alone as a subquery, so a
   text that closes its own bracket and goes on with another query is refused.
   A fully qualified catalog name is not rebound: rule authors are trusted.
3. Each rule becomes a one-row scalar subquery (``limit(1)``, first column),
   and jobs run side by side. Plain aggregates over the same table are one
   job, in which Catalyst merges them into one scan; every other rule is a job
   of its own.
4. Rules that fail analysis are reported alone, and so is a runtime failure (an
   ANSI cast error, a division by zero). Only if it shares a scan are the rules
   of that scan run again, in parts, until the failing ones stand alone.

Only rule texts and one cell per rule reach the driver; table data never does.
"""

from __future__ import annotations

import contextlib
import re
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscope.session import sql_conf
from twinscope.sources.tableset import TableSet, quote_identifier

MISSING_STATEMENT = "missing statement: the rule has no SQL text"
NO_ROW = "no row: the query returned no row"
# A batch that fails at run time is split into this many parts, run at once.
SPLIT_WAYS = 8
# Rules analysed at once on the driver.
ANALYSIS_THREADS = 8
# Jobs run at once.
BATCH_THREADS = 8
# What a plain aggregate over one table doesn't have; it decides who shares a job, not any result.
OWN_SCAN = re.compile(
    r"\b(where|join|group|having|union|intersect|except|over|filter|with|limit|order|distinct|cast)\b|/|select.*\bselect\b",
    re.IGNORECASE | re.DOTALL,
)


@dataclass(frozen=True)
class Probe:
    """A rule to run; ``expected`` asks for a typed comparison of the cell."""

    statement: str | None
    expected: str | None = None


@dataclass(frozen=True)
class Cell:
    """The outcome of one rule.

    ``value`` is ``CAST(cell AS STRING)`` (None for a NULL cell), ``number`` a
    numeric cell as DOUBLE, ``type_name``
    the cell's SQL type, ``has_row`` whether the query returned a row, and
    ``matches`` whether the expected text parses to the cell's value (only for
    floating-point and timestamp cells). ``error`` is set when the rule failed.
    """

    value: str | None = None
    number: float | None = None
    type_name: str | None = None
    data_type: T.DataType | None = None
    has_row: bool = False
    matches: bool = False
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.error is None


def statement_text(text: str | None) -> str | None:
    """The rule's SQL without surrounding blanks and one trailing semicolon."""
    if text is None:
        return None
    body = text.strip()
    if body.endswith(";"):
        body = body[:-1].rstrip()
    return body or None


ERROR_CLASS = re.compile(r"\[[A-Z][A-Z0-9_]*(?:\.[A-Z0-9_]+)*\][^\n]*")


def error_text(exc: BaseException) -> str:
    """The message of a failed rule, led by Spark's error class when it has one.

    Failures inside a job arrive wrapped in the driver's call; the first
    message carrying an error class such as ``[DIVIDE_BY_ZERO]`` is the cause.
    """
    message = str(exc).strip()
    found = ERROR_CLASS.search(message)
    if found:
        return found.group(0).strip()
    return message.splitlines()[0] if message else type(exc).__name__


@contextlib.contextmanager
def rule_settings(spark: SparkSession) -> Iterator[None]:
    """ANSI SQL, and table names that bind ignoring case, while rules run."""
    with sql_conf(spark, "spark.sql.ansi.enabled", "true"), sql_conf(
        spark, "spark.sql.caseSensitive", "false"
    ):
        yield


TYPED_COMPARISON = (T.FloatType, T.DoubleType, T.TimestampType, T.TimestampNTZType)


class Binding:
    """The table set registered as temporary views for the duration of a block."""

    def __init__(self, spark: SparkSession, schema: TableSet) -> None:
        self.spark = spark
        self.schema = schema
        self.views: list[str] = []
        self.bodies: dict[str, str] = {}

    def __enter__(self) -> Binding:
        tag = uuid.uuid4().hex[:12]
        for i, (name, df) in enumerate(self.schema.tables.items()):
            view = f"twinscope_{tag}_{i}"
            df.createOrReplaceTempView(view)
            self.views.append(view)
            self.bodies[name] = f"SELECT * FROM {view}"
        return self

    def __exit__(self, *exc: object) -> None:
        for view in self.views:
            self.spark.catalog.dropTempView(view)

    def query(self, statement: str, bodies: Mapping[str, str] | None = None) -> DataFrame:
        """The rule as a DataFrame; raises unless it is one query that Spark can analyse.

        ``bodies`` has the tables that the rule sees as queries, by default all of the schema's.
        """
        name = f"rule_{uuid.uuid4().hex[:12]}"
        named = [f"{quote_identifier(n)} AS ({q})" for n, q in (self.bodies if bodies is None else bodies).items()]
        tables = "WITH " + ",\n".join(named) if named else ""
        self.spark.sql(f"{tables} SELECT * FROM (\n{statement}\n)")
        return self.spark.sql(f"{tables}{',' if tables else 'WITH '} {name} AS (\n{statement}\n) SELECT * FROM {name}")

    def shared_scan(self, statement: str) -> str | None:
        """The table that a plain aggregate reads; None for any other rule."""
        named = [name for name in self.schema.tables if re.search(rf"\b{re.escape(name)}\b", statement, re.IGNORECASE)]
        return named[0] if len(named) == 1 and not OWN_SCAN.search(statement) else None


def _probe_column(df: DataFrame, expected: str | None) -> tuple[Column, T.DataType]:
    renamed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    dtype = renamed.schema.fields[0].dataType
    cell = F.col("c0")
    matches = F.lit(False)
    if expected is not None and isinstance(dtype, TYPED_COMPARISON):
        parsed = F.lit(expected).try_cast(dtype)
        matches = F.coalesce(parsed.isNotNull() & (parsed == cell), F.lit(False))
    probe = renamed.limit(1).select(
        F.struct(
            cell.cast("string").alias("v"),
            matches.alias("m"),
            (cell if isinstance(dtype, T.NumericType) else F.lit(None)).cast("double").alias("d"),
        ).alias("p")
    )
    return probe.scalar(), dtype


def _run_batch(
    spark: SparkSession, items: list[tuple[int, Column, T.DataType]], out: dict[int, Cell]
) -> None:
    try:
        row = spark.range(1).select(*[c.alias(f"p{k}") for k, (_, c, _) in enumerate(items)]).first()
    except Exception as exc:  # a runtime failure of any rule fails the job
        if len(items) == 1:
            i, _, dtype = items[0]
            out[i] = Cell(type_name=dtype.simpleString(), data_type=dtype, error=error_text(exc))
            return
        # The parts run at once; parts without a failing rule keep their
        # shared scans, and a failing part splits again.
        size = -(-len(items) // SPLIT_WAYS)
        parts = [items[k : k + size] for k in range(0, len(items), size)]
        threads = [threading.Thread(target=_run_batch, args=(spark, p, out)) for p in parts[1:]]
        for thread in threads:
            thread.start()
        _run_batch(spark, parts[0], out)
        for thread in threads:
            thread.join()
        return
    for k, (i, _, dtype) in enumerate(items):
        cell = row[k]
        if cell is None:
            out[i] = Cell(type_name=dtype.simpleString(), data_type=dtype, has_row=False)
        else:
            out[i] = Cell(
                value=cell["v"],
                number=cell["d"],
                type_name=dtype.simpleString(),
                data_type=dtype,
                has_row=True,
                matches=bool(cell["m"]),
            )


def evaluate(
    spark: SparkSession,
    schema: TableSet,
    probes: Sequence[Probe],
) -> list[Cell]:
    """Run each probe's rule against ``schema``; one Cell per probe, in order.

    Identical probes run once. Rules run with ANSI SQL semantics, and table
    names bind ignoring case whatever the session's setting.
    """
    distinct: dict[tuple[str | None, str | None], int] = {}
    keys = []
    for p in probes:
        key = (statement_text(p.statement), p.expected)
        keys.append(key)
        distinct.setdefault(key, len(distinct))
    results: dict[int, Cell] = {}
    with rule_settings(spark), Binding(spark, schema) as binding:

        def analyse(item: tuple[tuple[str | None, str | None], int]):
            (statement, expected), i = item
            if statement is None:
                return i, Cell(error=MISSING_STATEMENT)
            try:
                df = binding.query(statement)
                column, dtype = _probe_column(df, expected)
                return i, (column, dtype, binding.shared_scan(statement))
            except Exception as exc:  # parse and analysis errors belong to one rule
                return i, Cell(error=error_text(exc))

        # Rules are parsed and analysed on the driver, several at a time.
        with ThreadPoolExecutor(max_workers=ANALYSIS_THREADS) as pool:
            analysed = list(pool.map(analyse, distinct.items()))
        # Plain aggregates over one table share a job and so its scan; every
        # other rule has a job of its own, and its failure repeats no other.
        groups: dict[str | int, list[tuple[int, Column, T.DataType]]] = {}
        for i, outcome in analysed:
            if isinstance(outcome, Cell):
                results[i] = outcome
            else:
                column, dtype, table = outcome
                groups.setdefault(i if table is None else table, []).append((i, column, dtype))
        with ThreadPoolExecutor(max_workers=BATCH_THREADS) as pool:
            list(pool.map(lambda batch: _run_batch(spark, batch, results), groups.values()))
    return [results[distinct[k]] for k in keys]
