"""Comparing values of a schema and its clone by mergeable sketches.

A sketch holds a bounded summary of any number of values, and two sketches
merge into one. So a table is scanned once, whatever its size, and only
sketches travel between executors.

* ``distribution_drift`` compares distributions by quantile sketches (KLL).
* ``renamed_columns`` compares the sets of values of columns by theta sketches,
  to find a column again that has another name in the clone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscope.functions.rows import col
from twinscope.operators.drift import MISSING_IN_CLONE, MISSING_IN_SOURCE
from twinscope.operators.reconcile import aligned
from twinscope.sources.tableset import TableSet

#: Size of a quantile sketch: the share of values up to a point is off by about 0.1 % at most.
QUANTILE_K = 4096

#: Points of each side, evenly spaced by rank, at which distributions are compared.
POINTS = 1000

#: Binary logarithm of the values that a theta sketch keeps: likeness is off by about 0.5 %.
THETA_LG = 16

#: Likeness from which a column counts as renamed.
SAME_VALUES = 0.8
RENAMED = "Renamed"
RENAMED_SCHEMA = "table_name string, source_column string, clone_column string, difference string, likeness double"


def _number(value: Column, dtype: T.DataType) -> Column:
    """A value as a double; timestamps without a zone as seconds since 1970, NaN as NULL."""
    if isinstance(dtype, T.TimestampNTZType):
        since = value - F.lit("1970-01-01").cast("timestamp_ntz")
        parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
        total = F.lit(0.0)
        for part, seconds in parts.items():
            total = total + F.extract(F.lit(part), since).cast("double") * seconds
        return total
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return F.unix_micros(value.cast("timestamp")) / 1e6
    number = value.cast("double")
    return F.when(~F.isnan(number), number)


def distribution_drift(source: DataFrame, clone: DataFrame, columns: Sequence[str], timestamp: str) -> DataFrame:
    """How far each column's distribution in the clone is from the source's, per month of ``timestamp``.

    One row per column and month found on either side. ``source_values`` and
    ``clone_values`` count the values that are neither NULL nor NaN, exactly.
    ``distance`` is the largest difference between the shares of both sides'
    values up to any point: 0 for equal distributions, 1 for ones that don't
    overlap, NULL if a side has no values. It and the medians are estimates from
    sketches; with ``QUANTILE_K`` and ``POINTS`` the distance is off by less
    than 0.01.
    """
    s, c, _ = aligned(source.select(*[col(n) for n in dict.fromkeys((*columns, timestamp))]), clone)
    types = {f.name: f.dataType for f in s.schema.fields}

    def side(df: DataFrame, number: int) -> DataFrame:
        month = F.trunc(col(timestamp).cast("date"), "month").alias("load_month")
        values = [_number(col(n), types[n]).alias(f"v{i}") for i, n in enumerate(columns)]
        return df.select(month, F.lit(number).alias("side"), *values)

    sketches = []
    for i in range(len(columns)):
        for number in (0, 1):
            value = F.when(F.col("side") == number, F.col(f"v{i}"))
            sketches += [F.count(value).alias(f"n{i}_{number}"), F.kll_sketch_agg_double(value, QUANTILE_K).alias(f"s{i}_{number}")]
    months = side(s, 0).unionByName(side(c, 1)).groupBy("load_month").agg(*sketches)
    found = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                *[F.col(f"n{i}_{n}").cast("bigint").alias(f"n{n}") for n in (0, 1)],
                *[F.col(f"s{i}_{n}").alias(f"s{n}") for n in (0, 1)],
            )
            for i, name in enumerate(columns)
        ]
    )
    rows = months.select("load_month", F.inline(found))
    some = [F.when(F.col(f"n{n}") > 0, F.col(f"s{n}")) for n in (0, 1)]
    ranks = F.lit([i / POINTS for i in range(1, POINTS + 1)])
    # each side is now a bounded number of points with equal shares of its values
    values = [F.kll_sketch_get_quantile_double(sketch, ranks) for sketch in some]
    points = [
        F.transform(values[0], lambda x: F.struct(x.alias("x"), F.lit(1).alias("share"))),
        F.transform(values[1], lambda x: F.struct(x.alias("x"), F.lit(-1).alias("share"))),
    ]
    medians = [F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)).alias(f"m{n}") for n, sketch in enumerate(some)]
    kept = ["column_name", "load_month", "n0", "n1", "m0", "m1"]
    rows = rows.select(*kept[:4], *medians, F.concat(*points).alias("points")).select(*kept, F.inline_outer("points"))
    apart = F.abs(F.sum("share").over(Window.partitionBy("column_name", "load_month").orderBy("x"))) / POINTS
    return rows.withColumn("apart", apart).groupBy(*kept).agg(F.max("apart").alias("distance")).select(
        "column_name",
        "load_month",
        F.col("n0").alias("source_values"),
        F.col("n1").alias("clone_values"),
        "distance",
        F.col("m0").alias("source_median"),
        F.col("m1").alias("clone_median"),
    )


def _value_sketches(df: DataFrame, columns: list[str], side: str) -> DataFrame:
    """``column`` and ``sketch`` of the distinct values of each column, as text."""
    if not columns:
        return df.sparkSession.createDataFrame([], f"{side} string, {side}_sketch binary")
    one = df.agg(*[F.theta_sketch_agg(col(c).cast("string"), THETA_LG).alias(f"s{i}") for i, c in enumerate(columns)])
    each = F.array(*[F.struct(F.lit(c).alias(side), F.col(f"s{i}").alias(f"{side}_sketch")) for i, c in enumerate(columns)])
    return one.select(F.inline(each))


def _likeness(source: DataFrame, clone: DataFrame, own: list[str], other: list[str]) -> list[tuple[float, str, str]]:
    """Shared share of the distinct values of each source and clone column, the highest first."""
    s = _value_sketches(source, own, "s").withColumn("one", F.lit(1))
    c = _value_sketches(clone, other, "c").withColumn("one", F.lit(1))
    union = F.theta_sketch_estimate(F.theta_union("s_sketch", "c_sketch", THETA_LG))
    common = F.theta_sketch_estimate(F.theta_intersection("s_sketch", "c_sketch"))
    pairs = s.join(c, "one").select("s", "c", F.coalesce(F.try_divide(common, union), F.lit(0.0)).alias("likeness"))
    return sorted(((r.likeness, r.s, r.c) for r in pairs.collect()), key=lambda r: (-r[0], r[1], r[2]))


def renamed_columns(spark: SparkSession, source: TableSet, clone: TableSet) -> DataFrame:
    """Columns that only one side of a common table has, and which of them are one column under two names.

    Names play no part: a source and a clone column are one, 'Renamed', if the
    distinct non-NULL values found in both are at least ``SAME_VALUES`` of those
    found in either, and neither has a higher such likeness to another column.
    Of equal likenesses the first by name counts. All others are 'Missing in
    clone' or 'Missing in source'. A table without one-sided columns on both
    sides is not scanned.
    """
    out = []
    for table in source.names():
        if not clone.has(table):
            continue
        s, c = source.table(table), clone.table(table)
        own = [n for n in s.columns if n.lower() not in {x.lower() for x in c.columns}]
        other = [n for n in c.columns if n.lower() not in {x.lower() for x in s.columns}]
        highest: dict[tuple[str, str], float] = {}
        taken: set[tuple[str, str]] = set()
        for likeness, a, b in _likeness(s, c, own, other) if own and other else []:
            best = all(likeness >= highest.setdefault(side, likeness) for side in (("s", a), ("c", b)))
            if best and likeness >= SAME_VALUES and not taken & {("s", a), ("c", b)}:
                taken |= {("s", a), ("c", b)}
                out.append((table, a, b, RENAMED, likeness))
        out += [(table, a, None, MISSING_IN_CLONE, None) for a in own if ("s", a) not in taken]
        out += [(table, None, b, MISSING_IN_SOURCE, None) for b in other if ("c", b) not in taken]
    return spark.createDataFrame(out, RENAMED_SCHEMA)
