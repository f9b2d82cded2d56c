"""Reconciling data between a schema and its clone.

Table-level checks compare row counts and, where both sides have the same
columns, the rows themselves as multisets. Row-level checks compare one table
with its copy: rows one side holds more often, keys present on one side only,
values changed under a key, and totals per day.

Every comparison tags both sides and unions them, then groups once: a single
shuffle, with partial aggregation before it, so a key or a repeated row that
holds much of a table collapses early instead of landing whole in one task.

Where the clone stores a column with another type, its values are first
conformed to the source's type (decimals rounded half-up to the source's
scale, other types cast), so both sides compare like for like.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscope.functions.rows import col, comparable_sql, comparable_value, groups_directly, row_keys
from twinscope.functions.types import declared_type
from twinscope.sources.tableset import TableSet, quote_identifier, sql_string

SOURCE_ONLY, CLONE_ONLY = "source_only", "clone_only"
MISSING_IN_CLONE, MISSING_IN_SOURCE = "Missing in clone", "Missing in source"
MATCH, MISMATCH = "Match", "Mismatch"


def conform(value: Column, source_type: T.DataType, clone_type: T.DataType) -> Column:
    """A clone column's values in the source's type."""
    if source_type.simpleString() == clone_type.simpleString():
        return value
    if isinstance(source_type, T.DecimalType):
        return F.round(value, source_type.scale).cast(source_type)
    return value.cast(source_type)


def aligned(source: DataFrame, clone: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides projected to the source's columns that the clone also has.

    Names match ignoring case; the clone's values take the source's types.
    """
    clone_fields = {f.name.lower(): f for f in clone.schema.fields}
    common = [f for f in source.schema.fields if f.name.lower() in clone_fields]
    if not common:
        raise ValueError("the two tables share no column")
    s = source.select(*[col(f.name) for f in common])
    c = clone.select(
        *[
            conform(col(clone_fields[f.name.lower()].name), f.dataType,
                    clone_fields[f.name.lower()].dataType).alias(f.name)
            for f in common
        ]
    )
    return s, c, [f.name for f in common]


def _tagged(s: DataFrame, c: DataFrame) -> DataFrame:
    return s.withColumns({"_s": F.lit(1), "_c": F.lit(0)}).unionByName(
        c.withColumns({"_s": F.lit(0), "_c": F.lit(1)})
    )


def row_reconciliation(
    source: DataFrame,
    clone: DataFrame,
    identify: Sequence[str] = ("order_id", "loaded_at", "status", "amount"),
) -> DataFrame:
    """Rows over the common columns that one side holds more often than the other.

    One row per distinct row with a surplus: ``side`` ('source_only' or
    'clone_only'), the ``identify`` columns and ``copies``, the surplus count.
    NULLs equal NULLs, NaN equals NaN, arrays and structs compare by value.
    """
    s, c, names = aligned(source, clone)
    tagged = _tagged(s, c)
    if groups_directly(s):
        grouped = tagged.groupBy(*[col(n) for n in names]).agg(
            F.sum("_s").alias("_ns"), F.sum("_c").alias("_nc")
        )
    else:
        keys = row_keys(s)
        shown = [F.any_value(col(n)).alias(n) for n in identify]
        grouped = tagged.groupBy(*keys).agg(
            *shown, F.sum("_s").alias("_ns"), F.sum("_c").alias("_nc")
        )
    surplus = F.col("_ns") - F.col("_nc")
    return grouped.where(surplus != 0).select(
        F.when(surplus > 0, SOURCE_ONLY).otherwise(CLONE_ONLY).alias("side"),
        *[col(n) for n in identify],
        F.abs(surplus).cast("bigint").alias("copies"),
    )


def row_surplus(source: DataFrame, other: DataFrame) -> DataFrame:
    """Distinct rows that one side holds more often than the other, for tables with the same columns.

    ``row`` is the whole row and ``surplus`` how much more often ``source`` has
    it, negative where the other side has it more often.
    """
    sides = [
        df.select(F.struct(*[col(c) for c in df.columns]).alias("row"), F.struct(*row_keys(df)).alias("key"), F.lit(n).alias("n"))
        for df, n in ((source, 1), (other, -1))
    ]
    both = sides[0].union(sides[1])
    if groups_directly(source):
        grouped = both.groupBy("row").agg(F.sum("n").alias("surplus"))
    else:
        grouped = both.groupBy("key").agg(F.any_value("row").alias("row"), F.sum("n").alias("surplus"))
    return grouped.where("surplus <> 0").select("row", "surplus")


def key_counts(source: DataFrame, clone: DataFrame, key: str) -> DataFrame:
    """Rows per key on each side: (key, source_rows, clone_rows)."""
    s = source.select(col(key).alias(key))
    c = clone.select(col(key).alias(key))
    return (
        _tagged(s, c)
        .groupBy(col(key))
        .agg(
            F.sum("_s").cast("bigint").alias("source_rows"),
            F.sum("_c").cast("bigint").alias("clone_rows"),
        )
    )


def one_sided_keys(counts: DataFrame, key: str) -> DataFrame:
    """Keys with rows on one side only, labelled by the side that lacks them."""
    one_sided = (F.col("source_rows") == 0) | (F.col("clone_rows") == 0)
    return counts.where(one_sided).select(
        col(key),
        F.when(F.col("clone_rows") == 0, MISSING_IN_CLONE)
        .otherwise(MISSING_IN_SOURCE)
        .alias("difference"),
        "source_rows",
        "clone_rows",
    )


def key_reconciliation(source: DataFrame, clone: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys present on exactly one side, with both sides' row counts."""
    return one_sided_keys(key_counts(source, clone, key), key)


def changed_values(source: DataFrame, clone: DataFrame, key: str = "order_id") -> DataFrame:
    """For keys held by exactly one row on each side, every common column whose
    two values differ, with both values as text."""
    s, c, names = aligned(source, clone)
    values = [n for n in names if n != key]
    fields = {f.name: f.dataType for f in s.schema.fields}
    row = F.struct(*[col(n) for n in values]).alias("_row")
    tagged = _tagged(s.select(col(key), row), c.select(col(key), row))
    grouped = (
        tagged.groupBy(col(key))
        .agg(
            F.sum("_s").alias("_ns"),
            F.sum("_c").alias("_nc"),
            F.any_value(F.when(F.col("_s") == 1, F.col("_row")), True).alias("_sr"),
            F.any_value(F.when(F.col("_c") == 1, F.col("_row")), True).alias("_cr"),
        )
        .where((F.col("_ns") == 1) & (F.col("_nc") == 1))
    )
    diffs = []
    for n in values:
        sv, cv = F.col("_sr")[n], F.col("_cr")[n]
        same = comparable_value(sv, fields[n]).eqNullSafe(comparable_value(cv, fields[n]))
        diffs.append(
            F.when(
                ~same,
                F.struct(
                    F.lit(n).alias("column_name"),
                    sv.cast("string").alias("source_value"),
                    cv.cast("string").alias("clone_value"),
                ),
            )
        )
    changed = grouped.select(
        col(key), F.filter(F.array(*diffs), lambda d: d.isNotNull()).alias("_d")
    )
    return changed.select(col(key), F.inline("_d"))


def daily_reconciliation(
    source: DataFrame,
    clone: DataFrame,
    timestamp: str = "order_ts",
    amount: str = "amount",
) -> DataFrame:
    """Rows and amount totals per calendar date on both sides.

    A NULL timestamp forms its own row with a NULL date. The clone's amounts
    are conformed to the source's type first; totals are NULL without values.
    """
    s_amount = source.schema[amount].dataType
    c_amount = clone.schema[amount].dataType
    s = source.select(
        F.to_date(col(timestamp)).alias("order_date"), col(amount).alias("_amt")
    )
    c = clone.select(
        F.to_date(col(timestamp)).alias("order_date"),
        conform(col(amount), s_amount, c_amount).alias("_amt"),
    )
    total = T.DecimalType(38, s_amount.scale) if isinstance(s_amount, T.DecimalType) else None
    out = (
        _tagged(s, c)
        .groupBy("order_date")
        .agg(
            F.sum("_s").cast("bigint").alias("source_rows"),
            F.sum("_c").cast("bigint").alias("clone_rows"),
            F.sum(F.when(F.col("_s") == 1, F.col("_amt"))).alias("source_amount"),
            F.sum(F.when(F.col("_c") == 1, F.col("_amt"))).alias("clone_amount"),
        )
    )
    if total is not None:
        out = out.withColumns(
            {
                "source_amount": F.col("source_amount").cast(total),
                "clone_amount": F.col("clone_amount").cast(total),
            }
        )
    same = (F.col("source_rows") == F.col("clone_rows")) & F.col("source_amount").eqNullSafe(
        F.col("clone_amount")
    )
    return out.withColumn("status", F.when(same, MATCH).otherwise(MISMATCH))


def approx_distinct_pair(
    source: DataFrame,
    clone: DataFrame,
    column: str = "customer_id",
    lg_k: int = 16,
    names: tuple[str, str] = ("source_customers", "clone_customers"),
) -> DataFrame:
    """HyperLogLog estimates of distinct non-NULL values on both sides, one row.

    Each side keeps a fixed-size sketch per partition (2^lg_k buckets; 16
    gives about 0.4% error), so one scan per side and no shuffle of values.
    """
    s = source.select(col(column).alias("_v"))
    c = clone.select(col(column).alias("_v"))

    def estimate(flag: str) -> Column:
        sketch = F.hll_sketch_agg(F.when(F.col(flag) == 1, F.col("_v")), lg_k)
        return F.hll_sketch_estimate(sketch).cast("double")

    return _tagged(s, c).agg(estimate("_s").alias(names[0]), estimate("_c").alias(names[1]))


def _table_counts(schema: TableSet, side: str) -> list[DataFrame]:
    return [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(side).alias("side"), F.lit(name).alias("table_name"), "rows"
        )
        for name, df in schema.tables.items()
    ]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _pick(side: str, value: str) -> Column:
    return F.max(F.when(F.col("side") == side, F.col(value)))


def table_row_counts(source: TableSet, clone: TableSet) -> DataFrame:
    """Row counts of every table on either side, matched ignoring case.

    (table_name, source_rows, clone_rows), NULL where a side lacks the table.
    All counts are answered by one job.
    """
    frames = _table_counts(source, "source") + _table_counts(clone, "clone")
    if not frames:
        raise ValueError("both table sets are empty")
    return (
        _union(frames)
        .groupBy(F.upper("table_name").alias("_k"))
        .agg(
            F.min(F.when(F.col("side") == "source", F.col("table_name"))).alias("_sn"),
            F.min(F.when(F.col("side") == "clone", F.col("table_name"))).alias("_cn"),
            _pick("source", "rows").alias("source_rows"),
            _pick("clone", "rows").alias("clone_rows"),
        )
        .select(
            F.coalesce("_sn", "_cn").alias("table_name"),
            F.col("source_rows").cast("bigint"),
            F.col("clone_rows").cast("bigint"),
        )
    )


def table_row_count_compare(source: TableSet, clone: TableSet) -> DataFrame:
    counts = table_row_counts(source, clone)
    status = (
        F.when(F.col("source_rows").isNull(), MISSING_IN_SOURCE)
        .when(F.col("clone_rows").isNull(), MISSING_IN_CLONE)
        .when(F.col("source_rows") == F.col("clone_rows"), MATCH)
        .otherwise(MISMATCH)
    )
    return counts.withColumn("status", status)


def mirror_report(
    source: TableSet, clone: TableSet, source_name: str | None = None, clone_name: str | None = None
) -> DataFrame:
    """One row: tables on each side, and 'Success' only when both sides hold the
    same table names (case ignored) with the same row counts, else 'Partial'."""
    counts = table_row_counts(source, clone)
    same = F.col("source_rows").eqNullSafe(F.col("clone_rows")) & F.col("source_rows").isNotNull()
    return counts.agg(
        F.count("source_rows").cast("bigint").alias("source_tables"),
        F.count("clone_rows").cast("bigint").alias("cloned_tables"),
        F.bool_and(same).alias("_ok"),
    ).select(
        F.lit(source_name or source.name).alias("source_schema"),
        F.lit(clone_name or clone.name).alias("clone_schema"),
        "source_tables",
        "cloned_tables",
        F.when(F.col("_ok"), "Success").otherwise("Partial").alias("status"),
    )


def column_signature(df: DataFrame) -> list[tuple[str, str]]:
    """Column names, declared types and order; nullability is not part of it."""
    return [(f.name, declared_type(f)) for f in df.schema.fields]


def _verify_table(name: str, s: DataFrame | None, c: DataFrame | None) -> DataFrame:
    if s is None or c is None:
        present = s if s is not None else c
        assert present is not None
        counted = present.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        return counted.select(
            F.lit(name).alias("table_name"),
            (F.col("n") if s is not None else F.lit(None).cast("bigint")).alias("source_rows"),
            (F.col("n") if c is not None else F.lit(None).cast("bigint")).alias("clone_rows"),
            F.lit(None).cast("bigint").alias("only_in_source"),
            F.lit(None).cast("bigint").alias("only_in_clone"),
            F.lit(MISSING_IN_CLONE if c is None else MISSING_IN_SOURCE).alias("status"),
        )
    if column_signature(s) != column_signature(c):
        counts = _tagged(s.select(), c.select()).agg(
            F.sum("_s").cast("bigint").alias("source_rows"),
            F.sum("_c").cast("bigint").alias("clone_rows"),
        )
        return counts.select(
            F.lit(name).alias("table_name"),
            F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
            F.coalesce("clone_rows", F.lit(0)).cast("bigint").alias("clone_rows"),
            F.lit(None).cast("bigint").alias("only_in_source"),
            F.lit(None).cast("bigint").alias("only_in_clone"),
            F.lit("Schema Changed").alias("status"),
        )
    if s.columns:
        keys = row_keys(s)
        grouped = _tagged(s, c).groupBy(*keys).agg(
            F.sum("_s").alias("_ns"), F.sum("_c").alias("_nc")
        )
    else:
        grouped = _tagged(s, c).agg(F.sum("_s").alias("_ns"), F.sum("_c").alias("_nc"))
    diff = F.col("_ns") - F.col("_nc")
    totals = grouped.agg(
        F.coalesce(F.sum("_ns"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_nc"), F.lit(0)).cast("bigint").alias("clone_rows"),
        F.coalesce(F.sum(F.greatest(diff, F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_source"),
        F.coalesce(F.sum(F.greatest(-diff, F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_clone"),
    )
    ok = (F.col("only_in_source") == 0) & (F.col("only_in_clone") == 0)
    return totals.select(
        F.lit(name).alias("table_name"),
        "source_rows",
        "clone_rows",
        "only_in_source",
        "only_in_clone",
        F.when(ok, "Success").otherwise("Data Changed").alias("status"),
    )


def mirror_verify(source: TableSet, clone: TableSet) -> DataFrame:
    """Per table (case ignored): row counts and the rows one side holds more
    often, compared as multisets when both sides have the same columns."""
    names: dict[str, str] = {}
    for n in source.names():
        names.setdefault(n.upper(), n)
    for n in clone.names():
        names.setdefault(n.upper(), n)
    frames = [
        _verify_table(
            shown,
            source.table(key) if source.has(key) else None,
            clone.table(key) if clone.has(key) else None,
        )
        for key, shown in names.items()
    ]
    if not frames:
        raise ValueError("both table sets are empty")
    return _union(frames)


PROFILE_ORDERED = (
    T.NumericType, T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType
)


def column_profiles(source: DataFrame, clone: DataFrame, lg_k: int = 14) -> DataFrame:
    """Side-by-side profiles of every common column, from one scan of each side.

    One row per common column (clone values conformed to the source's type):
    non-NULL and NULL counts, a HyperLogLog estimate of distinct non-NULL
    values, and min and max as text (for ordered scalar types). ``status`` is
    'Match' when the counts, min and max agree; the estimates are for reading.
    Localises drift below the table level without a shuffle of rows.

    The many aggregates are written as SQL expressions, so building the plan
    takes one call per expression instead of one per function.
    """
    s, c, names = aligned(source, clone)
    tagged = _tagged(s, c)
    types = {f.name: f.dataType for f in s.schema.fields}
    aggregates = []
    for i, n in enumerate(names):
        q, dt = quote_identifier(n), types[n]
        for side, flag in (("s", "_s"), ("c", "_c")):
            present = f"CASE WHEN {flag} = 1 THEN {q} END"
            # xxhash64 of NULL is its seed, so NULLs are kept out explicitly.
            hashed = f"CASE WHEN {flag} = 1 AND {q} IS NOT NULL THEN xxhash64({comparable_sql(q, dt)}) END"
            aggregates += [
                f"count({present}) AS {side}{i}_filled",
                f"count_if({flag} = 1 AND {q} IS NULL) AS {side}{i}_nulls",
                f"CAST(hll_sketch_estimate(hll_sketch_agg({hashed}, {lg_k})) AS DOUBLE) AS {side}{i}_distinct",
            ]
            if isinstance(dt, PROFILE_ORDERED):
                aggregates += [
                    f"CAST(min({present}) AS STRING) AS {side}{i}_min",
                    f"CAST(max({present}) AS STRING) AS {side}{i}_max",
                ]
            else:
                aggregates += [
                    f"CAST(NULL AS STRING) AS {side}{i}_min",
                    f"CAST(NULL AS STRING) AS {side}{i}_max",
                ]
    one = tagged.selectExpr(*aggregates)

    def profile(i: int, n: str) -> str:
        same = (
            f"s{i}_filled = c{i}_filled AND s{i}_nulls = c{i}_nulls"
            f" AND s{i}_min <=> c{i}_min AND s{i}_max <=> c{i}_max"
        )
        return (
            f"named_struct('column_name', {sql_string(n)}, "
            f"'data_type', {sql_string(types[n].simpleString())}, "
            f"'source_values', CAST(s{i}_filled AS BIGINT), 'clone_values', CAST(c{i}_filled AS BIGINT), "
            f"'source_nulls', CAST(s{i}_nulls AS BIGINT), 'clone_nulls', CAST(c{i}_nulls AS BIGINT), "
            f"'source_distinct', s{i}_distinct, 'clone_distinct', c{i}_distinct, "
            f"'source_min', s{i}_min, 'clone_min', c{i}_min, "
            f"'source_max', s{i}_max, 'clone_max', c{i}_max, "
            f"'status', CASE WHEN {same} THEN 'Match' ELSE 'Mismatch' END)"
        )

    structs = ", ".join(profile(i, n) for i, n in enumerate(names))
    return one.selectExpr(f"inline(array({structs}))")
