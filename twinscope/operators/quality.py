"""Data-quality checks: enough rows, no duplicate rows, and a score per table.

A table is scanned once for both checks: the rows are grouped by all columns
(partial aggregation collapses repeats before the shuffle, so a group that
holds much of the table stays cheap), and the group sizes give both the row
count and the number of duplicate groups.

A duplicate group is a set of two or more rows equal in every column (NULLs
equal, NaN equal, arrays and structs by value). Three equal rows are one
group, so the count is not rows minus distinct rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscope.functions.rows import col, comparable, groups_directly, null_mask, row_keys
from twinscope.sources.layout import RULE_TABLES
from twinscope.sources.tableset import TableSet

ROW_COUNT = "Row Count"
DUPLICATES = "Duplicates"
PASS, FAIL, NOT_APPLICABLE = "Pass", "Fail", "N/A"

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("details", T.StringType()),
    ]
)


def _check_min_rows(min_rows: int) -> int:
    if isinstance(min_rows, bool) or not isinstance(min_rows, int) or min_rows < 0:
        raise ValueError(f"min_rows must be a whole number of at least 0, not {min_rows!r}")
    return min_rows


def table_profile(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``duplicate_groups`` of ``df``, from a single scan.

    ``duplicate_groups`` is NULL for a table without columns.
    """
    if not df.columns:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.lit(None).cast("bigint").alias("duplicate_groups"),
        )
    groups = df.groupBy(*row_keys(df)).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_groups"),
    )


def _row_count_struct(rows: Column, min_rows: int) -> Column:
    return F.struct(
        F.lit(ROW_COUNT).alias("check_name"),
        F.lit("N/A").alias("column_name"),
        F.lit(f">= {min_rows}").alias("expected"),
        rows.alias("actual"),
        F.when(rows >= F.lit(min_rows), PASS).otherwise(FAIL).alias("status"),
        F.concat(F.lit("Rows: "), rows.cast("string")).alias("details"),
    )


def _duplicate_struct(groups: Column, column_name: str = "All") -> Column:
    return F.struct(
        F.lit(DUPLICATES).alias("check_name"),
        F.lit(column_name).alias("column_name"),
        F.lit("0").alias("expected"),
        groups.alias("actual"),
        F.when(groups.isNull(), NOT_APPLICABLE)
        .when(groups == 0, PASS)
        .otherwise(FAIL)
        .alias("status"),
        F.when(groups.isNull(), F.lit("No columns"))
        .otherwise(F.concat(F.lit("Duplicates: "), groups.cast("string")))
        .alias("details"),
    )


def _details(profile: DataFrame, table_name: str, checks: list[Column]) -> DataFrame:
    out = profile.select(F.inline(F.array(*checks)))
    return out.select(F.lit(table_name).alias("table_name"), *out.columns)


def quality_checks(
    df: DataFrame,
    table_name: str,
    min_rows: int = 1,
    check_row_count: bool = True,
    check_duplicates: bool = True,
) -> DataFrame:
    """Detail rows of the enabled checks on one table, row count first."""
    _check_min_rows(min_rows)
    if not (check_row_count or check_duplicates):
        return df.sparkSession.createDataFrame([], DETAIL_SCHEMA)
    if check_duplicates:
        profile = table_profile(df)
    else:
        profile = df.agg(F.count(F.lit(1)).alias("rows"))
    checks = []
    if check_row_count:
        checks.append(_row_count_struct(F.col("rows"), min_rows))
    if check_duplicates:
        checks.append(_duplicate_struct(F.col("duplicate_groups")))
    return _details(profile, table_name, checks)


def row_count_check(df: DataFrame, table_name: str, min_rows: int = 1) -> DataFrame:
    """Passes when ``df`` has at least ``min_rows`` rows."""
    return quality_checks(df, table_name, min_rows, check_row_count=True, check_duplicates=False)


def duplicate_check(df: DataFrame, table_name: str) -> DataFrame:
    """Counts groups of fully identical rows; passes at zero."""
    return quality_checks(df, table_name, check_row_count=False, check_duplicates=True)


def key_duplicate_check(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """The duplicate check on a projection: key values held by two or more rows."""
    if not columns:
        raise ValueError("key_duplicate_check needs at least one column")
    projected = df.select(*[col(c) for c in columns])
    profile = table_profile(projected)
    return _details(
        profile, table_name, [_duplicate_struct(F.col("duplicate_groups"), ", ".join(columns))]
    )


def data_tables(schema: TableSet) -> TableSet:
    """The tables eligible for quality checks: all but the rule tables."""
    return schema.without(RULE_TABLES)


def quality_run(
    tables: Mapping[str, DataFrame] | TableSet,
    min_rows: int = 1,
    check_row_count: bool = True,
    check_duplicates: bool = True,
) -> DataFrame:
    """Detail rows for every table, one scan per table, as one Spark job."""
    if isinstance(tables, TableSet):
        tables = tables.tables
    frames = [
        quality_checks(df, name, min_rows, check_row_count, check_duplicates)
        for name, df in tables.items()
    ]
    if not frames:
        raise ValueError("no tables to check")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def quality_summary(details: DataFrame, table_names: DataFrame | None = None) -> DataFrame:
    """Per table: checks run, passed, failed (N/A included) and the score in percent.

    ``table_names`` (one column ``table_name``) keeps tables that ran no check;
    their score is 0.
    """
    counts = details.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == PASS).alias("passed"),
    )
    if table_names is not None:
        counts = table_names.select("table_name").distinct().join(counts, "table_name", "left")
    total = F.coalesce(F.col("total_checks"), F.lit(0)).cast("bigint")
    passed = F.coalesce(F.col("passed"), F.lit(0)).cast("bigint")
    score = F.when(total > 0, passed.cast("double") / total * 100.0).otherwise(F.lit(0.0))
    return counts.select(
        "table_name",
        total.alias("total_checks"),
        passed.alias("passed"),
        (total - passed).alias("failed"),
        score.alias("score"),
    ).withColumn("score_text", F.format_string("%.1f%%", F.col("score")))


def quality_band(summary: DataFrame) -> DataFrame:
    """Grade each score: passed at 80 or more, warning at 50 or more, else failed."""
    score = F.col("score")
    band = F.when(score >= 80, "passed").when(score >= 50, "warning").otherwise("failed")
    return summary.select("table_name", "score", band.alias("band"))


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Each group of two or more fully identical rows, with ``copies``."""
    names = df.columns
    if groups_directly(df):
        grouped = df.groupBy(*[col(n) for n in names]).agg(F.count(F.lit(1)).alias("copies"))
    else:
        keys = row_keys(df)
        values = [F.any_value(col(n)).alias(n) for n in names]
        grouped = df.groupBy(*keys).agg(*values, F.count(F.lit(1)).alias("copies"))
        grouped = grouped.select(*[col(n) for n in names], "copies")
    return grouped.where(F.col("copies") > 1)


# log2 of the HLL sketch's bucket count: 2^16 buckets give about 0.4% error.
HLL_LG_K = 16


def approx_distinct_rows(
    tables: Mapping[str, DataFrame] | TableSet, lg_k: int = HLL_LG_K
) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct whole rows.

    The estimate sizes a duplicate check without its shuffle: each partition
    keeps a fixed-size sketch of 64-bit row hashes (NULL positions included),
    and the sketches merge, so the cost is one scan per table.
    """
    if isinstance(tables, TableSet):
        tables = tables.tables
    spark: SparkSession | None = None
    frames = []
    for name, df in tables.items():
        spark = df.sparkSession
        keys = [comparable(f) for f in df.schema.fields]
        row_id = F.xxhash64(F.lit(7), null_mask(df), *keys)
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.hll_sketch_estimate(F.hll_sketch_agg(row_id, lg_k))
                .cast("double")
                .alias("approx_distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "rows", "approx_distinct_rows")
        )
    if spark is None:
        raise ValueError("no tables to estimate")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def duplicate_trend(df: DataFrame, timestamp: str) -> DataFrame:
    """Rows, duplicate groups and surplus copies per calendar date of ``timestamp``.

    Exact repeats share every column, the timestamp included, so each group of
    copies falls on one date: the trend shows which loads brought duplicates
    in. One grouping by all columns (partial aggregation first), then a small
    one by date.
    """
    position = df.columns.index(timestamp)
    groups = df.groupBy(*row_keys(df)).agg(F.count(F.lit(1)).alias("n"))
    repeated = F.col("n") > 1
    return groups.groupBy(F.to_date(F.col(f"k{position}")).alias("load_date")).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count_if(repeated).cast("bigint").alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(repeated, F.col("n") - 1)), F.lit(0)).cast("bigint").alias(
            "extra_copies"
        ),
    )
