"""CSV export of reports.

A report is written as CSV with a header row and no index column, under a
name ``<kind>_<YYYYmmdd_HHMMSS>`` in a chosen folder. Values are written as
their text form (``CAST(v AS STRING)``). Every field is quoted, with quotes
doubled: Spark's CSV writer rewrites a carriage return inside a field it
quotes only when needed, so quoting all fields is what keeps every value
byte for byte. NULL and the empty string are both an empty field (``""``),
and leading or trailing spaces are kept. Spark writes the report as a folder of
part files, each with the header, so a large report is written in parallel.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscope.functions.rows import col

# Report kinds and the file names they are written under.
TABLE_DIFF = "table_diff"
COLUMN_DIFF = "col_diff"
TYPE_DIFF = "type_diff"
KPI_RESULTS = "kpi_results"
TEST_RESULTS = "test_results"
DQ_REPORT = "dq_report"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


def report_name(kind: str, when: datetime | None = None) -> str:
    return f"{kind}_{(when or datetime.now()).strftime('%Y%m%d_%H%M%S')}"


def export_report(
    report: DataFrame, folder: str, kind: str, when: datetime | None = None
) -> str:
    """Write ``report`` as CSV below ``folder``; returns the path written."""
    path = f"{folder.rstrip('/')}/{report_name(kind, when)}"
    as_text = report.select(*[col(c).cast("string").alias(c) for c in report.columns])
    as_text.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report read back: every column as text, named by the header."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A written report read back with its columns in the given order."""
    return read_report(spark, path).select(*[F.col(f"`{c}`") for c in columns])
