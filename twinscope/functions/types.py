"""Type families of declared type text, and Spark type names.

A declared type is classified by substring tests on its upper-cased text; the
first matching family wins, so INTEGER and INTERVAL are numeric, and TIME(9),
CHAR(32), BOOLEAN or VARIANT fall into 'other'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Substrings that put a declared type into a family, checked in this order.
NUMERIC_MARKERS = ("NUMBER", "INT", "FLOAT", "DOUBLE")
DATE_MARKERS = ("DATE", "TIMESTAMP")
STRING_MARKERS = ("VARCHAR", "TEXT", "STRING")


def _contains_any(text: Column, markers: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for marker in markers:
        cond = cond | text.contains(marker)
    return cond


def type_family(data_type: Column) -> Column:
    """'numeric', 'date', 'string' or 'other' for a column of type text."""
    text = F.upper(data_type)
    return (
        F.when(_contains_any(text, NUMERIC_MARKERS), "numeric")
        .when(_contains_any(text, DATE_MARKERS), "date")
        .when(_contains_any(text, STRING_MARKERS), "string")
        .otherwise("other")
    )


CHAR_VARCHAR_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def declared_type(field: T.StructField) -> str:
    """The declared type text of a DataFrame column.

    Spark reads ``varchar(n)`` and ``char(n)`` columns as ``string`` and keeps
    the declaration in the field's metadata; that declaration wins here, so a
    changed length is still seen as a changed type.
    """
    declared = (field.metadata or {}).get(CHAR_VARCHAR_KEY)
    return declared if declared else field.dataType.simpleString()


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))
