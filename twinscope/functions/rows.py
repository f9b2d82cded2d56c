"""Whole-row expressions: grouping keys, null masks and order-free checksums.

Spark groups and compares arrays and structs by value, and treats NULLs as
equal and NaN as equal to NaN when grouping. Maps and variants cannot be
grouping keys, so they are turned into values that can: a map into its entries
sorted by key, anything holding a variant into JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def _holds(dt: T.DataType, kinds: tuple[type, ...]) -> bool:
    if isinstance(dt, kinds):
        return True
    if isinstance(dt, T.ArrayType):
        return _holds(dt.elementType, kinds)
    if isinstance(dt, T.MapType):
        return _holds(dt.keyType, kinds) or _holds(dt.valueType, kinds)
    if isinstance(dt, T.StructType):
        return any(_holds(f.dataType, kinds) for f in dt.fields)
    return False


def _variant_type() -> tuple[type, ...]:
    variant = getattr(T, "VariantType", None)
    return (variant,) if variant is not None else ()


def comparable(field: T.StructField) -> Column:
    """An expression equal for two values exactly when the values are equal."""
    return comparable_value(col(field.name), field.dataType)


def comparable_value(c: Column, dt: T.DataType) -> Column:
    """``c`` (of type ``dt``) as a value that can be grouped and compared."""
    variant = _variant_type()
    if variant and _holds(dt, variant):
        return F.to_json(c) if not isinstance(dt, variant) else c.cast("string")
    if isinstance(dt, T.MapType) and not _holds(dt.keyType, (T.MapType,)) and not _holds(
        dt.valueType, (T.MapType,)
    ):
        return F.array_sort(F.map_entries(c))
    if _holds(dt, (T.MapType,)):
        return F.to_json(c)
    return c


def comparable_sql(expr: str, dt: T.DataType) -> str:
    """The SQL text of ``comparable_value`` for an expression given as SQL text."""
    variant = _variant_type()
    if variant and _holds(dt, variant):
        return f"to_json({expr})" if not isinstance(dt, variant) else f"CAST({expr} AS STRING)"
    if isinstance(dt, T.MapType) and not _holds(dt.keyType, (T.MapType,)) and not _holds(
        dt.valueType, (T.MapType,)
    ):
        return f"array_sort(map_entries({expr}))"
    if _holds(dt, (T.MapType,)):
        return f"to_json({expr})"
    return expr


def row_keys(df: DataFrame) -> list[Column]:
    """One comparable expression per column, named k0, k1, ..."""
    return [comparable(f).alias(f"k{i}") for i, f in enumerate(df.schema.fields)]


def groups_directly(df: DataFrame) -> bool:
    """True when every column can be a grouping key as it is."""
    variant = _variant_type()
    return not any(_holds(f.dataType, (T.MapType, *variant)) for f in df.schema.fields)


def null_mask(df: DataFrame) -> Column:
    """A text that tells which columns are NULL, and where NULLs lie in nested ones.

    Spark's row hashes skip NULL inputs at every level, so (NULL, 'a') and
    ('a', NULL) would hash alike; hashing the mask as well tells them apart. For
    a list, struct or map the mask is its JSON text, NULL fields included.
    """
    nested = (T.ArrayType, T.StructType, T.MapType)
    shown = {
        f.name: F.to_json(F.struct(comparable(f).alias("v")), {"ignoreNullFields": "false"})
        if isinstance(f.dataType, nested)
        else F.lit("0")
        for f in df.schema.fields
    }
    flags = [F.when(col(f.name).isNull(), "1").otherwise(shown[f.name]) for f in df.schema.fields]
    return F.concat(*flags) if flags else F.lit("")


def row_hash(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of the whole row; ``seed`` picks one of a family of hashes."""
    keys = [comparable(f) for f in df.schema.fields]
    return F.xxhash64(F.lit(seed), null_mask(df), *keys)


def checksum_aggregates(df: DataFrame) -> list[Column]:
    """Aggregates that fingerprint a table's rows as a multiset.

    Row count plus the sums of two independent row hashes: they do not depend
    on row order or partitioning, so a copy can be verified by one scan of each
    side without a shuffle.
    """
    return [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(row_hash(df, 1).cast("decimal(38,0)")), F.lit(0)).alias("sum1"),
        F.coalesce(F.sum(row_hash(df, 2).cast("decimal(38,0)")), F.lit(0)).alias("sum2"),
    ]
