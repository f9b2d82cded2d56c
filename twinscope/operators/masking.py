"""Tables with their personal values replaced, so that tests can run on them.

Replacements keep what tests, KPIs and joins need: NULLs stay, and equal values
get equal replacements while different ones get different ones. They depend on
the value, the column's name and a secret key alone, so rows added later fit
to those masked before, and columns of one name still join across tables.

Whole numbers are permuted: a Feistel network over both halves of the number,
with a keyed SHA-256 as its round function, gives each number a place; the
replacement is the number at the next place. So no two numbers share a
replacement, none keeps its own, and without the key not even trying all
numbers tells which is which. Texts become keyed digests; in free texts each
letter and digit becomes an ``x``.

The key reaches the executors as the value of a subquery, not as a literal, so
query plans and event logs don't show it.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscope.functions.rows import col
from twinscope.sources.tableset import TableSet

#: What becomes of a column: a replacement for each value, or ``x`` for each letter and digit.
REPLACED, BLANKED = "replaced", "blanked"

#: The setting that holds the secret key. Spark hides settings of such a name in its logs.
KEY_SETTING = "spark.twinscope.masking.secret"

#: For runs without a key of their own: nobody knows it, and it ends with this process.
PASSING_KEY = secrets.token_hex(32)

ROUNDS = 6
HALF = (1 << 32) - 1


def masking_key(spark: SparkSession, key: str | None = None) -> str:
    """``key``, else the session's setting, else a random key that lasts as long as this process."""
    found = key or spark.conf.get(KEY_SETTING, None) or PASSING_KEY
    if len(found) < 16:
        raise ValueError("a masking key has at least 16 characters")
    return found


def _digest(key: Column, *message: Column) -> Column:
    """A keyed SHA-256 of the message in hex; the second pass keeps others from extending messages."""
    return F.sha2(F.concat(key, F.sha2(F.concat(key, *message), 256)), 256)


def _rounds(halves: Column, order: list[int]) -> Column:
    """Feistel rounds over a struct of two halves (``a``, ``b``) and the key (``k``)."""

    def step(s: Column, number: Column) -> Column:
        mixed = F.conv(F.substring(_digest(s["k"], number.cast("string"), F.lit(":"), s["b"].cast("string")), 1, 8), 16, 10)
        return F.struct(s["b"].alias("a"), s["a"].bitwiseXOR(mixed.cast("bigint")).alias("b"), s["k"].alias("k"))

    return F.reduce(F.array(*[F.lit(i) for i in order]), halves, step)


def _number(value: Column, key: Column) -> Column:
    low = F.lit(HALF)
    halves = F.struct(
        F.shiftrightunsigned(value, 32).alias("a"), value.bitwiseAND(low).alias("b"), F.coalesce(key, F.lit("")).alias("k")
    )

    def next_place(s: Column) -> Column:
        # read backwards, the same rounds lead from a place to its number
        return F.struct((s["b"] + 1).bitwiseAND(low).alias("a"), s["a"].alias("b"), s["k"].alias("k"))

    there = F.transform(F.array(_rounds(halves, list(range(ROUNDS)))), next_place)[0]
    back = F.transform(F.array(_rounds(there, list(reversed(range(ROUNDS))))), lambda s: F.shiftleft(s["b"], 32).bitwiseOR(s["a"]))[0]
    return F.when(value.isNotNull(), back)


def _mask(value: Column, kind: T.DataType, how: str, key: Column, name: str) -> Column:
    if how == BLANKED and isinstance(kind, T.StringType):
        return F.regexp_replace(value, r"[\p{L}\p{N}]", "x")
    if how == REPLACED and isinstance(kind, T.StringType):
        return _digest(key, value)
    if how == REPLACED and isinstance(kind, T.LongType):
        return _number(value, key)
    raise ValueError(f"column {name!r} of type {kind.simpleString()} can't be {how}")


def mask_columns(rows: DataFrame, masks: Mapping[str, str], key: str) -> DataFrame:
    """The table with the named columns masked; columns, types and rows stay as they are.

    ``masks`` maps a column, or a field of a struct column as ``column.field``,
    to ``REPLACED`` (BIGINT and STRING) or ``BLANKED`` (STRING). A column that
    the table lacks is an error: its values might go on unmasked under another name.
    """
    spark = rows.sparkSession
    fields = {f.name.lower(): f for f in rows.schema.fields}
    secret = spark.createDataFrame([(key,)], "key string")
    changed = {f.name: F.col("row").getField(f.name) for f in rows.schema.fields}
    keys = []
    for i, (path, how) in enumerate(masks.items()):
        name, _, inner = path.partition(".")
        field = fields.get(name.lower())
        kind = field.dataType if field else None
        if field and inner:
            kind = next((f.dataType for f in getattr(kind, "fields", []) if f.name.lower() == inner.lower()), None)
        if kind is None:
            raise ValueError(f"there is no column {path!r} to mask")
        keys.append(secret.select(F.sha2(F.concat("key", F.lit(f":{(inner or name).lower()}")), 256)).scalar().alias(f"key{i}"))
        value = changed[field.name]
        if inner:
            masked = _mask(value.getField(inner), kind, how, F.col(f"key{i}"), path)
            changed[field.name] = value.withField("`" + inner.replace("`", "``") + "`", masked)
        else:
            changed[field.name] = _mask(value, kind, how, F.col(f"key{i}"), path)
    keyed = rows.select(F.struct(*[col(c) for c in rows.columns]).alias("row"), *keys)
    return keyed.select(*[changed[f.name].alias(f.name, metadata=f.metadata) for f in rows.schema.fields])


def mask_tables(source: TableSet, masks: Mapping[str, Mapping[str, str]], key: str) -> TableSet:
    """The schema with the columns of some tables masked, ready to be mirrored."""
    named = {source.spelling(table): columns for table, columns in masks.items()}
    tables = {n: mask_columns(df, named[n], key) if n in named else df for n, df in source.tables.items()}
    return TableSet(source.name, tables, source.location, source.namespace)
