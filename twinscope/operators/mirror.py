"""Mirroring a schema: copy every table, with its schema and data, into a
target namespace of a catalog, then verify the copy.

The copy is a distributed write per table (``saveAsTable``), never a pass
through the driver. Column types (``varchar(n)`` included), comments,
defaults and partitioning come with the schema; a catalog table's comment and
user properties are copied too, and views are copied as tables. Each table is written under a staging name first; while it
is written, ``observe`` fingerprints the source rows (count plus two
order-free row-hash sums), so the source is read once. The staged table is then
scanned once and must show the same columns (names, declared types, order) and
the same fingerprint; only then does it replace the target table. Repeated
rows are copied as they are, NULL and NaN included.

A mirror that stopped part-way leaves complete tables under their final names
and unfinished ones under staging names. Running the mirror again with
``resume=True`` keeps target tables whose fingerprint equals the source's,
drops staging tables and tables the source lacks, and writes the rest, so the
target ends as an uninterrupted mirror would leave it.

``refresh_mirror`` brings an existing mirror up to date and writes only what
changed: an unchanged table costs a scan of each side, a table that only grew
gets its new rows appended, and only a table that lost or changed rows is
copied anew. It looks at the difference between both sides, not at a log, so an
interrupted refresh is finished by the next one.

Guards, all checked before anything is written: the source must exist, the
target must differ from it and must not overlap its folder, and an existing
target is replaced only with ``overwrite=True`` (or continued with
``resume=True``). The source is never changed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscope.functions.rows import checksum_aggregates
from twinscope.operators.reconcile import column_signature, row_surplus
from twinscope.session import shared_folder
from twinscope.sources.tableset import TableSet, namespace_path, quote_identifier, sql_string

STAGING_PREFIX = "_twinscope_staging_"
CLONE_SUFFIX = "_CLONE"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("copied_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("kept_rows", T.LongType()),
        T.StructField("added_rows", T.LongType()),
        T.StructField("removed_rows", T.LongType()),
        T.StructField("target_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
SUCCESS, PARTIAL = "Success", "Partial"
#: Copies of one repeated row that a task lays out at once when it is added.
REPEATS = 1 << 16


class MirrorRefused(ValueError):
    """The mirror was refused before anything was written."""


@dataclass(frozen=True)
class Fingerprint:
    rows: int
    sum1: object
    sum2: object

    def text(self) -> str:
        return f"{self.rows}:{self.sum1}:{self.sum2}"


# Table property holding the fingerprint of a copy verified by the mirror.
FINGERPRINT_PROPERTY = "twinscope.mirror.fingerprint"


def _qualified(namespace: str, table: str) -> str:
    """A table's name below a quoted namespace path."""
    return f"{namespace}.{quote_identifier(table)}"


def _norm_path(path: str) -> str:
    path = path.rstrip("/")
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme) :]
            break
    return path + "/"


def _overlaps(a: str, b: str) -> bool:
    a, b = _norm_path(a), _norm_path(b)
    return a.startswith(b) or b.startswith(a)


def _namespace_location(spark: SparkSession, namespace: str) -> str | None:
    rows = spark.sql(f"DESCRIBE NAMESPACE {namespace}").collect()
    for r in rows:
        if r["info_name"] == "Location":
            return r["info_value"]
    return None


def _fingerprint(df: DataFrame) -> Fingerprint:
    row = df.agg(*checksum_aggregates(df)).first()
    return Fingerprint(row["rows"], row["sum1"], row["sum2"])


def _check_guards(
    spark: SparkSession,
    source: TableSet,
    name: str,
    target: str,
    overwrite: bool,
    resume: bool,
    location: str | None,
) -> bool:
    """Refuse unsafe mirrors; True when the target namespace already exists.

    ``name`` is the target's own name, ``target`` its quoted path.
    """
    if source.namespace is not None and not spark.catalog.databaseExists(source.namespace):
        raise MirrorRefused(f"source namespace {source.namespace} does not exist")
    if not source.tables:
        raise MirrorRefused(f"source {source.name!r} holds no table")
    if source.namespace is not None and source.namespace.lower() == target.lower():
        raise MirrorRefused(f"target {target} is the source itself")
    if source.namespace is None and source.location is None and source.name.lower() == name.lower():
        raise MirrorRefused(f"target {target} has the source's own name")
    exists = spark.catalog.databaseExists(target)
    target_location = location
    if exists:
        target_location = _namespace_location(spark, target)
    if source.location is not None and target_location is not None:
        if _overlaps(source.location, target_location):
            raise MirrorRefused(
                f"target location {target_location!r} overlaps the source folder {source.location!r}"
            )
    if source.namespace is not None and target_location is not None:
        source_location = _namespace_location(spark, source.namespace)
        if source_location is not None and _overlaps(source_location, target_location):
            raise MirrorRefused("target location overlaps the source namespace's location")
    if exists and not (overwrite or resume):
        raise MirrorRefused(f"target {target} exists; pass overwrite=True to replace it")
    return exists


def _partition_columns(spark: SparkSession, source: TableSet, table: str) -> list[str]:
    if source.namespace is None:
        return []
    return [
        c.name
        for c in spark.catalog.listColumns(_qualified(source.namespace, table))
        if c.isPartition
    ]


# Table properties that Spark or the catalog set themselves, not copied.
RESERVED_PROPERTY_PREFIXES = ("spark.sql.", "transient_lastDdlTime", FINGERPRINT_PROPERTY)


def _table_properties(spark: SparkSession, source: TableSet, table: str) -> dict[str, str]:
    """User table properties of a catalog source table."""
    if source.namespace is None:
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES {_qualified(source.namespace, table)}").collect()
    return {
        r["key"]: r["value"]
        for r in rows
        if not r["key"].startswith(RESERVED_PROPERTY_PREFIXES)
    }


def _table_comment(spark: SparkSession, source: TableSet, table: str) -> str | None:
    if source.namespace is None:
        return None
    return spark.catalog.getTable(_qualified(source.namespace, table)).description


def _copy_table(
    spark: SparkSession, source: TableSet, table: str, name: str, target: str, fmt: str
) -> tuple[int, int, str]:
    df = source.tables[table]
    staging = _qualified(target, STAGING_PREFIX + table)
    final = _qualified(target, table)
    observation = Observation(f"mirror_{uuid.uuid4().hex}")
    writer = (
        df.observe(observation, *checksum_aggregates(df))
        .write.format(fmt)
        .mode("errorifexists")
    )
    partitions = _partition_columns(spark, source, table)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.saveAsTable(staging)
    seen = observation.get
    expected = Fingerprint(seen["rows"], seen["sum1"], seen["sum2"])
    staged = spark.table(staging)
    copied = _fingerprint(staged)
    same = copied == expected and column_signature(staged) == column_signature(df)
    if not same:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        return expected.rows, copied.rows, PARTIAL
    properties = {**_table_properties(spark, source, table), FINGERPRINT_PROPERTY: copied.text()}
    listed = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ({listed})")
    comment = _table_comment(spark, source, table)
    if comment:
        spark.sql(f"COMMENT ON TABLE {staging} IS {sql_string(comment)}")
    _drop(spark, target, table)
    # the new name is looked up in the table's own catalog
    spark.sql(f"ALTER TABLE {staging} RENAME TO {_qualified(quote_identifier(name), table)}")
    if partitions:
        # A renamed partitioned table keeps its partitions' old locations in
        # the catalog until they are found again under its new folder.
        spark.sql(f"ALTER TABLE {final} RECOVER PARTITIONS")
        spark.catalog.refreshTable(final)
    # The last check reads the table under its final name: the row count
    # comes from Parquet footers, so it costs no scan of the data.
    landed = spark.table(final).count()
    return expected.rows, landed, SUCCESS if landed == expected.rows else PARTIAL


def _complete_in_target(spark: SparkSession, source: TableSet, table: str, target: str) -> tuple[int, int] | None:
    """(source rows, target rows) when the target already holds an exact copy of the table.

    Both sides are read: the target may have changed since it was copied.
    """
    name = _qualified(target, table)
    if not spark.catalog.tableExists(name):
        return None
    src, dst = source.tables[table], spark.table(name)
    if column_signature(src) != column_signature(dst):
        return None
    wanted, found = _fingerprint(src), _fingerprint(dst)
    return (wanted.rows, found.rows) if found == wanted else None


def _drop(spark: SparkSession, namespace: str, table: str) -> None:
    """Drop a table or view of the target, if it exists."""
    name = _qualified(namespace, table)
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {name}")


def _drop_unfinished(spark: SparkSession, namespace: str) -> None:
    """Drop the staging tables that an interrupted run left."""
    for t in spark.catalog.listTables(namespace):
        if not t.isTemporary and t.name.lower().startswith(STAGING_PREFIX):
            _drop(spark, namespace, t.name)


def mirror_schema(
    spark: SparkSession,
    source: TableSet,
    target: str | None = None,
    overwrite: bool = False,
    resume: bool = False,
    location: str | None = None,
    fmt: str = "parquet",
    parallel_tables: int = 8,
    catalog: str | None = None,
) -> DataFrame:
    """Copy every table of ``source`` into the namespace ``target``.

    ``target`` defaults to the source's name plus ``_CLONE`` and lies in
    ``catalog``, by default the current one; ``location`` is
    the folder for a namespace that does not exist yet (default: the catalog's
    warehouse). Returns one row per source table: ``table_name``,
    ``source_rows``, ``copied_rows`` and ``status`` ('Success' when the target
    table holds the same columns and the same rows as a multiset).
    """
    name = target or f"{source.name}{CLONE_SUFFIX}"
    target = namespace_path(spark, name, catalog)
    exists = _check_guards(spark, source, name, target, overwrite, resume, location)
    if not exists:
        where = f" LOCATION {sql_string(location)}" if location else ""
        spark.sql(f"CREATE NAMESPACE {target}{where}")
    wanted = {t.upper() for t in source.names()}
    _drop_unfinished(spark, target)

    def copy(table: str) -> tuple[str, int, int, str]:
        done = _complete_in_target(spark, source, table, target) if resume else None
        if done is not None:
            return (table, done[0], done[1], SUCCESS)
        return (table, *_copy_table(spark, source, table, name, target, fmt))

    # Tables are copied side by side: each copy is its own Spark job, and
    # concurrent jobs keep the cluster busy while one table finishes.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_tables, len(source.tables)))) as pool:
        rows = list(pool.map(copy, source.names()))
    # A copy replaces its table only once it is verified, and tables that the
    # source lacks go last: a mirror that fails leaves the old target in place.
    for t in spark.catalog.listTables(target):
        if not t.isTemporary and t.name.upper() not in wanted:
            _drop(spark, target, t.name)
    present = {t.name.upper() for t in spark.catalog.listTables(target) if not t.isTemporary}
    checked = [
        (table, src_rows, copied, status if table.upper() in present else PARTIAL)
        for table, src_rows, copied, status in rows
    ]
    if present != wanted:
        checked = [(n, s, c, PARTIAL) for n, s, c, _ in checked]
    return spark.createDataFrame(checked, RESULT_SCHEMA)


def _append(surplus: DataFrame, table: str) -> None:
    """Add every row to a table as often as its ``surplus`` says."""
    rounds = F.explode(F.sequence(F.lit(0), ((F.col("surplus") - 1) / REPEATS).cast("bigint")))
    rows = surplus.withColumn("round", rounds)
    left = F.least(F.col("surplus") - F.col("round") * REPEATS, F.lit(REPEATS))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), left)))
    rows.select("row.*").write.insertInto(table)


def _refresh_table(
    spark: SparkSession, source: TableSet, table: str, name: str, target: str, fmt: str
) -> tuple[int, int, int, int, str]:
    """(kept, added, removed, target rows, status) of one table."""
    df, final = source.tables[table], _qualified(target, table)
    if not spark.catalog.tableExists(final):
        rows, landed, status = _copy_table(spark, source, table, name, target, fmt)
        return 0, rows, 0, landed, status
    held = spark.table(final)
    wanted, found = _fingerprint(df), _fingerprint(held)
    if column_signature(held) != column_signature(df):
        rows, landed, status = _copy_table(spark, source, table, name, target, fmt)
        return 0, rows, found.rows, landed, status
    if found == wanted:
        return found.rows, 0, 0, found.rows, SUCCESS
    surplus = row_surplus(df, held).checkpoint()
    more = F.coalesce(F.sum(F.greatest("surplus", F.lit(0))), F.lit(0))
    less = F.coalesce(F.sum(F.greatest(-F.col("surplus"), F.lit(0))), F.lit(0))
    added, removed = surplus.agg(more, less).first()
    kept = found.rows - removed
    if removed:
        _, landed, status = _copy_table(spark, source, table, name, target, fmt)
        return kept, added, removed, landed, status
    _append(surplus, final)
    spark.catalog.refreshTable(final)
    after = _fingerprint(spark.table(final))
    return kept, added, removed, after.rows, SUCCESS if after == wanted else PARTIAL


def refresh_mirror(
    spark: SparkSession,
    source: TableSet,
    target: str | None = None,
    fmt: str = "parquet",
    parallel_tables: int = 8,
    catalog: str | None = None,
) -> DataFrame:
    """Bring the existing mirror ``target`` up to date with ``source``.

    Returns one row per source table: ``kept_rows`` that both sides held
    before, ``added_rows`` and ``removed_rows``, the surplus of the source and
    of the target, ``target_rows`` afterwards, and ``status``, 'Success' when
    the target then holds exactly the source's rows. Rows compare as multisets.
    A table whose columns changed counts as removed and added whole. Tables
    that only the target has stay as they are; ``mirror_schema`` with
    ``overwrite=True`` drops them.
    """
    shared_folder(spark)
    name = target or f"{source.name}{CLONE_SUFFIX}"
    target = namespace_path(spark, name, catalog)
    if not _check_guards(spark, source, name, target, overwrite=False, resume=True, location=None):
        raise MirrorRefused(f"there is no mirror {target} to refresh")
    _drop_unfinished(spark, target)

    def refresh(table: str) -> tuple:
        return table, *_refresh_table(spark, source, table, name, target, fmt)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel_tables, len(source.tables)))) as pool:
        return spark.createDataFrame(list(pool.map(refresh, source.names())), REFRESH_SCHEMA)
