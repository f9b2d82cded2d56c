"""Table sets: a schema as a name plus a mapping of table names to DataFrames.

Every comparison in twinscope takes two table sets, so a schema can come from a
catalog namespace, from a folder holding one Parquet dataset per table, or from
DataFrames built in code. Table names are looked up ignoring case, as Spark's
analyser does by default.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def quote_identifier(name: str) -> str:
    """Back-quote a name for use in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def namespace_path(spark: SparkSession, namespace: str, catalog: str | None = None) -> str:
    """A namespace with its catalog (default: the current one), quoted for SQL and the catalog API."""
    return f"{quote_identifier(catalog or spark.catalog.currentCatalog())}.{quote_identifier(namespace)}"


@dataclass(frozen=True)
class TableSet:
    """A named schema: table name -> DataFrame.

    ``location`` is the folder the tables were read from, when they were read
    from files; the mirror uses it to refuse a target that overlaps the source.
    ``namespace`` is the quoted path of the catalog namespace the tables come from, if any.
    """

    name: str
    tables: Mapping[str, DataFrame]
    location: str | None = None
    namespace: str | None = None
    _index: dict[str, str] = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        index: dict[str, str] = {}
        for table in self.tables:
            key = table.upper()
            if key in index:
                raise ValueError(
                    f"table set {self.name!r} holds {index[key]!r} and {table!r}, "
                    "which differ only in case"
                )
            index[key] = table
        object.__setattr__(self, "_index", index)

    def names(self) -> list[str]:
        return list(self.tables)

    def has(self, table: str) -> bool:
        return table.upper() in self._index

    def spelling(self, table: str) -> str:
        """The stored spelling of a table name looked up ignoring case."""
        return self._index[table.upper()]

    def table(self, table: str) -> DataFrame:
        try:
            return self.tables[self._index[table.upper()]]
        except KeyError:
            raise KeyError(f"table set {self.name!r} has no table {table!r}") from None

    def only(self, names: Iterable[str]) -> TableSet:
        wanted = {n.upper() for n in names}
        return TableSet(
            self.name,
            {n: df for n, df in self.tables.items() if n.upper() in wanted},
            self.location,
            self.namespace,
        )

    def without(self, names: Iterable[str]) -> TableSet:
        dropped = {n.upper() for n in names}
        return TableSet(
            self.name,
            {n: df for n, df in self.tables.items() if n.upper() not in dropped},
            self.location,
            self.namespace,
        )

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        name: str,
        folder: str,
        files: Mapping[str, str] | Iterable[str],
    ) -> TableSet:
        """Read one Parquet dataset per table from ``folder``.

        ``files`` maps table names to dataset names below the folder (without
        the ``.parquet`` suffix); a plain list uses each table's own name.
        """
        mapping = dict(files) if isinstance(files, Mapping) else {t: t for t in files}
        base = folder.rstrip("/")
        tables = {t: spark.read.parquet(f"{base}/{f}.parquet") for t, f in mapping.items()}
        return cls(name, tables, location=base)

    @classmethod
    def from_namespace(cls, spark: SparkSession, namespace: str, catalog: str | None = None) -> TableSet:
        """All tables and views of a catalog namespace (temporary views excluded).

        ``catalog`` defaults to the current one.
        """
        path = namespace_path(spark, namespace, catalog)
        if not spark.catalog.databaseExists(path):
            raise ValueError(f"namespace {path} does not exist")
        tables = {
            t.name: spark.table(f"{path}.{quote_identifier(t.name)}")
            for t in spark.catalog.listTables(path)
            if not t.isTemporary
        }
        return cls(namespace, tables, namespace=path)
