"""SQL catalog registration for raw and processed tickets.

Each dataset is exposed as a view over external tables. Re-registering creates new tables from the
current files and then atomically repoints the view, so it never references a missing table or keeps
stale columns. Dropping an external table does not delete its files.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from ticketmill.session import settings_applied
from ticketmill.sources import paths
from ticketmill.sources.csv_files import infer_csv_schema
from ticketmill.sources.partition_folders import (
    PLACEHOLDER_PREFIX,
    placeholder_sql,
    stored_schema,
    long_value_column,
)
from ticketmill.sources.snapshots import VERSION
from ticketmill.workspace import get_shared_folder

# The default database, and the prefixes of its raw and processed tables.
DEFAULT_DATABASE = "helpdesk_db"
RAW_TABLE_PREFIX = "raw_"
PROCESSED_TABLE_PREFIX = "processed_"

_BACKING_TABLES = "ticketmill.tables"


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores")
    return name


@dataclass(frozen=True)
class Catalog:
    spark: SparkSession
    database: str = DEFAULT_DATABASE

    def raw_name(self, name: str) -> str:
        return f"{_validate_identifier(self.database)}.{RAW_TABLE_PREFIX}{_validate_identifier(name)}"

    def processed_name(self, name: str) -> str:
        return f"{_validate_identifier(self.database)}.{PROCESSED_TABLE_PREFIX}{_validate_identifier(name)}"

    def register_raw(
        self,
        name: str,
        path: str,
        file_format: str = "csv",
        schema: StructType | None = None,
        **options,
    ) -> DataFrame:
        """Register all files under `path`, recursively, as `raw_<name>` and return the view as a DataFrame.

        If `schema` is omitted, it is inferred from the files. CSV files must all have the same header.
        """
        options = {"recursiveFileLookup": True} | options
        if file_format == "csv":
            schema = schema or infer_csv_schema(self.spark, path, **options)
            options = {"header": True, "enforceSchema": False} | options
        table_options = {key: str(value) for key, value in options.items()}
        view = self.raw_name(name)
        table = self._new_table_name(view)
        self.spark.catalog.createTable(
            table,
            paths.qualified(self.spark, path),
            file_format,
            schema,
            **table_options,
        )
        return self._repoint(view, [table], f"SELECT * FROM {table}")

    def register_processed(
        self, name: str, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Register an unpartitioned Parquet folder as `processed_<name>`, inferring the schema by default.

        For a streaming sink folder, the view includes the batches committed so far.
        """
        view = self.processed_name(name)
        table = self._new_table_name(view)
        self.spark.catalog.createTable(
            table, paths.qualified(self.spark, path), "parquet", schema
        )
        return self._repoint(view, [table], f"SELECT * FROM {table}")

    def register_folders(
        self,
        name: str,
        folders: Sequence[str],
        schema: StructType,
        keys: Sequence[str] | None = None,
    ) -> DataFrame:
        """Register the unpartitioned data folders of a `SnapshotTable` as `processed_<name>`.

        A single folder's schema is inferred. Multiple folders may have different schemas, so they use `schema`.
        If `keys` is given, the view returns only the rows from each key's latest version.
        """
        view = self.processed_name(name)
        table = self._new_table_name(view)
        parents, _, names = zip(*(folder.rpartition("/") for folder in folders))
        pattern = paths.join(
            paths.escape_glob(paths.qualified(self.spark, parents[0])),
            f"{{{','.join(names)}}}",
        )
        read_schema = (
            StructType([*schema]).add(VERSION, "integer") if len(folders) > 1 else None
        )
        self.spark.catalog.createTable(
            table, pattern, "parquet", read_schema, recursiveFileLookup="true"
        )
        source_sql = table
        if keys:
            rank = f"rank() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {VERSION} DESC)"
            source_sql = f"(SELECT *, {rank} AS _rank FROM {table}) WHERE _rank = 1"
        return self._repoint(
            view,
            [table],
            f"SELECT {', '.join(map(quoted, schema.names))} FROM {source_sql}",
        )

    def register_partitioned(
        self,
        name: str,
        folders: Mapping[str, Sequence[str] | None],
        schema: StructType,
        partition_by: str,
    ) -> DataFrame:
        """Register the listed partitions of each Parquet folder (None selects all) as `processed_<name>`.

        The schema is explicit because partition type inference would read the region `007` as the number 7.
        A string partition column must not contain nulls: Spark writes empty strings to the null partition,
        and the view converts its values back to empty strings.
        """
        view = self.processed_name(name)
        column = quoted(partition_by)
        tables, queries = [], []

        def add_select(value: str, condition: str) -> None:
            columns = (
                f"{value} AS {column}" if field == partition_by else quoted(field)
                for field in schema.names
            )
            queries.append(
                f"SELECT {', '.join(columns)} FROM {tables[-1]} WHERE {condition}"
            )

        for path, partitions in folders.items():
            tables.append(
                self._partitioned_table(
                    view, path, stored_schema(schema, [partition_by]), partition_by
                )
            )
            predicate = (
                "true"
                if partitions is None
                else f"{column} IN ({', '.join(map(_quote_sql_literal, partitions))})"
            )
            if any(
                PLACEHOLDER_PREFIX in folder
                for folder in paths.list_names(self.spark, path)
            ):
                is_placeholder = f"coalesce(startswith({column}, {_quote_sql_literal(PLACEHOLDER_PREFIX)}), false)"
                matches_partition = (
                    f"{column} = {placeholder_sql(long_value_column(partition_by))}"
                )
                add_select(
                    quoted(long_value_column(partition_by)),
                    f"{predicate} AND {is_placeholder} AND {matches_partition}",
                )
                predicate += f" AND NOT {is_placeholder}"
            add_select(
                (
                    f"coalesce({column}, '')"
                    if schema[partition_by].dataType == StringType()
                    else column
                ),
                predicate,
            )
        nulls = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
        return self._repoint(
            view,
            tables,
            " UNION ALL ".join(queries) or f"SELECT {', '.join(nulls)} LIMIT 0",
        )

    def drop(self) -> None:
        """Drop all views in this database and their backing tables, leaving the data files intact."""
        if self.spark.catalog.databaseExists(self.database):
            views = self.spark.sql(
                f"SHOW VIEWS IN {_validate_identifier(self.database)}"
            ).where("NOT isTemporary")
            for view in (
                f"{self.database}.{quoted(row.viewName)}" for row in views.collect()
            ):
                tables = self._backing_tables(view)
                self.spark.sql(f"DROP VIEW {view}")
                self._drop_tables(tables)

    def sql(self, text: str, args: Mapping | Sequence | None = None) -> DataFrame:
        """Run SQL with this database as the current database, binding `args` to `:name` or `?` parameters."""
        previous = self.spark.catalog.currentDatabase()
        self._ensure_database()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(text, args=args)
        finally:
            self.spark.catalog.setCurrentDatabase(previous)

    def _ensure_database(self) -> None:
        # The default location is under the working directory, which is not shared across cluster nodes.
        location = paths.join(
            get_shared_folder(self.spark), "ticketmill", f"{self.database}.db"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(self.database)} LOCATION :path",
            args={"path": paths.qualified(self.spark, location)},
        )

    def _new_table_name(self, view: str) -> str:
        self._ensure_database()
        return f"{view}__{uuid.uuid4().hex[:12]}"

    def _partitioned_table(
        self, view: str, path: str, schema: StructType, partition_by: str
    ) -> str:
        table = self._new_table_name(view)
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY ({quoted(partition_by)}) LOCATION :path",
            args={"path": paths.qualified(self.spark, path)},
        )
        with settings_applied(self.spark, {"spark.sql.hive.gatherFastStats": "false"}):
            self.spark.catalog.recoverPartitions(table)
        return table

    def _repoint(self, view: str, tables: Sequence[str], query: str) -> DataFrame:
        properties = f"TBLPROPERTIES ('{_BACKING_TABLES}' = '{' '.join(tables)}')"
        if not self.spark.catalog.tableExists(view):
            self.spark.sql(f"CREATE VIEW {view} {properties} AS {query}")
            return self.spark.table(view)
        old_tables = self._backing_tables(view)
        self.spark.sql(f"ALTER VIEW {view} AS {query}")
        self.spark.sql(f"ALTER VIEW {view} SET {properties}")
        self._drop_tables(old_tables)
        return self.spark.table(view)

    def _backing_tables(self, view: str) -> list[str]:
        return (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {view}").collect())
            .get(_BACKING_TABLES, "")
            .split()
        )

    def _drop_tables(self, tables: Sequence[str]) -> None:
        for table in tables:
            self.spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": table}
            )
