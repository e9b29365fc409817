"""Result tables backed by a folder or a SQL database.

Rows are appended in named *loads*, such as a streaming micro-batch. Appending a named load is
idempotent, so any job can be safely retried after a failure.
"""

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.execution import materialize, create_small_df
from tallyline.functions.times import HOUR, JSON_MICROSECONDS
from tallyline.operators.ordering import first_per_key
from tallyline.schemas import INT, LONG, STRING, TIMESTAMP, make_schema
from tallyline.sources.folders import Folder, VersionedFolder

_LAYOUT_FILE = "_table.json"
_KEYS_FILE = "_keys.json"
_CORRECTIONS = "_corrections"

# SQLSTATE codes for a missing table: PostgreSQL, MySQL and H2, SQL Server, Db2, and Derby (table and schema).
_MISSING_TABLE_STATES = {"42P01", "42S02", "S0002", "42704", "42X05", "42Y07"}

_READ_CONNECTIONS = 16


class ResultTable(Protocol):
    """Interface for the tables that jobs write to."""

    spark: SparkSession
    schema: StructType

    def exists(self) -> bool: ...

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""

    def read(self, since: int | None = None) -> DataFrame:
        """Return the stored rows, or an empty DataFrame if the table does not exist.

        If ``since`` is given, in epoch seconds, loads with an earlier ``max_timestamp`` may be skipped.
        """

    def read_latest(self, column: str, count: int) -> DataFrame:
        """Return at least the top ``count`` rows by descending ``column``, including all ties."""

    def append(
        self,
        rows: DataFrame,
        load_name: str | None = None,
        max_timestamp: int | None = None,
    ) -> None:
        """Append rows unless the named load is already stored. ``max_timestamp`` is the latest time they cover."""

    def correct(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Atomically upsert rows, matching on ``keys`` with null-safe equality."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with these rows, which may be derived from the table itself."""

    def clear(self) -> None:
        """Truncate the table, leaving it available for reads and appends."""


class FolderTable:
    """A table of Parquet or JSON Lines files. Every change is atomic.

    The table consists of the current version's base data and published loads. Corrections are stored separately
    and merged on read until the table is next replaced. Each version also stores its schema, since an empty table
    has no data files to infer it from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.schema = schema
        self._format = file_format
        self._versions = VersionedFolder(spark, path)

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "FolderTable":
        """Open the table at ``path`` using its stored schema and format."""
        version = VersionedFolder(spark, path).current()
        if version is None:
            raise FileNotFoundError(f"there is no table at {path}")
        metadata = version.read_json(_LAYOUT_FILE)
        return cls(
            spark, path, StructType.fromJson(metadata["schema"]), metadata["format"]
        )

    def exists(self) -> bool:
        return self._versions.current() is not None

    def create(self) -> None:
        if not self.exists():
            self.clear()

    def read(self, since: int | None = None) -> DataFrame:
        version = self._versions.current()
        if version is None:
            return self._read([], self.schema)
        stored_df = self._read(self._paths(version, since), self.schema)
        correction_folders = list(version.child(_CORRECTIONS).published().values())
        if not correction_folders:
            return stored_df
        keys = correction_folders[0].read_json(_KEYS_FILE)
        corrections_df = self._read(
            [folder.path for folder in correction_folders],
            make_schema(self.schema, _revision=INT),
        )
        latest_df = first_per_key(corrections_df, keys, [F.desc("_revision")]).drop(
            "_revision"
        )
        replaced_keys_df = latest_df.select(F.struct(*keys).alias("_replaced"))
        return stored_df.join(
            replaced_keys_df, F.struct(*keys) == F.col("_replaced"), "left_anti"
        ).unionByName(latest_df)

    def read_latest(self, column: str, count: int) -> DataFrame:
        return self.read()

    def loads(self) -> list[str]:
        """Return the names of loads appended without ``max_timestamp`` since the last replace or clear."""
        version = self._versions.current()
        return (
            [name.removeprefix("load-") for name in version.published()]
            if version
            else []
        )

    def read_load(self, load_name: str) -> DataFrame:
        return self._read(
            [self._versions.open().published()[f"load-{load_name}"].path], self.schema
        )

    def append(
        self,
        rows: DataFrame,
        load_name: str | None = None,
        max_timestamp: int | None = None,
    ) -> None:
        if load_name is not None and not re.fullmatch(r"[\w.-]+", load_name, re.ASCII):
            raise ValueError(
                f"a load name may hold only letters, digits, '_', '.' and '-': {load_name!r}"
            )
        self.create()
        name = f"load-{load_name or uuid.uuid4().hex}"
        version = self._versions.open()
        parent_folder = (
            version
            if max_timestamp is None
            else version.child(f"hour-{max_timestamp // HOUR}")
        )
        if name not in parent_folder.published():
            with parent_folder.publishing(name) as pending_folder:
                self._write(rows, pending_folder.path, self.schema)

    def correct(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.create()
        corrections_root = self._versions.open().child(_CORRECTIONS)
        revision = len(corrections_root.published()) + 1
        with corrections_root.publishing(f"revision-{revision}") as pending_folder:
            pending_folder.write_json(_KEYS_FILE, list(keys))
            self._write(
                rows.withColumn("_revision", F.lit(revision)),
                pending_folder.path,
                make_schema(self.schema, _revision=INT),
            )

    def replace(self, rows: DataFrame) -> None:
        with self._versions.new_version() as pending_version:
            self._describe(pending_version)
            self._write(rows, f"{pending_version.path}/base", self.schema)

    def clear(self) -> None:
        with self._versions.new_version() as pending_version:
            self._describe(pending_version)

    def _describe(self, version: Folder) -> None:
        version.write_json(
            _LAYOUT_FILE, {"format": self._format, "schema": self.schema.jsonValue()}
        )

    @staticmethod
    def _paths(version: Folder, since: int | None) -> list[str]:
        """Return the data paths. Loads are partitioned by their latest row's hour, so ``since`` prunes older ones."""
        folders = list(version.published().values())
        for name in version.names():
            if name == "base":
                folders.append(version.child(name))
            elif name.startswith("hour-") and (
                since is None or int(name.removeprefix("hour-")) >= since // HOUR
            ):
                folders += version.child(name).published().values()
        return [folder.path for folder in folders]

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.load(paths, self._format, schema)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def _write(self, rows: DataFrame, path: str, schema: StructType) -> None:
        rows.select(*schema.names).to(schema).write.save(
            path, self._format, "append", **JSON_MICROSECONDS
        )


class SqlTable:
    """A table in a SQL database that the executors write through JDBC.

    ``options`` are passed to Spark's JDBC source: ``user``, ``password``, ``batchsize``, and
    ``numPartitions`` for the number of connections.

    ``load_column`` stores each row's numeric load ID and should be indexed. Without that column,
    a retried load creates duplicates. If the ``row_key`` column exists, it is used to deduplicate
    a retried load even when other values have changed, for example after a model update.

    An existing table is used with its current columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        options: Mapping[str, str] | None = None,
        load_column: str | None = "load_id",
        row_key: str = "message_id",
    ):
        self.spark = spark
        self.schema = schema
        self._options = {**(options or {}), "url": url, "dbtable": name}
        self._load_column = load_column
        self._row_key = row_key
        self._stored_schema = (
            make_schema(schema, **{load_column: LONG}) if load_column else schema
        )

    def exists(self) -> bool:
        try:
            self._reader().load()
        except Py4JJavaError as error:
            if _get_sql_states(error) & _MISSING_TABLE_STATES:
                return False
            raise
        return True

    def create(self) -> None:
        self._writer(self._no_rows()).save(mode="ignore")

    def read(self, since: int | None = None) -> DataFrame:
        if not self.exists():
            return self._no_rows().to(self.schema)
        partition_options = (
            self._ranges()
            if since is None and "partitionColumn" not in self._options
            else {}
        )
        return self._reader().load(**partition_options).to(self.schema)

    def read_latest(self, column: str, count: int) -> DataFrame:
        """Push the top-N filter down to the database, which can use an index on the column if one exists."""
        if not self.exists():
            return self.read()
        table = self._options["dbtable"]
        order_column = self._quoted(column)
        limit_clause = (
            f"LIMIT {count:d}"
            if self._is("mysql", "mariadb")
            else f"OFFSET 0 ROWS FETCH NEXT {count:d} ROWS ONLY"
        )
        top_n_query = f"SELECT {order_column} FROM {table} WHERE {order_column} IS NOT NULL ORDER BY {order_column} DESC {limit_clause}"
        query = f"SELECT * FROM {table} WHERE {order_column} IS NULL OR {order_column} >= (SELECT min({order_column}) FROM ({top_n_query}) times)"
        return self._reader().load(dbtable=f"({query}) latest").to(self.schema)

    def append(
        self,
        rows: DataFrame,
        load_name: str | None = None,
        max_timestamp: int | None = None,
    ) -> None:
        self.create()
        table_columns = self._columns()
        rows = rows.to(self.schema).select(
            *(name for name in self.schema.names if name in table_columns)
        )
        if self._load_column in table_columns and load_name is not None:
            rows = self._missing_part(rows, load_name)
        self._writer(rows).save(mode="append")

    def correct(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Write the rows to a staging table from the executors, then upsert them in a single transaction."""
        table = self._options["dbtable"]
        table_columns = self._columns()
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        rows = rows.to(self.schema).select(
            *(
                table_columns[name]
                for name in self.schema.names
                if name in table_columns
            )
        )
        self._writer(rows).save(dbtable=staging_table)

        def build_key_condition(key: str) -> str:
            target_key, source_key = (
                f"{name}.{self._quoted(table_columns[key])}"
                for name in (table, staging_table)
            )
            # Derby and Db2 store text as CLOBs, which they cannot compare.
            if self.schema[key].dataType == STRING and self._is("derby", "db2"):
                target_key, source_key = (
                    f"CAST({operand} AS VARCHAR(32672))"
                    for operand in (target_key, source_key)
                )
            return f"({target_key} = {source_key} OR {target_key} IS NULL AND {source_key} IS NULL)"

        columns = ", ".join(map(self._quoted, rows.columns))
        try:
            self._transact(
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {' AND '.join(map(build_key_condition, keys))})",
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
            )
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. Unlike ``FolderTable``, this is not atomic: readers may see empty or partial data."""
        rows = materialize(rows, "replacement")
        self.clear()
        self.append(rows)

    def clear(self) -> None:
        self.create()
        self._writer(
            create_small_df(self.spark, [], self._reader().load().schema)
        ).save(mode="overwrite", truncate=True)

    def _missing_part(self, rows: DataFrame, load_name: str) -> DataFrame:
        """Return the load's rows that are not yet stored, tagged with the load ID.

        Each task commits independently, so an interrupted load may be partially written.
        """
        load_id = int.from_bytes(
            hashlib.sha256(load_name.encode()).digest()[:8], "big", signed=True
        )
        stored_df = (
            self._reader()
            .load()
            .filter(F.col(self._load_column) == load_id)
            .to(self.schema)
        )
        if not stored_df.isEmpty():
            has_row_key = self._row_key in rows.columns
            missing_df = (
                rows.join(stored_df, self._row_key, "left_anti")
                if has_row_key
                else rows.exceptAll(stored_df[rows.columns])
            )
            rows = materialize(missing_df, "rest-of-load")
        return rows.withColumn(self._load_column, F.lit(load_id).cast("long"))

    def _ranges(self) -> dict[str, str]:
        """Return JDBC options for a parallel read, range-partitioned on the last timestamp or long column."""
        columns = [
            field.name
            for field in self._reader().load().schema
            if field.dataType in (TIMESTAMP, LONG)
        ]
        if not columns:
            return {}
        column = self._quoted(columns[-1])
        bounds_query = f"(SELECT min({column}) AS low, max({column}) AS high FROM {self._options['dbtable']}) extremes"
        low, high = (
            self._reader()
            .load(dbtable=bounds_query)
            .selectExpr("string(low)", "string(high)")
            .first()
        )
        if low == high:
            return {}
        num_partitions = self._options.get("numPartitions", str(_READ_CONNECTIONS))
        return {
            "partitionColumn": columns[-1],
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": num_partitions,
        }

    def _transact(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self._options)
        with closing(
            java.sql.DriverManager.getConnection(self._options["url"], properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _columns(self) -> dict[str, str]:
        """Map lowercase column names to their exact names in the database."""
        return {name.lower(): name for name in self._reader().load().columns}

    def _is(self, *dialects: str) -> bool:
        return self._options["url"].split(":")[1] in dialects

    def _quoted(self, name: str) -> str:
        return f"`{name}`" if self._is("mysql", "mariadb") else f'"{name}"'

    def _no_rows(self) -> DataFrame:
        return create_small_df(self.spark, [], self._stored_schema)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("jdbc").options(**self._options)


def _get_sql_states(error: Py4JJavaError) -> set[str]:
    """Return the SQLSTATE codes of a JVM exception and its causes."""
    states, cause = set(), error.java_exception
    while cause is not None:
        if "getSQLState" in dir(cause):
            states.add(cause.getSQLState())
        cause = cause.getCause()
    return states


def open_table(
    spark: SparkSession, target: str, schema: StructType, **sql_settings
) -> ResultTable:
    """Open ``target``, a folder path or ``jdbc:<url>#<table>``. ``sql_settings`` are passed to ``SqlTable``."""
    if not target.startswith("jdbc:"):
        return FolderTable(spark, target, schema)
    url, separator, name = target.rpartition("#")
    if not separator or not name:
        raise ValueError("a SQL target has the form jdbc:<url>#<table>")
    return SqlTable(spark, url, name, schema, **sql_settings)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the folder table at ``path`` with the rows and read them back."""
    table = FolderTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()
