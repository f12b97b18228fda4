"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfmark.model import TABLES, Library, Table
from shelfmark.operators.frames import materialize
from shelfmark.session import runs_in_one_process, new_scratch_path

logger = logging.getLogger(__name__)

JDBC_BATCH_SIZE = 10_000
MAX_APPEND_ATTEMPTS = 3
MAX_CONNECTIONS = 8

# Session config keys for databases specified only by URL. Spark redacts passwords in its logs.
CONNECTIONS_SETTING = "spark.shelfmark.jdbc.connections"
PROPERTY_SETTINGS = "spark.shelfmark.jdbc.properties."


def is_jdbc_url(source: str) -> bool:
    return str(source).startswith("jdbc:")


@dataclass(frozen=True)
class Database:
    """JDBC client for the database at ``url``, limited to ``connections`` concurrent connections.

    ``properties`` are JDBC connection properties such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = MAX_CONNECTIONS

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int | None = None,
    ) -> Database:
        """Create a client for ``url``, using the session's ``spark.shelfmark.jdbc.*`` settings as defaults."""
        settings = spark.conf.getAll
        default_properties = {
            name.removeprefix(PROPERTY_SETTINGS): value
            for name, value in settings.items()
            if name.startswith(PROPERTY_SETTINGS)
        }
        connections = connections or int(
            settings.get(CONNECTIONS_SETTING, MAX_CONNECTIONS)
        )
        return cls(
            spark, url, {**default_properties, **(properties or {})}, connections
        )

    def library(self) -> Library:
        return Library(lambda name: self.read(TABLES[name]))

    def read(self, table: Table, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given columns, in parallel partitions by primary key range."""
        properties = {"fetchsize": str(JDBC_BATCH_SIZE), **self.properties}
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            predicates=self._key_ranges(table),
            properties=properties,
        )
        return df.select(
            *(
                col(name).cast(table.field(name).type)
                for name in columns or table.columns
            )
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert rows whose primary key is not already in the table, creating the table if needed.

        Each partition is one database transaction. If an executor is lost just after its commit, the
        retried task fails with a primary key violation; the next attempt then inserts only the missing rows.
        """
        is_new = self._create(table)
        for attempt in range(1, MAX_APPEND_ATTEMPTS + 1):
            new_df = df.select(*table.columns)
            if attempt > 1 or not is_new:
                new_df = materialize(
                    new_df.join(self.read(table, [table.key]), table.key, "left_anti")
                )
            try:
                # Disjoint key ranges avoid index page contention between writers.
                sorted_df = new_df.repartitionByRange(
                    self.connections, table.key
                ).sortWithinPartitions(table.key)
                self._write(sorted_df, table, "append")
                return
            except Py4JJavaError:
                if attempt == MAX_APPEND_ATTEMPTS:
                    raise
                logger.warning(
                    "Attempt %d to append to %s failed; sending the missing rows again",
                    attempt,
                    table.name,
                )

    def create_library(self, tables: Sequence[Table]) -> None:
        """Create any missing tables, foreign keys and lookup indexes. ``tables`` must list parent tables first."""
        for table in tables:
            self._create(table)
            with self._cursor() as (cursor, quote):
                indexes = self._catalogue(
                    cursor, table, "getIndexInfo", "INDEX_NAME", False, True
                )
                for column in table.looked_up_by:
                    if (index := f"{table.name}_by_{column}") not in indexes:
                        cursor.execute(
                            f"CREATE INDEX {index} ON {table.name} ({quote(column)})"
                        )
                existing_fk_columns = self._catalogue(
                    cursor, table, "getImportedKeys", "FKCOLUMN_NAME"
                )
                for key in table.foreign_keys:
                    if key.name not in existing_fk_columns:
                        constraint = f"FOREIGN KEY ({quote(key.name)}) REFERENCES {key.parent} ({quote(key.name)})"
                        cursor.execute(f"ALTER TABLE {table.name} ADD {constraint}")

    def _write(self, df: DataFrame, table: Table, mode: str) -> None:
        df.write.option("batchsize", JDBC_BATCH_SIZE).jdbc(
            self.url, table.name, mode, dict(self.properties)
        )

    def _create(self, table: Table) -> bool:
        """Create the table with native column types and its primary key. Return False if it already exists."""
        value_cols = [
            lit(None).cast(column.type).alias(column.name)
            for column in table.fields[1:]
        ]
        try:
            self._write(
                self.spark.range(0).select(col("id").alias(table.key), *value_cols),
                table,
                "errorifexists",
            )
            is_new = True
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
            is_new = False
        with self._cursor() as (cursor, quote):
            if not self._catalogue(cursor, table, "getPrimaryKeys", "COLUMN_NAME"):
                cursor.execute(
                    f"ALTER TABLE {table.name} ADD PRIMARY KEY ({quote(table.key)})"
                )
        return is_new

    @staticmethod
    def _catalogue(
        cursor, table: Table, method_name: str, result_column: str, *options
    ) -> set[str]:
        """Call a JDBC ``DatabaseMetaData`` method for the table and return the lowercased ``result_column`` values."""
        metadata = cursor.getConnection().getMetaData()
        values = set()
        table_name = (
            table.name.upper() if metadata.storesUpperCaseIdentifiers() else table.name
        )
        result_set = getattr(metadata, method_name)(None, None, table_name, *options)
        while result_set.next():
            values.add((result_set.getString(result_column) or "").lower())
        return values

    def _key_ranges(self, table: Table) -> list[str] | None:
        """Build predicates that partition the table across the connections, or return None for a single partition.

        The widest key range is repeatedly bisected and trimmed to existing keys, so no connection is wasted on a gap.
        """
        with self._cursor() as (cursor, quote):
            key = quote(table.key)

            def get_key_bounds(low: int, high: int) -> tuple[int, int]:
                result_set = cursor.executeQuery(
                    f"SELECT MIN({key}), MAX({key}) FROM {table.name} WHERE {key} BETWEEN {low} AND {high}"
                )
                result_set.next()
                return result_set.getLong(1), result_set.getLong(2)

            ranges = [get_key_bounds(1 - 2**63, 2**63 - 1)]
            while len(ranges) < self.connections and any(
                low < high for low, high in ranges
            ):
                low, high = max(ranges, key=lambda bounds: bounds[1] - bounds[0])
                ranges.remove((low, high))
                ranges += [
                    get_key_bounds(low, (low + high) // 2),
                    get_key_bounds((low + high) // 2 + 1, high),
                ]
        split_points = sorted(low for low, _ in ranges)[1:]
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(split_points)
        ]
        return (
            [
                f"{key} < {split_points[0]}",
                *inner_predicates,
                f"{key} >= {split_points[-1]}",
            ]
            if split_points
            else None
        )

    @contextmanager
    def _cursor(self) -> Iterator[tuple]:
        """Yield a JDBC statement and a function that quotes column names for this database."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            quote_char = connection.getMetaData().getIdentifierQuoteString()
            yield connection.createStatement(), lambda column: f"{quote_char}{column}{quote_char}"


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Derby database in this session's JVM, as a fallback when no database is available.

    It starts no server and opens no port. Only this process can access it, so it cannot be used on a cluster.
    """
    if not runs_in_one_process(spark):
        raise RuntimeError(
            "Only one process can see the embedded database; on a cluster, pass a JDBC url."
        )
    logger.warning(
        "No database was given; using an embedded stand-in that only this process can see"
    )
    location = urlparse(new_scratch_path(spark, "database"))
    if location.scheme != "file":
        return Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    system_properties = spark.sparkContext._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent("derby.stream.error.file", f"{location.path}.log")
    return Database(spark, f"jdbc:derby:{location.path};create=true")
