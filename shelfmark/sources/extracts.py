"""Read the library's tables with their declared schemas to avoid schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.model import STORED_TABLES, TABLES, Library, Table
from shelfmark.operators.frames import materialize
from shelfmark.sources.database import Database, is_jdbc_url
from shelfmark.sources.files import Folder, escape_glob
from shelfmark.sources.store import Store

# Cap the micro-batch size so that little work is lost if a job stops while processing a large backlog.
MAX_BATCH_BYTES = 2**38


def read_library(spark: SparkSession, source: str) -> Library:
    """Read the tables from ``source``: a directory with one ``NAME.parquet`` per table, a store, or a JDBC URL."""
    if is_jdbc_url(source):
        return Database.at(spark, source).library()
    store = Store(spark, source)

    def read_extract(name: str) -> DataFrame:
        return spark.read.schema(TABLES[name].schema).parquet(
            escape_glob(store.folder.path(f"{name}.parquet"))
        )

    return store.over(Library(read_extract))


def read_snapshot(spark: SparkSession, source: str) -> Library:
    """Read the tables like ``read_library``, but with repeatable reads.

    File sources are already repeatable. A live database is materialized once, child tables first, to avoid orphan rows.
    """
    lib = read_library(spark, source)
    if not is_jdbc_url(source):
        return lib
    return Library.of(
        **{
            table.name: materialize(lib[table.name])
            for table in reversed(STORED_TABLES)
        }
    )


def read_stream(
    spark: SparkSession, source: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the extract ``NAME.parquet`` as a stream. If it is a directory, files added later are also picked up."""
    folder = Folder(spark, source)
    name = f"{table.name}.parquet"
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = spark.readStream.schema(table.schema).options(**limit)
    # The file stream source accepts a single file only if its path is a glob pattern.
    return reader.parquet(
        f"{escape_glob(folder.location)}/{{{name}}}"
        if folder.is_file(name)
        else folder.path(name)
    )
