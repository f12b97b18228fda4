"""Helpers for writing test tables, comparing results and simulating job crashes."""

from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmark.expected import load_expected_sql
from shelfmark.model import TABLES
from shelfmark.session import get_shared_folder
from shelfmark.sources.files import Folder


def write_rows(path, table_name, records):
    table_spec = TABLES[table_name]
    row_dicts = [
        dict(zip(table_spec.columns, record, strict=True)) for record in records
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(table_spec.schema)), path
    )


def write_tables(folder, **tables):
    """Write one Parquet extract per table from tuples. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_df(spark, records, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, map(list, zip(*records)), strict=True))), schema
    )


def rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def collect_multiset(df):
    """Collect a DataFrame as a Counter of rows for order-independent comparison."""
    return Counter(rows(df))


def get_shuffles(df):
    """Return each Exchange node in the physical plan with the names of the columns it shuffles."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffles.append((node, set(node.schema().fieldNames())))
    return shuffles


def list_scratch_tables(spark):
    """Return the names of the intermediate tables currently in the shared folder."""
    return {
        path.name
        for path in Path(urlparse(get_shared_folder(spark)).path).glob("step-*")
    }


def run_duckdb_query(source_dir, query):
    """Run a DuckDB query over a folder of extracts and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def fetch_duckdb_rows(source_dir, query):
    return [
        tuple(row.values()) for row in run_duckdb_query(source_dir, query).to_pylist()
    ]


def _normalize_rows(table):
    return Counter(
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


def assert_matches_expected_sql(actual, job_name, source_dir):
    """Assert that the Arrow table ``actual`` has the same columns, types and rows as the job's reference SQL result."""
    expected = run_duckdb_query(source_dir, load_expected_sql(job_name))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert _normalize_rows(actual) == _normalize_rows(expected)


class Stopped(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def stopping_at_commit(number, after=False):
    """Raise ``Stopped`` just before store commit ``number`` (1-based), or just after it if ``after`` is set."""
    original_publish = Folder.publish
    commit_counter = count(1)

    def publish_or_crash(folder, name, text):
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_publish(folder, name, text)
        if should_crash:
            raise Stopped

    with mock.patch.object(Folder, "publish", publish_or_crash):
        yield
