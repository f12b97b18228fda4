"""Shared conventions and helpers for document tables.

A document table has an integer ``doc_id``, a string ``text`` and any number of other columns.

- Null text is treated as an empty string.
- A document is identified by its id and text. Rows that match on both are duplicates of one document and
  get the same result. Rows that share only the id are different documents. Null ids sort first.
- Other columns pass through unchanged, unless an operator overwrites them with an output column of the same name.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, xxhash64

from shelfmark.sources.files import escape_glob

KEY_TYPE = "struct<id:bigint,version:bigint>"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from a corpus directory."""
    return spark.read.parquet(escape_glob(f"{source}/{name}.parquet"))


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def text_bytes(column: Column | str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def document_key(*extra_cols: str) -> Column:
    """Build the non-null key column ``doc``, which sorts by id. Any ``extra_cols`` are hashed along with the text."""
    version = xxhash64(text_or_empty(), *extra_cols)
    return struct(
        col("doc_id").cast("long").alias("id"), version.alias("version")
    ).alias("doc")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document, with its ``doc`` key and its ``text`` as bytes."""
    return docs.select(document_key(), text_bytes().alias("text")).dropDuplicates(
        ["doc"]
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_doc_results(
    docs: DataFrame, results: DataFrame, key: Column | None = None, once: bool = False
) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``doc``. Unmatched rows get nulls.

    If ``once`` is set, deduplicate the output to one row per document.
    """
    join_key = temp_column_name()
    keyed_docs = docs.withColumn(join_key, document_key() if key is None else key)
    keyed_docs = keyed_docs.drop(
        *(column for column in results.columns if column != "doc")
    )
    keyed_docs = keyed_docs.dropDuplicates([join_key]) if once else keyed_docs
    return keyed_docs.join(
        results.withColumnRenamed("doc", join_key), join_key, "left"
    ).drop(join_key)


def select_unique_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc`` in ``doc_keys``."""
    flag = temp_column_name()
    return (
        join_doc_results(docs, doc_keys.select("doc", lit(True).alias(flag)), once=True)
        .where(col(flag))
        .drop(flag)
    )


def with_udf_fields(
    df: DataFrame, udf: Callable[..., Column], *args: Column | str
) -> DataFrame:
    """Apply a struct-returning ``udf`` and add each struct field to ``df`` as a column."""
    temp_col = temp_column_name()
    # Mark the UDF as nondeterministic so that filtering on one of its fields does not make Spark evaluate it twice.
    df = df.withColumn(temp_col, udf.asNondeterministic()(*args))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
