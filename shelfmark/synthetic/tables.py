"""DataFrame generators for the seven synthetic tables, with contiguous primary keys starting at 1."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfmark.functions.draws import RandomColumnGenerator
from shelfmark.model import (
    AUTHORS,
    BOOKS,
    FINES,
    GENRES,
    LOANS,
    PUBLISHERS,
    READERS,
    Table,
)
from shelfmark.operators.numbering import number_rows_by_uniform_key
from shelfmark.operators.sampling import sample_parent_keys
from shelfmark.rules import assess_fines, with_loan_dates
from shelfmark.synthetic import text

DIMENSIONS = (AUTHORS, GENRES, PUBLISHERS, BOOKS, READERS)

# Value ranges and probabilities for the synthetic data.
BIRTH_YEAR_RANGE = (1930, 1995)
PUBLISH_YEAR_RANGE = (1960, 2024)
COPIES_RANGE = (1, 10)
REGISTRATION_DAYS = 1096
LENDING_DAYS = 731
RETURN_RATE = 0.7
RETURN_DELAYS = (-3, -1, 0, 0, 1, 2, 5, 10)
PAID_RATE = 0.8

ROWS_PER_TASK = 2_000_000


def _keys(spark: SparkSession, table: Table, num_rows: int) -> DataFrame:
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        num_rows // ROWS_PER_TASK, min(parallelism, num_rows // 10_000), 1
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(table.key)


def generate_dimensions(
    spark: SparkSession, sizes: Mapping[str, int], seed: int, day: date
) -> dict[str, DataFrame]:
    """Generate authors, genres, publishers, books and readers with the row counts in ``sizes``."""
    if sizes[BOOKS.name] and not all(sizes[fk.parent] for fk in BOOKS.foreign_keys):
        raise ValueError("Books need at least one author, one genre and one publisher.")
    author_rng, publisher_rng, book_rng, reader_rng = (
        RandomColumnGenerator(table.key, seed)
        for table in (AUTHORS, PUBLISHERS, BOOKS, READERS)
    )
    exprs_by_table = {
        AUTHORS: [
            *text.generate_person_name(author_rng),
            text.generate_country(author_rng),
            author_rng.integer("born", *BIRTH_YEAR_RANGE),
        ],
        GENRES: [text.genre_name(col(GENRES.key))],
        PUBLISHERS: [
            text.generate_proper_name(publisher_rng, "name", text.PUBLISHER_ENDINGS),
            text.generate_country(publisher_rng),
        ],
        BOOKS: [
            text.generate_title(book_rng),
            *(
                book_rng.integer(fk.name, 1, sizes[fk.parent])
                for fk in BOOKS.foreign_keys
            ),
            book_rng.integer("published", *PUBLISH_YEAR_RANGE),
            text.generate_isbn(book_rng),
            book_rng.integer("copies", *COPIES_RANGE),
        ],
        READERS: [
            *text.generate_person_name(reader_rng),
            text.generate_email(reader_rng),
            text.generate_phone(reader_rng),
            reader_rng.day("registered", day, REGISTRATION_DAYS),
        ],
    }
    return {
        table.name: _keys(spark, table, sizes[table.name]).withColumns(
            {
                field.name: expr.cast(field.type)
                for field, expr in zip(table.fields[1:], exprs, strict=True)
            }
        )
        for table, exprs in exprs_by_table.items()
    }


def loans(
    books: DataFrame, readers: DataFrame, num_loans: int, seed: int, day: date
) -> DataFrame:
    """Generate loans of ``books`` to ``readers`` in the two years up to ``day``, or no rows if either is empty."""
    rng = RandomColumnGenerator(LOANS.key, seed)
    loan_keys = _keys(books.sparkSession, LOANS, num_loans)
    for parent_df, key in ((books, BOOKS.key), (readers, READERS.key)):
        loan_keys = sample_parent_keys(loan_keys, parent_df, key, rng).where(
            col(key).isNotNull()
        )
    raw_loans = loan_keys.withColumns(
        {
            "loan_date": rng.day("lent", day, LENDING_DAYS),
            "delay_days": when(
                rng.chance("returned", RETURN_RATE), rng.choice("delay", RETURN_DELAYS)
            ),
        }
    )
    return with_loan_dates(raw_loans, day).select(*LOANS.columns)


def fines(loans_df: DataFrame, num_loans: int, seed: int) -> DataFrame:
    """Generate fines for ``num_loans`` synthetic loans, numbered in loan order, with most marked as paid."""
    numbered_fines = number_rows_by_uniform_key(
        assess_fines(loans_df), FINES.key, LOANS.key, num_loans
    )
    return numbered_fines.withColumn(
        "paid", RandomColumnGenerator(LOANS.key, seed).chance("paid", PAID_RATE)
    ).select(*FINES.columns)
