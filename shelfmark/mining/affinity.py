"""Book and reader similarity based on borrowing history. All loans are included, regardless of status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lead, struct

from shelfmark.model import Library
from shelfmark.operators.frames import bounded_tasks, settled, union_by_name
from shelfmark.operators.graphs import page_rank
from shelfmark.operators.joins import HotKeyDetector
from shelfmark.operators.numbering import with_next_row
from shelfmark.operators.overlaps import OverlapSearch

# Overlaps with fewer shared readers or books than this are treated as noise.
MIN_SHARED = 3
DAMPING = 0.85


def co_borrowed_books(
    lib: Library, n: int = 10, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Return the top ``n`` related books for each book, ranked by the similarity of their reader sets."""
    book_readers = lib.loans.select("book_id", "reader_id").toDF("set_id", "member")
    with bounded_tasks(book_readers):
        neighbours = settled(OverlapSearch(min_shared).nearest)(book_readers, n)
    return neighbours.toDF(
        "book_id", "other_book_id", "shared_readers", "similarity", "position"
    )


def similar_readers(
    lib: Library, min_similarity: float = 0.2, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Return all reader pairs whose sets of borrowed books have a Jaccard similarity of at least ``min_similarity``."""
    reader_books = lib.loans.select("reader_id", "book_id").toDF("set_id", "member")
    with bounded_tasks(reader_books):
        pairs = settled(OverlapSearch(min_shared, min_similarity).pairs)(reader_books)
    return pairs.toDF("reader_id", "other_reader_id", "shared_books", "similarity")


def borrowing_paths(lib: Library) -> DataFrame:
    """Count how many ``times`` a reader's loan of ``book_id`` was followed by a different ``next_book_id``.

    A window orders each reader's loans. Only hot keys, which would skew a task, use the costlier ``with_next_row``.
    """
    sort_cols = ["reader_id", "loan_date", "loan_id"]
    loans = lib.loans.select(*sort_cols, "book_id")
    is_hot = HotKeyDetector(lib.loans, "reader_id").is_hot("reader_id")
    lead_cols = ["reader_id", "book_id"]
    next_loan = lead(struct(*lead_cols)).over(
        Window.partitionBy("reader_id").orderBy("loan_date", "loan_id")
    )
    return (
        union_by_name(
            [
                loans.where(~is_hot).withColumn("next", next_loan),
                with_next_row(loans.where(is_hot), sort_cols, lead_cols),
            ]
        )
        .where(
            (col("next.reader_id") == col("reader_id"))
            & (col("next.book_id") != col("book_id"))
        )
        .groupBy("book_id", col("next.book_id").alias("next_book_id"))
        .agg(count("*").alias("times"))
    )


def book_influence_rank(lib: Library, iterations: int = 20) -> DataFrame:
    """Compute each book's PageRank in the borrowing transition graph. Scores sum to 1."""
    edges = borrowing_paths(lib).toDF("node", "target", "weight")
    return page_rank(edges, iterations, DAMPING).toDF("book_id", "score")
