"""Entry points for the mining jobs. Each takes a SparkSession and a ``source``: a directory of extracts or a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.defaults import SEED
from shelfmark.mining import affinity, communities, editions, households
from shelfmark.operators.frames import temporary_tables
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Store


def co_borrowed_books(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Return the top related books for each book, ranked by reader overlap."""
    return affinity.co_borrowed_books(read_library(spark, source), n)


def similar_readers(
    spark: SparkSession, source: str, min_similarity: float = 0.2
) -> DataFrame:
    """Return pairs of readers with similar borrowing histories."""
    return affinity.similar_readers(read_library(spark, source), min_similarity)


def book_influence_rank(
    spark: SparkSession, source: str, iterations: int = 20
) -> DataFrame:
    """Score books by PageRank over the transitions between each reader's consecutive loans."""
    return affinity.book_influence_rank(read_library(spark, source), iterations)


def linked_reader_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts into households by shared contact details, with each household's unpaid total."""
    return households.linked_reader_accounts(read_library(spark, source))


def match_catalogue_editions(spark: SparkSession, source: str) -> DataFrame:
    """Group catalogue entries into works, allowing for differences in spelling, volume or ISBN."""
    return editions.match_catalogue_editions(read_library(spark, source))


def work_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate copies and loans per work across all its editions."""
    return editions.work_popularity(read_library(spark, source))


@temporary_tables()
def reading_communities(
    spark: SparkSession, source: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Publish ``community_members`` and ``community_profiles`` for shelf planning, and return the members."""
    lib = read_library(spark, source)
    with Store(spark, output).transaction() as tx:
        members = tx.replace(
            "community_members", communities.reading_communities(lib, seed)
        )
        tx.replace("community_profiles", communities.community_profiles(lib, members))
    return members
