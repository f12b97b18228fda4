"""Book recommendations based on popularity within peer groups.

Each reader belongs to three peer groups: all readers, readers with the same favourite genre, and readers who
also share an anchor book (the most widely read book they borrowed in that genre). Each group ranks the books
its members borrowed, across all genres. A reader's candidates are the top unread books in each ranking.
The scan depth of a ranking is bounded by the size of the reader's history, so the cost scales with the
number of loans rather than with the cross product of readers and books.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    least,
    lit,
    log,
    sequence,
    sort_array,
    struct,
)

from shelfmark.defaults import QUARTER_CUTOFF
from shelfmark.learning.evaluation import BASELINE, MODEL, report_metrics
from shelfmark.operators.frames import (
    materialize,
    partition_count_by_size,
    union_by_name,
    partition_count_by_rows,
    temporary_tables,
)
from shelfmark.operators.joins import HotKeyDetector, lookup_join
from shelfmark.operators.numbering import number_rows
from shelfmark.operators.ranking import top_per_group
from shelfmark.reports.relations import books_read
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Snapshot, Store, Transaction

GROUPS, RANKINGS = "peer_groups", "peer_rankings"
GLOBAL_GROUP = "all"

# Smoothing prior added to each group's total reads, which shrinks the scores of small groups.
PRIOR_READS = 1000

# Histories of up to this many books are collected into a single array.
SHORT_HISTORY = 500

# Long ranking scans are split into chunks of this many positions so that tasks can process them in parallel.
STRETCH = 10_000


def peer_groups(history: DataFrame) -> DataFrame:
    """Return three rows per reader, one per ``group``, with the reader's book count in ``had``.

    Books are weighted by genre rarity; otherwise the largest genre would be every reader's favourite.
    """
    reader_counts = history.groupBy("book_id").agg(count("*").alias("audience"))
    genre_weights = materialize(
        history.groupBy("genre_id").agg(
            log(history.count() / count("*")).alias("rarity")
        )
    )
    reader_genre_stats = (
        lookup_join(history, reader_counts, "book_id", spread_by="reader_id")
        .groupBy("reader_id", "genre_id")
        .agg(
            count("*").alias("had"),
            F.max(struct("audience", "book_id")).alias("anchor"),
        )
    )
    top_genre = F.max(struct(col("had") * col("rarity"), "anchor", "genre_id"))
    group_keys = array(
        lit(GLOBAL_GROUP),
        concat(lit("genre "), top_genre["genre_id"]),
        concat(lit("book "), top_genre["anchor"]["book_id"]),
    )
    return (
        lookup_join(
            reader_genre_stats, genre_weights, "genre_id", spread_by="reader_id"
        )
        .groupBy("reader_id")
        .agg(F.sum("had").alias("had"), group_keys.alias("groups"))
        .select("reader_id", "had", explode("groups").alias("group"))
    )


def fit_rankings(tx: Transaction, history: DataFrame) -> None:
    """Save the peer groups and their rankings. Each ranking occupies a contiguous range of global ``place`` numbers.

    A book with only one reader in a group carries no signal, so only the global ranking includes such books.
    """
    groups = tx.replace(GROUPS, peer_groups(history))
    reader_counts = (
        lookup_join(history, groups, "reader_id", spread_by="book_id")
        .groupBy("group", "book_id")
        .agg(count("*").alias("readers"))
        .where((col("readers") > 1) | (col("group") == GLOBAL_GROUP))
    )
    tx.replace(
        RANKINGS,
        number_rows(reader_counts, "place", ["group", desc("readers"), "book_id"]),
    )


def _unread_books_for_short_histories(
    groups: DataFrame,
    rankings: DataFrame,
    group_stats: DataFrame,
    history: DataFrame,
    n: int,
) -> DataFrame:
    """Subtract each reader's history array from the top of the ranking, exploding only the remaining books."""
    top_books = (
        top_per_group(rankings, ["group"], ["place"], SHORT_HISTORY + n)
        .groupBy("group")
        .agg(
            sort_array(collect_list(struct("place", "book_id", "readers"))).alias(
                "head"
            )
        )
        .join(group_stats, "group")
        .select("group", "reads", col("head.book_id").alias("ranked"), "head.readers")
    )
    histories = history.groupBy("reader_id").agg(collect_list("book_id").alias("books"))
    readers = groups.join(histories, "reader_id", "left")
    return (
        lookup_join(
            readers,
            materialize(top_books),
            "group",
            spread_by="reader_id",
            hot=HotKeyDetector(groups, "group"),
        )
        .withColumns(
            {
                name: F.slice(name, 1, (col("had") + n).cast("int"))
                for name in ("ranked", "readers")
            }
        )
        .withColumn(
            "book_id",
            explode(F.slice(array_except("ranked", coalesce("books", array())), 1, n)),
        )
        .withColumn(
            "readers",
            element_at("readers", array_position("ranked", col("book_id")).cast("int")),
        )
    )


def _new_after_long_history(
    groups: DataFrame,
    rankings: DataFrame,
    group_stats: DataFrame,
    history: DataFrame,
    n: int,
) -> DataFrame:
    """Find unread books by anti-joining exploded ranking positions, so one reader's work can span many tasks."""
    candidate_ranks = (
        lookup_join(groups, group_stats, "group", spread_by="reader_id")
        .withColumn("last", least("last", col("first") + col("had") + (n - 1)))
        .withColumn("first", explode(sequence("first", "last", lit(STRETCH))))
        .repartition(partition_count_by_size(history), "reader_id", "first")
        .withColumn(
            "place",
            explode(sequence("first", least("last", col("first") + (STRETCH - 1)))),
        )
    )
    history_with_groups = lookup_join(history, groups, "reader_id", spread_by="book_id")
    read_ranks = lookup_join(
        history_with_groups, rankings, ["group", "book_id"], spread_by="reader_id"
    )
    unread_ranks = candidate_ranks.join(read_ranks, ["reader_id", "place"], "left_anti")
    top_unread = top_per_group(
        unread_ranks, ["reader_id", "group"], ["place"], n
    ).select("reader_id", "place", "reads")
    return lookup_join(
        materialize(top_unread), rankings, "place", spread_by="reader_id"
    )


def get_top_unread_books(snapshot: Snapshot, history: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` books per reader and group that are not in the reader's history.

    These always fall within the first ``n + had`` positions. ``score`` is the book's smoothed share of group reads.
    """
    groups = snapshot.read(GROUPS)
    rankings = snapshot.read(RANKINGS)
    is_long = col("had") > SHORT_HISTORY
    group_stats = materialize(
        union_by_name([rankings, groups])
        .groupBy("group")
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.sum("had").alias("reads"),
        )
    )
    heavy_readers = materialize(groups.where(is_long))
    hot_keys = HotKeyDetector(history, "reader_id")
    short_histories, long_histories = (
        lookup_join(
            history.select("reader_id", "book_id"),
            heavy_readers,
            "reader_id",
            how,
            spread_by="book_id",
            hot=hot_keys,
        )
        for how in ("left_anti", "left_semi")
    )
    short_histories = short_histories.repartition(
        partition_count_by_rows(history), "reader_id"
    )
    candidate_dfs = [
        _unread_books_for_short_histories(
            groups.where(~is_long), rankings, group_stats, short_histories, n
        )
    ]
    if not heavy_readers.isEmpty():
        candidate_dfs.append(
            _new_after_long_history(
                heavy_readers, rankings, group_stats, materialize(long_histories), n
            )
        )
    score = ((col("readers") - 1) / (col("reads") + PRIOR_READS)).alias("score")
    return materialize(
        union_by_name(
            df.select("reader_id", "group", "book_id", score) for df in candidate_dfs
        )
    )


def rank_suggestions(candidates: DataFrame, n: int) -> DataFrame:
    """Return each reader's top ``n`` candidates, using each book's maximum score across the reader's groups."""
    scored = (
        candidates.repartition("reader_id")
        .groupBy("reader_id", "book_id")
        .agg(F.max("score").alias("score"))
    )
    top_candidates = top_per_group(scored, ["reader_id"], [desc("score"), "book_id"], n)
    return top_candidates.select("reader_id", "position", "book_id", "score")


def count_hits(
    suggestions: dict[str, DataFrame], holdout_loans: DataFrame
) -> DataFrame:
    """Count each predictor's suggestions and hits (suggested books that the reader later borrowed)."""
    join_keys = ["reader_id", "book_id"]
    return (
        union_by_name(
            df.select(*join_keys, lit(name).alias("predictor"))
            for name, df in suggestions.items()
        )
        .join(
            holdout_loans.select(*join_keys, lit(True).alias("hit")).distinct(),
            join_keys,
            "left",
        )
        .groupBy("predictor")
        .agg(count("*").alias("suggestions"), count("hit").alias("hits"))
    )


@temporary_tables()
def recommend_books(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = QUARTER_CUTOFF,
    n: int = 10,
) -> DataFrame:
    """Recommend ``n`` unread books to each reader with a loan before ``cutoff`` and write ``book_suggestions``.

    The baseline recommends the most popular books overall that the reader has not borrowed.
    """
    lib = read_library(spark, source)
    is_holdout = col("loan_date") >= lit(cutoff)
    history = materialize(
        books_read(lib.with_tables(loans=lib.loans.where(~is_holdout)))
    )
    with Store(spark, output).transaction() as tx:
        fit_rankings(tx, history)
        candidates = get_top_unread_books(tx, history, n)
        suggestions = tx.replace("book_suggestions", rank_suggestions(candidates, n))
        predictions = {
            MODEL: suggestions,
            BASELINE: candidates.where(col("group") == GLOBAL_GROUP),
        }
        report_metrics(
            tx, "book_suggestions", count_hits(predictions, lib.loans.where(is_holdout))
        )
    return suggestions
