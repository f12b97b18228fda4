"""Tests for shuffles in jobs that scan all loans when the tables are too large to broadcast."""

from unittest import mock

from shelfmark import read_library
from shelfmark.mining import affinity
from shelfmark.operators import frames, overlaps
from shelfmark.plans import publishing
from shelfmark.reports import queries
from shelfmark.sources.store import Store
from tests.support import assert_matches_expected_sql, rows, get_shuffles


def get_shuffles_with_column(column, df):
    """Return the columns of each shuffle that includes ``column``."""
    return [columns for _, columns in get_shuffles(df) if column in columns]


def test_reader_summary_shuffle_partitions_scale_with_row_count(
    spark, awkward, monkeypatch
):
    min_partitions = 2 * spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr(
        frames,
        "TASK_ROWS",
        read_library(spark, awkward).loans.count() // min_partitions,
    )
    summary_df = queries.reader_summary(spark, awkward)
    exchanges = [
        exchange
        for exchange, columns in get_shuffles(summary_df)
        if columns & {"book_id", "genre_id"}
    ]
    assert (
        exchanges
        and min(exchange.outputPartitioning().numPartitions() for exchange in exchanges)
        >= min_partitions
    )
    assert_matches_expected_sql(summary_df.toArrow(), "reader_summary", awkward)


def test_loans_are_not_repartitioned_before_shuffle_join(
    split_spark, awkward, monkeypatch
):
    monkeypatch.setattr(frames, "WORTH_SPREADING_BYTES", 0)
    assert (
        len(
            get_shuffles_with_column(
                "due_date",
                publishing._denormalize_loans(read_library(split_spark, awkward)),
            )
        )
        == 1
    )


def test_cube_does_not_shuffle_full_loan_rows_or_per_word_subtotals(
    split_spark, awkward
):
    cube_df = queries.genre_month_cube(split_spark, awkward)
    word_shuffle_plans = [
        exchange.toString()
        for exchange, columns in get_shuffles(cube_df)
        if "word" in columns
    ]
    assert word_shuffle_plans and not any(
        "Expand" in plan or "inline" in plan for plan in word_shuffle_plans
    )
    assert not get_shuffles_with_column("due_date", cube_df)


def test_large_upsert_shuffles_unchanged_rows_once(shuffling_spark, store):
    with Store(shuffling_spark, store).transaction() as tx:
        tx.replace("items", shuffling_spark.range(6).selectExpr("id", "'old' AS state"))
        with mock.patch.object(tx, "_write", wraps=tx._write) as write_spy:
            tx.upsert(
                "items",
                shuffling_spark.range(4, 8).selectExpr("id", "'new' AS state"),
                ["id"],
            )
        assert len(get_shuffles_with_column("state", write_spy.call_args.args[1])) == 1
        assert sorted(rows(tx.read("items"))) == [
            (key, "old" if key < 4 else "new") for key in range(8)
        ]


def test_co_borrowed_books_ranking_partitions_scale_with_row_count(
    split_spark, awkward, monkeypatch
):
    lib = read_library(split_spark, awkward)
    min_partitions = split_spark.sparkContext.defaultParallelism + 3
    partition_counts = []
    original_top_per_group = overlaps.top_per_group

    def top_per_group_spy(pairs_df, *args):
        top_df = original_top_per_group(pairs_df, *args)
        if "similarity" in pairs_df.columns:
            partition_counts.append(
                get_shuffles(top_df)[0][0].outputPartitioning().numPartitions()
            )
        return top_df

    monkeypatch.setattr(frames, "TASK_ROWS", lib.loans.count() // min_partitions)
    monkeypatch.setattr(overlaps, "top_per_group", top_per_group_spy)
    assert_matches_expected_sql(
        affinity.co_borrowed_books(lib).toArrow(), "co_borrowed_books", awkward
    )
    assert partition_counts and min(partition_counts) >= min_partitions
    assert split_spark.conf.get("spark.sql.shuffle.partitions") == "4"
