"""Tests that compare sketch estimates and samples with exact results."""

import math

import pytest

from shelfmark import Store
from shelfmark.reports import estimates, queries
from tests.support import fetch_duckdb_rows, rows

LIBRARIES = ["larger_sample", "awkward", "empty"]
MONTH_SQL = "strftime(loan_date, '%Y-%m')"


@pytest.mark.parametrize("library", LIBRARIES)
def test_approx_active_readers_are_within_five_percent(request, split_spark, library):
    source = request.getfixturevalue(library)
    exact_counts = fetch_duckdb_rows(
        source,
        f"""SELECT coalesce(genre_name, '*'), coalesce({MONTH_SQL}, '*'), count(*), count(DISTINCT reader_id)
            FROM loans JOIN books USING (book_id) JOIN genres USING (genre_id)
            GROUP BY CUBE (genre_name, {MONTH_SQL}) HAVING count(*) > 0""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in sorted(exact_counts)
    ]
    assert sorted(rows(queries.approx_active_readers(split_spark, source))) == expected


def test_stored_sketches_support_filtered_queries_without_reading_loans(
    spark, village, store
):
    queries.approx_active_readers(spark, village, store)
    sketches_since_march = (
        Store(spark, store).read("reader_sketches").where("month >= '2025-03-01'")
    )
    assert ("*", "*", 5, 4) in rows(estimates.active_readers(sketches_since_march))


@pytest.mark.parametrize(
    ("library", "share"),
    [*((name, 0.002) for name in LIBRARIES), ("larger_sample", 0.03)],
)
def test_approx_frequent_titles_includes_frequent_and_excludes_rare(
    request, split_spark, library, share
):
    source = request.getfixturevalue(library)
    exact_counts = fetch_duckdb_rows(
        source,
        f"""SELECT {MONTH_SQL} AS month, title, count(*), (sum(count(*)) OVER (PARTITION BY month))::BIGINT
            FROM loans JOIN books USING (book_id) GROUP BY month, title""",
    )
    approx_counts = {
        row[:2]: row[2:]
        for row in rows(queries.approx_frequent_titles(split_spark, source, share))
    }
    for month, title, loan_count, total in exact_counts:
        if (month, title) in approx_counts:
            assert loan_count >= share / 2 * total
            assert approx_counts.pop((month, title)) == (
                pytest.approx(loan_count, abs=share / 2 * total),
                total,
            )
        else:
            assert loan_count < share * total
    assert not approx_counts


@pytest.mark.parametrize("library", LIBRARIES)
def test_stratified_sample_preserves_every_genre_and_its_total_weight(
    request, spark, library
):
    source = request.getfixturevalue(library)
    genre_counts = fetch_duckdb_rows(
        source,
        "SELECT genre_id, count(*) FROM loans JOIN books USING (book_id) GROUP BY 1 ORDER BY 1",
    )
    sample_by_genre = (
        queries.sample_loans_by_genre(spark, source).toPandas().groupby("genre_id")
    )
    summary = sample_by_genre.agg({"loan_id": "nunique", "weight": "sum"}).itertuples(
        name=None
    )
    assert list(summary) == [
        (genre, math.ceil(count / 100), pytest.approx(count))
        for genre, count in genre_counts
    ]
