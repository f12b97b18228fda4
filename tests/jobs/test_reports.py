"""Tests for reports: hand-computed expected results, row order and query plans."""

from decimal import Decimal

import pytest

from shelfmark import read_library
from shelfmark.plans.publishing import refresh_dashboard
from shelfmark.reports import dashboard, demand, queries
from tests.libraries import SMALL_LIBRARY_DAY, make_book, make_loan
from tests.support import rows, write_tables

IVAN = "Иван Петров"
ANNA = "Анна Мария Ли"
OLEG = "Олег Сомов"
EXPECTED_RESULTS = {
    queries.top_books: [("Река", 8), ('Дом, "сад"', 2)],
    queries.genre_popularity: [("Роман", 6), ("Детектив", 4)],
    queries.top_readers: [
        (1, IVAN, 3),
        (2, IVAN, 2),
        (3, ANNA, 2),
        (5, OLEG, 2),
        (4, ANNA, 1),
    ],
    queries.top_readers_by_name: [(IVAN, 5), (ANNA, 3), (OLEG, 2)],
    queries.overdue_rate: [(5, 7, Decimal("71.43"))],
    queries.avg_days_held: [(16,)],
    queries.mean_days_held: [(16.7,)],
    queries.monthly_loans: [("2025-01", 5), ("2025-03", 3), ("2025-06", 2)],
    queries.monthly_running_total: [
        ("2025-01", 5, 5),
        ("2025-03", 3, 8),
        ("2025-06", 2, 10),
    ],
    queries.never_loaned_books: [("Тишина", None)],
    queries.unpaid_fines: [(ANNA, 120), (IVAN, 30), (ANNA, 20)],
    queries.unpaid_amount_by_name: [(ANNA, 140), (IVAN, 30)],
    queries.publisher_book_counts: [("Север", 2), ("Юг", 2)],
    queries.reliable_readers: [(5, OLEG, 1)],
    queries.avg_fine_by_genre: [
        ("Детектив", 75, 2),
        ("Роман", Decimal("16.666666"), 3),
    ],
    queries.return_punctuality: [
        (False, "Вовремя", 2, 28.6),
        (True, "Просрочено", 5, 71.4),
    ],
    queries.dashboard_kpis: [(10, 170)],
    queries.fine_totals: [(200, 170)],
}


@pytest.mark.parametrize("report", EXPECTED_RESULTS)
def test_report_returns_expected_rows_in_order(spark, village, report):
    assert rows(report(spark, village)) == EXPECTED_RESULTS[report]


def test_tied_readers_share_a_monthly_rank(spark, village):
    ranks = [
        (row.loan_month[5:], row.rank_in_month)
        for row in queries.monthly_reader_rank(spark, village).collect()
    ]
    assert ranks == [
        ("01", 1),
        ("01", 1),
        ("01", 3),
        *[("03", 1)] * 3,
        *[("06", 1)] * 2,
    ]


def test_tenure_segments_change_on_the_boundary_day(spark, village):
    segments = rows(queries.reader_tenure_segments(spark, village, SMALL_LIBRARY_DAY))
    assert segments == [
        ("1-2 года", 2),
        ("6-12 мес", 2),
        ("более 2 лет", 1),
        ("до 6 мес", 1),
    ]


def test_report_rounds_half_up_and_dashboard_rounds_half_even(spark, tmp_path):
    on_time_loans = [
        make_loan(key, 1, 1, "2025-01-01", "2025-01-15") for key in range(31)
    ]
    source = write_tables(
        tmp_path,
        loans=[*on_time_loans, make_loan(99, 1, 1, "2025-01-01", "2025-01-23")],
    )
    assert rows(queries.overdue_rate(spark, source)) == [(1, 32, Decimal("3.13"))]
    assert rows(queries.overdue_pct(spark, source)) == [(3.12,)]
    assert rows(queries.mean_days_held(spark, source)) == [(14.2,)]


def test_purchase_plan_adds_copies_only_for_sustained_demand(spark, tmp_path):
    copies_by_book = {1: 1, 2: 1, 3: 0, 4: 0, 5: 4}
    nineteen_days = ("2025-03-01", "2025-03-20")
    eighteen_days = ("2025-03-01", "2025-03-19")
    loan_periods = (
        [(1, *nineteen_days)] * 3 + [(2, *eighteen_days)] * 3 + [(3, *eighteen_days)]
    )
    books = [
        make_book(key, "Книга", copies=copies) for key, copies in copies_by_book.items()
    ]
    source = write_tables(
        tmp_path,
        books=books,
        loans=[
            make_loan(loan_id, book_id, 1, *dates)
            for loan_id, (book_id, *dates) in enumerate(loan_periods)
        ],
    )
    assert dict(
        rows(queries.purchase_plan(spark, source).select("book_id", "change"))
    ) == {1: 2, 3: 1, 5: -3}


def test_return_curve_treats_open_loans_as_right_censored(spark, village):
    crime_df = (
        queries.return_curve(spark, village, SMALL_LIBRARY_DAY)
        .where("genre_name = 'Детектив'")
        .drop("genre_name")
    )
    assert sorted(rows(crime_df)) == [
        (17, 3, 1, pytest.approx(2 / 3)),
        (26, 2, 1, pytest.approx(1 / 3)),
    ]


def test_dashboard_metrics_for_single_genre(spark, village):
    crime_df = (
        refresh_dashboard(spark, village)
        .where("genre_filter = 'Детектив'")
        .drop("genre_filter")
    )
    assert sorted(rows(crime_df)) == [
        ("genre_popularity", "Детектив", 4),
        ("kpi", "total_loans", 4),
        ("kpi", "unpaid_amount", 120),
        ("monthly_loans", "2025-01", 1),
        ("monthly_loans", "2025-03", 2),
        ("monthly_loans", "2025-06", 1),
        ("top_books", "Река", 4),
        ("top_readers", ANNA, 2),
        ("top_readers", IVAN, 2),
    ]


def test_reports_run_on_genre_filtered_library(spark, village):
    novels = dashboard.filter_to_genres(
        read_library(spark, village), ["Роман", "роман"]
    )
    assert rows(dashboard.dashboard_kpis(novels)) == [(6, 50)]
    assert rows(demand.top_books(novels)) == [("Река", 4), ('Дом, "сад"', 2)]


def test_genre_filtered_library_can_be_queried_in_sql(spark, village):
    dashboard.filter_to_genres(
        read_library(spark, village), ["Детектив"]
    ).register_views("crime_")
    assert rows(
        spark.sql(
            "SELECT sum(amount) FROM crime_fines JOIN crime_loans USING (loan_id)"
        )
    ) == [(150,)]


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "report", [*EXPECTED_RESULTS, queries.reader_summary, queries.genre_monthly_trend]
)
def test_plans_avoid_python_udfs_cartesian_joins_and_forced_broadcasts(
    shuffling_spark, village, report, plan
):
    plan_text = plan(report(shuffling_spark, village))
    assert not [
        node for node in ("Python", "Cartesian", "Broadcast") if node in plan_text
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, village, plan):
    assert "EqualTo(status,returned)" in plan(queries.overdue_rate(spark, village))
    assert "Not(EqualTo(paid,true))" in plan(queries.unpaid_fines(spark, village))
    top_books_plan = plan(queries.top_books(spark, village))
    assert (
        "ReadSchema: struct<book_id:bigint>" in top_books_plan
        and "TakeOrderedAndProject" in top_books_plan
    )
