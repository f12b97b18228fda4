"""Data quality tests on a small library with manually injected violations. All invalid values are fictional."""

import pytest

from shelfmark.quality import queries
from tests.libraries import (
    SMALL_LIBRARY,
    make_book,
    day,
    make_fine,
    make_loan,
    make_reader,
)
from tests.support import rows, write_tables

INVALID_ROWS = {
    "authors": [(2, None, "Безымянный", None, None)],
    "genres": [(9, "Роман")],
    "publishers": [(4, "Двойник", None), (None, "Без ключа", None)],
    "books": [
        make_book(20, "я" * 201),
        make_book(21, "я" * 200),
        make_book(22, "Сирота", author_id=77),
        make_book(23, "Эхо", genre_id=9),
    ],
    "readers": [make_reader(30, phone="9" * 21)],
    "loans": [
        make_loan(40, 1, 1, status="lost"),
        make_loan(41, 23, 1),
        make_loan(42, 1, 30, status="Active"),
    ],
    "fines": [make_fine(50, 41, "10"), make_fine(51, 99, "10")],
}


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("faulty"),
        **{name: SMALL_LIBRARY[name] + INVALID_ROWS[name] for name in SMALL_LIBRARY}
    )


def test_integrity_check_counts_only_direct_violations(spark, faulty):
    violation_counts = dict(
        rows(
            queries.check_library_integrity(spark, faulty).select(
                "table_name", "violations"
            )
        )
    )
    assert violation_counts == {
        "authors": 1,
        "genres": 1,
        "publishers": 3,
        "books": 2,
        "readers": 1,
        "loans": 2,
        "fines": 1,
    }


def test_fine_equals_days_late_times_daily_rate(spark, village):
    assert sorted(rows(queries.assess_fines(spark, village, per_day=3))) == [
        (1, 3, day("2025-01-25")),
        (3, 6, day("2025-01-31")),
        (5, 6, day("2025-01-21")),
        (6, 36, day("2025-03-27")),
        (10, 9, day("2025-03-27")),
    ]
