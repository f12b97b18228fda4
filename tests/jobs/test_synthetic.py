from datetime import date

import pandas as pd
import pytest

from shelfmark import Store, read_library
from shelfmark.model import STORED_TABLES
from shelfmark.quality import fields
from shelfmark.synthetic import jobs
from tests.support import collect_multiset, rows

SIZES = {
    "authors": 20,
    "genres": 25,
    "publishers": 10,
    "books": 300,
    "readers": 2500,
    "loans": 22_500,
}


@pytest.fixture(scope="module")
def seeded(spark, empty, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("seeded"))
    return store, jobs.seed_test_library(spark, empty, store, SIZES)


def test_seeded_store_has_requested_row_counts_and_no_violations(seeded):
    summary = {row[0]: row[1:] for row in rows(seeded[1])}
    sizes = {**SIZES, "fines": summary["fines"][0]}
    assert summary == {name: (size, 1, size, 0) for name, size in sizes.items()}
    assert sizes["fines"] == pytest.approx(0.35 * SIZES["loans"], abs=450)


def test_loans_and_fines_match_expected_distributions(spark, village):
    loans = jobs.synth_loans_and_fines(spark, village, size=40_000).toPandas()
    assert sorted(loans.loan_id) == list(range(1, 40_001))
    assert (loans.loan_date.min(), loans.loan_date.max()) == (
        date(2024, 1, 1),
        date(2025, 12, 31),
    )
    delay_counts = (
        pd.to_datetime(loans.return_date) - pd.to_datetime(loans.due_date)
    ).dt.days.value_counts()
    assert dict(delay_counts) == pytest.approx(
        {**dict.fromkeys([-3, -1, 1, 2, 5, 10], 3500), 0: 7000}, abs=300
    )
    fined_loans = loans.dropna(subset="fine_id").sort_values("loan_id")
    assert list(fined_loans.fine_id) == list(range(1, len(fined_loans) + 1))
    assert fined_loans.paid.mean() == pytest.approx(0.8, abs=0.02)


def test_same_seed_produces_same_tables_regardless_of_partitioning(
    spark, split_spark, empty, seeded, store
):
    jobs.seed_test_library(split_spark, empty, store, SIZES)
    for table in STORED_TABLES:
        assert collect_multiset(
            Store(spark, store).read(table.name)
        ) == collect_multiset(Store(spark, seeded[0]).read(table.name))


def test_rerun_is_noop_and_different_seed_is_rejected(spark, empty, seeded):
    jobs.seed_test_library(spark, empty, seeded[0], SIZES)
    assert Store(spark, seeded[0]).version == 1
    with pytest.raises(ValueError, match="empty store"):
        jobs.seed_test_library(spark, empty, seeded[0], SIZES, seed=7)


def test_sizes_default_to_source_row_counts(spark, village, empty):
    assert sorted(
        row.reader_id for row in jobs.synth_dimensions(spark, village).collect()
    ) == [1, 2, 3, 4, 5, 6]
    assert {row[1:] for row in rows(jobs.seed_test_library(spark, empty))} == {
        (0, None, None, 0)
    }


def test_generates_no_loans_without_books(spark, empty):
    assert jobs.synth_loans_and_fines(spark, empty, size=10).isEmpty()


def test_every_incoming_loan_is_assigned_an_existing_book_id(spark, awkward):
    lib = read_library(spark, awkward)
    sampled_df = jobs.sample_foreign_keys(spark, awkward)
    assert collect_multiset(
        sampled_df.join(lib.books, "book_id").select("line_id")
    ) == collect_multiset(lib.incoming_loans.select("line_id"))
