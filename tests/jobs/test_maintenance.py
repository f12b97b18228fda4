"""Tests for jobs that modify a store: quarantining, crash recovery and idempotency."""

from datetime import date
from pathlib import Path

import pytest

from shelfmark import Store
from shelfmark.plans import (
    corrections,
    creation,
    desk,
    fining,
    importing,
    loading,
    periods,
    publishing,
    repairs,
)
from tests.libraries import SMALL_LIBRARY, make_event, make_fine, make_loan
from tests.support import (
    Stopped,
    assert_matches_expected_sql,
    collect_multiset,
    rows,
    stopping_at_commit,
    write_tables,
)


def table(spark, store, name):
    return Store(spark, store).read(name)


def run_with_restarts(job, spark, source, store):
    """Simulate a crash after each commit and restart the job until it completes."""
    for _ in range(20):
        try:
            with stopping_at_commit(1, after=True):
                return job(spark, source, store)
        except Stopped:
            continue
    pytest.fail("The restarts make no progress.")


@pytest.mark.parametrize(
    "job",
    [
        creation.create_library_store,
        importing.import_library,
        loading.load_incoming_batch,
        periods.refresh_monthly_totals,
        periods.close_period,
    ],
)
def test_job_recovers_from_crash_after_each_commit(spark, awkward, store, job):
    assert_matches_expected_sql(
        run_with_restarts(job, spark, awkward, store).toArrow(), job.__name__, awkward
    )


def test_load_crash_before_commit_leaves_tables_unchanged(spark, awkward, store):
    with pytest.raises(Stopped), stopping_at_commit(2):
        loading.load_loans_and_fines(spark, awkward, store)
    assert (
        table(spark, store, "loans").count(),
        table(spark, store, "fines").count(),
    ) == (636, 200)
    loaded = loading.load_loans_and_fines(spark, awkward, store).toArrow()
    assert_matches_expected_sql(loaded, "load_loans_and_fines", awkward)
    assert table(spark, store, "loans").count() == 636 + loaded.num_rows


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (corrections.upsert_books, ["books", "quarantined_incoming_books"]),
        (desk.merge_desk_loans, ["loans", desk.QUARANTINED_LOAN_EVENTS]),
        (desk.merge_fine_payments, ["fines", desk.QUARANTINED_PAYMENTS]),
    ],
)
def test_merge_is_idempotent(spark, awkward, store, job, changed):
    job(spark, awkward, store)
    first_run = [collect_multiset(table(spark, store, name)) for name in changed]
    job(spark, awkward, store)
    assert (
        all(first_run)
        and [collect_multiset(table(spark, store, name)) for name in changed]
        == first_run
    )


@pytest.mark.parametrize("job", [desk.refresh_loan_status, fining.assess_missing_fines])
def test_second_run_is_noop(spark, awkward, store, job):
    assert not job(spark, awkward, store).isEmpty()
    version = Store(spark, store).version
    assert job(spark, awkward, store).isEmpty()
    assert Store(spark, store).version == version


def test_rejected_row_is_quarantined_with_all_reasons(spark, village, store, tmp_path):
    # The second record is intentionally invalid.
    records = [
        (1, None, "Мост", 1, 1, 1, "", "", ""),
        (2, None, "", 1, 77, 1, "1999 г.", "9" * 21, "2147483648"),
    ]
    loaded_df = loading.load_books(
        spark, village, store, write_tables(tmp_path / "batch", incoming_books=records)
    )
    assert rows(loaded_df) == [(5, 1, "Мост", 1, 1, 1, None, None, 1)]
    assert rows(
        table(spark, store, "quarantined_incoming_books").select("line_id", "reason")
    ) == [
        (
            2,
            "title:not_null genre_id:foreign_key publish_year:format isbn:length total_copies:range",
        )
    ]


def test_surrogate_keys_continue_across_batches(spark, village, store, tmp_path):
    for expected_key, name in ((7, "Ада"), (8, "Яна"), (7, "Ада")):
        batch = write_tables(
            tmp_path / name, incoming_readers=[(1, None, name, "Ли", "", "", "")]
        )
        assert rows(
            loading.load_readers(spark, village, store, batch).select("reader_id")
        ) == [(expected_key,)]
    assert table(spark, store, "readers").count() == 8


def test_replayed_correction_does_not_overwrite_newer_one(
    spark, village, store, tmp_path
):
    for name in ("Ада", "Яна", "Ада"):
        batch = write_tables(
            tmp_path / name, incoming_readers=[(1, 6, name, "Юдина", "", "", "")]
        )
        merged_df = corrections.upsert_readers(spark, village, store, batch)
    assert rows(merged_df.where("reader_id = 6")) == [
        (6, "Яна", "Юдина", None, None, date(2023, 7, 1), "unchanged")
    ]


def test_return_is_quarantined_until_checkout_arrives(spark, village, store, tmp_path):
    return_batch = write_tables(
        tmp_path / "early",
        desk_events=[make_event(1, "return", "2026-01-20", loan_id=50)],
    )
    desk.merge_desk_loans(spark, village, store, return_batch)
    assert rows(table(spark, store, desk.QUARANTINED_LOAN_EVENTS).select("reason")) == [
        ("loan_id:foreign_key",)
    ]

    checkout_batch = write_tables(
        tmp_path / "late",
        desk_events=[make_event(2, "checkout", "2026-01-02", 50, 1, 6)],
    )
    merged_df = desk.merge_desk_loans(spark, village, store, checkout_batch).where(
        "loan_id = 50"
    )
    assert rows(merged_df) == [
        (50, 1, 6, date(2026, 1, 2), date(2026, 1, 16), date(2026, 1, 20), "returned")
    ]
    assert table(spark, store, desk.QUARANTINED_LOAN_EVENTS).isEmpty()


def test_rejections_cascade_and_tables_are_registered_as_views(spark, store, tmp_path):
    source = write_tables(
        tmp_path / "extracts",
        **{**SMALL_LIBRARY, "genres": SMALL_LIBRARY["genres"][:1]},
    )
    creation.create_library_store(spark, source, store, view_prefix="cascade_")
    assert rows(spark.sql("SELECT loan_id FROM cascade_loans ORDER BY 1")) == [
        (1,),
        (2,),
        (3,),
        (5,),
        (7,),
        (8,),
    ]
    assert rows(
        spark.sql("SELECT fine_id FROM cascade_quarantined_fines ORDER BY 1")
    ) == [(4,), (5,)]


def test_create_store_rejects_populated_store(spark, village, store):
    desk.refresh_loan_status(spark, village, store)
    with pytest.raises(ValueError, match="already holds"):
        creation.create_library_store(spark, village, store)


def test_reports_are_replaced_atomically(spark, village, empty, store):
    publishing.run_report_suite(spark, village, store)
    with pytest.raises(Stopped), stopping_at_commit(1):
        publishing.run_report_suite(spark, empty, store)
    assert table(spark, store, "top_books").count() == 2
    publishing.run_report_suite(spark, empty, store)
    assert (
        len(Store(spark, store).tables) == 14
        and table(spark, store, "top_books").isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "extract"), [(publishing.refresh_dashboard, "dashboard_loans")]
)
def test_direct_csv_read_of_extract_returns_only_latest_run(
    spark, awkward, village, store, job, extract
):
    for source in (awkward, village):
        job(spark, source, store)
    extract_df = spark.read.csv(
        f"{store}/{extract}", header=True, recursiveFileLookup=True
    )
    assert sorted(int(row.loan_id) for row in extract_df.collect()) == list(
        range(1, 11)
    )


@pytest.mark.parametrize("job", [desk.merge_fine_payments, periods.close_period])
def test_payment_settles_fine_regardless_of_arrival_order(
    spark, village, tmp_path, job
):
    fine_batch = write_tables(tmp_path / "batch", incoming_fines=[(1, 2, "55", "", "")])
    event_log = write_tables(
        tmp_path / "log",
        desk_events=[make_event(1, "payment", "2026-01-05", fine_id=6)],
    )
    payment_first_store = str(tmp_path / "early")
    fine_first_store = str(tmp_path / "late")
    job(
        spark,
        village,
        payment_first_store,
        event_log,
        *([date(2026, 1, 31)] if job is periods.close_period else []),
    )
    assert table(spark, payment_first_store, desk.QUARANTINED_PAYMENTS).count() == 1
    for store in (payment_first_store, fine_first_store):
        loading.load_incoming_batch(spark, village, store, fine_batch)
        job(spark, village, store, event_log)
        assert rows(
            table(spark, store, "fines").where("fine_id = 6").select("amount", "paid")
        ) == [(55, True)]
        assert table(spark, store, desk.QUARANTINED_PAYMENTS).isEmpty()
    assert collect_multiset(
        table(spark, payment_first_store, "fines")
    ) == collect_multiset(table(spark, fine_first_store, "fines"))


@pytest.mark.parametrize(
    "order",
    ["load a, load b, count a, count b", "count a, load a, load b, count b, count a"],
)
def test_monthly_totals_match_full_recompute_regardless_of_load_order(
    spark, village, store, tmp_path, order
):
    batches = {
        name: write_tables(
            tmp_path / name,
            incoming_loans=[
                (1, 1, 1, loan_date, None, ""),
                (2, 1, 99, loan_date, None, ""),
            ],
        )
        for name, loan_date in (("a", "2025-01-20"), ("b", "2025-07-01"))
    }
    jobs = {
        "load": loading.load_loans_and_fines,
        "count": periods.refresh_monthly_totals,
    }
    for job_name, batch_name in map(str.split, order.split(", ")):
        totals_df = jobs[job_name](spark, village, store, batches[batch_name])
    expected = [
        ("2025-01", 6, 6),
        ("2025-03", 3, 9),
        ("2025-06", 2, 11),
        ("2025-07", 1, 12),
    ]
    assert (
        sorted(rows(totals_df.drop("added"))) == expected
        and table(spark, store, "loans").count() == 12
    )


def test_import_appends_new_authors_and_matches_genres_by_name(
    spark, village, store, tmp_path
):
    branch_tables = {
        "authors": [(70, "Лев", "Новый", None, None)],
        "genres": [(8, "Сказка"), (9, "Поэзия")],
        "publishers": [(60, "Восток", None)],
        "books": [
            (50, "Снег", 70, 9, 60, None, None, 1),
            (51, "Без автора", 71, 8, 60, None, None, 1),
        ],
    }
    creation.create_library_store(spark, village, store)
    with pytest.raises(ValueError, match="batch number"):
        importing.import_library(spark, village, store)
    for _ in range(2):
        result_df = importing.import_library(
            spark, write_tables(tmp_path / "branch", **branch_tables), store, 7
        )
    assert sorted(
        rows(result_df.select("table_name", "source_id", "action", "new_id"))
    ) == [
        ("authors", 70, "appended", 2),
        ("books", 50, "appended", 5),
        ("books", 51, "rejected", None),
        ("genres", 8, "appended", 4),
        ("genres", 9, "matched", 3),
        ("publishers", 60, "appended", 5),
    ]
    assert sorted(rows(table(spark, store, "books"))) == [
        *SMALL_LIBRARY["books"],
        (5, "Снег", 2, 3, 5, None, None, 1),
    ]
    assert rows(table(spark, store, "quarantined_imported_books").select("reason")) == [
        ("author_id:foreign_key",)
    ]


def test_deduplication_does_not_orphan_or_reopen_fines(spark, store, tmp_path):
    loans = [make_loan(1, 1, 1), make_loan(2, 1, 1), make_loan(3, 1, 2)]
    fines = [
        make_fine(1, 1, "10"),
        make_fine(2, 2, "10", paid=True),
        make_fine(3, 2, "25"),
        make_fine(4, 9, "5"),
        make_fine(5, 9, "5"),
    ]
    source = write_tables(tmp_path / "doubled", loans=loans, fines=fines)
    with pytest.raises(Stopped), stopping_at_commit(2):
        repairs.remove_double_entries(spark, source, store)
    assert [table(spark, store, name).count() for name in ("loans", "fines")] == [3, 5]

    result_df = repairs.remove_double_entries(spark, source, store)
    assert sorted(rows(result_df)) == [(1, 1, 1, 2, 35, 25), (3, 0, 0, 0, 0, 0)]
    expected_fines = [
        make_fine(1, 1, "10", paid=True),
        make_fine(3, 1, "25"),
        make_fine(4, 9, "5"),
    ]
    assert sorted(rows(table(spark, store, "fines"))) == expected_fines
    assert sorted(
        rows(table(spark, store, "removed_fines").select("fine_id", "kept_id"))
    ) == [(2, 1), (5, 4)]
    version = Store(spark, store).version
    repairs.remove_double_entries(spark, source, store)
    assert Store(spark, store).version == version
