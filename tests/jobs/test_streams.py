"""Streams must end in the same tables whatever the order of arrival, the batching and the stops."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from random import Random

import pytest

from shelfmark import Store
from shelfmark.model import TABLES
from shelfmark.streaming import circulation, demand, intake, visits
from tests import libraries
from tests.libraries import SMALL_LIBRARY, make_event
from tests.support import (
    Stopped,
    assert_matches_expected_sql,
    rows,
    list_scratch_tables,
    stopping_at_commit,
    write_rows,
)

STREAMED_TABLES = {
    demand.stream_monthly_loans: ["loans"],
    demand.stream_top_titles_by_genre: ["loans"],
    intake.stream_desk_ingest: ["desk_events"],
    intake.stream_desk_hourly: ["desk_events"],
    circulation.stream_late_return_fines: ["desk_events"],
    circulation.stream_overdue_loans: ["desk_events"],
    circulation.stream_unpaid_balances: ["desk_events", "fines"],
    visits.stream_reader_visits: ["desk_events"],
}


class Feed:
    """A source in which the ``streamed`` tables are folders that files arrive in."""

    def __init__(self, folder, tables, streamed):
        self.source = str(folder)
        self._folder = folder
        self._files = 0
        for name in TABLES.keys() - streamed:
            write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
        for name in streamed:
            (folder / f"{name}.parquet").mkdir()

    def deliver(self, name, records):
        self._files += 1
        draft = self._folder / f"{self._files}.parquet"
        write_rows(draft, name, records)
        draft.rename(self._folder / f"{name}.parquet" / draft.name)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_shuffled_batches_and_stops_give_the_same_table(
    spark, awkward, store, tmp_path, job
):
    tables = libraries.make_edge_case_library()
    feed = Feed(tmp_path / "feed", tables, STREAMED_TABLES[job])

    def deliver(third):
        for name in STREAMED_TABLES[job]:
            feed.deliver(
                name, Random(7).sample(tables[name], len(tables[name]))[third::3]
            )

    scratch = list_scratch_tables(spark)
    deliver(0)
    with pytest.raises(Exception, match=Stopped.__name__), stopping_at_commit(
        2, after=True
    ):
        job(spark, feed.source, store, files_per_batch=1)
    deliver(1)
    with pytest.raises(Exception, match=Stopped.__name__), stopping_at_commit(1):
        job(spark, feed.source, store, files_per_batch=1)
    deliver(2)
    assert_matches_expected_sql(
        job(spark, feed.source, store, files_per_batch=1).toArrow(),
        job.__name__,
        awkward,
    )
    assert list_scratch_tables(spark) == scratch


def test_a_late_event_joins_two_visits_into_one(spark, store, tmp_path):
    feed = Feed(tmp_path / "feed", {}, ["desk_events"])
    steps = [
        ({1: "10:00", 2: "11:00", 3: "11:30:01"}, [(10, 1), (11, 1), (11, 1)]),
        ({4: "10:30"}, [(10, 3), (11, 1)]),
    ]
    for arrivals, expected in steps:
        feed.deliver(
            "desk_events",
            [
                make_event(n, "return", f"2026-01-05 {at}", reader_id=1)
                for n, at in arrivals.items()
            ],
        )
        found = visits.stream_reader_visits(spark, feed.source, store).collect()
        assert (
            sorted((visit.started_at.hour, visit.returns) for visit in found)
            == expected
        )


def test_a_fine_is_corrected_and_then_withdrawn_by_earlier_events(
    spark, village, store, tmp_path
):
    feed = Feed(tmp_path / "feed", {}, ["desk_events"])
    steps = [
        (make_event(1, "return", "2026-01-30", loan_id=50), []),
        (make_event(2, "checkout", "2026-01-10", loan_id=50), [60]),
        (make_event(3, "checkout", "2026-01-06", loan_id=50), [100]),
        (make_event(4, "return", "2026-01-20", loan_id=50), []),
    ]
    for arrival, amounts in steps:
        feed.deliver("desk_events", [arrival])
        fines = circulation.stream_late_return_fines(spark, village, store, feed.source)
        assert [fine.amount for fine in fines.collect()] == amounts


def test_a_reader_leaves_the_balances_with_the_last_payment(spark, store, tmp_path):
    feed = Feed(
        tmp_path / "feed",
        {**SMALL_LIBRARY, "fines": SMALL_LIBRARY["fines"][:1]},
        ["desk_events"],
    )
    assert rows(circulation.stream_unpaid_balances(spark, feed.source, store)) == [
        (1, 1, 10, date(2025, 1, 25))
    ]
    feed.deliver("desk_events", [make_event(1, "payment", "2026-01-05", fine_id=1)])
    assert circulation.stream_unpaid_balances(spark, feed.source, store).isEmpty()


def test_a_running_stream_takes_up_new_files_until_it_is_stopped(
    spark, store, tmp_path
):
    feed = Feed(tmp_path / "feed", {}, ["loans"])

    def loans_counted():
        state = Store(spark, store)
        return (
            sum(row.loans_count for row in state.read("live_months").collect())
            if "live_months" in state
            else 0
        )

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            demand.stream_monthly_loans, spark, feed.source, store, every="1 second"
        )
        try:
            for start, end in ((0, 4), (4, 10)):
                feed.deliver("loans", SMALL_LIBRARY["loans"][start:end])
                deadline = time.monotonic() + 120
                while loans_counted() != end:
                    assert time.monotonic() < deadline and not running.done()
                    time.sleep(0.5)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert running.result().count() == 3


def test_unusable_events_are_set_aside_once_with_the_reason(spark, store, tmp_path):
    feed = Feed(tmp_path / "feed", {}, ["desk_events"])
    for _ in range(2):
        feed.deliver(
            "desk_events",
            [
                make_event(1, "Return", "2026-01-05", 4),
                make_event(2, "checkout", "2026-01-05", 50, 1),
            ],
        )
    assert intake.stream_desk_ingest(
        spark, feed.source, store, files_per_batch=1
    ).isEmpty()
    set_aside = (
        Store(spark, store).read("quarantined_desk_events").select("event_id", "reason")
    )
    assert sorted(rows(set_aside)) == [
        (1, "kind:allowed_value"),
        (2, "reader_id:not_null"),
    ]
