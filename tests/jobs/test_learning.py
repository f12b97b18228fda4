"""Tests that models beat their baselines on held-out data without label leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from shelfmark import Store, read_library
from shelfmark.defaults import HALF_YEAR_CUTOFF, QUARTER_CUTOFF
from shelfmark.learning import forecast, risks, segments, suggestions
from tests import libraries
from tests.libraries import SMALL_LIBRARY, make_loan
from tests.support import run_duckdb_query, fetch_duckdb_rows, rows, write_tables

LATE_RETURN_BASELINE = """
    WITH history AS (
        SELECT reader_id, (return_date > due_date)::INT AS hit FROM loans
        WHERE status = 'returned' AND loan_date < '2025-07-01' AND return_date < '2025-07-01'
    ), records AS (SELECT reader_id, (sum(hit) + 1) / (count(*) + 2) AS rate FROM history GROUP BY ALL)
    SELECT loan_id, coalesce(rate, 0.5) AS baseline, (SELECT avg(hit) FROM history) AS overall,
        CASE WHEN status = 'returned' THEN return_date > due_date END AS outcome
    FROM loans LEFT JOIN records USING (reader_id) WHERE loan_date >= '2025-07-01' ORDER BY 1"""
FINE_PAYMENT_BASELINE = """
    WITH cases AS (FROM fines LEFT JOIN loans USING (loan_id)),
    history AS (SELECT reader_id, paid::INT AS hit FROM cases WHERE issued_date < '2025-07-01'),
    records AS (SELECT reader_id, (sum(hit) + 1) / (count(*) + 2) AS rate FROM history GROUP BY ALL)
    SELECT fine_id, coalesce(rate, 0.5) AS baseline, (SELECT avg(hit) FROM history) AS overall, paid AS outcome
    FROM cases LEFT JOIN records USING (reader_id) WHERE issued_date >= '2025-07-01' ORDER BY 1"""
READER_LAPSE_BASELINE = """
    SELECT reader_id, DATE '2025-10-01' - max(loan_date) FILTER (loan_date < '2025-10-01') AS baseline, 0.5 AS overall,
        count(*) FILTER (loan_date BETWEEN '2025-10-01' AND '2025-12-31') = 0 AS outcome
    FROM loans JOIN readers USING (reader_id) GROUP BY reader_id HAVING baseline <= 180 ORDER BY 1"""
RISK_JOBS = {
    risks.predict_late_return: ("late_return", LATE_RETURN_BASELINE),
    risks.predict_fine_payment: ("fine_payment", FINE_PAYMENT_BASELINE),
    risks.predict_reader_lapse: ("reader_lapse", READER_LAPSE_BASELINE),
}


def roc_auc(scores, labels):
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def read_quality_metrics(spark, store, model_name):
    return {
        row.predictor: row
        for row in Store(spark, store).read(f"{model_name}_quality").collect()
    }


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write the edge-case library with different outcomes in the holdout period, to detect label leakage."""
    tables = libraries.make_edge_case_library()

    def flip_holdout_outcome(
        loan_id, book_id, reader_id, loan_date, due_date, return_date, status
    ):
        if loan_date >= HALF_YEAR_CUTOFF:
            return_date, status = (
                (None, "active") if return_date else (date(2026, 6, 1), "returned")
            )
        return loan_id, book_id, reader_id, loan_date, due_date, return_date, status

    holdout_loans = [
        make_loan(10_000 + reader_id, 0, reader_id, QUARTER_CUTOFF.isoformat())
        for reader_id in range(100)
    ]
    tables["loans"] = [
        flip_holdout_outcome(*row) for row in tables["loans"]
    ] + holdout_loans
    tables["fines"] = [
        (*row[:4], row[4] != (row[3] >= HALF_YEAR_CUTOFF)) for row in tables["fines"]
    ]
    return write_tables(tmp_path_factory.mktemp("other_future"), **tables)


@pytest.mark.parametrize("job", RISK_JOBS)
def test_risk_model_beats_baseline_and_reports_metrics(
    spark, larger_sample, store, job
):
    model_name, baseline_sql = RISK_JOBS[job]
    holdout = run_duckdb_query(larger_sample, baseline_sql).to_pandas()
    holdout["model"] = [
        row[-2] for row in sorted(rows(job(spark, larger_sample, store)))
    ]
    labeled = holdout.dropna(subset="outcome")
    model_scores, baseline_scores, base_rate = (
        labeled[column].to_numpy(float) for column in ("model", "baseline", "overall")
    )
    labels = labeled.outcome.to_numpy(bool)

    assert roc_auc(model_scores, labels) >= roc_auc(baseline_scores, labels)
    assert np.mean((model_scores - labels) ** 2) < np.mean((base_rate - labels) ** 2)
    metrics = read_quality_metrics(spark, store, model_name)
    assert metrics["model"].roc_auc == pytest.approx(
        roc_auc(model_scores, labels), abs=1e-3
    )
    assert metrics["baseline"].roc_auc == pytest.approx(
        roc_auc(baseline_scores, labels), abs=1e-3
    )
    assert metrics["model"].mean_squared_error == pytest.approx(
        np.mean((model_scores - labels) ** 2)
    )


@pytest.mark.parametrize("job", RISK_JOBS)
def test_risk_model_scores_every_holdout_row_without_label_leakage(
    shuffling_spark, awkward, other_future, job
):
    predictions = sorted(rows(job(shuffling_spark, awkward)))
    assert [(row[0], row[-1]) for row in predictions] == [
        (row[0], row[-1]) for row in fetch_duckdb_rows(awkward, RISK_JOBS[job][1])
    ]
    alternate_scores = {
        row[0]: row[-2] for row in rows(job(shuffling_spark, other_future))
    }
    assert all(
        0 <= row[-2] <= 1
        and row[-2] == pytest.approx(alternate_scores[row[0]], abs=1e-7)
        for row in predictions
    )


def test_saved_model_scores_unseen_loans(spark, awkward, village, store):
    risks.predict_late_return(spark, awkward, store)
    predictions = risks.LATE_RETURN_MODEL.score(
        Store(spark, store), risks.build_loan_features(read_library(spark, village))
    )
    assert predictions.where("probability BETWEEN 0 AND 1").count() == len(
        SMALL_LIBRARY["loans"]
    )


def test_late_probability_is_one_half_without_history(spark, village):
    predictions = risks.predict_late_return(spark, village, cutoff=date(2020, 1, 1))
    assert [row.late_probability for row in predictions.collect()] == [
        pytest.approx(0.5)
    ] * len(SMALL_LIBRARY["loans"])


def test_segments_are_compact_and_centroids_are_saved(spark, larger_sample, store):
    readers = segments.cluster_readers(spark, larger_sample, store).toPandas()
    features = readers[list(segments.FEATURE_COLUMNS)].to_numpy(float)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[readers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == readers.segment) >= 0.95
    assert (
        squared_distances[readers.index, readers.segment].sum()
        <= (features**2).sum() / 2
    )
    saved_centroids = [
        centroid
        for _, centroid in sorted(rows(Store(spark, store).read(segments.CENTRES)))
    ]
    assert np.allclose(saved_centroids, centroids, atol=0.05)


def test_readers_with_identical_features_form_one_segment(spark, tmp_path):
    source = write_tables(
        tmp_path,
        readers=SMALL_LIBRARY["readers"],
        loans=[make_loan(key, 1, key) for key in (1, 2, 77)],
    )
    assert sorted(rows(segments.cluster_readers(spark, source))) == [
        (1, 0.0, 355, 0.0, 0),
        (2, 0.0, 355, 0.0, 0),
    ]


def get_borrowing_histories(source):
    histories = defaultdict(set)
    history_sql = "SELECT reader_id, book_id FROM loans JOIN books USING (book_id) WHERE loan_date < '2025-10-01'"
    for reader_id, book_id in fetch_duckdb_rows(source, history_sql):
        histories[reader_id].add(book_id)
    return histories


def test_recommendations_beat_popularity_baseline(spark, larger_sample, store):
    histories = get_borrowing_histories(larger_sample)
    reader_counts = Counter(
        book_id for books in histories.values() for book_id in books
    )
    popular_books = sorted(
        reader_counts, key=lambda book_id: (-reader_counts[book_id], book_id)
    )
    baseline = {
        (reader_id, book_id)
        for reader_id in histories
        for book_id in [
            book_id for book_id in popular_books if book_id not in histories[reader_id]
        ][:10]
    }
    holdout = set(
        fetch_duckdb_rows(
            larger_sample,
            "SELECT reader_id, book_id FROM loans WHERE loan_date >= '2025-10-01'",
        )
    )
    recommendations = set(
        rows(
            suggestions.recommend_books(spark, larger_sample, store).select(
                "reader_id", "book_id"
            )
        )
    )

    assert len(recommendations & holdout) > 1.5 * len(baseline & holdout)
    metrics = read_quality_metrics(spark, store, "book_suggestions")
    assert (metrics["model"].hits, metrics["baseline"].hits) == (
        len(recommendations & holdout),
        len(baseline & holdout),
    )


def test_recommends_ten_unread_books_per_reader_or_all_remaining(
    split_spark, awkward, other_future, monkeypatch
):
    monkeypatch.setattr(suggestions, "STRETCH", 7)
    histories = get_borrowing_histories(awkward)
    recommendations = sorted(rows(suggestions.recommend_books(split_spark, awkward)))
    candidate_books = set().union(*histories.values())
    assert min(len(candidate_books - books) for books in histories.values()) < 10
    for reader_id, books in histories.items():
        reader_rows = [row for row in recommendations if row[0] == reader_id]
        assert [row[1] for row in reader_rows] == list(
            range(1, min(10, len(candidate_books - books)) + 1)
        )
        assert len({row[2] for row in reader_rows} & (candidate_books - books)) == len(
            reader_rows
        )
        assert [row[3] for row in reader_rows] == sorted(
            (row[3] for row in reader_rows), reverse=True
        )
    assert (
        sorted(rows(suggestions.recommend_books(split_spark, other_future)))
        == recommendations
    )


def test_short_history_fast_path_matches_long_history_path(spark, village, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(suggestions, "SHORT_HISTORY", 0)
        expected = sorted(rows(suggestions.recommend_books(spark, village)))
    monkeypatch.delattr(suggestions, "_new_after_long_history")
    assert (
        expected
        and sorted(rows(suggestions.recommend_books(spark, village))) == expected
    )


def test_forecast_beats_yearly_mean_baseline(spark, larger_sample, store):
    forecasts = forecast.forecast_genre_demand(spark, larger_sample, store).toPandas()
    absolute_error = (forecasts.forecast_loans - forecasts.actual_loans).abs().sum()
    assert (
        absolute_error
        <= 0.8 * (forecasts.baseline_loans - forecasts.actual_loans).abs().sum()
    )
    assert read_quality_metrics(spark, store, "genre_forecasts")[
        "model"
    ].absolute_error == pytest.approx(absolute_error)


def test_forecast_ignores_loans_after_cutoff(spark, awkward, other_future):
    original, alternate = (
        sorted(rows(forecast.forecast_genre_demand(spark, source)))
        for source in (awkward, other_future)
    )
    assert original != alternate and [row[:4] for row in original] == [
        pytest.approx(row[:4]) for row in alternate
    ]


def test_forecast_preserves_seasonality_despite_outlier_loan_date(spark, tmp_path):
    loan_dates = ["1900-10-01", *["2024-10-05"] * 30, *["2024-11-05"] * 6, "2025-09-01"]
    loans = [
        make_loan(loan_id, 1, 1, loan_date)
        for loan_id, loan_date in enumerate(loan_dates)
    ]
    forecasts = forecast.forecast_genre_demand(
        spark, write_tables(tmp_path, **{**SMALL_LIBRARY, "loans": loans})
    )
    assert [
        row.forecast_loans for row in forecasts.orderBy("loan_month").collect()
    ] == [30, 6, 0]


def test_seasonality_uses_all_three_years_of_history(spark, tmp_path):
    """Each year has 70 loans. Only the oldest year has November loans, and its weight is 1/7."""
    loan_dates = [
        day for day in ("2022-11-05", "2023-10-05", "2024-10-05") for _ in range(69)
    ]
    loan_dates += ["2022-10-01", "2023-10-01", "2024-10-01"]
    loans = [
        make_loan(loan_id, 1, 1, loan_date)
        for loan_id, loan_date in enumerate(loan_dates)
    ]
    forecasts = forecast.forecast_genre_demand(
        spark, write_tables(tmp_path, **{**SMALL_LIBRARY, "loans": loans})
    )
    assert [
        row.forecast_loans for row in forecasts.orderBy("loan_month").collect()
    ] == pytest.approx([60, 10, 0], abs=0.3)


def test_forecast_falls_back_to_mean_for_short_history(spark, village):
    forecasts = forecast.forecast_genre_demand(
        spark, village, cutoff=date(2025, 6, 1), months=1
    )
    assert sorted(rows(forecasts)) == [
        ("Детектив", "2025-06", 3 / 5, 3 / 12, 1),
        ("Роман", "2025-06", 5 / 5, 5 / 12, 1),
    ]


@pytest.mark.parametrize(
    "job",
    [
        risks.predict_reader_lapse,
        segments.cluster_readers,
        suggestions.recommend_books,
        forecast.forecast_genre_demand,
    ],
)
def test_empty_library_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
