"""Tests that an import assigns keys by rank lookup, sorting a large table only for its storage order."""

from itertools import pairwise

from shelfmark import Store
from shelfmark.operators.numbering import KeyRankIndex
from shelfmark.plans.importing import import_library
from tests.support import assert_matches_expected_sql, make_df, rows


def test_rank_index_ranks_known_keys_across_bitmap_words_and_gaps(split_spark):
    keys = [-(2**63), -65, -64, -1, *range(0, 200, 3), 2**63 - 1]
    rank_index = KeyRankIndex(
        make_df(split_spark, [(key,) for key in (None, *keys)], "key long"), "key"
    )
    input_df = make_df(
        split_spark, list(enumerate([*keys, 1, 10**6, None])), "id long, key long"
    )
    expected = {key: rank for rank, key in enumerate(keys, start=1)} | dict.fromkeys(
        [1, 10**6, None]
    )
    assert (
        dict(rows(rank_index.add(input_df, "rank", spread_by="id").drop("id")))
        == expected
    )
    assert rank_index.words.count() == 8


def test_import_sorts_loans_once_and_preserves_storage_order(
    split_spark, village, store, monkeypatch
):
    dataframe_cls = type(split_spark.range(0))
    sort_calls = []
    original_repartition = dataframe_cls.repartitionByRange

    def record_repartition(df, *sort_columns):
        sort_calls.extend([sort_columns] if "due_date" in df.columns else [])
        return original_repartition(df, *sort_columns)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", record_repartition)
    assert_matches_expected_sql(
        import_library(split_spark, village, store).toArrow(), "import_library", village
    )
    assert sort_calls == [("reader_id", "book_id", "loan_id")]
    paths = Store(split_spark, store).read("loans").inputFiles()
    rows_by_file = sorted(
        filter(
            None,
            (
                rows(split_spark.read.parquet(path).select(*sort_calls[0]))
                for path in paths
            ),
        )
    )
    assert len(rows_by_file) > 2 and all(
        row < next_row
        for row, next_row in pairwise(
            row for file_rows in rows_by_file for row in file_rows
        )
    )
