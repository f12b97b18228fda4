from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfmark import Store, read_library
from shelfmark.sources.files import escape_glob
from tests.support import Stopped, make_df, rows


def make_notes(spark, *records):
    return make_df(spark, records, "id long, note string")


@pytest.fixture
def filled(spark, tmp_path):
    store = Store(spark, str(tmp_path / "склад [1] {a}*"))
    with store.transaction() as tx:
        tx.replace("notes", make_notes(spark, (1, "a"), (2, "b")))
    return store


def read_current_notes(store):
    return sorted(rows(Store(store.spark, store.folder.location).read("notes")))


def test_changes_are_not_visible_until_commit(spark, filled):
    with filled.transaction() as tx:
        tx.append("notes", make_notes(spark, (3, "c")))
        assert tx.read("notes").count() == 3
        assert len(read_current_notes(filled)) == 2
    assert read_current_notes(filled) == [(1, "a"), (2, "b"), (3, "c")]


def test_crash_rolls_back_tables_and_markers(spark, filled):
    with pytest.raises(Stopped), filled.transaction() as tx:
        tx.replace("notes", make_notes(spark, (9, "z")))
        tx.set_mark("done")
        raise Stopped
    assert read_current_notes(filled) == [(1, "a"), (2, "b")]
    assert filled.mark("done") is None and len(filled.paths_in_use) == 1


def test_concurrent_writer_is_rejected(spark, filled):
    concurrent_store = Store(spark, filled.folder.location)
    with filled.transaction() as tx:
        tx.set_mark("first")
    with pytest.raises(FileExistsError), concurrent_store.transaction() as tx:
        tx.set_mark("second")


def test_library_snapshot_is_isolated_from_later_commits(spark, filled):
    lib = read_library(spark, filled.folder.location)
    with filled.transaction() as tx:
        tx.replace("notes", make_notes(spark, (9, "z")))
    assert lib["notes"].count() == 2


def test_upsert_applies_latest_change_per_key(spark, filled):
    steps = [
        ([(1, "gone"), (3, "c")], [(2, "b"), (3, "c")]),
        ([(1, "back"), (3, "gone")], [(1, "back"), (2, "b")]),
        ([(2, None)], [(1, "back"), (2, None)]),
    ]
    for changes, expected in steps:
        with filled.transaction() as tx:
            tx.upsert(
                "notes",
                make_notes(spark, *changes),
                ["id"],
                remove=col("note") == "gone",
            )
        assert read_current_notes(filled) == expected
    assert (
        sorted(rows(spark.read.parquet(*map(escape_glob, filled.paths_in_use))))
        == expected
    )


def test_upsert_rewrites_only_affected_files_and_preserves_layout(split_spark, store):
    target = Store(split_spark, store)
    people_df = split_spark.range(400).selectExpr(
        "id", "id % 40 AS team", "-id AS code"
    )
    with target.transaction() as tx:
        tx.declare(
            "people", people_df.schema, sorted_by=["team", "id"], bloom_filter_on="code"
        )
        tx.replace("people", people_df)
    for key in range(20):
        files_before = set(target.read("people").inputFiles())
        update_df = make_df(
            split_spark, [(key, 39 - key, 1000 + key)], "id long, team long, code long"
        )
        with target.transaction() as tx:
            tx.upsert("people", update_df, ["id"])
        assert len(files_before - set(target.read("people").inputFiles())) == 1

    assert (
        target.read("people").count() == 400
        and target.read("people").where("code >= 1000").count() == 20
    )
    for path in (urlparse(uri).path for uri in target.read("people").inputFiles()):
        assert (stored := pq.read_table(path)) == stored.sort_by(
            [("team", "ascending"), ("id", "ascending")]
        )
        bloom_query = f"SELECT bloom_filter_offset FROM parquet_metadata('{path}') WHERE path_in_schema = 'code'"
        assert all(offset for (offset,) in duckdb.sql(bloom_query).fetchall())


def test_append_rejects_schema_mismatch(spark, filled):
    with pytest.raises(ValueError, match="note:string"), filled.transaction() as tx:
        tx.append("notes", make_df(spark, [(3, 3)], "id long, note long"))
