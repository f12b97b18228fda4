import pytest

from shelfmark import Store
from shelfmark.llm import queries
from shelfmark.llm.lines import LineIndex, drop_lines, drop_shared_lines, line_hashes
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_matches_reference_sql,
    collect_by_doc_id,
    make_documents,
)
from tests.support import make_df

NOTICE = "All rights reserved!"
TWICE = "only two documents say this"
SHORT = "é" * 19


@pytest.mark.parametrize(("session", "batches"), [("spark", 1), ("split_spark", 5)])
def test_shared_lines_are_kept_only_in_last_document(request, session, batches):
    texts = [
        f"{NOTICE}\n{TWICE}\n{SHORT}\n{NOTICE}\n",
        f"\x0b {NOTICE.upper()}\r\n{TWICE}\n{TWICE}\n{SHORT}",
        f"{NOTICE}\n" * 100_000 + "end",
        NOTICE,
        f"{NOTICE}\n{SHORT}\n{NOTICE}",
        f"\xa0{NOTICE}",
        None,
        "",
    ]
    result = drop_shared_lines(
        make_documents(request.getfixturevalue(session), texts), batches=batches
    )
    assert collect_by_doc_id(result, "n_lines", "n_dropped", "kept_text") == [
        (5, 2, f"{TWICE}\n{SHORT}\n"),
        (4, 1, f"{TWICE}\n{TWICE}\n{SHORT}"),
        (100_001, 100_000, "end"),
        (1, 1, ""),
        (3, 0, texts[4]),
        (1, 0, texts[5]),
        (1, 0, ""),
        (1, 0, ""),
    ]


def test_index_runs_are_compacted_deduplicated_and_not_reshuffled(split_spark):
    index = LineIndex(runs_per_level=2)
    run_counts = []
    for doc_id in range(4):
        lines = line_hashes(
            make_df(
                split_spark,
                [(doc_id, f"{NOTICE}\na line of its own, number {doc_id}")],
                DOCUMENT_SCHEMA,
            )
        )
        assert index.add(lines).count() == min(doc_id, 1)
        index.compact()
        run_counts.append([len(level) for level in index.levels])
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1]]
    (run,) = index.levels[-1]
    assert run.size == 5 and sorted(
        row.doc.id for row in index.surplus().collect()
    ) == [0, 1, 2]
    plan = (
        lines.join(run.rows, "line", "left_anti")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_saved_index_accepts_new_batch_in_another_session(spark, split_spark, store):
    index = LineIndex()
    index.add(line_hashes(make_documents(spark, [NOTICE, NOTICE])))
    index.save(Store(spark, store))
    docs = make_documents(split_spark, [NOTICE] * 3)
    loaded_index = LineIndex.load(Store(split_spark, store))
    loaded_index.add(line_hashes(docs.where("doc_id = 2")))
    assert collect_by_doc_id(drop_lines(docs, loaded_index.surplus()), "kept_text") == [
        "",
        "",
        NOTICE,
    ]


def test_sample_matches_reference_sql(spark, larger_sample):
    assert_matches_reference_sql(queries.shared_lines, spark, larger_sample)
