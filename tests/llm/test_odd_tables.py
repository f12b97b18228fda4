"""Test every operator with null and duplicate IDs, duplicate rows, column name collisions and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr, lit

from shelfmark.llm import (
    bpe,
    exact_copies,
    lines,
    mixing,
    near_copies,
    passages,
    recipe,
    secrets,
    toxicity,
)
from tests.llm.support import generate_text
from tests.support import make_df

# Synthetic data, including the password.
COPIED = generate_text(50, 1)
LISTED_TWICE = generate_text(50, 2)
SAME_ID = "grob password=letmein"
ROWS = [
    (0, None, COPIED, None),
    (1, 1, COPIED, "a"),
    (2, 2, COPIED, "a"),
    (3, 3, LISTED_TWICE, "a"),
    (4, 3, LISTED_TWICE, "a"),
    (5, 3, SAME_ID, "a"),
    (6, None, None, None),
]
INTERNAL_COLUMNS = "doc line head site node name place content queue weight position rule value rest count _salt".split()
OUTPUT_COLUMNS = "token_ids toxic removed n_dropped taken secrets keep_id component_id kept size".split()


def tokenized(docs):
    return bpe.round_trip(
        docs, bpe.load_vocabulary(docs.sparkSession, recipe.get_tokenizer_path())
    )


def scored(docs):
    return toxicity.score_toxicity(
        docs, toxicity.SeverityModel({"grob": 9.0}, [4.0], [0, 1])
    )


def mixed(docs):
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1.0]))


# Maps each operator to a SQL expression over its output and the expected value for each row in ROWS.
CASES = {
    tokenized: ("decoded", [text or "" for _, _, text, _ in ROWS]),
    scored: ("toxic", [False] * 5 + [True, False]),
    passages.drop_repeated_passages: ("size(removed)", [1, 1, 1, 0, 0, 0, 0]),
    lines.drop_shared_lines: ("n_dropped", [1, 1, 0, 0, 0, 0, 0]),
    mixed: ("taken", [50, 50, 50, 50, 50, 2, 0]),
    secrets.find_secrets: ("size(secrets)", [0] * 5 + [1, 0]),
    exact_copies.mark_exact_copies: (
        "array(keep_id, group_size)",
        [[2, 3]] * 3 + [[3, 1]] * 3 + [[None, 1]],
    ),
    near_copies.mark_near_copies: (
        "kept",
        [True, False, False, True, True, True, True],
    ),
}


@pytest.fixture(scope="module")
def odd(spark):
    docs = make_df(spark, ROWS, "row int, doc_id long, text string, source string")
    return docs.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMNS, *OUTPUT_COLUMNS, "a.b")}
    )


@pytest.fixture(scope="module")
def results(odd):
    """Run every operator on edge-case and empty input concurrently, since a single job leaves most cores idle."""

    def run_operator(operator, docs):
        return (
            operator(docs)
            .withColumn("seen", expr(CASES[operator][0]))
            .orderBy("row")
            .toArrow()
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            operator: [
                pool.submit(run_operator, operator, docs)
                for docs in (odd, odd.limit(0))
            ]
            for operator in CASES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("operator", CASES, ids=lambda operator: operator.__name__)
def test_operator_handles_edge_case_rows_and_empty_input(results, operator):
    table, empty_table = (future.result() for future in results[operator])
    assert table["seen"].to_pylist() == CASES[operator][1]
    assert all(
        set(table[name].to_pylist()) == {"mine"} for name in (*INTERNAL_COLUMNS, "a.b")
    )
    assert len(set(table.column_names)) == table.num_columns
    assert empty_table.num_rows == 0 and empty_table.column_names == table.column_names


def test_drop_exact_duplicates_collapses_identical_rows(odd):
    deduped_df = exact_copies.drop_exact_duplicates(odd.drop("row"))
    assert deduped_df.columns == odd.columns[1:]
    assert sorted(
        (row.text or "", row.doc_id, row.kept) for row in deduped_df.collect()
    ) == sorted(
        [
            (COPIED, 2, "mine"),
            (LISTED_TWICE, 3, "mine"),
            (SAME_ID, 3, "mine"),
            ("", None, "mine"),
        ]
    )
