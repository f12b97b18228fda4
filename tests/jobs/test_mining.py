"""Tests for mining jobs that cannot be expressed in plain SQL. All titles, names and ISBNs are fictional."""

from random import Random

import pytest

from shelfmark import Store, read_library
from shelfmark.expected import load_expected_sql
from shelfmark.mining import affinity, queries
from tests.libraries import SMALL_LIBRARY, make_book, make_loan
from tests.operators.test_graphs import reference_page_rank
from tests.support import (
    assert_matches_expected_sql,
    run_duckdb_query,
    fetch_duckdb_rows,
    rows,
    write_tables,
)

AUTHORS = [
    (1, "Нина", "Озёрова", None, None),
    (2, "нина", "ОЗЕРОВА ", None, None),
    (3, "Пётр", "Лугов", None, None),
]

# Each inner list holds the editions of one work as (title, author_id, isbn) tuples.
WORKS = [
    [
        ("Тихий берег", 1, None),
        (" ТИХИЙ  БЕРЕГ 📘", 1, ""),
        ("Тихии\N{COMBINING BREVE} бepeг", 2, "б/н"),
    ],
    [
        ("Мост", 1, None),
        ("Мост, том 2", 1, None),
        ("Мост\nкнига вторая", 1, None),
        ('#1;\t"Мост" и другие', 1, None),
    ],
    [("Мост", 3, "б/н"), ("Мост. Часть IV (2-е изд.)", 3, None)],
    [("Пост", 3, "б/н")],
    [
        ("Северные рассказы", 1, "999-0-000-00001-1"),
        ("Северные рассказы и очерки", 1, "9990000000011"),
    ],
    [("Южные сказки", 1, "9990000000011")],
    [
        ("Повесть о маяке", 3, None),
        ("Повесть о мяаке", 3, None),
        ("Повесть о маяк", 3, None),
    ],
    [("Летопись 1984 года", 3, "999-0-000-00001-1")],
    [("Летопись 1985 года", 3, None)],
    [("Атлас", 3, "0-00-000002-X"), ("Атлас", 77, "978-0-00-000002-6")],
    [("Атлас", 78, None)],
    [("Царствование Петра I", 1, None), ("Царствованье Петра I", 1, None)],
    [("Царствование Петра II", 1, None)],
    [("Царствование Петра III", 1, None)],
    [("История XIX века", 1, None)],
    [("История XX века", 1, None)],
    [("Ку-ку, ку-ку: стихи о лесе", 1, None)],
    [("Ку-ку, ку-ку: история часов", 1, None)],
    [("Белая ночь", 1, None), ("Белая ночь " * 5 + "Бел", 1, None)],
    [("Старый дом", 3, "9990000000035")],
    [("Старый маяк", 3, "9990000000035")],
    [("?", 1, None)],
    [("!", 1, None)],
]


def test_borrowing_transitions_match_expected_sql(split_spark, awkward):
    transitions_df = affinity.borrowing_paths(read_library(split_spark, awkward))
    assert_matches_expected_sql(transitions_df.toArrow(), "borrowing_paths", awkward)


def test_influence_rank_matches_reference_page_rank(spark, sample):
    expected = reference_page_rank(
        fetch_duckdb_rows(sample, load_expected_sql("borrowing_paths")), 20
    )
    assert dict(rows(queries.book_influence_rank(spark, sample))) == pytest.approx(
        expected, rel=1e-10
    )


def test_groups_editions_by_work_without_false_matches(shuffling_spark, tmp_path):
    books = [
        make_book(10 * work_index + edition_index, title, author_id, isbn=isbn)
        for work_index, editions in enumerate(WORKS)
        for edition_index, (title, author_id, isbn) in enumerate(editions)
    ]
    matched_df = queries.match_catalogue_editions(
        shuffling_spark, write_tables(tmp_path, authors=AUTHORS, books=books)
    )
    actual = {row.book_id: (row.work_id, row.editions) for row in matched_df.collect()}
    assert actual == {key: (key // 10 * 10, len(WORKS[key // 10])) for key, *_ in books}
    assert matched_df.where("book_id = 12").first().work_title == "Мост"


def test_demand_is_aggregated_per_work(spark, village):
    expected = [
        (1, "Река", 2, 2, 8),
        (3, 'Дом, "сад"', 1, 1, 2),
        (4, "Тишина", 1, 1, 0),
    ]
    assert rows(queries.work_popularity(spark, village)) == expected


def test_detects_communities_that_span_genres(spark, store, tmp_path):
    """Each of four planted communities has its own books in every genre, and one reader borrows every book."""
    rng = Random(2)
    books = [make_book(key, "Книга", genre_id=1 + key % 3) for key in range(160)]
    edges = [
        (key // 50 * 40 + offset, key)
        for key in range(200)
        for offset in rng.sample(range(40), 10)
    ]
    edges += [(rng.randrange(160), key) for key in range(200)] + [
        (key, 999) for key in range(160)
    ] * 7
    loans = [make_loan(key, *edge) for key, edge in enumerate([*edges, (-1, 1000)])]
    source = write_tables(
        tmp_path / "circles", genres=SMALL_LIBRARY["genres"], books=books, loans=loans
    )

    members = (
        queries.reading_communities(spark, source, store)
        .where("member_id <> 999")
        .toPandas()
    )
    members["circle"] = members.member_id // members.member_type.map(
        {"book": 40, "reader": 50}
    )
    assert len(members) == 360
    assert (
        len(members[["circle", "community_id"]].drop_duplicates())
        == members.community_id.nunique()
        == 4
    )
    assert set(
        rows(Store(spark, store).read("community_profiles").select("books", "genres"))
    ) == {(40, 3)}


@pytest.mark.parametrize("circles", [60, 600])
def test_detects_one_community_per_connected_component(spark, tmp_path, circles):
    rng = Random(circles)
    books = [
        make_book(key, "Книга", genre_id=1 + key % 2) for key in range(6 * circles)
    ]
    edges = [
        (key // 8 * 6 + offset, key)
        for key in range(8 * circles)
        for offset in rng.sample(range(6), 4)
    ]
    source = write_tables(
        tmp_path,
        books=books,
        loans=[make_loan(key, *edge) for key, edge in enumerate(edges)],
    )
    members = queries.reading_communities(spark, source).toPandas()
    members["circle"] = members.member_id // members.member_type.map(
        {"book": 6, "reader": 8}
    )
    assert (
        len(members[["circle", "community_id"]].drop_duplicates())
        == members.community_id.nunique()
        == circles
    )


def test_community_edge_counts_match_reference_and_modularity_exceeds_threshold(
    shuffling_spark, awkward
):
    members = (
        queries.reading_communities(shuffling_spark, awkward)
        .toPandas()
        .set_index(["member_type", "member_id"])
    )
    edges = run_duckdb_query(
        awkward,
        "SELECT DISTINCT reader_id, book_id FROM loans JOIN books USING (book_id)",
    ).to_pandas()
    endpoint_labels = {
        kind: edges[f"{kind}_id"].map(members.community_id[kind])
        for kind in ("reader", "book")
    }
    is_internal = endpoint_labels["reader"] == endpoint_labels["book"]
    for kind in endpoint_labels:
        assert dict(members.links[kind]) == dict(edges[f"{kind}_id"].value_counts())
        assert dict(members.links_inside[kind]) == dict(
            is_internal.groupby(edges[f"{kind}_id"]).sum()
        )
    random_baseline = (
        endpoint_labels["reader"].value_counts(normalize=True)
        * endpoint_labels["book"].value_counts(normalize=True)
    ).sum()
    assert is_internal.mean() > random_baseline + 0.2


@pytest.mark.parametrize(
    "job",
    [queries.book_influence_rank, queries.work_popularity, queries.reading_communities],
)
def test_empty_library_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
