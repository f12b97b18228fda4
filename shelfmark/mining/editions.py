"""Entity resolution for catalogue entries that are editions, volumes or duplicates of the same work.

Two entries match if they have

- the same author, and the same title after normalizing spelling and volume notes;
- the same author, and titles with identical numbering that differ by one typo, if they are long enough;
- the same title and ISBN; or
- the same author and ISBN, and one title is a prefix of the other, as when a subtitle is added.

Matches are transitive. One field alone is not enough: titles such as
"Poems" are shared by many authors, and an ISBN may have been copied from the wrong book. Matching uses
blocking keys, and an entry is compared with at most one other per key, however many share an author or title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    md5,
    nullif,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfmark.functions.arithmetic import coalesce_zero
from shelfmark.functions.lending import full_name
from shelfmark.functions.spelling import (
    normalize_text,
    isbn_key,
    extract_numbering_tokens,
    title_prefixes,
    typo_variants,
    title_key,
)
from shelfmark.model import Library
from shelfmark.operators.frames import materialize, repartition_if_small, union_by_name
from shelfmark.operators.graphs import connected_components, build_edges_by_key
from shelfmark.operators.joins import lookup_join, with_group_aggregates
from shelfmark.reports.relations import count_loans_by

# Minimum title length per typo. In shorter titles, a single edit too often produces a different real title.
LETTERS_PER_TYPO = 10


def _key(namespace: str, *parts: Column | str) -> Column:
    """Build a hashed join key, which is cheaper to shuffle than text. Null if any part is null, so it matches nothing."""
    return unhex(
        md5(concat(lit(namespace), *(concat(lit("|"), part) for part in parts)))
    )


def _build_match_keys(lib: Library) -> DataFrame:
    """Return books with their match keys. Authors may be duplicated, so they are keyed by name, falling back to id."""
    authors = lib.authors.select(
        "author_id",
        full_name().alias("author_name"),
        normalize_text(full_name()).alias("name"),
    )
    author_key = when(col("name") != "", col("name")).otherwise(
        concat(lit("#"), "author_id")
    )
    return lookup_join(
        lib.books, authors, "author_id", "left", spread_by="book_id"
    ).select(
        "book_id",
        "title",
        "author_name",
        author_key.alias("author_key"),
        nullif(title_key("title"), lit("")).alias("title_key"),
        isbn_key("isbn").alias("isbn_key"),
    )


def _match_exact_titles(entries: DataFrame) -> DataFrame:
    keys = array(
        _key("author", "author_key", "title_key"), _key("isbn", "isbn_key", "title_key")
    )
    return build_edges_by_key(
        entries.select("book_id", explode(keys)).toDF("node", "key")
    )


def _match_first_by_key(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each entry to the smallest candidate book id (``other``) with the same ``key``, dropping self-matches."""
    first_by_key = candidates.groupBy("key").agg(F.min("book_id").alias("other"))
    return lookup_join(entries, first_by_key, "key", spread_by="book_id").where(
        col("book_id") != col("other")
    )


def _spellings(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate entries by ``title_key`` and ``extra_keys``, keeping the smallest book id and dropping null keys."""
    key_cols = ["title_key", *extra_keys]
    return (
        entries.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.min("book_id").alias("book_id"))
    )


def _match_added_subtitles(entries: DataFrame) -> DataFrame:
    titles = _spellings(entries, "author_key", "isbn_key")
    join_key = _key("opening", "author_key", "isbn_key", "opening")
    prefixes = titles.withColumn(
        "opening", explode(title_prefixes(col("title_key")))
    ).withColumn("key", join_key)
    return _match_first_by_key(
        prefixes,
        titles.withColumn("opening", col("title_key")).withColumn("key", join_key),
    )


def _match_misspellings(entries: DataFrame) -> DataFrame:
    """Generate candidate pairs from the titles' typo variants, then verify each pair by edit distance."""
    titles = _spellings(entries, "author_key").withColumn(
        "labels", extract_numbering_tokens("title_key")
    )
    titles = with_group_aggregates(
        titles, ["author_key", "labels"], count("*").alias("peers"), spread_by="book_id"
    )
    titles = materialize(titles.where(col("peers") > 1))
    variants = materialize(
        repartition_if_small(titles, "book_id")
        .select("*", inline(typo_variants(col("title_key"))))
        .select(
            "book_id", "kind", xxhash64("author_key", "labels", "variant").alias("key")
        )
    )
    kind = col("kind")
    match_keys = titles.select("book_id", "title_key", "author_key", "labels")
    candidates = _match_first_by_key(
        variants.where(kind != "whole"), variants.where(kind.isin("whole", "masked"))
    )
    title_pairs = candidates.join(match_keys, "book_id").join(
        match_keys.toDF("other", "other_title", "author_key", "labels"),
        ["other", "author_key", "labels"],
    )
    # Count a transposition of adjacent characters as one typo, although its Levenshtein distance is 2.
    distance = levenshtein("title_key", "other_title") - (kind == "swapped").cast("int")
    return title_pairs.where(
        distance * LETTERS_PER_TYPO
        <= greatest(length("title_key"), length("other_title"))
    )


def _build_match_edges(entries: DataFrame) -> DataFrame:
    fuzzy_matches = _match_added_subtitles(entries), _match_misspellings(entries)
    return union_by_name(
        [
            _match_exact_titles(entries),
            *(
                pairs.select(col("book_id").alias("node"), "other")
                for pairs in fuzzy_matches
            ),
        ]
    )


def match_catalogue_editions(lib: Library) -> DataFrame:
    """Assign each book to a work: ``work_id`` is the work's smallest book id, and ``work_title`` its shortest title."""
    entries = materialize(_build_match_keys(lib))
    components = connected_components(_build_match_edges(entries)).toDF(
        "book_id", "work"
    )
    members = entries.join(components, "book_id", "left").withColumn(
        "work", coalesce("work", "book_id")
    )
    return with_group_aggregates(
        members.select("book_id", "title", "author_name", "work"),
        ["work"],
        F.min("book_id").alias("work_id"),
        F.min(struct(length("title"), "book_id", "title"))["title"].alias("work_title"),
        count("*").alias("editions"),
        spread_by="book_id",
    ).drop("work")


def work_popularity(lib: Library) -> DataFrame:
    """Aggregate copies and loans per work, most loans first, so that demand is not split across editions."""
    return (
        match_catalogue_editions(lib)
        .join(lib.books.select("book_id", "total_copies"), "book_id")
        .join(count_loans_by(lib, "book_id"), "book_id", "left")
        .groupBy("work_id", "work_title", "editions")
        .agg(
            F.sum("total_copies").alias("total_copies"),
            coalesce_zero(F.sum("loans")).alias("total_loans"),
        )
        .orderBy(desc("total_loans"), "work_id")
    )
