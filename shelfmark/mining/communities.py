"""Community detection on the bipartite graph of readers and the books they borrowed.

The objective is bipartite modularity: the fraction of reader-book edges inside communities,
minus the fraction expected at random (Barber, "Modularity and community detection in bipartite
networks", 2007). Every book starts in its own community. Given the books' assignments, finding the best one for
each reader takes a join and an aggregation, and vice versa. The two steps alternate, and communities merge when
that increases modularity, until no merges remain and modularity converges. No step lowers it, and labels propagate
only along edges, so disconnected components never merge. An account that borrows everything has no more edges
to any community than expected at random, so it does not cause communities to merge.

There may be as many communities as books, so their weights stay in DataFrames. The driver collects only totals
and the ids of the few members and communities that have too many edges for a single block.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    first,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmark.functions.arithmetic import ceil_divide, coalesce_zero
from shelfmark.mining.tallies import (
    EDGES_PER_BLOCK,
    find_best_merges,
    tally_communities,
)
from shelfmark.model import Library
from shelfmark.operators.frames import (
    COMPACT_CODEC,
    ScratchTable,
    materialize,
    settled,
    union_by_name,
    temporary_tables,
)
from shelfmark.operators.joins import (
    fits_broadcast,
    lookup_join,
    repeated_lookup,
    with_group_aggregates,
)
from shelfmark.operators.numbering import number_rows
from shelfmark.reports.relations import books_read

logger = logging.getLogger(__name__)

READER, BOOK = "reader", "book"

# Modularity has converged once an iteration without merges raises it by less than this.
TOLERANCE = 0.001

# Each member's adjacency list is salted into rows of about this many edges.
EDGES_PER_SALT = 200

# A member with a higher degree than this is a hub, so there are at most about two hubs per block.
HUB_DEGREE_THRESHOLD = EDGES_PER_BLOCK // 2

Join = Callable[[DataFrame], DataFrame]


def _build_adjacency_lists(links: DataFrame, side: str, other_side: str) -> DataFrame:
    """Return each ``member``'s degree (``links``) and neighbours (``members``), with one row per salt (``lane``)."""
    edges = links.select(f"{side}_id", f"{other_side}_id").toDF("member", "other")
    degrees = materialize(edges.groupBy("member").agg(count("*").alias("links")))
    salt = pmod(F.hash("other"), ceil_divide(col("links"), EDGES_PER_SALT)).alias(
        "lane"
    )
    salted_groups = lookup_join(edges, degrees, "member", spread_by="other").groupBy(
        "member", "links", salt
    )
    return materialize(
        salted_groups.agg(sort_array(collect_list("other")).alias("members"))
    )


def _with_shares(members: DataFrame, total_edges: int) -> DataFrame:
    """Return each member's ``community`` and that community's ``share`` of all edges on this side of the graph."""
    shares = members.groupBy("community").agg(
        (F.sum("links") / total_edges).alias("share")
    )
    shares = shares if fits_broadcast(shares) else materialize(shares)
    return lookup_join(members, shares, "community", spread_by="member").select(
        "member", "community", "share"
    )


def _select_members(tallies: DataFrame) -> DataFrame:
    return tallies.where(isnotnull("links")).select("member", "links", "community")


def _merges(gains: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the ``target`` of each ``community`` that merges in this iteration.

    Each community proposes its highest-gain target, and a merge target never moves itself. A target's best candidate
    is always accepted. Others are accepted if their gain exceeds their worst-case loss against the other candidates.
    """

    def expected_edge_share(books: Column, readers: Column) -> Column:
        return col("readers") * books + col("books") * readers

    pair = least("community", "target"), greatest("community", "target")
    proposals = materialize(
        gains.groupBy("community")
        .agg(F.max(struct("gain", xxhash64(*pair), "target")).alias("best"))
        .join(weights, "community")
        .select("community", "books", "readers", "best.gain", "best.target")
    )
    # When two communities propose each other, the one with the smaller label is the target.
    reversed_pairs = proposals.select(
        col("target").alias("community"), col("community").alias("target")
    )
    mutual = proposals.join(reversed_pairs, ["community", "target"], "left_semi").where(
        col("community") > col("target")
    )
    untargeted = proposals.join(
        reversed_pairs.select("community").distinct(), "community", "left_anti"
    )
    excluded_targets = mutual.select(col("community").alias("target"))
    candidates = with_group_aggregates(
        union_by_name(
            [
                mutual,
                lookup_join(
                    untargeted,
                    excluded_targets,
                    "target",
                    "left_anti",
                    spread_by="community",
                ),
            ]
        ),
        ["target"],
        F.sum("books").alias("all_books"),
        F.sum("readers").alias("all_readers"),
        F.max(struct("gain", "community"))["community"].alias("favourite"),
        spread_by="community",
    )
    max_loss = expected_edge_share(
        col("all_books") - col("books"), col("all_readers") - col("readers")
    )
    is_accepted = (col("community") == col("favourite")) | (
        col("gain") > F.round(max_loss, 15)
    )
    return materialize(candidates.where(is_accepted).select("community", "target"))


def _compute_community_weights(
    tallies: DataFrame, readers: DataFrame, total_edges: int
) -> DataFrame:
    """Return each community's fractions of all edges incident to its ``books``, to its ``readers``, and ``inside`` it."""
    edge_counts = [
        tallies.select("community", col("links").alias("books"), "inside"),
        readers.select("community", col("links").alias("readers")),
    ]
    shares = (
        (coalesce_zero(F.sum(name)) / total_edges).alias(name)
        for name in ("books", "readers", "inside")
    )
    return materialize(union_by_name(edge_counts).groupBy("community").agg(*shares))


@dataclass(frozen=True)
class _CommunityDetector:
    """Modularity optimizer. ``with_books`` and ``with_readers`` join books or readers to all ``total`` edges.

    ``hubs`` holds, for each side of the graph, the degrees of the members that must be split across ``blocks``.
    """

    with_books: Join
    with_readers: Join
    hubs: dict[str, dict[int, int]]
    blocks: int
    total: int
    seed: int

    def _choose(self, side: str, candidates: DataFrame, *extra_cols: str) -> DataFrame:
        """Assign each member to the community where its surplus is largest, breaking ties by a seeded hash.

        A hub has several rows, of which only one has a non-null ``links``.
        """

        def tie_break_key(community: Column) -> Column:
            return struct(
                xxhash64(lit(self.seed), community), community.alias("community")
            )

        best_community = array_max(transform("tied", tie_break_key))["community"].alias(
            "community"
        )
        tallies = tally_communities(candidates, self.hubs[side], self.blocks)
        tallies = materialize(
            tallies.select("member", "links", "surplus", best_community, *extra_cols),
            COMPACT_CODEC,
        )
        if not self.hubs[side]:
            return tallies
        is_hub = col("links") >= min(self.hubs[side].values())
        window = Window.partitionBy("member").orderBy(
            desc("surplus"), tie_break_key(col("community")).desc()
        )
        hub_updates = {
            "community": first("community").over(window),
            "links": when(row_number().over(window) == 1, col("links")),
        }
        return union_by_name(
            [
                tallies.where(~is_hub),
                materialize(tallies.where(is_hub).withColumns(hub_updates)),
            ]
        )

    def readers_for(self, books: DataFrame) -> DataFrame:
        return _select_members(
            self._choose(READER, self.with_books(_with_shares(books, self.total)))
        )

    def improve(self, books: DataFrame) -> tuple[DataFrame, float, bool]:
        """Run one iteration. Return the new book assignments, the pre-merge modularity, and whether any merge occurred."""
        readers = self.readers_for(books)
        tallies = self._choose(
            BOOK,
            self.with_readers(_with_shares(readers, self.total)),
            "communities",
            "counts",
        )
        internal_degree = get(
            "counts", (array_position("communities", col("community")) - 1).cast("int")
        )
        weights = _compute_community_weights(
            tallies.withColumn("inside", internal_degree), readers, self.total
        )
        is_large = (col("books") + col("readers")) * self.blocks > 1
        modularity, large_communities = weights.agg(
            coalesce_zero(F.sum(col("inside") - col("books") * col("readers"))),
            collect_list(when(is_large, col("community"))),
        ).first()

        merges = _merges(
            find_best_merges(
                tallies, weights, large_communities, self.total, self.blocks
            ),
            weights,
        )
        merged = lookup_join(
            _select_members(tallies), merges, "community", "left", spread_by="member"
        )
        books = merged.select(
            "member", "links", coalesce("target", "community").alias("community")
        )
        return books, modularity, not merges.isEmpty()

    def settle(self, books: DataFrame) -> DataFrame:
        """Update the book assignments until convergence. Each iteration frees the previous iteration's tables."""
        modularity = -1.0
        checkpoint = ScratchTable(books.sparkSession)
        books = checkpoint.write(books)
        while True:
            prev_modularity = modularity
            prev_checkpoint = checkpoint
            checkpoint = ScratchTable(books.sparkSession)
            with temporary_tables():
                books, modularity, has_merges = self.improve(books)
                books = checkpoint.write(books)
            prev_checkpoint.remove()
            logger.info("The communities have a modularity of %.4f", modularity)
            if not has_merges and modularity - prev_modularity < TOLERANCE:
                return books


@settled
def _label_edges(links: DataFrame, seed: int) -> DataFrame:
    """Label each edge with the communities of its two endpoints, in the ``reader`` and ``book`` columns."""
    links = materialize(links)
    total_edges = max(links.count(), 1)
    num_blocks = max(
        links.sparkSession.sparkContext.defaultParallelism,
        total_edges // EDGES_PER_BLOCK,
    )
    adjacency = {
        BOOK: _build_adjacency_lists(links, BOOK, READER),
        READER: _build_adjacency_lists(links, READER, BOOK),
    }
    degrees = {
        side: df.where(col("lane") == 0).select("member", "links")
        for side, df in adjacency.items()
    }
    hubs = {
        side: dict(df.where(col("links") > HUB_DEGREE_THRESHOLD).collect())
        for side, df in degrees.items()
    }
    singletons = degrees[BOOK].withColumn("community", col("member"))
    with (
        repeated_lookup(
            adjacency[BOOK].drop("links"), "member", spread_by="lane"
        ) as with_books,
        repeated_lookup(
            adjacency[READER].drop("links"), "member", spread_by="lane"
        ) as with_readers,
    ):
        detector = _CommunityDetector(
            with_books, with_readers, hubs, num_blocks, total_edges, seed
        )
        books = detector.settle(singletons)
        readers = detector.readers_for(books)

    sizes = books.groupBy("community").agg(F.sum("links").alias("links"))
    community_ids = number_rows(sizes, "number", [desc("links"), "community"]).drop(
        "links"
    )
    for members, side, other_side in ((readers, READER, BOOK), (books, BOOK, READER)):
        assignments = lookup_join(
            members, community_ids, "community", spread_by="member"
        )
        assignments = materialize(
            assignments.select("member", col("number").cast("int")).toDF(
                f"{side}_id", side
            )
        )
        links = lookup_join(
            links, assignments, f"{side}_id", spread_by=f"{other_side}_id"
        )
    return links.select("reader_id", "book_id", READER, BOOK)


def reading_communities(lib: Library, seed: int) -> DataFrame:
    """Return the community of every borrowed book and borrower, with its total and intra-community edge counts.

    An edge links a reader to a catalogued book they borrowed. Communities are numbered from 1 by descending edge count.
    """
    edges = _label_edges(books_read(lib).drop("genre_id"), seed)
    endpoints = stack(
        lit(2), lit(READER), "reader_id", READER, lit(BOOK), "book_id", BOOK
    )
    member_cols = ("member_type", "member_id", "community_id")
    return (
        edges.select(
            endpoints.alias(*member_cols), (col(READER) == col(BOOK)).alias("inside")
        )
        .groupBy(*member_cols)
        .agg(count("*").alias("links"), count_if("inside").alias("links_inside"))
    )


def community_profiles(lib: Library, members: DataFrame) -> DataFrame:
    """Aggregate book, genre and reader statistics per community for shelf planning."""
    is_book = col("member_type") == BOOK
    book_stats = (
        members.where(is_book)
        .join(lib.books, col("member_id") == col("book_id"))
        .groupBy("community_id", "genre_id")
        .agg(
            count("*").alias("books"),
            F.sum("total_copies").alias("copies"),
            F.max(struct("links_inside", "title")).alias("leader"),
        )
        .groupBy("community_id")
        .agg(
            F.sum("books").alias("books"),
            F.sum("copies").alias("copies"),
            count("*").alias("genres"),
            F.max(struct("books", "genre_id"))["genre_id"].alias("top_genre_id"),
            (F.max("books") / F.sum("books")).alias("top_genre_share"),
            F.max("leader")["title"].alias("top_title"),
        )
    )
    reader_stats = (
        members.where(~is_book)
        .groupBy("community_id")
        .agg(
            count("*").alias("readers"),
            (F.sum("links_inside") / F.sum("links")).alias("inside_share"),
        )
    )
    return reader_stats.join(book_stats, "community_id", "full").fillna(
        0, ["readers", "books", "copies", "genres"]
    )
