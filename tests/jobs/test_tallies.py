"""Test community detection steps against pure Python, with hubs and large communities split across blocks."""

from collections import Counter
from random import Random

from shelfmark.mining import communities
from shelfmark.mining.tallies import find_best_merges
from tests.support import collect_multiset, make_df, rows


def test_assignment_maximizes_modularity_gain_with_and_without_hub_splitting(
    split_spark,
):
    rng = Random(1)
    shares = {key: (1 + key % 2) / 64 for key in range(-3, 6)}
    candidates = [
        (key, shares[key], [-(2**62), *rng.sample(range(40), 5)])
        for key in rng.choices([*shares], k=60)
    ]
    edge_counts = Counter(
        (member, key) for key, _, members in candidates for member in members
    )
    degrees = Counter(member for *_, members in candidates for member in members)
    candidates_df = make_df(
        split_spark, candidates, "community long, share double, members array<long>"
    ).repartition(3)

    def assign_communities(hubs):
        detector = communities._CommunityDetector(
            None, None, {communities.READER: hubs}, blocks=3, total=360, seed=7
        )
        return detector._choose(communities.READER, candidates_df)

    unsplit_df = assign_communities({})
    split_df = assign_communities({-(2**62): 60})
    assert unsplit_df.count() == len(degrees) == split_df.count() - 2
    assert collect_multiset(communities._select_members(split_df)) == collect_multiset(
        communities._select_members(unsplit_df)
    )
    for member, degree, assigned_community in rows(
        communities._select_members(split_df)
    ):
        gains = {
            key: edge_counts[member, key] - degree * shares[key]
            for key in shares
            if edge_counts[member, key]
        }
        assert (degree, gains[assigned_community]) == (
            degrees[member],
            max(gains.values()),
        )


def test_finds_highest_gain_merges_per_community(split_spark):
    rng = Random(2)
    edge_counts = [
        (key % 12 - 4, rng.sample(range(-4, 8), 3), rng.choices([1, 2, 3], k=3))
        for key in range(30)
    ]
    weights = {
        key: (rng.randrange(1, 9) / 64, rng.randrange(1, 9) / 64)
        for key in range(-4, 9)
    }
    edge_fractions = Counter()
    for key, neighbors, counts in edge_counts:
        for neighbor, count in zip(neighbors, counts, strict=True):
            edge_fractions.update(
                {(key, neighbor): count / 256, (neighbor, key): count / 256}
                if key != neighbor
                else {}
            )
    gains = [
        (
            key,
            neighbor,
            fraction
            - (
                weights[key][1] * weights[neighbor][0]
                + weights[key][0] * weights[neighbor][1]
            ),
        )
        for (key, neighbor), fraction in edge_fractions.items()
    ]
    best_merges = {
        row
        for row in gains
        if 0 < row[2] == max(gain for key, _, gain in gains if key == row[0])
    }
    edge_counts_df = make_df(
        split_spark,
        edge_counts,
        "community long, communities array<long>, counts array<long>",
    ).repartition(3)
    weights_df = make_df(
        split_spark,
        [(k, *w) for k, w in weights.items()],
        "community long, books double, readers double",
    )
    actual = set(
        rows(
            find_best_merges(
                edge_counts_df, weights_df, large=[-1, 2], total=256, blocks=5
            )
        )
    )
    assert best_merges and best_merges <= actual <= best_merges | {
        row for row in gains if row[0] in (-1, 2) and row[2] > 0
    }
