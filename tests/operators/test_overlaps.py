from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest

from shelfmark.operators import overlaps
from shelfmark.operators.combinations import CombinationSearch
from shelfmark.operators.gaps import pack_slices, unpack_slices
from shelfmark.operators.overlaps import OverlapSearch
from tests.support import Stopped, collect_multiset, make_df, rows

# These configs treat members as all rare, mixed or all common, and assign sets to one or several buckets (lanes).
# The last one forces recursive splitting by member, even with so few distinct sets.
SEARCH_CONFIGS = [
    {},
    {"max_rare": 12, "lane_members": 6},
    {"max_rare": 0},
    {"max_rare": 12, "combinations": CombinationSearch(small_group=2, few_pairs=0)},
]


@pytest.fixture(scope="module")
def sets():
    """Return random sets with four frequent members, plus a universal set, duplicates and sets too small to match."""
    rng = Random(5)
    random_sets = {
        set_id: {
            member
            for member in range(-4, 60)
            if rng.random() < (0.8 if member < 0 else 2 / (member + 6))
        }
        for set_id in range(-5, 75)
    }
    return {
        **random_sets,
        100: set(range(-4, 60)),
        101: random_sets[1],
        102: random_sets[1],
        103: {-1, -2},
        2**62: {-1, -2, -3},
    }


def make_memberships(spark, sets):
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ]
    return make_df(spark, memberships + memberships[:50], "set_id long, member long")


def reference_overlaps(sets):
    return [
        (
            set_id,
            other_id,
            len(sets[set_id] & sets[other_id]),
            len(sets[set_id] & sets[other_id]) / len(sets[set_id] | sets[other_id]),
        )
        for set_id, other_id in permutations(sets, 2)
        if len(sets[set_id] & sets[other_id]) >= 3
    ]


@pytest.mark.parametrize("split", SEARCH_CONFIGS, ids=str)
@pytest.mark.parametrize("threshold", [0.2, 0.5])
def test_similar_pairs_match_brute_force(spark, sets, split, threshold):
    expected = Counter(
        pair
        for pair in reference_overlaps(sets)
        if pair[0] < pair[1] and pair[3] >= threshold
    )
    assert (
        expected
        and collect_multiset(
            OverlapSearch(3, threshold, **split).pairs(make_memberships(spark, sets))
        )
        == expected
    )


@pytest.mark.parametrize("split", SEARCH_CONFIGS, ids=str)
def test_nearest_sets_match_brute_force(shuffling_spark, sets, split):
    ranked_pairs = sorted(
        reference_overlaps(sets), key=lambda pair: (-pair[3], -pair[2], pair[1])
    )
    expected = Counter(
        (*pair, position)
        for set_id in sets
        for position, pair in enumerate(
            [pair for pair in ranked_pairs if pair[0] == set_id][:4], start=1
        )
    )
    assert (
        collect_multiset(
            OverlapSearch(3, **split).nearest(
                make_memberships(shuffling_spark, sets), 4
            )
        )
        == expected
    )


def test_members_shared_by_all_sets_do_not_cause_pair_explosion(spark):
    """All five billion pairs qualify, so this test only finishes if the search avoids generating them."""
    memberships_df = spark.range(300_000).selectExpr(
        "id div 3 AS set_id", "id % 3 AS member"
    )
    neighbor_counts_df = (
        OverlapSearch(3).nearest(memberships_df, 2).groupBy("other_id").count()
    )
    assert sorted(rows(neighbor_counts_df)) == [(0, 99_999), (1, 99_999), (2, 2)]


@pytest.mark.parametrize("own_members", [0, 12], ids=["nearest", "above a threshold"])
def test_candidate_count_scales_near_linearly_for_sets_with_frequent_members(
    spark, monkeypatch, own_members
):
    """Each set has 8 of 40 frequent members, so a self-join on member would cost 16x as much on the 4x input."""
    candidate_counts = []
    original_pairs = CombinationSearch.pairs

    def count_candidates_and_abort(*args):
        candidate_counts.append(original_pairs(*args).count())
        raise Stopped

    monkeypatch.setattr(CombinationSearch, "pairs", count_candidates_and_abort)
    for num_sets in (2000, 8000):
        frequent_members = {
            set_id: Random(set_id).sample(range(-40, 0), 8)
            for set_id in range(num_sets)
        }
        df = make_memberships(
            spark,
            {
                set_id: [
                    *frequent_members[set_id],
                    *range(set_id * 12, set_id * 12 + own_members),
                ]
                for set_id in frequent_members
            },
        )
        with pytest.raises(Stopped):
            (
                OverlapSearch(3, 0.2, 100).pairs(df)
                if own_members
                else OverlapSearch(3, 0, 100).nearest(df, 10)
            )
    assert candidate_counts[1] < 5 * candidate_counts[0]


def test_packed_slices_round_trip_deltas_of_any_size():
    values = np.array([-(2**63), 5, 132, 260, 2**40, 2**63 - 1, 3, 4])
    starts = np.array([6, 0, 5, 1, 6])
    ends = np.array([8, 6, 6, 4, 8])
    unpacked, counts = unpack_slices(
        pack_slices(values, starts, ends)[1:], values[starts[1:]]
    )
    assert (list(unpacked), list(counts)) == ([*values[1:6], 132, 260, 4], [5, 0, 2, 1])


@pytest.fixture
def bytes_sent(spark, monkeypatch):
    """Return an accumulator of the bytes shuffled in the posting lists of larger sets."""
    total_bytes = spark.sparkContext.accumulator(0)
    original_list_larger_holders = overlaps.list_larger_holders

    def track_bytes(batches, **kwargs):
        for batch in original_list_larger_holders(batches, **kwargs):
            total_bytes.add(sum(map(len, batch["larger"].to_pylist())))
            yield batch

    monkeypatch.setattr(overlaps, "list_larger_holders", track_bytes)
    return total_bytes


def test_size_filter_prunes_sets_too_large_to_reach_threshold(
    shuffling_spark, bytes_sent
):
    sets = {1: range(3), 2: range(15), 3: [0, 1, 2, *range(100, 173)]}
    assert rows(
        OverlapSearch(3, 0.2).pairs(make_memberships(shuffling_spark, sets))
    ) == [(1, 2, 3, 0.2)]
    assert bytes_sent.value == 3


def test_nearest_search_shuffles_one_byte_per_cooccurrence(shuffling_spark, bytes_sent):
    sets = {index * 2**50: range(4) for index in range(50)}
    assert (
        OverlapSearch(3).nearest(make_memberships(shuffling_spark, sets), 2).count()
        == 100
    )
    assert bytes_sent.value == 4 * (50 * 49 // 2)


@pytest.mark.parametrize("popular", [2, 3, 7])
def test_pairs_resolved_from_set_indexes_are_exact_and_skip_the_join(
    shuffling_spark, monkeypatch, popular
):
    """With two frequent members, every pair is resolved without a join.

    Three frequent members can reach the minimum overlap on their own. With seven, one is left unflagged.
    """
    rng = Random(popular)
    joined_counts = []
    original_count_shared = overlaps._count_shared_common
    sets = {rng.getrandbits(62): set(rng.sample(range(90), 6)) for _ in range(90)}
    for members in sets.values():
        members.update(member for member in range(-popular, 0) if rng.random() < 0.5)

    def track_joined_pairs(pairs_df, common_df):
        joined_counts.append(pairs_df.count())
        return original_count_shared(pairs_df, common_df)

    monkeypatch.setattr(overlaps, "_count_shared_common", track_joined_pairs)
    ranked_pairs = sorted(
        reference_overlaps(sets), key=lambda pair: (-pair[3], -pair[2], pair[1])
    )
    expected = Counter(
        (*pair, position)
        for set_id in sets
        for position, pair in enumerate(
            [pair for pair in ranked_pairs if pair[0] == set_id][:4], start=1
        )
    )
    assert (
        collect_multiset(
            OverlapSearch(3, max_rare=20).nearest(
                make_memberships(shuffling_spark, sets), 4
            )
        )
        == expected
    )
    assert joined_counts[-1] < len(ranked_pairs) / 2 and (joined_counts[-1] == 0) == (
        popular == 2
    )
