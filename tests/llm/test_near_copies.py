import random
from itertools import combinations

import numpy as np
import pytest

from shelfmark.llm import near_copies, prefix_filter, queries, setsketch
from shelfmark.llm.arrays import splitmix64_mix
from shelfmark.llm.near_copies import mark_near_copies
from tests.llm.support import (
    assert_matches_reference_sql,
    collect_by_doc_id,
    make_documents,
    generate_text,
)


def make_hashes(start, end):
    return splitmix64_mix(np.arange(start, end, dtype=np.uint64))


def reference_near_duplicates(texts, threshold_pct):
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in word_lists
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and groups[a] != groups[b]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_pct * len(shingles[a] | shingles[b])
        ):
            min_group, max_group = sorted((groups[a], groups[b]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def collect_near_duplicates(spark, texts, threshold):
    return collect_by_doc_id(
        mark_near_copies(make_documents(spark, texts), threshold),
        "n_shingles",
        "component_id",
        "kept",
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = str(rng.random())
    return " ".join(words)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each set comparison call."""
    original_confirmed = near_copies._confirmed
    pair_counts = []

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_copies, "_confirmed", confirmed_spy)
    return pair_counts


@pytest.mark.parametrize("size", [1, 7, 300, 50_000])
def test_merged_sketches_equal_sketch_of_union(size):
    sketches = setsketch.compute_sketch(make_hashes(0, size)), setsketch.compute_sketch(
        make_hashes(size // 2, 2 * size)
    )
    assert np.array_equal(
        setsketch.merge(*sketches), setsketch.compute_sketch(make_hashes(0, 2 * size))
    )
    assert np.array_equal(
        setsketch.merge(sketches[0], setsketch.compute_sketch(make_hashes(0, 0))),
        sketches[0],
    )


@pytest.mark.parametrize(
    ("size", "other_size", "common"),
    [(100, 100, 0), (400, 200, 200), (18, 18, 16), (50, 50, 50)],
)
def test_joint_estimate_of_jaccard_similarity_is_unbiased(size, other_size, common):
    left_starts = range(0, 200_000, 1000)
    jaccard = common / (size + other_size - common)
    left_sketches = np.array(
        [
            setsketch.compute_sketch(make_hashes(start, start + size))
            for start in left_starts
        ]
    )
    right_starts = (start + size - common for start in left_starts)
    right_sketches = np.array(
        [
            setsketch.compute_sketch(make_hashes(start, start + other_size))
            for start in right_starts
        ]
    )
    estimator = setsketch.JointLikelihood(
        left_sketches, right_sketches, np.full(200, size), np.full(200, other_size)
    )
    assert (
        estimator.estimate().mean() == pytest.approx(jaccard, abs=0.01)
        and estimator.estimate().std() < 0.04
    )
    assert set(estimator.may_reach(0.8, 1e-9)) == {jaccard >= 0.8}


def test_handles_short_blank_long_and_borderline_texts(spark):
    words = generate_text(24, 1).split()
    long_text = generate_text(300_000, 2)
    texts = [
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "b a",
        "É",
        "é",
        " ".join(words),
        " ".join(words[:21]),
    ]
    texts += [
        generate_text(24, 3),
        " ".join(generate_text(24, 3).split()[:20]),
        long_text,
        long_text + " more",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    expected = reference_near_duplicates(texts, 85)
    assert [group for _, group, _ in expected] == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        12,
        12,
        14,
        14,
        16,
    ]
    assert collect_near_duplicates(spark, texts, 0.85) == expected


def test_chains_clusters_and_shared_passages_match_brute_force(
    split_spark, monkeypatch
):
    monkeypatch.setattr(near_copies, "LINKS_PER_TASK", 90)
    rng = random.Random(0)
    texts = [generate_text(150, 4)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng.randint(1, 4), rng))
    texts += [
        apply_random_edits(generate_text(120, 5), rng.randint(0, 5), rng)
        for _ in range(120)
    ]
    texts += [
        f"{generate_text(100, 6)} {generate_text(rng.randint(5, 60), 100 + seed // 2)}"
        for seed in range(100)
    ]
    rng.shuffle(texts)
    assert collect_near_duplicates(
        split_spark, texts, 0.8
    ) == reference_near_duplicates(texts, 80)


def test_large_cluster_and_shared_passage_need_few_comparisons(spark, compared):
    rng = random.Random(1)
    cluster_texts = [
        apply_random_edits(generate_text(200, 7), 1, rng) for _ in range(1500)
    ]
    shared_passage_texts = [
        f"{generate_text(100, 8)} {generate_text(20, 1000 + seed)}"
        for seed in range(1500)
    ]
    assert [
        group
        for _, group, _ in collect_near_duplicates(
            spark, cluster_texts + shared_passage_texts, 0.8
        )
    ] == [0] * 1500 + list(range(1500, 3000))
    assert sum(compared) <= 3000


def test_template_variants_just_below_threshold_avoid_all_pairs_comparison(
    spark, compared
):
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text(150, 9), rng.randint(2, 4), rng)
        for _ in range(900)
    ]
    assert collect_near_duplicates(spark, texts, 0.8) == reference_near_duplicates(
        texts, 80
    )
    assert sum(compared) <= 5 * len(texts)


def test_small_candidate_passes_and_tiles_preserve_recall(spark, monkeypatch, compared):
    monkeypatch.setattr(near_copies, "FIRST_REACH", 2)
    monkeypatch.setattr(near_copies, "REACH_GROWTH", 10)
    monkeypatch.setattr(prefix_filter, "TILE_SIDE", 7)
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(150, 10), rng.choice([2, 3, 3, 3]), rng)
        for _ in range(200)
    ]
    assert collect_near_duplicates(spark, texts, 0.8) == reference_near_duplicates(
        texts, 80
    )
    assert len(compared) == 4


def test_sample_matches_reference_sql(spark, larger_sample):
    assert_matches_reference_sql(queries.near_copy_groups, spark, larger_sample)
