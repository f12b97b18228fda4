import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfmark.llm import fingerprints
from shelfmark.llm.fingerprints import (
    compute_digests,
    entropy_classes,
    rank_entropy_classes,
    fingerprint,
    likeness,
    containment_score,
)
from tests.llm.support import collect_by_doc_id, make_documents, generate_text


@pytest.fixture(scope="module")
def rarity(spark):
    return rank_entropy_classes(
        make_documents(
            spark, [None, "", *(generate_text(2000, seed) for seed in range(10))]
        )
    )


def similarity(left, right, rarity):
    return containment_score(*compute_digests([left.encode(), right.encode()], rarity))


def test_rolling_entropy_matches_naive_computation():
    data = (generate_text(100, 0) + "a" * 100).encode() + bytes(range(256))
    window_counts = (
        Counter(data[start : start + 64]).values() for start in range(len(data) - 63)
    )
    expected = [
        -sum(n / 64 * math.log2(n / 64) for n in counts) / 6 * 1000
        for counts in window_counts
    ]
    assert entropy_classes(np.frombuffer(data, np.uint8)) == pytest.approx(
        expected, abs=1.1
    )


def test_entropy_classes_rank_rare_first_and_zero_entropy_last(rarity):
    most_common_class = np.bincount(
        entropy_classes(np.frombuffer(generate_text(2000, 0).encode(), np.uint8))
    ).argmax()
    assert (
        sorted(rarity) == list(range(1001))
        and rarity[1000] < rarity[most_common_class] < rarity[0]
    )


def test_digest_is_independent_of_batching_and_step_size(rarity, monkeypatch):
    texts = [
        generate_text(num_words, num_words).encode()
        for num_words in (0, 1, 9, 10, 20, 3000)
    ] + [b"a" * 64, b"a" * 5000]
    unbatched_digests = [compute_digests([text], rarity)[0] for text in texts]
    monkeypatch.setattr(fingerprints, "STEP_BYTES", 256)
    assert compute_digests(texts, rarity) == unbatched_digests
    assert (
        unbatched_digests[0] == b""
        and all(unbatched_digests[1:])
        and len(unbatched_digests[5]) > 256
    )


@pytest.mark.parametrize("words", [200, 1000, 40_000])
def test_similarity_tracks_overlap_fraction(rarity, words):
    text = generate_text(words, 1)
    other = generate_text(words, 2)
    scores = [
        similarity(
            text, text[: len(text) * n // 4] + other[len(text) * n // 4 :], rarity
        )
        for n in range(4)
    ]
    assert scores == sorted(scores) and scores == pytest.approx(
        [0, 0.25, 0.5, 0.75], abs=0.17
    )
    assert scores[0] < 0.02 and similarity(text, text, rarity) == 1


def test_detects_excerpt_embedded_in_longer_document(rarity):
    excerpt = generate_text(200, 3)
    document = f"{generate_text(300, 4)} {excerpt} {generate_text(5000, 5)}"
    assert (
        similarity(excerpt, document, rarity)
        == similarity(document, excerpt, rarity)
        > 0.7
    )


def test_column_functions_handle_null_empty_short_and_duplicate_texts(spark, rarity):
    docs = make_documents(spark, [None, "", "short", "short", generate_text(300, 6)])
    docs = docs.withColumn("digest", fingerprint("text", rarity))
    scored_df = docs.withColumn(
        "near", likeness("digest", lit(compute_digests([b"short"], rarity)[0]))
    )
    scored_df = scored_df.withColumn(
        "blank", likeness("digest", lit(None).cast("binary"))
    )
    assert collect_by_doc_id(scored_df, "near", "blank") == [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 0),
        (0, 0),
    ]


def test_empty_input_ranks_by_entropy_only(spark):
    empty_df = make_documents(spark, ["a"]).limit(0)
    rarity = rank_entropy_classes(empty_df)
    assert (
        list(rarity) == list(range(1000, -1, -1))
        and empty_df.select(fingerprint("text", rarity)).collect() == []
    )
