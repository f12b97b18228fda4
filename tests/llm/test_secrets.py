"""Tests for secret detection. All credentials are fake and grant no access."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shelfmark.llm import queries
from shelfmark.llm.secrets import CHARACTER_CLASSES, find_secrets, max_window_entropy
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    uses_python_workers,
    read_sample_texts,
    sha256,
)

RANDOM_TOKEN = "q7Zp+L2xVd9/Rk4mWc8TyB1nHs6Gj3Fe"
UPPER_HEX = "9F3A7C1E5B08D2464E7B1A9C"


def reference_secret_spans(text):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, **options):
    return [
        list(map(tuple, spans))
        for spans in collect_by_doc_id(
            find_secrets(make_documents(spark, texts), **options), "secrets"
        )
    ]


def test_rules_match_reference_regexes(split_spark):
    fragments = [
        "Token",
        "PASSWD",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "AKIA",
        "Q7" * 4,
        "0a" * 6,
        "x.",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=a token=abcdef",
        "0" * 24,
        "token=token=x",
        "é token='hunter22' " * 20_000,
    ]
    rule_spans = [
        [span for span in spans if span[0] != "entropy"]
        for spans in collect_secret_spans(split_spark, texts)
    ]
    assert rule_spans == [reference_secret_spans(text or "") for text in texts]


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_rolling_entropy_matches_naive_computation(spark, characters):
    rng = random.Random(1)
    window_size = characters.window
    texts = [
        "".join(
            rng.choices(characters.letters[: rng.randint(1, 70)], k=rng.randint(1, 90))
        )
        for _ in range(80)
    ]

    def reference_max_entropy(text):
        window_counts = (
            Counter(text[start : start + window_size]).values()
            for start in range(len(text) - window_size + 1)
        )
        return max(
            (
                -sum(n / window_size * math.log2(n / window_size) for n in counts)
                for counts in window_counts
            ),
            default=0,
        )

    result = make_documents(spark, texts).withColumn(
        "bits", max_window_entropy(col("text"), characters)
    )
    assert collect_by_doc_id(result, "bits") == pytest.approx(
        list(map(reference_max_entropy, texts)), abs=1e-8
    )


def test_flags_high_entropy_tokens_and_ignores_benign_strings(spark):
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "TheQuickBrownFoxJumpsOverTheLazyDog",
        "/usr/share/java/quick-box/jumpy_fez/2024",
        "3f2b8c1e-9a7d-4e60-b5f4-1c8d2e7a9b03",
        "1209384756102938475610",
        f"{RANDOM_TOKEN}EXAMPLE",
        "Ab" * 20_000,
    ]
    texts = [
        f"🙂 {RANDOM_TOKEN}.",
        f"({UPPER_HEX})",
        "A" * 3000 + RANDOM_TOKEN,
        *benign_texts,
    ]
    assert (
        collect_secret_spans(spark, texts)
        == [[("entropy", 2, 34)], [("entropy", 1, 25)], [("entropy", 0, 3032)]]
        + [[]] * 7
    )


def test_allow_list_is_configurable_and_never_suppresses_rule_matches(spark):
    texts = [f"secret={RANDOM_TOKEN}"]
    assert collect_secret_spans(spark, texts, allow_list=[]) == [
        [("assign", 0, 39), ("entropy", 7, 39)]
    ]
    assert collect_secret_spans(spark, texts, allow_list=["^q7Zp"]) == [
        [("assign", 0, 39)]
    ]


def test_sample_matches_reference_without_python_workers(spark, larger_sample):
    result = queries.secret_spans(spark, larger_sample)
    assert not uses_python_workers(result)
    actual = collect_by_doc_id(
        result, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for (*counts, digest, spans), text in zip(
        actual, read_sample_texts(larger_sample), strict=True
    ):
        expected = [
            f"{rule}:{start}:{end}" for rule, start, end in reference_secret_spans(text)
        ]
        assert counts == [
            sum(span.startswith(rule) for span in expected)
            for rule in ("assign", "access", "hex")
        ]
        assert digest == sha256(",".join(expected)) and set(expected) <= set(
            spans.split(",")
        )
