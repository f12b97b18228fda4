import random
from collections import Counter
from itertools import groupby

import pytest

from shelfmark import Store
from shelfmark.llm import queries
from shelfmark.llm.passages import (
    SuffixIndex,
    drop_repeated_passages,
    select_minimizer_suffixes,
)
from shelfmark.llm.suffixes import WindowSpec
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    make_documents,
    generate_text,
    read_sample_texts,
    sha256,
)
from tests.support import make_df, rows


def reference_passage_removal(texts, length):
    """Return the maximal removed spans and the remaining bytes of each text, computed by brute force."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + length]
        for text in encoded_texts
        for i in range(len(text) - length + 1)
    )
    results = []
    for text in encoded_texts:
        drop_mask = [False] * len(text)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                drop_mask[i : i + length] = [True] * length
        spans = [
            list(offsets)
            for removed, offsets in groupby(range(len(text)), drop_mask.__getitem__)
            if removed
        ]
        results.append(
            (
                [(span[0], span[-1] + 1) for span in spans],
                bytes(b for b, removed in zip(text, drop_mask) if not removed),
            )
        )
    return results


def collect_passage_removal(docs, *options):
    results = collect_by_doc_id(
        drop_repeated_passages(docs, *options), "removed", "kept_bytes"
    )
    return [([*map(tuple, spans)], kept_bytes) for spans, kept_bytes in results]


@pytest.fixture(scope="module")
def small_blocks(spark):
    """Create a session with 37-row Arrow batches, so groups of equal suffixes often cross batch boundaries."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def test_handles_boundaries_overlaps_and_long_texts(spark):
    min_length_passage = generate_text(60, 1).encode("ascii", "ignore").decode()[:200]
    short_passage = "x" + "ab cd" * 39 + "end"
    distant_passage = generate_text(50, 2)
    texts = [
        None,
        "",
        f"1{min_length_passage}2",
        f"3{min_length_passage}",
        f"4{short_passage}5",
        f"6{short_passage}7",
        "z" * 200,
        "y" * 201,
        "\0" * 450,
        min_length_passage[:120],
        min_length_passage[120:],
        f"é{generate_text(40, 3)}é",
        f"ũ{generate_text(40, 3)}è",
        f"{distant_passage} {generate_text(30_000, 4)} {distant_passage}",
    ]
    expected = reference_passage_removal(texts, 200)
    assert expected[2] == ([(1, 201)], b"12") and expected[4][0] == expected[6][0] == []
    assert collect_passage_removal(make_documents(spark, texts)) == expected


@pytest.mark.parametrize(("length", "batches"), [(18, 3), (40, 1)])
def test_frequent_passages_match_reference_across_arrow_batches(
    small_blocks, length, batches
):
    rng = random.Random(length)

    def generate_noise(max_length):
        return "".join(rng.choices("a\0", k=rng.randint(0, max_length)))

    shared_passages = [
        generate_text(12, 5)[:size] for size in (length - 6, length - 1, 2 * length)
    ]
    texts = [
        generate_noise(25)
        + rng.choice(shared_passages)[rng.randint(0, 2) :]
        + generate_noise(25)
        for _ in range(500)
    ]
    assert collect_passage_removal(
        make_documents(small_blocks, texts), length, batches
    ) == reference_passage_removal(texts, length)


@pytest.mark.parametrize("length", [20, 200])
def test_interrupted_periodic_texts_and_excerpts_match_reference(spark, length):
    rng = random.Random(length)
    texts = ["<" + "-" * 140_000 + ">"]
    for seed in range(300):
        unit = generate_text(60, seed)[
            : rng.choice([1, 2, 3, 7, length // 2, length - 35, length - 5, length + 1])
        ]
        segments = [(unit * 9 * length)[: rng.randint(0, 9 * length)] for _ in range(3)]
        texts += [
            f"{seed}#".join(segments),
            f"{seed}{segments[0][5 : length + 9]}{seed}",
        ]
    texts.append("".join(f"{'a fixed-width record':<40}{i:04}\n" for i in range(200)))
    assert collect_passage_removal(
        make_documents(spark, texts), length, 1
    ) == reference_passage_removal(texts, length)


@pytest.mark.parametrize("unit", [b"-", b"word ", b"one line after another\n"])
def test_periodic_text_yields_few_minimizer_suffixes(unit):
    assert (
        sum(
            len(offsets)
            for _, offsets in WindowSpec(200).elected(unit * (1_000_000 // len(unit)))
        )
        < 100
    )


def test_index_levels_merge_geometrically_and_still_match_new_batches(
    small_blocks, store
):
    index, level_counts = SuffixIndex(), []

    def add_document(doc_id, text):
        return index.add(
            select_minimizer_suffixes(
                make_df(small_blocks, [(doc_id, text)], DOCUMENT_SCHEMA),
                WindowSpec(200),
            )
        )

    for doc_id in range(4):
        assert add_document(doc_id, generate_text(5000, doc_id)).isEmpty()
        index.merge_equal_levels()
        level_counts.append(len(index.levels))
    assert level_counts == [1, 1, 2, 1]
    assert {row.doc.id for row in add_document(9, generate_text(60, 1)).collect()} == {
        1,
        9,
    }
    index.save(Store(small_blocks, store))
    index = SuffixIndex.load(Store(small_blocks, store))
    assert {row.doc.id for row in add_document(10, generate_text(60, 3)).collect()} == {
        3,
        10,
    }


def test_sample_digests_match_reference(spark, sample):
    texts = read_sample_texts(sample)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, (text, (spans, kept_bytes)) in enumerate(
            zip(texts, reference_passage_removal(texts, 200))
        )
    ]
    assert sorted(rows(queries.repeated_passages(spark, sample))) == expected
