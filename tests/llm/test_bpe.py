import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmark.llm import bpe, queries, recipe
from shelfmark.llm.word_cache import WordCache
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    generate_text,
    read_sample_texts,
    sha256,
)
from tests.support import make_df, rows

# Synthetic inputs that exercise the pre-tokenization rules.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's  they'LL \t\n\n x\r\n\x1c\x85\xa0  12,5 ½",
    "a<|endoftext|> b <|endoftext|><|endoftext|><|endof",
    "ё 漢字 🙂‍🙂 é \x00 � a՘b a\U000323b0b",
    "a" * 30_001,
    " " * 5000 + "x",
    generate_text(170_000, 1),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(recipe.get_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.load_vocabulary(spark, recipe.get_tokenizer_path())


def reference_bpe_merge(symbols, merges):
    while candidates := [
        (merges[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        (_, merged_id), pos = min(candidates)
        symbols = [*symbols[:pos], merged_id, *symbols[pos + 2 :]]
    return symbols


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.tuples(st.integers(0, 8), st.integers(0, 8)), unique=True),
)
def test_priority_queue_merge_matches_naive_merge(symbols, pairs):
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    assert bpe.merge_symbols(
        symbols, bpe.build_merge_table(merges, 9 + len(pairs))
    ) == reference_bpe_merge(symbols, merges)


def test_edge_cases_match_reference_tokenizer_and_round_trip(
    spark, library, vocabulary
):
    result = bpe.decode(
        bpe.encode(make_documents(spark, EDGE_CASE_TEXTS), vocabulary), vocabulary
    )
    expected = [
        (library.encode(text or "", add_special_tokens=False).ids, text or "")
        for text in EDGE_CASE_TEXTS
    ]
    assert collect_by_doc_id(result, "token_ids", "decoded") == expected


def test_unicode_whitespace_before_space_matches_reference_tokenizer(
    spark, library, vocabulary
):
    whitespace_chars = [char for char in map(chr, range(0x3001)) if char.isspace()]
    texts = [f"a{char}{char}  b{char} 's {char}" for char in whitespace_chars]
    expected = [encoding.ids for encoding in library.encode_batch(texts)]
    assert (
        collect_by_doc_id(
            bpe.encode(make_documents(spark, texts), vocabulary), "token_ids"
        )
        == expected
    )


def test_random_texts_match_reference_tokenizer(spark, library, vocabulary):
    fragments = [
        *map(chr, range(0x180)),
        *["<|endoftext|>", "'s", "'ll", " ", "\n", "word", "Z", "щ", "漢"] * 30,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(5000)]
    expected = [encoding.ids for encoding in library.encode_batch(texts)]
    assert (
        collect_by_doc_id(
            bpe.encode(make_documents(spark, texts), vocabulary), "token_ids"
        )
        == expected
    )


@pytest.mark.parametrize("slots", [1, 7, 4096])
def test_word_cache_returns_correct_ids_despite_collisions(slots):
    def encode(word):
        return [70_000 + len(word), *word[:: -2 if b"a" in word else -4]]

    cache = WordCache(80_000, slots)
    rng = random.Random(slots)
    words = [
        char * size + suffix
        for char in (b"a", b"\0")
        for size in range(40)
        for suffix in (b"", b"b", b"\0")
    ]
    for batch in (rng.choices(words, k=size) for size in (0, 1, 300, 300, 300)):
        assert cache.ids(pa.array(batch, pa.binary()), encode).to_pylist() == list(
            map(encode, batch)
        )


def test_cache_hit_skips_encoding():
    cache = WordCache(256, 4096)
    words = pa.array([b"one", b" two"])
    assert cache.ids(words, list) == cache.ids(words, pytest.fail)


def test_decoding_partial_utf8_and_unknown_ids_matches_reference_tokenizer(
    spark, library, vocabulary
):
    partial_char_ids = library.encode("🙂").ids[:1]
    id_lists = [partial_char_ids + [64], [50256, 99_999, 65], []]
    encoded_df = make_df(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 66]])),
        "doc_id long, token_ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_by_doc_id(bpe.decode(encoded_df, vocabulary), "decoded") == [
        *expected,
        "",
        "c",
    ]


def test_sample_token_digests_match_reference_tokenizer(spark, library, larger_sample):
    expected = [
        (
            doc_id,
            len(encoding.ids),
            sha256(",".join(map(str, encoding.ids))),
            sha256(library.decode(encoding.ids, False)),
        )
        for doc_id, encoding in enumerate(
            library.encode_batch(
                read_sample_texts(larger_sample), add_special_tokens=False
            )
        )
    ]
    assert sorted(rows(queries.token_digests(spark, larger_sample))) == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
