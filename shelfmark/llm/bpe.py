"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

The vocabulary is broadcast and no shuffle is needed. Each chunk of text is split into words, which are
deduplicated before encoding. Each Python worker keeps a fixed-size cache of encoded words, so the merge
loop runs about once per distinct word per worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfmark.llm.arrays import chunk_by_size, values
from shelfmark.llm.documents import text_bytes, with_udf_fields
from shelfmark.llm.word_cache import WordCache

CHUNK_BYTES = 2**20

# Merge ranks indexed by left and then right symbol, and merged symbol ids indexed by rank.
MergeTable = tuple[list[dict[int, int]], list[int]]

# Byte-level pre-tokenization regex. L and N are placeholders for the letter and number character classes.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)

# Fast path for the common case of a word that is a single pre-token.
_ONE_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")

# Letters and numbers assigned after Unicode 16, which the tokenizers library treats as symbols.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or not pretokenizer.get("use_regex", True),
        config.get("normalizer") or pretokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def build_merge_table(
    merges: Mapping[tuple[int, int], tuple[int, int]], n_symbols: int
) -> MergeTable:
    """Build the rank and merged-id lookups for the merge loop. An extra sentinel symbol, -1, never merges."""
    ranks: list[dict[int, int]] = [{} for _ in range(n_symbols + 1)]
    merged_ids = [0] * (max((rank for rank, _ in merges.values()), default=0) + 1)
    for (left, right), (rank, merged_id) in merges.items():
        ranks[left][right], merged_ids[rank] = rank, merged_id
    return ranks, merged_ids


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Load a tokenizer JSON file and broadcast its vocabulary. The broadcast size is independent of the corpus."""
    with open(path, encoding="utf-8") as stream:
        config = json.load(stream)
    _validate_byte_level_bpe(config)
    unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    vocab = config["model"]["vocab"]
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )

    token_bytes = [b""] * (max((vocab | special).values()) + 1)
    for token, token_id in (vocab | special).items():
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    merges = {
        (vocab[left], vocab[right]): (rank, vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    }
    return spark.sparkContext.broadcast(
        {
            "byte_ids": [
                vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)
            ],
            "merges": build_merge_table(merges, len(token_bytes)),
            "special": special,
            "spellings": token_bytes,
            "worker_state": {},
        }
    )


def merge_symbols(symbols: Sequence[int], merges: MergeTable) -> list[int]:
    """Merge adjacent symbols in O(n log n), lowest rank first, breaking ties by leftmost position.

    The symbols form a doubly linked list, and a heap holds each candidate pair's rank and position, packed into
    one integer. An entry is skipped as stale if the rank of the pair at its position has changed.
    """
    (ranks, merged_ids), length = merges, len(symbols)
    # The trailing -1 is a sentinel both after the last symbol and, via index -1, before the first.
    nodes = [*symbols, -1]
    next_index = list(range(1, length + 2))
    prev_index = list(range(-1, length))
    pair_ranks = [*map(dict.get, map(ranks.__getitem__, symbols), nodes[1:]), None]
    heap = [
        rank * length + left for left, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), length)
        if pair_ranks[left] != rank:
            continue
        before, right = prev_index[left], next_index[left]
        next_index[left] = after = next_index[right]
        nodes[left] = merged_id = merged_ids[rank]
        prev_index[after], nodes[right], pair_ranks[right] = left, -1, None
        pair_ranks[before] = rank = ranks[nodes[before]].get(merged_id)
        if rank is not None:
            heappush(heap, rank * length + before)
        pair_ranks[left] = rank = ranks[merged_id].get(nodes[after])
        if rank is not None:
            heappush(heap, rank * length + left)
    return [symbol for symbol in nodes if symbol >= 0]


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return byte offsets at which the text can be split without breaking a pre-token.

    These are spaces known to follow a non-whitespace character, and any other ASCII character that ends a
    run of ASCII letters. A word therefore has the same cache key regardless of trailing punctuation.
    """
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) & (data[1:-1] > ord(" "))) + 2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_other_ascii = ~is_letter & (data < 0x80) & (data != ord(" "))
    letter_run_ends = np.flatnonzero(is_letter[:-1] & is_other_ascii[1:]) + 1
    return np.concatenate(
        (
            space_offsets[~np.isin(data[space_offsets - 2], _MULTIBYTE_SPACE_BYTES)],
            letter_run_ends,
        )
    )


class _Codec:
    """Per-task encoder and decoder for a broadcast vocabulary, whose ``worker_state`` persists across tasks."""

    def __init__(
        self,
        byte_ids: list,
        merges: MergeTable,
        special: dict,
        spellings: list[bytes],
        worker_state: dict,
    ):
        if not worker_state:
            worker_state["cache"] = WordCache(len(spellings))
        self._byte_ids = byte_ids
        self._merges = merges
        self._special = special
        self._cache = worker_state["cache"]
        self._in_special_tokens = np.isin(
            np.arange(256), list("".join(special).encode())
        )
        self._spellings = pa.array([*spellings, b""], pa.binary())
        longest_first = sorted(special, key=len, reverse=True)
        self._special_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        new_chars = re.sub(
            r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
        )
        self._any_script = regex.compile(
            _PRETOKENIZER_PATTERN.format(
                L=rf"[\p{{L}}--[{new_chars}]]", N=rf"[\p{{N}}--[{new_chars}]]"
            ),
            regex.VERSION1,
        )
        # Faster, equivalent pattern for texts whose code points are all below the post-Unicode 16 additions.
        self._early_scripts = regex.compile(
            _PRETOKENIZER_PATTERN.format(L=r"\p{L}", N=r"\p{N}")
        )
        self._later_script = re.compile(f"[{new_chars[0]}-\U0010ffff]")

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = True
        data = np.frombuffer(joined, np.uint8)
        starts = _find_word_starts(data)
        is_boundary[starts[~self._in_special_tokens[data[starts]]]] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, joined))],
        )
        words = words.dictionary_encode()
        encoded = self._cache.ids(words.dictionary, self._encode_word).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(offsets, text_offsets)), encoded.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_word(self, word: bytes) -> list[int]:
        ids = []
        for index, part in enumerate(
            self._special_tokens.split(word.decode(errors="replace"))
        ):
            if index % 2:
                ids.append(self._special[part])
            else:
                for pretoken in self._pieces(part):
                    ids += merge_symbols(
                        [*map(self._byte_ids.__getitem__, pretoken.encode())],
                        self._merges,
                    )
        return ids

    def _pieces(self, text: str) -> Sequence[str] | Iterator[str]:
        if _ONE_LATIN_WORD.fullmatch(text):
            return [text]
        pattern = (
            self._any_script if self._later_script.search(text) else self._early_scripts
        )
        return (
            pattern.findall(text)
            if len(text) <= CHUNK_BYTES
            else (match[0] for match in pattern.finditer(text))
        )


def encode(df: DataFrame, vocabulary: Broadcast, text_col: str = "text") -> DataFrame:
    """Tokenize the full text into ``token_ids``, without adding special tokens, truncating or padding.

    Special tokens that appear literally in the text map to their ids. Null and empty texts produce no ids, and
    invalid UTF-8 is treated as U+FFFD. Rows are encoded independently, so duplicate rows get identical ids.
    """

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            _Codec(**vocabulary.value).encode,
            chunk_by_size(values(batches), CHUNK_BYTES),
        )

    return df.withColumn("token_ids", encode_batches(text_bytes(text_col)))


def decode(
    df: DataFrame, vocabulary: Broadcast, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the concatenated vocabulary strings of the token ids, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(**vocabulary.value).decode, batches)

    return df.withColumn("decoded", decode_batches(ids_col))


def round_trip(
    df: DataFrame, vocabulary: Broadcast, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and ``decode`` in a single UDF, so the data is sent to a Python worker only once."""

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(**vocabulary.value)
        for ids in map(codec.encode, chunk_by_size(values(batches), CHUNK_BYTES)):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

    return with_udf_fields(df, round_trip_batches, text_bytes(text_col))
