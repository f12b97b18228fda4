"""Similarity digests built from statistically improbable features (based on Roussev, 2010).

A feature is a 64-byte window. Windows are ranked by the rarity of their entropy in the corpus, and a window is
selected if it is the rarest in enough of the neighbourhoods that contain it. Selection depends only on nearby
bytes, so a shared passage yields the same features at any offset. Features are stored in a sequence of small
Bloom filters, about 3% of the size of a long text, and texts are compared by the bit overlap of their filters.

The only data shuffled is one fixed-size histogram per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfmark.llm.arrays import (
    chunk_by_size,
    find_run_bounds,
    values,
    sliding_window_min,
)
from shelfmark.llm.documents import text_bytes

# Parameters from the paper: bytes per feature, minimum popularity score, entropy classes and Bloom filter sizing.
WINDOW, MIN_WINS, ENTROPY_CLASSES = 64, 16, 1001
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Shared bits only count once they exceed the expected random overlap by this many standard deviations.
CHANCE_MARGIN = 3

STEP_BYTES = 2**17

# Lookup table of n * log2(n), in fixed point so that cumulative sums do not depend on the starting offset.
_ENTROPY_TERMS = np.round(
    np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1)) * 1024
).astype(np.int32)
_ENTROPY_TERM_DELTAS = np.diff(_ENTROPY_TERMS)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy of each sliding window of bytes, scaled to 0-1000.

    A byte entering or leaving the window changes a single frequency count: the number of identical bytes among
    the 63 before or after it. The entropies can therefore be computed as a cumulative sum.
    """
    matches_before = np.zeros(len(data), np.uint8)
    matches_after = np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    deltas = _ENTROPY_TERM_DELTAS.take(matches_before)
    deltas[WINDOW:] -= _ENTROPY_TERM_DELTAS.take(matches_after[:-WINDOW])
    sums = np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :]
    return (
        (_ENTROPY_TERMS[WINDOW] - sums)
        * (ENTROPY_CLASSES - 1)
        // _ENTROPY_TERMS[WINDOW]
    )


def _classify_windows(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated texts, their offsets and each byte's class (``ENTROPY_CLASSES`` if no window fits)."""
    buffer = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(buffer, np.uint8)
    classes = np.empty(len(buffer), np.int16)
    for start in range(0, len(data) - WINDOW + 1, STEP_BYTES):
        chunk_classes = entropy_classes(data[start : start + STEP_BYTES + WINDOW - 1])
        classes[start : start + len(chunk_classes)] = chunk_classes
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        classes[max(start, end - WINDOW + 1) : end] = ENTROPY_CLASSES
    return buffer, offsets, classes


def _select_feature_windows(
    classes: np.ndarray, entropy_ranks: np.ndarray
) -> np.ndarray:
    """Return offsets of windows that are rarest in at least ``MIN_WINS`` spans of 64 windows (leftmost on ties)."""
    padding = WINDOW - 1
    index_bits = (2 * STEP_BYTES).bit_length()
    selected = [np.empty(0, np.int64)]
    padded = np.pad(classes, padding, constant_values=ENTROPY_CLASSES)
    ranks = np.append(entropy_ranks, ENTROPY_CLASSES).astype(np.int32) << index_bits
    for start in range(0, len(classes), STEP_BYTES):
        chunk_ranks = ranks.take(padded[start : start + STEP_BYTES + 2 * padding])
        minima = sliding_window_min(
            chunk_ranks | np.arange(len(chunk_ranks), dtype=np.int32), WINDOW
        )
        run_starts, run_ends = find_run_bounds(minima)
        popular = minima[run_starts[run_ends - run_starts >= MIN_WINS]]
        offsets = (popular[popular < ranks[-1]] & (2**index_bits - 1)).astype(
            np.int64
        ) - padding
        selected.append(start + offsets[(offsets >= 0) & (offsets < STEP_BYTES)])
    return np.concatenate(selected)


def _build_bloom_filters(hashes: np.ndarray) -> bytes:
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * np.uint64(
        FILTER_BITS.bit_length() - 1
    )
    bits = np.zeros((-(-len(hashes) // FEATURES_PER_FILTER), FILTER_BITS), bool)
    bits[
        np.arange(len(hashes)) // FEATURES_PER_FILTER,
        (hashes >> shifts[:, None]) & np.uint64(FILTER_BITS - 1),
    ] = True
    return np.packbits(bits).tobytes()


def compute_digests(texts: Sequence[bytes], entropy_ranks: np.ndarray) -> list[bytes]:
    """Return the similarity digest of each text. A text shorter than one window is hashed as a single feature."""
    buffer, text_offsets, classes = _classify_windows(texts)
    feature_offsets = _select_feature_windows(classes, entropy_ranks)
    hashes = np.fromiter(
        (
            xxhash.xxh3_64_intdigest(buffer[i : i + WINDOW])
            for i in feature_offsets.tolist()
        ),
        np.uint64,
    )
    bounds = np.searchsorted(feature_offsets, text_offsets).tolist()
    return [
        _build_bloom_filters(
            np.uint64([xxhash.xxh3_64_intdigest(text)])
            if 0 < len(text) < WINDOW
            else hashes[start:end]
        )
        for text, start, end in zip(texts, bounds, bounds[1:])
    ]


def containment_score(digest: bytes, other: bytes) -> float:
    """Return how much of the smaller digest is contained in the larger one, from 0 to 1.

    Each filter of the smaller digest is scored against its best match: the bit overlap above chance, as a
    fraction of the maximum possible. The result is the mean score, weighted by each filter's set-bit count.
    """
    if digest == other or not digest or not other:
        return float(digest == other)
    by_size = sorted(
        (digest, other), key=lambda data: (int.from_bytes(data).bit_count(), data)
    )
    smaller, larger = (
        np.frombuffer(data, np.uint64).reshape(-1, FILTER_BITS // 64)
        for data in by_size
    )
    weights, larger_counts = (
        np.bitwise_count(filters).sum(axis=1, dtype=np.float64)
        for filters in (smaller, larger)
    )
    density, total = larger_counts / FILTER_BITS, 0.0
    for bloom_filter, weight in zip(smaller, weights):
        max_overlap = np.minimum(larger_counts, weight)
        stddev = np.sqrt(weight * (1 - weight / FILTER_BITS) * density * (1 - density))
        cutoff = np.minimum(weight * density + CHANCE_MARGIN * stddev, max_overlap - 1)
        overlap = np.bitwise_count(larger & bloom_filter).sum(axis=1)
        total += weight * max(((overlap - cutoff) / (max_overlap - cutoff)).max(), 0.0)
    return min(total / weights.sum(), 1.0)


def rank_entropy_classes(docs: DataFrame) -> np.ndarray:
    """Rank entropy classes by their frequency in the corpus, rarest first, breaking ties by higher entropy.

    Nearly constant windows (below 10% of the maximum entropy) are uninformative and rank last. Store the
    result with the digests, which are only comparable if they were computed with the same ranks.
    """

    def compute_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for texts in chunk_by_size(
            values(batch["text"] for batch in batches), STEP_BYTES
        ):
            counts += np.bincount(_classify_windows(texts)[2], minlength=len(counts))
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": counts[:-1]}
        )

    histograms = docs.select(text_bytes().alias("text")).mapInArrow(
        compute_histogram, "entropy long, windows long"
    )
    window_counts = dict(histograms.groupBy("entropy").sum("windows").collect())
    order = sorted(
        range(ENTROPY_CLASSES),
        key=lambda n: (n < ENTROPY_CLASSES // 10, window_counts.get(n, 0), -n),
    )
    return np.argsort(order)


def fingerprint(text: Column | str, entropy_ranks: np.ndarray) -> Column:
    """Return a binary digest of the full text (256 bytes per filter), using ranks from ``rank_entropy_classes``.

    Null and empty texts produce an empty digest. Identical texts produce identical digests regardless of batching.
    """

    @arrow_udf("binary")
    def digest_udf(batch: pa.Array) -> pa.Array:
        chunks = chunk_by_size(values([batch]), STEP_BYTES)
        return pa.array(
            [
                digest
                for texts in chunks
                for digest in compute_digests(texts, entropy_ranks)
            ],
            pa.binary(),
        )

    return digest_udf(text_bytes(text))


def likeness(digest: Column | str, other: Column | str) -> Column:
    """Return the ``containment_score`` of two digest columns.

    Null is treated as an empty digest, which scores 1 against another empty digest and 0 otherwise.
    """

    @arrow_udf("double")
    def containment_udf(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(values([left_digests]), values([right_digests]))
        return pa.array(
            (containment_score(left or b"", right or b"") for left, right in pairs),
            pa.float64(),
        )

    return containment_udf(digest, other)
