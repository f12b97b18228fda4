"""Delta and varint encoding (seven bits per byte) of sorted integers, to reduce the shuffle size of long lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 2**_PAYLOAD_BITS
_VARINT_LIMITS = np.array(
    [_CONTINUATION_BIT**length for length in range(1, 10)], np.uint64
)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def pack_slices(
    values: np.ndarray, base_indices: np.ndarray, end_indices: np.ndarray
) -> pa.Array:
    """Encode ``values[base + 1 : end]`` as one binary value for each pair of base and end indices."""
    deltas = np.diff(values, prepend=values[:1]).view(np.uint64)
    lengths = np.searchsorted(_VARINT_LIMITS, deltas, side="right") + 1
    offsets = np.append(0, np.cumsum(lengths))
    encoded = (
        np.repeat(deltas, lengths)
        >> (concat_ranges(0, lengths) * _PAYLOAD_BITS).view(np.uint64)
    ).astype(np.uint8) | _CONTINUATION_BIT
    encoded[offsets[1:] - 1] -= _CONTINUATION_BIT
    sizes = offsets[end_indices] - offsets[base_indices + 1]
    buffers = [
        np.append(0, np.cumsum(sizes)),
        encoded[concat_ranges(offsets[base_indices + 1], sizes)],
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(base_indices), [None, *map(pa.py_buffer, buffers)]
    ).cast(pa.binary())


def unpack_slices(
    packed: pa.Array, base_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode each slice relative to its base value. Return the concatenated values and the count per slice."""
    _, offsets, encoded = packed.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(packed.type) else np.int32
    )
    offsets = offsets[packed.offset : packed.offset + len(packed) + 1]
    encoded = np.frombuffer(encoded or b"", np.uint8)[offsets[0] : offsets[-1]]
    varint_ends = np.flatnonzero(encoded < _CONTINUATION_BIT)
    payloads = (encoded & (_CONTINUATION_BIT - 1)).astype(np.int64) << concat_ranges(
        0, np.diff(varint_ends, prepend=-1)
    ) * _PAYLOAD_BITS
    prefix_sums = np.append(0, np.cumsum(payloads)[varint_ends])
    bounds = np.searchsorted(varint_ends, offsets - offsets[0])
    counts = np.diff(bounds)
    return (
        prefix_sums[1:] + np.repeat(base_values - prefix_sums[bounds[:-1]], counts),
        counts,
    )
