"""NumPy utilities shared by the text operators. Ragged data is stored as a flat array plus row ``offsets``."""

import numpy as np
import pyarrow as pa

from rowlore.functions.batches import get_binary_buffers

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_rows(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its row."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_binary_array(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    data, offsets = get_binary_buffers(to_binary_array(texts))
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_words(
    data: np.ndarray, offsets: np.ndarray, byte_to_class: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and each text's offsets into those hashes.

    A word is a run of bytes of the same class. Class 0 bytes are delimiters.
    """
    byte_classes = byte_to_class.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_indices]
    return _hash_spans(
        data, starts, boundaries[word_indices + 1] - starts
    ), np.searchsorted(starts, offsets)


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash non-empty spans in 8-byte blocks, mixing each block with its distance from the end of the span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (sizes + 7) >> 3
    block_offsets = positions_within_rows(block_counts) << 3
    bytes_left = np.repeat(sizes, block_counts) - block_offsets
    blocks = (
        uint64_view[np.repeat(starts, block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    prefix_sums = np.cumsum(
        mix64(mix64(blocks) + bytes_left.view(np.uint64) * GOLDEN_GAMMA)
    )[np.cumsum(block_counts) - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
