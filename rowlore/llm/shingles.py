"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017)."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rowlore.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    mix64,
    positions_within_rows,
    hash_words,
)

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)], np.uint8)
_EMPTY = np.iinfo(np.uint64).max
_ROUND_BITS = 16


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes, and the offsets that delimit the sets.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_size``
    words yields one shingle, and a text with no words yields none.
    """
    data, byte_offsets = flatten_bytes(texts)
    words, word_offsets = hash_words(
        _LOWER_CASE.take(data), byte_offsets, _IS_WORD_BYTE
    )
    counts = np.diff(word_offsets)
    # Zero-pad short texts to the length of one shingle.
    padding = np.where(counts > 0, np.maximum(shingle_size - counts, 0), 0)
    words = np.insert(words, np.repeat(word_offsets[1:], padding), 0)
    counts = counts + padding

    ngrams = np.zeros(max(len(words) - shingle_size + 1, 0), np.uint64)
    for step in range(shingle_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += words[step : step + len(ngrams)]
    sizes = np.maximum(counts - shingle_size + 1, 0)
    shingles = ngrams[
        np.repeat(sizes_to_offsets(counts)[:-1], sizes) + positions_within_rows(sizes)
    ]
    offsets = sizes_to_offsets(sizes)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest of each shingle set."""
    sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array(
        [hashlib.sha256(shingle_set).digest()[:16] for shingle_set in sets], pa.binary()
    )


def compute_similarity_sketches(
    shingles: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Compute a sketch of ``bins`` values per set.

    The probability that two sketches match in a bin equals the Jaccard similarity of their sets.

    Each round hashes every shingle to a bin and a value, and a bin keeps the minimum value from the first round
    that fills it. A set is done once all its bins are filled, so a large one needs a single round. After ``bins``
    rounds, each further round maps all shingles to one fixed bin, which guarantees that no bin stays empty.
    """
    sketches = np.full((len(offsets) - 1, bins), _EMPTY)
    flat_sketches = sketches.reshape(-1)
    set_ids = np.flatnonzero(np.diff(offsets))
    sizes = np.diff(offsets)[set_ids]
    for round_idx, seed in enumerate(
        np.arange(1, 2 * bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        if not len(set_ids):
            break
        hashes = mix64(shingles + seed)
        bin_ids = ((hashes & np.uint64(2**32 - 1)).view(np.int64) * bins) >> 32
        values = (hashes >> np.uint64(_ROUND_BITS)) | np.uint64(
            round_idx << (64 - _ROUND_BITS)
        )
        np.minimum.at(
            flat_sketches,
            np.repeat(set_ids * bins, sizes)
            + (bin_ids if round_idx < bins else round_idx - bins),
            values,
        )
        unfilled = (sketches[set_ids] == _EMPTY).any(axis=1)
        if not unfilled.all():
            shingles = shingles[np.repeat(unfilled, sizes)]
            set_ids = set_ids[unfilled]
            sizes = sizes[unfilled]
    return sketches


def hash_bands(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Compute one LSH bucket hash per sketch and band, seeded with the band index."""
    hashes = np.arange(bands, dtype=np.uint64) * GOLDEN_GAMMA
    for values in np.split(sketches, sketches.shape[1] // bands, axis=1):
        hashes = mix64(hashes + values)
    return hashes.view(np.int64)


def are_similar(
    left: pa.Array, right: pa.Array, shingle_size: int, percent: int
) -> np.ndarray:
    """Return whether each pair of texts has a Jaccard similarity of at least ``percent``.

    Compares the full shingle sets. Each distinct text is shingled only once.
    """
    texts = pa.concat_arrays(
        [to_binary_array(left), to_binary_array(right)]
    ).dictionary_encode()
    shingles, offsets = build_shingle_sets(texts.dictionary, shingle_size)
    sets = np.split(shingles, offsets[1:-1])
    pairs = texts.indices.to_numpy().reshape(2, -1)
    overlap = np.array(
        [len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in pairs.T]
    )
    return (overlap > 0) & (
        100 * overlap >= percent * (np.diff(offsets)[pairs].sum(axis=0) - overlap)
    )
