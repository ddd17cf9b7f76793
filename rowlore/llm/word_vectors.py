"""Word vectors from random indexing (Kanerva, Kristoferson and Holst, 2000), with per-document pooling.

Each word has a fixed, sparse, random index vector. Its context vector is the sum of the index vectors of all
words in its context windows across the corpus. The sums take one pass, and partial sums merge by addition. Words
are hashed into a fixed number of buckets, so the table size is independent of the corpus.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowlore.llm.arrays import flatten_bytes, hash_words
from rowlore.llm.frames import prepare_session, iter_text_slices
from rowlore.operators.sizing import input_bytes

_BUCKET_BITS = 15
_BUCKETS = 2**_BUCKET_BITS
_INDEX_SIGNS = (1, -1, 1, -1)
_WORDS_PER_BATCH = 2**13
# Each task emits a full table of partial sums, so its input should be much larger than that table.
_BYTES_PER_TASK = 32 * 2**20

# Alphanumeric runs count as words. So do runs of punctuation and of newlines, which are strong quality signals.
_BYTE_CLASSES = np.ones(256, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = 0
_BYTE_CLASSES[list(string.punctuation.encode())] = 2
_BYTE_CLASSES[ord("\n")] = 3


def learn_word_vectors(
    documents: DataFrame, *, text: str = "text", dim: int = 48, window: int = 2
) -> np.ndarray:
    """Learn a unit vector per word bucket from the full corpus. The result is independent of row order.

    Each vector gives equal weight to the context vector, so that words used in similar contexts are close, and
    the word's own index vector, so that they stay distinguishable. An unseen word has only its index vector.
    """
    contexts = _l2_normalize(compute_context_sums(documents, text, dim, window))
    return _l2_normalize(contexts + _l2_normalize(build_index_vectors(dim))).astype(
        np.float32
    )


def compute_context_sums(
    documents: DataFrame, text: str, dim: int, window: int
) -> np.ndarray:
    """For each word bucket, sum the index vectors of the words within ``window`` positions in the same text."""
    spark = documents.sparkSession
    prepare_session(spark)
    sum_cols = [f"sum_{i}" for i in range(dim)]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_BUCKETS + 1, dim), np.int64)
        positions = _index_positions(dim)
        for batch in batches:
            for texts in iter_text_slices(batch[0]):
                _accumulate_contexts(
                    sums, *hash_words_to_buckets(texts), positions, window
                )
        nonzero_buckets = np.flatnonzero(sums[:_BUCKETS].any(axis=1))
        for chunk in np.array_split(nonzero_buckets, 16):
            yield pa.record_batch([chunk, *sums[chunk].T], ["bucket", *sum_cols])

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        min(input_bytes(documents) // _BYTES_PER_TASK, 2**20),
    )
    schema = ", ".join(f"{name} bigint" for name in ["bucket", *sum_cols])
    partial_sums = (
        documents.select(text)
        .coalesce(num_partitions)
        .mapInArrow(compute_partial_sums, schema)
    )
    totals = (
        partial_sums.groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
    )
    sums = np.zeros((_BUCKETS, dim))
    sums[totals["bucket"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in sum_cols]
    )
    return sums


def build_index_vectors(dim: int) -> np.ndarray:
    """Build an index vector per word bucket, with two +1 and two -1 entries at random positions."""
    vectors = np.zeros((_BUCKETS, dim))
    np.put_along_axis(
        vectors, _index_positions(dim).T[:_BUCKETS], np.array(_INDEX_SIGNS), axis=1
    )
    return vectors


def hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of each word and the word offsets of each text. Hashing is case-sensitive."""
    hashes, offsets = hash_words(*flatten_bytes(texts), _BYTE_CLASSES)
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64), offsets


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean-pool each text's word vectors and append three summary features. A text without words gets all zeros.

    The features are the squared norm of the mean and the mean similarity of adjacent words, which both
    increase with repetition, and the log word count.
    """
    buckets, offsets = hash_words_to_buckets(texts)
    sums = np.zeros((len(texts), vectors.shape[1]))
    similarity_sums = np.zeros(len(texts))
    for text_idx, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
        for start in range(text_start, text_end, _WORDS_PER_BATCH):
            word_vectors = vectors.take(
                buckets[start : min(start + _WORDS_PER_BATCH + 1, text_end)], axis=0
            )
            sums[text_idx] += np.einsum("wd->d", word_vectors[:_WORDS_PER_BATCH])
            similarity_sums[text_idx] += np.einsum(
                "wd,wd->", word_vectors[1:], word_vectors[:-1]
            )
    counts = np.diff(offsets)
    means = sums / np.maximum(counts, 1)[:, None]
    features = [
        np.square(means).sum(axis=1),
        similarity_sums / np.maximum(counts - 1, 1),
        np.log1p(counts),
    ]
    return np.column_stack([means, *features]).astype(np.float32)


def _index_positions(dim: int) -> np.ndarray:
    """Return the entry position for each sign and bucket, plus a padding bucket whose entries cancel out."""
    positions = (
        np.random.default_rng(0)
        .random((_BUCKETS, dim), np.float32)
        .argsort(axis=1, kind="stable")
    )
    return np.ascontiguousarray(
        np.pad(positions[:, : len(_INDEX_SIGNS)], ((0, 1), (0, 0))).T
    )


def _accumulate_contexts(
    sums: np.ndarray,
    buckets: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    window: int,
) -> None:
    buckets = np.insert(buckets, np.repeat(offsets, window), _BUCKETS)
    flat_sums = sums.reshape(-1)
    row_offsets = buckets * sums.shape[1]
    for sign, position_by_bucket in zip(_INDEX_SIGNS, positions):
        col_idx = position_by_bucket.take(buckets)
        for distance in range(1, window + 1):
            np.add.at(flat_sums, row_offsets[distance:] + col_idx[:-distance], sign)
            np.add.at(flat_sums, row_offsets[:-distance] + col_idx[distance:], sign)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
