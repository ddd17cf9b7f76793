"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each task deduplicates the words of its partition in bounded blocks and applies the merges in a single pass
in rank order (``pair_index``). Each text's ids are then assembled from those of its words. No shuffle is needed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from rowlore.functions.batches import build_binary_array
from rowlore.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_bytes,
)
from rowlore.llm.frames import prepare_session, iter_text_slices
from rowlore.llm.pair_index import merge_words
from rowlore.llm.vocabulary import Vocabulary
from rowlore.settings import Limit

# Bytes of a partition's text that share one pair index. A task needs about fifteen times as much memory.
BLOCK_BYTES = Limit("spark.rowlore.llm.encoderBlockBytes", 8 * 2**20)

PACKED_ID_BYTES = 4

# Latin-1 letters followed by punctuation. Covers most space-delimited fragments and allows a vectorized split.
_PLAIN_FRAGMENT = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-&(-/:;?]*)$"


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    ids: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text into the ``ids`` column, without truncation. Null and empty texts produce no tokens.

    Special tokens aren't added, but are recognised when they appear literally in the text. Invalid UTF-8
    bytes are read as U+FFFD. Every row is encoded, including duplicates.

    Args:
        packed: return the ids as one binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    block_bytes = BLOCK_BYTES.of(spark)

    @arrow_udf("binary" if packed else "array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fragments = (
            _split_fragments(texts, broadcast_vocab.value)
            for batch in batches
            for texts in iter_text_slices(batch)
        )
        for block in _blocks(fragments, block_bytes):
            for encoded in _encode_block(block, broadcast_vocab.value):
                yield _packed(encoded) if packed else encoded
            pa.default_memory_pool().release_unused()

    return documents.withColumn(
        ids, bpe_encode.asNondeterministic()(make_valid_utf8(text))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids: str = "token_ids",
    text: str = "decoded",
) -> DataFrame:
    """Decode ``ids``, given as an array or packed binary, into the ``text`` column, including special tokens.

    Null and unknown ids are skipped, and a null ``ids`` value decodes to an empty string. If the tokenizer
    has no decoder, the raw tokens from its file are joined with spaces.
    """
    prepare_session(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        (vocabulary.spellings, vocabulary.separator)
    )

    @arrow_udf("binary")
    def bpe_decode(column: pa.Array) -> pa.Array:
        id_to_token, separator = broadcast_vocab.value
        token_ids, offsets = _unpack_token_ids(column)
        tokens = id_to_token.take(
            pa.array(token_ids, mask=(token_ids < 0) | (token_ids >= len(id_to_token)))
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        return pc.binary_join(to_list_array(tokens, offsets), pa.scalar(separator))

    return df.withColumn(text, make_valid_utf8(bpe_decode(ids).cast("string")))


def _split_fragments(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Split each text into fragments that can be encoded independently."""
    texts = texts.cast(pa.string()).fill_null("")
    if vocabulary.lowercase_words:
        return pc.ascii_split_whitespace(texts)
    return to_list_array(texts, np.arange(len(texts) + 1))


def _blocks(
    batches: Iterable[pa.ListArray], block_bytes: int
) -> Iterator[list[pa.ListArray]]:
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += len(flatten_bytes(batch.values)[0]) + len(batch.values) + len(batch)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _encode_block(
    block: list[pa.ListArray], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    """Yield the token ids for each batch. Clears ``block`` in place once its fragments are deduplicated."""
    batch_offsets = [batch.offsets.to_numpy() for batch in block]
    dict_encoded = pa.chunked_array(
        [batch.values for batch in block]
    ).dictionary_encode()
    block.clear()
    if not dict_encoded.num_chunks:
        return
    ids = _encode_fragments(dict_encoded.chunk(0).dictionary, vocabulary)
    indices = pa.chunked_array([chunk.indices for chunk in dict_encoded.chunks])
    for text_offsets in batch_offsets:
        yield _concat_selected_lists(
            ids, indices[: text_offsets[-1]].combine_chunks(), text_offsets
        )
        indices = indices[text_offsets[-1] :]


def _encode_fragments(fragments: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Split fragments into words, apply BPE merges once per distinct word, and return each fragment's ids."""
    matches = pc.extract_regex(fragments, _PLAIN_FRAGMENT)
    is_plain = (
        matches.is_valid().to_numpy(zero_copy_only=False) & vocabulary.lowercase_words
    )
    plain_splits = matches.filter(is_plain)
    fallback_splits = vocabulary.split(fragments.filter(~is_plain).to_pylist())
    fallback_words = [word for words in fallback_splits for word in words]

    words = [pc.utf8_lower(plain_splits.field("letters")), plain_splits.field("marks")]
    words.append(
        pa.array(
            [word if isinstance(word, bytes) else b"" for word in fallback_words],
            pa.binary(),
        )
    )
    dict_encoded = pa.concat_arrays(
        [to_binary_array(part) for part in words]
    ).dictionary_encode()
    special_ids = list(vocabulary.special_ids.values())
    special_id_lists = to_list_array(
        np.array(special_ids, np.int32), np.arange(len(special_ids) + 1)
    )
    ids = pa.concat_arrays(
        [merge_words(dict_encoded.dictionary, vocabulary), special_id_lists]
    )

    plain_indices, fallback_indices = np.split(
        dict_encoded.indices.to_numpy().copy(), [2 * len(plain_splits)]
    )
    for i, word in enumerate(fallback_words):
        if isinstance(word, int):
            fallback_indices[i] = len(dict_encoded.dictionary) + special_ids.index(word)
    sizes = np.full(len(fragments), 2)
    sizes[~is_plain] = [len(words) for words in fallback_splits]
    indices = np.empty(sizes.sum(), np.int32)
    plain_mask = np.repeat(is_plain, sizes)
    indices[plain_mask], indices[~plain_mask] = (
        plain_indices.reshape(2, -1).T.ravel(),
        fallback_indices,
    )
    return _concat_selected_lists(ids, indices, sizes_to_offsets(sizes))


def _concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate them within each row delimited by ``offsets``."""
    selected = lists.take(indices)
    return to_list_array(selected.values, selected.offsets.to_numpy()[offsets])


def _packed(ids: pa.ListArray) -> pa.Array:
    end_offsets = PACKED_ID_BYTES * ids.offsets.to_numpy()[1:].astype(np.int64)
    return build_binary_array(ids.values.to_numpy().astype("<u4"), end_offsets).cast(
        pa.binary()
    )


def _unpack_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_nested(column.type):
        sizes = pc.list_value_length(column).fill_null(0).to_numpy()
        return column.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
    data, offsets = flatten_bytes(column)
    if (offsets % PACKED_ID_BYTES).any():
        raise ValueError(f"Packed ids must have {PACKED_ID_BYTES} bytes each.")
    return data.view("<u4"), offsets // PACKED_ID_BYTES
