"""Offline baseline models that need no download or service. Matching is lexical, not semantic."""

import hashlib
import json
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowlore.models.base import Embedder, LanguageModel
from rowlore.retry import RetryPolicy

_WORD = re.compile(r"[^\W_]+")
_LOWER_OR_SPACE = bytes(
    ord(chr(byte).lower()) if byte < 128 and chr(byte).isalnum() else 32
    for byte in range(256)
)
_CONTEXT_START = re.compile(r'\[\{"|\[\]')


def hashing_embedder(dim: int | str) -> Embedder:
    """Create a feature hashing embedder (Weinberger et al., 2009) over lowercased alphanumeric tokens.

    Each token's MD5 digest is split into four 32-bit integers. Each adds 1 if even or -1 if odd, at the index
    given by its remaining bits modulo ``dim``. The sums are integers, so dot products are exact.
    """
    return Embedder(
        name=f"hashing-{dim}",
        dim=int(dim),
        load=lambda: partial(hashed_words, dim=int(dim)),
    )


def hashed_words(texts: list[str], dim: int) -> np.ndarray:
    """Compute the vectors for ``hashing_embedder``, hashing each distinct word in the batch once."""
    words = _tokenize(texts)
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    digests = b"".join(
        [hashlib.md5(word, usedforsecurity=False).digest() for word in vocabulary]
    )
    hashes = np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.uint32)
    max_sum = 4 * pc.max(words.value_lengths()).as_py()
    sum_dtype = np.int16 if max_sum <= np.iinfo(np.int16).max else np.int64
    positions = ((hashes >> 1) % dim).astype(np.intp)
    signs = 1 - 2 * (hashes & 1).astype(sum_dtype)
    signs[vocabulary == b""] = 0

    word_ids = encoded.indices.to_numpy()
    flat_idx = positions.take(word_ids, axis=0).ravel()
    flat_idx += np.repeat(
        np.arange(len(texts)) * dim, 4 * words.value_lengths().to_numpy()
    )
    sums = np.zeros(len(texts) * dim, sum_dtype)
    np.add.at(sums, flat_idx, signs.take(word_ids, axis=0).ravel())
    return sums.reshape(len(texts), dim)


def _tokenize(texts: list[str]) -> pa.ListArray:
    """Split each text into lowercase words, with a fast path for ASCII. The first and last word may be empty."""
    normalized = [
        (
            text.encode().translate(_LOWER_OR_SPACE)
            if text.isascii()
            else " ".join(_WORD.findall(text.lower())).encode()
        )
        for text in texts
    ]
    return pc.ascii_split_whitespace(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )


def extractive_model() -> LanguageModel:
    """Create a model that returns the first sentence of the prompt's context, or raises if there is none."""
    return LanguageModel(
        name="extractive",
        load=lambda: first_context_sentence,
        retry=RetryPolicy(pause_seconds=0),
    )


def first_context_sentence(prompt: str, **sampling) -> str:
    match = _CONTEXT_START.search(prompt)
    if match is None or match.group() == "[]":
        raise ValueError("The prompt has no context to answer from.")
    payload, _ = json.JSONDecoder().raw_decode(prompt, match.start() + 1)
    (sentence,) = payload.values()
    if sentence is None:
        raise ValueError("The best hit has no sentence.")
    return sentence
