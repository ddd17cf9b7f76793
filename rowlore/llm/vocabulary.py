"""Reading a byte-level BPE tokenizer file into arrays that tasks can use."""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

NO_RANK = -1

# Byte-level files spell these bytes as the character of the same number, and the others as U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_OTHER_BYTES, 0x100)
)

# The settings of a tokenizer that lower-cases its text, drops white space and parts letters from punctuation.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tables. Their size is that of its file, whatever the corpus.

    Attributes:
        byte_ids, last_byte_ids: the token of each byte inside a word and at its end.
        pair_keys, pair_ranks: the pairs that merge, sorted for searching, and the rank of each.
        merges: per rank, the left token, the right token and the token that they become.
        spellings, separator: what each token decodes to, and what stands between two tokens.
        special_ids: the tokens that are recognised in a text before anything else is done to it.
        splitter: the file's normalizer and pre-tokenizer, without its merges.
        lowercase_words: whether those only lower-case, drop white space and part letters from punctuation.
    """

    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merges: np.ndarray
    spellings: pa.Array
    separator: bytes
    special_ids: dict[str, int]
    splitter: Tokenizer
    lowercase_words: bool

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of tokens merges, or ``NO_RANK``."""
        keys = _pair_keys(left, right)
        places = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[places] == keys, self.pair_ranks[places], NO_RANK
        )

    def split(self, texts: list[str]) -> list[list[bytes | int]]:
        """Each text as the words that are merged one by one, with the ids of special tokens between them."""
        names = sorted(self.special_ids, key=len, reverse=True)
        specials = re.compile(f"({'|'.join(map(re.escape, names)) or '(?!)'})")
        normalizer = self.splitter.normalizer
        pre_tokenizer = self.splitter.pre_tokenizer

        def words(part: str) -> list[bytes | int]:
            if part in self.special_ids:
                return [self.special_ids[part]]
            found = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(part) if normalizer else part
            )
            return [_token_to_bytes(word) for word, _ in found]

        return [
            [word for part in specials.split(text) if part for word in words(part)]
            for text in texts
        ]


def load_vocabulary(file: str, folder: str | None = None) -> Vocabulary:
    """Read a tokenizer file. A bare name is looked for in ``folder``, by default ``$TOKENIZER_DIR``.

    Raises:
        ValueError: if the file asks for something that would be encoded differently here.
    """
    spec = json.loads(
        Path(folder or os.environ.get("TOKENIZER_DIR", ""), file).read_text("utf-8")
    )
    _check_supported(spec)
    model, ids = spec["model"], spec["model"]["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int32
    ).reshape(-1, 3)
    _check_merge_order(merges)
    keys = _pair_keys(merges[:, 0], merges[:, 1])
    ranks = np.argsort(keys).astype(np.int32)

    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    spell = _token_to_bytes if spec["decoder"] else str.encode
    spellings = {number: spell(token) for token, number in ids.items()}
    spellings |= {number: token.encode() for token, number in special_ids.items()}
    letters = [chr(letter) for letter in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)]
    without_merges = spec | {
        "model": model | {"vocab": {}, "merges": []},
        "added_tokens": [],
    }
    return Vocabulary(
        byte_ids=np.array([ids[letter] for letter in letters], np.int32),
        last_byte_ids=np.array(
            [ids[letter + (model["end_of_word_suffix"] or "")] for letter in letters],
            np.int32,
        ),
        pair_keys=np.append(keys[ranks], np.iinfo(np.int64).max),
        pair_ranks=np.append(ranks, np.int32(NO_RANK)),
        merges=merges,
        spellings=pa.array(
            [spellings.get(number) for number in range(max(spellings) + 1)], pa.binary()
        ),
        separator=b"" if spec["decoder"] else b" ",
        special_ids=special_ids,
        splitter=Tokenizer.from_str(json.dumps(without_merges)),
        lowercase_words=(spec["normalizer"] or {}).get("normalizers")
        == _LOWERCASE_NORMALIZERS
        and spec["pre_tokenizer"].get("pretokenizers") == _WORD_SPLITTERS
        and all(re.fullmatch(r"<\S+>", token) for token in special_ids),
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(
        spec["pre_tokenizer"]
    ):
        raise ValueError("Only byte-level BPE tokenizers are supported.")
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in ("single_word", "lstrip", "rstrip") if token[option]
        ]
        unsupported += (
            ["normalized"] if token["normalized"] and spec["normalizer"] else []
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    if unsupported:
        raise ValueError(
            f"These tokenizer options aren't supported: {', '.join(sorted(set(unsupported)))}."
        )


def _check_merge_order(merges: np.ndarray) -> None:
    """One sweep through the ranks is enough only if no merge makes a token that an earlier merge uses."""
    ranks = np.arange(len(merges))
    made_at = np.full(merges.max(initial=0) + 1, -1)
    np.maximum.at(made_at, merges[:, 2], ranks)
    if (made_at[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError(
            "The tokenizer's merges aren't in the order in which they were learned."
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _token_to_bytes(word: str) -> bytes:
    return word.translate(_CHAR_TO_BYTE).encode("latin-1")
