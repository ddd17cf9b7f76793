"""Tests for BPE encoding and decoding, checked against the ``tokenizers`` library."""

import hashlib
import json
import sys
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowlore.llm import bpe, jobs
from rowlore.llm.pair_index import merge_words
from rowlore.llm.vocabulary import load_vocabulary
from rowlore.sources.literals import create_literal_df
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    library_tokenizer,
    prose,
    with_clashing_columns,
)
from tests.support import get_executed_plan, collect_sorted_tuples

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
vocabulary_of = cache(load_vocabulary)
tokenizer_of = cache(library_tokenizer)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "It's THEY'LL we'Re 'tis ''s !'s",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "e\u0301 É ΟΔΟΣ İstanbul ẞ ǅ ﬁ Å \u0301",
    "12345 ½ ٣ ① x²",
    "a\x00b\x1c\x1f\x85\xa0\u2028\u3000\u200b\ufeffc",
    "日本語のテキスト 👩‍👩‍👧 한국어",
    "aaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!! hahahahahahaha ......",
    "ab" * 20_000,
]


def generate_random_texts(count: int) -> list[str]:
    rng = Random(0)
    unicode_chars = [
        chr(code_point) for code_point in rng.sample(range(0xE000, 0x20000), 200)
    ]
    alphabet = [
        *map(chr, range(0x250)),
        *unicode_chars,
        chr(sys.maxunicode),
        *(40 * "e't .s"),
    ]
    return ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(count)]


@pytest.mark.parametrize(
    "file, packed", [(WORDS, False), (WORDS, True), (BYTES, False)]
)
def test_encode_and_decode_match_reference_tokenizer(spark, configure, file, packed):
    configure(
        {
            bpe.BLOCK_BYTES.key: 20_000,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
        }
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_random_texts(1500),
        prose(Random(1), 120_000),
        *(300 * [None]),
    ]
    vocabulary = vocabulary_of(file)
    tokenizer = tokenizer_of(file)
    decoded_df = bpe.decode(
        bpe.encode(
            documents(spark, enumerate(texts)).coalesce(2), vocabulary, packed=packed
        ),
        vocabulary,
    )
    for text, (_, token_ids, decoded) in zip(
        texts,
        collect_sorted_tuples(decoded_df, "doc_id", "token_ids", "decoded"),
        strict=True,
    ):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (
            np.frombuffer(token_ids, "<u4").tolist() if packed else token_ids
        ) == expected, text
        assert decoded == tokenizer.decode(expected, skip_special_tokens=False)
        assert file != BYTES or decoded == (text or "")


@settings(deadline=None)
@given(st.lists(st.text("aeht!.", max_size=30), max_size=8))
def test_batched_merges_match_per_word_tokenization(words):
    expected = [
        [token.id for token in tokenizer_of(WORDS).model.tokenize(word)]
        for word in words
    ]
    assert (
        merge_words(pa.array(words, pa.string()), vocabulary_of(WORDS)).to_pylist()
        == expected
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The malformed text is synthetic test data.
    encoded_df = bpe.encode(
        spark.sql("SELECT string(X'61FF62') AS text"), vocabulary_of(WORDS)
    )
    assert (
        encoded_df.select("token_ids").first()[0]
        == tokenizer_of(WORDS).encode("a\ufffdb").ids
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_literal_df(
        spark,
        [(1, [320, None, -1, 10**6, 321]), (2, None), (3, [])],
        "key int, token_ids array<int>",
    )
    assert collect_sorted_tuples(
        bpe.decode(df, vocabulary_of(WORDS)), "key", "decoded"
    ) == [(1, "a</w> b</w>"), (2, ""), (3, "")]


def test_round_trip_preserves_other_columns_and_handles_empty_input(spark):
    def round_trip(df):
        return bpe.decode(
            bpe.encode(with_clashing_columns(df), vocabulary_of(WORDS)),
            vocabulary_of(WORDS),
        )

    assert_clashing_columns_preserved(round_trip(documents(spark, [(None, "text")])))
    assert round_trip(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "change", [{"dropout": 0.1}, {"merges": [["th", "e</w>"], ["t", "h"]]}]
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    spec = json.loads(tokenizer_of(WORDS).to_str())
    (tmp_path / "changed.json").write_text(
        json.dumps(spec | {"model": spec["model"] | change})
    )
    with pytest.raises(ValueError):
        load_vocabulary("changed.json", str(tmp_path))


def test_job_computes_digests_for_all_documents_without_shuffle(spark, sample_corpus):
    tokenizer, expected = tokenizer_of(WORDS), []
    for doc_id, text in collect_sorted_tuples(
        spark.read.parquet(f"{sample_corpus}/documents.parquet"), "doc_id", "text"
    ):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            np.array(token_ids, "<u4"),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(content).hexdigest() for content in hash_inputs),
            )
        )
    digests_df = jobs.token_digests(spark, sample_corpus)
    assert collect_sorted_tuples(
        digests_df
    ) == expected and "hashpartitioning" not in get_executed_plan(digests_df)
