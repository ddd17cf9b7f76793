"""Tests for the offline models and the adapters for external models."""

import hashlib
import io
import json
import pickle
import shutil
import struct
import sys
import unicodedata
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from rowlore.models import endpoint
from rowlore.models.base import Embedder
from rowlore.models.configured import EMBEDDER_SETTING, model_from_spec
from rowlore.models.offline import extractive_model, hashing_embedder
from rowlore.models.onnx import onnx_embedder
from rowlore.plans import corpus
from tests.spies import NO_DELAY_RETRY, Notebook

VOCABULARY = ["[UNK]", "[CLS]", "[SEP]", "red", "shoe", "product"]


def compute_reference_hash_embedding(text: str, dim: int) -> list[int]:
    vector = [0] * dim
    for is_word, characters in groupby(
        text.lower(), lambda character: unicodedata.category(character)[0] in "LN"
    ):
        if is_word:
            for hash_value in struct.unpack(
                ">4I", hashlib.md5("".join(characters).encode()).digest()
            ):
                vector[hash_value // 2 % dim] += -1 if hash_value % 2 else 1
    return vector


@pytest.fixture(scope="module")
def loaded_embedder() -> Embedder:
    """Return a warmed-up embedder whose lazy imports have already run."""
    embedder = hashing_embedder(24)
    embedder.embed(["first"])
    return embedder


@given(st.lists(st.text() | st.text(" \t_#aAzZ09İΣ½é"), min_size=1, max_size=5))
def test_batch_hashing_matches_reference_implementation(loaded_embedder, texts):
    assert loaded_embedder.embed(texts).tolist() == [
        compute_reference_hash_embedding(text, 24) for text in texts
    ]


@pytest.mark.parametrize("repeats", [127, 128, 8191, 40_000])
def test_large_token_counts_do_not_overflow(loaded_embedder, repeats):
    text = " ".join(["again"] * repeats)
    assert loaded_embedder.embed([text, "once"]).tolist() == [
        compute_reference_hash_embedding(text, 24),
        compute_reference_hash_embedding("once", 24),
    ]


def test_tokenizer_matches_exactly_unicode_letters_and_numbers():
    text = " ".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    assert hashing_embedder(768).embed([text]).tolist() == [
        compute_reference_hash_embedding(text, 768)
    ]


@pytest.mark.parametrize(
    "reply",
    [[[1.0]], [[1.0, 2.0]] * 2, [[1.0, float("nan")]]],
    ids=["short", "extra", "nan"],
)
def test_embedder_rejects_invalid_model_output(reply):
    with pytest.raises(ValueError, match="wrong returned"):
        Embedder(name="wrong", dim=2, load=lambda: lambda texts: reply).embed(["text"])


def test_failed_embedding_call_is_retried():
    outcomes = [[[1.0]], None, None]

    def flaky_embed(texts: list[str]):
        return outcomes.pop() or 1 / 0

    assert Embedder(
        name="flaky", dim=1, load=lambda: flaky_embed, retry=NO_DELAY_RETRY
    ).embed(["text"]).tolist() == [[1.0]]


def test_model_is_loaded_once_per_worker(tmp_path):
    load_recorder = Notebook(tmp_path)

    def load():
        load_recorder.note("loaded")
        return lambda texts: [[0.0]]

    pickled_embedder = cloudpickle.dumps(Embedder(name="heavy", dim=1, load=load))
    for _ in range(3):
        pickle.loads(pickled_embedder).embed(["text"])
    assert load_recorder.take() == ["loaded"]


def test_extractive_model_unescapes_text_and_raises_without_context_sentence():
    generate = extractive_model().ready()
    assert generate('Context: [{"a":"say \\"hi\\"\\n"},{"b":"no"}]') == 'say "hi"\n'
    for prompt in ('Context: []\nQuestion: [{"a":"decoy"}]', 'Context: [{"a":null}]'):
        with pytest.raises(ValueError):
            generate(prompt)


def test_models_are_resolved_from_spec_strings():
    assert (
        model_from_spec("hashing:16").dim
        == model_from_spec("rowlore.models.offline.hashing_embedder:16").dim
        == 16
    )
    assert (
        model_from_spec("endpoint:https://models.example.com:8443/a").name
        == "https://models.example.com:8443/a"
    )
    with pytest.raises(ValueError):
        model_from_spec("unheard_of")


def test_endpoint_request_includes_prompt_sampling_parameters_and_token(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.BytesIO(b'[{"generated_text": "Fine."}]')

    monkeypatch.setattr(endpoint, "urlopen", fake_urlopen)
    # The token and response are dummy test values.
    monkeypatch.setenv(endpoint.TOKEN_ENV_VAR, "not-a-real-token")
    assert (
        endpoint.endpoint_model("https://models.example.com").load()(
            "Well?", temperature=0.8
        )
        == "Fine."
    )
    (request,) = requests
    parameters = {"return_full_text": False, "temperature": 0.8}
    assert json.loads(request.data) == {"inputs": "Well?", "parameters": parameters}
    assert request.get_header("Authorization") == "Bearer not-a-real-token"


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*pair) for pair in fields)


@pytest.fixture
def one_hot_model(tmp_path) -> str:
    """Return the directory of a tiny ONNX model whose one-hot token vectors yield bag-of-words embeddings."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {word: i for i, word in enumerate(VOCABULARY)}, "[UNK]"
        )
    )
    tokenizer.normalizer = tokenizers.normalizers.Lowercase()
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 2), ("[CLS]", 1)
    )
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    float_type = 1
    int64_type = 7
    vocab_size = len(VOCABULARY)
    embedding_table = encode_protobuf(
        (1, vocab_size),
        (1, vocab_size),
        (2, float_type),
        (8, "table"),
        (9, np.eye(vocab_size, dtype="<f4").tobytes()),
    )
    gather_node = encode_protobuf(
        (1, "table"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
    )
    tensors = [("input_ids", int64_type), ("tokens", float_type)]
    graph_input, graph_output = (
        encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, dtype)))))
        )
        for name, dtype in tensors
    )
    graph = encode_protobuf(
        (1, gather_node),
        (2, "one_hot"),
        (5, embedding_table),
        (11, graph_input),
        (12, graph_output),
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return str(tmp_path)


def test_onnx_embedder_pools_all_windows_and_ignores_padding(one_hot_model):
    vectors = onnx_embedder(one_hot_model, max_tokens=4).embed(
        ["red " * 99 + "shoe", "Red", ""]
    )
    token_counts = np.array(
        [[0, 50, 50, 99, 1, 0], [0, 1, 1, 1, 0, 0], [0, 1, 1, 0, 0, 0]]
    )
    assert vectors == pytest.approx(
        token_counts / np.linalg.norm(token_counts, axis=1, keepdims=True)
    )


def test_corpus_is_embedded_with_model_from_session_config(
    spark, data, configure, one_hot_model
):
    configure({EMBEDDER_SETTING: f"onnx:{one_hot_model}"})
    data.add("shop_products", [{"id": 1, "name": "Red Shoe"}]).with_other_tables_empty()
    (document,) = corpus.embed_with_model(spark, data.path).collect()
    red, shoe, product = document.embedding[3:]
    assert document.norm == pytest.approx(1) and product == 2 * red == 2 * shoe > 0


def test_model_name_depends_on_file_contents_not_path(one_hot_model, tmp_path_factory):
    copied_model_dir = shutil.copytree(
        one_hot_model, tmp_path_factory.mktemp("models") / "copy"
    )
    assert onnx_embedder(copied_model_dir).name == onnx_embedder(one_hot_model).name
    tokenizer_path = copied_model_dir / "tokenizer.json"
    tokenizer_path.write_text(tokenizer_path.read_text().replace("shoe", "boot"))
    assert onnx_embedder(copied_model_dir).name != onnx_embedder(one_hot_model).name
