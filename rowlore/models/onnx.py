"""Pretrained sentence embedding models in ONNX format. Requires the ``onnx`` extra on the executors."""

import hashlib
from functools import partial
from pathlib import Path

import numpy as np

from rowlore.functions.scoring import l2_normalize
from rowlore.models.base import Embedder

_WINDOW_BATCH_SIZE = 32


def onnx_embedder(model_dir: str, max_tokens: int = 256) -> Embedder:
    """The model whose ``model.onnx`` and ``tokenizer.json`` lie in a folder that every machine can read.

    A text's vector is the mean of its token vectors, scaled to length 1. A text longer than
    ``max_tokens`` isn't cut off: it is read in windows, and all of their tokens count. The model's
    name is a digest of its files and window, so a collection knows it wherever it lies and refuses any other.
    """
    load = partial(_SentenceModel, model_dir, max_tokens)
    digest = hashlib.sha256(str(max_tokens).encode())
    # Large models store their weights in external data files that share the model file's prefix.
    for path in [
        *sorted(Path(model_dir).glob("model.onnx*")),
        Path(model_dir, "tokenizer.json"),
    ]:
        with path.open("rb") as file:
            digest.update(hashlib.file_digest(file, "sha256").digest())
    return Embedder(
        name=f"onnx-{digest.hexdigest()[:16]}", dim=load()(["size"]).shape[1], load=load
    )


class _SentenceModel:
    def __init__(self, model_dir: str, max_tokens: int):
        import onnxruntime
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(str(Path(model_dir, "tokenizer.json")))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._text_tokens = max_tokens - self._tokenizer.num_special_tokens_to_add(
            is_pair=False
        )
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            Path(model_dir, "model.onnx"), options
        )

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows = [
            (text_idx, ids)
            for text_idx, text in enumerate(texts)
            for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        text_indices, token_ids = zip(*windows)
        starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
        window_sums = np.vstack(
            [
                self._token_sums(token_ids[start : start + _WINDOW_BATCH_SIZE])
                for start in starts
            ]
        )
        sums = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(sums, list(text_indices), window_sums)
        return l2_normalize(sums)

    def _windows(self, text: str) -> list[list[int]]:
        tokens = self._tokenizer.encode(text, add_special_tokens=False)
        tokens.truncate(self._text_tokens)
        first_window = self._tokenizer.post_process(tokens)
        return [window.ids for window in (first_window, *first_window.overflowing)]

    def _token_sums(self, windows: tuple[list[int], ...]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = [token for window in windows for token in window]
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        outputs = self._session.run(
            None, {node.name: inputs[node.name] for node in self._session.get_inputs()}
        )
        return (outputs[0] * mask[:, :, None]).sum(axis=1)
