"""Model interfaces. A model object is a lazy loader; each worker loads the underlying model once."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

import numpy as np

from rowlore.retry import RetryPolicy


@dataclass(frozen=True, kw_only=True, eq=False)
class _ModelLoader:
    name: str
    load: Callable[[], Callable]
    retry: RetryPolicy = RetryPolicy()
    # Each task deserializes its own copy of the loader. The token gives all copies the same cache key on a worker.
    _token: str = field(
        default_factory=lambda: uuid.uuid4().hex, init=False, repr=False
    )

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _ModelLoader) and self._token == other._token

    def __hash__(self) -> int:
        return hash(self._token)


@lru_cache(maxsize=2)
def _load_model(recipe: _ModelLoader) -> Callable:
    return recipe.load()


@dataclass(frozen=True, kw_only=True, eq=False)
class Embedder(_ModelLoader):
    """An embedding model: ``load()`` returns a function that maps a list of texts to one vector per text.

    ``name`` is stored with a collection to prevent questions from being embedded with a different model.
    """

    dim: int
    batch_size: int = 1024

    def embed(self, texts: list[str]) -> np.ndarray:
        """Return one embedding row per text, as float32 unless the model returns int8 or int16.

        Raises if retries are exhausted, or if the output has the wrong shape or non-finite values.
        """
        matrix = np.ascontiguousarray(self.retry.call(_load_model(self), texts))
        if matrix.shape != (len(texts), self.dim):
            raise ValueError(
                f"{self.name} returned shape {matrix.shape}, not {(len(texts), self.dim)}."
            )
        if matrix.dtype in (np.int8, np.int16):
            return matrix
        matrix = matrix.astype(np.float32, copy=False)
        if not np.isfinite(matrix).all():
            raise ValueError(f"{self.name} returned a value that is not finite.")
        return matrix


@dataclass(frozen=True, kw_only=True, eq=False)
class LanguageModel(_ModelLoader):
    """A language model: ``load()`` returns a function that generates text from a prompt and sampling parameters.

    ``concurrency`` is the number of in-flight requests per task, for remote models.
    """

    sampling: Mapping[str, Any] = field(default_factory=dict)
    concurrency: int = 1

    def ready(self) -> Callable[[str], str]:
        """Load the model and return a function that answers one prompt, raising once retries are exhausted."""
        model = _load_model(self)

        def call_model(prompt: str) -> str:
            if not isinstance(text := model(prompt, **self.sampling), str):
                raise TypeError(
                    f"{self.name} returned {type(text).__name__} instead of text."
                )
            return text

        return lambda prompt: self.retry.call(call_model, prompt)
