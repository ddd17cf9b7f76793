"""Model test doubles that record calls or inject failures on the executors."""

import json
import sys
import uuid
from pathlib import Path

from pyspark import cloudpickle

from rowlore.models.base import Embedder, LanguageModel
from rowlore.models.offline import hashed_words
from rowlore.retry import RetryPolicy

# Executors can't import the tests package, so pickle this module by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_DELAY_RETRY = RetryPolicy(pause_seconds=0)


class Notebook:
    """Record calls from any process, writing one JSON file per entry."""

    def __init__(self, parent_dir: Path):
        self._folder = parent_dir / f"notes-{uuid.uuid4().hex}"
        self._folder.mkdir()
        self._taken: set[Path] = set()

    def note(self, entry) -> None:
        temp_file = self._folder / uuid.uuid4().hex
        temp_file.write_text(json.dumps(entry))
        temp_file.rename(temp_file.with_suffix(".json"))

    def entries(self) -> list:
        return [json.loads(file.read_text()) for file in self._folder.glob("*.json")]

    def take(self) -> list:
        """Return the entries recorded since the previous ``take()``, sorted."""
        new_files = set(self._folder.glob("*.json")) - self._taken
        self._taken |= new_files
        return sorted(json.loads(file.read_text()) for file in new_files)


def make_spy_embedder(
    recorder: Notebook, dim: int = 8, fails_on: str | None = None
) -> Embedder:
    """Build an offline embedder that records each embedded text. A batch fails if any text contains ``fails_on``."""

    def embed(texts: list[str]):
        if fails_on and any(fails_on in text for text in texts):
            raise ConnectionError("The model is down.")
        for text in texts:
            recorder.note(text)
        return hashed_words(texts, dim)

    return Embedder(name="noting", dim=dim, load=lambda: embed, retry=NO_DELAY_RETRY)


def settings_echo() -> LanguageModel:
    """Build a language model that returns its sampling settings as JSON."""
    return LanguageModel(
        name="echo", load=lambda: lambda prompt, **sampling: json.dumps(sampling)
    )
