"""A language model served by an HTTP text-generation endpoint."""

import json
import os
from functools import partial
from urllib.request import Request, urlopen

from rowlore.models.base import LanguageModel

TOKEN_ENV_VAR = "ROWLORE_ENDPOINT_TOKEN"


def endpoint_model(
    url: str, concurrency: int = 4, timeout_seconds: float = 120
) -> LanguageModel:
    """Create a model that POSTs ``{"inputs": prompt, "parameters": sampling}`` and returns the ``generated_text``.

    The bearer token is read from ``ROWLORE_ENDPOINT_TOKEN`` on each executor, so it never
    ends up in a query plan or a table.
    """
    return LanguageModel(
        name=url,
        load=lambda: partial(_generate, url, timeout_seconds),
        concurrency=concurrency,
    )


def _generate(url: str, timeout_seconds: float, prompt: str, **sampling) -> str:
    body = {"inputs": prompt, "parameters": {"return_full_text": False, **sampling}}
    request = Request(
        url, json.dumps(body).encode(), {"Content-Type": "application/json"}
    )
    if token := os.environ.get(TOKEN_ENV_VAR):
        request.add_unredirected_header("Authorization", f"Bearer {token}")
    with urlopen(request, timeout=timeout_seconds) as response:
        result = json.load(response)
    return (result[0] if isinstance(result, list) else result)["generated_text"]
