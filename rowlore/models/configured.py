"""Build models from spec strings given on the command line or in the Spark session config."""

import importlib

from pyspark.sql import SparkSession

from rowlore.models.base import Embedder, LanguageModel

EMBEDDER_SETTING = "spark.rowlore.embedder"
LANGUAGE_MODEL_SETTING = "spark.rowlore.languageModel"

_BUILT_IN = {
    "hashing": "rowlore.models.offline.hashing_embedder",
    "extractive": "rowlore.models.offline.extractive_model",
    "onnx": "rowlore.models.onnx.onnx_embedder",
    "endpoint": "rowlore.models.endpoint.endpoint_model",
}


def model_from_spec(spec: str) -> Embedder | LanguageModel:
    """Build a model from ``factory`` or ``factory:argument``.

    The factory is ``hashing``, ``extractive``, ``onnx``, ``endpoint`` or any ``package.module.function``.
    """
    factory, *args = spec.split(":", 1)
    module, _, function = _BUILT_IN.get(factory, factory).rpartition(".")
    if not module:
        raise ValueError(
            f"{factory!r} is neither one of {list(_BUILT_IN)} nor the dotted name of a function."
        )
    return getattr(importlib.import_module(module), function)(*args)


def get_configured_embedder(spark: SparkSession) -> Embedder:
    return model_from_spec(spark.conf.get(EMBEDDER_SETTING, "hashing:384"))


def get_configured_language_model(spark: SparkSession) -> LanguageModel:
    return model_from_spec(spark.conf.get(LANGUAGE_MODEL_SETTING, "extractive"))
