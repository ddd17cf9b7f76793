"""Client for reading writer schemas from a schema registry's REST API."""

import json
from collections.abc import Iterable
from functools import lru_cache
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession

from rowlore.retry import RetryPolicy
from rowlore.sources.literals import create_literal_df

SCHEMA = "schema_id bigint, subject string, version_no int, schema_json string"

_PAGE_SIZE = 1000
_SCHEMA_CACHE_SIZE = 10_000
_TIMEOUT_SECONDS = 30


def read(spark: SparkSession, url: str) -> DataFrame:
    """Read all registered Avro schemas, one row per schema id."""
    entries: list[dict] = []
    while page := RetryPolicy().call(
        _get, url, f"schemas?offset={len(entries)}&limit={_PAGE_SIZE}"
    ):
        entries += page
    rows_by_id = {
        entry["id"]: (entry["id"], entry["subject"], entry["version"], entry["schema"])
        for entry in entries
        if _is_avro(entry)
    }
    return create_literal_df(spark, rows_by_id.values(), SCHEMA)


def read_schemas_by_id(
    spark: SparkSession, url: str, schema_ids: Iterable[int]
) -> DataFrame:
    """Return ``schema_id, schema_json`` for the given ids, skipping unknown ids and non-Avro schemas.

    Registered schemas are immutable, so they are cached. Unknown ids are requested again on every call.
    """
    rows = []
    for schema_id in schema_ids:
        try:
            entry = _get_cached_schema(url, schema_id)
        except KeyError:
            continue
        if _is_avro(entry):
            rows.append((schema_id, entry["schema"]))
    return create_literal_df(spark, rows, "schema_id bigint, schema_json string")


@lru_cache(_SCHEMA_CACHE_SIZE)
def _get_cached_schema(url: str, schema_id: int) -> dict:
    if (
        entry := RetryPolicy().call(_get_or_none, url, f"schemas/ids/{schema_id}")
    ) is None:
        raise KeyError(schema_id)
    return entry


def _is_avro(entry: dict) -> bool:
    return entry.get("schemaType", "AVRO") == "AVRO"


def _get_or_none(url: str, resource: str) -> dict | None:
    try:
        return _get(url, resource)
    except HTTPError as error:
        if error.code != HTTPStatus.NOT_FOUND:
            raise
        return None


def _get(url: str, resource: str) -> dict | list[dict]:
    with urlopen(f"{url.rstrip('/')}/{resource}", timeout=_TIMEOUT_SECONDS) as response:
        return json.load(response)
