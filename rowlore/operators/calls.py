"""Validate and replay a vector store's request log.

``dims`` maps each known collection name to its vector dimension.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, size, when

from rowlore.functions import vectors
from rowlore.functions.columns import lookup
from rowlore.operators.versions import (
    ADD,
    DELETE,
    OPS,
    UPSERT,
    VERSION_COLUMNS,
    resolve_versions,
    drop_before_barriers,
)

RECORD_KEY = ["collection_name", "record_id"]

# Vector dimension of each collection used by the shop's clients.
SHOP_COLLECTIONS = {"shop_384": 384, "shop_768": 768}


def _collection_error(dims: Mapping[str, int]) -> Column:
    return when(lookup("collection_name", dims).isNull(), "unknown_collection")


def _vector_error(dims: Mapping[str, int]) -> Column:
    return (
        when(isnull("embedding"), "no_vector")
        .when(size("embedding") != lookup("collection_name", dims), "wrong_size")
        .when(~vectors.all_finite(), "bad_number")
    )


def validate_writes(
    calls: DataFrame, dims: Mapping[str, int], ops: Sequence[str] = OPS
) -> DataFrame:
    """Filter to the write types in ``ops`` and add ``reason``: the first validation error, or null if valid."""
    errors = [
        _collection_error(dims),
        when(coalesce("record_id", lit("")) == "", "no_id"),
    ]
    if set(ops) != {DELETE}:
        errors.append(when(col("call_type") != DELETE, _vector_error(dims)))
    return calls.filter(col("call_type").isin(list(ops))).withColumn(
        "reason", coalesce(*errors)
    )


def get_rejected_writes(validated_calls: DataFrame) -> DataFrame:
    """Return the distinct calls that failed validation, with their rejection reasons."""
    invalid_calls = validated_calls.filter(isnotnull("reason"))
    return invalid_calls.select(
        "call_id", "collection_name", "call_type", "record_id", "reason"
    ).distinct()


def get_accepted_writes(validated_calls: DataFrame) -> DataFrame:
    """Return the calls that passed validation as record versions, using the call id as the position."""
    return validated_calls.filter(isnull("reason")).selectExpr(
        *RECORD_KEY,
        "entity",
        "sentence",
        "IF(call_type = 'delete', NULL, embedding) AS embedding",
        "call_type AS op",
        "call_id AS position",
        "0 AS tiebreak",
    )


def get_valid_writes(
    calls: DataFrame, dims: Mapping[str, int], ops: Sequence[str] = OPS
) -> DataFrame:
    """Return valid writes of the types in ``ops`` as record versions. The scan filters out unknown collections."""
    return get_accepted_writes(
        validate_writes(
            calls.filter(col("collection_name").isin(list(dims))), dims, ops
        )
    )


def filter_by_collection(writes: DataFrame, collection_name: str) -> DataFrame:
    return writes.filter(col("collection_name") == collection_name).drop(
        "collection_name"
    )


def replay_writes(
    calls: DataFrame, dims: Mapping[str, int], *columns: str
) -> DataFrame:
    """Replay the valid writes and return the resulting records with the given columns, without persisting them.

    Deletes are scanned separately without the vector column, so vectors are read and shuffled only once.
    """
    adds_and_upserts = get_valid_writes(calls, dims, [ADD, UPSERT]).select(
        *dict.fromkeys([*RECORD_KEY, *VERSION_COLUMNS, *columns])
    )
    live_versions = drop_before_barriers(
        adds_and_upserts, get_valid_writes(calls, dims, [DELETE]), RECORD_KEY
    )
    return resolve_versions(live_versions, RECORD_KEY, [ADD, UPSERT]).select(
        *RECORD_KEY, *columns
    )


def validate_queries(
    queries: DataFrame, dims: Mapping[str, int], metric: str = "cosine"
) -> DataFrame:
    """Add ``reason``: each query's first validation error, or null if valid. If present, ``top_k`` must be positive."""
    errors = [_collection_error(dims), _vector_error(dims)]
    if metric == "cosine":
        errors.append(when(vectors.all_zero(), "zero_vector"))
    if "top_k" in queries.columns:
        errors.append(when(coalesce("top_k", lit(0)) < 1, "no_hits_wanted"))
    return queries.withColumn("reason", coalesce(*errors))
