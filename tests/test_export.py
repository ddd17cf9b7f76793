"""Tests for exporting vector records to a writer."""

import json

import numpy as np
import pytest
from rowlore.plans import store
from rowlore.plans.corpus_sql import PAYLOAD
from rowlore.plans.store_sql import REPLAYED_RECORDS
from tests.support import run_duckdb_query


@pytest.fixture
def records(spark):
    return spark.range(0, 50, 1, 2).selectExpr(
        "IF(id % 5 = 0, 'a/b c', 'notes') AS collection_name",
        "concat('[\"', id, ']') AS record_id",
        "'note' AS entity",
        "string(id) AS sentence",
        "array(float(id)) AS embedding",
    )


@pytest.mark.parametrize("which", ["sample_shop", "odd_shop", "empty_shop"])
def test_exported_json_bodies_match_source_records(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = store.vector_export(spark, data_dir).collect()
    rows_by_key = {(row.collection_name, row.record_id, row.shape): row for row in rows}
    expected = run_duckdb_query(
        f"SELECT *, {PAYLOAD} AS payload FROM ({REPLAYED_RECORDS})", data_dir
    ).to_pylist()
    assert len(rows) == 3 * len(expected)
    for record in expected:
        record_id = record["record_id"]
        vector = record["embedding"]
        payload = json.loads(record["payload"])
        expected_bodies = {
            "lists": {
                "ids": [record_id],
                "embeddings": [vector],
                "metadatas": [payload],
            },
            "point": {"id": record_id, "vector": vector, "payload": payload},
            "values": {"id": record_id, "values": vector, "metadata": payload},
        }
        for shape, expected_body in expected_bodies.items():
            row = rows_by_key[record["collection_name"], record_id, shape]
            assert row.payload == record["payload"]
            assert (
                json.loads(row.body, parse_float=lambda value: float(np.float32(value)))
                == expected_body
            )
