"""Building small input tables row by row. Avro is written here from its specification, value by value."""

import json
import os
import struct
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowlore import shop
from rowlore.shop import ShopTable
from rowlore.sources.inputs import SCHEMAS

DEFAULT_SENT_AT = datetime(2025, 3, 20, tzinfo=UTC)

AVRO_TYPES = {
    "bigint": "long",
    "int": "int",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
    "date": {"type": "int", "logicalType": "date"},
    "timestamp": {"type": "long", "logicalType": "timestamp-micros"},
    "decimal(19,2)": {
        "type": "bytes",
        "logicalType": "decimal",
        "precision": 19,
        "scale": 2,
    },
    "decimal(4,1)": {
        "type": "bytes",
        "logicalType": "decimal",
        "precision": 4,
        "scale": 1,
    },
}


class DataFolder:
    """A data folder whose tables grow by one file per ``add``."""

    def __init__(self, root: Path):
        self._root = root
        self.path = str(root)

    def add(self, name: str, rows: Iterable[Mapping]) -> "DataFolder":
        table = self._root / f"{name}.parquet"
        table.mkdir(parents=True, exist_ok=True)
        number = len(list(table.iterdir()))
        draft = table / f".part-{number}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            ),
            draft,
        )
        # A stream takes files in the order of their modification times.
        os.utime(draft, (draft.stat().st_atime, draft.stat().st_mtime + number))
        draft.rename(table / f"part-{number}.parquet")
        return self

    def with_other_tables_empty(self) -> "DataFolder":
        for name in SCHEMAS:
            if not (self._root / f"{name}.parquet").exists():
                self.add(name, [])
        return self


def build_avro_schema(columns: Mapping[str, str], null_first: bool = True) -> str:
    """A record with a plain ``id`` whose other fields, ``__deleted`` included, are optional."""

    def declared(name: str, kind: str):
        if name == "id":
            return AVRO_TYPES[kind]
        return ["null", AVRO_TYPES[kind]] if null_first else [AVRO_TYPES[kind], "null"]

    fields = [
        {"name": name, "type": declared(name, kind)}
        for name, kind in {**columns, "__deleted": "string"}.items()
    ]
    return json.dumps(
        {"type": "record", "name": "Value", "fields": fields}, separators=(",", ":")
    )


def encode_avro_long(number: int) -> bytes:
    rest = (number << 1) ^ (number >> 63)
    digits = bytearray()
    while rest > 0x7F:
        digits.append(rest & 0x7F | 0x80)
        rest >>= 7
    return bytes([*digits, rest])


def encode_avro_value(value, declared) -> bytes:
    if isinstance(declared, list):
        branch = declared.index("null") if value is None else 1 - declared.index("null")
        return encode_avro_long(branch) + (
            b"" if value is None else encode_avro_value(value, declared[branch])
        )
    match value:
        case bool():
            return bytes([value])
        case int():
            return encode_avro_long(value)
        case float():
            return struct.pack("<d", value)
        case datetime():
            return encode_avro_long(
                (value - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
            )
        case date():
            return encode_avro_long((value - date(1970, 1, 1)).days)
        case Decimal():
            unscaled = int(value.scaleb(declared["scale"]))
            content = unscaled.to_bytes(
                max(unscaled, ~unscaled).bit_length() // 8 + 1, "big", signed=True
            )
        case _:
            content = value.encode()
    return encode_avro_long(len(content)) + content


def encode_avro_record(schema_json: str, row: Mapping) -> bytes:
    return b"".join(
        encode_avro_value(row.get(field["name"]), field["type"])
        for field in json.loads(schema_json)["fields"]
    )


def make_writer_schema_row(
    table: ShopTable,
    schema_id: int,
    version_no: int = 1,
    schema_json: str | None = None,
) -> dict:
    """A row of ``writer_schemas``, by default with all of the table's columns."""
    schema_json = schema_json or build_avro_schema(table.columns)
    return dict(
        schema_id=schema_id,
        subject=f"{table.topic()}-value",
        version_no=version_no,
        schema_json=schema_json,
    )


SCHEMA_REGISTRY = {
    table: make_writer_schema_row(table, number)
    for number, table in enumerate(shop.TABLES, 1)
}


def make_message_row(
    table: ShopTable,
    offset: int,
    row: Mapping,
    *,
    deleted: bool = False,
    partition: int = 0,
    sent: datetime = DEFAULT_SENT_AT,
    schema: Mapping | None = None,
) -> dict:
    """A row of ``topic_messages``."""
    schema = schema or SCHEMA_REGISTRY[table]
    body = encode_avro_record(
        schema["schema_json"], {"__deleted": str(deleted).lower(), **row}
    )
    return dict(
        topic=table.topic(),
        partition_id=partition,
        msg_offset=offset,
        msg_ts=sent,
        msg_key=f"Struct{{id={row['id']}}}",
        msg_value=b"\0" + schema["schema_id"].to_bytes(4, "big") + body,
    )


def change(lsn: int, table: ShopTable, op: str, row: Mapping | None) -> dict:
    """A row of ``change_log``."""
    image = row and {table.image_field(column): value for column, value in row.items()}
    side = "before_row" if op == "d" else "after_row"
    return {
        "lsn": lsn,
        "commit_ts": DEFAULT_SENT_AT,
        "source_table": table.source,
        "op": op,
        side: image,
    }


def call(
    call_id: int,
    call_type: str,
    record_id: str | None,
    embedding: list | None = None,
    **others,
) -> dict:
    """A row of ``store_calls``, for ``shop_384`` unless another collection is named."""
    row = dict(
        call_id=call_id,
        called_at=DEFAULT_SENT_AT,
        collection_name="shop_384",
        call_type=call_type,
    )
    return (
        row
        | dict(
            record_id=record_id,
            entity="note",
            sentence=f"Call {call_id}.",
            embedding=embedding,
        )
        | others
    )
