"""Confluent wire format for message values: a zero magic byte, a four-byte schema id, then the Avro payload.

Extracted fields are null if the value is shorter than the header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, lit, substr, substring, when

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def header(schema_id: int) -> bytes:
    return MAGIC_BYTE + schema_id.to_bytes(4, "big")


def has_header(value_col: str = "msg_value") -> Column:
    return F.length(value_col) >= HEADER_BYTES


def has_magic_byte(value_col: str = "msg_value") -> Column:
    return substring(value_col, 1, 1) == lit(MAGIC_BYTE)


def first_byte(value_col: str = "msg_value") -> Column:
    return _read_unsigned_int(value_col, 1, 1).cast("int")


def schema_id(value_col: str = "msg_value") -> Column:
    return _read_unsigned_int(value_col, 2, 4).cast("bigint")


def body(value_col: str = "msg_value") -> Column:
    return when(has_header(value_col), substr(value_col, lit(HEADER_BYTES + 1)))


def _read_unsigned_int(value_col: str, start: int, length: int) -> Column:
    return when(
        has_header(value_col), conv(F.hex(substring(value_col, start, length)), 16, 10)
    )
