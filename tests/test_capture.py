"""Tests for publishing CDC events to topics and decoding the messages."""

import json
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowlore import shop
from rowlore.operators import changes, decoding
from rowlore.operators.publishing import TopicStore
from rowlore.plans import capture, topics
from rowlore.plans.capture_sql import EXPORTED_ROWS, FLAT_CHANGES
from rowlore.sources.inputs import read_table
from rowlore.sources.output import OutputTable
from rowlore.sources.reports import read_report
from tests.builders import (
    SCHEMA_REGISTRY,
    encode_avro_record,
    change,
    make_message_row,
    make_writer_schema_row,
)
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_tuples

MESSAGE_COLUMNS = ["lsn", "topic", "msg_key", "schema_id", "msg_value"]


def build_expected_messages(data_dir: str, flat_changes_sql: str) -> list[tuple]:
    """Encode each change with the reference Avro encoder, using its topic's latest schema."""
    registry = run_duckdb_query(
        "FROM writer_schemas ORDER BY version_no, schema_id", data_dir
    ).to_pylist()
    latest_schemas = {schema["subject"]: schema for schema in registry}
    messages = []
    for event in run_duckdb_query(flat_changes_sql, data_dir).to_pylist():
        (table,) = shop.parse_table_list(event["source_table"])
        topic = f"kafka_postgres_.{event['source_table']}"
        schema = latest_schemas[f"{topic}-value"]
        row = {column: event[table.image_field(column)] for column in table.columns}
        body = encode_avro_record(
            schema["schema_json"], row | {"__deleted": str(event["deleted"]).lower()}
        )
        value = b"\0" + schema["schema_id"].to_bytes(4, "big") + body
        messages.append(
            (
                event["lsn"],
                topic,
                f"Struct{{id={event['id']}}}",
                schema["schema_id"],
                value,
            )
        )
    return sorted(messages)


def assert_valid_partition_offsets(messages_df) -> None:
    partition_by_key = {}
    positions_by_partition = defaultdict(list)
    for row in messages_df.collect():
        assert (
            partition_by_key.setdefault(row.msg_key, row.partition_id)
            == row.partition_id
            in (0, 1, 2)
        )
        positions_by_partition[row.topic, row.partition_id].append(
            (row.msg_offset, row.lsn)
        )
    for offsets_and_lsns in positions_by_partition.values():
        offsets, lsns = map(list, zip(*sorted(offsets_and_lsns)))
        assert offsets == list(range(len(offsets))) and lsns == sorted(lsns)


def make_stock_change(lsn: int, row_id: int) -> dict:
    return change(lsn, shop.STOCK, "u", {"id": row_id, "count": lsn})


@pytest.fixture
def small_shop(data):
    data.add("writer_schemas", SCHEMA_REGISTRY.values()).add(
        "shop_products", [{"id": 1}, {"id": 2}]
    )
    return data.add(
        "change_log", [make_stock_change(10, 1), make_stock_change(20, 1)]
    ).with_other_tables_empty()


@pytest.mark.parametrize("which", ["sample_shop", "odd_shop"])
def test_published_messages_match_reference_encoder(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert collect_sorted_tuples(
        capture.topic_publish(spark, data_dir)
    ) == build_expected_messages(data_dir, FLAT_CHANGES)


def test_capture_publishes_snapshot_before_change_log(spark, odd_shop, either_size):
    captured_df = capture.cdc_capture(spark, odd_shop)
    expected = build_expected_messages(
        odd_shop, f"({FLAT_CHANGES}) UNION ALL BY NAME ({EXPORTED_ROWS})"
    )
    assert collect_sorted_tuples(captured_df, *MESSAGE_COLUMNS) == expected
    assert_valid_partition_offsets(captured_df)


def test_row_images_round_trip_through_capture_and_decode(spark, sample_shop):
    captured_df = capture.cdc_capture(spark, sample_shop).filter("lsn > 0")
    captured_df = captured_df.select("lsn", *decoding.MESSAGE_KEY, "msg_value")
    decoded_df = decoding.accepted(
        decoding.decode(captured_df, read_table(spark, sample_shop, "writer_schemas"))
    )
    images_df = decoded_df.select(
        "lsn", "source_table", "id", "deleted", changes.image_json(shop.TABLES)
    )
    assert_same_rows(images_df, capture.cdc_unwrap(spark, sample_shop))


def test_capture_restart_does_not_duplicate_snapshot(
    spark, small_shop, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(TopicStore, "publish_changes", lambda *_: 1 / 0)
        capture.cdc_capture(spark, small_shop.path, out)
    assert_same_rows(
        capture.cdc_capture(spark, small_shop.path, out),
        capture.cdc_capture(spark, small_shop.path),
    )


def test_incremental_capture_appends_new_changes_and_quarantines_superseded_changes(
    spark, small_shop, out, folder
):
    first_run_rows = set(
        collect_sorted_tuples(
            capture.cdc_capture(spark, small_shop.path, out, partitions=1)
        )
    )
    small_shop.add(
        "change_log",
        [
            make_stock_change(20, 1),
            make_stock_change(15, 1),
            make_stock_change(5, 2),
            make_stock_change(30, 1),
        ],
    )
    second_run_df = capture.cdc_capture(spark, small_shop.path, out, partitions=1)
    assert (
        first_run_rows <= set(collect_sorted_tuples(second_run_df))
        and second_run_df.count() == len(first_run_rows) + 2
    )
    # Published offsets are immutable, so the late-arriving change for the other row must be appended after them.
    assert collect_sorted_tuples(
        second_run_df.filter("lsn > 0"), "msg_offset", "lsn"
    ) == [(0, 10), (1, 20), (2, 5), (3, 30)]
    assert collect_sorted_tuples(
        OutputTable(folder / "unpublished").read(), "lsn", "reason"
    ) == [(15, "overtaken")]


def test_incremental_capture_skips_processed_log_files(spark, small_shop, out):
    capture.cdc_capture(spark, small_shop.path, out, "webshop.stock")
    # Deliberately corrupt the processed file so that rereading it would fail.
    Path(small_shop.path, "change_log.parquet", "part-0.parquet").write_text(
        "no longer Parquet"
    )
    small_shop.add("change_log", [make_stock_change(30, 1)])
    captured_df = capture.cdc_capture(spark, small_shop.path, out, "webshop.stock")
    assert collect_sorted_tuples(captured_df, "msg_offset", "lsn") == [
        (0, 10),
        (1, 20),
        (2, 30),
    ]


def test_capture_backfills_snapshot_and_changes_for_added_table(spark, small_shop, out):
    small_shop.add("change_log", [change(15, shop.PRODUCTS, "d", {"id": 1})])
    capture.cdc_capture(spark, small_shop.path, out, "webshop.stock")
    assert_same_rows(
        capture.cdc_capture(spark, small_shop.path, out),
        capture.cdc_capture(spark, small_shop.path),
    )
    with pytest.raises(ValueError, match="5 partitions"):
        capture.cdc_capture(spark, small_shop.path, out, partitions=5)


def test_capture_defers_table_until_schema_is_registered(spark, data, out, folder):
    data.add("writer_schemas", []).add("shop_products", [{"id": 1}])
    data.add("change_log", [change(7, shop.PRODUCTS, "u", {"id": 1})])
    for _ in range(2):
        assert capture.cdc_capture(spark, data.path, out, "webshop.products").isEmpty()
    assert collect_sorted_tuples(
        OutputTable(folder / "unpublished").read(), "lsn", "reason"
    ) == [(0, "no_schema"), (7, "no_schema")]
    data.add("writer_schemas", SCHEMA_REGISTRY.values())
    captured_df = capture.cdc_capture(spark, data.path, out, "webshop.products")
    assert collect_sorted_tuples(captured_df, "msg_offset", "lsn") == [(0, 0), (1, 7)]


def test_capture_accepts_table_list_and_topic_prefix(spark, small_shop):
    small_shop.add(
        "writer_schemas",
        [
            make_writer_schema_row(shop.STOCK, 77)
            | {"subject": "test.webshop.stock-value"}
        ],
    )
    captured_df = capture.cdc_capture(
        spark, small_shop.path, tables="webshop.stock,", topic_prefix="test"
    )
    assert (
        collect_sorted_tuples(captured_df, "topic", "schema_id")
        == [("test.webshop.stock", 77)] * 2
    )


def test_changes_without_schema_or_row_image_are_quarantined(spark, data, out, folder):
    change_log = [
        make_stock_change(1, 1),
        change(2, shop.COLORS, "c", {"id": 1}),
        change(3, shop.STOCK, "u", None),
    ]
    data.add("writer_schemas", [SCHEMA_REGISTRY[shop.STOCK]]).add(
        "change_log", 2 * change_log
    )
    assert collect_sorted_tuples(
        capture.topic_publish(spark, data.path, out), "lsn"
    ) == [(1,)]
    assert collect_sorted_tuples(
        read_report(folder / "unroutable_changes"), "lsn", "reason"
    ) == [(2, "no_schema")]
    capture.cdc_unwrap(spark, data.path, out)
    assert collect_sorted_tuples(
        read_report(folder / "unusable_changes"), "lsn", "reason"
    ) == [(3, "no_image")]


def test_empty_input_produces_no_messages(spark, empty_shop):
    assert (
        capture.cdc_capture(spark, empty_shop).isEmpty()
        and capture.topic_publish(spark, empty_shop).isEmpty()
    )


def test_snapshot_rerun_overwrites_previous_snapshot(spark, small_shop, out):
    capture.cdc_snapshot(spark, small_shop.path, out)
    small_shop.add("shop_products", [{"id": 3}])
    assert collect_sorted_tuples(
        capture.cdc_snapshot(spark, small_shop.path, out), "row_id"
    ) == [(1,), (2,), (3,)]


def test_cdc_merge_supports_any_table_and_is_idempotent(spark, small_shop, out):
    small_shop.add(
        "change_log", [make_stock_change(30, 2), change(40, shop.STOCK, "d", {"id": 2})]
    )
    for num_batches in (3, 1):
        assert collect_sorted_tuples(
            capture.cdc_merge(spark, small_shop.path, out, "webshop.stock", num_batches)
        ) == [(1, None, 20, 20)]


def test_every_message_is_either_accepted_or_rejected(spark, odd_shop, out, folder):
    rejected_df = topics.dead_letter(spark, odd_shop, out)
    accepted_df = read_report(folder / "accepted_messages")
    columns = [*decoding.MESSAGE_KEY, "msg_value"]
    messages_df = (
        read_table(spark, odd_shop, "topic_messages").select(columns).distinct()
    )
    assert_same_rows(
        rejected_df.select(columns).union(accepted_df.select(columns)), messages_df
    )
    assert len(set(collect_sorted_tuples(rejected_df, "reason"))) == 7


def test_decode_writes_typed_table_per_topic(spark, odd_shop, out, folder):
    topics.topic_decode(spark, odd_shop, out)
    for table in shop.TABLES:
        decoded_df = read_report(folder / "decoded" / table.name)
        assert (
            decoded_df.dtypes[3:-1] == list(table.columns.items())
            and not decoded_df.isEmpty()
        )


def test_nested_schema_message_is_rejected_without_failing_batch(spark, data):
    nested_schema = json.dumps(
        {
            "type": "record",
            "fields": [{"name": "id", "type": {"type": "array", "items": "long"}}],
        }
    )
    data.add(
        "writer_schemas",
        [
            SCHEMA_REGISTRY[shop.STOCK],
            make_writer_schema_row(shop.STOCK, 99, 2, nested_schema),
        ],
    )
    valid_message = make_message_row(shop.STOCK, 0, {"id": 1})
    data.add(
        "topic_messages",
        [
            valid_message,
            valid_message | {"msg_offset": 1, "msg_value": bytes([0, 0, 0, 0, 99, 0])},
        ],
    )
    assert collect_sorted_tuples(
        topics.dead_letter(spark, data.path), "msg_offset", "reason"
    ) == [(1, "bad_body")]


def test_decode_accepts_wider_writer_types_and_rejects_only_overflows(spark, data):
    wide_decimal_schema = SCHEMA_REGISTRY[shop.ORDER]["schema_json"].replace(
        '"precision":19', '"precision":64'
    )
    schema = make_writer_schema_row(
        shop.ORDER,
        99,
        2,
        wide_decimal_schema.replace('"type":"long"}', '"type":"int"}'),
    )
    totals = [Decimal("3.90"), Decimal(10**20), Decimal("-0.01")]
    messages = [
        make_message_row(shop.ORDER, n, {"id": n, "total": total}, schema=schema)
        for n, total in enumerate(totals)
    ]
    data.add("writer_schemas", [schema]).add("topic_messages", messages)
    assert collect_sorted_tuples(
        topics.dead_letter(spark, data.path), "msg_offset", "reason"
    ) == [(1, "bad_body")]
    decoded_df = topics.topic_decode(spark, data.path, table="webshop.order")
    assert collect_sorted_tuples(decoded_df, "id", "total") == [
        (0, totals[0]),
        (2, totals[2]),
    ]


def test_bounded_load_skips_rejects_and_offset_gaps_and_stops_at_limit(spark, data):
    offsets = [*range(40), *range(10**6, 10**6 + 20)]
    messages = [
        make_message_row(shop.SIZES, offset, {"id": offset}) for offset in offsets
    ]
    for tombstone in messages[2:37]:
        tombstone["msg_value"] = None
    data.add("writer_schemas", SCHEMA_REGISTRY.values()).add(
        "topic_messages", 2 * messages
    )
    expected = [0, 1, 37, 38, 39, *range(10**6, 10**6 + 10)]
    assert collect_sorted_tuples(
        topics.take_first(spark, data.path), "record_no", "row_id"
    ) == list(enumerate(expected, 1))
