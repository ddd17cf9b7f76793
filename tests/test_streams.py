"""Tests for streaming jobs with restarts, failures and late-arriving data. All shop rows are synthetic."""

import os
import time
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from rowlore import settings, shop
from rowlore.plans import answers, corpus, search, topics
from tests.builders import SCHEMA_REGISTRY, change, make_message_row
from tests.spies import Notebook, make_spy_embedder
from tests.support import collect_sorted_tuples

BEFORE_START = datetime(2025, 3, 1, tzinfo=UTC)


def customer(offset: int, customer_id: int, name: str = "Ann", **options) -> dict:
    return make_message_row(
        shop.CUSTOMER, offset, {"id": customer_id, "firstname": name}, **options
    )


@pytest.fixture
def topic_data(data):
    return data.add("writer_schemas", SCHEMA_REGISTRY.values())


@pytest.fixture(params=["filtered", "joined"])
def few_or_many_partitions(request, monkeypatch) -> None:
    if request.param == "joined":
        monkeypatch.setattr("rowlore.streaming.topics._MOST_LITERAL_POSITIONS", 1)


def test_restart_preserves_start_offsets_without_skipping_new_messages(
    spark, topic_data, out, few_or_many_partitions
):
    pre_start_messages = [
        customer(1, 1, sent=BEFORE_START),
        customer(7, 1, partition=1, sent=BEFORE_START),
    ]
    topics.topic_tail(
        spark,
        topic_data.add("topic_messages", [*pre_start_messages, customer(5, 1)]).path,
        out,
    )
    new_messages = [customer(3, 1), customer(6, 1, sent=BEFORE_START)]
    new_messages += [customer(8, 1, partition=1), customer(0, 1, partition=2)]
    consumed_df = topics.topic_tail(
        spark, topic_data.add("topic_messages", new_messages).path, out
    )
    assert collect_sorted_tuples(consumed_df, "partition_id", "msg_offset") == [
        (0, 5),
        (0, 6),
        (1, 8),
        (2, 0),
    ]


def test_embedding_resumes_from_checkpoint_after_model_failure(
    spark, data, out, tmp_path
):
    embed_recorder = Notebook(tmp_path)
    for table_name in ("shop_address", "shop_customer", "shop_order", "shop_products"):
        data.add(table_name, [{"id": 1}])
    data.with_other_tables_empty()
    for failing_text in ("Address", "Customer #1 is"):
        embedder = make_spy_embedder(embed_recorder, fails_on=failing_text)
        try:
            corpus.embed_with_model(spark, data.path, out, embedder, batch_bytes=1)
        except StreamingQueryException as exc:
            assert "model is down" in str(exc)
    assert embed_recorder.entries()
    assert (
        corpus.embed_with_model(
            spark, data.path, out, make_spy_embedder(embed_recorder), batch_bytes=1
        ).count()
        == 4
    )
    assert len(embed_recorder.entries()) == 4


def test_end_to_end_pipeline_processes_only_changes_since_last_run(
    spark, topic_data, out, tmp_path
):
    embed_recorder = Notebook(tmp_path)
    topic_data.add(
        "shop_customer", [{"id": 1, "firstname": "Ann"}, {"id": 2, "firstname": "Bo"}]
    )
    topic_data.add(
        "shop_questions", [{"question_id": 1, "question": "Ann"}]
    ).with_other_tables_empty()
    embedder = make_spy_embedder(embed_recorder, 768)
    answers.capture_to_answer(spark, topic_data.path, out, embedder=embedder)
    embed_recorder.take()
    topic_data.add(
        "change_log",
        [
            change(
                9, shop.CUSTOMER, "u", {"id": 1, "firstname": "Ann", "lastname": "Lee"}
            )
        ],
    )
    (answer_row,) = answers.capture_to_answer(
        spark, topic_data.path, out, embedder=embedder
    ).collect()
    assert "Ann Lee" in answer_row.answer and embed_recorder.take() == [
        "Ann",
        answer_row.answer,
    ]
