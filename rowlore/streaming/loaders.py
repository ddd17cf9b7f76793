"""Micro-batch handlers that keep collections up to date."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from rowlore import shop
from rowlore.operators import calls, changes, decoding, documents
from rowlore.operators.collection import Collection
from rowlore.operators.decoding import MESSAGE_KEY, PARTITION_KEY
from rowlore.operators.ranking import first_per_key, last_per_key
from rowlore.operators.sizing import bounded_shuffles, computed_once, measure_bytes
from rowlore.operators.versions import KeyedTable
from rowlore.session import run_concurrently
from rowlore.shop import ShopTable
from rowlore.sources.brokers import Subscription
from rowlore.sources.files import Folder
from rowlore.sources.output import OutputTable, Step
from rowlore.streaming.runner import BatchHandler, append_new_rows, consume

# Added to backfill offsets so that they sort before every later message, regardless of partition.
HISTORY_POSITION_SHIFT = -(2**62)


@dataclass(frozen=True)
class TopicLoader:
    """Streams topic messages into documents, storing its checkpoint and quarantine table under ``state``.

    Attributes:
        registry: returns the writer schemas for each batch, so schemas added mid-stream are picked up.
        tables: the tables to load. Other topics are ignored when loading a subset, and rejected when loading all.
    """

    state: Folder
    registry: Callable[[DataFrame], DataFrame]
    tables: Sequence[ShopTable] = shop.TABLES
    topic_prefix: str = shop.TOPIC_PREFIX

    @property
    def quarantine(self) -> OutputTable:
        return OutputTable(self.state / "quarantine")

    @property
    def subscription(self) -> Subscription:
        if len(self.tables) == len(shop.TABLES):
            return Subscription()
        return Subscription([table.topic(self.topic_prefix) for table in self.tables])

    def run(
        self,
        messages: DataFrame,
        write_batch: BatchHandler,
        trigger_interval: str | None = None,
    ) -> None:
        """Decode and render each batch once, quarantine rejected messages and pass the documents to ``write_batch``.

        Only invalid data is quarantined. A model or write error fails the batch, which is then replayed.
        """
        if (topics := self.subscription.topics) is not None:
            messages = messages.filter(col("topic").isin(topics))
        projected_df = messages.select(*MESSAGE_KEY, "msg_value")
        consume(
            projected_df,
            self.state / "checkpoint",
            partial(self._handle, write_batch),
            trigger_interval,
        )

    def _handle(self, write_batch: BatchHandler, batch: DataFrame, step: Step) -> None:
        size_bytes = measure_bytes(batch)
        messages = render_messages(
            batch, self.registry(batch), self.tables, self.topic_prefix, size_bytes
        )
        with bounded_shuffles(batch, size=size_bytes), computed_once(
            messages
        ) as rendered_df:
            run_concurrently(
                batch.sparkSession,
                lambda: write_batch(
                    decoding.accepted(rendered_df).drop("msg_value"), step
                ),
                lambda: append_new_rows(
                    self.quarantine,
                    decoding.rejected(rendered_df),
                    PARTITION_KEY,
                    "msg_offset",
                    step,
                ),
            )


def render_messages(
    messages: DataFrame,
    registry: DataFrame,
    tables: Sequence[ShopTable] = shop.TABLES,
    topic_prefix: str = shop.TOPIC_PREFIX,
    size_bytes: int | None = None,
) -> DataFrame:
    """Return each message with its document and ``deleted`` flag or, if rejected, its ``reason`` and raw value."""
    fields = documents.get_rendered_fields(tables)
    decoded_df = decoding.decode(
        decoding.prepare_for_decoding(messages, size_bytes),
        registry,
        tables,
        fields,
        topic_prefix,
    )
    rejected_value = when(isnotnull("reason"), col("msg_value")).alias("msg_value")
    document_cols = documents.render_from_image(tables)
    return decoded_df.select(
        *MESSAGE_KEY,
        "source_table",
        "reason",
        rejected_value,
        "deleted",
        *document_cols,
    )


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert rendered messages to record versions, ranked by offset with the partition as tiebreaker."""
    return messages.selectExpr(
        "doc_id AS record_id",
        "entity",
        "sentence",
        "msg_offset AS position",
        "partition_id AS tiebreak",
        "deleted",
    )


def get_first_records(messages: DataFrame) -> DataFrame:
    """Return the first non-delete record for each document, matching the result of an insert-only load."""
    return first_per_key(
        messages_to_records(messages).filter("NOT deleted"),
        ["record_id"],
        "position",
        "tiebreak",
    )


def get_latest_records(messages: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Return the latest record for each document unless it is a delete, matching the result of an upsert load."""
    latest_df = last_per_key(
        messages_to_records(messages),
        ["record_id"],
        "position",
        "tiebreak",
        tasks=num_tasks,
    )
    return latest_df.filter("NOT deleted")


def change_log_to_records(
    change_log: DataFrame, tables: Sequence[ShopTable] = shop.TABLES
) -> DataFrame:
    """Convert a batch or streaming change log to record versions, using ``lsn`` as the position."""
    rendered_df = changes.unwrap_envelopes(change_log, tables, old_rows=False).select(
        *documents.render_from_image(tables), "lsn", "deleted"
    )
    return rendered_df.withColumnsRenamed({"doc_id": "record_id", "lsn": "position"})


def insert_messages(collection: Collection, messages: DataFrame, step: Step) -> None:
    """Insert the first message for each document, ignoring deletes and later updates."""
    collection.insert(messages_to_records(messages).filter("NOT deleted"), step)
    collection.tidy()


def insert_history(collection: Collection, messages: DataFrame, step: Step) -> None:
    """Backfill pre-sync messages with ``insert_messages``, shifting offsets so any synced message takes precedence."""
    insert_messages(
        collection,
        messages.withColumn("msg_offset", col("msg_offset") + HISTORY_POSITION_SHIFT),
        step,
    )


def upsert_messages(collection: Collection, messages: DataFrame, step: Step) -> None:
    """Upsert the latest message for each document. Only the last change to a row in each batch is embedded."""
    merge_records(collection, messages_to_records(messages), step)


def merge_records(table: KeyedTable, records: DataFrame, step: Step) -> None:
    table.merge(records, step)
    table.tidy()


def apply_writes(table: KeyedTable, writes: DataFrame, step: Step) -> None:
    table.apply(writes, step)
    table.tidy()


def replay_calls(
    collections: Sequence[Collection],
    refusals: OutputTable,
    batch: DataFrame,
    step: Step,
) -> None:
    """Apply a store's add, upsert and delete calls to its collections, and append invalid calls to ``refusals``."""
    dims = {
        collection.settings.name: collection.settings.dim for collection in collections
    }
    with computed_once(calls.validate_writes(batch, dims)) as validated_df:
        writes = [
            calls.filter_by_collection(calls.get_accepted_writes(validated_df), name)
            for name in dims
        ]
        run_concurrently(
            batch.sparkSession,
            *(
                partial(apply_writes, collection, collection_writes, step)
                for collection, collection_writes in zip(collections, writes)
            ),
            lambda: append_new_rows(
                refusals, calls.get_rejected_writes(validated_df), [], "call_id", step
            ),
        )
