"""Change data capture: publish a database's initial snapshot to topics, then stream its change log."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rowlore import shop
from rowlore.operators import changes, publishing
from rowlore.operators.publishing import Route, TopicStore
from rowlore.session import run_concurrently
from rowlore.shop import ShopTable
from rowlore.sources.brokers import KafkaSource
from rowlore.sources.files import Folder, materialized
from rowlore.sources.output import OutputTable, Step
from rowlore.streaming.runner import append_new_rows, consume


class Capture:
    """Publishes changes to ``topics`` under ``folder``, and writes rejected records with a reason to ``unpublished``.

    If ``kafka_sink`` is set, published messages are also forwarded to Kafka with at-least-once delivery.
    """

    def __init__(
        self,
        folder: Folder,
        routes: Sequence[Route],
        partitions: int = shop.TOPIC_PARTITIONS,
        kafka_sink: KafkaSource | None = None,
    ):
        self.topics = TopicStore(folder / "topics", partitions)
        self.unpublished = OutputTable(folder / "unpublished")
        self._folder = folder
        self._routes = routes
        self._routable = [route for route in routes if route.schema_json]
        self._tables = [route.table for route in routes]
        self._send_to = kafka_sink

    def awaiting_snapshot(self) -> list[ShopTable]:
        """Return the exported tables that still need an initial snapshot, such as newly added tables."""
        pending_tables = [
            route.table
            for route in self._routes
            if not self.topics.has_begun(route.topic)
        ]
        return [table for table in pending_tables if table.exported]

    def publish_snapshot(self, exports: Mapping[ShopTable, DataFrame]) -> None:
        messages_by_topic = {}
        for route in (route for route in self._routes if route.table in exports):
            snapshot_df = changes.snapshot(exports[route.table], route.table)
            if route.schema_json:
                messages_by_topic[route.topic] = publishing.encode(snapshot_df, [route])
            else:
                self.unpublished.append(
                    publishing.find_unroutable_changes(snapshot_df, [route]),
                    Step(route.topic),
                )
        if messages_by_topic:
            self.topics.publish_snapshot(
                reduce(DataFrame.union, messages_by_topic.values()),
                list(messages_by_topic),
            )
        self._send()

    def follow(self, log_df: DataFrame, interval: str | None = None) -> None:
        """Publish new change log records. Changing the set of tables reprocesses the log from the beginning."""
        checkpoint_name = "+".join(
            ["log", *sorted(route.table.name for route in self._routable)]
        )
        consume(
            changes.filter_by_tables(log_df, self._tables),
            self._folder / "capture" / checkpoint_name,
            self._publish_batch,
            interval,
        )

    def _publish_batch(self, log_df: DataFrame, step: Step) -> None:
        changes_df = changes.unwrap_envelopes(log_df, self._tables)
        new_df, late_df = self.topics.new_and_overtaken(
            materialized(publishing.encode(changes_df, self._routes).distinct())
        )

        def write_unpublished() -> None:
            late_rejects_df = late_df.select(
                "lsn", "source_table", "id", lit("overtaken").alias("reason")
            )
            rejects_df = late_rejects_df.union(
                publishing.find_unroutable_changes(changes_df, self._routes)
            )
            df = changes.get_rejected_envelopes(log_df, self._tables).unionByName(
                rejects_df, allowMissingColumns=True
            )
            append_new_rows(self.unpublished, df, [], "lsn", step)

        topics = [route.topic for route in self._routable]
        run_concurrently(
            log_df.sparkSession,
            lambda: self.topics.publish_changes(new_df, topics, step),
            write_unpublished,
        )
        self._send()

    def _send(self) -> None:
        if self._send_to is None:
            return
        delivery_log = OutputTable(self._folder / "sent")
        step = Step(self._send_to.servers, self.topics.publication)
        if step.number and not delivery_log.has_done(step):
            self._send_to.send(
                self.topics.read(after=delivery_log.last_step(step.writer))
            )
            delivery_log.commit({}, step=step)
