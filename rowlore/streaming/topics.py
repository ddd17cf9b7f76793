"""Raw topic consumers: message archiving, starting offsets and running counts."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    regexp_replace,
    substring,
    when,
)

from rowlore.functions.columns import any_of
from rowlore.operators import decoding
from rowlore.operators.decoding import MESSAGE_KEY, PARTITION_KEY
from rowlore.operators.sizing import collect_if_within_limit, fits_broadcast
from rowlore.sources.brokers import Offsets, Subscription
from rowlore.sources.files import Folder
from rowlore.sources.inputs import InputsLike, read_messages
from rowlore.sources.literals import create_literal_df
from rowlore.sources.output import OutputTable, Step
from rowlore.streaming.runner import append_new_rows, find_duplicate_candidates

_MOST_LITERAL_POSITIONS = 256


class MessageArchive:
    """A table partitioned by topic that stores each message exactly once."""

    def __init__(self, folder: Folder):
        self._table = OutputTable(folder, ["topic_folder"])

    def add(self, batch: DataFrame, step: Step) -> None:
        # Keep the original topic column too, since not every topic name is a valid directory name.
        folder_name = regexp_replace(substring("topic", 1, 200), r"[^\w.-]", "_")
        messages = batch.distinct().withColumn("topic_folder", folder_name)
        append_new_rows(self._table, messages, PARTITION_KEY, "msg_offset", step)

    def read(self) -> DataFrame:
        return self._table.read().drop("topic_folder")


class StartPositions:
    """A consumer's starting offset for each partition of the given topics (all topics by default).

    Each partition starts at its explicit offset if given, otherwise at the lowest offset sent at or after
    ``start_time``, otherwise at its end. Offsets are persisted on the first run and never change, so a
    restart skips no messages. Partitions added later are read from the beginning.

    Args:
        offsets: explicit starting offsets by topic and partition.
        include_history: whether ``below`` will be used. If not, older messages need not be fetched from the brokers.
    """

    def __init__(
        self,
        folder: Folder,
        data: InputsLike,
        start_time: datetime,
        topics: Sequence[str] | None = None,
        offsets: Offsets | None = None,
        include_history: bool = False,
    ):
        self._data, self._topics = data, topics
        start_time = start_time if start_time.tzinfo else start_time.replace(tzinfo=UTC)
        table = OutputTable(folder)
        if not table.exists:
            since = None if offsets else start_time
            existing_df = read_messages(
                folder.spark,
                data,
                Subscription(topics, None if include_history else since),
            )
            table.append(
                _positions(existing_df, start_time, offsets or {}),
                facts={"since": since and since.isoformat()},
            )
        (metadata,) = table.writes.values()
        self._since = metadata.get("since") and datetime.fromisoformat(
            metadata["since"]
        )
        self._positions = table.read()

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream all or some topics from their starting offsets, pushing both topics and offsets down to the source."""
        subscription = Subscription(
            self._topics if topics is None else topics, self._since, self._offsets
        )
        return self.onward(
            read_messages(
                self._positions.sparkSession, self._data, subscription, streaming=True
            )
        )

    def onward(self, messages: DataFrame) -> DataFrame:
        """Return messages at or after their partition's starting offset. The scan skips files entirely before it."""
        if self._offsets is None:
            return self._join_below(messages, "left_anti")
        return messages.filter(self._is_onward())

    def below(self, messages: DataFrame) -> DataFrame:
        """Return messages before their partition's starting offset."""
        if self._offsets is None:
            return self._join_below(messages, "left_semi")
        return messages.filter(~self._is_onward())

    @cached_property
    def _offsets(self) -> Offsets | None:
        """The starting offsets, or None if there are too many to inline in a filter."""
        if (
            positions := collect_if_within_limit(
                self._positions, _MOST_LITERAL_POSITIONS
            )
        ) is None:
            return None
        offsets = {}
        for topic, partition, offset in sorted(zip(*positions.to_pydict().values())):
            offsets.setdefault(topic, {})[partition] = offset
        return offsets

    def _is_onward(self) -> Column:
        topic, partition, offset = map(col, MESSAGE_KEY)

        def build_offset_filter(start_offsets: Mapping[int, int]) -> Column:
            # Match unknown partitions with ranges, since file statistics can prune on ranges but not on NOT IN.
            partition_ids = sorted(start_offsets)
            gap_filters = [
                (partition > low) & (partition < high)
                for low, high in pairwise(partition_ids)
                if high > low + 1
            ]
            unknown_partition_filters = [
                partition < partition_ids[0],
                partition > partition_ids[-1],
                *gap_filters,
            ]
            return any_of(
                [
                    *(
                        (partition == partition_id) & (offset >= start)
                        for partition_id, start in start_offsets.items()
                    ),
                    *unknown_partition_filters,
                ]
            )

        topic_filters = [
            (topic == name) & build_offset_filter(start_offsets)
            for name, start_offsets in self._offsets.items()
        ]
        return any_of([*topic_filters, ~topic.isin(list(self._offsets))])

    def _join_below(self, messages: DataFrame, how: str) -> DataFrame:
        """Filter with a semi or anti join. Spark sizes other joins, and so their batches, as the product of both sides."""
        positions = (
            broadcast(self._positions)
            if fits_broadcast(self._positions)
            else self._positions
        )
        same_partition = [
            messages[column] == positions[column] for column in PARTITION_KEY
        ]
        return messages.join(
            positions, [*same_partition, col("msg_offset") < col("start_offset")], how
        )


def _positions(
    messages: DataFrame, start_time: datetime, offsets: Offsets
) -> DataFrame:
    start_offset = coalesce(
        F.min(when(col("msg_ts") >= start_time, col("msg_offset"))),
        F.max("msg_offset") + 1,
    )
    inferred_df = messages.groupBy(PARTITION_KEY).agg(
        start_offset.alias("start_offset")
    )
    rows = [
        (topic, int(partition_id), offset)
        for topic, start_offsets in offsets.items()
        for partition_id, offset in start_offsets.items()
    ]
    explicit_df = create_literal_df(
        messages.sparkSession,
        rows,
        "topic string, partition_id int, start_offset bigint",
    )
    return inferred_df.join(explicit_df, PARTITION_KEY, "left_anti").union(explicit_df)


class RunningCounts:
    """Per-topic counts of total deliveries and of distinct accepted, delete and rejected messages.

    Each batch's outcomes are appended to a ledger table, whose latest write is then added to the counts.
    """

    def __init__(self, folder: Folder):
        self.counts = OutputTable(folder / "counts")
        self._ledger = OutputTable(folder / "ledger")

    def add(self, batch: DataFrame, step: Step, registry: DataFrame) -> None:
        if not self._ledger.has_done(step):
            self._ledger.tidy()
            self._ledger.append(self._outcomes(batch, registry), step)
        metrics = {
            "deliveries": col("deliveries"),
            "accepted": expr("is_new AND is_accepted"),
            "deletes": expr("is_new AND is_accepted AND deleted"),
            "rejected": expr("is_new AND NOT is_accepted"),
        }
        entries_df = self._ledger.read_last_write()
        partial_counts_df = entries_df.select(
            "topic",
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
        )
        if self.counts.exists:
            partial_counts_df = partial_counts_df.unionByName(self.counts.read())
        self.counts.replace(
            partial_counts_df.groupBy("topic").agg(
                *(F.sum(name).alias(name) for name in metrics)
            ),
            step,
        )

    def _outcomes(self, batch: DataFrame, registry: DataFrame) -> DataFrame:
        outcomes_df = (
            decoding.decode(decoding.prepare_for_decoding(batch), registry, fields=[])
            .groupBy(*MESSAGE_KEY, isnull("reason").alias("is_accepted"), "deleted")
            .agg(count("*").alias("deliveries"))
        )
        if not self._ledger.exists:
            return outcomes_df.withColumn("is_new", lit(True))
        already_counted_df = find_duplicate_candidates(
            batch, self._ledger, PARTITION_KEY, "msg_offset"
        ).filter("is_new")
        seen_keys_df = already_counted_df.select(
            *MESSAGE_KEY, lit(False).alias("is_new")
        )
        return outcomes_df.join(seen_keys_df, MESSAGE_KEY, "left").fillna(
            {"is_new": True}
        )
