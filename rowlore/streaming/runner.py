"""Micro-batch stream execution and exactly-once appends with cross-batch deduplication."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowlore.functions.columns import any_of
from rowlore.operators.sizing import collect_if_within_limit, is_auto_broadcastable
from rowlore.session import ship_package
from rowlore.sources.files import Folder, scratch_scope
from rowlore.sources.output import OutputTable, Step

# Processes one micro-batch. Must be idempotent: replaying a completed step is a no-op.
BatchHandler = Callable[[DataFrame, Step], object]

_MAX_RANGES = 100


def consume(
    stream: DataFrame,
    checkpoint: Folder,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> None:
    """Pass each micro-batch to ``handler`` until the input is exhausted, or indefinitely if ``trigger_interval`` is set.

    On restart, Spark replays the uncommitted batch with the same step. Tables commit each step only
    once, so no data is lost or duplicated.
    """
    spark = stream.sparkSession
    ship_package(spark)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(
                batch,
                Step(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint.path
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def find_duplicate_candidates(
    df: DataFrame, table: OutputTable, partition_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Return the stored rows that may duplicate rows in ``df``, keyed by ``partition_cols`` and ``position_col``.

    Duplicates can arrive arbitrarily late, which rules out a watermark, and streaming state would grow
    without bound. The table itself serves as the deduplication state. Only the position ranges covered
    by ``df`` are scanned, so Parquet statistics can skip older files.
    """
    existing_df = table.read()
    if is_auto_broadcastable(existing_df):
        return existing_df
    ranges_df = df.groupBy(*partition_cols).agg(
        F.min(position_col).alias("_from"), F.max(position_col).alias("_to")
    )
    ranges = collect_if_within_limit(ranges_df, _MAX_RANGES)
    if ranges is None:
        partition_cols, ranges = (
            [],
            ranges_df.selectExpr("min(_from) AS _from", "max(_to) AS _to").toArrow(),
        )

    def build_range_filter(bounds: dict) -> Column:
        in_range = col(position_col).between(bounds["_from"], bounds["_to"])
        return reduce(
            operator.and_,
            (col(column) == bounds[column] for column in partition_cols),
            in_range,
        )

    return existing_df.filter(any_of(map(build_range_filter, ranges.to_pylist())))


def append_new_rows(
    table: OutputTable,
    df: DataFrame,
    partition_cols: Sequence[str],
    position_col: str,
    step: Step,
) -> None:
    """Append the rows not written by an earlier batch. ``df`` must already be deduplicated."""
    if table.has_done(step):
        return
    if table.exists:
        table.tidy()
        df = df.join(
            find_duplicate_candidates(df, table, partition_cols, position_col),
            [*partition_cols, position_col],
            "left_anti",
        ).select(df.columns)
    table.append(df, step)
