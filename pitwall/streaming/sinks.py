"""Idempotent streaming sinks: replaying a micro-batch has no effect."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pitwall.operators.merge import merge_into
from pitwall.session import checkpoint, empty_dataframe
from pitwall.sources.partitioning import Partitioning
from pitwall.sources.versioned import VersionedTable


def append_to_parquet(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet directory. Spark's file sink metadata log ensures exactly-once writes."""
    return (
        stream_df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
    )


def foreach_update_batch(
    agg_df: DataFrame, batch_fn: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Call ``batch_fn`` with the updated rows of a streaming aggregate after each micro-batch.

    The rows hold running totals rather than deltas, so storing them again on replay is safe.
    """

    def process_batch(updates_df: DataFrame, _batch_id: int) -> None:
        # Without the checkpoint, each action on the batch would run the stateful operators again.
        batch_fn(_rebind_to_stream_session(agg_df, checkpoint(updates_df)))

    return agg_df.writeStream.outputMode("update").foreachBatch(process_batch)


def foreach_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Call ``batch_fn`` with every micro-batch, including replays. Spark keeps no state."""
    return stream_df.writeStream.foreachBatch(
        lambda df, _: batch_fn(_rebind_to_stream_session(stream_df, df))
    )


def foreach_batch_idempotent(
    stream_df: DataFrame,
    table: VersionedTable,
    write_fn: Callable[[DataFrame, dict[str, Any]], object],
) -> DataStreamWriter:
    """Call ``write_fn`` with each micro-batch that has not been committed to ``table`` yet.

    ``write_fn`` also receives commit metadata (the query ID and batch ID), which it must write in
    the same commit as its changes. This marks the batch as committed so that replays are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = stream_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        commit_metadata = table.notes
        if commit_metadata.get("stream", query_id) != query_id:
            raise ValueError(f"{table.location} was built from another checkpoint")
        if batch_id > commit_metadata.get("batch", -1):
            write_fn(
                _rebind_to_stream_session(stream_df, batch_df),
                {"stream": query_id, "batch": batch_id},
            )

    return stream_df.writeStream.foreachBatch(process_batch)


def upsert_aggregates(
    agg_df: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    partitioning: Partitioning,
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table, rewriting only the affected partitions."""
    table.create_if_missing(agg_df.schema, partitioning)
    return foreach_update_batch(
        agg_df, lambda updates_df: merge_into(table, updates_df, keys)
    )


def _rebind_to_stream_session(stream_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to the stream's session, as the query's cloned session disables AQE."""
    return empty_dataframe(stream_df.sparkSession, batch_df.schema).union(batch_df)
