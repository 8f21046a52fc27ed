"""Read an inbox directory as a stream and run checkpointed streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from pitwall.session import session_settings
from pitwall.sources.datasets import Dataset

# State store defaults, applied unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows costs a lookup before every write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    max_files_per_trigger: int = 1000,
    line_breaks: bool = False,
) -> DataFrame:
    """Stream a dataset's files from a landing directory and return the cleaned rows.

    ``max_files_per_trigger`` bounds the micro-batch size when processing a backlog. As in a batch
    load, a record that does not match the schema fails the job before its batch is committed; the
    job resumes there once the file is fixed. ``line_breaks`` allows multiline quoted fields.
    """
    file_format = dataset.file_format.with_line_breaks(line_breaks)
    raw_df = spark.readStream.load(
        path,
        file_format.source,
        dataset.schema,
        mode="FAILFAST",
        maxFilesPerTrigger=max_files_per_trigger,
        **file_format.options,
    )
    return dataset.clean(raw_df)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query. ``checkpoint_path`` must be on storage shared by all executors.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query runs until stopped.
    Otherwise, it ends after processing the data available at startup. A query named after a catalog
    table refreshes that table after each batch, because Spark caches file listings.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = {
        key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
    }
    with session_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    if query.name:
        spark.streams.addListener(_RefreshListener(spark, query))
    return query


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Process all data that has arrived since the last run, blocking until done."""
    query = start(spark, writer, checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
        _refresh(spark, query)


class _RefreshListener(StreamingQueryListener):
    def __init__(self, spark: SparkSession, query: StreamingQuery) -> None:
        self._session, self._query = spark, query

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) == self._query.runId:
            _refresh(self._session, self._query)

    def onQueryTerminated(self, event) -> None:
        if not self._query.isActive:
            self._session.streams.removeListener(self)


def _refresh(spark: SparkSession, query: StreamingQuery) -> None:
    if query.name and spark.catalog.tableExists(query.name):
        spark.catalog.refreshTable(query.name)
