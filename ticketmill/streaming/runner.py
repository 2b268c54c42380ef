"""Helpers for running streaming queries and polling their progress without JVM callbacks."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketmill.lake import Lake
from ticketmill.session import settings_applied
from ticketmill.sources import paths
from ticketmill.workspace import releasing_stages

_STREAM_SETTINGS = {
    # State grows with the number of tickets, so keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output here depends on a watermark, so empty micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_POLL_INTERVAL_SECONDS = 1


def run_streams(
    lake: Lake,
    writers: Mapping[str, DataStreamWriter],
    after_batch: Callable[[], None] | None = None,
    every: str | None = None,
) -> None:
    """Run the streams concurrently, each checkpointed under its own name.

    Args:
        after_batch: Called on every start, and whenever the first stream has committed new batches. Any data it
            stages is released when it returns.
        every: The trigger interval. If omitted, the streams stop after processing all available data.
    """
    queries, handled_batch_id = [], None
    try:
        for name, writer in writers.items():
            queries.append(_start_query(lake, name, writer, every))
        terminated = False
        while not terminated:
            terminated = all(
                [query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries]
            )
            latest_batch_id = get_last_committed_batch_id(lake, next(iter(writers)))
            if (
                after_batch
                and latest_batch_id != handled_batch_id
                and (latest_batch_id >= 0 or terminated)
            ):
                with releasing_stages():
                    after_batch()
                handled_batch_id = latest_batch_id
    finally:
        for query in queries:
            query.stop()


def build_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends each row to a Parquet directory exactly once, even if its batch is retried."""
    return stream.writeStream.format("parquet").option("path", path)


def read_appended(stream: DataFrame, path: str) -> DataFrame:
    """Read the rows of `stream` committed by a `build_append_writer` sink. Files from failed attempts are ignored."""
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def _start_query(
    lake: Lake, name: str, writer: DataStreamWriter, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with settings_applied(lake.spark, _STREAM_SETTINGS):
        return writer.trigger(**trigger).start(
            checkpointLocation=lake.path("checkpoints", name)
        )


def get_last_committed_batch_id(lake: Lake, name: str) -> int:
    """Return the ID of the stream's last committed batch, or -1 if there is none."""
    commit_files = paths.list_names(
        lake.spark, lake.path("checkpoints", name, "commits")
    )
    return max(
        (int(filename) for filename in commit_files if filename.isdigit()), default=-1
    )
