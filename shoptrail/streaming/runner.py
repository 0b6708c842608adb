"""Helpers for running streaming queries that write each micro-batch as a single store commit."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.sources.lines import scan_lines
from shoptrail.sources.store import Commit, Store
from shoptrail.workspace import scratch_block

_POLL_INTERVAL_S = 1
# By default, Spark ignores files more than a week older than the newest file it has seen.
_NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "1000000d"}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming input directory with its trigger and rate limit settings.

    Attributes:
        every: A trigger interval such as ``"5 minutes"``. If unset, the stream processes all available
            files and stops, and can be restarted later.
        max_files: The maximum number of files per micro-batch. The oldest files are processed first.
    """

    path: str
    every: str | None = None
    max_files: int | None = None

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream lines from incoming text files or an append-only line archive."""
        return scan_lines(self._reader(spark), self.path)

    def events(self, spark: SparkSession) -> DataFrame:
        """Stream rows from an append-only Parquet event log."""
        return self._reader(spark).schema(EVENT_SCHEMA).parquet(self.path)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.options(**_NO_FILE_EXPIRY_OPTIONS)
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )


def checkpoint_path(store: Store, name: str) -> str:
    """Return the checkpoint location for the named stream's offsets and state."""
    return f"{store.root}/_streams/{name}"


def start_idempotent_query(
    stream_df: DataFrame,
    inbox: FileStreamSource,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Commit], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch`` with exactly-once semantics.

    Spark may replay the last batch after a restart. Each commit is labeled with its batch ID, so
    batches that were already committed are detected and not written again.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_label = f"{name}-{batch_id}"
        if store.has_commit(commit_label):
            # The batch still has to run, or its state would not be saved.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_block(store.spark), store.commit(commit_label) as commit:
            process_batch(batch_df, commit)

    trigger = {"processingTime": inbox.every} if inbox.every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path(store, name))
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_S)
            ]
    finally:
        for query in running:
            query.stop()
