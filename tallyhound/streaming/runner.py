"""Shared sources, sinks and query lifecycle management for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallyhound.session import session_settings
from tallyhound.sources.changelog import ChangeLogTable
from tallyhound.storage import subfolder_path

# State grows with the number of records and animals, so store it on disk rather than on the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Base class for jobs that write a stream to tables in the ``output`` folder.

    ``state_partitions`` sets the number of state store partitions and defaults to the session's shuffle partitions.
    It cannot change after the first start, so choose it for the eventual state size.
    """

    spark: SparkSession
    output: str
    state_partitions: int | None = field(default=None, kw_only=True)

    @abstractmethod
    def reader(self) -> DataStreamReader:
        """Return a stream reader configured with the input format and schema."""

    @abstractmethod
    def sinks(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def watch(self, path: str, files_per_batch: int | None = None) -> DataFrame:
        """Read files arriving at ``path`` as a stream. Jobs also accept any other stream with the same schema."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self.reader().options(**options).load(path)

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every`` (e.g. "5 minutes"), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_CONF.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=subfolder_path(self.output, "progress", name)
                )
                for name, writer in self.sinks(stream_df).items()
            ]

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        queries = self.start(stream_df, every)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def keyed_table(self, name: str, keys: Sequence[str]) -> ChangeLogTable:
        """Return the named output table, which holds one row per key."""
        return ChangeLogTable(self.spark, subfolder_path(self.output, name), keys)

    def append_to(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build a Parquet sink. Its commit log guarantees exactly-once output across restarts."""
        return df.writeStream.format("parquet").option(
            "path", subfolder_path(self.output, name)
        )


def upsert_into(
    df: DataFrame,
    table: ChangeLogTable,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Build a sink that applies ``finish``, if given, to each micro-batch and upserts it, versioned by batch ID."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # This replayed batch is already committed, but it must still be consumed for Spark to save its state.
            batch_df.write.format("noop").save(mode="append")
        else:
            table.commit(finish(batch_df) if finish else batch_df, batch_id)

    return df.writeStream.outputMode("update").foreachBatch(commit_batch)
