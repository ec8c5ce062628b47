"""Output sinks and checkpoint management for streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tierline.errors import TierlineError
from tierline.session import default_options
from tierline.sources import storage

# Deduplication state grows with the data, so it is kept on disk. Per-partition space preallocation is disabled.
_ROCKSDB_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_START_LOCK = threading.Lock()


class StreamOutputs:
    """Manages a job's streaming queries under one directory. Reusing the directory resumes from its checkpoints.

    Without an ``interval``, queries process the available data and stop. With one, they run on a processing-time trigger.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, interval: str | None = None
    ) -> None:
        self.spark, self.folder = spark, output_dir
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []
        self._schemas: dict[str, StructType] = {}
        self._refusal: TierlineError | None = None

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        with _START_LOCK, default_options(self.spark, _ROCKSDB_STATE_STORE_OPTIONS):
            self._queries.append(checkpointed_writer.trigger(**self._trigger).start())

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append to a Parquet table. The sink's commit log hides files from uncommitted batches."""
        self._schemas[name] = df.schema
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        self._start(name, writer.partitionBy(partition_by) if partition_by else writer)

    def relay(self, name: str, df: DataFrame) -> DataFrame:
        """Append to an intermediate table and read it back as a stream, so downstream queries avoid recomputing it."""
        self.append(name, df)
        if "availableNow" in self._trigger:
            # Finish writing first: a downstream availableNow query only reads data that exists when it starts.
            self.wait()
        return self.spark.readStream.schema(df.schema).parquet(f"{self.folder}/{name}")

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. An interrupted batch is retried on restart."""

        def run_handler(batch_df: DataFrame, batch_id: int) -> None:
            try:
                handler(batch_df, batch_id)
            except TierlineError as error:
                self._refusal = error
                raise

        self._start(name, df.writeStream.outputMode(mode).foreachBatch(run_handler))

    def write_batch(
        self, name: str, batch_id: int, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append one batch to a table. Files are staged and then moved into place, so retries are idempotent."""
        target_path = f"{self.folder}/{name}/batch={batch_id}"
        staging_path = f"{self.folder}/drafts/{storage.unique_name(name)}"
        if not storage.exists(self.spark, target_path):
            df.write.parquet(staging_path, partitionBy=partition_by)
            storage.make_dir(self.spark, f"{self.folder}/{name}")
            storage.move(self.spark, staging_path, target_path)

    def write_document(self, name: str, batch_id: int, content: Any) -> None:
        """Publish a small JSON document for one batch. A retried batch overwrites the same file."""
        for path in (f"{name}/batch-{batch_id:012d}.json", f"latest/{name}.json"):
            storage.write_json(
                self.spark,
                f"{self.folder}/{path}",
                {"batch_id": batch_id, name: content},
            )

    def publish(
        self,
        name: str,
        df: DataFrame,
        summarize: Callable[[DataFrame], Any],
        mode: str = "append",
    ) -> None:
        """Publish the result of ``summarize`` as a JSON document for each batch."""
        storage.make_dir(self.spark, f"{self.folder}/{name}")
        self.for_each_batch(
            name,
            df,
            lambda batch_df, batch_id: self.write_document(
                name, batch_id, summarize(batch_df)
            ),
            mode,
        )

    def snapshot(self, name: str, aggregate_df: DataFrame) -> None:
        """Write a full snapshot of a running aggregate after each batch. ``read`` returns the latest one."""

        def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
            snapshot_path = f"{name}_tables/{storage.unique_name(f'batch-{batch_id}')}"
            batch_df.write.parquet(f"{self.folder}/{snapshot_path}")
            self.write_document(name, batch_id, snapshot_path)

        self._schemas[name] = aggregate_df.schema
        storage.make_dir(self.spark, f"{self.folder}/{name}")
        self.for_each_batch(name, aggregate_df, write_snapshot, "complete")

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self._queries]):
                pass
        except StreamingQueryException as error:
            raise self._refusal or error from None
        finally:
            for query in self._queries:
                query.stop()

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of an append table, or the latest snapshot."""
        return self.spark.read.schema(self._schemas[name]).parquet(
            f"{self.folder}/{self.latest(name) or name}"
        )

    def published(self, name: str, ddl_type: str) -> DataFrame:
        """Return one row per published document, with its ``batch_id`` and its content in the column ``name``."""
        return self.spark.read.json(
            f"{self.folder}/{name}",
            f"batch_id bigint, {name} {ddl_type}",
            multiLine=True,
        )

    def latest(self, name: str) -> Any | None:
        """Return the most recently published content, or None if nothing has been published yet."""
        document = storage.read_json(self.spark, f"{self.folder}/latest/{name}.json")
        return document and document[name]
