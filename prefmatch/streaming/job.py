"""Shared infrastructure for streaming jobs: checkpointing and idempotent micro-batch processing.

Late rows must never be dropped, so no watermark could evict data from Spark's state store. The jobs keep
their state in tables instead, which also lets each micro-batch use the same skew-safe joins as the batch jobs.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from prefmatch.sources import folders
from prefmatch.sources.readers import FORMAT_OPTIONS
from prefmatch.sources.tables import Table


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files as they arrive in a folder. Store folders are not supported: use ``StreamJob.follow`` instead."""
    if Table(spark, folder, schema).was_written_to():
        raise ValueError(
            f"{folder} is a store, whose writes are subfolders. Follow it instead of streaming its files."
        )
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(**FORMAT_OPTIONS[file_format])
    )
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).load(folder)


@dataclass(frozen=True)
class OffsetTracker:
    """A job's read offset in a table, stored as empty marker files under the job's folder."""

    table: Table
    folder: str

    def unread(self) -> Iterator[tuple[int, DataFrame]]:
        """Yield the version and rows of each unprocessed write. A new consumer starts from the latest snapshot.

        The starting offset is persisted immediately, so a failed first batch is retried with the same rows.
        """
        if not self._marks("start"):
            folders.touch(
                self.table.spark, f"{self.folder}/start-{self.table.snapshot_number()}"
            )
        start_offset = min(self._marks("start"))
        committed_offsets = self._marks("taken")
        if not committed_offsets:
            yield start_offset, self.table.snapshot(start_offset)
        yield from self.table.writes_after(max(committed_offsets, default=start_offset))

    def take(self, version: int) -> None:
        folders.touch(self.table.spark, f"{self.folder}/taken-{version}")

    def _marks(self, prefix: str) -> list[int]:
        return [
            int(name.partition("-")[2])
            for name in folders.children(self.table.spark, self.folder, f"{prefix}-*")
        ]


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables in one shared folder. Restart with the same folder to resume."""

    # The schema of each input stream.
    reads: ClassVar[tuple[StructType, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Process one micro-batch. Retries reuse the same label, so every write must use it to stay idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into the single stream that the job processes."""
        (stream,) = streams
        return stream

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or keep running if ``every`` sets an interval such as ``"1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.combine(*streams)
            .writeStream.foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, *stores: Table) -> None:
        """Consume new writes from the stores. Each committed write is one batch, processed exactly once.

        Spark's file source can't do this, as it would also ingest files from snapshots and failed writes.
        """
        empty_dfs = [
            self.spark.createDataFrame([], schema).limit(0) for schema in self.reads
        ]
        for input_index, (store, schema) in enumerate(
            zip(stores, self.reads, strict=True)
        ):
            offset_tracker = self.bookmark(store, input_index)
            for version, rows in offset_tracker.unread():
                batch = self.combine(
                    *empty_dfs[:input_index],
                    rows.select(*schema.names),
                    *empty_dfs[input_index + 1 :],
                )
                with folders.releasing_working_folders(self.spark):
                    self.process(batch, f"store{input_index}-{version}")
                offset_tracker.take(version)

    def follow(self, *stores: Table, every: str) -> StreamingQuery:
        """Poll the stores and process new writes at an interval such as ``"1 minute"``, until the query is stopped."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.foreachBatch(
            lambda *_: self.catch_up(*stores)
        ).trigger(processingTime=every)
        return writer.option("checkpointLocation", f"{self.folder}/ticks").start()

    def bookmark(self, store: Table, input_index: int = 0) -> OffsetTracker:
        return OffsetTracker(store, f"{self.folder}/bookmarks/{input_index}")

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint restarts batch ids at 0 but gets a new query id, which keeps the labels unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with folders.releasing_working_folders(self.spark):
            self.process(batch, f"{query_id}-{batch_id}")
