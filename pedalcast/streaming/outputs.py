"""Streaming sinks that write micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pedalcast.operators.skew import latest_per_key
from pedalcast.runtime import create_local_dataframe, session_settings
from pedalcast.sources import files
from pedalcast.sources.tables import save_table

BATCH_COLUMN = "batch_no"

# Late data must never be dropped, so there is no watermark to expire state. RocksDB keeps that
# state on the executors' disks, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_CHANGES, _SNAPSHOT = "_CHANGES", "_SNAPSHOT"


@dataclass(frozen=True)
class StreamJob:
    """Running streaming queries and a function that reads their output so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the output. If one fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored in plain Parquet.

    Each batch writes only its changed rows, and readers select the latest version of each key.
    A full snapshot is written every ``snapshot_interval`` batches, which bounds the number of
    partitions to merge. A batch's partition is visible only once its commit marker exists.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    schema: StructType
    snapshot_interval: int = 50

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Replaying a committed batch after a restart is a no-op."""
        if self._marker(batch_id):
            # Stateful operators only commit their state when the batch is consumed.
            updates.write.format("noop").mode("append").save()
            return
        marker = _CHANGES if (batch_id + 1) % self.snapshot_interval else _SNAPSHOT
        if marker == _SNAPSHOT:
            versioned_updates = updates.withColumn(BATCH_COLUMN, lit(batch_id))
            updates = self._latest(
                self._versions(batch_id).unionByName(versioned_updates)
            )
        write_batch(updates, self.folder, batch_id)
        files.write_bytes(
            self.spark, f"{_batch_partition_path(self.folder, batch_id)}/{marker}", b""
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were before the given batch."""
        return self._latest(self._versions(before))

    def _latest(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.keys, [BATCH_COLUMN]).select(
            *self.schema.names
        )

    def _versions(self, before: int | None) -> DataFrame:
        names = files.list_dir(self.spark, self.folder)
        batch_ids = [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{BATCH_COLUMN}=")
        ]
        paths = []
        for batch_id in sorted(batch_ids, reverse=True):
            if (before is None or batch_id < before) and (
                marker := self._marker(batch_id)
            ):
                paths.append(_batch_partition_path(self.folder, batch_id))
                if marker == _SNAPSHOT:
                    break
        schema = f"{self.schema.toNullable().toDDL()}, {BATCH_COLUMN} bigint"
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _marker(self, batch_id: int) -> str | None:
        partition_path = _batch_partition_path(self.folder, batch_id)
        markers = (
            m
            for m in (_CHANGES, _SNAPSHOT)
            if files.exists(self.spark, f"{partition_path}/{m}")
        )
        return next(markers, None)


@dataclass(frozen=True)
class Destination:
    """The directory for a job's tables and checkpoints, and the job's trigger interval.

    Without an ``interval`` such as ``"1 minute"``, the job processes all available data and stops.
    Restarting it with the same directory resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def table(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}"

    def append(self, df: DataFrame, name: str) -> StreamJob:
        """Append a stream's rows to a Parquet table."""
        spark, path = df.sparkSession, self.table(name)
        query = self._start(
            spark, df.writeStream.format("parquet").option("path", path), name
        )
        return StreamJob([query], lambda: spark.read.schema(df.schema).parquet(path))

    def keep_current(
        self, aggregate: DataFrame, name: str, keys: Sequence[str]
    ) -> StreamJob:
        """Upsert a streaming aggregate into a :class:`KeyedTable` on each micro-batch."""
        table = KeyedTable(
            aggregate.sparkSession, self.table(name), keys, aggregate.schema
        )
        return StreamJob([self.each_batch(aggregate, name, table.upsert)], table.read)

    def each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent."""
        writer = df.writeStream.outputMode("update").foreachBatch(handler)
        return self._start(df.sparkSession, writer, name)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(spark, STATE_STORE_SETTINGS):
            checkpoint_path = f"{self.folder}/progress/{name}"
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_path)
                .start()
            )


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Write a batch to its own partition under ``table_path``, overwriting any earlier attempt."""
    return save_table(df, _batch_partition_path(table_path, batch_id))


def _batch_partition_path(table_path: str, batch_id: int) -> str:
    return f"{table_path}/{BATCH_COLUMN}={batch_id}"
