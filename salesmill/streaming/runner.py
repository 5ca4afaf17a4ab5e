"""Streaming readers for landing folders, and helpers for starting streaming queries."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from salesmill.session import temporary_default_settings, temporary_settings
from salesmill.sources.csv_files import to_order_files

# State grows with the number of keys, so store it in RocksDB with changelog checkpointing.
# Row count tracking for progress reports is disabled because it adds a lookup to every write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
CSV_BYTES_PER_BATCH = 256 << 20


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files from a landing folder, splitting any backlog into micro-batches."""
    return (
        _build_stream_reader(spark, maxFilesPerTrigger=files_per_batch)
        .schema(schema)
        .parquet(folder)
    )


def read_csv_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV files from a landing folder, one row per file with the ``order_files`` schema.

    Each micro-batch has a fixed overhead, so batches are limited by size in bytes rather than by
    file count unless ``files_per_batch`` is set.
    """
    if files_per_batch is None:
        reader = _build_stream_reader(spark, maxBytesPerTrigger=CSV_BYTES_PER_BATCH)
    else:
        reader = _build_stream_reader(spark, maxFilesPerTrigger=files_per_batch)
    return to_order_files(reader.text(folder, wholetext=True))


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that lets streams list and read many small files per task.

    By default, Spark runs one listing task per file in a batch and reads 32 files per task. Sources
    read the session config on every micro-batch, so keep the context open while the stream runs.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * cores),
        "spark.sql.files.openCostInBytes": "128k",
    }
    return temporary_default_settings(spark, defaults)


def _build_stream_reader(spark: SparkSession, **batch_size: int) -> DataStreamReader:
    # The default maxFileAge would skip files more than a week older than the newest file.
    return spark.readStream.options(**batch_size, maxFileAge="36500d")


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Pass each micro-batch of new or updated rows to ``handler``, with a tag for its writes.

    After a restart, the last micro-batch may be replayed with the same rows and the same tag.
    """
    sc = stream_df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}-{batch_id}")

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def start(
    spark: SparkSession,
    job: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query from its ``checkpoint`` folder on shared storage.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes all
    available data and stops. ``partitions`` is the number of state partitions and defaults to the
    session's shuffle partition count. The first run fixes it for the lifetime of the checkpoint.
    """
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
    }
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # The query clones the session on start, so the settings can be restored afterwards.
    with temporary_settings(spark, settings):
        return job.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_available(
    spark: SparkSession,
    job: DataStreamWriter,
    checkpoint: str,
    partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the job's last run, then stop."""
    with tune_for_small_files(spark):
        query = start(spark, job, checkpoint, partitions=partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()
