"""Shared streaming utilities: file sources, checkpointed queries and idempotent upserts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from spindlewatch.schema import STREAM_SCHEMAS
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.snapshots import SnapshotTable
from spindlewatch.sources.storage import as_pattern, exists, scratch_scope

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# RocksDB keeps unbounded state on disk, and changelog checkpointing uploads only each batch's changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def stream_file_paths(
    spark: SparkSession, path: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each matching file as it arrives, without reading its content."""
    reader = (
        _stream_reader(spark, files_per_batch).format("binaryFile").schema(_FILE_SCHEMA)
    )
    return reader.load(as_pattern(path), pathGlobFilter=pattern).select("path")


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema, from either a directory or a single file."""
    path = f"{data_dir}/{table}.parquet"
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot stream {table}: {path} does not exist")
    # Avoid duplicate reads: Spark reads a batch's files once per file whose path contains glob characters.
    files_per_batch = 1 if set(path) & set("{}[]*?\\") else files_per_batch
    return (
        _stream_reader(spark, files_per_batch)
        .schema(STREAM_SCHEMAS[table])
        .parquet(as_pattern(path))
    )


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are not already configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream: DataFrame,
    name: str,
    output: OutputFolder,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    large_state: bool = False,
) -> None:
    """Run the streaming query, passing each micro-batch's new or updated rows to ``write_batch``.

    ``write_batch`` must be idempotent: after a failure, Spark replays the last batch with the same batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist().count()
        try:
            with scratch_scope():
                write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_defaults(
        output.spark, _LARGE_STATE_SETTINGS if large_state else {}
    ):
        query = writer.start(checkpointLocation=f"{output.path}/checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream: DataFrame,
    name: str,
    key: str,
    output: OutputFolder,
    interval: str | None = None,
    large_state: bool = False,
    partitioning: Column | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the table ``name``, and return that table."""
    table = SnapshotTable(
        output.spark, f"{output.path}/{name}", stream.schema, partitioning
    )
    run_stream(
        stream,
        name,
        output,
        lambda df, batch_id: table.upsert(batch_id, df, key),
        interval,
        large_state,
    )
    return table.read()
