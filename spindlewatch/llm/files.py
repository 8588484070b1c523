"""Write file formats that Spark has no writer for: tasks write the files and a manifest table commits them.

Each task attempt writes uniquely named files and returns one manifest row per file. Spark keeps the rows of one
attempt per task, and readers open only files in the manifest, so failed and speculative attempts are harmless.
"""

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from spindlewatch.sources.storage import qualify_path


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, without compression."""
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def task_attempt_filename() -> str:
    """Return a file name unique to the current task attempt. Names sort by partition id."""
    return f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"


def write_files(
    df: DataFrame,
    folder: str,
    write_partition: Callable[
        [str, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ],
    manifest_schema: str,
) -> None:
    """Call ``write_partition`` with the folder URI on each partition. Fails if the folder already has a manifest."""
    folder_uri = qualify_path(df.sparkSession, folder)
    manifest = df.mapInArrow(
        lambda batches: write_partition(folder_uri, batches), manifest_schema
    )
    manifest.write.parquet(f"{folder_uri}/manifest.parquet")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest committed by ``write_files``."""
    return spark.read.schema(schema).parquet(f"{folder}/manifest.parquet")
