"""Shared storage utilities for persisting intermediate results so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scope_folders", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="spindlewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_run_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/spindlewatch-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a shared directory that is deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    path = new_run_path(spark)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    if (scratch_dirs := _scope_folders.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_dirs.append((spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this scope on exit. Publish or materialize results before then."""
    scratch_dirs = []
    token = _scope_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for spark, path in scratch_dirs:
            _delete_path(spark, path)


def store(df: DataFrame) -> DataFrame:
    """Materialize an input-sized result as Parquet, which is smaller than a checkpoint and allows column pruning."""
    path = f"{new_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _delete_path(spark: SparkSession, managed_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, managed_path)
    fs.delete(hadoop_path, True)


def _checkpoint_path(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )


def stored_bytes(checkpointed_df: DataFrame) -> int:
    """Return the checkpoint size in bytes of a ``materialize`` result, without running a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(
        checkpointed_df.sparkSession, _checkpoint_path(checkpointed_df)
    )
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve ``path`` to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Supports any file system that Spark can read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def as_pattern(path: str) -> str:
    """Return a glob matching exactly ``path``. Streaming sources accept a single file only as a glob."""
    parent, separator, name = re.sub(
        r"([{}\[\]*?,\\])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """The names directly inside a folder; none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


class ManagedFolders:
    """Tracks the directories it creates, so that cleanup of superseded data deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: list[str] = []

    def write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Write ``df`` as Parquet. A pre-existing directory is overwritten but not tracked for cleanup."""
        is_new = not exists(self._spark, path)
        df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
        if is_new:
            self._created.append(path)

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Checkpoint an iteration's state with ``materialize`` and track it for cleanup."""
        checkpointed_df = materialize(df)
        self._created.append(_checkpoint_path(checkpointed_df))
        return checkpointed_df

    def checkpoint_cached(self, state_rdd: RDD) -> None:
        """Compute and checkpoint an iteration's cached state. Must be called before any job runs on the RDD."""
        checkpoint_root(self._spark)
        state_rdd.checkpoint()
        state_rdd.count()
        self._created.append(state_rdd.getCheckpointFile())

    def discard(self, path: str) -> None:
        """Delete ``path`` if it is a tracked directory or a direct child of one; otherwise do nothing."""
        if path in self._created:
            self._created.remove(path)
            _delete_path(self._spark, path)
        elif path.rpartition("/")[0] in self._created:
            _delete_path(self._spark, path)

    def keep_latest(self, count: int) -> None:
        """Delete all tracked directories except the ``count`` most recent."""
        while len(self._created) > count:
            _delete_path(self._spark, self._created.pop(0))
