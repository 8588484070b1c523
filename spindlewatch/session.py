"""Spark session configuration, size thresholds and concurrent execution of independent actions."""

import gc
import math
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import lru_cache, wraps
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.utils import get_active_spark_context

Expression = TypeVar("Expression")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Training makes hundreds of short passes, and TCP adds latency to each round trip to a Python worker.
    "spark.python.unix.domain.socket.enabled": os.name == "posix",
    # Spark generates a description of each plan for its listeners, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
    # With isolation enabled, every streaming query starts its own set of Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}
_REUSED_BYTES = 30 << 20


class Limit(NamedTuple):
    """Size threshold above which operators switch plans. Configurable via ``key``; does not affect results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for this session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


MAX_BROADCAST_BYTES = Limit("spark.spindlewatch.maxBroadcastBytes", 10 << 20)
MAX_WINDOW_ROWS = Limit("spark.spindlewatch.maxWindowRows", 500_000)
MAX_TASK_ROWS = Limit("spark.spindlewatch.maxTaskRows", 400_000)
HOT_KEY_ROWS = Limit("spark.spindlewatch.hotKeyRows", 100_000)


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on these settings, so any session can be used.

    With ``local_cores``, the session runs in local mode. Otherwise the master, shuffle partitions and
    ``spark.checkpoint.dir`` are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("spindlewatch").config(map=_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=settings or {}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows with at most ``MAX_TASK_ROWS`` per task."""
    return max(1, math.ceil(row_count / MAX_TASK_ROWS.of(spark)))


def built_once(build: Callable[..., Expression]) -> Callable[..., Expression]:
    """Cache static column expressions. They are backed by JVM objects, so they are rebuilt for each Spark context."""
    cached = lru_cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached(get_active_spark_context(), *args))


@lru_cache
def settle_worker() -> None:
    """Exclude a Python worker's imported objects from garbage collection and enable reuse of array memory.

    Workers run a full GC after every task, which otherwise takes as long as a short task itself. In addition, until
    glibc has freed a larger block, it returns freed arrays to the OS, causing page faults on reallocation.
    """
    gc.freeze()
    bytes(_REUSED_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that short stages can use otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
