"""Parquet table with idempotent micro-batch appends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spindlewatch.sources.storage import list_child_names, is_committed

_MICRO_BATCH = "micro_batch"


class AppendTable:
    """A table partitioned by micro-batch, so that a replayed batch overwrites its own rows."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str):
        self._spark = spark
        self._path = f"{base_dir}/{name}.parquet"

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write one micro-batch to its partition."""
        df.write.mode("overwrite").parquet(self._folder(batch_id))

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        names = (
            name
            for name in list_child_names(self._spark, self._path)
            if name.startswith(_MICRO_BATCH)
        )
        batch_ids = sorted(
            (int(name.partition("=")[2]) for name in names), reverse=True
        )
        return next(
            (
                batch_id
                for batch_id in batch_ids
                if is_committed(self._spark, self._folder(batch_id))
            ),
            None,
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all committed batches. Batches are written sequentially, so only the last can be uncommitted."""
        reader = self._spark.read.schema(schema)
        if (last_batch_id := self.last_batch()) is None:
            return reader.parquet()
        df = reader.parquet(self._path)
        return (
            df.filter(col(_MICRO_BATCH) <= last_batch_id).drop(_MICRO_BATCH)
            if _MICRO_BATCH in df.columns
            else df
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{_MICRO_BATCH}={batch_id}"
