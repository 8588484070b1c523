"""Save and load stages in Spark ML's directory format for compatibility with ``Pipeline``."""

import json
import time

from pyspark.ml.util import DefaultParamsReadable, MLWritable, MLWriter
from pyspark.sql import SparkSession

from spindlewatch.operators.reshape import create_small_df


class PersistableStage(DefaultParamsReadable, MLWritable):
    """Mixin that persists a stage's params along with any tables written by ``save_tables``."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    def save_tables(self, spark: SparkSession, path: str) -> None:
        """Write any state that cannot be stored in params. No-op by default."""


class _StageWriter(MLWriter):
    """Like ``DefaultParamsWriter``, but avoids launching a Python task per cluster core to write one metadata line."""

    def __init__(self, stage: PersistableStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage, spark = self._stage, self.sparkSession
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": {
                param.name: value for param, value in stage.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        stage.save_tables(spark, path)
        create_small_df(spark, [(json.dumps(metadata),)], "value string").write.text(
            f"{path}/metadata"
        )
