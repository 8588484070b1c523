"""Output directory for a job's tables, reports and models."""

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from spindlewatch.sources.storage import exists, is_committed, new_run_path


class OutputFolder:
    """A directory containing ``NAME.parquet``, ``NAME.json``, ``NAME.csv`` and ``models/NAME``.

    Tables use the same layout as a data directory, so one job's output can be the next job's input.
    Writing to an existing name overwrites only that entry.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_run_path(spark)
        self.model_dir = f"{self.path}/models"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputing its rows."""
        path = f"{self.path}/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_report(self, name: str, report: DataFrame) -> DataFrame:
        """Write aggregated rows as nested JSON, one document per row, and read them back."""
        path = f"{self.path}/{name}.json"
        report.coalesce(1).write.mode("overwrite").json(path, ignoreNullFields=False)
        return self.spark.read.json(path, schema=report.schema)

    def write_csv(self, name: str, summary: DataFrame, sort_col: str) -> None:
        """Write aggregated rows as a single sorted CSV file with a header."""
        sorted_df = summary.coalesce(1).sortWithinPartitions(sort_col)
        sorted_df.write.mode("overwrite").csv(
            f"{self.path}/{name}.csv",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def write_model(self, name: str, model: MLWritable) -> str:
        """Save a Spark ML stage or pipeline and return the path to load it from."""
        path = f"{self.model_dir}/{name}"
        model.write().session(self.spark).overwrite().save(path)
        return path

    def read_table(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it is missing or its write was not committed."""
        path = f"{self.path}/{name}.parquet"
        return self.spark.read.parquet(path) if is_committed(self.spark, path) else None

    def read_report(self, name: str) -> DataFrame | None:
        """Read a JSON report, or return None if it is missing or empty."""
        path = f"{self.path}/{name}.json"
        if not exists(self.spark, path):
            return None
        report = self.spark.read.json(path)
        return report if report.columns else None

    def read_csv(self, name: str) -> DataFrame | None:
        """Read a CSV summary, or return None if it is missing."""
        path = f"{self.path}/{name}.csv"
        if not exists(self.spark, path):
            return None
        return self.spark.read.csv(
            path, header=True, inferSchema=True, escape='"', multiLine=True
        )
