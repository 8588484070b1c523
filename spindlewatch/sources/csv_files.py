"""Read CSV exports as numbered lines. Large files are read in parallel as input splits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    regexp_extract,
)

from spindlewatch.operators.joins import Lookup
from spindlewatch.operators.reshape import alias_columns
from spindlewatch.sources.storage import as_pattern, store

CSV_PATTERN = "*.{csv,CSV,csv.gz}"


def _file_id() -> Column:
    """Derive an arrival-ordered ID from a name like ``17.csv``, or else from the modification time and name hash."""
    name_id = regexp_extract(
        "_metadata.file_name", r"^(0|-?[1-9]\d*)\.csv$", 1
    ).try_cast("bigint")
    mtime_id = "(unix_seconds(_metadata.file_modification_time) << 31) + pmod(hash(_metadata.file_name), 1L << 31)"
    return coalesce(name_id, expr(mtime_id))


def read_csv_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV files or directories as ``file_name``, ``file_id``, ``line_no`` (1-based) and ``line_text``.

    Lines are never shuffled. Each task numbers the lines of its splits as it reads them, and only the per-split
    line counts are summed to get offsets within each file.
    """
    raw_df = spark.read.text(
        list(map(as_pattern, paths)), pathGlobFilter=CSV_PATTERN
    ).select(
        *alias_columns(
            file_name="url_decode(replace(_metadata.file_name, '+', '%2B'))",
            file_id=_file_id(),
            split_start="_metadata.file_block_start",
            line_text="value",
        )
    )
    lines = store(raw_df.withColumn("read_no", monotonically_increasing_id()))
    keys = ["file_name", "split_start"]
    splits = lines.groupBy(*keys).agg(
        *alias_columns(
            first_no="min(read_no)", size="count(*)", split_file_id="min(file_id)"
        )
    )
    line_offset = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - col("size")
    offset_lookup = Lookup(splits.withColumn("lines_before", line_offset), keys)
    if (
        not offset_lookup.rows.filter("split_start = 0")
        .groupBy("split_file_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise ValueError(
            "Two CSV files get the same number; name the files by their order of delivery, like 17.csv"
        )
    line_no = "lines_before + read_no - first_no + 1 AS line_no"
    return offset_lookup.attach_to(lines).selectExpr(
        "file_name", "file_id", line_no, "line_text"
    )
