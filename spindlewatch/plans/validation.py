"""Jobs that validate scoring input without scoring it."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators import requests, validation
from spindlewatch.operators.reshape import repartition_small_scan
from spindlewatch.plans.steps import publish_quarantine
from spindlewatch.session import run_concurrently
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.tables import read_feed, read_requests

_RECORD_CONTEXT = ("batch_id", "machine_id", "measured_at", "received_at")


def quarantine_invalid_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into valid and invalid records, and return the invalid ones with their failing fields.

    Writes ``valid_records`` with typed sensor columns and ``quarantined_records`` with their raw text.
    """
    output = OutputFolder(spark, output_dir)
    feed = read_feed(spark, data_dir)
    quarantined, _ = run_concurrently(
        spark,
        lambda: publish_quarantine(feed, output),
        lambda: output.write_table(
            "valid_records", validation.distinct_valid_records(feed, _RECORD_CONTEXT)
        ),
    )
    return quarantined.select("record_id", "batch_id", "bad_count", "bad_fields")


def gate_feed_batches(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Accept or reject each feed batch as a whole. With ``strict``, a rejection raises an error instead."""
    feed = read_feed(spark, data_dir)
    return validation.validate_batches(
        validation.require_valid(feed) if strict else feed
    )


def validate_json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request and report its first error, if any."""
    return requests.validate_requests(
        repartition_small_scan(read_requests(spark, data_dir))
    ).drop("readings")
