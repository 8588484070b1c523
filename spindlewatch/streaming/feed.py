"""Streaming jobs for the scoring feed.

Records can be redelivered or arrive weeks late, and machine clocks can run ahead, so no watermark would be
safe. Previously seen IDs are kept in the state store, partitioned by ID.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date

from spindlewatch.models.deployed import DeployedModels
from spindlewatch.operators import scoring, validation
from spindlewatch.session import run_concurrently
from spindlewatch.sources.appends import AppendTable
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.snapshots import key_ranges
from spindlewatch.streaming.runner import upsert_stream, read_stream, run_stream

MACHINES_PER_PARTITION = 50_000


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, map-side first to limit skew: the shuffle sends all copies to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["record_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return records.mapInArrow(deduplicate_batches, records.schema).dropDuplicates(
        ["record_id"]
    )


def stream_machine_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate incoming records, score the valid ones and quarantine the rest.

    Appends to ``live_machine_state`` and ``live_quarantined_records``.
    """
    output = OutputFolder(spark, output_dir)
    models = DeployedModels.load(spark, model_dir or data_dir)
    state_table = AppendTable(spark, output.path, "live_machine_state")
    quarantine_table = AppendTable(spark, output.path, "live_quarantined_records")

    def score_records(records: DataFrame) -> DataFrame:
        key_cols = ["record_id", "machine_id"]
        scored = scoring.with_machine_state(
            validation.valid_records(records, key_cols), models
        )
        return scored.select(*key_cols, *scoring.RESPONSE_COLUMNS)

    def write_batch(records: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: state_table.append(batch_id, score_records(records)),
            lambda: quarantine_table.append(
                batch_id, validation.invalid_records(records)
            ),
        )

    feed = _deduplicate_records(
        read_stream(spark, data_dir, "scoring_feed", files_per_batch)
    )
    run_stream(feed, "machine_state", output, write_batch, interval, large_state=True)
    return state_table.read(score_records(feed).schema)


def stream_latest_machine_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each machine's latest record by event time into ``latest_machine_state``.

    Late data never overwrites newer state. Each micro-batch rewrites only the affected machine ID partitions.
    """
    output = OutputFolder(spark, output_dir)
    models = DeployedModels.load(spark, model_dir or data_dir)
    latest = validation.latest_per_machine(
        read_stream(spark, data_dir, "scoring_feed", files_per_batch)
    )
    states = scoring.current_states(latest, models)
    partitioning = key_ranges("machine_id", MACHINES_PER_PARTITION)
    return upsert_stream(
        states,
        "latest_machine_state",
        "machine_id",
        output,
        interval,
        large_state=True,
        partitioning=partitioning,
    )


def stream_daily_alert_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``daily_alert_rates``: anomaly and high-risk rates per measurement date, for drift monitoring."""
    output = OutputFolder(spark, output_dir)
    models = DeployedModels.load(spark, model_dir or data_dir)
    timestamped = read_stream(spark, data_dir, "scoring_feed", files_per_batch).dropna(
        subset="measured_at"
    )
    records = _deduplicate_records(
        validation.valid_records(timestamped, ["record_id", "measured_at"])
    )
    total = count("*")
    anomalies = count_if("is_anomaly")
    high_risk = count_if(col("risk_level") == "High")
    daily_rates = (
        scoring.with_model_predictions(records, models)
        .groupBy(to_date("measured_at").alias("measured_day"))
        .agg(
            total.alias("records"),
            anomalies.alias("anomalies"),
            high_risk.alias("high_risk"),
            (anomalies / total).alias("anomaly_rate"),
            (high_risk / total).alias("high_risk_rate"),
        )
    )
    return upsert_stream(
        daily_rates,
        "daily_alert_rates",
        "measured_day",
        output,
        interval,
        large_state=True,
    )
