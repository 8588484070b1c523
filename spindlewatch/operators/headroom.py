"""What-if scoring: estimate the remaining tool wear headroom at each machine's current load."""

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from spindlewatch.functions.risk import risk_level
from spindlewatch.session import shuffle_partitions

MAX_TRIAL_WEAR_MIN = 300


def wear_headroom(
    latest_records: DataFrame,
    classifier: Transformer,
    max_wear: int = MAX_TRIAL_WEAR_MIN,
) -> DataFrame:
    """Find the minimum wear at which each machine reaches medium risk, a predicted failure, and high risk.

    Expects one valid record per machine. The current wear and every greater whole minute from 0 to ``max_wear``
    are scored, since a forest's score may not be monotonic in wear. A limit that is never reached is null.
    Each machine's scenarios are generated, scored and aggregated in one task, so they are never shuffled.
    """
    start_wear = f"floor(least(greatest(tool_wear_min, -1), {max_wear})) + 1"
    wear_values = f"if({start_wear} <= {max_wear}, cast(sequence({start_wear}, {max_wear}) AS array<double>), array())"
    partitioned = latest_records.repartition(
        shuffle_partitions(latest_records.sparkSession), "machine_id", "record_id"
    )
    scenarios = partitioned.withColumn("present_wear", col("tool_wear_min")).withColumn(
        "tool_wear_min", expr(f"explode(array_prepend({wear_values}, tool_wear_min))")
    )

    def min_wear_where(condition: Column) -> Column:
        return F.min(when(condition, col("tool_wear_min")))

    tier = risk_level(col("probability"))
    limits = (
        classifier.transform(scenarios)
        .groupBy("machine_id", "record_id", "present_wear")
        .agg(
            min_wear_where(tier != "Low").alias("medium_risk_wear"),
            min_wear_where(col("predicted_failure") == 1).alias("failure_wear"),
            min_wear_where(tier == "High").alias("high_risk_wear"),
        )
    )
    headroom = col("failure_wear") - col("present_wear")
    return limits.withColumn("headroom_min", headroom).withColumnRenamed(
        "present_wear", "tool_wear_min"
    )
