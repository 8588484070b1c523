"""Select training data and summarize its class balance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from spindlewatch.functions import quality
from spindlewatch.functions.numeric import count_true, percent, safe_divide, round_even
from spindlewatch.functions.text import ratio_text
from spindlewatch.operators.reshape import (
    aggregate_to_rows,
    explode_structs,
    make_struct,
)
from spindlewatch.operators.sampling import Split
from spindlewatch.schema import INPUTS, LABEL

_SPLIT_NAMES = ("train", "test")


def trainable_rows(telemetry: DataFrame) -> DataFrame:
    """Select the udi, the six inputs and the label from complete, labelled readings."""
    return telemetry.filter(quality.is_complete() & quality.is_labelled()).select(
        "udi", *INPUTS, LABEL
    )


def class_weights(df: DataFrame) -> DataFrame:
    """Compute weights that offset class imbalance, for each class present in the data."""
    normal_count = count_if(quality.is_normal())
    failure_count = count_if(quality.is_failure())
    num_classes = count_true([normal_count > 0, failure_count > 0])

    def make_weights(
        label: int, row_count: Column, boost_weight: Column, half_boost_weight: Column
    ) -> Column:
        return make_struct(
            machine_failure=label,
            class_rows=row_count,
            balanced_weight=safe_divide(
                normal_count + failure_count, num_classes * row_count
            ),
            boost_weight=boost_weight,
            half_boost_weight=half_boost_weight,
        )

    imbalance_ratio = safe_divide(normal_count, failure_count)
    one = lit(1.0)
    weights = [
        make_weights(0, normal_count, one, one),
        make_weights(1, failure_count, imbalance_ratio, imbalance_ratio / 2),
    ]
    return aggregate_to_rows(df, weights).filter(col("class_rows") > 0)


def split_report(split: Split) -> DataFrame:
    """Build one document with the split settings and the observed class balance of the train and test sets."""

    def compute_class_balance(name: str) -> Column:
        in_split = col("split_name") == name
        normal_count = count_if(in_split & quality.is_normal())
        failure_count = count_if(in_split & quality.is_failure())
        imbalance_ratio = round_even(safe_divide(normal_count, failure_count), 2)
        return make_struct(
            split_name=name,
            total_rows=normal_count + failure_count,
            normals=normal_count,
            failures=failure_count,
            failure_pct=percent(failure_count, normal_count + failure_count),
            imbalance_ratio=imbalance_ratio,
            ratio_text=ratio_text(imbalance_ratio),
        )

    settings = lit(split.seed).alias("seed"), lit(split.test_share).alias("test_share")
    return split.rows.agg(
        *settings, *(compute_class_balance(name).alias(name) for name in _SPLIT_NAMES)
    )


def split_sizes(report: DataFrame) -> DataFrame:
    """Explode a ``split_report`` into one row each for the train and test sets."""
    return report.select(explode_structs(col(name) for name in _SPLIT_NAMES))
