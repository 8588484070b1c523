"""Validate the six input fields of each record before scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, size, split, struct, when

from spindlewatch.functions.numeric import finite
from spindlewatch.functions.quality import is_invalid, is_complete, is_valid
from spindlewatch.functions.text import (
    first_matching_name,
    concat_matching_names,
    parse_number,
)
from spindlewatch.operators.reshape import projection_barrier, alias_columns
from spindlewatch.schema import INPUTS, PRODUCT_TYPES, SENSORS, require_columns
from spindlewatch.session import built_once

_MAX_REPORTED_TYPES = 10


class InvalidRecordsError(ValueError):
    """Raised when records fail input validation."""


@built_once
def _input_value(name: str, kind: str) -> Column:
    """Cast an input to the type the models expect. Sensors become doubles, whether string or numeric."""
    if name not in SENSORS:
        return col(name).cast("string")
    return parse_number(col(name)) if kind == "string" else finite(name)


def _input_values(records: DataFrame) -> dict[str, Column]:
    dtypes = dict(require_columns(records, INPUTS, "scoring input").dtypes)
    return {name: _input_value(name, dtypes[name]) for name in INPUTS}


def _invalid_input_flags(records: DataFrame) -> dict[str, Column]:
    return {
        name: is_invalid(name, value) for name, value in _input_values(records).items()
    }


def valid_records(
    records: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the valid records with ``passthrough_columns``, the product type and the sensors as doubles."""
    typed_df = records.select(
        *passthrough_columns, projection_barrier(_input_values(records))
    )
    return typed_df.filter(is_valid("product_type") & is_complete())


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the invalid records as received, adding the names of their ``bad_fields`` and a ``bad_count``."""
    checked_df = records.select(
        "*",
        projection_barrier(
            {"bad_fields": concat_matching_names(_invalid_input_flags(records))}
        ),
    )
    return checked_df.filter("bad_fields != ''").withColumn(
        "bad_count", size(split("bad_fields", ","))
    )


def distinct_valid_records(
    feed: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the valid feed records. Redeliveries are exact duplicates, so they combine before the shuffle."""
    return valid_records(feed, ["record_id", *passthrough_columns]).distinct()


def latest_per_machine(feed: DataFrame) -> DataFrame:
    """Return each machine's latest valid record, breaking ties by highest ``record_id``. Supports streaming."""
    passthrough_columns = ["machine_id", "measured_at", "record_id"]
    valid_df = valid_records(
        feed.dropna(subset=["machine_id", "measured_at"]), passthrough_columns
    )
    latest = F.max(struct("measured_at", "record_id", *INPUTS)).alias("latest")
    return valid_df.groupBy("machine_id").agg(latest).select("machine_id", "latest.*")


def validate_batches(feed: DataFrame) -> DataFrame:
    """Return one validation result per batch. A batch is accepted only if all its records are valid."""
    invalid_flags = _invalid_input_flags(feed)
    # Wrap in an array so a null product type is distinguishable from a valid one and counts as a distinct value.
    bad_type = when(invalid_flags["product_type"], array("product_type"))
    invalid_count_sql = f"count_if({' OR '.join(INPUTS)})"
    aggregates = alias_columns(
        records="count(*)",
        invalid_records=invalid_count_sql,
        accepted=f"{invalid_count_sql} = 0",
        first_error=first_matching_name({name: bool_or(name) for name in INPUTS}),
        bad_types="count(DISTINCT bad_type)",
    )
    flags_df = feed.select(
        "batch_id", "record_id", *alias_columns(bad_type=bad_type, **invalid_flags)
    )
    return flags_df.distinct().groupBy("batch_id").agg(*aggregates)


def require_valid(records: DataFrame) -> DataFrame:
    """Return ``records`` if all are valid; else raise, reporting the invalid product types or first invalid column."""
    any_invalid = {
        name: bool_or(flag) for name, flag in _invalid_input_flags(records).items()
    }
    first_error = records.agg(first_matching_name(any_invalid)).first()[0]
    if first_error == "product_type":
        bad_types = (
            records.select(col("product_type").cast("string"))
            .filter(is_invalid("product_type"))
            .distinct()
        )
        examples = [
            row[0]
            for row in bad_types.orderBy("product_type").take(_MAX_REPORTED_TYPES)
        ]
        raise InvalidRecordsError(
            f"product_type must be one of {PRODUCT_TYPES}; found {bad_types.count()} other values, e.g., {examples}. "
            "invalid_records lists every offending record."
        )
    if first_error:
        raise InvalidRecordsError(
            f"{first_error} holds values that are not usable numbers"
        )
    return records
