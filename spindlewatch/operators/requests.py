"""Validate and parse scoring requests whose JSON payload is one record or a list of records.

Each request is validated within its own row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    concat,
    exists,
    expr,
    flatten,
    from_json,
    get,
    lit,
    map_keys,
    md5,
    posexplode,
    transform,
    when,
)

from spindlewatch.functions.quality import is_invalid
from spindlewatch.functions.text import first_matching_name, parse_number
from spindlewatch.operators.reshape import projection_barrier, make_struct
from spindlewatch.schema import INPUTS, SENSORS, SOURCE_NAMES

ACCEPTED = "ok"

_KEYS = [SOURCE_NAMES[name] for name in INPUTS]
_RECORD_SCHEMA = f"struct<{', '.join(f'`{key}` string' for key in _KEYS)}, seal string>"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def _parse_payloads(requests: DataFrame) -> DataFrame:
    """Add ``listed`` (the payload as a JSON array) and ``objects`` (its records, or null if it is malformed).

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the payload is
    wrapped in an array and followed by a sentinel (``seal``) holding its hash. The sentinel is parsed as the
    second element only if the payload is exactly one value.
    """
    is_array = col("payload").rlike(r"\A[ \t\r\n]*+\[")
    sentinel = md5("payload")
    array_json = when(is_array, col("payload")).otherwise(
        concat(lit("["), "payload", lit("]"))
    )
    wrapped_json = concat(lit("["), "listed", lit(',[{"seal":"'), sentinel, lit('"}]]'))
    is_well_formed = (
        expr(
            "size(parsed) = 2 AND forall(get(parsed, 0), fields -> fields IS NOT NULL)"
        )
        & (expr("get(get(parsed, 1), 0).seal") == sentinel)
        & (is_array | expr("size(get(parsed, 0)) = 1"))
    )
    return (
        requests.withColumn("listed", array_json)
        .withColumn(
            "parsed",
            from_json(wrapped_json, f"array<array<{_RECORD_SCHEMA}>>", _STRICT_JSON),
        )
        .withColumn("objects", when(is_well_formed, get("parsed", 0)))
    )


def _parse_reading(fields: Column) -> Column:
    sensors = {name: parse_number(fields[SOURCE_NAMES[name]]) for name in SENSORS}
    return make_struct(product_type=fields[SOURCE_NAMES["product_type"]], **sensors)


def _missing_keys() -> Column:
    """Return the input keys absent from every record. Distinguishing an absent key from a null needs a second parse."""
    present_keys = flatten(
        transform(
            from_json("listed", "array<map<string,string>>", _STRICT_JSON), map_keys
        )
    )
    return array_join(array_except(lit(_KEYS), present_keys), "|")


def _has_invalid_value(name: str) -> Column:
    return exists("readings", lambda reading: is_invalid(name, reading[name]))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its ``verdict``, number of ``records``, ``detail`` and typed ``readings``."""
    verdict_sql = f"""
        CASE WHEN objects IS NULL THEN 'bad_payload'
             WHEN missing != '' THEN 'missing_fields'
             WHEN first_bad = '{SOURCE_NAMES["product_type"]}' THEN 'bad_type'
             WHEN first_bad IS NOT NULL THEN 'bad_number'
             ELSE '{ACCEPTED}' END"""
    output_columns = {
        "verdict": col("verdict"),
        "records": array_size("objects"),
        "detail": expr(
            "CASE verdict WHEN 'missing_fields' THEN missing WHEN 'bad_number' THEN first_bad END"
        ),
        "readings": col("readings"),
    }
    return (
        _parse_payloads(requests)
        .withColumn("readings", transform("objects", _parse_reading))
        .withColumn(
            "first_bad",
            first_matching_name(
                {SOURCE_NAMES[name]: _has_invalid_value(name) for name in INPUTS}
            ),
        )
        .withColumn(
            "missing",
            when(expr("first_bad IS NOT NULL OR size(objects) = 0"), _missing_keys()),
        )
        .withColumn("verdict", expr(verdict_sql))
        .select("request_id", projection_barrier(output_columns))
    )


def accepted_records(validated_df: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per record, with a zero-based ``record_no``."""
    accepted_df = validated_df.filter(col("verdict") == ACCEPTED)
    records = accepted_df.select(
        "request_id", posexplode("readings").alias("record_no", "reading")
    )
    return records.select("request_id", "record_no", "reading.*")


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the rejected requests with their rejection reason."""
    return validated_df.filter(col("verdict") != ACCEPTED).drop("readings")
