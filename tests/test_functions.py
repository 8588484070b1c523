"""Check row-level column expressions against plain Python reference implementations."""

import csv
import io
import math
import random
import re
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, transform

from spindlewatch.functions import risk, text
from spindlewatch.functions.numeric import normalise, round_even
from spindlewatch.operators.reshape import alias_columns
from spindlewatch.schema import SENSORS

# Synthetic edge cases for numeric parsing.
NUMERIC_STRINGS = [
    *(
        "1500",
        "1500.0",
        "1500.",
        "1.5e3",
        "15000e-1",
        " +7 ",
        "-0",
        "-0.0",
        "0e999999999",
        ".5",
        "5.e-1",
        "007",
    ),
    *(
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "1 2",
        "1,5",
        "1d",
        "1f",
        "0x10",
        "1_000",
        "NaN",
        "inf",
        "Infinity",
        "４０",
    ),
    *(
        "\t5",
        "5\n",
        "1e999",
        "1e-999",
        "1e-999999999",
        "1e18",
        "1e19",
        "9007199254740993",
        "9007199254740993.0",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "-9223372036854775809.0",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648.0",
        "1.0000000000000000000000000000000000000001",
        "0.99999999999999999",
    ),
    "0" * 60 + "12." + "0" * 60,
    "1" + "0" * 60 + "e-58",
    "9" * 400,
]


def evaluate_expression(spark, values, expression):
    df = spark.createDataFrame(pa.table({"x": values}))
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def parse_number(value):
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value.strip(" ")
    ):
        return float(value) if math.isfinite(float(value)) else None
    return None


def parse_integer(value, bits):
    parsed = None if parse_number(value) is None else Decimal(value.strip(" "))
    is_integer = parsed is not None and parsed == parsed.to_integral_value()
    return (
        int(parsed)
        if is_integer and -(2 ** (bits - 1)) <= parsed < 2 ** (bits - 1)
        else None
    )


@pytest.fixture(scope="module")
def number_texts():
    random_choices = random.Random(1).choices
    return NUMERIC_STRINGS + [
        "".join(random_choices("0001259..e+- ", k=length))
        for length in range(1, 9)
        for _ in range(400)
    ]


def test_parse_number_matches_reference(spark, number_texts):
    parsed = evaluate_expression(spark, number_texts, text.parse_number)
    assert dict(zip(number_texts, parsed)) == {
        value: parse_number(value) for value in number_texts
    }


@pytest.mark.parametrize(("kind", "bits"), [("bigint", 64), ("int", 32)])
def test_parse_integer_matches_reference(spark, number_texts, kind, bits):
    parsed = evaluate_expression(
        spark, number_texts, lambda x: text.parse_integer(x).try_cast(kind)
    )
    assert dict(zip(number_texts, parsed)) == {
        value: parse_integer(value, bits) for value in number_texts
    }


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip(spark, quoting):
    rng = random.Random(2)
    field_counts = [rng.randrange(2, 6) for _ in range(500)]
    rows = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(count)]
        for count in field_counts
    ]
    rows.append(['","' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate_expression(
            spark, lines, lambda x: transform(text.split_csv(x), text.unquote)
        )
        == rows
    )


def test_rounds_half_to_even(spark):
    assert evaluate_expression(
        spark, [0.125, 0.375, -0.125, 0.285], lambda x: round_even(x, 2)
    ) == [0.12, 0.38, -0.12, 0.28]


def test_ratio_text_has_one_or_two_decimals(spark):
    ratios = [28.5, 28.52, 30.0, 0.0, 123456789.0, None]
    assert evaluate_expression(spark, ratios, text.ratio_text) == [
        "28.5:1",
        "28.52:1",
        "30.0:1",
        "0.0:1",
        "123456789.0:1",
        None,
    ]


def test_normalise_clips_scores_and_handles_equal_min_and_max(spark):
    assert evaluate_expression(
        spark, [0.0, 1.5, 9.0, None], lambda x: normalise(x, 1.0, 2.0)
    ) == [0.0, 0.5, 1.0, None]
    assert evaluate_expression(spark, [1.0, 1.1], lambda x: normalise(x, 1.0, 1.0)) == [
        0.0,
        1.0,
    ]


@pytest.mark.parametrize(
    ("sensors", "probability", "is_anomaly", "findings", "words"),
    [
        (
            (300.5, 309.0, 1500, 60, 200),
            0.5,
            True,
            "overstrain,power,heat,outlier",
            ["HIGH", "9425 W", "8.5 K"],
        ),
        (
            (300.0, 308.0, 1500, 50, 180),
            0.9,
            False,
            "multivariate",
            ["HIGH FAILURE RISK: "],
        ),
        ((300.0, 310.0, 1500, 10, 0), 0.9, False, "power", ["1571 W"]),
        (
            (300.0, 310.0, 1500, 56, 151),
            0.4999,
            False,
            "wear,torque",
            ["ELEVATED RISK: "],
        ),
        ((300.0, 310.0, 1500, 55, 150), 0.2, False, "marginal", ["ELEVATED RISK: "]),
        ((300.5, 309.0, 1500, 60, 200), 0.1999, True, "nominal,outlier", ["NORMAL: "]),
    ],
)
def test_diagnosis(spark, sensors, probability, is_anomaly, findings, words):
    scored_record = dict(
        zip(SENSORS, sensors), failure_probability=probability, is_anomaly=is_anomaly
    )
    result = (
        spark.createDataFrame(pa.Table.from_pylist([scored_record]))
        .select(*alias_columns(**risk.diagnosis()))
        .first()
    )
    assert result.findings == findings
    assert all(word in result.diagnostic_interpretation for word in words)
    assert len(re.findall(r"\.( |$)", result.diagnostic_interpretation)) == len(
        findings.split(",")
    )
