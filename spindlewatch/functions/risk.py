"""Expressions that map model scores to risk tiers, status labels and a physical diagnosis."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, format_string, lit, when

from spindlewatch.functions.numeric import round_even
from spindlewatch.functions.physics import engineered_features
from spindlewatch.functions.text import concat_matching_names
from spindlewatch.session import built_once

# Inclusive failure probability thresholds for elevated risk, a failure warning and the High tier.
ELEVATED_THRESHOLD = 0.2
WARNING_THRESHOLD = 0.5
HIGH_TIER_THRESHOLD = 0.6

SCORE_DECIMALS = 4


def round_score(score: Column | str) -> Column:
    """Round a probability or anomaly score to the published precision."""
    return round_even(score, SCORE_DECIMALS)


def risk_level(probability: Column) -> Column:
    """Return the maintenance tier based on the unrounded probability."""
    return (
        when(probability >= HIGH_TIER_THRESHOLD, "High")
        .when(probability >= ELEVATED_THRESHOLD, "Medium")
        .otherwise("Low")
    )


def machine_status(probability: Column, prediction: Column) -> Column:
    """Return the operator-facing status based on the prediction and the rounded probability."""
    return (
        when(
            (prediction == 1) | (round_score(probability) >= WARNING_THRESHOLD),
            "FAILURE WARNING",
        )
        .when(round_score(probability) >= ELEVATED_THRESHOLD, "ELEVATED RISK")
        .otherwise("NOMINAL HEALTH")
    )


def anomaly_label(is_anomaly: Column) -> Column:
    """Map the anomaly flag to a label."""
    return when(is_anomaly, "Anomaly").when(~is_anomaly, "Normal")


def anomaly_status(is_anomaly: Column) -> Column:
    """Map the anomaly flag to an operator-facing status."""
    return when(is_anomaly, "ANOMALOUS OPERATING STATE").when(
        ~is_anomaly, "NOMINAL INLIER"
    )


def _risk_band_findings(
    in_band: Column, causes: dict[str, Column], otherwise: str
) -> dict[str, Column]:
    """Return a flag per cause within a risk band, plus the fallback finding ``otherwise`` for when none matches."""
    is_unexplained = ~reduce(operator.or_, causes.values())
    return {
        code: in_band & condition
        for code, condition in (causes | {otherwise: is_unexplained}).items()
    }


@built_once
def diagnosis() -> Mapping[str, Column]:
    """Return the severity, findings and explanation for the published ``failure_probability`` and ``is_anomaly``."""
    probability = col("failure_probability")
    features = engineered_features()
    power = features["power_w"]
    temp_diff = features["temp_difference_k"]
    air_temp = col("air_temp_k")
    torque = col("torque_nm")
    tool_wear = col("tool_wear_min")
    is_high_risk = probability >= WARNING_THRESHOLD
    is_low_risk = probability < ELEVATED_THRESHOLD

    failure_causes = {
        "overstrain": (features["overstrain_torque_wear"] > 9000)
        | ((tool_wear > 180) & (torque > 50)),
        "power": ~power.between(2200, 8500),
        "heat": (temp_diff < 8.8) & (air_temp > 300),
    }
    early_warnings = {"wear": tool_wear > 150, "torque": torque > 55}
    findings = {
        **_risk_band_findings(is_high_risk, failure_causes, otherwise="multivariate"),
        **_risk_band_findings(
            ~is_high_risk & ~is_low_risk, early_warnings, otherwise="marginal"
        ),
        "nominal": is_low_risk,
        "outlier": col("is_anomaly"),
    }
    messages = {
        "overstrain": "A worn tool is cutting under heavy torque and may be overstrained.",
        "power": format_string(
            "The spindle runs at %.0f W, out of its safe range.", round_even(power, 0)
        ),
        "heat": format_string(
            "Heat is not getting away: the process is only %.1f K above warm air.",
            round_even(temp_diff, 1),
        ),
        "multivariate": "No single limit is broken, but the readings together resemble past failures.",
        "wear": "The tool is nearly due for a change.",
        "torque": "Torque is close to the top of its working range.",
        "marginal": "The readings are borderline and should be watched.",
        "nominal": "Load and temperatures look healthy.",
        "outlier": "This operating state is an outlier for the fleet.",
    }
    severity = (
        when(is_high_risk, "HIGH FAILURE RISK")
        .when(is_low_risk, "NORMAL")
        .otherwise("ELEVATED RISK")
    )
    explanation = concat_ws(
        " ", *(when(condition, messages[code]) for code, condition in findings.items())
    )
    return {
        "severity": severity,
        "findings": concat_matching_names(findings),
        "diagnostic_interpretation": concat(severity, lit(": "), explanation),
    }
