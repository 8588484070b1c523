"""Physical features derived from the five sensors, and operating envelope checks."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from spindlewatch.functions.numeric import finite, safe_divide
from spindlewatch.schema import SENSORS, TYPE_FEATURES
from spindlewatch.session import built_once

# Limits of the safe operating envelope.
MIN_TEMP_DIFFERENCE_K = 8.9
MIN_POWER_W = 2000.0
MAX_POWER_W = 9000.0
MAX_OVERSTRAIN = 9000.0


@built_once
def sensor_values() -> Mapping[str, Column]:
    """Return the five sensor columns as doubles, with non-finite values replaced by null."""
    return {name: finite(name) for name in SENSORS}


@built_once
def engineered_features() -> Mapping[str, Column]:
    """Return the temperature difference, temperature ratio, spindle power and overstrain features.

    A feature is null if any of its inputs is not finite. The ratio is also null if the air temperature is 0.
    """
    air_temp, process_temp, speed, torque, tool_wear = sensor_values().values()
    return {
        "temp_difference_k": process_temp - air_temp,
        "temp_ratio": safe_divide(process_temp, air_temp),
        "power_w": torque * (speed * (2 * math.pi / 60)),
        "overstrain_torque_wear": torque * tool_wear,
    }


def numeric_features() -> dict[str, Column]:
    """Return the sensor columns followed by the engineered features."""
    return {**sensor_values(), **engineered_features()}


@built_once
def model_features() -> Mapping[str, Column]:
    """Return the one-hot encoded product type followed by the numeric features. Unknown types encode as all zeros."""
    indicators = {
        name: expr(f"double(product_type <=> '{code}')")
        for name, code in TYPE_FEATURES.items()
    }
    return indicators | numeric_features()


def operating_limit_violations() -> dict[str, Column]:
    """Return a violation flag for each of the three operating limits."""
    features = engineered_features()
    return {
        "thermal_breach": features["temp_difference_k"] < MIN_TEMP_DIFFERENCE_K,
        "power_breach": ~features["power_w"].between(MIN_POWER_W, MAX_POWER_W),
        "overstrain_breach": features["overstrain_torque_wear"] > MAX_OVERSTRAIN,
    }


def _status_label(
    within_limits: Column, normal_label: str, violation_label: str
) -> Column:
    return when(within_limits, normal_label).when(~within_limits, violation_label)


def operating_limit_indicators() -> dict[str, Column]:
    """Return the three operator panel indicators and their status labels."""
    features = engineered_features()
    temp_diff = features["temp_difference_k"]
    overstrain = features["overstrain_torque_wear"]
    power_kw = (
        finite("torque_nm") * finite("rotational_speed_rpm") * 2 * math.pi / 60
    ) / 1000
    is_power_safe = power_kw.between(MIN_POWER_W / 1000, MAX_POWER_W / 1000)
    return {
        "temp_difference_k": temp_diff,
        "power_kw": power_kw,
        "overstrain_index": overstrain,
        "thermal_status": _status_label(
            temp_diff >= MIN_TEMP_DIFFERENCE_K, "Normal > 8.9 K", "Critical < 8.9 K"
        ),
        "power_status": _status_label(
            is_power_safe, "Safe: 2.0 - 9.0 kW", "Envelope Breach"
        ),
        "overstrain_status": _status_label(
            overstrain <= MAX_OVERSTRAIN, "Nominal", "Critical > 9000"
        ),
    }
