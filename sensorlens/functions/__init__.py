"""Column expressions used across operators: parsing, text keys and rounding."""

from sensorlens.functions.numeric import average_path_length, average_path_length_col, round_half_even
from sensorlens.functions.parsing import (
    date_is_valid,
    landed_timestamp,
    sensor_number,
    time_is_valid,
    is_blank,
)
from sensorlens.functions.text import normalized_key, verdict_key

__all__ = [
    "average_path_length",
    "average_path_length_col",
    "round_half_even",
    "date_is_valid",
    "landed_timestamp",
    "sensor_number",
    "time_is_valid",
    "is_blank",
    "normalized_key",
    "verdict_key",
]
