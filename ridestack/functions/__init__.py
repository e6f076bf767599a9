"""Column expressions shared by the batch build and the incremental feed."""

from ridestack.functions.labels import (
    calendar_day_name,
    calendar_parts,
    day_type_label,
    normalize_label,
    part_of_day_order,
    weekend_flag,
)
from ridestack.functions.numeric import rounded_mean, rounded_percentage
from ridestack.functions.time import timestamp_value, utc_date

__all__ = [
    "calendar_day_name",
    "calendar_parts",
    "day_type_label",
    "normalize_label",
    "part_of_day_order",
    "rounded_mean",
    "rounded_percentage",
    "timestamp_value",
    "utc_date",
    "weekend_flag",
]
