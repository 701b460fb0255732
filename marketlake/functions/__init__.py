"""Column expressions: JSON packing, strict casts, durations, calendar parts."""

from marketlake.functions.columns import (
    digits,
    elapsed_hours,
    great_circle_km,
    is_weekend,
    json_pack,
    money,
    on_time,
    padded_day_name,
    padded_month_name,
    period_label,
    state_code,
    strict_cast,
    trim_spaces,
    wall_clock,
    whole_days,
    whole_int,
)

__all__ = [
    "digits",
    "elapsed_hours",
    "great_circle_km",
    "is_weekend",
    "json_pack",
    "money",
    "on_time",
    "padded_day_name",
    "padded_month_name",
    "period_label",
    "state_code",
    "strict_cast",
    "trim_spaces",
    "wall_clock",
    "whole_days",
    "whole_int",
]
