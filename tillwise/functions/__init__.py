"""Column expressions shared by the operators: text cleaning, clock times, keys, rounding."""

from tillwise.functions.text import clean_text, like_any
from tillwise.functions.timeofday import (
    format_hm, format_hms, hour_of, parse_time, slot_end_hm, slot_floor, slot_pos,
    slot_start_seconds, slot_timestamp, day_of_week,
)
from tillwise.functions.numeric import exact_mean, round_half_up, safe_ratio
from tillwise.functions.keys import surrogate_key

__all__ = [
    "clean_text", "like_any", "format_hm", "format_hms", "hour_of", "parse_time",
    "slot_end_hm", "slot_floor", "slot_pos", "slot_start_seconds", "slot_timestamp",
    "day_of_week", "exact_mean", "round_half_up", "safe_ratio", "surrogate_key",
]
