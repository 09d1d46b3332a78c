"""Column expressions shared by the models (all built-in, JVM-side)."""

from verdure.functions.keys import NULL_KEY_TEXT, surrogate_key, text_key
from verdure.functions.money import cents, rounded_ratio
from verdure.functions.time import (
    days_crossed,
    epoch_micros,
    hours_between_floor,
    minutes_crossed,
    month_start,
    utc_wall_clock,
    wall_clock_to_utc,
)

__all__ = [
    "NULL_KEY_TEXT",
    "surrogate_key",
    "text_key",
    "cents",
    "rounded_ratio",
    "days_crossed",
    "epoch_micros",
    "hours_between_floor",
    "minutes_crossed",
    "month_start",
    "utc_wall_clock",
    "wall_clock_to_utc",
]
