"""Column expressions shared by the operators: text splitting, strict number checks, epoch windows."""

from tidepool.functions.text import (
    DECIMAL_PATTERN,
    WHOLE_PATTERN,
    split_dropping_trailing,
    strict_decimal,
    strict_whole,
)
from tidepool.functions.time import (
    sliding_starts,
    tumble_start,
    utc_day_start,
)

__all__ = [
    "DECIMAL_PATTERN",
    "WHOLE_PATTERN",
    "split_dropping_trailing",
    "strict_decimal",
    "strict_whole",
    "sliding_starts",
    "tumble_start",
    "utc_day_start",
]
