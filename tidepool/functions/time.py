"""Epoch-aligned windows on integer times (seconds, or any unit used consistently)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400


def tumble_start(ts: Column, size: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` containing ``ts``."""
    return ts - F.pmod(ts, F.lit(size))


def utc_day_start(ts: Column) -> Column:
    """UTC midnight (epoch seconds) of the day holding ``ts``."""
    return tumble_start(ts, DAY)


def sliding_starts(ts: Column, size: int, slide: int) -> Column:
    """Array of the starts ``s`` (multiples of ``slide``) with ``s <= ts < s + size``.

    ``size`` need not be a multiple of ``slide``.
    """
    last = ts - F.pmod(ts, F.lit(slide))
    first = (F.floor((ts - F.lit(size)) / F.lit(slide)) + 1) * F.lit(slide)
    return F.sequence(first.cast("long"), last.cast("long"), F.lit(slide).cast("long"))
