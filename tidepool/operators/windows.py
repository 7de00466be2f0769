"""Time and count windows on integer event (or arrival) times.

Windows are ``[start, end)``, aligned to the epoch; empty windows emit nothing.
Sliding windows are computed from **panes** (tumbling windows of
``gcd(size, slide)``): rows are pre-aggregated per pane, so the fan-out to
the ``size / gcd`` windows that contain a pane is paid per pane, not per row.
Sliding counts go further: each pane becomes two change points on its key's
axis of window starts (its count enters at the first window holding it and
leaves after the last), a bucketed running sum turns change points into runs
of equal-count windows, and only those runs are expanded.  No row is
shuffled per window.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import sliding_starts, tumble_start
from tidepool.operators.scan import (
    COPIES,
    Buckets,
    Prefix,
    collapse_copies,
    explode_range,
    plan_buckets,
    prefix_scan,
)

#: Largest number of windows per pane for which :func:`sliding_counts` expands panes directly.
EXPAND_MAX_FANOUT = 32
#: Panes per bucket of window starts in :func:`sliding_counts`.
CHANGE_POINTS_PER_BUCKET = 1 << 16


def tumbling_counts(df: DataFrame, keys: Sequence[str], ts: str, size: int, out: str = "cnt") -> DataFrame:
    """Rows per key and tumbling window: ``keys, window_start, window_end, out``."""
    start = tumble_start(F.col(ts), size)
    return (
        df.groupBy(*keys, start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias(out))
        .select(*keys, "window_start", (F.col("window_start") + size).alias("window_end"), out)
    )


def sliding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size: int,
    slide: int,
    pane_aggs: dict[str, Column],
    merge: dict[str, str] | None = None,
) -> DataFrame:
    """Aggregate per key and sliding window through panes.

    ``pane_aggs`` are aggregate Columns computed per pane; ``merge`` names how
    pane values combine into a window (``sum``, ``max`` or ``min``; default
    ``sum``).  Returns ``keys, window_start, window_end`` and the aggregates.
    """
    merge = merge or {}
    pane = math.gcd(size, slide)
    panes = df.groupBy(*keys, tumble_start(F.col(ts), pane).alias("_pane")).agg(
        *[c.alias(n) for n, c in pane_aggs.items()]
    )
    spread = panes.withColumn("window_start", F.explode(sliding_starts(F.col("_pane"), size, slide)))
    fns = {"sum": F.sum, "max": F.max, "min": F.min}
    return (
        spread.groupBy(*keys, "window_start")
        .agg(*[fns[merge.get(n, "sum")](n).alias(n) for n in pane_aggs])
        .select(*keys, "window_start", (F.col("window_start") + size).alias("window_end"), *pane_aggs)
    )


def sliding_counts(df: DataFrame, keys: Sequence[str], ts: str, size: int, slide: int,
                   out: str = "cnt", weight: Column | None = None,
                   panes_per_bucket: int = CHANGE_POINTS_PER_BUCKET) -> DataFrame:
    """Rows (or the sum of a whole-number ``weight``) per key and sliding window.

    Returns ``keys, window_start, window_end, out`` for every window whose
    total is not zero (with the default weight: every window holding a row).
    When a pane lies in at most :data:`EXPAND_MAX_FANOUT` windows, panes are
    expanded into their windows and summed.  Beyond that the rows that cross
    the shuffle are change points instead, two per pane, and only runs of
    equal-count windows are expanded, after the running sum.
    """
    keys = list(keys)
    pane = math.gcd(size, slide)
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight.cast("long"))
    if math.ceil(size / slide) <= EXPAND_MAX_FANOUT:
        counts = sliding_aggregate(df, keys, ts, size, slide, {out: agg.cast("long")})
        return counts.where(F.col(out) != 0)
    panes = df.groupBy(*keys, tumble_start(F.col(ts), pane).alias("_pane")).agg(agg.cast("long").alias("_c"))
    p = F.col("_pane")
    first = (F.floor((p - F.lit(size)) / F.lit(slide)) + 1) * F.lit(slide)
    after_last = p - F.pmod(p, F.lit(slide)) + F.lit(slide)
    change = F.explode(F.array(
        F.struct(first.cast("long").alias("ws"), F.col("_c").alias("d")),
        F.struct(after_last.cast("long").alias("ws"), (-F.col("_c")).alias("d")),
    ))
    points = (panes.select(*keys, change.alias("_e"))
              .groupBy(*keys, F.col("_e.ws").alias("_ws")).agg(F.sum("_e.d").alias("_d"))
              .where(F.col("_d") != 0))
    # Fixed-width buckets of window starts: a key's change points in one
    # bucket number at most 2 * panes_per_bucket, however much data.
    buckets = Buckets("_ws", 0, pane * panes_per_bucket, None)
    runs = prefix_scan(points, keys, ["_ws"],
                       [Prefix(out, "sum", F.col("_d")), Prefix("_next", "next", F.col("_ws"), inclusive=False)],
                       buckets=buckets)
    starts = F.sequence(F.col("_ws"), F.col("_next") - F.lit(slide), F.lit(slide).cast("long"))
    return (runs.where(F.col(out) != 0)
            .select(*keys, F.explode(starts).alias("window_start"), out)
            .select(*keys, "window_start", (F.col("window_start") + size).alias("window_end"), out))


def session_windows(df: DataFrame, keys: Sequence[str], ts: str, gap: int) -> DataFrame:
    """Sessions per key: maximal runs whose consecutive times are at most ``gap`` apart.

    Returns ``keys, session_start, session_end (last time + gap), cnt``.  Rows
    are first reduced to distinct times with counts; the previous time and the
    session start come from two bucketed scans, so one busy key is still spread
    over many tasks.
    """
    keys = list(keys)
    times = df.groupBy(*keys, F.col(ts).alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    buckets = plan_buckets(df.select(F.col(ts).alias("_t")), "_t")
    prev = prefix_scan(times, keys, ["_t"], [Prefix("_prev", "last", F.col("_t"), inclusive=False)], buckets=buckets)
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap), F.col("_t"))
    )
    sessions = prefix_scan(starts, keys, ["_t"], [Prefix("session_start", "max", F.col("_start"))], buckets=buckets)
    agg = sessions.groupBy(*keys, "session_start").agg(F.max("_t").alias("_last"), F.sum("_n").cast("long").alias("cnt"))
    return agg.select(*keys, "session_start", (F.col("_last") + gap).alias("session_end"), "cnt")


def count_windows(df: DataFrame, keys: Sequence[str], seq: str, size: int) -> DataFrame:
    """Fire every ``size``-th row of a key in ``seq`` order: ``keys, window_no, last_seq, cnt``.

    An incomplete tail never fires.
    """
    keys = list(keys)
    collapsed = collapse_copies(df.select(*keys, seq))
    scanned = prefix_scan(collapsed, keys, [seq], [Prefix("_before", "sum", F.col(COPIES), inclusive=False)],
                          width_source=df.select(seq))
    before = F.coalesce(F.col("_before"), F.lit(0))
    lo = F.floor(before / size) + 1
    hi = F.floor((before + F.col(COPIES)) / size)
    fired = explode_range(scanned, lo, hi, "window_no", spread=[*keys, seq])
    return fired.select(*keys, "window_no", F.col(seq).alias("last_seq"), F.lit(size).cast("long").alias("cnt"))


def sliding_count_windows(df: DataFrame, keys: Sequence[str], seq: str, size: int, slide: int) -> DataFrame:
    """Fire at every ``slide``-th row of a key over its last ``size`` rows or fewer: ``keys, n, last_seq, cnt``."""
    keys = list(keys)
    collapsed = collapse_copies(df.select(*keys, seq))
    scanned = prefix_scan(collapsed, keys, [seq], [Prefix("_before", "sum", F.col(COPIES), inclusive=False)],
                          width_source=df.select(seq))
    before = F.coalesce(F.col("_before"), F.lit(0))
    lo = F.floor(before / slide) + 1
    hi = F.floor((before + F.col(COPIES)) / slide)
    fired = explode_range(scanned, lo, hi, "_j", spread=[*keys, seq]).withColumn("n", F.col("_j") * slide)
    return fired.select(*keys, "n", F.col(seq).alias("last_seq"), F.least(F.col("n"), F.lit(size)).cast("long").alias("cnt"))


def window_process(df: DataFrame, keys: Sequence[str], ts: str, value: str, size: int) -> DataFrame:
    """All rows of each tumbling window at once: ``keys, window_start, window_end, size, levels``.

    ``levels`` holds the window's non-null values sorted ascending.
    """
    start = tumble_start(F.col(ts), size)
    agg = df.groupBy(*keys, start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("size"),
        F.array_sort(F.collect_list(value)).alias("levels"),
    )
    return agg.select(*keys, "window_start", (F.col("window_start") + size).alias("window_end"), "size", "levels")


def tumbling_distinct(df: DataFrame, ts: str, who: str, size: int, out: str = "uv") -> DataFrame:
    """Exact distinct ``who`` per tumbling window (distinct aggregation, partially combined)."""
    start = tumble_start(F.col(ts), size)
    agg = df.groupBy(start.alias("window_start")).agg(F.countDistinct(who).alias(out))
    return agg.select("window_start", (F.col("window_start") + size).alias("window_end"), out)


def tumbling_distinct_estimate(df: DataFrame, ts: str, who: str, size: int, out: str = "uv_estimate",
                               rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``who`` per tumbling window (relative std. error ``rsd``)."""
    start = tumble_start(F.col(ts), size)
    agg = df.groupBy(start.alias("window_start")).agg(F.approx_count_distinct(who, rsd).cast("double").alias(out))
    return agg.select("window_start", (F.col("window_start") + size).alias("window_end"), out)
