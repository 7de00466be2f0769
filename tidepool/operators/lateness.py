"""Event-time watermarks and late data, in exact batch form.

Rows are taken in arrival (``seq``) order.  The watermark a row meets is the
largest event time among rows with a smaller ``seq`` (over all keys) minus
the out-of-order ``delay``; it is null for the first row.  With ``window_end``
the end of the row's tumbling window, the row is

* ``on_time`` when the watermark is null or below ``window_end``,
* ``late_accepted`` when ``window_end <= wm < window_end + lateness``,
* ``too_late`` otherwise.

This is what a stream gives when the watermark advances after every row.  The
running maximum is a bucketed global scan over rows collapsed by ``seq``, so
neither the global order nor a large group of copies sits on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import tumble_start
from tidepool.operators.scan import COPIES, Prefix, collapse_copies, expand_copies, explode_range, prefix_scan

ON_TIME, LATE_ACCEPTED, TOO_LATE = "on_time", "late_accepted", "too_late"


def audit_collapsed(df: DataFrame, delay: int, size: int, lateness: int, ts: str = "ts",
                    seq: str = "seq") -> DataFrame:
    """Rows collapsed by copies with ``window_end``, ``wm`` and ``status`` (and ``_copies``)."""
    collapsed = collapse_copies(df)
    scanned = prefix_scan(collapsed, [], [seq], [Prefix("_max_before", "max", F.col(ts), inclusive=False)],
                          width_source=df.select(seq))
    wm = F.col("_max_before") - F.lit(delay)
    end = tumble_start(F.col(ts), size) + F.lit(size)
    out = scanned.withColumns({"window_end": end, "wm": wm}).drop("_max_before")
    status = (
        F.when(F.col("wm").isNull() | (F.col("wm") < F.col("window_end")), F.lit(ON_TIME))
        .when(F.col("wm") < F.col("window_end") + F.lit(lateness), F.lit(LATE_ACCEPTED))
        .otherwise(F.lit(TOO_LATE))
    )
    return out.withColumn("status", status)


def watermark_audit(df: DataFrame, delay: int = 0, size: int = 5, lateness: int = 0,
                    ts: str = "ts", seq: str = "seq") -> DataFrame:
    """Every input row with the watermark it met, its window end and its status."""
    audited = audit_collapsed(df, delay, size, lateness, ts, seq)
    return expand_copies(audited, spread=[seq]).drop("_copy")


def on_time_windows(df: DataFrame, key: str = "id", delay: int = 3, size: int = 5, ts: str = "ts",
                    seq: str = "seq") -> DataFrame:
    """Window counts of on-time rows only; rows for closed windows are dropped."""
    audited = audit_collapsed(df.select(key, ts, seq), delay, size, 0, ts, seq)
    kept = audited.where(F.col("status") == F.lit(ON_TIME))
    agg = kept.groupBy(key, "window_end").agg(F.sum(COPIES).cast("long").alias("cnt"))
    return agg.select(key, (F.col("window_end") - size).alias("window_start"), "window_end", "cnt")


def allowed_lateness_firings(df: DataFrame, key: str = "id", delay: int = 3, size: int = 5, lateness: int = 2,
                             ts: str = "ts", seq: str = "seq") -> DataFrame:
    """Window firings under allowed lateness: ``key, window_start, window_end, firing, cnt``.

    A window with on-time rows fires once on time (firing 0); then each
    accepted late row, in ``seq`` order, fires it again with the count so far.
    Too-late rows are ignored.
    """
    audited = audit_collapsed(df.select(key, ts, seq), delay, size, lateness, ts, seq)
    on_time = (
        audited.where(F.col("status") == F.lit(ON_TIME))
        .groupBy(key, "window_end").agg(F.sum(COPIES).cast("long").alias("_on"))
    )
    late = audited.where(F.col("status") == F.lit(LATE_ACCEPTED)).select(key, "window_end", seq, COPIES)
    late = prefix_scan(late, [key, "window_end"], [seq],
                       [Prefix("_late_before", "sum", F.col(COPIES), inclusive=False)],
                       width_source=df.select(seq))
    late = late.join(on_time, [key, "window_end"], "left")
    before = F.coalesce(F.col("_late_before"), F.lit(0))
    late_firings = explode_range(late, before + 1, before + F.col(COPIES), "firing", spread=[key, "window_end"])
    late_rows = late_firings.select(key, "window_end", F.col("firing").cast("int").alias("firing"),
                                    (F.coalesce(F.col("_on"), F.lit(0)) + F.col("firing")).alias("cnt"))
    first = on_time.select(key, "window_end", F.lit(0).alias("firing"), F.col("_on").alias("cnt"))
    out = first.unionByName(late_rows)
    return out.select(key, (F.col("window_end") - size).alias("window_start"), "window_end", "firing",
                      F.col("cnt").cast("long").alias("cnt"))


def late_rows(df: DataFrame, delay: int = 3, size: int = 5, lateness: int = 2, ts: str = "ts",
              seq: str = "seq") -> DataFrame:
    """The side output: every too-late input row with its window end and watermark."""
    audited = audit_collapsed(df, delay, size, lateness, ts, seq).where(F.col("status") == F.lit(TOO_LATE))
    return expand_copies(audited, spread=[seq]).drop("_copy", "status")
