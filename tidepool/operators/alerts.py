"""Per-key alerts, timers and keyed state in batch form.

Each function reproduces what a keyed stateful stream operator emits over a
whole input.  Order-dependent logic uses the bucketed scans in
:mod:`tidepool.operators.scan`, so one hot key is split over many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import utc_day_start
from tidepool.operators.scan import (
    COPIES,
    Prefix,
    collapse_copies,
    expand_copies,
    plan_buckets,
    prefix_scan,
)
from tidepool.operators.transforms import level_label
from tidepool.operators.windows import sliding_counts

#: Clicks per user, ad and UTC day that pass before the blacklist alarm.
CLICK_CAP = 100


def arrival_timer(df: DataFrame, key: str, arrival: str, delay: int) -> DataFrame:
    """One follow-up per key and instant, due ``delay`` after each row's arrival time."""
    return df.select(key, (F.col(arrival) + delay).alias("timer_ts")).distinct()


def first_event_timer(df: DataFrame, key: str, seq: str, ts: str, delay: int) -> DataFrame:
    """One timer per key, ``delay`` after the time of its first-arriving row."""
    agg = df.groupBy(key).agg(F.min(seq).alias("first_seq"), F.min_by(F.col(ts), F.col(seq)).alias("first_ts"))
    return agg.select(key, "first_seq", "first_ts", (F.col("first_ts") + delay).alias("timer_ts"))


def rising_level_alarm(df: DataFrame, key: str = "id", ts: str = "ts", seq: str = "seq",
                       value: str = "vc", delay: int = 5, block_seconds: int = 3600) -> DataFrame:
    """Alarm when a key's level has not dropped for ``delay`` after it last rose or held.

    Per key, rows with a non-null value in ``(ts, seq)`` order; the level starts
    at 0.  A row first fires a pending deadline that lies before its time; then
    a level at or above the last one sets ``ts + delay`` unless one is pending,
    and a drop clears it.  At end of input a pending deadline fires.  Times are
    whole seconds.  Returns ``key, alarm_ts``.

    Copies are collapsed and drops found with bucketed scans; a drop starts a
    new run.  Inside a run the deadlines form a chain (each is the first later
    time past the previous deadline, plus ``delay``).  The run is cut into
    blocks of ``block_seconds``, so a block holds at most that many distinct
    times however much data arrives.  A deadline carried into a block is below
    ``block start + delay``, so it only decides how many of the block's first
    times are skipped: each block is folded once per such choice, and a small
    per-run pass over one row per block picks the right fold for every block.
    Every deadline of a run fires except possibly the last, which fires unless
    the next run starts at or before it.
    """
    rows = collapse_copies(df.where(F.col(value).isNotNull()).select(key, ts, seq, value))
    buckets = plan_buckets(df.select(ts), ts)
    prev = prefix_scan(rows, [key], [ts, seq], [Prefix("_prev", "last", F.col(value), inclusive=False)],
                       buckets=buckets)
    flagged = prev.withColumn("_drop", (F.col(value) < F.coalesce(F.col("_prev"), F.lit(0.0))).cast("int"))
    runs = prefix_scan(flagged, [key], [ts, seq], [Prefix("_run", "sum", F.col("_drop"))], buckets=buckets)
    starts = runs.groupBy(key, "_run").agg(F.min(ts).alias("_run_start"))
    # A copy right after a drop holds the level, so it also sets a deadline.
    setters = runs.where((F.col("_drop") == 0) | (F.col(COPIES) > 1)).select(key, "_run", ts)
    blocks = setters.groupBy(key, "_run", F.floor(F.col(ts) / block_seconds).cast("long").alias("_blk")).agg(
        F.array_sort(F.collect_set(ts)).alias("_t"))
    start = F.col("_blk") * block_seconds
    blocks = blocks.withColumn("_head", F.filter("_t", lambda x: x < start + delay))

    init = F.struct(F.lit(None).cast("long").alias("d"), F.array().cast("array<long>").alias("set"))

    def step(acc: Column, t: Column) -> Column:
        d = acc["d"]
        moved = F.struct((t + delay).alias("d"), F.concat(acc["set"], F.array(t + delay)).alias("set"))
        return F.when(d.isNull() | (t > d), moved).otherwise(acc)

    variants = F.transform(F.sequence(F.lit(0), F.size("_head")),
                           lambda j: F.aggregate(F.slice(F.col("_t"), j + 1, F.size("_t") + 1), init, step))
    blocks = blocks.withColumn("_v", variants)

    chain_init = F.struct(F.lit(None).cast("long").alias("p"),
                          F.array().cast("array<struct<blk:bigint,j:int>>").alias("cls"))

    def link(acc: Column, b: Column) -> Column:
        p = acc["p"]
        j = F.when(p.isNull(), F.lit(0)).otherwise(F.size(F.filter(b["head"], lambda x: x <= p)))
        exit_d = F.get(b["exits"], j)
        return F.struct(F.coalesce(exit_d, p).alias("p"),
                        F.concat(acc["cls"], F.array(F.struct(b["blk"].alias("blk"), j.alias("j")))).alias("cls"))

    summary = blocks.select(key, "_run", F.struct(F.col("_blk").alias("blk"), F.col("_head").alias("head"),
                                                  F.transform("_v", lambda v: v["d"]).alias("exits")).alias("_b"))
    chains = summary.groupBy(key, "_run").agg(F.array_sort(F.collect_list("_b")).alias("_bs"))
    chains = chains.withColumn("_c", F.aggregate("_bs", chain_init, link)).select(
        key, "_run", F.col("_c.p").alias("_last"), F.explode("_c.cls").alias("_cls"))
    chosen = chains.select(key, "_run", "_last", F.col("_cls.blk").alias("_blk"), F.col("_cls.j").alias("_j"))
    picked = chosen.join(blocks.select(key, "_run", "_blk", "_v"), [key, "_run", "_blk"])
    deadlines = picked.select(key, "_run", "_last", F.explode(F.get(F.col("_v"), F.col("_j"))["set"]).alias("alarm_ts"))
    nxt = starts.select(key, (F.col("_run") - 1).alias("_run"), F.col("_run_start").alias("_next"))
    out = deadlines.join(nxt, [key, "_run"], "left")
    fires = (F.col("alarm_ts") < F.col("_last")) | F.col("_next").isNull() | (F.col("_next") > F.col("alarm_ts"))
    return out.where(fires).select(key, "alarm_ts")


def click_cap(df: DataFrame, keys: Sequence[str] = ("user_id", "ad_id"), seq: str = "seq", ts: str = "ts",
              cap: int = CLICK_CAP, per_day: bool = True) -> DataFrame:
    """Number clicks per key (and UTC day) in ``seq`` order and mark ``pass``, ``alarm`` or ``drop``.

    Clicks 1..cap pass, click cap+1 raises the one alarm of the key and day
    and is dropped, later ones are dropped.  ``per_day=False`` keeps one
    lifetime count.  Returns ``keys, day_start, n, seq, action``.
    """
    keys = list(keys)
    day = utc_day_start(F.col(ts)) if per_day else F.lit(0).cast("long")
    base = df.select(*keys, day.alias("day_start"), seq)
    collapsed = collapse_copies(base)
    scanned = prefix_scan(collapsed, [*keys, "day_start"], [seq],
                          [Prefix("_before", "sum", F.col(COPIES), inclusive=False)], width_source=df.select(seq))
    rows = expand_copies(scanned.withColumn("_before", F.coalesce(F.col("_before"), F.lit(0))),
                         spread=[*keys, seq])
    n = F.col("_before") + F.col("_copy") + 1
    action = F.when(n <= cap, F.lit("pass")).when(n == cap + 1, F.lit("alarm")).otherwise(F.lit("drop"))
    return rows.select(*keys, "day_start", n.alias("n"), seq, action.alias("action"))


def counted_clicks(df: DataFrame, keys: Sequence[str] = ("user_id", "ad_id"), seq: str = "seq",
                   ts: str = "ts", cap: int = CLICK_CAP) -> DataFrame:
    """Clicks by the rule of :func:`click_cap`, copies as one row: ``keys, day_start, seq, ts, passed, alarm``.

    ``passed`` is how many of a row's copies fall within the cap, ``alarm`` whether one of them exceeds it first.
    """
    keys = list(keys)
    base = df.select(*keys, utc_day_start(F.col(ts)).alias("day_start"), seq, ts)
    collapsed = collapse_copies(base)
    scanned = prefix_scan(collapsed, [*keys, "day_start"], [seq],
                          [Prefix("_before", "sum", F.col(COPIES), inclusive=False)], width_source=df.select(seq))
    before = F.coalesce(F.col("_before"), F.lit(0))
    upto = before + F.col(COPIES)
    passed = F.greatest(F.lit(0), F.least(upto, F.lit(cap)) - before)
    return scanned.select(*keys, "day_start", seq, ts, passed.alias("passed"), ((before <= cap) & (upto > cap)).alias("alarm"))


def capped_click_windows(counted: DataFrame, keys: Sequence[str] = ("user_id", "ad_id"), ts: str = "ts",
                         size: int = 3600, slide: int = 300) -> DataFrame:
    """Passed clicks of :func:`counted_clicks` per key and sliding window: ``keys, window_end, clicks``."""
    windows = sliding_counts(counted.where(F.col("passed") > 0), list(keys), ts, size, slide, out="clicks", weight=F.col("passed"))
    return windows.select(*keys, "window_end", "clicks")


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                      spread: Sequence[str] = ()) -> DataFrame:
    """Every row with the ``carry`` columns of the row before it per key (``_prev_<c>``).

    Copies are separate rows: the second copy's previous row is the first.
    """
    keys, order = list(keys), list(order)
    collapsed = collapse_copies(df)
    prev_struct = F.struct(*[F.col(c) for c in carry])
    scanned = prefix_scan(collapsed, keys, order, [Prefix("_prev", "last", prev_struct, inclusive=False)],
                          width_source=df.select(order[0]))
    rows = expand_copies(scanned, spread=spread or [*keys, *order])
    first_copy = F.col("_copy") == 0
    return rows.withColumns(
        {f"_prev_{c}": F.when(first_copy, F.col(f"_prev.{c}")).otherwise(F.col(c)) for c in carry}
    ).drop("_prev", "_copy")


def login_fail_alert(logins: DataFrame, within: int = 2, anchor: str = "previous") -> DataFrame:
    """Alert when a user's failure is within ``within`` (inclusive, either direction) of the stored one.

    Successes are ignored.  ``anchor="previous"`` compares with the previous
    failure in arrival order; ``"first"`` with the user's first failure.
    Returns ``user_id, prev_seq, prev_ts, seq, ts``.
    """
    fails = logins.where(F.col("event_type") == F.lit("fail")).select("user_id", "seq", "ts")
    if anchor == "first":
        firsts = fails.groupBy("user_id").agg(F.min_by(F.struct("seq", "ts"), F.col("seq")).alias("_f"))
        rows = fails.join(firsts, "user_id").where(F.col("seq") > F.col("_f.seq")).select(
            "user_id", F.col("_f.seq").alias("prev_seq"), F.col("_f.ts").alias("prev_ts"), "seq", "ts")
        return rows.where(F.abs(F.col("ts") - F.col("prev_ts")) <= within)
    if anchor != "previous":
        raise ValueError("anchor is 'previous' or 'first'")
    rows = previous_in_order(fails, ["user_id"], ["seq"], ["seq", "ts"])
    hit = F.col("_prev_seq").isNotNull() & (F.abs(F.col("ts") - F.col("_prev_ts")) <= within)
    return rows.where(hit).select("user_id", F.col("_prev_seq").alias("prev_seq"),
                                  F.col("_prev_ts").alias("prev_ts"), "seq", "ts")


def consecutive_failures(logins: DataFrame, within: int = 2) -> DataFrame:
    """A failure directly followed by the user's next attempt, also a failure, less than ``within`` later.

    Rows are ordered by ``(ts, seq)`` per user; any attempt between breaks it.
    Returns ``user_id, first_seq, first_ts, second_seq, second_ts``.
    """
    rows = previous_in_order(logins.select("user_id", "ts", "seq", "event_type"), ["user_id"], ["ts", "seq"],
                             ["seq", "ts", "event_type"])
    hit = (
        (F.col("event_type") == F.lit("fail")) & (F.col("_prev_event_type") == F.lit("fail"))
        & (F.col("ts") - F.col("_prev_ts") < within)
    )
    return rows.where(hit).select("user_id", F.col("_prev_seq").alias("first_seq"),
                                  F.col("_prev_ts").alias("first_ts"), F.col("seq").alias("second_seq"),
                                  F.col("ts").alias("second_ts"))


def keyed_state_summary(df: DataFrame, key: str = "id", seq: str = "seq", value: str = "vc",
                        last_n: int = 5) -> DataFrame:
    """Per key: last value, its last ``last_n`` values oldest first, and counts per level label.

    The last-n list uses a ranked window whose limit Spark applies before the
    shuffle, so at most n rows per key and partition move.
    """
    rows = df.where(F.col(value).isNotNull()).select(key, seq, value)
    latest = Window.partitionBy(key).orderBy(F.col(seq).desc())
    tail = rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= last_n)
    tails = tail.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(seq).alias("s"), F.col("_r").alias("r"), F.col(value).alias("v"))))
        .alias("_t"),
    ).select(key, F.element_at(F.col("_t"), -1)["v"].alias("last_vc"),
             F.transform(F.col("_t"), lambda x: x["v"]).alias("last_levels"))
    labels = rows.groupBy(key, level_label(F.col(value)).alias("_l")).agg(F.count(F.lit(1)).alias("_c"))
    label_maps = labels.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("_l", "_c")))).alias("label_counts"))
    return tails.join(label_maps, key).select(key, "last_vc", "last_levels", "label_counts")
