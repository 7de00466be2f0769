"""Structured Streaming jobs.

Each ``*_stream`` function turns a streaming DataFrame into the streaming
result; :func:`run_available` drives a query over everything available and
stops, writing every micro-batch idempotently (one folder per batch id, so a
retried batch overwrites itself).  Restarting with the same checkpoint
resumes where the last run stopped.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.functions.time import utc_day_start
from tidepool.operators.aggregates import tokens
from tidepool.operators.alerts import CLICK_CAP
from tidepool.operators import transforms
from tidepool.operators.transforms import ALARM_LEVEL, WARN_LEVEL
from tidepool.sources.database import Database
from tidepool.sources.text import parse_access_log, parse_sensor_lines

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replayable stream of the Parquet files under ``folder``, oldest first.

    Each trigger takes all new files, or at most ``max_files_per_trigger``. Jobs
    that need rows in ``seq`` order between micro-batches must get all files of
    one stretch of ``seq`` in one trigger.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Messages of ``topic`` as ``offset, value`` strings, starting at the latest offset (needs the connector)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", "latest").load())
    return raw.select(F.col("offset"), F.col("value").cast("string").alias("value"))


def batch_folders(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: each micro-batch to ``path/batch_id=<id>`` (overwritten on retry)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def split_batches(paths: dict[str, str], column: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer sending rows to one folder per value of ``column`` (e.g. main and side outputs)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for value, path in paths.items():
                df.where(F.col(column) == F.lit(value)).drop(column).write.mode("overwrite").parquet(
                    f"{path}/batch_id={batch_id}")
        finally:
            df.unpersist()

    return write


def main_and_side(main: str, side: str, condition: Column) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: every row to ``main``, rows meeting ``condition`` also to ``side`` (one read of the batch)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            df.write.mode("overwrite").parquet(f"{main}/batch_id={batch_id}")
            df.where(condition).write.mode("overwrite").parquet(f"{side}/batch_id={batch_id}")
        finally:
            df.unpersist()

    return write


def run_available(result: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (result.writeStream.outputMode(output_mode).foreachBatch(writer)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def event_time(df: DataFrame, ts: str = "ts", out: str = "event_time") -> DataFrame:
    return df.withColumn(out, F.timestamp_seconds(F.col(ts)))


# Word counts -----------------------------------------------------------------

def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running word counts; in ``update`` mode each batch emits the words it changed with their totals."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def final_counts(changelog: DataFrame) -> DataFrame:
    """Last emitted count per word (counts only grow)."""
    return changelog.groupBy("word").agg(F.max("count").alias("count"))


def key_count_stream(events: DataFrame, keys: list[str], out: str = "count") -> DataFrame:
    """Running row count per key (partially aggregated per micro-batch); ``update`` mode emits changed keys."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def latest_key_counts(changelog: DataFrame, keys: list[str], out: str = "count") -> DataFrame:
    """Last emitted count per key of a :func:`key_count_stream` changelog (counts only grow)."""
    return changelog.groupBy(*keys).agg(F.max(out).alias(out))


# Windows with a watermark ----------------------------------------------------

def hourly_pv_stream(behavior: DataFrame, delay: str = "2 days") -> DataFrame:
    """Page views per event-time hour, each hour emitted once when the watermark closes it."""
    pv = event_time(behavior.where(F.col("behavior") == F.lit("pv")))
    per_hour = (pv.withWatermark("event_time", delay).groupBy(F.window("event_time", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("pv")))
    return per_hour.select(F.unix_seconds(F.col("w.start")).alias("window_start"),
                           F.unix_seconds(F.col("w.end")).alias("window_end"), "pv")


def hourly_uv_stream(behavior: DataFrame, delay: str = "2 days") -> DataFrame:
    """Distinct visitors per event-time hour: (hour, user) first, then per hour; each hour emitted once."""
    pv = event_time(behavior.where(F.col("behavior") == F.lit("pv")))
    per_user = (pv.withWatermark("event_time", delay)
                .groupBy(F.window("event_time", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("_n")))
    per_hour = per_user.groupBy("w").agg(F.count(F.lit(1)).alias("uv"))
    return per_hour.select(F.unix_seconds(F.col("w.start")).alias("window_start"),
                           F.unix_seconds(F.col("w.end")).alias("window_end"), "uv")


def item_pane_counts_stream(behavior: DataFrame, delay: str = "2 days", pane: int = 300) -> DataFrame:
    """Page views per item and pane (see :func:`key_pane_counts_stream`)."""
    return key_pane_counts_stream(behavior.where(F.col("behavior") == F.lit("pv")), ["item_id"], pane=pane, count="pv", delay=delay)


def window_aggregate_stream(readings: DataFrame, key: str = "id", size: int = 5, slide: int | None = None,
                            delay: str = "2 days") -> DataFrame:
    """Readings and level sum per key and event-time window (tumbling, or sliding by ``slide``), each emitted once it closes.

    Returns ``key, window_start, window_end, cnt, sum_vc``; rows later than the
    watermark are dropped.
    """
    w = F.window("event_time", f"{size} seconds", f"{slide or size} seconds")
    agg = (event_time(readings).withWatermark("event_time", delay).groupBy(key, w.alias("w"))
           .agg(F.count(F.lit(1)).alias("cnt"), F.sum("vc").alias("sum_vc")))
    return agg.select(key, F.unix_seconds(F.col("w.start")).alias("window_start"),
                      F.unix_seconds(F.col("w.end")).alias("window_end"), "cnt", "sum_vc")


def session_window_stream(readings: DataFrame, key: str = "id", gap: int = 3, delay: str = "2 days") -> DataFrame:
    """Event-time sessions per key (readings at most ``gap`` seconds apart), each emitted once it closes.

    Returns ``key, session_start, session_end (last time + gap), cnt``; rows
    later than the watermark are dropped.
    """
    w = F.session_window("event_time", f"{gap} seconds")
    agg = (event_time(readings).withWatermark("event_time", delay).groupBy(key, w.alias("w"))
           .agg(F.count(F.lit(1)).alias("cnt")))
    return agg.select(key, F.unix_seconds(F.col("w.start")).alias("session_start"),
                      F.unix_seconds(F.col("w.end")).alias("session_end"), "cnt")


def key_pane_counts_stream(events: DataFrame, keys: list[str], ts: str = "ts", pane: int = 300,
                           count: str = "cnt", delay: str = "2 days") -> DataFrame:
    """Rows per key and pane, a tumbling window of ``pane`` seconds: ``pane_start, keys, count``.

    In append mode a pane's counts arrive once, when it closes. State holds each row in one pane, however
    many sliding windows :func:`rank_closed_windows` then makes of the panes.
    """
    timed = events.withColumn("_et", F.timestamp_seconds(F.col(ts)))
    counts = (timed.withWatermark("_et", delay)
              .groupBy(F.window("_et", f"{pane} seconds").alias("w"), *keys).agg(F.count(F.lit(1)).alias(count)))
    return counts.select(F.unix_seconds(F.col("w.start")).alias("pane_start"), *keys, count)


def url_pane_counts_stream(lines: DataFrame, delay: str = "2 days", pane: int = 5) -> DataFrame:
    """Requests per URL and pane from raw access lines (see :func:`key_pane_counts_stream`).

    Lines that do not parse are skipped (the batch ingest reports them).
    """
    access, _ = parse_access_log(lines)
    return key_pane_counts_stream(access, ["url"], "event_time", pane, "hits", delay)


def rank_closed_windows(n: int, path: str, panes: str, size: int = 3600, slide: int = 300, count: str = "pv",
                        keys: tuple[str, ...] = ("item_id",)) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer ranking the keys of each sliding window by ``count``, once, from panes of ``slide`` seconds.

    Closed panes are kept in the folder ``panes``. A window is ranked with the batch that closes a pane at its end or later.
    """
    from tidepool.operators.topn import windowed_top_n

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{panes}/batch_id={batch_id}")
        closed = df.sparkSession.read.parquet(panes).where(F.col("batch_id") <= batch_id)
        end = F.col("pane_start") + slide
        ends = closed.agg(F.max(end).alias("now"), F.max(F.when(F.col("batch_id") < batch_id, end)).alias("before")).first()
        now, before = (-(2**62) if e is None else e for e in ends)
        now = max(now, before)
        recent = closed.where(F.col("pane_start") > before - size)
        ranked = windowed_top_n(recent, list(keys), "pane_start", size, slide, n, count, weight=F.col(count))
        ranked.where((F.col("window_end") > before) & (F.col("window_end") <= now)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


# Keyed state -----------------------------------------------------------------

#: Groups that share out the keys of a stateful job. One call of Python serves all keys of a group.
KEY_GROUPS = 256


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def keyed_steps(rows: DataFrame, keys: list[str], step: Callable, out: str) -> DataFrame:
    """Stateful work for many keys of whole numbers at a time, with event-time timers; returns ``keys`` and ``out``.

    ``step(new, kept, watermark)`` gets the new rows of a group of keys, the rows it kept the last time (None at first)
    and the watermark in seconds. It returns output rows, the rows to keep, and the second to be called again after (or
    None). Rows of all three have a text column ``key``. What is kept should leave with the watermark, as it is
    written again whenever its group is called.
    """
    text = F.concat_ws("/", *(F.coalesce(F.col(k).cast("string"), F.lit("-")) for k in keys))
    grouped = rows.withColumn("key", text).drop(*keys).withColumn("key_group", F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS)))
    columns = [c for c in grouped.columns if c not in ("key_group", "event_time")]

    def run(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
        new = pd.DataFrame(columns=columns) if state.hasTimedOut else pd.concat([b[columns] for b in batches], ignore_index=True)
        now = state.getCurrentWatermarkMs()
        result, kept, wake = step(new, kept, now / 1000)
        if len(kept):
            state.update((_packed(kept),))
            if wake is not None:
                state.setTimeoutTimestamp(max(int(wake * 1000), now + 1))
        elif state.exists:
            state.remove()
        if len(result):
            yield result

    found = grouped.groupBy("key_group").applyInPandasWithState(
        run, f"key string, {out}", "kept binary", "append", GroupStateTimeout.EventTimeTimeout)
    parts = F.split("key", "/")
    values = [F.when(parts[i] != "-", parts[i]).cast("long").alias(k) for i, k in enumerate(keys)]
    return found.select(*values, *[c for c in found.columns if c != "key"])


def _with_kept(new: pd.DataFrame, kept: pd.DataFrame | None) -> pd.DataFrame:
    return pd.concat([part for part in (kept, new) if part is not None and len(part)] or [new], ignore_index=True)


COUNT_WINDOW_OUT = "id string, window_no long, last_seq long, cnt long"


def count_window_stream(readings: DataFrame, size: int = 5) -> DataFrame:
    """Fire at every ``size``-th row of a sensor in ``seq`` order: ``id, window_no, last_seq, cnt``.

    The only state is the number of rows a sensor has had; an incomplete tail
    waits in that count and never fires.  Micro-batches must arrive in ``seq``
    order (rows inside one are sorted).
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get[0] if state.exists else 0
        seqs = sorted(s for b in batches for s in b["seq"].tolist())
        total = before + len(seqs)
        state.update((total,))
        fired = range(before // size + 1, total // size + 1)
        if len(fired):
            yield pd.DataFrame({"id": [key[0]] * len(fired), "window_no": list(fired),
                                "last_seq": [seqs[w * size - before - 1] for w in fired], "cnt": [size] * len(fired)})

    return (readings.select("id", "seq").groupBy("id")
            .applyInPandasWithState(step, COUNT_WINDOW_OUT, "n long", "append", GroupStateTimeout.NoTimeout))


RUNNING_LEVEL_OUT = "seq long, id string, max_vc double, sum_vc double"


def running_level_stream(readings: DataFrame) -> DataFrame:
    """Each sensor's running maximum and running total of level, one row per reading in ``seq`` order.

    Null levels leave both unchanged (null until a sensor's first level).  The
    two running values are the only state.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        top, total = state.get if state.exists else (None, None)
        rows = pd.concat([b[["seq", "vc"]] for b in batches], ignore_index=True).sort_values("seq", kind="stable")
        seqs, tops, totals = [], [], []
        for seq, vc in zip(rows["seq"].tolist(), rows["vc"].tolist()):
            if vc is not None and vc == vc:
                top = vc if top is None else max(top, vc)
                total = vc if total is None else total + vc
            seqs.append(seq)
            tops.append(top)
            totals.append(total)
        state.update((top, total))
        if seqs:
            yield pd.DataFrame({"seq": seqs, "id": [key[0]] * len(seqs), "max_vc": tops, "sum_vc": totals})

    return (readings.select("id", "seq", "vc").groupBy("id")
            .applyInPandasWithState(step, RUNNING_LEVEL_OUT, "top double, total double", "append",
                                    GroupStateTimeout.NoTimeout))


RETRACT_OUT = "id string, is_add boolean, cnt long"


def retract_count_stream(readings: DataFrame) -> DataFrame:
    """Changelog of the per-sensor row count: each new row retracts the old count (if any) and adds the new one.

    Returns ``id, is_add, cnt``; the count per sensor is the only state.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get[0] if state.exists else 0
        total = before + sum(len(b) for b in batches)
        state.update((total,))
        adds = list(range(before + 1, total + 1))
        retracts = list(range(max(before, 1), total))
        if adds:
            yield pd.DataFrame({"id": [key[0]] * (len(adds) + len(retracts)),
                                "is_add": [True] * len(adds) + [False] * len(retracts),
                                "cnt": adds + retracts})

    return (readings.select("id").groupBy("id")
            .applyInPandasWithState(step, RETRACT_OUT, "n long", "append", GroupStateTimeout.NoTimeout))


SLIDING_COUNT_OUT = "id string, n long, last_seq long, cnt long"


def sliding_count_window_stream(readings: DataFrame, size: int = 3, slide: int = 2) -> DataFrame:
    """At every ``slide``-th row of a sensor, the count of its last ``size`` rows or fewer.

    Returns ``id, n, last_seq, cnt``; the row count per sensor is the only state.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get[0] if state.exists else 0
        seqs = sorted(s for b in batches for s in b["seq"].tolist())
        total = before + len(seqs)
        state.update((total,))
        fired = [n for n in range(before + 1, total + 1) if n % slide == 0]
        if fired:
            yield pd.DataFrame({"id": [key[0]] * len(fired), "n": fired,
                                "last_seq": [seqs[n - before - 1] for n in fired],
                                "cnt": [min(n, size) for n in fired]})

    return (readings.select("id", "seq").groupBy("id")
            .applyInPandasWithState(step, SLIDING_COUNT_OUT, "n long", "append", GroupStateTimeout.NoTimeout))


FIRST_TIMER_OUT = "id string, first_seq long, first_ts long, timer_ts long"


def first_event_timer_stream(readings: DataFrame, delay_s: int = 1, watermark: str = "2 days") -> DataFrame:
    """One event-time timer per sensor, due ``delay_s`` after its first-arriving reading.

    The timer fires (one output row) when the watermark passes it; the state
    then keeps only a fired mark, so later readings set no new timer.
    """

    def fire(key: tuple, first_seq: int, first_ts: int, state: GroupState) -> pd.DataFrame:
        state.update((first_seq, first_ts, True))
        return pd.DataFrame({"id": [key[0]], "first_seq": [first_seq], "first_ts": [first_ts],
                             "timer_ts": [first_ts + delay_s]})

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            first_seq, first_ts, _ = state.get
            yield fire(key, first_seq, first_ts, state)
            return
        if state.exists:
            first_seq, first_ts, fired = state.get
            if fired:
                return
        else:
            rows = pd.concat([b[["seq", "ts"]] for b in batches], ignore_index=True)
            if rows.empty:
                return
            first = rows.sort_values("seq", kind="stable").iloc[0]
            first_seq, first_ts = int(first["seq"]), int(first["ts"])
            state.update((first_seq, first_ts, False))
        # A call with data clears the timeout, so it is set again on every call until the timer fires.
        due_ms = (first_ts + delay_s) * 1000
        if due_ms < state.getCurrentWatermarkMs():
            yield fire(key, first_seq, first_ts, state)
        else:
            state.setTimeoutTimestamp(due_ms)

    rows = event_time(readings).withWatermark("event_time", watermark)
    return rows.groupBy("id").applyInPandasWithState(
        step, FIRST_TIMER_OUT, "first_seq long, first_ts long, fired boolean", "append",
        GroupStateTimeout.EventTimeTimeout)


LOGIN_ALERT_OUT = "user_id long, prev_seq long, prev_ts long, seq long, ts long"


def login_fail_alert_stream(logins: DataFrame, within: int = 2) -> DataFrame:
    """Alert when a user's failure comes within ``within`` seconds of that user's previous failure.

    Only the previous failure (its ``seq`` and ``ts``) is kept per user.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat([b[["seq", "ts"]] for b in batches], ignore_index=True).sort_values("seq", kind="stable")
        prev = state.get if state.exists else None
        out = []
        for seq, ts in zip(rows["seq"].tolist(), rows["ts"].tolist()):
            if prev is not None and abs(ts - prev[1]) <= within:
                out.append((prev[0], prev[1], seq, ts))
            prev = (seq, ts)
        if prev is not None:
            state.update(prev)
        if out:
            yield pd.DataFrame(out, columns=["prev_seq", "prev_ts", "seq", "ts"]).assign(user_id=key[0])[
                ["user_id", "prev_seq", "prev_ts", "seq", "ts"]]

    fails = logins.where(F.col("event_type") == "fail").select("user_id", "seq", "ts")
    return fails.groupBy("user_id").applyInPandasWithState(
        step, LOGIN_ALERT_OUT, "seq long, ts long", "append", GroupStateTimeout.NoTimeout)


def interval_join_stream(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                         lower: int, upper: int, delay: str = "2 days") -> DataFrame:
    """Stream-stream interval join: equal ``key`` and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Both sides carry a watermark, so each side's state is dropped once no
    row of the other side can still fall in its interval.  Times are whole
    seconds; all pairs are emitted, once, as soon as both rows have arrived.
    """
    lt, rt = "_lt", "_rt"
    lw = left.withColumn(lt, F.timestamp_seconds(F.col(left_ts))).withWatermark(lt, delay)
    rw = (right.withColumnRenamed(key, "_rk").withColumn(rt, F.timestamp_seconds(F.col(right_ts)))
          .withWatermark(rt, delay))
    cond = ((lw[key] == rw["_rk"])
            & (rw[rt] >= lw[lt] + F.expr(f"INTERVAL {int(lower)} SECONDS"))
            & (rw[rt] <= lw[lt] + F.expr(f"INTERVAL {int(upper)} SECONDS")))
    return lw.join(rw, cond, "inner").drop(lt, rt, "_rk")


def create_then_pay_stream(orders: DataFrame, limit: int = 900, watermark: str = "2 days") -> DataFrame:
    """Each create matched with the first later ``pay`` of its order, decided once the watermark allows.

    An order's rows are ordered by time, creates before other events at the
    same time, then ``seq``.  A create at ``c`` is settled when the watermark
    reaches ``c + limit``: ``kind`` is ``paid`` (with ``pay_ts``) when its
    first later pay comes less than ``limit`` seconds after it, else
    ``timeout``.  Rows wait in state only while an unsettled create may need
    them.
    """

    def step(new: pd.DataFrame, kept: pd.DataFrame | None, now: float) -> tuple[pd.DataFrame, pd.DataFrame, float | None]:
        rows = _with_kept(new, kept)
        rows = rows.assign(order=pd.factorize(rows["key"])[0]).sort_values(["order", "ts", "later", "seq"], ignore_index=True)
        order, ts, create = rows["order"], rows["ts"].to_numpy(np.int64), rows["later"].to_numpy(np.int64) == 0
        pay_ts = rows["ts"].astype(float).where(rows["pay"].astype(bool)).groupby(order).bfill().to_numpy()
        open_ = pd.Series(create & (ts + limit > now))
        done = create & ~open_.to_numpy()
        paid = pay_ts - ts < limit
        out = pd.DataFrame({"key": rows["key"], "kind": np.where(paid, "paid", "timeout"), "create_ts": ts,
                            "pay_ts": pd.Series(pay_ts).where(paid).astype("Int64")})[done]
        # Rows from an order's first open create on may still matter to it; others only while the watermark has not passed them.
        keep = np.where(open_.groupby(order).transform("any"), open_.groupby(order).cummax(), ts >= now)
        wake = ts[open_.to_numpy()].min() + limit - 0.001 if open_.any() else None
        return out, rows[keep.astype(bool)].drop(columns="order"), wake

    events = event_time(orders).withWatermark("event_time", watermark).select(
        "order_id", "ts", "seq", "event_time", F.when(F.col("event_type") == "create", 0).otherwise(1).alias("later"),
        F.coalesce(F.col("event_type") == "pay", F.lit(False)).alias("pay"))
    return keyed_steps(events, ["order_id"], step, "kind string, create_ts long, pay_ts long")


def consecutive_failures_stream(logins: DataFrame, within: int = 2, watermark: str = "2 days") -> DataFrame:
    """Two failures in a row for one user (no attempt between), less than ``within`` seconds apart.

    A user's attempts wait in state until the watermark passes them; they are
    then taken in ``(ts, seq)`` order, each compared with the attempt settled
    just before it, which is the only other thing kept.
    """

    def step(new: pd.DataFrame, kept: pd.DataFrame | None, now: float) -> tuple[pd.DataFrame, pd.DataFrame, float | None]:
        rows = _with_kept(new.assign(waits=True), kept)
        rows = rows.assign(user=pd.factorize(rows["key"])[0]).sort_values(["user", "waits", "ts", "seq"], ignore_index=True)
        settled = ~rows["waits"].astype(bool) | (rows["ts"] < now)
        before = rows.shift()
        pair = (settled & rows["waits"].astype(bool) & (rows["user"] == before["user"]) & rows["fail"].astype(bool)
                & before["fail"].eq(True) & (rows["ts"] - before["ts"] < within))
        out = pd.DataFrame({"key": rows["key"], "first_seq": before["seq"], "first_ts": before["ts"],
                            "second_seq": rows["seq"], "second_ts": rows["ts"]})[pair]
        # The last settled attempt stays while a later one can still come soon enough after it.
        last = settled & ~rows["user"].where(settled).duplicated(keep="last") & (rows["ts"] > now - within)
        keep = rows[last | ~settled].assign(waits=~settled).drop(columns="user")
        return out, keep, None if settled.all() else float(rows["ts"][~settled].min())

    attempts = event_time(logins).withWatermark("event_time", watermark).select(
        "user_id", "ts", "seq", "event_time", F.coalesce(F.col("event_type") == "fail", F.lit(False)).alias("fail"))
    return keyed_steps(attempts, ["user_id"], step, "first_seq long, first_ts long, second_seq long, second_ts long")


PROFILE_OUT = "id string, last_vc double, last_levels array<double>, label_counts map<string,bigint>"


class SensorProfile(StatefulProcessor):
    """Per sensor: the last level (value state), the last ``n`` levels (list state) and readings per label (map state).

    Each micro-batch with readings for a sensor emits its updated profile.
    """

    def __init__(self, n: int = 5) -> None:
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "vc double")
        self.recent = handle.getListState("recent", "vc double")
        self.labels = handle.getMapState("labels", "label string", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        batch = batch[batch["vc"].notna()].sort_values("seq", kind="stable")
        if batch.empty:
            return
        levels = batch["vc"].tolist()
        recent = [r[0] for r in self.recent.get()] if self.recent.exists() else []
        recent = (recent + levels)[-self.n:]
        self.recent.put([(v,) for v in recent])
        self.last.update((levels[-1],))
        vc = batch["vc"]
        label = pd.Series("normal", index=vc.index).mask(vc >= WARN_LEVEL, "warn").mask(vc >= ALARM_LEVEL, "alarm")
        for name, c in label.value_counts().items():
            had = self.labels.getValue((name,))[0] if self.labels.containsKey((name,)) else 0
            self.labels.updateValue((name,), (had + int(c),))
        counts = {k[0]: v[0] for k, v in self.labels.iterator()}
        yield pd.DataFrame({"id": [key[0]], "last_vc": [levels[-1]], "last_levels": [recent],
                            "label_counts": [counts]})

    def close(self) -> None:
        pass


def sensor_profile_stream(readings: DataFrame, n: int = 5) -> DataFrame:
    """Updated per-sensor profiles (see :class:`SensorProfile`); needs the RocksDB state store."""
    return (readings.select("id", "seq", "vc").groupBy("id")
            .transformWithStateInPandas(SensorProfile(n), PROFILE_OUT, "Update", "None"))


def click_cap_stream(clicks: DataFrame, cap: int = CLICK_CAP, delay: str = "2 days") -> DataFrame:
    """The daily click cap with a checkpointed counter per (user, ad, UTC day).

    A day's counter is dropped once the watermark passes the day's end.
    """
    def step(new: pd.DataFrame, kept: pd.DataFrame | None, now: float) -> tuple[pd.DataFrame, pd.DataFrame, float | None]:
        rows = new.sort_values("seq", kind="stable", ignore_index=True)
        seen = pd.Series(dtype="int64") if kept is None else kept.set_index("key")["count"]
        n = rows.groupby("key").cumcount() + 1 + rows["key"].map(seen).fillna(0).astype("int64")
        action = np.select([n <= cap, n == cap + 1], ["pass", "alarm"], "drop")
        counts = _with_kept(pd.DataFrame({"key": rows["key"], "count": n}), kept).groupby("key", as_index=False)["count"].max()
        ends = counts["key"].str.rsplit("/", n=1).str[-1].astype("int64") + 86_400
        return rows.assign(n=n, action=action)[["key", "n", "seq", "action"]], counts[ends > now], ends[ends > now].min() if (ends > now).any() else None

    rows = event_time(clicks).withWatermark("event_time", delay).select(
        "user_id", "ad_id", utc_day_start(F.col("ts")).alias("day_start"), "seq", "event_time")
    return keyed_steps(rows, ["user_id", "ad_id", "day_start"], step, "n long, seq long, action string")


def reconcile_stream(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pays and receipts joined on tx_id as they arrive, in ``update`` mode.

    Each side keeps only its first-arriving (smallest seq) row; a match is
    emitted when its second row arrives, and again, alike, with every further
    row of its tx_id. No time bound, as in the batch reconciliation, so state
    lives as long as the tx_id is known.
    """
    pay = F.struct("order_id", F.col("ts").alias("pay_ts"))
    receipt = F.struct(F.col("ts").alias("receipt_ts"), "pay_channel")
    p = pays.select("tx_id", F.col("seq").alias("pay_seq"), pay.alias("pay"))
    r = receipts.select("tx_id", F.col("seq").alias("receipt_seq"), receipt.alias("receipt"))
    first = p.unionByName(r, allowMissingColumns=True).groupBy("tx_id").agg(
        F.min_by("pay", "pay_seq").alias("pay"), F.min_by("receipt", "receipt_seq").alias("receipt"))
    return first.where(F.col("pay").isNotNull() & F.col("receipt").isNotNull()).select("tx_id", "pay.*", "receipt.*")


ALARM_OUT = "id string, alarm_ts long"
ALARM_STATE = "last double, deadline long, buf_ts array<long>, buf_seq array<long>, buf_vc array<double>"


def rising_level_alarm_stream(readings: DataFrame, delay_s: int = 5, watermark: str = "2 days") -> DataFrame:
    """The rising-level alarm on a stream, in event-time order, with per-sensor state and timers.

    Rows wait in state until the watermark passes them and are then folded in
    ``(ts, seq)`` order, so the alarms equal the batch form for every sensor
    whose rows are never later than the watermark.  A pending deadline fires
    once the watermark passes it.
    """
    rows = event_time(readings.where(F.col("vc").isNotNull()))

    def fold(last, deadline, items, alarms):
        for t, v in items:
            if deadline is not None and deadline < t:
                alarms.append(deadline)
                deadline = None
            if v >= last:
                if deadline is None:
                    deadline = t + delay_s
            else:
                deadline = None
            last = v
        return last, deadline

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            last, deadline, bts, bseq, bvc = state.get
            buf = list(zip(bts or [], bseq or [], bvc or []))
        else:
            last, deadline, buf = 0.0, None, []
        if not state.hasTimedOut:
            for b in batches:
                buf.extend(zip(b["ts"].tolist(), b["seq"].tolist(), b["vc"].tolist()))
        wm = state.getCurrentWatermarkMs() // 1000
        buf.sort(key=lambda x: (x[0], x[1]))
        ready = [(t, v) for t, s, v in buf if t < wm]
        keep = [(t, s, v) for t, s, v in buf if t >= wm]
        alarms: list[int] = []
        last, deadline = fold(last, deadline, ready, alarms)
        if deadline is not None and deadline < wm:
            alarms.append(deadline)
            deadline = None
        state.update((float(last), deadline, [t for t, _, _ in keep], [s for _, s, _ in keep],
                      [v for _, _, v in keep]))
        wake = [x for x in ([keep[0][0]] if keep else []) + ([deadline] if deadline is not None else [])]
        if wake:
            state.setTimeoutTimestamp((min(wake) + 1) * 1000)
        if alarms:
            yield pd.DataFrame({"id": [key[0]] * len(alarms), "alarm_ts": alarms})

    return (rows.withWatermark("event_time", watermark).groupBy("id")
            .applyInPandasWithState(step, ALARM_OUT, ALARM_STATE, "append", GroupStateTimeout.EventTimeTimeout))


def sensor_table_stream(readings: DataFrame, sensor: str = "sensor_2") -> DataFrame:
    """One sensor's readings as an append-only table of id, level and time."""
    return readings.where(F.col("id") == F.lit(sensor)).select("id", "vc", "ts")


def labelled_readings_stream(readings: DataFrame) -> DataFrame:
    """Readings tagged ``alarm``, ``warn`` or ``normal`` by level, for a writer that routes each label to its sink."""
    return transforms.split_by_label(readings.select("seq", "id", "ts", "vc"), transforms.level_label(F.col("vc")))


def sensor_line_stream(lines: DataFrame) -> DataFrame:
    """Sensor lines tagged for two outputs: ``reading`` rows (line_no, id, ts, vc) and ``quarantine`` rows."""
    readings, quarantine = parse_sensor_lines(lines)
    r = readings.select("line_no", "id", "ts", "vc", F.lit(None).cast("string").alias("line"),
                        F.lit(None).cast("string").alias("reason"), F.lit("reading").alias("output"))
    q = quarantine.select("line_no", F.lit(None).cast("string").alias("id"), F.lit(None).cast("long").alias("ts"),
                          F.lit(None).cast("double").alias("vc"), "line", "reason", F.lit("quarantine").alias("output"))
    return r.unionByName(q)


LATE_OUT = "output string, id string, window_start long, window_end long, cnt long, seq long, ts long"
LATE_STATE = "ends array<long>, counts array<long>"


def late_window_stream(readings: DataFrame, delay: int = 3, size: int = 5, lateness: int = 2) -> DataFrame:
    """Windowed counts with allowed lateness on a stream, plus a late-data output.

    Per sensor, state holds the counts of windows that may still fire.  A row
    is compared with the watermark of the previous micro-batch: on time or
    within the lateness it updates (re-fires) its window's count, otherwise it
    goes to the ``late`` output.  Windows leave state once the watermark passes
    their end plus the lateness.
    """
    rows = event_time(readings)

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ends, counts = (list(state.get[0] or []), list(state.get[1] or [])) if state.exists else ([], [])
        table = dict(zip(ends, counts))
        wm_ms = state.getCurrentWatermarkMs()
        wm = None if wm_ms <= 0 else wm_ms // 1000
        out = []
        for b in batches:
            for ts, seq in sorted(zip(b["ts"].tolist(), b["seq"].tolist()), key=lambda x: x[1]):
                end = ts - ts % size + size
                if wm is not None and wm >= end + lateness:
                    out.append(("late", key[0], end - size, end, None, seq, ts))
                    continue
                table[end] = table.get(end, 0) + 1
                out.append(("firing", key[0], end - size, end, table[end], seq, ts))
        if wm is not None:
            table = {e: c for e, c in table.items() if wm < e + lateness}
        state.update((list(table), list(table.values())))
        if out:
            yield pd.DataFrame(out, columns=["output", "id", "window_start", "window_end", "cnt", "seq", "ts"])

    return (rows.withWatermark("event_time", f"{delay} seconds").groupBy("id")
            .applyInPandasWithState(step, LATE_OUT, LATE_STATE, "append", GroupStateTimeout.NoTimeout))


def order_check_stream(orders: DataFrame, limit: int = 900, watermark: str = "1 hour", keep: int = 86_400) -> DataFrame:
    """Order classification on a stream: paid, paid_late, missing_pay, missing_create.

    An order with one event only is reported missing once the watermark is
    ``limit`` seconds past it. If the other event still comes within ``keep``
    more seconds, the order is reported again, as paid or paid_late. After that
    the order leaves the state.
    """
    def step(new: pd.DataFrame, kept: pd.DataFrame | None, now: float) -> tuple[pd.DataFrame, pd.DataFrame, float | None]:
        fresh = new.assign(reported=False, settled=False, touched=True)
        if kept is not None:
            kept = kept.assign(settled=kept["create_ts"].notna() & kept["pay_ts"].notna(), touched=False)
        rows = _with_kept(fresh, kept).astype({"create_ts": float, "pay_ts": float, "reported": bool, "settled": bool, "touched": bool})
        rows = rows.groupby("key", as_index=False).agg({"create_ts": "min", "pay_ts": "min", "reported": "max", "settled": "max", "touched": "max"})
        create, pay = rows["create_ts"], rows["pay_ts"]
        complete = create.notna() & pay.notna()
        first = rows[["create_ts", "pay_ts"]].min(axis=1)
        # Orders with new events are looked at again with the next watermark.
        due = ~rows["touched"] & (first + np.where(rows["reported"], limit + keep, limit) < now)
        status = np.select([complete & (pay - create <= limit), complete, pay.isna()], ["paid", "paid_late", "missing_pay"], "missing_create")
        out = pd.DataFrame({"key": rows["key"], "create_ts": create.astype("Int64"), "pay_ts": pay.astype("Int64"), "status": status})
        out = out[(complete & ~rows["settled"]) | (due & ~rows["reported"])]
        left = ~(due & rows["reported"])
        rows["reported"] |= complete | due
        wake = (first + np.where(rows["reported"], limit + keep, limit))[left].min() if left.any() else None
        return out, rows[left][["key", "create_ts", "pay_ts", "reported"]], wake

    is_create = F.col("event_type") == "create"
    events = event_time(orders).withWatermark("event_time", watermark).select(
        "order_id", "event_time", F.when(is_create, F.col("ts")).alias("create_ts"),
        F.when(~F.coalesce(is_create, F.lit(False)), F.col("ts")).alias("pay_ts"))
    return keyed_steps(events, ["order_id"], step, "create_ts long, pay_ts long, status string")


# Counters in a database -------------------------------------------------------

def distinct_events(behavior: DataFrame, delay: str = "2 days") -> DataFrame:
    """The stream with each ``seq`` once; what it remembers goes once the watermark has passed."""
    return event_time(behavior).withWatermark("event_time", delay).dropDuplicates(["seq", "event_time"])


def count_items(database: Database, table: str = "item_counters", run: str = "item_counters") -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: adds each batch's events per item to a relational table, once however often it is tried.

    ``run`` names the query in the table of finished batches, as batch numbers are its own.
    """
    kinds = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}

    def write(events: DataFrame, batch_id: int) -> None:
        counts = events.groupBy("item_id").agg(*(F.count_if(F.col("behavior") == kind).alias(name) for name, kind in kinds.items()), F.max("ts").alias("last_ts"))
        database.add_counts(counts, table, "item_id", ["last_ts"], f"{run}-{batch_id}")

    return write
