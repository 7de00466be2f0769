"""Streaming jobs on small made-up rows: staged as files in two parts, run, stopped, restarted on the
same checkpoint, and compared with the batch operators on the same rows.

Every row here is made up for the tests; copies (same seq), equal times and null levels are included.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators import aggregates, alerts, topn, windows
from tidepool.streaming import jobs

READINGS = "id string, ts bigint, vc double, seq bigint"
LOGINS = "user_id bigint, ip string, event_type string, ts bigint, seq bigint"


def replay(spark, data: list[tuple], schema: str, build, mode: str = "append", split: int | None = None) -> DataFrame:
    """Stage ``data`` (ordered by its last field, seq) as two appends, running the stream after each.

    Returns everything the stream wrote, with the ``batch_id`` of the micro-batch that wrote it.
    """
    base = tempfile.mkdtemp(prefix="tidepool-stream-test-")
    source, sink, checkpoint = f"{base}/source", f"{base}/sink", f"{base}/checkpoint"
    rows = sorted(data, key=lambda r: r[-1])
    cut = len(rows) // 2 if split is None else split
    for part in (rows[:cut], rows[cut:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        jobs.run_available(build(jobs.file_stream(spark, source, schema)), jobs.batch_folders(sink), checkpoint, mode)
    return spark.read.parquet(sink)


def rows(df: DataFrame, *cols) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def readings_data() -> list[tuple]:
    data = [("s1", 1, 10.0), ("s1", 2, 12.0), ("s2", 2, 5.0), ("s1", 4, None), ("s2", 3, 41.0),
            ("s1", 4, 31.0), ("s2", 9, 2.0), ("s1", 7, 50.0), ("s1", 8, 1.0), ("s2", 10, 33.0),
            ("s1", 12, 3.0), ("s2", 12, 35.0), ("s1", 13, 4.0), ("s3", 13, 40.0)]
    out = [(i, t, v, n) for n, (i, t, v) in enumerate(data)]
    out += [out[3], out[7], out[11]]  # delivered twice: same seq and values
    return out


def test_count_windows_stream_equals_batch(spark):
    data = readings_data()
    got = replay(spark, data, READINGS, lambda s: jobs.count_window_stream(s, size=3))
    want = windows.count_windows(spark.createDataFrame(data, READINGS), ["id"], "seq", 3)
    assert rows(got, "id", "window_no", "last_seq", "cnt") == rows(want, "id", "window_no", "last_seq", "cnt")
    assert len(rows(got, "id")) > 0


def test_sliding_count_windows_stream_equals_batch(spark):
    data = readings_data()
    got = replay(spark, data, READINGS, lambda s: jobs.sliding_count_window_stream(s, size=3, slide=2), split=5)
    want = windows.sliding_count_windows(spark.createDataFrame(data, READINGS), ["id"], "seq", 3, 2)
    assert rows(got, "id", "n", "last_seq", "cnt") == rows(want, "id", "n", "last_seq", "cnt")


def test_profile_stream_keeps_value_list_and_map_state(spark):
    data = readings_data()
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, jobs.ROCKSDB_PROVIDER)
    try:
        got = replay(spark, data, READINGS, lambda s: jobs.sensor_profile_stream(s, n=3), mode="update")
    finally:
        spark.conf.unset(key)
    want = alerts.keyed_state_summary(spark.createDataFrame(data, READINGS), last_n=3)
    # The sink holds every update; the last one per sensor is its profile.
    latest = got.groupBy("id").agg(F.max_by(F.struct("last_vc", "last_levels", "label_counts"),
                                            "batch_id").alias("p"))
    final = {r["id"]: (r["p"]["last_vc"], list(r["p"]["last_levels"]), dict(r["p"]["label_counts"]))
             for r in latest.collect()}
    expected = {r["id"]: (r["last_vc"], list(r["last_levels"]), dict(r["label_counts"])) for r in want.collect()}
    assert final == expected


def test_consecutive_failures_stream_settles_in_time_order(spark):
    # user 1: fail@10, success@11 between -> broken; fail@20 and fail@21 arrive out of order.
    # The watermark trails by an hour, so no row is late; user 3's far-later row settles everything.
    data = [(1, "ip", "fail", 10, 0), (1, "ip", "success", 11, 1), (1, "ip", "fail", 12, 2),
            (2, "ip", "fail", 5, 3), (2, "ip", "fail", 6, 4), (2, "ip", "fail", 6, 4),
            (1, "ip", "fail", 21, 5), (1, "ip", "fail", 20, 6), (2, "ip", "fail", 9, 7),
            (3, "ip", "fail", 400_000, 8)]

    def build(s):
        return jobs.consecutive_failures_stream(s, within=2, watermark="1 hour")

    got = replay(spark, data, LOGINS, build, split=5)
    want = alerts.consecutive_failures(spark.createDataFrame(data, LOGINS), within=2)
    cols = ("user_id", "first_seq", "first_ts", "second_seq", "second_ts")
    assert rows(got, *cols) == rows(want, *cols)
    assert (1, 6, 20, 5, 21) in rows(got, *cols)


def test_create_then_pay_stream_matches_first_later_pay(spark):
    orders = "order_id bigint, event_type string, tx_id string, ts bigint, seq bigint"
    data = [(1, "create", "", 100, 0), (1, "pay", "t1", 300, 1), (2, "create", "", 100, 2),
            (2, "pay", "t2", 1100, 3), (3, "pay", "t3", 50, 4), (3, "create", "", 60, 5),
            (4, "create", "", 200, 6), (4, "create", "", 200, 6), (4, "pay", "t4", 200, 7),
            (5, "create", "", 500, 8), (9, "create", "", 900_000, 9)]
    got = replay(spark, data, orders, lambda s: jobs.create_then_pay_stream(s, limit=900, watermark="1 hour"),
                 split=6)
    assert rows(got, "order_id", "kind", "create_ts", "pay_ts") == sorted([
        (1, "paid", 100, 300), (2, "timeout", 100, None), (3, "timeout", 60, None),
        (4, "paid", 200, 200), (4, "paid", 200, 200), (5, "timeout", 500, None)], key=repr)


def test_order_check_stream_reports_late_events(spark):
    orders = "order_id bigint, event_type string, tx_id string, ts bigint, seq bigint"
    batches = [
        [(1, "create", "", 100_000, 0), (2, "create", "", 100_000, 1), (3, "pay", "t3", 100_000, 2), (4, "create", "", 100_000, 3), (4, "pay", "t4", 100_900, 4)],
        [(9, "create", "", 110_000, 5)],
        [(1, "pay", "t1", 109_500, 6), (3, "create", "", 109_400, 7)],
    ]
    base = tempfile.mkdtemp(prefix="tidepool-stream-test-")
    for batch in batches:
        spark.createDataFrame(batch, orders).write.mode("append").parquet(f"{base}/source")
        stream = jobs.order_check_stream(jobs.file_stream(spark, f"{base}/source", orders), watermark="1000 seconds")
        jobs.run_available(stream, jobs.batch_folders(f"{base}/sink"), f"{base}/checkpoint")
    assert rows(spark.read.parquet(f"{base}/sink").where("order_id < 9"), "order_id", "status") == [
        (1, "missing_pay"), (1, "paid_late"), (2, "missing_pay"), (3, "missing_create"), (3, "paid"), (4, "paid")]


def test_unsorted_files_of_one_part_are_one_micro_batch(spark):
    data = readings_data()
    base = tempfile.mkdtemp(prefix="tidepool-stream-test-")
    for part in (data[:7], data[7:14]):
        mixed = spark.createDataFrame(part[::-1], READINGS).repartition(4)
        mixed.write.mode("append").parquet(f"{base}/source")
        stream = jobs.count_window_stream(jobs.file_stream(spark, f"{base}/source", READINGS), size=2)
        jobs.run_available(stream, jobs.batch_folders(f"{base}/sink"), f"{base}/checkpoint")
    want = windows.count_windows(spark.createDataFrame(data[:14], READINGS), ["id"], "seq", 2)
    cols = ("id", "window_no", "last_seq", "cnt")
    assert rows(spark.read.parquet(f"{base}/sink"), *cols) == rows(want, *cols)


def test_first_event_timer_stream_fires_once_per_key(spark):
    data = readings_data() + [("zz", 500_000, 0.0, 99)]
    got = replay(spark, data, READINGS, lambda s: jobs.first_event_timer_stream(s, delay_s=1, watermark="1 hour"))
    want = alerts.first_event_timer(spark.createDataFrame(data, READINGS), "id", "seq", "ts", 1)
    cols = ("id", "first_seq", "first_ts", "timer_ts")
    assert rows(got.where(F.col("id") != "zz"), *cols) == rows(want.where(F.col("id") != "zz"), *cols)


def test_retract_count_stream_equals_batch_changelog(spark):
    data = readings_data()
    got = replay(spark, data, READINGS, jobs.retract_count_stream, split=7)
    want = aggregates.retract_changelog(spark.createDataFrame(data, READINGS), "id")
    assert rows(got, "id", "is_add", "cnt") == rows(want, "id", "is_add", "cnt")


def test_running_level_stream_equals_batch(spark):
    data = readings_data()
    got = replay(spark, data, READINGS, jobs.running_level_stream, split=4)
    df = spark.createDataFrame(data, READINGS)
    want_sum = aggregates.running_sum(df, "id", "seq", "vc")
    assert sorted(rows(got, "seq", "id", "sum_vc"), key=repr) == rows(want_sum, "seq", "id", "sum_vc")
    by_seq = {(r[0], r[1]): r[2] for r in rows(got, "seq", "id", "max_vc")}
    assert by_seq[(3, "s1")] == 12.0 and by_seq[(5, "s1")] == 31.0 and by_seq[(0, "s1")] == 10.0


def test_window_streams_equal_batch_windows(spark):
    data = readings_data() + [("zz", 500_000, 0.0, 99)]
    got = replay(spark, data, READINGS,
                 lambda s: jobs.window_aggregate_stream(s, size=5, slide=2, delay="1 hour")).where(F.col("id") != "zz")
    df = spark.createDataFrame(data, READINGS).where(F.col("id") != "zz")
    want = windows.sliding_aggregate(df, ["id"], "ts", 5, 2, {"cnt": F.count(F.lit(1)), "sum_vc": F.sum("vc")})
    cols = ("id", "window_start", "window_end", "cnt", "sum_vc")
    assert rows(got, *cols) == rows(want, *cols)


def test_side_output_writer_keeps_every_row_on_main(spark):
    data = readings_data()
    base = tempfile.mkdtemp(prefix="tidepool-stream-test-")
    source, main, side = f"{base}/source", f"{base}/main", f"{base}/side"
    spark.createDataFrame(data, READINGS).write.parquet(source)
    jobs.run_available(jobs.file_stream(spark, source, READINGS), jobs.main_and_side(main, side, F.col("vc") > 30),
                       f"{base}/checkpoint")
    assert spark.read.parquet(main).count() == len(data)
    assert spark.read.parquet(side).count() == sum(1 for r in data if r[2] is not None and r[2] > 30)


def test_keys_share_python_calls(spark):
    # One call for each key would take minutes where keys are many.
    calls = spark.sparkContext.accumulator(0)

    def step(new, kept, now):
        calls.add(1)
        return new.assign(n=1)[["key", "n"]], new.iloc[:0], None

    data = [(i if i else None, "ip", "fail", 1000 + i, i) for i in range(3000)]

    def build(s):
        events = jobs.event_time(s).withWatermark("event_time", "1 hour").select("user_id", "event_time")
        return jobs.keyed_steps(events, ["user_id"], step, "n long")

    got = replay(spark, data, LOGINS, build)
    assert rows(got, "user_id") == sorted(((r[0],) for r in data), key=repr)
    assert calls.value <= 2 * jobs.KEY_GROUPS


def test_click_cap_stream_equals_batch(spark):
    clicks = "user_id bigint, ad_id bigint, ts bigint, seq bigint"
    data = [(None if i % 5 == 0 else i % 2, 7, 86_000 + 40 * i, i) for i in range(40)]
    got = replay(spark, data, clicks, lambda s: jobs.click_cap_stream(s, cap=3))
    want = alerts.click_cap(spark.createDataFrame(data, clicks), cap=3)
    cols = ("user_id", "ad_id", "day_start", "n", "seq", "action")
    assert rows(got, *cols) == rows(want, *cols)


def test_windows_are_ranked_once_from_panes(spark):
    views = "item_id bigint, ts bigint, seq bigint"
    data = [(i * i % 4, 100 * i, i) for i in range(60)] + [(9, 90_000, 60), (9, 900_000, 61)]
    base = tempfile.mkdtemp(prefix="tidepool-stream-test-")
    for part in (data[:30], data[30:50], data[50:]):
        spark.createDataFrame(part, views).write.mode("append").parquet(f"{base}/source")
        panes = jobs.key_pane_counts_stream(jobs.file_stream(spark, f"{base}/source", views), ["item_id"], count="pv", delay="10 minutes")
        jobs.run_available(panes, jobs.rank_closed_windows(2, f"{base}/sink", f"{base}/panes"), f"{base}/checkpoint")
    want = topn.windowed_top_n(spark.createDataFrame(data[:60], views), ["item_id"], "ts", 3600, 300, 2, "pv")
    cols = ("window_end", "rank", "item_id", "pv")
    assert rows(spark.read.parquet(f"{base}/sink").where("item_id < 9"), *cols) == rows(want, *cols)
