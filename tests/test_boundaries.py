"""Hand-written boundary cases for windows, lateness, joins, alerts and patterns.

All rows here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from tidepool.operators import aggregates, alerts, lateness, transforms, windows


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def readings(spark, data):
    """(id, ts, vc, seq) rows."""
    return spark.createDataFrame(data, "id string, ts bigint, vc double, seq bigint")


def test_allowed_lateness_and_late_output(spark):
    # Times arrive as 1, 4, 8, 2, 10, 3; window 5, delay 3, lateness 2.
    df = readings(spark, [("s", t, 1.0, i) for i, t in enumerate([1, 4, 8, 2, 10, 3])])
    fired = lateness.allowed_lateness_firings(df, delay=3, size=5, lateness=2)
    assert rows(fired, "window_start", "firing", "cnt") == [(0, 0, 2), (0, 1, 3), (5, 0, 1), (10, 0, 1)]
    late = lateness.late_rows(df, delay=3, size=5, lateness=2)
    assert rows(late, "ts") == [(3,)]


def test_watermark_is_max_of_earlier_rows(spark):
    df = readings(spark, [("a", 10, 1.0, 0), ("b", 3, 1.0, 1), ("a", 12, 1.0, 2), ("a", 12, 1.0, 2)])
    audit = lateness.watermark_audit(df, delay=0, size=5, lateness=0)
    assert rows(audit, "seq", "wm", "status") == [
        (0, None, "on_time"), (1, 10, "too_late"), (2, 10, "on_time"), (2, 10, "on_time")]


def test_sliding_window_starts(spark):
    df = readings(spark, [("s", 100, 1.0, 0)])
    out = windows.sliding_counts(df, ["id"], "ts", 10, 3)
    assert rows(out, "window_start") == [(93,), (96,), (99,)]


def test_session_gap_is_inclusive(spark):
    df = readings(spark, [("s", t, 1.0, i) for i, t in enumerate([0, 3, 7])])
    out = windows.session_windows(df, ["id"], "ts", 3)
    assert rows(out, "session_start", "session_end", "cnt") == [(0, 6, 2), (7, 10, 1)]


def test_count_windows(spark):
    df = readings(spark, [("s", i, 1.0, i) for i in range(7)])
    assert rows(windows.count_windows(df, ["id"], "seq", 5), "window_no", "cnt") == [(1, 5)]
    assert rows(windows.sliding_count_windows(df, ["id"], "seq", 3, 2), "n", "cnt") == [(2, 2), (4, 3), (6, 3)]


def test_rising_level_alarm_example(spark):
    df = readings(spark, [("s", 0, 10.0, 0), ("s", 2, 9.0, 1), ("s", 3, 9.0, 2)])
    assert rows(alerts.rising_level_alarm(df), "alarm_ts") == [(8,)]


def test_click_cap_resets_at_utc_midnight(spark):
    midnight = 1_700_006_400  # a UTC midnight
    clicks = [(1, 7, midnight - 50 + i, i) for i in range(4)] + [(1, 7, midnight + 5, 4)]
    df = spark.createDataFrame(clicks, "user_id bigint, ad_id bigint, ts bigint, seq bigint")
    out = alerts.click_cap(df, cap=2)
    assert [r["action"] for r in out.orderBy("seq").collect()] == ["pass", "pass", "alarm", "drop", "pass"]


def logins(spark, data):
    return spark.createDataFrame(data, "user_id bigint, event_type string, ts bigint, seq bigint")


def test_login_alert_anchor(spark):
    df = logins(spark, [(1, "fail", 0, 0), (1, "fail", 10, 1), (1, "fail", 11, 2)])
    assert rows(alerts.login_fail_alert(df), "prev_ts", "ts") == [(10, 11)]
    assert alerts.login_fail_alert(df, anchor="first").count() == 0


def test_success_between_failures(spark):
    df = logins(spark, [(1, "fail", 0, 0), (1, "success", 1, 1), (1, "fail", 1, 2)])
    assert alerts.login_fail_alert(df).count() == 1
    assert alerts.consecutive_failures(df).count() == 0


def orders_of(spark, data):
    return spark.createDataFrame(data, "order_id bigint, event_type string, tx_id string, ts bigint, seq bigint")


def test_word_split_keeps_inner_empty_pieces(spark):
    lines = spark.createDataFrame([(1, "a  b "), (2, ""), (3, "   ")], "line_no bigint, line string")
    toks = aggregates.tokens(lines)
    assert rows(toks, "line_no", "pos", "word") == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, "")]


def test_word_split_keeps_line_ends(spark):
    lines = spark.createDataFrame([(1, "a b  \r"), (2, "a  "), (3, "b \n ")], "line_no bigint, line string")
    assert rows(aggregates.tokens(lines), "line_no", "pos", "word") == [
        (1, 0, "a"), (1, 1, "b"), (1, 2, ""), (1, 3, "\r"), (2, 0, "a"), (2, 1, " "), (3, 0, "b"), (3, 1, "\n")]


def test_flat_map_split_pieces(spark):
    lines = spark.createDataFrame([(1, "a,,b,"), (2, ""), (3, ",,"), (4, ",x, y")], "line_no bigint, line string")
    got = transforms.flat_map_split(lines, "line", ",", keep=["line_no"])
    assert rows(got, "line_no", "pos", "piece") == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, ""),
                                                    (4, 0, ""), (4, 1, "x"), (4, 2, " y")]


def cep(spark):
    """Ten made-up readings with two equal times, so seq breaks the tie."""
    data = [("sensor_1", 1, 10.0), ("sensor_2", 2, 20.0), ("sensor_1", 3, 10.0), ("sensor_2", 4, 40.0),
            ("sensor_1", 6, 10.0), ("sensor_2", 6, 20.0), ("sensor_1", 8, 10.0), ("sensor_3", 9, 50.0),
            ("sensor_3", 10, 50.0), ("sensor_3", 11, 50.0)]
    return readings(spark, [(i, t, v, n + 1) for n, (i, t, v) in enumerate(data)])


def is_a():
    return F.col("id") == "sensor_1"


def is_b():
    return F.col("id") == "sensor_2"


def test_top_keys_of_windows_match_counting(spark, monkeypatch):
    from tidepool.operators import topn

    monkeypatch.setattr(topn, "KEYS_AT_ONCE", 2)
    rows = [(None if i % 7 == 0 else f"k{i * i % 5}", i % 2, 3 * i - 40) for i in range(60)] + [("k1", 1, 10_000)]
    got = topn.windowed_top_n(spark.createDataFrame(rows, "a string, b long, ts long"), ["a", "b"], "ts", 25, 10, 2, "n").collect()
    expected = []
    for start in range(-70, 10_010, 10):
        counts = Counter((a, b) for a, b, ts in rows if start <= ts < start + 25)
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0] is not None, kv[0][0] or "", kv[0][1]))[:2]
        expected += [(start + 25, rank, a, b, n) for rank, ((a, b), n) in enumerate(best, 1)]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
