"""Property tests: bucketed scans, patterns and the alarm against row-by-row Python models.

Inputs are random, made up by Hypothesis; buckets are forced small so carries across buckets are exercised.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators import alerts, windows
from tidepool.operators.scan import Buckets, Prefix, collapse_copies, expand_copies, explode_range, prefix_scan

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

events = st.lists(
    st.tuples(st.sampled_from(["sensor_1", "sensor_2", "sensor_3"]), st.integers(0, 30),
              st.one_of(st.none(), st.sampled_from([0.0, 5.0, 10.0, 30.5, 40.0, 60.0]))),
    min_size=1, max_size=40)


def with_copies(rows):
    """seq by position; every fourth row is delivered twice (same seq, same values)."""
    out = []
    for i, (k, t, v) in enumerate(rows):
        out.append((k, t, v, i))
        if i % 4 == 3:
            out.append((k, t, v, i))
    return out


def sliding_model(data, size, slide):
    """(id, window_start, count) for every window [s, s + size), s a multiple of slide, holding a row."""
    counts = defaultdict(int)
    for k, t, _v, _seq in data:
        first = ((t - size) // slide + 1) * slide
        for s in range(first, t - t % slide + 1, slide):
            counts[(k, s)] += 1
    return sorted((k, s, c) for (k, s), c in counts.items())


def frame(spark, data):
    return spark.createDataFrame(data, "id string, ts bigint, vc double, seq bigint")


@SETTINGS
@given(events)
def test_prefix_scan_matches_model(spark, rows):
    data = with_copies(rows)
    df = frame(spark, data)
    buckets = Buckets("seq", 0, 3, 20)
    scanned = prefix_scan(collapse_copies(df), ["id"], ["seq"],
                          [Prefix("mx", "max", F.col("vc")), Prefix("before", "sum", F.col("_copies"), inclusive=False),
                           Prefix("prev", "last", F.col("ts"), inclusive=False),
                           Prefix("nxt", "next", F.col("ts"), inclusive=False)], buckets=buckets)
    got = sorted((r["id"], r["seq"], r["mx"], r["before"], r["prev"], r["nxt"])
                 for r in expand_copies(scanned).collect())
    want = []
    for k in {d[0] for d in data}:
        mine = sorted((d for d in data if d[0] == k), key=lambda d: d[3])
        distinct = sorted({d[3]: d for d in mine}.values(), key=lambda d: d[3])
        for d in mine:
            upto = [x[2] for x in mine if x[3] <= d[3] and x[2] is not None]
            before = sum(1 for x in mine if x[3] < d[3])
            earlier = [x for x in distinct if x[3] < d[3]]
            later = [x for x in distinct if x[3] > d[3]]
            want.append((k, d[3], max(upto) if upto else None, before or None, earlier[-1][1] if earlier else None,
                         later[0][1] if later else None))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.integers(0, 300), min_size=1, max_size=8))
def test_explode_range_in_chunks(spark, sizes):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "k int, n int")
    out = explode_range(df, F.lit(1), F.col("n"), "v", chunk=7, spread=["k"])
    got = sorted((r["k"], r["v"]) for r in out.collect())
    assert got == sorted((i, v) for i, n in enumerate(sizes) for v in range(1, n + 1))


def ordered(data):
    return sorted(data, key=lambda d: (d[1], d[3]))


def alarm_model(data, delay=5):
    by = defaultdict(list)
    for k, t, v, s in data:
        if v is not None:
            by[k].append((t, s, v))
    out = []
    for k, rs in by.items():
        last, dl = 0.0, None
        for t, s, v in sorted(rs):
            if dl is not None and dl < t:
                out.append((k, dl))
                dl = None
            if v >= last:
                dl = t + delay if dl is None else dl
            else:
                dl = None
            last = v
        if dl is not None:
            out.append((k, dl))
    return sorted(out)


@SETTINGS
@given(events)
def test_rising_level_alarm_matches_model(spark, rows):
    data = with_copies(rows)
    got = sorted((r["id"], r["alarm_ts"]) for r in alerts.rising_level_alarm(frame(spark, data)).collect())
    assert got == alarm_model(data)


@SETTINGS
@given(events)
def test_rising_level_alarm_across_small_blocks(spark, rows):
    data = with_copies(rows)
    got = sorted((r["id"], r["alarm_ts"]) for r in
                 alerts.rising_level_alarm(frame(spark, data), block_seconds=3).collect())
    assert got == alarm_model(data)


@SETTINGS
@given(events, st.sampled_from([(40, 1), (100, 3), (99, 2), (12, 4)]), st.sampled_from([1, 2, 1 << 16]))
def test_sliding_counts_match_model(spark, rows, shape, per_bucket):
    size, slide = shape
    data = with_copies(rows)
    got = sorted((r["id"], r["window_start"], r["cnt"]) for r in
                 windows.sliding_counts(frame(spark, data), ["id"], "ts", size, slide,
                                        panes_per_bucket=per_bucket).collect())
    assert got == sliding_model(data, size, slide)
