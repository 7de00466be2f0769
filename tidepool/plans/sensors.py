"""Water-level sensor jobs: projections and routing, rolling values, windows, timers, keyed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import tumble_start
from tidepool.operators import aggregates, alerts, transforms, udfs, windows
from tidepool.operators.scan import Prefix, explode_range, prefix_scan
from tidepool.sources.tables import read_table, write_outputs

HOUR = 3600

SENSOR_LABEL_SQL = "CASE WHEN vc >= 40 THEN 'alarm' WHEN vc >= 30 THEN 'warn' ELSE 'normal' END"


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def map_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading mapped to its id and level (with seq to identify it)."""
    return transforms.map_project(_readings(spark, base_dir), ["seq", "id", "vc"])


MAP_PROJECT_SQL = "SELECT seq, id, vc FROM sensor_readings"


def key_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings hash-partitioned on id; rows unchanged."""
    return transforms.key_by(_readings(spark, base_dir).select("seq", "id", "ts", "vc"), ["id"])


KEY_BY_SQL = "SELECT seq, id, ts, vc FROM sensor_readings"


def shuffle_rows(spark: SparkSession, base_dir: str, num_partitions: int | None = None) -> DataFrame:
    """Readings spread evenly over partitions; rows unchanged."""
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return transforms.shuffle_rows(_readings(spark, base_dir).select("seq", "id", "ts", "vc"), n)


SHUFFLE_ROWS_SQL = KEY_BY_SQL


def table_filter_select(spark: SparkSession, base_dir: str, sensor: str = "sensor_2") -> DataFrame:
    """Readings of one sensor as an append-only table of id, level and time."""
    df = _readings(spark, base_dir)
    return df.where(F.col("id") == F.lit(sensor)).select("id", "vc", "ts")


TABLE_FILTER_SELECT_SQL = "SELECT id, vc, ts FROM sensor_readings WHERE id = 'sensor_2'"


def sensor_level_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading labelled ``alarm``, ``warn`` or ``normal``; select a label for its stream."""
    df = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return transforms.split_by_label(df, transforms.level_label(F.col("vc")))


SENSOR_LEVEL_SPLIT_SQL = f"SELECT seq, id, ts, vc, {SENSOR_LABEL_SQL} AS label FROM sensor_readings"


def union_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """The normal and the warn streams merged back into one, duplicates kept."""
    labelled = sensor_level_split(spark, base_dir)
    return transforms.union_streams(transforms.select_label(labelled, "normal"),
                                    transforms.select_label(labelled, "warn"))


UNION_STREAMS_SQL = f"""
SELECT * FROM ({SENSOR_LEVEL_SPLIT_SQL}) WHERE label IN ('normal', 'warn')
"""


def connect_co_map(spark: SparkSession, base_dir: str, numbers: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Normal readings (mapped to their id) connected with a list of numbers (mapped to n + 1)."""
    labelled = sensor_level_split(spark, base_dir)
    normal = transforms.select_label(labelled, "normal")
    nums = spark.createDataFrame([(n,) for n in numbers], "n INT")
    return transforms.connect_co_map(normal, nums, lambda d: F.col("id"), lambda d: F.col("n") + 1)


CONNECT_CO_MAP_SQL = """
SELECT 'sensor' AS side, id AS value FROM sensor_readings WHERE vc < 30 OR vc IS NULL
UNION ALL
SELECT 'number' AS side, CAST(n + 1 AS VARCHAR) AS value FROM (VALUES (1), (2)) AS t(n)
"""


def threshold_side_output(spark: SparkSession, base_dir: str, level: float = 5.0, out: str | None = None) -> DataFrame:
    """Every reading to the output ``main``; readings above ``level`` also to the side output ``high_level``."""
    df = _readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return write_outputs(transforms.with_side_output(df, F.col("vc") > F.lit(level), "high_level"), "channel", "levels", out)


THRESHOLD_SIDE_OUTPUT_SQL = """
SELECT seq, id, ts, vc, 'main' AS channel FROM sensor_readings
UNION ALL
SELECT seq, id, ts, vc, 'high_level' AS channel FROM sensor_readings WHERE vc > 5
"""


def running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's highest level so far, on every reading."""
    out = aggregates.running_max(_readings(spark, base_dir), "id", "seq", "vc")
    return out.withColumn("one", F.lit(1))


RUNNING_MAX_SQL = """
SELECT seq, id, max(vc) OVER (PARTITION BY id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_vc,
       1 AS one
FROM sensor_readings
"""


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's running total of level, on every reading."""
    return aggregates.running_sum(_readings(spark, base_dir), "id", "seq", "vc")


RUNNING_REDUCE_SQL = """
SELECT seq, id, sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_vc
FROM sensor_readings
"""


def retract_group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog of the per-sensor row count: adds and retractions."""
    return aggregates.retract_changelog(_readings(spark, base_dir), "id")


RETRACT_GROUP_COUNT_SQL = """
WITH n AS (SELECT id, count(*) AS n FROM sensor_readings GROUP BY id)
SELECT id, true AS is_add, unnest(range(1, n + 1)) AS cnt FROM n
UNION ALL
SELECT id, false AS is_add, unnest(range(1, n)) AS cnt FROM n
"""


def sql_group_count(spark: SparkSession, base_dir: str, view: str = "sensor_counts") -> DataFrame:
    """A per-sensor count registered as a temporary view and queried with SQL."""
    counts = aggregates.count_by(_readings(spark, base_dir), ["id"], "ct")
    return transforms.sql_over_view(spark, counts, view, f"SELECT * FROM {view}")


SQL_GROUP_COUNT_SQL = "SELECT id, count(*) AS ct FROM sensor_readings GROUP BY id"


def tumbling_window(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Readings per sensor in 5-second tumbling event-time windows."""
    return windows.tumbling_counts(_readings(spark, base_dir), ["id"], "ts", size)


TUMBLING_WINDOW_SQL = """
SELECT id, (ts // 5) * 5 AS window_start, (ts // 5) * 5 + 5 AS window_end, count(*) AS cnt
FROM sensor_readings GROUP BY ALL
"""


def sliding_window(spark: SparkSession, base_dir: str, size: int = 10, slide: int = 3) -> DataFrame:
    """Readings per sensor in 10-second event-time windows sliding by 3 seconds."""
    return windows.sliding_counts(_readings(spark, base_dir), ["id"], "ts", size, slide)


SLIDING_WINDOW_SQL = """
WITH w AS (SELECT id, unnest(generate_series(((ts - 10) // 3 + 1) * 3, (ts // 3) * 3, 3)) AS ws FROM sensor_readings)
SELECT id, ws AS window_start, ws + 10 AS window_end, count(*) AS cnt FROM w GROUP BY ALL
"""


def session_window(spark: SparkSession, base_dir: str, gap: int = 3) -> DataFrame:
    """Event-time sessions per sensor; readings at most 3 s apart share a session."""
    return windows.session_windows(_readings(spark, base_dir), ["id"], "ts", gap)


SESSION_WINDOW_SQL = """
WITH t AS (SELECT id, ts, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS prev FROM sensor_readings),
g AS (SELECT id, ts, sum(CASE WHEN prev IS NULL OR ts - prev > 3 THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM t)
SELECT id, min(ts) AS session_start, max(ts) + 3 AS session_end, count(*) AS cnt FROM g GROUP BY id, sid
"""


def count_window(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """A count fired at every fifth reading of a sensor, in arrival order."""
    return windows.count_windows(_readings(spark, base_dir), ["id"], "seq", size)


COUNT_WINDOW_SQL = """
WITH r AS (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings)
SELECT id, n // 5 AS window_no, seq AS last_seq, CAST(5 AS BIGINT) AS cnt FROM r WHERE n % 5 = 0
"""


def sliding_count_window(spark: SparkSession, base_dir: str, size: int = 3, slide: int = 2) -> DataFrame:
    """At every second reading of a sensor, the count of its last three readings or fewer."""
    return windows.sliding_count_windows(_readings(spark, base_dir), ["id"], "seq", size, slide)


SLIDING_COUNT_WINDOW_SQL = """
WITH r AS (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings)
SELECT id, n, seq AS last_seq, CAST(least(n, 3) AS BIGINT) AS cnt FROM r WHERE n % 2 = 0
"""


def window_aggregate(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Count and level sum per sensor over 5-second windows sliding by 2 seconds, keyed by window end."""
    out = windows.sliding_aggregate(
        _readings(spark, base_dir), ["id"], "ts", size, slide,
        {"cnt": F.count(F.lit(1)), "sum_vc": F.sum("vc")},
    )
    return out.select("id", "window_end", "cnt", "sum_vc")


WINDOW_AGGREGATE_SQL = """
WITH w AS (SELECT id, vc, unnest(generate_series(((ts - 5) // 2 + 1) * 2, (ts // 2) * 2, 2)) AS ws FROM sensor_readings)
SELECT id, ws + 5 AS window_end, count(*) AS cnt, sum(vc) AS sum_vc FROM w GROUP BY id, ws
"""


def window_process(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """All readings of each sensor's 5-second window at once: bounds, size and sorted levels."""
    return windows.window_process(_readings(spark, base_dir), ["id"], "ts", "vc", size)


WINDOW_PROCESS_SQL = """
SELECT id, (ts // 5) * 5 AS window_start, (ts // 5) * 5 + 5 AS window_end, count(*) AS size,
       coalesce(list_sort(list(vc) FILTER (WHERE vc IS NOT NULL)), []) AS levels
FROM sensor_readings GROUP BY ALL
"""


def first_event_timer(spark: SparkSession, base_dir: str, delay: int = 1) -> DataFrame:
    """One follow-up per sensor, due ``delay`` seconds of event time after its first reading."""
    return alerts.first_event_timer(_readings(spark, base_dir), "id", "seq", "ts", delay)


FIRST_EVENT_TIMER_SQL = """
SELECT id, min(seq) AS first_seq, arg_min(ts, seq) AS first_ts, arg_min(ts, seq) + 1 AS timer_ts
FROM sensor_readings GROUP BY id
"""


def keyed_state_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: last level, last five levels oldest first, and readings per level label."""
    return alerts.keyed_state_summary(_readings(spark, base_dir))


KEYED_STATE_SUMMARY_SQL = f"""
WITH r AS (SELECT id, seq, vc, {SENSOR_LABEL_SQL} AS label,
                  row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
           FROM sensor_readings WHERE vc IS NOT NULL),
t AS (SELECT id, max(vc) FILTER (WHERE rn = 1) AS last_vc,
             list(vc ORDER BY seq, rn DESC) FILTER (WHERE rn <= 5) AS last_levels FROM r GROUP BY id),
l AS (SELECT id, label, count(*) AS c FROM r GROUP BY id, label),
m AS (SELECT id, map_from_entries(list(struct_pack(k := label, v := c) ORDER BY label)) AS label_counts
      FROM l GROUP BY id)
SELECT t.id, last_vc, last_levels, label_counts FROM t JOIN m USING (id)
"""


def rising_level_alarm(spark: SparkSession, base_dir: str, delay: int = 5) -> DataFrame:
    """Alarms when a sensor's level has not dropped for 5 seconds after it last rose or held."""
    return alerts.rising_level_alarm(_readings(spark, base_dir), delay=delay)


def udf_keyed_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user function per sensor key that emits (key, seq, id, level) for each reading."""
    df = _readings(spark, base_dir).select("id", "seq", "vc")
    return udfs.keyed_process(df, "id", "seq", udfs.emit_key_and_reading, "key string, seq bigint, id string, vc double")


UDF_KEYED_PROCESS_SQL = "SELECT id AS key, seq, id, vc FROM sensor_readings"


def udf_keyed_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user's function called once per sensor over all its readings: how many, and the longest rise."""
    return udfs.keyed_group(read_table(spark, base_dir, "sensor_readings"), "id", "seq", udfs.longest_rise, "id string, readings bigint, longest_rise bigint")


UDF_KEYED_GROUP_SQL = """
WITH r AS (SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings),
s AS (SELECT id, n, CASE WHEN vc > lag(vc) OVER (PARTITION BY id ORDER BY n) THEN 0 ELSE 1 END AS starts FROM r WHERE vc IS NOT NULL),
g AS (SELECT id, sum(starts) OVER (PARTITION BY id ORDER BY n ROWS UNBOUNDED PRECEDING) AS run FROM s),
l AS (SELECT id, max(size) AS longest FROM (SELECT id, run, count(*) AS size FROM g GROUP BY ALL) GROUP BY id)
SELECT r.id, count(*) AS readings, coalesce(any_value(longest), 0) AS longest_rise FROM r LEFT JOIN l USING (id) GROUP BY r.id
"""


def arrival_tumbling_window(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """Readings per sensor in 5-second windows of the clock at their arrival, in epoch milliseconds."""
    return windows.tumbling_counts(read_table(spark, base_dir, "sensor_feed"), ["id"], "arrival_ms", size_ms)


def arrival_sliding_window(spark: SparkSession, base_dir: str, size_ms: int = 5000, slide_ms: int = 1000) -> DataFrame:
    """Readings per sensor in 5-second windows of arrival that start every second."""
    return windows.sliding_counts(read_table(spark, base_dir, "sensor_feed"), ["id"], "arrival_ms", size_ms, slide_ms)


def arrival_session_window(spark: SparkSession, base_dir: str, gap_ms: int = 3000) -> DataFrame:
    """Sessions of a sensor's readings that arrive at most 3 seconds after each other."""
    return windows.session_windows(read_table(spark, base_dir, "sensor_feed"), ["id"], "arrival_ms", gap_ms)


def arrival_timer(spark: SparkSession, base_dir: str, delay_ms: int = 5000) -> DataFrame:
    """A timer 5 seconds after the arrival of each reading, one per sensor and instant."""
    return alerts.arrival_timer(read_table(spark, base_dir, "sensor_feed"), "id", "arrival_ms", delay_ms)


ARRIVAL_TUMBLING_WINDOW_SQL = """
SELECT id, (arrival_ms // 5000) * 5000 AS window_start, (arrival_ms // 5000) * 5000 + 5000 AS window_end, count(*) AS cnt FROM sensor_feed GROUP BY ALL
"""

ARRIVAL_SLIDING_WINDOW_SQL = """
WITH w AS (SELECT id, unnest(generate_series((arrival_ms // 1000 - 4) * 1000, (arrival_ms // 1000) * 1000, 1000)) AS ws FROM sensor_feed)
SELECT id, ws AS window_start, ws + 5000 AS window_end, count(*) AS cnt FROM w GROUP BY ALL
"""

ARRIVAL_SESSION_WINDOW_SQL = """
WITH t AS (SELECT id, arrival_ms AS t, lag(arrival_ms) OVER (PARTITION BY id ORDER BY arrival_ms) AS prev FROM sensor_feed),
g AS (SELECT id, t, sum(CASE WHEN prev IS NULL OR t - prev > 3000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM t)
SELECT id, min(t) AS session_start, max(t) + 3000 AS session_end, count(*) AS cnt FROM g GROUP BY id, sid
"""

ARRIVAL_TIMER_SQL = "SELECT DISTINCT id, arrival_ms + 5000 AS timer_ts FROM sensor_feed"


def sensor_level_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's level by hour, averaged by how long each reading held until the next one.

    The next reading is found across the time buckets that a busy sensor is spread over.
    """
    known = _readings(spark, base_dir).where("vc is not null and abs(vc) < double('infinity')")
    levels = known.groupBy("id", "ts").agg(F.max_by("vc", "seq").alias("vc"))
    held = prefix_scan(levels, ["id"], ["ts"], [Prefix("until", "next", F.col("ts"), inclusive=False)], width_source=known.select("ts"))
    start, end = tumble_start(F.col("ts"), HOUR), tumble_start(F.col("until") - 1, HOUR)
    hours = explode_range(held.where("until is not null"), start / HOUR, end / HOUR, "hour").withColumn("hour_start", F.col("hour") * HOUR)
    seconds = F.least("until", F.col("hour_start") + HOUR) - F.greatest("ts", "hour_start")
    return hours.withColumn("seconds", seconds).groupBy("id", "hour_start").agg(
        F.sum("seconds").alias("seconds"), (F.sum(F.col("vc") * F.col("seconds")) / F.sum("seconds")).alias("mean_level"),
        F.min("vc").alias("min_level"), F.max("vc").alias("max_level"))


SENSOR_LEVEL_HOURLY_SQL = """
WITH l AS (SELECT id, ts, arg_max(vc, seq) AS vc FROM sensor_readings WHERE vc IS NOT NULL AND isfinite(vc) GROUP BY id, ts),
h AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS until FROM l),
x AS (SELECT *, unnest(generate_series(ts // 3600 * 3600, (until - 1) // 3600 * 3600, 3600)) AS hour_start FROM h WHERE until IS NOT NULL),
s AS (SELECT *, least(until, hour_start + 3600) - greatest(ts, hour_start) AS seconds FROM x)
SELECT id, hour_start, CAST(sum(seconds) AS BIGINT) AS seconds, sum(vc * seconds) / sum(seconds) AS mean_level, min(vc) AS min_level, max(vc) AS max_level
FROM s GROUP BY id, hour_start
"""
