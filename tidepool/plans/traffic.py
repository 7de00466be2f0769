"""Shop traffic: page views, unique visitors, hot items, pages and ads, per-channel and per-geo counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import aggregates, topn, udfs, windows
from tidepool.sources.tables import read_table, write_table
from tidepool.sources.text import parse_access_log

HOUR = 3600


def _page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior").where(F.col("behavior") == F.lit("pv"))


def filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page-view rows of the behaviour log, all columns unchanged."""
    return _page_views(spark, base_dir)


FILTER_ROWS_SQL = "SELECT * FROM user_behavior WHERE behavior = 'pv'"


def hot_items(spark: SparkSession, base_dir: str, size: int = HOUR, slide: int = 300, n: int = 3, out: str | None = None) -> DataFrame:
    """Three most viewed items per 1-hour window sliding by 5 minutes, written as a ranking table."""
    return write_table(topn.windowed_top_n(_page_views(spark, base_dir), ["item_id"], "ts", size, slide, n, "pv"), "hot_items", out)


HOT_ITEMS_SQL = """
WITH w AS (
  SELECT item_id, unnest(generate_series(((ts - 3600) // 300 + 1) * 300, (ts // 300) * 300, 300)) AS ws
  FROM user_behavior WHERE behavior = 'pv'),
c AS (SELECT ws + 3600 AS window_end, item_id, count(*) AS pv FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY pv DESC, item_id) AS rank FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, pv FROM r WHERE rank <= 3
"""


def hot_pages(spark: SparkSession, base_dir: str, size: int = 600, slide: int = 5, n: int = 3, out: str | None = None) -> DataFrame:
    """Three most requested URLs per 10-minute window sliding by 5 seconds, from raw access lines."""
    access, _ = parse_access_log(read_table(spark, base_dir, "access_log"))
    return write_table(topn.windowed_top_n(access, ["url"], "event_time", size, slide, n, "hits"), "hot_pages", out)


VALID_ACCESS_SQL = """
SELECT line_no, f[1] AS ip, CASE WHEN f[2] <> '-' THEN f[2] END AS user_id,
       epoch(strptime(f[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT AS event_time, f[6] AS method, f[7] AS url
FROM (SELECT line_no, string_split(line, ' ') AS f FROM access_log)
WHERE len(f) = 7 AND f[1] <> '' AND f[6] <> '' AND f[7] <> ''
  AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
"""

ACCESS_LOG_QUARANTINE_SQL = """
SELECT line_no, line, reason FROM (
  SELECT line_no, line,
         CASE WHEN len(f) <> 7 THEN 'field_count' WHEN f[1] = '' OR f[6] = '' OR f[7] = '' THEN 'empty_field'
              WHEN NOT regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   OR try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NULL THEN 'bad_time' END AS reason
  FROM (SELECT line_no, line, string_split(line, ' ') AS f FROM access_log))
WHERE reason IS NOT NULL
"""

HOT_PAGES_SQL = f"""
WITH a AS ({VALID_ACCESS_SQL}),
w AS (SELECT url, unnest(generate_series(((event_time - 600) // 5 + 1) * 5, (event_time // 5) * 5, 5)) AS ws FROM a),
c AS (SELECT ws + 600 AS window_end, url, count(*) AS hits FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, url) AS rank FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, hits FROM r WHERE rank <= 3
"""


def hot_ads(spark: SparkSession, base_dir: str, size: int = HOUR, slide: int = 300, n: int = 3, out: str | None = None) -> DataFrame:
    """Three most clicked (province, ad) pairs per 1-hour window sliding by 5 minutes, over all provinces."""
    clicks = read_table(spark, base_dir, "ad_click_log")
    return write_table(topn.windowed_top_n(clicks, ["province", "ad_id"], "ts", size, slide, n, "clicks"), "hot_ads", out)


HOT_ADS_SQL = """
WITH w AS (
  SELECT province, ad_id, unnest(generate_series(((ts - 3600) // 300 + 1) * 300, (ts // 300) * 300, 300)) AS ws
  FROM ad_click_log),
c AS (SELECT ws + 3600 AS window_end, province, ad_id, count(*) AS clicks FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end
        ORDER BY clicks DESC, province ASC NULLS FIRST, ad_id) AS rank FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, province, ad_id, clicks FROM r WHERE rank <= 3
"""


def hourly_pv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per event-time hour."""
    return windows.tumbling_counts(_page_views(spark, base_dir), [], "ts", HOUR, out="pv")


HOURLY_PV_SQL = """
SELECT (ts // 3600) * 3600 AS window_start, (ts // 3600) * 3600 + 3600 AS window_end, count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""


def hourly_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct visitors per event-time hour."""
    return windows.tumbling_distinct(_page_views(spark, base_dir), "ts", "user_id", HOUR)


HOURLY_UV_SQL = """
SELECT (ts // 3600) * 3600 AS window_start, (ts // 3600) * 3600 + 3600 AS window_end, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""


def hourly_uv_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct visitors per hour estimated with HyperLogLog++ (relative standard error ``rsd``)."""
    return windows.tumbling_distinct_estimate(_page_views(spark, base_dir), "ts", "user_id", HOUR, rsd=rsd)


def running_pv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of page views in arrival order, one row per page view."""
    return aggregates.running_count(_page_views(spark, base_dir).select("seq"), "seq", "pv_count")


RUNNING_PV_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS pv_count FROM user_behavior WHERE behavior = 'pv'
"""


def running_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of distinct visitors in arrival order, emitted on every page view."""
    return aggregates.running_distinct(_page_views(spark, base_dir).select("seq", "user_id"), "seq", "user_id")


RUNNING_UV_SQL = """
WITH pv AS (SELECT seq, user_id FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT user_id, min(seq) AS first_seq FROM pv GROUP BY 1),
s AS (SELECT DISTINCT pv.seq, CASE WHEN pv.seq = f.first_seq THEN 1 ELSE 0 END AS is_first
      FROM pv JOIN f USING (user_id)),
u AS (SELECT seq, sum(is_first) OVER (ORDER BY seq) AS uv_count FROM s)
SELECT pv.seq, pv.user_id, CAST(u.uv_count AS BIGINT) AS uv_count FROM pv JOIN u USING (seq)
"""


def app_downloads_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """App downloads per marketing channel (null channel is its own group)."""
    events = read_table(spark, base_dir, "app_marketing")
    return aggregates.count_by(events, ["channel"], "downloads", where=F.col("behavior") == F.lit("DOWNLOAD"))


APP_DOWNLOADS_BY_CHANNEL_SQL = """
SELECT channel, count(*) AS downloads FROM app_marketing WHERE behavior = 'DOWNLOAD' GROUP BY channel
"""


def ad_clicks_by_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad clicks per (province, city, ad_id), values as stored."""
    return aggregates.count_by(read_table(spark, base_dir, "ad_click_log"), ["province", "city", "ad_id"], "clicks")


AD_CLICKS_BY_GEO_SQL = """
SELECT province, city, ad_id, count(*) AS clicks FROM ad_click_log GROUP BY province, city, ad_id
"""


def udaf_aggregate(spark: SparkSession, base_dir: str, size: int = HOUR, slide: int = 300) -> DataFrame:
    """Page views per item and sliding window, counted by a user-defined incremental aggregate."""
    pv = _page_views(spark, base_dir).select("item_id", "ts")
    return udfs.user_aggregate_sliding(pv, ["item_id"], "ts", size, slide, udfs.CountAggregate(), "pv")


UDAF_AGGREGATE_SQL = """
WITH w AS (
  SELECT item_id, unnest(generate_series(((ts - 3600) // 300 + 1) * 300, (ts // 300) * 300, 300)) AS ws
  FROM user_behavior WHERE behavior = 'pv')
SELECT item_id, ws + 3600 AS window_end, count(*) AS pv FROM w GROUP BY ALL
"""
