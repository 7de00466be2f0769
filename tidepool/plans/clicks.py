"""Ad-click capping and login alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import alerts
from tidepool.sources.tables import read_table, write_outputs, write_table


def click_cap_blacklist(spark: SparkSession, base_dir: str, cap: int = alerts.CLICK_CAP, out: str | None = None) -> DataFrame:
    """Every click numbered per user, ad and UTC day with its action: pass, alarm or drop.

    Each action has its own output: jobs that go on with the clicks read ``action=pass``, the blacklist is ``action=alarm``.
    """
    return write_outputs(alerts.click_cap(read_table(spark, base_dir, "ad_click_log"), cap=cap), "action", "capped_clicks", out)


CLICK_CAP_BLACKLIST_SQL = """
WITH n AS (SELECT user_id, ad_id, (ts // 86400) * 86400 AS day_start, seq,
                  row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY seq) AS n
           FROM ad_click_log)
SELECT user_id, ad_id, day_start, n, seq,
       CASE WHEN n <= 100 THEN 'pass' WHEN n = 101 THEN 'alarm' ELSE 'drop' END AS action
FROM n
"""


def capped_click_windows(spark: SparkSession, base_dir: str, cap: int = alerts.CLICK_CAP, blacklist: str | None = None) -> DataFrame:
    """Each user's passed clicks per ad in 1-hour windows sliding by 5 minutes; alarms go to the table ``blacklist``."""
    counted = alerts.counted_clicks(read_table(spark, base_dir, "ad_click_log"), cap=cap)
    counted = write_table(counted.where("passed > 0 or alarm"), "counted_clicks")
    write_table(counted.where("alarm").select("user_id", "ad_id", "day_start", "seq"), "blacklist", blacklist)
    return alerts.capped_click_windows(counted)


CAPPED_CLICK_WINDOWS_SQL = """
WITH n AS (SELECT user_id, ad_id, ts,
                  row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY seq) AS n
           FROM ad_click_log),
w AS (SELECT user_id, ad_id, unnest(generate_series(((ts - 3600) // 300 + 1) * 300, (ts // 300) * 300, 300)) AS ws
      FROM n WHERE n <= 100)
SELECT user_id, ad_id, ws + 3600 AS window_end, count(*) AS clicks FROM w GROUP BY ALL
"""


def login_fail_alert(spark: SparkSession, base_dir: str, within: int = 2) -> DataFrame:
    """Alerts when a user's failure comes within 2 s of that user's previous failure."""
    return alerts.login_fail_alert(read_table(spark, base_dir, "login_log"), within=within)


LOGIN_FAIL_ALERT_SQL = """
WITH f AS (SELECT user_id, seq, ts,
                  lag(seq) OVER (PARTITION BY user_id ORDER BY seq) AS prev_seq,
                  lag(ts) OVER (PARTITION BY user_id ORDER BY seq) AS prev_ts
           FROM login_log WHERE event_type = 'fail')
SELECT user_id, prev_seq, prev_ts, seq, ts FROM f WHERE prev_seq IS NOT NULL AND abs(ts - prev_ts) <= 2
"""


def consecutive_login_failures(spark: SparkSession, base_dir: str, within: int = 2) -> DataFrame:
    """Two failures in a row for one user, less than 2 s apart, with no attempt between."""
    return alerts.consecutive_failures(read_table(spark, base_dir, "login_log"), within=within)


CONSECUTIVE_LOGIN_FAILURES_SQL = """
WITH o AS (SELECT user_id, seq, ts, event_type,
                  lag(seq) OVER w AS p_seq, lag(ts) OVER w AS p_ts, lag(event_type) OVER w AS p_type
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, p_seq AS first_seq, p_ts AS first_ts, seq AS second_seq, ts AS second_ts
FROM o WHERE event_type = 'fail' AND p_type = 'fail' AND ts - p_ts < 2
"""
