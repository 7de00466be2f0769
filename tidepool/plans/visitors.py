"""Shop visitors across tables: visits, funnels, retention, profiles, and what their ads and purchases have in common.

Rows that were delivered twice carry the same ``seq`` and count once. Event time decides, whatever the order
of arrival. Jobs that keep a table write it to ``out`` (a new folder of the shared one by default) and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import DAY
from tidepool.operators.scan import ROWS_PER_BUCKET, Prefix, plan_buckets, prefix_scan
from tidepool.sources.tables import read_table, write_table

#: A user with more rows has them spread over tasks.
BUSY_ROWS = ROWS_PER_BUCKET


def ad_purchase_attribution(spark: SparkSession, base_dir: str, within: int = DAY, out: str | None = None) -> DataFrame:
    """Each purchase with the ad that its buyer clicked last in the ``within`` seconds before, or nulls.

    Purchases and clicks lie on one time line per user, cut into buckets of time, and the last click is
    carried from bucket to bucket: a user with very many rows is spread over tasks.
    """
    buys = read_table(spark, base_dir, "user_behavior").where(F.col("behavior") == "buy")
    clicks = read_table(spark, base_dir, "ad_click_log")
    buckets = plan_buckets(buys.select("ts").union(clicks.select("ts")), "ts")
    buys, clicks = buys.dropDuplicates(["seq"]), clicks.dropDuplicates(["seq"])
    click = F.struct("ts", "seq", "ad_id")
    line = clicks.select("user_id", "ts", F.lit(0).alias("is_buy"), "seq", F.lit(None).cast("bigint").alias("item_id"), click.alias("click")).union(
        buys.select("user_id", "ts", F.lit(1), "seq", "item_id", F.lit(None).cast("struct<ts:bigint,seq:bigint,ad_id:bigint>"))
    )
    # A click in the second of the purchase comes before it.
    seen = prefix_scan(line, ["user_id"], ["ts", "is_buy", "seq"], [Prefix("latest", "max", F.col("click"))], buckets).where("is_buy = 1")
    recent = F.col("ts") - F.col("latest.ts") <= within
    return write_table(
        seen.select(
            "seq", "user_id", "item_id", F.col("ts").alias("buy_ts"),
            F.when(recent, F.col("latest.ad_id")).alias("ad_id"), F.when(recent, F.col("latest.ts")).alias("click_ts"),
        ), "ad_purchase_attribution", out)


AD_PURCHASE_ATTRIBUTION_SQL = """
WITH buys AS (SELECT DISTINCT seq, user_id, item_id, ts FROM user_behavior WHERE behavior = 'buy'),
clicks AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_click_log),
pairs AS (
  SELECT b.seq, b.user_id, b.item_id, b.ts AS buy_ts, c.ad_id, c.ts AS click_ts,
         row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC NULLS LAST, c.seq DESC) AS n
  FROM buys b LEFT JOIN clicks c ON b.user_id = c.user_id AND c.ts BETWEEN b.ts - 86400 AND b.ts)
SELECT seq, user_id, item_id, buy_ts, ad_id, click_ts FROM pairs WHERE n = 1
"""


def visitor_sessions(spark: SparkSession, base_dir: str, gap: int = 1800, out: str | None = None) -> DataFrame:
    """The visits of each user, ended by more than ``gap`` seconds without activity.

    A user's rows are shuffled once, to the task that finds and sums up the visits. Only the rows of users with more
    than ``BUSY_ROWS`` are spread over time buckets, with two running values per user that cross them.
    """
    log = read_table(spark, base_dir, "user_behavior")
    # At most one user in ``BUSY_ROWS`` rows.
    busy = [r["user_id"] for r in log.groupBy("user_id").count().where(F.col("count") > BUSY_ROWS).collect() if r["user_id"] is not None]
    behavior = F.col("behavior")
    rows = log.select("user_id", "item_id", "ts", "seq", (behavior == "pv").alias("view"), (behavior == "buy").alias("buy")).dropDuplicates(["seq"])
    start = F.when(F.col("before").isNull() | (F.col("ts") - F.col("before") > gap), F.col("ts"))
    order = F.struct("ts", "seq")

    def summed(visits: DataFrame) -> DataFrame:
        return visits.groupBy("user_id", "visit_start").agg(
            F.max("ts").alias("visit_end"), F.count("*").alias("events"), F.count_if("view").alias("views"), F.count_if("buy").alias("buys"),
            F.count_distinct("item_id").alias("items"), F.min_by("item_id", order).alias("entry_item"), F.max_by("item_id", order).alias("exit_item"),
        )

    is_busy = F.coalesce(F.col("user_id").isin(busy), F.lit(False))
    line = Window.partitionBy("user_id").orderBy("ts", "seq")
    before = rows.where(~is_busy).withColumn("before", F.lag("ts").over(line))
    visits = summed(before.withColumn("visit_start", F.max(start).over(line.rowsBetween(Window.unboundedPreceding, 0))))
    if busy:
        buckets = plan_buckets(log.where(is_busy), "ts")
        before = prefix_scan(rows.where(is_busy), ["user_id"], ["ts", "seq"], [Prefix("before", "last", F.col("ts"), inclusive=False)], buckets)
        visits = visits.union(summed(prefix_scan(before, ["user_id"], ["ts", "seq"], [Prefix("visit_start", "max", start)], buckets)))
    return write_table(visits, "visitor_sessions", out)


VISITOR_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM user_behavior),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800 THEN 0 ELSE 1 END AS starts FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM s)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events, count(*) FILTER (behavior = 'pv') AS views,
       count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT item_id) AS items,
       arg_min(item_id, (ts, seq)) AS entry_item, arg_max(item_id, (ts, seq)) AS exit_item
FROM v GROUP BY user_id, visit
"""


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users of each item category viewed, then put something in the cart, then bought.

    Only earliest and latest times per user and category are needed, so rows are combined before each
    shuffle and never sorted. Rows without a category form one of their own.
    """
    rows = read_table(spark, base_dir, "user_behavior").withColumn("who", F.struct("category_id", "user_id"))
    stages = {stage: F.when(F.col("behavior") == stage, F.col("ts")) for stage in ("pv", "cart", "buy")}
    people = rows.groupBy("who").agg(F.min(stages["pv"]).alias("first_view"), F.max(stages["buy"]).alias("last_buy"))
    carts = rows.where(F.col("behavior") == "cart").groupBy("who", "ts").agg(F.lit(1))
    first_carts = carts.join(people, "who").where("ts >= first_view").groupBy("who").agg(F.min("ts").alias("first_cart"))
    staged = people.join(first_carts, "who", "left")
    return staged.groupBy(F.col("who.category_id").alias("category_id")).agg(
        F.count("first_view").alias("viewers"), F.count("first_cart").alias("carters"), F.count_if(F.col("last_buy") >= F.col("first_cart")).alias("buyers")
    )


PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT category_id, user_id, min(ts) FILTER (behavior = 'pv') AS first_view FROM user_behavior GROUP BY ALL),
c AS (SELECT v.category_id, v.user_id, min(u.ts) AS first_cart FROM v JOIN user_behavior u
      ON u.user_id = v.user_id AND u.category_id IS NOT DISTINCT FROM v.category_id AND behavior = 'cart' AND u.ts >= first_view GROUP BY ALL),
b AS (SELECT DISTINCT c.category_id, c.user_id FROM c JOIN user_behavior u
      ON u.user_id = c.user_id AND u.category_id IS NOT DISTINCT FROM c.category_id AND behavior = 'buy' AND u.ts >= first_cart)
SELECT v.category_id, count(first_view) AS viewers,
       (SELECT count(*) FROM c WHERE c.category_id IS NOT DISTINCT FROM v.category_id) AS carters,
       (SELECT count(*) FROM b WHERE b.category_id IS NOT DISTINCT FROM v.category_id) AS buyers
FROM v GROUP BY v.category_id
"""


def user_activity_profile(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """One row per user of the shop, its ads, its logins or its app: what they did, first and last time.

    The four tables are one set of rows; copies go by user, table and ``seq``, and counts are
    combined before they are shuffled by user.
    """
    tables = {
        "user_behavior": {"page_views": F.col("behavior") == "pv", "purchases": F.col("behavior") == "buy"},
        "ad_click_log": {"ad_clicks": F.lit(True)},
        "login_log": {"failed_logins": F.col("event_type") == "fail"},
        "app_marketing": {"downloads": F.col("behavior") == "DOWNLOAD"},
    }
    counts = [name for counted in tables.values() for name in counted]
    rows = None
    for table, counted in tables.items():
        df = read_table(spark, base_dir, table)
        ts = F.floor(F.col("ts_ms") / 1000).cast("bigint") if "ts_ms" in df.columns else F.col("ts")
        flags = [F.coalesce(counted.get(name, F.lit(False)), F.lit(False)).cast("int").alias(name) for name in counts]
        part = df.select("user_id", F.lit(table).alias("source"), "seq", ts.alias("ts"), *flags)
        rows = part if rows is None else rows.union(part)
    once = rows.groupBy("user_id", "source", "seq").agg(F.max("ts").alias("ts"), *(F.max(name).alias(name) for name in counts))
    return write_table(
        once.groupBy("user_id").agg(*(F.sum(name).alias(name) for name in counts), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")),
        "user_activity_profile", out)


USER_ACTIVITY_PROFILE_SQL = """
WITH r AS (
  SELECT DISTINCT user_id, 'shop' AS source, seq, behavior AS what, ts FROM user_behavior UNION ALL
  SELECT DISTINCT user_id, 'ads', seq, 'click', ts FROM ad_click_log UNION ALL
  SELECT DISTINCT user_id, 'login', seq, event_type, ts FROM login_log UNION ALL
  SELECT DISTINCT user_id, 'app', seq, behavior, ts_ms // 1000 FROM app_marketing)
SELECT user_id, count(*) FILTER (source = 'shop' AND what = 'pv') AS page_views, count(*) FILTER (source = 'shop' AND what = 'buy') AS purchases,
       count(*) FILTER (source = 'ads') AS ad_clicks, count(*) FILTER (source = 'login' AND what = 'fail') AS failed_logins,
       count(*) FILTER (source = 'app' AND what = 'DOWNLOAD') AS downloads, min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY user_id
"""


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each day's new visitors are active that many days later."""
    active = read_table(spark, base_dir, "user_behavior").select("user_id", F.floor(F.col("ts") / DAY).alias("day")).distinct()
    # One row per user and day, so a user's rows stay few.
    since = active.withColumn("cohort", F.min("day").over(Window.partitionBy("user_id")))
    counts = since.groupBy("cohort", "day").agg(F.count("*").alias("active_users"))
    # Days are few as well.
    sizes = counts.withColumn("cohort_users", F.max(F.when(F.col("day") == F.col("cohort"), F.col("active_users"))).over(Window.partitionBy("cohort")))
    return sizes.select(
        F.date_from_unix_date(F.col("cohort").cast("int")).alias("cohort_day"), (F.col("day") - F.col("cohort")).cast("int").alias("day_number"),
        "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, ts // 86400 AS day FROM user_behavior),
c AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort FROM a),
n AS (SELECT cohort, day, count(*) AS active_users FROM c GROUP BY ALL),
s AS (SELECT cohort, active_users AS cohort_users FROM n WHERE day = cohort)
SELECT DATE '1970-01-01' + CAST(cohort AS INTEGER) AS cohort_day, CAST(day - cohort AS INTEGER) AS day_number, cohort_users, active_users,
       active_users / cohort_users AS retention
FROM n JOIN s USING (cohort)
"""
