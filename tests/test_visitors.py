"""Jobs over visitors and user functions over whole sensors, with busy keys spread over many buckets and batches."""

from __future__ import annotations

from functools import partial

import duckdb
import pytest

from tests.conftest import spark_rows, sql_rows, views
from tidepool.operators import scan
from tidepool.plans import sensors, visitors


@pytest.mark.parametrize("job, sql", [(visitors.ad_purchase_attribution, visitors.AD_PURCHASE_ATTRIBUTION_SQL), (visitors.visitor_sessions, visitors.VISITOR_SESSIONS_SQL)])
def test_values_cross_the_buckets_of_a_busy_user(spark, data_root, monkeypatch, job, sql):
    monkeypatch.setattr(visitors, "plan_buckets", partial(scan.plan_buckets, rows_per_bucket=40))
    monkeypatch.setattr(visitors, "BUSY_ROWS", 75)
    base = f"{data_root}/sf0.001"
    assert spark_rows(job(spark, base)) == sql_rows(views(base), sql)


def test_made_up_purchases_and_visits(spark, tmp_path):
    shop = "user_id long, item_id long, category_id int, behavior string, ts long, seq long"
    rows = [(1, 5, 1, "buy", 100_000, 1), (1, 5, 1, "buy", 100_000, 1), (1, 6, None, "buy", 13_600, 2), (2, 5, 1, "buy", 90_000, 3), (1, 7, None, "cart", 101_800, 4), (1, 8, None, "pv", 103_601, 5)]
    spark.createDataFrame(rows, shop).coalesce(1).write.parquet(f"{tmp_path}/user_behavior.parquet")
    clicks = [(1, 70, "p", "c", 13_600, 1), (1, 71, "p", "c", 13_600, 2), (1, 72, "p", "c", 100_001, 3), (2, 73, "p", "c", 3599, 4)]
    spark.createDataFrame(clicks, "user_id long, ad_id long, province string, city string, ts long, seq long").write.parquet(f"{tmp_path}/ad_click_log.parquet")
    found = {r["seq"]: (r["ad_id"], r["click_ts"]) for r in visitors.ad_purchase_attribution(spark, str(tmp_path)).collect()}
    assert found == {1: (71, 13_600), 2: (71, 13_600), 3: (None, None)}
    visits = spark_rows(visitors.visitor_sessions(spark, str(tmp_path)).select("user_id", "visit_start", "events"))
    assert visits == [(1, 100_000, 2), (1, 103_601, 1), (1, 13_600, 1), (2, 90_000, 1)]
    # The null category was bought from and put in the cart before it was viewed.
    assert spark_rows(visitors.purchase_funnel(spark, str(tmp_path))) == [(1, 0, 0, 0), (None, 1, 0, 0)]


def test_windows_of_arrival_differ_where_readings_are_late(spark, data_root):
    base = f"{data_root}/sf0.001"
    con = duckdb.connect()
    late = con.execute(f"SELECT count(*) FROM '{base}/sensor_feed.parquet' WHERE arrival_ms // 5000 <> ts * 1000 // 5000").fetchone()[0]
    by_arrival = {r[:2] for r in spark_rows(sensors.arrival_tumbling_window(spark, base))}
    by_event = set(con.execute(f"SELECT DISTINCT id, ts // 5 * 5000 FROM '{base}/sensor_feed.parquet'").fetchall())
    assert late and by_arrival != by_event
