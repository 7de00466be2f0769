"""Physical plans: filters and columns reach the scan, no cartesian products, no single-task windows."""

from __future__ import annotations

from pyspark.sql import functions as F
from tidepool.operators.scan import Prefix, plan_buckets, prefix_scan
from tidepool.plans import traffic, visitors


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_items_pushes_filter_and_prunes(spark, data_root, monkeypatch):
    # The plan of what is written, not of reading it back.
    monkeypatch.setattr(traffic, "write_table", lambda ranking, name, path: ranking)
    text = plan(traffic.hot_items(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in text
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_over_many_buckets_shuffles_rows_once(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("key"), F.col("id").alias("seq"), F.lit("x").alias("payload"))
    buckets = plan_buckets(rows, "seq", rows_per_bucket=100)
    assert buckets.count >= 20
    scanned = prefix_scan(rows, ["key"], ["seq"], [Prefix("n", "sum", F.lit(1)), Prefix("prev", "last", F.col("seq"), inclusive=False)], buckets=buckets)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(scanned)
        got = scanned.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # One exchange of rows; three of bucket totals: summed by bucket, carried by key, joined by bucket.
    assert text.count("Exchange hashpartitioning") == 4 and "SinglePartition" not in text
    assert len(got) == 2000
    assert all(r.n == r.seq // 3 + 1 and r.prev == (r.seq - 3 if r.seq >= 3 else None) for r in got)


def test_far_off_value_does_not_widen_buckets(spark):
    rows = spark.range(5000).union(spark.range(10**12, 10**12 + 1))
    buckets = plan_buckets(rows, "id", rows_per_bucket=500)
    assert rows.groupBy(buckets.expr()).count().agg(F.max("count")).first()[0] <= 600


def test_visits_shuffle_rows_by_seq_and_by_user_only(spark, data_root, monkeypatch):
    monkeypatch.setattr(visitors, "write_table", lambda visits, name, path: visits)
    text = plan(visitors.visitor_sessions(spark, f"{data_root}/sf0.001"))
    assert text.count("Exchange hashpartitioning") == 2 and "SinglePartition" not in text
