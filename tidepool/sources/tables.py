"""Typed loaders for the event tables, each read with its declared schema.

Times are epoch seconds in UTC (``ts_ms`` is milliseconds); ``seq`` is the
arrival offset and ``line_no`` the line number of raw text tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import new_work_dir

SCHEMAS: dict[str, str] = {
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT, seq BIGINT",
    "ad_click_log": "user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts BIGINT, seq BIGINT",
    "login_log": "user_id BIGINT, ip STRING, event_type STRING, ts BIGINT, seq BIGINT",
    "order_log": "order_id BIGINT, event_type STRING, tx_id STRING, ts BIGINT, seq BIGINT",
    "receipt_log": "tx_id STRING, pay_channel STRING, ts BIGINT, seq BIGINT",
    "sensor_readings": "id STRING, ts BIGINT, vc DOUBLE, seq BIGINT",
    "sensor_log": "line_no BIGINT, line STRING",
    "access_log": "line_no BIGINT, line STRING",
    "app_marketing": "user_id BIGINT, behavior STRING, channel STRING, ts_ms BIGINT, seq BIGINT",
    "word_lines": "line_no BIGINT, line STRING",
    "sensor_feed": "id STRING, ts BIGINT, vc DOUBLE, arrival_ms BIGINT, seq BIGINT",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a table of Parquet files to ``path``, a new folder of the shared one by default, and return it."""
    path = path or new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_outputs(rows: DataFrame, output: str, name: str, path: str | None = None) -> DataFrame:
    """Deliver each row to the output that its column ``output`` names, all in one pass, and return all rows.

    Every output is a table of its own, the folder ``<output>=<name>`` under ``path`` (by default a new folder of the shared one).
    """
    path = path or new_work_dir(rows.sparkSession, name)
    rows.write.partitionBy(output).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
