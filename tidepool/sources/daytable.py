"""Tables split by UTC day that can be loaded again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import DAY


def load_days(rows: DataFrame, path: str, key: str = "seq", ts: str = "ts") -> DataFrame:
    """Add the ``rows`` whose ``key`` the table under ``path`` lacks, by the UTC ``day`` of ``ts``; return the table.

    Only the keys of the days that the load touches are read, and nothing that is stored is written again: a late
    row adds a file to its day. A load that failed or came twice can be run again, since what it has stored already is left out.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("day", F.date_from_unix_date(F.floor(F.col(ts) / DAY).cast("int"))).dropDuplicates([key])
    # Creates the folder for the first load.
    rows.limit(0).write.mode("ignore").parquet(path)
    table = spark.read.schema(rows.schema).option("basePath", path).parquet(path)
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    new = rows.join(table.where(F.col("day").isin(days)).select(key), key, "left_anti")
    # One file for each day of a small load, several of moderate size for each day of a large one.
    new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).option("basePath", path).parquet(path)
