"""Row-wise projections, filters, routing and stream merging."""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import split_dropping_trailing

#: Water-level labels: ``alarm`` from 40, ``warn`` from 30, otherwise ``normal``.
ALARM_LEVEL = 40.0
WARN_LEVEL = 30.0


def level_label(vc: Column) -> Column:
    """``alarm`` if vc >= 40, ``warn`` if vc >= 30, else ``normal`` (null vc is ``normal``)."""
    return (
        F.when(vc >= F.lit(ALARM_LEVEL), F.lit("alarm"))
        .when(vc >= F.lit(WARN_LEVEL), F.lit("warn"))
        .otherwise(F.lit("normal"))
    )


def map_project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """One row out per row in, holding only ``columns``."""
    return df.select(*columns)


def flat_map_split(df: DataFrame, text: str, sep: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per piece of ``text`` split at ``sep``: ``keep`` columns, ``pos`` and ``piece``."""
    return df.select(*keep, F.posexplode(split_dropping_trailing(F.col(text), sep)).alias("pos", "piece"))


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` is true (null does not pass)."""
    return df.where(condition)


def key_by(df: DataFrame, keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Hash-partition on ``keys`` so later per-key work needs no further exchange."""
    cols = [F.col(k) for k in keys]
    return df.repartition(num_partitions, *cols) if num_partitions else df.repartition(*cols)


def shuffle_rows(df: DataFrame, num_partitions: int) -> DataFrame:
    """Spread rows evenly over ``num_partitions`` partitions without regard to content."""
    return df.repartition(num_partitions)


def split_by_label(df: DataFrame, label: Column, name: str = "label") -> DataFrame:
    """Tag every row with its label; :func:`select_label` picks one stream."""
    return df.withColumn(name, label)


def select_label(labelled: DataFrame, value: str, name: str = "label") -> DataFrame:
    return labelled.where(F.col(name) == F.lit(value))


def union_streams(*dfs: DataFrame) -> DataFrame:
    """Merge streams of one schema, duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect_co_map(
    left: DataFrame,
    right: DataFrame,
    left_fn: Callable[[DataFrame], Column],
    right_fn: Callable[[DataFrame], Column],
    left_side: str = "sensor",
    right_side: str = "number",
) -> DataFrame:
    """Connect two differently typed inputs, map each with its own function into ``(side, value)``."""
    a = left.select(F.lit(left_side).alias("side"), left_fn(left).cast("string").alias("value"))
    b = right.select(F.lit(right_side).alias("side"), right_fn(right).cast("string").alias("value"))
    return a.unionByName(b)


def with_side_output(df: DataFrame, condition: Column, side: str, main: str = "main") -> DataFrame:
    """Every row on ``main``; rows meeting ``condition`` also copied to ``side``; tagged ``channel``."""
    channels = F.when(F.coalesce(condition, F.lit(False)), F.array(F.lit(main), F.lit(side))).otherwise(
        F.array(F.lit(main))
    )
    return df.withColumn("channel", F.explode(channels))


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as temporary view ``view`` and answer ``query`` over it."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)
