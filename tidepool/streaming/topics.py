"""Topic messages into typed tables that keep partition and offset, and a quarantine for the rest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import strict_whole
from tidepool.sources.text import parse_sensor_lines


def order_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages ``order_id,event_type,tx_id,ts`` as ``(orders, quarantine)``.

    A value is valid with exactly four fields of which the first and last are whole numbers; an empty
    transaction id stays empty. Others, null included, go to the quarantine unchanged, with a reason.
    """
    fields = F.split("value", ",", -1)
    order_id, ts = strict_whole(F.get(fields, 0)), strict_whole(F.get(fields, 3))
    reason: Column = (
        F.when(F.col("value").isNull(), "no_value").when(F.size(fields) != 4, "field_count")
        .when(order_id.isNull(), "bad_order_id").when(ts.isNull(), "bad_ts")
    )
    tagged = messages.withColumn("reason", reason)
    orders = tagged.where("reason is null").select(
        "partition", "offset", order_id.alias("order_id"), F.get(fields, 1).alias("event_type"), F.get(fields, 2).alias("tx_id"), ts.alias("ts"))
    return orders, tagged.where("reason is not null").select("partition", "offset", "value", "reason")


def sensor_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages ``id,ts,vc`` of a topic with one partition as ``(readings, quarantine)``, by offset ``line_no``."""
    return parse_sensor_lines(messages, line="value", line_no="offset")


def write_both(parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]], table: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: both results of ``parse`` from one read of the batch, each to its own table.

    A batch that is run again after a failure replaces what it wrote before.
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        messages = messages.persist()
        try:
            for rows, path in zip(parse(messages), (table, quarantine)):
                rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            messages.unpersist()

    return write
