"""Payloads and writers for queues, key-value hashes and search indexes.

Each writer takes a client factory, called once per partition on the
executors, so no connection is opened on the driver and every task owns its
client.  The payload DataFrames are what gets delivered; they are exact and
testable without the service.  Kafka is written through Spark's connector.
"""

from __future__ import annotations

import json
from typing import Any, Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def queue_payload(lines: DataFrame, value: str = "line", order: str = "line_no") -> DataFrame:
    """One keyless message per row: ``order, value``."""
    return lines.select(F.col(order), F.col(value).alias("value"))


def publish(payload: DataFrame, producer_factory: Callable[[], Any], topic: str, value: str = "value") -> None:
    """Send each row's ``value`` (UTF-8) as a keyless message to ``topic``.

    ``producer_factory()`` returns an object with ``send(topic, value=bytes)``,
    ``flush()`` and ``close()``.  A retried task may send its messages again.
    """

    def run(rows: Iterable) -> None:
        producer = producer_factory()
        try:
            for r in rows:
                v = r[value]
                producer.send(topic, value=None if v is None else v.encode("utf-8"))
            producer.flush()
        finally:
            producer.close()

    payload.select(value).foreachPartition(run)


def kafka_publish(payload: DataFrame, bootstrap_servers: str, topic: str, value: str = "value") -> None:
    """Write ``value`` as keyless messages through Spark's Kafka connector (needs the connector jar)."""
    (payload.select(F.col(value).cast("string").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def hash_payload(lines: DataFrame, text: str = "line", order: str = "line_no", sep: str = " ") -> DataFrame:
    """Field-value pairs (tokens 0 and 1) from lines; the last line per field wins: ``field, value``."""
    from tidepool.functions.text import split_dropping_trailing

    t = split_dropping_trailing(F.col(text), sep)
    pairs = lines.select(F.col(order), F.get(t, 0).alias("field"), F.get(t, 1).alias("value"))
    pairs = pairs.where(F.col("field").isNotNull() & F.col("value").isNotNull()
                        & (F.col("field") != F.lit("")) & (F.col("value") != F.lit("")))
    return pairs.groupBy("field").agg(F.max_by("value", order).alias("value"))


def hash_upsert(payload: DataFrame, client_factory: Callable[[], Any], name: str) -> None:
    """``HSET name field value`` for every payload row (one field per row, so order does not matter)."""

    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            for r in rows:
                client.hset(name, r["field"], r["value"])
        finally:
            client.close()

    payload.foreachPartition(run)


def document_payload(readings: DataFrame, seq: str = "seq") -> DataFrame:
    """One search document per distinct ``seq``: ``doc_id`` (stable, from seq) and ``data``.

    ``data`` is ``WaterSensor(id,ts,vc)``, vc with at least one fractional digit.
    """
    vc = F.coalesce(F.col("vc").cast("string"), F.lit("null"))
    text = F.concat(F.lit("WaterSensor("), F.col("id"), F.lit(","), F.col("ts").cast("string"), F.lit(","), vc, F.lit(")"))
    docs = readings.select(F.col(seq).cast("string").alias("doc_id"), text.alias("data"))
    return docs.dropDuplicates(["doc_id"])


def index_documents(payload: DataFrame, client_factory: Callable[[], Any], index: str, doc_type: str = "_doc",
                    batch_size: int = 1000) -> None:
    """Bulk-write ``{"data": data}`` documents with id ``doc_id``; retries overwrite, never duplicate.

    ``client_factory()`` returns an object with ``bulk(actions)`` and ``close()``.
    """

    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch = []
            for r in rows:
                batch.append({"_index": index, "_type": doc_type, "_id": r["doc_id"],
                              "_source": json.dumps({"data": r["data"]})})
                if len(batch) >= batch_size:
                    client.bulk(batch)
                    batch = []
            if batch:
                client.bulk(batch)
        finally:
            client.close()

    payload.foreachPartition(run)
