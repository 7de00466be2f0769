"""Word counts over raw text lines: bounded, running and key-value upserts."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import aggregates
from tidepool.session import new_work_dir
from tidepool.sources import sinks
from tidepool.sources.tables import read_table
from tidepool.sources.topics import archive_messages

WORDS_SQL = """
SELECT line_no, unnest(range(len(w))) AS pos, unnest(w) AS word
FROM (SELECT line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(line, ' '), ' ') END AS w FROM word_lines)
"""


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each word over all lines (single-space split, byte-exact words)."""
    return aggregates.word_count(aggregates.tokens(read_table(spark, base_dir, "word_lines")))


BATCH_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({WORDS_SQL}) GROUP BY word"


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word occurrence, how often that word has been seen so far in line order."""
    return aggregates.running_word_count(aggregates.tokens(read_table(spark, base_dir, "word_lines")))


RUNNING_WORD_COUNT_SQL = f"""
SELECT line_no, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_no, pos) AS count FROM ({WORDS_SQL})
"""


def word_hash_upsert(spark: SparkSession, base_dir: str, client: Callable[[], Any] | None = None, name: str = "words") -> DataFrame:
    """Field-value pairs from lines as upserted into a hash: the last line per field wins.

    They are written to the hash ``name`` where a ``client`` is given (see :func:`tidepool.sources.sinks.hash_upsert`).
    """
    pairs = sinks.hash_payload(read_table(spark, base_dir, "word_lines"))
    if client:
        sinks.hash_upsert(pairs, client, name)
    return pairs


WORD_HASH_UPSERT_SQL = """
WITH t AS (SELECT line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END AS w FROM word_lines)
SELECT w[1] AS field, arg_max(w[2], line_no) AS value FROM t
WHERE len(w) >= 2 AND w[1] <> '' AND w[2] <> '' GROUP BY w[1]
"""


def queue_publish_lines(spark: SparkSession, base_dir: str, servers: str | None = None, topic: str = "lines", archive: str | None = None) -> DataFrame:
    """Publish every line as one keyless message, in line order; return the messages.

    They go to ``topic`` of a live queue where ``servers`` are given, else to an archived topic in the folder ``archive`` (a new one by default).
    """
    payload = sinks.queue_payload(read_table(spark, base_dir, "word_lines"))
    if servers:
        sinks.kafka_publish(payload, servers, topic)
    else:
        messages = payload.select(F.lit(0).alias("partition"), F.col("line_no").alias("offset"), "value")
        archive_messages(messages, archive or new_work_dir(spark, topic))
    return payload


QUEUE_PUBLISH_LINES_SQL = "SELECT line_no, line AS value FROM word_lines"
