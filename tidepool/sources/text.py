"""Raw text lines to typed tables, with invalid lines quarantined.

Every input line lands in exactly one output: the typed table or the
quarantine table (``line_no, line, reason``).  Both are plain DataFrames, so
the same functions serve batch reads and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import DECIMAL_PATTERN, WHOLE_PATTERN, split_dropping_trailing, strict_decimal, strict_whole

#: Access-log time layout, day first (``03/05/2026:23:45:03``).
ACCESS_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
ACCESS_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _sensor_fields(line: Column) -> Column:
    return split_dropping_trailing(line, ",")


def sensor_line_reason(line: Column) -> Column:
    """Why a sensor line (``id,ts,vc``) is invalid, or null when it is valid."""
    f = _sensor_fields(line)
    ts_txt, vc_txt = F.get(f, 1), F.get(f, 2)
    return (
        F.when(line.isNull() | (line == F.lit("")), F.lit("empty_line"))
        .when(F.size(f) != 3, F.lit("field_count"))
        .when(F.get(f, 0) == F.lit(""), F.lit("empty_id"))
        .when(~ts_txt.rlike(WHOLE_PATTERN) | ts_txt.try_cast("bigint").isNull(), F.lit("bad_ts"))
        .when(~vc_txt.rlike(DECIMAL_PATTERN) | vc_txt.try_cast("double").isNull(), F.lit("bad_vc"))
    )


def tag_sensor_lines(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Every sensor line with its ``reason`` to be quarantined, or null and its ``id``, ``ts`` and ``vc``."""
    f = _sensor_fields(F.col("line"))
    tagged = lines.select(F.col(line_no).alias("line_no"), F.col(line).alias("line"),
                          sensor_line_reason(F.col(line)).alias("reason"))
    fields = {"id": F.get(f, 0), "ts": F.get(f, 1).try_cast("bigint"), "vc": F.get(f, 2).try_cast("double")}
    return tagged.withColumns({name: F.when(F.col("reason").isNull(), field) for name, field in fields.items()})


def parse_sensor_lines(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Split sensor lines into ``(readings, quarantine)``.

    readings: ``line_no, id, ts, vc`` for lines with exactly three fields
    (trailing empty fields dropped), a non-empty id, a whole-number ts and a
    plain decimal vc.  quarantine: ``line_no, line, reason`` for every other line.
    """
    tagged = tag_sensor_lines(lines, line, line_no)
    return (tagged.where(F.col("reason").isNull()).select("line_no", "id", "ts", "vc"),
            tagged.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"))


def sensor_lines_positional(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Non-empty lines as ``line_no, id, ts, vc`` by position, without validation.

    The first three comma-separated fields are taken; a missing field is null;
    ts and vc are null unless they are exactly a whole number / a plain decimal.
    """
    f = F.split(F.col(line), ",", -1)
    return lines.where(F.col(line) != F.lit("")).select(
        F.col(line_no).alias("line_no"),
        F.get(f, 0).alias("id"),
        strict_whole(F.get(f, 1)).alias("ts"),
        strict_decimal(F.get(f, 2)).alias("vc"),
    )


def access_line_reason(fields: Column) -> Column:
    """Why a split access-log line is invalid, or null when it is valid."""
    t = F.get(fields, 3)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(ACCESS_TIME_PATTERN + " Z"))
    return (
        F.when(F.size(fields) != 7, F.lit("field_count"))
        .when((F.get(fields, 0) == F.lit("")) | (F.get(fields, 5) == F.lit("")) | (F.get(fields, 6) == F.lit("")),
              F.lit("empty_field"))
        .when(~t.rlike(ACCESS_TIME_SHAPE) | parsed.isNull(), F.lit("bad_time"))
    )


def tag_access_lines(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Every web-server line with its ``reason`` to be quarantined, or null and its fields."""
    tagged = lines.select(F.col(line_no).alias("line_no"), F.col(line).alias("line"), F.split(F.col(line), " ", -1).alias("_f"))
    f = F.col("_f")
    when = F.try_to_timestamp(F.concat(F.get(f, 3), F.lit(" +0000")), F.lit(ACCESS_TIME_PATTERN + " Z"))
    fields = {
        "ip": F.get(f, 0),
        "user_id": F.when(F.get(f, 1) != F.lit("-"), F.get(f, 1)),
        "event_time": F.unix_seconds(when),
        "method": F.get(f, 5),
        "url": F.get(f, 6),
    }
    tagged = tagged.withColumn("reason", F.when(F.col("line").isNull(), F.lit("field_count")).otherwise(access_line_reason(f)))
    return tagged.withColumns({name: F.when(F.col("reason").isNull(), field) for name, field in fields.items()}).drop("_f")


def parse_access_log(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Split web-server lines ``ip user - time zone method url`` into ``(access, quarantine)``.

    Lines are split at every single space.  access: ``line_no, ip, user_id
    (null for '-'), event_time (UTC epoch seconds), method, url``; url is kept
    exactly as written.  The zone field is ignored.
    """
    tagged = tag_access_lines(lines, line, line_no)
    return (tagged.where(F.col("reason").isNull()).drop("line", "reason"),
            tagged.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"))


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files in a folder: ``file``, the file's name, and ``line``.

    Only a line feed ends a line; a carriage return right before it goes with it.
    All other characters stay, lone carriage returns too.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    # Spark states the name as part of an address, where a space is %20 and a plus sign stays.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return lines.select(name.alias("file"), F.regexp_replace("value", r"\r\z", "").alias("line"))
