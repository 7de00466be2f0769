"""Comma-separated file tables declared with a fixed schema (no header, quotes only where needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.text import sensor_lines_positional

#: Reader and writer options of a comma-separated file table. Text comes back as it was written: with its
#: spaces, commas and quotes, and empty text (two quotes) apart from null (``\N``, or nothing at all).
CSV_OPTIONS = {
    "header": "false", "sep": ",", "quote": '"', "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


#: The same for tables without empty text, where nothing at all stands for null.
PLAIN_CSV_OPTIONS = {**CSV_OPTIONS, "nullValue": ""}


def _options_sql(path: str, options: dict[str, str]) -> str:
    opts = {**options, "path": path}
    escaped = {k: v.replace("\\", "\\\\") for k, v in opts.items()}
    return ", ".join(f"'{k}' '{v}'" for k, v in escaped.items())


def register_csv_table(spark: SparkSession, name: str, path: str, ddl: str, options: dict[str, str] = CSV_OPTIONS) -> None:
    """Declare the files under ``path`` as temporary table ``name`` with columns ``ddl``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} ({ddl}) USING csv OPTIONS ({_options_sql(path, options)})")


def insert_into_csv_table(spark: SparkSession, name: str, query: str) -> None:
    """``INSERT INTO name <query>``: columns are matched by position."""
    spark.sql(f"INSERT INTO {name} {query}")


def read_csv_table(spark: SparkSession, path: str, ddl: str, options: dict[str, str] = CSV_OPTIONS) -> DataFrame:
    return spark.read.schema(ddl).options(**options).csv(path)


def register_line_table(spark: SparkSession, name: str, lines: DataFrame) -> None:
    """Declare raw sensor lines as temporary table ``name (line_no, id, ts, vc)`` by field position."""
    sensor_lines_positional(lines).createOrReplaceTempView(name)
