"""Counts and rolling aggregates.

Rolling aggregates emit one row per input row, as a stream would; they are
computed with :func:`tidepool.operators.scan.prefix_scan`, so neither a single
global order nor a hot key ends up on one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import split_dropping_trailing
from tidepool.operators.scan import (
    COPIES,
    Prefix,
    collapse_copies,
    expand_copies,
    explode_range,
    prefix_scan,
)


def tokens(lines: DataFrame, text: str = "line", line_no: str = "line_no", sep: str = " ") -> DataFrame:
    """``(line_no, pos, word)`` for every piece of every line split at single ``sep`` characters."""
    return lines.select(
        F.col(line_no).alias("line_no"),
        F.posexplode(split_dropping_trailing(F.col(text), sep)).alias("pos", "word"),
    )


def word_count(words: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per distinct word (byte-exact)."""
    return words.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def running_word_count(words: DataFrame) -> DataFrame:
    """For each occurrence, how often its word has been seen so far in (line_no, pos) order."""
    out = prefix_scan(words, ["word"], ["line_no", "pos"], [Prefix("count", "sum", F.lit(1).cast("long"))])
    return out.select("line_no", "pos", "word", "count")


def running_max(df: DataFrame, key: str, seq: str, value: str, out: str = "max_vc") -> DataFrame:
    """Largest non-null ``value`` so far per ``key`` in ``seq`` order, one row per input row."""
    collapsed = collapse_copies(df.select(seq, key, value))
    scanned = prefix_scan(collapsed, [key], [seq], [Prefix(out, "max", F.col(value))],
                          width_source=df.select(seq))
    return expand_copies(scanned, spread=[key, seq]).select(seq, key, out)


def running_sum(df: DataFrame, key: str, seq: str, value: str, out: str = "sum_vc") -> DataFrame:
    """Sum of non-null ``value`` so far per ``key`` in ``seq`` order; null until a value is seen.

    Copies (equal ``seq``) each add their value in turn.
    """
    collapsed = collapse_copies(df.select(seq, key, value))
    scanned = prefix_scan(
        collapsed, [key], [seq],
        [Prefix("_before", "sum", F.col(value) * F.col(COPIES), inclusive=False)],
        width_source=df.select(seq),
    )
    rows = expand_copies(scanned, spread=[key, seq])
    v = F.col(value)
    total = F.when(v.isNull(), F.col("_before")).otherwise(
        F.coalesce(F.col("_before"), F.lit(0.0)) + (F.col("_copy") + 1) * v
    )
    return rows.select(seq, key, total.alias(out))


def running_count(df: DataFrame, seq: str, out: str = "pv_count") -> DataFrame:
    """Place of each row in ``seq`` order over the whole input (copies take consecutive places)."""
    collapsed = collapse_copies(df.select(seq))
    scanned = prefix_scan(collapsed, [], [seq], [Prefix("_before", "sum", F.col(COPIES), inclusive=False)],
                          width_source=df.select(seq))
    before = F.coalesce(F.col("_before"), F.lit(0))
    rows = explode_range(scanned, before + 1, before + F.col(COPIES), out, spread=[seq])
    return rows.select(seq, out)


def running_distinct(df: DataFrame, seq: str, who: str, out: str = "uv_count") -> DataFrame:
    """Distinct ``who`` among rows with ``seq`` at or below each row's, one row per input row.

    A value counts at its first ``seq``; firsts are found by a partial aggregate
    and joined back on ``seq`` (unique after collapsing copies), so a hot value
    is never gathered on one task.
    """
    collapsed = collapse_copies(df.select(seq, who))
    firsts = df.groupBy(who).agg(F.min(seq).alias(seq)).select(seq, F.lit(1).alias("_first"))
    flagged = collapsed.join(firsts, seq, "left")
    scanned = prefix_scan(flagged, [], [seq], [Prefix(out, "sum", F.coalesce(F.col("_first"), F.lit(0)))],
                          width_source=df.select(seq))
    return expand_copies(scanned, spread=[seq]).select(seq, who, F.col(out).cast("long").alias(out))


def count_by(df: DataFrame, keys: Sequence[str], out: str, where: Column | None = None) -> DataFrame:
    """Rows per distinct ``keys`` (null is a value of its own)."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def retract_changelog(df: DataFrame, key: str) -> DataFrame:
    """Changelog of a per-key row count: adds 1..N and retractions 1..N-1 per key.

    Each new row retracts the previous count and adds the new one; as a table
    the changelog only depends on N per key, which a partial aggregate gives.
    """
    n = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # Emissions 1..N are the adds, N+1..2N-1 the retractions of 1..N-1.
    rows = explode_range(n, F.lit(1), 2 * F.col("_n") - 1, "_i", spread=[key])
    is_add = F.col("_i") <= F.col("_n")
    cnt = F.when(is_add, F.col("_i")).otherwise(F.col("_i") - F.col("_n"))
    return rows.select(key, is_add.alias("is_add"), cnt.alias("cnt"))
