"""Distributed running values over an ordered sequence.

Spark has no arrival order, and a Window without ``partitionBy`` (or one keyed
on a hot key) sorts everything on a single task.  The functions here compute
running aggregates the way a cluster needs them:

* the order column is cut into fixed-width **buckets**; a row's running value
  is the aggregate inside its ``(keys, bucket)`` group plus a **carry** taken
  from the totals of the earlier buckets of its key.  The totals table has one
  row per non-empty ``(keys, bucket)``, so a hot key is split over many tasks;
* rows that are exact **copies** (same ``seq``) are collapsed into one row with
  a multiplicity before the scan and expanded again afterwards, in chunks that
  are spread over partitions, so a huge group of copies never lands on one task.

Order columns passed to :func:`prefix_scan` must be unique within the keys
(collapse copies first).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Target number of rows per bucket of the order column.
ROWS_PER_BUCKET = 1 << 20
#: Rows generated per chunk when one row is expanded into many.
EXPAND_CHUNK = 1 << 16

COPIES = "_copies"
BUCKET = "_bucket"
GROUP = "_group"


@dataclass(frozen=True)
class Prefix:
    """One running aggregate.

    kind: ``sum``, ``max``, ``min``, ``last`` (the value of the previous row)
    or ``next`` (the value of the following row); ``last`` and ``next`` only
    with ``inclusive=False``.  ``inclusive`` includes the current row.
    """

    name: str
    kind: str
    value: Column
    inclusive: bool = True


@dataclass(frozen=True)
class Buckets:
    """Equal-width buckets ``floor((col - lo) / width)`` of one order column.

    ``count`` is the number of buckets over the column's range, or None when
    the range was not measured.
    """

    column: str
    lo: int
    width: int
    count: int | None

    def expr(self) -> Column:
        return F.floor((F.col(self.column) - F.lit(self.lo)) / F.lit(self.width)).cast("long")


def plan_buckets(df: DataFrame, column: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> Buckets:
    """Choose bucket widths from the row count of ``column`` and where most rows lie.

    The range that holds all but the lowest and highest hundredth of the rows
    sets the width, so a few far-off values add a few buckets and do not widen
    the others. Runs one small aggregate over a single column.
    """
    ends = F.percentile_approx(column, [0.01, 0.99], 1000)
    row = df.agg(
        F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(F.lit(1)).alias("n"), ends.alias("ends")
    ).first()
    if row["lo"] is None:
        return Buckets(column, 0, 1, 1)
    lo, hi = int(row["lo"]), int(row["hi"])
    n_buckets = max(1, math.ceil(row["n"] / rows_per_bucket))
    first, last = (lo, hi) if n_buckets == 1 else map(int, row["ends"])
    width = math.ceil((last - first + 1) / n_buckets)
    return Buckets(column, lo, width, math.ceil((hi - lo + 1) / width))


def collapse_copies(df: DataFrame, copies: str = COPIES) -> DataFrame:
    """Group identical rows into one row with their multiplicity (map-side combined)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def explode_range(
    df: DataFrame,
    lo: Column,
    hi: Column,
    out: str,
    chunk: int = EXPAND_CHUNK,
    spread: Sequence[str] = (),
) -> DataFrame:
    """One output row per integer ``out`` in ``[lo, hi]`` (none when ``hi < lo``).

    Ranges are first cut into chunks of ``chunk`` values; when ``spread`` names
    columns, chunks are hash-distributed on those columns plus the chunk number
    before the final expansion, so one very long range is generated by many
    tasks instead of one.
    """
    lo_c, hi_c, ch = "_range_lo", "_range_hi", "_range_chunk"
    df = df.withColumns({lo_c: lo.cast("long"), hi_c: hi.cast("long")}).where(F.col(hi_c) >= F.col(lo_c))
    n_chunks = F.floor((F.col(hi_c) - F.col(lo_c)) / F.lit(chunk)).cast("long")
    df = df.withColumn(ch, F.explode(F.sequence(F.lit(0).cast("long"), n_chunks)))
    if spread:
        df = df.repartition(*[F.col(c) for c in spread], F.col(ch))
    start = F.col(lo_c) + F.col(ch) * F.lit(chunk)
    end = F.least(F.col(hi_c), start + F.lit(chunk - 1))
    return df.withColumn(out, F.explode(F.sequence(start, end))).drop(lo_c, hi_c, ch)


def expand_copies(
    df: DataFrame, copies: str = COPIES, index: str = "_copy", spread: Sequence[str] = ()
) -> DataFrame:
    """Turn a collapsed row back into its copies, numbered ``index`` = 0 .. copies-1."""
    return explode_range(df, F.lit(0), F.col(copies) - 1, index, spread=spread).drop(copies)


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    prefixes: Sequence[Prefix],
    buckets: Buckets | None = None,
    width_source: DataFrame | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add one column per :class:`Prefix`: its running value per ``keys`` in ``order``.

    ``order[0]`` must be an integer column; it defines the buckets.  ``order``
    must be unique within ``keys``.  Exact for any data size: only per-bucket
    totals (one row per non-empty key and bucket) cross bucket boundaries. The
    rows are shuffled once, for the windows inside buckets and the join of the
    carries alike.
    """
    keys, order = list(keys), list(order)
    if buckets is None:
        buckets = plan_buckets(width_source if width_source is not None else df, order[0], rows_per_bucket)
    # One column for keys and bucket: unlike its fields it is never null, so plain equality joins it.
    df = df.withColumn(GROUP, F.struct(*[F.col(k) for k in keys], buckets.expr().alias(BUCKET)))
    tmp = {p.name: f"_v_{p.name}" for p in prefixes}
    df = df.withColumns({tmp[p.name]: p.value for p in prefixes})

    ordering = [F.col(c) for c in order]
    local = Window.partitionBy(GROUP).orderBy(*ordering)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)

    total_aggs = []
    for p in prefixes:
        v = F.col(tmp[p.name])
        if p.kind == "sum":
            total_aggs.append(F.sum(v).alias(f"_t_{p.name}"))
        elif p.kind == "max":
            total_aggs.append(F.max(v).alias(f"_t_{p.name}"))
        elif p.kind == "min":
            total_aggs.append(F.min(v).alias(f"_t_{p.name}"))
        elif p.kind in ("last", "next"):
            if p.inclusive:
                raise ValueError(f"{p.kind!r} is a neighbouring row's value; use inclusive=False")
            pick = F.max_by if p.kind == "last" else F.min_by
            # A single order column keeps the aggregate buffer flat (hash-aggregated).
            by = ordering[0] if len(ordering) == 1 else F.struct(*ordering)
            total_aggs.append(pick(v, by).alias(f"_t_{p.name}"))
        else:
            raise ValueError(f"unknown prefix kind {p.kind!r}")

    totals = df.groupBy(GROUP).agg(*total_aggs)
    across = Window.partitionBy(*[F.col(GROUP)[k] for k in keys]).orderBy(F.col(GROUP)[BUCKET])
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carries = {}
    for p in prefixes:
        t = F.col(f"_t_{p.name}")
        if p.kind == "sum":
            carries[f"_c_{p.name}"] = F.sum(t).over(earlier)
        elif p.kind == "max":
            carries[f"_c_{p.name}"] = F.max(t).over(earlier)
        elif p.kind == "min":
            carries[f"_c_{p.name}"] = F.min(t).over(earlier)
        elif p.kind == "last":
            carries[f"_c_{p.name}"] = F.lag(t, 1).over(across)
        else:
            carries[f"_c_{p.name}"] = F.lead(t, 1).over(across)

    # Values inside the bucket first, then the carries.
    inside = {"_first_row": F.row_number().over(local) == 1, "_last_row": F.lead(F.lit(True), 1).over(local).isNull()}
    inside = {k: v for k, v in inside.items() if any(p.kind == ("last" if k == "_first_row" else "next") for p in prefixes)}
    for p in prefixes:
        v, frame = F.col(tmp[p.name]), upto if p.inclusive else before
        inside[f"_l_{p.name}"] = {
            "sum": lambda: F.sum(v).over(frame),
            "max": lambda: F.max(v).over(frame),
            "min": lambda: F.min(v).over(frame),
            "last": lambda: F.lag(v, 1).over(local),
            "next": lambda: F.lead(v, 1).over(local),
        }[p.kind]()
    out = df.withColumns(inside)
    if buckets.count == 1:
        # All rows of a key lie in one bucket: there is nothing to carry.
        out = out.withColumns({f"_c_{p.name}": F.lit(None) for p in prefixes})
    else:
        out = out.join(totals.withColumns(carries).select(GROUP, *carries), GROUP, "left")

    cols = {}
    for p in prefixes:
        loc, c = F.col(f"_l_{p.name}"), F.col(f"_c_{p.name}")
        if p.kind == "sum":
            cols[p.name] = F.when(loc.isNotNull() | c.isNotNull(), F.coalesce(loc, F.lit(0)) + F.coalesce(c, F.lit(0)))
        elif p.kind == "max":
            cols[p.name] = F.greatest(loc, c)
        elif p.kind == "min":
            cols[p.name] = F.least(loc, c)
        else:
            cols[p.name] = F.when(F.col("_first_row" if p.kind == "last" else "_last_row"), c).otherwise(loc)
    return out.withColumns(cols).drop(GROUP, *tmp.values(), *inside, *[f"_c_{p.name}" for p in prefixes])


def sequence_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flags: dict[str, Column] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Number every row 1, 2, ... per ``keys`` in ``order``; copies take consecutive places.

    For each flag ``f`` adds ``_before_f`` (flagged rows strictly before this
    row) and ``_rank_f`` (this row's place among flagged rows, null when not
    flagged).  Adds ``_pos``.  Rows are collapsed and expanded around the scan.
    """
    flags = flags or {}
    fcols = {f"_is_{k}": F.coalesce(v, F.lit(False)).cast("int") for k, v in flags.items()}
    base = df.withColumns(fcols)
    collapsed = collapse_copies(base)
    c = F.col(COPIES)
    prefixes = [Prefix("_before_all", "sum", c, inclusive=False)]
    prefixes += [Prefix(f"_before_{k}", "sum", c * F.col(f"_is_{k}"), inclusive=False) for k in flags]
    scanned = prefix_scan(collapsed, keys, order, prefixes, width_source=df.select(order[0]),
                          rows_per_bucket=rows_per_bucket)
    scanned = scanned.withColumns({n: F.coalesce(F.col(n), F.lit(0)) for n in ["_before_all", *[f"_before_{k}" for k in flags]]})
    rows = expand_copies(scanned, index="_copy", spread=spread)
    k = F.col("_copy")
    new = {"_pos": F.col("_before_all") + k + 1}
    for name in flags:
        is_f = F.col(f"_is_{name}") == 1
        new[f"_before_{name}"] = F.col(f"_before_{name}") + F.when(is_f, k).otherwise(F.lit(0))
        new[f"_rank_{name}"] = F.when(is_f, F.col(f"_before_{name}") + k + 1)
    return rows.withColumns(new).drop("_before_all", "_copy", *fcols.keys())
