"""Windowed top-N: count per key and sliding window, rank inside each window, keep n.

Rows are counted per pane (tumbling windows of ``gcd(size, slide)``). Panes are
then shared out by stretches of time and groups of keys; each task slides over
its panes and passes on only the n best keys per window and group, so counts of
single windows are neither shuffled nor sorted. The final ranking uses
``row_number`` over the window end. Ties are broken by the key columns,
ascending, nulls first.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import tumble_start

#: Window lengths in a stretch of time, groups of keys per stretch, and keys slid over at once.
STRETCH, KEY_GROUPS, KEYS_AT_ONCE = 4, 16, 1024


def top_n_per_window(counts: DataFrame, window: str, count: str, keys: Sequence[str], n: int,
                     rank: str = "rank") -> DataFrame:
    """Keep the ``n`` highest ``count`` per ``window``; ties by ``keys`` ascending (nulls first)."""
    order = [F.col(count).desc(), *[F.col(k).asc_nulls_first() for k in keys]]
    w = Window.partitionBy(window).orderBy(*order)
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def _best_of_stretch(panes: pa.Table, keys: list[str], size: int, slide: int, pane: int, length: int, n: int) -> pa.Table:
    """The ``n`` best keys of each window that starts in one stretch of ``length``, of the panes of some keys."""
    panes = panes.take(pc.sort_indices(panes, sort_keys=[(k, "ascending") for k in keys], null_placement="at_start"))
    start = panes.column("_stretch")[0].as_py() * length
    changes = np.zeros(len(panes), bool)
    changes[0] = True
    for k in keys:
        codes = panes.column(k).combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
        changes[1:] |= codes[1:] != codes[:-1]
    heads, key = np.flatnonzero(changes), np.cumsum(changes) - 1
    at = (panes.column("_pane").to_numpy() - start) // pane
    counts = panes.column("_count").to_numpy()
    first = np.arange(0, length // pane, slide // pane)
    rows, ends, totals = [], [], []
    for low in range(0, len(heads), KEYS_AT_ONCE):
        a, b = np.searchsorted(key, (low, low + KEYS_AT_ONCE))
        width = min(KEYS_AT_ONCE, len(heads) - low)
        upto = np.zeros(((length + size) // pane + 1, width), np.int64)
        np.add.at(upto, (at[a:b] + 1, key[a:b] - low), counts[a:b])
        np.cumsum(upto, axis=0, out=upto)
        inside = upto[first + size // pane] - upto[first]
        for _ in range(min(n, width)):
            # The first of equal counts is the smallest key.
            best = inside.argmax(axis=1)
            total = inside[np.arange(len(first)), best]
            hit = np.flatnonzero(total > 0)
            rows.append(heads[low + best[hit]])
            ends.append(start + first[hit] * pane + size)
            totals.append(total[hit])
            inside[np.arange(len(first)), best] = 0
    found = panes.select(keys).take(pa.array(np.concatenate(rows)))
    return pa.table({"window_end": np.concatenate(ends).astype(np.int64), **{k: found.column(k) for k in keys}, "_total": np.concatenate(totals)})


def windowed_top_n(df: DataFrame, keys: Sequence[str], ts: str, size: int, slide: int, n: int,
                   count: str, weight: Column | None = None) -> DataFrame:
    """Top ``n`` keys per sliding window by row count, or sum of a positive ``weight``: ``window_end, rank, keys, count``."""
    keys = list(keys)
    pane, length = math.gcd(size, slide), slide * math.ceil(STRETCH * size / slide)
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    panes = df.groupBy(*keys, tumble_start(F.col(ts), pane).alias("_pane")).agg(total.cast("long").alias("_count"))
    # Windows that hold a pane start up to one size before it, so some panes belong to two stretches.
    first, last = (F.floor(x / length).cast("long") for x in (F.col("_pane") - size + pane, F.col("_pane")))
    spread = panes.withColumns({"_stretch": F.explode(F.sequence(first, last)), "_keys": F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))})
    types = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)

    def best(group: pa.Table) -> pa.Table:
        return _best_of_stretch(group, keys, size, slide, pane, length, n)

    counts = spread.groupBy("_stretch", "_keys").applyInArrow(best, f"window_end long, {types}, _total long")
    ranked = top_n_per_window(counts.withColumnRenamed("_total", count), "window_end", count, keys, n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), *keys, count)
