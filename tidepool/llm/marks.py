"""A table of bits of fixed size that tells, where texts are read, which of them may be wanted.

So texts are not shuffled to pick some of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots that mark wanted texts by hash, 8 MB of bits, and how many are packed at once.
SLOTS, PAGE = 1 << 26, 1 << 13


def slot(content: str) -> Column:
    return F.pmod(F.xxhash64(content), F.lit(SLOTS))


def marks(wanted: DataFrame) -> np.ndarray:
    """A bit for each slot that some ``content`` falls into."""
    page = slot("content").alias("slot")
    pages = wanted.select(page).groupBy(F.floor(F.col("slot") / PAGE).alias("page")).agg(F.collect_set((F.col("slot") % PAGE).cast("int")).alias("bits"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(np.bincount(bits.values.to_numpy(), minlength=PAGE) > 0).tobytes() for bits in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed)], ["page", "bits"])

    found = np.zeros((SLOTS // PAGE, PAGE // 8), np.uint8)
    for page, bits in pages.mapInArrow(pack, "page long, bits binary").collect():
        found[page] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def marked(bits: np.ndarray, slots: pa.Array) -> pa.Array:
    """Which of the ``slots`` have their bit set."""
    at = slots.to_numpy()
    return pa.array((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool))
