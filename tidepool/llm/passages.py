"""Removal of passages that an earlier document already has.

Repeated runs of words are found by doubling: runs of half the wanted length are
compared first, and only those that occur in several texts are extended to the
full length and compared again. Of the half-length runs in each full one only
that of least hash is compared; equal runs agree on it, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.store import saved
from tidepool.llm.wordhash import BYTE_BASE, Words, mix, split_words, text_slices, whole_windows, window_hashes

#: Words in a passage.
WINDOW = 50
LAST = (1 << 63) - 1


def _least_half(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` words the least hash of the half-length runs in it."""
    half = (window + 1) // 2
    least, span, left = window_hashes(hashes, half), 1, window - half + 1
    while span < left:
        step = min(span, left - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    return least


def _among(rows: np.ndarray, hashes: np.ndarray, wanted: pa.Array) -> np.ndarray:
    """Whether each hash is in the list of ``wanted`` of its row."""
    lists = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
    def tell(h: np.ndarray, r: np.ndarray) -> np.ndarray:
        return mix(h + r.astype(np.uint64) * np.uint64(BYTE_BASE))

    return np.isin(tell(hashes, rows), tell(wanted.flatten().to_numpy().view(np.uint64), lists))


def _outside(words: Words, gone: np.ndarray) -> np.ndarray:
    """Which bytes lie outside the runs of words that are ``gone``; a run ends with its row."""
    rows = words.rows()
    joined = gone[1:] & gone[:-1] & (rows[1:] == rows[:-1])
    first, last = gone.copy(), gone.copy()
    first[1:] &= ~joined
    last[:-1] &= ~joined
    depth = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(depth, words.start[first], 1)
    np.add.at(depth, words.end[last], -1)
    return np.cumsum(depth[:-1]) == 0


def _sketch(docs: DataFrame, window: int) -> DataFrame:
    """Hash of each text's words, their number, and the half-length runs to compare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(2)):
                words = split_words(batch.column(2)[a:b])
                at, rows = np.flatnonzero(whole_windows(words.offsets, window)), words.rows()
                least, rows = _least_half(words.hashes, window)[at], rows[at]
                new = np.ones(len(at), bool)
                new[1:] = (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
                least, rows = least[new].view(np.int64), rows[new]
                halves = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(b - a + 1)), pa.int32()), pa.array(least))
                whole = [int(window_hashes(words.hashes[i:j], int(j - i)).view(np.int64)[0]) if j > i else 0 for i, j in zip(words.offsets[:-1], words.offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(c[a:b] for c in batch.columns[:2]), pa.array(whole, pa.int64()), pa.array(np.diff(words.offsets), pa.int64()), halves],
                    ["content", "place", "whole", "n_words", "halves"],
                )

    return docs.select("content", "place", "text").mapInArrow(run, "content long, place long, whole long, n_words long, halves array<long>")


def _extend(texts: DataFrame, window: int) -> DataFrame:
    """The full-length runs of each text that hold one of its repeated half-length runs, by two hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(3)):
                words = split_words(batch.column(3)[a:b])
                at, rows = np.flatnonzero(whole_windows(words.offsets, window)), words.rows()
                hit = _among(rows[at], _least_half(words.hashes, window)[at], batch.column(2)[a:b])
                at = at[hit]
                full, check = window_hashes(words.hashes, window)[at], window_hashes(words.hashes, window, BYTE_BASE)[at]
                _, first = np.unique(mix(full + rows[at].astype(np.uint64) * np.uint64(BYTE_BASE)), return_index=True)
                first = np.sort(first)
                begin = pa.array(np.searchsorted(rows[at][first], np.arange(b - a + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c[a:b] for c in batch.columns[:2]),
                        pa.ListArray.from_arrays(begin, pa.array(full[first].view(np.int64))),
                        pa.ListArray.from_arrays(begin, pa.array((check[first] >> np.uint64(33)).astype(np.int32))),
                    ],
                    ["whole", "place", "runs", "checks"],
                )

    return texts.select("whole", "place", "halves", "text").mapInArrow(run, "whole long, place long, runs array<long>, checks array<int>")


def _marks(docs: DataFrame, window: int) -> DataFrame:
    """What to remove from each text, by ``content``: all of it (``copy``) or the runs with the hashes in ``runs``."""
    sketch = saved(_sketch(docs, window).where(F.col("n_words") >= window), "passage-sketch")
    # A text with the same words as an earlier document goes as a whole; the first one stands for all.
    firsts = saved(sketch.groupBy("whole").agg(F.min(F.struct("place", "content")).alias("first")).select("whole", "first.*"), "first-texts")

    halves = sketch.select("whole", F.explode("halves").alias("half"))
    several = F.min("whole") < F.max("whole")
    repeated = saved(halves.groupBy("half").agg(several.alias("several")).where("several").select("half"), "repeated-halves")
    candidates = halves.join(repeated, "half").groupBy("whole").agg(F.collect_set("half").alias("halves"))
    texts = docs.select("content", "text").join(candidates.join(firsts, "whole"), "content")

    runs = saved(_extend(texts, window), "passage-runs")
    runs = runs.select("whole", "place", F.explode(F.arrays_zip("runs", "checks")).alias("run")).select("whole", "place", "run.*")
    known = runs.groupBy("runs", "checks").agg(F.min("place").alias("earliest"), several.alias("several")).where("several").drop("several")
    later = runs.join(saved(known, "repeated-passages"), ["runs", "checks"]).where("place > earliest")
    removed = saved(later.groupBy("whole").agg(F.collect_set("runs").alias("runs")), "removed-passages")

    first = firsts.select("whole", F.col("place").alias("first"))
    placed = saved(sketch.select("content", "place", "whole").join(first, "whole").select("content", "whole", (F.col("place") > F.col("first")).alias("copy")), "text-copies")
    copies = placed.where("copy").select("content", "copy", F.lit(None).cast("array<long>").alias("runs"))
    partly = placed.where("not copy").join(removed, "whole").select("content", "copy", "runs")
    return saved(copies.union(partly).dropDuplicates(["content"]), "passage-marks")


def remove_repeats(docs: DataFrame, window: int = WINDOW, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every word in a run of ``window`` words that also begins in a document of smaller ``doc_id``.

    Runs are judged on the input, not on what is left. Returns ``doc_id``, the
    columns in ``carry``, ``text``, ``n_words`` and ``n_removed``, one row per
    input row. Each run of removed words is cut out of the text from its first to
    its last character; all else, line breaks and indentation too, stays as it is.
    Documents of equal ``doc_id`` remove nothing from each other; one without an
    id comes after all others.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("content"), place.alias("place"), "text")
    marks = _marks(keyed, window).withColumnRenamed("content", "marked")
    own = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *carry)
    rows = docs.select(own.alias("own"), "text", F.xxhash64("doc_id", "text").alias("content"))
    rows = rows.join(marks, F.col("content") == F.col("marked"), "left").select("own", "copy", F.coalesce("runs", F.array().cast("array<long>")).alias("runs"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(3)):
                words = split_words(batch.column(3)[a:b])
                at = np.flatnonzero(whole_windows(words.offsets, window))
                hit = at[_among(words.rows()[at], window_hashes(words.hashes, window)[at], batch.column(2)[a:b])]
                depth = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(depth, hit, 1)
                np.add.at(depth, hit + window, -1)
                copies = pc.fill_null(batch.column(1)[a:b], False).to_numpy(zero_copy_only=False)
                gone = (np.cumsum(depth[:-1]) > 0) | copies[words.rows()]
                removed = np.bincount(words.rows()[gone], minlength=b - a)
                kept, row_at = _outside(words, gone), np.append(0, np.cumsum(pc.fill_null(pc.binary_length(batch.column(3)[a:b]), 0)))
                texts = batch.column(3)[a:b].to_pylist()
                for row in np.flatnonzero(removed):
                    part = slice(row_at[row], row_at[row + 1])
                    texts[row] = words.data[part][kept[part]].tobytes().decode()
                columns = [batch.column(0)[a:b], pa.array(texts, pa.string()), pa.array(np.diff(words.offsets), pa.int64()), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["own", "text", "n_words", "n_removed"])

    schema = f"own {rows.schema['own'].dataType.simpleString()}, text string, n_words long, n_removed long"
    return rows.mapInArrow(run, schema).select("own.*", "text", "n_words", "n_removed")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` without passages of 50 words that an earlier one has, as a hash of the kept words joined by one space."""
    kept = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D ]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
