"""Audit of text filters: how many documents each one removes, whatever the order in which they run.

The words of all documents form a sparse matrix of documents by terms. Blocks of
documents are encoded against their own vocabulary first; the vocabularies meet
in one dictionary for the whole corpus, and its term ids are put back into the
blocks, which are matrices in compressed rows. Their row sums and numbers of
nonzero terms tell how long and how varied each text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.store import saved
from tidepool.llm.wordhash import split_words, text_slices

#: A: short text, B: few different words, C: many capitals, D: symbols, E: copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT, SYMBOLS = 100, 80, 10, b"#$%&*|"
#: Megabytes of text in a block of the matrix, and documents for each part of the dictionary, which bounds its words.
BLOCK_MB, DOCUMENTS_PER_PART = 8, 2000
FACTS = "doc_id long, part string, content binary, capitals boolean, symbols boolean"


def _block(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """The encoded words of some texts, where those of each text start, and which texts have many capitals and symbols."""
    texts = texts.cast(pa.large_string())
    row_at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[row_at[0] : row_at[-1]]
    row_at = row_at - row_at[0]
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opening = row_at[:-1][row_at[:-1] < row_at[1:]]
    first[opening] = inside[opening]
    letters, start = data[inside], np.flatnonzero(first)
    words = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int64)
    encoded = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(words), pa.py_buffer(letters)).dictionary_encode()

    def per_text(found: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(found), row_at))

    capitals = 100 * per_text((data >= 65) & (data <= 90)) > MAX_CAPITAL_PERCENT * (np.diff(row_at) - per_text((data & 0xC0) == 0x80))
    return encoded, np.searchsorted(start, row_at), capitals, per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))) > 0


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """The 32-bit ``values`` from each start to the next, as bytes."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(values.astype(np.int32))])


def _unpacked(packed: pa.BinaryArray) -> np.ndarray:
    """All values of some packed rows."""
    at = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
    return np.frombuffer(packed.buffers()[2] or b"", np.uint8)[at[0] : at[-1]].view(np.int32)


def _blocks(docs: DataFrame, parts: int) -> DataFrame:
    """Per document its terms and their counts, by the codes of its block; and per block and part of the dictionary its words.

    The words of a row, parted by line feeds, have the codes from ``code`` on.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("part", pa.string()), ("content", pa.binary()), ("capitals", pa.bool_()), ("symbols", pa.bool_())]
        + [("terms", pa.binary()), ("counts", pa.binary()), ("block", pa.int64()), ("words_part", pa.int32()), ("code", pa.int32()), ("words", pa.string())]
    )

    def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in text_slices(batch.column("text"), BLOCK_MB):
                words, at, capitals, symbols = _block(batch.column("text")[a:b])
                known = words.dictionary.cast(pa.string())
                hashes = split_words(pc.binary_join(pa.ListArray.from_arrays([0, len(known)], known), "\n")).hashes
                part = (hashes % np.uint64(parts)).astype(int)
                order = np.argsort(part, kind="stable")
                code = np.empty(len(known), int)
                code[order] = np.arange(len(known))
                width = max(1, len(known))
                cells = np.repeat(np.arange(b - a) * width, np.diff(at)) + code[words.indices.to_numpy()]
                cells, counts = np.unique(cells, return_counts=True)
                starts = np.searchsorted(cells, np.arange(b - a + 1) * width)
                yield rows(
                    b - a, **{name: batch.column(name)[a:b] for name in ("doc_id", "part", "content")}, block=pa.array(np.full(b - a, block)),
                    capitals=pa.array(capitals), symbols=pa.array(symbols), terms=_packed(cells % width, starts), counts=_packed(counts, starts),
                )
                used, first = np.unique(part[order], return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(known)), pa.int32()), known.take(pa.array(order)))
                yield rows(len(used), block=pa.array(np.full(len(used), block)), words_part=pa.array(used), code=pa.array(first), words=pc.binary_join(lists, "\n"))
                block += 1

    return docs.mapInArrow(run, f"{FACTS}, terms binary, counts binary, block long, words_part int, code int, words string")


def _number(table: pa.Table) -> pa.Table:
    """Numbers for the words of one part of the dictionary, the same in every block."""
    lists = pc.split_pattern(table.column("words").combine_chunks(), "\n")
    numbers = lists.flatten().dictionary_encode().indices.to_numpy()
    starts = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    return pa.table({"block": table.column("block"), "words_part": table.column("words_part"), "code": table.column("code"), "numbers": _packed(numbers, starts)})


def term_counts(docs: DataFrame) -> DataFrame:
    """Per row its columns but ``text``, whether that has many ``capitals`` and any ``symbols``, and its ``n_words`` and different words ``n_terms``.

    ``docs`` has the columns ``doc_id``, ``part``, ``content`` and ``text``, which is not null.
    """
    blocks = saved(_blocks(docs, docs.count() // DOCUMENTS_PER_PART + 1), "term-blocks")
    words = blocks.where("words is not null").select("block", "words_part", "code", "words")
    terms = words.groupBy("words_part").applyInArrow(_number, "block long, words_part int, code int, numbers binary")
    texts = blocks.where("words is null").drop("words_part", "code", "words")
    facts = [f.name for f in texts.schema if f.name not in ("terms", "counts", "block")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_block, ids = None, []
        for batch in batches:
            block, is_text = batch.column("block").to_numpy(), batch.column("code").is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(block) != 0) | np.diff(is_text)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                rows = batch.slice(a, b - a)
                if block[a] != of_block:
                    of_block, ids = block[a], []
                if not is_text[a]:
                    # Sorted by their first code, the numbers of all parts make one list by code.
                    sizes = pc.binary_length(rows.column("numbers")).to_numpy() // 4
                    ids.append(np.repeat(rows.column("words_part").to_numpy().astype(np.int64) << 32, sizes) + _unpacked(rows.column("numbers")))
                    continue
                ids = [np.concatenate(ids)] if ids else [np.empty(0, np.int64)]
                # The block in compressed rows: where each row starts, its terms and their counts.
                starts = np.concatenate(([0], np.cumsum(pc.binary_length(rows.column("terms")).to_numpy() // 4)))
                columns, values = ids[0][_unpacked(rows.column("terms"))], _unpacked(rows.column("counts"))
                sums = np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[starts])
                nonzero = np.diff(np.searchsorted(np.flatnonzero((columns >= 0) & (values > 0)), starts))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in facts), pa.array(sums), pa.array(nonzero)], [*facts, "n_words", "n_terms"])

    # A block's terms come before its texts.
    rows = texts.unionByName(terms, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.col("code").isNull(), "code")
    return rows.mapInArrow(run, f"{FACTS}, n_words long, n_terms long")


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``fails``, the letters of all filters that a document fails, for every row.

    ``part`` is the language (null: empty). A null text counts as an empty one. Of texts that
    are the same, those of the smallest ``doc_id`` pass filter E, and so do rows without a ``doc_id``.
    """
    text, part = F.coalesce("text", F.lit("")), F.coalesce("lang", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), part.alias("part"), F.unhex(F.sha2(text, 256)).alias("content"), text.alias("text"))
    counted = saved(term_counts(rows), "term-counts")
    first = counted.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    tests = {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_terms") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        "C": F.col("capitals"),
        "D": F.col("symbols"),
        "E": F.col("first").isNull() & F.col("doc_id").isNotNull(),
    }
    fails = F.concat(*(F.when(failed, name).otherwise("") for name, failed in tests.items()))
    return counted.join(first, ["content", "doc_id"], "left").select("doc_id", "part", fails.alias("fails"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes, for every part of ``docs`` and every order of the five filters.

    Returns one row per ``part`` (language), ``filter_order`` and ``step`` (from 1), zeros included, with
    numbers of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed here
    and labelled ``quality`` or ``toxic`` 1 in any row of ``labels``), and ``shapley``, what the filter
    removes summed over all orders. Repeated rows count each time. No documents, no rows.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")))
    groups = failures(docs).join(marks, "doc_id", "left").groupBy("part", "fails", "quality", "toxic").count()
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = (
        groups.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("own", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("before", F.substring("filter_order", F.lit(1), F.col("step") - 1))
    )
    fails_own = F.col("fails").contains(F.col("own"))
    survived = F.call_function("translate", F.col("fails"), F.col("before"), F.lit("")) == F.col("fails")

    def total(condition, count=F.col("count")):
        return F.sum(F.when(condition, count).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(survived & ~fails_own).alias("kept"),
        total(survived & fails_own).alias("removed"),
        total(~survived & fails_own).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"),
        total(survived & fails_own & F.col("quality")).alias("good_lost"),
        total(survived & fails_own & F.col("toxic")).alias("toxic_lost"),
        # A filter comes first among those that a document fails in an equal share of all orders.
        total(fails_own, F.col("count") * (len(orders) / F.length("fails"))).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all ``documents`` with their ``labels`` (see :func:`audit`)."""
    return audit(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet"))


FILTER_AUDIT_SQL = r"""
WITH w AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
firsts AS (SELECT text, min(doc_id) AS first_id FROM w GROUP BY text),
marks AS (SELECT doc_id, bool_or(quality = 1) AS quality, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
f AS (
  SELECT part, coalesce(quality, false) AS quality, coalesce(toxic, false) AS toxic,
         CASE WHEN len(words) < 100 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN w.doc_id > first_id THEN 'E' ELSE '' END AS fails
  FROM w JOIN firsts USING (text) LEFT JOIN marks ON w.doc_id = marks.doc_id),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (
  SELECT part, filter_order, step, fails, quality, toxic, filter_order[step] AS own,
         contains(fails, filter_order[step]) AS fails_own, translate(fails, filter_order[1:step - 1], '') = fails AS survived
  FROM f, orders, range(1, 6) t(step)),
counts AS (
  SELECT part, filter_order, CAST(step AS INTEGER) AS step, own,
         count(*) FILTER (survived AND NOT fails_own) AS kept, count(*) FILTER (survived AND fails_own) AS removed,
         count(*) FILTER (NOT survived AND fails_own) AS redundant, count(*) FILTER (fails = own) AS unique_fails,
         count(*) FILTER (survived AND fails_own AND quality) AS good_lost, count(*) FILTER (survived AND fails_own AND toxic) AS toxic_lost
  FROM steps GROUP BY ALL)
SELECT * EXCLUDE (own), CAST(sum(removed) OVER (PARTITION BY part, own) AS BIGINT) AS shapley FROM counts
"""
