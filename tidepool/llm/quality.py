"""Text quality by weak supervision: rules vote or abstain, and their accuracies are estimated.

Each rule looks at a few counts of a text and votes "poor", "good" or not at
all. Expectation-maximisation over the vote patterns of all documents estimates
how often each rule is right, without labels, and gives every document the
probability that it is good.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.store import saved
from tidepool.llm.wordhash import split_words, text_slices, whole_windows, window_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters", "n_marks")
SYMBOLS = b"#*$%&|<>"
#: Texts with fewer words, or with more than half of them in repeated runs, always fail.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
REPEAT_WINDOW = 3
#: Shares of votes good, poor and none that a rule is expected to give to poor and to good texts.
EXPECTED = ((0.7, 0.25, 0.05), (0.948, 0.002, 0.05))
EXPECTED_SHARE = 0.1
#: Share of good texts that a rule calls poor, at most.
FALSE_ALARMS = 0.002


class Rule(NamedTuple):
    """Votes poor where ``count`` exceeds ``poor`` percent of ``of``, good where it is at most ``good`` percent."""

    name: str
    count: str
    of: str
    poor: float
    good: float


RULES = (
    Rule("symbols", "n_symbols", "n_words", 20, 5),
    Rule("repetition", "n_repeat_words", "n_words", 30, 10),
    Rule("lines", "n_dup_lines", "n_lines", 60, 20),
    Rule("capitals", "n_capitals", "n_letters", 50, 20),
    Rule("marks", "n_marks", "n_words", 50, 15),
    Rule("long_words", "word_chars", "n_words", 1500, 1100),
)


def _per_row(found: np.ndarray, row_at: np.ndarray) -> np.ndarray:
    """How many positions of ``found`` lie in each row."""
    return np.diff(np.searchsorted(found, row_at))


def _repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its row has it more than once, and whether it is the first one there."""
    order = np.lexsort((np.arange(len(keys)), keys, rows))
    k, r = keys[order], rows[order]
    same = (k[1:] == k[:-1]) & (r[1:] == r[:-1])
    many, first = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    many[order[1:]] |= same
    many[order[:-1]] |= same
    first[order[1:]] = ~same
    return many, first


def count_slice(texts: pa.Array) -> list[np.ndarray]:
    """The columns :data:`COUNTS` of some texts."""
    words = split_words(texts)
    data, n_rows = words.data, len(words.offsets) - 1
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    row_at = np.concatenate(([0], np.cumsum(sizes)))
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    rows = words.rows()
    word_chars = np.bincount(rows, chars[words.end] - chars[words.start], n_rows).astype(np.int64)
    symbols = np.flatnonzero(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)

    cut = np.union1d(np.flatnonzero(data == 10) + 1, row_at)
    begin, end = cut[:-1], cut[1:]
    begin, end = begin[begin < end], end[begin < end]
    end = end - (data[end - 1] == 10)
    has_word = np.searchsorted(words.start, begin) < np.searchsorted(words.start, end)
    begin, end = begin[has_word], end[has_word]
    line_rows = np.searchsorted(row_at, begin, side="right") - 1
    _, first_line = _repeated(words.span_hashes(begin, end), line_rows)

    inside = whole_windows(words.offsets, REPEAT_WINDOW)
    at = np.flatnonzero(inside)
    again, _ = _repeated(window_hashes(words.hashes, REPEAT_WINDOW)[at], rows[at])
    covered = np.zeros(len(words.hashes), bool)
    for k in range(REPEAT_WINDOW):
        covered[at[again] + k] = True
    return [
        np.diff(words.offsets),
        word_chars,
        _per_row(symbols, row_at),
        np.bincount(line_rows[~first_line], minlength=n_rows),
        np.bincount(rows[covered], minlength=n_rows),
        np.bincount(line_rows, minlength=n_rows),
        _per_row(np.flatnonzero(upper), row_at),
        _per_row(np.flatnonzero(upper | lower), row_at),
        _per_row(np.flatnonzero(data == ord("!")), row_at),
    ]


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the columns :data:`COUNTS` of every ``text`` (null: all zero)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                counts = count_slice(batch.column(1)[a:b])
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *(pa.array(c, pa.int64()) for c in counts)], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{c} long" for c in ("doc_id", *COUNTS)))


def vote(rule: Rule) -> Column:
    """1 (poor), 0 (good) or -1 (no vote); texts without anything to measure get no vote."""
    share = 100 * F.col(rule.count)
    return (
        F.when(F.col(rule.of) == 0, -1)
        .when(share > rule.poor * F.col(rule.of), 1)
        .when(share <= rule.good * F.col(rule.of), 0)
        .otherwise(-1)
    )


def fit_accuracies(votes: np.ndarray, weights: np.ndarray, steps: int = 100) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns and how many documents have each.

    Returns the log-odds that a document is poor before any vote, and per rule
    the change of the log-odds by a vote of good, poor and none. The estimates
    start from :data:`EXPECTED`, which counts as much as :data:`EXPECTED_SHARE`
    of the documents: poor texts differ in what is wrong with them, so without it
    the most frequent fault alone would become the poor class.
    """
    cast = np.stack([votes == v for v in (0, 1, -1)], axis=2).astype(float)
    poor = np.where((votes == 1).any(axis=1), 0.95, 0.001)
    change = np.zeros((votes.shape[1], 3))
    prior = 0.0
    expected = EXPECTED_SHARE * weights.sum() * np.array(EXPECTED)
    for _ in range(steps):
        a, b = weights * poor, weights * (1 - poor)
        prior = float(np.log((a.sum() + 1) / (b.sum() + 1)))
        given_poor = (np.einsum("p,prv->rv", a, cast) + expected[0]) / (a.sum() + expected[0].sum())
        given_good = (np.einsum("p,prv->rv", b, cast) + expected[1]) / (b.sum() + expected[1].sum())
        # Else a frequent single fault would pass for a habit of good texts.
        given_good[:, 1] = np.minimum(given_good[:, 1], FALSE_ALARMS)
        change = np.log(given_poor / given_good)
        change[:, 0] = np.minimum(change[:, 0], 0)
        change[:, 1] = np.maximum(change[:, 1], 0)
        change[:, 2] = 0
        poor = 1 / (1 + np.exp(-np.clip(prior + np.einsum("prv,rv->p", cast, change), -500, 500)))
    return prior, change


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """Counts, probability of being good and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``p_good``, one row per input row. A text fails outright with fewer than 50
    words (null and empty ones too) or more than half of its words in repeated
    three-word runs; of the others, those with ``p_good`` of at least
    ``threshold`` are kept. An empty table gives an empty result.
    """
    counts = saved(text_counts(docs), "text-counts").withColumns({f"vote_{r.name}": vote(r) for r in rules})
    names = [f"vote_{r.name}" for r in rules]
    # At most three votes to the power of the number of rules.
    patterns = counts.groupBy(names).count().collect()
    prior, change = (
        fit_accuracies(np.array([[p[n] for n in names] for p in patterns]), np.array([p["count"] for p in patterns], float))
        if patterns
        else (0.0, np.zeros((len(rules), 3)))
    )
    odds = F.lit(prior)
    for name, (good, poor, none) in zip(names, change.tolist()):
        odds += F.when(F.col(name) == 0, good).when(F.col(name) == 1, poor).otherwise(none)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    p_good = 1 / (1 + F.exp(odds))
    return counts.select("doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & (p_good >= threshold)).alias("kept"), p_good.alias("p_good"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdicts on all ``documents`` (see :func:`judge`)."""
    return judge(spark.read.parquet(f"{base_dir}/documents.parquet"))
