"""A hidden Markov language model over words.

Hidden states stand for kinds of text (a language, a register). Baum-Welch
training runs over all training texts: every task returns its expected counts,
and their sums give the next model. The likelihood of a text is exact, by the
scaled forward recursion over all its words.

Frequent words are symbols of their own. Every other word is drawn from a class
(by its last two bytes) in proportion to its count plus one, so the words that a
state can emit stay bounded while the counts behind them cover every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.store import saved
from tidepool.llm.wordhash import mix, split_words, text_slices

#: Hidden states; words that are symbols; classes of other words; words whose counts every task holds.
STATES, SYMBOLS, CLASSES, KNOWN = 8, 32_768, 512, 262_144
#: Passes over all training texts, and over the sample that gives the first model.
PASSES, WARM_UP = 2, 12
#: Words of the sample at most, and the length of the pieces that training texts are cut into.
SAMPLE_WORDS, PIECE = 200_000, 256
#: Hash of the token that ends every text; words are lower case, so none has this one by design.
END = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Counts of the most frequent words by sorted hash, and the symbol of each (-1: by class)."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray


class Model(NamedTuple):
    """Chances of the first state, of moving from state to state, and of each symbol by state."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each token of ``texts``, ends included, and where each text begins."""
    words = split_words(texts, lower=True)
    n = len(words.offsets) - 1
    last = words.end - 1
    before = np.maximum(last - 1, words.start)
    kinds = (mix(words.data[last].astype(np.uint64) * np.uint64(256) + words.data[before]) % np.uint64(CLASSES)).astype(np.int32)
    return (
        np.insert(words.hashes, words.offsets[1:], END),
        np.insert(kinds, words.offsets[1:], 0),
        words.offsets + np.arange(n + 1),
    )


def to_symbols(tokens: np.ndarray, kinds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each token, and its training count (-1 where the vocabulary doesn't hold it)."""
    if not len(vocabulary.words):
        return kinds, np.full(len(tokens), -1)
    at = np.minimum(np.searchsorted(vocabulary.words, tokens), len(vocabulary.words) - 1)
    held = vocabulary.words[at] == tokens
    symbols = np.where(held, vocabulary.symbols[at], -1)
    return np.where(symbols < 0, kinds, symbols + CLASSES), np.where(held, vocabulary.counts[at], -1)


def in_step(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from long to short, and how many of them are longer than each position."""
    order = np.argsort(-lengths, kind="stable")
    return order, len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")


def log_likelihood(symbols: np.ndarray, begin: np.ndarray, model: Model) -> np.ndarray:
    """Natural log-probability of each sequence; ``begin`` has one entry more than there are sequences."""
    order, active = in_step(np.diff(begin))
    start, emit = begin[:-1][order], model.emit.T.copy()
    total, alpha = np.zeros(len(order)), np.broadcast_to(model.first, (len(order), len(model.first)))
    for t, n in enumerate(active):
        alpha = (alpha[:n] if t == 0 else alpha[:n] @ model.move) * emit[symbols[start[:n] + t]]
        scale = alpha.sum(axis=1)
        total[:n] += np.log(scale)
        alpha = alpha / scale[:, None]
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(symbols: np.ndarray, begin: np.ndarray, model: Model) -> Model:
    """How often each state begins, each move happens and each symbol is emitted, by the model's own lights."""
    order, active = in_step(np.diff(begin))
    start, emit = begin[:-1][order], model.emit.T.copy()
    alphas, seen = [], []
    for t, n in enumerate(active):
        chance = emit[symbols[start[:n] + t]]
        alpha = (np.broadcast_to(model.first, chance.shape) if t == 0 else alphas[-1][:n] @ model.move) * chance
        scale = alpha.sum(axis=1, keepdims=True)
        alphas.append(alpha / scale)
        seen.append(chance / scale)
    move, states = np.zeros_like(model.move), np.empty((len(symbols), len(model.first)))
    beta = np.ones((0, len(model.first)))
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        if t + 1 < len(active):
            ahead = beta * seen[t + 1]
            move += alphas[t][: len(ahead)].T @ ahead
            beta = ahead @ model.move.T
        beta = np.concatenate((beta, np.ones((n - len(beta), len(model.first)))))
        states[start[:n] + t] = alphas[t] * beta
    first = states[begin[:-1][np.diff(begin) > 0]].sum(axis=0)
    emitted = np.stack([np.bincount(symbols, s, model.emit.shape[1]) for s in states.T])
    return Model(first, move * model.move, emitted)


def pieces(begin: np.ndarray) -> np.ndarray:
    """Cut sequences into pieces of at most :data:`PIECE` tokens."""
    return np.union1d(begin, np.concatenate([np.arange(a, b, PIECE) for a, b in zip(begin[:-1], begin[1:])] or [begin]))


def estimate(counts: Model, overall: np.ndarray) -> Model:
    """The model that fits some expected counts; ``overall`` chances of symbols count as a few more tokens."""
    emit = counts.emit + 0.02 * counts.emit.sum(axis=1, keepdims=True) * overall + overall
    first, move = counts.first + 1, counts.move + 1
    return Model(first / first.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def first_model(symbols: np.ndarray, begin: np.ndarray, overall: np.ndarray) -> Model:
    """A model fitted to a sample, from states that each saw other texts."""
    luck = np.random.default_rng(7)
    kind = np.repeat(luck.integers(0, STATES, len(begin) - 1), np.diff(begin))
    emitted = np.stack([np.bincount(symbols[kind == s], minlength=len(overall)) for s in range(STATES)]).astype(float)
    stay = np.full((STATES, STATES), 1.0) + 50 * STATES * np.eye(STATES)
    model = estimate(Model(np.ones(STATES), stay, emitted), overall)
    cut = pieces(begin)
    for _ in range(WARM_UP):
        model = estimate(expected_counts(symbols, cut, model), overall)
    return model


def is_held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training, by a checksum of its id (null: not)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def count_words(texts: DataFrame) -> DataFrame:
    """Training count and class of every word of ``text``: columns ``word`` (hash), ``kind``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, kinds, _ = map(np.concatenate, zip(*(read_tokens(batch.column(0)[a:b]) for a, b in text_slices(batch.column(0)))))
            words, first, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "kind": kinds[first], "n": n})

    counted = texts.select("text").mapInArrow(run, "word long, kind int, n long")
    return counted.groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n"))


def score(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out, and score all.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (by
    word counts plus one alone) and ``score``, both log10 probabilities of the
    whole text. A null text counts as empty. Other columns are ignored.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    training = docs.where(~is_held_out(F.col("doc_id")))
    counts = saved(count_words(training), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()

    # The words with more than so many occurrences, at most KNOWN of them; there are few different numbers of occurrences.
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    left_out = sizes.n[sizes.words.cumsum() > KNOWN]
    top = counts.where(F.col("n") > int(left_out.max() if len(left_out) else 0)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words = top.word.to_numpy().astype(np.int64).view(np.uint64)
    by_count = np.where(np.arange(len(top)) < SYMBOLS, np.arange(len(top)), -1)
    order = np.argsort(words)
    vocabulary = Vocabulary(words[order], top.n.to_numpy()[order], by_count[order])

    # One row per class: the counts plus one of its words that are no symbols, and one for all unseen words.
    by_class = {r["kind"]: (r["mass"], r["seen"]) for r in counts.groupBy("kind").agg(F.sum(F.col("n") + 1).alias("mass"), F.sum("n").alias("seen")).collect()}
    mass, seen = (np.array([by_class.get(k, (0, 0))[i] for k in range(CLASSES)], float) for i in (0, 1))
    named = top[:SYMBOLS]
    mass += 1 - np.bincount(named.kind.astype(int), named.n + 1, CLASSES)
    seen -= np.bincount(named.kind.astype(int), named.n, CLASSES)
    overall = np.concatenate((seen + 1, named.n.to_numpy() + 1.0))
    overall /= overall.sum()
    log_mass = np.concatenate((np.log10(mass), np.zeros(len(named))))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                tokens, kinds, begin = read_tokens(batch.column(0)[a:b])
                symbols = to_symbols(tokens, kinds, vocabulary)[0].astype(np.int32)
                yield pa.RecordBatch.from_pydict({"symbols": [symbols[i:j][:PIECE] for i, j in zip(begin[:-1], begin[1:])]})

    luck = F.xxhash64("doc_id")
    picked = training.orderBy(luck, "row").limit(SAMPLE_WORDS // PIECE).select("text").mapInArrow(sample, "symbols array<int>").toPandas().symbols
    lengths = np.array([len(x) for x in picked], np.int64)
    model = first_model(np.concatenate([*picked, np.empty(0, np.int32)]).astype(np.int64), np.concatenate(([0], np.cumsum(lengths))), overall)

    for _ in range(PASSES):
        model = estimate(_train(training, vocabulary, model), overall)
    return _score(docs, counts, vocabulary, model, log_mass, totals["n"], totals["v"])


def _train(training: DataFrame, vocabulary: Vocabulary, model: Model) -> Model:
    """Expected counts over all training texts: one row per state and symbol or move from each task."""
    k, n = model.emit.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, n + k + 1))
        for batch in batches:
            for a, b in text_slices(batch.column(0), 4):
                tokens, kinds, begin = read_tokens(batch.column(0)[a:b])
                got = expected_counts(to_symbols(tokens, kinds, vocabulary)[0], pieces(begin), model)
                sums += np.concatenate((got.emit, got.move, got.first[:, None]), axis=1)
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_pydict({"at": used.astype(np.int32), **{f"s{i}": sums[i, used] for i in range(k)}})

    names = [f"s{i}" for i in range(k)]
    rows = training.select("text").mapInArrow(run, "at int, " + ", ".join(f"{c} double" for c in names))
    total = rows.groupBy("at").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
    sums = np.zeros((k, n + k + 1))
    sums[:, total["at"].to_numpy()] = total[names].to_numpy().T
    return Model(sums[:, -1], sums[:, n:-1], sums[:, :n])


def _score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model, log_mass: np.ndarray, n: int, v: int) -> DataFrame:
    """Scores of all documents; counts that tasks don't hold are joined to the words that need them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(a, *read_tokens(batch.column(2)[a:b])) for a, b in text_slices(batch.column(2))]
            symbols, sizes, known, logs, rare = [], [], [], [], []
            for _, tokens, kinds, begin in parts:
                symbol, count = to_symbols(tokens, kinds, vocabulary)
                rows = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
                held = count >= 0
                symbols.append(symbol.astype(np.int32))
                sizes.append(np.diff(begin))
                known.append(np.bincount(rows[held], minlength=len(begin) - 1))
                own = np.log10(np.maximum(count, 0) + 1)
                # A word of a class has its share of the class; symbols stand for themselves.
                logs.append(np.stack([np.bincount(rows, x, len(begin) - 1) for x in (own, np.where(symbol < CLASSES, own - log_mass[symbol], 0))]))
                rare += np.split(tokens[~held].view(np.int64), np.searchsorted(rows[~held], np.arange(1, len(begin) - 1)))
            sizes, (base, inner) = np.concatenate(sizes), np.concatenate(logs, axis=1)
            likely = log_likelihood(np.concatenate(symbols), np.concatenate(([0], np.cumsum(sizes))), model) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *map(pa.array, (sizes, np.concatenate(known), base, likely + inner)), pa.array(rare, pa.list_(pa.int64()))],
                ["row", "doc_id", "n_tokens", "known", "base", "likely", "rare"],
            )

    schema = "row long, doc_id long, n_tokens long, known long, base double, likely double, rare array<long>"
    scored = saved(docs.mapInArrow(run, schema), "text-scores")
    rest = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rest = rest.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("known") + more).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (F.col("likely") + logs).alias("score"),
    )


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of all ``documents`` (see :func:`score`)."""
    return score(spark.read.parquet(f"{base_dir}/documents.parquet"))
