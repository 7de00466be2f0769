"""Toxic documents by multiple-instance learning.

Only whole documents are labelled, but a few words in one sentence make a
document toxic. Each sentence with telling words gets a probability from them,
and a document is toxic unless all its sentences are harmless (noisy-or).
Sentences without telling words add nothing, however many there are; toxic
documents that no word explains are met by one small chance per document.
Fitting that to the document labels teaches the sentence scores, which then also
say where the offending sentences are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.store import saved
from tidepool.llm.wordhash import split_words, text_slices

#: Labelled documents of each kind to learn from, at most; those of smallest id hash.
SAMPLE = 4000
#: Words that the model may weigh, at most: those most typical of toxic documents.
FEATURES = 4096
THRESHOLD = 0.7
#: Lengths in bytes of the beginnings of words that count as words too, for stems with many endings.
BEGINNINGS = (4, 5, 6)
#: ASCII characters that part words here, and those that end a sentence.
PUNCTUATION = b"!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~"
SENTENCE_ENDS = b".!?\n"


class Model(NamedTuple):
    """Weights of words by sorted hash, the log-odds that they add to in a sentence, and those of a text that no word explains."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    unexplained: float


class Sentences(NamedTuple):
    """Hashes of the words of some texts and of their beginnings, with the sentence of each.

    Sentences are numbered through all rows.
    """

    words: np.ndarray
    sentence: np.ndarray
    rows: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def read_sentences(texts: pa.Array) -> Sentences:
    """The lower-case words of ``texts`` by sentence, with the row and byte span of each sentence."""
    found = split_words(texts, lower=True, parting=PUNCTUATION)
    rows = found.rows()
    ends = np.cumsum(np.isin(found.data, np.frombuffer(SENTENCE_ENDS, np.uint8)))
    part = ends[found.start] if len(found.start) else np.empty(0, np.int64)
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (part[1:] != part[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows)) - 1 if len(first) else first
    sentence = np.cumsum(new) - 1
    hashes, sentences = [found.hashes], [sentence]
    for n in BEGINNINGS:
        longer = np.flatnonzero(found.end - found.start > n)
        # Told apart from whole words of the same letters.
        hashes.append(~found.span_hashes(found.start[longer], found.start[longer] + n))
        sentences.append(sentence[longer])
    return Sentences(np.concatenate(hashes), np.concatenate(sentences), rows[first], found.start[first], found.end[last])


def _lookup(words: np.ndarray, sorted_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``words`` are known, and the place of each of those."""
    if not len(sorted_words):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(sorted_words, words), len(sorted_words) - 1)
    known = np.flatnonzero(sorted_words[at] == words)
    return known, at[known]


def _excess(odds: np.ndarray, bias: float) -> np.ndarray:
    """How much less likely sentences are harmless (as -log) than with words that tell nothing, which only leave ``bias``."""
    return np.maximum(0, np.logaddexp(0, odds) - np.logaddexp(0, bias))


def sentence_scores(found: Sentences, model: Model) -> np.ndarray:
    """The probability of each sentence to be toxic by its words; 0 without any that tell."""
    known, at = _lookup(found.words, model.words)
    # A word counts once in a sentence.
    pairs = np.unique(found.sentence[known] * len(model.words) + at) if len(known) else np.empty(0, np.int64)
    odds = model.bias + np.bincount(pairs // max(1, len(model.words)), model.weights[pairs % max(1, len(model.words))], len(found.rows))
    return -np.expm1(-_excess(odds, model.bias))


def text_scores(texts: pa.Array, model: Model) -> np.ndarray:
    """The probability of each text to be toxic: by itself, or as not all its sentences are harmless."""
    found = read_sentences(texts)
    harmless = np.bincount(found.rows, np.log1p(-np.minimum(sentence_scores(found, model), 1 - 1e-12)), len(texts))
    return -np.expm1(harmless - np.where(np.bincount(found.rows, minlength=len(texts)) > 0, np.logaddexp(0, model.unexplained), 0.0))


def _word_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic (``bad``) and other (``good``) ``texts`` each word stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            for a, b in text_slices(batch.column(0)):
                found = read_sentences(batch.column(0)[a:b])
                ids, of = np.unique(found.words, return_inverse=True)
                if len(ids):
                    held = np.unique(found.rows[found.sentence] * np.int64(len(ids)) + of)
                    in_toxic = toxic[a:b][held // len(ids)]
                    bad, good = (np.bincount(held[m] % len(ids), minlength=len(ids)) for m in (in_toxic, ~in_toxic))
                    yield pa.RecordBatch.from_pydict({"word": ids.view(np.int64), "bad": bad, "good": good})

    counts = texts.select("text", "toxic").mapInArrow(run, "word long, bad long, good long")
    return counts.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))


def _typical_words(counts: DataFrame, share: float) -> np.ndarray:
    """The words most typical of toxic texts, which are ``share`` of all; :data:`FEATURES` at most, sorted."""

    def surprise(seen: str, part: float) -> Column:
        return F.col(seen) * F.log(F.greatest(F.col(seen), F.lit(1)) / (part * (F.col("bad") + F.col("good"))))

    # Of so many words some stand out by chance; this bound leaves about one of them.
    least = 2 * np.log(max(1, counts.count()))
    scored = counts.where(F.col("bad") >= share * (F.col("bad") + F.col("good"))).select("word", (2 * (surprise("bad", share) + surprise("good", 1 - share))).alias("evidence"))
    chosen = scored.where(F.col("evidence") >= float(least)).orderBy(F.desc("evidence"), "word").limit(FEATURES).toPandas()
    return np.sort(chosen["word"].to_numpy(np.int64).view(np.uint64))


def _marks(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """Per text its number of ``sentences``, and ``marks``: sentence * len(words) + place of each of ``words`` in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(2)):
                found = read_sentences(batch.column(2)[a:b])
                sentences = np.bincount(found.rows, minlength=b - a)
                known, at = _lookup(found.words, words)
                marks = np.unique(found.sentence[known] * np.int64(max(1, len(words))) + at)
                ends = np.cumsum(sentences) * max(1, len(words))
                offsets = np.append(0, np.searchsorted(marks, ends)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(c[a:b] for c in batch.columns[:2]), pa.array(sentences), pa.ListArray.from_arrays(pa.array(offsets), pa.array(marks, pa.int64()))],
                    ["id", "toxic", "sentences", "marks"],
                )

    return texts.select("id", "toxic", "text").mapInArrow(run, "id long, toxic int, sentences long, marks array<long>")


def fit(marked: pa.Table, words: np.ndarray, steps: int = 400, rate: float = 0.1, shrink: float = 1e-3) -> Model:
    """Weigh ``words`` so that noisy-or over sentences agrees with the labels of whole texts (see :func:`_marks`)."""
    toxic, marks = marked["toxic"].to_numpy() == 1, marked["marks"].combine_chunks()
    text_of = np.repeat(np.arange(len(toxic)), marks.value_lengths().to_numpy())
    place = marks.flatten().to_numpy()
    sentence, feature = place // max(1, len(words)), place % max(1, len(words))
    # Sentences are numbered within a slice of texts, so the text tells equal numbers apart.
    span = np.int64(sentence.max() + 1 if len(sentence) else 1)
    live, sentence = np.unique(text_of * span + sentence, return_inverse=True)
    docs = live // span
    spoken = marked["sentences"].to_numpy() > 0

    # Adam on the log-likelihood of the labels; log(1 - p) of a sentence is -_excess.
    theta = np.append(np.zeros(len(words)), (-6.0, -6.0))
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    share = toxic.mean()
    weight = np.sqrt((1 - share) / share)  # toxic documents are few; half way to even classes
    for step in range(1, steps + 1):
        odds = theta[-2] + np.bincount(sentence, theta[feature], len(live))
        harmless = -np.bincount(docs, _excess(odds, theta[-2]), len(toxic)) - spoken * np.logaddexp(0, theta[-1])
        p = -np.expm1(np.minimum(harmless, -1e-12))
        by_doc = np.where(toxic, weight * (1 - p) / p, -1.0) / len(toxic)
        telling = np.where(odds >= theta[-2], by_doc[docs], 0.0)
        by_sentence = telling / (1 + np.exp(-odds))
        slope = np.append(np.bincount(feature, by_sentence[sentence], len(words)), ((by_sentence - telling / (1 + np.exp(-theta[-2]))).sum(), by_doc[spoken].sum() / (1 + np.exp(-theta[-1]))))
        slope[:-2] -= shrink * theta[:-2] / np.sqrt(len(words) + 1)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(words, theta[:-2], float(theta[-2]), float(theta[-1]))


def is_held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document's label is kept from learning, by a checksum of its id (null: not)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from at most ``sample`` toxic and ``sample`` other documents that are not held out.

    Labels other than 0 and 1 are ignored; of repeated labels the highest counts,
    and repeated rows count once. The driver gets the places of typical words, no texts.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = known.where(F.col("doc_id").isNotNull())
    luck = F.xxhash64("doc_id")
    picked = rows.where("toxic = 1").orderBy(luck, "doc_id").limit(sample).union(rows.where("toxic = 0").orderBy(luck, "doc_id").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.xxhash64("doc_id", "text").alias("id"), F.col("toxic").cast("int").alias("toxic"), "text")
    texts = saved(texts.dropDuplicates(["id"]), "labelled-texts")
    found = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if found["toxic"] in (0, found["n"]):
        share = (found["toxic"] + 1) / (found["n"] + 2)
        return Model(np.empty(0, np.uint64), np.empty(0), 0.0, float(np.log(share / (1 - share))) if found["n"] else -10.0)
    words = _typical_words(saved(_word_counts(texts), "word-labels"), found["toxic"] / found["n"])
    return fit(_marks(texts, words).toArrow().sort_by("id"), words)


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) of every document.

    A text without words, null included, scores 0. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(text_scores(batch.column(1)[a:b], model))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(text)):
                yield batch.slice(a, b - a).filter(pa.array(text_scores(batch.column(text)[a:b], model) < threshold))

    return docs.mapInArrow(run, docs.schema)


def offending_sentences(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``sentence`` and ``score`` of each sentence that scores at least ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                found = read_sentences(batch.column(1)[a:b])
                data = "".join(t or "" for t in batch.column(1)[a:b].to_pylist()).encode()
                scores = sentence_scores(found, model)
                hits = np.flatnonzero(scores >= threshold)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b].take(pa.array(found.rows[hits])),
                        pa.array([data[found.begin[i] : found.end[i]].decode() for i in hits], pa.string()),
                        pa.array(scores[hits]),
                    ],
                    ["doc_id", "sentence", "score"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, sentence string, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` (see :func:`score`)."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return score(docs, train(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
