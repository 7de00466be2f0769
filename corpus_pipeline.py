"""From raw documents to token ids: drop toxic and copied text, mix the sources, encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, base_dir) and
returns the rows that go on; all but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, jaccard, mixing, passages, toxicity
from tidepool.llm.store import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not find toxic."""
    docs = docs.select(*COLUMNS)
    return toxicity.without_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))


def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with at least 80% of their five-word shingles in common."""
    return jaccard.one_of_each_group(docs.select(*COLUMNS), n=5, percent=80)


def drop_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has, else unchanged; those with nothing left go."""
    kept = passages.remove_repeats(docs, carry=("lang", "source"))
    kept = kept.where("n_words = 0 or n_removed < n_words").withColumn("n_chars", F.length(F.coalesce("text", F.lit(""))).cast("long"))
    return kept.select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mix(docs.select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ``ids`` of every document and the hash of the text they decode to, by the ranks in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.round_trip(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar_texts", drop_similar),
    ("repeated_passages", drop_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name)
    return docs
