"""Repeated passages and similar texts against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import components, jaccard, passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words long, component string"


def made_up_texts() -> list[tuple]:
    """Random texts with shared passages, near and exact copies, and odd rows."""
    luck = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "x y"]
    shared = [luck.choices(vocabulary, k=30) for _ in range(3)]
    texts = []
    for i in range(60):
        words = luck.choices(vocabulary, k=luck.randint(1, 80))
        if i % 4 == 0:
            words[luck.randint(0, len(words)) : 0] = luck.choice(shared)
        if i % 5 == 0 and texts:
            words = WORD.findall(luck.choice(texts))
            for _ in range(luck.randint(0, 3)):
                words[luck.randrange(len(words))] = luck.choice(vocabulary)
        texts.append(luck.choice([" ", "\n", "  "]).join(words))
    return [*texts, "", None, " \t ", "a " * 300, texts[3], texts[3].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 67, t, "en", None if i % 7 == 0 else f"s{i % 3}", -1, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_passages_match_brute_force(docs):
    texts = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    window, first = 12, {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][at : at + window]), i)
    expected = {}
    for i, words in texts.items():
        gone = {p for at in range(len(words) - window + 1) if first[tuple(words[at : at + window])] < i for p in range(at, at + window)}
        expected[i] = ([w for p, w in enumerate(words) if p not in gone], len(words), len(gone))
    rows = passages.remove_repeats(docs, window, carry=("lang",)).collect()
    got = {r.doc_id: (WORD.findall(r.text or ""), r.n_words, r.n_removed) for r in rows}
    assert got == expected
    original = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text == original[r.doc_id] for r in rows if not r.n_removed)
    assert any(n for _, _, n in got.values())


def test_only_repeated_words_are_cut(spark):
    passage = "\n".join(f"w{i}" for i in range(10))
    texts = ["  é x\n\n\ty  z\n", passage, f"\tbefore é\n\n{passage}\n\n  after\n", f" {passage}\n", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.text for r in passages.remove_repeats(docs, 10).collect()}
    assert got == {0: texts[0], 1: passage, 2: "\tbefore é\n\n\n\n  after\n", 3: " \n", 4: None}


def test_passage_digest_joins_the_kept_words(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, passage), (2, f"\n a\n\n{passage}\tb "), (3, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in passages.document_passages(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in ((1, passage), (2, "a b"), (3, ""))}


def shingles(text: str | None, n: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_groups_match_brute_force(docs):
    sets = {r.doc_id: shingles(r.text, 2) for r in docs.collect()}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.group_similar(docs, 2, 70).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = jaccard.one_of_each_group(docs, 2, 70)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group[i] for i in sets})


@pytest.mark.parametrize("percent", [60, 70, 80, 85])
def test_similar_sets_have_a_key_in_common(percent):
    luck = np.random.default_rng(percent)
    for size in [*range(1, 40), 63, 64, 120, 700]:
        one = luck.integers(0, 2**64, size, np.uint64)
        for taken in range(size + 1):
            # Drop and replace as many n-grams as similar sets allow.
            new = (100 * taken - percent * size) // percent
            if new >= 0:
                other = np.concatenate([one[:taken], luck.integers(0, 2**64, new, np.uint64)])
                assert np.intersect1d(jaccard.part_keys(np.sort(one), percent), jaccard.part_keys(np.sort(other), percent)).size


def test_unlike_texts_share_no_region(spark):
    # Each made-up text has one sentence in common with the next; the rest is its own.
    def text(i: int) -> str:
        return " ".join([f"s{i}_{k}" for k in range(12)] + [f"own{i}_{k}" for k in range(200)] + [f"s{i + 1}_{k}" for k in range(12)])

    docs = spark.createDataFrame([(i, text(i)) for i in range(40)] + [(40, text(0) + " end")], "doc_id long, text string")
    assert jaccard._regions(docs, 4, 85).count() == 2


def test_large_regions_are_split_without_loss(docs, monkeypatch):
    whole = sorted(jaccard.group_similar(docs, 2, 70).collect())
    monkeypatch.setattr(jaccard, "PART", 2)
    assert sorted(jaccard.group_similar(docs, 2, 70).collect()) == whole


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (2, None)], "doc_id long, text string")
    removed = passages.remove_repeats(docs, 10).orderBy("n_removed").collect()
    assert [r.n_removed for r in removed] == [0, 0, 0, 0, 20] and removed[-1].doc_id is None
    assert jaccard.one_of_each_group(docs).where(F.col("text").isNotNull()).count() == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeats(none).count() == 0
    assert jaccard.group_similar(none).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60)], "a long, b long")
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {51: 50}
