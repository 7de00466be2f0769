"""Near duplicates by MinHash against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import minhash

DDL = "doc_id long, text string, content string, row int"


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def by_pairs(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    """Component ids by comparing each document with each other one."""
    sets = [shingles(text, n) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in set(label)}
    return sorted(((r[0], len(s), least[x]) for r, s, x in zip(rows, sets, label)), key=repr)


def compare(spark, rows: list[tuple], n: int = 2, percent: int = 80) -> None:
    docs = spark.createDataFrame([(*r, "other", 1) for r in rows], DDL)
    found = [tuple(r) for r in minhash.group_near_duplicates(docs, n, percent).collect()]
    assert all(kept == (doc_id == component) for doc_id, _, component, kept in found)
    assert sorted((r[:3] for r in found), key=repr) == by_pairs(rows, n, percent)


def test_chains_of_similar_texts_and_odd_rows(spark):
    luck = random.Random(5)
    rows = []
    for family in range(12):
        words = [f"w{family}x{i}" for i in range(60)]
        for _ in range(14):
            # Each text differs a little from the one before it, so the ends of a chain share little.
            words[luck.randrange(60)] = f"n{luck.random()}"
            words[luck.randrange(60)] = f"n{luck.random()}"
            rows.append((len(rows), " ".join(words)))
    odd = [None, "", " \n", "one", "ONE", "one two", "ß ẞ", "ß ẞ", "word " * 50_000, " ".join(map(str, range(40_000)))]
    rows += [(1000 + i, text) for i, text in enumerate(odd)] + rows[:5] + [(None, rows[0][1]), (None, "alone here")]
    luck.shuffle(rows)
    compare(spark, rows)


def test_groups_of_a_bucket_meet_in_blocks(spark, monkeypatch):
    """Without links to the first document of a bucket, the comparison in blocks alone joins the groups."""
    monkeypatch.setattr(minhash, "BLOCK", 100)
    luck = random.Random(6)
    rows = []
    for family in range(8):
        words = [f"w{family}x{i}" for i in range(50)]
        for i in range(5):
            rows.append((len(rows), " ".join(words[:45] + [f"{family}y{i}z{j}" for j in range(luck.randrange(3))])))
    docs = spark.createDataFrame([(i, text, bytes([i])) for i, text in rows], "doc_id long, text string, content binary")
    described = minhash.saved(minhash._describe(docs, 2), "described")
    members = described.select(F.explode("bands").alias("key"), F.col("row").alias("node"), F.col("row").alias("label"))
    full = minhash.saved(minhash._sets(docs, described, described.select("row"), 2), "sets")
    found = {tuple(r) for r in minhash._across(described, full, members, 80).collect()}
    sets = {r["row"]: shingles(rows[r["doc_id"]][1], 2) for r in described.collect()}
    similar = {(a, b) for a in sets for b in sets if a != b and sets[a] != sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert similar and {frozenset(x) for x in similar} == {frozenset(x) for x in found if sets[x[0]] != sets[x[1]]}


def test_minima_match_as_often_as_sets_agree():
    luck = np.random.default_rng(1)
    values = luck.integers(0, 1 << 63, 3000).astype(np.uint64)
    a, b = minhash.minima([np.sort(values[:2000]), np.sort(values[500:2500])])
    assert abs((a == b).mean() - 0.6) < 0.09


def test_no_rows(spark):
    assert minhash.group_near_duplicates(spark.createDataFrame([], DDL)).collect() == []
