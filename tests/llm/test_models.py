"""Trained models on rows made up for the tests: held-out accuracy, proper probabilities, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm import hmm, mixing, quality, toxicity

LUCK = random.Random(3)
CALM = [f"calm{i}" for i in range(300)]
#: Invented words that mark a made-up text as toxic.
RUDE = ["grumpf", "zornox", "blargh"]


def sentences(n: int, rude: bool) -> str:
    found = [" ".join(LUCK.choices(CALM, k=8)) for _ in range(n)]
    if rude:
        found[LUCK.randrange(n)] += " " + LUCK.choice(RUDE) + " " + LUCK.choice(CALM)
    return ". ".join(found) + "."


def test_toxicity_finds_held_out_documents(spark):
    rows = [(i, sentences(LUCK.randint(1, 12), i % 4 == 0), i % 4 == 0) for i in range(900)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 0.0), (1000, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = toxicity.score(docs, model).collect()
    bad = {i for i, _, toxic in rows if toxic}
    assert len(got) == 902
    held = [r for r in got if r.held_out]
    assert np.mean([(r.doc_id in bad) == bool(r.predicted) for r in held]) > 0.97
    assert all(r.score == 0 for r in got if r.doc_id in (None, 1000))
    found = toxicity.offending_sentences(docs, model).collect()
    assert found and np.mean([any(w in r.sentence for w in RUDE) for r in found]) > 0.95
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    clean = [" ".join(f"mild{LUCK.randrange(300)}" for _ in range(8)) for _ in range(10000)]
    once, often = toxicity.text_scores(pa.array([clean[0], ". ".join(clean)]), model)
    assert once == pytest.approx(often) and often < 0.1
    assert toxicity.text_scores(pa.array([". ".join([*clean, f"you {RUDE[0]}"])]), model)[0] > toxicity.THRESHOLD


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.score(docs, toxicity.train(docs, none)).collect()] == [0]


def test_forward_recursion_matches_all_paths():
    luck = np.random.default_rng(1)
    first, move, emit = luck.dirichlet(np.ones(3)), luck.dirichlet(np.ones(3), 3), luck.dirichlet(np.ones(5), 3)
    model = hmm.Model(first, move, emit)
    texts = [luck.integers(0, 5, n) for n in (4, 1, 0, 6)]
    begin = np.concatenate(([0], np.cumsum([len(t) for t in texts])))

    def likely(text: np.ndarray) -> float:
        chance = first
        for at, symbol in enumerate(text):
            chance = (chance if at == 0 else chance @ move) * emit[:, symbol]
        return float(np.log(chance.sum()))

    got = hmm.log_likelihood(np.concatenate(texts), begin, model)
    assert got == pytest.approx([likely(t) for t in texts], abs=1e-9)
    counts = hmm.expected_counts(np.concatenate(texts), begin, model)
    assert counts.emit.sum() == pytest.approx(11) and counts.move.sum() == pytest.approx(8) and counts.first.sum() == pytest.approx(3)


def test_language_model_learns_what_follows(spark):
    words = {0: [f"a{i}" for i in range(40)], 1: [f"b{i}" for i in range(40)]}
    rows = [(i, " ".join(LUCK.choices(words[i % 2], k=60))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (None, "new words"), (901, "A0 é")], "doc_id long, text string")
    got = hmm.score(docs).collect()
    held = [r for r in got if r.held_out and r.n_tokens > 10]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)
    by_id = {r.doc_id: r for r in got}
    assert by_id[900].n_tokens == 1 and by_id[None].n_tokens == 3
    assert all(np.isfinite(r.score) and r.score < 0 for r in got)


def test_language_model_on_an_empty_table(spark):
    assert hmm.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rule_counts():
    got = dict(zip(quality.COUNTS, (c.tolist() for c in quality.count_slice(pa.array(["a b c a b c\nx\n\nx\n#é|", None, "", "q q q q"])))))
    assert got["n_words"] == [9, 0, 0, 4]
    assert got["word_chars"] == [11, 0, 0, 4]
    assert got["n_symbols"] == [2, 0, 0, 0]
    assert got["n_dup_lines"] == [1, 0, 0, 0]
    assert got["n_repeat_words"] == [6, 0, 0, 4]


def test_rules_tell_poor_texts(spark):
    good = [(i, sentences(12, False)) for i in range(200)]
    shouted = [(200 + i, sentences(12, False).upper().replace(" ", "!! ")) for i in range(10)]
    marked = [(300 + i, sentences(12, False).replace(" ", "### ")) for i in range(10)]
    docs = spark.createDataFrame([*good, *shouted, *marked, (400, None), (401, "short")], "doc_id long, text string")
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert all(got[i].kept for i, _ in good)
    assert not any(got[i].kept for i, _ in [*shouted, *marked])
    assert got[400].base_failed and got[401].base_failed
    assert quality.judge(docs.limit(0)).count() == 0


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 2400 words by weights 5, 2, 1 and 5 again; b, c and the last one reach twice their size, a gets the rest.
    weights, left, expected = {"a": 5, "b": 2, "c": 1, None: 5}, 2400.0, {}
    size = {"a": 1000, "b": 10, "c": 500, None: 90}
    open_ = dict(weights)
    while open_:
        unit = left / sum(open_.values())
        over = [k for k, w in open_.items() if w * unit > 2 * size[k]]
        if not over:
            expected |= {k: w * unit for k, w in open_.items()}
            break
        for k in over:
            expected[k] = 2.0 * size[k]
            left -= expected[k]
            del open_[k]
    assert got == pytest.approx(expected)


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * LUCK.randint(0, 200)), f"s{i % 4}" if i % 9 else None, 7) for i in range(500)]
    docs = spark.createDataFrame([*rows, (500, None, "s1", 7), (None, "a b", None, 7)], "doc_id long, text string, source string, copies long")
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == 502 and all(0 <= r.taken <= 2 * r.size for r in plan)
    for target in {r.target for r in plan}:
        of = [r for r in plan if r.target == target]
        assert sum(r.taken for r in of) == pytest.approx(target * len({r.source_size for r in of}), rel=0.02)
    assert sorted(map(tuple, plan)) == sorted(map(tuple, mixing.plan_mix(docs).collect()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan)
    assert mixing.plan_mix(docs.limit(0)).count() == 0
