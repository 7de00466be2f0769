"""Tokens, page texts, nearest vectors and licences, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import bpe, neighbours, pages


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def test_tokens_match_the_reference_encoder(spark, ranks):
    luck = random.Random(2)
    alphabets = ["ab", "aeiou tn", "  \n\t", "éà日本\U0001f642", "!?.-=_*'s", "01 x"]
    texts = ["".join(luck.choices(luck.choice(alphabets), k=luck.randint(0, 40))) for _ in range(2000)]
    texts += [None, "a" * 5000, "=-" * 3000, "<|endoftext|>", "\u0000�"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    encoder = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, ranks)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    assert got == {i: encoder.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in bpe.decode(encoded, ranks).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in bpe.digests(docs, ranks).collect()} == {i: len(x) for i, x in got.items()}


def test_encoded_documents_decode_to_their_text(spark, ranks):
    texts = ["  one\n\n\ttwo é\U0001f642", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert {i: r.decoded_sha256 for i, r in got.items()} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
    assert {i: r.ids for i, r in got.items()} == {r.doc_id: r.ids for r in bpe.encode(docs, ranks).collect()}


def test_states_can_be_made_again(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_STATES", 20)
    monkeypatch.setattr(bpe, "MAX_PIECES", 3)
    text = " ".join(f"unusualword{i} thing" for i in range(50))
    assert "".join(bpe.Codec(ranks).decode(bpe.Codec(ranks).encode(text))) == text


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div>
{main}<section id="comments"><p>First!</p></section><footer>&copy; Site</footer></body></html>"""


def test_page_text(spark):
    article = "<article><h1>A &amp; B</h1><p>One <b>bo</b>ld\n word.<p>Two<br>lines<aside>See also</aside><form>Name</form></article>"
    html = [PAGE.format(main=article), PAGE.format(main=""), None, "", "plain &lt;text", "<div>" * 3000 + "deep"]
    rows = [(i, f"http://h.example/{i}", h, "clash") for i, h in enumerate(html)] + [(None, None, "<p>x</p>", "clash")]
    got = {r.page_id: r for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert {i: r.text for i, r in got.items()} == {0: "A & B One bold word. Two lines", 1: "", 2: "", 3: "", 4: "plain <text", 5: "deep", None: "x"}
    assert all(r.n_chars == len(r.text) for r in got.values())


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ('<article class="post category-social"><p>One</article>', "One"),
        ('<div class="layout no-sidebar"><p>One</div><div class="sidebar">Two</div>', "One"),
        ('<article><h2 id="related-work">Related</h2><h3 class="comment">Notes</h3><p>One</article>', "Related Notes One"),
        ('<article class="related">One</article>', "One"),
        ('<div class="widget"><article>One</article><div class="comments"><article>First!</article></div></div>', "One"),
        ('<article>One<div class="Share_Buttons">Send</div></article><ul class="related-posts"><li><article>Two</article></ul>', "One"),
    ],
)
def test_names_hide_only_what_they_mark(body, text):
    assert " ".join(t for t, _ in pages.read_page(f"<body>{body}</body>")[1]) == text


def test_repeated_elements_of_a_site_are_removed(spark):
    page = "<body><div><p>Welcome to our site</p></div><div><p>Story {i} of many</p><p>Shared words</p></div></body>"
    rows = [(i, f"http://{'big' if i < 8 else 'small'}.example/{i}", page.format(i=i)) for i in range(10)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 of many Shared words"
    assert got[9] == "Welcome to our site Story 9 of many Shared words"


def test_elements_shared_by_few_articles_stay(spark):
    tips = "<ul><li>Shared tip</ul>"
    plain = [f"<div>Menu</div><p>Story {i}</p>{tips if i < 6 else ''}" for i in range(40)]
    marked = [f"<div>Menu</div><article><p>Story {i}</p>{tips}<div class=ad>Buy</div></article>" for i in range(8)]
    rows = [(i, f"http://plain.example/{i}", h) for i, h in enumerate(plain)] + [(100 + i, f"http://marked.example/{i}", h) for i, h in enumerate(marked)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 Shared tip" and got[30] == "Story 30"
    assert got[103] == "Story 3 Shared tip"


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATES", 16)
    monkeypatch.setattr(neighbours, "QUERIES", 3)
    luck = np.random.default_rng(4)
    rows = [(i, [float(x) for x in luck.integers(-3, 4, 6) / 8]) for i in range(120)]
    odd = [(200, None), (None, [1.0] * 6), (201, [math.nan] * 6), (202, [None] * 6), (203, [math.inf] * 6), rows[7]]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    got = sorted(tuple(r) for r in neighbours.top_k(vectors, F.col("vec_id") % 10 == 0).collect())
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    expected = []
    for q in range(0, 120, 10):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)]
    assert got == expected
    assert neighbours.top_k(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_neighbours_send_single_vectors_to_tasks(spark, monkeypatch):
    # Spark hands thousands of rows to a task at once, so a row must not hold a block of vectors.
    sizes = spark.sparkContext.accumulator(0)
    plain = neighbours._matrix

    def matrix(batch):
        sizes.add(int(batch.nbytes > 100 * len(batch) + 1000))
        return plain(batch)

    monkeypatch.setattr(neighbours, "_matrix", matrix)
    vectors = spark.range(3000).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7 - 3.0, F.col("id") % 5 - 2.0).alias("embedding"))
    assert neighbours.top_k(vectors, F.col("vec_id") % 100 == 0).count() == 150
    assert sizes.value == 0


def test_page_texts_are_not_shuffled(spark, monkeypatch):
    rows = [(i, f"http://made-up.test/{i}", f"<div>Menu</div><div>Page {i}</div>") for i in range(20)] + [(None, None, "<p>No host</p>")]
    made_up = spark.createDataFrame(rows, "page_id long, url string, html string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, join in ((pages.MOST_SENT, "BroadcastHashJoin"), (0, "SortMergeJoin")):
            monkeypatch.setattr(pages, "MOST_SENT", most)
            found = pages.main_text(made_up)
            assert join in found._jdf.queryExecution().executedPlan().toString()
            assert {r.page_id: r.text for r in found.collect()} == {i: f"Page {i}" for i in range(20)} | {None: "No host"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
