"""Scores and vector links against brute force and held-out labels."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwise.llm import queries
from basketwise.llm.context_tree import score_texts
from basketwise.llm.learning import labelled_texts
from basketwise.llm.quality import score_quality
from basketwise.llm.toxicity import Field, Pieces, score_toxicity
from basketwise.llm.vectors import near_vectors


def test_vector_links_equal_brute_force(spark):
    r = np.random.default_rng(2)
    base = r.standard_normal((300, 16))
    x = np.concatenate([base, base[:80] + 0.05 * r.standard_normal((80, 16)), base[5] + 0.02 * r.standard_normal((1500, 16)), base[:10], 2 * base[:5]])
    rows = [(i * 3, v.tolist()) for i, v in enumerate(x)]
    odd = [(90001, None), (90002, [0.0] * 16), (90003, [float("nan")] * 16), (90004, [None] * 16), (90005, [1.0]), (90006, []), (90007, [float("inf")] + [0.0] * 15)]
    got = {g.id: (g.n_links, g.component) for g in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    while True:
        new = np.where(near, label[None, :], len(x)).min(axis=1)
        if (new == label).all():
            break
        label = new
    found = sum(got[i * 3][0] for i in range(len(x)))
    assert 0.99 * (near.sum() - len(x)) <= found <= near.sum() - len(x)
    assert np.mean([got[i * 3][1] == label[i] * 3 for i in range(len(x))]) > 0.99
    assert all(got[i] == (0, i) for i, _ in odd)


def test_links_count_at_both_ends(spark):
    """Made-up pairs just above the limit, whose members often lie in cells that only one of them searches."""
    r = np.random.default_rng(6)
    x, noise = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in r.standard_normal((2, 2500, 32)))
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    y = 0.951 * x + math.sqrt(1 - 0.951 ** 2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([x, y]))], "vec_id long, embedding array<double>")
    got = {g.id: (g.n_links, g.component) for g in near_vectors(rows).collect()}
    assert all(got[i][0] == got[i + 2500][0] == (got[i + 2500][1] == i) for i in range(2500))
    assert sum(n for n, _ in got.values()) > 0.98 * 5000


def test_the_sample_is_full_while_documents_have_labels(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = spark.range(20000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    assert [len(labelled_texts(docs, labels, "toxic", "doc_id", "text", most)[0]) for most in (4000, 100)] == [300, 100]


def test_marginals_of_long_texts_equal_one_whole_chain():
    r = np.random.default_rng(1)
    sizes = [1000, 0, 3, 128, 129, 700]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    emission = 2 * r.standard_normal(bounds[-1])
    field = Field(np.zeros(1), np.array([[1.5, -1.0], [-2.0, 1.2]]))
    forward, backward = field.messages(emission, Pieces.of(bounds))
    got = forward * backward / (1 + forward * backward)
    step = np.exp(field.steps)
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        own = np.column_stack([np.ones(last - first), np.exp(emission[first:last])])
        ahead, behind = own.copy(), np.ones_like(own)
        for t in range(1, last - first):
            ahead[t] *= ahead[t - 1] @ step
            ahead[t] /= ahead[t].sum()
        for t in range(last - first - 1, 0, -1):
            behind[t - 1] = step @ (own[t] * behind[t])
            behind[t - 1] /= behind[t - 1].sum()
        both = ahead * behind
        assert np.allclose(got[first:last], both[:, 1] / both.sum(axis=1), atol=1e-9)


def krichevsky_trofimov(a, b):
    return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)


@pytest.mark.parametrize("depth", [1, 4])
def test_context_tree_equals_recursion(spark, depth):
    """The mixture at every node, worked out by recursion over made-up texts."""
    r = random.Random(8)
    texts = ["".join(r.choice("aab c") for _ in range(r.randrange(1, 40))) for _ in range(30)] + ["", None, "é"]
    counts = Counter()
    learn = [i % 4 != 0 for i in range(len(texts))]
    nodes = lambda byte: [((1 << k) | byte >> (8 - k), byte >> (7 - k) & 1) for k in range(8)]
    split = lambda t: [(bytes(depth) + (t or "").encode())[i:i + depth + 1] for i in range(len((t or "").encode()))]
    for t, known in zip(texts, learn, strict=True):
        for s in split(t) if known else []:
            for node, bit in nodes(s[depth]):
                for d in range(depth + 1):
                    counts[s[depth - d:depth], node, bit] += 1

    def weighted(context, node):
        own = krichevsky_trofimov(counts[context, node, 0], counts[context, node, 1])
        if len(context) == depth:
            return own, own, 0
        deeper = sum(weighted(bytes([c]) + context, node)[0] for c in range(256) if counts[bytes([c]) + context, node, 0] + counts[bytes([c]) + context, node, 1])
        return math.log(0.5 * math.exp(own) + 0.5 * math.exp(deeper)), own, deeper

    def one(context, node, d=0):
        c = context[len(context) - d:]
        a, b = counts[c, node, 0], counts[c, node, 1]
        estimate = (b + 0.5) / (a + b + 1)
        longer = context[len(context) - d - 1:]
        if d == depth or not counts[longer, node, 0] + counts[longer, node, 1]:
            return estimate
        total, own, _ = weighted(c, node)
        here = math.exp(own - math.log(2) - total)
        return here * estimate + (1 - here) * one(context, node, d + 1)

    # Each text also ends once, and goes on before each of its bytes.
    known = [len((t or "").encode()) for t, k in zip(texts, learn, strict=True) if k]
    end = (len(known) + 0.5) / (sum(known) + len(known) + 1)

    def logp(t):
        return math.log10(end) + len(split(t)) * math.log10(1 - end) + sum(math.log10(one(s[:depth], node) if bit else 1 - one(s[:depth], node)) for s in split(t) for node, bit in nodes(s[depth]))

    frame = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(zip(texts, learn, strict=True))], "doc_id long, text string, known boolean")
    got = {g.doc_id: g.score for g in score_texts(frame, F.col("known"), depth=depth).collect()}
    for i in (0, 1, 4, 9, 30, 31, 32):
        assert math.isclose(got[i], logp(texts[i]), rel_tol=1e-6, abs_tol=1e-6)


def test_word_scores_over_documents(spark, small_root):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low)), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in queries.document_probabilities(spark, small_root).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)


def test_toxicity_and_quality_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    toxic = queries.document_toxicity(spark, root).where("held_out").join(labels, "doc_id")
    assert toxic.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.94
    good = queries.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    assert good.agg(F.avg(((F.col("quality") == 1) == F.col("kept")).cast("int"))).first()[0] > 0.97


def test_scores_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "a", 1.0), (2, "", None, None), (None, "fine words", "a", 2.0)], "doc_id long, text string, host string, score double")
    labels = spark.createDataFrame([(2, 1, 0), (2, 1, 0), (7, None, None)], "doc_id long, toxic int, quality int")
    for known in (labels, labels.limit(0)):
        assert score_toxicity(docs, docs, known).count() == 3
        assert score_quality(docs, docs, known, F.col("host"), F.lit(None)).count() == 3
        assert score_toxicity(docs.limit(0), docs, known).count() == 0
    assert score_quality(docs.limit(0), docs, labels, F.col("host"), F.lit(None)).count() == 0
    assert score_texts(docs, F.lit(True)).count() == 3
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
