"""Repeated-text removal against brute force over small, partly hostile texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from basketwise.llm.queries import repeated_byte_strings, repeated_word_sequences
from basketwise.llm.substring_dedup import substring_dedup
from basketwise.llm.suffix_dedup import suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, width, units):
    """Per row: its units, and which of them a window of an earlier document covers."""
    first = {}
    ids = [float("inf") if i is None else i for i, _ in rows]
    split = [units(t or "") for _, t in rows]
    for i, u in zip(ids, split, strict=True):
        for s in range(len(u) - width + 1):
            w = tuple(u[s:s + width])
            first[w] = min(first.get(w, i), i)
    out = []
    for i, u in zip(ids, split, strict=True):
        gone = [False] * len(u)
        for s in range(len(u) - width + 1):
            if first[tuple(u[s:s + width])] < i:
                gone[s:s + width] = [True] * width
        out.append((u, gone))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, runs of one letter, odd ids and nulls."""
    r = random.Random(5)
    vocabulary = ["the", "of", "and", "größe", "çéé", "a", "b", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    shared = [text(n) for n in (12, 13, 14, 40, 90)]
    texts = []
    for _ in range(150):
        parts = [text(r.randrange(1, 60)) for _ in range(r.randrange(1, 4))]
        if r.random() < 0.6:
            parts.insert(r.randrange(len(parts) + 1), r.choice(shared))
        texts.append(r.choice([" ", "\n", "\t ", "  "]).join(parts))
    texts += [texts[3], texts[3], texts[4][:-3] + "x", "a" * 300, "a" * 49, "b " * 80, "", None, " \n ", "a" * 50, text(9000)]
    out = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    return [*out, (5, texts[10]), (5, texts[10]), (None, texts[11]), (None, texts[11]), (-3, texts[12])]


def test_byte_strings_equal_brute_force(spark, rows):
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, kept int, `a.b` int")
    got = suffix_dedup(df).collect()
    want = brute(rows, 50, lambda t: t.encode())
    expected = sorted((repr(i), bytes(b for b, g in zip(u, gone, strict=True) if not g), len(u)) for (i, _), (u, gone) in zip(rows, want, strict=True))
    assert sorted((repr(r.doc_id), bytes(r.kept), r.n_bytes) for r in got) == expected
    assert all(sum(s.end - s.begin for s in r.removed) == r.n_bytes - len(r.kept) for r in got)
    assert all(a.end < b.begin for r in got for a, b in zip(r.removed, r.removed[1:], strict=False))
    assert got[0]["a.b"] == 2


def test_word_sequences_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = substring_dedup(df).collect()
    want = brute(rows, 13, WORD.findall)
    expected = sorted((repr(i), " ".join(w for w, g in zip(u, gone, strict=True) if not g), len(u)) for (i, _), (u, gone) in zip(rows, want, strict=True))
    assert sorted((repr(r.doc_id), r.kept, r.n_words) for r in got) == expected


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup(empty).collect() == []
    assert substring_dedup(empty).collect() == []


def test_queries_over_documents(spark, small_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()]
    for query, width, units, join in ((repeated_byte_strings, 50, lambda t: t.encode(), bytes),
                                      (repeated_word_sequences, 13, WORD.findall, lambda w: " ".join(w).encode())):
        got = {r.doc_id: (r.n_removed, r.kept_sha256) for r in query(spark, small_root).collect()}
        for (i, _), (u, gone) in zip(rows, brute(rows, width, units), strict=True):
            kept = join([x for x, g in zip(u, gone, strict=True) if not g])
            assert got[i] == (sum(gone), hashlib.sha256(kept).hexdigest())
