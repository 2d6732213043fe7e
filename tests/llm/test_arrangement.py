"""Fill-in-the-middle, filter interactions and shards against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwise.llm import queries
from basketwise.llm.fill_in_middle import Boundaries, WaveletMatrix, fill_in_middle, restore
from basketwise.llm.filter_audit import audit_filters, failing_ids
from basketwise.llm.sharding import assign_shards, differencing, write_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: several scripts, markers, copies, blank, missing and very long texts, a missing id and a missing source."""
    r = random.Random(5)
    alphabet = ["a", "Q", "é", "漢", "🙂", " ", " ", "\n", "<", ">", "#", "word ", "<P"]
    texts = ["".join(r.choice(alphabet) for _ in range(r.randrange(1, 900))) for _ in range(150)]
    texts += [None, "", " ", "x", "a <S> b", texts[0], texts[0], "", "lang " * 60_000, "Many Different " + " ".join(f"w{i}" for i in range(300))]
    return [(i * 7 % 1009 if i else None, t, r.choice(["web", "books", None, ""]), i, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns named like results, and one with a dot, must not get in the way.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, `a.b` int").repartition(3)


def test_wavelet_ranks_equal_counts():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    ends = np.array([0, 1, 63, 64, 65, 500, 1000])
    matrix = WaveletMatrix(symbols, 3)
    for s in range(8):
        assert matrix.rank(s, ends).tolist() == [int((symbols[:e] == s).sum()) for e in ends]


@pytest.mark.parametrize("unit,starts", [("character", r"(?s)."), ("word", WORD.pattern), ("line", r"(?ms)^.")])
def test_cuts_come_before_the_next_unit(unit, starts):
    texts = ["", "one two\nthree", " 漢字 é\n\nx ", "a", "b c"]
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0] + [len(d) for d in data])
    found = Boundaries(np.frombuffer(b"".join(data), np.uint8), offsets, unit)
    expected = [[len(t[:m.start()].encode()) for m in re.finditer(starts, t)] for t in texts]
    assert found.units.tolist() == [len(e) for e in expected]
    for k in range(1, max(map(len, expected)) + 1):
        at = found.cut(np.minimum(k, found.units))
        assert at.tolist() == [e[k] if k < len(e) else len(d) if e else 0 for e, d in zip(expected, data)]


def test_middle_last_equals_plain_python(docs, rows):
    got = fill_in_middle(docs).withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    by_row = {r["a.b"]: r for r in got}
    assert len(got) == len(rows) and set(docs.columns) <= set(got[0].asDict())
    for key, text, source, _, i in rows:
        r, text = by_row[i], text or ""
        h = [int(hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()[8 * j:8 * j + 8], 16) for j in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        assert (r.units, r.back, r.source) == (len(text), text, source)
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            assert (r.form, r.output, r.prefix_units, r.middle_units) == ("plain", text, None, None)
        else:
            p, m, s = text[:a], text[a:b], text[b:]
            spm = h[3] % 100 < 20
            assert r.output == (f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}")
            assert (r.form, r.prefix_units, r.middle_units) == ("spm" if spm else "psm", len(p), len(m))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_middle_last_by_word_restores_every_text(docs):
    out = fill_in_middle(docs, unit="word", plain_percent=0, spm_percent=50)
    assert out.where(restore(F.col("output"), F.col("form")) != F.coalesce("text", F.lit(""))).count() == 0


def test_filter_interactions_equal_every_order_run_in_turn(spark, docs, rows):
    texts = {}
    for key, text, *_ in rows:
        texts.setdefault(text or "", []).append(key)
    fails = {}
    for key, text, *_ in rows:
        t = text or ""
        w = WORD.findall(t)
        hit = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
               "D": bool(re.search("[#$%&*|]", t)), "E": key is not None and any(k is not None and k < key for k in texts[t])}
        fails[key] = {f for f, x in hit.items() if x and key is not None}
    good, toxic = {k for k, *_ in rows if k and k % 3 == 0}, {k for k, *_ in rows if k and k % 4 == 0}
    expected = {}
    for part in {s or "" for _, _, s, *_ in rows}:
        keys = [k for k, _, s, *_ in rows if (s or "") == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(keys)
            for step, f in enumerate(order, 1):
                failing = {k for k in keys if f in fails[k]}
                gone = failing & left
                share[f] += len(gone)
                left -= gone
                expected[part, "".join(order), step] = [len(left), len(gone), len(failing - gone), sum(fails[k] == {f} for k in keys),
                                                        len(gone & good), len(gone & toxic), f]
        for (p, order, step), row in expected.items():
            if p == part:
                row[-1] = share[order[step - 1]]
    ids = lambda keys: spark.createDataFrame([(k,) for k in keys], "id long")
    out = audit_filters(docs, failing_ids(docs), {"good": ids(good), "toxic": ids(toxic)}, F.coalesce("source", F.lit("")))
    assert out.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): list(r[3:]) for r in out.collect()} == expected


def test_differencing_balances_and_sets_a_giant_apart():
    sizes = np.random.default_rng(2).integers(1, 1000, 3000).tolist()
    sums = np.bincount(differencing(sizes, 40), sizes, 40)
    assert sums.max() - sums.min() <= 2
    giant = differencing([10**6, *sizes], 40)
    sums = np.bincount(giant, [10**6, *sizes], 40)
    assert sums.max() == 10**6 and np.ptp(np.delete(sums, giant[0])) <= 20
    assert sorted(differencing([8, 7, 6, 5, 4], 2).tolist()) in ([0, 0, 0, 1, 1], [0, 0, 1, 1, 1])
    assert differencing([5, 5], 1).tolist() == [0, 0] and differencing([], 3).tolist() == []


def test_shards_hold_equal_texts_together_and_number_their_documents(spark, docs, rows, tmp_path):
    got = assign_shards(docs, shards=7, overhead=16).collect()
    assert len(got) == len(rows)
    texts = {i: text or "" for _, text, _, _, i in rows}
    shard_of, slots = {}, {}
    for r in got:
        data = texts[r["a.b"]].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert shard_of.setdefault(data, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = {r["a.b"]: (r.shard, r.slot) for r in assign_shards(docs.repartition(5), shards=7).collect()}
    assert again == {r["a.b"]: (r.shard, r.slot) for r in got}
    written = write_shards(docs, str(tmp_path / "shards"), shards=7)
    assert {r["a.b"]: (r.shard, r.slot, r.text or "") for r in written.collect()} == {i: (*again[i], texts[i]) for i in again}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert fill_in_middle(none).count() == 0
    assert assign_shards(none).count() == 0
    assert audit_filters(none, failing_ids(none), {}, F.col("source")).count() == 0


def test_queries_on_the_sample_tables(spark, small_root):
    n = queries.documents(spark, small_root).count()
    middle = queries.documents_with_middle_last(spark, small_root).toPandas()
    assert len(middle) == n and middle.form.value_counts().idxmax() == "psm"
    shards = queries.document_shards(spark, small_root).toPandas()
    assert len(shards) == n and shards.shard.between(0, 39).all()
    audit = queries.filter_interactions(spark, small_root).toPandas()
    assert audit[audit.step == 5].groupby(["part"]).kept.nunique().eq(1).all()
