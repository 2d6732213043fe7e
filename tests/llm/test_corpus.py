"""Near duplicates, leaks, languages, mixing and the pipeline on small made-up texts and the sample tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketwise.llm import queries, stages
from basketwise.llm.decontaminate import benchmark_leaks, common_subsequence
from basketwise.llm.graph import components
from basketwise.llm.language import count_phrases, identify_language, labelled_sample, suffix_automaton
from basketwise.llm.mixing import mix_sources
from basketwise.llm.near_dedup import keep_one, near_duplicates
from basketwise.llm.stages import known_languages

DOCS = "doc_id long, text string, source string, size int, `class.id` int"


def words(r, n, size=4000):
    return [f"w{r.randrange(size)}" for _ in range(n)]


def shingles(text):
    w = text.split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with groups of near copies, chains of copies, short, blank and missing texts."""
    r = random.Random(3)
    out = []
    for _ in range(30):
        base = words(r, r.randrange(30, 300))
        for _ in range(r.randrange(1, 6)):
            out.append(" ".join(base))
            for _ in range(r.randrange(0, 3)):
                base[r.randrange(len(base))] = "edit"
    out += ["one two", "one two", "one two three", "", None, " ", out[0], "a b c d e " * 2000]
    return [(i * 11 % 509, t) for i, t in enumerate(out)]


def test_near_duplicates_equal_brute_force(spark, texts):
    got = {r.id: r.class_id for r in near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    sets = {i: shingles(t or "") for i, t in texts}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    assert got == {i: root(i) for i in sets}


def test_near_duplicates_with_a_line_repeated_100_times(spark):
    r = random.Random(9)
    rows = []
    for i in range(60):
        line, rest = words(r, 20, 10**6), words(r, 80, 10**6)
        rows += [(2 * i, " ".join(line + rest)), (2 * i + 1, " ".join(line * 100 + rest))]
    got = {x.id: x.class_id for x in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i // 2 * 2 for i in range(120)}


def test_keep_one_keeps_rows_and_columns(spark):
    rows = [(1, "a b c d e f", "s", 1, 2), (2, "a b c d e f", "s", 1, 2), (None, "a b c d e f", "s", 1, 2), (3, None, None, None, None)]
    out = keep_one(spark.createDataFrame(rows, DOCS))
    assert out.columns == ["doc_id", "text", "source", "size", "class.id"]
    assert sorted(str(r.doc_id) for r in out.collect()) == ["1", "3", "None"]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 300), (300, 250)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200, 250: 200}


def test_leaks_verbatim_and_reworded(spark):
    r = random.Random(1)
    items = [" ".join(words(r, r.randrange(15, 70))) + "." for _ in range(60)]
    docs = [" ".join(words(r, 300)) for _ in range(80)]
    for i in range(0, 40):
        item = items[i].split()
        if i % 2:
            item[3], item[7] = "other", "words"
        docs[i] = " ".join(words(r, i * 5) + item + words(r, 60))
    frame = spark.createDataFrame([*enumerate(docs), (900, None), (901, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (900, None), (901, "of")], "item_id long, text string")
    got = {(x.id, x.item_id) for x in benchmark_leaks(frame, bench).collect()}
    assert got == {(i, i) for i in range(40)}
    assert benchmark_leaks(frame, bench.limit(0)).collect() == []
    assert benchmark_leaks(frame.limit(0), bench).collect() == []


@pytest.mark.parametrize("n_items", [1, 60])
def test_leaks_of_an_item_that_half_of_all_documents_contain(spark, n_items):
    r = random.Random(6)
    items = [" ".join(words(r, 18)) for _ in range(n_items)]
    docs = [" ".join(words(r, 100) + (items[0].split() if i % 2 else []) + words(r, 50)) for i in range(100)]
    frame = spark.createDataFrame(enumerate(docs), "doc_id long, text string")
    found = benchmark_leaks(frame, spark.createDataFrame(enumerate(items), "item_id long, text string")).collect()
    assert {(x.id, x.item_id) for x in found} == {(i, 0) for i in range(1, 100, 2)}


def test_leaks_of_items_made_of_words_that_all_texts_have(spark):
    r = random.Random(7)
    usual = [f"u{i}" for i in range(12)]
    items = [" ".join(usual)] + [" ".join(r.sample(usual, 12) + words(r, 20)) for _ in range(40)]
    docs = [" ".join(words(r, 40) + (usual if i < 50 else usual[::-1]) + words(r, 40)) for i in range(100)]
    frame = spark.createDataFrame(enumerate(docs), "doc_id long, text string")
    found = benchmark_leaks(frame, spark.createDataFrame(enumerate(items), "item_id long, text string")).collect()
    assert {(x.id, x.item_id) for x in found} == {(i, 0) for i in range(50)}


def test_leaks_of_single_items_beside_many_alike(spark):
    """A made-up benchmark of 200 question forms with 12 variants each, and 100 items that share nothing with them."""
    r = random.Random(5)
    forms = [words(r, 24, 3000) for _ in range(200)]
    items = [" ".join(f[:20] + words(r, 4, 3000)) for f in forms for _ in range(12)]
    singles = [" ".join(f"s{r.randrange(3000)}" for _ in range(24)) for _ in range(100)]
    around = lambda: " ".join(words(r, 60, 3000))
    docs = spark.createDataFrame([(i, f"{around()} {t} {around()}") for i, t in enumerate(singles)], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(singles + items)), "item_id long, text string")
    found = {(f.id, f.item_id) for f in benchmark_leaks(docs, bench).collect()}
    assert found == {(i, i) for i in range(100)}


def test_leaks_of_short_items_word_by_word(spark):
    docs = [(1, "He asked: Who wrote Emma? Nobody knew."), (2, "who wrote"), (3, "emma who wrote it"), (4, "Emma"), (5, "who wrote emma")]
    items = [(1, "Who wrote Emma?"), (2, "who wrote emma"), (3, "Emma."), (4, "?!"), (5, "knew who")]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((x.id, x.item_id) for x in found) == [(1, 1), (1, 2), (1, 3), (3, 3), (4, 3), (5, 1), (5, 2), (5, 3)]


def test_common_subsequence():
    r = random.Random(2)
    for _ in range(50):
        a, b = [r.randrange(5) for _ in range(r.randrange(20))], [r.randrange(5) for _ in range(r.randrange(20))]
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(a, b) == table[-1][-1]


@pytest.mark.parametrize("letters,run", [(3, 1), (4, 1), (3, 700)])
def test_phrases_equal_greedy_parse(letters, run):
    """Texts of all lengths around a segment's, one of them with phrases longer than a segment."""
    import numpy as np

    r = np.random.default_rng(4)
    known = np.concatenate([r.integers(0, 3, 200), np.zeros(run, int), r.integers(0, 3, 900)]).astype(np.uint8)
    texts = [r.integers(0, letters, n).astype(np.uint8) for n in (0, 1, 255, 256, 257, 3000, 0)]
    texts += [known[100:1000], np.zeros(2000, np.uint8), np.tile(known[150:900], 3)]
    automaton, string = suffix_automaton(known, 4), known.tobytes()
    expected = []
    for text in (t.tobytes() for t in texts):
        at = phrases = 0
        while at < len(text):
            end = at + 1
            while end <= len(text) and text[at:end] in string:
                end += 1
            at = max(end - 1, at + 1)
            phrases += 1
        expected.append([phrases])
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    assert count_phrases([automaton], np.concatenate(texts), bounds).tolist() == expected


def test_languages_on_held_out_documents(spark, mid_root):
    truth = spark.read.parquet(f"{mid_root}/documents.parquet").select("doc_id", "lang")
    held = queries.document_languages(spark, mid_root).where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_texts(spark):
    rows = [(None, "x"), ("", "x"), ("12 !?", None), ("der hund und die katze", None)]
    learn = spark.createDataFrame([("the dog and the cat", "en"), ("der hund und die katze", "de"), (None, "fr")], "text string, lang string")
    frame = spark.createDataFrame(rows, "text string, score string")
    assert [r.lang_pred for r in identify_language(frame, learn).collect()] == ["und", "und", "und", "de"]
    assert {r.lang_pred for r in identify_language(frame, learn.limit(0)).collect()} == {"und"}
    assert identify_language(frame.limit(0), learn).collect() == []


def test_language_sample_goes_on_after_copies_and_short_texts(spark):
    texts = [f"text {i}" for i in range(500)]
    rows = [(t, "a") for t in texts] + [(t, "b") for t in texts[:40] for _ in range(100)]
    sample = labelled_sample(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", 3000)
    assert sorted(sample["b"].decode().split("\n")) == sorted(texts[:40])
    known = sample["a"].decode().split("\n")
    assert len(sample["a"]) == 3000 and len(set(known)) == len(known) and set(known[:-1]) <= set(texts)


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "the dog", None), (2, "der hund", None), (3, "12 !?", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in known_languages(spark, docs, "").collect()) == rows[:2]
    learn = spark.createDataFrame([(6, "the dog and the cat", "en")], docs.schema)
    assert {r.doc_id: r.lang for r in known_languages(spark, docs.union(learn), "").collect()} == {1: "en", 2: "en", 6: "en"}


def test_mix_comes_near_its_targets(spark, mid_root):
    rows = queries.mixed_sources(spark, mid_root).collect()
    total = sum(r["size"] for r in rows)
    by = {}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        by.setdefault(r.source, [r.target, 0])[1] += r.taken
    assert sum(t for t, _ in by.values()) == pytest.approx(total)
    assert all(abs(k - t) < 0.1 * t for t, k in by.values())


def test_mix_targets_stop_at_three_times_the_source(spark):
    rows = [(1, "a " * 10, "a", 1, 1), (2, "b " * 1000, "b", 1, 1), (3, None, None, 1, 1), (4, "", "", None, 1), (5, "b " * 1000, "b", 1, 1)]
    out = {r.doc_id: r for r in mix_sources(spark.createDataFrame(rows, DOCS), [5, 2, 1]).collect()}
    # Sources in order: "" (no words), a, b, null (no words).
    assert [out[i].target for i in (1, 2, 3, 4)] == [30.0, pytest.approx(1980.0), 0.0, 0.0]
    assert out[1].taken == 30 and out[3].taken == 0
    assert mix_sources(spark.createDataFrame([], DOCS), [5, 2, 1]).collect() == []


def test_pipeline_keeps_columns_and_clean_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    out = corpus_pipeline.run(spark, small_root)
    assert out.columns == docs.columns
    assert 0.3 * docs.count() < out.select("doc_id").distinct().count() <= docs.count()


def test_cuts_inside_characters_leave_valid_text(spark):
    from basketwise.llm.stages import without_repeated_strings

    rows = [(1, "Ã" + "x" * 60, "s"), (2, "ă" + "ã" + "x" * 60 + "é end", "s"), (3, "x" * 60, "s"), (4, None, "s")]
    out = without_repeated_strings(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    assert {r.doc_id: r.text for r in out.collect()} == {1: rows[0][1], 2: "ăãé end", 4: ""}


@pytest.mark.parametrize("stage", ["known_languages", "without_near_copies", "without_repeated_strings", "without_benchmarks", "mixed"])
def test_stages_keep_columns_that_look_like_results(spark, small_root, stage):
    docs = queries.documents(spark, small_root)
    extra = [(F.col("doc_id") * n).alias(name) for n, name in enumerate(["score", "size", "kept", "taken", "document", "a.b"], 2)]
    docs = docs.select("*", *extra)
    out = getattr(stages, stage)(spark, docs, small_root)
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows
    for r in rows:
        assert [r[name] for name in ("score", "size", "kept", "taken", "document", "a.b")] == [r.doc_id * n for n in range(2, 8)]
        assert r.n_chars == len(r.text)


def test_stages_on_passages_and_sources(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"some {item} text", "a"), (2, "clean text of its own", "a"), (3, None, None), (4, "b " * 50, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.doc_id for r in stages.without_benchmarks(spark, docs, str(tmp_path)).collect()) == [2, 3, 4]
    taken = stages.mixed(spark, docs, str(tmp_path)).groupBy("doc_id").count().collect()
    assert all(r["count"] <= 3 for r in taken) and {r.doc_id for r in taken} <= {1, 2, 3, 4}
