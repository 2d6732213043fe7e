"""Find documents that contain benchmark items, reworded ones included.

Benchmark items are cut into passages and described by TF-IDF over hashed words, with
document frequencies counted over the whole corpus and over the benchmark. A word is as rare
as the rarer of the two says, so an item that many documents contain keeps its words. A randomised singular value
decomposition of the passages gives a small latent space, into which every window of every
document is projected. Items that this space hardly holds, since they share little with the rest of a
large benchmark, get further spaces, each spanned by a few of them. Windows with a high cosine to a passage are compared with the whole
item: the longest common subsequence of their content words, and the words of the item's
answer (its last sentence), decide. Items of a few words are looked up by their exact words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.llm.arrays import Words, lower_ascii, slices, text_bytes
from basketwise.llm.columns import col
from basketwise.llm.repeats import word_grams

FEATURES = 1 << 17
RANK, EXTRA = 128, 16
BLOCK = 16  # words; a window has two blocks
CANDIDATE = 0.6  # cosine in the latent space
SHARED = 2  # content words of the benchmark that a window must have to be projected
COMMON = 0.2  # words in more than this share of both documents and items are no content words
OWN = 0.25  # share of content words that every item has at least; otherwise all its words are content words
SHORT = 8  # items of fewer words have to match word by word
SURE, LIKELY, ANSWER = 0.75, 0.6, 0.5
ITEM_BYTES = 16 << 20
HELD = 1 / 3  # length that a passage of length 1 keeps in the latent space; below, its item gets a further space
SPACES = 4  # further spaces that one pass over the documents searches


def plain(data: np.ndarray) -> np.ndarray:
    """Lower case, with ASCII punctuation as white space."""
    table = lower_ascii(np.arange(256, dtype=np.uint8))
    letters = ((table >= 97) & (table <= 122)) | ((table >= 48) & (table <= 57)) | (table >= 128)
    return np.where(letters, table, 32).astype(np.uint8)[data]


def features(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(FEATURES)).astype(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """Hashed content words of the benchmark: ``index`` of each feature (-1: none) and their ``idf``."""

    index: np.ndarray
    idf: np.ndarray
    common: np.ndarray


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """Number of documents with each feature, and of all documents; a fixed-size table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            rows += batch.num_rows
            for _, part, bounds in slices(data, offsets):
                words = Words(plain(part), bounds)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(words.bounds))
                key = np.unique(row * FEATURES + features(words.hashes))
                total += np.bincount(key % FEATURES, minlength=FEATURES)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(total[found], rows))], ["feature", "n"])

    counts = docs.select(col(text_col).alias("text")).mapInArrow(count, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(FEATURES + 1, np.int64)
    out[counts["feature"]] = counts["n"]
    return out[:-1], int(out[-1])


def words_of_bare_items(items: DataFrame, common: np.ndarray) -> np.ndarray:
    """Features of the items that have hardly any word outside ``common``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES, bool)
        for batch in batches:
            for _, part, bounds in slices(*text_bytes(batch["text"])):
                words = Words(plain(part), bounds)
                sizes, feature = np.diff(words.bounds), features(words.hashes)
                row = np.repeat(np.arange(len(sizes)), sizes)
                bare = np.bincount(row, ~common[feature], len(sizes)) < OWN * sizes
                found[feature[bare[row]]] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found))], ["feature"])

    return items.select("text").mapInArrow(find, "feature bigint").distinct().toPandas()["feature"].to_numpy(np.int64)


def rarity(counts: np.ndarray, n: int) -> np.ndarray:
    """From 1 for what one of n texts has to about 0 for what all have."""
    return 1 - np.log(np.maximum(counts, 1)) / np.log(max(n, 1) + 1)


def _passages(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit TF-IDF rows of all passages as (row, word number, value) triples, and the text of each row."""
    words = Words(plain(data), offsets)
    sizes = np.diff(words.bounds)
    steps = np.maximum(-(-(sizes - 2 * BLOCK) // (BLOCK // 2)), 0) + 1
    steps[sizes == 0] = 0
    text = np.repeat(np.arange(len(sizes)), steps)
    begin = words.bounds[text] + BLOCK // 2 * (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps))
    span = np.minimum(begin + 2 * BLOCK, words.bounds[text + 1]) - begin
    row = np.repeat(np.arange(len(text)), span)
    at = np.repeat(begin - (np.cumsum(span) - span), span) + np.arange(len(row))
    number = vocabulary.index[features(words.hashes[at])]
    key, tf = np.unique((row * FEATURES + number)[number >= 0], return_counts=True)
    row, feature = key // FEATURES, key % FEATURES
    value = tf * vocabulary.idf[feature]
    norm = np.sqrt(np.bincount(row, value ** 2, len(text)))
    return row, feature, value / np.maximum(norm[row], 1e-12), text


def latent_space(items: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> np.ndarray:
    """Right singular vectors (words x rank) of the passages' TF-IDF rows, by subspace iteration.

    Each round multiplies a random start by the matrix and its transpose; tasks return sums
    by feature, so what reaches the driver has a fixed size, whatever the number of items.
    """
    size = len(vocabulary.idf)
    base = np.random.default_rng(7).standard_normal((size, RANK + EXTRA))
    for _ in range(rounds):
        shared = items.sparkSession.sparkContext.broadcast(base.astype(np.float32))

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, RANK + EXTRA))
            for batch in batches:
                for _, part, bounds in slices(*text_bytes(batch["text"])):
                    row, feature, value, text = _passages(part, bounds, vocabulary)
                    inner = np.zeros((int(row.max()) + 1 if len(row) else 0, RANK + EXTRA))
                    np.add.at(inner, row, value[:, None] * shared.value[feature])
                    np.add.at(total, feature, value[:, None] * inner[row])
            used = np.flatnonzero(total.any(axis=1))
            edges = pa.array(np.arange(len(used) + 1, dtype=np.int32) * (RANK + EXTRA))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.ListArray.from_arrays(edges, total[used].ravel())], ["feature", "sums"])

        sums = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(RANK + EXTRA)]
        found = items.select("text").mapInArrow(multiply, "feature bigint, sums array<double>").groupBy("feature").agg(*sums).toPandas()
        product = np.zeros_like(base)
        product[found["feature"]] = found.drop(columns="feature").to_numpy()
        left, values, _ = np.linalg.svd(product, full_matrices=False)
        base = np.zeros_like(base)  # a small vocabulary has fewer directions
        base[:, :len(values)] = left * (values > 1e-9 * max(values.max(initial=0), 1e-300))
    return base[:, :RANK]


def further_spaces(ids: list[int], texts: list[str], vocabulary: Vocabulary, space: np.ndarray) -> Iterator[tuple[list[int], list[str], np.ndarray]]:
    """Items with a passage that ``space`` hardly holds, in groups with a space of their own.

    A group has at most ``RANK`` such passages, so its space holds them whole.
    """
    row, feature, value, owner = _passages(*text_bytes(pa.array(texts, pa.string())), vocabulary)
    latent = np.zeros((len(owner), space.shape[1]))
    np.add.at(latent, row, value[:, None] * space[feature])
    lost = np.flatnonzero((np.linalg.norm(latent, axis=1) < HELD) & (np.bincount(row, minlength=len(owner)) > 0))
    for first in range(0, len(lost), RANK):
        group = lost[first:first + RANK]
        mine = np.isin(row, group)
        passages = np.zeros((len(vocabulary.idf), len(group)))
        passages[feature[mine], np.searchsorted(group, row[mine])] = value[mine]
        left, values, _ = np.linalg.svd(passages, full_matrices=False)
        items = np.unique(owner[group]).tolist()
        yield [ids[i] for i in items], [texts[i] for i in items], left * (values > 1e-9 * values.max())


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one big-integer step for each element of ``b``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        hit = row & places.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


@dataclass
class Items:
    """Benchmark items of bounded total size, ready to be compared."""

    ids: np.ndarray
    content: list[list[int]]
    known: list[np.ndarray]
    answers: list[set[int]]
    sizes: np.ndarray
    latent: np.ndarray
    owner: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: sorted hashes of whole items, and item numbers


def prepare(ids: list[int], texts: list[str], vocabulary: Vocabulary, space: np.ndarray) -> Items:
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    row, feature, value, owner = _passages(data, offsets, vocabulary)
    latent = np.zeros((len(owner), space.shape[1]))
    np.add.at(latent, row, value[:, None] * space[feature])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    words, common = Words(plain(data), offsets), vocabulary.common
    content, answers = [], []
    for i, text in enumerate(texts):
        own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
        content.append(own[~common[features(own)]].tolist() or own.tolist())
        last = [s for s in (text or "").replace("\n", " ").split(".") if s.strip()][-1:]
        raw, ends = text_bytes(pa.array(last, pa.string()))
        answer = Words(plain(raw), ends).hashes
        answers.append(set(answer[~common[features(answer)]].tolist()))
    known = [np.unique(np.array(c, np.uint64)) for c in content]
    sizes, short = np.diff(words.bounds), {}
    for n in range(1, SHORT):
        item = np.flatnonzero(sizes == n)
        if len(item):
            whole = word_grams(words.hashes, n)[words.bounds[item]]
            order = np.argsort(whole)
            short[n] = whole[order], item[order]
    return Items(np.array(ids), content, known, answers, sizes, latent.astype(np.float32), owner, short)


def _short_matches(words: Words, items: Items) -> list[tuple[int, int, float]]:
    """(text row, item number, 1) of the short items whose words stand in a text, one after the other."""
    out: set[tuple[int, int]] = set()
    for n, (whole, item) in items.short.items():
        grams = word_grams(words.hashes, n)
        at = np.flatnonzero(whole[np.minimum(np.searchsorted(whole, grams), len(whole) - 1)] == grams)
        text = np.searchsorted(words.bounds, at, side="right") - 1
        inside = at + n <= words.bounds[text + 1]
        at, text = at[inside], text[inside]
        first, last = np.searchsorted(whole, grams[at]), np.searchsorted(whole, grams[at], side="right")
        found = np.unique(np.stack([text, first, last]), axis=1)
        out.update((t, i) for t, a, b in found.T.tolist() for i in item[a:b].tolist())
    return [(t, i, 1.0) for t, i in sorted(out)]


def _matches(words: Words, items: Items, vocabulary: Vocabulary, weighted: np.ndarray) -> list[tuple[int, int, float]]:
    """(text row, item number, coverage) of the items of ``SHORT`` words and more found in each text."""
    common = vocabulary.common
    number = vocabulary.index[features(words.hashes)]
    known = np.flatnonzero(number >= 0)
    blocks = -(-np.diff(words.bounds) // BLOCK)
    text = np.repeat(np.arange(len(blocks)), blocks)
    begin = words.bounds[text] + BLOCK * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    # A window is a block and the next one of the same text.
    end = np.minimum(begin + 2 * BLOCK, words.bounds[text + 1])
    first, last = np.searchsorted(known, begin), np.searchsorted(known, end)
    near = np.flatnonzero(last - first >= SHARED)
    if not len(near):
        return []
    sums = np.zeros((len(weighted), len(known) + 1), np.float32)
    np.cumsum(weighted[:, number[known]], axis=1, out=sums[:, 1:])
    latent = (sums[:, last[near]] - sums[:, first[near]]).T
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    window, passage = np.nonzero(latent @ items.latent.T >= CANDIDATE)
    window = near[window]
    pair = np.unique(window * len(items.sizes) + items.owner[passage])
    window, item = pair // len(items.sizes), pair % len(items.sizes)
    size = items.sizes[item]
    window, item, size = window[size >= SHORT], item[size >= SHORT], size[size >= SHORT]
    lo = np.maximum(begin[window] - size, words.bounds[text[window]])
    hi = np.minimum(begin[window] + 2 * BLOCK + size, words.bounds[text[window] + 1])
    meaning = np.flatnonzero(~common[features(words.hashes)])
    said = words.hashes[meaning]
    best: dict[tuple[int, int], float] = {}
    for t, i, lo, hi, a, b in zip(text[window].tolist(), item.tolist(), lo.tolist(), hi.tolist(),
                                  np.searchsorted(meaning, lo).tolist(), np.searchsorted(meaning, hi).tolist(), strict=True):
        if best.get((t, i), 0) >= SURE:
            continue
        near_by, content, known = said[a:b] if b > a else words.hashes[lo:hi], items.content[i], items.known[i]
        # Only words of the item count; too few of them cannot cover it in any order.
        shared = near_by[known[np.minimum(np.searchsorted(known, near_by), len(known) - 1)] == near_by]
        if len(shared) < LIKELY * len(content):
            continue
        covered = common_subsequence(content, shared.tolist()) / len(content)
        if covered >= SURE or covered >= LIKELY and len(items.answers[i].intersection(near_by.tolist())) >= ANSWER * len(items.answers[i]):
            best[t, i] = max(best.get((t, i), 0), covered)
    return [(t, i, c) for (t, i), c in best.items()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item_id, coverage) for each document and benchmark item that it contains.

    ``coverage`` is the share of the item's content words found in order around the best
    window. At ``SURE`` or more the item counts as contained, at ``LIKELY`` or more only if
    the passage also has half the content words of its last sentence. Items of fewer than
    eight words count where a text has exactly these words in a row, apart from case and
    punctuation. Null texts, items without words and empty tables match nothing. Items are compared in blocks of at
    most ``ITEM_BYTES``, so a large benchmark means more passes, not larger tasks.
    """
    spark = docs.sparkSession
    items = benchmark.select(col(item_id_col).cast("bigint").alias("item_id"), col(item_text_col).alias("text")).where("text is not null and item_id is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    schema = "id bigint, item_id bigint, coverage double"
    if not total:
        return spark.createDataFrame([], schema)
    df, n = document_frequencies(docs, text_col)
    in_items, n_items = document_frequencies(items.select("text").distinct(), "text")
    common = (df > COMMON * max(n, 20)) & (in_items > COMMON * max(n_items, 20))
    own = words_of_bare_items(items, common)
    common[own] = False
    idf = np.maximum(rarity(df, n), rarity(in_items, n_items)) + 1e-3
    idf[own] = 1
    content = np.flatnonzero((in_items > 0) & ~common)
    index = np.full(FEATURES, -1)
    index[content] = np.arange(len(content))
    vocabulary = Vocabulary(index, idf[content], common)
    space = latent_space(items, vocabulary)
    blocks = -(-total * 2 // ITEM_BYTES)
    found = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).orderBy("item_id", "text").collect()
        ids, texts = [r.item_id for r in rows], [r.text for r in rows]
        sets = chain([(ids, texts, space)], further_spaces(ids, texts, vocabulary, space))
        while some := list(islice(sets, SPACES)):
            ready = [(prepare(i, t, vocabulary, s), np.ascontiguousarray((s * vocabulary.idf[:, None]).T, np.float32)) for i, t, s in some]
            shared = spark.sparkContext.broadcast((ready, vocabulary))

            def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                ready, vocabulary = shared.value
                for batch in batches:
                    rows = []
                    for first, part, bounds in slices(*text_bytes(batch["text"])):
                        words = Words(plain(part), bounds)
                        for items, weighted in ready:
                            rows += [(first + t, items.ids[i], c) for t, i, c in _matches(words, items, vocabulary, weighted) + _short_matches(words, items)]
                    at = np.array([r[0] for r in rows], np.int64)
                    yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(at)), pa.array([r[1] for r in rows], pa.int64()),
                                                      pa.array([r[2] for r in rows], pa.float64())], ["id", "item_id", "coverage"])

            found.append(docs.select(col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")).mapInArrow(search, schema))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.groupBy("id", "item_id").agg(F.max("coverage").alias("coverage"))
