"""Probability of texts under a context-tree weighting model of their bytes.

Every byte is eight binary decisions, each with the path of decisions so far as its node.
At each node, contexts of zero to ``DEPTH`` preceding bytes have a Krichevsky-Trofimov
estimate; context-tree weighting mixes all depths by how well they explain the
training text. The tree is a table of counts that grows with the corpus. It is built from the
leaves up and read from the root down.

Documents are dealt into shards. Each sends its distinct strings of ``DEPTH`` + 1 bytes and
distinct words once to buckets, which add up the training counts and return
probabilities and counts, so no task holds the whole model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwise.llm.arrays import Words, group_firsts, lower_ascii, mix, slices, text_bytes, tidy
from basketwise.llm.columns import col, row_of
from basketwise.session import materialize

DEPTH = 5
TOP = 2
SHARD_BYTES = 8 << 20
ANSWERS = (np.float32, np.int64)  # log probabilities of strings, counts of words
RESULTS = {"n_bytes": "bigint", "n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint", "base_score": "double", "score": "double"}


def byte_strings(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Each byte with the ``depth`` bytes before it as one number, the byte itself lowest; zeros before a text."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    out = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.int64) & ((1 << (8 * depth + 8)) - 1)
    # The first bytes of a text must not see the text before it.
    for seen in range(1, depth + 1):
        at = offsets[:-1][np.diff(offsets) >= seen] + seen - 1
        out[at] &= (1 << (8 * seen)) - 1
    return out


def counted(values: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs where ``learn`` is set."""
    distinct, counts = [], []
    for part, weight in (values[learn], 1), (values[~learn], 0):
        part.sort()
        firsts = group_firsts(part)
        distinct.append(part[firsts])
        counts.append(weight * np.diff(np.append(firsts, len(part))))
    return added(distinct, counts)


def added(distinct: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The union of several lists of distinct values in order, with the sums of their counts."""
    values, n = np.concatenate(distinct), np.concatenate(counts)
    order = np.argsort(values, kind="stable")
    values = values[order]
    firsts = group_firsts(values)
    return values[firsts], np.add.reduceat(n[order], firsts) if len(firsts) else n


def dealt(distinct: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of distinct values by bucket, and the bucket of each in that order."""
    bucket = (mix(distinct.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order]


def contents(table: pa.Table, depth: int, buckets: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the strings and for the words of a shard, the distinct values by bucket, their buckets and training counts."""
    data, offsets = text_bytes(table["text"])
    learn = table["learn"].to_numpy()
    found = [([np.zeros(0, np.int64)], [np.zeros(0, np.int64)]) for _ in range(2)]
    for first, part, bounds in slices(data, offsets):
        words = Words(lower_ascii(part), bounds)
        for kind, values, ends in (0, byte_strings(part, bounds, depth), bounds), (1, words.hashes.view(np.int64), words.bounds):
            distinct, counts = counted(values, np.repeat(learn[first:first + len(bounds) - 1], np.diff(ends)))
            found[kind][0].append(distinct)
            found[kind][1].append(counts)
    out = []
    for parts in found:
        distinct, counts = added(*parts)
        order, bucket = dealt(distinct, buckets)
        out.append((distinct[order], bucket, counts[order]))
    return out


class Content:
    """Distinct byte strings and words of a shard, and where each occurs.

    ``kinds`` has, for strings and for words, the distinct values by bucket and their buckets, as in
    ``contents``. Texts are worked off in slices, so only distinct values and the numbers
    of their occurrences are held for the whole shard.
    """

    def __init__(self, table: pa.Table, depth: int, buckets: int):
        data, self.offsets = text_bytes(table["text"])
        found = [], []
        for _, part, bounds in slices(data, self.offsets):
            words = Words(lower_ascii(part), bounds)
            for kind, values, ends in (0, byte_strings(part, bounds, depth), bounds), (1, words.hashes.view(np.int64), words.bounds):
                distinct, number = np.unique(values, return_inverse=True)
                found[kind].append((distinct, number.astype(np.int32), np.diff(ends)))
        self.kinds, self.places = [], []
        for parts in found:
            self._merge(parts, buckets)

    def _merge(self, parts: list[tuple[np.ndarray, ...]], buckets: int) -> None:
        distinct, number = np.unique(np.concatenate([np.zeros(0, np.int64), *(p[0] for p in parts)]), return_inverse=True)
        order, bucket = dealt(distinct, buckets)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        self.kinds.append((distinct[order], bucket))
        ends = np.cumsum([len(p[0]) for p in parts])
        self.places.append([(place[number[end - len(p[0]):end]][p[1]], p[2]) for p, end in zip(parts, ends, strict=True)])

    def sizes(self, kind: int) -> np.ndarray:
        """How many strings or words each text has."""
        return np.concatenate([np.zeros(0, np.int64), *(sizes for _, sizes in self.places[kind])])

    def sums(self, kind: int, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of ``values``, one per distinct string or word, over all that it has."""
        return np.concatenate([np.zeros(0), *(np.bincount(np.repeat(np.arange(len(sizes)), sizes), values[number], len(sizes))
                                              for number, sizes in self.places[kind])])


def packed(values: np.ndarray) -> bytes:
    """The steps between sorted or repetitive numbers, first bytes first, which compress far better than the numbers."""
    if not len(values):
        return b""
    return np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ``packed`` rows end to end, and the n + 1 offsets of the rows in them."""
    data, edges = text_bytes(column)
    size = np.dtype(dtype).itemsize
    out = np.empty(len(data) // size, dtype)
    edges = edges // size
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        steps = np.ascontiguousarray(data[a * size:b * size].reshape(size, -1).T).view(dtype).ravel()
        out[a:b] = np.cumsum(steps, dtype=dtype)
    return out, edges


def log_estimate(a, b, log=np.log):
    """Natural logarithm of the Krichevsky-Trofimov probability of a zeros and b ones.

    Works on arrays and, given ``log``, on columns; the gamma function is Stirling's series after a shift.
    """
    def log_gamma(x):
        y = x + 6
        series = (y - 0.5) * log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y)
        return series - log(x * (x + 1) * (x + 2)) - log((x + 3) * (x + 4) * (x + 5))

    return log_gamma(a + 0.5) + log_gamma(b + 0.5) - log_gamma(a + b + 1.0) - float(np.log(np.pi))


class Subtree:
    """The tree below the contexts of ``top`` bytes that some strings share.

    A level has a row for each context and node: the key (context, then node in the lowest
    byte), zeros, ones, the weighted probability and the share of the node's own estimate.
    """

    def __init__(self, strings: np.ndarray, n: np.ndarray, depth: int, top: int):
        byte, context = strings & 255, strings >> 8
        bits = np.arange(8)
        self.one = (byte[:, None] >> (7 - bits)) & 1
        keys = (context[:, None] << 8) | (1 << bits) | (byte[:, None] >> (8 - bits))
        key, self.place = np.unique(keys.ravel(), return_inverse=True)
        count = np.repeat(n, 8)
        ones = np.bincount(self.place, count * self.one.ravel(), len(key))
        zeros = np.bincount(self.place, count, len(key)) - ones
        self.levels = [(key, zeros, ones, log_estimate(zeros, ones), np.ones(len(key)))]
        self.parents = []
        for d in range(depth - 1, top - 1, -1):
            key, zeros, ones, weighted, _ = self.levels[-1]
            key, parent = np.unique(key & ((1 << (8 * d + 8)) - 1), return_inverse=True)
            zeros, ones, deeper = (np.bincount(parent, x, len(key)) for x in (zeros, ones, weighted))
            own = log_estimate(zeros, ones)
            weighted = np.logaddexp(own, deeper) - np.log(2)
            self.levels.append((key, zeros, ones, weighted, np.exp(own - np.log(2) - weighted)))
            self.parents.append(parent)

    def log10_probabilities(self, p: np.ndarray, rest: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Of every string, given the mix at the top level as ``tree`` carries it."""
        for (_, zeros, ones, _, here), parent in zip(self.levels[-2::-1], self.parents[::-1], strict=True):
            p, rest, last = p[parent], rest[parent], last[parent]
            known = zeros + ones > 0
            own = (ones + 0.5) / (zeros + ones + 1)
            p = np.where(known, p + rest * here * own, p)
            rest, last = np.where(known, rest * (1 - here), rest), np.where(known, own, last)
        one = (p + rest * last)[self.place].reshape(-1, 8)
        return np.log10(np.where(self.one == 1, one, 1 - one)).sum(axis=1)


def tree(strings: DataFrame, depth: int) -> DataFrame:
    """(string, logp): log10 probability of the last byte of each distinct (string, n) after the bytes before it.

    Strings meet by the ``TOP`` bytes before their last, where all longer contexts can be
    worked out together; the few shorter contexts above are grouped sums.
    """
    parallel, top = int(strings.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(TOP, depth)
    strings = strings.withColumn("context", F.shiftright("string", 8).bitwiseAND((1 << (8 * top)) - 1))
    together = strings.repartition(parallel, "context").groupBy("context")

    def build(table: pa.Table) -> pa.Table:
        key, zeros, ones, weighted, here = Subtree(table["string"].to_numpy(), table["n"].to_numpy(), depth, top).levels[-1]
        return pa.table({"context": key >> 8, "node": key & 255, "a": zeros, "b": ones, "weighted": weighted, "here": here})

    levels = [materialize(together.applyInArrow(tidy(build), "context bigint, node bigint, a double, b double, weighted double, here double"), "tree")]
    for d in range(top - 1, -1, -1):
        shorter = F.col("context").bitwiseAND((1 << (8 * d)) - 1)
        level = levels[-1].groupBy(shorter.alias("context"), "node").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum("weighted").alias("deeper"))
        high = F.greatest("own", "deeper")
        level = level.withColumn("own", log_estimate(F.col("a"), F.col("b"), F.log))
        level = level.withColumn("weighted", high + F.log(F.exp(F.col("own") - high) + F.exp(F.col("deeper") - high)) - float(np.log(2)))
        level = level.withColumn("here", F.exp(F.col("own") - float(np.log(2)) - F.col("weighted"))).drop("own", "deeper")
        levels.append(materialize(level, "tree"))
    # From the root down: p is the mix so far, rest the weight left for longer contexts, last the longest known estimate.
    own = (F.col("b") + 0.5) / (F.col("a") + F.col("b") + 1)
    found = levels.pop().select("context", "node", (F.col("here") * own).alias("p"), (1 - F.col("here")).alias("rest"), own.alias("last"))
    for d in range(1, top + 1):
        above = found.select(F.col("context").alias("shorter"), "node", "p", "rest", "last")
        known = F.col("a") + F.col("b") > 0
        found = levels.pop().withColumn("shorter", F.col("context").bitwiseAND((1 << (8 * (d - 1))) - 1)).join(above, ["shorter", "node"]).select(
            "context", "node", F.when(known, F.col("p") + F.col("rest") * F.col("here") * own).otherwise(F.col("p")).alias("p"),
            F.when(known, F.col("rest") * (1 - F.col("here"))).otherwise(F.col("rest")).alias("rest"), F.when(known, own).otherwise(F.col("last")).alias("last"))

    def read(table: pa.Table, above: pa.Table) -> pa.Table:
        subtree = Subtree(table["string"].to_numpy(), table["n"].to_numpy(), depth, top)
        order = np.argsort(above["node"].to_numpy())
        mix = (above[c].to_numpy()[order] for c in ("p", "rest", "last"))
        return pa.table({"string": table["string"], "logp": subtree.log10_probabilities(*mix)})

    return together.cogroup(found.repartition(parallel, "context").groupBy("context")).applyInArrow(tidy(read), "string bigint, logp double")


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH) -> DataFrame:
    """Add model and word-count scores to ``docs``, without the text.

    ``learn`` says which rows train the model. ``score`` is the log10 probability of the text's
    bytes and of its end after them, ``n_bytes`` their number (code length per byte: -score / n_bytes / log10(2)).
    ``base_score`` is that of its words under add-one word frequencies: words are runs
    without white space with A-Z in lower case, then one end token, which count in
    ``n_tokens``; ``n_known`` of them occur in the ``train_tokens`` training tokens. A null text is
    empty. Input columns named like the results are replaced.
    """
    spark = docs.sparkSession
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    learn = F.coalesce(learn, F.lit(False))
    length = F.octet_length(col(text_col))
    size, learned, ends = docs.agg(F.sum(length), F.sum(F.when(learn, length)), F.count_if(learn)).first()
    # A task holds one shard at a time, so its size is the same however the input is partitioned.
    shards, buckets = max(parallel, -(-(size or 0) // SHARD_BYTES)), parallel
    rows = docs.select(row_of(docs, [text_col, *RESULTS]).alias("row"), learn.alias("learn"), col(text_col).alias("text"),
                       F.pmod(F.xxhash64(col(id_col), col(text_col)), F.lit(shards)).cast("int").alias("shard"))
    by_shard = rows.repartition(parallel, "shard").groupBy("shard")

    blobs = ["strings", "string_counts", "words", "word_counts"]

    def ask(group: tuple, table: pa.Table) -> pa.Table:
        out = []
        for values, bucket, counts in contents(table, depth, buckets):
            edges = np.searchsorted(bucket, np.arange(buckets + 1))
            out += [pa.array([packed(x[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()) for x in (values, counts.astype(np.int32))]
        return pa.table([np.arange(buckets, dtype=np.int32), np.full(buckets, group[0].as_py(), np.int32), *out], ["bucket", "shard", *blobs])

    asked = materialize(by_shard.applyInArrow(tidy(ask), "bucket int, shard int, " + ", ".join(f"{b} binary" for b in blobs)), "strings")

    def in_buckets(kind: int) -> GroupedData:
        """The strings (0) or words (1) of all shards, of which only these are read back."""
        keys, counts = blobs[2 * kind:2 * kind + 2]
        rows = asked.where(F.octet_length(keys) > 0).select(F.lit(kind).alias("kind"), "bucket", "shard", F.col(keys).alias("keys"), F.col(counts).alias("counts"))
        return rows.repartition(parallel, "bucket").groupBy("bucket")

    def totals(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        keys, edges = unpacked(table["keys"], np.int64)
        distinct, number = np.unique(keys, return_inverse=True)
        counts, _ = unpacked(table["counts"], np.int32)
        return distinct, np.bincount(number, counts, len(distinct)).astype(np.int64), number, edges

    def add_up(table: pa.Table) -> pa.Table:
        distinct, counts, _, _ = totals(table)
        return pa.table({"string": distinct, "n": counts})

    def count_words(table: pa.Table) -> pa.Table:
        _, counts, number, edges = totals(table)
        answers = counts[number]
        n = table.num_rows
        return pa.table({"kind": table["kind"], "bucket": table["bucket"], "shard": table["shard"],
                         "values": pa.array([answers[a:b].astype(ANSWERS[1]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
                         "tokens": np.full(n, counts.sum()), "distinct": np.full(n, (counts > 0).sum())})

    def look_up(group: tuple, table: pa.Table, model: pa.Table) -> pa.Table:
        string, logp = model["string"].to_numpy(), model["logp"].to_numpy()
        order = np.argsort(string)
        keys, edges = unpacked(table["keys"], np.int64)
        answers = logp[order[np.searchsorted(string[order], keys)]]
        return pa.table({"kind": table["kind"], "bucket": table["bucket"], "shard": table["shard"],
                         "values": pa.array([answers[a:b].astype(ANSWERS[0]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())})

    strings = in_buckets(0)
    words = materialize(in_buckets(1).applyInArrow(
        tidy(count_words), "kind int, bucket int, shard int, values binary, tokens bigint, distinct bigint"), "words")
    model = tree(materialize(strings.applyInArrow(tidy(add_up), "string bigint, n bigint"), "string-counts"), depth)

    def bucket_of(batches):
        for batch in batches:
            key = mix(batch["string"].to_numpy().view(np.uint64)) % np.uint64(buckets)
            yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int32)), batch["string"], batch["logp"]], ["bucket", "string", "logp"])

    model = model.mapInArrow(bucket_of, "bucket int, string bigint, logp double").repartition(parallel, "bucket").groupBy("bucket")
    found = strings.cogroup(model).applyInArrow(tidy(look_up), "kind int, bucket int, shard int, values binary")
    size = words.groupBy("bucket").agg(F.first("tokens").alias("tokens"), F.first("distinct").alias("distinct")).agg(F.sum("tokens"), F.sum("distinct")).first()
    n, v = (size[0] or 0) + ends, (size[1] or 0) + bool(ends)

    # Before every byte and after the last one, a text ends or goes on: one more decision, with one estimate for all places.
    stop = (ends + 0.5) / ((learned or 0) + ends + 1)

    def score(group: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        content = Content(table, depth, buckets)
        values = []
        for kind, (distinct, bucket) in enumerate(content.kinds):
            value = np.zeros(len(distinct))
            own = answers.filter(pa.array(answers["kind"].to_numpy() == kind, pa.bool_()))
            for b, blob in zip(own["bucket"].to_pylist(), own["values"].to_pylist(), strict=True):
                at = np.searchsorted(bucket, b)
                found = np.frombuffer(blob, ANSWERS[kind])
                value[at:at + len(found)] = found
            values.append(value)
        strings, count = values
        base = content.sums(1, np.log10((count + 1) / (n + v + 1))) + np.log10((ends + 1) / (n + v + 1))
        tokens = content.sizes(1) + 1
        n_bytes = np.diff(content.offsets)
        return pa.table({"row": table["row"], "n_bytes": n_bytes, "n_tokens": tokens,
                         "n_known": content.sums(1, count > 0).astype(np.int64) + bool(ends), "train_tokens": np.full(len(tokens), n),
                         "base_score": base, "score": content.sums(0, strings) + n_bytes * np.log10(1 - stop) + np.log10(stop)})

    answers = found.union(words.select("kind", "bucket", "shard", "values")).repartition(parallel, "shard").groupBy("shard")
    schema = StructType([rows.schema["row"], *StructType.fromDDL(", ".join(f"{k} {t}" for k, t in RESULTS.items()))])
    return by_shard.cogroup(answers).applyInArrow(tidy(score), schema).select("row.*", *RESULTS)
