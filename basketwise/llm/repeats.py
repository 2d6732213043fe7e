"""Find stretches of text that already occur in an earlier document, at corpus scale.

Both substring operators ask the same question of different units (bytes or words): which
windows of ``width`` consecutive units of a document also start in a document with a
smaller id? No task ever sees a whole corpus or a whole group of copies:

1. Documents are dealt into *shards* of a few megabytes. Each shard picks *anchors*: in
   every window, the short gram with the smallest hash. Equal windows pick the same anchor.
2. Each shard sends every distinct anchor hash once to a *bucket*, which answers with one
   bit per anchor: does it occur in another shard?
3. Around anchors that occur twice, the shard sends the stretch of text whose windows chose
   that anchor, once per distinct stretch, under the smallest document id that has it. Later
   copies within the shard are repeats already.
4. Each bucket compares its stretches with the operator's own method (``judge``), and the
   repeated windows return to their shard, where they are cut from the texts.

A passage shared by a third of all documents thus reaches a bucket once per shard, and the
shuffled text is a few times the repeated text, not the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwise.llm.arrays import SLICE_BYTES, Words, characters, group_firsts, mix, powers, slices, text_bytes
from basketwise.llm.columns import col, row_of

NO_ID = np.iinfo(np.int64).max
POSITION_BITS = 24


@dataclass(frozen=True)
class Stretches:
    """Stretches of text gathered in one bucket.

    ``data`` holds their bytes end to end and ``offsets`` where each begins; ``docs`` are the
    document ids and ``windows`` how many windows of each are in question, from its start on.
    """

    data: np.ndarray
    offsets: np.ndarray
    docs: np.ndarray
    windows: np.ndarray


Judge = Callable[[Stretches, int], np.ndarray]
"""(stretches, width) -> one flag per window in question: it starts in an earlier document too."""


def byte_grams(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes (a multiple of eight) from each position on."""
    chars = characters(data)
    n = max(0, len(data) - gram + 1)
    h = np.zeros(n, np.uint64)
    for at in range(0, gram, 8):
        h = (h ^ chars[at:at + n]) * np.uint64(0x9FB21C651E98DF25)
        h ^= h >> np.uint64(29)
    return mix(h)


def word_grams(words: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` words from each position on."""
    n = max(0, len(words) - gram + 1)
    h = np.zeros(n, np.uint64)
    for at in range(gram):
        h = (h ^ words[at:at + n]) * np.uint64(0x9FB21C651E98DF25)
        h ^= h >> np.uint64(29)
    return mix(h)


def smallest_in_window(grams: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest hash (the first, of equals) among ``span`` consecutive ones."""
    low = np.uint64((1 << POSITION_BITS) - 1)
    best = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach * 2 <= span:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < span:
        best = np.minimum(best[:len(best) - (span - reach)], best[span - reach:])
    return (best & low).astype(np.int64)


@dataclass
class Regions:
    """Runs of windows that chose one anchor: text row, first window, window count, anchor hash."""

    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def regions(grams: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> Regions:
    """Split the windows of all texts (unit offsets ``bounds``) into runs with a common anchor."""
    span = width - gram + 1
    if len(grams) < span:
        none = np.zeros(0, np.int64)
        return Regions(none, none, none, np.zeros(0, np.uint64))
    # Positions are kept in POSITION_BITS bits; longer slices are worked off in overlapping parts.
    part = (1 << POSITION_BITS) - span
    chosen = np.concatenate([smallest_in_window(grams[at:at + part + span - 1], span) + at
                             for at in range(0, len(grams) - span + 1, part)])
    new = np.zeros(len(chosen) + 1, bool)
    new[0] = new[-1] = True
    new[1:-1] = chosen[1:] != chosen[:-1]
    new[bounds[bounds < len(chosen)]] = True
    starts = np.maximum(bounds[1:] - width + 1, bounds[:-1])
    new[starts[starts < len(chosen)]] = True
    edges = np.flatnonzero(new)
    firsts, counts = edges[:-1], np.diff(edges)
    rows = np.searchsorted(bounds, firsts, side="right") - 1
    inside = firsts + width <= bounds[rows + 1]
    firsts, counts, rows = firsts[inside], counts[inside], rows[inside]
    return Regions(rows, firsts, counts, grams[chosen[firsts]])


class Shard:
    """The texts of one shard with their regions, derived alike whenever the shard is read."""

    def __init__(self, table: pa.Table, unit: str, width: int, gram: int):
        self.keys = table["key"].to_numpy()
        self.docs = table["doc"].fill_null(NO_ID).to_numpy()
        self.data, self.offsets = text_bytes(table["text"])
        parts = []
        for first, data, offsets in slices(self.data, self.offsets):
            base = self.offsets[first]
            if unit == "byte":
                r = regions(byte_grams(data, gram), offsets, width, gram)
                begin, end = r.firsts, r.firsts + r.counts + width - 1
            else:
                words = Words(data, offsets)
                r = regions(word_grams(words.hashes, gram), words.bounds, width, gram)
                begin, end = words.starts[r.firsts], words.ends[r.firsts + r.counts + width - 2]
                r.firsts = r.firsts - words.bounds[r.rows]
            if unit == "byte":
                r.firsts = r.firsts - offsets[r.rows]
            parts.append((r.rows + first, r.firsts, r.counts, r.anchors, begin + base, end + base))
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 6
        self.rows, self.firsts, self.counts, self.anchors, self.begins, self.ends = columns
        self.anchors = self.anchors.astype(np.uint64)

    def distinct_anchors(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors ordered by bucket and hash, their buckets, and each region's anchor number."""
        anchors, number = np.unique(self.anchors, return_inverse=True)
        bucket = bucket_of(anchors, buckets)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return anchors[order], bucket[order], place[number]


def bucket_of(anchors: np.ndarray, buckets: int) -> np.ndarray:
    return ((anchors >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _blobs(values: np.ndarray, edges: np.ndarray) -> list[bytes]:
    return [values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _joined(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Values packed in binary rows, end to end, and where each row's values begin."""
    data, offsets = text_bytes(column)
    return np.frombuffer(data.tobytes(), dtype), offsets // np.dtype(dtype).itemsize


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, judge: Judge,
                     finish: Callable[[Shard, np.ndarray, np.ndarray, np.ndarray], dict],
                     result: dict[str, str], unit: str, width: int, gram: int) -> DataFrame:
    """All documents without their text, plus the columns ``finish`` derives from repeated windows.

    ``finish(shard, rows, firsts, counts)`` gets runs of repeated windows (text row, first
    window, number of windows, in units) and returns a value per text for each column named
    in ``result`` (name to type). Input columns with these names are replaced.
    """
    spark = docs.sparkSession
    row = row_of(docs, [text_col, *result])
    docs = docs.select(row.alias("row"), col(id_col).cast("bigint").alias("doc"), col(text_col).alias("text"))
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards, buckets = 2 * parallel, parallel
    key = F.xxhash64("doc", "text")
    docs = docs.withColumn("key", key).withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))
    # All three readers below share this one exchange of the texts.
    by_shard = docs.repartition(parallel, "shard").groupBy("shard")

    def ask(group: tuple, table: pa.Table) -> pa.Table:
        shard = Shard(table, unit, width, gram)
        anchors, bucket, _ = shard.distinct_anchors(buckets)
        firsts = group_firsts(bucket)
        edges = np.append(firsts, len(bucket))
        return pa.table({"bucket": bucket[firsts].astype(np.int32),
                         "shard": np.full(len(firsts), group[0].as_py(), np.int32),
                         "anchors": pa.array(_blobs(anchors.astype(np.uint32), edges), pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        anchors, edges = _joined(table["anchors"], np.uint32)
        order = np.argsort(anchors)
        ranked = anchors[order]
        twice = np.zeros(len(anchors), bool)
        same = ranked[1:] == ranked[:-1]
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        bits = [np.packbits(twice[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table({"shard": table["shard"], "bucket": table["bucket"], "shared": pa.array(bits, pa.binary())})

    def send(group: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(table, unit, width, gram)
        anchors, bucket, number = shard.distinct_anchors(buckets)
        shared = np.zeros(len(anchors), bool)
        firsts = group_firsts(bucket)
        edges = dict(zip(bucket[firsts].tolist(), zip(firsts, np.append(firsts, len(bucket))[1:], strict=True), strict=True))
        for b, bits in zip(answers["bucket"].to_pylist(), answers["shared"].to_pylist(), strict=True):
            lo, hi = edges[b]
            shared[lo:hi] = np.unpackbits(np.frombuffer(bits, np.uint8), count=hi - lo).astype(bool)
        # Or by two documents of this shard.
        doc = shard.docs[shard.rows]
        least, most = np.full(len(anchors), NO_ID), np.full(len(anchors), np.iinfo(np.int64).min)
        np.minimum.at(least, number, doc)
        np.maximum.at(most, number, doc)
        shared |= least < most
        chosen = np.flatnonzero(shared[number])
        return _stretches(shard, chosen, bucket[number[chosen]], group[0].as_py())

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, judge, width)

    def cut(group: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        shard = Shard.__new__(Shard)
        shard.keys, shard.docs = table["key"].to_numpy(), table["doc"].fill_null(NO_ID).to_numpy()
        shard.data, shard.offsets = text_bytes(table["text"])
        runs = np.frombuffer(text_bytes(found["runs"])[0].tobytes(), RUN)
        order = np.argsort(shard.keys, kind="stable")
        keys = shard.keys[order]
        lo, hi = np.searchsorted(keys, runs["key"]), np.searchsorted(keys, runs["key"], side="right")
        # Repeated rows with the same id and text share their runs.
        copies = hi - lo
        runs = np.repeat(runs, copies)
        within = np.arange(len(runs)) - np.repeat(np.cumsum(copies) - copies, copies)
        rows = order[np.repeat(lo, copies) + within]
        at = np.lexsort((runs["first"], rows))
        columns = finish(shard, rows[at], runs["first"][at].astype(np.int64), runs["count"][at].astype(np.int64))
        return pa.table({"row": table["row"], **{name: columns[name] for name in result}})

    asked = by_shard.applyInArrow(ask, "bucket int, shard int, anchors binary")
    answered = (asked.repartition(parallel, "bucket").groupBy("bucket")
                .applyInArrow(answer, "shard int, bucket int, shared binary"))
    sent = (by_shard.cogroup(answered.repartition(parallel, "shard").groupBy("shard"))
            .applyInArrow(send, "bucket int, shard int, packed binary, settled binary"))
    found = (sent.repartition(parallel, "bucket").groupBy("bucket").applyInArrow(compare, "shard int, runs binary"))
    schema = StructType([docs.schema["row"], *StructType.fromDDL(", ".join(f"{n} {t}" for n, t in result.items()))])
    out = by_shard.cogroup(found.repartition(parallel, "shard").groupBy("shard")).applyInArrow(cut, schema)
    return out.select("row.*", *result)


RUN = np.dtype([("key", "<i8"), ("first", "<i4"), ("count", "<i4")])
HEAD = np.dtype([("key", "<i8"), ("doc", "<i8"), ("first", "<i4"), ("count", "<i4"), ("size", "<i4"), ("part", "<i4")])
PARTS = 16


def _stretches(shard: Shard, chosen: np.ndarray, bucket: np.ndarray, name: int) -> pa.Table:
    """The distinct stretches around the chosen regions by bucket, and the runs settled within the shard.

    Equal stretches are recognised by a 64-bit hash of all their bytes and their lengths;
    the one of the smallest document is sent, the others of larger documents are repeats.
    """
    begins, ends = shard.begins[chosen], shard.ends[chosen]
    doc, key = shard.docs[shard.rows[chosen]], shard.keys[shard.rows[chosen]]
    content = span_hashes(shard.data, begins, ends)
    order = np.lexsort((doc, content, bucket))
    firsts = group_firsts(bucket[order], content[order], shard.counts[chosen][order])
    sizes = np.diff(np.append(firsts, len(order)))
    least = np.repeat(doc[order][firsts], sizes) if len(order) else doc
    later = doc[order] > least
    runs = np.zeros(len(order), RUN)
    runs["key"], runs["first"], runs["count"] = key[order], shard.firsts[chosen][order], shard.counts[chosen][order]
    settled = runs[later]
    settled_bucket = bucket[order][later]
    # Equal stretches of one document (or of rows sharing its id) must each be judged, so all stay.
    keep = order[~later]
    heads = np.zeros(len(keep), HEAD)
    heads["key"], heads["doc"] = key[keep], doc[keep]
    heads["first"], heads["count"] = shard.firsts[chosen][keep], shard.counts[chosen][keep]
    heads["size"] = ends[keep] - begins[keep]
    heads["part"] = shard.anchors[chosen][keep] % np.uint64(PARTS)
    where = group_firsts(bucket[keep])
    edges = np.append(where, len(keep))
    settled_edges = np.searchsorted(settled_bucket, np.append(bucket[keep][where], NO_ID))
    settled_edges[:1] = 0
    packed = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        texts = shard.data[ranges(begins[keep[a:b]], heads["size"][a:b])]
        packed.append(np.int64(b - a).tobytes() + heads[a:b].tobytes() + texts.tobytes())
    return pa.table({"bucket": bucket[keep][where].astype(np.int32), "shard": np.full(len(where), name, np.int32),
                     "packed": pa.array(packed, pa.binary()), "settled": pa.array(_blobs(settled, settled_edges), pa.binary())})


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, end to end."""
    sizes = sizes.astype(np.int64)
    total = np.cumsum(sizes)
    if not len(sizes) or not total[-1]:
        return np.zeros(0, np.int64)
    return np.arange(total[-1]) + np.repeat(starts - (total - sizes), sizes)


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, at a cost linear in the length of ``data``."""
    out = np.zeros(len(begins), np.uint64)
    if not len(begins):
        return out
    order = np.argsort(begins, kind="stable")
    cuts = np.flatnonzero(np.diff(begins[order] // SLICE_BYTES)) + 1
    for part in np.split(order, cuts):
        lo, hi = begins[part[0]], ends[part].max()
        up, down = powers(hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((data[lo:hi].astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        out[part] = mix((sums[ends[part] - lo] - sums[begins[part] - lo]) * down[begins[part] - lo])
    return out


def _compare(table: pa.Table, judge: Judge, width: int) -> pa.Table:
    """Judge the stretches of one bucket, and return the repeated runs to their shards.

    Stretches with different anchors share no window, so the bucket is worked off in parts.
    """
    heads, texts, owner = [], [], []
    for i, blob in enumerate(table["packed"].to_pylist()):
        n = int(np.frombuffer(blob, np.int64, 1)[0])
        heads.append(np.frombuffer(blob, HEAD, n, offset=8))
        texts.append(np.frombuffer(blob, np.uint8, offset=8 + n * HEAD.itemsize))
        owner.append(np.full(n, i))
    head, data, owner = np.concatenate(heads), np.concatenate(texts), np.concatenate(owner)
    begins = np.cumsum(head["size"], dtype=np.int64) - head["size"]
    runs, owners = [], []
    for part in range(PARTS):
        own = np.flatnonzero(head["part"] == part)
        some = head[own]
        offsets = np.concatenate([[0], np.cumsum(some["size"], dtype=np.int64)])
        stretches = Stretches(data[ranges(begins[own], some["size"])], offsets, some["doc"], some["count"].astype(np.int64))
        stretch, run = _runs(some, judge(stretches, width))
        runs.append(run)
        owners.append(owner[own[stretch]])
    runs, owner = np.concatenate(runs), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    runs, owner = runs[order], owner[order]
    edges = np.searchsorted(owner, np.arange(table.num_rows + 1))
    out = [a + b for a, b in zip(_blobs(runs, edges), table["settled"].to_pylist(), strict=True)]
    return pa.table({"shard": table["shard"], "runs": pa.array(out, pa.binary())})


def _runs(head: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of repeated windows within each stretch, and the stretch of each run."""
    ids = np.repeat(np.arange(len(head)), head["count"])[flags]
    window = ranges(head["first"].astype(np.int64), head["count"])[flags]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (window[1:] != window[:-1] + 1)
    firsts = np.flatnonzero(new)
    runs = np.zeros(len(firsts), RUN)
    runs["key"], runs["first"] = head["key"][ids[firsts]], window[firsts]
    runs["count"] = np.diff(np.append(firsts, len(ids)))
    return ids[firsts], runs


def merged(rows: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of the spans of each row; the input is ordered by row and begin."""
    if not len(rows):
        return rows, begins, ends
    # Shift each row past the reach of the one before, so that one running maximum serves all.
    shift = rows * (np.int64(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + shift)
    new = np.ones(len(rows), bool)
    new[1:] = (begins + shift)[1:] > reach[:-1]
    new[1:] |= rows[1:] != rows[:-1]
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(rows)) - 1
    return rows[firsts], begins[firsts], reach[lasts] - shift[lasts]
