"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Every distinct shingle of a text (five consecutive words) fires a Poisson process; each event
falls on a random register of the signature, which keeps the shingle of its first event. All
shingles fire at the same rate, however often the text repeats them, because links compare sets.
So two texts agree in a register with the probability Jaccard similarity of these sets.
A shingle stops firing once its next event is later than everything in the signature.

Texts that agree in a whole band of registers are candidates. Equal texts are joined
first and never compared. Candidates of one band are compared with a few of them in turn, so a
large group of near copies costs a few comparisons a member. Where that leaves a band in
different groups, its texts are compared with those that share one of their rarest shingles:
similar sets always do, while texts that only share a common passage do not. Every link rests on
the exact Jaccard similarity of the two sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.llm.arrays import ODD, Words, mix, slices, text_bytes
from basketwise.llm.columns import col, others
from basketwise.llm.graph import components
from basketwise.llm.repeats import word_grams
from basketwise.session import materialize

SHINGLE = 5
BANDS, ROWS = 24, 6
LEADERS = 2
FILTER_BITS = 1 << 24
COUNTERS = 1 << 18
CENTRAL = 6


def shingle_sets(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: text row and hash; a shorter text is one shingle."""
    grams = np.append(word_grams(words, SHINGLE), np.zeros(min(SHINGLE - 1, len(words)), np.uint64))[:len(words)]
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.arange(len(words)) + SHINGLE <= bounds[rows + 1]
    for i in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SHINGLE)).tolist():
        short = words[bounds[i]:bounds[i + 1]]
        grams[bounds[i]] = mix(np.array([np.bitwise_xor.reduce(short * (2 * np.arange(len(short), dtype=np.uint64) + np.uint64(3)))]))[0]
        inside[bounds[i]] = True
    rows, grams = rows[inside], grams[inside]
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
    return rows[new], grams[new]


def signatures(rows: np.ndarray, items: np.ndarray, n: int, registers: int) -> np.ndarray:
    """ProbMinHash signature (n x registers) of n sets given as parallel arrays.

    A register holds the arrival time in its upper and the item in its lower 32 bits.
    """
    first = np.full(n * registers, np.iinfo(np.uint64).max, np.uint64)
    time = np.zeros(len(rows))
    live, draw = np.arange(len(rows)), 0
    while len(live):
        draw = (draw + ODD) % (1 << 64)
        h = mix(items[live] + np.uint64(draw))
        time[live] -= np.log(((h >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52))
        register = rows[live] * registers + (mix(h) % np.uint64(registers)).astype(np.int64)
        # Times are positive, so their bits order as they do.
        event = time[live].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(first, register, event | (items[live] & np.uint64(0xFFFFFFFF)))
        last = (first.reshape(n, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32)
        live = live[(event >> np.uint64(32)).astype(np.uint32) <= last[rows[live]]]
    return first.reshape(n, registers)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        out = []
        for _, part, bounds in slices(data, offsets):
            words = Words(part, bounds)
            n = len(bounds) - 1
            rows, items = shingle_sets(words.hashes, words.bounds)
            items32 = signatures(rows, items, n, BANDS * ROWS).astype(np.uint32).astype(np.uint64)
            bands = np.zeros((n, BANDS), np.uint64)
            for r in range(ROWS):
                bands = mix((bands ^ items32[:, r::ROWS]) * np.uint64(0x9FB21C651E98DF25) + np.arange(BANDS, dtype=np.uint64))
            bands[np.diff(words.bounds) == 0] = 0
            out.append(bands)
        values = np.concatenate(out).view(np.int64) if out else np.zeros((0, BANDS), np.int64)
        empty = ~values.any(axis=1)
        edges = pa.array(np.arange(len(values) + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays([batch["id"], batch["same"], pa.ListArray.from_arrays(edges, values.ravel()), pa.array(empty)],
                                         ["id", "same", "bands", "empty"])


def _filter_bit(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (2 MB) with the hashes of all ``id`` set, so that most other rows can be passed over."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = np.unique(_filter_bit(batch["id"].to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(bit >> 6), pa.array(np.int64(1) << (bit & 63))], ["place", "bits"])

    found = ids.mapInArrow(mark, "place bigint, bits bigint").groupBy("place").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS >> 6, np.int64)
    out[found["place"]] = found["bits"]
    return out


def shingles_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, shingles): the shingles as sorted hashes of the texts of ``ids`` and perhaps a few others.

    The texts are read in place; only the shingles are shuffled.
    """
    wanted = texts.sparkSession.sparkContext.broadcast(id_filter(ids))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _filter_bit(batch["id"].to_numpy())
            batch = batch.filter(pa.array((wanted.value[bit >> 6] >> (bit & 63)) & 1 == 1, pa.bool_()))
            out: list[bytes] = []
            for _, part, bounds in slices(*text_bytes(batch["text"])):
                words = Words(part, bounds)
                rows, items = shingle_sets(words.hashes, words.bounds)
                edges = np.searchsorted(rows, np.arange(len(bounds)))
                out += [items[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(out, pa.binary())], ["id", "shingles"])

    # Rows that repeat an id would repeat its shingles.
    return texts.mapInArrow(build, "id bigint, shingles binary").groupBy("id").agg(F.min("shingles").alias("shingles"))


def rarest_shingles(sets: DataFrame, least: float) -> DataFrame:
    """So many of the rarest shingles (band) of each set (id) that sets of similarity ``least`` share one.

    ``size`` is the size of the set and ``left`` how many of its shingles are at least as frequent as this one.
    ``rarity`` is lowest for the least altered of many near copies: its shingles are the most frequent.
    Any common order of shingles finds all such sets. Frequencies only make for few
    candidates, so shingles are counted in a table of fixed size, where some share a counter.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            items = np.frombuffer(text_bytes(batch["shingles"])[0].tobytes(), np.uint64)
            total += np.bincount((items % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    found = sets.select("shingles").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(COUNTERS, np.int64)
    table[found["counter"]] = found["n"]
    counts = sets.sparkSession.sparkContext.broadcast(table)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, rarity = [np.zeros(0, np.uint64)], []
            for blob in batch["shingles"]:
                items = np.frombuffer(blob.as_buffer(), np.uint64)
                frequency = counts.value[(items % np.uint64(COUNTERS)).astype(np.int64)]
                rarity.append(-float(np.log(frequency).mean()))
                order = np.lexsort((items, frequency))
                chosen.append(items[order[:len(items) - int(np.ceil(least * len(items) - 1e-9)) + 1]])
            sizes = np.array([len(c) for c in chosen[1:]], np.int64)
            total = np.array([len(blob.as_buffer()) // 8 for blob in batch["shingles"]], np.int64)
            passed = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            columns = [np.repeat(c, sizes) for c in (batch["id"].to_numpy(), np.array(rarity, np.float64), total)]
            columns = [np.concatenate(chosen).view(np.int64), *columns, columns[2] - passed]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["band", "id", "rarity", "size", "left"])

    return sets.mapInArrow(choose, "band bigint, id bigint, rarity double, size bigint, left bigint")


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose sets of shingles have a Jaccard similarity of at least ``least``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["sa"], batch["sb"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common >= least * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
            .select("a", "b", "sa", "sb").mapInArrow(verify, "a bigint, b bigint"))


def led_pairs(members: DataFrame, groups: DataFrame, leaders: list[Column]) -> DataFrame:
    """Pairs of each member (band, id) with the ``leaders`` of its band, where their groups differ.

    A leader is an order of members, as a column; the first in this order leads the band.
    """
    named = in_groups(members, groups)
    first = F.array(*(F.min(F.struct(order.alias("order"), "id", "component")) for order in leaders))
    split = named.groupBy("band").agg(first.alias("leaders"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return named.join(split.select("band", "leaders"), "band").withColumn("leader", F.explode("leaders")) \
        .where("component <> leader.component").select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b"))


def in_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def still_split(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``members``, with their component, of the bands whose members are in different groups."""
    named = in_groups(members, groups)
    split = named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return named.join(split.select("band"), "band")


def similar_groups(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """(id, component) of the ids that similar pairs within bands (band, id) connect.

    In each of ``LEADERS`` rounds, the members of a band are compared with one of them, chosen
    anew, unless they are in its group already. Members of bands that are still split then
    meet by their rarest shingles: first with the least altered of ``CENTRAL`` random parts of those
    that have a shingle, then all that are still in different groups. The first shingle that two
    sets share, in order of frequency, bounds what they can have in common; pairs that cannot reach
    ``least`` are no candidates.
    """
    spark = members.sparkSession
    links = spark.createDataFrame([], "a bigint, b bigint")
    groups = spark.createDataFrame([], "id bigint, component bigint")

    def compare(pairs: DataFrame) -> None:
        nonlocal links, groups
        found = materialize(similar(materialize(pairs.distinct(), "pairs"), sets, least), "similar")
        if not found.isEmpty():
            links = links.union(found)
            groups = components(links)

    for turn in range(LEADERS):
        compare(led_pairs(members, groups, [F.xxhash64("id", F.lit(turn))]))
    rest = sets.join(still_split(members, groups).select("id").distinct(), "id", "left_semi")
    rare = materialize(rarest_shingles(materialize(rest, "split-bands"), least), "rare-shingles")
    part = F.pmod(F.xxhash64("id"), F.lit(CENTRAL))
    compare(led_pairs(rare, groups, [F.when(part == i, F.col("rarity")).otherwise(F.lit(1.0)) for i in range(CENTRAL)]))
    rest = materialize(still_split(rare, groups), "split-shingles")
    other = rest.select("band", *(F.col(c).alias(f"other_{c}") for c in ("id", "component", "size", "left")))
    common = F.least("left", "other_left") >= (F.col("size") + F.col("other_size")) * (least / (1 + least)) - 1e-6
    compare(rest.join(other, (rest["band"] == other["band"]) & (F.col("component") < F.col("other_component")) & common)
            .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")))
    return groups


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """(id, class_id) for each distinct id of ``docs``: groups of equal and near-equal texts.

    Two texts are linked if the Jaccard similarity of their sets of five-word shingles is at
    least ``similarity``; a class holds everything that links connect and is named by its
    smallest id. Words are runs without white space, compared unchanged; a shorter text
    counts as one shingle. Texts without words (null, empty, blank) stay alone. Of rows
    that repeat an id, one (the smallest text) counts; rows with a null id are left out.
    """
    texts = docs.select(col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")).where("id is not null")
    same = F.struct(F.xxhash64("text").alias("h"), F.length("text").alias("n"))
    signed = materialize(texts.withColumn("same", same).mapInArrow(
        _bands, "id bigint, same struct<h:bigint,n:int>, bands array<bigint>, empty boolean"), "signatures")
    alone = signed.where("empty").select("id", F.col("id").alias("class_id"))
    equal = signed.where("not empty").groupBy("same").agg(F.min("id").alias("first"), F.min("bands").alias("bands"))
    equal = materialize(equal, "distinct-texts")
    banded = equal.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = materialize(banded.join(shared.select("band"), "band"), "members")
    sets = materialize(shingles_of(texts, members.select("id")), "shingles")
    groups = similar_groups(members, sets, similarity)
    classes = (signed.where("not empty").join(equal.select("same", "first"), "same")
               .join(groups.withColumnRenamed("id", "first"), "first", "left").select("id", F.coalesce("component", "first").alias("class_id")))
    return classes.union(alone).groupBy("id").agg(F.min("class_id").alias("class_id"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document (the smallest id) of each class of near duplicates; rows with a null id stay."""
    classes = near_duplicates(docs, id_col, text_col, similarity)
    gone = classes.where("id <> class_id").select(F.col("id").alias("_gone"))
    return docs.join(gone, col(id_col) == F.col("_gone"), "left_anti").select(*(col(c) for c in others(docs, [])))
