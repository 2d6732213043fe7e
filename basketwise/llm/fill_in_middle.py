"""Rearrange documents for fill-in-the-middle training: prefix, suffix and middle behind markers.

Where a text may be cut is a question about its bytes: a cut comes before a byte that begins a
character, a word or a line. Each byte gets a class, and a wavelet matrix over the classes of
many texts at once ranks them, so that the number of characters (words, lines) before any byte is a
sum of ranks, and the byte where the k-th begins is found by bisection on that sum.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.llm.arrays import SPACES, slices, text_bytes
from basketwise.llm.columns import col, others

UNITS = {"character": 1, "word": 2, "line": 4}
MARKS = {"P": "<P>", "S": "<S>", "M": "<M>"}
ORDERS = {"psm": "PSM", "spm": "SPM"}
RESULTS = ["units", "form", "prefix_units", "middle_units", "output"]
SLICE_BYTES = 1 << 20


class WaveletMatrix:
    """Ranks of small numbers in a sequence, from one packed bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            ones = (symbols >> digit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((digit, words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each position."""
        first, last = np.zeros(1, np.int64), ends
        for digit, words, before, zeros in self.levels:
            ones = [before[p >> 6] + np.bitwise_count(words[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1)))
                    for p in (first, last)]
            first, last = [zeros + n for n in ones] if symbol >> digit & 1 else [first - ones[0], last - ones[1]]
        return last - first


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Of each byte, the sum of the ``UNITS`` that begin with it."""
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    begins = begins[:-1]
    space = np.isin(data, SPACES)
    after_space, after_line = np.concatenate([[True], space[:-1]]), np.concatenate([[True], data[:-1] == 10])
    character = (data & 0xC0) != 0x80
    word = character & ~space & (after_space | begins)
    line = character & (after_line | begins)
    return character * np.uint8(1) + word * np.uint8(2) + line * np.uint8(4)


class Boundaries:
    """Where the units of each text in a slice begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str):
        self.matrix = WaveletMatrix(byte_classes(data, offsets), len(UNITS))
        self.classes = [c for c in range(1 << len(UNITS)) if c & UNITS[unit]]
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self.before = self.count(self.starts)
        self.units = self.count(self.ends) - self.before

    def count(self, ends: np.ndarray) -> np.ndarray:
        """Units that begin before each position of the slice."""
        return sum(self.matrix.rank(c, ends) for c in self.classes)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """The byte of each text after its first ``units`` units, where the next one begins; all units reach its end."""
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.count(middle + (low < high)) - self.before > units
            high = np.where(enough & (low < high), middle, high)
            low = np.where(~enough & (low < high), middle + 1, low)
        return np.where(units == 0, self.starts, low) - self.starts


def _cutter(unit: str):
    @F.arrow_udf("struct<units bigint, first bigint, last bigint>")
    def cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        data, offsets = text_bytes(text)
        draws = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)])
        out = [np.zeros((3, 0), np.int64)]
        for row, part, bounds in slices(data, offsets, SLICE_BYTES):
            found = Boundaries(part, bounds, unit)
            at = np.sort(draws[:, row:row + len(bounds) - 1] % (found.units + 1), axis=0)
            out.append(np.stack([found.units, found.cut(at[0]), found.cut(at[1])]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], ["units", "first", "last"])

    return cuts


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the document's id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, unit: str = "character", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document into prefix, middle and suffix, and put the middle last.

    Both cuts fall after a random number of ``unit`` (character, word or line), drawn from a
    hash of the id, so reruns agree and rows that repeat an id draw alike. ``plain_percent`` of
    the documents stay as they are (form ``plain``), as do empty texts and those that
    contain a marker. Of the others, ``spm_percent`` begin with the suffix (``spm``), the rest with
    the prefix (``psm``). A null text counts as empty. White space after a word belongs to it.

    Returns the columns of ``docs`` and ``units``, ``form``, ``prefix_units``, ``middle_units``
    (both null if plain) and ``output``. Input columns with these names are replaced.
    """
    docs = docs.select(*(col(c) for c in others(docs, RESULTS)))
    text = F.coalesce(col(text_col).cast("string"), F.lit(""))
    draws = _draws(col(id_col), seed)
    rows = docs.select(F.struct(*(col(c) for c in docs.columns)).alias("row"), text.alias("text"), *(d.alias(f"h{i}") for i, d in enumerate(draws, 1)))
    marked = F.lit(False)
    for mark in MARKS.values():
        marked |= F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm"))
    rows = rows.withColumn("form", form).withColumn("cut", _cutter(unit)("text", "h1", "h2"))

    data, first, last = F.col("text").cast("binary"), F.col("cut.first").cast("int"), F.col("cut.last").cast("int")
    pieces = {"P": F.substring(data, F.lit(1), first), "M": F.substring(data, first + 1, last - first),
              "S": F.substring(data, last + 1, F.octet_length("text") - last)}
    arranged = {name: F.concat(*(x for p in order for x in (F.lit(MARKS[p]), pieces[p].cast("string")))) for name, order in ORDERS.items()}
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", arranged["psm"]).otherwise(arranged["spm"])
    places = [F.col("h1") % (F.col("cut.units") + 1), F.col("h2") % (F.col("cut.units") + 1)]
    cut = F.col("form") != "plain"
    return rows.select("row.*", F.col("cut.units").alias("units"), "form", F.when(cut, F.least(*places)).alias("prefix_units"),
                       F.when(cut, F.greatest(*places) - F.least(*places)).alias("middle_units"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The document that ``output`` was made from."""
    def piece(order: str, part: str) -> Column:
        after = F.split_part(output, F.lit(MARKS[part]), F.lit(2))
        return after if part == order[-1] else F.split_part(after, F.lit(MARKS[order[order.index(part) + 1]]), F.lit(1))

    restored = {name: F.concat(*(piece(order, part) for part in "PMS")) for name, order in ORDERS.items()}
    return F.when(form == "psm", restored["psm"]).when(form == "spm", restored["spm"]).otherwise(output)
