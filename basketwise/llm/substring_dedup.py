"""Remove word sequences that already occur in an earlier document, by relative Lempel-Ziv parsing.

``repeats`` gathers the stretches of text that may repeat into buckets. The stretches of a
bucket are its reference blocks, indexed by every window of ``words`` consecutive words.
Each stretch is then factored greedily against the blocks of earlier documents: a factor
begins where a window is found in the index and runs on for as long as the block agrees.
Where a factor ends, parsing resumes at the first window that the factor does not contain,
so that repeats across factor boundaries are found as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketwise.llm.arrays import Words, group_firsts
from basketwise.llm.repeats import Shard, Stretches, merged, ranges, repeated_windows, word_grams


class BlockIndex:
    """For each window of the reference blocks, the earliest document with the same window."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, docs: np.ndarray, width: int):
        self.words, self.bounds, self.width = words, bounds, width
        grams = word_grams(words, width)
        block = np.searchsorted(bounds, np.arange(len(grams)), side="right") - 1
        inside = np.flatnonzero(np.arange(len(grams)) + width <= bounds[block + 1])
        order = inside[np.lexsort((docs[block[inside]], grams[inside]))]
        firsts = group_firsts(grams[order])
        self.source = np.full(len(words) + 1, -1)
        self.source[order] = np.repeat(order[firsts], np.diff(np.append(firsts, len(order))))
        self.docs = np.append(docs[np.searchsorted(bounds, np.arange(len(words)), side="right") - 1], -1)

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of every factor of at least ``width`` words, over all blocks at once."""
        cursor, end = self.bounds[:-1].copy(), self.bounds[1:]
        live = np.flatnonzero(cursor + self.width <= end)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(live):
            at = cursor[live]
            source = self.source[at]
            earlier = self.docs[source] < self.docs[at]
            cursor[live[~earlier]] += 1
            begin, source = at[earlier], source[earlier]
            size = self._extend(begin, source, end[live[earlier]])
            long = size >= self.width
            found.append((begin[long], size[long]))
            cursor[live[earlier]] += np.maximum(size - self.width + 1, 1)
            live = live[cursor[live] + self.width <= end[live]]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _extend(self, begin: np.ndarray, source: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Words that agree from ``begin`` and ``source`` on, within both blocks."""
        most = np.minimum(end - begin, self.bounds[np.searchsorted(self.bounds, source, side="right")] - source)
        size = np.zeros(len(begin), np.int64)
        live = np.flatnonzero(most > 0)
        while len(live):
            same = self.words[begin[live] + size[live]] == self.words[source[live] + size[live]]
            live = live[same]
            size[live] += 1
            live = live[size[live] < most[live]]
        return size


def starts_earlier(stretches: Stretches, width: int) -> np.ndarray:
    """Which windows lie in a factor copied from an earlier document."""
    words = Words(stretches.data, stretches.offsets)
    index = BlockIndex(words.hashes, words.bounds, stretches.docs, width)
    begin, size = index.factors()
    covered = np.zeros(len(words.hashes), bool)
    covered[ranges(begin, size - width + 1)] = True
    return covered[ranges(words.bounds[:-1], stretches.windows)]


def substring_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 13) -> DataFrame:
    """Cut from every text each word covered by a ``words``-word sequence of an earlier document.

    Words are runs without ASCII white space, compared unchanged. A document is earlier if
    its id is smaller; sequences are judged on the input and never cross documents. Returns
    the columns of ``docs`` without the text, then ``kept`` (the remaining words joined by one
    space), ``n_words`` and ``removed`` (array of ``begin, end`` word spans, not touching each
    other). Input columns with these names are replaced. A null text has no words. A null id
    counts as later than all others; rows that share an id do not remove from each other.
    ``words`` is at least 8.
    """
    if words < 8:
        raise ValueError("sequences must have at least 8 words")

    def finish(shard: Shard, rows: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> dict:
        rows, begins, ends = merged(rows, firsts, firsts + counts + words - 1)
        found = Words(shard.data, shard.offsets, hashed=False)
        n = len(shard.offsets) - 1
        gone = np.zeros(len(found.starts), bool)
        gone[ranges(found.bounds[rows] + begins, ends - begins)] = True
        left = np.concatenate([[0], np.cumsum(~gone, dtype=np.int64)])[found.bounds]
        kept = joined(shard.data, found.starts[~gone], found.ends[~gone], left)
        spans = pa.StructArray.from_arrays([pa.array(begins), pa.array(ends)], ["begin", "end"])
        edges = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
        return {"kept": kept, "n_words": pa.array(np.diff(found.bounds)),
                "removed": pa.ListArray.from_arrays(pa.array(edges), spans)}

    result = {"kept": "string", "n_words": "bigint", "removed": "array<struct<begin:bigint,end:bigint>>"}
    return repeated_windows(docs, id_col, text_col, starts_earlier, finish, result, "word", words, 6)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One text per row of word ``bounds``: its words joined by single spaces."""
    # Each word is copied with one byte after it, which becomes the space; the last one is dropped.
    padded = np.append(data, np.uint8(32))
    sizes = ends - starts + 1
    out = padded[ranges(starts, sizes)]
    stops = np.cumsum(sizes)
    out[stops - 1] = 32
    last = np.zeros(len(sizes), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    keep = np.ones(len(out), bool)
    keep[stops[last] - 1] = False
    offsets = np.concatenate([[0], np.cumsum(sizes - last)])[bounds].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(out[keep].tobytes())]).cast(pa.string())
