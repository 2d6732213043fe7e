"""Remove byte strings that already occur in an earlier document, by sorting suffixes.

Which suffixes can repeat at all is settled by ``repeats``; those that may are put in order
by deep-shallow sorting. A multikey quicksort with eight-byte characters orders them to a
shallow depth. Groups that still agree have long common prefixes, for which comparing on is
slow, so blind tries order them: each node of a trie skips to the first byte where its
group differs and branches on that byte alone. Suffixes that reach the full length
together are one repeated string, and its earliest document keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketwise.llm.arrays import group_firsts
from basketwise.llm.repeats import Shard, Stretches, merged, ranges, repeated_windows

SHALLOW = 16


def big_endian_characters(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number that sorts as the bytes do."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def multikey_quicksort(chars: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ordered by their first ``depth`` bytes, with the number of the tied group of each."""
    order = suffixes[np.argsort(chars[suffixes])]
    group = np.cumsum(_new(chars[order]))
    for at in range(8, depth, 8):
        tied = _tied(group)
        part = order[tied]
        inner = np.lexsort((chars[part + at], group[tied]))
        order[tied] = part[inner]
        new = _new(group)
        new[tied] |= _new(chars[order[tied] + at])
        group = np.cumsum(new)
    return order, group


def _new(values: np.ndarray) -> np.ndarray:
    out = np.ones(len(values), bool)
    out[1:] = values[1:] != values[:-1]
    return out


def _tied(group: np.ndarray) -> np.ndarray:
    """Positions whose group has more than one member."""
    new = np.append(_new(group), True)
    return np.flatnonzero(~(new[:-1] & new[1:]))


def common_prefix(chars: np.ndarray, a: np.ndarray, b: np.ndarray, start: int, length: int) -> np.ndarray:
    """Length of the common prefix of suffix pairs that agree on ``start`` bytes, up to ``length``."""
    out = np.full(len(a), length)
    left = np.arange(len(a))
    for at in range(start, length, 8):
        # The last character reaches back so as not to read past the length.
        at = max(start, min(at, length - 8)) if length - start >= 8 else at
        differ = chars[a[left] + at] ^ chars[b[left] + at]
        found = differ != 0
        high = differ[found]
        zeros = np.zeros(len(high), np.int64)
        for byte in range(1, 8):
            zeros += high < np.uint64(1 << (8 * (8 - byte)))
        out[left[found]] = np.minimum(at + zeros, length)
        left = left[~found]
        if not len(left):
            break
    return out


def blind_tries(chars: np.ndarray, order: np.ndarray, group: np.ndarray, depth: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order groups that agree on ``depth`` bytes by the rest of their ``length`` bytes.

    The tries of all groups grow together, a level at a time. Members of a returned group
    agree on all ``length`` bytes.
    """
    order, new = order.copy(), _new(group)
    open_at = _tied(group)
    while len(open_at):
        firsts = np.flatnonzero(new[open_at])
        sizes = np.diff(np.append(firsts, len(open_at)))
        members = order[open_at]
        heads = np.repeat(members[firsts], sizes)
        shared = np.minimum.reduceat(common_prefix(chars, members, heads, depth, length), firsts)
        skip = np.repeat(shared, sizes)
        branching = skip < length
        open_at, members, skip = open_at[branching], members[branching], skip[branching]
        if not len(open_at):
            break
        node = np.cumsum(new[open_at])
        byte = (chars[members + skip] >> np.uint64(56)).astype(np.int64)
        inner = np.lexsort((byte, node))
        order[open_at] = members[inner]
        new[open_at] |= _new(byte[inner])
        ends = np.append(new, True)[open_at + 1]
        # The member after an open one may belong to a settled group, which begins anew.
        open_at = open_at[~(new[open_at] & ends)]
    return order, np.cumsum(new)


def sort_suffixes(data: np.ndarray, suffixes: np.ndarray, length: int, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``length`` bytes, and the number of each group of equals.

    Every suffix must have at least ``length`` bytes.
    """
    chars = big_endian_characters(np.concatenate([data, np.zeros(length, np.uint8)]))
    shallow = min(shallow, length - length % 8)
    if not shallow or not len(suffixes):
        return blind_tries(chars, suffixes, np.zeros(len(suffixes), np.int64), 0, length)
    order, group = multikey_quicksort(chars, suffixes, shallow)
    return blind_tries(chars, order, group, shallow, length)


def starts_earlier(stretches: Stretches, width: int) -> np.ndarray:
    """Which windows start in a document with a smaller id too, from the sorted suffixes."""
    suffixes = ranges(stretches.offsets[:-1], stretches.windows)
    docs = np.repeat(stretches.docs, stretches.windows)
    order, group = sort_suffixes(stretches.data, suffixes, width)
    place = np.searchsorted(suffixes, order)
    firsts = group_firsts(group)
    flags = np.zeros(len(suffixes), bool)
    if len(firsts):
        least = np.minimum.reduceat(docs[place], firsts)
        flags[place] = docs[place] > np.repeat(least, np.diff(np.append(firsts, len(order))))
    return flags


def suffix_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Cut from every text each byte covered by a ``length``-byte string of an earlier document.

    A document is earlier if its id is smaller; overlapping strings count, matches never
    cross documents, and strings are judged on the input. Returns the columns of ``docs``
    without the text, then ``kept`` (the remaining bytes, binary), ``n_bytes`` and
    ``removed`` (array of ``begin, end`` byte spans, not touching each other). Input columns
    with these names are replaced. A null text counts as empty. A null id counts as later than
    all others; rows that share an id do not remove from each other. ``length`` is at least 32.
    """
    if length < 32:
        raise ValueError("length must be at least 32 bytes")

    def finish(shard: Shard, rows: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> dict:
        rows, begins, ends = merged(rows, firsts, firsts + counts + length - 1)
        n = len(shard.offsets) - 1
        # The spans of a text do not touch, so their begins and ends sum up to 1 inside and 0 outside.
        edge = np.zeros(len(shard.data) + 1, np.int8)
        np.add.at(edge, shard.offsets[rows] + begins, 1)
        np.add.at(edge, shard.offsets[rows] + ends, -1)
        left = np.diff(shard.offsets) - np.bincount(rows, ends - begins, n).astype(np.int64)
        kept = pa.Array.from_buffers(pa.large_binary(), n, [
            None, pa.py_buffer(np.append(0, np.cumsum(left))), pa.py_buffer(shard.data[np.cumsum(edge[:-1], dtype=np.int8) == 0])])
        spans = pa.StructArray.from_arrays([pa.array(begins), pa.array(ends)], ["begin", "end"])
        edges = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
        return {"kept": kept.cast(pa.binary()), "n_bytes": pa.array(np.diff(shard.offsets)),
                "removed": pa.ListArray.from_arrays(pa.array(edges), spans)}

    result = {"kept": "binary", "n_bytes": "bigint", "removed": "array<struct<begin:bigint,end:bigint>>"}
    return repeated_windows(docs, id_col, text_col, starts_earlier, finish, result, "byte", length, 24)
