"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of labelled text recognises every string that occurs
in it. A document is parsed greedily into the longest phrases that the automaton knows:
the fewer phrases a text needs, the closer it is to the language. Texts are cut into short
segments that run through the automata side by side, so a batch costs a few array
operations per byte position, however long its longest text is. Phrases that cross from one segment to the
next are then joined, so the result is that of parsing each text in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwise.llm.arrays import lower_ascii, slices, text_bytes
from basketwise.llm.columns import col, row_of

UNKNOWN = "und"
SEGMENT = 256
FEW = 32
SAMPLE_BYTES = 40_000


def letter_codes() -> np.ndarray:
    """Byte classes: 0 for everything in ASCII that is no letter, then a-z, then the bytes of other characters."""
    codes = np.zeros(256, np.uint8)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:192] = 27 + np.arange(64) % 32  # continuation bytes; upper and lower case of Latin-1 share a class
    codes[192:] = 59 + np.arange(64) % 4
    return codes


def suffix_automaton(codes: np.ndarray, letters: int) -> np.ndarray:
    """Transitions (state x letter, -1 where none) of the automaton of all substrings.

    State 0 is the start; the last state has no transitions.
    """
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                clone = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    out = np.full((len(step) + 1, letters), -1, np.int32)
    for state, arrows in enumerate(step):
        out[state, list(arrows)] = list(arrows.values())
    return out


def parse_segments(automaton: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of the greedy parse of each segment on its own, and the state in which it ends."""
    flat, letters, end = automaton.ravel(), automaton.shape[1], len(automaton) - 1
    order = np.argsort(starts - ends, kind="stable")  # from long to short
    first, sizes = starts[order], (ends - starts)[order]
    state = np.full(len(starts), end)
    phrases = np.zeros(len(starts), np.int64)
    live = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    for at, n in enumerate(live.tolist()):
        code = codes[first[:n] + at]
        following = flat[state[:n] * letters + code]
        broken = np.flatnonzero(following < 0)
        phrases[broken] += 1
        again = flat[code[broken]]
        following[broken] = np.where(again < 0, end, again)
        state[:n] = following
    back = np.argsort(order)
    return phrases[back], state[back]


def join_segments(automaton: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, continues: np.ndarray,
                  phrases: np.ndarray, state: np.ndarray) -> None:
    """Correct the phrases and end states of segments that continue the text of the one before them.

    Such a segment is parsed again from the state in which the one before it ends, beside its earlier
    parse. Once both are in the same state, they stay equal, mostly after a few phrases. Where they differ up to the
    end, the next segment is corrected again. So the sum over a text is that of one parse of the whole.
    """
    flat, letters, end = automaton.ravel(), automaton.shape[1], len(automaton) - 1

    def step(at_state: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        following = flat[at_state * letters + code]
        broken = following < 0
        again = flat[code]
        return np.where(broken, np.where(again < 0, end, again), following), broken.astype(np.int64)

    entered = np.full(len(starts), end)
    todo = np.flatnonzero(continues)
    while len(todo) > FEW:
        segment, place, old, new = todo, starts[todo], entered[todo], state[todo - 1]
        entered[todo] = new
        changed = []
        while len(segment):
            over = (place == ends[segment]) & (old != new)
            state[segment[over]] = new[over]
            changed.append(segment[over])
            going = (old != new) & ~over
            segment, place, old, new = segment[going], place[going], old[going], new[going]
            code = codes[place]
            old, before = step(old, code)
            new, now = step(new, code)
            phrases[segment] += now - before
            place = place + 1
        todo = np.sort(np.concatenate(changed)) + 1
        todo = todo[todo < len(starts)]
        todo = todo[continues[todo]]
    # Repetitive texts can stay different for long: a few segments are followed one by one, which array operations would slow down.
    arrows = memoryview(flat)
    for i in todo.tolist():
        while i < len(starts) and continues[i] and entered[i] != state[i - 1]:
            pair = [int(entered[i]), int(state[i - 1])]
            entered[i] = pair[1]
            for code in codes[starts[i]:ends[i]].tolist():
                for side in (0, 1):
                    following = arrows[pair[side] * letters + code]
                    if following < 0:
                        phrases[i] += 2 * side - 1
                        following = arrows[code] if arrows[code] >= 0 else end
                    pair[side] = following
                if pair[0] == pair[1]:
                    break
            else:
                state[i] = pair[1]
            i += 1


def labelled_sample(docs: DataFrame, text_col: str, lang_col: str, sample_bytes: int) -> dict[str, bytes]:
    """``sample_bytes`` bytes of labelled text per language, or less if it has less, from distinct texts in hash order.

    Of each text the first ``sample_bytes // 16`` characters count.
    Texts are counted by ``step`` first, the logarithm of their hash. That tells how far in the order
    the sample goes, so only its texts are collected, however many short texts or copies there are.
    """
    text = F.substring(col(text_col), 1, sample_bytes // 16)
    known = docs.where(col(lang_col).isNotNull() & (F.length(col(text_col)) > 0)).select(col(lang_col).cast("string").alias("lang"), text.alias("text"))
    known = known.withColumn("h", F.shiftrightunsigned(F.xxhash64("text"), 1))
    step = F.floor(F.log2(F.col("h") + F.lit(1.0)) * 64)
    sizes = known.select("lang", "h", (F.octet_length("text") + 1).alias("size")).groupBy("lang", "h").agg(F.min("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("step")) - F.col("size")
    reach = (sizes.groupBy("lang", step.alias("step")).agg(F.sum("size").alias("size")).withColumn("before", before)
             .where(F.col("before") <= sample_bytes).groupBy("lang").agg(F.max("step").alias("last")))
    rows = known.join(F.broadcast(reach), "lang").where(step <= F.col("last")).groupBy("lang", "h").agg(F.min("text").alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.h)):
        texts.setdefault(r.lang, []).append(r.text)
    return {lang: "\n".join(t).encode()[:sample_bytes] for lang, t in texts.items()}


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                      sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the margin to the second language) to ``docs``.

    ``labelled`` gives text and language to learn from, of which at most ``sample_bytes`` bytes
    per language are used; rows without text or language teach nothing. Every document is
    parsed whole. A text that is null or has no letter is ``und`` with score 0, and so is every
    text if nothing was learned. Ties go to the first language by name. Input columns named
    like the results are replaced.
    """
    sample = labelled_sample(labelled, text_col, lang_col, sample_bytes)
    codes = letter_codes()
    letters = int(codes.max()) + 1
    names = list(sample)
    automata = docs.sparkSession.sparkContext.broadcast([suffix_automaton(codes[np.frombuffer(t, np.uint8)], letters) for t in sample.values()])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            counts = [np.zeros((0, len(names)))]
            for _, part, bounds in slices(data, offsets, 1 << 23):
                counts.append(count_phrases(automata.value, codes[lower_ascii(part)], bounds))
            phrases = np.concatenate(counts) + 1.0
            ranked = np.sort(phrases, axis=1)
            best = phrases.argmin(axis=1) if names else np.zeros(len(phrases), int)
            known = batch["letters"].to_numpy(zero_copy_only=False).astype(bool) & bool(names)
            score = 1 - ranked[:, 0] / ranked[:, 1] if len(names) > 1 else np.ones(len(phrases))
            lang = np.where(known, np.array([*names, UNKNOWN], object)[best], UNKNOWN)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0))],
                                             ["row", "text", "lang_pred", "score"])

    rows = docs.select(row_of(docs, [text_col, "lang_pred", "score"]).alias("row"), col(text_col).alias("text"), has_letter(col(text_col)).alias("letters"))
    schema = StructType([rows.schema["row"], rows.schema["text"], *StructType.fromDDL("lang_pred string, score double")])
    out = rows.mapInArrow(predict, schema)
    return out.select("row.*", F.col("text").alias(text_col), "lang_pred", "score")


def count_phrases(automata: list[np.ndarray], codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Phrases of the greedy parse of each whole text (row) by each automaton (column)."""
    pieces = -(-np.diff(bounds) // SEGMENT)
    text = np.repeat(np.arange(len(pieces)), pieces)
    place = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = bounds[text] + SEGMENT * place
    ends = np.minimum(starts + SEGMENT, bounds[text + 1])
    out = np.zeros((len(pieces), len(automata)))
    for i, automaton in enumerate(automata):
        phrases, state = parse_segments(automaton, codes, starts, ends)
        join_segments(automaton, codes, starts, ends, place > 0, phrases, state)
        out[:, i] = np.bincount(text, phrases, len(pieces))
    return out
