"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled as a whole, so token labels are derived first: in toxic documents,
words that hardly occur in others are the toxic tokens. The field learns from those
tokens, by word and by word beginning, together with how toxic tokens follow each other.
Forward-backward marginals give each token's probability; their sum and maximum over a
document, calibrated on the document labels, give its score.

With two states, the forward and backward messages are plain odds. Texts are dealt into
pieces of ``PIECE`` tokens that run side by side; those whose neighbours then hand over another
message run again, until every text has the messages of one whole chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwise.llm.arrays import Words, characters, mix, slices, text_bytes
from basketwise.llm.columns import col, row_of
from basketwise.llm.decontaminate import plain
from basketwise.llm.learning import labelled_texts, logistic_regression, sigmoid

FEATURES = 1 << 16
PIECE = 128
BEGINNING = 6  # bytes


@dataclass
class Pieces:
    """First and last token of every piece, from long to short, and whether it goes on from, or into, another one."""

    starts: np.ndarray
    ends: np.ndarray
    goes_on: np.ndarray
    has_next: np.ndarray

    @classmethod
    def of(cls, bounds: np.ndarray) -> Pieces:
        pieces = -(-np.diff(bounds) // PIECE)
        text = np.repeat(np.arange(len(pieces)), pieces)
        starts = bounds[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        ends = np.minimum(starts + PIECE, bounds[text + 1])
        order = np.argsort(starts - ends, kind="stable")
        return cls(starts[order], ends[order], (starts > bounds[text])[order], (ends < bounds[text + 1])[order])

    def steps(self, some: np.ndarray) -> list[np.ndarray]:
        """The tokens at place 1, 2 and so on of the pieces ``some``."""
        starts, sizes = self.starts[some], (self.ends - self.starts)[some]
        live = np.searchsorted(-sizes, -np.arange(PIECE), side="left")
        return [starts[:n] + at for at, n in enumerate(live.tolist()) if at and n]


def token_features(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word and hashed beginning of every token."""
    head = characters(data)[words.starts] if len(words.starts) else np.zeros(0, np.uint64)
    size = np.minimum(words.ends - words.starts, BEGINNING).astype(np.uint64)
    head &= (np.uint64(1) << (size * np.uint64(8))) - np.uint64(1)
    return (words.hashes % np.uint64(FEATURES)).astype(np.int64), (mix(head) % np.uint64(FEATURES)).astype(np.int64) + FEATURES


@dataclass
class Field:
    """``weights`` of the hashed features and log potentials ``steps`` [from, to] between states."""

    weights: np.ndarray
    steps: np.ndarray

    def messages(self, emission: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of the toxic state at every token; both exclude nothing but their own side."""
        (a, b), (c, d) = np.exp(self.steps)
        odds = np.exp(np.clip(emission, -30, 30))
        forward, backward = odds.copy(), np.ones(len(emission))

        def onward(now: np.ndarray) -> None:
            before = forward[now - 1]
            forward[now] = odds[now] * (b + d * before) / (a + c * before)

        def back(now: np.ndarray) -> None:
            after = odds[now] * backward[now]
            backward[now - 1] = (c + d * after) / (a + b * after)

        every = np.arange(len(pieces.starts))
        for linked, edge, given, step, turn in ((pieces.goes_on, pieces.starts, forward, onward, 1), (pieces.has_next, pieces.ends, backward, back, -1)):
            # What a piece is given stands right before its first token, or at the first token after it.
            place = np.where(linked, edge - (turn == 1), 0)
            used, todo = np.full(len(every), np.nan), every
            while len(todo):
                used[todo] = given[place[todo]]
                step(edge[todo][linked[todo]])
                for now in pieces.steps(todo)[::turn]:
                    step(now)
                todo = np.flatnonzero(linked & (np.abs(given[place] - used) > 1e-12 * used)) if linked.any() else every[:0]
        return forward, backward

    def marginals(self, word: np.ndarray, beginning: np.ndarray, pieces: Pieces) -> np.ndarray:
        forward, backward = self.messages(self.weights[word] + self.weights[beginning] + self.weights[-1], pieces)
        odds = forward * backward
        return odds / (1 + odds)


def train_field(word: np.ndarray, beginning: np.ndarray, toxic: np.ndarray, pieces: Pieces, rounds: int = 60) -> Field:
    """Maximum likelihood with a small penalty, by gradient steps scaled per weight."""
    field = Field(np.zeros(2 * FEATURES + 1), np.zeros((2, 2)))
    field.weights[-1] = -4.0
    inner = np.ones(len(word), bool)
    inner[pieces.starts[~pieces.goes_on]] = False
    inner = np.flatnonzero(inner)
    seen, seen_steps = np.full(len(field.weights), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        emission = field.weights[word] + field.weights[beginning] + field.weights[-1]
        forward, backward = field.messages(emission, pieces)
        odds = forward * backward
        miss = toxic - odds / (1 + odds)
        slope = np.bincount(word, miss, len(field.weights)) + np.bincount(beginning, miss, len(field.weights)) - 0.05 * field.weights
        slope[-1] = miss.sum()
        seen += slope ** 2
        field.weights += slope / np.sqrt(seen)
        before, after = forward[inner - 1], np.exp(np.clip(emission[inner], -30, 30)) * backward[inner]
        joint = np.exp(field.steps)[:, :, None] * np.array([np.ones(len(inner)), before])[:, None] * np.array([np.ones(len(inner)), after])[None]
        joint /= joint.sum(axis=(0, 1))
        truth = np.array([[((toxic[inner - 1] == i) & (toxic[inner] == j)).sum() for j in (0, 1)] for i in (0, 1)])
        slope = truth - joint.sum(axis=2) - 0.05 * field.steps
        seen_steps += slope ** 2
        field.steps += 0.3 * slope / np.sqrt(seen_steps)
    return field


def toxic_tokens(feature: np.ndarray, text: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Tokens of toxic texts whose feature is many times as frequent there as in other texts."""
    size = int(feature.max(initial=0)) + 1
    key = np.unique(text * size + feature)
    toxic = label[key // size] == 1
    there, elsewhere = np.bincount(key[toxic] % size, minlength=size), np.bincount(key[~toxic] % size, minlength=size)
    ratio = (there + 0.05) / max(label.sum(), 1) / ((elsewhere + 0.5) / max((1 - label).sum(), 1))
    return (label[text] == 1) & (ratio[feature] > 10) & (there[feature] >= 3)


def document_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marginals)])[bounds]
    most = np.zeros(len(bounds) - 1)
    some = np.diff(bounds) > 0
    if some.any():
        most[some] = np.maximum.reduceat(marginals, bounds[:-1][some])
    return np.column_stack([np.log1p(np.maximum(np.diff(sums), 0)), most])


def score_toxicity(docs: DataFrame, learn: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans`` (array of ``begin, end, p`` in UTF-8 bytes) to ``docs``, without the text.

    The model learns from documents of ``learn`` with a 0/1 ``label`` in ``labels``, at most
    ``learning.SAMPLE_DOCS`` of them. Spans are runs of tokens more likely toxic than not. An
    empty or null text gets the score of a text without toxic tokens. Without labels, every
    score is 0.5 and nothing is toxic. Input columns named like the results are replaced.
    """
    texts, truth = labelled_texts(learn, labels, label, id_col, text_col)
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    data = plain(data)
    words = Words(data, offsets)
    word, beginning = token_features(data, words)
    pieces = Pieces.of(words.bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    toxic = toxic_tokens(word, text, truth) | toxic_tokens(beginning, text, truth) if len(text) else np.zeros(0, bool)
    field = train_field(word, beginning, toxic.astype(float), pieces) if toxic.any() else Field(np.zeros(2 * FEATURES + 1) - 10.0, np.zeros((2, 2)))
    level = logistic_regression(document_features(field.marginals(word, beginning, pieces), words.bounds), truth, 0.01) if len(texts) else np.zeros(3)
    shared = docs.sparkSession.sparkContext.broadcast((field, level))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, level = shared.value
        for batch in batches:
            scores, sizes, spans = [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros((0, 3))]
            for _, part, bounds in slices(*text_bytes(batch["text"]), 1 << 21):
                part = plain(part)
                words = Words(part, bounds)
                marginals = field.marginals(*token_features(part, words), Pieces.of(words.bounds))
                scores.append(sigmoid(document_features(marginals, words.bounds) @ level[:-1] + level[-1]))
                found, owner = toxic_spans(marginals, words, bounds)
                spans.append(found)
                sizes.append(np.bincount(owner, minlength=len(bounds) - 1))
            found = np.concatenate(spans)
            values = pa.StructArray.from_arrays([pa.array(found[:, 0].astype(np.int64)), pa.array(found[:, 1].astype(np.int64)), pa.array(found[:, 2])], ["begin", "end", "p"])
            edges = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(edges, values)], ["row", "score", "spans"])

    rows = docs.select(row_of(docs, [text_col, "score", "spans"]).alias("row"), col(text_col).alias("text"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL("score double, spans array<struct<begin:bigint,end:bigint,p:double>>")])
    return rows.mapInArrow(score, schema).select("row.*", F.col("score"), F.col("spans"))


def toxic_spans(marginals: np.ndarray, words: Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(begin, end, highest probability) of runs of toxic tokens, in bytes of their text, and the text of each."""
    at = np.flatnonzero(marginals > 0.5)
    text = np.searchsorted(words.bounds, at, side="right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1])
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts, len(at))[1:] - 1
    most = np.maximum.reduceat(marginals[at], firsts) if len(at) else np.zeros(0)
    return np.column_stack([words.starts[at[firsts]] - offsets[text[firsts]], words.ends[at[lasts]] - offsets[text[firsts]], most]), text[firsts]
