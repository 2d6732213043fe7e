"""Small models fitted on bounded samples of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.llm.columns import col

SAMPLE_DOCS = 4000
LONGEST = 20_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str, most: int = SAMPLE_DOCS,
                   longest: int = LONGEST) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of the first ``most`` labelled documents in hash order, of those of at most ``longest`` characters.

    Rows without label are skipped; of rows that repeat an id, the largest label counts.
    """
    known = labels.where(col(label).isNotNull()).groupBy(col(id_col).alias("id")).agg(F.max(col(label)).alias("label"))
    texts = docs.where(F.length(col(text_col)) <= longest).select(col(id_col).alias("id"), col(text_col).alias("text"))
    chosen = known.join(texts.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(most)
    rows = texts.join(F.broadcast(chosen), "id").orderBy("id", "text").collect()
    return [r.text for r in rows], np.array([r.label for r in rows], float)


def logistic_regression(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a penalised logistic regression by Newton's method; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
