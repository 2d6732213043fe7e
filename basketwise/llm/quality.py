"""Document quality from a classifier and the record of the document's site.

A logistic classifier over the make-up of a text gives evidence for each document. Grouped
sums of that evidence give each host and each path a posterior quality: a host is shrunk
toward the corpus, a path toward its host, the more the fewer documents it has. How
strongly is estimated from how much sites differ (empirical Bayes). The posterior of the path
then replaces the corpus average as the prior of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwise.llm.arrays import Words, slices, text_bytes
from basketwise.llm.columns import col, row_of
from basketwise.llm.learning import labelled_texts, logistic_regression, sigmoid
from basketwise.session import materialize

RESULTS = ["evidence", "host_quality", "path_quality", "score"]


def make_up(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: shares of kinds of bytes, words per line, repeated words and lengths."""
    kind = np.zeros(256, np.int64)
    kind[97:123] = kind[128:] = 1
    kind[65:91], kind[48:58], kind[[9, 10, 11, 12, 13, 32]] = 2, 3, 4
    kind[[ord(c) for c in ".,'-"]] = 5
    kind[ord("|")], kind[ord("!")] = 6, 7
    kind[10] = 8
    n = len(offsets) - 1
    text = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(text * 9 + kind[data], minlength=9 * n).reshape(n, 9)
    words = Words(data, offsets)
    total = np.diff(words.bounds)
    distinct = np.unique((np.repeat(np.arange(n), total).astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    fresh = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=n) / np.maximum(total, 1)
    size = np.maximum(np.diff(offsets), 1)
    shares = counts / size[:, None]
    return np.column_stack([np.sqrt(shares), shares, fresh, np.log1p(total), size / np.maximum(total, 1) / 10, np.log1p(total / (counts[:, 8] + 1))])


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def shrunk(sites: DataFrame, toward: Column, mean: float) -> Column:
    """Posterior mean of each site's quality, from its document count ``n`` and evidence ``total``."""
    spread = sites.where("n > 1").agg(F.sum("n").alias("n"), F.count("*").alias("k"), F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2)).alias("between"),
                                      F.sum("within").alias("within")).first()
    within = (spread.within or 0.0) / max((spread.n or 0) - (spread.k or 0), 1)
    between = max(((spread.between or 0.0) - (spread.k or 0) * within) / max(spread.n or 1, 1), 1e-6)
    weight = min(max(within / between, 1.0), 1e4)
    return (F.col("total") + weight * toward) / (F.col("n") + weight)


def score_quality(docs: DataFrame, learn: DataFrame, labels: DataFrame, host: Column, path: Column, label: str = "quality",
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``evidence``, ``host_quality``, ``path_quality`` and ``score`` (all 0 to 1) to ``docs``, without the text.

    ``host`` and ``path`` are expressions over the columns of ``docs``; null is a site of its own.
    The classifier learns from at most ``learning.SAMPLE_DOCS`` labelled documents of
    ``learn``; without labels all evidence is 0.5. Null and empty texts count as texts of length
    0. Input columns named like the results are replaced.
    """
    texts, truth = labelled_texts(learn, labels, label, id_col, text_col)
    x = make_up(*text_bytes(pa.array(texts, pa.string()))) if texts else np.zeros((0, 22))
    center, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if texts else (np.zeros(22), np.ones(22))
    weights = logistic_regression((x - center) / scale, truth) if texts else np.zeros(23)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [((make_up(data, bounds) - center) / scale) @ weights[:-1] + weights[-1] for _, data, bounds in slices(*text_bytes(batch["text"]))]
            evidence = np.clip(sigmoid(np.concatenate([np.zeros(0), *parts])), 1e-4, 1 - 1e-4)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["host"], batch["path"], pa.array(evidence)], ["row", "host", "path", "evidence"])

    rows = docs.select(row_of(docs, [text_col, *RESULTS]).alias("row"), host.cast("string").alias("host"), path.cast("string").alias("path"), col(text_col).alias("text"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL("host string, path string, evidence double")])
    judged = materialize(rows.mapInArrow(judge, schema), "evidence")

    sums = [F.count("*").alias("n"), F.sum("evidence").alias("total"), (F.var_pop("evidence") * F.count("*")).alias("within")]
    paths = materialize(judged.groupBy("host", "path").agg(*sums), "paths")
    hosts = materialize(judged.groupBy("host").agg(*sums), "hosts")
    mean = hosts.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = hosts.select(F.col("host").alias("h"), shrunk(hosts, F.lit(mean), mean).alias("host_quality"))
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("h")))
    sites = materialize(sites.select("h", F.col("path").alias("p"), "host_quality", shrunk(paths, F.col("host_quality"), mean).alias("path_quality")), "sites")
    score = 1 / (1 + F.exp(-(_logit(F.col("evidence")) + _logit(F.col("path_quality")) - _logit(F.lit(mean)))))
    return judged.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p"))).select(
        "row.*", F.col("evidence"), F.col("host_quality"), F.col("path_quality"), score.alias("score"))
