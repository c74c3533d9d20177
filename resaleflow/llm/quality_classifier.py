"""Scores the quality of texts with a regularised quadratic discriminant.

Each class, good and bad, is a normal distribution over transformed document statistics. Its
covariance is shrunk towards the diagonal of the pooled one. A score is the probability of the
good class by the difference of the log densities, from Mahalanobis distances that use
Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from resaleflow.llm.frames import map_columns
from resaleflow.llm.text_statistics import text_statistics

FIT_ROWS = 20_000
SHRINKAGE = 0.1
_N = 11


def features(texts: pa.Array) -> np.ndarray:
    """Shares and mean lengths of each text, on scales where classes are close to normal."""
    s = text_statistics(texts)
    words, chars, lines = (np.maximum(s[n], 1) for n in ("n_words", "n_chars", "n_lines"))
    rare = lambda share: np.log(share + 0.01)
    return np.column_stack(
        [
            np.log1p(s["n_words"]),
            np.log(s["word_chars"] / words + 1),
            rare(s["n_symbols"] / words),
            rare(s["n_dup_lines"] / lines),
            rare(s["n_repeat_words"] / words),
            np.log(s["n_distinct_words"] / words + 0.01) + 0.1 * np.log(words),
            rare(s["n_upper"] / chars),
            rare(s["n_digits"] / chars),
            rare(s["n_marks"] / chars),
            rare(s["n_exclaimed"] / words),
            s["n_ended_lines"] / lines,
        ]
    )


@dataclass(frozen=True)
class Discriminant:
    """Per class (bad, good): log share of the labels, mean, inverse Cholesky factor, log determinant."""

    prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class."""
        if not len(self.mean):
            return np.full(len(x), float(np.exp(self.prior[1])))
        bad, good = (
            self.prior[k] - self.log_det[k] - 0.5 * (((x - self.mean[k]) @ self.whiten[k].T) ** 2).sum(axis=1) for k in (0, 1)
        )
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Learns the classes from documents that `labels` (doc_id, quality 0 or 1) marks.

    At most `fit_rows` labelled documents are used, chosen by a hash of their ids. Labels other
    than 0 and 1 are ignored. With fewer than two documents in a class, all scores are the share
    of good labels, or 0.5 without any label.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    names = [f"f{i}" for i in range(_N)]
    values = map_columns(
        texts, ", ".join(f"{n} double" for n in names), lambda batch: dict(zip(names, features(batch.column("text")).T, strict=True)), ("text",)
    )
    pairs = [(i, j) for i in range(_N) for j in range(i, _N)]
    moments = [F.count("*"), *(F.sum(n) for n in names), *(F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs)]
    found = {r[0]: np.array(r[1:], float) for r in values.groupBy("quality").agg(*moments).collect()}
    n = np.array([found[k][0] if k in found else 0.0 for k in (0, 1)])
    if n.min() < 2:
        share = n[1] / n.sum() if n.sum() else 0.5
        none = np.zeros((0, 0))
        return Discriminant(np.log(np.clip([1 - share, share], 1e-300, 1)), none, none, none)
    means = np.array([found[k][1 : 1 + _N] / found[k][0] for k in (0, 1)])
    spread = np.zeros((2, _N, _N))
    for k in (0, 1):
        for (i, j), total in zip(pairs, found[k][1 + _N :], strict=True):
            spread[k, i, j] = spread[k, j, i] = total / n[k] - means[k, i] * means[k, j]
    pooled = np.diag(np.diag((spread * (n / n.sum())[:, None, None]).sum(axis=0))) + 1e-4 * np.eye(_N)
    factors = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled)
    return Discriminant(np.log(n / n.sum()), means, np.linalg.inv(factors), np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1))


def score_quality(documents: DataFrame, model: Discriminant, threshold: float = 0.3, names: tuple[str, str] = ("score", "predicted")) -> DataFrame:
    """The documents with a score (0 to 1, higher: better) and a prediction (1 from `threshold` on, else 0).

    `names` are those of the two columns; they replace columns of the same name. Whole texts count; a
    null text is scored like an empty one. No row is dropped or merged, and no column but `text` is
    looked at.
    """

    def run(batch: pa.RecordBatch) -> dict:
        score = model.score(features(batch.column("text")))
        return {names[0]: score, names[1]: (score >= threshold).astype(np.int32)}

    return map_columns(documents, f"`{names[0]}` double, `{names[1]}` int", run)
