"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight for every term, the model learns a short vector for each; the product of two
vectors is the weight of the pair. A word that is harmless alone can so count against a text when
another one stands beside it, which sums of single weights miss.

Terms are words (A-Z lower-cased, cut at anything but letters and digits) and their first four and
five bytes, so that inflected forms and compounds of a word share evidence. The model is fitted on
a bounded sample of labelled texts; scoring covers every text in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.fingerprints import NOT_ALPHANUMERIC, word_hashes
from utxoscope.llm.storage import stored

_BITS = 20
_MOST = 3  # a term counts up to so many times


def _buckets(text: str | None) -> np.ndarray:
    """The hashed terms of a text, one for each occurrence."""
    kinds = word_hashes(text, NOT_ALPHANUMERIC, prefixes=(4, 5))
    return np.concatenate([(x + np.uint64(k)) * np.uint64(2 * k + 1) >> np.uint64(64 - _BITS) for k, x in enumerate(kinds)]).astype(np.int32)


@dataclass(frozen=True)
class FactorizationMachine:
    """Score of a text: sigmoid(bias + sum of weights + sum over pairs of the product of their factors)."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray, columns: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Scores before the sigmoid for rows of term counts over the given columns."""
        v = self.factors[columns]
        return self.bias + x @ self.weights[columns] + 0.5 * ((x @ v) ** 2 - (x * x) @ (v * v)).sum(axis=1)

    def column(self) -> Column:
        """An expression's function: the score of a text column, from 0 to 1."""

        def score(texts: pa.Array) -> pa.Array:
            place = np.full(1 << _BITS, -1, np.int32)
            place[self.buckets] = np.arange(len(self.buckets))
            out = np.empty(len(texts))
            for i, text in enumerate(texts):
                found = place[_buckets(text.as_py())]
                columns, counts = np.unique(found[found >= 0], return_counts=True)
                out[i] = self.margin(np.minimum(counts, _MOST)[None, :].astype(float), columns)[0]
            return pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))

        return F.arrow_udf(score, "double")


def _train(rows: list[np.ndarray], toxic: np.ndarray, width: int, factors: int, epochs: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Logistic loss with Adam steps over small batches; the same rows give the same model."""
    rng = np.random.default_rng(0)
    values = [np.zeros(1), np.zeros(width), rng.normal(0, 0.02, (width, factors))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for begin in range(0, len(rows), 256):
            batch = order[begin : begin + 256]
            x = np.zeros((len(batch), width))
            for i, r in enumerate(batch):
                x[i, rows[r] >> 2] = rows[r] & 3
            bias, w, v = values
            inner, squares = x @ v, x * x
            margin = bias[0] + x @ w + 0.5 * (inner**2 - squares @ (v * v)).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[batch]) / len(batch)
            slopes = [np.array([error.sum()]), x.T @ error + 1e-5 * w, x.T @ (error[:, None] * inner) - (squares.T @ error)[:, None] * v + 1e-4 * v]
            step += 1
            rate = 0.03 * (1 - epoch / epochs)
            for k, slope in enumerate(slopes):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope**2 - second[k])
                values[k] = values[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return float(values[0][0]), values[1], values[2]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, terms: int = 300, factors: int = 4, epochs: int = 40) -> FactorizationMachine:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs``.

    At most ``sample`` labelled rows are used, chosen by a hash of their id, so that the memory and
    time of fitting are bounded; the ``terms`` terms whose share of toxic texts stands out most
    become the model's inputs. Rows with a null label or id, and labels without a document, are
    ignored. Without any labelled text the model scores every text 0.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("mark")).where("labelled_id is not null and mark in (0, 1)")
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "mark").limit(sample)

    def counted(texts: pa.Array) -> pa.Array:
        found = [np.unique(_buckets(x.as_py()), return_counts=True) for x in texts]
        return pa.array([b * 4 + np.minimum(n, _MOST) for b, n in found], pa.list_(pa.int32()))

    # The chosen labels are at most ``sample`` rows of two numbers.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    seen = stored(texts.select("mark", F.arrow_udf(counted, "array<int>")(F.col("text")).alias("terms")))
    n, toxic = seen.agg(F.count("*"), F.sum("mark")).first()
    none = FactorizationMachine(np.zeros(0, np.int64), -30.0, np.zeros(0), np.zeros((0, factors)))
    if not toxic:
        return none
    share = toxic / n
    spread = F.abs(F.col("bad") - share * F.col("n")) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    by_term = seen.select("mark", F.explode("terms").alias("term")).groupBy(F.shiftright("term", 2).alias("bucket")).agg(F.count("*").alias("n"), F.sum("mark").alias("bad"))
    best = np.array(sorted(r[0] for r in by_term.where("n >= 3").orderBy(spread.desc(), "bucket").limit(terms).select("bucket").collect()), np.int64)

    def narrowed(lists: pa.Array) -> pa.Array:
        place = np.full(1 << _BITS, -1, np.int32)
        place[best] = np.arange(len(best))
        out = []
        for x in lists:
            term = x.values.to_numpy()
            at = place[term >> 2]
            out.append((at * 4 + (term & 3))[at >= 0])
        return pa.array(out, pa.list_(pa.int32()))

    rows = seen.select("mark", F.arrow_udf(narrowed, "array<int>")(F.col("terms")).alias("terms")).toArrow().sort_by("mark")
    inputs = sorted(zip(rows["mark"].to_pylist(), rows["terms"].to_pylist(), strict=True))
    bias, weights, vectors = _train([np.array(t, np.int32) for _, t in inputs], np.array([m for m, _ in inputs]), len(best), factors, epochs)
    return FactorizationMachine(best, bias, weights, vectors)


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; texts that are null or empty score like a text without known terms."""
    return docs.where(model.column()(F.col("text")) < threshold)
