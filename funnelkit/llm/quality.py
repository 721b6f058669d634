"""A quality classifier on random-indexing word vectors.

Every token of the vocabulary has a sparse random index vector; its context
vector sums the index vectors of the tokens around it in the training texts.
A document is the mean of its tokens' context and index vectors, and a
two-layer network turns that into a probability.  Words outside the vocabulary
share tokens by their shape, and a token that repeats the one before it becomes
a token of its own, so junk shows in invented or unseen words too.
"""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.storage import is_held_out

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+|\n")
AGAIN, DIGITS, MARKS, SHAPES = 0, 1, 2, 3
FIRST_WORD = SHAPES + 3 * 8


def shape(token: str) -> int:
    """A token id for a token outside the vocabulary: its kind, case and length."""
    if token[0].isalpha():
        case = 0 if token.islower() else 1 if token[1:].islower() or len(token) == 1 else 2
        return SHAPES + case * 8 + min(len(token) // 3, 7)
    return DIGITS if token[0].isdigit() else MARKS


@dataclass
class Model:
    vocabulary: dict[str, int]
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def ids(self, text: str) -> np.ndarray:
        known = self.vocabulary
        ids = np.array([known.get(t) or shape(t) for t in TOKEN.findall(text)], dtype=np.int64)
        ids[1:][ids[1:] == ids[:-1]] = AGAIN
        return ids

    def pooled(self, text: str) -> np.ndarray:
        ids = self.ids(text)
        if not len(ids):
            return np.zeros(self.vectors.shape[1] + 1, np.float32)
        distinct, counts = np.unique(ids, return_counts=True)
        return np.append(counts.astype(np.float32) @ self.vectors[distinct] / len(ids), np.float32(np.log1p(len(ids))))

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        x = np.stack([self.pooled(t or "") for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _context_vectors(texts: list[np.ndarray], size: int, dim: int, rng: np.random.Generator) -> np.ndarray:
    """Index and context vectors of each token id, each of length one, side by side."""
    index = np.zeros((size, dim), np.float32)
    for k in range(4):
        index[np.arange(size), rng.integers(0, dim, size)] += 1 if k % 2 else -1
    context = np.zeros_like(index)
    for ids in texts:
        for gap in (1, 2):
            np.add.at(context, ids[gap:], index[ids[:-gap]])
            np.add.at(context, ids[:-gap], index[ids[gap:]])
    unit = [v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-6) for v in (index, context)]
    return np.concatenate(unit, axis=1)


def fit(texts: list[str], labels: np.ndarray, vocabulary: int = 5000, dim: int = 64, hidden: int = 32, seed: int = 5) -> Model:
    """Fit vectors and network on the texts; every fifth text only sets the temperature."""
    rng = np.random.default_rng(seed)
    seen = Counter(t for text in texts for t in set(TOKEN.findall(text)))
    words = [t for t, n in sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:vocabulary] if n > 2]
    model = Model({t: FIRST_WORD + i for i, t in enumerate(words)}, np.empty(0), np.zeros(1), np.ones(1), [])
    model.vectors = _context_vectors([model.ids(t) for t in texts], FIRST_WORD + len(words), dim, rng)
    x = np.stack([model.pooled(t) for t in texts]).astype(np.float64)
    y = labels.astype(np.float64)
    model.mean, model.scale = x.mean(0), x.std(0) + 1e-3
    apart = np.arange(len(y)) % 5 == 0 if len(y) >= 50 else np.zeros(len(y), bool)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    z, t = ((x - model.mean) / model.scale)[~apart], y[~apart]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, 401):
        w1, b1, w2, b2 = layers
        h = np.tanh(z @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - t) / len(t)
        back = np.outer(error, w2) * (1 - h * h)
        grads = [z.T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model.layers = layers
    if apart.any():
        logits = model.logits(x[apart])
        loss = lambda k: np.mean(np.logaddexp(0, -(2 * y[apart] - 1) * logits / k))
        model.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, sample_chars: int = 100_000_000) -> Model | None:
    """Fit on at most ``sample_rows`` labelled documents that are not held out.

    The sample takes the smallest hashes of the ids, up to ``sample_chars``
    characters in all; texts of over a hundredth of that come last.  Without
    labelled documents of both kinds there is no model.
    """
    rows = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
    rows = rows.groupBy("doc_id").agg(F.max("quality").alias("label"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    found = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("doc_id", "text", "label")
    # One task adds up the lengths of these few rows, one row at a time.
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    order = Window.orderBy(size > sample_chars // 100, F.xxhash64("doc_id"), "doc_id", "text")
    total = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = found.withColumn("total", total).filter(F.col("total") <= sample_chars).drop("total").collect()
    found.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    y = np.array([r["label"] for r in found])
    return fit([r["text"] or "" for r in found], y) if len(set(y.tolist())) == 2 else None


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = 3000) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted`` for each row.

    ``score`` is the probability of label 1, ``predicted`` whether it reaches
    ``threshold``.  Null texts are scored as empty ones.  Without labels of
    both kinds every score is 0.5.  Columns of ``docs`` with these three names
    are replaced; all rows and other columns are kept.
    """
    model = train(docs, labels, sample_rows)
    rest = [c for c in docs.columns if c not in ("held_out", "score", "predicted")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()), dtype=float)

    score = probability("text") if model else F.lit(0.5)
    scored = docs.select(*rest, is_held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
