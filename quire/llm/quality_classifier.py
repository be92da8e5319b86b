"""Text quality classifier: a factorisation machine over words and structure.

A text is a sparse vector: hashed words with their shares, and figures about
its structure and size.  Besides a weight per feature, the machine learns a short
vector per feature, and each pair of features counts by the product of its
vectors.  All pairs are scored in linear time, since the sum over pairs is half
the square of the sum less the sum of the squares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from quire.llm.line_labels import repeated_words
from quire.llm.samples import per_class, sampled_texts
from quire.llm.words import distinct, word_hashes

BUCKETS = 1 << 13
FACTORS = 8
#: Bytes whose share of the text is a feature.
SHARES = (b"#*$%&|<>", b"!?", b"|", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:", b"\n", b" \t")
FIGURES = len(SHARES) + 7


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text; words come after the structure figures."""
    data = (text or "").encode()
    words = word_hashes(data)
    size, count = max(1, len(data)), max(1, words.size)
    figures = [(len(data) - len(data.translate(None, group))) / size for group in SHARES]
    figures += [repeated_words(words).sum() / count, np.count_nonzero(words[1:] == words[:-1]) / count,
                distinct(words).size / count, min(size / count, 30) / 10, np.log1p(words.size) / 8,
                float(words.size < 10), float(not words.size)]
    buckets, times = np.unique((words % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    values = times / max(1.0, np.sqrt((times**2).sum()))
    return (np.concatenate((np.arange(FIGURES), buckets + FIGURES)),
            np.concatenate((figures, values)).astype(np.float64))


class FactorisationMachine:
    """``score`` = sigmoid(bias + weights.x + sum over pairs of <v_i, v_j> x_i x_j)."""

    def __init__(self, bias: float, weights: np.ndarray, factors: np.ndarray):
        self.bias, self.weights, self.factors = bias, weights, factors

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        parts = self.factors[places] * values[:, None]
        pairs = (parts.sum(axis=0)**2).sum() - (parts**2).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[places] @ values + pairs / 2, -30, 30))))

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 30,
            batch: int = 64, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
        """Log loss by adaptive gradient steps over shuffled batches."""
        random = np.random.default_rng(8)
        table = np.zeros((BUCKETS + FIGURES, FACTORS + 1))  # vectors, then the weight
        table[:, :-1] = random.normal(0, 0.01, (len(table), FACTORS))
        seen, share = np.full_like(table, 1e-6), labels.mean().clip(0.01, 0.99)
        bias = float(np.log(share / (1 - share)))
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for k in range(0, len(order), batch):
                some = order[k:k + batch]
                places = np.concatenate([rows[i][0] for i in some])
                values = np.concatenate([rows[i][1] for i in some])[:, None]
                sizes = np.array([rows[i][0].size for i in some])
                first = np.cumsum(sizes) - sizes
                parts = table[places] * values
                sums = np.add.reduceat(parts, first)
                squares = np.add.reduceat(parts[:, :-1]**2, first).sum(axis=1)
                logit = bias + sums[:, -1] + ((sums[:, :-1]**2).sum(axis=1) - squares) / 2
                error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[some]) / len(some)
                slope = np.repeat(error, sizes)[:, None] * values
                steps = np.concatenate((np.repeat(sums[:, :-1], sizes, axis=0) - parts[:, :-1],
                                        np.ones_like(values)), axis=1) * slope
                used, where = np.unique(places, return_inverse=True)
                total = decay * table[used]
                for column in range(FACTORS + 1):
                    total[:, column] += np.bincount(where, steps[:, column], used.size)
                seen[used] += total**2
                table[used] -= rate * total / np.sqrt(seen[used])
                bias -= rate * float(error.sum())
        return cls(bias, table[:, -1].copy(), table[:, :-1].copy())


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = 1000) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled texts of each class; only their features reach the driver.

    Without labelled texts every score is one half.
    """
    def features(frames):
        for frame in frames:
            rows = [text_features(text) for text in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "label": frame["label"],
                                "places": [r[0] for r in rows], "values": [r[1] for r in rows]})

    sample = per_class(labels.where(F.col(label_col).isin(0, 1)), id_col, label_col, max_rows)
    rows = sampled_texts(docs, sample, id_col, text_col).select(
        F.col(id_col).cast("string").alias("id"), F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))
    found = rows.mapInPandas(features, "id string, label int, places array<long>, values array<double>").toPandas()
    if found.empty:
        return FactorisationMachine(0.0, np.zeros(BUCKETS + FIGURES), np.zeros((BUCKETS + FIGURES, 1)))
    found = found.sort_values("id", kind="stable")
    return FactorisationMachine.fit(
        [(np.asarray(p), np.asarray(v)) for p, v in zip(found["places"], found["values"])],
        found["label"].to_numpy(dtype=np.float64))


def quality_score(machine: FactorisationMachine, text_col: str = "text"):
    """Column with the chance, 0 to 1, that a text is of good quality; null counts as empty."""
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: machine.score(*text_features(text))).astype("float64")
    return F.pandas_udf(score, "double")(text_col)
