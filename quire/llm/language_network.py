"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; each filter's
maximum goes to a softmax over the languages.  Whole texts are cut into windows
and the windows' probabilities are averaged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from quire.llm.samples import per_class, sampled_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
UNKNOWN = "und"


def text_windows(text: str) -> np.ndarray:
    """The text's lower-cased bytes in rows of ``WINDOW``, padded with zeros."""
    data = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    out = np.zeros((max(1, -(-data.size // WINDOW)), WINDOW), dtype=np.uint8)
    out.reshape(-1)[:data.size] = data
    return out


class ByteNetwork:
    """Embedding, one filter bank per width, max pooling and softmax."""

    def __init__(self, languages: list[str], seed: int = 9):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.embedding = random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
        self.filters = [random.normal(0, 0.3, (width, EMBEDDING, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, max(1, len(languages)))).astype(np.float32)

    def pooled(self, windows: np.ndarray, places: bool = False):
        """Each filter's maximum over a window, and where it lies if asked for."""
        found, where = [], []
        for bank in self.filters:
            # A filter's answer to a byte is the same everywhere, so it is looked up.
            tables = np.einsum("be,kef->kbf", self.embedding, bank)
            answers = tables[0][windows[:, :WINDOW - len(bank) + 1]]
            for k in range(1, len(bank)):
                answers += tables[k][windows[:, k:WINDOW - len(bank) + 1 + k]]
            found.append(answers.max(axis=1))
            if places:
                where.append(answers.argmax(axis=1))
        found = np.concatenate([*found, np.ones((len(windows), 1), dtype=np.float32)], axis=1)
        return (np.maximum(found, 0), where) if places else np.maximum(found, 0)

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        parts = [self.pooled(windows[k:k + 128]) for k in range(0, len(windows), 128)]
        logits = np.concatenate(parts) @ self.out
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64,
            rate: float = 0.01) -> ByteNetwork:
        """Cross entropy by Adam steps over shuffled batches."""
        random = np.random.default_rng(10)
        values = [self.embedding, *self.filters, self.out]
        moments, turn = [np.zeros((2, *x.shape), dtype=np.float32) for x in values], 0
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for k in range(0, len(order), batch):
                some, truth = windows[order[k:k + batch]], labels[order[k:k + batch]]
                hidden, where = self.pooled(some, places=True)
                logits = hidden @ self.out
                error = np.exp(logits - logits.max(axis=1, keepdims=True))
                error /= error.sum(axis=1, keepdims=True)
                error[np.arange(len(truth)), truth] -= 1
                error /= len(truth)
                slopes = [np.zeros_like(self.embedding)]
                behind = (error @ self.out.T) * (hidden > 0)
                for number, (bank, place) in enumerate(zip(self.filters, where)):
                    slope = behind[:, number * FILTERS:(number + 1) * FILTERS]
                    bank_slope = np.empty_like(bank)
                    for step in range(len(bank)):
                        read = np.take_along_axis(some, place + step, axis=1)
                        bank_slope[step] = np.einsum("nfe,nf->ef", self.embedding[read], slope)
                        np.add.at(slopes[0], read, slope[:, :, None] * bank[step].T)
                    slopes.append(bank_slope)
                slopes.append(hidden.T @ error)
                turn += 1
                for value, slope, (mean, square) in zip(values, slopes, moments):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    value -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-7)
        return self

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and probability of each text; ``und`` and 0 for one without letters."""
        found = [(UNKNOWN, 0.0)] * len(texts)
        waiting, owners, held = [], [], 0

        def settle():
            chances = self.chances(np.concatenate(waiting))
            first = np.cumsum([0, *map(len, waiting[:-1])])
            means = np.add.reduceat(chances, first) / np.array([[len(x)] for x in waiting])
            for owner, mean in zip(owners, means):
                found[owner] = (self.languages[int(mean.argmax())], float(min(1.0, mean.max())))
            waiting.clear()
            owners.clear()

        for place, text in enumerate(texts):
            if text and self.languages and any(map(str.isalpha, text)):
                waiting.append(text_windows(text))
                owners.append(place)
                held += len(waiting[-1])
                if held >= 4096:
                    settle()
                    held = 0
        if waiting:
            settle()
        return found


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  max_rows: int = 400, max_windows: int = 4) -> ByteNetwork:
    """Fit on at most ``max_rows`` texts of each language, and ``max_windows`` windows spread over each text."""
    def windows(frames):
        for frame in frames:
            rows = [(key, lang, window.tobytes()) for key, lang, text in frame.itertuples(index=False)
                    for found in [text_windows(text)]
                    for window in found[np.unique(np.linspace(0, len(found) - 1, max_windows).astype(int))]]
            yield pd.DataFrame(rows, columns=["id", "lang", "window"])

    sample = per_class(docs.where(F.col(text_col).isNotNull()), id_col, lang_col, max_rows)
    rows = sampled_texts(docs, sample, id_col, text_col).select(
        F.col(id_col).cast("string").alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    found = sorted(rows.mapInPandas(windows, "id string, lang string, window binary").collect())
    languages = sorted({r["lang"] for r in found})
    network = ByteNetwork(languages)
    if not found:
        return network
    return network.fit(np.stack([np.frombuffer(r["window"], dtype=np.uint8) for r in found]),
                       np.array([languages.index(r["lang"]) for r in found]))


def predicted_language(network: ByteNetwork, text_col: str = "text"):
    """Struct column ``(lang, score)`` predicted from every window of the text."""
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(network.predict(texts.tolist()), columns=["lang", "score"])
    return F.pandas_udf(predict, "lang string, score double")(text_col)
