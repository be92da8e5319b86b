"""Rule figures of a text, and a line-level content or boilerplate labelling.

A linear-chain conditional random field scores each line by its make-up and by
the label of the line before.  Viterbi decoding gives the best labelling of the
whole text, and the share of words on content lines decides what is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from quire.llm.samples import per_class, sampled_texts
from quire.llm.words import distinct, window_hashes, word_bounds, word_hashes

SPACES = " \t\n\r\v\f"
SYMBOLS = b"#*$%&|<>"
#: Byte classes whose share of a line is a feature.
CLASSES = (SYMBOLS, b"!?", b"|", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:")
FEATURES = len(CLASSES) + 5
MIN_SHARE = 0.5
#: Penalty on label changes and stays, so that one line does not settle a whole text.
STICK = 0.3
_MARKS = [bytes(byte in group for byte in range(256)) for group in CLASSES]


def repeated_words(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Marks the words that lie in a ``width``-word window found at least twice."""
    marked = np.zeros(words.size, dtype=bool)
    windows = window_hashes(words, width)
    ordered = np.sort(windows)
    twice = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if twice.size:
        found = twice[np.minimum(np.searchsorted(twice, windows), twice.size - 1)] == windows
        for k in range(width):
            marked[k:k + found.size] |= found
    return marked


def line_features(data: bytes, words: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that has a word, and its number of words."""
    starts = word_bounds(data)[0]
    breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10)
    line, counts = np.unique(np.searchsorted(breaks, starts), return_counts=True)
    first = np.cumsum(counts) - counts
    begin, end = np.append(0, breaks + 1)[line], np.append(breaks, len(data))[line]
    size = (end - begin).astype(np.float64)
    out = np.empty((line.size, FEATURES))
    for k, mark in enumerate(_MARKS):
        sums = np.append(0, np.cumsum(np.frombuffer(data.translate(mark), dtype=np.uint8), dtype=np.int64))
        out[:, k] = np.minimum(1, 8 * (sums[end] - sums[begin]) / size)
    same = np.append(False, words[1:] == words[:-1])
    out[:, -5] = np.add.reduceat(repeated.astype(np.float64), first) / counts
    out[:, -4] = np.add.reduceat(same.astype(np.float64), first) / counts
    out[:, -3] = np.minimum(size / counts, 30) / 30
    out[:, -2] = np.log1p(counts) / 8
    out[:, -1] = 1
    return out, counts


def rule_figures(text: str | None) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """The counts that plain rules look at, and the line features and word counts."""
    text = text or ""
    data = text.encode()
    words = word_hashes(data)
    repeated = repeated_words(words)
    seen, copies = set(), 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            copies += line in seen
            seen.add(line)
    figures = {
        "n_words": words.size,
        "word_chars": len(text) - len(data) + len(data.translate(None, SPACES.encode())),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": copies, "n_repeat_words": int(repeated.sum())}
    if not words.size:
        return figures, np.empty((0, FEATURES)), np.empty(0, dtype=np.int64)
    return figures, *line_features(data, words, repeated)


class LineField:
    """Two-label chain: ``weights`` score a line's features, ``steps`` its change of label."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    @classmethod
    def fit(cls, texts: list[np.ndarray], labels: np.ndarray, rounds: int = 120, rate: float = 0.1) -> LineField:
        """Maximum likelihood by Adam steps; every line of a text has the text's label.

        ``labels`` are 1 for content.  The classes count alike, whatever their sizes.
        """
        length = np.array([len(x) for x in texts])
        order = np.argsort(-length, kind="stable")
        length, labels = length[order], np.asarray(labels)[order]
        lines = np.zeros((length.max(initial=1), len(texts), FEATURES))
        for k, place in enumerate(order):
            lines[:length[k], k] = texts[place]
        inside = np.arange(len(lines))[:, None] < length
        worth = np.where(labels == 1, 1 / max(1, (labels == 1).sum()), 1 / max(1, (labels == 0).sum())) / length.clip(1)
        truth = np.eye(2)[labels]
        weights, steps = np.zeros((FEATURES, 2)), np.zeros((2, 2))
        moments = [np.zeros((2, *x.shape)) for x in (weights, steps)]
        for turn in range(1, rounds + 1):
            local = lines @ weights
            ahead, behind = [local[0]], [np.zeros_like(local[0])]
            for t in range(1, len(lines)):
                moved = np.logaddexp.reduce(ahead[-1][:, :, None] + steps, axis=1) + local[t]
                ahead.append(np.where(inside[t][:, None], moved, ahead[-1]))
            for t in range(len(lines) - 1, 0, -1):
                moved = np.logaddexp.reduce(steps + (local[t] + behind[-1])[:, None, :], axis=2)
                behind.append(np.where(inside[t][:, None], moved, behind[-1]))
            behind = behind[::-1]
            total = np.logaddexp.reduce(ahead[-1], axis=1)
            slope_w, slope_s = 0.01 * weights, STICK * steps
            for t in range(len(lines)):
                share = (worth * inside[t])[:, None]
                chance = np.exp(ahead[t] + behind[t] - total[:, None])
                slope_w = slope_w + lines[t].T @ ((chance - truth) * share)
                if t:
                    pair = np.exp(ahead[t - 1][:, :, None] + steps + (local[t] + behind[t])[:, None, :]
                                  - total[:, None, None])
                    slope_s = slope_s + ((pair - truth[:, :, None] * truth[:, None, :]) * share[:, :, None]).sum(axis=0)
            for value, slope, (mean, square) in zip((weights, steps), (slope_w, slope_s), moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        return cls(weights, steps)

    def decode(self, lines: np.ndarray) -> np.ndarray:
        """The most likely label of each line by the Viterbi algorithm; 1 is content."""
        if not len(lines):
            return np.empty(0, dtype=np.int64)
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        scores = (lines @ self.weights).tolist()
        (junk, content), back = scores[0], []
        for score0, score1 in scores[1:]:
            from0, from1 = content + to0 > junk + stay0, content + stay1 >= junk + to1
            back.append((int(from0), int(from1)))
            junk, content = (score0 + (content + to0 if from0 else junk + stay0),
                             score1 + (content + stay1 if from1 else junk + to1))
        labels = [int(content >= junk)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return np.array(labels[::-1])


def fit_line_field(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", max_rows: int = 1000, max_lines: int = 200) -> LineField:
    """Fit the field on at most ``max_rows`` labelled texts of each class.

    Only line features of the sampled texts reach the driver.  Of a text with more than
    ``max_lines`` lines, that many are taken, spread evenly from the first to the
    last.  Without labelled texts every line counts as content.
    """
    def spread(lines: np.ndarray) -> np.ndarray:
        if len(lines) <= max_lines:
            return lines
        return lines[np.linspace(0, len(lines) - 1, max_lines).astype(int)]

    def features(frames):
        for frame in frames:
            lines = [spread(rule_figures(text)[1]) for text in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "label": frame["label"],
                                "lines": [x.ravel().tolist() for x in lines]})

    sample = per_class(labels.where(F.col(label_col).isin(0, 1)), id_col, label_col, max_rows)
    rows = sampled_texts(docs, sample, id_col, text_col).select(
        F.col(id_col).cast("string").alias("id"), F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))
    found = sorted(r for r in rows.mapInPandas(features, "id string, label int, lines array<double>").collect()
                   if r["lines"])
    if len({r["label"] for r in found}) < 2:
        return LineField(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    return LineField.fit([np.reshape(r["lines"], (-1, FEATURES)) for r in found], np.array([r["label"] for r in found]))


def label_lines(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rule figures, ``content_share`` and ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts with fewer than 10 words, or with more than a
    fifth of their words in repeated five-word windows.  The others are kept if
    at least half of their words lie on content lines.  A null text has no
    words.  Rows may repeat, and other columns are ignored.
    """
    def run(frames):
        for frame in frames:
            rows = []
            for text in frame["text"]:
                figures, lines, counts = rule_figures(text)
                words = figures["n_words"]
                share = float(counts @ field.decode(lines) / words) if words else 0.0
                failed = words < 10 or 100 * figures["n_repeat_words"] > 20 * words
                rows.append({**figures, "base_failed": failed, "content_share": share,
                             "kept": not failed and share >= MIN_SHARE})
            yield pd.concat([frame[["id"]], pd.DataFrame(rows, index=frame.index)], axis=1)

    kind = dict(docs.dtypes)[id_col]
    counts = ", ".join(f"{name} long" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(run, f"id {kind}, {counts}, base_failed boolean, content_share double, kept boolean")
            .withColumnRenamed("id", id_col))
