"""Quality classifier: an additive model with pairwise interactions, boosted one feature at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.tables import read_table, with_long_id, written

FEATURES = (
    "words", "word_length", "distinct_words", "repeated_words", "symbols", "punctuation", "digits", "capitals",
    "repeated_lines", "line_words", "longest_word",
)
# Labelled rows used for fitting, chosen by hash; more labels than this do not change the cost of a fit.
FIT_ROWS = 20_000
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 200, 60, 6
RATE = 0.1
CUTOFF = 0.7

_SYMBOLS, _PUNCTUATION, _DIGITS = b"#*$%&|<>{}[]=+~^_\\/@", b".,;:!?'\"()-", b"0123456789"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_features(text: str | None) -> list[float]:
    """Measures of a whole text, in the order of FEATURES; all zero for a text without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = {hash(w) for w in zip(words, words[1:], words[2:])}

    def share(characters: bytes) -> float:
        return 1 - len(data.translate(None, characters)) / size

    return [
        float(np.log1p(n)), sum(map(len, words)) / n, len(set(words)) / n, 1 - len(windows) / max(1, n - 2) if n > 2 else 0.0,
        share(_SYMBOLS), share(_PUNCTUATION), share(_DIGITS), share(_CAPITALS),
        1 - len(set(lines)) / len(lines), float(np.log1p(n / len(lines))), float(np.log1p(max(map(len, words)))),
    ]


def _leaf_steps(gradient: np.ndarray, weight: np.ndarray, splits: int) -> np.ndarray:
    """Fit a tree with `splits` splits on ordered bins; returns its step for every bin."""
    leaves = [(0, len(gradient))]
    for _ in range(splits):
        best = None
        for leaf in leaves:
            low, high = leaf
            g, w = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high]) + 1.0
            if high - low < 2:
                continue
            right = g[-1] - g[:-1]
            gain = g[:-1] ** 2 / w[:-1] + right**2 / (w[-1] - w[:-1] + 1.0) - g[-1] ** 2 / w[-1]
            at = int(np.argmax(gain))
            if best is None or gain[at] > best[0]:
                best = (gain[at], leaf, low + at + 1)
        if best is None or best[0] <= 0:
            break
        _, (low, high), at = best
        leaves.remove((low, high))
        leaves += [(low, at), (at, high)]
    steps = np.zeros(len(gradient))
    for low, high in leaves:
        steps[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + 1.0)
    return steps


class AdditiveModel:
    """Sum of one lookup table per feature and one per chosen pair of features."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        y = np.asarray(y, dtype=float)
        n_features = x.shape[1]
        self.edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(n_features)]
        self.coarse = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) for f in range(n_features)]
        mean = np.clip(y.mean(), 0.01, 0.99)
        self.base = float(np.log(mean / (1 - mean)))
        self.tables = [np.zeros(len(edges) + 1) for edges in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        total = np.full(len(y), self.base)
        bins = [np.searchsorted(self.edges[f], x[:, f], side="right") for f in range(n_features)]
        for _ in range(ROUNDS):
            for f in range(n_features):
                g, w = self._sums(total, y, bins[f], len(self.tables[f]))
                step = RATE * _leaf_steps(g, w, splits=2)
                self.tables[f] += step
                total += step[bins[f]]
        cells = {pair: self._cells(x, *pair) for pair in combinations(range(n_features), 2)}
        gains = {}
        for pair, cell in cells.items():
            g, w = self._sums(total, y, cell, (PAIR_BINS + 1) ** 2)
            gains[pair] = float((g**2 / (w + 1.0)).sum())
        for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
            self.pairs[pair] = np.zeros((PAIR_BINS + 1) ** 2)
        for _ in range(PAIR_ROUNDS):
            for pair, table in self.pairs.items():
                g, w = self._sums(total, y, cells[pair], len(table))
                step = RATE * self._quadrants(g, w)
                table += step
                total += step[cells[pair]]

    @staticmethod
    def _sums(total, y, bins, size):
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, y - p, size), np.bincount(bins, p * (1 - p), size)

    @staticmethod
    def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Two-level tree on a pair: one split by the first feature, then one on each side by the second."""
        g, w = (a.reshape(PAIR_BINS + 1, PAIR_BINS + 1) for a in (gradient, weight))
        first = _leaf_steps(g.sum(1), w.sum(1), splits=1)
        steps = np.zeros_like(g)
        for side in np.unique(first):
            rows = first == side
            steps[rows] = _leaf_steps(g[rows].sum(0), w[rows].sum(0), splits=1)
        return steps.ravel()

    def _cells(self, x: np.ndarray, a: int, b: int) -> np.ndarray:
        row, column = (np.searchsorted(self.coarse[f], x[:, f], side="right") for f in (a, b))
        return row * (PAIR_BINS + 1) + column

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f], side="right")]
        for pair, table in self.pairs.items():
            total += table[self._cells(x, *pair)]
        return 1 / (1 + np.exp(-total))


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the features of every whole text."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [text_features(text) for text in batch["text"]]})

    rows = docs.select(*[F.col(c).cast("string") for c in ("doc_id", "text")])
    return with_long_id(rows.mapInPandas(measure, "doc_id string, x array<double>"))


def held_out():
    """Every fourth document, by checksum of its id, is kept from fitting."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of `docs`.

    The model is fitted on at most `fit_rows` labelled documents that are not held out, and sees
    their texts only. Null and empty texts get the score of a text without words; labels that are
    null are skipped; without any labels every score is 0.5; repeated rows are each scored.
    """
    measured = written(measure_texts(docs))
    known = labels.select("doc_id", F.col("quality").cast("double").alias("y")).where(F.col("y").isNotNull() & ~held_out())
    chosen = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(fit_rows)
    sample = measured.join(chosen, "doc_id").orderBy("doc_id", "y", "x").limit(fit_rows).toPandas()
    model = AdditiveModel(np.array(sample["x"].tolist()), sample["y"].to_numpy()) if len(sample) else None

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["x"].tolist()).reshape(len(batch), len(FEATURES))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(x) if model else 0.5})

    scored = with_long_id(
        measured.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(score, "doc_id string, score double")
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted")
    )


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
