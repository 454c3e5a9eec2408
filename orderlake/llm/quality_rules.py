"""Quality rules: fixed counts that reject broken texts, and a learned verdict on the others.

The verdict is a logistic regression over hashed word and character n-grams. It is
fitted on labelled documents, calibrated on labelled documents that the fit left out,
and compared with a fixed threshold.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.features import feature_matrix, learning_sample
from orderlake.llm.hashing import covered, window_hashes, word_hashes
from orderlake.llm.tables import by_text, plain

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
REPEATED_RUN = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the regression, and the scale and shift that calibrate it."""

    weights: np.ndarray
    scale: float
    shift: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * (features @ self.weights) + self.shift)


def _descend(features: np.ndarray, labels: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; features have a norm of about one."""
    weights = ahead = np.zeros(features.shape[1], np.float32)
    rate = 4 / max(1e-6, float(np.einsum("ij,ij->i", features, features).max(initial=0)))
    for step in range(steps):
        slope = features.T @ (_sigmoid(features @ ahead) - labels) / max(1, len(labels)) + penalty * ahead
        before, weights = weights, (ahead - rate * slope).astype(np.float32)
        ahead = weights + step / (step + 3) * (weights - before)
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn ``labels.quality`` (1: good) from at most ``sample_rows`` labelled documents.

    Every fourth sampled document is used for calibration only. Without labels every text gets 0.5.
    """
    features, good = learning_sample(docs, labels, F.col("quality"), sample_rows, id_col, text_col, pairs=True)
    held = np.arange(len(good)) % 4 == 3
    weights = _descend(features[~held], good[~held], 1e-5, 400)
    raw = np.stack([features[held] @ weights, np.ones(held.sum(), np.float32)], axis=1)
    # Targets short of 0 and 1 keep a clean split from growing without bound.
    ones = good[held].sum()
    target = np.where(good[held] > 0, (ones + 1) / (ones + 2), 1 / (held.sum() - ones + 2))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(raw @ line)
        curve = (raw * (p * (1 - p))[:, None]).T @ raw + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(curve, raw.T @ (p - target) + 1e-3 * (line - [1.0, 0.0]))
    return QualityModel(weights, float(line[0]), float(line[1]))


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated runs of eight."""
    data = text.encode()
    words = data.split()
    lines = Counter(line for line in data.split(b"\n") if line.strip(BLANKS))
    runs = window_hashes(word_hashes(words), REPEATED_RUN)
    _, place, count = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(count[place] > 1) if len(runs) else place
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, BLANKS))),
        len(data) - len(data.translate(None, SYMBOLS)),
        lines.total() - len(lines),
        int(covered(repeated, REPEATED_RUN, len(words)).sum()),
    )


def judge_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Counts, score and verdict for every document, with the input row as ``document``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``score``, ``base_failed``, ``kept`` and ``document``. A text fails the
    fixed rules with fewer than 20 words or over 30 % of its words in runs that it repeats.
    It is kept if it passes them and its ``score``, the probability of good quality, is at
    least ``threshold``. A null text counts as empty. Repeated rows are judged alike, and an
    empty table gives an empty result.
    """

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judged(texts: pa.Array) -> pa.Array:
        counts = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, 5)
        score = model.probability(feature_matrix(texts, pairs=True)).astype(np.float64)
        return pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(score)], [*names, "score"])

    verdict = by_text(judged, ", ".join(f"{n} long" for n in names) + ", score double")
    rows = plain(docs, id_col, text_col, keep_row=True).withColumn("verdict", verdict("text"))
    failed = F.expr("verdict.n_words < 20 or 100 * verdict.n_repeat_words > 30 * verdict.n_words")
    kept = ~failed & (F.col("verdict.score") >= threshold)
    return rows.select("doc_id", "verdict.*", failed.alias("base_failed"), kept.alias("kept"), "document")
