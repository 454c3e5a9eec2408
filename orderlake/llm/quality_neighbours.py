"""A quality score by the votes of the most similar labelled documents.

Latent-semantic vectors of a bounded number of labelled documents go to every task.
Each document is projected into the same space and compared with all of them, in blocks
of exact cosine products; its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.features import feature_matrix, learning_sample
from orderlake.llm.tables import by_text, plain


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(1e-9, np.linalg.norm(rows, axis=1, keepdims=True))


@dataclass(frozen=True)
class Neighbours:
    """The latent space (``centre`` and ``axes``) and the labelled vectors in it."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: int
    sharpness: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(features), 0.5)
        alike = _unit((features - self.centre) @ self.axes) @ self.vectors.T
        count = min(self.votes, len(self.labels))
        nearest = np.argpartition(-alike, count - 1, axis=1)[:, :count]
        near = np.take_along_axis(alike, nearest, axis=1).astype(np.float64)
        weights = np.exp(self.sharpness * (near - near.max(axis=1, keepdims=True)))
        return np.clip((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def fit_neighbours(
    docs: DataFrame, labels: DataFrame, label: Column, sample_rows: int = 3000, dimensions: int = 64, votes: int = 25,
    sharpness: float = 12.0, id_col: str = "doc_id", text_col: str = "text",
) -> Neighbours:
    """Build the latent space and its labelled vectors from at most ``sample_rows`` labelled documents.

    ``label`` is a 0/1 column of ``labels``; its nulls are left out. The leading ``dimensions``
    singular vectors come from a randomised decomposition with a fixed seed.
    """
    features, known = learning_sample(docs, labels, label, sample_rows, id_col, text_col)
    centre = features.mean(axis=0) if len(features) else np.zeros(features.shape[1], np.float32)
    centred = features - centre
    basis = np.random.default_rng(0).standard_normal((features.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(5):
        basis, _ = np.linalg.qr(centred.T @ (centred @ basis))
    _, _, turn = np.linalg.svd(centred @ basis, full_matrices=False)
    axes = (basis @ turn.T)[:, :dimensions].astype(np.float32)
    return Neighbours(centre, axes, _unit(centred @ axes), known.astype(np.float64), votes, sharpness)


def score_by_neighbours(docs: DataFrame, model: Neighbours, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher when label 1 is likelier) and the input row as ``document``.

    A null text counts as empty and is scored like any other. Repeated rows get equal scores.
    Without labelled documents every score is 0.5.
    """

    def scored(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(model.score(feature_matrix(texts)), pa.float64())], ["score"])

    rows = plain(docs, id_col, text_col, keep_row=True)
    return rows.withColumn("found", by_text(scored, "score double")("text")).select("doc_id", F.col("found.score").alias("score"), "document")
