"""Document quality by nearest-neighbour voting over latent-semantic vectors.

The terms of a text are the sequences of three character kinds in it (lower case,
capitals, digits, spaces, the common punctuation marks, ...), which tell prose from
tables, shouting and symbol noise in any language. A singular value
decomposition of the labelled texts' weighted term counts gives a small latent
space. Every document is placed in it and compared with all labelled vectors in
blocks of exact cosine products; its nearest neighbours vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.llm.labelled import fold, labelled_sample
from ticketlake.llm.text_arrays import chunks

KIND_BITS = 4
TERMS = 1 << (3 * KIND_BITS)
DIMENSIONS = 48
NEIGHBOURS = 15
#: Documents compared with all labelled vectors at a time.
BLOCK = 512

#: Kind 0 is any other byte: control characters and the less common symbols.
CHARACTER_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!", "?", "|", "#%&*$@+=~^", "'\"`", "()[]{}<>", "-_/\\")
_KIND = np.zeros(256, dtype=np.uint16)
for _number, _characters in enumerate(CHARACTER_KINDS, start=1):
    _KIND[[ord(c) for c in _characters]] = _number
_KIND[128:] = len(CHARACTER_KINDS) + 1


def term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For groups of rows: the first row, and the counts of each text's terms (texts x terms)."""
    for first, end, data, bounds in chunks(texts):
        kinds = _KIND[data]
        terms = (kinds[:-2] << 2 * KIND_BITS) | (kinds[1:-1] << KIND_BITS) | kinds[2:]
        # Terms that reach into the next text are not counted.
        counts = [np.bincount(terms[a : max(b - 2, a)], minlength=TERMS) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield first, np.array(counts, dtype=np.float32).reshape(end - first, TERMS)


@dataclass(frozen=True)
class QualityModel:
    """The latent space, and the labelled texts in it (unit vectors)."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts; a text without terms is the zero vector."""
        latent = weighted(counts, self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def votes(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among each text's nearest labelled texts, by similarity."""
        scores = np.empty(len(counts))
        for start in range(0, len(counts), BLOCK):
            near = self.place(counts[start : start + BLOCK]) @ self.vectors.T
            k = min(NEIGHBOURS, near.shape[1])
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 8 + 1e-9
            scores[start : start + BLOCK] = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(scores, 0, 1)


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Damped term frequencies times the terms' weights."""
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(share) * weights


def fit(sample: list[tuple[bytes, int]]) -> QualityModel:
    """The latent space of (text, label) pairs. Without any, all texts score 1: nothing speaks against them."""
    if not sample:
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.ones(1))
    counts = np.concatenate([c for _, c in term_counts(pa.array([text for text, _ in sample], pa.large_binary()))])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    matrix = weighted(counts, weights).astype(np.float64)
    values, axes = np.linalg.eigh(matrix.T @ matrix) if len(matrix) > TERMS else _narrow_axes(matrix)
    axes = axes[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
    model = QualityModel(weights, axes, np.zeros((0, 0)), np.zeros(0))
    return QualityModel(weights, axes, model.place(counts), np.array([label for _, label in sample], dtype=np.float64))


def _narrow_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values and right singular vectors, from the smaller product matrix."""
    values, left = np.linalg.eigh(matrix @ matrix.T)
    kept = values > 1e-9 * max(values.max(), 1e-300)
    return values[kept], matrix.T @ left[:, kept] / np.sqrt(values[kept])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "quality") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 (higher: better). A column of that name is replaced."""
    kept = [c for c in docs.columns if c != score]
    schema = T.StructType([docs.schema[c] for c in kept]).add(score, T.DoubleType(), False)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in term_counts(batch.column(text)):
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(counts)).columns, pa.array(sent.value.votes(counts))], names=schema.names)

    return docs.select(*kept).mapInArrow(run, schema)


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = 1500, longest: int = 50_000, held_out_fold: int = 1, folds: int = 3) -> QualityModel:
    """Fit on ``labels.quality``, leaving out the documents of one fold."""
    return fit(labelled_sample(docs, labels.filter(fold("doc_id", folds) != held_out_fold), "quality", (per_class, per_class), longest))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document: doc_id, held_out (not learned from), score and predicted (score at least 0.5)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")), score="score")
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
