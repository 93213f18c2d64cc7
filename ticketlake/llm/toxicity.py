"""Toxic documents, by subword-bag embeddings and a linear softmax.

A word is the mean of the embeddings of its character 3- to 5-grams, a text the
mean of its words, and a softmax over two classes reads that mean. Embeddings
and softmax are trained together, so a misspelt or inflected insult shares most
of its n-grams, and so its vector, with the forms seen in training.

Fitting uses a bounded sample of labelled texts on Spark's driver. Scoring reads
every whole text. Softmax and both means are linear up to the last step, so each
n-gram's embedding can be folded into one number before the model is sent out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.llm.labelled import fold, labelled_sample
from ticketlake.llm.text_arrays import BASE, BASE_INVERSE, IS_SPACE, LOWER, chunks, powers_of, word_spans

GRAM_SIZES = (3, 4, 5)
TABLE_BITS = 20
DIMENSIONS = 2
#: Likelihood ratio above which an n-gram counts as telling; among a million cells without meaning, about eight reach it.
TELLING = 20
#: Words whose n-grams are handled at a time while fitting.
WORD_SLICE = 20_000


def word_grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Word starts and ends in ``data`` (which begins and ends with a space), and for each n-gram size (word index, table cell).

    N-grams include the space on either side of their word.
    """
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    spaced = np.where(IS_SPACE[data], np.uint8(32), LOWER[data])
    np.cumsum(spaced.astype(np.uint64) * powers_of(BASE, len(data))[: len(data)], out=prefix[1:])
    inverse = powers_of(BASE_INVERSE, len(data))

    def grams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = ends - starts + 1
        word = np.repeat(np.arange(len(starts)), lengths)
        position = np.arange(len(word)) + np.repeat(starts - 1 - (np.cumsum(lengths) - lengths), lengths)
        limit = np.repeat(ends + 1, lengths)
        for size in GRAM_SIZES:
            whole = position + size <= limit
            at = position[whole]
            hashed = (prefix[at + size] - prefix[at]) * inverse[at] * np.uint64(0xD6E8FEB86659FD93 + 2 * size)
            yield word[whole], (hashed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    return starts, ends, grams()


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram cell, and the bias: the log odds of a text are the mean over its words plus the bias."""

    weights: np.ndarray
    bias: float

    def word_sums(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the sum of its words' weights and its number of words."""
        sums, counts = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
        spaced = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), b""), pa.scalar(b" ", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
        for first, end, data, bounds in chunks(spaced):
            starts, _, grams = word_grams(np.concatenate([np.full(1, 32, dtype=np.uint8), data]))
            total, number = np.zeros(len(starts)), np.zeros(len(starts))
            for word, cell in grams:
                total += np.bincount(word, self.weights[cell], len(starts))
                number += np.bincount(word, minlength=len(starts))
            edges = np.searchsorted(starts, bounds + 1)
            running = np.concatenate([[0], np.cumsum(total / number)])
            sums[first:end] = running[edges[1:]] - running[edges[:-1]]
            counts[first:end] = np.diff(edges)
        return sums, counts

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; a text without words scores by the bias alone."""
        sums, counts = self.word_sums(texts)
        return 1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1) + self.bias, -50, 50)))


def grams_of_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The table cells of the words' n-grams, word after word, and where each word's begin (one more than words)."""
    cells, numbers = [], []
    for first in range(0, max(len(words), 1), WORD_SLICE):
        some = words[first : first + WORD_SLICE]
        _, _, grams = word_grams(np.frombuffer(b" " + b" ".join(some) + b" ", dtype=np.uint8))
        owner, cell = (np.concatenate(x) for x in zip(*grams, strict=True))
        cells.append(cell[np.argsort(owner, kind="stable")].astype(np.int32))
        numbers.append(np.bincount(owner, minlength=len(some)))
    return np.concatenate(cells), np.concatenate([[0], np.cumsum(np.concatenate(numbers))])


def telling_cells(bags: list[np.ndarray], labels: np.ndarray, cells: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether texts of the two labels differ in how many contain a cell, by the likelihood-ratio test."""
    seen = np.zeros((2, 1 << TABLE_BITS))
    for label, words in zip(labels, bags, strict=True):
        own = [cells[bounds[word] : bounds[word + 1]] for word in words.tolist()]
        seen[label, np.unique(np.concatenate([cells[:0], *own]))] += 1
    texts = np.bincount(labels, minlength=2)[:, None]

    def surprise(found: np.ndarray) -> np.ndarray:
        expected = found.sum(axis=0) * texts / len(labels)
        return 2 * (found * np.log(np.maximum(found, 1) / np.maximum(expected, 1e-9))).sum(axis=0)

    return surprise(seen) + surprise(texts - seen) > TELLING


def fit(sample: list[tuple[bytes, int]], steps: int = 200, rate: float = 0.1, decay: float = 1e-5) -> ToxicityModel:
    """Train embeddings and softmax together on (text, label) pairs, by full-batch Adam until the loss has settled.

    Only n-grams that tell the labels apart get an embedding. All others stay at zero: each text has hundreds of
    them, and their chance differences would outweigh the two or three insults among a hundred words.
    Without two classes the model knows nothing: it scores every text as clean.
    """
    labels = np.array([label for _, label in sample])
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << TABLE_BITS, dtype=np.float32), -1.0)
    numbers: dict[bytes, int] = {}
    bags = []
    for content, _ in sample:
        # Word numbers and their counts take far less memory than the words themselves.
        bags.append(np.unique(np.array([numbers.setdefault(w, len(numbers)) for w in content.lower().split()], dtype=np.int32), return_counts=True))
    cells, bounds = grams_of_words(list(numbers))
    telling = telling_cells([words for words, _ in bags], labels, cells, bounds)
    kept = telling[cells]
    owner = np.repeat(np.arange(len(numbers), dtype=np.int32), np.diff(bounds))[kept]
    share = (1 / np.maximum(np.diff(bounds), 1))[owner]
    known, cell = np.unique(cells[kept], return_inverse=True)
    text = np.repeat(np.arange(len(bags)), [len(words) for words, _ in bags])
    word = np.concatenate([words for words, _ in bags])
    part = np.concatenate([counts / max(counts.sum(), 1) for _, counts in bags])

    random = np.random.default_rng(7)
    embeddings = np.zeros((DIMENSIONS, len(known)))
    softmax, bias = random.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (embeddings, softmax, bias)]
    for step in range(1, steps + 1):
        of_words = [np.bincount(owner, row[cell] * share, len(numbers)) for row in embeddings]
        vectors = np.stack([np.bincount(text, part * values[word], len(bags)) for values in of_words], axis=1)
        # A toxic text has few toxic words, so means are small; the factor brings them to the softmax's range.
        logits = 10 * vectors @ softmax + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - np.eye(2)[labels]) / len(labels)
        back = [np.bincount(word, part * column[text], len(numbers)) for column in 10 * softmax @ error.T]
        slopes = [
            np.stack([np.bincount(cell, values[owner] * share, len(known)) for values in back]) + decay * embeddings,
            10 * vectors.T @ error + decay * softmax,
            error.sum(axis=0),
        ]
        for value, slope, (mean, square) in zip((embeddings, softmax, bias), slopes, state, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (1 - (step - 1) / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << TABLE_BITS, dtype=np.float32)
    weights[known] = 10 * (softmax[:, 1] - softmax[:, 0]) @ embeddings
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 (higher: more likely toxic). A column of that name is replaced.

    Null and empty texts have no words and score by the model's bias alone, which is low.
    """
    kept = [c for c in docs.columns if c != score]
    schema = T.StructType([docs.schema[c] for c in kept]).add(score, T.DoubleType(), False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(text)))], names=schema.names)

    return docs.select(*kept).mapInArrow(run, schema)


def fit_on_labels(docs: DataFrame, labels: DataFrame, clean: int = 6000, toxic: int = 2000, longest: int = 4000, held_out_fold: int = 0, folds: int = 5) -> ToxicityModel:
    """Fit on ``labels.toxic``, leaving out the documents of one fold."""
    return fit(labelled_sample(docs, labels.filter(fold("doc_id", folds) != held_out_fold), "toxic", (clean, toxic), longest))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out (not learned from), score and predicted (score at least 0.5)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")), score="score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
