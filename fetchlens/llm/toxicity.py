"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are lower-cased words and the beginnings of longer words.  Besides a weight,
each term has a short vector; the product of two vectors adds to the score when
both terms stand in a text.  So a pair, such as an insult and whom it is aimed
at, can count for more than the two words alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.llm.labels import Sample, held_out, training_sample
from fetchlens.llm.scoring import logistic, score_texts
from fetchlens.llm.text_arrays import ALPHANUMERIC, LOWER, STEP, span_hasher, text_slices, words

SLOTS = 1 << 22
BEGINNINGS = (4, 5, 6, 7)  # bytes
TERMS = 4096  # that can count in a score, at most
FACTORS = 8
TRAINING_TEXTS = 8000  # of each label, at most
THRESHOLD = 0.3


def term_slots(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every term, repeats included."""
    lowered = LOWER[data]
    starts, ends, firsts = words(lowered, bounds, ALPHANUMERIC)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    hashes = span_hasher(lowered)
    texts, slots = [text], [hashes(starts, ends)]
    for i, n in enumerate(BEGINNINGS):
        longer = ends - starts > n
        texts.append(text[longer])
        slots.append(hashes(starts[longer], starts[longer] + n) ^ STEP[8 + i])
    return np.concatenate(texts), (np.concatenate(slots) & np.uint64(SLOTS - 1)).astype(np.int32)


@dataclass(frozen=True)
class FactorizationMachine:
    """``number`` maps a slot to its term (0: none); weights and vectors are by term, those of term 0 are zero."""

    number: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def terms(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (text, term) pairs of a slice, sorted."""
        text, slot = term_slots(data, bounds)
        term = self.number[slot]
        pairs = np.unique(text[term > 0] * len(self.weights) + term[term > 0])
        return pairs // len(self.weights), pairs % len(self.weights)

    def log_odds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        n = len(bounds) - 1
        if len(data) == 0:
            return np.full(n, self.bias)
        text, term = self.terms(data, bounds)
        vectors = self.vectors[term]
        sums = np.stack([np.bincount(text, v, n) for v in vectors.T])
        squares = np.bincount(text, (vectors**2).sum(1), n)
        return self.bias + np.bincount(text, self.weights[term], n) + ((sums**2).sum(0) - squares) / 2


def telling_slots(sample: Sample, terms: int) -> np.ndarray:
    """Number the ``terms`` slots whose presence tells the labels apart best, by the chi-squared statistic."""
    found = np.zeros((2, SLOTS), np.int32)
    for first, data, bounds in text_slices(pa.array(sample.texts, pa.string())):
        text, slot = term_slots(data, bounds)
        pairs = np.unique(text * SLOTS + slot)
        y = sample.labels[first + pairs // SLOTS]
        for label in (0, 1):
            own, count = np.unique(pairs[y == label] % SLOTS, return_counts=True)
            found[label, own] += count.astype(np.int32)
    # Most slots are empty, so what follows looks only at those in use.
    used = np.flatnonzero(found[0] + found[1] >= 3)
    both, share = found[:, used].sum(0), sample.labels.mean() if len(sample.labels) else 0.5
    expected = both * share
    statistic = (found[1, used] - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9)
    number = np.zeros(SLOTS, np.min_scalar_type(terms))
    best = np.argsort(-statistic, kind="stable")[:terms]
    best = best[statistic[best] > 6.6]  # 99 % sure, if it were a single test
    number[used[best]] = np.arange(1, len(best) + 1)
    return number


def fit(sample: Sample, epochs: int = 12, rate: float = 0.1, decay: float = 1e-4, terms: int = TERMS) -> FactorizationMachine:
    """Train by stochastic gradient descent with a step size per parameter (AdaGrad).

    Only the ``terms`` terms that tell the labels apart best get a weight.
    More hardly help: over 990 held-out texts the area under the ROC curve was 0.989
    with 1,024 terms and 0.995 with all 2,586 that told the labels apart.
    Without texts of both labels, every text scores the same.
    """
    random = np.random.default_rng(5)
    weights, vectors = np.zeros(terms + 1), random.normal(0, 0.01, (terms + 1, FACTORS))
    vectors[0] = 0
    model = FactorizationMachine(telling_slots(sample, terms), 0.0, weights, vectors)
    texts = [(y, np.empty(0, np.int64)) for y in sample.labels]
    for first, data, bounds in text_slices(pa.array(sample.texts, pa.string())):
        if len(data):
            text, term = model.terms(data, bounds)
            for i, own in enumerate(np.split(term, np.searchsorted(text, np.arange(1, len(bounds) - 1)))):
                texts[first + i] = (sample.labels[first + i], own)
    bias, of_bias, of_weights, of_vectors = 0.0, 1.0, np.ones(terms + 1), np.ones((terms + 1, FACTORS))
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            y, term = texts[i]
            own = vectors[term]
            total = own.sum(0)
            error = float(logistic(bias + weights[term].sum() + ((total**2).sum() - (own**2).sum()) / 2)) - y
            of_bias += error**2
            bias -= rate * error / of_bias**0.5
            step = error + decay * weights[term]
            of_weights[term] += step**2
            weights[term] -= rate * step / of_weights[term] ** 0.5
            step = error * (total - own) + decay * own
            of_vectors[term] += step**2
            vectors[term] -= rate * step / of_vectors[term] ** 0.5
    return FactorizationMachine(model.number, bias + sample.offset, weights, vectors)


def toxicity_scores(docs: DataFrame, train_on: DataFrame, labels: DataFrame, keep_back, limit: int = TRAINING_TEXTS,
                    keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``score`` and the columns of ``keep`` of ``docs``, by a model fitted on labelled texts of ``train_on``."""
    model = fit(training_sample(train_on, labels, "toxic", keep_back, limit))
    return score_texts(docs, model.log_odds, keep=keep)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labelled ones is kept back for measuring."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    fold = held_out("doc_id", 4, 2)
    scored = toxicity_scores(docs, docs, labels, fold)
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
