"""Score texts for quality with learned subword embeddings.

Every word and every character n-gram of it has a hashed slot with a learned
vector.  A word is the mean of its vectors, a document the mean of its words, and
a softmax over two outputs turns that mean into the chance of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchlens.config import table_path
from fetchlens.llm.labels import Sample, held_out, training_sample
from fetchlens.llm.scoring import score_texts
from fetchlens.llm.text_arrays import NOT_SPACE, STEP, span_hasher, text_slices, words

SLOTS = 1 << 17
SIZE = 16
GRAMS = (2, 3, 4)  # characters
BLOCK = 1 << 18  # n-grams looked at together, so that a text without spaces needs no more memory than others
TRAINING_TEXTS = 3000  # of each label, at most
AGAIN = 0  # the slot of a word pair that is one word twice


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS - 1)).astype(np.int64) + 1


class Subwords:
    """The words of a slice as they are written: ``text`` and ``kind`` of each, and ``size``, the slots per distinct kind.

    The last kind is the pair of equal words.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        starts, ends, firsts = words(data, bounds, NOT_SPACE)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
        self._hashes = span_hasher(data)
        self._keys, first, kind = np.unique(self._hashes(starts, ends), return_index=True, return_inverse=True)
        # Where characters begin: every byte but the continuations of UTF-8.
        self._chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        self._begin = np.searchsorted(self._chars, starts[first])
        self._length = np.searchsorted(self._chars, ends[first]) - self._begin
        grams = sum(np.maximum(0, self._length - gram + 1) for gram in GRAMS)
        self.size = np.append(1 + grams, 1)
        again = np.flatnonzero((kind[1:] == kind[:-1]) & (text[1:] == text[:-1])) + 1
        self.text = np.concatenate([text, text[again]])
        self.kind = np.concatenate([kind, np.full(len(again), len(self._keys))])

    def slots(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(slot, kind) of every distinct word and each of its n-grams, in blocks."""
        yield np.append(_slots(self._keys), AGAIN), np.arange(len(self.size))
        for i, gram in enumerate(GRAMS):
            number = np.maximum(0, self._length - gram + 1)
            until = np.cumsum(number)
            total = int(number.sum())
            for first in range(0, total, BLOCK):
                place = np.arange(first, min(first + BLOCK, total))
                kind = np.searchsorted(until, place, side="right")
                at = (self._begin - until + number)[kind] + place
                yield _slots(self._hashes(self._chars[at], self._chars[at + gram]) ^ STEP[16 + i]), kind


@dataclass(frozen=True)
class EmbeddingModel:
    """Vectors by slot, and the softmax layer's weights and biases for labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_odds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        n = len(bounds) - 1
        bias = self.bias[1] - self.bias[0]
        if len(data) == 0:
            return np.full(n, bias)
        found = Subwords(data, bounds)
        # The output layer is linear, so it can be applied to the vectors before the means are taken.
        by_slot = self.vectors @ (self.output[1] - self.output[0])
        by_kind = sum(np.bincount(kind, by_slot[slot], len(found.size)) for slot, kind in found.slots()) / found.size
        total = np.bincount(found.text, by_kind[found.kind], n)
        return bias + total / np.maximum(1, np.bincount(found.text, minlength=n))


def _features(sample: Sample) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text the distinct slots and their shares, which add up to 1."""
    result = []
    for _, data, bounds in text_slices(pa.array(sample.texts, pa.string())):
        for first, last in zip(bounds[:-1], bounds[1:]):
            shares = np.zeros(SLOTS)
            if last > first:
                found = Subwords(data[first:last], np.array([0, last - first]))
                weight = np.bincount(found.kind, minlength=len(found.size)) / found.size / max(1, len(found.kind))
                for slot, kind in found.slots():
                    shares += np.bincount(slot, weight[kind], SLOTS)
            own = np.flatnonzero(shares)
            result.append((own, shares[own].astype(np.float32)))
    return result


def fit(sample: Sample, epochs: int = 8, rate: float = 2.0) -> EmbeddingModel:
    """Train by stochastic gradient descent with a falling step size."""
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (SLOTS, SIZE)).astype(np.float32)
    output, bias = np.zeros((2, SIZE), np.float32), np.zeros(2)
    texts, steps = _features(sample), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            slots, share = texts[i]
            step = rate * (1 - steps / (epochs * len(texts)))
            steps += 1
            hidden = share @ vectors[slots]
            raw = output @ hidden + bias
            chance = np.exp(raw - raw.max())
            error = (chance / chance.sum()).astype(np.float32)
            error[int(sample.labels[i])] -= 1
            back = error @ output
            output -= step * np.outer(error, hidden)
            bias -= 0.1 * step * error
            vectors[slots] -= (step * len(slots) ** 0.5) * share[:, None] * back
    bias[1] += sample.offset
    return EmbeddingModel(vectors, output, bias)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the labelled ones is kept back for measuring.

    Null texts, and those without words, get the score that no word moves: the share of
    good texts among the labelled ones, as far as the model learned it.  Without labels
    every text scores the same.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    fold = held_out("doc_id", 3, 1)
    scored = score_texts(docs, fit(training_sample(docs, labels, "quality", fold, TRAINING_TEXTS)).log_odds)
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
