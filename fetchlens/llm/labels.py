"""Which documents a classifier may learn from, and bounded samples of them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, folds: int, fold: int) -> Column:
    """True for the documents kept back for measuring: crc32 of the key's text, modulo ``folds``, is ``fold``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


@dataclass(frozen=True)
class Sample:
    """Labelled texts for training, and by how much the log-odds of label 1 differ from those in the sample."""

    texts: list[str]
    labels: np.ndarray
    offset: float


def training_sample(docs: DataFrame, labels: DataFrame, label: str, keep_back: Column, limit: int) -> Sample:
    """About ``limit`` labelled texts of each label value, chosen by a hash of their id.

    Held-out documents, null texts and null labels are never taken.  The texts go
    to the driver, so ``limit`` bounds what it holds at any size of the tables.
    """
    known = (labels.where(F.col(label).isin(0, 1) & ~keep_back)
             .select("doc_id", F.col(label).cast("int").alias("y")).distinct())
    sizes = {0: 0, 1: 0} | dict(known.groupBy("y").count().collect())
    # The hash keeps the sample near the limit before any text is read.
    share = F.when(F.col("y") == 1, min(1.0, limit / max(1, sizes[1]))).otherwise(min(1.0, limit / max(1, sizes[0])))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL").collect()
    rows.sort(key=lambda r: (r.doc_id, r.y, r.text))
    y = np.array([r.y for r in rows], np.float64)
    odds = lambda ones, zeros: np.log((ones + 1) / (zeros + 1))
    return Sample([r.text for r in rows], y, float(odds(sizes[1], sizes[0]) - odds(y.sum(), len(y) - y.sum())))
