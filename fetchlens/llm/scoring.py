"""Apply a fitted text model to whole documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchlens.llm.text_arrays import text_slices


def logistic(x: np.ndarray) -> np.ndarray:
    """Log-odds as a probability."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(docs: DataFrame, log_odds: Callable[[np.ndarray, np.ndarray], np.ndarray], key: str = "doc_id",
                text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every text; ``log_odds`` judges the texts of a slice.  Null counts as empty.

    Columns named in ``keep`` come along, so that rows can be chosen by score without a join.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(key).alias("key"), *[F.col(c).alias(f"keep_{c}") for c in keep])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(0)):
                others = batch.slice(first, len(bounds) - 1).columns[1:]
                scores = pa.array(logistic(log_odds(data, bounds)))
                yield pa.RecordBatch.from_arrays([scores, *others], names=["score", *batch.schema.names[1:]])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    scored = rows.mapInArrow(score, f"score double, {kept}")
    return scored.select(F.col("key").alias(key), "score", *[F.col(f"keep_{c}").alias(c) for c in keep])
