"""Intermediate tables of a job, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fetchlens.config import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    What follows no longer depends on the tasks that made the rows, so a lost
    executor costs only the tasks it was running.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_partitions(docs: DataFrame, text: str, target_bytes: int = 8 << 20) -> int:
    """How many partitions hold about ``target_bytes`` of text each."""
    from pyspark.sql import functions as F

    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // target_bytes))
