"""Compare a daily outcome table with the one another system computed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchlens.schema import DAILY_KEYS, OUTCOMES


def daily_differences(warehouse: DataFrame, computed: DataFrame) -> DataFrame:
    """Every difference between a warehouse's daily rows and those computed from the events.

    Both have the daily keys, ``attempts`` and a rate per outcome; ``warehouse``
    also has a ``row_id``.  Rows pair up on equal keys, null matching null, and
    each warehouse row is compared by itself, also if several share their keys.
    ``side`` tells where a row without a partner comes from.  Of a pair that
    differs, ``differs`` names the unequal figures; null differs from any number.
    """
    figures = ["attempts", *OUTCOMES]
    w = warehouse.select(F.struct("row_id", *DAILY_KEYS, *figures).alias("w"))
    e = computed.select(F.struct(*DAILY_KEYS, *figures).alias("e"))
    same_keys = reduce(lambda a, b: a & b, [F.col(f"w.{k}").eqNullSafe(F.col(f"e.{k}")) for k in DAILY_KEYS])
    unequal = [F.when(~F.col(f"w.{f}").eqNullSafe(F.col(f"e.{f}")), F.lit(f)) for f in figures]
    side = F.when(F.col("e").isNull(), "warehouse").when(F.col("w").isNull(), "events").otherwise("both")
    return (
        w.join(e, same_keys, "full_outer")
        .withColumn("side", side)
        .withColumn("differs", F.when(F.col("side") == "both", F.concat_ws(",", *unequal)))
        .where(F.col("differs").isNull() | (F.col("differs") != ""))
        .select(
            *[F.when(F.col("w").isNull(), F.col(f"e.{k}")).otherwise(F.col(f"w.{k}")).alias(k) for k in DAILY_KEYS],
            "w.row_id", "side", "differs",
            F.col("w.attempts").alias("warehouse_attempts"), F.col("e.attempts").alias("events_attempts"),
            F.col("w.success").alias("warehouse_success"), F.col("e.success").alias("events_success"),
        )
    )
