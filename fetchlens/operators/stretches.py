"""Divide the time of each key at its marks, and sum up what lies in between.

Login prompts divide a connection's time into login intervals; successes
divide it into stretches without new data.  Matching every row with every
mark of its key would be a range join, quadratic for a busy key.  Stretches
never overlap, so ordered passes are enough, and one key can hold a large
share of all rows, so no pass over raw rows sorts a whole key in one task:

1. Within a key and day, a running maximum gives each row the latest mark at
   or before it.  Rows are then summed up by that mark; those before the
   day's first mark form one row of their own.
2. Over these sums, one row per mark and day, a running maximum carries the
   last mark of earlier days forward, and the next row gives a stretch's end.

Every window frame starts at the first row and ends at the current one, so
the work per key is a sort and one pass, whatever its size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fetchlens.functions.arith import MICROS_PER_DAY


def inside() -> Column:
    """Whether a row lies strictly inside the stretch that its latest mark begins.

    Without a mark earlier that day, it lies inside the stretch that an earlier day began.
    """
    return F.col("stretch_start").isNull() | (F.col("ts") > F.col("stretch_start"))


def between_marks(
    points: DataFrame, keys: Sequence[str], is_mark: Column, sums: Mapping[str, tuple[Column, Callable[[str], Column]]]
) -> DataFrame:
    """``keys``, ``stretch_start``, ``stretch_end`` (microseconds) and ``sums`` of every stretch.

    ``points`` has its time in ``ts``, in microseconds and never null.  Each of
    ``sums`` is an aggregate over the rows from a mark to the next, which may
    use ``stretch_start``, and the function that merges the figures of several
    days.  The stretch before a key's first mark has no start; it is there only
    if the key has rows before that mark.
    """
    located = points.withColumn("_day", F.floor(F.col("ts") / MICROS_PER_DAY))
    # A RANGE frame: rows at the same time see the same marks.
    until_now = Window.partitionBy(*keys, "_day").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    located = located.withColumn("stretch_start", F.max(F.when(is_mark, F.col("ts"))).over(until_now))
    by_day = located.groupBy(*keys, "_day", "stretch_start").agg(*[part.alias(name) for name, (part, _) in sums.items()])

    by_key = Window.partitionBy(*keys)
    carried = F.max("stretch_start").over(
        by_key.orderBy("_day", F.col("stretch_start").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
    return (
        by_day.withColumn("stretch_start", carried)
        .groupBy(*keys, "stretch_start")
        .agg(*[merge(name).alias(name) for name, (_, merge) in sums.items()])
        .withColumn("stretch_end", F.lead("stretch_start").over(by_key.orderBy(F.col("stretch_start").asc_nulls_first())))
    )
