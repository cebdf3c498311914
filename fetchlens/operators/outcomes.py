"""How fetch attempts end, per group of final thread events.

``attempts`` counts the group's rows with a non-NULL ``thread_id``; each
outcome counts rows whose status is one of its exact texts.  The one row of
the NULL thread counts in the outcomes but not in ``attempts``, so a rate can
pass 100, and a group holding only that row has no rates.  Unlisted
statuses (or misspelt ones) count only as attempts.

Every grouping here is a hash aggregation with a partial (map-side) stage, so
a hot account is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchlens.config import run_dir
from fetchlens.functions.arith import rate
from fetchlens.schema import DAILY_KEYS, DONE, OUTCOME_COUNT_NAMES, OUTCOMES


def _matches(statuses: tuple[str, ...]):
    return F.col("status").isin(*statuses)


def outcome_counts(threads: DataFrame, by: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """``by`` keys, ``attempts``, ``rows`` and one exact count per outcome (named as the outcome)."""
    return threads.groupBy(*by).agg(
        F.count("thread_id").alias("attempts"),
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_matches(s)).alias(name) for name, s in OUTCOMES.items()],
    )


def rates_from_counts(counts: DataFrame, by: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Turn exact outcome counts into rounded percentages of ``attempts``."""
    return counts.select(
        *by, "attempts", *[rate(name, "attempts").alias(name) for name in OUTCOMES]
    )


def outcome_rates(threads: DataFrame, by: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Attempts and the percentage of them ending in each outcome, per group of ``by``.

    With the default keys this is the dashboard's daily outcome table, one
    row per account, vendor name, day and initiator; NULL is a key value.
    """
    return rates_from_counts(outcome_counts(threads, by), by)


def exact_counts(threads: DataFrame, by: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Attempts and the true number of attempts per outcome, per group of ``by``."""
    counts = outcome_counts(threads, by)
    return counts.select(
        *by,
        "attempts",
        *[F.col(name).alias(OUTCOME_COUNT_NAMES[name]) for name in OUTCOMES],
    )


def daily_totals(threads: DataFrame) -> DataFrame:
    """Per day over all accounts: attempts, exact successes, distinct accounts, success rate."""
    return (
        threads.groupBy("attempt_date")
        .agg(
            F.count("thread_id").alias("attempts"),
            F.count_if(F.col("status") == F.lit(DONE)).alias("successes"),
            F.count_distinct("account_id").alias("accounts"),
        )
        .select("attempt_date", "attempts", "successes", "accounts", rate("successes", "attempts").alias("success"))
    )


def rank_outcomes(daily: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` daily rows in the dashboard's order, with a 1-based ``rank``.

    Order: success, then fetch_failed, then attempts, all descending with
    NULL rates last; ties by the group keys ascending, NULLs first.
    """
    order = [
        F.col("success").desc_nulls_last(),
        F.col("fetch_failed").desc_nulls_last(),
        F.col("attempts").desc_nulls_last(),
        *[F.col(k).asc_nulls_first() for k in DAILY_KEYS],
    ]
    return top_k(daily, order, limit)


def top_k(df: DataFrame, order: list, limit: int) -> DataFrame:
    """The first ``limit`` rows of ``df`` under a total ``order``, numbered from 1 as ``rank``.

    Rows are sorted by range, so that each partition follows the one before it,
    and stored with their place in it.  A row's rank is its place plus the number
    of rows in earlier partitions; the driver sees one number per partition.  So
    no task holds more than its range, however high the limit is.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    spark, path = df.sparkSession, run_dir(df.sparkSession, "ranked")
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("_range"), place.alias("_place"), *df.columns)
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)

    before, offsets = 0, []
    for number, rows in sorted(placed.groupBy("_range").agg(F.max("_place")).collect()):
        if before < limit:
            offsets.append((number, before))
        before += rows
    starts = spark.createDataFrame(offsets, "_range int, _before long")
    rank = F.col("_before") + F.col("_place")
    return placed.join(F.broadcast(starts), "_range").where(rank <= limit).select(rank.alias("rank"), *df.columns)
