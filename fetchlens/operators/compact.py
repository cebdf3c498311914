"""Compact dashboard records and the totals computed over them.

The dashboard reads short-keyed records.  Daily records turn the rounded
rates back into counts, exactly as the dashboard always has, which is exact
up to 10,000 attempts per group; ``compact_exact`` carries the true counts
instead.  Session records round every measure half to even at one decimal
and reduce the active count to a flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchlens.functions.arith import count_from_rate, pct_tenth
from fetchlens.functions.segments import SegmentRule, segment_of

DAILY_RECORD_COLUMNS = ["aid", "pn", "dt", "ini", "a", "s", "l", "ca", "f", "b", "seg"]
SESSION_RECORD_COLUMNS = [
    "uid",
    "aid",
    "pn",
    "n",
    "active",
    "avg",
    "p50",
    "min",
    "max",
    "avg_attempts",
    "avg_successes",
    "seg",
]

# Compact key -> outcome rate (or exact count) it comes from.
_RATE_KEYS = {
    "s": "success",
    "l": "login_requested",
    "ca": "captcha",
    "f": "fetch_failed",
    "b": "agent_blocked",
}
_COUNT_KEYS = {"s": "successes", "l": "login_prompts", "ca": "captchas", "f": "failures", "b": "blocked"}


def _daily_keys() -> list:
    return [
        F.col("account_id").alias("aid"),
        F.col("provider_name").alias("pn"),
        F.col("attempt_date").alias("dt"),
        F.col("initiator").alias("ini"),
        F.col("attempts").cast("long").alias("a"),
    ]


def compact_outcomes(daily: DataFrame, rules: list[SegmentRule]) -> DataFrame:
    """Compact daily records, with counts rebuilt from the rounded rates."""
    return daily.select(
        *_daily_keys(),
        *[count_from_rate(rate_col, "attempts").alias(k) for k, rate_col in _RATE_KEYS.items()],
        segment_of("account_id", rules).alias("seg"),
    )


def compact_exact(counts: DataFrame, rules: list[SegmentRule]) -> DataFrame:
    """Compact daily records carrying the exact outcome counts."""
    return counts.select(
        *_daily_keys(),
        *[F.col(count_col).cast("long").alias(k) for k, count_col in _COUNT_KEYS.items()],
        segment_of("account_id", rules).alias("seg"),
    )


def compact_sessions(stats: DataFrame, rules: list[SegmentRule]) -> DataFrame:
    """Compact session records; measures rounded half to even at 1 decimal."""

    def tenth(c):
        return F.bround(F.col(c).cast("double"), 1)

    return stats.select(
        F.col("user_id").alias("uid"),
        F.col("account_id").alias("aid"),
        F.col("provider_name").alias("pn"),
        F.col("sessions").cast("long").alias("n"),
        (F.col("active_sessions") > 0).alias("active"),
        tenth("avg_hours").alias("avg"),
        tenth("p50_hours").alias("p50"),
        tenth("min_hours").alias("min"),
        tenth("max_hours").alias("max"),
        tenth("avg_fetch_attempts").alias("avg_attempts"),
        tenth("avg_successful_fetches").alias("avg_successes"),
        segment_of("account_id", rules).alias("seg"),
    )


def summary(daily_records: DataFrame, session_records: DataFrame | None = None) -> DataFrame:
    """One row: record counts, total attempts, rebuilt successes and overall success percent.

    The percent is successes / attempts * 100 rounded half to even at one
    decimal, or 0 without attempts.  Both inputs are tagged and unioned into
    a single aggregation, so no join of one-row results is needed.
    """
    zero = F.lit(0).cast("long")
    parts = daily_records.select(
        F.lit(1).cast("long").alias("_d"), zero.alias("_s"), F.col("a").alias("_a"), F.col("s").alias("_ok")
    )
    if session_records is not None:
        parts = parts.unionByName(
            session_records.select(zero.alias("_d"), F.lit(1).cast("long").alias("_s"), zero.alias("_a"), zero.alias("_ok"))
        )
    totals = parts.agg(
        F.coalesce(F.sum("_d"), zero).alias("daily_rows"),
        F.coalesce(F.sum("_s"), zero).alias("session_rows"),
        F.coalesce(F.sum("_a"), zero).alias("total_attempts"),
        F.coalesce(F.sum("_ok"), zero).alias("successes"),
    )
    cols = ["daily_rows"] + (["session_rows"] if session_records is not None else [])
    return totals.select(
        *cols,
        "total_attempts",
        "successes",
        F.coalesce(pct_tenth("successes", "total_attempts"), F.lit(0.0)).alias("success_pct"),
    )


def segment_totals(daily_records: DataFrame) -> DataFrame:
    """Total attempts per segment; segments without records are absent."""
    return daily_records.groupBy("seg").agg(F.sum("a").cast("long").alias("attempts"))


def segment_daily_success(daily_records: DataFrame) -> DataFrame:
    """Per segment and day: attempts, rebuilt successes and success percent."""
    return (
        daily_records.groupBy("seg", "dt")
        .agg(
            F.sum("a").cast("long").alias("attempts"),
            F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("successes"),
        )
        .select("seg", "dt", "attempts", "successes", pct_tenth("successes", "attempts").alias("success_pct"))
    )
