"""Login sessions rebuilt from login prompts, and their statistics.

A *prompt* is a final thread event whose status is exactly
``login_requested`` or ``reconnect_requested``; only a thread that *ends* at
a prompt counts.  Per user and vendor connection (``provider_id``), every
distinct prompt time opens a login interval that runs to the next prompt
time, or stays open after the last one.  Attempts inside an interval are
threads strictly after its start and strictly before its end: a thread at
exactly a prompt time belongs to neither side.  An interval is a *valid
session* when it shows real use: closed with at least one success, or open
with at least one success and at least two attempts.

Other products log the same story under other names: ``EventLog`` says which
columns and status words a log uses, and every function here takes one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchlens.functions.arith import (
    mean_one_decimal,
    mean_tenths,
    minutes_to_tenths,
    tenths_to_hours,
    whole_minutes,
)
from fetchlens.operators.outcomes import top_k
from fetchlens.operators.stretches import between_marks, inside
from fetchlens.schema import AGENT_LOG, SESSION_KEYS, EventLog

PAIR = ["user_id", "provider_id"]

INTERVAL_COLUMNS = ["user_id", "provider_id", "login_time", "next_login_time", "account_id", "provider_name"]
ACTIVITY_COLUMNS = INTERVAL_COLUMNS + ["fetch_attempts", "successful_fetches"]
SESSION_COLUMNS = ACTIVITY_COLUMNS + ["is_active", "session_hours"]
STAT_MEASURES = [
    "sessions",
    "active_sessions",
    "avg_hours",
    "min_hours",
    "max_hours",
    "p50_hours",
    "avg_fetch_attempts",
    "avg_successful_fetches",
]


def _is(statuses: Sequence[str]) -> Column:
    return F.coalesce(F.col("status").isin(*statuses), F.lit(False))


def is_prompt(log: EventLog = AGENT_LOG) -> Column:
    """Whether a thread ended at a login prompt."""
    return _is(log.prompts)


def timed(threads: DataFrame) -> DataFrame:
    """Threads with a known time, which ``ts`` gives in microseconds."""
    return threads.where(F.col("created_at").isNotNull()).withColumn("ts", F.unix_micros("created_at"))


def interval_activity(threads: DataFrame, log: EventLog = AGENT_LOG, by: Sequence[str] = PAIR) -> DataFrame:
    """Login intervals with the attempts and successes inside each.

    ``threads`` are final thread events as the session job chooses them.  ``by``
    may add columns to the connection, to keep several versions of it apart.
    """
    points = timed(threads).select(
        *by, "ts", "event_id", "account_id", "provider_name",
        is_prompt(log).alias("is_prompt"), _is(log.success).alias("is_done"))
    opens = F.col("is_prompt") & (F.col("ts") == F.col("stretch_start"))
    intervals = between_marks(points, by, F.col("is_prompt"), {
        "_opener": (F.max(F.when(opens, F.struct("event_id", "account_id", "provider_name"))), F.max),
        "fetch_attempts": (F.count_if(inside()), F.sum),
        "successful_fetches": (F.count_if(inside() & F.col("is_done")), F.sum),
    })
    return intervals.where(F.col("stretch_start").isNotNull()).select(
        *by,
        F.timestamp_micros("stretch_start").alias("login_time"),
        F.timestamp_micros("stretch_end").alias("next_login_time"),
        "_opener.account_id",
        "_opener.provider_name",
        "fetch_attempts",
        "successful_fetches",
    )


def login_intervals(threads: DataFrame) -> DataFrame:
    """Login intervals per user and vendor connection: one per distinct prompt time."""
    return interval_activity(threads).select(INTERVAL_COLUMNS)


def as_of_literal(as_of: datetime | str | None) -> Column:
    """The report time as a timestamp literal; ``None`` means now."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    return F.timestamp_micros(F.lit(micros))


def valid_sessions(activity: DataFrame, as_of: datetime | str | None) -> DataFrame:
    """Intervals that show real use, with ``is_active`` and ``session_hours``.

    Closed intervals need a success; open ones a success and two attempts.
    Length is whole minutes to the next prompt, or to ``as_of`` while open,
    divided by 60 and rounded half up to 0.1 hours.
    """
    closed = F.col("next_login_time").isNotNull() & (F.col("successful_fetches") >= 1)
    still_open = (
        F.col("next_login_time").isNull() & (F.col("successful_fetches") >= 1) & (F.col("fetch_attempts") >= 2)
    )
    end = F.coalesce(F.col("next_login_time"), as_of_literal(as_of))
    return activity.where(closed | still_open).select(
        *ACTIVITY_COLUMNS,
        F.col("next_login_time").isNull().alias("is_active"),
        tenths_to_hours(minutes_to_tenths(whole_minutes("login_time", end))).alias("session_hours"),
    )


def active_sessions(sessions: DataFrame) -> DataFrame:
    """Open valid sessions with their age so far; at most one per user and provider id."""
    return sessions.where(F.col("is_active")).select(
        *PAIR,
        "login_time",
        "account_id",
        "provider_name",
        "fetch_attempts",
        "successful_fetches",
        "session_hours",
    )


def session_measures(approx: bool = False) -> list[Column]:
    """Aggregates over valid sessions of positive length (with a ``_tenths`` column).

    Means are exact and rounded half up to 0.1, computed in integers.  The
    median is the exact lower median (the ceil(n/2)-th smallest) unless
    ``approx``; both keep a bounded summary per group, never the group's rows.
    """
    n = F.count(F.lit(1))
    if approx:
        p50 = F.percentile_approx("session_hours", 0.5, 10_000)
    else:
        p50 = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY session_hours)")
    return [
        n.alias("sessions"),
        F.count_if("is_active").alias("active_sessions"),
        mean_tenths(F.sum("_tenths"), n).alias("avg_hours"),
        F.min("session_hours").alias("min_hours"),
        F.max("session_hours").alias("max_hours"),
        p50.cast("double").alias("p50_hours"),
        mean_one_decimal(F.sum("fetch_attempts"), n).alias("avg_fetch_attempts"),
        mean_one_decimal(F.sum("successful_fetches"), n).alias("avg_successful_fetches"),
    ]


def positive_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions of positive rounded length, with their length in whole tenths."""
    return sessions.where(F.col("session_hours") > 0).withColumn(
        "_tenths", F.round(F.col("session_hours") * 10).cast("long")
    )


def session_stats(sessions: DataFrame, by: Sequence[str] = SESSION_KEYS, approx: bool = False) -> DataFrame:
    """Per group of ``by``: how many sessions, how long and how used.

    Sessions under 3 minutes round to 0.0 hours and drop out.  By default one
    row per user, account and vendor *name*: two provider ids with one name
    merge, so ``active_sessions`` can exceed 1.
    """
    return positive_sessions(sessions).groupBy(*by).agg(*session_measures(approx)).select(*by, *STAT_MEASURES)


def group_session_stats(sessions: DataFrame, by: str | Column, name: str) -> DataFrame:
    """Session statistics per one grouping column, plus the number of distinct users."""
    key = F.col(by) if isinstance(by, str) else by
    measures = session_measures()
    grouped = (
        positive_sessions(sessions)
        .withColumn(name, key)
        .groupBy(name)
        .agg(*measures, F.count_distinct("user_id").alias("users"))
    )
    return grouped.select(name, "sessions", "active_sessions", "users", *STAT_MEASURES[2:])


# Session length bands: (name, upper bound in hours, exclusive); the last is open.
LENGTH_BANDS = [("under_1h", 1.0), ("1h_6h", 6.0), ("6h_24h", 24.0), ("1d_7d", 168.0), ("over_7d", None)]


def length_band(hours: str | Column) -> Column:
    """Name of the length band that a session length in hours falls in."""
    h = F.col(hours) if isinstance(hours, str) else hours
    expr = None
    for name, upper in LENGTH_BANDS:
        if upper is None:
            break
        expr = F.when(h < upper, F.lit(name)) if expr is None else expr.when(h < upper, F.lit(name))
    return expr.otherwise(F.lit(LENGTH_BANDS[-1][0]))


def length_histogram(sessions_df: DataFrame) -> DataFrame:
    """Per vendor name and length band: valid sessions of positive length, and the open ones among them."""
    return (
        positive_sessions(sessions_df)
        .withColumn("band", length_band("session_hours"))
        .groupBy("provider_name", "band")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("is_active").alias("active_sessions"))
    )


def rank_sessions(stats: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` statistics rows, most sessions first, ties by key with NULLs first."""
    order = [F.col("sessions").desc(), *[F.col(k).asc_nulls_first() for k in SESSION_KEYS]]
    return top_k(stats, order, limit)
