"""One final event per fetch attempt (thread), and audits of that choice.

The winner of a thread is *not* simply its latest event: an exact
``task_completed`` beats any other status, so a completion survives a later
failure.  Among equals the latest ``created_at`` wins (a NULL time loses to
any time) and then the highest ``event_id``, which makes the choice total
and repeatable.  All events with a NULL ``thread_id`` form one thread.

The daily outcome job keeps events with a known provider; the session job
also drops events without a user *before* choosing, so a thread can have a
different winner in the two jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fetchlens.functions.arith import MICROS_PER_HOUR, utc_date
from fetchlens.schema import AGENT_LOG, THREAD_COLUMNS, EventLog


def winner_merits(log: EventLog = AGENT_LOG) -> list[Column]:
    """What the events of a thread are compared by, in this order; the largest wins, and null loses."""
    completed = F.when(F.col("status").isin(*log.success), 1).otherwise(0)
    return [completed.alias("completed"), F.col("created_at"), *[F.col(c) for c in log.ties]]


def winner_order(log: EventLog = AGENT_LOG) -> list[Column]:
    """Sort order that puts the winning event of a thread first."""
    return [merit.desc_nulls_last() for merit in winner_merits(log)]


def known_events(events: DataFrame, require_user: bool = False) -> DataFrame:
    """Events the jobs count: a known provider, and for the session job a known user."""
    kept = events.where(F.col("provider_id").isNotNull())
    if require_user:
        kept = kept.where(F.col("user_id").isNotNull())
    return kept


def final_status(
    events: DataFrame,
    require_user: bool = False,
    keep: Sequence[str] = (),
    log: EventLog = AGENT_LOG,
    by: Sequence[str] = ("thread_id",),
) -> DataFrame:
    """One winning event per ``thread_id``, or other key, with its UTC ``attempt_date``.

    Planned as ``row_number() = 1`` over the thread: Catalyst keeps only the
    best row per thread and map task *before* the shuffle (a partial window
    group limit), so even the one big group of NULL thread ids arrives at its
    reducer as one row per map task.
    """
    ranked = known_events(events, require_user).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*by).orderBy(*winner_order(log)))
    )
    return (
        ranked.where(F.col("_rank") == 1)
        .withColumn("attempt_date", utc_date("created_at"))
        .select(*THREAD_COLUMNS, *keep)
    )


def winner_mismatch(a_threads: DataFrame, b_threads: DataFrame) -> DataFrame:
    """Threads whose winner differs between the two deduplications.

    Both inputs are already hash-partitioned on ``thread_id`` by their own
    window, so the join adds no exchange of its own.
    """
    a = a_threads.where(F.col("thread_id").isNotNull()).select(
        "thread_id", F.col("event_id").alias("a_event_id"), F.col("status").alias("a_status")
    )
    b = b_threads.where(F.col("thread_id").isNotNull()).select(
        "thread_id", F.col("event_id").alias("b_event_id"), F.col("status").alias("b_status")
    )
    return (
        a.join(b, "thread_id")
        .where(F.col("a_event_id") != F.col("b_event_id"))
        .select("thread_id", "a_event_id", "b_event_id", "a_status", "b_status")
    )


def status_counts(threads: DataFrame) -> DataFrame:
    """Number of final events per exact status text; NULL is a status of its own."""
    return threads.groupBy("status").agg(F.count(F.lit(1)).alias("threads"))


def filter_audit(events: DataFrame, a_threads: DataFrame, b_threads: DataFrame) -> DataFrame:
    """One row of counts: events kept and dropped by each job, and the threads they yield.

    The two thread tables meet in one full outer join on ``thread_id``; both
    are already hash-partitioned on it by their own window, so the join adds
    no exchange, and it yields both thread counts and the mismatches.  The
    raw events and the joined threads are tagged and unioned into a single
    aggregation, so every branch aggregates locally before anything moves.
    """
    provider = F.col("provider_id").isNotNull()
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def flag(cond):
        return F.when(cond, one).otherwise(zero)

    names = ["events", "no_provider", "no_user", "a_threads", "b_threads", "mismatched_threads", "null_thread_events"]

    def tagged(df, values):
        return df.select([v.alias(n) for n, v in zip(names, values)])

    raw = tagged(
        events,
        [one, flag(~provider), flag(provider & F.col("user_id").isNull()), zero, zero, zero,
         flag(provider & F.col("thread_id").isNull())],
    )
    a = a_threads.select("thread_id", F.col("event_id").alias("_a"))
    b = b_threads.select("thread_id", F.col("event_id").alias("_b"))
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    paired = tagged(
        a.join(b, "thread_id", "full_outer"),
        [zero, zero, zero, flag(F.col("_a").isNotNull()), flag(F.col("_b").isNotNull()),
         flag(F.col("thread_id").isNotNull() & both & (F.col("_a") != F.col("_b"))), zero],
    )
    return raw.unionByName(paired).agg(*[F.coalesce(F.sum(n), zero).alias(n) for n in names])


def late_arrivals(events: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per UTC load day: how much data arrived late, and how many final outcomes rest on it.

    An event is late when it was loaded more than ``late_after_hours`` after
    it was reported (``ingested_at - created_at``); events without a report
    time have no lag and are never late.  ``late_winners`` counts threads of
    the daily job whose final event is a late event loaded that day: those
    outcomes changed after the dashboard could first have shown them.

    Events and winners are tagged and unioned into one aggregation per day,
    so no join is needed.
    """
    lag = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    late = F.coalesce(lag > F.lit(int(late_after_hours * MICROS_PER_HOUR)), F.lit(False))
    day_late = F.coalesce(lag > F.lit(24 * MICROS_PER_HOUR), F.lit(False))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")

    def flag(cond):
        return F.when(cond, one).otherwise(zero)

    raw = events.select(
        utc_date("ingested_at").alias("load_date"),
        one.alias("_e"),
        flag(late).alias("_late"),
        flag(day_late).alias("_day_late"),
        lag.alias("_lag"),
        zero.alias("_winner"),
    )
    winners = final_status(events, keep=["ingested_at"]).select(
        utc_date("ingested_at").alias("load_date"),
        zero.alias("_e"),
        zero.alias("_late"),
        zero.alias("_day_late"),
        F.lit(None).cast("long").alias("_lag"),
        flag(late).alias("_winner"),
    )
    return (
        raw.unionByName(winners)
        .groupBy("load_date")
        .agg(
            F.sum("_e").alias("events"),
            F.sum("_late").alias("late_events"),
            F.sum("_day_late").alias("day_late_events"),
            F.round(F.max("_lag") / F.lit(float(MICROS_PER_HOUR)), 1).alias("max_lag_hours"),
            F.sum("_winner").alias("late_winners"),
        )
    )
