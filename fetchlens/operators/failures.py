"""Fetches that brought no data: how long they went on, the messages behind them, and whether trying again helps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fetchlens.functions.arith import MICROS_PER_DAY, MICROS_PER_HOUR
from fetchlens.operators.sessions import PAIR, timed
from fetchlens.operators.stretches import between_marks, inside
from fetchlens.operators.threads import final_status
from fetchlens.schema import DONE


def outages(threads: DataFrame) -> DataFrame:
    """Stretches between two successes of a connection with at least one miss strictly inside.

    ``started_at`` and ``first_status`` come from the earliest miss.  The
    stretch before the first success has no ``last_success_at``, the one after
    the last no ``recovered_at``.
    """
    done = F.coalesce(F.col("status") == DONE, F.lit(False))
    points = timed(threads).select(*PAIR, "ts", "event_id", "status", done.alias("done"))
    missed = ~F.col("done") & inside()
    first = F.min(F.when(missed, F.struct("ts", (-F.col("event_id")).alias("newest"), "status")))
    found = between_marks(points, PAIR, F.col("done"), {
        "first": (first, F.min),
        "misses": (F.count_if(missed), F.sum),
    })
    return found.where(F.col("misses") > 0).select(
        *PAIR,
        F.timestamp_micros("first.ts").alias("started_at"),
        F.timestamp_micros("stretch_start").alias("last_success_at"),
        F.timestamp_micros("stretch_end").alias("recovered_at"),
        F.col("first.status").alias("first_status"),
        "misses",
    )


def message_kind(detail: Column) -> Column:
    """The first line of an error message without what differs from case to case: addresses and numbers."""
    line = F.regexp_extract(detail, r"^[^\n\r]*", 0)
    line = F.regexp_replace(line, r"https?://[^ \t]*", "<url>")
    return F.btrim(F.regexp_replace(line, "[0-9]+", "#"), F.lit(" \t"))


def failure_reasons(events: DataFrame) -> DataFrame:
    """Per vendor name, final status and kind of message: attempts without success, and when they occurred.

    Details can be long, so they are cut down to their kind where they are
    read, and those of completions not at all.  Only the one event per thread and
    task that can still win carries its kind into the shuffle.
    """
    failed = F.coalesce(F.col("status") != DONE, F.lit(True))
    kinds = events.withColumn("reason", F.when(failed, message_kind(F.col("detail"))))
    return (
        final_status(kinds, keep=["reason"]).where(failed)
        .groupBy("provider_name", "status", "reason")
        .agg(F.count("*").alias("attempts"), F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
    )


def retry_outcomes(threads: DataFrame) -> DataFrame:
    """After each kind of miss and each waiting time: how many there were, and how many the next attempt ``recovered``.

    The next attempt is the connection's following one, whatever its outcome;
    a miss without one has neither ``next_initiator`` nor ``wait_hours``.

    Attempts are put in order within a connection's day and counted there.
    Only the last one of a day looks for its successor among the first ones of
    later days, so no task sorts all attempts of a busy connection.
    """
    done = F.coalesce(F.col("status") == DONE, F.lit(False))
    attempt = F.struct("ts", "event_id", "initiator", done.alias("done"))
    points = timed(threads.where(F.col("thread_id").isNotNull())).select(
        *PAIR, F.floor(F.col("ts") / MICROS_PER_DAY).alias("day"), "status", attempt.alias("this"))
    in_day = Window.partitionBy(*PAIR, "day").orderBy("this.ts", "this.event_id")

    def wait(since: str):
        return F.floor((F.col("next.ts") - F.col(since)) / MICROS_PER_HOUR).cast("long")

    by_day = (
        points.withColumn("next", F.lead("this").over(in_day))
        .groupBy(*PAIR, "day", "status", F.col("next.initiator").alias("next_initiator"),
                 wait("this.ts").alias("wait_hours"), F.col("next.done").alias("recovers"))
        .agg(F.count_if(~F.col("this.done")).alias("n"), F.min("this").alias("first"))
    )
    later = Window.partitionBy(*PAIR).orderBy(-F.col("day")).rangeBetween(Window.unboundedPreceding, -1)
    last = F.col("wait_hours").isNull()
    return (
        by_day.withColumn("next", F.min("first").over(later))
        .where(F.col("n") > 0)
        .select("status", "n",
                F.when(last, F.col("next.initiator")).otherwise(F.col("next_initiator")).alias("next_initiator"),
                F.when(last, wait("first.ts")).otherwise(F.col("wait_hours")).alias("wait_hours"),
                F.when(last, F.col("next.done")).otherwise(F.col("recovers")).alias("recovers"))
        .groupBy("status", "next_initiator", "wait_hours")
        .agg(F.sum("n").alias("misses"), F.sum(F.when(F.col("recovers"), F.col("n")).otherwise(0)).alias("recovered"))
    )
