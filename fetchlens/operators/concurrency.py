"""How many browser agents run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fetchlens.functions.arith import MICROS_PER_HOUR, MICROS_PER_MINUTE


def hourly_concurrency(events: DataFrame) -> DataFrame:
    """Per UTC hour with a running attempt: attempts ``started``, the ``peak`` running at one moment, and ``busy_seconds``.

    An attempt runs from its first to its last event, both included, so one
    that starts exactly when another ends overlaps it.  Events without a thread
    or time, or with the time of a reset clock (1970-01-01 00:00), are ignored.

    Each attempt is cut at full hours, and the pieces become arrivals and
    departures that are summed up per moment before they are shuffled.  Running
    attempts are added up within each minute first and then over the minutes
    of an hour, so that a busy hour is spread over many tasks.
    """
    micros = F.unix_micros("created_at")
    attempts = events.where(F.col("thread_id").isNotNull() & (micros != 0)).groupBy("thread_id").agg(
        F.min(micros).alias("start"), F.max(micros).alias("end"))

    def hour_of(time: str):
        return F.floor(F.col(time) / MICROS_PER_HOUR)

    pieces = attempts.select("start", "end", F.explode(F.sequence(hour_of("start"), hour_of("end"))).alias("hour"))
    opens, closes = F.col("hour") * MICROS_PER_HOUR, (F.col("hour") + 1) * MICROS_PER_HOUR
    enters, leaves = F.greatest("start", opens), F.least("end", closes)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    arrival = F.struct(enters.alias("ts"), one.alias("came"), zero.alias("went"),
                       (F.col("start") >= opens).cast("long").alias("started"), (leaves - enters).alias("busy"))
    departure = F.struct(leaves.alias("ts"), zero.alias("came"), one.alias("went"), zero.alias("started"), zero.alias("busy"))
    # Who is still there when the hour closes leaves it at no moment of that hour.
    changes = F.when(F.col("end") < closes, F.array(arrival, departure)).otherwise(F.array(arrival))
    sums = ["came", "went", "started", "busy"]
    moments = (
        pieces.select("hour", F.inline(changes))
        .groupBy("hour", F.floor(F.col("ts") / MICROS_PER_MINUTE).alias("minute"), "ts")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    up_to_here = Window.partitionBy("hour", "minute").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Those who leave at a moment are still running at it.
    running = F.sum(F.col("came") - F.col("went")).over(up_to_here) + F.col("went")
    minutes = moments.withColumn("running", running).groupBy("hour", "minute").agg(
        F.max("running").alias("top"), *[F.sum(c).alias(c) for c in sums])
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum(F.col("came") - F.col("went")).over(earlier), zero)
    return (
        minutes.withColumn("top", F.col("top") + carried)
        .groupBy(F.timestamp_micros(opens).alias("hour"))
        .agg(F.sum("started").alias("started"), F.max("top").alias("peak"), (F.sum("busy") / 1_000_000).alias("busy_seconds"))
    )
